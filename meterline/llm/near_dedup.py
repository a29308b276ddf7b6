"""Near-duplicate detection using bottom-k MinHash sketches, verified against the full shingle sets."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterline.llm.similarity import find_similarity_classes
from meterline.llm.sketches import BottomKSketch, exact_threshold
from meterline.llm.words import sorted_unique, window_hashes, word_hashes


def near_duplicate_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 96,
    block_members: int = 1024,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` for every input row.

    Each document is represented by its distinct shingles of `shingle_words` words, with A-Z lowercased; a shorter text
    is a single shingle. Two documents share an edge if their Jaccard similarity is at least `threshold`. There are no
    false positives, and a pair exactly at the threshold is missed with a probability of about 1e-7. `block_members`
    limits how many documents a task compares at once and does not affect the result.

    Null texts and texts without words have an empty shingle set and match nothing. Rows with a null id also match
    nothing and are kept with a null component. Duplicate rows get the same result. Other columns are ignored.
    """

    def shingle_document(text: bytes) -> list[tuple[int, int, np.ndarray]]:
        words = word_hashes(text)
        return [
            (
                0,
                len(words),
                sorted_unique(window_hashes(words, min(shingle_words, len(words)))),
            )
        ]

    scheme = BottomKSketch(exact_threshold(threshold), sketch_size)
    component = col("first.doc_id")
    return find_similarity_classes(
        docs, shingle_document, scheme, block_members=block_members
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Return one row of `docs` per id marked `kept` by `near_duplicate_components`, plus all rows with a null id."""
    deduped = docs.join(
        components.filter("kept").select("doc_id"), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return docs.filter(col("doc_id").isNull()).unionByName(deduped)
