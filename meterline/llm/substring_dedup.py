"""Remove paragraphs and passages that already appear in an earlier document."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    pandas_udf,
    struct,
    when,
)

from meterline.llm.frames import look_up, unique_column_name
from meterline.llm.passages import find_repeated_passages
from meterline.llm.similarity import find_similarity_classes
from meterline.llm.sketches import Bands, exact_threshold
from meterline.llm.words import (
    WHITE_SPACE,
    find_true_runs,
    sorted_unique,
    encode_utf8,
    window_hashes,
    word_hashes,
)

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITE_SPACE.encode()))


def cluster_paragraphs(
    docs: DataFrame,
    *,
    min_words: int = 20,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    max_hashes: int = 64,
    block_members: int = 1024,
) -> DataFrame:
    """Return each paragraph's `doc_id` and word range [`start`, `end`), with the `first` paragraph of its cluster.

    A paragraph is a line of at least `min_words` words; shorter lines are left to line deduplication. Paragraphs
    are linked if their sets of `shingle_words`-word shingles have an exact Jaccard similarity of at least `threshold`,
    and clusters are the connected components. The MinHash bands are tuned so that a pair exactly at the threshold
    becomes a candidate with probability `recall`, and a more similar pair almost always does.
    """
    if min_words < shingle_words:
        raise ValueError("a paragraph must be long enough for a shingle")

    def shingle_paragraphs(text: bytes) -> Iterator[tuple[int, int, np.ndarray]]:
        shingles = window_hashes(word_hashes(text), shingle_words)
        end = 0
        for line in text.split(b"\n"):
            start, end = end, end + len(line.split())
            if end - start >= min_words:
                yield start, end, sorted_unique(
                    shingles[start : end - shingle_words + 1]
                )

    scheme = Bands.tuned(exact_threshold(threshold), recall, max_hashes)
    return find_similarity_classes(
        docs, shingle_paragraphs, scheme, block_members=block_members
    )


def remove_duplicate_spans(
    docs: DataFrame,
    *,
    paragraph_words: int = 20,
    threshold: float = 0.8,
    passage_words: int = 50,
) -> DataFrame:
    """Remove duplicate spans from each row's `text`, adding `removed_spans` (word offsets) and `n_removed_words`.

    Only the first paragraph in each near-duplicate cluster is kept, ordered by id and position. A passage quoted
    inside longer paragraphs barely affects their similarity, so any run of at least `passage_words` words that also
    appears in a document with a smaller id is removed too.

    Null or empty texts and rows with a null id are unchanged. Duplicate rows all get the same result. A document made
    up entirely of duplicate spans becomes empty. Other columns pass through; the two added columns are overwritten
    if they already exist.
    """
    paragraphs = cluster_paragraphs(
        docs, min_words=paragraph_words, threshold=threshold
    )
    duplicates = paragraphs.where(col("first") != struct("doc_id", "start")).select(
        "doc_id", "start", "end"
    )
    return remove_word_ranges(
        docs,
        duplicates.unionByName(find_repeated_passages(docs, min_words=passage_words)),
    )


def remove_word_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Remove the word ranges [`start`, `end`) from the text of each `doc_id`.

    The remaining parts are joined with a newline if the gap between them contained one, and a space otherwise.
    """

    @pandas_udf("text string, removed_spans string, n_removed_words long")
    def remove_ranges(texts: pd.Series, bounds: pd.Series) -> pd.DataFrame:
        results = [
            (
                (None, "", 0)
                if doc_bounds is None
                else _remove_ranges_from_text(text, doc_bounds)
            )
            for text, doc_bounds in zip(texts, bounds)
        ]
        return pd.DataFrame(
            results, columns=["text", "removed_spans", "n_removed_words"]
        )

    bounds_by_doc = ranges.groupBy("doc_id").agg(
        flatten(collect_list(array("start", "end"))).alias("bounds")
    )
    joined, bounds_col = look_up(docs, col("doc_id"), bounds_by_doc)
    result_col = unique_column_name(joined, "result")
    has_ranges = col(bounds_col).isNotNull()
    return (
        joined.withColumn(
            result_col,
            remove_ranges(when(has_ranges, encode_utf8(col("text"))), bounds_col),
        )
        .withColumn("text", coalesce(col(result_col)["text"], "text"))
        .withColumns(
            {
                name: col(result_col)[name]
                for name in ("removed_spans", "n_removed_words")
            }
        )
        .drop(bounds_col, result_col)
    )


def _remove_ranges_from_text(text: bytes, bounds: np.ndarray) -> tuple[str, str, int]:
    words = find_true_runs(_IS_WORD_BYTE[np.frombuffer(text, np.uint8)])
    start_counts, end_counts = (
        np.bincount(offsets, minlength=len(words))[: len(words)]
        for offsets in (bounds[::2], bounds[1::2])
    )
    is_removed = (start_counts - end_counts).cumsum() > 0
    parts, previous_end = [], 0
    for start_word, end_word in find_true_runs(~is_removed):
        start_byte = words[start_word, 0] if start_word else 0
        if parts:
            parts.append(b"\n" if b"\n" in text[previous_end:start_byte] else b" ")
        previous_end = words[end_word - 1, 1] if end_word < len(words) else len(text)
        parts.append(text[start_byte:previous_end])
    spans = ",".join(
        f"{start}:{end}" for start, end in find_true_runs(is_removed).tolist()
    )
    return b"".join(parts).decode(errors="replace"), spans, int(is_removed.sum())
