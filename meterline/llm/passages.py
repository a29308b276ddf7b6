"""Find passages duplicated verbatim across documents, regardless of paragraph boundaries.

Each window of words is represented by its minimizer, the MinHash of its half-length shingles. Adjacent windows usually
share a minimizer, so a corpus has roughly one per dozen words. Identical windows have identical minimizers, so only
windows whose minimizer occurs in at least two documents are compared.
"""

from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    length,
    lit,
    sequence,
    substring,
    when,
    xxhash64,
)

from meterline.llm.frames import Rows, map_rows
from meterline.llm.words import sorted_unique, encode_utf8, window_hashes, word_hashes
from meterline.sources.scratch import materialise, materialise_steps

_HASH_BYTES = 8


def find_repeated_passages(docs: DataFrame, *, min_words: int = 50) -> DataFrame:
    """Return word ranges (`doc_id`, `start`, `end`) covering each `min_words` window also found under a smaller id.

    Ranges may overlap. Matching is case-insensitive for A-Z. Rows with a null id are ignored, and a document is never
    matched against itself or its duplicate rows.
    """
    texts = docs.select(
        col("doc_id").cast("long"), encode_utf8(col("text")).alias("text")
    ).dropna(subset="doc_id")

    def build_ranges() -> DataFrame:
        segments = materialise_steps(
            docs.sparkSession, partial(_find_shared_segments, texts, min_words)
        )
        start = col("start").cast("long")
        end = start + col("n_windows") + min_words - 1
        return _find_duplicate_windows(segments).select(
            "doc_id", start, end.alias("end")
        )

    return materialise_steps(docs.sparkSession, build_ranges)


def _find_shared_segments(texts: DataFrame, width: int) -> DataFrame:
    """Return the `start` and hashed `windows` of each segment whose minimizer occurs in multiple documents.

    A segment is a run of consecutive windows with the same minimizer.
    """

    def extract_minimizers(rows: Rows) -> Rows:
        for doc_id, text in rows:
            yield doc_id, sorted_unique(_compute_minimizers(word_hashes(text), width))

    def extract_segments(rows: Rows) -> Rows:
        for doc_id, text, shared_keys in rows:
            words = word_hashes(text)
            shared_keys = set(shared_keys)
            minimizers = _compute_minimizers(words, width)
            windows = window_hashes(words, width)
            for start, end in pairwise(
                [
                    0,
                    *(np.flatnonzero(np.diff(minimizers)) + 1).tolist(),
                    len(minimizers),
                ]
            ):
                if start < end and minimizers[start] in shared_keys:
                    yield doc_id, start, windows[start:end].tobytes()

    doc_minimizers = materialise(
        map_rows(texts, extract_minimizers, "doc_id long, anchors array<long>")
    )
    postings = doc_minimizers.select("doc_id", explode("anchors").alias("key"))
    candidates = (
        postings.join(_min_doc_id_by_shared_key(postings), "key")
        .groupBy("doc_id")
        .agg(collect_set("key"))
    )
    return map_rows(
        texts.join(candidates, "doc_id"),
        extract_segments,
        "doc_id long, start int, windows binary",
    )


def _find_duplicate_windows(segments: DataFrame) -> DataFrame:
    """Return runs of windows (`start`, `n_windows`) that also occur in a document with a smaller id.

    Copied text repeats whole segments, so identical segments are exploded into windows only for the smallest id.
    """
    is_duplicate = (col("doc_id") > col("first_holder")).eqNullSafe(True)
    keyed = segments.withColumn("key", xxhash64("windows"))
    marked_segments = materialise(
        keyed.join(_min_doc_id_by_shared_key(keyed), "key", "left").select(
            "doc_id",
            "start",
            (length("windows") / _HASH_BYTES).cast("int").alias("n_windows"),
            when(~is_duplicate, col("windows")).alias("windows"),
        )
    )
    window_key = xxhash64(
        substring("windows", col("step") * _HASH_BYTES + 1, _HASH_BYTES)
    )
    windows = (
        marked_segments.filter(col("windows").isNotNull())
        .withColumn("step", explode(sequence(lit(0), col("n_windows") - 1)))
        .select(
            "doc_id",
            (col("start") + col("step")).alias("start"),
            window_key.alias("key"),
        )
    )
    dup_windows = (
        windows.join(_min_doc_id_by_shared_key(windows), "key")
        .filter(is_duplicate)
        .withColumn("n_windows", lit(1))
    )
    dup_segments = marked_segments.filter(col("windows").isNull()).drop("windows")
    return dup_segments.unionByName(dup_windows.select(dup_segments.columns))


def _compute_minimizers(words: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum shingle hash in each window of `width` words, as a signed integer."""
    shingle_words = width // 2 + 1
    minimizers = window_hashes(words, shingle_words).view(np.int64)
    n_covered = 1
    n_shingles = width - shingle_words + 1
    while n_covered < n_shingles:
        step = min(n_covered, n_shingles - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    return minimizers


def _min_doc_id_by_shared_key(occurrences: DataFrame) -> DataFrame:
    """Return the smallest `doc_id` for each `key` that occurs in multiple documents.

    The result is materialised so that downstream joins can split skewed keys.
    """
    id_bounds = occurrences.groupBy("key").agg(
        F.min("doc_id").alias("first_holder"), F.max("doc_id").alias("last_holder")
    )
    return materialise(
        id_bounds.filter(col("first_holder") < col("last_holder")).drop("last_holder")
    )
