"""Cluster documents, or parts of them, by the Jaccard similarity of their shingle sets.

1. Deduplicate identical sets, so any number of exact copies costs one row downstream.
2. Index the sketches in inverted lists and connect similar ones into candidate groups.
3. Recompute the full sets for the candidates only, and compare them exactly within each group.

No step produces a row for every pair in a list or candidate group, and large ones are never truncated.
"""

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from meterline.llm.frames import Rows, map_rows
from meterline.llm.linking import find_jaccard_edges, find_edges_in_small_groups
from meterline.llm.sketches import Bands, BottomKSketch
from meterline.llm.words import encode_utf8
from meterline.operators.components import connected_components
from meterline.sources.scratch import materialise, materialise_steps

# Splits a text into the units to compare, each as (start word offset, exclusive end offset, shingle set).
UnitSplitter = Callable[[bytes], Iterable[tuple[int, int, np.ndarray]]]


def find_similarity_classes(
    docs: DataFrame,
    splitter: UnitSplitter,
    scheme: BottomKSketch | Bands,
    *,
    block_members: int,
) -> DataFrame:
    """Return each row's units (`doc_id`, `start`, `end`) with `n_shingles` and their class representative, `first`.

    Units share an edge if their similarity meets the scheme's threshold, and a class is a connected component. `first`
    is its smallest (`doc_id`, `start`). A unit with an empty shingle set or a null `doc_id` forms a singleton class.
    """
    texts = docs.select(
        col("doc_id").cast("long"), encode_utf8(col("text")).alias("text")
    )

    def sketch_units(rows: Rows) -> Rows:
        for doc_id, text in rows:
            for start, end, shingles in splitter(text):
                is_comparable = len(shingles) and doc_id is not None
                signatures = (
                    (xxh3_128_digest(shingles), scheme.sketch(shingles))
                    if is_comparable
                    else (None, None)
                )
                yield doc_id, start, end, len(shingles), *signatures

    def cluster_units() -> DataFrame:
        schema = "doc_id long, start long, end long, n_shingles long, fingerprint binary, sketch binary"
        units = materialise(map_rows(texts, sketch_units, schema))
        unit_key = struct("doc_id", "start")
        is_comparable = col("fingerprint").isNotNull()
        sets = materialise(
            units.filter(is_comparable)
            .groupBy("fingerprint", "n_shingles", "sketch")
            .agg(F.min(unit_key).alias("first"))
            .withColumn("id", monotonically_increasing_id())
        )
        candidates = materialise_steps(
            docs.sparkSession,
            partial(_find_candidate_groups, sets, scheme, block_members),
        )
        full_sets = materialise(
            _build_full_shingle_sets(texts, splitter, sets.join(candidates, "id"))
        )
        edges = find_jaccard_edges(
            full_sets, scheme.threshold, block_members=block_members
        )
        columns = ["doc_id", "start", "end", "n_shingles"]
        clustered = units.join(
            _get_class_representatives(sets, _assign_component_groups(edges)),
            "fingerprint",
        ).select(*columns, "first")
        return clustered.unionByName(
            units.filter(~is_comparable).select(*columns, unit_key.alias("first"))
        )

    return materialise_steps(docs.sparkSession, cluster_units)


def _assign_component_groups(edges: DataFrame) -> DataFrame:
    """Return every `id` in `edges` with its connected component as `group`."""
    components = connected_components(edges, "id", "root").toDF("id", "group")
    return components.unionByName(
        components.select(col("group").alias("id"), "group").distinct()
    )


def _build_inverted_lists(sets: DataFrame, scheme: BottomKSketch | Bands) -> DataFrame:
    """Assign each set (`id`) to inverted lists (`group`), with each list's `length` and `leader` (its smallest id).

    Singleton lists are dropped, and lists with identical members are merged. Each set skips as many of its longest
    lists as the scheme allows. All sets order the lists the same way, so a similar pair still shares its shortest
    common list.
    """
    postings = scheme.postings(sets)
    list_stats = materialise(
        postings.groupBy("key")
        .agg(
            count("*").alias("length"),
            bit_xor(xxhash64("id")).alias("group"),
            F.min("id").alias("leader"),
        )
        .filter(col("length") > 1)
    )
    prefix_length = greatest(
        size("lists") - scheme.spare_keys(col("n_shingles")), lit(0)
    )
    return (
        postings.join(list_stats, "key")
        .groupBy("id")
        .agg(
            sort_array(collect_list(struct("length", "group", "leader"))).alias("lists")
        )
        .join(sets, "id")
        .select("id", inline(array_distinct(F.slice("lists", 1, prefix_length))))
    )


def _find_candidate_groups(
    sets: DataFrame, scheme: BottomKSketch | Bands, block_members: int
) -> DataFrame:
    """Return the connected components of sets that share an inverted list and have similar sketches.

    A list whose members are all similar to its leader needs no further comparison, and a member has the same leader in
    most of its lists. Sketches are shuffled for pairwise comparison only for the remaining lists.
    Lists longer than `block_members` go unfiltered to the exact comparison, which is designed for large groups.
    """
    postings = materialise(_build_inverted_lists(sets, scheme))
    is_oversized = col("length") > block_members
    members = postings.filter(~is_oversized)
    member_ids = members.select(explode(array("id", "leader")).alias("id")).distinct()
    sketches = materialise(
        sets.join(member_ids, "id").select("id", col("sketch").alias("values"))
    )
    pairs = (
        members.filter(col("id") != col("leader"))
        .select("id", "leader")
        .distinct()
        .join(sketches, "id")
        .join(sketches.toDF("leader", "leader_values"), "leader")
    )

    def compare_sketches(rows: Rows) -> Rows:
        for member, leader, *sketch_pair in rows:
            yield member, leader, bool(scheme.close(sketch_pair)(0, np.array([1]))[0])

    pairs = pairs.select("id", "leader", "values", "leader_values")
    comparisons = materialise(
        map_rows(pairs, compare_sketches, "id long, leader long, close boolean")
    )
    unresolved_groups = (
        members.join(comparisons.filter(~col("close")), ["id", "leader"])
        .select("group")
        .distinct()
    )
    edges = find_edges_in_small_groups(
        members.join(unresolved_groups, "group").join(sketches, "id"), scheme.close
    )
    leader_edges = (
        comparisons.filter("close")
        .select("id", "leader")
        .union(postings.filter(is_oversized).select("id", "leader"))
    )
    return _assign_component_groups(edges.union(leader_edges))


def _build_full_shingle_sets(
    texts: DataFrame, splitter: UnitSplitter, candidates: DataFrame
) -> DataFrame:
    """Return each candidate's `group`, `id` and full set (`values`), rebuilt from the first document containing it."""
    candidates_by_doc = candidates.groupBy(col("first.doc_id").alias("doc_id")).agg(
        collect_list(struct("fingerprint", "group", "id")).alias("wanted")
    )

    def rebuild_sets(rows: Rows) -> Rows:
        for text, entries in rows:
            by_fingerprint = {entry["fingerprint"]: entry for entry in entries}
            for _, _, shingles in splitter(text):
                if entry := by_fingerprint.pop(xxh3_128_digest(shingles), None):
                    yield entry["group"], entry["id"], shingles.tobytes()

    return map_rows(
        texts.join(candidates_by_doc, "doc_id").select("text", "wanted"),
        rebuild_sets,
        "group long, id long, values binary",
    )


def _get_class_representatives(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """Map each `fingerprint` to the representative unit (`first`) of its similarity class."""
    representatives = materialise(
        sets.join(classes, "id")
        .groupBy("group")
        .agg(F.min("first").alias("first_of_class"))
    )
    return sets.join(classes.join(representatives, "group"), "id", "left").select(
        "fingerprint", coalesce("first_of_class", "first").alias("first")
    )
