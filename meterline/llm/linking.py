"""Find connected components of matching members within each group, without generating a row for every pair.

Connected components only require a spanning forest. Each task processes a bounded tile of a group, skips comparisons
between members that are already connected, and emits one edge per member.
"""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from meterline.llm.frames import Rows, map_rows
from meterline.operators.joins import union_all
from meterline.sources.scratch import materialise

# Takes a member's index in a tile and an array of candidate indices, and returns a boolean mask of the matches.
Matcher = Callable[[int, np.ndarray], np.ndarray]
# Builds a matcher from the `values` of a tile's members.
MatcherFactory = Callable[[Sequence[bytes]], Matcher]

_NUM_PIVOTS = 8
_BLOCK_BYTES = 8 << 20
_VALUE_BYTES = 8


def find_edges_in_small_groups(
    members: DataFrame, matcher_factory: MatcherFactory
) -> DataFrame:
    """Return edges (`id`, `root`) with the same connectivity as all matching pairs of `values` within each `group`.

    The caller must ensure that each group fits in a single task.
    """
    return _extract_edges(
        _find_tile_components(_assign_single_block(members), matcher_factory)
    )


def find_jaccard_edges(
    members: DataFrame, threshold: Fraction, *, block_members: int
) -> DataFrame:
    """Return edges (`id`, `root`) connecting sets by exact Jaccard similarity within groups of any size.

    `members` must be materialised. Large groups are hash-partitioned into blocks of about `block_members`, and the
    same few pivots are replicated to every block. Members connected to the most central pivot are resolved in this
    first pass, which covers almost all of a large near-duplicate cluster. Each unresolved member is then compared
    with every member that could match it, so no connection is missed.
    """
    matcher_factory = partial(_build_jaccard_matcher, threshold)
    block_fraction = greatest(length("values") / _BLOCK_BYTES, lit(1 / block_members))
    members = members.withColumn("load", least(block_fraction, lit(1)))
    large_groups = materialise(
        _block_counts(members, "blocks").filter(col("blocks") > 1)
    )
    edges = [
        find_edges_in_small_groups(
            members.join(large_groups, "group", "left_anti"), matcher_factory
        )
    ]
    if not large_groups.isEmpty():
        bucketed = _assign_single_block(members.join(large_groups, "group")).withColumn(
            "block", _hash_bucket(col("blocks"))
        )
        first_pass = materialise(
            _find_tile_components(
                bucketed.unionByName(
                    _select_pivots(bucketed), allowMissingColumns=True
                ),
                matcher_factory,
            )
        )
        unresolved = materialise(
            bucketed.join(first_pass.filter("is_stray"), "id", "left_semi")
        )
        candidate_groups, full_scan_members = _apply_prefix_filter(
            bucketed, unresolved, threshold
        )
        tiles = _build_cross_block_tiles(bucketed, full_scan_members).unionByName(
            _assign_single_block(candidate_groups), allowMissingColumns=True
        )
        edges += [
            _extract_edges(first_pass),
            _extract_edges(_find_tile_components(tiles, matcher_factory)),
        ]
    return union_all(edges)


def _assign_single_block(members: DataFrame) -> DataFrame:
    return members.withColumns(
        {"block": lit(0), "party": lit(0), "is_pivot": lit(False)}
    )


def _extract_edges(components: DataFrame) -> DataFrame:
    return components.filter(col("id") != col("root")).select("id", "root")


def _block_counts(members: DataFrame, output_col: str) -> DataFrame:
    return members.groupBy("group").agg(
        ceil(F.sum("load")).cast("int").alias(output_col)
    )


def _hash_bucket(n_buckets: Column) -> Column:
    return pmod(F.hash("id"), n_buckets)


def _explode_buckets(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _select_pivots(members: DataFrame) -> DataFrame:
    return (
        members.groupBy(
            "group", "blocks", _hash_bucket(lit(_NUM_PIVOTS)).alias("pivot")
        )
        .agg(F.min("id").alias("id"), min_by("values", "id").alias("values"))
        .drop("pivot")
        .select(
            "*",
            _explode_buckets("blocks").alias("block"),
            lit(0).alias("party"),
            lit(True).alias("is_pivot"),
        )
    )


def _apply_prefix_filter(
    members: DataFrame, unresolved: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return small candidate groups, and the unresolved members that must be compared with every block instead.

    The groups contain every possible match for most unresolved members. A match can lack only a bounded number of
    a member's values, so it must contain one of the rarest (prefix filtering). Each group is a posting list
    (`circle`): the members that contain a given value. A text that only shares a passage with its original group
    has very short posting lists, or none.
    """

    def build_postings(df: DataFrame) -> DataFrame:
        size = (length("values") / _VALUE_BYTES).cast("int")
        value = xxhash64(
            "group", substring("values", col("rank") * _VALUE_BYTES + 1, _VALUE_BYTES)
        )
        exploded = df.withColumn("rank", explode(sequence(lit(0), size - 1)))
        return exploded.select(
            "id",
            "blocks",
            "load",
            size.cast("long").alias("size"),
            value.alias("value"),
        )

    # Values that occur in exactly the same members share a posting list ID.
    posting_list_id = xxhash64(F.sum(xxhash64("id").cast("decimal(20, 0)")))
    posting_stats = materialise(
        build_postings(members)
        .groupBy("value")
        .agg(
            posting_list_id.alias("circle"),
            count("*").alias("holders"),
            (F.sum("load") <= 1).alias("fits_a_task"),
        )
    )
    max_missing = floor(col("size") * (1 - threshold).numerator / threshold.denominator)
    prefix_values = materialise(
        build_postings(unresolved)
        .join(posting_stats, "value")
        .withColumn(
            "rarity",
            dense_rank().over(
                Window.partitionBy("id").orderBy("holders", "circle", "value")
            ),
        )
        .filter((col("rarity") <= max_missing + 1) & (col("holders") > 1))
        .groupBy("id", "blocks", "circle", "holders", "fits_a_task")
        .agg(F.min("value").alias("value"))
    )
    # A full scan costs about two rows per block for each unresolved member.
    is_prefix_cheaper = bool_and("fits_a_task") & (
        F.sum("holders") <= 2 * col("blocks")
    )
    full_scan_ids = (
        prefix_values.groupBy("id", "blocks")
        .agg(is_prefix_cheaper.alias("is_cheaper"))
        .filter(~col("is_cheaper"))
    )
    probe_values = materialise(
        prefix_values.join(full_scan_ids, "id", "left_anti")
        .groupBy("circle")
        .agg(F.min("value").alias("value"))
    )
    candidates = (
        build_postings(members)
        .join(probe_values, "value")
        .select(col("circle").alias("group"), "id")
    )
    return candidates.join(members.select("id", "values"), "id"), unresolved.join(
        full_scan_ids, "id", "left_semi"
    )


def _build_cross_block_tiles(members: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Build tiles that pair each bucket (`party`) of a group's unresolved members with each of the group's blocks."""
    bucket_counts = materialise(_block_counts(unresolved, "parties"))
    block_rows = members.join(bucket_counts, "group").withColumn(
        "party", _explode_buckets("parties")
    )
    probe_rows = unresolved.join(bucket_counts, "group").withColumn(
        "party", _hash_bucket(col("parties"))
    )
    return block_rows.unionByName(
        probe_rows.withColumn("block", _explode_buckets("blocks"))
    )


def _find_tile_components(
    tiles: DataFrame, matcher_factory: MatcherFactory
) -> DataFrame:
    def find_components(rows: Rows) -> Rows:
        for (group, _, _), tile_rows in groupby(rows, lambda row: row[:3]):
            values_by_id, n_pivots = {}, 0
            for *_, is_pivot, member, values in tile_rows:
                values_by_id[member] = values
                n_pivots += is_pivot
            ids, matcher = list(values_by_id), matcher_factory(
                list(values_by_id.values())
            )
            central_pivot = max(
                range(n_pivots),
                key=lambda index: matcher(index, np.arange(n_pivots)).sum(),
                default=None,
            )
            for component in _connected_components(len(ids), matcher):
                is_unresolved = (
                    central_pivot is not None and central_pivot not in component
                )
                for member in component if is_unresolved else component[1:]:
                    yield group, ids[member], ids[component[0]], is_unresolved

    tile_keys = ["group", "block", "party"]
    rows = tiles.select(*tile_keys, "is_pivot", "id", "values").repartition(*tile_keys)
    schema = "group long, id long, root long, is_stray boolean"
    return map_rows(
        rows.sortWithinPartitions(*tile_keys, desc("is_pivot"), "id"),
        find_components,
        schema,
    )


def _connected_components(n_members: int, matcher: Matcher) -> Iterator[list[int]]:
    """Yield connected components by breadth-first search, comparing only the frontier with unvisited members."""
    unvisited = np.arange(n_members)
    while len(unvisited):
        frontier, unvisited = unvisited[:1], unvisited[1:]
        component = frontier.tolist()
        while len(frontier) and len(unvisited):
            if len(frontier) <= len(unvisited):
                is_adjacent = np.logical_or.reduce(
                    [matcher(index, unvisited) for index in frontier]
                )
            else:
                is_adjacent = np.array(
                    [matcher(index, frontier).any() for index in unvisited]
                )
            frontier, unvisited = unvisited[is_adjacent], unvisited[~is_adjacent]
            component += frontier.tolist()
        yield component


def _build_jaccard_matcher(threshold: Fraction, sets: Sequence[bytes]) -> Matcher:
    """Build a matcher that tests exact Jaccard similarity between full sets of 64-bit hashes."""
    sizes = np.array([len(values) // _VALUE_BYTES for values in sets])
    starts = sizes.cumsum() - sizes
    _, value_ids, value_counts = np.unique(
        np.frombuffer(b"".join(sets), np.uint64),
        return_inverse=True,
        return_counts=True,
    )
    max_overlap = np.add.reduceat(value_counts[value_ids] > 1, starts, dtype=np.int64)
    can_match = max_overlap * threshold.denominator >= sizes * threshold.numerator

    def match_candidates(index: int, candidates: np.ndarray) -> np.ndarray:
        if not (can_match[index] and can_match[candidates].any()):
            return np.zeros(len(candidates), bool)
        in_query_set = np.zeros(len(value_counts), bool)
        in_query_set[value_ids[starts[index] : starts[index] + sizes[index]]] = True
        overlap = np.add.reduceat(in_query_set[value_ids], starts, dtype=np.int64)[
            candidates
        ]
        return (
            overlap * threshold.denominator
            >= (sizes[index] + sizes[candidates] - overlap) * threshold.numerator
        )

    return match_candidates
