"""Find benchmark passages in training documents by spaced seeds, with built-in functions only.

A mask such as 1110010111 hashes the tokens under its ones and ignores the others, so a changed token under a zero
still gives a hit. Each hit is then verified on the tokens around it.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from meterline.llm.frames import look_up, unique_column_name
from meterline.operators.joins import union_all
from meterline.sources.scratch import materialise, materialise_steps


@dataclass(frozen=True)
class SpacedSeeds:
    """An overlap is `window` aligned tokens of which at most `substitutions` differ.

    An item shorter than the window must occur whole and unchanged, and one of under `min_tokens` proves nothing and
    is not looked for. Masks that could miss an overlap are refused, so the search is exact.
    """

    masks: tuple[str, ...] = ("1111111", "1110010111", "11001110011")
    window: int = 13
    substitutions: int = 2
    min_tokens: int = 8

    def __post_init__(self):
        if self.shortest_mask > min(self.min_tokens, self.window):
            raise ValueError("no mask fits into the shortest overlap")
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap whose tokens {changed} are changed"
                )

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """How far before a hit a window that contains it can begin."""
        return self.window - self.shortest_mask


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    seeds: SpacedSeeds = SpacedSeeds(),
    seeds_per_pass: int = 8_000_000,
) -> DataFrame:
    """One row for each alignment at which a document overlaps a benchmark item (`item_id`, `text`).

    Returns `doc_id`, `item_id`, the token at which the overlap begins in each (`doc_start`, `item_start`), and
    `n_tokens` from there to its end. Tokens are runs of letters and digits, in lower case. Null and empty texts
    overlap nothing, repeated rows add nothing, null is an id like any other, and other columns are ignored.

    The documents' seeds are never shuffled: they are looked up in the benchmark's where they are made, and only hits
    go on. At most about `seeds_per_pass` numbers are broadcast for that; a larger benchmark takes several passes.
    """

    def steps() -> DataFrame:
        index = materialise(
            _extract_seeds(
                benchmark.select("item_id", "text").distinct(), "item_id", seeds
            )
            .filter(size("tokens") >= seeds.min_tokens)
            .select(
                "seed",
                "item_id",
                col("position").alias("item_position"),
                size("tokens").alias("item_tokens"),
                _seed_context(seeds).alias("in_item"),
            )
        )
        passes = index.count() // seeds_per_pass + 1
        known = index.select("seed").distinct()
        hits = union_all(
            materialise(
                _extract_seeds(docs, "doc_id", seeds)
                .join(
                    broadcast(known.filter(pmod("seed", passes) == number)),
                    "seed",
                    "left_semi",
                )
                .select(
                    "seed", "doc_id", "position", _seed_context(seeds).alias("in_doc")
                )
            )
            for number in range(passes)
        )
        return _verify_hits(hits.join(index, "seed"), seeds)

    return materialise_steps(docs.sparkSession, steps)


def _extract_seeds(texts: DataFrame, id_column: str, seeds: SpacedSeeds) -> DataFrame:
    """The `seed` of every mask at every `position` where it fits, beside the text's hashed `tokens`."""
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    position = col("position")
    n_tokens = size("tokens")
    hashes = [
        when(
            position + len(mask) <= n_tokens,
            xxhash64(
                lit(number),
                *(get("tokens", position + offset) for offset in _mask_offsets(mask)),
            ),
        )
        for number, mask in enumerate(seeds.masks)
    ]
    return (
        texts.select(
            id_column, transform(words, lambda word: xxhash64(word)).alias("tokens")
        )
        .withColumn(
            "position",
            explode(sequence(lit(0), greatest(n_tokens - seeds.shortest_mask, lit(0)))),
        )
        .withColumn("seed", explode(array(*hashes)))
        .filter(col("seed").isNotNull())
    )


def _seed_context(seeds: SpacedSeeds) -> Column:
    """The tokens of every window that can contain the seed at `position`; null beyond the ends of the text."""
    return array(
        *(
            get("tokens", col("position") + offset)
            for offset in range(-seeds.reach, seeds.window)
        )
    )


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    length = least("item_tokens", lit(seeds.window))
    allowed = when(length == seeds.window, seeds.substitutions).otherwise(0)

    def is_overlap(offset: Column) -> Column:
        # The sum is null for a window that sticks out of either text.
        return (
            aggregate(
                F.slice("differs", offset + 1, length),
                lit(0),
                lambda total, one: total + one,
            )
            <= allowed
        )

    diagonal = col("position") - col("item_position")
    start = col("position") - seeds.reach + col("offset")
    return (
        hits.withColumn(
            "differs",
            zip_with(
                "in_doc", "in_item", lambda ours, theirs: (ours != theirs).cast("int")
            ),
        )
        .withColumn(
            "offset", explode(F.filter(sequence(lit(0), lit(seeds.reach)), is_overlap))
        )
        .groupBy("doc_id", "item_id", diagonal.alias("diagonal"))
        .agg(
            F.min(start).alias("doc_start"),
            (F.max(start + length) - F.min(start)).alias("n_tokens"),
        )
        .withColumn("item_start", col("doc_start") - col("diagonal"))
        .select("doc_id", "item_id", "doc_start", "item_start", "n_tokens")
    )


def flag_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Every row of `docs` with `contaminated`, `n_overlaps` and `n_overlap_tokens`, from its `benchmark_overlaps`.

    Columns with these names are replaced, and the others pass through.
    """
    totals = struct(
        count("*").alias("n_overlaps"), F.sum("n_tokens").alias("n_overlap_tokens")
    )
    rows, found = look_up(
        docs,
        col("doc_id"),
        materialise(overlaps.groupBy("doc_id").agg(totals.alias("totals"))),
    )
    counts = {
        name: coalesce(col(found)[name], lit(0))
        for name in ("n_overlaps", "n_overlap_tokens")
    }
    return rows.withColumns({"contaminated": col(found).isNotNull(), **counts}).drop(
        found
    )


def without_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """The rows of `docs`, unchanged, whose id has none of the `benchmark_overlaps`."""
    leaked = unique_column_name(docs, "leaked_id")
    ids = materialise(overlaps.select(col("doc_id").alias(leaked)).distinct())
    return docs.join(ids, col("doc_id").eqNullSafe(col(leaked)), "left_anti")
