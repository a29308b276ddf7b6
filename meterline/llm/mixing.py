"""Mix sources by target weight into a shuffled, sharded sequence of fixed-length word blocks.

Each source's documents are packed into numbered blocks. Every output shard samples how many slots each source fills,
and a source's slots are mapped to its blocks by a pseudorandom permutation. These steps use only sizes and indices.
Document text is not shuffled until the final step, `fill_blocks`.
"""

from collections.abc import Iterator, Mapping
from itertools import islice
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    rint,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from meterline.llm.words import WORD_PATTERN, mix64, word_count
from meterline.operators.joins import join_null_safe
from meterline.operators.running import add_running_totals
from meterline.sources.scratch import materialise

_FEISTEL_STEPS = 4
# Each source is packed in 2 ** _SLICE_BITS parallel slices. The slice count does not affect the resulting blocks.
_SLICE_BITS = 12
# Sources are bucketed into this many pools to bound sampling cost. A pool can contain any number of sources.
_NUM_POOLS = 4096
# Quotas are exploded in chunks of this many blocks. Per-pool running counts use slices of about the same size.
_BLOCKS_PER_CHUNK = 4096


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialised table of each document's `doc_id`, `source` and `size` in words.

    Null text has size 0, and a null source is treated like any other. The mix references documents by ID, so rows are
    deduplicated on `doc_id` and rows with a null ID are dropped.
    """
    sizes = docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    return materialise(
        sizes.filter(col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    )


def source_sizes(sizes: DataFrame) -> DataFrame:
    """Materialise the `size` in words and zero-based `rank` of each `source`, in code point order with nulls last."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"))
    ranked = _add_global_running_totals(
        totals, asc_nulls_last("source"), {"rank": lit(1)}
    )
    return materialise(ranked.withColumn("rank", col("rank") - 1))


def _add_global_running_totals(
    df: DataFrame, order: Column, totals: Mapping[str, Column]
) -> DataFrame:
    """Add running totals over the whole table, sliced by sorted partition (the upper bits of each row ID)."""
    indexed = materialise(
        df.orderBy(order).withColumn("place", monotonically_increasing_id())
    )
    return add_running_totals(
        indexed, totals, by=[], order=["place"], slice_by=shiftright("place", 33)
    ).drop("place")


def capped_shares(sources: DataFrame, *, total: float, max_epochs: float) -> DataFrame:
    """Allocate `total` words by weight, capping each source at `max_epochs` and redistributing the excess.

    `sources` is the output of `source_sizes` plus a `weight` column. The result is materialised and adds the allocated
    word count as `target`. Sources without a weight get 0. If all sources are capped, the mix is smaller than `total`.
    """
    weight = col("weight").cast("double")
    cap = col("size") * float(max_epochs)
    weighted = sources.filter(weight > 0)
    total_weight = weighted.agg(F.sum(weight)).first()[0] or 0
    ordered = _add_global_running_totals(
        weighted, cap / weight, {"caps": cap, "weights": weight}
    )
    # When a source reaches its cap, earlier sources are already capped and later ones get the same words per weight.
    is_capped = col("caps") + cap * (total_weight - col("weights")) / weight <= total
    capped_words, uncapped_weight = ordered.agg(
        F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
    ).first()
    target = (
        least(cap, (total - (capped_words or 0)) * weight / uncapped_weight)
        if uncapped_weight
        else cap
    )
    return materialise(
        sources.withColumn("target", when(weight > 0, target).otherwise(0.0))
    )


def mix_blocks(
    sizes: DataFrame,
    shares: DataFrame,
    *,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return one row per `shard` and `slot`, with its `source`, `epoch`, `block`, `n_words` and `spans`.

    `sizes` comes from `document_sizes` and `shares` from `capped_shares`. A span covers `length` words of `doc_id`,
    starting at word `start`. Each source contributes its target, rounded to the nearest word, and uses all its blocks
    before repeating any. Blocks contain `block_words` words, except at the end of a source or its target. The result
    is deterministic for a given seed, regardless of input partitioning.
    """
    slots = sample_slots(
        shares, block_words=block_words, shard_blocks=shard_blocks, seed=seed
    )
    n_words = col("n_words")
    spans = transform(
        F.filter("spans", lambda span: span["offset"] < n_words),
        lambda span: span.withField(
            "length", least(span["length"], n_words - span["offset"])
        ),
    )
    blocks = pack_blocks(sizes, block_words=block_words, seed=seed)
    return join_null_safe(slots, blocks, ["source", "block"]).withColumn("spans", spans)


def pack_blocks(sizes: DataFrame, *, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's documents in pseudorandom order and split them into blocks of `spans`."""
    sort_key = xxhash64("doc_id", lit(seed))
    doc_offsets = add_running_totals(
        sizes.filter(col("size") > 0),
        {"end": col("size")},
        by=["source"],
        order=[sort_key, "doc_id"],
        slice_by=shiftright(sort_key, 64 - _SLICE_BITS),
    )
    doc_start = col("end") - col("size")
    doc_end = col("end")
    block_start = col("block") * block_words
    span_start = greatest(doc_start, block_start)
    span_end = least(doc_end, block_start + block_words)
    span = struct(
        (span_start - block_start).alias("offset"),
        "doc_id",
        (span_start - doc_start).alias("start"),
        (span_end - span_start).alias("length"),
    )
    block_ids = sequence(
        floor(doc_start / block_words), floor((doc_end - 1) / block_words)
    )
    return (
        doc_offsets.withColumn("block", explode(block_ids))
        .groupBy("source", "block")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )


def sample_slots(
    shares: DataFrame, *, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a source and block to each slot.

    Shards sample from pools of sources, and each position (`turn`) in a pool is joined to a block from one of its
    sources. Only the pool totals are collected to the driver, regardless of the number of sources.
    """
    size, target = col("size"), col("target")
    quota = expr("target div size") * ceil(size / block_words) + ceil(
        target % size / block_words
    )
    quotas = (
        shares.withColumns(
            {"size": greatest(size, lit(1)), "target": rint(target).cast("long")}
        )
        .withColumn("quota", quota)
        .select(
            "source",
            "rank",
            "size",
            "target",
            "quota",
            (col("rank") % _NUM_POOLS).alias("pool"),
        )
    )
    pools = materialise(quotas.groupBy("pool").agg(F.sum("quota").alias("turns")))
    pool_quotas = np.array(
        [n_blocks for _, n_blocks in sorted(pools.collect())], np.int64
    )
    slots = _sample_pool_turns(shares.sparkSession, pool_quotas, shard_blocks, seed)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank, sizes, targets, sample_index = (
                batch[name].to_numpy() for name in ("rank", "size", "target", "number")
            )
            epoch, index = np.divmod(sample_index, -(-sizes // block_words))
            remaining_words = (
                np.minimum(sizes, targets - epoch * sizes) - index * block_words
            )
            key = mix64(mix64((rank << 32 | epoch).astype(np.uint64)) + np.uint64(seed))
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("shard", "slot", "source")},
                    "epoch": epoch,
                    "block": permute(index, sizes // block_words, key),
                    "n_words": np.minimum(remaining_words, block_words),
                }
            )

    assigned_slots = slots.join(
        _interleave_sources(quotas.join(pools, "pool"), seed), ["pool", "turn"]
    )
    schema = (
        "shard long, slot long, source string, epoch long, block long, n_words long"
    )
    return materialise(assigned_slots.mapInArrow(assign_blocks, schema))


def _interleave_sources(quotas: DataFrame, seed: int) -> DataFrame:
    """Explode each source's quota into rows indexed by `number`.

    Each source's rows keep their order and are spread evenly over the positions (`turn`) in its pool.
    """
    quota = col("quota")
    chunk_start = col("first")
    exploded = materialise(
        quotas.filter(quota > 0)
        .withColumn(
            "first", explode(sequence(lit(0), quota - 1, lit(_BLOCKS_PER_CHUNK)))
        )
        .repartition("rank", "first")
        .withColumn(
            "number",
            explode(
                sequence(chunk_start, least(chunk_start + _BLOCKS_PER_CHUNK, quota) - 1)
            ),
        )
    )
    progress = (
        col("number") + pmod(xxhash64("rank", "number", lit(seed)), 2**32) / 2**32
    ) / quota
    return add_running_totals(
        exploded,
        {"turn": lit(1)},
        by=["pool"],
        order=[progress, "rank", "number"],
        slice_by=floor(progress * col("turns") / _BLOCKS_PER_CHUNK),
    ).withColumn("turn", col("turn") - 1)


def _sample_pool_turns(
    spark: SparkSession, quotas: np.ndarray, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a `pool` and a position within it (`turn`) to each slot.

    Pool quotas are split across runs of consecutive shards, then across the shards in each run. Each task recomputes
    the cheap first split, so runs are sampled independently and task retries are deterministic.
    """
    n_shards = -(-int(quotas.sum()) // shard_blocks)
    shards_per_run = isqrt(n_shards) + 1

    def build_shard(
        shard: int, offsets: np.ndarray, counts: np.ndarray, rng: np.random.Generator
    ) -> pa.RecordBatch:
        pool = np.repeat(np.arange(len(counts)), counts)
        position = np.arange(len(pool)) + (offsets + counts - counts.cumsum())[pool]
        return pa.record_batch(
            {
                "shard": np.full(len(pool), shard),
                "slot": rng.permutation(len(pool)),
                "pool": pool,
                "turn": position,
            }
        )

    def sample_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (run_id for batch in batches for run_id in batch["id"].to_pylist()):
            runs = _split_quotas(
                quotas, shards_per_run * shard_blocks, np.random.default_rng([seed, 0])
            )
            run_offsets, run_quotas = next(islice(runs, run, None))
            rng = np.random.default_rng([seed, 1, run])
            for shard, (offsets, counts) in enumerate(
                _split_quotas(run_quotas, shard_blocks, rng), run * shards_per_run
            ):
                yield build_shard(shard, run_offsets + offsets, counts, rng)

    schema = "shard long, slot long, pool long, turn long"
    # Materialise the slots; otherwise Spark estimates their size from the number of runs and broadcasts them.
    return materialise(
        spark.range(-(-n_shards // shards_per_run)).mapInArrow(sample_runs, schema)
    )


def _split_quotas(
    quotas: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split quotas into batches of `batch_size`, yielding (counts already allocated, counts in this batch).

    Each batch is a multinomial sample proportional to the remaining quotas, and any excess over a quota is resampled.
    Batch counts vary randomly but sum exactly to the quotas.
    """
    remaining = quotas
    while remaining.any():
        counts = np.zeros_like(remaining)
        while shortfall := min(batch_size, remaining.sum()) - counts.sum():
            capacity = remaining - counts
            counts += np.minimum(
                rng.multinomial(shortfall, capacity / capacity.sum()), capacity
            )
        yield quotas - remaining, counts
        remaining = remaining - counts


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each `index` through the pseudorandom permutation of range(`size`) determined by `key`.

    Out-of-range indices are unchanged. A Feistel network permutes a range rounded up to the next power of four and is
    reapplied until the result is in range (cycle walking), so no permutation table is built.
    """
    result = index.astype(np.uint64)
    size = size.astype(np.uint64)
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(result < size)
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        high = result[pending] >> bits
        low = result[pending] & mask
        for step in range(1, _FEISTEL_STEPS + 1):
            high, low = low, high ^ (mix64(low + mix64(key[pending] + step)) & mask)
        result[pending] = high << bits | low
        pending = pending[result[pending] >= size[pending]]
    return result.astype(np.int64)


def fill_blocks(mix: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace the spans in the output of `mix_blocks` with `doc_ids` and their `texts`.

    Each word keeps its trailing whitespace. Each document is shuffled and tokenised once, however often it is sampled.
    """
    slot_cols = [name for name in mix.columns if name != "spans"]
    spans_by_doc = (
        mix.select(*slot_cols, inline("spans"))
        .groupBy("doc_id")
        .agg(
            collect_list(struct(*slot_cols, "offset", "start", "length")).alias("uses")
        )
    )
    words = regexp_extract_all("text", lit(rf"{WORD_PATTERN}\s*"), 0)

    def add_span_text(span: Column) -> Column:
        span_words = F.slice(
            "words", span["start"].cast("int") + 1, span["length"].cast("int")
        )
        return span.withField("text", array_join(span_words, ""))

    return (
        docs.select("doc_id", "text")
        .join(spans_by_doc, "doc_id")
        .select("doc_id", "uses", words.alias("words"))
        .select("doc_id", inline(transform("uses", add_span_text)))
        .select(*slot_cols, struct("offset", "doc_id", "text").alias("piece"))
        .repartition("shard", "slot")
        .groupBy(*slot_cols)
        .agg(array_distinct(sort_array(collect_list("piece"))).alias("pieces"))
        .select(
            *slot_cols,
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.text").alias("texts"),
        )
    )
