from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, format_string

from meterline.llm import mixing, queries
from tests.llm.support import (
    random_text,
    read_parquet_rows,
    table,
    with_extra_columns,
    split_words,
)

SCHEMA = "doc_id long, source string, text string"
SHARE_SCHEMA = "source string, rank long, size long, target double"


def test_excess_from_capped_sources_is_redistributed_by_weight(spark):
    sizes = {
        "small": 10,
        "medium": 100,
        "large": 1000,
        "larger": 2000,
        "unweighted": 50,
        "wordless": 0,
    }
    weights = {"small": 3, "medium": 1, "large": 2, "larger": 1, "wordless": 1}
    rows = [(source, size, weights.get(source)) for source, size in sizes.items()]
    shares = mixing.capped_shares(
        table(spark, rows, "source string, size long, weight long"),
        total=1120,
        max_epochs=2,
    )
    targets = list(map(dict(shares.select("source", "target").collect()).get, sizes))
    assert targets == [20, 200, 600, 300, 0, 0]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000])
def test_permutation_is_bijective_and_preserves_out_of_range_index(size):
    index = np.arange(size + 1)
    first, second = (
        mixing.permute(index, np.full(size + 1, size), np.full(size + 1, k, np.uint64))
        for k in (1, 2)
    )
    assert sorted(first) == list(index) and first[-1] == size
    assert size < 16 or list(first) not in (list(second), list(index))


def test_shards_are_full_and_have_multinomial_variance(spark):
    shares = table(
        spark, [("a", 0, 30_000, 30_000.0), ("b", 1, 5_000, 10_000.0)], SHARE_SCHEMA
    )
    slots = mixing.sample_slots(
        shares, block_words=1, shard_blocks=200, seed=3
    ).toPandas()
    assert sorted(zip(slots["shard"], slots["slot"])) == [
        (shard, slot) for shard in range(200) for slot in range(200)
    ]
    assert not slots.duplicated(["source", "epoch", "block"]).any()
    source_b_counts = slots[slots["source"] == "b"].groupby("shard").size()
    assert source_b_counts.sum() == 10_000
    assert source_b_counts.std() == pytest.approx((200 * 0.25 * 0.75) ** 0.5, rel=0.4)


def test_block_texts_match_spans_for_edge_case_rows(spark):
    rows = [
        (n, ["a", "a", "b", None][n % 4], random_text(n, n * 3).replace(" ", "\n", 1))
        for n in range(40)
    ]
    rows += [
        (40, "b", random_text(40, 30_000)),
        (41, "b", None),
        (42, "wordless", " \n"),
        rows[5],
        (None, "a", "no id"),
    ]
    docs = with_extra_columns(
        table(spark, rows, SCHEMA), "size", "spans", "end", "block", "words"
    )
    sizes = mixing.document_sizes(docs)
    shares_df = queries.standard_shares(sizes)
    shares = shares_df.orderBy("rank").collect()
    assert [share.source for share in shares] == ["a", "b", "wordless", None]
    mix = mixing.mix_blocks(sizes, shares_df, block_words=32, shard_blocks=50)
    blocks = {(block.shard, block.slot): block for block in mix.collect()}
    words = {doc_id: split_words(text) for doc_id, _, text in rows}

    filled_blocks = mixing.fill_blocks(mix, docs).collect()
    words_per_source = Counter()
    usage_counts = Counter()
    assert len(filled_blocks) == len(blocks)
    for block in filled_blocks:
        spans = blocks[block.shard, block.slot].spans
        assert [split_words(text) for text in block.texts] == [
            words[s.doc_id][s.start : s.start + s.length] for s in spans
        ]
        assert sum(span.length for span in spans) == block.n_words
        words_per_source[block.source] += block.n_words
        usage_counts.update(
            (s.doc_id, position)
            for s in spans
            for position in range(s.start, s.start + s.length)
        )
    assert [words_per_source[share.source] for share in shares] == [
        round(share.target) for share in shares
    ]
    assert max(usage_counts.values()) == 2
    assert sum(block.n_words < 32 for block in filled_blocks) <= 3 * len(shares)

    repartitioned_mix = mixing.mix_blocks(
        sizes.repartition(5), shares_df, block_words=32, shard_blocks=50
    ).collect()
    assert {(block.shard, block.slot): block for block in repartitioned_mix} == blocks


def test_empty_input_returns_empty_mix(spark):
    docs = table(spark, [], SCHEMA)
    sizes = mixing.document_sizes(docs)
    assert (
        mixing.fill_blocks(
            mixing.mix_blocks(sizes, queries.standard_shares(sizes)), docs
        ).collect()
        == []
    )


def test_mix_meets_targets_with_high_source_cardinality(spark):
    source_ids = np.arange(100_001)
    source_name = format_string("host%06d", "id")
    n_words = col("id") % 50 + 1
    sizes = spark.range(len(source_ids)).select(
        col("id").alias("doc_id"), source_name.alias("source"), n_words.alias("size")
    )
    shares = queries.standard_shares(sizes)
    targets = shares.orderBy("source").toPandas()["target"].to_numpy()
    caps = 2 * (source_ids % 50 + 1)
    weights = np.array([3, 1, 2])[source_ids % 3]
    assert targets.sum() == pytest.approx(0.75 * caps.sum())
    assert np.allclose(targets, np.minimum(caps, (targets / weights).max() * weights))

    mix = mixing.mix_blocks(sizes, shares, block_words=32).drop("spans").toPandas()
    assert np.array_equal(mix.groupby("source")["n_words"].sum(), targets.round())
    assert np.array_equal(
        np.sort(mix["shard"] * 4096 + mix["slot"]), np.arange(len(mix))
    )
    assert not mix.duplicated(["source", "epoch", "block"]).any()
    assert (
        mix.sort_values(["shard", "epoch"]).groupby("source")["epoch"].diff().min() == 0
    )


def test_standard_mix_meets_all_targets(spark, sample_dir):
    docs = {doc["doc_id"]: doc for doc in read_parquet_rows(sample_dir, "documents")}
    rows_by_source = defaultdict(list)
    for row in queries.source_mix_usage(spark, sample_dir).collect():
        assert (
            row.size == len(split_words(docs.pop(row.doc_id)["text"]))
            and row.taken <= 2 * row.size
        )
        rows_by_source[row.source].append(row)
    assert not docs
    for rows in rows_by_source.values():
        assert sum(row.size for row in rows) == rows[0].source_size
        assert sum(row.taken for row in rows) == round(rows[0].target)
    first_rows = [rows[0] for rows in rows_by_source.values()]
    assert sum(row.target for row in first_rows) == pytest.approx(
        1.5 * sum(row.source_size for row in first_rows)
    )
