from collections import Counter

import pytest

import corpus_pipeline
from meterline.sources.scratch import materialise
from meterline.sources.tables import read_table
from tests.llm.support import (
    replace_words,
    random_text,
    table,
    with_extra_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA_COLUMNS = (
    "kept",
    "n_words",
    "n_dropped_lines",
    "contaminated",
    "other_columns",
    "size",
)
FOOTER = "all rights reserved by the site"
BENCHMARK_ITEM = random_text("item", 30)


def write_folder(spark, data_dir, texts: dict, labels: dict) -> str:
    rows = [
        (doc_id, text, "en", ["a", None][doc_id % 2], len(text or ""))
        for doc_id, text in texts.items()
    ]
    with_extra_columns(
        table(spark, rows + rows[:1], SCHEMA), *EXTRA_COLUMNS
    ).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels.items(), "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    clean = {n: random_text(n, 200) for n in range(120)} | {
        120: random_text("long", 50_000)
    }
    low_quality = {
        200 + n: random_text(("junk", n), 80).replace(" ", " | ") for n in range(30)
    } | {230: "short", 231: None, 232: ""}
    duplicates = {300: clean[3], 301: replace_words(clean[4], [100], 0)}
    contaminated = {
        400: f"{random_text('leak', 100)} {replace_words(BENCHMARK_ITEM, [7, 20], 0)}"
    }
    texts = (
        {n: text + f"\n{FOOTER}" * (n % 3 == 0) for n, text in clean.items()}
        | low_quality
        | duplicates
        | contaminated
    )
    data_dir = write_folder(
        spark, tmp_path, texts, dict.fromkeys(clean, 1) | dict.fromkeys(low_quality, 0)
    )

    docs, expected_ids = read_table(spark, data_dir, "documents"), set(texts)
    for (_, stage), removed in zip(
        corpus_pipeline.STAGES, [low_quality, {}, duplicates, contaminated]
    ):
        docs, input_dtypes = materialise(stage(spark, docs, data_dir)), docs.dtypes
        expected_ids -= set(removed)
        assert (
            docs.dtypes == input_dtypes
            and {row.doc_id for row in docs.collect()} == expected_ids
        )
    rows = docs.orderBy("doc_id").collect()
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in clean.values()
    ]
    assert all(row[name] == name for row in rows for name in EXTRA_COLUMNS)

    words_per_doc = Counter()
    for block in corpus_pipeline.mix_sources(spark, docs, data_dir).collect():
        for doc_id, text in zip(block.doc_ids, block.texts):
            assert text in clean[doc_id]
            words_per_doc[doc_id] += len(split_words(text))
    assert words_per_doc.total() == pytest.approx(1.5 * (120 * 200 + 50_000), abs=1)


def test_heavily_duplicated_document_is_kept_once_and_unchanged(spark, tmp_path):
    original = "\n".join(random_text(("copied", n), 50) for n in range(3))
    clean = {n: random_text(n, 100) for n in range(80)} | {80: original}
    duplicates = {100 + n: original for n in range(60)} | {
        200 + n: replace_words(original, [3 * n], n) for n in range(40)
    }
    data_dir = write_folder(spark, tmp_path, clean | duplicates, {})
    docs = materialise(
        corpus_pipeline.drop_boilerplate(
            spark, read_table(spark, data_dir, "documents"), data_dir
        )
    )
    deduplicated = corpus_pipeline.drop_near_duplicates(spark, docs, data_dir).collect()
    assert sorted((row.doc_id, row.text) for row in deduplicated) == sorted(
        clean.items()
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_folder(spark, tmp_path, {}, {})).collect()
        == []
    )
