from collections import Counter
from math import comb, inf
from random import Random

import pytest

from meterline.llm import queries
from meterline.llm.binomial import lower_tail, upper_bound
from meterline.llm.quality import (
    QualityRule,
    calibrate_cutoffs,
    apply_quality_rules,
    compute_quality_metrics,
    fit_toxic_word_list,
)
from tests.llm.support import (
    replace_words,
    random_text,
    read_parquet_rows,
    table,
    with_extra_columns,
    split_words,
)

SCHEMA = "doc_id long, lang string, text string"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = Counter(tuple(words[n : n + 3]) for n in range(len(words) - 2))
    repeated = {
        n + k
        for n in range(len(words) - 2)
        if trigrams[tuple(words[n : n + 3])] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_binomial_tails_and_bounds_are_exact():
    assert lower_tail(3, 100, 0.1) == pytest.approx(
        sum(comb(100, k) * 0.1**k * 0.9 ** (100 - k) for k in range(4))
    )
    assert upper_bound(0, 59, 0.05) == pytest.approx(1 - 0.05 ** (1 / 59))
    assert upper_bound(10**6, 10**8, 0.025) == pytest.approx(
        0.01 + 1.96 * (0.01 * 0.99 / 10**8) ** 0.5, rel=1e-5
    )
    assert upper_bound(0, 0, 0.05) == 1


def test_false_rejection_rate_is_within_limit_per_stratum(spark):
    """Good and bad documents have overlapping metrics, so the false rejection limit determines the cutoffs."""
    rng = Random(5)
    rules = [
        QualityRule(
            "symbols", "n_symbols", "n_words", tuple(n / 100 for n in range(300, 0, -5))
        )
    ]
    scales = {"narrow": 1000, "wide": 2000, None: 1000, "rare": 1000}
    rows, labels = [], []
    for lang, scale in scales.items():
        for _ in range(40 if lang == "rare" else 6000):
            good = rng.random() < 0.5
            labels.append((len(rows), int(good)))
            rows.append(
                (
                    len(rows),
                    lang,
                    rng.randint(
                        *((1, scale) if good else (scale * 7 // 10, scale * 11 // 10))
                    ),
                    1000,
                    False,
                )
            )
    metrics_df = table(
        spark,
        rows,
        "doc_id long, lang string, n_symbols long, n_words long, base_failed boolean",
    )
    cutoffs = calibrate_cutoffs(
        metrics_df,
        table(spark, labels, LABEL_SCHEMA),
        rules=rules,
        max_false_rejection=0.13,
    )
    for row in cutoffs.collect():
        if row.stratum == "rare":
            assert row.cutoffs == [inf]
        else:
            assert 0 <= 1 - row.cutoffs[0] * 1000 / scales[row.stratum] <= 0.13
            assert row.bound == pytest.approx(
                upper_bound(row.n_rejected, row.n_holdout, 0.05 / 4)
            )
    assert cutoffs.count() == 4


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    texts = [
        None,
        "",
        " \n ",
        "a a a a",
        "é\N{NO-BREAK SPACE}x\x0by\n\n\nz\nz\nz \r#|",
        random_text(1, 200_000),
        random_text(2, 50),
    ]
    texts += [
        f"{random_text(3, 25)} {random_text(4, 50)} {random_text(3, 25)}",
        f"{random_text(3, 25)} {random_text(4, 49)} {random_text(3, 25)}",
    ]
    rows = [(n, None, text) for n, text in enumerate(texts)] + [
        (None, "en", texts[6]),
        (6, None, texts[6]),
    ]
    metrics_df = compute_quality_metrics(
        with_extra_columns(
            table(spark, rows, SCHEMA), "n_words", "counts", "value", "kept", "good"
        )
    )
    labels = table(
        spark,
        [(0, 1, 1), (5, None, None), (6, 1, 0), (6, 0, 1), (7, 1, None), (None, 1, 0)],
        LABEL_SCHEMA,
    )
    assert fit_toxic_word_list(metrics_df, labels) == []
    cutoffs = calibrate_cutoffs(metrics_df, labels)
    results = apply_quality_rules(metrics_df, cutoffs).collect()
    assert len(results) == len(rows)
    for row in results:
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(row.text)
        assert row.kept is not row.base_failed and (row.counts, row.value) == (
            "counts",
            "value",
        )


def test_calibration_deduplicates_labels_and_excludes_null_quality_toxic_and_conflicting_labels(
    spark,
):
    metrics_df = compute_quality_metrics(
        table(
            spark, [(n % 80, None, random_text(n % 80, 50)) for n in range(160)], SCHEMA
        )
    )
    good = [(n, 1, None) for n in range(20)]
    excluded = [
        row
        for n in range(20)
        for row in [(20 + n, None, 0), (40 + n, 1, 1), (60 + n, 1, 0), (60 + n, 0, 0)]
    ]
    clean, noisy = (
        calibrate_cutoffs(metrics_df, table(spark, rows, LABEL_SCHEMA)).first()
        for rows in (good, 2 * good + excluded)
    )
    assert 10 < clean.n_holdout == noisy.n_holdout <= 20


def test_toxic_duplicates_do_not_add_spurious_words_or_displace_minority_language_words(
    spark,
):
    # The texts and both insults are synthetic.
    insults = {"en": "blockheaded", "de": "quatschkopf"}
    duplicate_text = f"{random_text('flood', 80)} blockheaded"
    texts = [("en", duplicate_text, 1)] * 400 + [
        ("en", replace_words(duplicate_text, [n % 80], n), 1) for n in range(400)
    ]
    for lang, count in (("en", 550), ("de", 50)):
        texts += [
            (lang, f"{random_text((lang, n), 60)} {insults[lang]}", 1)
            for n in range(count)
        ]
        texts += [(lang, random_text((lang, n, "clean"), 60), 0) for n in range(count)]
    docs = table(
        spark, [(n, lang, text) for n, (lang, text, _) in enumerate(texts)], SCHEMA
    )
    labels = table(
        spark, [(n, 1, toxic) for n, (_, _, toxic) in enumerate(texts)], LABEL_SCHEMA
    )
    assert fit_toxic_word_list(docs, labels) == [b"blockheaded", b"quatschkopf"]


def test_empty_input_returns_no_rows(spark):
    metrics_df = compute_quality_metrics(table(spark, [], SCHEMA))
    assert (
        apply_quality_rules(
            metrics_df, calibrate_cutoffs(metrics_df, table(spark, [], LABEL_SCHEMA))
        ).collect()
        == []
    )


def test_query_matches_reference_counts_and_filters_low_quality_and_toxic_documents(
    spark, large_dir
):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, large_dir).collect()
    }
    for doc in read_parquet_rows(large_dir, "documents")[::10]:
        assert tuple(
            verdicts[doc["doc_id"]][name] for name in COUNT_COLUMNS
        ) == reference_counts(doc["text"])
    labelled = [
        (label, verdicts[label["doc_id"]])
        for label in read_parquet_rows(large_dir, "labels")
    ]
    outcomes = Counter(
        (label["quality"], label["toxic"], row.kept)
        for label, row in labelled
        if not row.base_failed
    )
    assert outcomes[1, 0, False] < 0.01 * outcomes[1, 0, True]
    assert outcomes[0, 0, True] < 0.05 * outcomes[0, 0, False]
    # Toxic words are language-specific, and only the majority language has enough labelled examples to learn them all.
    english_ids = {
        doc["doc_id"]
        for doc in read_parquet_rows(large_dir, "documents")
        if doc["lang"] == "en"
    }
    toxic_kept = [
        row.kept
        for label, row in labelled
        if label["toxic"] and row.doc_id in english_ids
    ]
    assert (
        sum(toxic_kept) < 0.02 * len(toxic_kept)
        and outcomes[1, 1, True] < 0.5 * outcomes[1, 1, False]
    )
