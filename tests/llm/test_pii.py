"""All addresses, numbers and keys in these tests are synthetic."""

import re
from dataclasses import astuple, replace
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from meterline.llm import queries
from meterline.llm.bilstm_crf import ViterbiDecoder, Weights, compute_gradients
from meterline.llm.pii import detect_pii, redact_spans, train_pii_tagger
from meterline.llm.pii_examples import generate_labelled_examples
from meterline.llm.pii_patterns import BASE_KINDS, passes_luhn, find_pattern_spans
from meterline.sources.tables import read_table
from tests.llm.support import read_parquet_rows, table, with_extra_columns


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def get_digits(match):
        return re.findall("[0-9]", match)

    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": bool,
        r"[0-9]+(\.[0-9]+){3}": lambda match: max(map(int, match.split("."))) <= 255,
        r"[0-9]([ -]?[0-9])+": lambda match: 13 <= len(get_digits(match)) <= 19
        and passes_luhn(get_digits(match)),
        r"\+[0-9][ ().0-9-]+[0-9]": lambda match: 9 <= len(get_digits(match)) <= 15,
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(BASE_KINDS, validators.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return train_pii_tagger(read_table(spark, sample_dir, "documents"))


def test_linear_time_patterns_match_reference_regexes():
    rng = Random(10)
    parts = [
        "1",
        "0025",
        "256",
        "4111",
        "4111111111111111",
        ".",
        ".",
        ".1",
        " ",
        "-",
        "+",
        "+1",
        "(",
        "@",
        "a",
        "b.c",
        "é",
    ]
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(20_000)]
    assert [find_pattern_spans(text) for text in texts] == [
        reference_spans(text) for text in texts
    ]
    assert {span.kind for text in texts for span in find_pattern_spans(text)} == set(
        BASE_KINDS
    )
    assert passes_luhn(list("79927398713")) and not passes_luhn(list("79927398710"))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(11)
    weights = Weights.initial(rng.normal(size=(3, 5)), 4, 3, rng)
    weights.emission *= 10
    weights.transitions += rng.normal(size=(3, 3))
    codes = rng.integers(5, size=(7, 2))
    tags = rng.integers(3, size=(7, 2))
    for name, gradient in zip(
        vars(weights), astuple(compute_gradients(weights, codes, tags)[1])
    ):
        step = (0.003 * np.sign(rng.normal(size=gradient.shape))).astype(np.float32)
        loss_plus, loss_minus = (
            compute_gradients(
                replace(weights, **{name: vars(weights)[name] + s}), codes, tags
            )[0]
            for s in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02, abs=2e-5
        )


def test_viterbi_on_candidate_segments_matches_exhaustive_search():
    rng = np.random.default_rng(12)
    paths = np.array([(0, *path, 0) for path in product(range(3), repeat=7)])
    for _ in range(200):
        transitions = rng.normal(size=(3, 3))
        scores = rng.normal(size=(7, 3)) * 3 + [3, 0, 0]
        totals = scores[np.arange(7), paths[:, 1:-1]].sum(axis=1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        decoder = ViterbiDecoder(transitions)
        decoded = np.zeros(7, int)
        for start, end in decoder.open_stretches(decoder.gains(scores)):
            decoded[start:end] = decoder.best_path(scores[start:end])
        assert decoded.tolist() == paths[totals.argmax(), 1:-1].tolist()


def test_tagger_detects_held_out_spans(tagger, large_dir):
    excerpts = [
        doc["text"][:60] for doc in read_parquet_rows(large_dir, "documents")[-2000:]
    ]
    examples = generate_labelled_examples(excerpts, count=2000, seed=99)
    tagged = tagger.tag([f"{text} and so on" for text, _ in examples])
    expected = {
        (n, i)
        for n, (_, spans) in enumerate(examples)
        for span in spans
        for i in range(span.start, span.end)
    }
    detected = {
        (n, i)
        for n, spans in enumerate(tagged)
        for span in spans
        for i in range(span.start, span.end)
    }
    assert len(expected & detected) > 0.97 * max(len(expected), len(detected))
    assert (
        np.mean(
            [
                spans == predicted
                for (_, spans), predicted in zip(examples, tagged)
                if spans
            ]
        )
        > 0.85
    )


def test_tagger_detects_spans_across_window_boundaries(tagger):
    phone = "(212) 555-0187"
    filler = "the words of it are " * 60
    offsets = range(420, 520)
    texts = [f"{filler[-offset:]}{phone} {filler}" for offset in offsets]
    assert tagger.tag(texts) == [
        [("phone", offset, offset + len(phone))] for offset in offsets
    ]


def test_detects_and_redacts_pii_in_edge_case_rows(spark, tagger):
    filler = "the words of it are " * 30_000
    cases = [
        (None, None),
        ("", ""),
        (
            "é\N{GRINNING FACE} mail a.b@example.org or 10.0.0.1.",
            "é\N{GRINNING FACE} mail <email> or <ip>.",
        ),
        ("from root@10.0.0.1 on", "from <email> on"),
        *[(f"{filler}at 212-555-0187 now", f"{filler}at <phone> now")] * 2,
    ]
    docs = with_extra_columns(
        table(spark, [(None, text) for text, _ in cases]), "spans"
    )
    result = detect_pii(docs, tagger).select(
        "text", redact_spans(col("text"), col("spans"))
    )
    assert result.collect() == cases


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    assert (
        detect_pii(
            empty_df, train_pii_tagger(empty_df, max_excerpts=50, steps=2)
        ).collect()
        == []
    )


def test_query_preserves_pattern_spans_and_detects_secrets_with_few_false_positives(
    spark, sample_dir
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_parquet_rows(sample_dir, "documents")
    }
    secrets_found, false_positives = [], []
    for row in queries.personal_data_spans(spark, sample_dir).collect():
        text = texts.pop(row.doc_id)
        base = [f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)]
        assert row.base_sha256 == sha256(",".join(base).encode()).hexdigest() and set(
            base
        ) <= set(row.spans.split(","))
        assert [row[f"n_{kind}"] for kind in BASE_KINDS] == [
            sum(s.startswith(kind) for s in base) for kind in BASE_KINDS
        ]
        if re.search(r'"[0-9a-f]{40}"', text):
            secrets_found.append("secret" in row.spans)
        if not re.search(r"[0-9]{2}|@", text):
            false_positives.append(row.spans != "")
    assert (
        not texts and np.mean(secrets_found) > 0.9 and np.mean(false_positives) < 0.005
    )
