from fractions import Fraction
from random import Random

import pytest

from meterline.llm import queries
from meterline.llm.passages import find_repeated_passages
from meterline.llm.sketches import Bands
from meterline.llm.substring_dedup import cluster_paragraphs, remove_duplicate_spans
from tests.llm.support import (
    replace_words,
    random_text,
    shingle_set,
    similar_components,
    read_parquet_rows,
    table,
    with_extra_columns,
    split_words,
)


def duplicate_word_positions(
    texts: dict[int, str], window_size: int
) -> set[tuple[int, int]]:
    """Return (doc_id, word index) pairs covered by a window that also occurs in a document with a lower ID."""
    first_doc_ids, covered = {}, set()
    for doc_id in sorted(texts):
        words = texts[doc_id].encode().lower().split()
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_ids.setdefault(
                    hash(tuple(words[start : start + window_size])), doc_id
                )
                < doc_id
            ):
                covered.update(
                    (doc_id, pos) for pos in range(start, start + window_size)
                )
    return covered


def test_lsh_bands_are_tuned_to_target_recall():
    bands = Bands.tuned(Fraction(4, 5), 0.999, 64)
    assert (bands.rows, bands.bands) == (4, 14)
    assert 1 - (1 - 0.8**4) ** 13 < 0.999 <= 1 - (1 - 0.8**4) ** 14
    with pytest.raises(ValueError):
        Bands.tuned(Fraction(4, 5), 0.999, 2)


def test_paragraph_clusters_match_brute_force(spark):
    rng = Random(8)
    paragraphs = [random_text(n, 100) for n in range(4)]
    for n in range(200):
        paragraphs.append(
            replace_words(
                rng.choice(paragraphs), rng.sample(range(100), rng.randint(0, 3)), n
            )
        )
    rng.shuffle(paragraphs)
    rows = [
        (n, f"{paragraphs[2 * n]}\ntoo short\n{paragraphs[2 * n + 1]}")
        for n in range(102)
    ]
    expected = similar_components(
        {
            (n // 2, n % 2 * 102): shingle_set(text, 5)
            for n, text in enumerate(paragraphs)
        }
    )
    clusters = cluster_paragraphs(table(spark, rows), block_members=16).collect()
    assert {(row.doc_id, row.start): row.first for row in clusters} == expected


def test_repeated_passages_cover_exactly_the_windows_seen_in_earlier_documents(spark):
    rng = Random(9)
    texts = {n: " ".join(rng.choices("ab", k=rng.randint(0, 90))) for n in range(40)}
    spans = find_repeated_passages(table(spark, texts.items()), min_words=12).collect()
    assert {
        (row.doc_id, pos) for row in spans for pos in range(row.start, row.end)
    } == duplicate_word_positions(texts, 12)


def test_removes_duplicate_spans_from_edge_case_rows_and_keeps_first_occurrence(spark):
    paragraph = random_text("paragraph", 40)
    passage = random_text("passage", 50)
    long_text = random_text("long", 80_000)
    truncated_passage = passage.rpartition(" ")[0]
    rows = [
        (1, f"{paragraph}\n{random_text(1, 90)} {passage} {random_text(2, 90)}"),
        (2, f" intro é\n{replace_words(paragraph, [0], 0)}\nend\n"),
        (3, f"{long_text} {passage.upper()} tail"),
        (4, f"{random_text(3, 90)} {truncated_passage} {random_text(4, 90)}"),
        (5, paragraph),
        (5, paragraph),
        (6, None),
        (7, ""),
        (None, paragraph),
    ]
    docs = with_extra_columns(
        table(spark, rows), "start", "result", "value", "n_removed_words"
    )
    result = remove_duplicate_spans(docs).orderBy("doc_id").collect()
    assert [(row.text, row.removed_spans, row.n_removed_words) for row in result] == [
        (paragraph, "", 0),
        (rows[0][1], "", 0),
        (" intro é\nend\n", "2:42", 40),
        (f"{long_text} tail", "80000:80050", 50),
        (rows[3][1], "", 0),
        ("", "0:40", 40),
        ("", "0:40", 40),
        (None, "", 0),
        ("", "", 0),
    ]
    assert {(row.start, row.result, row.value) for row in result} == {
        ("start", "result", "value")
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(table(spark, [])).collect() == []


def test_query_removes_all_long_duplicates_and_reports_exact_spans(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_parquet_rows(sample_dir, "documents")
    }
    removed = set()
    for row in queries.documents_without_repeats(spark, sample_dir).collect():
        positions = {
            pos
            for span in row.removed_spans.split(",")
            if span
            for pos in range(*map(int, span.split(":")))
        }
        assert split_words(row.text) == [
            word
            for n, word in enumerate(split_words(texts[row.doc_id]))
            if n not in positions
        ]
        removed.update((row.doc_id, pos) for pos in positions)
    assert duplicate_word_positions(texts, 50) <= removed
    assert len({doc_id for doc_id, _ in removed}) < 0.2 * len(texts)
