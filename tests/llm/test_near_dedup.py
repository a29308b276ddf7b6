from fractions import Fraction
from random import Random

import numpy as np
import pytest

from meterline.llm import queries, sql
from meterline.llm.near_dedup import deduplicate_by_component, near_duplicate_components
from meterline.llm.sketches import BottomKSketch
from tests.llm.support import (
    run_sql,
    replace_words,
    random_text,
    shingle_set,
    similar_components,
    table,
    with_extra_columns,
)


def assert_matches_brute_force(spark, texts: list[str], **settings) -> dict:
    shingles = {
        doc_id: shingle_set(text, settings["shingle_words"])
        for doc_id, text in enumerate(texts)
    }
    components = similar_components(shingles)
    expected = [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]
    assert (
        sorted(
            near_duplicate_components(
                table(spark, enumerate(texts)), **settings
            ).collect()
        )
        == expected
    )
    return components


def test_links_pairs_at_threshold_but_not_below_across_document_sizes(spark):
    texts = []
    for scale in [*range(1, 40), 200, 1000]:
        at, below = (
            random_text((scale, 1), 5 * scale).split(),
            random_text((scale, 2), 5 * scale + 1).split(),
        )
        texts += [
            " ".join(words) for words in (at, at[scale:], below, below[scale + 1 :])
        ]
    components = assert_matches_brute_force(spark, texts, shingle_words=1)
    assert (components[1], components[3]) == (0, 3)


def test_components_are_preserved_when_groups_span_multiple_blocks(spark):
    """Cover a large near-duplicate cluster, transitive edit chains from it, and texts sharing only a passage with it."""
    rng, base = Random(6), random_text("base", 120)
    texts = [
        replace_words(base, rng.sample(range(120), rng.choice([1, 2, 4, 8, 14, 22])), n)
        for n in range(150)
    ]
    for n in range(60):
        texts.append(
            replace_words(
                rng.choice(texts[-25:]), rng.sample(range(120), 6), ("chain", n)
            )
        )
    passage = " ".join(base.split()[:80])
    overlapping = [f"{passage} {random_text(n, 20 + n)}" for n in range(50)]
    texts += [
        *overlapping,
        *(replace_words(text, [85, 95], "twin") for text in overlapping[::5]),
        *[base] * 40,
    ]
    rng.shuffle(texts)
    components = assert_matches_brute_force(
        spark, texts, shingle_words=2, block_members=24
    )
    assert 50 < len(set(components.values())) < 200


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = random_text("long", 100_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two words"),
        (6, "two\tWORDS "),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (9, long_text),
        (-1, replace_words(long_text, range(0, 100_000, 100), 0)),
        (5, "Two words"),
        (None, "two words"),
    ]
    docs = with_extra_columns(
        table(spark, rows), "id", "first", "kept", "wanted", "group"
    )
    components = near_duplicate_components(docs)
    assert components.orderBy("doc_id").collect() == [
        (None, 1, None, True),
        (-1, 99_996, -1, True),
        *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, 4)),
        *[(5, 1, 5, True)] * 2,
        (6, 1, 5, False),
        (7, 1, 7, True),
        (8, 1, 8, True),
        (9, 99_996, -1, False),
    ]
    deduped_df = deduplicate_by_component(docs, components)
    assert deduped_df.columns == docs.columns
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        -1,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert near_duplicate_components(table(spark, [])).collect() == []
    with pytest.raises(ValueError):
        near_duplicate_components(table(spark, []), threshold=80)


def test_sketch_filter_uses_bottom_k_of_union():
    rng = np.random.default_rng(7)
    scheme = BottomKSketch(Fraction(4, 5), size=16)
    sets = [
        np.unique(rng.integers(40, size=rng.integers(1, 60)).astype(np.uint64))
        for _ in range(60)
    ]
    matches = scheme.close([scheme.sketch(values) for values in sets])
    for index, left in enumerate(sets):
        unions = [np.union1d(left, right)[:16] for right in sets]
        expected = [
            5 * len({*union} & {*left} & {*right}) >= 2 * len(union)
            for union, right in zip(unions, sets)
        ]
        assert matches(index, np.arange(60)).tolist() == expected


def test_query_matches_reference_sql(spark, sample_dir):
    rows = queries.near_duplicates_by_word_pairs(spark, sample_dir).collect()
    assert sorted(rows) == sorted(
        run_sql(sample_dir, sql.NEAR_DUPLICATES_BY_WORD_PAIRS)
    )
