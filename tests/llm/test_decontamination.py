import re
from itertools import combinations
from random import Random

import pytest

from meterline.llm import queries
from meterline.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    flag_contaminated,
    without_contaminated,
)
from tests.llm.support import (
    replace_words,
    random_text,
    collect_without_python_udfs,
    read_parquet_rows,
    table,
    with_extra_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def test_matches_two_substitutions_at_any_position_but_not_three(spark):
    item = random_text("item", 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (n, f"{random_text(n, n % 3)} {replace_words(item, positions, n)}")
        for n, positions in enumerate(substitutions)
    ]
    overlaps = find_benchmark_overlaps(
        table(spark, rows), table(spark, [(7, item)], ITEM_SCHEMA)
    )
    assert sorted(overlaps.collect()) == [
        (n, 7, n % 3, 0, 13)
        for n, positions in enumerate(substitutions)
        if len(positions) == 2
    ]


@pytest.mark.parametrize("seeds_per_pass", [100, 1_000_000])
def test_overlaps_match_brute_force_reference(spark, seeds_per_pass):
    rng = Random(4)
    items, docs = (
        [rng.choices("ab", k=rng.randint(13, 30)) for _ in range(count)]
        for count in (5, 30)
    )
    expected = []
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            for offset in range(-len(item), len(doc)):
                candidate_starts = range(
                    max(offset, 0), min(len(doc), len(item) + offset) - 12
                )
                starts = [
                    s
                    for s in candidate_starts
                    if sum(doc[s + k] != item[s - offset + k] for k in range(13)) <= 2
                ]
                if starts:
                    expected.append(
                        (
                            doc_id,
                            item_id,
                            starts[0],
                            starts[0] - offset,
                            starts[-1] + 13 - starts[0],
                        )
                    )
    docs = table(spark, enumerate(map(" ".join, docs)))
    items = table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    assert sorted(
        find_benchmark_overlaps(docs, items, seeds_per_pass=seeds_per_pass).collect()
    ) == sorted(expected)
    assert len(expected) > 20


def test_handles_short_items_edge_cases_and_column_name_collisions(spark):
    short_item = random_text("short", 9)
    tiny_item = random_text("tiny", 7)
    regular_item = random_text("usual", 30)
    items = table(
        spark,
        [
            (1, short_item),
            (2, tiny_item),
            (3, regular_item),
            (3, regular_item),
            (4, None),
            (None, ""),
        ],
        ITEM_SCHEMA,
    )
    rows = [
        (1, f"so {short_item}"),
        (2, replace_words(short_item, [8], 0)),
        (3, tiny_item),
        (4, None),
        (5, ""),
        (None, regular_item),
    ]
    rows += 2 * [
        (
            6,
            random_text("long", 60_000)
            + "\n"
            + regular_item.upper().replace(" ", ", "),
        )
    ]
    docs = with_extra_columns(
        table(spark, rows), "tokens", "seed", "value", "leaked_id", "contaminated"
    )
    overlaps = find_benchmark_overlaps(docs, items)
    flagged = flag_contaminated(docs, overlaps).orderBy("doc_id").collect()
    assert [row.n_overlap_tokens for row in flagged] == [30, 9, 0, 0, 0, 0, 30, 30]
    assert all(
        row.value == "value" and row.contaminated == (row.n_overlaps == 1)
        for row in flagged
    )
    assert (
        without_contaminated(docs, overlaps).collect()
        == docs.filter("doc_id BETWEEN 2 AND 5").collect()
    )


def test_empty_input_returns_no_overlaps(spark):
    rows = [(1, random_text(1, 20))]
    assert (
        find_benchmark_overlaps(
            table(spark, []), table(spark, rows, ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_benchmark_overlaps(
            table(spark, rows), table(spark, [], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("1111111",))


def test_query_flags_all_exact_matches_without_python_udfs(spark, sample_dir):
    def normalise(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalise(item["text"]) for item in read_parquet_rows(sample_dir, "benchmark")
    ]
    texts = {
        doc["doc_id"]: normalise(doc["text"])
        for doc in read_parquet_rows(sample_dir, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = collect_without_python_udfs(
        lambda: queries.benchmark_contamination(spark, sample_dir)
    )
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert (
        len(rows) == len(texts)
        and exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 1.5 * len(exact_match_ids)
    )
