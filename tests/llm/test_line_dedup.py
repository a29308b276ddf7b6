from pyspark.sql.functions import col

from meterline.llm import queries, sql
from meterline.llm.line_dedup import drop_boilerplate_lines
from meterline.llm.url_filter import url_host
from tests.llm.support import (
    run_sql,
    replace_words,
    random_text,
    collect_without_python_udfs,
    table,
    with_extra_columns,
)

SCHEMA = "doc_id long, source string, text string"


def test_drops_line_only_on_sites_where_it_exceeds_max_ratio(spark):
    above_threshold = [
        (n, f"http://small.org/{n}", f"own {n}" + "\nmenu" * (n < 3)) for n in range(4)
    ]
    at_threshold = [
        (10 + n, f"http://large.org/{n}", f"own {n}" + "\nmenu\nmenu" * (n < 3))
        for n in range(6)
    ]
    docs = table(
        spark, above_threshold + at_threshold, "doc_id long, url string, text string"
    )
    result = drop_boilerplate_lines(
        docs, site=url_host(col("url")), max_ratio=0.5, min_pages=2
    )
    expected = [f"own {n}" for n in range(4)] + [text for _, _, text in at_threshold]
    assert [row.text for row in result.orderBy("doc_id").collect()] == expected


def test_handles_edge_cases_and_column_name_collisions(spark):
    long_text = "\n".join(f"line {n}" for n in range(50_000))
    rows = [
        (1, None, " menu\r\n\nbody\nmenu"),
        (2, None, "menu"),
        (2, None, "menu"),
        (None, None, "menu\n\nno id"),
    ]
    rows += [
        (3, None, None),
        (4, None, ""),
        (5, "other", "menu"),
        (6, None, f"menu\n{long_text}"),
    ]
    docs = with_extra_columns(
        table(spark, rows, SCHEMA),
        "key",
        "value",
        "boilerplate",
        "lines",
        "n_dropped_lines",
    )
    result = drop_boilerplate_lines(docs, max_ratio=0.2, min_pages=2).orderBy("doc_id")
    assert result.columns == docs.columns
    rows = result.collect()
    assert [row.text for row in rows] == [
        "\nno id",
        "\nbody",
        "",
        "",
        None,
        "",
        "menu",
        long_text,
    ]
    assert [row.n_dropped_lines for row in rows] == [1, 2, 1, 1, 0, 0, 0, 1]
    assert {(row.key, row.value, row.boilerplate) for row in rows} == {
        ("key", "value", "boilerplate")
    }


def test_duplicate_documents_do_not_distort_boilerplate_detection(spark):
    body = f"{random_text('first', 40)}\n{random_text('second', 40)}"
    duplicates = (
        [body] * 2000
        + [replace_words(body, [n], n) for n in range(30)]
        + ["a short\nnotice"] * 50
    )
    expected = duplicates + [random_text(n, 60) for n in range(6)]
    texts = [
        f"{text}\nfooter" + "\nmenu" * (n >= len(duplicates))
        for n, text in enumerate(expected)
    ]
    result = drop_boilerplate_lines(
        table(spark, [(n, "a", text) for n, text in enumerate(texts)], SCHEMA)
    )
    assert [row.text for row in result.orderBy("doc_id").collect()] == expected


def test_preserves_frequently_quoted_document(spark):
    quoted = random_text("quoted", 50)
    unique_texts = [random_text(n, 60) for n in range(6)]
    texts = [quoted] + [f"{text}\n{quoted}" for text in unique_texts]
    result = drop_boilerplate_lines(
        table(spark, [(n, "a", text) for n, text in enumerate(texts)], SCHEMA)
    )
    assert [row[2:] for row in result.orderBy("doc_id").collect()] == [(quoted, 0)] + [
        (text, 1) for text in unique_texts
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate_lines(table(spark, [], SCHEMA)).collect() == []


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    rows = collect_without_python_udfs(
        lambda: queries.documents_without_boilerplate(spark, sample_dir)
    )
    assert sorted(map(tuple, rows)) == sorted(
        run_sql(sample_dir, sql.DOCUMENTS_WITHOUT_BOILERPLATE)
    )
    assert any(row.n_dropped_lines for row in rows)
