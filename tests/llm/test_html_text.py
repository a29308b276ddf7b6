"""Tests for HTML main-text extraction. The pages built here are synthetic."""

import html
import re

import numpy as np
import pytest

from meterline.llm import queries
from meterline.llm.html_blocks import FURNITURE, parse_blocks
from meterline.llm.html_text import extract_main_text
from meterline.llm.suffix_array import common_prefix_lengths, suffix_array
from tests.llm.support import (
    replace_words,
    random_text,
    read_parquet_rows,
    table,
    with_extra_columns,
)

SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize("depth", [1, 2, 8, 100])
def test_suffix_array_is_sorted_up_to_depth(depth):
    tokens = np.random.default_rng(depth).choice(3, size=400, p=[0.9, 0.05, 0.05])
    suffixes = suffix_array(tokens, depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in suffixes]
    assert sorted(suffixes) == list(range(400)) and prefixes == sorted(prefixes)
    expected_lcp = [
        max(n for n in range(min(len(a), len(b)) + 1) if a[:n] == b[:n])
        for a, b in zip([(), *prefixes], prefixes)
    ]
    assert common_prefix_lengths(tokens, suffixes, depth).tolist() == expected_lcp


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<title>t</title><script>a='</p>'</script><p>x &amp;lt; <b>y</b>z\n&#233;&nbsp; w<p>b<br>c",
            ["x &lt; yz é w", "b", "c"],
        ),
        (
            "<nav>n</nav><div>ad</div><article><header><h1>h</h1>by</header><p>a</article><footer>f",
            ["h", "a"],
        ),
        (
            '<form><div class="with-sidebar"><main><p>a</p><form>f</form><aside>s</aside></main></div></form>',
            ["a"],
        ),
        (
            '<article>a<div class="ad">b</div><div id="comments"><article>c</article></div>d</article>',
            ["a", "d"],
        ),
        (
            '</div><p hidden>h</p><p style="display: none">s<ul><li><a href=x>link</a><li>item</ul><!-- c -->',
            ["item"],
        ),
        (
            '<ARTICLE class="has-comments" title="a>b"><svg/>1 < 2<!--> &#00065;<?x?></ARTICLE>',
            ["1 < 2 A"],
        ),
    ],
)
def test_detects_boilerplate_from_markup(page, expected):
    assert [
        block.text for block in parse_blocks(page) if block.place != FURNITURE
    ] == expected


@pytest.mark.parametrize(
    "damage", ["<a ", "<!--", '<a b="', "<![", "<script>", "<p><b>"]
)
def test_parses_malformed_html_in_linear_time(damage):
    assert [
        block.text for block in parse_blocks(f"text &#{'9' * 5000};{damage * 100_000}")
    ] == ["text \ufffd"]


@pytest.mark.parametrize("shard_bytes", [3000, 1 << 20])
def test_removes_repeated_boilerplate_without_markup_hints(spark, shard_bytes):
    banner, call_to_action, rare_block, quote = (
        random_text(name, 12) for name in ("banner", "plea", "rare", "quote")
    )
    articles = [
        [random_text((n, 1), 60), random_text((n, 2), 40)] + [quote] * (n < 4)
        for n in range(30)
    ]
    articles += [
        articles[10],
        [replace_words(articles[11][0], [5], 0), articles[11][1]],
    ]

    def render_page(page_id: int, paragraphs: list[str]) -> str:
        body = "".join(
            f"<p>{paragraph}</p>" for paragraph in [*paragraphs, call_to_action]
        )
        return f"<div>{banner}</div><div>{body}</div><div>{rare_block * (page_id in (7, 21))}</div>"

    rows = [
        (n, f"http://site.org/{n}", render_page(n, paragraphs))
        for n, paragraphs in enumerate(articles)
    ]
    rows.append((99, "http://other.org/", render_page(0, articles[0])))
    result = (
        extract_main_text(table(spark, rows, SCHEMA), shard_bytes=shard_bytes)
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in result] == [
        "\n".join(lines)
        for lines in [*articles, [banner, *articles[0], call_to_action]]
    ]
    assert not any(row.n_marked_blocks for row in result)


def test_handles_edge_cases_and_column_name_collisions(spark):
    long_text = random_text("long", 200_000)
    rows = [
        (None, "x", "<p>no id"),
        (1, None, None),
        (2, "http://a.org/", ""),
        (3, "http://b.org/", "\N{GRINNING FACE}"),
    ]
    rows += [
        (4, "http://c.org/", "<div>" * 5000 + long_text),
        *[(5, "http://d.org/", f"<p>{random_text(5, 30)}")] * 6,
    ]
    result = extract_main_text(
        with_extra_columns(table(spark, rows, SCHEMA), "host", "shard", "text")
    ).orderBy("page_id")
    expected = [
        "no id",
        "",
        "",
        "\N{GRINNING FACE}",
        long_text,
        *[random_text(5, 30)] * 6,
    ]
    assert [row[:4] for row in result.collect()] == [
        (*row[:2], text, len(text)) for row, text in zip(rows, expected)
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], SCHEMA)).collect() == []


def test_query_extracts_articles_and_reuses_shuffle(spark, sample_dir):
    expected = {}
    for page in read_parquet_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected[page["page_id"]] = "\n".join(filter(None, blocks))
    result = queries.page_main_texts(spark, sample_dir)
    assert {row.page_id: row.text for row in result.collect()} == expected
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()
