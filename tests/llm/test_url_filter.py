import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm import queries
from meterline.llm.url_filter import (
    ALLOW,
    BLOCK,
    BLOCKLIST_RULES,
    GlobAutomaton,
    apply_url_rules,
    build_site_rules,
)
from tests.llm.support import read_parquet_rows, table, with_extra_columns

WILDCARD_TO_REGEX = {"**": ".*", "*": "[^/?]*", "?": "[^/?]"}
GLOBS = st.lists(
    st.sampled_from(["a", "b", "é", "/", "*", "**", "?", r"\?", r"\*"]), max_size=7
).map("".join)


def matches_glob(glob: str, text: str) -> bool:
    pattern = "".join(
        WILDCARD_TO_REGEX.get(token) or re.escape(token[-1])
        for token in re.findall(r"\\.|\*\*|.", glob)
    )
    return re.fullmatch(pattern, text) is not None


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(GLOBS, max_size=40),
    st.lists(st.text("abé/?*c\N{GRINNING FACE}", max_size=7), max_size=20),
)
def test_glob_automaton_matches_reference_regexes(globs, texts):
    expected = [
        next(
            (n for n, glob in enumerate(globs) if matches_glob(glob, text)), len(globs)
        )
        for text in texts
    ]
    assert GlobAutomaton(globs).first_matches(texts).tolist() == expected


def test_glob_state_can_span_multiple_machine_words():
    texts = ["a" * 150 + "-b", "a" * 149 + "-b", "host1999.org/x"]
    globs = ["a" * 150 + "*b", *(f"host{n}.org/**" for n in range(1, 2000))]
    assert GlobAutomaton(globs).first_matches(texts).tolist() == [0, 2000, 1999]


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    cases = [
        (
            "https://EXAMPLE.org/es/x?a#b",
            "example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://a.b.example.org/en/15",
            "a.b.example.org",
            "/en/15",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://example.org", "example.org", "", None, ALLOW),
        ("http://É.net?x.com/de/", "É.net", "", None, ALLOW),
        (
            "http://a.net/x.com/de/://b.org/",
            "a.net",
            "/x.com/de/://b.org/",
            None,
            ALLOW,
        ),
        ("x://com/de/" + "y" * 20_000, "com", "/de/" + "y" * 20_000, "com/de/", BLOCK),
        ("http://a.net/login?next=1", "a.net", "/login", "account page", BLOCK),
        ("example.org/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages = with_extra_columns(
        table(spark, [case[:1] for case in cases], "url string"), "host", "outcome"
    )
    result_df = apply_url_rules(pages, [*queries.SITE_RULES, *BLOCKLIST_RULES])
    assert result_df.select(
        "url", "host", "path", "rule", "verdict", "outcome"
    ).collect() == [(*c, "outcome") for c in cases]


def test_handles_empty_input_and_empty_or_invalid_rules(spark):
    assert (
        apply_url_rules(table(spark, [], "url string"), queries.SITE_RULES).collect()
        == []
    )
    assert (
        apply_url_rules(
            table(spark, [("http://a.org/",)], "url string"), [], default=BLOCK
        )
        .first()
        .verdict
        == BLOCK
    )
    with pytest.raises(ValueError):
        build_site_rules([(BLOCK, "org", "")])


def test_query_matches_reference_string_matching(spark, sample_dir):
    expected = []
    for page in read_parquet_rows(sample_dir, "pages"):
        host, path = re.search(r"://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in queries.SITE_RULES
            for domain, slash, prefix in [rule.name.partition("/")]
            if f".{host}".endswith(f".{domain}") and path.startswith(slash + prefix)
        ]
        expected.append(
            (
                page["page_id"],
                host,
                path,
                *max(matching_rules, default=(0, None, ALLOW))[1:],
                None,
            )
        )
    assert sorted(queries.url_verdicts(spark, sample_dir).collect()) == sorted(expected)
