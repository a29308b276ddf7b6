"""Allow or block URLs using glob rules, evaluated together in a single bit-parallel automaton."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    pandas_udf,
    regexp_extract,
    translate,
)

from meterline.llm.frames import unique_column_name

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
_GLOB_TOKEN = re.compile(r"\\.|\*\*|.", re.DOTALL)
_SEPARATORS = "/?"
_STATE_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns `verdict` to URLs whose canonical form (host, path and query) fully matches any of `globs`.

    In a glob, `**` matches any text, `*` matches any text without a slash or question mark, and `?` matches one
    character other than those two. A backslash escapes the next character.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]


# URL patterns that rarely point to prose content.
BLOCKLIST_RULES = (
    UrlRule(
        "account page",
        BLOCK,
        (
            "**/login",
            "**/login/**",
            r"**/login\?**",
            "**/wp-admin/**",
            "**/checkout/**",
        ),
    ),
    UrlRule(
        "binary file",
        BLOCK,
        ("*/**.exe", "*/**.zip", "*/**.iso", "*/**.jpg", "*/**.png", "*/**.mp4"),
    ),
    UrlRule("search result", BLOCK, (r"**/search\?**",)),
    UrlRule(
        "gambling or adult host",
        BLOCK,
        ("*casino*", "*casino*/**", "*.xxx", "*.xxx/**"),
    ),
)


def build_site_rules(entries: Iterable[tuple[str, str, str]]) -> list[UrlRule]:
    """Build rules from (verdict, host, path) entries, ordered longest first.

    Each rule matches its path as a prefix, on the host and all of its subdomains.
    """
    rules = []
    for verdict, host, path in entries:
        if not path.startswith("/"):
            raise ValueError(f"the path of a site rule starts with a slash: {path!r}")
        prefix = re.sub(r"[\\*?]", r"\\\g<0>", host.lower() + path)
        rules.append(UrlRule(host + path, verdict, (f"{prefix}**", f"*.{prefix}**")))
    return sorted(rules, key=lambda rule: -len(rule.name))


def url_host(url: Column) -> Column:
    """Extract the host: the text after the first `://` up to `/`, `?` or `#`, with A-Z lowercased.

    Returns an empty string if the URL is null or has no `://`.
    """
    return translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def _url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_QUERY, group_index)


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], *, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, along with the first matching `rule` and its `verdict`.

    If no rule matches, `rule` is null and the verdict is `default`. A URL that is null or has no `://` is treated as
    empty. Rows are evaluated independently, without a shuffle. Existing columns with these four names are overwritten.
    """
    automaton = GlobAutomaton([glob for rule in rules for glob in rule.globs])
    outcomes = [(rule.name, rule.verdict) for rule in rules for _ in rule.globs] + [
        (None, default)
    ]

    @pandas_udf("rule string, verdict string")
    def match_rules(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [outcomes[i] for i in automaton.first_matches(urls.tolist())],
            columns=["rule", "verdict"],
        )

    url = col("url")
    outcome_col = unique_column_name(pages, "outcome")
    return (
        pages.withColumns({"host": url_host(url), "path": _url_part(url, 2)})
        .withColumn(outcome_col, match_rules(concat("host", "path", _url_part(url, 3))))
        .withColumns(
            {"rule": col(outcome_col)["rule"], "verdict": col(outcome_col)["verdict"]}
        )
        .drop(outcome_col)
    )


class GlobAutomaton:
    """Shift-And matcher for any number of globs, with their states packed into 64-bit words.

    Each glob has a start bit plus one bit per character it must consume. For each character in the alphabet, `_enter`
    holds the bits to set when the preceding bit is set, and `_stay` holds the self-loop bits for `*` and `**`.
    """

    def __init__(self, globs: Sequence[str]):
        # Row 0 of the masks covers all characters outside the globs' alphabet.
        alphabet = sorted({*_SEPARATORS, *"".join(globs)})
        char_to_row = {character: row for row, character in enumerate(alphabet, 1)}
        in_segment = np.array(
            [True] + [character not in _SEPARATORS for character in alphabet]
        )
        self._rows = np.zeros(ord(alphabet[-1]) + 2, np.int32)
        self._rows[[ord(character) for character in alphabet]] = list(
            char_to_row.values()
        )

        n_words = sum(len(glob) + 1 for glob in globs) // 64 + 1
        self._enter, self._stay = np.zeros((2, len(alphabet) + 1, n_words), np.uint64)
        self._start = np.zeros(n_words, np.uint64)
        final_bits, bit = [], -1
        for glob in globs:
            bit += 1
            _set_bit(self._start[np.newaxis], 0, bit)
            for token in _GLOB_TOKEN.findall(glob):
                if token in ("*", "**"):
                    _set_bit(
                        self._stay, in_segment if token == "*" else slice(None), bit
                    )
                else:
                    bit += 1
                    _set_bit(
                        self._enter,
                        in_segment if token == "?" else char_to_row[token[-1]],
                        bit,
                    )
            final_bits.append(bit)
        self._final_words, self._final_shifts = np.divmod(
            np.array(final_bits, np.uint64), np.uint64(64)
        )

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or the number of globs if none does."""
        longest_first = np.argsort([-len(text) for text in texts], kind="stable")
        matches = np.empty(len(texts), np.int64)
        batch_size = max(_STATE_WORDS_PER_BATCH // len(self._start), 1)
        for start in range(0, len(texts), batch_size):
            batch_indices = longest_first[start : start + batch_size]
            accepted = (
                self._run([texts[i] for i in batch_indices])[:, self._final_words]
                >> self._final_shifts
                & 1
            )
            matches[batch_indices] = np.column_stack(
                [accepted, np.ones(len(batch_indices), np.uint64)]
            ).argmax(axis=1)
        return matches

    def _run(self, texts: Sequence[str]) -> np.ndarray:
        """Advance all texts together, one character per step, and return their final states.

        `texts` must be sorted by descending length.
        """
        lengths = np.array([len(text) for text in texts])
        offsets = lengths.cumsum() - lengths
        rows = self._rows.take(
            np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), mode="clip"
        )
        states = np.tile(self._start, (len(texts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:n_active]
            row = rows[offsets[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            states[:n_active] = shifted & self._enter[row] | state & self._stay[row]
        return states


def _set_bit(masks: np.ndarray, rows: int | slice | np.ndarray, bit: int) -> None:
    masks[rows, bit // 64] |= np.uint64(1 << bit % 64)
