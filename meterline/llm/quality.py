"""Quality filters with cutoffs calibrated to bound the false rejection rate in every stratum.

`compute_quality_metrics` computes the counts, `calibrate_cutoffs` selects and validates cutoffs on labelled documents,
and `apply_quality_rules` applies them. Calibration uses the split fixed-sequence test from "Learn then Test"
(Angelopoulos et al., 2021).
"""

from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    lit,
    pandas_udf,
    pmod,
    when,
    xxhash64,
)

from meterline.llm.binomial import upper_bound
from meterline.llm.frames import Rows, look_up, map_rows, unique_column_name
from meterline.llm.near_dedup import near_duplicate_components
from meterline.llm.words import WHITE_SPACE, coverage_mask, encode_utf8
from meterline.sources.scratch import materialise, materialise_steps, scratch_scope

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS = (*BASE_COUNTS, "n_lines", "n_capitals", "n_digits", "n_listed_words")

_SYMBOLS = "#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
# Percentage of labelled documents reserved for testing. All fitting uses the remainder.
_HOLDOUT_PERCENT = 75


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a document when its `count` column, optionally divided by `per`, exceeds a cutoff.

    `ladder` lists the candidate cutoffs from loosest to strictest.
    """

    name: str
    count: str
    per: str | None
    ladder: tuple[float, ...]

    @property
    def ratio(self) -> Column:
        return col(self.count) / (greatest(self.per, lit(1)) if self.per else 1)


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", (2, 1, 0.5, 0.2, 0.1, 0.05, 0.02)),
    QualityRule(
        "repeated lines", "n_dup_lines", "n_lines", (0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1)
    ),
    QualityRule(
        "repeated phrases",
        "n_repeat_words",
        "n_words",
        (0.4, 0.3, 0.25, 0.2, 0.15, 0.1),
    ),
    QualityRule("long words", "word_chars", "n_words", (20, 15, 12, 10, 8, 7)),
    QualityRule(
        "short words",
        "n_words",
        "word_chars",
        (1 / 1.5, 1 / 2, 1 / 2.5, 1 / 3, 1 / 3.5, 1 / 4),
    ),
    QualityRule("capitals", "n_capitals", "word_chars", (0.8, 0.6, 0.4, 0.3, 0.2, 0.1)),
    QualityRule("digits", "n_digits", "word_chars", (0.8, 0.6, 0.4, 0.3, 0.2, 0.1)),
    QualityRule("listed words", "n_listed_words", None, (20, 10, 5, 2, 1, 0)),
)


def compute_quality_metrics(
    docs: DataFrame,
    word_list: Collection[bytes] = (),
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the `COUNTS` columns for each row's full `text`, and a `base_failed` flag if it violates a fixed limit.

    `word_chars` counts code points in words, `n_lines` non-blank lines, `n_dup_lines` lines that duplicate an earlier
    one, and `n_repeat_words` words covered by a repeated trigram. `n_listed_words` counts words found in `word_list`
    after lowercasing and removing punctuation. Null text is treated as empty. Existing columns with these names are
    replaced; other columns pass through.
    """
    blocklist = frozenset(word_list)

    @pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def compute_counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_compute_text_counts(text, blocklist) for text in texts], columns=COUNTS
        )

    counts_col = unique_column_name(docs, "counts")
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    return (
        # Mark the UDF nondeterministic, or filter pushdown creates a second copy of it with its own Python workers.
        docs.withColumn(
            counts_col, compute_counts.asNondeterministic()(encode_utf8(col("text")))
        )
        .withColumns({name: col(counts_col)[name] for name in COUNTS})
        .withColumn("base_failed", (n_words < min_words) | too_repetitive)
        .drop(counts_col)
    )


def _compute_text_counts(text: bytes, blocklist: frozenset[bytes]) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.translate(None, WHITE_SPACE.encode() + _UTF8_CONTINUATIONS))
    n_symbols, n_capitals, n_digits = (
        len(text) - len(text.translate(None, chars.encode()))
        for chars in (_SYMBOLS, ascii_uppercase, digits)
    )
    base_counts = (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )
    return (
        *base_counts,
        len(lines),
        n_capitals,
        n_digits,
        sum(map(blocklist.__contains__, _normalized_words(text))),
    )


def _normalized_words(text: bytes) -> list[bytes]:
    return text.lower().translate(None, punctuation.encode()).split()


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    occurrences = Counter(trigrams)
    if len(occurrences) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(occurrences.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return int(coverage_mask(np.flatnonzero(is_repeated), 3, len(words)).sum())


def _is_holdout() -> Column:
    return pmod(xxhash64("doc_id"), 100) < _HOLDOUT_PERCENT


def fit_toxic_word_list(
    docs: DataFrame, labels: DataFrame, *, min_documents: int = 5
) -> list[bytes]:
    """Fit the blocklist for the "listed words" rule: words in `min_documents` or more documents, at least 90% `toxic`.

    Uses all labelled documents outside the holdout. The list has no size cap, so high-resource languages cannot crowd
    out low-resource ones. Exact and near duplicates with the same label count as one document, so repetition alone
    cannot mark a text's words as toxic. Null labels are ignored and duplicate rows count once.
    """
    train_labels = labels.where(col("toxic").isNotNull() & ~_is_holdout())
    doc_labels = train_labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))

    def extract_distinct_words(rows: Rows) -> Rows:
        for component_id, toxic, text in rows:
            yield component_id, toxic, list(set(_normalized_words(text)))

    def find_toxic_words() -> DataFrame:
        # Labels and components grow with the corpus, so they are not broadcast. A hash join avoids sorting the texts.
        labelled = materialise(
            docs.select("doc_id", "text").join(
                doc_labels.hint("shuffle_hash"), "doc_id"
            )
        )
        components = (
            near_duplicate_components(labelled, shingle_words=2)
            .select("doc_id", "component_id")
            .distinct()
        )
        texts = labelled.join(components.hint("shuffle_hash"), "doc_id").select(
            "component_id", "toxic", encode_utf8(col("text")).alias("text")
        )
        return (
            map_rows(
                texts,
                extract_distinct_words,
                "group long, toxic boolean, words array<binary>",
            )
            .select("group", "toxic", explode("words").alias("word"))
            .distinct()
            .groupBy("word")
            .agg(count_if("toxic").alias("in_toxic"), F.count("*").alias("in_all"))
            .where(
                (col("in_all") >= min_documents)
                & (10 * col("in_toxic") >= 9 * col("in_all"))
            )
            .select("word")
        )

    with scratch_scope():
        return sorted(
            bytes(word)
            for (word,) in materialise_steps(
                docs.sparkSession, find_toxic_words
            ).collect()
        )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = QUALITY_RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return `cutoffs`, in rule order, for each `stratum` with labels. A disabled rule has an infinite cutoff.

    With the given `confidence`, simultaneously across all strata, the cutoffs reject at most `max_false_rejection` of
    the good documents that pass the fixed limits. Labelled documents are split by hash. The training split proposes
    increasingly strict candidates, and the holdout tests them in order with an exact binomial bound until one fails.
    Fixed-sequence testing needs no correction within a stratum; a Bonferroni correction is applied across strata.

    `n_holdout`, `n_rejected` and `bound` report the holdout results. A stratum with too few labels to validate any
    candidate has all rules disabled. A good document has `quality` 1 in `labels` and is not `toxic`. Null labels are
    ignored, duplicate rows count once, and conflicting labels resolve to bad. Null is treated as its own stratum. All
    labelled rows are used, aggregated into a histogram whose size depends only on the candidate cutoffs.
    """
    levels_passed = [
        sum((rule.ratio <= cutoff).cast("int") for cutoff in rule.ladder)
        for rule in rules
    ]
    is_good = (col("quality") > 0) & ~(col("toxic") > 0).eqNullSafe(True)
    doc_labels = (
        labels.where(is_good.isNotNull())
        .groupBy("doc_id")
        .agg(bool_and(is_good).alias("good"))
    )

    def calibrate_strata() -> DataFrame:
        histogram = materialise(
            metrics.where(~col("base_failed"))
            .select(
                "doc_id",
                col(stratum).cast("string").alias("stratum"),
                array(*levels_passed).alias("survived"),
            )
            .join(doc_labels, "doc_id")
            .distinct()
            .groupBy("stratum", "survived", "good", _is_holdout().alias("holdout"))
            .agg(F.count("*").alias("n"))
        )
        alpha = (1 - confidence) / max(
            histogram.select("stratum").distinct().count(), 1
        )
        return histogram.groupBy("stratum").applyInPandas(
            lambda bins: _select_validated_cutoffs(
                bins, rules, max_false_rejection, alpha
            ),
            "stratum string, cutoffs array<double>, n_holdout long, n_rejected long, bound double",
        )

    return materialise_steps(metrics.sparkSession, calibrate_strata)


def _select_validated_cutoffs(
    bins: pd.DataFrame, rules: Sequence[QualityRule], max_rate: float, alpha: float
) -> pd.DataFrame:
    """Return the cutoffs of the strictest candidate before the first one that fails the holdout test.

    A candidate has one strictness level per rule: the number of its `ladder` cutoffs that apply. Each histogram bin
    records how many levels its documents pass.
    """
    levels_passed = np.stack(bins["survived"])
    n, is_good, is_holdout = (
        bins[name].to_numpy() for name in ("n", "good", "holdout")
    )
    good_holdout_counts = n * (is_good & is_holdout)
    validated_levels, n_rejected, bound = np.zeros(len(rules), int), 0, 0.0
    for levels in _tighten_rules_greedily(
        levels_passed, n * (is_good & ~is_holdout), n * (~is_good & ~is_holdout), rules
    ):
        false_rejections = int(
            good_holdout_counts[(levels_passed < levels).any(axis=1)].sum()
        )
        if (
            candidate_bound := upper_bound(
                false_rejections, int(good_holdout_counts.sum()), alpha
            )
        ) > max_rate:
            break
        validated_levels, n_rejected, bound = levels, false_rejections, candidate_bound
    cutoffs = [
        float((np.inf, *rule.ladder)[level])
        for rule, level in zip(rules, validated_levels)
    ]
    return pd.DataFrame(
        [
            (
                bins["stratum"].iloc[0],
                cutoffs,
                good_holdout_counts.sum(),
                n_rejected,
                bound,
            )
        ]
    )


def _tighten_rules_greedily(
    levels_passed: np.ndarray,
    good_counts: np.ndarray,
    bad_counts: np.ndarray,
    rules: Sequence[QualityRule],
) -> Iterator[np.ndarray]:
    """Yield increasingly strict candidates by tightening one rule at a time.

    Each step picks the change that rejects the most bad documents per good one. Stops when no change would reject more
    bad documents than good ones.
    """
    levels = np.zeros(len(rules), int)
    while True:
        passes_all = (levels_passed >= levels).all(axis=1)
        gains = {}
        for rule_idx, rule in enumerate(rules):
            for level in range(levels[rule_idx] + 1, len(rule.ladder) + 1):
                newly_rejected = passes_all & (levels_passed[:, rule_idx] < level)
                if bad_counts[newly_rejected].sum() > good_counts[newly_rejected].sum():
                    gains[rule_idx, level] = bad_counts[newly_rejected].sum() / (
                        good_counts[newly_rejected].sum() + 1
                    )
        if not gains:
            return
        rule_idx, level = max(gains, key=gains.get)
        levels[rule_idx] = level
        yield levels.copy()


def apply_quality_rules(
    metrics: DataFrame,
    cutoffs: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Add `failed_rule` (the first rule whose cutoff is exceeded) and `kept` (all rules and fixed limits pass).

    A ratio equal to its cutoff passes. In a stratum without cutoffs, only the fixed limits apply.
    """
    joined, cutoffs_col = look_up(
        metrics, col(stratum).cast("string"), cutoffs.select("stratum", "cutoffs")
    )
    failed_rule = coalesce(
        *(
            when(rule.ratio > get(cutoffs_col, i), rule.name)
            for i, rule in enumerate(rules)
        )
    )
    return joined.withColumns(
        {"kept": ~col("base_failed") & failed_rule.isNull(), "failed_rule": failed_rule}
    ).drop(cutoffs_col)
