"""Detect and redact PII, using regex patterns for standard formats and a trained tagger for the rest."""

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pandas_udf,
    pmod,
    struct,
    substr,
    substring,
    when,
)

from meterline.llm.frames import batched, hash_sample
from meterline.llm.pii_examples import (
    PII_TEMPLATES,
    match_pii_kinds,
    generate_labelled_examples,
)
from meterline.llm.pii_patterns import find_pattern_spans
from meterline.llm.tagger import Span, SpanTagger, train_tagger

KINDS = tuple(PII_TEMPLATES)

_EXCERPT_CHARS = 32
_CHARS_PER_BATCH = 1 << 20
# Shorter spans cannot identify a person, and every PII kind contains a digit or one of these symbols.
_MIN_SPAN_CHARS = 7
_PII_INDICATOR_CHARS = frozenset("0123456789@[(")


def train_pii_tagger(
    docs: DataFrame, *, max_excerpts: int = 20_000, steps: int = 500
) -> SpanTagger:
    """Train a tagger on short excerpts of at most `max_excerpts` documents, augmented with synthetic PII.

    Excerpts are sampled by hash, so the same texts produce the same tagger. If human-labelled spans are available,
    pass those to `train_tagger` instead.
    """
    start = pmod(F.hash("text"), greatest(length("text") - _EXCERPT_CHARS, lit(1))) + 1
    excerpts = docs.select(
        make_valid_utf8(substring("text", start, _EXCERPT_CHARS)).alias("excerpt")
    )
    sample = [
        excerpt
        for (excerpt,) in hash_sample(excerpts, max_excerpts).collect()
        if excerpt
    ]
    return train_tagger(
        generate_labelled_examples(sample, count=max_excerpts), KINDS, steps=steps
    )


def detect_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add a `spans` column with the PII found in each row's full `text`, ordered by kind and position.

    Each span has `kind`, `start` and `end` (in code points), and `by_pattern`. All pattern matches are retained, and
    tagger predictions are added only if they overlap none of them. Null or empty text has no spans. Rows are processed
    independently without a shuffle, so duplicate rows get the same result. An existing `spans` column is replaced;
    other columns pass through.
    """

    @pandas_udf(
        "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    )
    def find_spans(texts: pd.Series) -> pd.Series:
        batches = batched(
            texts, lambda text: len(text) + tagger.window, _CHARS_PER_BATCH
        )
        return pd.Series(
            [spans for batch in batches for spans in _detect_spans(batch, tagger)],
            dtype=object,
        )

    # Mark the UDF nondeterministic, or a downstream filter on the spans is pushed down and runs the tagger twice.
    return docs.withColumn(
        "spans",
        find_spans.asNondeterministic()(make_valid_utf8(coalesce("text", lit("")))),
    )


def _detect_spans(texts: Sequence[str], tagger: SpanTagger) -> Iterator[list[dict]]:
    kinds = [*KINDS, *tagger.kinds]
    for text, predictions in zip(texts, tagger.tag(texts)):
        matches = find_pattern_spans(text)
        match_mask = bytearray(len(text))
        for _, start, end in matches:
            match_mask[start:end] = b"\1" * (end - start)
        validated = _validate_spans(
            text,
            (
                span
                for span in predictions
                if not any(match_mask[span.start : span.end])
            ),
        )
        detections = [
            {**span._asdict(), "by_pattern": spans is matches}
            for spans in (matches, validated)
            for span in spans
        ]
        yield sorted(
            detections, key=lambda span: (kinds.index(span["kind"]), span["start"])
        )


def _validate_spans(text: str, predictions: Iterable[Span]) -> Iterator[Span]:
    """Yield the predicted spans that are plausible PII. Custom kinds, such as names, skip validation.

    The small network detects numbers but counts their digits poorly, so a template match overrides the predicted kind.
    """
    for span in predictions:
        value = text[span.start : span.end]
        if span.kind not in KINDS:
            yield span
        elif len(value) >= _MIN_SPAN_CHARS and not _PII_INDICATOR_CHARS.isdisjoint(
            value
        ):
            matched_kinds = match_pii_kinds(value)
            yield (
                span
                if span.kind in matched_kinds or not matched_kinds
                else span._replace(kind=matched_kinds[0])
            )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with its kind in angle brackets. Overlapping spans are merged."""
    sorted_spans = array_sort(spans, lambda left, right: left["start"] - right["start"])

    def make_accumulator(redacted: Column, end: Column) -> Column:
        return struct(redacted.alias("text"), end.alias("end"))

    def redact_span(acc: Column, span: Column) -> Column:
        gap = text.substr(acc["end"] + 1, span["start"] - acc["end"])
        chunk = when(
            span["start"] >= acc["end"], concat(gap, lit("<"), span["kind"], lit(">"))
        )
        return make_accumulator(
            concat_ws("", acc["text"], chunk), greatest(acc["end"], span["end"])
        )

    def append_remainder(acc: Column) -> Column:
        return concat(acc["text"], substr(text, acc["end"] + 1))

    return aggregate(
        sorted_spans, make_accumulator(lit(""), lit(0)), redact_span, append_remainder
    )
