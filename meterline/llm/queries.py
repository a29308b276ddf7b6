"""Queries that run each corpus operator on a full table. Every query takes a Spark session and a data directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    sha2,
    size,
    transform,
    when,
)

from meterline.llm import (
    decontamination,
    html_text,
    line_dedup,
    mixing,
    near_dedup,
    pii,
    quality,
    substring_dedup,
)
from meterline.llm.pii_patterns import BASE_KINDS
from meterline.llm.url_filter import (
    ALLOW,
    BLOCK,
    BLOCKLIST_RULES,
    apply_url_rules,
    build_site_rules,
)
from meterline.operators.joins import join_null_safe
from meterline.sources.scratch import materialise
from meterline.sources.tables import read_table

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2

SITE_RULES = build_site_rules(
    [
        (ALLOW, "org", "/"),
        (BLOCK, "example.org", "/es/"),
        (BLOCK, "example.org", "/en/1"),
        (ALLOW, "com", "/fr/"),
        (BLOCK, "com", "/de/"),
    ]
)


def standard_shares(sizes: DataFrame) -> DataFrame:
    """Allocate `MIX_SCALE` times the total word count across sources, assigning `SOURCE_WEIGHTS` round-robin."""
    sources = mixing.source_sizes(sizes)
    weight = lit(list(SOURCE_WEIGHTS))[col("rank") % len(SOURCE_WEIGHTS)]
    n_words = sources.agg(F.sum("size")).first()[0] or 0
    return mixing.capped_shares(
        sources.withColumn("weight", weight),
        total=MIX_SCALE * n_words,
        max_epochs=MAX_EPOCHS,
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words `taken` from each document by the standard mix, with its size and source target."""
    sizes = mixing.document_sizes(read_table(spark, data_dir, "documents"))
    shares = standard_shares(sizes)
    spans = mixing.mix_blocks(sizes, shares).select(inline("spans"))
    usage = sizes.join(
        spans.groupBy("doc_id").agg(F.sum("length").alias("taken")), "doc_id", "left"
    )
    targets = shares.select("source", col("size").alias("source_size"), "target")
    return join_null_safe(usage, targets, ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "source",
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that occur in an earlier document, and report what was removed."""
    return substring_dedup.remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document, and report how many were removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate_lines(docs)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by the longest matching site `rule`, then by blocklist `pattern`. Defaults to allow."""
    classified = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        [*SITE_RULES, *BLOCKLIST_RULES],
    )
    rule = col("rule")
    is_site_rule = rule.isin([site_rule.name for site_rule in SITE_RULES])
    return classified.drop("url").withColumns(
        {"rule": when(is_site_rule, rule), "pattern": when(~is_site_rule, rule)}
    )


def near_duplicates_by_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using word bigrams, which tolerate more edits than longer shingles."""
    return near_dedup.near_duplicate_components(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using per-language cutoffs calibrated on `labels`."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    labels = read_table(spark, data_dir, "labels")
    metrics = materialise(
        quality.compute_quality_metrics(
            docs, quality.fit_toxic_word_list(docs, labels)
        ).drop("text")
    )
    classified = quality.apply_quality_rules(
        metrics, quality.calibrate_cutoffs(metrics, labels)
    )
    return classified.select(
        "doc_id", *quality.BASE_COUNTS, "base_failed", "kept", "failed_rule"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest of the pattern matches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii.detect_pii(docs, pii.train_pii_tagger(docs)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how much each document overlaps the benchmark."""
    docs = read_table(spark, data_dir, "documents")
    overlaps = decontamination.find_benchmark_overlaps(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(docs.select("doc_id"), overlaps)
