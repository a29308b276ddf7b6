"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the document columns.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from meterline.llm import decontamination, line_dedup, mixing, near_dedup, quality
from meterline.llm.frames import apply_preserving_columns
from meterline.llm.queries import standard_shares
from meterline.llm.words import WORD_PATTERN
from meterline.session import build_session
from meterline.sources.scratch import materialise_steps, release
from meterline.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the fixed thresholds and calibrated per-language cutoffs. Null texts are dropped."""
    labels = read_table(spark, sf_dir, "labels")
    toxic_words = quality.fit_toxic_word_list(docs, labels)
    cutoffs = quality.calibrate_cutoffs(
        quality.compute_quality_metrics(docs, toxic_words), labels
    )

    def apply_filter(df: DataFrame) -> DataFrame:
        return quality.apply_quality_rules(
            quality.compute_quality_metrics(df, toxic_words), cutoffs
        ).filter("kept")

    return apply_preserving_columns(docs, ["lang", "text"], apply_filter)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and update `n_chars`. Drop modified documents that have no words left."""

    def clean_documents(df: DataFrame) -> DataFrame:
        is_unchanged = col("n_dropped_lines") == 0
        return (
            line_dedup.drop_boilerplate_lines(df)
            .filter(is_unchanged | col("text").rlike(WORD_PATTERN))
            .withColumn(
                "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
            )
        )

    return apply_preserving_columns(
        docs, ["doc_id", "source", "text", "n_chars"], clean_documents
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return near_dedup.deduplicate_by_component(
        docs, near_dedup.near_duplicate_components(docs)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap any benchmark item."""
    overlaps = decontamination.find_benchmark_overlaps(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.without_contaminated(docs, overlaps)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the standard training mix, with one block of `texts` and their `doc_ids` per `shard` and `slot`."""
    sizes = mixing.document_sizes(docs)
    return mixing.fill_blocks(mixing.mix_blocks(sizes, standard_shares(sizes)), docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet in the shared directory for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs, previous_docs = (
            materialise_steps(spark, partial(stage, spark, docs, sf_dir)),
            docs,
        )
        if stage_index:
            release(previous_docs)
    return docs


def main() -> None:
    """Write the training mix for a data directory, partitioned by shard with blocks sorted in training order."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    mix = run(build_session("corpus-pipeline"), args.data)
    mix.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(args.output)


if __name__ == "__main__":
    main()
