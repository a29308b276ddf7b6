"""Replay stored records through a streaming job for backfills or testing.

Records are moved into the landing directories in several deliveries. After each delivery the job starts, processes
the new files and stops, as it would under a scheduler. Only persisted state carries over between runs.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from meterline.session import run_concurrently
from meterline.sources.csv_files import read_csv_stream
from meterline.sources.files import HadoopFileSystem, join_path
from meterline.sources.line_archive import restore_folder
from meterline.sources.parquet import compact_writer
from meterline.sources.scratch import create_temp_folder
from meterline.streaming.jobs import StreamJob

NUM_DELIVERIES = 3


def replay_tables(
    job: StreamJob, *tables: DataFrame, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Replay one table per feed in file order and return the job's result. Tables must be direct Parquet reads."""
    folders = [create_temp_folder(job.spark, "replay") for _ in tables]
    write_tasks = [
        partial(_write_slices, table, join_path(folder, "waiting"), deliveries)
        for table, folder in zip(tables, folders)
    ]
    run_concurrently(job.spark, write_tasks)

    def read_parquet_stream(folder: str, schema: StructType) -> DataFrame:
        HadoopFileSystem(job.spark).make_folder(folder)
        return job.spark.readStream.schema(schema).parquet(
            folder, recursiveFileLookup=True
        )

    streams = [
        read_parquet_stream(join_path(folder, "landed"), table.schema)
        for table, folder in zip(tables, folders)
    ]
    return _replay_deliveries(job, folders, streams, deliveries)


def replay_files(
    job: StreamJob,
    lines: DataFrame,
    schema: StructType,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay the CSV files of a line archive in filename order and return the job's result."""
    folder = create_temp_folder(job.spark, "replay")
    restore_folder(lines, join_path(folder, "waiting"))
    HadoopFileSystem(job.spark).make_folder(join_path(folder, "landed"))
    return _replay_deliveries(
        job,
        [folder],
        [read_csv_stream(job.spark, join_path(folder, "landed"), schema)],
        deliveries,
    )


def _write_slices(table: DataFrame, folder: str, deliveries: int) -> None:
    """Write the table as consecutive slices by row index within each source file, avoiding a shuffle or sort."""
    row_index = col("_metadata.row_index")
    max_file_rows = (
        table.select(row_index.alias("place")).agg(F.max("place") + 1).first()[0] or 0
    )
    bounds = [
        math.ceil(delivery * max_file_rows / deliveries)
        for delivery in range(deliveries + 1)
    ]
    # A single partitioned write would need fewer scans, but it sorts every input split and large splits spill to disk.
    for delivery, (start, end) in enumerate(pairwise(bounds)):
        if start < end:
            compact_writer(table.filter(row_index.between(start, end - 1))).parquet(
                join_path(folder, f"delivery={delivery}")
            )


def _replay_deliveries(
    job: StreamJob,
    folders: Sequence[str],
    streams: Sequence[DataFrame],
    deliveries: int,
) -> DataFrame:
    """Move staged files into the landing directories one delivery at a time, running the job after each."""
    fs = HadoopFileSystem(job.spark)
    staged_files = {
        folder: fs.names_in(join_path(folder, "waiting")) for folder in folders
    }
    for delivery in range(deliveries):
        for folder, names in staged_files.items():
            for name in names[
                len(names)
                * delivery
                // deliveries : len(names)
                * (delivery + 1)
                // deliveries
            ]:
                fs.move(
                    join_path(folder, "waiting", name),
                    join_path(folder, "landed", name),
                )
        job.start(*streams).awaitTermination()
    return job.result()
