"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

What is written there outlives any executor, so a lost machine never costs more than its running tasks.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from meterline.session import run_concurrently, using_setting
from meterline.sources.files import HadoopFileSystem, join_path
from meterline.sources.parquet import compact_writer

SETTING = "spark.checkpoint.dir"
_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder, falling back to a local temporary folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(f"set {SETTING} to a folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint folder. Data written there is not cleaned up automatically."""
    return join_path(
        get_checkpoint_folder(spark), f"meterline-{purpose}-{uuid.uuid4().hex}"
    )


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch folder that is deleted when the enclosing `scratch_scope` or the application exits."""
    return _create_folder_with_cleanup(spark, purpose)[0]


def _create_folder_with_cleanup(
    spark: SparkSession, purpose: str
) -> tuple[str, Callable[[], None]]:
    folder = new_scratch_path(spark, purpose)
    remove = HadoopFileSystem(spark).make_temporary_folder(folder)
    if (scope := _scope.get()) is not None:
        scope.callback(remove)
    return folder, remove


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the temporary folders and tables created within the context when it exits.

    Long-running applications should wrap each unit of work in this so that scratch storage does not fill up.
    DataFrames that read those tables must not be used afterwards.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialise(df: DataFrame, *, compact: bool = False) -> DataFrame:
    """Eagerly write `df` to a temporary Parquet table and return a DataFrame that reads it.

    This truncates the lineage, avoids recomputation, and gives the planner accurate size statistics so that
    it broadcasts the table only if it is small. Set `compact` for tables with high-cardinality, fleet-wide ids.
    """
    return _store(df, *_create_folder_with_cleanup(df.sparkSession, "table"), compact)


def materialise_steps(spark: SparkSession, steps: Callable[[], DataFrame]) -> DataFrame:
    """Materialise the DataFrame returned by `steps` and clean up all intermediate data.

    Shuffle files are deleted after each step, and temporary tables at the end. The peak disk usage of a long
    job is then that of its largest step rather than the sum of all steps.
    """
    folder, remove = _create_folder_with_cleanup(spark, "table")
    with scratch_scope(), using_setting(spark, _FREE_SHUFFLE_FILES, "true"):
        return _store(steps(), folder, remove)


def release(*tables: DataFrame) -> None:
    """Delete materialised tables before their scope exits. They must not be read afterwards."""
    for table in tables:
        _cleanup_callbacks.pop(table)()


def _store(
    df: DataFrame, folder: str, remove: Callable[[], None], compact: bool = False
) -> DataFrame:
    path = join_path(folder, "rows")
    writer = compact_writer(df) if compact else df.write
    writer.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _cleanup_callbacks[table] = remove
    return table


def materialise_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialise several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialise, df) for df in dfs]
    )


def materialise_with_counts(*dfs: DataFrame) -> list[tuple[DataFrame, int]]:
    """Materialise DataFrames concurrently and return each with the row count observed during its write."""
    observations = [Observation() for _ in dfs]
    tables = materialise_concurrently(
        *(
            df.observe(obs, count("*").alias("rows"))
            for df, obs in zip(dfs, observations)
        )
    )
    return [(table, obs.get["rows"]) for table, obs in zip(tables, observations)]
