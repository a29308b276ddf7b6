"""Synthetic text generators and brute-force reference implementations for the corpus operator tests."""

import re
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from itertools import combinations
from random import Random
from string import ascii_lowercase, ascii_uppercase
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from meterline.jobs.report_run import plan_text
from meterline.sources import scratch
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return make_df(
        spark, (dict(zip(struct_type.names, row)) for row in rows), struct_type
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, using the name as its value."""
    return df.withColumns({name: lit(name) for name in names})


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return connection.sql(sql).fetchall()


def random_text(seed: Hashable, n_words: int) -> str:
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 7)))
        for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], seed: Hashable) -> str:
    """Replace the words at `positions` in `text` with random words."""
    words = text.split(" ")
    for position in positions:
        words[position] = random_text((seed, position), 1) + "x"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def similar_components(sets: Mapping[Hashable, set]) -> dict:
    """Map each key to the smallest key in its connected component, linking all pairs with Jaccard similarity >= 0.8."""
    component_ids = {key: key for key in sets}
    for left, right in combinations(sets, 2):
        intersection_size = len(sets[left] & sets[right])
        if intersection_size and 5 * intersection_size >= 4 * len(
            sets[left] | sets[right]
        ):
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = {
                key: low if value == high else value
                for key, value in component_ids.items()
            }
    return component_ids


def collect_without_python_udfs(query: Callable[[], DataFrame]) -> list[Row]:
    """Collect a query's rows, asserting that neither its plan nor any materialised intermediate runs Python code."""
    plans, original_store = [], scratch._store

    def capture_plan_and_store(df: DataFrame, *args) -> DataFrame:
        plans.append(plan_text(df))
        return original_store(df, *args)

    with patch.object(scratch, "_store", capture_plan_and_store):
        result = query()
    assert not re.search(
        "EvalPython|InPandas|InArrow|ExistingRDD", "".join([*plans, plan_text(result)])
    )
    return result.collect()
