"""Check each exact query against its reference SQL on the sample, edge-case and empty datasets."""

from functools import partial
from importlib import import_module

import pytest

from meterline.registry import named_queries
from tests.support import assert_matches_sql, checks_in_advance

QUERIES = named_queries()


def get_reference_sql(name: str) -> str | None:
    """Return the query's reference SQL from the `sql` module in its package, or None if there is none."""
    package = QUERIES[name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
# The manifest lists the reports even for empty input, so it is covered by the report run tests instead.
QUERIES_WITHOUT_SQL = [
    name for name in QUERIES if name not in (*QUERIES_WITH_SQL, "report_manifest")
]


def compare(spark, folders: dict[str, str], tables: str, name: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, folders[tables]), get_reference_sql(name), folders[tables]
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    folders = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    with checks_in_advance(
        request, test_query_matches_its_sql, partial(compare, spark, folders)
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_its_sql(comparisons, tables, name):
    comparisons(tables=tables, name=name)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
