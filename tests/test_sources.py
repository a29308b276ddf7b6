"""Tests for reading and writing CSV files, line archives, period tables and scratch space."""

import shutil
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from meterline.schemas import FARE_SCHEMA, LINE_SCHEMA
from meterline.session import run_concurrently
from meterline.sources.csv_files import (
    read_csv_folder,
    read_result,
    read_csv_stream,
    write_result,
)
from meterline.sources.files import HadoopFileSystem
from meterline.sources.line_archive import parse_lines, read_lines, restore_folder
from meterline.sources.period_table import PeriodTable
from meterline.sources.scratch import (
    materialise,
    materialise_steps,
    release,
    scratch_scope,
    get_checkpoint_folder,
    create_temp_folder,
)
from meterline.sources.tables import read_table
from tests.support import (
    at,
    fail_once,
    make_fares_df,
    make_df,
    make_line_records,
    make_record,
    rows,
)


@pytest.fixture
def layout(spark):
    return StructType.fromDDL("name string, n int, time timestamp_ntz, amount double")


def test_malformed_lines_keep_parseable_fields(spark, tmp_path, layout):
    # Synthetic test data, deliberately malformed.
    lines = {
        "fine,1,2013-03-10 02:30:00,1.5": (
            "fine",
            1,
            datetime(2013, 3, 10, 2, 30),
            1.5,
        ),
        " padded ,,,": (" padded ", None, None, None),
        '"a,""b""","2",,"3"': ('a,"b"', 2, None, 3.0),
        "back\\slash,99999999999,2013-13-01 00:00:00,$7.50": (
            "back\\slash",
            None,
            None,
            None,
        ),
        "#short,3": ("#short", 3, None, None),
        "long,4,,4" + "," * 30_000: ("long", 4, None, 4.0),
        "name,n,time,amount": ("name", None, None, None),
    }
    (tmp_path / "one.csv").write_text("\n".join(["", "  ", " NAME, wrong", "", *lines]))
    (tmp_path / "two.csv").write_text("name,n,time,amount\r\nwindows,5,,6\r\n")
    expected = sorted([*lines.values(), ("windows", 5, None, 6.0)])
    assert rows(read_csv_folder(spark, str(tmp_path), layout)) == expected
    assert (
        rows(parse_lines(read_lines(spark, str(tmp_path)), layout), *layout.names)
        == expected
    )


def test_all_readers_parse_only_decimal_numbers_and_tolerate_malformed_lines(
    spark, tmp_path, layout
):
    # Synthetic test data, deliberately malformed.
    amounts = dict.fromkeys(
        ["NaN", "Inf", "-Infinity", "12F", "7d", "0x1p3", "1e999", "1.2.3", "."]
    ) | {"-.5e1": -5.0}
    lines = [
        "header",
        *(f"{text},{text},,{text}" for text in amounts),
        'wide,1,,"2"' + "," * 1_100_000,
        "\0,\0",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.csv").write_text("\n".join(lines))
    expected = sorted(
        [
            *((text, None, None, amount) for text, amount in amounts.items()),
            ("wide", 1, None, 2.0),
        ]
    )
    expected.insert(0, ("\0", None, None, None))

    input_path = str(tmp_path / "in")
    output_path = str(tmp_path / "out")
    writer = read_csv_stream(spark, input_path, layout).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        output_path, checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    parsed_df = parse_lines(read_lines(spark, input_path), layout)
    for df in (
        read_csv_folder(spark, input_path, layout),
        parsed_df,
        spark.read.parquet(output_path),
    ):
        assert rows(df, *layout.names) == expected


@pytest.mark.parametrize("single_file", [False, True])
def test_result_round_trips_through_csv(spark, tmp_path, layout, single_file):
    names = [None, "", " padded ", 'a,"b"', "two\nlines", "Ｚ😀", "\\"]
    data = [(name, n, at(seconds=n / 1e6), 0.1 + n / 3) for n, name in enumerate(names)]
    df = spark.createDataFrame(data, layout).repartition(3)
    folder = tmp_path / "result"
    folder.mkdir()
    (folder / "stale.csv").write_text("left over\n")
    assert write_result(df, str(folder), single_file=single_file) == len(data)
    assert rows(read_result(spark, str(folder), layout)) == rows(df)
    assert len(list(folder.glob("*.csv"))) == (1 if single_file else 3)


def test_single_file_output_is_sorted_and_empty_output_has_header(spark, tmp_path):
    write_result(
        spark.range(50, numPartitions=5),
        str(tmp_path / "full"),
        single_file=True,
        order=[desc("id")],
    )
    write_result(spark.range(0), str(tmp_path / "empty"))
    assert next((tmp_path / "full").glob("*.csv")).read_text().split() == [
        "id",
        *map(str, range(49, -1, -1)),
    ]
    assert [path.read_text() for path in (tmp_path / "empty").glob("*.csv")] == ["id\n"]


def test_restore_preserves_line_order(spark, tmp_path):
    lines = ["", "header", *(f' line, "{n}" ' for n in range(200)), ""]
    archive_df = make_df(
        spark, make_line_records({"a.csv": lines}), LINE_SCHEMA
    ).repartition(4)
    restore_folder(archive_df, str(tmp_path / "files"))
    (restored_path,) = (tmp_path / "files").glob("*/part-*")
    assert restored_path.read_text() == "\n".join(lines) + "\n"


@pytest.mark.parametrize("lines_per_part", [1, 3])
def test_restore_to_multiple_parts_preserves_records(
    spark, tmp_path, layout, lines_per_part
):
    files = {
        "late header": ["", "", " ", "", "h", "a,1", "", "", "", "b,2", "c,3"],
        "_x/y": ["h", "d,4"],
        "none": ["h"],
    }
    restore_folder(
        make_df(spark, make_line_records(files), LINE_SCHEMA),
        str(tmp_path / "files"),
        lines_per_part,
    )
    assert rows(read_csv_folder(spark, str(tmp_path / "files"), layout), "n") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    files = {
        "a b+%41.csv": [f"line {n}" * (n % 3) for n in range(1, 600)],
        "b.csv": ["only"],
    }
    files["may 2/b.csv"] = ["same name"]
    (tmp_path / "may 2").mkdir()
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    try:
        numbered_lines = rows(read_lines(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert numbered_lines == sorted(
        tuple(line.values()) for line in make_line_records(files)
    )


def test_read_table_trims_column_names(spark, tmp_path):
    spark.range(1).toDF(" id ").write.parquet(str(tmp_path / "padded.parquet"))
    assert read_table(spark, str(tmp_path), "padded").columns == ["id"]


class TestPeriodTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return PeriodTable(spark, str(tmp_path / "table"), FARE_SCHEMA)

    def test_read_prunes_partitions(self, spark, table):
        assert table.read().collect() == []
        table.overwrite(
            make_fares_df(
                spark,
                *(
                    make_record(pickup_datetime=time)
                    for time in (at(0), at(6), at(7), None)
                ),
            )
        )
        weeks = table.periods(
            make_fares_df(
                spark,
                make_record(pickup_datetime=at(3)),
                make_record(pickup_datetime=None),
            )
        )
        assert weeks == {"2013-01-07", None}
        assert len(table.read(weeks).inputFiles()) == 2
        assert rows(table.read(weeks, with_partition=True), "pickup_week") == [
            (None,),
            *[(date(2013, 1, 7),)] * 2,
        ]

    def test_replace_periods_preserves_other_partitions(self, spark, table):
        table.overwrite(
            make_fares_df(
                spark,
                make_record(pickup_datetime=at(0)),
                make_record(pickup_datetime=at(7)),
            )
        )
        table.replace_periods(make_fares_df(spark, make_record(pickup_datetime=at(8))))
        assert rows(table.read(), "pickup_datetime") == [(at(0),), (at(8),)]

    def test_append_missing_does_not_duplicate_rows_with_nulls(self, spark, table):
        initial_records = [
            make_record(tip_amount=None),
            make_record(pickup_datetime=None),
        ]
        table.append_missing(make_fares_df(spark, *initial_records))
        table.append_missing(make_fares_df(spark, *initial_records, make_record()))
        assert rows(table.read()) == rows(
            make_fares_df(spark, *initial_records, make_record())
        )

    def test_small_file_compaction_recovers_after_interruption(
        self, spark, table, monkeypatch
    ):
        fares = [make_record(tip_amount=float(n)) for n in range(9)]
        for fare in fares:
            table.append(make_fares_df(spark, fare))
        partition_path = Path(table.path, "pickup_week=2013-01-07")
        fail_once(
            monkeypatch,
            table,
            "replace_periods",
            after=lambda *_: shutil.rmtree(partition_path),
        )
        with pytest.raises(InterruptedError):
            table.append_missing(make_fares_df(spark, fares[0]))
        table.append_missing(make_fares_df(spark, fares[0]))
        assert rows(table.read()) == rows(make_fares_df(spark, *fares))
        assert len(table.read().inputFiles()) == 1

    def test_uncommitted_files_from_failed_write_are_not_published(
        self, spark, table, tmp_path
    ):
        other_table = PeriodTable(spark, str(tmp_path / "other"), FARE_SCHEMA)
        other_table.append(make_fares_df(spark, make_record()))
        shutil.copytree(
            other_table.path,
            Path(table.path, "_temporary", "0", "task_201301070000_0001_m_000000"),
        )
        table.append_missing(make_fares_df(spark, make_record()))
        assert table.read().count() == 1


def test_temp_tables_are_written_to_checkpoint_folder(spark):
    (path,) = materialise(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    def create_folder() -> Path:
        return Path(create_temp_folder(spark, "test"))

    folder_before = create_folder()
    with pytest.raises(InterruptedError), scratch_scope():
        scoped_folders = [
            create_folder(),
            *run_concurrently(spark, [create_folder, create_folder]),
        ]
        assert all(folder.exists() for folder in scoped_folders)
        raise InterruptedError
    folder_after = create_folder()
    assert [
        folder.exists() for folder in (folder_before, *scoped_folders, folder_after)
    ] == [True, False, False, False, True]


def test_materialise_steps_keeps_only_final_result_until_released(spark):
    paths_before = set(Path(get_checkpoint_folder(spark)).iterdir())
    result_df = materialise_steps(
        spark, lambda: materialise(spark.range(5)).filter("id > 2")
    )
    assert (
        rows(result_df) == [(3,), (4,)]
        and len(set(Path(get_checkpoint_folder(spark)).iterdir()) - paths_before) == 1
    )
    release(result_df)
    assert set(Path(get_checkpoint_folder(spark)).iterdir()) == paths_before


def test_missing_checkpoint_folder_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_make_temporary_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        HadoopFileSystem(spark).make_temporary_folder(str(tmp_path))


def test_truncated_json_file_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "cut.json").write_text('{"report": "a')
    assert HadoopFileSystem(spark).read_json(str(tmp_path / "cut.json")) is None
