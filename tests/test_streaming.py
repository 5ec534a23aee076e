"""Tests for streaming jobs with late, out-of-order and duplicate data, and mid-batch failures."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from panelflow.operators import series
from panelflow.runtime import get_shared_folder
from panelflow.schema import FACT_INDICATOR
from panelflow.sources.folders import Folder
from panelflow.sources.tables import LINES_SCHEMA, TableFolder, create_literal_df
from panelflow.sources.versioned import VersionedTable
from panelflow.streaming.deliveries import ValidatedLoadJob, NetBalanceJob
from panelflow.streaming.releases import FilledSeriesSink, LatestValuesSink
from panelflow.streaming.state import KeyedTable
from tests.helpers import (
    day,
    make_archive,
    make_members,
    collect_sorted_rows,
    session_settings,
    inject_crash,
)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    headers = ("geo\t2008\t2009\t2010", "geo\t2009\t2010\t2011", "geo\t2011")
    folder = str(tmp_path_factory.mktemp("releases") / "files")
    make_archive(
        spark, *(("demo_gind", header, []) for header in headers)
    ).files.write.parquet(folder)
    return folder


def ingest_batch(job, inbox, *rows):
    create_literal_df(job.spark, rows, job.schema).write.parquet(inbox, mode="append")
    job.catch_up(inbox)


def test_late_release_only_adds_observations_absent_from_newer_releases(
    spark, files, inbox, location
):
    invalid_lines = [(2, 2, None), (9, 1, "x")]
    ingest_batch(
        LatestValuesSink(spark, files, location),
        inbox,
        (2, 1, "AT\t:\t20 p\t30"),
        *invalid_lines,
    )
    with inject_crash(KeyedTable, "update", after=True), pytest.raises(
        StreamingQueryException
    ):
        ingest_batch(
            LatestValuesSink(spark, files, location), inbox, (1, 1, "AT\t1\t2\t99")
        )

    job = LatestValuesSink(spark, files, location)
    job.catch_up(inbox)
    assert collect_sorted_rows(
        job.read(), "series", "year", "value", "flag", "file_id"
    ) == [
        ("geo=AT", 2008, 1.0, None, 1),
        ("geo=AT", 2009, None, None, 2),
        ("geo=AT", 2010, 20.0, "p", 2),
        ("geo=AT", 2011, 30.0, None, 2),
    ]


def test_running_stream_reinterpolates_revised_series(spark, files, inbox, location):
    steps = [
        ([(2, 1, "AT\t10\t:\t30"), (2, 2, "PL\t:\t:\t7")], [10, 20, 30]),
        ([(3, 1, "AT\t:")], [10, 10, 10]),
        ([(1, 1, "AT\t4\t5\t6"), (2, 1, "AT\t10\t:\t30")], [4, 10, 10, 10]),
    ]
    job = FilledSeriesSink(make_members(spark, "AT", "PL"), files, location)
    create_literal_df(spark, [], LINES_SCHEMA).write.parquet(inbox)
    query = job.start(inbox, interval="100 milliseconds")
    try:
        for lines, expected_austria in steps:
            create_literal_df(spark, lines, LINES_SCHEMA).write.parquet(
                inbox, mode="append"
            )
            query.processAllAvailable()
            actual = collect_sorted_rows(job.read(), "code", "year", "filled")
            assert [filled for _, _, filled in actual] == [*expected_austria, 7, 7, 7]
    finally:
        query.stop()


def test_running_stream_ingests_new_release_whether_lines_or_header_arrive_first(
    spark, inbox, location, tmp_path
):
    header = "geo\t2008\t2009\t2010"
    members_df = make_members(spark, "AT", "PL")
    old_lines = ["AT\t1\t:\t3", "PL\t1\t:\t3"]
    new_lines = ["AT\t1\t:\t9", "PL\t5\t:\t3"]
    archive = make_archive(
        spark, ("demo_gind", header, old_lines), ("demo_gind", header, new_lines)
    )
    headers_path = str(tmp_path / "headers")
    archive.files.filter("file_id = 1").write.parquet(headers_path)
    archive.lines.filter("file_id = 1 OR line_no = 1").write.parquet(inbox)

    job = FilledSeriesSink(members_df, headers_path, location)
    query = job.start(inbox, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.pending.read(), "line") == [(new_lines[0],)]
        archive.files.filter("file_id = 2").write.parquet(headers_path, mode="append")
        query.processAllAvailable()
        assert collect_sorted_rows(
            job.read().filter("year = 2009"), "code", "filled"
        ) == [("AT", 5), ("PL", 2)]
        archive.lines.filter("file_id = 2 AND line_no = 2").write.parquet(
            inbox, mode="append"
        )
        query.processAllAvailable()
    finally:
        query.stop()

    batch_df = series.explode_series(
        series.country_series(archive, members_df), series.COUNTRY_KEYS
    )
    stored_df = VersionedTable(Folder(spark, f"{location}/filled_series")).read()
    assert collect_sorted_rows(stored_df, *batch_df.columns) == collect_sorted_rows(
        batch_df
    )
    assert job.pending.read().isEmpty()


def test_single_series_micro_batch_reads_only_its_bucket(spark, files, inbox, location):
    job = LatestValuesSink(spark, files, location)
    ingest_batch(job, inbox, *((1, i, f"C{i}\t1") for i in range(100)))
    ingest_batch(job, inbox, (2, 1, "C7\t2"))
    (bucket_dir,) = Path(location).glob("newest_values/*/*-revision/*=*")

    # Deliberately corrupt the other buckets so that reading any of them fails.
    data_files = Path(location).glob("newest_values/*/*/*/*.parquet")
    other_bucket_files = [
        file for file in data_files if file.parent.name != bucket_dir.name
    ]
    assert [file.write_bytes(b"?") for file in other_bucket_files] == [1] * (
        job.table.buckets - 1
    )
    ingest_batch(job, inbox, (3, 1, "C7\t3"))


def test_large_bucket_is_merged_in_multiple_tasks(
    spark, files, inbox, location, monkeypatch
):
    monkeypatch.setattr("panelflow.streaming.state._ROWS_PER_TASK", 40, raising=False)
    job = LatestValuesSink(spark, files, location)
    for cells in ("1 z\t:\t5", "1 é\t-2\t4 p"):
        ingest_batch(job, inbox, *((1, i, f"C{i}\t{cells}") for i in range(100)))
    expected = [(2008, 1, "é"), (2009, -2, None), (2010, 5, None)] * 100
    assert collect_sorted_rows(job.read(), "year", "value", "flag") == sorted(expected)
    assert len(job.read().inputFiles()) > 8


def test_validated_micro_batch_leaves_no_temp_files(
    spark, small_tables, inbox, location
):
    job = ValidatedLoadJob(
        spark, TableFolder(spark, small_tables), FACT_INDICATOR, location
    )
    scratch_dir = Folder(spark, get_shared_folder(spark))
    names_before = scratch_dir.names()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ingest_batch(job, inbox, (1, -1, 1, 1, 3, 1.0, False, None, 1, day(1), day(1)))
    assert collect_sorted_rows(job.read(), "reason") == [("orphan:country_id",)]
    assert scratch_dir.names() == names_before


def test_rows_are_written_exactly_once_after_crash_between_table_writes(
    spark, small_tables, inbox, location
):
    def make_staged_row(value, country_id=1, received_day=1):
        return (
            1,
            country_id,
            1,
            1,
            3,
            value,
            False,
            None,
            1,
            day(1),
            day(received_day),
        )

    job = ValidatedLoadJob(
        spark, TableFolder(spark, small_tables), FACT_INDICATOR, location
    )
    first_batch = (
        make_staged_row(1.0),
        make_staged_row(1.0),
        make_staged_row(float("nan")),
        make_staged_row(None, country_id=-1),
    )
    quarantine_crash = inject_crash(
        VersionedTable, "append", lambda table, _: table is job.quarantine
    )
    with quarantine_crash, pytest.raises(StreamingQueryException):
        ingest_batch(job, inbox, *first_batch)
    assert job.read().count() == 1

    job.catch_up(inbox)
    ingest_batch(
        job,
        inbox,
        *first_batch,
        make_staged_row(1.0, received_day=2),
        make_staged_row(1.0, country_id=-1, received_day=3),
    )
    assert collect_sorted_rows(job.daily_outcomes().drop("day")) == [
        ("accepted", 2, 0),
        ("not_null", 1, 0),
        ("orphan", 1, 1),
        ("range", 1, 0),
    ]


def test_revision_replaces_count_instead_of_accumulating(
    spark, small_tables, inbox, location
):
    def make_staged_row(migrants, flow_type_id, revised_day):
        return (
            None,
            1,
            20,
            flow_type_id,
            1,
            migrants,
            None,
            None,
            1,
            day(revised_day),
            day(30),
        )

    steps = [
        (
            [
                make_staged_row(100, 1, revised_day=5),
                make_staged_row(40, 2, revised_day=5),
            ],
            (100, 40, 60),
        ),
        (
            [
                make_staged_row(999, 1, revised_day=4),
                make_staged_row(50, 2, revised_day=6),
            ],
            (100, 50, 50),
        ),
        ([make_staged_row(7, flow_type_id=99, revised_day=9)], (100, 50, 50)),
        (
            [
                make_staged_row(None, 1, revised_day=7),
                make_staged_row(50, 2, revised_day=6),
            ],
            (0, 50, -50),
        ),
    ]
    for rows, expected in steps:
        job = NetBalanceJob(spark, TableFolder(spark, small_tables), location)
        ingest_batch(job, inbox, *rows)
        assert collect_sorted_rows(job.read().filter("time_id = 20")) == [
            (1, 20, *expected)
        ]
