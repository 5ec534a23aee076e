"""Tests for reading and writing gzipped TSV files."""

import gzip
import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from panelflow.operators.audit import find_invalid_lines_with_file_name
from panelflow.operators.series import country_series
from panelflow.sources.tsv import (
    UnorderedReleases,
    read_published_files,
    write_published_files,
)
from tests.helpers import (
    make_archive,
    make_members,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)


def write_gzip(path, text, mtime=0):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(text.encode()))
    os.utime(path, (mtime, mtime))


def test_chunked_archive_round_trips(spark, tmp_path):
    header = "freq,geo\\TIME\t2008 "
    body = [f"A,Ż{i}\t{i} " for i in range(200)] + [header, '"A,\t"', "", " "] * 2
    archive = make_archive(spark, ("big", header, body), ("empty", "geo", []))
    folder = tmp_path / "with space"
    write_published_files(archive, str(folder), lines_per_piece=50)

    chunks = [
        gzip.decompress(path.read_bytes()) for path in folder.glob("file_id=1/*/*.gz")
    ]
    assert len(chunks) == 5
    assert all(chunk.decode().startswith(header + "\n") for chunk in chunks)

    restored = read_published_files(spark, str(folder))
    assert collect_sorted_rows(restored.files) == collect_sorted_rows(archive.files)
    assert Counter(collect_sorted_rows(restored.lines, "file_id", "line")) == Counter(
        (1, x) for x in body
    )
    assert restored.lines.select("line_no").distinct().count() == len(body)


def test_release_metadata_comes_from_file_name_not_mtime(spark, tmp_path):
    write_gzip(
        tmp_path / "demo_gind_20250314T1105_tsv.gz", "\ufeffgeo\t2008\r\nAT\t2\r\n", 100
    )
    write_gzip(
        tmp_path / "older" / "demo_gind.2025-03-14.tsv.gz", "geo\t2008 \nAT\t1", 900
    )
    (tmp_path / "notes.txt").write_text("not a published file")

    archive = read_published_files(spark, str(tmp_path), ["demo_gind"])
    assert collect_sorted_rows(archive.files, "released_at", "dataset", "header") == [
        (datetime(2025, 3, 14), "demo_gind", "geo\t2008 "),
        (datetime(2025, 3, 14, 11, 5), "demo_gind", "geo\t2008"),
    ]
    assert collect_sorted_rows(
        country_series(archive, make_members(spark, "AT")), "filled"
    ) == [([2],)]


@pytest.mark.parametrize(
    "other", ["demo_gind.tsv.gz", "copy/demo_gind_2025-03-14.tsv.gz"]
)
def test_rejects_ambiguous_release_order(spark, tmp_path, other):
    for name in ("demo_gind_2025-03-14.tsv.gz", other):
        write_gzip(tmp_path / name, "geo\t2008\n")
    with pytest.raises(UnorderedReleases, match="which release is newest"):
        read_published_files(spark, str(tmp_path), ["demo_gind"])


@pytest.mark.parametrize("in_pieces", [False, True])
def test_skips_files_of_unrequested_datasets(spark, tmp_path, in_pieces):
    folder = tmp_path / "files"
    if in_pieces:
        files = ("demo_gind", "geo\t2008", ["AT\t1"]), ("demo_gind2", "geo", [])
        write_published_files(make_archive(spark, *files), str(folder))
        (excluded_path,) = folder.glob("file_id=2/*/*.gz")
    else:
        write_gzip(folder / "demo_gind.tsv.gz", "geo\t2008\nAT\t1")
        excluded_path = folder / "demo_gind2.tsv.gz"
    # Deliberately corrupt the file so that any attempt to read it fails.
    excluded_path.write_bytes(b"no gzip")
    archive = read_published_files(spark, str(folder), ["demo_gind"])
    assert collect_sorted_rows(archive.lines, "line") == [("AT\t1",)]


def test_invalid_lines_report_file_name_and_line_number_without_shuffle(
    spark, tmp_path
):
    for size in range(1, 21):
        write_gzip(
            tmp_path / f"set{size}.gz",
            "geo\t2008\n" + "AT\t1\n" * size + "a,b\t1\nPL\t1",
        )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        archive = read_published_files(spark, str(tmp_path))
        assert "Exchange" not in get_physical_plan(archive.lines)
    expected = [(size + 2, f"set{size}.gz", "bad_key") for size in range(1, 21)]
    assert (
        collect_sorted_rows(
            find_invalid_lines_with_file_name(archive), "line_no", "file_name", "reason"
        )
        == expected
    )


def test_rejects_chunks_with_mismatched_headers(spark, tmp_path):
    write_published_files(
        make_archive(spark, ("any", "geo\t2008", [])), str(tmp_path / "files")
    )
    write_gzip(tmp_path / "files/file_id=1/piece=1/a.gz", "geo\t2009\n")
    with pytest.raises(SparkRuntimeException, match="differ in their header"):
        read_published_files(spark, str(tmp_path / "files"))
