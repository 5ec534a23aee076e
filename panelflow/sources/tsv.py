"""Read and write published files: gzipped, tab-separated UTF-8 text with a header line.

An input folder may contain, at any depth:

* downloaded files, whose names start with the dataset code. If a dataset has several files, each
  name must also include the release date, optionally with hour and minute, as in
  ``demo_gind_2025-03-14.tsv.gz`` or ``demo_gind_20250314T1100.tsv.gz``;
* chunked files, ``file_id=<id>/piece=<n>/*.gz``, where each chunk starts with the header. The
  ``_manifest`` table lists datasets and release times. `write_published_files` writes this layout.
"""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    regexp_extract,
    regexp_replace,
    rpad,
    sequence,
    spark_partition_id,
    translate,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from panelflow.runtime import broadcast_if_small, durable, get_parallelism
from panelflow.sources.folders import Folder
from panelflow.sources.tables import FILES_SCHEMA, Archive, create_literal_df

_MANIFEST = "_manifest/files"
_MANIFEST_SCHEMA = (
    "file_id bigint, file_name string, dataset string, "
    "released_at timestamp_ntz, received_at timestamp_ntz"
)
_CHUNK_PATH_PATTERN = r"/file_id=(-?[0-9]+)/piece=([0-9]+)/[^/]+$"
_RELEASE_TIME_PATTERN = (
    r"(?<![0-9])[12][0-9]{3}-?[01][0-9]-?[0-3][0-9](T[0-9]{4})?(?![0-9])"
)
_LINE_NUMBERS_PER_CHUNK = 10**10
# The ids of ``monotonically_increasing_id`` start at a multiple of this in every task.
_IDS_PER_TASK = 2**33
_MIN_LINES_PER_CHUNK = 20_000
_MAX_LINES_PER_CHUNK = 2_000_000


class UnorderedReleases(ValueError):
    """Raised when a dataset has several files and their release order cannot be determined."""


def write_published_files(
    archive: Archive, folder: str, lines_per_piece: int | None = None
) -> None:
    """Write an archive to a new folder as gzipped text.

    Gzip is not splittable, so large files are divided into chunks that are written and read in
    parallel. The default chunk size gives each core a few chunks.
    """
    if lines_per_piece is None:
        target_lines = archive.lines.count() // (
            4 * get_parallelism(archive.lines.sparkSession)
        )
        lines_per_piece = min(
            max(target_lines, _MIN_LINES_PER_CHUNK), _MAX_LINES_PER_CHUNK
        )
    sizes = archive.lines.groupBy("file_id").agg(
        ceil(count("*") / lines_per_piece).alias("pieces")
    )
    files = durable(archive.files.join(sizes, "file_id", "left").fillna(1, ["pieces"]))
    headers = files.select(
        "file_id",
        explode(sequence(lit(0), col("pieces") - 1)).alias("piece"),
        lit(False).alias("is_body"),
        col("header").alias("text"),
    )
    # Include the input partition id in the hash so that duplicate lines also spread across chunks.
    chunk_counts = broadcast_if_small(files.select("file_id", "pieces"))
    data_lines = archive.lines.join(chunk_counts, "file_id").select(
        "file_id",
        pmod(xxhash64("line_no", spark_partition_id()), col("pieces")).alias("piece"),
        lit(True).alias("is_body"),
        coalesce("line", lit("")).alias("text"),
    )
    (
        headers.unionByName(data_lines)
        .repartition("file_id", "piece")
        .sortWithinPartitions("file_id", "piece", "is_body")
        .drop("is_body")
        .write.partitionBy("file_id", "piece")
        .option("zlib.compress.level", "BEST_SPEED")
        .text(folder, compression="gzip")
    )
    archive.files.drop("header").write.parquet(f"{folder}/{_MANIFEST}")


def read_published_files(
    spark: SparkSession,
    folder: str,
    datasets: Sequence[str] = (),
    need_all: bool = True,
) -> Archive:
    """Read the ``*.gz`` files under a folder as text, opening only those of `datasets` if given.

    With `need_all`, raise if a folder of downloads is missing a requested dataset. A missing or
    misnamed file would otherwise be indistinguishable from an empty dataset.

    `line_no` starts at 1 for the header, or at n * 10**10 + 1 in chunk n. Lines are first staged as
    Parquet in the shared folder, so each file is decompressed exactly once and downstream work is
    distributed across the cluster even if one file contains most of the lines.
    """
    root = Folder(spark, folder)
    if (root / _MANIFEST).exists():
        manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet((root / _MANIFEST).path)
    else:
        manifest = _list_downloads(root, datasets)
    # Safe to collect: one row per file is less than Spark's own file listing already holds.
    entries = (
        manifest.filter(col("dataset").isin(*datasets)) if datasets else manifest
    ).collect()
    _require_release_order(entries)
    missing = sorted(set(datasets) - {file.dataset for file in entries})
    if missing and need_all and not (root / _MANIFEST).exists():
        raise FileNotFoundError(f"{folder} has no file of {', '.join(missing)}")

    staged_df = _stage_lines(root, [file.file_id for file in entries])
    mismatch = raise_error(
        concat(lit("Pieces differ in their header: file "), "file_id")
    )
    header = when(F.min("line") == F.max("line"), F.min("line")).otherwise(mismatch)
    headers = (
        staged_df.filter("is_header").groupBy("file_id").agg(header.alias("header"))
    )
    files = create_literal_df(spark, entries, _MANIFEST_SCHEMA).join(headers, "file_id")
    files = durable(files.select(*StructType.fromDDL(FILES_SCHEMA).names))
    return Archive(files, staged_df.filter("NOT is_header").drop("is_header"))


def _read_gzip_files(spark: SparkSession, root: Folder, file_format: str) -> DataFrame:
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.gz")
    return reader.load(root.path, file_format)


def _file_id() -> Column:
    """Extract the file id from a chunk's path, falling back to a hash of the file name."""
    path_id = regexp_extract("_metadata.file_path", _CHUNK_PATH_PATTERN, 1).try_cast(
        "bigint"
    )
    return coalesce(path_id, xxhash64("_metadata.file_name"))


def _list_downloads(root: Folder, datasets: Sequence[str]) -> DataFrame:
    """Build a manifest from file names alone. Timestamps are null for names without a date."""
    name = col("_metadata.file_name")
    patterns = [
        re.escape(code) + "(?![A-Za-z0-9])" for code in sorted(datasets, reverse=True)
    ]
    dataset = regexp_extract(name, "^(" + "|".join([*patterns, "[^.]*"]) + ")", 1)
    digits = translate(regexp_extract(name, _RELEASE_TIME_PATTERN, 0), "-T", "")
    time_str = regexp_replace(
        rpad(digits, 12, "0"), "(....)(..)(..)(..)(..)", "$1-$2-$3 $4:$5"
    )
    released_at = time_str.try_cast("timestamp_ntz")
    files = _read_gzip_files(root.spark, root, "binaryFile")
    manifest = files.select(_file_id(), name, dataset, released_at, released_at)
    return manifest.toDF(*StructType.fromDDL(_MANIFEST_SCHEMA).names)


def _require_release_order(files: Sequence[Row]) -> None:
    dataset_counts = Counter(file.dataset for file in files)
    id_counts = Counter(file.file_id for file in files)
    ambiguous_names = {
        file.file_name
        for file in files
        if id_counts[file.file_id] > 1
        or (dataset_counts[file.dataset] > 1 and file.released_at is None)
    }
    if ambiguous_names:
        raise UnorderedReleases(
            f"Cannot tell which release is newest: {', '.join(sorted(ambiguous_names))}. "
            "Give each file of a dataset its own name, with the day of its release"
        )


def _stage_lines(root: Folder, file_ids: Sequence[int]) -> DataFrame:
    """Number the lines of these files, including headers, and stage them in the shared folder."""
    # Read one file per task, so a line's offset in the task equals its offset in the file.
    spark = root.spark
    read_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    read_session.conf.set("spark.sql.files.maxPartitionBytes", 1)
    read_session.conf.unset("spark.sql.files.maxPartitionNum")
    offset = monotonically_increasing_id() % _IDS_PER_TASK
    chunk_id = regexp_extract("_metadata.file_path", _CHUNK_PATH_PATTERN, 2).try_cast(
        "bigint"
    )
    lines = _read_gzip_files(read_session, root, "text").filter(
        _file_id().isin(*file_ids)
    )
    lines = lines.select(
        _file_id().alias("file_id"),
        (zeroifnull(chunk_id) * _LINE_NUMBERS_PER_CHUNK + offset + 1).alias("line_no"),
        col("value").alias("line"),
    )
    is_header = col("line_no") % _LINE_NUMBERS_PER_CHUNK == 1
    return durable(lines.withColumn("is_header", is_header), spark)
