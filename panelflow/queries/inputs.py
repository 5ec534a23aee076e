"""Input readers and scratch storage helpers shared by the queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelflow.operators.series import country_series
from panelflow.runtime import new_scratch_path, repartition_if_small
from panelflow.schema import DIM_COUNTRY, Table
from panelflow.sources.folders import Folder
from panelflow.sources.tables import Archive, TableFolder
from panelflow.sources.tsv import write_published_files
from panelflow.sources.versioned import VersionedTable
from panelflow.study import DEFAULT_STUDY
from panelflow.warehouse.store import Warehouse


def read_repartitioned_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Read the archive with its lines partitioned across all cores, as parsing costs far more than I/O."""
    files, lines = TableFolder(spark, data_dir).archive()
    return Archive(files, repartition_if_small(lines))


def read_archive_and_members(
    spark: SparkSession, data_dir: str
) -> tuple[Archive, DataFrame]:
    return read_repartitioned_archive(spark, data_dir), TableFolder(
        spark, data_dir
    ).read(DIM_COUNTRY)


def read_member_series(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = ()
) -> DataFrame:
    """Read the member countries' series for the given measures (all five by default)."""
    study = DEFAULT_STUDY.only(*measures) if measures else DEFAULT_STUDY
    return country_series(*read_archive_and_members(spark, data_dir), study)


def restore_published_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archive's published gzipped files to a new scratch directory and return its path."""
    output_dir = new_scratch_path(spark, "published")
    write_published_files(TableFolder(spark, data_dir).archive(), output_dir)
    return output_dir


def write_header_folder(archive: Archive) -> str:
    """Write the archive's file metadata to a new streaming source directory and return its path."""
    output_dir = new_scratch_path(archive.files.sparkSession, "headers")
    archive.files.write.parquet(output_dir)
    return output_dir


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, tables: Sequence[Table]
) -> Warehouse:
    """Copy the given tables into a new scratch warehouse, for queries that modify them."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    return warehouse.copy_from(TableFolder(spark, data_dir), tables)


def write_and_read_back(df: DataFrame, table_name: str) -> DataFrame:
    """Write a DataFrame to a new scratch table and read it back."""
    spark = df.sparkSession
    return VersionedTable(Folder(spark, new_scratch_path(spark, table_name))).replace(
        df
    )
