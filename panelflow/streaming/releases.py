"""Streaming jobs that update series from releases, with headers and lines in separate folders."""

from abc import abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    inline,
    isnull,
    sort_array,
    struct,
)

from panelflow.operators import series
from panelflow.operators.lines import (
    filter_to_members,
    get_series_lines,
    get_study_lines,
    with_headers,
)
from panelflow.sources.tables import FILES_SCHEMA, LINES_SCHEMA, Archive
from panelflow.sources.versioned import VersionedTable
from panelflow.streaming.job import StreamJob
from panelflow.streaming.state import KeyedTable, PackedTable
from panelflow.study import DEFAULT_STUDY, Study

_RECORD_SCHEMA = (
    "year int, value double, flag string, file_id bigint, released_at timestamp_ntz"
)
_INTERPOLATION_SCHEMA = "filled double, is_interpolated boolean"


class _ReleaseJob(StreamJob):
    """Base job for lines whose file metadata is stored as Parquet under `files_path`.

    Metadata may arrive at any time. Lines without it are buffered in the `pending` table and
    processed as soon as it arrives.
    """

    def __init__(self, spark: SparkSession, files_path: str, location: str):
        super().__init__(spark, location, LINES_SCHEMA)
        self.files = files_path
        self.pending = VersionedTable(self.folder / "pending", LINES_SCHEMA)
        self.pending.create()

    @abstractmethod
    def absorb_release(self, archive: Archive) -> None:
        """Update the output table from the lines that have file metadata."""

    def arrivals(self, input_path: str) -> DataFrame:
        """Stream the lines plus a placeholder per new file, so a late header triggers a batch."""
        file_ids = self.follow(self.files, FILES_SCHEMA).select("file_id")
        return (
            super().arrivals(input_path).unionByName(file_ids, allowMissingColumns=True)
        )

    def absorb(self, batch_df: DataFrame) -> None:
        files = self.spark.read.schema(FILES_SCHEMA).parquet(
            self.files, recursiveFileLookup=True
        )
        file_ids = files.select("file_id")
        pending_df = self.pending.read()
        unmatched_df = with_headers(batch_df, file_ids, "left_anti")
        if (
            self.pending.segments()
            and not with_headers(pending_df, file_ids, "left_semi").isEmpty()
        ):
            self.absorb_release(Archive(files, batch_df.union(pending_df)))
            self.pending.replace(
                unmatched_df.union(with_headers(pending_df, file_ids, "left_anti"))
            )
        else:
            self.absorb_release(Archive(files, batch_df))
            if not unmatched_df.isEmpty():
                self.pending.append(unmatched_df)


def _get_latest_values(statements: DataFrame, keys: list[str]) -> DataFrame:
    latest = F.max(struct("released_at", "file_id", "value", "flag")).alias("newest")
    return (
        statements.groupBy(*keys, "year").agg(latest).select(*keys, "year", "newest.*")
    )


def _get_latest_values_in_batch(
    statements: pa.RecordBatch, keys: list[str]
) -> pa.RecordBatch:
    """Arrow equivalent of `_get_latest_values` for the rows of one `PackedTable` task."""
    group_cols = {key: statements[key].indices.fill_null(-1) for key in keys}
    group_cols["year"] = statements["year"]
    order_cols = {
        name: statements[name] for name in ("released_at", "file_id", "value")
    }
    columns = group_cols | order_cols | {"flag": statements["flag"].dictionary_decode()}
    sort_keys = [(name, "descending") for name in columns]
    sorted_indices = pc.sort_indices(pa.record_batch(columns), sort_keys).to_numpy()
    key_changed = [
        np.diff(col.to_numpy()[sorted_indices]) != 0 for col in group_cols.values()
    ]
    return statements.take(
        sorted_indices[np.append(True, np.logical_or.reduce(key_changed))]
    )


class LatestValuesSink(_ReleaseJob):
    """Upserts the latest published value per series and year into the ``newest_values`` table."""

    def __init__(
        self,
        spark: SparkSession,
        files_path: str,
        location: str,
        study: Study = DEFAULT_STUDY,
    ):
        super().__init__(spark, files_path, location)
        self.years = study.years
        schema = f"dataset string, series string, {_RECORD_SCHEMA}"
        self.table = PackedTable(
            self.folder / "newest_values", schema, series.BREAKDOWN_KEYS
        )

    def absorb_release(self, archive: Archive) -> None:
        def extract_records(lines: DataFrame) -> DataFrame:
            latest_df = series.get_latest_records(lines, series.FAMILY_KEYS, self.years)
            return series.explode_records(latest_df, self.table.keys)

        changes = series.apply_per_family(
            get_series_lines(archive, self.years), extract_records
        )
        self.table.update(changes, _get_latest_values_in_batch)

    def read(self) -> DataFrame:
        return self.table.read()


class FilledSeriesSink(_ReleaseJob):
    """Maintains the members' gap-filled series, one row per year, in the ``filled_series`` table.

    Each series affected by a micro-batch is recomputed from its published values, so interpolated
    values never go stale and are never treated as observations.
    """

    def __init__(
        self,
        members: DataFrame,
        files_path: str,
        location: str,
        study: Study = DEFAULT_STUDY,
    ):
        super().__init__(members.sparkSession, files_path, location)
        self.members, self.study = members, study
        schema = (
            f"measure string, code string, {_RECORD_SCHEMA}, {_INTERPOLATION_SCHEMA}"
        )
        self.table = KeyedTable(
            self.folder / "filled_series", schema, series.COUNTRY_KEYS
        )

    def absorb_release(self, archive: Archive) -> None:
        lines = get_study_lines(archive, self.study)
        keys = self.table.keys
        latest_df = series.get_latest_records(lines, keys, self.study.years)
        changes = series.explode_records(
            filter_to_members(latest_df, "code", self.members), keys
        )
        self.table.update(changes, _recompute_filled_series)

    def read(self) -> DataFrame:
        return self.table.read().drop("file_id", "released_at")


def _recompute_filled_series(statements: DataFrame, keys: list[str]) -> DataFrame:
    record = struct("year", "value", "flag", "file_id", "released_at")
    records = sort_array(collect_list(record)).alias("statements")
    filled_df = series.with_series_arrays(
        _get_latest_values(statements, keys).groupBy(*keys).agg(records)
    )
    exploded_df = filled_df.select(*keys, inline(arrays_zip("statements", "filled")))
    exploded_df = exploded_df.select(*keys, "statements.*", "filled")
    return exploded_df.withColumn("is_interpolated", isnull("value"))
