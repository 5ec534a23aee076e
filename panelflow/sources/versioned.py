"""Versioned Parquet tables with atomic writes.

Overwriting a folder deletes the old data before the new data is committed, so a failed job loses
the table. Here each overwrite goes to a new version folder, which becomes visible only once it has
a commit marker. A `PART` column, if present, partitions the data and is not stored in the files::

    fact_migration/v000002/_COMMITTED
    fact_migration/v000002/s000000/in_part=1-1/...            rows written by the overwrite
    fact_migration/v000002/s000001/in_part=1-6/...            rows appended since
    fact_migration/v000002/s000002-revision/in_part=1-1/...   replaces this partition's earlier rows

Nothing is deleted, so running readers stay valid. Each table must have one writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from panelflow.sources.folders import Folder

PART = "in_part"

_COMMIT_MARKER = "_COMMITTED"
_REVISION_SUFFIX = "-revision"


class VersionedTable:
    """A versioned Parquet table in a folder. Without a `schema`, reads infer it from the files."""

    def __init__(
        self, folder: Folder, schema: str | None = None, compression: str | None = None
    ):
        self.folder = folder
        self.schema = schema
        self.compression = compression

    def current(self) -> Folder | None:
        """Return the latest committed version, if any."""
        versions = (self.folder / name for name in reversed(self._version_names()))
        return next(
            (version for version in versions if (version / _COMMIT_MARKER).exists()),
            None,
        )

    def create(self) -> Folder:
        """Commit an empty version if the table does not exist, and return the current version."""
        version = self.current()
        if version is None:
            version = self._next_version()
            version.mark(_COMMIT_MARKER)
        return version

    def segments(self) -> list[Folder]:
        """Return the current version's segment folders, one per write, oldest first."""
        version = self.current()
        names = version.names() if version else []
        return [version / name for name in names if name.startswith("s")]

    def superseded(self) -> list[Folder]:
        """Return old versions and overwritten partitions, which a retention policy may delete."""
        current = self.current()
        versions = [self.folder / name for name in self._version_names()]
        return versions[: versions.index(current)] + self._parts()[1] if current else []

    def location(self) -> str:
        """Return a folder path or glob pattern that covers only the current data files."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"There is no table at {self.folder.path}")
        has_revisions = any(name.endswith(_REVISION_SUFFIX) for name in version.names())
        active, superseded = self._parts() if has_revisions else ([], [])
        subpaths = ",".join(
            folder.path.removeprefix(f"{version.path}/") for _, folder in active
        )
        return version.absolute() + (f"/{{{subpaths}}}" if superseded else "")

    def read(self) -> DataFrame:
        return self._scan([self.location()], self.schema)

    def read_parts(self, predicate: Callable[[str], bool]) -> DataFrame:
        """Read partitions whose value matches `predicate`, pruning the rest before file listing."""
        active = self._parts()[0]
        if any(value is None for value, _ in active):
            raise ValueError(
                f"{self.folder.path} has rows outside any part; replace it first"
            )
        return self._scan(
            [folder.path for value, folder in active if predicate(value)], self.schema
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`, which may derive from it, and read them back."""
        version = self._next_version()
        _write(rows, version / _segment_name(0), self.compression)
        version.mark(_COMMIT_MARKER)
        return self._scan([version.path], rows.drop(PART).schema)

    def append(self, rows: DataFrame) -> None:
        self._add_segment(rows, "")

    def revise(self, rows: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in `rows`, and read the written rows back."""
        return self._scan(
            [self._add_segment(rows, _REVISION_SUFFIX).path], rows.drop(PART).schema
        )

    def _add_segment(self, rows: DataFrame, suffix: str) -> Folder:
        """Write to a staging folder that readers ignore, then commit it with a single rename."""
        version = self.create()
        staging = version / f"_pending-{uuid.uuid4().hex}"
        _write(rows, staging, self.compression)
        segment = version / (_segment_name(len(self.segments())) + suffix)
        staging.rename(segment)
        return segment

    def _parts(self) -> tuple[list[tuple[str | None, Folder]], list[Folder]]:
        """Return the active (partition value, path) pairs and the superseded partition folders."""
        active, superseded, overwritten = [], [], set()
        for segment in reversed(self.segments()):
            for name in segment.names():
                if name in overwritten:
                    superseded.append(segment / name)
                elif name.startswith(f"{PART}="):
                    active.append((name.removeprefix(f"{PART}="), segment / name))
                    overwritten |= (
                        {name} if segment.path.endswith(_REVISION_SUFFIX) else set()
                    )
                elif name.endswith(".parquet"):
                    active.append((None, segment / name))
        return active, superseded

    def _scan(self, paths: Sequence[str], schema: StructType | str | None) -> DataFrame:
        reader = self.folder.spark.read.option("recursiveFileLookup", True)
        return reader.load(list(paths), "parquet", schema)

    def _version_names(self) -> list[str]:
        return [
            name
            for name in self.folder.names()
            if name[0] == "v" and name[1:].isdigit()
        ]

    def _next_version(self) -> Folder:
        """Return a version folder numbered above all others, including uncommitted ones."""
        max_version = max((int(name[1:]) for name in self._version_names()), default=0)
        return self.folder / f"v{max_version + 1:06d}"


def _segment_name(index: int) -> str:
    return f"s{index:06d}"


def _write(rows: DataFrame, target: Folder, compression: str | None) -> None:
    partition_col = PART if PART in rows.columns else None
    rows.write.parquet(target.path, partitionBy=partition_col, compression=compression)
