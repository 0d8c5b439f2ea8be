"""Versioned tables that persist between runs and are updated one batch at a time.

Each write goes to a new subdirectory, `version=<number>-<kind>-<label>`, and is committed once Spark writes its
success marker. Partial writes are therefore never read, the previous state stays readable during a write, and the
label serves as the batch's idempotency key. Assumes a single writer at a time.

A table deletes superseded versions only if it wrote them itself, in the same run, and records their labels
as empty marker files under `_applied`.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tabulon.operators.aggregates import max_row_by, sum_by
from tabulon.sources import paths
from tabulon.sources.writers import SUCCESS_MARKER_OPTIONS, SUCCESS_MARKER

FULL = "full"
CHANGES = "changes"
MERGED = "merged"


def validate_label(label: str) -> str:
    """Return the label, or raise ValueError if it is not safe to use in a directory name."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", label):
        raise ValueError(
            f"a label holds letters, digits, '_', '.' and '-', not {label!r}"
        )
    return label


@dataclass(frozen=True)
class Version:
    """A version directory: one batch's delta (`changes`), compacted deltas (`merged<level>`) or a snapshot (`full`)."""

    number: int
    kind: str
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> "Version":
        """Parse a version from its directory path."""
        number, kind, label = path.rpartition("/version=")[2].split("-", 2)
        return cls(int(number), kind, label, path)

    @property
    def level(self) -> float:
        """The compaction level. A compacted version supersedes the lower-level versions immediately before it."""
        return (
            math.inf
            if self.kind == FULL
            else 0 if self.kind == CHANGES else int(self.kind.removeprefix(MERGED))
        )


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of numbered versions, in any file format."""

    spark: SparkSession
    path: str

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = paths.glob(self.spark, f"{self.path}/version=*/{SUCCESS_MARKER}")
        return [
            Version.at(marker.removesuffix(f"/{SUCCESS_MARKER}")) for marker in markers
        ]

    def live_versions(self) -> list[Version]:
        """Return the versions that have not been superseded."""
        live = []
        for version in self.versions():
            while live and (version.kind == FULL or live[-1].level < version.level):
                live.pop()
            live.append(version)
        return live

    def has(self, label: str) -> bool:
        """Return whether the batch with this label has already been applied."""
        return any(
            version.label == label for version in self.versions()
        ) or paths.exists(self.spark, self._mark(label))

    def next_path(self, label: str, kind: str = FULL) -> str:
        """Return the next version's path. Never reuses that of an aborted write, whose tasks may still be running."""
        version_paths = paths.glob(self.spark, f"{self.path}/version=*")
        number = Version.at(version_paths[-1]).number + 1 if version_paths else 1
        return f"{self.path}/version={number:010d}-{kind}-{validate_label(label)}"

    def _mark(self, label: str) -> str:
        return f"{self.path}/_applied/{validate_label(label)}"


@dataclass(frozen=True)
class _ParquetVersions(VersionedFolder):
    schema: str
    max_pending: int = field(default=8, kw_only=True)
    _written: list[Version] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def _write(
        self, df: DataFrame, label: str, kind: str, partition_by: Sequence[str] = ()
    ) -> None:
        self._retire_own()
        path = self.next_path(label, kind)
        df.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(*partition_by).parquet(
            path
        )
        self._written.append(Version.at(path))

    def _retire_own(self) -> None:
        """Delete superseded versions written by this instance. Deferred until the next write so readers can finish."""
        live_numbers = (
            {version.number for version in self.live_versions()}
            if self._written
            else set()
        )
        for version in [
            version for version in self._written if version.number not in live_numbers
        ]:
            file_system, marker_path = paths.resolve_path(
                self.spark, self._mark(version.label)
            )
            file_system.createNewFile(marker_path)
            file_system.delete(paths.resolve_path(self.spark, version.path)[1], True)
            self._written.remove(version)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, version string")
        if versions:
            reader = reader.option("basePath", str(self.path))
        return reader.parquet(*(version.path for version in versions))


@dataclass(frozen=True)
class AppendOnlyTable(_ParquetVersions):
    """An append-only table, optionally partitioned by `partition_by` with each partition's files sorted by `sort_by`.

    Every `max_pending` versions at one level are compacted into one version at the next level, so read and write
    amplification grow only logarithmically with the number of batches.
    """

    partition_by: Sequence[str] = field(default=(), kw_only=True)
    sort_by: Sequence[str] = field(default=(), kw_only=True)

    def _write_arranged(self, df: DataFrame, label: str, kind: str) -> None:
        if self.partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", *self.partition_by).sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        self._write(df, label, kind, self.partition_by)

    def _combined(self, df: DataFrame) -> DataFrame:
        return df

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        live_versions = self.live_versions()
        df = self._scan(live_versions).drop("version")
        return self._combined(df) if len(live_versions) > 1 else df

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows, unless `label` has already been applied."""
        if self.has(label):
            return
        self._write_arranged(df, label, CHANGES)
        level = 0
        while len(
            level_versions := [v for v in self.live_versions() if v.level == level]
        ) >= max(self.max_pending, 2):
            level += 1
            self._write_arranged(
                self._combined(self._scan(level_versions).drop("version")),
                label,
                f"{MERGED}{level}",
            )


@dataclass(frozen=True)
class SummedTable(AppendOnlyTable):
    """A table of totals per key. Each batch appends its deltas, at most one row per key, which are summed on read."""

    keys: Sequence[str]

    def _combined(self, df: DataFrame) -> DataFrame:
        return sum_by(
            df, self.keys, [name for name in df.columns if name not in self.keys]
        ).select(df.columns)


@dataclass(frozen=True)
class KeyedTable(_ParquetVersions):
    """A merge-on-read table with one row per key.

    An upsert writes only its own rows. Reads deduplicate by key, keeping the row with the greatest `newest_by`
    values and breaking ties by latest write. Every `max_pending` upserts are compacted into a full snapshot
    to keep reads cheap.
    """

    keys: Sequence[str]
    newest_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        live_versions = self.live_versions()
        df = self._scan(live_versions)
        return (
            max_row_by(df, self.keys, [*self.newest_by, "version"])
            if len(live_versions) > 1
            else df
        ).drop("version")

    def replace(self, df: DataFrame, label: str) -> None:
        """Overwrite the table with `df`, unless `label` has already been applied. `df` may derive from `read`."""
        if not self.has(label):
            self._write(df, label, FULL)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert or update rows, at most one per key, unless `label` has already been applied."""
        if self.has(label):
            return
        num_pending = len(self.live_versions())
        self._write(df, label, CHANGES)
        if num_pending >= self.max_pending:
            self._write(self.read(), label, FULL)


def read_stored_table(
    spark: SparkSession,
    path: str,
    keys: Sequence[str] = (),
    newest_by: Sequence[str] = (),
    summed: bool = False,
) -> DataFrame:
    """Read a versioned Parquet table, inferring its schema.

    Pass `keys` unless the table is append-only, and set `summed` if its versions hold deltas to sum per key.
    """
    versions = VersionedFolder(spark, path).live_versions()
    if not versions:
        raise FileNotFoundError(f"{path} holds no finished version")
    raw_df = spark.read.option("basePath", str(path)).parquet(
        *(version.path for version in versions)
    )
    table_args = (spark, path, raw_df.drop("version").schema.toDDL())
    if summed:
        return SummedTable(*table_args, keys).read()
    return (
        KeyedTable(*table_args, keys, newest_by)
        if keys
        else AppendOnlyTable(*table_args)
    ).read()
