"""Parquet tables with atomic multi-table commits.

A job writes to new folders and then commits by creating a small JSON release manifest that lists
the folders of every table. Readers use the latest manifest, so they see either all of a load or
none of it, and a job that fails midway needs no rollback.

    releases/000007.json         table metadata and load position of release 7
    tables/<name>/<write id>/    immutable Parquet files
"""

from __future__ import annotations

import dataclasses
import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.functions.dates import Period, month_start
from spendloom.operators.common.joins import broadcast_if_small
from spendloom.sources.csv_files import write_report
from spendloom.sources.files import Folder
from spendloom.sources.layout import PARTITION_COL, Layout

MAX_INCREMENTS = 16
REWRITE_AT_SHARE = 0.25
MAX_CONCURRENT_WRITES = 8

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableMetadata:
    """The schema and storage locations of a table.

    Attributes:
        columns: Mapping of column name to SQL type.
        base: Folder of the last full write.
        layout: Physical layout of the base folder.
        key: Upsert key columns. Without a key, increments are append-only. Filters on these
            columns are also pushed down to the increment scans.
        increments: Folders written since the base, oldest first.
        constants: Mapping of column name to SQL literal, for constant columns.
    """

    columns: dict[str, str]
    base: str
    layout: Layout = Layout()
    key: list[str] = field(default_factory=list)
    increments: list[str] = field(default_factory=list)
    constants: dict[str, str] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        return [self.base, *self.increments]


class Release(Mapping[str, DataFrame]):
    """A consistent snapshot of tables and exports, with the load position at commit time."""

    def __init__(self, folder: Folder, number: int):
        manifest = (
            json.loads(folder.read_text(_release_manifest_path(number)))
            if number
            else {}
        )
        self.folder = folder
        self.number = number
        self.position: dict[str, str | int] = manifest.get("position", {})
        self._exports: dict[str, str] = manifest.get("exports", {})
        self._tables = {
            name: TableMetadata(**entry | {"layout": Layout(**entry["layout"])})
            for name, entry in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def read(self, name: str, months: Period | None = None) -> DataFrame:
        """Read a table. If it is partitioned by month, `months` prunes the other partitions."""
        table = self._stored(name)
        has_appends = table.increments and not table.key
        if has_appends:
            df = self._scan(table, table.folders)
        elif months or table.layout.buckets:
            df = self._scan(table, [table.base], **{PARTITION_COL: "DATE"})
            if months:
                partition_range = Period(month_start(months.first), months.last)
                df = df.filter(partition_range.contains(PARTITION_COL))
        else:
            df = self._scan(table, [table.base])
        if table.key:
            changed_keys = self._scan(table, table.increments).select(*table.key)
            unchanged_rows = df.join(
                broadcast_if_small(changed_keys, changed_keys), table.key, "left_anti"
            )
            upserted_rows = self._last_changes(table).filter("NOT _removed")
            df = unchanged_rows.unionByName(upserted_rows, allowMissingColumns=True)
        return df.selectExpr(
            *(f"{table.constants.get(c, c)} AS {c}" for c in table.columns)
        )

    @property
    def exports(self) -> dict[str, str]:
        """The CSV output folder of each exported report."""
        return {
            name: self.folder / path for name, path in sorted(self._exports.items())
        }

    @property
    def folders(self) -> list[str]:
        """All data folders of this release, relative to the warehouse root."""
        table_folders = (
            folder for table in self._tables.values() for folder in table.folders
        )
        return [*table_folders, *self._exports.values()]

    def _stored(self, name: str) -> TableMetadata:
        return self._tables[name]

    def _scan(
        self, table: TableMetadata, folders: Sequence[str], **extra_columns: str
    ) -> DataFrame:
        schema = ", ".join(
            f"`{name}` {sql_type}"
            for name, sql_type in (table.columns | extra_columns).items()
        )
        spark = self.folder.spark
        paths = [self.folder / folder for folder in folders]
        if PARTITION_COL in extra_columns and table.layout.buckets:
            return table.layout.read_buckets(spark, *paths, schema)
        return spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=PARTITION_COL not in extra_columns
        )

    def _last_changes(self, table: TableMetadata) -> DataFrame:
        """Return the latest change per key. Within a write, an upsert overrides a tombstone."""
        latest_first = Window.partitionBy(*table.key).orderBy(
            F.desc("_write"), "_removed"
        )
        return (
            self._scan(table, table.increments, _write="INT", _removed="BOOLEAN")
            .withColumn("_age", F.rank().over(latest_first))
            .filter("_age = 1")
            .drop("_age")
        )


class DraftRelease(Release):
    """An uncommitted release, invisible to readers until `publish`. Use as a context manager.

    Writes to different tables run concurrently; reading a table blocks on its pending writes.
    """

    def __init__(self, folder: Folder, number: int):
        super().__init__(folder, number)
        self._pool = ThreadPoolExecutor(MAX_CONCURRENT_WRITES)
        self._writes: dict[str, Future] = {}

    def __enter__(self) -> DraftRelease:
        return self

    def __exit__(self, *_) -> None:
        self._pool.shutdown(cancel_futures=True)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout = Layout(),
        observe: Sequence = (),
    ) -> None:
        """Overwrite a table with `rows`. `observe` is an `Observation` and its aggregates."""
        columns = {
            column.name: column.dataType.simpleString() for column in rows.schema
        }
        self._tables[name] = TableMetadata(
            columns, self._write(name, rows, layout, observe), layout
        )

    def append(self, name: str, rows: DataFrame, layout: Layout = Layout()) -> None:
        """Append rows to a table, creating it if it does not exist."""
        if name in self:
            self._add_increment(
                name, self._write(name, rows, self._tables[name].layout), []
            )
        else:
            self.replace(name, rows, layout)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        scope: DataFrame | None = None,
    ) -> None:
        """Upsert rows by a unique, non-null key, writing only the delta.

        `scope` lists the recomputed keys; any that are missing from `rows` are deleted. The
        output is clustered by the key.
        """
        if name not in self:
            self.replace(name, rows, Layout(cluster_by=key))
            return
        changes = rows.withColumn("_removed", F.lit(False))
        if scope is not None:
            tombstones = scope.select(*key).withColumn("_removed", F.lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn(
            "_write", F.lit(len(self._tables[name].increments))
        )
        self._add_increment(
            name, self._write(name, changes, Layout(cluster_by=key)), list(key)
        )

    def set_constant(self, name: str, column: str, literal: str) -> None:
        """Set a column to a constant in the table metadata, without rewriting any data."""
        self._amend(name, constants=self._tables[name].constants | {column: literal})

    def export(self, name: str, report: DataFrame) -> None:
        """Write a report as CSV, replacing its previous export."""
        folder = f"exports/{name}/{self._write_id()}"
        self._submit(folder, lambda: write_report(report, self.folder / folder))
        self._exports[name] = folder

    def publish(self, **position: str | int) -> Release:
        """Wait for all pending writes, then commit all tables atomically."""
        for future in self._writes.values():
            future.result()
        manifest = {
            "position": self.position | position,
            "exports": self._exports,
            "tables": {name: asdict(table) for name, table in self._tables.items()},
        }
        self.folder.create_text(
            _release_manifest_path(self.number + 1), json.dumps(manifest, indent=2)
        )
        log.info("Published release %d in %s", self.number + 1, self.folder.path)
        return Release(self.folder, self.number + 1)

    def _stored(self, name: str) -> TableMetadata:
        table = self._tables[name]
        for folder in table.folders:
            if folder in self._writes:
                self._writes[folder].result()
        return table

    def _amend(self, name: str, **changes) -> None:
        self._tables[name] = dataclasses.replace(self._tables[name], **changes)

    def _write_id(self) -> str:
        return f"{self.number + 1:06d}-{uuid.uuid4().hex[:12]}"

    def _submit(self, folder: str, write_fn: Callable[[], None]) -> None:
        task = inheritable_thread_target(self.folder.spark)(write_fn)
        self._writes[folder] = self._pool.submit(task)

    def _write(
        self, name: str, rows: DataFrame, layout: Layout, observe: Sequence = ()
    ) -> str:
        folder = f"tables/{name}/{self._write_id()}"
        repartitioned_rows = layout.dealt(rows)
        # Observe after the last shuffle: only there does Spark count a retried task exactly once.
        observed_rows = (
            repartitioned_rows.observe(*observe) if observe else repartitioned_rows
        )
        self._submit(folder, lambda: layout.write(observed_rows, self.folder / folder))
        return folder

    def _add_increment(self, name: str, folder: str, key: list[str]) -> None:
        table = self._tables[name]
        if table.increments and table.key != key:
            raise ValueError(f"Table {name} is kept by key {table.key}, not {key}")
        self._amend(name, key=key, increments=[*table.increments, folder])
        if len(table.increments) >= MAX_INCREMENTS:
            self._compact(name)

    def _compact(self, name: str) -> None:
        """Compact the increments into one, or into the base at `REWRITE_AT_SHARE` of its size."""
        table = self._stored(name)
        increments_size = sum(self.folder.size(folder) for folder in table.increments)
        if increments_size >= REWRITE_AT_SHARE * self.folder.size(table.base):
            self.replace(name, self.read(name), table.layout)
            return
        if table.key:
            changes = self._last_changes(table).withColumn("_write", F.lit(0))
            compacted_folder = self._write(name, changes, Layout(cluster_by=table.key))
        else:
            compacted_folder = self._write(
                name, self._scan(table, table.increments), table.layout
            )
        self._amend(name, increments=[compacted_folder])


class Warehouse:
    """A folder of releases that supports a single writer and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def current(self) -> Release:
        """Return the latest published release, or the empty release 0 if there is none."""
        return Release(self.folder, self._published())

    def draft(self) -> DraftRelease:
        """Start a draft of the next release, based on the current one."""
        return DraftRelease(self.folder, self._published())

    def store(self, name: str, rows: DataFrame, layout: Layout = Layout()) -> DataFrame:
        """Overwrite a single table in a new release and read it back."""
        with self.draft() as draft:
            draft.replace(name, rows, layout)
            return draft.publish()[name]

    def unused_folders(self, keep_releases: int = 1) -> list[str]:
        """List the data folders that no retained release or running job references."""
        latest_release = self._published()
        retained_releases = range(
            max(latest_release - max(keep_releases, 1), 0) + 1, latest_release + 1
        )
        referenced_folders = {
            folder
            for number in retained_releases
            for folder in Release(self.folder, number).folders
        }
        candidate_folders = (
            f"{prefix}/{name}/{write_id}"
            for prefix in ("tables", "exports")
            for name in self.folder.names(f"{prefix}/*")
            for write_id in self.folder.names(f"{prefix}/{name}/*")
            if int(write_id.partition("-")[0]) <= latest_release
        )
        return [
            self.folder / folder
            for folder in candidate_folders
            if folder not in referenced_folders
        ]

    def _published(self) -> int:
        return int(
            (self.folder.last_name("releases/*.json") or "0").removesuffix(".json")
        )


def _release_manifest_path(number: int) -> str:
    return f"releases/{number:06d}.json"
