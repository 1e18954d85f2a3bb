"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old table before the new one exists. Instead, every write
goes to a new directory, `<layer>/<table>/<version>`, and becomes visible only when a manifest
references it. The latest manifest defines the warehouse state. Files are never deleted.
"""

from __future__ import annotations

import copy
import json
import threading
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from yardstar.model.table import Table
from yardstar.operators.frames import empty_frame
from yardstar.session import new_scratch_path
from yardstar.sources.changes import change_schema, apply_changes
from yardstar.sources.files import FileStore

# Name suffix for the part of a table that only a stream appends to. Reads include it with the rest of
# the table, but batch overwrites do not affect it.
STREAMED_SUFFIX = "+streamed"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its data paths, row count and maximum surrogate key.

    Live tables also have `changes`, mapping change directories to row counts. These override base rows by `key`.
    """

    name: str
    schema: dict
    paths: list[str] = field(default_factory=list)
    rows: int = 0
    last_key: int = 0
    key: list[str] = field(default_factory=list)
    changes: dict[str, int] = field(default_factory=dict)

    @property
    def table(self) -> str:
        return self.name.removesuffix(STREAMED_SUFFIX)

    def plus(self, added: TableVersion) -> TableVersion:
        if not added.rows:
            return self
        return replace(
            self,
            paths=self.paths + added.paths,
            rows=self.rows + added.rows,
            last_key=max(self.last_key, added.last_key),
        )


class Manifest(NamedTuple):
    """A warehouse snapshot: its table versions and job progress metadata (`notes`)."""

    number: int
    versions: dict[str, TableVersion]
    notes: dict[str, Any]


class ConcurrentModificationError(RuntimeError):
    """Raised when another writer has modified a table since this writer opened the warehouse."""


class Warehouse:
    """A snapshot of a warehouse directory as of when it was opened, plus this instance's own commits.

    Multiple threads and processes may write different tables concurrently. If two write the same
    table, the second commit fails to prevent a lost update. If `root` is omitted, a new warehouse
    is created in the session's shared scratch space.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self._files = FileStore(spark, self.root)
        self._lock = threading.Lock()
        latest_filename = self._files.last_name("_manifests/*.json")
        self._number = (
            int(latest_filename.removesuffix(".json")) if latest_filename else 0
        )
        self._number, self.versions, self.notes = self._newest_manifest()

    def reopened(self) -> Warehouse:
        """Return a copy at the latest snapshot, including commits from other writers."""
        refreshed = copy.copy(self)
        refreshed._number, refreshed.versions, refreshed.notes = self._newest_manifest()
        return refreshed

    def _newest_manifest(self) -> Manifest:
        """Load the latest manifest, probing from the last known number because long-running streams create too many to list."""
        number = self._number
        while self._files.exists(_manifest_name(number + 1)):
            number += 1
        if number == 0:
            return Manifest(0, {}, {})
        manifest = json.loads(self._files.read_text(_manifest_name(number)))
        versions = {
            table["name"]: TableVersion(**table) for table in manifest["tables"]
        }
        return Manifest(number, versions, manifest["notes"])

    def create(self, tables: Iterable[Table]) -> None:
        """Create each missing table as an empty table with its declared schema."""
        missing_tables = [
            table for table in tables if table.full_name not in self.versions
        ]
        if missing_tables:
            self.publish(
                *(
                    TableVersion(table.full_name, table.schema.jsonValue())
                    for table in missing_tables
                )
            )

    def version(self, table: Table | str) -> TableVersion:
        name = _get_table_name(table)
        if name not in self.versions:
            raise LookupError(f"The warehouse at {self.root} has no table {name}")
        return self.versions[name]

    def table_names(self) -> list[str]:
        return sorted({version.table for version in self.versions.values()})

    def streamed(self, table: Table | str) -> TableVersion:
        """Return the streamed part of a table, or an empty version if there is none."""
        name = _get_table_name(table) + STREAMED_SUFFIX
        return self.versions.get(name) or TableVersion(name, self.version(table).schema)

    def whole(self, table: Table | str) -> TableVersion:
        return self.version(table).plus(self.streamed(table))

    def read(self, table: Table | str) -> DataFrame:
        return self.scan(self.whole(table))

    def scan(self, version: TableVersion) -> DataFrame:
        """Read a table version, whether or not it has been committed."""
        schema = StructType.fromJson(version.schema)
        base_df = self.scan_folders(version.paths, schema)
        if version.changes:
            return apply_changes(
                base_df,
                self.scan_folders(version.changes, change_schema(schema)),
                version.key,
            )
        return base_df

    def scan_folders(self, paths: Iterable[str], schema: StructType) -> DataFrame:
        full_paths = [f"{self.root}/{path}" for path in paths]
        return (
            self.spark.read.schema(schema).parquet(*full_paths)
            if full_paths
            else empty_frame(self.spark, schema)
        )

    def locations(self, version: TableVersion) -> list[str]:
        return [f"{self.root}/{path}" for path in (*version.paths, *version.changes)]

    def _new_path(self, name: str) -> str:
        return (
            f"{name.replace('.', '/')}/{self._number + 1:08d}-{uuid.uuid4().hex[:12]}"
        )

    def write(
        self, table: Table | str, df: DataFrame, surrogate: str | None = None
    ) -> TableVersion:
        """Write `df` as an uncommitted version. Pass the result to `publish` to make it visible to readers."""
        name = _get_table_name(table)
        observation = Observation()
        path = self._new_path(name)
        df.observe(
            observation, expr("count(*) AS rows"), _max_surrogate_key(surrogate)
        ).write.parquet(f"{self.root}/{path}")
        return TableVersion(name, df.schema.jsonValue(), [path], **observation.get)

    def write_routed(
        self, df: DataFrame, routes: Mapping[Table, str]
    ) -> list[TableVersion]:
        """Like `write`, but route each row to the first table whose SQL condition it matches, in a single pass.

        `df` and the output files contain the columns of all target tables. Columns outside a table's
        schema are written as null and hidden from its readers. Files are not moved after the write:
        partition `route=N` belongs to the N-th table.
        """
        cases = " ".join(
            f"WHEN {condition} THEN {index}"
            for index, condition in enumerate(routes.values())
        )
        routed_df = df.selectExpr(
            "*",
            f"CASE {cases} ELSE raise_error('A row has no table to go to') END AS route",
        )
        counts_sql = ", ".join(
            f"count_if(route = {index})" for index in range(len(routes))
        )

        path = self._new_path("routed.rows")
        observation = Observation()
        projected_df = routed_df.selectExpr(
            "route", *_routed_column_exprs(list(routes))
        )
        observed_df = projected_df.observe(
            observation, expr(f"array({counts_sql}) AS rows")
        )
        observed_df.write.partitionBy("route").parquet(f"{self.root}/{path}")
        return [
            TableVersion(
                table.full_name,
                table.schema.jsonValue(),
                [f"{path}/route={index}"] if count else [],
                count,
            )
            for index, (table, count) in enumerate(zip(routes, observation.get["rows"]))
        ]

    def publish(
        self, *versions: TableVersion, notes: Mapping[str, object] | None = None
    ) -> None:
        """Atomically commit the table versions and `notes`."""
        new_versions = {version.name: version for version in versions}
        notes = dict(notes or {})
        with self._lock:
            while not self._try_to_publish(new_versions, notes):
                continue
            self.versions, self.notes = self.versions | new_versions, self.notes | notes

    def _try_to_publish(
        self, new_versions: dict[str, TableVersion], notes: dict[str, object]
    ) -> bool:
        """Commit on top of the latest manifest. Return False if another writer created the next manifest first."""
        latest = self._newest_manifest()
        conflicts = [
            name
            for name in new_versions
            if latest.versions.get(name) != self.versions.get(name)
        ]
        conflicts += [
            name for name in notes if latest.notes.get(name) != self.notes.get(name)
        ]
        if conflicts:
            raise ConcurrentModificationError(
                f"Another writer has changed {', '.join(conflicts)} in {self.root}"
            )
        tables = [
            asdict(version) for version in (latest.versions | new_versions).values()
        ]
        manifest = {"notes": latest.notes | notes, "tables": tables}
        try:
            self._files.create_text(
                _manifest_name(latest.number + 1), json.dumps(manifest)
            )
        except FileExistsError:
            return False
        self._number = latest.number + 1
        return True

    def save(self, table: Table | str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        self.publish(self.write(table, df))
        return self.read(table)

    def compact(self, table: Table | str) -> None:
        """Compact the small files left by incremental loads into evenly sized files."""
        current = self.version(table)
        compacted = self.write(table, self.scan(current).hint("rebalance"))
        self.publish(replace(compacted, last_key=current.last_key))

    def superseded_folders(self) -> list[str]:
        """List directories that no current table references, for cleanup by a retention policy.

        Readers of older snapshots and in-progress loads may still need some of them.
        """
        paths = (
            path
            for version in self.versions.values()
            for path in (*version.paths, *version.changes)
        )
        referenced = {"/".join(path.split("/")[:3]) for path in paths}
        return [
            f"{self.root}/{path}"
            for path in self._files.matching("*/*/[0-9]*-*")
            if path not in referenced
        ]


def _manifest_name(number: int) -> str:
    return f"_manifests/{number:08d}.json"


def _get_table_name(table: Table | str) -> str:
    return table.full_name if isinstance(table, Table) else table


def _routed_column_exprs(tables: Sequence[Table]) -> list[str]:
    """Build a SQL expression per column that is null for rows routed to a table without that column."""
    exprs = []
    for name in dict.fromkeys(name for table in tables for name in table.columns):
        conditions = [
            f"route = {index}"
            for index, table in enumerate(tables)
            if name in table.columns
        ]
        exprs.append(
            name
            if len(conditions) == len(tables)
            else f"IF({' OR '.join(conditions)}, {name}, NULL) AS {name}"
        )
    return exprs


def _max_surrogate_key(surrogate: str | None) -> Column:
    return expr(f"coalesce(max({surrogate or 0}), 0) AS last_key")
