"""Parquet tables with atomic commits, so that an interrupted job never leaves one partially written.

Spark always writes to a new directory. A small versioned manifest then lists the directories that make
up the table, and readers use the latest version. Nothing is overwritten or deleted.

A table is a *base* plus named *parts*, one per batch, run or streaming micro-batch. Rewriting a part
replaces it, which makes appends idempotent. In a table with a ``key``, a part supersedes the
earlier rows for the keys it contains (merge-on-read), so an upsert writes only the changed rows.

Readers never see a partial commit, and a writer with a stale snapshot is rejected. This optimistic check
is not a lock: on a local disk or an object store, two writers committing at the same instant can both pass.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.errors import ConcurrentWriteError, MissingTablesError
from closebook.operators.layout import SchemaSpec, align_to_schema, column_types
from closebook.operators.merge import DELETE_FLAG, upsert, with_validity
from closebook.sources.buckets import (
    calculate_bucket_count,
    read_buckets,
    write_buckets,
)
from closebook.sources.files import FileSystem, read_parquet

_PART = "_part"
_CHANGE_COLUMNS = {_PART: "string", DELETE_FLAG: "boolean"}


class Table:
    """A versioned table that supports one writer at a time. ``key`` is a column or SQL expression.

    A write with a null in any ``required`` column fails and leaves the table unchanged.
    ``found_by`` is the id column used for lookups; compaction hash-partitions the base on it.
    """

    def __init__(
        self,
        files: FileSystem,
        root: str,
        name: str,
        key: str | None = None,
        required: Sequence[str] = (),
        found_by: str | None = None,
    ):
        self.files = files
        self.spark = files.spark
        self.name = name
        self.key = key
        self.required = required
        self.found_by = found_by
        self.path = f"{root}/{name.replace('.', '/')}"
        self._view = f"{name.replace('.', '_')}_{hashlib.sha256(self.path.encode()).hexdigest()[:10]}"

    def exists(self) -> bool:
        """Return whether the table has been published."""
        return self._latest_number() > 0

    def snapshot(self) -> Snapshot:
        """Return the current snapshot. An unpublished table has version 0 and no columns."""
        version = self._latest_number()
        return (
            Snapshot(self, **json.loads(self.files.read_text(self._manifest(version))))
            if version
            else Snapshot(self)
        )

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot (see ``Snapshot.read``). Later commits do not affect the returned DataFrame."""
        return self.snapshot().read(around)

    def create(self, schema: SchemaSpec) -> None:
        """Publish an empty table if it does not exist."""
        if not self.exists():
            Snapshot(self, columns=column_types(schema), is_draft=True).publish()

    def draft(self, df: DataFrame) -> Snapshot:
        """Write ``df`` and return a draft snapshot that replaces the table's contents with it."""
        return Snapshot(self, self.snapshot().number).with_base(df)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows. ``df`` may derive from this table."""
        return self.draft(df).publish().read()

    def put(self, df: DataFrame, part_names: Sequence[str]) -> DataFrame:
        """Publish ``df`` as the named parts (see ``Snapshot.with_parts``) and return the stored rows."""
        return (
            self.snapshot().with_parts(df, part_names).publish().read_parts(part_names)
        )

    def compact(self, before: str | None = None) -> None:
        """Merge all parts, or those whose names sort before ``before``, into the base to speed up reads.

        Time travel to a point between the compacted parts is no longer possible afterwards.
        """
        current = self.snapshot()
        to_compact = current if before is None else current.before(before)
        num_buckets = self._buckets_for(to_compact)
        if to_compact.parts or num_buckets >= 2 * current.buckets:
            remaining_parts = {
                name: folder
                for name, folder in current.parts.items()
                if name not in to_compact.parts
            }
            last_compacted = max(to_compact.parts, default=current.folded_through)
            replace(
                current, parts=remaining_parts, folded_through=last_compacted
            ).with_base(to_compact.read(), num_buckets).publish()

    def partition_base(self) -> None:
        """Repartition the base as compaction would, but keep all parts. No-op if its bucket count suits its size."""
        self.compact(before="")

    def unused_folders(self) -> list[str]:
        """Return the data directories that the current snapshot does not reference, for retention cleanup."""
        current = self.snapshot()
        referenced = {
            folder.split("/")[0]
            for folder in (current.base, *current.parts.values())
            if folder
        }
        return [
            path
            for path in self.files.glob(self.data_path("*"))
            if path.rsplit("/", 1)[1] not in referenced
        ]

    def expose(self) -> str:
        """Register the table as a global temp view and return the view name. Each commit refreshes the view."""
        self.read().createOrReplaceGlobalTempView(self._view)
        return f"global_temp.{self._view}"

    def data_path(self, folder: str) -> str:
        """Return the full path of a data directory."""
        return f"{self.path}/data/{folder}"

    def commit(self, snapshot: Snapshot) -> None:
        """Write the snapshot's manifest. Raises ``ConcurrentWriteError`` if that version already exists."""
        manifest = {
            name: value
            for name, value in vars(snapshot).items()
            if name not in ("table", "is_draft")
        }
        try:
            self.files.create_text(
                self._manifest(snapshot.number), json.dumps(manifest, indent=1)
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.name} was published by another job"
            ) from exc
        if self.spark.catalog.tableExists(f"global_temp.{self._view}"):
            self.expose()

    def _buckets_for(self, snapshot: Snapshot) -> int:
        folders = (
            filter(None, (snapshot.base, *snapshot.parts.values()))
            if self.found_by
            else ()
        )
        return calculate_bucket_count(
            self.spark,
            sum(self.files.size(self.data_path(folder)) for folder in folders),
        )

    def _manifest(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010d}.json"

    def _latest_number(self) -> int:
        """Find the latest version. Versions are consecutive from 1, so a binary search avoids a directory listing."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(self._manifest(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a table, or a draft of its next version that can be validated before publishing."""

    table: Table
    number: int = 0
    columns: Mapping[str, str] = field(default_factory=dict)
    base: str | None = None
    parts: Mapping[str, str | None] = field(default_factory=dict)
    folded_through: str = ""
    buckets: int = 1
    is_draft: bool = False

    def lacking(self, part_names: Iterable[str]) -> list[str]:
        """Return the given part names that have not been stored, sorted. An empty part counts as stored."""
        return sorted(
            name
            for name in part_names
            if name not in self.parts and name > self.folded_through
        )

    def before(self, part_name: str) -> Snapshot:
        """Return the snapshot as of just before the given part. Parts are applied in name order."""
        return replace(
            self,
            parts={
                name: folder for name, folder in self.parts.items() if name < part_name
            },
        )

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read all rows, upserting the parts of a keyed table into its base.

        ``around`` is a single column of ids. All rows matching them on ``found_by`` are read; others may be pruned.
        """
        if not self.columns:
            raise MissingTablesError(f"{self.table.name} has not been published")
        base_df = self.read_base(around)
        if not any(self.parts.values()):
            return base_df
        if self.table.key is None:
            return base_df.union(self.read_parts(self.parts))
        changes_df = self._scan(
            self.parts.values(), {**self.columns, **_CHANGE_COLUMNS}
        )
        return upsert(
            base_df, changes_df, self.table.key, _PART if len(self.parts) > 1 else None
        )

    def read_base(self, around: DataFrame | None = None) -> DataFrame:
        """Read only the base, optionally pruned to the buckets for the ids in ``around``."""
        if around is None or self.buckets == 1:
            return self._scan([self.base], self.columns)
        return read_buckets(
            self.table.data_path(self.base), self.columns, around, self.buckets
        )

    def read_parts(self, part_names: Iterable[str]) -> DataFrame:
        """Read the rows stored in the named parts."""
        return self._scan([self.parts[name] for name in part_names], self.columns)

    def read_history(self) -> DataFrame:
        """Read every row version of a keyed table, with the parts that added and superseded it.

        ``valid_from`` is an empty string for base rows, and ``valid_until`` is null for current rows.
        """
        df = self._scan(
            [self.base, *self.parts.values()], {**self.columns, **_CHANGE_COLUMNS}
        )
        return with_validity(
            df.withColumn("valid_from", F.coalesce(_PART, F.lit(""))).drop(_PART),
            self.table.key,
        )

    def with_base(self, df: DataFrame, num_buckets: int = 1) -> Snapshot:
        """Write ``df`` and return a draft snapshot with it as the base."""
        columns = {**self.columns, **dict(df.dtypes)}
        return replace(
            self,
            columns=columns,
            base=_write(self.table, df, num_buckets),
            buckets=num_buckets,
            is_draft=True,
        )

    def with_parts(self, df: DataFrame, part_names: Sequence[str]) -> Snapshot:
        """Write ``df`` and return a draft snapshot with it as the named parts.

        Multiple parts are partitioned by the ``batch_id`` column and written in one pass. Existing columns
        keep the table's types; new columns are added to the schema and read as null in older rows.
        """
        if any(name <= self.folded_through for name in part_names):
            raise ValueError(
                f"{self.table.name} is compacted through {self.folded_through}"
            )
        incoming_types = dict(df.dtypes)
        target_types = {
            name: self.columns.get(name, dtype)
            for name, dtype in incoming_types.items()
        }
        if target_types != incoming_types:
            df = align_to_schema(df, target_types)

        is_single_part = len(part_names) == 1
        if self.table.key:
            df = df.withColumn(
                _PART, F.lit(part_names[0]) if is_single_part else F.col("batch_id")
            )
        folders = (
            {part_names[0]: _write(self.table, df)}
            if is_single_part
            else _write_partitioned(self.table, df, "batch_id")
        )

        data_columns = {
            name: dtype
            for name, dtype in target_types.items()
            if name not in _CHANGE_COLUMNS
        }
        parts = {**self.parts, **{name: folders.get(name) for name in part_names}}
        return replace(
            self,
            columns={**self.columns, **data_columns},
            parts=dict(sorted(parts.items())),
            is_draft=True,
        )

    def publish(self) -> Snapshot:
        """Commit this draft. Raises ``ConcurrentWriteError`` if the table has changed since it was read."""
        if not self.is_draft:
            return self
        published = replace(self, number=self.number + 1, is_draft=False)
        self.table.commit(published)
        return published

    def _scan(self, folders: Iterable[str | None], schema: SchemaSpec) -> DataFrame:
        paths = [self.table.data_path(folder) for folder in folders if folder]
        return read_parquet(
            self.table.spark, paths, schema, recursiveFileLookup=self.buckets > 1
        )


def replace_routed(
    df: DataFrame, route_expr: str, tables: Mapping[str, Table]
) -> list[DataFrame]:
    """Replace several tables in one pass. The SQL expression ``route_expr`` maps each row to a key of ``tables``."""
    first_table = next(iter(tables.values()))
    folder_by_route = _write_partitioned(first_table, df, route_expr)
    published_dfs = []
    for name, table in tables.items():
        folder = folder_by_route.get(name)
        if folder and table is not first_table:
            table.files.move(first_table.data_path(folder), table.data_path(folder))
        draft = Snapshot(
            table, table.snapshot().number, dict(df.dtypes), folder, is_draft=True
        )
        published_dfs.append(draft.publish().read())
    return published_dfs


def _enforce_not_null(table: Table, df: DataFrame) -> DataFrame:
    """Add checks that fail the write if a required column contains a null."""
    null_checks = {
        name: F.coalesce(name, F.raise_error(f"{table.name}.{name} must not be null"))
        for name in table.required
    }
    return df.withColumns(null_checks) if null_checks else df


def _write(table: Table, df: DataFrame, num_buckets: int = 1) -> str:
    folder = uuid.uuid4().hex
    if num_buckets > 1:
        write_buckets(
            _enforce_not_null(table, df),
            table.data_path(folder),
            table.found_by,
            num_buckets,
        )
    else:
        _enforce_not_null(table, df).write.parquet(table.data_path(folder))
    return folder


def _write_partitioned(
    table: Table, df: DataFrame, partition_expr: str
) -> dict[str, str]:
    """Write ``df`` partitioned by ``partition_expr`` and return each non-empty partition's directory, keyed by value."""
    folder = uuid.uuid4().hex
    output_df = _enforce_not_null(table, df).withColumn("part", F.expr(partition_expr))
    output_df.write.partitionBy("part").parquet(table.data_path(folder))
    partition_values = [
        path.rsplit("=", 1)[1]
        for path in table.files.glob(table.data_path(f"{folder}/part=*"))
    ]
    return {value: f"{folder}/part={value}" for value in partition_values}
