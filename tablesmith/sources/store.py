"""A Parquet table store with atomic multi-table commits.

Spark commits one folder at a time, but a job that updates prices and writes their audit log must do both
atomically. Jobs therefore write only new data files and then publish a small manifest, ``_commits/<n>.json``,
that lists the files of every table. A job that fails before publishing has no visible effect, and stored files
are never overwritten or deleted. A store supports one writer at a time.

A table consists of exactly the rows in its files. Upserts and deletes are copy-on-write joins that rewrite only the
files containing an affected key. A clustered table is sorted by key into files of bounded size, so adjacent keys are
colocated and Spark can skip the other files using their Parquet statistics.
"""

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tablesmith.operators.joins import (
    split_by_bloom_filter,
    union_all,
    semi_join,
    without_keys,
)
from tablesmith.operators.ordered import last_id
from tablesmith.operators.ranges import build_key_range_filter
from tablesmith.session import run_concurrently
from tablesmith.sources.filesystem import Location
from tablesmith.sources.inputs import create_literal_df
from tablesmith.sources.scratch import (
    NO_SUCCESS_MARKER,
    materialize_sized,
    scratch_path,
    scratch_scope,
)

# Target file size. Smaller files make upserts and deletes cheaper, but the manifest longer.
FILE_BYTES_SETTING = "spark.tablesmith.fileBytes"
DEFAULT_FILE_BYTES = 32 * 2**20
# A commit compacts a table's small files (under 1/8 of the target size) if there would be more than this many.
MAX_SMALL_FILES = 16

# File sizes in bytes, keyed by path relative to the store root.
FileSizes = dict[str, int]


@dataclass(frozen=True)
class Table:
    """A stored table definition. ``key`` identifies a row; without ``columns``, the schema comes from the data.

    Set ``clustered`` for tables that are looked up or modified by key. ``serial`` names an increasing id column.
    """

    name: str
    columns: str | None = None
    key: tuple[str, ...] = ()
    clustered: bool = False
    serial: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def empty(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(spark, [], self.schema)


TableWrites = Mapping[Table, DataFrame]


@dataclass(frozen=True)
class _Entry:
    """A table's manifest entry. ``ids_given`` is a high-water mark: ids up to it must not be reused."""

    name: str
    schema: dict
    key: list[str]
    clustered: bool
    serial: str | None
    files: FileSizes = field(default_factory=dict)
    ids_given: int = 0
    label: str | None = None
    version: int = 0

    @classmethod
    def empty(cls, table: Table, schema: StructType) -> "_Entry":
        return cls(
            table.name,
            schema.jsonValue(),
            list(table.key),
            table.clustered,
            table.serial,
        )

    def swapping(self, old: Iterable[str], new: FileSizes) -> "_Entry":
        """Return a copy of the entry with the ``old`` files replaced by the ``new`` ones."""
        return replace(
            self,
            files={path: self.files[path] for path in sorted(self.files.keys() - old)}
            | new,
        )


class TableStore:
    """A snapshot of the tables under ``root``, as of the latest commit when this instance was opened or written to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._version = self._last_version()
        manifest = (
            json.loads(self._commit_file(self._version).read_text())
            if self._version
            else {}
        )
        self._label = manifest.get("label")
        self._entries = {
            entry["name"]: _Entry(**entry) for entry in manifest.get("tables", [])
        }
        self._last_ids: dict[str, int] = {}

    @classmethod
    def temporary(cls, spark: SparkSession, purpose: str) -> "TableStore":
        """Create an empty store in the application's scratch folder."""
        return cls(spark, scratch_path(spark, purpose))

    @property
    def label(self) -> str | None:
        """The label of the latest commit, which lets a restarted run detect completed work."""
        return self._label

    @property
    def version(self) -> int:
        """The version of the latest commit, or 0 if there is none."""
        return self._version

    @property
    def tables(self) -> dict[str, Table]:
        entries = self._entries.items()
        return {
            name: Table(name, None, tuple(entry.key), entry.clustered, entry.serial)
            for name, entry in entries
        }

    def __contains__(self, table: Table) -> bool:
        return table.name in self._entries

    def label_of(self, table: Table) -> str | None:
        """Return the label of the last commit that wrote to a table."""
        return self._entry(table).label

    def version_of(self, table: Table) -> int:
        """Return the version of the last write to a table, or 0 if there was none since it was created or cleared."""
        return self._entry(table).version

    def files(self, table: Table) -> FileSizes:
        """Return a table's data files and their sizes."""
        return dict(self._entry(table).files)

    def create(self, *tables: Table) -> None:
        """Create each table as an empty table if it does not exist."""
        if new_entries := [
            _Entry.empty(table, table.schema) for table in tables if table not in self
        ]:
            self._publish(new_entries, self.label)

    def read(
        self, table: Table, near: DataFrame | None = None, by: str | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to a superset of the rows that match ``near`` on the column ``by``.

        ``by`` defaults to the first key column. Another column prunes well if its values increase over time. Later
        commits do not affect the returned DataFrame.
        """
        entry = self._entry(table)
        return (
            self._scan(entry, entry.files)
            if near is None
            else self._scan_near(entry, near, by or entry.key[0])
        )

    def read_since(self, table: Table, version: int) -> DataFrame:
        """Read the files added to a table after ``version``, which contain a superset of the rows added since."""
        entry = self._entry(table)
        previous_entries = (
            json.loads(self._commit_file(version).read_text())["tables"]
            if 0 < version <= self._version
            else []
        )
        return self._scan(
            entry,
            sorted(
                entry.files.keys()
                - {path for previous in previous_entries for path in previous["files"]}
            ),
        )

    def preview(self, table: Table, rows: int = 100) -> DataFrame:
        """Return the first rows of a table in key order, for manual inspection."""
        df = self.read(table)
        return (df.orderBy(*table.key) if table.key else df).limit(rows)

    def last_id(self, table: Table) -> int:
        """Return the highest ``serial`` id assigned since the table was created or replaced, even if deleted, or 0."""
        return self._last_id(self._entry(table))

    def commit(
        self,
        *,
        clear: Iterable[Table] = (),
        replace: TableWrites | None = None,
        append: TableWrites | None = None,
        upsert: TableWrites | None = None,
        delete: TableWrites | None = None,
        label: str | None = None,
    ) -> None:
        """Apply changes to several tables atomically, in parameter order.

        ``clear`` truncates tables, creating them if needed. ``append`` only inserts rows. ``upsert`` replaces
        all stored rows with a matching key, and ``delete`` needs only the key columns.
        """
        changes: dict[Table, dict[str, DataFrame]] = {}
        for mode, writes in {
            "replace": replace,
            "append": append,
            "upsert": upsert,
            "delete": delete,
        }.items():
            for table, rows in (writes or {}).items():
                changes.setdefault(table, {})[mode] = _conform_to_schema(
                    table, rows, mode
                )
        entries = {table.name: _Entry.empty(table, table.schema) for table in clear}
        for table, writes_by_mode in changes.items():
            mode, rows = next(iter(writes_by_mode.items()))
            if mode == "replace" or (table not in self and mode != "delete"):
                entries[table.name] = _Entry.empty(table, rows.schema)
            elif table.name not in entries:
                entries[table.name] = self._entry(table)
        jobs = (
            partial(self._change, entries[table.name], writes_by_mode, label)
            for table, writes_by_mode in changes.items()
        )
        self._publish([*entries.values(), *run_concurrently(self.spark, *jobs)], label)

    def compact(self, table: Table) -> None:
        """Rewrite a whole table in key order. This speeds up lookups after many appends with scattered keys."""
        entry = self._entry(table)
        self._publish([self._recut(entry, entry.files)], self.label)

    def unused_paths(self) -> list[str]:
        """List unreferenced paths from old versions and failed jobs. Delete them only while no job is running."""
        unused = []
        for name, entry in self._entries.items():
            for folder in Location(self.spark, f"{self.root}/{name}").names():
                files = self._files_in(f"{name}/{folder}").keys()
                unused += (
                    sorted(files - entry.files.keys())
                    if files & entry.files.keys()
                    else [f"{name}/{folder}"]
                )
        return [f"{self.root}/{path}" for path in unused]

    @property
    def _file_bytes(self) -> int:
        return int(self.spark.conf.get(FILE_BYTES_SETTING, None) or DEFAULT_FILE_BYTES)

    def _change(
        self, entry: _Entry, writes_by_mode: Mapping[str, DataFrame], label: str | None
    ) -> _Entry:
        """Write the data files for a table's changes and return its updated manifest entry."""
        entry = replace(
            entry,
            ids_given=self._last_id(entry),
            label=label,
            version=self._version + 1,
        )
        insert_dfs = [
            writes_by_mode[mode]
            for mode in ("replace", "append")
            if mode in writes_by_mode
        ]
        if keyed_writes := {
            mode: writes_by_mode[mode]
            for mode in ("upsert", "delete")
            if mode in writes_by_mode
        }:
            with scratch_scope(self.spark):
                updated_entry = self._change_by_key(entry, keyed_writes, insert_dfs)
        else:
            updated_entry = entry.swapping(
                [], self._write(entry, union_all(insert_dfs))
            )

        target_bytes = self._file_bytes
        new_files = updated_entry.files.keys() - entry.files.keys()
        small_files = [
            path
            for path, size in updated_entry.files.items()
            if size < target_bytes // 8
        ]
        large_files = [
            path
            for path in new_files
            if entry.clustered and updated_entry.files[path] > 1.5 * target_bytes
        ]
        return self._recut(
            updated_entry,
            (
                large_files + small_files
                if len(small_files) > MAX_SMALL_FILES
                else large_files
            ),
        )

    def _change_by_key(
        self,
        entry: _Entry,
        keyed_writes: Mapping[str, DataFrame],
        insert_dfs: list[DataFrame],
    ) -> _Entry:
        batches, batch_sizes = zip(*map(materialize_sized, keyed_writes.values()))
        keys_df = union_all(batch.select(*entry.key) for batch in batches)
        affected_files = self._files_with(entry, keys_df)
        rows = self._scan(entry, affected_files)
        unchanged_dfs = []
        if self._is_large(entry, affected_files):
            rows, *unchanged_dfs = split_by_bloom_filter(rows, keys_df, entry.key)
        for mode, batch in zip(keyed_writes, batches):
            rows = union_all(
                [
                    without_keys(rows, batch, entry.key),
                    *([batch] if mode == "upsert" else []),
                ]
            )

        jobs = [
            partial(self._write, entry, without_keys(insert_df, keys_df, entry.key))
            for insert_df in insert_dfs
        ]
        if affected_files or "upsert" in keyed_writes:
            size = sum(map(entry.files.get, affected_files)) + sum(batch_sizes)
            jobs.append(
                partial(self._write, entry, union_all([rows, *unchanged_dfs]), size)
            )
        written_files = run_concurrently(self.spark, *jobs)
        return entry.swapping(
            affected_files,
            {path: size for files in written_files for path, size in files.items()},
        )

    def _files_with(self, entry: _Entry, keys_df: DataFrame) -> list[str]:
        """Find the files that contain any key in ``keys_df``, reading only their key columns."""
        if not entry.files:
            return []
        candidates_df = self._scan_near(entry, keys_df, entry.key[0]).withColumn(
            "_file", col("_metadata.file_name")
        )
        if self._is_large(entry, entry.files):
            candidates_df, _ = split_by_bloom_filter(candidates_df, keys_df, entry.key)
        file_names = {
            name
            for (name,) in semi_join(candidates_df, keys_df, entry.key)
            .select("_file")
            .distinct()
            .collect()
        }
        return [path for path in entry.files if path.rpartition("/")[2] in file_names]

    def _recut(self, entry: _Entry, paths: Iterable[str]) -> _Entry:
        """Rewrite the given files into files of the target size."""
        if not paths:
            return entry
        return entry.swapping(
            paths,
            self._write(
                entry, self._scan(entry, paths), sum(map(entry.files.get, paths))
            ),
        )

    def _write(
        self, entry: _Entry, rows: DataFrame, size: int | None = None
    ) -> FileSizes:
        """Write rows to a new folder. If their ``size`` is unknown, adaptive query execution sizes the files."""
        partition_args = (
            [] if size is None else [max(round(size / self._file_bytes), 1)]
        )
        if entry.key and (partition_args or entry.clustered):
            rows = rows.repartitionByRange(
                *partition_args, *entry.key
            ).sortWithinPartitions(*entry.key)
        elif partition_args:
            rows = rows.repartition(*partition_args)
        folder = f"{entry.name}/{self._version + 1:08d}-{uuid.uuid4().hex[:12]}"
        rows.write.options(**NO_SUCCESS_MARKER).parquet(f"{self.root}/{folder}")
        return self._files_in(folder)

    def _files_in(self, folder: str) -> FileSizes:
        sizes = Location(self.spark, f"{self.root}/{folder}").sizes()
        return {
            f"{folder}/{name}": size
            for name, size in sizes.items()
            if name.endswith(".parquet")
        }

    def _scan(self, entry: _Entry, paths: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(entry.schema)
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{path}" for path in paths)
        )

    def _scan_near(self, entry: _Entry, batch: DataFrame, column: str) -> DataFrame:
        """Prune the scan to the batch's key ranges, unless the table fits in one file and a full scan is cheaper."""
        rows = self._scan(entry, entry.files)
        return (
            rows.filter(build_key_range_filter(batch, column))
            if self._is_large(entry, entry.files)
            else rows
        )

    def _is_large(self, entry: _Entry, paths: Iterable[str]) -> bool:
        return sum(map(entry.files.get, paths)) > self._file_bytes

    def _last_id(self, entry: _Entry) -> int:
        """Return the highest assigned id. Only the latest write can exceed ``ids_given``, so Spark skips older files."""
        if not (entry.serial and entry.files):
            return entry.ids_given
        if entry.name not in self._last_ids:
            new_rows = self._scan(entry, entry.files).filter(
                col(entry.serial) > entry.ids_given
            )
            self._last_ids[entry.name] = (
                last_id(new_rows, entry.serial) or entry.ids_given
            )
        return self._last_ids[entry.name]

    def _entry(self, table: Table) -> _Entry:
        if table not in self:
            raise LookupError(f"no table {table.name!r} in {self.root}")
        return self._entries[table.name]

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_commits/{version:08d}.json")

    def _last_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so the log need not be listed."""
        latest, step = 0, 1
        while step:
            if self._commit_file(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _publish(self, updated_entries: Iterable[_Entry], label: str | None) -> None:
        entries = self._entries | {entry.name: entry for entry in updated_entries}
        manifest = {"label": label, "tables": list(map(vars, entries.values()))}
        self._commit_file(self._version + 1).publish_text(json.dumps(manifest))
        self._version, self._entries, self._label, self._last_ids = (
            self._version + 1,
            entries,
            label,
            {},
        )


def _conform_to_schema(table: Table, rows: DataFrame, mode: str) -> DataFrame:
    if mode in ("upsert", "delete") and not table.key:
        raise ValueError(f"cannot {mode} rows of {table.name!r}, which has no key")
    if mode == "delete":
        return rows.select(*table.key)
    if table.columns is None:
        return rows
    return rows.selectExpr(
        *(f"CAST(`{f.name}` AS {f.dataType.simpleString()})" for f in table.schema)
    )
