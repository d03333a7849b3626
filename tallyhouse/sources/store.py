"""A store of Parquet tables with atomic multi-table commits.

Spark writes every table into a new folder under ``data/``. The change becomes visible when a small
JSON manifest listing those folders appears under ``commits/``. Nothing is ever overwritten or
deleted, so a job that fails partway leaves the previous state intact and can safely be rerun.
There should be one writer at a time.
"""

import copy
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.operators.dedup import keep_last_stored
from tallyhouse.operators.frames import create_empty_dataframe, union_all
from tallyhouse.operators.lookup import anti_join
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.scratch import create_scratch_folder

# Tombstone flag: in an upsert, a row with this column set to true deletes its key.
DELETED_COLUMN = "_deleted"

# Once a table has this many change sets, the next upsert compacts them into one.
MAX_CHANGE_SETS = 8

# Tiered compaction: this many appended folders of one level are compacted into one folder of the next. However long
# a stream runs, both a table's folder count and its write amplification grow only logarithmically.
FOLDERS_PER_COMPACTION = 16
_COMPACTED_MARKER = "-f"


class Snapshot:
    """A read-only view of the tables as of one commit."""

    def __init__(self, root: Location, manifest: dict):
        self.spark = root.spark
        self._root = root
        self._manifest = manifest
        self._tables = manifest["tables"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table's current rows, merging the base data with any later upserts on read."""
        if name not in self._tables:
            raise KeyError(f"{self._root.path} has no table {name}")
        entry = self._tables[name]
        folders = [folder for part in entry["parts"].values() for folder in part]
        base_df = self._read(folders, StructType.fromJson(entry["schema"]))
        if not entry["changes"]:
            return base_df
        unchanged_df = anti_join(
            base_df, self._all_changes(entry).select(entry["key"]), entry["key"]
        )
        upserted_df = self._latest_changes(entry).filter(f"NOT {DELETED_COLUMN}")
        return unchanged_df.select(base_df.columns).union(
            upserted_df.select(base_df.columns)
        )

    def get(self, name: str) -> DataFrame | None:
        return self[name] if name in self else None

    def part(self, name: str, part: str) -> DataFrame | None:
        """Return one named part of a table shared by several sources, or None if it does not exist."""
        entry = self._tables.get(name)
        if entry is None or part not in entry["parts"]:
            return None
        return self._read(entry["parts"][part], StructType.fromJson(entry["schema"]))

    def last_batch(self, feed: str) -> int:
        """Return the ID of the feed's last applied batch, or -1 if there is none."""
        return self._manifest["feeds"].get(feed, -1)

    def register_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for name in self:
            self[name].createOrReplaceTempView(name)

    def _read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self._root.path}/{folder}" for folder in folders)
        )

    def _all_changes(self, entry: dict) -> DataFrame:
        schema = StructType.fromJson(entry["schema"]).add(DELETED_COLUMN, "boolean")
        return union_all(
            self._read([folder], schema).withColumn("_set", lit(index))
            for index, folder in enumerate(entry["changes"])
        )

    def _latest_changes(self, entry: dict) -> DataFrame:
        changes = self._all_changes(entry)
        if len(entry["changes"]) > 1:
            changes = keep_last_stored(changes, entry["key"], ["_set"])
        return changes.drop("_set")


class Transaction(Snapshot):
    """A writable snapshot. Its writes are visible to itself immediately and to other readers only after the commit.

    Different tables, or different parts of one table, may be written from concurrent threads.
    """

    def __init__(self, root: Location, manifest: dict):
        super().__init__(root, manifest)
        self.started_at = datetime.now(UTC)

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add a ``run_at`` column with this transaction's start time."""
        return df.withColumn("run_at", lit(self.started_at))

    def declare(self, name: str, schema: StructType) -> dict:
        """Create an empty table if it does not exist, and return its manifest entry."""
        return self._tables.setdefault(
            name, {"schema": schema.jsonValue(), "parts": {}, "changes": []}
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored table."""
        self._tables[name] = {
            "schema": df.schema.jsonValue(),
            "parts": {"": [self._write(name, df)]},
            "changes": [],
        }
        return self[name]

    def replace_part(self, name: str, part: str, df: DataFrame) -> None:
        """Replace one named part of a table shared by several sources."""
        self.declare(name, df.schema)["parts"][part] = [self._write(name, df)]

    def append(self, name: str, df: DataFrame, part: str = "") -> DataFrame:
        """Append ``df`` to the table and return only the appended rows, read back from storage."""
        folder = self._write(name, df)
        self.declare(name, df.schema)["parts"].setdefault(part, []).append(folder)
        self._fold_appends(name, part)
        return self._read([folder], df.schema)

    def upsert(self, name: str, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Insert or replace rows by ``key_columns``, which must form a unique, non-null key in ``df``.

        Only the changes are written, so the cost scales with the batch rather than the table. Rows where
        ``DELETED_COLUMN`` is true delete their key. Returns the changes, read back from storage.
        """
        entry = self.declare(name, df.drop(DELETED_COLUMN).schema)
        entry["key"] = list(key_columns)
        if len(entry["changes"]) >= MAX_CHANGE_SETS:
            entry["changes"] = [self._write(name, self._latest_changes(entry))]
        changes = (
            df
            if DELETED_COLUMN in df.columns
            else df.withColumn(DELETED_COLUMN, lit(False))
        )
        entry["changes"].append(self._write(name, changes))
        return self._read(entry["changes"][-1:], changes.schema)

    def compact(self, name: str) -> None:
        """Rewrite a table fragmented by upserts or appends so that reading it is a plain scan again."""
        entry = self._tables[name]
        if entry["changes"]:
            self.replace(name, self[name])
            return
        for part, folders in list(entry["parts"].items()):
            if len(folders) > 1:
                self.replace_part(
                    name,
                    part,
                    self._read(folders, StructType.fromJson(entry["schema"])),
                )

    def forget(self, name: str, part: str | None = None) -> None:
        """Drop a table, or one part of it, from the manifest without deleting its data files."""
        if part is None:
            self._tables.pop(name, None)
        elif name in self:
            self._tables[name]["parts"].pop(part, None)

    def restart_feed(self, feed: str) -> None:
        """Reset the named streaming job's progress so that it reads its feed from the beginning."""
        if self._manifest["feeds"].pop(feed, None) is not None:
            self._manifest.setdefault("restarts", {})[feed] = uuid.uuid4().hex

    def mark_batch(self, feed: str, batch_id: int) -> None:
        """Record ``batch_id`` as the feed's last applied batch, atomically with the writes."""
        self._manifest["feeds"][feed] = batch_id

    def _fold_appends(self, name: str, part: str) -> None:
        """Compact the newest folders while they share a compaction level. Skip the first, often a full load."""
        entry = self._tables[name]
        folders = entry["parts"][part]
        while len(folders) > FOLDERS_PER_COMPACTION:
            newest_folders = folders[-FOLDERS_PER_COMPACTION:]
            levels = {
                folder.rpartition("/")[2].count(_COMPACTED_MARKER)
                for folder in newest_folders
            }
            if len(levels) > 1:
                return
            df = self._read(newest_folders, StructType.fromJson(entry["schema"]))
            folders[-FOLDERS_PER_COMPACTION:] = [
                self._write(name, df, levels.pop() + 1)
            ]

    def _write(self, name: str, df: DataFrame, compaction_level: int = 0) -> str:
        folder = f"data/{name}/{uuid.uuid4().hex}{_COMPACTED_MARKER * compaction_level}"
        df.write.parquet(f"{self._root.path}/{folder}")
        return folder


class TableStore:
    """Versioned tables under one folder. Defaults to scratch space that lasts until the application exits."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder) if folder else create_scratch_folder(spark, "store").path
        )
        self._root = Location(spark, self.folder)
        self._last_seen = 0

    def version(self) -> int:
        """Return the latest commit version, or 0 if there is none. Searches forward from the last version seen."""
        version = self._last_seen
        if not self._commit_file(version).exists():
            names = (self._root / "commits").names()
            version = max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
        while self._commit_file(version + 1).exists():
            version += 1
        self._last_seen = version
        return version

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit. Later commits do not affect it."""
        return Snapshot(self._root, self._manifest(self.version()))

    @contextmanager
    def transaction(self, start_empty: bool = False) -> Iterator[Transaction]:
        """Commit the block's writes if it exits without an error. ``start_empty`` drops all existing tables."""
        version = self.version()
        base_manifest = (
            _empty_manifest(generation=version)
            if start_empty
            else self._manifest(version)
        )
        new_manifest = copy.deepcopy(base_manifest)
        yield Transaction(self._root, new_manifest)
        if new_manifest != base_manifest:
            self._commit_file(version + 1).create_text(json.dumps(new_manifest))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` in its own transaction and return the stored table."""
        with self.transaction() as transaction:
            return transaction.replace(name, df)

    def checkpoint_folder(self, feed: str) -> str:
        """Return a streaming job's checkpoint location. A ``start_empty`` commit changes it, resetting the job."""
        manifest = self._manifest(self.version())
        return f"{self.folder}/checkpoints/{feed}/{manifest.get('restarts', {}).get(feed, manifest['generation'])}"

    def _commit_file(self, version: int) -> Location:
        return self._root / f"commits/{version:010d}.json"

    def _manifest(self, version: int) -> dict:
        return (
            json.loads(self._commit_file(version).read_text())
            if version
            else _empty_manifest(generation=0)
        )


def _empty_manifest(generation: int) -> dict:
    return {"generation": generation, "tables": {}, "feeds": {}}
