"""Versioned Parquet tables with atomic, exactly-once commits for incremental jobs.

A commit is a regular Spark write to a new folder, followed by a small manifest that lists the
folders of the new version. An interrupted job therefore leaves the previous version intact. Data is
never overwritten or deleted. Each table supports a single writer.
"""

import json
import math
import uuid
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.columns import sums
from starsift.operators.lookups import broadcast_if_small
from starsift.session import create_empty_dataframe
from starsift.sources import files

# Every 16th append compacts the previous 15, every 256th the previous 255, and so on. This limits
# the number of folders that readers open while keeping write amplification logarithmic.
FOLD_EVERY = 16

ROWS_PER_PART = 2**18
MAX_PARTS = 2**16
_IDS_PER_BLOCK = 2**14
_PART = "stored_part"


class VersionLog:
    """A log of numbered manifests that list the data folders of each table under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def current(self) -> dict:
        """Return the latest manifest: its `number` (-1 if the log is empty) and table entries.

        A version hint file keeps the lookup cost independent of the number of old versions.
        """
        try:
            number = int(files.read_text_file(self.spark, self._hint()) or "")
        except (ValueError, Py4JJavaError):
            # The hint file is missing, is being written, or was left incomplete.
            number = max(self._numbers(), default=-1)
        while files.exists(self.spark, self._file(number + 1)):
            number += 1
        if number < 0:
            return {"number": number, "tables": {}}
        return json.loads(files.read_text_file(self.spark, self._file(number)))

    def next_number(self) -> int:
        """Return the next version number, or 0 if the log is empty."""
        return self.current()["number"] + 1

    def new_folder(self) -> str:
        """Return a unique data folder for the next version, relative to `path`."""
        return f"data/{self.next_number():010d}-{uuid.uuid4().hex[:12]}"

    def publish(self, tables: dict[str, dict]) -> None:
        """Commit a version that updates the given table entries. Each entry lists its `folders`."""
        previous = self.current()
        manifest = {
            "number": previous["number"] + 1,
            "tables": previous["tables"] | tables,
        }
        files.write_text_file_atomically(
            self.spark, self._file(manifest["number"]), json.dumps(manifest)
        )
        files.write_text_file(self.spark, self._hint(), str(manifest["number"]))

    def superseded(self) -> list[str]:
        """Return obsolete paths that a retention policy may delete once no reader uses them."""
        manifest, unreferenced = self.current(), []
        entries = manifest["tables"].values()
        referenced = {
            folder for entry in entries for folder in entry["folders"].values()
        }
        for name in files.child_names(self.spark, files.join_path(self.path, "data")):
            folder = f"data/{name}"
            if (
                folder not in referenced
                and int(name.partition("-")[0]) <= manifest["number"]
            ):
                children = files.child_names(
                    self.spark, files.join_path(self.path, folder)
                )
                partitions = {
                    f"{folder}/{child}" for child in children if child.startswith(_PART)
                }
                unreferenced += (
                    partitions - referenced if partitions & referenced else [folder]
                )
        old_manifests = [
            self._file(number)
            for number in self._numbers()
            if number < manifest["number"]
        ]
        return sorted(
            [
                *(files.join_path(self.path, folder) for folder in unreferenced),
                *old_manifests,
            ]
        )

    def scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given data folders, or return an empty DataFrame if there are none."""
        if not folders:
            return create_empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(files.join_path(self.path, f) for f in folders)
        )

    def _numbers(self) -> list[int]:
        names = files.child_names(self.spark, files.join_path(self.path, "versions"))
        return [int(name) for name in names if name.isdigit()]

    def _file(self, number: int) -> str:
        return files.join_path(self.path, f"versions/{number:010d}")

    def _hint(self) -> str:
        return files.join_path(self.path, "versions/latest")


class _Table:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, name: str
    ):
        self.versions = VersionLog(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._name = name

    def next_version(self) -> int:
        """Return the number of commits. A write with a lower `version` is skipped as a retry."""
        return self.versions.next_number()

    def _is_retry(self, version: int | None) -> bool:
        return version is not None and version < self.next_version()

    def _entry(self) -> dict:
        return self.versions.current()["tables"].get(self._name, {"folders": {}})

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )


class VersionedTable(_Table):
    """An appendable table with optional merge-on-read through `merge`.

    The cost of an append is proportional to its size. Like a sum, `merge` must give the same result
    however the rows are split across appends. The rows within one append must already be merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, path, schema, "rows")
        self._merge = merge or (lambda rows: rows)

    def has_label(self, label: str) -> bool:
        """Return whether an append with this label has been committed."""
        return label in self._entry().get("labels", [])

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        folders = list(self._entry()["folders"].values())
        rows = self.versions.scan(folders, self.schema)
        return self._merge(rows) if len(folders) > 1 else rows

    def append(
        self, rows: DataFrame, version: int | None = None, label: str | None = None
    ) -> None:
        """Append rows, periodically compacting earlier appends."""
        if self._is_retry(version):
            return
        # Each folder is keyed by the first version that it covers.
        entry, version = self._entry(), self.next_version()
        folders = entry["folders"]
        to_compact = [
            start
            for start in folders
            if int(start) > version - _compaction_span(version)
        ]
        rows = self._typed(rows)
        if to_compact:
            existing_df = self.versions.scan(
                [folders.pop(start) for start in to_compact], self.schema
            )
            rows = self._merge(existing_df.unionByName(rows))
        folders[to_compact[0] if to_compact else str(version)] = self._write(rows)
        if label:
            entry.setdefault("labels", []).append(label)
        self.versions.publish({self._name: entry})

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with `rows`."""
        self.versions.publish(self.prepare_replacement(rows))

    def prepare_replacement(self, rows: DataFrame) -> dict:
        """Stage the data for `replace` and return the table entry for `VersionLog.publish`."""
        return {self._name: {"folders": {"0": self._write(rows)}}}

    def _write(self, rows: DataFrame) -> str:
        folder = self.versions.new_folder()
        self._typed(rows).write.parquet(files.join_path(self.versions.path, folder))
        return folder


class KeyedTable(_Table):
    """A copy-on-write table with one row per key. Upserts rewrite only the affected partitions.

    Reads are plain scans. `block` is a bigint derived from the key and shared by keys that tend to
    change together, such as an id range or an hour. Blocks are assigned to partitions modulo the
    partition count, which doubles as the table grows, triggering a full rewrite. Key comparison is
    null-safe. Tables with different names can share a path and be updated in a single commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        block: Column,
        name: str = "keyed",
    ):
        super().__init__(spark, path, schema, name)
        self._key, self._block = list(key), block
        self._first_rows: DataFrame | None = None

    def start_from(self, rows: DataFrame) -> None:
        """Seed a new table with `rows`, deferring the write until its first upsert.

        This avoids writing partitions that the upsert would immediately rewrite. Until then, the
        rows are visible only to this instance. They are read several times, so they should come
        from a table.
        """
        self._first_rows = self._typed(rows)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to `matching` with partition pruning.

        `matching` must consist of key columns, including those that `block` is derived from.
        """
        entry, rows = self._entry(), self._unwritten()
        partitions = (
            entry["folders"] if matching is None else self._parts_of(matching, entry)
        )
        if rows is None:
            rows = self.versions.scan(
                [entry["folders"][partition] for partition in partitions], self.schema
            )
        return (
            rows if matching is None else _null_safe_join(rows, matching, "left_semi")
        )

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        delete: DataFrame | None = None,
        added: int | None = None,
    ) -> None:
        """Upsert `rows` and remove the keys in `delete` that are not also in `rows`.

        Both inputs are read several times, so they should be materialized or cached. `added` is the
        net increase in row count and only affects the partition count. Pass it if it is known from
        a lookup, to avoid counting the affected partitions before and after the upsert.
        """
        if not self._is_retry(version):
            self.versions.publish(self.prepare_upsert(rows, delete, added))

    def prepare_upsert(
        self, rows: DataFrame, delete: DataFrame | None = None, added: int | None = None
    ) -> dict:
        """Stage the data for `upsert` and return the table entry for `VersionLog.publish`."""
        entry = {"parts": 1, "rows": 0} | self._entry()
        rows = self._typed(rows)
        keys = rows.select(*self._key)
        if delete is not None:
            keys = keys.unionByName(delete.select(*self._key))
        folders = entry["folders"]
        existing_df = self._unwritten()
        count_before = entry["rows"] if existing_df is None else existing_df.count()
        count_after = count_before + (rows.count() if added is None else added)
        num_partitions = max(entry["parts"], _partition_count_for_rows(count_after))
        to_rewrite = (
            list(folders)
            if num_partitions > entry["parts"]
            else self._parts_of(keys, entry)
        )
        if to_rewrite:
            existing_df = self.versions.scan(
                [folders.pop(partition) for partition in to_rewrite], self.schema
            )
        if existing_df is not None:
            rows = _null_safe_join(existing_df, keys, "left_anti").unionByName(rows)
        new_folders = self._write(rows, num_partitions)
        if added is None and existing_df is not None:
            # The number of existing rows that were replaced or deleted is unknown without a count.
            unaffected_count = count_before - existing_df.count() if folders else 0
            count_after = (
                unaffected_count
                + self.versions.scan(list(new_folders.values()), self.schema).count()
            )
        return {
            self._name: {
                "parts": num_partitions,
                "rows": count_after,
                "folders": folders | new_folders,
            }
        }

    def _unwritten(self) -> DataFrame | None:
        """Return the seed rows from `start_from` if they have not been committed yet."""
        if self._first_rows is None or self._name in self.versions.current()["tables"]:
            return None
        return self._first_rows

    def _part(self, parts: int) -> Column:
        return F.coalesce(F.pmod(self._block, F.lit(parts)), F.lit(0)).alias(_PART)

    def _parts_of(self, keys: DataFrame, entry: dict) -> list[str]:
        """Return the existing partitions that may contain `keys` (at most `MAX_PARTS`)."""
        if entry.get("parts", 1) == 1:
            return list(entry["folders"])
        partitions = (
            keys.select(self._part(entry["parts"]).cast("string")).distinct().collect()
        )
        return [
            partition for (partition,) in partitions if partition in entry["folders"]
        ]

    def _write(self, rows: DataFrame, parts: int) -> dict[str, str]:
        """Write one folder per non-empty partition and return the folders by partition id."""
        folder = self.versions.new_folder()
        path = files.join_path(self.versions.path, folder)
        # Rebalance to co-locate each partition's rows and split oversized partitions.
        partitioned_df = rows.select("*", self._part(parts)).hint("rebalance", _PART)
        partitioned_df.write.parquet(path, partitionBy=_PART)
        partition_folders = (
            name for name in files.child_names(rows.sparkSession, path) if _PART in name
        )
        return {
            name.removeprefix(f"{_PART}="): f"{folder}/{name}"
            for name in partition_folders
        }


def totals_table(
    spark: SparkSession, path: str, schema: StructType | str, key: str
) -> VersionedTable:
    """Return a table of running totals that sums appended values by `key`."""

    def sum_by_key(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key).agg(
            *sums(*(name for name in rows.columns if name != key))
        )

    return VersionedTable(spark, path, schema, merge=sum_by_key)


def id_block(column: str = "review_id") -> Column:
    """Group consecutive ids into blocks. New rows have increasing ids and affect few partitions."""
    return F.call_function("div", F.col(column), F.lit(_IDS_PER_BLOCK))


def _null_safe_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_columns = keys.columns
    keys = broadcast_if_small(keys.toDF(*(f"_{name}" for name in key_columns)))
    return rows.join(
        keys, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in key_columns], how
    )


def _partition_count_for_rows(rows: float) -> int:
    return min(MAX_PARTS, 2 ** math.ceil(math.log2(max(rows / ROWS_PER_PART, 1))))


def _compaction_span(version: int) -> int:
    """Return the number of versions compacted by the append at `version`, including itself."""
    span = 1
    while version > 0 and version % (span * FOLD_EVERY) == 0:
        span *= FOLD_EVERY
    return span
