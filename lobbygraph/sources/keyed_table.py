"""A partitioned Parquet table that a stream upserts into, exactly once per micro-batch."""

from __future__ import annotations

from collections.abc import Container, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lobbygraph.folders import Folder
from lobbygraph.sources.commits import CommitLog
from lobbygraph.sources.tables import create_small_table


class KeyedTable:
    """A table with one row per key, partitioned by ``part``, an expression over the key columns.

    A batch reads and rewrites only the partitions it changes, and its commit maps each partition to
    its current folder. Snapshots of the last two batches stay readable to support restarts. Folders
    written by this instance are deleted once neither snapshot references them. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        part: Column | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.keys = list(keys)
        self._part = lit(0) if part is None else part
        self._log = CommitLog(spark, path)
        self._written: set[str] = set()

    def has(self, batch_id: int) -> bool:
        return batch_id < len(self._log)

    def upsert(self, batch_id: int, changes: DataFrame) -> None:
        """Apply ``changes`` (one row per key, with a ``deleted`` flag) unless the batch is already committed."""
        if self.has(batch_id):
            return
        if batch_id != len(self._log):
            raise ValueError(f"{self._log.path} lacks the batches before {batch_id}")
        old_snapshot, change_folders, new_snapshot = self._folders(batch_id - 1), {}, {}
        with self._log.commit(changes=change_folders, rows=new_snapshot) as folder:
            change_folders |= self._write(changes, f"{folder}/changes")
            rewritten = change_folders
            if replaced := [
                old_snapshot[part] for part in change_folders if part in old_snapshot
            ]:
                staged = self._read(change_folders.values())
                unchanged = self._read(replaced).join(staged, self.keys, "left_anti")
                rewritten = self._write(
                    staged.unionByName(unchanged).filter("NOT deleted"),
                    f"{folder}/rows",
                )
            new_snapshot |= {
                part: old_snapshot[part]
                for part in old_snapshot
                if part not in change_folders
            } | rewritten

        self._written |= {*change_folders.values(), *rewritten.values()}
        for stale_folder in self._written - {
            *old_snapshot.values(),
            *change_folders.values(),
            *new_snapshot.values(),
        }:
            Folder(self.spark, self._log.path).remove_entry(stale_folder)
            self._written.remove(stale_folder)

    def replace(self, batch_id: int, stale_df: DataFrame, new_df: DataFrame) -> None:
        """Upsert ``new_df`` and delete the keys that appear only in ``stale_df``."""
        changes = new_df.withColumn("deleted", lit(False)).join(
            stale_df.select(*self.keys), self.keys, "full"
        )
        self.upsert(batch_id, changes.fillna({"deleted": True}))

    def read(
        self, batch_id: int | None = None, partitions: Container[int] | None = None
    ) -> DataFrame:
        """Read the table as of ``batch_id`` (latest by default), optionally limited to ``partitions``."""
        folders = self._folders(len(self._log) - 1 if batch_id is None else batch_id)
        return self._live(
            folder
            for part, folder in folders.items()
            if partitions is None or part in partitions
        )

    def parts_changed_by(self, batch_id: int) -> set[int]:
        return set(self._folders(batch_id, "changes"))

    def changed_by(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows that the latest batch replaced or deleted, and the rows that it upserted."""
        change_folders = self._folders(batch_id, "changes")
        before = self.read(batch_id - 1, change_folders).join(
            self._read(change_folders.values()), self.keys, "left_semi"
        )
        return before, self._live(change_folders.values())

    def _folders(self, batch_id: int, kind: str = "rows") -> dict[int, str]:
        return (
            {
                int(part): folder
                for part, folder in self._log[batch_id].note[kind].items()
            }
            if batch_id >= 0
            else {}
        )

    def _write(self, df: DataFrame, path: str) -> dict[int, str]:
        """Write ``df`` and return the folder of each non-empty partition, relative to the table root."""
        partitioned = df.select(
            *self.columns, "deleted", self._part.cast("long").alias("part")
        )
        partitioned.hint("rebalance", "part").write.partitionBy("part").parquet(path)
        folder = path.removeprefix(f"{self._log.path}/")
        return {
            int(name.removeprefix("part=")): f"{folder}/{name}"
            for name in Folder(self.spark, path).entries()
        }

    def _read(self, folders: Iterable[str]) -> DataFrame:
        schema = f"{self.schema}, deleted boolean"
        paths = [f"{self._log.path}/{folder}" for folder in folders]
        if not paths:
            return create_small_table(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .select(*self.columns, "deleted")
        )

    def _live(self, folders: Iterable[str]) -> DataFrame:
        return self._read(folders).filter("NOT deleted").drop("deleted")
