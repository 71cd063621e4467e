"""Merge-on-read Parquet tables with exactly-once batch writes whose cost scales with batch size.

A batch of random keys touches nearly every file of a large table, so updating files in place would
rewrite the table each time. Instead, each batch is written to its own folder and committed by a log
entry. Readers skip rows whose key appears in a later version. Once there are too many folders, the
newest are compacted. An older folder is included only when the newer ones together reach its size.
"""

import json
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.errors import MissingInputError
from ledgerline.plans.joins import join_lookup, estimate_size_bytes
from ledgerline.schemas import INT, create_empty_df, build_schema
from ledgerline.sources import files

_VERSION = "_version"
_PARTITION_COLUMN = "part_no"


class _DataFolder(NamedTuple):
    version: int
    stored_bytes: int
    key_bytes: int
    parts: list[int]


class _Snapshot(NamedTuple):
    """Table state at one version: the last batch ID, partition expression and active folders."""

    version: int
    batch: str | None
    partition_by: str | None
    folders: list[_DataFolder]


@dataclass(frozen=True)
class IncrementalTable:
    """A single-writer upsert table, where each batch replaces all existing rows for its keys.

    A key may have many rows, and key matching is null-safe. Without keys the table is append-only,
    and `condense` may aggregate rows during compaction, for example by summing counts.
    Data files are immutable, so a DataFrame that was already read is unaffected by later batches.

    `partition_by` is a SQL expression that yields a non-null integer in a bounded range, the same
    for all rows of a key. Readers can then request specific partitions and prune the rest.
    Batches are shuffled by partition to reduce the file count, unless `arranged` indicates that the
    caller has already partitioned them.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str] = ()
    condense: Callable[[DataFrame], DataFrame] | None = None
    partition_by: str | None = None
    max_folders: int = 16
    arranged: bool = False

    def holds(self, batch_id: str | int) -> bool:
        """Return whether the batch has already been applied."""
        if not re.fullmatch(r"[\w-]+", str(batch_id), re.ASCII):
            raise ValueError(
                f"{batch_id!r} is not a name of letters, digits, underscores and hyphens"
            )
        return self._head().batch == str(batch_id) or files.exists(
            self.spark, self._receipt(batch_id)
        )

    def merge(self, batch_id: str | int, df: DataFrame) -> bool:
        """Merge a batch idempotently. Return True if written, or False if already applied."""
        if self.holds(batch_id):
            return False
        snapshot = self._head()
        if snapshot.partition_by != self.partition_by:
            raise ValueError(f"{self.folder} is partitioned by {snapshot.partition_by}")
        if snapshot.batch is not None:
            files.write_text(self.spark, self._receipt(snapshot.batch), "")
        if len(snapshot.folders) >= max(2, self.max_folders):
            snapshot = self._combine_newest(snapshot, df.schema)
        self._commit(snapshot._replace(batch=str(batch_id)), df, self.arranged)
        return True

    def read(
        self,
        schema: StructType | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the current rows. A table with no batches is empty given `schema`, else raises."""
        folders = self._head().folders
        if not folders and schema is None:
            raise MissingInputError(f"no batch has been applied to {self.folder}")
        return self._newest_rows(folders, schema, partitions)

    def read_last_batch(self, schema: StructType) -> DataFrame:
        """Read the rows written by the most recent batch."""
        return self._newest_rows(self._head().folders[-1:], schema, None)

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that `df` would be written to. Triggers a Spark job."""
        return {
            row[0] for row in df.select(F.expr(self.partition_by)).distinct().collect()
        }

    def parts_of_last_batch(self) -> set[int]:
        """Return the partitions written by the most recent batch."""
        return {
            partition
            for folder in self._head().folders[-1:]
            for partition in folder.parts
        }

    def superseded_folders(self) -> list[str]:
        """List folders replaced by compaction. They can be deleted once no reader is using them."""
        snapshot = self._head()
        stored_versions = map(int, files.names_in(self.spark, f"{self.folder}/data"))
        unreferenced = set(stored_versions) - {
            folder.version for folder in snapshot.folders
        }
        return [
            self._data(version)
            for version in sorted(unreferenced)
            if version < snapshot.version
        ]

    def _combine_newest(self, snapshot: _Snapshot, schema: StructType) -> _Snapshot:
        sizes = [folder.stored_bytes for folder in snapshot.folders]
        start = len(sizes) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        df = self._newest_rows(snapshot.folders[start:], schema, None)
        df = self.condense(df) if self.condense else df
        return self._commit(snapshot._replace(folders=snapshot.folders[:start]), df)

    def _commit(
        self, snapshot: _Snapshot, df: DataFrame, prepartitioned: bool = False
    ) -> _Snapshot:
        """Write `df` to the next version's folder, then commit it by writing the log entry."""
        version, schema = snapshot.version + 1, df.schema
        path = self._data(version)
        df = df.withColumn(_VERSION, F.lit(version))
        writer = df.write
        if self.partition_by:
            output_df = df.withColumn(_PARTITION_COLUMN, F.expr(self.partition_by))
            output_df = (
                output_df
                if prepartitioned
                else output_df.hint("rebalance", _PARTITION_COLUMN)
            )
            writer = output_df.write.partitionBy(_PARTITION_COLUMN).option(
                "partitionOverwriteMode", "static"
            )
        writer.mode("overwrite").parquet(path)

        names = files.names_in(self.spark, path) if self.partition_by else []
        partitions = [
            int(name.partition("=")[2])
            for name in names
            if name.startswith(_PARTITION_COLUMN)
        ]
        folder = _DataFolder(
            version, files.size_in_bytes(self.spark, path), 0, partitions
        )
        if self.keys and snapshot.folders:
            keys_df = self._scan([folder], schema, None).select(*self.keys, _VERSION)
            folder = folder._replace(key_bytes=estimate_size_bytes(keys_df.distinct()))
        new_snapshot = snapshot._replace(
            version=version, folders=[*snapshot.folders, folder]
        )
        files.write_text(
            self.spark, f"{self.folder}/log/{version:09d}", json.dumps(new_snapshot)
        )
        files.write_text(self.spark, f"{self.folder}/latest", str(version))
        return new_snapshot

    def _newest_rows(
        self,
        folders: Sequence[_DataFolder],
        schema: StructType | None,
        partitions: Collection[int] | None,
    ) -> DataFrame:
        """Return each key's latest rows in `folders`. Avoids a shuffle when few keys changed."""
        df = self._scan(folders, schema, partitions)
        if key_bytes := sum(folder.key_bytes for folder in folders[1:]) * bool(
            self.keys
        ):
            updated_keys = self._scan(
                folders[1:], df.select(*self.keys).schema, partitions
            )
            latest_versions = updated_keys.groupBy(*self.keys).agg(
                F.max(_VERSION).alias("_newest")
            )
            df = join_lookup(
                df, latest_versions, self.keys, max_bytes=key_bytes, null_safe=True
            )
            df = df.filter(F.col(_VERSION) >= F.zeroifnull("_newest"))
        return df.drop(_VERSION, "_newest")

    def _scan(
        self,
        folders: Sequence[_DataFolder],
        schema: StructType | None,
        partitions: Collection[int] | None,
    ) -> DataFrame:
        paths = []
        for folder in folders:
            path = self._data(folder.version)
            selected = [
                p for p in folder.parts if partitions is None or p in partitions
            ]
            paths += (
                [path]
                if selected == folder.parts
                else [f"{path}/{_PARTITION_COLUMN}={p}" for p in selected]
            )
        reader = self.spark.read.option("recursiveFileLookup", True)
        if schema is not None:
            schema = build_schema(schema, **{_VERSION: INT})
            reader.schema(schema)
        return reader.parquet(*paths) if paths else create_empty_df(self.spark, schema)

    def _head(self) -> _Snapshot:
        """Return the last committed snapshot, starting from `latest` to avoid listing the log."""
        snapshot = _Snapshot(-1, None, self.partition_by, [])
        version = int(files.read_text(self.spark, f"{self.folder}/latest") or 0)
        while True:
            log_entry = files.read_text(self.spark, f"{self.folder}/log/{version:09d}")
            try:
                *fields, folders = json.loads(log_entry or "")
            except json.JSONDecodeError:
                return snapshot
            snapshot = _Snapshot(*fields, [_DataFolder(*folder) for folder in folders])
            version = version + 1

    def _data(self, version: int) -> str:
        return f"{self.folder}/data/{version:09d}"

    def _receipt(self, batch_id: str | int) -> str:
        return f"{self.folder}/applied/{batch_id}"
