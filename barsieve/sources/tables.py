"""Parquet result tables with atomic commits, so a failed job never exposes a partial write.

Each write goes to a new numbered folder under the table path and is committed only once Spark
creates its `_SUCCESS` marker. Nothing is overwritten or deleted, so readers are isolated from
writers and reruns are always safe. A writer reserves its commit number first, so concurrent writes
all succeed and apply in commit number order. To use a transactional table format instead, only
this module's table class needs replacing.

Commit folders are nested in groups of 100 and listed newest first, so the time to find the active
commits does not grow with the table's history.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from barsieve.sources.files import (
    try_create_marker,
    get_folder_size_bytes,
    literally,
    list_folder,
    path_exists,
    read_parquet_folders,
)

# Compact a keyed table once it has this many active folders and the deltas total at least the size
# of the base, or unconditionally at MAX_FOLDERS. This bounds the merge-on-read cost.
COMPACTION_MIN_FOLDERS = 8
MAX_FOLDERS = 256

SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_FOLDER_NAME_PATTERN = re.compile(r"(\d{8})-(full|append|upsert)(?:-batch(\d+))?")


class _Commit(NamedTuple):
    number: int
    kind: str
    batch_id: int | None
    path: str


def compute_content_hash(*dfs: DataFrame) -> int:
    """Hash a run's inputs into a deterministic batch ID: the same rows always give the same ID."""
    checksums = [
        df.agg(F.sum(xxhash64("*").cast("decimal(38)"))).first()[0] for df in dfs
    ]
    return int(sum(checksum or 0 for checksum in checksums)) % (1 << 63)


@dataclass(frozen=True)
class StoredTable:
    """A table at `path` that supports upserts if it has a `key`, and appends otherwise.

    An append or upsert is skipped if its `batch_id` is already committed, which makes it
    idempotent when Spark retries a micro-batch after a restart.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    key: tuple[str, ...] = ()

    def exists(self) -> bool:
        return any(self._writes())

    def latest_folder(self) -> str:
        return next(self._writes()).path

    def latest_batch(self) -> int | None:
        return next((commit.batch_id for commit in self._writes()), None)

    def holds_batch(self, batch_id: int | None) -> bool:
        return batch_id is not None and bool(self._batch_writes(batch_id))

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        active_commits = self._live_writes()
        base_df = self._scan(
            [c for c in active_commits if c.kind != "upsert"], self._declared()
        )
        upserts = [c for c in active_commits if c.kind == "upsert"]
        if not upserts:
            return base_df
        if not self.key:
            raise ValueError(
                f"{self.path} holds upserts, which cannot be read without their key"
            )
        changes_schema = (
            StructType(list(base_df.schema))
            .add("_write", "long")
            .add("_gone", "boolean")
        )
        changes_df = self._scan(upserts, changes_schema)
        unchanged_df = base_df.join(
            changes_df.select(*self.key), list(self.key), "left_anti"
        )
        if len(upserts) > 1:
            is_superseded = col("_write") < F.max("_write").over(
                Window.partitionBy(*self.key)
            )
            changes_df = changes_df.withColumn("_gone", col("_gone") | is_superseded)
        return (
            changes_df.filter(~col("_gone"))
            .select(*base_df.columns)
            .unionByName(unchanged_df)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows written by one batch. Only valid if the batch deleted no keys."""
        return self._scan(self._batch_writes(batch_id), self._declared())

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        batch_id: int | None = None,
    ) -> None:
        """Replace the table's contents with `df`."""
        self._write(self._conform(df), self._claim(), "full", batch_id, partition_by)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        if self.key:
            raise ValueError(f"{self.path} has a key: use upsert")
        if not self.holds_batch(batch_id):
            self._write(self._conform(df), self._claim(), "append", batch_id)

    def upsert(
        self, df: DataFrame, clear: DataFrame | None = None, batch_id: int | None = None
    ) -> None:
        """Delete all stored rows whose key appears in `df` or `clear`, and insert `df`.

        Only the changes are written, regardless of table size.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key: use append")
        if self.holds_batch(batch_id):
            return
        self._fold_if_due()
        if (number := self._claim()) == 1:
            self._write(self._conform(df), number, "full", batch_id)
            return
        changes_df = self._conform(df).withColumn("_gone", lit(False))
        if clear is not None:
            tombstones_df = clear.select(*self.key, lit(True).alias("_gone"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(changes_df, number, "upsert", batch_id)
        # A concurrent compaction may have missed these changes and would supersede them, so retry.
        while self._is_folded_after(number):
            self._write(changes_df, number := self._claim(), "upsert", batch_id)

    def superseded_folders(self) -> list[str]:
        """Return the folders that `read` no longer needs, for a retention job to expire."""
        oldest_active = min(
            (commit.number for commit in self._live_writes()), default=0
        )
        return sorted(
            commit.path for commit in self._folders() if commit.number < oldest_active
        )

    def _fold_if_due(self) -> None:
        active_commits = self._live_writes()
        if len(active_commits) >= COMPACTION_MIN_FOLDERS:
            base_size, *delta_sizes = (
                get_folder_size_bytes(self.spark, c.path) for c in active_commits
            )
            if sum(delta_sizes) >= base_size or len(active_commits) >= MAX_FOLDERS:
                number = self._claim()
                try_create_marker(self.spark, self._marker(number, "fold"))
                self._write(self.read(), number, "full")

    def _claim(self) -> int:
        number = next((commit.number for commit in self._folders()), 0) + 1
        while not try_create_marker(self.spark, self._marker(number, "claim")):
            number += 1
        return number

    def _is_folded_after(self, number: int) -> bool:
        while path_exists(self.spark, self._marker(number := number + 1, "claim")):
            if path_exists(self.spark, self._marker(number, "fold")):
                return True
        return False

    def _marker(self, number: int, marker_type: str) -> str:
        return f"{self._group(number)}/_{number:08d}.{marker_type}"

    def _group(self, number: int) -> str:
        return f"{self.path}/{number // 10_000:04d}/{number // 100 % 100:02d}"

    def _declared(self) -> StructType | None:
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        return schema and schema.toNullable()

    def _conform(self, df: DataFrame) -> DataFrame:
        schema = self._declared()
        return df.select(*schema.names).to(schema) if schema else df

    def _scan(self, commits: list[_Commit], schema: StructType | None) -> DataFrame:
        paths = [commit.path for commit in commits]
        if schema:
            return read_parquet_folders(self.spark, paths, schema).select(*schema.names)
        if paths:
            return self.spark.read.parquet(*map(literally, paths))
        raise FileNotFoundError(f"there is no table at {self.path}")

    def _write(
        self,
        df: DataFrame,
        number: int,
        kind: str,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        if kind == "upsert":
            df = df.withColumn("_write", lit(number).cast("long"))
        name = f"{number:08d}-{kind}" + (
            "" if batch_id is None else f"-batch{batch_id}"
        )
        folder = f"{self._group(number)}/{name}"
        self._save(df, folder, partition_by)
        if not path_exists(self.spark, f"{folder}/_SUCCESS"):
            raise RuntimeError(f"{folder} was written, but is not marked as finished")

    def _save(self, df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
        writer = df.write.option(SUCCESS_MARKER_SETTING, "true")
        writer.parquet(folder, partitionBy=list(partition_by) or None)

    def _live_writes(self) -> list[_Commit]:
        """Return the latest full commit and all later commits, oldest first."""
        active_commits = []
        for commit in self._writes():
            active_commits.append(commit)
            if commit.kind == "full":
                break
        return active_commits[::-1]

    def _batch_writes(self, batch_id: int) -> list[_Commit]:
        """Find a batch's commit. Stream batch IDs increase, so stop at the first <= `batch_id`."""
        batch_commits = (
            commit for commit in self._writes() if commit.batch_id is not None
        )
        candidate = next(
            (commit for commit in batch_commits if commit.batch_id <= batch_id), None
        )
        return [candidate] if candidate and candidate.batch_id == batch_id else []

    def _writes(self) -> Iterator[_Commit]:
        """Iterate over the completed commits, newest first."""
        return (
            c for c in self._folders() if path_exists(self.spark, f"{c.path}/_SUCCESS")
        )

    def _folders(self, subpath: str = "") -> Iterator[_Commit]:
        for name in reversed(list_folder(self.spark, self.path + subpath)):
            if name.isdigit():
                yield from self._folders(f"{subpath}/{name}")
            elif match := _FOLDER_NAME_PATTERN.fullmatch(name):
                batch_id = match[3] and int(match[3])
                yield _Commit(
                    int(match[1]), match[2], batch_id, f"{self.path}{subpath}/{name}"
                )
