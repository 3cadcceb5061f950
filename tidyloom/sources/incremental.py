"""An incrementally updated table whose update cost scales with the batch size rather than the table size."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyloom import filesystem
from tidyloom.functions.columns import quote_identifiers

MergeStrategy = Callable[[DataFrame], DataFrame]


def latest_by(key_cols: Sequence[str], version_cols: Sequence[str]) -> MergeStrategy:
    """Return an upsert strategy that keeps the row with the highest version for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in df.columns if name not in (*key_cols, *version_cols)
        ]
        latest_df = df.groupBy(*quote_identifiers(key_cols)).agg(
            F.max(F.struct(*quote_identifiers([*version_cols, *value_cols]))).alias(
                "_newest"
            )
        )
        return latest_df.select(*quote_identifiers(key_cols), "_newest.*").select(
            *quote_identifiers(df.columns)
        )

    return merge


def summed_by(key_cols: Sequence[str]) -> MergeStrategy:
    """Return a running-total strategy that sums all non-key columns for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in key_cols]
        return df.groupBy(*quote_identifiers(key_cols)).agg(
            *[
                F.sum(quoted_name).alias(name)
                for name, quoted_name in zip(value_cols, quote_identifiers(value_cols))
            ]
        )

    return merge


@dataclass(frozen=True)
class IncrementalTable:
    """A table stored as one Parquet folder per batch under ``path``; ``fold`` merges them into the current state.

    A folder is read only once it has a ``_SUCCESS`` marker, so an interrupted write leaves the previous
    state readable, and a replayed batch is not stored twice. Every ``snapshot_every`` batches, a merged
    snapshot is written instead of the changes, which bounds how much a reader must merge. Folders older
    than the latest snapshot are no longer read and may be expired. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    fold: MergeStrategy
    snapshot_every: int = 32

    def add(self, changes_df: DataFrame, batch_id: int | None = None) -> bool:
        """Write a batch under the next ID or a stream's increasing ``batch_id``. Return False if already committed."""
        folders = self._current_folders()
        last_id = max(folders, default=-1)
        if batch_id is not None and batch_id <= last_id:
            return False
        next_id = last_id + 1 if batch_id is None else batch_id
        if len(folders) < self.snapshot_every:
            self.fold(changes_df).write.parquet(
                f"{self.path}/{next_id:012d}-changes", "overwrite"
            )
        else:
            combined_df = self.spark.read.parquet(*folders.values()).unionByName(
                changes_df
            )
            self.fold(combined_df).write.parquet(
                f"{self.path}/{next_id:012d}-snapshot", "overwrite"
            )
        return True

    def read(self) -> DataFrame:
        folders = self._current_folders()
        if not folders:
            raise FileNotFoundError(f"No batch has been stored at {self.path}.")
        return self.fold(self.spark.read.parquet(*folders.values()))

    def _current_folders(self) -> dict[int, str]:
        """Return the committed folders from the latest snapshot onward, keyed by batch ID."""
        folders = {}
        for name in reversed(filesystem.list_child_names(self.spark, self.path)):
            match = re.fullmatch(r"(\d+)-(changes|snapshot)", name)
            if match and filesystem.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                folders[int(match[1])] = f"{self.path}/{name}"
                if match[2] == "snapshot":
                    break
        return folders
