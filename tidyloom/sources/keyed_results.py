"""A Parquet dataset partitioned by result key, so each result can be read or overwritten independently."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyloom import filesystem
from tidyloom.functions.columns import column, nan_to_null
from tidyloom.sources.formats import write_parquet

_PARTITION = "result_key"


def _folder_name(key_col: Column) -> Column:
    """Build a partition value from a readable prefix and a hash of the exact key.

    Partitioning by the raw key would merge null with the empty string, and on some file systems keys
    that differ only in case. The original key is stored in the rows, so it is read back unchanged.
    """
    key_str = key_col.cast("string")
    prefix = F.left(F.regexp_replace(key_str, "[^A-Za-z0-9]+", "_"), F.lit(32))
    return F.coalesce(
        F.concat(prefix, F.lit("--"), F.left(F.sha2(key_str, 256), F.lit(24))),
        F.lit("unnamed"),
    )


@dataclass(frozen=True)
class KeyedResults:
    """A dataset at ``path`` with one result per value of the ``key`` column."""

    spark: SparkSession
    path: str
    key: str

    def write_all(self, df: DataFrame) -> None:
        """Overwrite the dataset. Rows are not repartitioned by key, so a large result is written by many tasks."""
        write_parquet(self._keyed(df), self._results, [_PARTITION])
        filesystem.write_text_file(
            self.spark, f"{self.path}/schema.json", df.schema.json()
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite only the partitions whose keys occur in ``df``."""
        self._keyed(df).write.option("partitionOverwriteMode", "dynamic").parquet(
            self._results, "overwrite", _PARTITION
        )

    def read_all(self) -> DataFrame:
        return self._scan().drop(_PARTITION)

    def read(self, key_value: object) -> DataFrame:
        """Read the result for ``key_value``, scanning only its partition."""
        return (
            self._scan()
            .filter(F.col(_PARTITION) == _folder_name(F.lit(key_value)))
            .drop(_PARTITION)
        )

    @property
    def _results(self) -> str:
        return f"{self.path}/results"

    def _scan(self) -> DataFrame:
        schema = StructType.fromJson(
            json.loads(
                filesystem.read_text_file(self.spark, f"{self.path}/schema.json")
            )
        )
        return self.spark.read.schema(schema.add(_PARTITION, "string")).parquet(
            self._results
        )

    def _keyed(self, df: DataFrame) -> DataFrame:
        return nan_to_null(df).withColumn(_PARTITION, _folder_name(column(self.key)))
