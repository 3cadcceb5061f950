"""Key uniqueness checks that report how rows with duplicate keys differ."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyloom.functions.columns import column, nan_to_null, quote_identifiers


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], ignore: Collection[str] = ()
) -> DataFrame:
    """Return one row per duplicate key, with ``n_rows``, ``n_versions`` and ``conflicting_columns``.

    All columns except ``ignore`` are compared, and missing values compare equal. A single version indicates harmless
    exact duplicates. These are aggregated before the shuffle, so a heavily repeated key costs no more than any other.
    """
    compared_cols = sorted(
        name for name in df.columns if name not in keys and name not in ignore
    )

    def name_if_conflicting(name: str) -> Column:
        value = column(name)
        return F.when(
            (F.min(value) != F.max(value))
            | F.count(value).between(1, F.count("*") - 1),
            name,
        )

    versions = (
        nan_to_null(df)
        .groupBy(*quote_identifiers([*keys, *compared_cols]))
        .agg(F.count("*").alias("_copies"))
    )
    report = versions.groupBy(*quote_identifiers(keys)).agg(
        F.sum("_copies").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.array_compact(
            F.array(*map(name_if_conflicting, compared_cols)).cast("array<string>")
        ).alias("conflicting_columns"),
    )
    return report.filter("n_rows > 1")
