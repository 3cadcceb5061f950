"""Helpers for column names, data types and reshaping. Null and NaN are both treated as missing throughout."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import wraps
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DayTimeIntervalType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

_FLOATING_TYPES = (FloatType, DoubleType)
_CATEGORICAL_TYPES = (StringType, BooleanType)
_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType, DayTimeIntervalType)

# Column names used by unpivoted values, statistics and fitted parameters. Grouping columns must not collide with them.
_RESERVED_NAMES = frozenset(
    """slot value column_name sample bin low high bin_size below n n_rows mean median q1 q3 min_value max_value stddev
    skewness statistic p_value is_normal method center divisor exponent moments detector slack origin width""".split()
)

# Metadata key for string columns of numbers whose formatting matters, such as 000001. Merges compare them numerically.
NUMERIC_TEXT_KEY = "spelt_number"

# Timestamp options for Spark's text formats, which default to millisecond precision.
MICROSECOND_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quote_identifier(name))


def number_sql(name: str) -> str:
    return f"nanvl(double({quote_identifier(name)}), NULL)"


def number(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN with null."""
    return F.expr(number_sql(name))


def known_sql(field: StructField) -> str:
    """Return SQL that replaces NaN with null, preserving the column's data type."""
    name = quote_identifier(field.name)
    return (
        f"if(isnan({name}), NULL, {name})"
        if isinstance(field.dataType, _FLOATING_TYPES)
        else name
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *[
            f"{known_sql(field)} AS {quote_identifier(field.name)}"
            for field in df.schema
        ]
    )


def per_slot_sql(values: Iterable[float | None]) -> str:
    """Return SQL that looks up a per-column constant in ``values`` by the row's column index, ``slot``."""
    literals = (
        "double(NULL)" if value is None else f"double('{float(value)!r}')"
        for value in values
    )
    return f"array({', '.join(literals)})[slot]"


def named_struct(fields: Mapping[str, Column]) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def string_array(values: Iterable[str]) -> Column:
    return F.array(*[F.lit(value) for value in values]).cast("array<string>")


def _columns_of_type(
    df: DataFrame, types: type | tuple, subset: Iterable[str] | None
) -> list[str]:
    names = df.columns if subset is None else subset
    return [name for name in names if isinstance(df.schema[name].dataType, types)]


def numeric_columns(df: DataFrame, subset: Iterable[str] | None = None) -> list[str]:
    return _columns_of_type(df, NumericType, subset)


def categorical_columns(
    df: DataFrame, subset: Iterable[str] | None = None
) -> list[str]:
    return _columns_of_type(df, _CATEGORICAL_TYPES, subset)


def temporal_columns(df: DataFrame, subset: Iterable[str] | None = None) -> list[str]:
    return _columns_of_type(df, _TEMPORAL_TYPES, subset)


def scalar_columns(df: DataFrame, subset: Iterable[str] | None = None) -> list[str]:
    """Return the columns that can be cleaned. Binary and nested columns are always passed through unchanged."""
    return _columns_of_type(
        df, (NumericType, *_CATEGORICAL_TYPES, *_TEMPORAL_TYPES), subset
    )


def resolve_columns(
    names: Sequence[str], selection: str | Iterable[str | int]
) -> list[str]:
    """Resolve a selection of exact column names and 1-based positions, ignoring unmatched entries.

    A string is parsed as a comma-separated list. Entries are trimmed, and all-digit entries are treated as positions.
    """
    if isinstance(selection, str):
        entries = [entry.strip() for entry in selection.split(",")]
        selection = [int(entry) if entry.isdecimal() else entry for entry in entries]
    requested = set(selection)
    return [
        name for position, name in enumerate(names, 1) if requested & {name, position}
    ]


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Suffix duplicate column names with "_2", "_3", etc., comparing case-insensitively as Spark does."""
    names = list(names)
    input_names = {name.lower() for name in names}
    assigned = {}
    for name in names:
        suffixed = (
            candidate
            for suffix in count(2)
            if (candidate := f"{name}_{suffix}").lower() not in input_names
        )
        unique = next(
            candidate
            for candidate in chain([name], suffixed)
            if candidate and candidate.lower() not in assigned
        )
        assigned[unique.lower()] = unique
    return list(assigned.values())


def normalize_header(names: Sequence[str]) -> list[str]:
    """Replace empty names with "Unnamed: i" (0-based) and give duplicates the first unused suffix: ".1", ".2", etc."""
    names = [name or f"Unnamed: {idx}" for idx, name in enumerate(names)]
    used_names, assigned = set(names), {}
    for name in names:
        if name in assigned:
            name = next(
                candidate
                for suffix in count(1)
                if (candidate := f"{name}.{suffix}") not in used_names
            )
        used_names.add(name)
        assigned[name] = None
    return list(assigned)


def any_group_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Allow an operator that takes ``df`` and ``by`` to group by reserved column names, such as "value" or "method".

    These columns are aliased during the call and restored afterwards. A name that collides with an output column
    is returned as ``group_<name>``.
    """

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        bound = inspect.signature(operator).bind(*args, **kwargs)
        by = bound.arguments.get("by", ())
        aliases = {
            name: f"_group_{idx}"
            for idx, name in enumerate(by)
            if name.lower() in _RESERVED_NAMES
        }
        if not aliases:
            return operator(*args, **kwargs)
        bound.arguments["df"] = bound.arguments["df"].withColumnsRenamed(aliases)
        bound.arguments["by"] = [aliases.get(name, name) for name in by]
        result = operator(*bound.args, **bound.kwargs)
        output_names = {
            alias: f"group_{name}" if name.lower() in result.columns else name
            for name, alias in aliases.items()
        }
        return result.withColumnsRenamed(output_names)

    return wrapper


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"The table has no column {missing}; its columns are {df.columns}."
        )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to one row per value, including missing values.

    The output columns are ``id_columns``, ``slot`` (the index in ``columns``) and ``value``.
    """
    conflicts = [name for name in id_columns if name.lower() in _RESERVED_NAMES]
    if conflicts:
        raise ValueError(
            f"Rename the columns {conflicts} first: the statistics beside them use the same names."
        )
    values = f"cast(array({', '.join(map(number_sql, columns))}) AS array<double>)"
    return df.selectExpr(
        *quote_identifiers(id_columns), f"posexplode({values}) AS (slot, value)"
    )


def slot_to_column_name(columns: Sequence[str]) -> Column:
    """Map the ``slot`` index to its ``column_name``."""
    return string_array(columns)[F.col("slot")].alias("column_name")


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, such as tabs, CR and the ideographic space."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")
