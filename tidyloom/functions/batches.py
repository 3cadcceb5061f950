"""Python functions over rows that are large, or that grow a lot, such as whole files."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ROWS_AT_ONCE = 256
MAX_SLICE_BYTES = 1 << 20


def _iter_slices(columns: Sequence[pa.Array]) -> Iterator[Sequence[pa.Array]]:
    n_rows = len(columns[0])
    if n_rows < 2 or (
        n_rows <= ROWS_AT_ONCE
        and sum(column.nbytes for column in columns) <= MAX_SLICE_BYTES
    ):
        yield columns
    else:
        yield from _iter_slices([column[: n_rows // 2] for column in columns])
        yield from _iter_slices([column[n_rows // 2 :] for column in columns])


def sliced_udf(
    returns: DataType | str,
) -> Callable[[Callable[..., pa.Array]], Callable[..., Column]]:
    """Like ``arrow_udf``, but the function gets a few rows at a time, and each result leaves before the next is made.

    Spark's batches hold thousands of rows. A worker would keep all their results at once, and that memory afterwards.
    """

    def decorate(function: Callable[..., pa.Array]) -> Callable[..., Column]:
        def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for columns in _iter_slices(
                    batch if isinstance(batch, (tuple, list)) else [batch]
                ):
                    yield function(*columns)
                pa.default_memory_pool().release_unused()

        in_slices.__name__ = function.__name__
        return F.arrow_udf(in_slices, returns)

    return decorate
