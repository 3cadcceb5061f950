"""Order-preserving histogram bins for computing exact quantiles without sorting.

The first pass counts values in bins of about 3% relative width. Cumulative counts identify the bins that
contain the target ranks. Each later pass splits only those bins, until each contains one distinct value.
A pass resolves at least 12 of a double's 53 bits, so two or three passes are typical and six always suffice.
Only bin aggregates are shuffled, regardless of data volume or skew.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FAN_OUT = 4096
# Bins with at most this many values are split into their distinct values in a single pass.
SMALL_BIN_SIZE = 65_536
MAX_SUB_BINS = 2**50


def magnitude_bin() -> Column:
    """Return the first-pass, log-scale bin of the ``value`` column. No precomputed statistics are required."""
    return F.expr(
        "if(value = 0, 0D, signum(value) * (double(floor(ln(abs(value)) * 32)) + 32768))"
    )


def sub_bin_sql(low: str, high: str, size: str) -> str:
    """Return SQL for the sub-bin index of ``value`` in a bin of ``size`` values spanning ``low`` to ``high``."""
    return f"floor((value - {low}) / ({high} - {low}) * if({size} > {SMALL_BIN_SIZE}, {FAN_OUT}D, {MAX_SUB_BINS}D))"


def bin_aggregates() -> list[Column]:
    return [
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("count(*) AS bin_size"),
    ]
