"""A blocked Bloom filter (Putze et al., 2007) of bounded size, built and probed using only column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyloom.runtime import materialize

# Each block is a 4 KB Spark bitmap, so the whole filter takes at most 16 MB.
_BLOCK_BITS, _MAX_BLOCKS = 32_768, 4096
_BITS_PER_KEY, _PROBES = 16, 3
# At this many keys, the false positive rate reaches about 50%.
MAX_KEYS = _BLOCK_BITS * _MAX_BLOCKS // 2


def split_by_bloom_filter(
    df: DataFrame, members: DataFrame, keys: Sequence[str], n_members: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose keys may be in ``members`` and rows whose keys are not.

    The key columns must have the same types in both DataFrames. Null is treated as an ordinary key value.
    """
    n_blocks = min(n_members * _BITS_PER_KEY // _BLOCK_BITS + 1, _MAX_BLOCKS)
    block_id = F.pmod(F.xxhash64(*keys), n_blocks).alias("_block")
    bit_positions = [
        F.pmod(F.xxhash64(*keys, F.lit(probe)), _BLOCK_BITS).cast("int")
        for probe in range(_PROBES)
    ]

    def get_bit(position: Column) -> Column:
        byte = F.conv(
            F.hex(F.substring("_bits", F.shiftright(position, 3) + 1, 1)), 16, 10
        ).cast("int")
        return F.getbit(byte, position % 8)

    member_bits = members.select(
        block_id, F.explode(F.array(*bit_positions)).alias("place")
    ).repartition("_block")
    bitmaps = materialize(
        member_bits.groupBy("_block").agg(
            F.bitmap_construct_agg("place").alias("_bits")
        ),
        "sieve",
    )
    joined_df = df.select("*", block_id).join(F.broadcast(bitmaps), "_block", "left")
    might_contain = F.least(*map(get_bit, bit_positions)).eqNullSafe(1)
    return joined_df.filter(might_contain).drop("_block", "_bits"), joined_df.filter(
        ~might_contain
    ).drop("_block", "_bits")
