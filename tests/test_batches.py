"""Tests for batch size and memory limits in Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from tests.support import make_files_df
from tidyloom.functions.batches import MAX_SLICE_BYTES, ROWS_AT_ONCE, sliced_udf
from tidyloom.sources import files


def test_slices_respect_row_and_byte_limits_and_preserve_row_alignment(spark):
    @sliced_udf("struct<id: long, n_rows: int, n_bytes: int>")
    def get_slice_stats(ids, texts):
        return pa.StructArray.from_arrays(
            [
                ids,
                *[
                    pa.array([size] * len(ids), pa.int32())
                    for size in (len(ids), texts.nbytes)
                ],
            ],
            ["id", "n_rows", "n_bytes"],
        )

    text = F.expr(
        "repeat('x', CASE WHEN id = 0 THEN 3000000 WHEN id < 50 THEN 100000 ELSE 1 END)"
    )
    rows = (
        spark.range(0, 3000, 1, 1)
        .select("id", get_slice_stats("id", text).alias("seen"))
        .collect()
    )
    assert [(row.id, row.seen.id) for row in rows] == [(i, i) for i in range(3000)]
    assert all(
        stats.n_rows <= ROWS_AT_ONCE
        and (stats.n_bytes <= MAX_SLICE_BYTES or stats.n_rows == 1)
        for _, stats in rows
    )


def test_file_decoding_uses_bounded_worker_memory(spark, monkeypatch):
    # Stub the decoder: each file decodes to 20 kB, with the current Arrow memory usage as its header.
    monkeypatch.setattr(
        files,
        "decode",
        lambda *_: ([str(pa.total_allocated_bytes())], [False], [["x" * 20_000]]),
    )
    files_df = make_files_df(
        spark, [(f"{i}.csv", "x", None, None) for i in range(3000)]
    ).coalesce(1)
    monkeypatch.setattr(files, "spread", lambda df: df)
    allocated_bytes = [
        int(row.names[0])
        for row in files.decode_tables(files_df).select("names").collect()
    ]
    assert (
        len(allocated_bytes) == 3000
        and max(allocated_bytes) - min(allocated_bytes) < 30_000_000
    )
