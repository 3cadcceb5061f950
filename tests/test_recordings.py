"""Tests for converting WAV recordings to table rows. The corrupt files are synthetic."""

import io
import struct
import wave

import numpy as np
import pytest

from tests.support import assert_same_rows, make_files_df
from tidyloom.plans.convert import tabulate_recordings
from tidyloom.sources.formats import read_csv


def chunk(chunk_id, content):
    return (
        chunk_id + struct.pack("<I", len(content)) + content + bytes(len(content) % 2)
    )


def make_fmt_chunk(format_tag=1, channels=1, rate=8000, bits=16):
    return chunk(
        b"fmt ", struct.pack("<HHIIHH", format_tag, channels, rate, 0, 0, bits)
    )


def make_wav(*chunks):
    return chunk(b"RIFF", b"WAVE" + b"".join(chunks))


def data(sample_format, *samples):
    return chunk(b"data", struct.pack(f"<{len(samples)}{sample_format}", *samples))


def test_tabulate_recordings_handles_all_encodings_and_failure_modes(spark, tmp_path):
    tone_features = (1, 8000, 4, 0.0005, 0.5, 0.125**0.5, 2000)
    a_law_peak = 32256 / 32768
    readable = [
        (make_wav(make_fmt_chunk(bits=8), data("B", 128, 192, 128, 64)), tone_features),
        (
            make_wav(
                chunk(b"LIST", b"odd"),
                data("h", 0, 2**14, 0, -(2**14)),
                make_fmt_chunk(),
                make_fmt_chunk(rate=1),
            ),
            tone_features,
        ),
        (
            make_wav(
                make_fmt_chunk(bits=24),
                data("B", 0, 0, 0, 0, 0, 64, 0, 0, 0, 0, 0, 192, 9),
                b"cut",
            ),
            tone_features,
        ),
        (
            make_wav(
                make_fmt_chunk(bits=32), data("i", 0, 2**30, 0, -(2**30)), data("i", 5)
            ),
            tone_features,
        ),
        (
            make_wav(make_fmt_chunk(3, bits=32), data("f", 0, 0.5, 0, -0.5)),
            tone_features,
        ),
        (
            make_wav(make_fmt_chunk(6, bits=8), data("B", 0xAA, 0x2A)),
            (1, 8000, 2, 0.00025, a_law_peak, a_law_peak, 4000),
        ),
        (
            make_wav(make_fmt_chunk(6, bits=8), data("B", 0xD5)),
            (1, 8000, 1, 0.000125, 2**-12, 2**-12, 0),
        ),
        (
            make_wav(make_fmt_chunk(channels=2), data("h", 2**14, -(2**14))),
            (2, 8000, 1, 0.000125, 0.5, 0.5, None),
        ),
    ]
    failures = [
        (None, "not_wav"),
        (b"RIFF", "not_wav"),
        (make_wav(data("h", 1)), "corrupt"),
        (make_wav(make_fmt_chunk(), data("h", 1, 2))[:-1], "corrupt"),
        (make_wav(make_fmt_chunk(7, channels=0), data("h", 1)), "corrupt"),
        (make_wav(make_fmt_chunk(bits=0), data("h")), "unsupported"),
        (make_wav(make_fmt_chunk(3, bits=32), data("f", float("inf"))), "unsupported"),
        (make_wav(make_fmt_chunk(channels=2), data("h", 1)), "empty"),
    ]
    features = tabulate_recordings(
        make_files_df(spark, [("a", content) for content, _ in readable + failures]),
        str(tmp_path),
    )
    expected = [("ok", *values) for _, values in readable] + [
        (status, *[None] * 7) for _, status in failures
    ]
    assert_same_rows(
        features, [(file_id, *row) for file_id, row in enumerate(expected, 1)]
    )
    assert read_csv(spark, str(tmp_path / "undecodable")).count() == len(failures)
