"""Validate WAV files by their content and extract whole-recording features, one row per file.

Unlike ``audio``, which averages short frames, this computes a single spectrum per recording. That computation cannot
be split across tasks, so each recording is processed where it is read, without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyloom.runtime import spread

# WAV format tags and the bit depths supported for each.
_PCM, _FLOAT, _A_LAW = 1, 3, 6
_ENCODINGS = {_PCM: (8, 16, 24, 32), _FLOAT: (32,), _A_LAW: (8,)}
# Offset and size in bytes of each little-endian field in the format chunk.
_FORMAT_FIELDS = {
    "tag": (0, 2),
    "n_channels": (2, 2),
    "sample_rate": (4, 4),
    "bits": (14, 2),
}
_FORMAT_BYTES = 16
_IS_WAV = "substring(file_bytes, 1, 4) = binary('RIFF') AND substring(file_bytes, 9, 4) = binary('WAVE')"


def _find_chunks(content: bytes | None) -> tuple[bytes, int, int] | None:
    """Return the first format chunk and the first data chunk's offset and size, or None unless both are complete."""
    chunks, offset = {}, 20
    while (
        content and offset <= len(content) and not {b"fmt ", b"data"} <= chunks.keys()
    ):
        size = int.from_bytes(content[offset - 4 : offset], "little")
        if offset + size <= len(content):
            chunks.setdefault(content[offset - 8 : offset - 4], (offset, size))
        offset += size + size % 2 + 8
    offset, size = chunks.get(b"fmt ", (0, 0))
    if size < _FORMAT_BYTES or b"data" not in chunks:
        return None
    return content[offset : offset + _FORMAT_BYTES], *chunks[b"data"]


def _decode_samples(data: bytes, tag: int, bits: int) -> np.ndarray:
    """Decode raw audio bytes to floating-point samples with a full scale of [-1, 1]."""
    if tag == _FLOAT:
        return np.frombuffer(data, "<f4").astype(float)
    codes = np.frombuffer(data, np.uint8)
    if tag == _A_LAW:
        # ITU-T G.711: after inverting the even bits, each code holds a sign, a segment and a quantization step.
        unmasked = np.arange(256) ^ 0x55
        segment = unmasked >> 4 & 7
        step = (unmasked & 15) * 16 + 8
        magnitudes = np.where(segment, (step + 256) * 2.0 ** (segment - 1), step)
        return (np.where(unmasked & 128, magnitudes, -magnitudes) / 2**15)[codes]
    if bits == 8:
        return (codes - 128.0) / 128
    aligned = np.pad(codes.reshape(-1, bits // 8), ((0, 0), (4 - bits // 8, 0)))
    return aligned.view("<i4").ravel() / 2**31


def _measure(
    data: bytes | None, tag: int, bits: int, n_channels: int
) -> tuple[float, float, float, float] | None:
    """Return the peak and energy of all samples, and the sum and first moment of the mono downmix's power spectrum."""
    if not data or not np.isfinite(samples := _decode_samples(data, tag, bits)).all():
        return None
    power = np.abs(np.fft.rfft(samples.reshape(-1, n_channels).mean(axis=1))) ** 2
    return (
        np.abs(samples).max(),
        np.square(samples).sum(),
        power.sum(),
        (power * np.arange(len(power))).sum(),
    )


def extract_recording_features(files: DataFrame) -> DataFrame:
    """Return one row per input row with its ``status`` and, if "ok", its duration, amplitude and spectral centroid.

    The other statuses, in order of precedence: "not_wav"; "corrupt" if the format or data chunk is missing or
    truncated, or the channel count or sample rate is zero; "unsupported" for anything but PCM, finite 32-bit floats and
    A-law; and "empty" if there is no complete frame. Other chunk types, duplicate chunks and a trailing partial frame
    are ignored. ``peak`` and ``rms`` cover all channels. ``centroid_hz`` is the power-weighted mean frequency of the
    mono downmix, and is null for silence.
    """

    @F.arrow_udf("struct<format: binary, offset: int, n_bytes: long>")
    def find_chunks_udf(contents: pa.Array) -> pa.Array:
        fields = {"format": pa.binary(), "offset": pa.int32(), "n_bytes": pa.int64()}
        return pa.array(map(_find_chunks, contents.to_pylist()), pa.struct(fields))

    @F.arrow_udf("struct<peak: double, energy: double, power: double, moment: double>")
    def measure_udf(*arrays: pa.Array) -> pa.Array:
        fields = dict.fromkeys(("peak", "energy", "power", "moment"), pa.float64())
        return pa.array(
            map(_measure, *[array.to_pylist() for array in arrays]), pa.struct(fields)
        )

    def build_field_sql(name: str, offset: int, size: int) -> str:
        hex_bytes = ", ".join(
            f"hex(substring(format, {pos}, 1))"
            for pos in range(offset + size, offset, -1)
        )
        return f"bigint(conv(concat({hex_bytes}), 16, 10)) AS {name}"

    is_supported = " OR ".join(
        f"tag = {tag} AND bits = {bits}"
        for tag, bit_depths in _ENCODINGS.items()
        for bits in bit_depths
    )
    status = f"""CASE WHEN ({_IS_WAV}) IS NOT TRUE THEN 'not_wav'
                      WHEN (n_channels > 0 AND sample_rate > 0) IS NOT TRUE THEN 'corrupt'
                      WHEN NOT ({is_supported}) THEN 'unsupported' WHEN n_frames = 0 THEN 'empty' ELSE 'ok' END"""
    frames = F.expr(
        "if(status = 'ok', substring(file_bytes, offset + 1, int(n_frames * frame_bytes)), NULL)"
    )
    features = {
        "n_channels": "int(n_channels)",
        "sample_rate": "sample_rate",
        "n_frames": "n_frames",
        "duration_s": "n_frames / sample_rate",
        "peak": "peak",
        "rms": "sqrt(energy / (n_frames * n_channels))",
        "centroid_hz": "try_divide(moment, power) * sample_rate / n_frames",
    }
    return (
        spread(files.select("file_id", "file_bytes"))
        .select(
            "*",
            F.inline_outer(
                F.array(find_chunks_udf(F.expr(f"if({_IS_WAV}, file_bytes, NULL)")))
            ),
        )
        .selectExpr(
            "*",
            *[build_field_sql(name, *span) for name, span in _FORMAT_FIELDS.items()],
        )
        .selectExpr(
            "*",
            "nullif(n_channels * bits DIV 8, 0) AS frame_bytes",
            "n_bytes DIV frame_bytes AS n_frames",
        )
        .withColumn("status", F.expr(status))
        .select(
            "*",
            F.inline_outer(F.array(measure_udf(frames, "tag", "bits", "n_channels"))),
        )
        .withColumn(
            "status",
            F.expr("if(status = 'ok' AND peak IS NULL, 'unsupported', status)"),
        )
        .selectExpr(
            "file_id",
            "status",
            *[
                f"if(status = 'ok', {sql}, NULL) AS {name}"
                for name, sql in features.items()
            ],
        )
    )
