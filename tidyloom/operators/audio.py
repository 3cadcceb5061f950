"""Audio feature extraction. Python UDFs parse WAV headers and compute each frame's spectrum; Spark SQL does the rest."""

from __future__ import annotations

import io
import wave

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyloom.operators.classify import classify_by_name

FRAME_SAMPLES = 2048
SILENCE_RMS = 1e-3
_IS_WAV = "extension = 'wav' OR substring(file_bytes, 1, 4) = binary('RIFF')"
_HEADER_FIELDS = ("sample_rate", "n_channels", "width", "offset", "n_bytes")
# Binding the content to a lambda variable keeps Spark from copying it once per frame.
_PCM_FRAMES = f"""transform(array(file_bytes), content -> transform(
    sequence(0, n_bytes - 1, {FRAME_SAMPLES} * step),
    at -> struct(
        substring(content, offset + greatest(at - step, 0) + 1, step) AS previous,
        substring(content, offset + at + 1, least({FRAME_SAMPLES} * step, n_bytes - at)) AS pcm)))[0]"""
# Byte-swap and left-align samples in 32 bits so that all bit depths share one scale. Only 8-bit samples are unsigned.
_ALIGNED_SAMPLE_SQL = " | ".join(
    f"shiftleft(shiftright(raw, {shift}) & 255, {24 - shift})"
    for shift in (0, 8, 16, 24)
)
_AMPLITUDE_SQL = f"(({_ALIGNED_SAMPLE_SQL}) ^ if(width = 1, 0, {2**31})) - {2**31}"


def _read_header(content: bytes | None) -> tuple[int, ...] | None:
    """Parse the ``_HEADER_FIELDS`` of an 8- to 32-bit PCM WAV file, or return None if it is unreadable.

    For a truncated file, the data length runs up to the last complete sample.
    """
    stream = io.BytesIO(content)
    try:
        with wave.open(stream) as reader:
            channels, width, rate, n_samples, *_ = reader.getparams()
    except (wave.Error, EOFError, ValueError, RuntimeError):
        return None
    offset = stream.tell()
    end = min(len(content), 8 + int.from_bytes(content[4:8], "little"))
    n_bytes = min(n_samples, (end - offset) // (width * channels)) * width * channels
    return (
        (rate, channels, width, offset, n_bytes)
        if width <= 4 and 0 < rate < 2**31 and n_bytes > 0
        else None
    )


def _read_headers(contents: pa.Array) -> pa.Array:
    return pa.array(
        map(_read_header, contents.to_pylist()),
        pa.struct([(name, pa.int32()) for name in _HEADER_FIELDS]),
    )


def _compute_spectral_centroids(signals: pa.Array) -> pa.Array:
    """Compute the power-weighted mean frequency of each frame, in cycles per sample."""

    def compute_centroid(frame: np.ndarray) -> float:
        power = np.abs(np.fft.rfft(frame * np.hamming(len(frame)))) ** 2
        return power @ np.fft.rfftfreq(len(frame)) / (power.sum() or 1.0)

    return pa.array(
        [compute_centroid(signal.values.to_numpy()) for signal in signals], pa.float64()
    )


def _build_mono_signal_sql(pcm_column: str) -> str:
    """Build a SQL expression that decodes PCM bytes and averages the channels into a mono signal in [-1, 1]."""
    raw = "bigint(conv(hex(substring(bytes, at + 1, width)), 16, 10))"
    channels = f"transform(sequence(start, start + step - 1, width), at -> {raw})"
    mean = f"aggregate({channels}, 0L, (total, raw) -> total + {_AMPLITUDE_SQL}) / n_channels / {2**31}"
    return f"transform(array({pcm_column}), bytes -> transform(sequence(0, length(bytes) - 1, step), start -> {mean}))"


def _compute_frame_features(files: DataFrame) -> DataFrame:
    """Compute per-frame features. Frames are repartitioned before decoding to spread long recordings across tasks."""
    header_udf = F.arrow_udf(
        _read_headers, f"struct<{', '.join(f'{name}: int' for name in _HEADER_FIELDS)}>"
    )
    key_columns = ["file_id", "sample_rate", "n_channels"]
    zero_crossings = "filter(signal, (level, at) -> (level < 0) != (if(at = 0, previous, signal[at - 1]) < 0))"
    return (
        files.select(
            "file_id", "file_bytes", F.inline(F.array(header_udf("file_bytes")))
        )
        .filter("n_bytes IS NOT NULL")
        .withColumn("step", F.expr("width * n_channels"))
        .selectExpr(
            *key_columns,
            "width",
            "step",
            f"posexplode({_PCM_FRAMES}) AS (frame_no, frame)",
        )
        .repartition("file_id", "frame_no")
        .select(*key_columns, "width", "step", "frame.*")
        .selectExpr(
            *key_columns,
            f"{_build_mono_signal_sql('previous')}[0][0] AS previous",
            f"explode({_build_mono_signal_sql('pcm')}) AS signal",
        )
        .select(
            *key_columns,
            F.size("signal").alias("n_samples"),
            F.expr(
                "aggregate(signal, 0D, (total, level) -> total + level * level) AS energy"
            ),
            F.expr("greatest(abs(array_min(signal)), abs(array_max(signal))) AS peak"),
            F.expr(f"size({zero_crossings}) AS crossings"),
            (
                F.arrow_udf(_compute_spectral_centroids, "double")("signal")
                * F.col("sample_rate")
            ).alias("centroid_hz"),
        )
    )


def extract_audio_features(files: DataFrame) -> DataFrame:
    """Return one row per audio file in a file table, with duration, loudness and spectral features.

    ``status`` is "decoded" for PCM WAV, "unreadable" for a WAV file without readable PCM samples and "no_decoder"
    for compressed formats. The last two are kept with null features, so their rows can still be merged.
    """
    audio = classify_by_name(files).filter("kind = 'audio'")
    frames = _compute_frame_features(audio.filter(_IS_WAV))
    features = frames.groupBy("file_id", "sample_rate", "n_channels").agg(
        F.expr("sum(n_samples) / sample_rate AS duration_s"),
        F.expr("sqrt(sum(energy) / sum(n_samples)) AS rms"),
        F.expr("max(peak) AS peak"),
        F.expr("sum(crossings) / sum(n_samples) AS zero_crossing_rate"),
        F.expr("try_divide(sum(centroid_hz * energy), sum(energy)) AS centroid_hz"),
        F.expr(
            f"sum(if(sqrt(energy / n_samples) < {SILENCE_RMS}, n_samples, 0)) / sum(n_samples) AS silent_share"
        ),
    )
    status = f"CASE WHEN rms IS NOT NULL THEN 'decoded' WHEN {_IS_WAV} THEN 'unreadable' ELSE 'no_decoder' END"
    return audio.join(features, "file_id", "left").selectExpr(
        "file_id",
        "file_name",
        "extension",
        "size_bytes",
        f"{status} AS status",
        *features.columns[1:],
    )
