"""Shape validation, channel reordering and feature extraction for images stored as flat pixel arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyloom.functions.columns import quote_identifiers
from tidyloom.functions.matrices import to_list_array, to_matrix

FEATURES = ("mean_red", "mean_green", "mean_blue", "contrast", "edge_strength")
_IMAGE_BATCH_SIZE = 512


class ImageShape(NamedTuple):
    channels: int = 3
    height: int = 32
    width: int = 32


DEFAULT_SHAPE = ImageShape()


def image_validation_error(shape: ImageShape = DEFAULT_SHAPE) -> Column:
    """Return the validation error for ``pixels``, or null if it matches ``shape`` with values from 0 to 255."""
    return F.expr(f"""CASE WHEN pixels IS NULL THEN 'no pixels'
                 WHEN size(pixels) != {shape.channels * shape.height * shape.width} THEN 'wrong size'
                 WHEN array_min(pixels) < 0 OR array_max(pixels) > 255 THEN 'value out of range'
                 -- Looking for a value that cannot be there gives null exactly if an element is null.
                 WHEN array_contains(pixels, -1Y) IS NULL THEN 'missing value'
            END""")


def to_channels_last(images: DataFrame, shape: ImageShape = DEFAULT_SHAPE) -> DataFrame:
    """Return the valid images with ``pixels`` reordered from (channel, row, column) to (row, column, channel)."""
    channel_size = shape.height * shape.width
    indices = [
        channel * channel_size + pixel
        for pixel in range(channel_size)
        for channel in range(shape.channels)
    ]
    reorder_sql = f"transform(from_json('{indices}', 'array<int>'), source -> get(pixels, source))"
    return images.filter(image_validation_error(shape).isNull()).withColumn(
        "pixels", F.expr(reorder_sql)
    )


def _measure(images: np.ndarray) -> np.ndarray:
    """Compute ``FEATURES`` for an array of shape (images, channels, rows, columns)."""
    grey = images.mean(axis=1)
    gradients = np.concatenate(
        [np.abs(np.diff(grey, axis=axis)).reshape(len(grey), -1) for axis in (1, 2)],
        axis=1,
    )
    return np.c_[
        images.mean(axis=(2, 3)), grey.std(axis=(1, 2)), gradients.mean(axis=1)
    ]


def extract_image_features(
    images: DataFrame, shape: ImageShape = DEFAULT_SHAPE
) -> DataFrame:
    """Replace the ``pixels`` of RGB images with a ``status`` ("ok" or "invalid") and ``FEATURES`` (null if invalid).

    ``contrast`` is the standard deviation of the greyscale values, and ``edge_strength`` is the mean absolute
    greyscale difference between adjacent pixels.
    """
    if shape.channels != 3:
        raise ValueError("Colour features need a red, a green and a blue channel.")

    @F.arrow_udf("array<double>")
    def compute_features(pixels: pa.Array) -> pa.Array:
        is_valid = pixels.is_valid().to_numpy(False)
        features = np.zeros((len(pixels), len(FEATURES)))
        for start in range(0, is_valid.sum(), _IMAGE_BATCH_SIZE):
            batch_indices = np.flatnonzero(is_valid)[start : start + _IMAGE_BATCH_SIZE]
            features[batch_indices] = _measure(
                to_matrix(pixels.take(batch_indices)).reshape(-1, *shape)
            )
        return to_list_array(features)

    is_ok = F.col("status") == "ok"
    validated_df = images.withColumn(
        "status",
        F.when(image_validation_error(shape).isNull(), "ok").otherwise("invalid"),
    )
    return validated_df.withColumn(
        "pixels", compute_features(F.when(is_ok, F.col("pixels")))
    ).select(
        *quote_identifiers(name for name in validated_df.columns if name != "pixels"),
        *[
            F.when(is_ok, F.col("pixels")[i]).alias(name)
            for i, name in enumerate(FEATURES)
        ],
    )
