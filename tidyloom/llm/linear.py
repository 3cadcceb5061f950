"""Logistic regression on hashed text features, trained on soft labels (probabilities)."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyloom.llm.corpus import (
    ColumnBatch,
    build_list_array,
    map_texts,
    rebatch_by_text_bytes,
    text_or_empty,
)
from tidyloom.llm.optimise import minimise, sigmoid
from tidyloom.llm.words import lookup_hashes
from tidyloom.runtime import (
    materialize,
    materialize_with_metrics,
    release,
    scratch_scope,
)

_BUCKET_BITS = 32
_BUCKET_MASK = (1 << _BUCKET_BITS) - 1
# Chi-squared threshold for feature selection. The statistic overestimates rare features, so it is discounted
# by document frequency: it is halved for a feature that occurs in only _RARE_TEXTS texts.
_MIN_ASSOCIATION, _RARE_TEXTS = 12, 6
_TRAINING_STEPS = 200
# Training matrices with up to this many values (64 MB) are collected and fitted on the driver.
# This affects the execution plan, not the loss.
MAX_GATHERED_CELLS = 8_000_000


class Features(NamedTuple):
    """Feature occurrences in a batch of texts, as (row indices, feature hashes) array pairs.

    A feature's value in a text is ``sqrt(count * scale)``, where ``scale`` is the text's entry in ``scales``.
    """

    occurrences: Sequence[tuple[np.ndarray, np.ndarray]]
    scales: np.ndarray

    def cells(
        self, among: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format (rows, columns, values), sorted by row.

        Columns are hash buckets or, if ``among`` is given, indices into that sorted array of buckets.
        """
        keys = []
        for rows, hashes in self.occurrences:
            buckets = hashes & _BUCKET_MASK
            positions, columns = (
                (slice(None), buckets.view(np.int64))
                if among is None
                else lookup_hashes(among, buckets)
            )
            keys.append(rows[positions] << _BUCKET_BITS | columns)
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = unique_keys >> _BUCKET_BITS
        return rows, unique_keys & _BUCKET_MASK, np.sqrt(counts * self.scales[rows])


Featuriser = Callable[[Sequence[str]], Features]
# Maps [*weights, bias] to [log loss, *gradient]. Results are additive across disjoint sets of examples.
_LossGradient = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True, eq=False)
class LinearScorer:
    """Logistic regression model over a bounded set of hash buckets. All other buckets have zero weight."""

    featurise: Featuriser
    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        rows, columns, values = self.featurise(texts).cells(self.buckets)
        return sigmoid(
            self.bias + np.bincount(rows, self.weights[columns] * values, len(texts))
        )

    def score(self, text: Column) -> Column:
        """Return the probability of label 1, computed over the full text."""

        def linear_score(texts: pa.Array) -> pa.Array:
            batches = rebatch_by_text_bytes([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *[
                            self.probabilities(batch["text"].to_pylist())
                            for batch in batches
                        ],
                    ]
                )
            )

        return F.arrow_udf(linear_score, "double")(text_or_empty(text))


def _select_correlated_buckets(
    examples: DataFrame, target_stats: dict, featurise: Featuriser, limit: int | None
) -> pa.Table:
    """Return the buckets most correlated with the target, sorted by ``bucket``.

    Each row includes the ``association`` score and the document frequency (``texts``).
    """

    def compute_partial_sums(texts: list[str], targets: np.ndarray) -> ColumnBatch:
        rows, columns, values = featurise(texts).cells()
        buckets, bucket_indices = np.unique(columns, return_inverse=True)
        terms = {
            "x": values,
            "xx": values**2,
            "xy": values * (targets[rows] - target_stats["mean"]),
        }
        totals = {
            name: np.bincount(bucket_indices, term, len(buckets))
            for name, term in terms.items()
        }
        return {
            "bucket": buckets,
            "texts": np.bincount(bucket_indices, minlength=len(buckets)),
            **totals,
        }

    sum_squared_deviations = F.col("xx") - F.col("x") ** 2 / max(
        target_stats["rows"], 1
    )
    chi_squared = F.try_divide(
        F.col("xy") ** 2, sum_squared_deviations * target_stats["variance"]
    )
    association = F.round(
        chi_squared * F.col("texts") / (F.col("texts") + _RARE_TEXTS), 4
    )
    correlated_df = (
        map_texts(
            examples,
            compute_partial_sums,
            "bucket long, texts long, x double, xx double, xy double",
            using=["target"],
        )
        .groupBy("bucket")
        .agg(*[F.sum(name).alias(name) for name in ("texts", "x", "xx", "xy")])
        .filter(
            (F.col("texts") > 1)
            & (sum_squared_deviations > 1e-9)
            & (association >= min(_MIN_ASSOCIATION, target_stats["rows"] / 16))
        )
        .select("bucket", "texts", association.alias("association"))
    )
    if limit is not None:
        correlated_df = correlated_df.orderBy(F.desc("association"), "bucket").limit(
            limit
        )
    return correlated_df.toArrow().sort_by("bucket")


def _build_local_gradient(vectors: pa.Table | pa.RecordBatch) -> _LossGradient:
    targets = vectors["target"].to_numpy()
    rows = np.repeat(
        np.arange(len(targets)), pc.list_value_length(vectors["columns"]).to_numpy()
    )
    columns, values = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("columns", "values")
    )

    def compute_loss_and_gradient(params: np.ndarray) -> np.ndarray:
        margins = params[-1] + np.bincount(
            rows, params.take(columns) * values, len(targets)
        )
        errors = sigmoid(margins) - targets
        gradient = np.bincount(columns, errors.take(rows) * values, len(params) - 1)
        return np.r_[
            (np.logaddexp(0, margins) - targets * margins).sum(), gradient, errors.sum()
        ]

    return compute_loss_and_gradient


def _build_distributed_gradient(vectors_df: DataFrame) -> _LossGradient:
    """Build a function that computes the loss and gradient on the executors.

    Each call scans the materialized vectors. Sums are pre-aggregated per partition, and the driver collects one
    value per weight.
    """

    def compute_loss_and_gradient(params: np.ndarray) -> np.ndarray:
        broadcast_params = vectors_df.sparkSession.sparkContext.broadcast(params)
        result_size = len(params) + 1

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sums = sum(
                (
                    _build_local_gradient(batch)(broadcast_params.value)
                    for batch in batches
                ),
                np.zeros(result_size),
            )
            yield pa.record_batch(
                {
                    "at": np.flatnonzero(partial_sums),
                    "share": partial_sums[partial_sums != 0],
                }
            )

        partial_sums_df = vectors_df.select("target", "columns", "values").mapInArrow(
            aggregate_partition, "at long, share double"
        )
        totals = (
            partial_sums_df.groupBy("at").agg(F.sum("share").alias("total")).toArrow()
        )
        broadcast_params.destroy()
        return np.bincount(
            totals["at"].to_numpy(), totals["total"].to_numpy(), result_size
        )

    return compute_loss_and_gradient


def fit_scorer(
    examples: DataFrame, featurise: Featuriser, max_features: int | None, penalty: float
) -> LinearScorer:
    """Fit a logistic regression with an L2 ``penalty`` on a bounded sample of ``text`` and ``target``.

    ``target`` is the probability of label 1. Feature selection runs first in Spark and keeps only the buckets
    correlated with the target, limited to the top ``max_features`` if given. If the training matrix has more than
    ``MAX_GATHERED_CELLS`` values, it stays on the executors, which aggregate the gradient at every step. Buckets with
    weaker association are penalised more heavily. With no examples, every score is 0.5.
    """
    target = F.col("target")
    examples, target_stats = materialize_with_metrics(
        examples.select("text", "target"),
        "examples",
        F.count(target).alias("rows"),
        F.coalesce(F.avg(target), F.lit(0.0)).alias("mean"),
        F.greatest(F.var_pop(target), F.lit(1e-9)).alias("variance"),
    )
    selected_features = _select_correlated_buckets(
        examples, target_stats, featurise, max_features
    )
    buckets = selected_features["bucket"].to_numpy().astype(np.uint64)
    associations = selected_features["association"].to_numpy()
    feature_scales = np.sqrt(associations / associations.max(initial=1e-9))

    def vectorise(texts: list[str]) -> ColumnBatch:
        rows, columns, values = featurise(texts).cells(buckets)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return {
            "columns": build_list_array(columns, offsets),
            "values": build_list_array(values.astype(np.float32), offsets),
        }

    hashed_df = examples.withColumn("text_hash", F.xxhash64("text"))
    vectors_df = map_texts(
        hashed_df,
        vectorise,
        "columns array<int>, values array<float>",
        ["text_hash", "target"],
    )

    def compute_objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        totals = compute_loss_and_gradient(params * np.r_[feature_scales, 1])
        return (
            totals[0] + penalty / 2 * weights @ weights,
            np.r_[totals[1:-1] * feature_scales + penalty * weights, totals[-1]],
        )

    with scratch_scope():
        if selected_features["texts"].to_numpy().sum() <= MAX_GATHERED_CELLS:
            compute_loss_and_gradient = _build_local_gradient(
                vectors_df.toArrow().sort_by("text_hash")
            )
        else:
            compute_loss_and_gradient = _build_distributed_gradient(
                materialize(vectors_df, "vectors")
            )
        release(examples)
        fitted_params = minimise(compute_objective, len(buckets) + 1, _TRAINING_STEPS)
    return LinearScorer(
        featurise,
        buckets,
        fitted_params[:-1] * feature_scales,
        float(fitted_params[-1]),
    )
