"""Dense document features from a truncated SVD of the TF-IDF matrix.

Singular vectors are computed by randomised subspace iteration (Halko, Martinsson and Tropp 2011). The basis is a
DataFrame with one row per term, and each multiplication is a join and an aggregation, so it scales to any vocabulary
size. Only square matrices of the basis width are collected to the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyloom.functions.matrices import principal_axes, to_list_array, to_matrix
from tidyloom.operators.features import gram_matrix
from tidyloom.operators.joins import lookup
from tidyloom.operators.text.weights import apply_idf, fit_idf
from tidyloom.runtime import run_concurrently, materialize, release

# Convergence tolerance: minimum relative increase per iteration in the sum of the leading singular values.
_MIN_GAIN = 0.01


def fit_directions(
    terms: DataFrame, n_docs: int, n_components: int = 20, seed: int = 0
) -> DataFrame:
    """Return one row per ``term`` with its ``idf`` and its loadings (``direction``) on the orthonormal components.

    ``terms`` is the result of ``weights.with_terms``. It is read more than once, so it should be materialized.
    """
    idf = materialize(fit_idf(terms, n_docs), "idf")
    width = 2 * n_components + 8
    weights = materialize(
        apply_idf(terms, idf).filter("is_first").select("doc_id", "term", "tfidf"),
        "weights",
    )
    basis = _leading_subspace(weights, idf, width, n_components, seed)

    # Orthonormalize the basis, then rotate it within its span to order components by descending singular value.
    basis_gram, projection_gram = run_concurrently(
        terms.sparkSession,
        lambda: gram_matrix(basis, F.col("direction"), width),
        lambda: gram_matrix(
            _project_weights(weights, basis, width), F.col("components"), width
        ),
    )
    _, whitening = _compute_whitening(basis_gram)
    return idf.join(
        _transform_basis(
            basis,
            whitening
            @ principal_axes(whitening.T @ projection_gram @ whitening)[1][
                :, :n_components
            ],
        ),
        "term",
    )


def project_documents(
    docs: DataFrame, terms: DataFrame, directions: DataFrame, n_components: int = 20
) -> DataFrame:
    """Project documents onto the fitted directions. Documents with no known terms get all-zero ``components``."""
    weights = apply_idf(terms, directions.select("term", "idf")).filter("is_first")
    projected_df = docs.select("doc_id").join(
        _project_weights(weights, directions, n_components), "doc_id", "left"
    )
    return projected_df.withColumn(
        "components", F.coalesce("components", F.array_repeat(F.lit(0.0), n_components))
    )


def _weighted_sum(vector_col: str, width: int) -> Column:
    return F.expr(
        f"array({', '.join(f'sum(tfidf * {vector_col}[{i}])' for i in range(width))})"
    )


def _project_weights(
    weights: DataFrame, directions: DataFrame, n_components: int
) -> DataFrame:
    joined_df = lookup(
        weights.select("doc_id", "term", "tfidf"),
        directions.select("term", "direction"),
        ["term"],
    )
    return joined_df.groupBy("doc_id").agg(
        _weighted_sum("direction", n_components).alias("components")
    )


def _transform_basis(basis: DataFrame, transform_matrix: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<double>")
    def apply_transform(directions: pa.Array) -> pa.Array:
        return to_list_array(to_matrix(directions) @ transform_matrix)

    return basis.withColumn("direction", apply_transform("direction"))


def _compute_whitening(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the singular values and whitening matrix for the vectors with this Gram matrix.

    Both are ordered by descending singular value. Matrix columns beyond the numerical rank are zero.
    """
    eigenvalues, eigenvectors = principal_axes(gram)
    return np.sqrt(eigenvalues), eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-14 * eigenvalues[0], eigenvalues, np.inf)
    )


def _leading_subspace(
    weights: DataFrame, terms: DataFrame, width: int, n_components: int, seed: int
) -> DataFrame:
    """Multiply a random basis by A^T A, where A is the document-term matrix, until the top singular values converge."""
    random_vector = F.transform(
        F.sequence(F.lit(1), F.lit(width)),
        lambda i: F.xxhash64("term", i, F.lit(seed)) / 2.0**63,
    )
    basis = materialize(terms.select("term", random_vector.alias("direction")), "basis")
    previous_sum = 0.0
    n_iterations = 0
    while True:
        projected_df = weights.join(_project_weights(weights, basis, width), "doc_id")
        product = materialize(
            projected_df.groupBy("term").agg(
                _weighted_sum("components", width).alias("direction")
            )
        )
        singular_values, whitening = _compute_whitening(
            gram_matrix(product, F.col("direction"), width)
        )
        basis, previous_basis = (
            materialize(_transform_basis(product, whitening), "basis"),
            basis,
        )
        release(previous_basis, product)
        current_sum = singular_values[:n_components].sum()
        n_iterations = n_iterations + 1
        if n_iterations > 2 and current_sum <= previous_sum * (1 + _MIN_GAIN):
            return basis
        previous_sum = current_sum
