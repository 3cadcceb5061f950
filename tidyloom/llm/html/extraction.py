"""Train the content model and use it to extract main text. Extraction runs in a single pass without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyloom.functions.columns import column
from tidyloom.llm.corpus import ColumnBatch, build_list_array, map_texts, text_or_empty
from tidyloom.llm.html.dom import parse_page
from tidyloom.llm.html.features import NodeBatch
from tidyloom.llm.html.layouts import generate_page
from tidyloom.llm.html.tree_model import ContentModel, TreeBatch, train
from tidyloom.llm.sampling import sample_texts
from tidyloom.runtime import materialize, materialize_with_count, scratch_scope, spread

THRESHOLD = 0.5
_NODE_SCHEMA = "node int, step_up int, depth int, edge tinyint, state tinyint, features array<short>"


def _sample_pages(pages: DataFrame, html_column: str, sample_size: int) -> DataFrame:
    rows = pages.select(text_or_empty(column(html_column)).alias("text"))
    return sample_texts(rows.withColumn("text_hash", F.xxhash64("text")), sample_size)


def generate_labelled_pages(
    pages: DataFrame, count: int = 800, *, html_column: str = "html"
) -> DataFrame:
    """Generate about ``count`` labelled pages, in an ``html`` column, by rendering sampled page text in random layouts."""

    def extract_visible_text(htmls: list[str]) -> ColumnBatch:
        return {
            "text": [
                " ".join(node.text for node in parse_page(html).nodes).strip()
                for html in htmls
            ]
        }

    def render_pages(texts: list[str], seeds: np.ndarray) -> ColumnBatch:
        return {
            "html": [
                generate_page(text, seed) for text, seed in zip(texts, seeds.tolist())
            ]
        }

    texts = map_texts(
        _sample_pages(pages, html_column, count),
        extract_visible_text,
        "text string",
        ["text_hash"],
    )
    texts, n_texts = materialize_with_count(texts.filter("text != ''"), "prose")
    replicated = texts.withColumn(
        "use", F.explode(F.sequence(F.lit(1), F.lit(-(-count // max(n_texts, 1)))))
    )
    seeded = replicated.withColumn("seed", F.xxhash64("text_hash", "use"))
    return materialize(
        map_texts(spread(seeded), render_pages, "html string", using=["seed"]),
        "labelled_pages",
    )


def fit_content_model(
    labelled_pages: DataFrame, *, sample_size: int = 800, html_column: str = "html"
) -> ContentModel:
    """Train on at most ``sample_size`` pages whose main text is labelled with ``dom.LABEL_ATTRIBUTE``.

    Pages are parsed on the executors, and only their node features are collected to the driver.
    """

    def extract_node_features(htmls: list[str]) -> ColumnBatch:
        node_batch = NodeBatch([parse_page(html) for html in htmls])
        trees = node_batch.trees()
        return {
            "row": node_batch.page,
            "node": node_batch.index,
            "step_up": node_batch.index - node_batch.parent,
            "depth": trees.depths,
            "edge": trees.edges,
            "state": node_batch.labelled_states(),
            "features": build_list_array(trees.features),
        }

    with scratch_scope():
        nodes = map_texts(
            _sample_pages(labelled_pages, html_column, sample_size),
            extract_node_features,
            _NODE_SCHEMA,
            ["text_hash"],
        ).toArrow()
    nodes = nodes.sort_by([("text_hash", "ascending"), ("node", "ascending")])
    parent_offsets, depths, edges, states = (
        nodes[name].to_numpy() for name in ("step_up", "depth", "edge", "state")
    )
    features = (
        pc.list_flatten(nodes["features"])
        .to_numpy()
        .reshape(len(nodes), -1 if len(nodes) else 1)
    )
    return train(
        TreeBatch(
            np.where(parent_offsets > 0, np.arange(len(nodes)) - parent_offsets, -1),
            depths,
            edges,
            features,
        ),
        states,
    )


def _extract_main_text_batch(htmls: list[str], model: ContentModel) -> ColumnBatch:
    node_batch = NodeBatch([parse_page(html) for html in htmls])
    marginals = model.marginals(node_batch.trees())
    blocks_by_page: list[list[str]] = [[] for _ in htmls]
    for index in np.flatnonzero(node_batch.is_text & (marginals >= THRESHOLD)):
        blocks_by_page[node_batch.page[index]].append(node_batch.nodes[index].text)
    expected_errors = np.bincount(
        node_batch.page, np.minimum(marginals, 1 - marginals) * node_batch.chars
    )
    confidence = 1 - expected_errors / np.maximum(
        np.bincount(node_batch.page, node_batch.chars), 1
    )
    return {
        "text": [" ".join(texts) for texts in blocks_by_page],
        "confidence": confidence,
    }


def extract_main_text(
    pages: DataFrame,
    model: ContentModel,
    *,
    keep: Sequence[str] = ("page_id",),
    html_column: str = "html",
) -> DataFrame:
    """Return one row per page with the ``keep`` columns, the main ``text`` and a ``confidence`` from 0.5 to 1.

    The text consists of the blocks whose marginal probability of being content is at least 0.5, joined by spaces.
    The confidence is the expected fraction of correctly classified characters. Each row is processed independently,
    regardless of its other columns. Null pages and pages without content yield an empty string. A ``keep`` column
    named "text" or "confidence" is prefixed with "input_".
    """
    aliases = [f"kept_{i}" for i in range(len(keep))]
    rows = spread(
        pages.select(*map(column, keep), text_or_empty(column(html_column))).toDF(
            *aliases, "text"
        )
    )
    texts = map_texts(
        rows,
        lambda htmls: _extract_main_text_batch(htmls, model),
        "text string, confidence double",
        aliases,
    )
    result_columns = texts.columns[len(keep) :]
    return texts.toDF(
        *[f"input_{name}" if name.lower() in result_columns else name for name in keep],
        *result_columns,
    )
