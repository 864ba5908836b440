"""Extract the main text of a web page using a tree-structured graphical model over its DOM nodes.

Each node is outside the article, a wrapper around it, or article content. Parent-child potentials add context, so a
short line can be kept because of the surrounding paragraphs and a long user comment dropped because of its container.
Belief propagation over the tree gives each text block's exact marginal probability of being content.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from signalsift.cluster import checkpoint
from signalsift.llm.frames import with_column_once, sanitize_text, select_with_results
from signalsift.llm.page_features import build_page_forest
from signalsift.llm.page_layouts import generate_pages
from signalsift.llm.page_trees import Node, parse_page
from signalsift.llm.tree_model import WEIGHTS_SHAPE, train_adagrad, pair_marginals
from signalsift.llm.words import make_text_udf
from signalsift.operators.joins import make_unique_column_name

OUTSIDE, WRAPPER, CONTENT = range(3)
PAGES_PER_TASK = 400
PAGES_PER_STEP = 20


def _label_nodes(nodes: list[Node], article: str) -> list[int]:
    """Label each node. Content is the lowest element containing all article blocks, plus the paths down to them."""
    lines = {" ".join(line.split()) for line in article.split("\n")} - {""}
    block_counts = [int(node.text in lines) for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        block_counts[nodes[i].parent] += block_counts[i]
    article_root = max(
        i
        for i, node in enumerate(nodes)
        if block_counts[i] == block_counts[0] and not node.text
    )
    return [
        OUTSIDE if not count else WRAPPER if i < article_root else CONTENT
        for i, count in enumerate(block_counts)
    ]


def _train_on_group(weights: np.ndarray, epochs: int, pages: pa.Table) -> pa.Table:
    rows = pages.sort_by("draw").to_pylist()
    examples = []
    for start in range(0, len(rows), PAGES_PER_STEP):
        batch = rows[start : start + PAGES_PER_STEP]
        trees = [parse_page(row["html"]) for row in batch]
        labels = np.concatenate(
            [_label_nodes(nodes, row["text"]) for nodes, row in zip(trees, batch)]
        )
        examples.append((build_page_forest(trees), labels))
    scaled_weights = len(rows) * train_adagrad(weights, examples, epochs).ravel()
    nonzero_indices = np.flatnonzero(scaled_weights)
    return pa.table(
        {"cell": nonzero_indices, "weighted": scaled_weights[nonzero_indices]}
    )


def fit_content_model(
    labelled: DataFrame, mixes: int = 1, epochs: int = 12
) -> np.ndarray:
    """Fit model weights on all ``html, text`` pages, where ``text`` contains one article block per line.

    Uses iterative parameter mixing (McDonald, Hall and Mann, 2010). Pages are hash-partitioned into groups of a few
    hundred. In each of ``mixes`` rounds, every group trains in its own task and the resulting weights are averaged.
    """
    pages = checkpoint(
        labelled.select(
            sanitize_text("html").alias("html"), sanitize_text("text").alias("text")
        ).distinct()
    )
    num_pages = pages.count()
    if not num_pages:
        raise ValueError("there are no labelled pages to learn from")
    hashed = pages.withColumn("draw", xxhash64("html", "text"))
    groups = hashed.withColumn(
        "group", pmod("draw", lit(math.ceil(num_pages / PAGES_PER_TASK)))
    ).groupBy("group")

    def train_and_average(initial_weights: np.ndarray) -> np.ndarray:
        trained = groups.applyInArrow(
            lambda group: _train_on_group(initial_weights, epochs, group),
            "cell long, weighted double",
        )
        means = (
            trained.groupBy("cell")
            .agg(F.round(F.sum("weighted") / num_pages, 6).alias("weight"))
            .toArrow()
        )
        result = np.zeros(WEIGHTS_SHAPE)
        result.flat[means["cell"].to_numpy()] = means["weight"].to_numpy()
        return result

    weights = np.zeros(WEIGHTS_SHAPE)
    for _ in range(mixes):
        weights = train_and_average(weights)
    return weights


def _extract_batch(
    weights: np.ndarray, threshold: float, pages: list[bytes]
) -> pa.Array:
    trees = [parse_page(page.decode()) for page in pages]
    content_probs = iter(
        pair_marginals(build_page_forest(trees), weights)[:, :, CONTENT]
        .sum(axis=1)
        .tolist()
    )
    texts, certainties = [], []
    for nodes in trees:
        blocks = [
            (node.text, prob) for node, prob in zip(nodes, content_probs) if node.text
        ]
        texts.append("\n".join(text for text, prob in blocks if prob > threshold))
        certainties.append(
            min((max(prob, 1 - prob) for _, prob in blocks), default=1.0)
        )
    return pa.record_batch({"text": texts, "certainty": certainties}).to_struct_array()


def extract_main_text(
    pages: DataFrame,
    weights: np.ndarray | None = None,
    threshold: float = 0.5,
    html_col: str = "html",
) -> DataFrame:
    """Extract each page's main text, adding or replacing the ``text`` and ``certainty`` columns.

    ``text`` contains the blocks whose content probability ``p`` exceeds ``threshold``, one per line in document order.
    ``certainty`` is the minimum of ``max(p, 1 - p)`` over the page's blocks. ``weights`` come from
    ``fit_content_model``; if omitted, the model is first fitted on synthetic pages from ``generate_pages``.

    Each page is processed independently and in full, without a shuffle, so duplicate rows get identical results.
    Pages that are null, empty or have no article produce an empty string. Empty input returns no rows.
    """
    spark = pages.sparkSession
    result_col = make_unique_column_name(pages, "found")
    weights = fit_content_model(generate_pages(spark)) if weights is None else weights
    extract_udf = make_text_udf(
        spark,
        "text string, certainty double",
        lambda: partial(_extract_batch, weights, threshold),
    )
    results = {
        "text": col(result_col)["text"],
        "certainty": F.round(col(result_col)["certainty"], 6),
    }
    return select_with_results(
        with_column_once(pages, result_col, extract_udf(sanitize_text(html_col))),
        pages,
        results,
    )
