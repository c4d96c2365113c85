"""Train the node classifier and use it to extract the main text from HTML pages.

Boosted trees predict whether each node's subtree contains main text. Independent predictions can
be inconsistent: a paragraph may be selected inside a dropped comment thread, or a container may be
selected without any of its children. The decoder finds the most likely consistent selection.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tripclock.errors import TrainingError
from tripclock.llm.frames import bounded_sample
from tripclock.llm.html.features import Forest, node_features
from tripclock.llm.html.layouts import compose_page
from tripclock.llm.html.trees import BoostedTrees, fit_trees
from tripclock.llm.ragged import Ragged
from tripclock.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_text_column,
    sanitize_text,
    iter_text_slices,
)
from tripclock.session import reliable_checkpoint

NUM_SYNTHETIC_PAGES = 2200
MAX_SAMPLED_PAGES = 200
TRAINING_NODES = 100_000

# Returns (main text, boilerplate) leaf masks. Leaves in neither mask are excluded from training.
Labeller = Callable[[Forest, list[str]], tuple[np.ndarray, np.ndarray]]


def _parse_forest(pages: Ragged) -> Forest:
    return Forest(page.tobytes().decode() for page in pages)


def _label_by_text(
    forest: Forest, main_texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    lines_by_page = [set(text.split("\n")) - {""} for text in main_texts]
    is_main = np.array(
        [text in lines_by_page[page] for text, page in zip(forest.texts, forest.page)]
    )
    return is_main, ~is_main


def _label_by_markup(forest: Forest, _: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Weakly label the unambiguous nodes of pages whose only title is inside an ``article``."""
    title_counts = forest.below(forest.is_a("title"))
    is_article = (
        forest.is_a("article") & (title_counts == 1) & (title_counts[forest.root] == 1)
    )
    is_eligible = forest.below(is_article)[forest.root] == 1
    is_boilerplate = forest.above(forest.is_furniture() & (title_counts == 0)) > 0
    is_prose = is_article[forest.parent] & forest.is_a(
        "paragraph", "title", "heading", "quote"
    )
    is_main = (
        (forest.above(is_prose) > 0)
        & ~is_boilerplate
        & (2 * forest.link_chars < forest.chars)
    )
    return is_eligible & is_main, is_eligible & is_boilerplate


def _extract_labelled_nodes(pages_df: DataFrame, labeller: Labeller) -> DataFrame:
    """Return features and labels for nodes whose subtree has main text or is all boilerplate."""

    def featurize(batches: Batches) -> Iterator[Columns]:
        for (main_texts,), html in iter_text_slices(batches):
            forest = _parse_forest(html)
            is_main, is_boilerplate = labeller(forest, main_texts.to_pylist())
            has_main_text = forest.below(is_main) > 0
            is_labelled = has_main_text | (
                forest.below((forest.chars > 0) & ~is_boilerplate) == 0
            )
            features = node_features(forest).T[is_labelled]
            rows = Ragged(
                features.ravel(), np.arange(len(features) + 1) * features.shape[1]
            )
            yield [rows.to_binary(), has_main_text[is_labelled]]

    sanitized_df = pages_df.select(
        sanitize_text("main_text"), sanitize_text("html")
    ).toDF("main_text", "html")
    return map_batches(sanitized_df, featurize, "features binary, label boolean")


def generate_synthetic_pages(
    spark: SparkSession, count: int, first_seed: int = 0
) -> DataFrame:
    """Generate pages with varied layouts as ``page_id``, ``html`` and ``main_text`` columns."""

    def generate_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield [batch["id"], *zip(*map(compose_page, batch["id"].to_pylist()))]

    seeds_df = spark.range(first_seed, first_seed + count)
    return map_batches(
        seeds_df, generate_batches, "page_id long, html string, main_text string"
    )


def fit_extractor(
    labelled_df: DataFrame,
    unlabelled_df: DataFrame | None = None,
    *,
    max_sampled_pages: int = MAX_SAMPLED_PAGES,
    max_training_nodes: int = TRAINING_NODES,
) -> BoostedTrees:
    """Train on pages with ``html`` and ``main_text``, e.g. from ``generate_synthetic_pages``.

    Up to ``max_sampled_pages`` pages from ``unlabelled_df`` are added, weakly labelled where their
    markup is unambiguous. Spark parses the pages; the trees are fitted on the driver using at most
    ``max_training_nodes`` nodes of a few hundred bytes each.
    """
    node_dfs = [_extract_labelled_nodes(labelled_df, _label_by_text)]
    if unlabelled_df is not None:
        sample_df = bounded_sample(
            unlabelled_df.select("html"), col("html"), max_sampled_pages
        )
        node_dfs.append(
            _extract_labelled_nodes(
                sample_df.withColumn("main_text", lit("")), _label_by_markup
            )
        )
    nodes_df = reliable_checkpoint(reduce(DataFrame.union, node_dfs))
    table = bounded_sample(
        nodes_df, struct("features", "label"), max_training_nodes
    ).toArrow()
    if not len(table):
        raise TrainingError("No labelled page to learn from")
    features = Ragged.from_binary(table["features"].combine_chunks(), np.float32).items
    return fit_trees(features.reshape(len(table), -1).T, table["label"].to_numpy())


def decode_tree(parents: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log-odds, subject to two constraints.

    A selected node's parent must be selected, and a selected internal node must have at least one
    selected child. Parents must precede their children, and a root is its own parent. Ties between
    children are broken in favour of the first.
    """
    parents = parents.tolist()
    scores = log_odds.tolist()
    best_child = [-1] * len(parents)
    for node in reversed(range(len(parents))):
        if best_child[node] >= 0:
            scores[node] += min(scores[best_child[node]], 0)
        if (parent := parents[node]) != node:
            scores[parent] += max(scores[node], 0)
            if best_child[parent] < 0 or scores[node] >= scores[best_child[parent]]:
                best_child[parent] = node
    selected = [False] * len(parents)
    for node, parent in enumerate(parents):
        if parent == node or selected[parent]:
            selected[node] = scores[node] > 0 or best_child[parent] == node
    return np.array(selected, bool)


def predict_main_texts(forest: Forest, model: BoostedTrees) -> list[str]:
    """Return the predicted main text of each page, one block per line."""
    selected = decode_tree(forest.parent, model.log_odds(node_features(forest))) & (
        forest.chars > 0
    )
    line_ids, texts = forest.line.tolist(), []
    for start, end in pairwise(forest.offsets.tolist()):
        leaves = (start + np.flatnonzero(selected[start:end])).tolist()
        lines = (line for _, line in groupby(leaves, line_ids.__getitem__))
        texts.append(
            "\n".join(" ".join(forest.texts[leaf] for leaf in line) for line in lines)
        )
    return texts


def extract_main_text(
    pages_df: DataFrame,
    model: BoostedTrees | None = None,
    *,
    html_col: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Extract each full page's article in one pass, returning the ``keep`` columns and ``text``.

    Blocks are in document order, one per line, with character references decoded and whitespace
    collapsed. If ``model`` is omitted, one is fitted on ``NUM_SYNTHETIC_PAGES`` synthetic pages and
    a sample of ``pages_df``.

    Null HTML, empty HTML and pages without an article yield an empty string. Markup may be
    truncated, misnested or arbitrarily deep. Each input row, including duplicates, produces one
    output row; other columns are dropped.
    """
    spark = pages_df.sparkSession
    if model is None:
        unlabelled_df = pages_df.select(sanitize_text(html_col).alias("html"))
        model = fit_extractor(
            generate_synthetic_pages(spark, NUM_SYNTHETIC_PAGES), unlabelled_df
        )

    def extract(html_batch: Ragged) -> Columns:
        return [predict_main_texts(_parse_forest(html_batch), model)]

    return map_text_column(
        pages_df, sanitize_text(html_col), extract, "text string", keep
    )
