"""Extract the main text of web pages, using a decision tree to classify each block as content or boilerplate.

The built-in training set, ``labelled_blocks.csv``, was written by hand. It describes the blocks of typical page
layouts in order, with and without semantic markup. Extraction runs within each partition, without a shuffle.
"""

import csv
from collections.abc import Iterable, Iterator
from functools import cache
from importlib import resources
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from shelflift.llm.decision_tree import Tree, predict_label, fit_tree
from shelflift.llm.html_blocks import Features, extract_text_blocks
from shelflift.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    ship_package_to_executors,
)

_MAX_DEPTH = 8
_MIN_LEAF = 2


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Add a ``text`` column with the main content blocks of the full ``html``, in page order, one per line.

    Character references are decoded, and whitespace within a block is collapsed. A line break ends a block. Null,
    empty and textless pages produce an empty string, and malformed HTML is parsed on a best-effort basis. Duplicate
    rows are preserved. An existing ``text`` column is replaced, and empty input returns an empty result.
    """
    model = default_block_tree() if tree is None else tree

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(_decode(page), model) for page in html], pa.string())

    ship_package_to_executors(pages.sparkSession)
    return pages.withColumn("text", extract(col("html").cast("string").cast("binary")))


def main_text(html: str, tree: Tree) -> str:
    return "\n".join(
        text
        for text, features in extract_text_blocks(html)
        if predict_label(tree, features)
    )


@cache
def default_block_tree() -> Tree:
    """Return the tree fitted to the built-in training set."""
    return _fit(load_builtin_examples())


def train_block_tree(labelled_pages: DataFrame, max_blocks: int = 100_000) -> Tree:
    """Fit a tree to pages with ``html`` and ground-truth ``main_text``, sampling at most ``max_blocks`` by hash.

    A block is labelled as content if it matches a line of the main text. With no blocks, the tree keeps everything.
    """
    pages = labelled_pages.select(
        col("html").cast("binary"), col("main_text").cast("binary")
    )
    blocks = map_batches(
        pages, _label_blocks, "text string, features array<double>, is_main boolean"
    )
    return _fit(
        blocks.orderBy(xxhash64(*blocks.columns))
        .limit(max_blocks)
        .select("features", "is_main")
        .collect()
    )


def load_builtin_examples() -> Iterator[tuple[Features, bool]]:
    reader = csv.DictReader(
        resources.files(__package__)
        .joinpath("labelled_blocks.csv")
        .read_text("utf-8")
        .splitlines()
    )
    for _, page in groupby(reader, lambda row: row["page"]):
        rows = list(page)
        stats = [
            (0, 0.0),
            *((int(row["words"]), float(row["link_density"])) for row in rows),
            (0, 0.0),
        ]
        for row, before, current, after in zip(rows, stats, stats[1:], stats[2:]):
            markup_flags = (
                row["place"] == region for region in ("furniture", "article", "beside")
            )
            yield Features(
                *current, *before, *after, row["is_heading"] == "1", *markup_flags
            ), row["is_main"] == "1"


def _fit(examples: Iterable[tuple[Features, bool]]) -> Tree:
    matrix = np.array([(*features, is_main) for features, is_main in examples]).reshape(
        -1, len(Features._fields) + 1
    )
    return fit_tree(matrix[:, :-1], matrix[:, -1] > 0, _MAX_DEPTH, _MIN_LEAF)


def _decode(value: pa.Scalar) -> str:
    return (value.as_py() or b"").decode(errors="replace")


def _label_blocks(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for html, ground_truth in zip(batch["html"], batch["main_text"]):
            blocks, main_lines = extract_text_blocks(_decode(html)), set(
                _decode(ground_truth).split("\n")
            )
            yield {
                "text": [text for text, _ in blocks],
                "features": [list(map(float, features)) for _, features in blocks],
                "is_main": [text in main_lines for text, _ in blocks],
            }
