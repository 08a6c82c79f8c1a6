"""Find near-duplicate vectors within each label using a pivot-permutation index, verified by cosine similarity.

Identical vectors are indexed once. Long posting lists are split into blocks, and each block pair is one unit of work.
To avoid shuffling individual edges, each unit emits an edge count per vector and a forest with the same connectivity.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from shelflift.errors import InvalidInputError
from shelflift.llm.arrays import run_starts, rebatch_by_group
from shelflift.llm.components import UnionFind, connected_components
from shelflift.llm.pivot_index import (
    PivotIndexConfig,
    find_candidate_pairs,
    find_nearest_pivots,
    select_pivots,
    normalize_vectors,
)
from shelflift.llm.runtime import Batches, Columns, map_batches, materialize
from shelflift.operators.joins import lookup_join, repartition_for_explode

_VECTORS_PER_CHUNK = 256
_CONTENT_KEY = ("scope", "content", "content_check")
_POSTING_LIST_KEY = ("scope", "pivot")
_BLOCK_PAIR_KEY = (*_POSTING_LIST_KEY, "low_block", "high_block")


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    shape: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id``, ``embedding`` and ``label``.

    Two rows are linked if they share a label, are a candidate pair in the index, and have a double-precision cosine
    similarity of at least ``min_cosine``. ``component_id`` is the smallest id in the component, and that row is kept.

    A row has no links if its label is null, or its vector is null, empty, zero, or has a null or non-finite element.
    Vectors of different lengths are never linked. Duplicate rows are linked to each other. A row with a null id can be
    linked but is never kept. Other columns are ignored, and empty input returns an empty result.
    """
    if not -1 <= min_cosine <= 1:
        raise InvalidInputError("a cosine lies between -1 and 1")
    fingerprinted = _with_scope_and_fingerprint(vectors)
    distinct = fingerprinted.filter("scope IS NOT NULL").groupBy(
        *_CONTENT_KEY, "embedding"
    )
    distinct = distinct.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = materialize(distinct.withColumn("node", monotonically_increasing_id()))
    block_pairs = _build_block_pairs(
        _build_pivot_index(nodes, min_cosine, shape), shape
    )
    edges = materialize(
        map_batches(
            block_pairs,
            partial(_build_similarity_edges, min_cosine, shape),
            "node long, root long, links long",
        )
    )
    with_roots = materialize(
        nodes.drop("embedding")
        .join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(edges.select("node", "root")), "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    components = lookup_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "root",
    )
    return lookup_join(fingerprinted, components, _CONTENT_KEY).selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies, 1) - 1 AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id IS NOT NULL AND vec_id = coalesce(component_id, vec_id) AS kept",
    )


def _with_scope_and_fingerprint(vectors: DataFrame) -> DataFrame:
    """Add the blocking key ``scope``, null for rows that cannot be linked, and a 128-bit hash of the vector."""
    is_float32 = dict(vectors.select("embedding").dtypes) == {
        "embedding": "array<float>"
    }
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")

    def is_finite(value: Column) -> Column:
        return F.abs(value) < float("inf")

    is_valid = (
        col("label").isNotNull()
        & forall(embedding, is_finite)
        & exists(embedding, lambda value: value != 0)
    )
    return vectors.select(
        col("vec_id").cast("bigint"),
        embedding.alias("embedding"),
        when(is_valid, xxhash64("label", size(embedding))).alias("scope"),
        xxhash64(embedding).alias("content"),
        xxhash64(lit(1), embedding).alias("content_check"),
    )


def _build_pivot_index(
    nodes: DataFrame, min_cosine: float, shape: PivotIndexConfig
) -> DataFrame:
    count = nodes.count()
    n_pivots = shape.pivots_for(count)
    sample_df = (
        nodes.filter(pmod("content", max(count, 1)) < 2 * n_pivots)
        .orderBy("content_check")
        .limit(n_pivots)
    )
    sample = sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
    pivots = select_pivots(
        normalize_vectors(sample) if count else np.ones((1, 1)), min_cosine
    )
    assign_pivots = partial(
        _assign_pivots, nodes.sparkSession.sparkContext.broadcast(pivots), shape.nearest
    )
    schema = f"node long, scope long, copies long, embedding {dict(nodes.dtypes)['embedding']}, pivots array<int>"
    return materialize(
        map_batches(
            nodes.select("node", "scope", "copies", "embedding"), assign_pivots, schema
        )
    )


def _assign_pivots(
    pivots: Broadcast, nearest: int, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        for start in range(0, batch.num_rows, _VECTORS_PER_CHUNK):
            chunk = batch[start : start + _VECTORS_PER_CHUNK]
            pivot_ids = find_nearest_pivots(
                normalize_vectors(chunk["embedding"], pivots.value.shape[1]),
                pivots.value,
                nearest,
            )
            yield dict(zip(chunk.schema.names, chunk.columns)) | {
                "pivots": pivot_ids.tolist()
            }


def _build_block_pairs(indexed: DataFrame, shape: PivotIndexConfig) -> DataFrame:
    """Replicate each vector once per block pair it belongs to. Embeddings are joined after pairs are assigned."""
    postings = indexed.select(
        "node", "scope", explode(F.slice("pivots", 1, shape.posted)).alias("pivot")
    )
    posting_counts = postings.groupBy(*_POSTING_LIST_KEY).count().filter("count > 1")
    n_blocks = ceil(col("count") / shape.block_size)
    pairs = lookup_join(postings, posting_counts, _POSTING_LIST_KEY, "inner").select(
        "node",
        "pivot",
        pmod(xxhash64("node"), n_blocks).alias("block"),
        explode(sequence(lit(0), n_blocks - 1)).alias("other"),
    )
    pairs = pairs.withColumns(
        {"low_block": least("block", "other"), "high_block": greatest("block", "other")}
    )
    return repartition_for_explode(
        lookup_join(pairs.drop("other"), indexed, "node", "inner"), *_BLOCK_PAIR_KEY
    ).sortWithinPartitions(*_BLOCK_PAIR_KEY, "block")


def _build_similarity_edges(
    min_cosine: float, shape: PivotIndexConfig, batches: Batches
) -> Iterator[Columns]:
    for batch in rebatch_by_group(batches, *_BLOCK_PAIR_KEY):
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        distinct, node_idx = np.unique(nodes, return_inverse=True)
        union_find = UnionFind(len(distinct))
        degree = np.zeros(len(distinct), np.int64)
        for left, right in _find_verified_pairs(batch, min_cosine, shape):
            np.add.at(degree, node_idx[left], copies[right])
            np.add.at(degree, node_idx[right], copies[left])
            union_find.unite(node_idx[left], node_idx[right])
        yield {
            "node": distinct[degree > 0],
            "root": distinct[union_find.roots[degree > 0]],
            "links": degree[degree > 0],
        }


def _find_verified_pairs(
    batch: pa.RecordBatch, min_cosine: float, shape: PivotIndexConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    unit_vectors = normalize_vectors(batch["embedding"])
    pivot_ids = batch["pivots"].flatten().to_numpy().reshape(len(batch), -1)
    scope, pivot, low, high, block = (
        batch[name].to_numpy() for name in (*_BLOCK_PAIR_KEY, "block")
    )
    for start, end in pairwise([*run_starts(scope, pivot, low, high), len(batch)]):
        left, right = (
            start + np.flatnonzero(block[start:end] == side[start])
            for side in (low, high)
        )
        if not (len(left) and len(right)):
            continue
        candidates = find_candidate_pairs(
            pivot_ids[left], pivot_ids[right], pivot[start], shape
        ) & (left[:, None] < right)
        left_mask = candidates.any(axis=1)
        right_mask = candidates.any(axis=0)
        left, right = left[left_mask], right[right_mask]
        left_idx, right_idx = np.nonzero(
            candidates[np.ix_(left_mask, right_mask)]
            & (unit_vectors[left] @ unit_vectors[right].T >= min_cosine)
        )
        yield left[left_idx], right[right_idx]
