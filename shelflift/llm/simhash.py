"""SimHash near-duplicate detection, using binary tries to link fingerprints within a small Hamming distance.

Fingerprints are deduplicated first, so any number of copies becomes one leaf. Fingerprints within ``max_distance``
match exactly in at least one of ``max_distance + 1`` bit blocks. They can therefore be partitioned into tries by each
block's value, and each trie self-joined independently without missing a pair.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    shiftleft,
    struct,
    transform,
)
from xxhash import xxh64_intdigest

from shelflift.errors import InvalidInputError
from shelflift.llm.arrays import run_starts, rebatch_by_group
from shelflift.llm.components import UnionFind, connected_components
from shelflift.llm.hamming_trie import BITS, find_hamming_pairs
from shelflift.llm.runtime import Batches, Columns, map_batches, materialize
from shelflift.llm.text import ROW_KEY, text_bytes, with_row_key
from shelflift.operators.joins import lookup_join, repartition_for_explode

_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15
_TRIE_KEY = ("fixed_bits", "fixed_value")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the XXH64 hashes of the text's word shingles.

    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle; a text with no words returns 0.
    """
    tokens = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(tokens, offset, None)
                for offset in range(min(shingle_words, len(tokens)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), "little")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_trie_size: int = 100_000,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the connected component, where edges link fingerprints within Hamming
    distance ``max_distance``. Tries with more than ``max_trie_size`` fingerprints are split further, which does not
    affect the result.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Texts are never truncated. Duplicate
    rows are preserved. Rows with null ids are matched too, but ``component_id`` is null only if every id in the
    component is null. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    components_df = _assign_components(docs, shingle_words, max_distance, max_trie_size)
    return components_df.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_trie_size: int = 100_000,
) -> DataFrame:
    """Keep exactly one row with the smallest id per ``simhash_groups`` component, preserving all columns."""
    canonical_keys_df = (
        _assign_components(docs, shingle_words, max_distance, max_trie_size)
        .select("leader.*")
        .select(*ROW_KEY)
    )
    canonical_df = lookup_join(
        with_row_key(docs), canonical_keys_df.distinct(), ROW_KEY, "left_semi"
    )
    return canonical_df.dropDuplicates(list(ROW_KEY)).drop(*ROW_KEY)


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, max_trie_size: int = 100_000
) -> DataFrame:
    """Return a sparse edge list over distinct fingerprints with the same connectivity as all near-duplicate pairs."""
    if not 0 <= max_distance < BITS:
        raise InvalidInputError(f"the distance must be from 0 to {BITS - 1} bits")
    leaves_df = _partition_into_tries(fingerprints_df, max_distance + 1, max_trie_size)
    sorted_df = repartition_for_explode(leaves_df, *_TRIE_KEY).sortWithinPartitions(
        *_TRIE_KEY, col("fingerprint") < 0, "fingerprint"
    )
    return map_batches(
        sorted_df,
        partial(_link_within_tries, max_distance),
        "fingerprint long, linked long",
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_trie_size: int
) -> DataFrame:
    if shingle_words < 1:
        raise InvalidInputError("a shingle needs at least one word")
    texts_df = with_row_key(docs).select(
        col("doc_id").cast("bigint"), *ROW_KEY, text_bytes()
    )
    schema = "doc_id long, _id_hash long, _text_hash long, fingerprint long"
    fingerprints_df = materialize(
        map_batches(texts_df, partial(_fingerprint_texts, shingle_words), schema)
    )
    roots_df = connected_components(
        link_fingerprints(fingerprints_df, max_distance, max_trie_size)
    )
    components_df = lookup_join(
        fingerprints_df,
        roots_df.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
    )
    components_df = materialize(
        components_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", *ROW_KEY)
    return lookup_join(
        components_df,
        components_df.groupBy("root").agg(F.min(sort_key).alias("leader")),
        "root",
    )


def _fingerprint_texts(shingle_words: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        fingerprints = np.fromiter(
            (fingerprint(text.as_py(), shingle_words) for text in batch["text"]),
            np.uint64,
        )
        yield {name: batch[name] for name in ("doc_id", *ROW_KEY)} | {
            "fingerprint": fingerprints.view(np.int64)
        }


def _refine_masks(fixed_bits: Column, n_blocks: int) -> Column:
    """Split the free bits round-robin into ``n_blocks`` blocks and return ``fixed_bits`` ORed with each block."""
    bits = array(*(shiftleft(lit(1).cast("bigint"), bit) for bit in range(BITS)))
    free_bits = F.filter(bits, lambda bit: bit.bitwiseAND(fixed_bits) == 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(free_bits, lambda _, idx: idx % n_blocks == block)
        return aggregate(block_bits, fixed_bits, lambda mask, bit: mask.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(n_blocks - 1)), build_mask)


def _partition_into_tries(
    fingerprints_df: DataFrame, n_blocks: int, max_trie_size: int
) -> DataFrame:
    """Partition fingerprints into tries, repeatedly splitting the oversized ones.

    Splitting loses no pairs because near duplicates within a trie also match in at least one block of its free bits.
    """
    pending_df = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .withColumn("fixed_bits", lit(0).cast("bigint"))
    )
    completed_dfs = []
    while True:
        tries_df = pending_df.select(
            "fingerprint",
            explode(_refine_masks(col("fixed_bits"), n_blocks)).alias("fixed_bits"),
        )
        tries_df = tries_df.withColumn("fixed_value", expr("fingerprint & fixed_bits"))
        tries_df = materialize(tries_df.distinct() if completed_dfs else tries_df)
        is_splittable = BITS - bit_count("fixed_bits") >= n_blocks
        oversized_df = (
            tries_df.groupBy(*_TRIE_KEY)
            .count()
            .filter((col("count") > max_trie_size) & is_splittable)
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, tries_df)
        completed_dfs.append(
            lookup_join(tries_df, oversized_df, _TRIE_KEY, "left_anti")
        )
        pending_df = lookup_join(tries_df, oversized_df, _TRIE_KEY, "left_semi")


def _link_within_tries(max_distance: int, batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_group(batches, *_TRIE_KEY):
        fingerprints = batch["fingerprint"].to_numpy()
        trie_starts = run_starts(*(batch[key].to_numpy() for key in _TRIE_KEY))
        union_find = UnionFind(len(fingerprints))
        for left, right in find_hamming_pairs(
            fingerprints.view(np.uint64), trie_starts, max_distance
        ):
            union_find.unite(left, right)
        roots = fingerprints[union_find.roots]
        yield {
            "fingerprint": fingerprints[roots != fingerprints],
            "linked": roots[roots != fingerprints],
        }
