"""Detect passages that are near-duplicates of a passage in an earlier document, using compact windows.

1. For each of several hash functions over word shingles, compute every text's compact windows of sufficient width.
2. Group windows by min-hash. In a small group, match each window with the windows of all earlier documents. In a hot
   (``crowded``) group, match only against the earliest window, so a million copies produce a million matches. That
   representative may share only a common phrase with the other windows, so these are also grouped by joint signature
   (all the hot min-hashes of a subsequence combined) and matched with that signature's earliest occurrence.
3. For each document pair, interval-join the matches of different hash functions. A subsequence that is covered by
   enough of them on both sides becomes a candidate.
4. Extract the candidates from both texts, align them and verify them by the exact Jaccard similarity of their shingles.
5. Matching against a representative can still miss a duplicate. If a signature recurs in words that no verified passage
   covers, group all its occurrences by exact content, so that no exact duplicate is missed.
6. A near-duplicate may match any member of a hot group, so extract the regions spanned by hot windows and deduplicate
   them into variants. Verify each variant that still has uncovered words against every possible earlier source, looked
   up by its rarest shingles. Representatives therefore reduce work without excluding any source.
7. These pairs are never materialized, as their count is quadratic in the size of a near-duplicate cluster. Instead,
   group sources into blocks of similar texts. A variant probes each block that contains one of its rare shingles and is
   compared with all its candidate sources in that block at once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    inline,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from shelflift.errors import InvalidInputError
from shelflift.llm import arrays, parcels
from shelflift.llm.alignment import SourceBlock, MatchedSpans, align, find_paired_spans
from shelflift.llm.compact_windows import Windows, find_compact_windows
from shelflift.llm.rare_shingles import select_probe_shingles
from shelflift.llm.runtime import Batches, Columns, map_batches, materialize
from shelflift.llm.text import (
    extract_word_spans,
    gaps_between,
    merge_spans,
    text_bytes,
    word_count,
)
from shelflift.llm.word_arrays import Words
from shelflift.operators.joins import lookup_join, repartition_for_explode
from shelflift.operators.stacking import union_by_name

_TEXT_BYTES_PER_CHUNK = 1 << 19
_TEXT_BYTES_PER_BLOCK = 1 << 19
_CHUNKS_PER_PACK = 16
_WINDOWS_PER_PARCEL = 128
_MATCHES_PER_CHUNK = 1 << 17

_WINDOW_COLUMNS = ("doc_id", "min_hash", *Windows._fields, "functions")
_WINDOWS_SCHEMA = (
    "doc_id long, min_hash long, first int, centre int, last int, functions long"
)
_MATCHES_SCHEMA = (
    "doc_id long, first int, centre int, last int, functions long, "
    "source_doc_id long, source_first int, source_centre int, source_last int"
)
_POSITION_COLUMNS = ("doc_id", *Windows._fields)
_COMMON_FIELDS = [("shortest", "<i4"), ("min_hash", "<i8"), ("functions", "<i8")]
_WINDOW_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        *((name, "<i4") for name in Windows._fields),
        *_COMMON_FIELDS,
        ("crowded", "?"),
    ]
)
# A window encoded as a run of minimum-length passages: the start of the first one and their count.
_RUN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), *_COMMON_FIELDS])
_SHINGLE_DTYPE = np.dtype([("shingle", "<i8"), ("variant", "<i8"), ("doc_id", "<i8")])
_DOC_PAIR_KEY = ("doc_id", "source_doc_id")
_SPAN_COLUMNS = ("doc_id", "start", "end")
_SOURCE_SPAN_COLUMNS = tuple(f"source_{name}" for name in _SPAN_COLUMNS)
_REGIONS_SCHEMA = ", ".join(
    f"{name} long" for name in (*_SPAN_COLUMNS, *_SOURCE_SPAN_COLUMNS)
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Thresholds and tuning parameters for near-duplicate passage detection.

    Both passages must have at least ``min_words`` words, start and end with a shared shingle, and reach
    ``min_similarity``. A candidate must match on ``min_matches`` of the ``hashes`` min-hashes. With the defaults, this
    holds for over 99% of passages at the similarity threshold, and for all exact duplicates. A group of more than
    ``max_small_group`` windows is hot: its members are checked for further sources only if they have uncovered words.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    hashes: int = 5
    min_matches: int = 2
    max_small_group: int = 5

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words < self.min_words
            and 1 <= self.min_matches <= self.hashes < 63
        ):
            raise InvalidInputError(
                "a passage must be longer than a shingle, and 1 <= min_matches <= hashes < 63"
            )

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1


def find_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per near-duplicate passage and its source in a document with a smaller id.

    ``doc_id``, ``start`` and ``end`` locate the passage as zero-based, end-exclusive word offsets. ``source_doc_id``,
    ``source_start`` and ``source_end`` locate its source, and ``similarity`` is their Jaccard similarity. Matching
    ignores ASCII case. Passages within a document may overlap. As long as no id has two different texts, they cover
    every sequence of ``min_words`` words that also occurs in an earlier document.

    Null, empty and short texts produce no passages, and long texts are not truncated. Rows with a null id are dropped.
    Rows with the same id are not compared with each other, and results are deduplicated. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    shared_windows = _find_shared_windows(texts, search)
    hot_windows = materialize(
        map_batches(shared_windows, _unpack_hot_windows, _WINDOWS_SCHEMA)
    )
    matches = repartition_for_explode(
        _match_windows(shared_windows, hot_windows, search), *_DOC_PAIR_KEY
    ).sortWithinPartitions("doc_id")
    candidates = materialize(
        map_batches(matches, partial(_chain_matches, search), _REGIONS_SCHEMA)
    )
    regions = materialize(
        _extract_regions(
            texts,
            candidates.select(*_SPAN_COLUMNS).union(
                candidates.select(*_SOURCE_SPAN_COLUMNS)
            ),
        )
    )
    pairs = lookup_join(candidates, regions, _SPAN_COLUMNS, "inner")
    pairs = lookup_join(
        pairs,
        regions.toDF(*_SOURCE_SPAN_COLUMNS, "source_text"),
        _SOURCE_SPAN_COLUMNS,
        "inner",
    )
    verified = materialize(
        map_batches(
            pairs,
            partial(_verify_candidate_pairs, search),
            f"{_REGIONS_SCHEMA}, similarity double",
        ).distinct()
    )
    passages = verified.unionByName(
        materialize(
            _find_uncovered_exact_duplicates(
                texts, shared_windows, _merge_covered_spans(verified), search
            )
        )
    )
    return passages.unionByName(
        _find_uncovered_near_duplicates(
            texts, hot_windows, _merge_covered_spans(passages), search
        )
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the given passages from ``text``, keeping only their sources. Other rows and columns are unchanged."""
    remaining_text = extract_word_spans(
        col("text"), gaps_between(col("_passages"), word_count(col("text")))
    )
    docs_with_spans = lookup_join(
        docs.drop("_passages"), _merge_covered_spans(passages), "doc_id"
    )
    return docs_with_spans.withColumn(
        "text", when(size("_passages") > 0, remaining_text).otherwise(col("text"))
    ).drop("_passages")


def _merge_covered_spans(passages: DataFrame, *group_columns: str) -> DataFrame:
    merged = merge_spans(collect_set(struct("start", "end")))
    return passages.groupBy("doc_id", *group_columns).agg(merged.alias("_passages"))


def _is_covered() -> Column:
    """Check whether a span in ``_passages`` contains ``[start, end)``. False if ``_passages`` is null."""
    is_contained = exists(
        "_passages",
        lambda span: (span["start"] <= col("start")) & (span["end"] >= col("end")),
    )
    return coalesce(is_contained, lit(False))


def _find_shared_windows(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the windows with a recurring min-hash, packed into binary ``records`` without splitting any small group.

    ``functions`` is a bitmask of the hash functions that a window represents. Most windows are unique, so they are
    shuffled as packed records per hash bucket instead of as individual rows.
    """
    pack_fn = partial(
        _pack_windows, parcels.get_bucket_count(texts.sparkSession), search
    )
    packed_windows = map_batches(
        texts.select("doc_id", text_bytes()), pack_fn, parcels.SCHEMA
    )
    return materialize(
        map_batches(
            parcels.repartition_by_bucket(packed_windows),
            partial(_filter_recurring_windows, search),
            "records binary",
        )
    )


def _pack_windows(
    ranges: int, search: PassageSearchConfig, batches: Batches
) -> Iterator[Columns]:
    """Pack windows into buckets by min-hash, salting hot keys to avoid skew.

    Per batch, a min-hash's bucket receives only enough windows to detect that it is hot. The rest are salted.
    """
    hot_threshold = max(search.max_small_group, 1) + 1
    serialized = (
        parcels.to_structured_array(columns, _WINDOW_DTYPE).view(np.uint8)
        for columns in _generate_windows(search, batches)
    )
    while chunks := list(islice(serialized, _CHUNKS_PER_PACK * search.hashes)):
        windows = np.concatenate(chunks).view(_WINDOW_DTYPE)
        keys = windows["min_hash"].copy()
        order = np.argsort(keys)
        overflow_idx = order[hot_threshold:][
            keys[order[hot_threshold:]] == keys[order[:-hot_threshold]]
        ]
        windows["crowded"][overflow_idx] = True
        keys[overflow_idx] += overflow_idx
        yield parcels.pack(windows, keys, ranges)


def _filter_recurring_windows(
    search: PassageSearchConfig, batches: Batches
) -> Iterator[Columns]:
    for windows in parcels.iter_buckets(batches, _WINDOW_DTYPE):
        hashes = windows["min_hash"].copy()
        order = np.argsort(hashes)
        group_sizes = np.diff(arrays.run_starts(hashes[order]), append=len(order))
        group_sizes = np.repeat(group_sizes, group_sizes)
        is_recurring = (group_sizes > 1) | windows["crowded"][order]
        recurring = windows.take(order[is_recurring])
        recurring["crowded"] |= group_sizes[is_recurring] > search.max_small_group
        group_starts = arrays.run_starts(
            recurring["min_hash"], np.cumsum(recurring["crowded"])
        )
        yield {
            "records": parcels.serialize_record_groups(
                recurring,
                group_starts[arrays.run_starts(group_starts // _WINDOWS_PER_PARCEL)],
            )
        }


def _read_windows(batches: Batches, crowded: bool | None) -> Iterator[np.ndarray]:
    """Yield the shared windows of hot groups (``crowded=True``), small groups (``False``) or all groups (``None``)."""
    for batch in batches:
        windows = parcels.unpack(batch, _WINDOW_DTYPE)
        yield (
            windows
            if crowded is None
            else windows.compress(windows["crowded"] == crowded)
        )


def _unpack_hot_windows(batches: Batches) -> Iterator[Columns]:
    for windows in _read_windows(batches, crowded=True):
        yield {name: windows[name].copy() for name in _WINDOW_COLUMNS}


def _windows_to_runs(
    shared_windows: DataFrame, search: PassageSearchConfig, crowded: bool | None = None
) -> DataFrame:
    pack_fn = partial(
        _pack_runs,
        parcels.get_bucket_count(shared_windows.sparkSession),
        crowded,
        search,
    )
    return map_batches(shared_windows, pack_fn, parcels.SCHEMA)


def _pack_runs(
    ranges: int, crowded: bool | None, search: PassageSearchConfig, batches: Batches
) -> Iterator[Columns]:
    for windows in _read_windows(batches, crowded):
        columns = {name: windows[name] for name in _WINDOW_DTYPE.names}
        columns["start"] = np.maximum(
            windows["first"], windows["centre"] - search.min_shingles + 1
        )
        yield parcels.pack(
            parcels.to_structured_array(columns, _RUN_DTYPE), windows["doc_id"], ranges
        )


def _pack_covered_runs(
    ranges: int, function: int, search: PassageSearchConfig, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        spans = {name: batch[name].to_numpy() for name in _SPAN_COLUMNS}
        run_lengths = spans["end"] - spans["start"] - search.min_words + 1
        runs = parcels.to_structured_array(
            spans | {"shortest": run_lengths, "min_hash": 0, "functions": function},
            _RUN_DTYPE,
        )
        yield parcels.pack(runs, runs["doc_id"], ranges)


def _compute_joint_signatures(
    runs: DataFrame, min_functions: int, search: PassageSearchConfig
) -> DataFrame:
    """Compute a signature per span whose minimum-length passages all lie in the same ``min_functions`` or more windows."""
    schema = "doc_id long, start long, end long, min_hash long, functions long"
    return map_batches(
        parcels.repartition_by_bucket(runs),
        partial(_sweep_runs, min_functions, search),
        schema,
    )


def _sweep_runs(
    min_functions: int, search: PassageSearchConfig, batches: Batches
) -> Iterator[Columns]:
    """Run a sweep line over the distinct runs, toggling each run's hash and function bit with XOR at its start and end."""
    for records in parcels.iter_buckets(batches, _RUN_DTYPE):
        runs = np.array([records[name] for name in _RUN_DTYPE.names])
        runs = runs[:, np.lexsort(runs[:-1])]
        doc_ids, starts, run_lengths, *xor_values = runs[:, arrays.run_starts(*runs)]
        doc_ids = np.tile(doc_ids, 2)
        positions = np.concatenate([starts, starts + run_lengths])
        order = np.lexsort((positions, doc_ids))
        doc_ids = doc_ids[order]
        positions = positions[order]
        signatures, function_masks = np.bitwise_xor.accumulate(
            np.tile(xor_values, 2)[:, order], axis=1
        )
        has_min_functions = (
            np.bitwise_count(function_masks & ((1 << search.hashes) - 1))
            >= min_functions
        )
        idx = np.flatnonzero(has_min_functions[:-1] & (np.diff(positions) > 0))
        spans = doc_ids[idx], positions[idx], positions[idx + 1] - 1 + search.min_words
        yield dict(zip(_SPAN_COLUMNS, spans)) | {
            "min_hash": signatures[idx],
            "functions": function_masks[idx],
        }


def _match_windows(
    shared_windows: DataFrame, crowded: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    signatures = _compute_joint_signatures(
        _windows_to_runs(shared_windows, search, crowded=True),
        search.hashes - search.min_matches + 1,
        search,
    )
    start = col("start").cast("int")
    signatures = signatures.withColumns(
        {"first": start, "centre": start, "last": start + search.min_shingles - 1}
    )
    crowded = crowded.union(materialize(signatures.select(*_WINDOW_COLUMNS)))
    source = struct(*(col(name).alias(f"source_{name}") for name in _POSITION_COLUMNS))
    sources = crowded.groupBy("min_hash").agg(F.min(source).alias("source"))
    matches = lookup_join(
        crowded, sources.select("min_hash", "source.*"), "min_hash", "inner"
    ).drop("min_hash")
    return map_batches(
        shared_windows, _match_small_groups, _MATCHES_SCHEMA
    ).unionByName(matches.filter("doc_id > source_doc_id"))


def _match_small_groups(batches: Batches) -> Iterator[Columns]:
    for windows in _read_windows(batches, crowded=False):
        group_starts = arrays.run_starts(windows["min_hash"])
        group_sizes = np.diff(group_starts, append=len(windows))
        group_starts = np.repeat(group_starts, group_sizes)
        group_sizes = np.repeat(group_sizes, group_sizes)
        columns = {
            name: windows[name].copy() for name in (*_POSITION_COLUMNS, "functions")
        }
        for chunk in arrays.chunk_slices(group_sizes, _MATCHES_PER_CHUNK):
            member_idx, offsets = arrays.expand_group_indices(group_sizes[chunk])
            pairs = np.array(
                [chunk.start + member_idx, group_starts[chunk][member_idx] + offsets]
            )
            window_idx, source_idx = pairs.compress(
                np.greater(*columns["doc_id"][pairs]), axis=1
            )
            source_columns = {
                f"source_{name}": columns[name][source_idx]
                for name in _POSITION_COLUMNS
            }
            yield {
                name: values[window_idx] for name, values in columns.items()
            } | source_columns


def _find_uncovered_exact_duplicates(
    texts: DataFrame,
    shared_windows: DataFrame,
    covered_spans: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Find exact duplicates not contained in ``covered_spans``. Relies on identical text having identical signatures."""
    # Treat covered spans as windows of an extra hash function in the sweep. Their zero hash leaves signatures unchanged.
    covered_bit = 1 << search.hashes
    pack_fn = partial(
        _pack_covered_runs,
        parcels.get_bucket_count(covered_spans.sparkSession),
        covered_bit,
        search,
    )
    covered_runs = map_batches(
        covered_spans.select("doc_id", inline("_passages")), pack_fn, parcels.SCHEMA
    )
    signatures = materialize(
        _compute_joint_signatures(
            _windows_to_runs(shared_windows, search).union(covered_runs),
            search.hashes,
            search,
        )
    )
    has_uncovered_repeat = F.max(
        when(col("functions") < covered_bit, col("doc_id"))
    ) > F.min("doc_id")
    unresolved_signatures = (
        signatures.groupBy("min_hash")
        .agg(has_uncovered_repeat.alias("unsettled"))
        .filter("unsettled")
    )
    regions = lookup_join(signatures, unresolved_signatures, "min_hash", "left_semi")
    regions = regions.select(
        *_SPAN_COLUMNS, (col("functions") < covered_bit).alias("is_open")
    )
    schema = "doc_id long, start long, end long, content long, is_open boolean"
    pack_fn = partial(_hash_shortest_passages, search.min_words)
    passage_hashes = materialize(
        map_batches(_with_regions(texts, regions), pack_fn, schema)
    )
    earliest = passage_hashes.groupBy("content").agg(
        F.min(struct("doc_id", "start")).alias("source")
    )
    duplicates = lookup_join(
        passage_hashes.filter("is_open"), earliest, "content", "inner"
    ).filter("doc_id > source.doc_id")
    duplicates = duplicates.selectExpr(
        *_SPAN_COLUMNS,
        "source.doc_id AS source_doc_id",
        "source.start - start AS shift",
    )
    merged = _merge_covered_spans(duplicates, "source_doc_id", "shift").select(
        *_DOC_PAIR_KEY, "shift", inline("_passages")
    )
    return merged.selectExpr(
        *_SPAN_COLUMNS,
        "source_doc_id",
        "start + shift AS source_start",
        "end + shift AS source_end",
        "1D AS similarity",
    )


def _hash_shortest_passages(min_words: int, batches: Batches) -> Iterator[Columns]:
    for batch in arrays.rebatch_by_text_size(batches, _TEXT_BYTES_PER_CHUNK):
        hashes, word_counts = compute_shingle_hashes(
            batch["text"].to_pylist(), min_words
        )
        regions = batch["regions"].flatten()
        row_idx, _ = arrays.expand_group_indices(
            batch["regions"].value_lengths().to_numpy()
        )
        region_starts = regions.field("start").to_numpy()
        region_ends = np.minimum(regions.field("end").to_numpy(), word_counts[row_idx])
        region_idx, offsets = arrays.expand_group_indices(
            np.maximum(region_ends - region_starts - min_words + 1, 0)
        )
        rows = row_idx[region_idx]
        starts = region_starts[region_idx] + offsets
        yield {
            "doc_id": batch["doc_id"].take(rows),
            "start": starts,
            "end": starts + min_words,
            "content": hashes[
                (np.cumsum(word_counts) - word_counts)[rows] + starts
            ].view(np.int64),
            "is_open": regions.field("is_open").take(region_idx),
        }


def _find_uncovered_near_duplicates(
    texts: DataFrame,
    crowded: DataFrame,
    covered_spans: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Find passages with a hot min-hash that are not contained in ``covered_spans``, each with its earliest source."""
    variants = _find_hot_variants(texts, crowded, covered_spans, search)
    variants = materialize(
        variants.withColumns(
            {"variant": monotonically_increasing_id(), "size": length("text")}
        )
    )
    members = lookup_join(
        materialize(_block_members(variants, search)), variants, "variant", "inner"
    )
    members = repartition_for_explode(members, "block").sortWithinPartitions(
        "block", col("probes").isNotNull()
    )
    verified = map_batches(
        members,
        partial(_verify_blocks, search),
        f"{_REGIONS_SCHEMA}, similarity double",
    )
    earliest = verified.groupBy(*_SPAN_COLUMNS).agg(
        F.min(struct(*_SOURCE_SPAN_COLUMNS, "similarity")).alias("source")
    )
    return earliest.select(*_SPAN_COLUMNS, "source.*")


def _find_hot_variants(
    texts: DataFrame,
    crowded: DataFrame,
    covered_spans: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Return the regions spanned by hot windows, dropping exact duplicates in later documents."""
    start = col("first").cast("bigint")
    end = col("last").cast("bigint") + search.shingle_words
    spans = _merge_covered_spans(crowded.withColumns({"start": start, "end": end}))
    regions = _extract_regions(texts, spans.select("doc_id", inline("_passages")))
    regions = materialize(regions.withColumn("content", xxhash64("text")))
    earliest = regions.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    # Join the covered spans to the narrow side first, so the texts are shuffled only once.
    variants = lookup_join(
        regions,
        lookup_join(earliest, covered_spans, "doc_id"),
        ["content", "doc_id"],
        "inner",
    )
    return variants.select(*_SPAN_COLUMNS, "text", "_passages")


def _block_members(variants: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Assign each candidate source ``variant`` to one ``block``, and add a row with ``probes`` per block a variant queries.

    Sources are clustered by their most frequent shingle, and each cluster is hashed into blocks based on its text size.
    """
    shared_shingles = materialize(_find_shared_shingles(variants, search))
    known_shingles = (
        shared_shingles.filter("is_later")
        .groupBy("variant")
        .agg(collect_list(struct("shingle", "holders")).alias("known"))
    )
    queries = lookup_join(
        variants.filter(~_is_covered()), known_shingles, "variant", "inner"
    )
    probes = materialize(
        map_batches(
            queries, partial(_select_probes, search), "variant long, shingle long"
        )
    )
    sources = lookup_join(
        shared_shingles, probes.select("shingle").distinct(), "shingle", "left_semi"
    ).groupBy("variant")
    cluster_key = max_by("shingle", struct("holders", "shingle")).alias("family")
    sources = sources.agg(cluster_key, collect_list("shingle").alias("shingles"))
    sources = materialize(
        lookup_join(sources, variants.select("variant", "size"), "variant", "inner")
    )
    block_counts = sources.groupBy("family").agg(
        ceil(F.sum("size") / _TEXT_BYTES_PER_BLOCK).alias("blocks")
    )
    block_id = xxhash64("family", pmod(xxhash64("variant"), "blocks"))
    sources = lookup_join(sources, block_counts, "family", "inner").withColumn(
        "block", block_id
    )
    block_shingles = sources.select(
        "block", explode("shingles").alias("shingle")
    ).distinct()
    block_probes = lookup_join(
        repartition_for_explode(probes, "shingle"), block_shingles, "shingle", "inner"
    ).groupBy("variant", "block")
    return union_by_name(
        [
            sources.select("variant", "block"),
            block_probes.agg(collect_list("shingle").alias("probes")),
        ]
    )


def _find_shared_shingles(
    variants: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return each variant's shingles that occur in multiple documents. ``is_later`` marks all but the earliest document.

    Most shingles are unique, so they are shuffled as packed records per hash bucket instead of as individual rows.
    """
    pack_fn = partial(
        _pack_shingles, parcels.get_bucket_count(variants.sparkSession), search
    )
    bucketed = parcels.repartition_by_bucket(
        map_batches(
            variants.select("variant", "doc_id", "text"), pack_fn, parcels.SCHEMA
        )
    )
    return map_batches(
        bucketed,
        _count_shingle_frequencies,
        "variant long, shingle long, holders long, is_later boolean",
    )


def _pack_shingles(
    ranges: int, search: PassageSearchConfig, batches: Batches
) -> Iterator[Columns]:
    for batch in arrays.rebatch_by_text_size(batches, 4 * _TEXT_BYTES_PER_CHUNK):
        hashes, word_counts = compute_shingle_hashes(
            batch["text"].to_pylist(), search.shingle_words
        )
        row_idx, positions = arrays.expand_group_indices(word_counts)
        idx = np.flatnonzero(positions <= word_counts[row_idx] - search.shingle_words)
        idx = idx[np.argsort(hashes[idx].view(np.int64) ^ row_idx[idx])]
        idx = idx[arrays.run_starts(hashes[idx], row_idx[idx])]
        columns = {
            name: batch[name].to_numpy()[row_idx[idx]] for name in ("variant", "doc_id")
        }
        columns["shingle"] = hashes[idx].view(np.int64)
        yield parcels.pack(
            parcels.to_structured_array(columns, _SHINGLE_DTYPE),
            columns["shingle"],
            ranges,
        )


def _count_shingle_frequencies(batches: Batches) -> Iterator[Columns]:
    for records in parcels.iter_buckets(batches, _SHINGLE_DTYPE):
        shingles, variants, doc_ids = (
            records[name].copy() for name in _SHINGLE_DTYPE.names
        )
        order = np.argsort(shingles)
        group_starts = arrays.run_starts(shingles[order])
        doc_ids = doc_ids[order]
        frequencies = np.diff(group_starts, append=len(order))
        min_doc_ids = np.minimum.reduceat(doc_ids, group_starts)
        shared_groups = np.flatnonzero(
            np.maximum.reduceat(doc_ids, group_starts) > min_doc_ids
        )
        group_idx, offsets = arrays.expand_group_indices(frequencies[shared_groups])
        group_idx = shared_groups[group_idx]
        idx = group_starts[group_idx] + offsets
        yield {
            "variant": variants[order[idx]],
            "shingle": shingles[order[idx]],
            "holders": frequencies[group_idx],
            "is_later": doc_ids[idx] > min_doc_ids[group_idx],
        }


def _select_probes(search: PassageSearchConfig, batches: Batches) -> Iterator[Columns]:
    """Select each variant's probe shingles. ``known`` lists its shingles that also occur in an earlier document."""
    for batch in arrays.rebatch_by_text_size(batches, _TEXT_BYTES_PER_CHUNK):
        split_points = np.cumsum(batch["known"].value_lengths().to_numpy())[:-1]
        known_fields = (
            np.split(field.to_numpy(), split_points)
            for field in batch["known"].flatten().flatten()
        )
        probes = []
        for variant, known_shingles, counts in zip(
            _read_variants(batch, search), *known_fields
        ):
            order = np.argsort(known_shingles)
            idx = order[
                np.searchsorted(known_shingles, variant.shingles, sorter=order)
                % len(known_shingles)
            ]
            frequencies = np.where(
                known_shingles[idx] == variant.shingles, counts[idx], 0
            )
            probes.append(
                select_probe_shingles(
                    variant.shingles,
                    frequencies,
                    variant.is_open,
                    search.min_shingles,
                    search.min_similarity,
                )
            )
        row_idx, _ = arrays.expand_group_indices(
            np.array([len(variant_probes) for variant_probes in probes])
        )
        yield {
            "variant": batch["variant"].take(row_idx),
            "shingle": np.concatenate(probes),
        }


class _Variant(NamedTuple):
    """The shingles of a region beginning at word offset ``start``. ``is_open`` flags shingles with an uncovered word."""

    doc_id: int
    start: int
    shingles: np.ndarray
    is_open: np.ndarray


def _read_variants(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> Iterator[_Variant]:
    rows = zip(*(batch[name].to_pylist() for name in ("doc_id", "start", "_passages")))
    for hashes, (doc_id, start, covered_spans) in zip(
        _shingles_by_text(batch["text"], search), rows
    ):
        is_uncovered = np.ones(len(hashes), bool)
        for span in covered_spans or ():
            is_uncovered[
                max(span["start"] - start, 0) : max(
                    span["end"] - start - search.shingle_words + 1, 0
                )
            ] = False
        yield _Variant(doc_id, start, hashes.view(np.int64), is_uncovered)


def _verify_blocks(search: PassageSearchConfig, batches: Batches) -> Iterator[Columns]:
    """Verify each block's streamed probe rows against its sources, which must come first and are kept in memory."""
    members = (
        member
        for batch in arrays.rebatch_by_text_size(batches, _TEXT_BYTES_PER_CHUNK)
        for member in zip(
            batch["block"].to_pylist(), batch["probes"], _read_variants(batch, search)
        )
    )
    for (_, is_probe_side), group in groupby(
        members, lambda member: (member[0], member[1].is_valid)
    ):
        if not is_probe_side:
            doc_ids, starts, shingles, _ = zip(*(variant for _, _, variant in group))
            block = SourceBlock(shingles, search.min_shingles, search.min_similarity)
            doc_ids = np.array(doc_ids)
            starts = np.array(starts)
            continue
        for _, probes, variant in group:
            sources = np.flatnonzero(
                block.holders_of(probes.values.to_numpy()) & (doc_ids < variant.doc_id)
            )
            if len(sources) and (
                span_batches := list(
                    block.similar_stretches(variant.shingles, variant.is_open, sources)
                )
            ):
                yield _find_earliest_sources(
                    variant,
                    MatchedSpans(*map(np.concatenate, zip(*span_batches))),
                    doc_ids,
                    starts,
                    search,
                )


def _find_earliest_sources(
    variant: _Variant,
    spans: MatchedSpans,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    search: PassageSearchConfig,
) -> Columns:
    """Return each distinct passage of a variant with its earliest source in a block whose regions begin at ``starts``."""
    variant_doc_ids = np.full(len(spans.first), variant.doc_id)
    columns = _spans_to_passages(
        spans,
        variant_doc_ids,
        variant.start,
        doc_ids[spans.source],
        starts[spans.source],
        search,
    )
    order = np.lexsort(list(columns.values())[::-1])
    earliest_idx = order[arrays.run_starts(spans.first[order], spans.last[order])]
    return {name: values[earliest_idx] for name, values in columns.items()}


def _shingles_by_text(
    texts: pa.Array, search: PassageSearchConfig
) -> Iterator[np.ndarray]:
    hashes, word_counts = compute_shingle_hashes(
        texts.to_pylist(), search.shingle_words
    )
    starts = np.cumsum(word_counts) - word_counts
    ends = starts + np.maximum(word_counts - search.shingle_words + 1, 0)
    return (hashes[start:end] for start, end in zip(starts.tolist(), ends.tolist()))


def compute_shingle_hashes(
    texts: Sequence[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the shingle starting at each word of the concatenated texts, and each text's word count."""
    words = Words(texts)
    return arrays.sliding_hash(words.hashes(), shingle_words), words.counts


def _generate_windows(
    search: PassageSearchConfig, batches: Batches
) -> Iterator[Columns]:
    for batch in arrays.rebatch_by_text_size(batches, _TEXT_BYTES_PER_CHUNK):
        shingles, word_counts = compute_shingle_hashes(
            batch["text"].to_pylist(), search.shingle_words
        )
        row_idx, positions = arrays.expand_group_indices(word_counts)
        is_valid_shingle = (positions <= word_counts[row_idx] - search.shingle_words)[
            : len(shingles)
        ]
        for function_idx, salt in enumerate(
            arrays.mix64(np.arange(search.hashes, dtype=np.uint64))
        ):
            hashes = arrays.mix64(shingles ^ salt)
            windows = find_compact_windows(
                hashes, is_valid_shingle, search.min_shingles
            )
            yield {name: positions[idx] for name, idx in windows._asdict().items()} | {
                "doc_id": batch["doc_id"].to_numpy()[row_idx[windows.centre]],
                "min_hash": hashes[windows.centre].view(np.int64),
                "shortest": windows.count_shortest(search.min_shingles),
                "functions": 1 << function_idx,
                "crowded": False,
            }


def _chain_matches(search: PassageSearchConfig, batches: Batches) -> Iterator[Columns]:
    """Chain nearby matches that meet ``min_matches`` and lie on similar diagonals, then pad each chain into a region."""
    margin = 2 * search.min_shingles
    for matches in arrays.rebatch_by_group(batches, "doc_id"):
        sort_keys = [
            matches[name].to_numpy()
            for name in (*_DOC_PAIR_KEY, "centre", "source_centre")
        ]
        matches = matches.take(np.lexsort(sort_keys[::-1]))
        candidates = matches.filter(
            _count_matching_hash_functions(matches, search.min_shingles, margin)
            >= search.min_matches
        )
        if not candidates.num_rows:
            continue
        doc_ids, source_doc_ids, centre, source_centre = (
            candidates[name].to_numpy()
            for name in (*_DOC_PAIR_KEY, "centre", "source_centre")
        )
        is_chain_break = (np.diff(centre) > 2 * margin) | (
            np.abs(np.diff(centre - source_centre)) > search.min_shingles
        )
        chain_starts = arrays.run_starts(
            doc_ids, source_doc_ids, np.cumsum(np.append(False, is_chain_break))
        )
        spans = [
            (
                ids[chain_starts],
                np.maximum(np.minimum.reduceat(centres, chain_starts) - margin, 0),
                np.maximum.reduceat(centres, chain_starts)
                + margin
                + search.shingle_words,
            )
            for ids, centres in ((doc_ids, centre), (source_doc_ids, source_centre))
        ]
        yield dict(zip(_SPAN_COLUMNS + _SOURCE_SPAN_COLUMNS, spans[0] + spans[1]))


def _count_matching_hash_functions(
    matches: pa.RecordBatch, min_width: int, max_distance: int
) -> np.ndarray:
    """For each match, count the hash functions that have an overlapping match in both documents."""
    windows = Windows(*(matches[name].to_numpy() for name in Windows._fields))
    source_windows = Windows(
        *(matches[f"source_{name}"].to_numpy() for name in Windows._fields)
    )
    doc_ids, source_doc_ids = (matches[name].to_numpy() for name in _DOC_PAIR_KEY)
    function_masks = matches["functions"].to_numpy()
    combined_masks = function_masks.copy()
    left = np.arange(len(function_masks) - 1)
    right = left + 1
    while len(left):
        is_same_pair = (doc_ids[left] == doc_ids[right]) & (
            source_doc_ids[left] == source_doc_ids[right]
        )
        is_near = is_same_pair & (
            windows.centre[right] - windows.centre[left] <= max_distance
        )
        overlaps = is_near & np.logical_and(
            *(
                side.share_a_subsequence(left, right, min_width)
                for side in (windows, source_windows)
            )
        )
        combined_masks[left[overlaps]] |= function_masks[right[overlaps]]
        combined_masks[right[overlaps]] |= function_masks[left[overlaps]]
        is_active = is_near & (right + 1 < len(function_masks))
        left, right = left[is_active], right[is_active] + 1
    return np.bitwise_count(combined_masks)


def _with_regions(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each text referenced by ``spans``, with the other span columns collected into distinct ``regions``."""
    region = struct(*spans.drop("doc_id").columns)
    regions_by_doc = spans.groupBy("doc_id").agg(collect_set(region).alias("regions"))
    return (
        lookup_join(texts, regions_by_doc, "doc_id", "inner")
        .select("doc_id", "regions", text_bytes())
        .distinct()
    )


def _extract_regions(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each distinct region with its text. Each document is tokenized once, regardless of its region count."""
    return map_batches(
        _with_regions(texts, spans),
        _extract_region_texts,
        "doc_id long, start long, end long, text binary",
    )


def _extract_region_texts(batches: Batches) -> Iterator[Columns]:
    for batch in arrays.rebatch_by_text_size(batches, _TEXT_BYTES_PER_CHUNK):
        words = Words(batch["text"].to_pylist())
        regions = batch["regions"].flatten()
        row_idx, _ = arrays.expand_group_indices(
            batch["regions"].value_lengths().to_numpy()
        )
        spans = np.array(
            [
                row_idx,
                regions.field("start").to_numpy(),
                regions.field("end").to_numpy(),
            ]
        )
        spans = spans[:, spans[1] < words.counts[row_idx]]
        for chunk in arrays.chunk_slices(spans[2] - spans[1], _TEXT_BYTES_PER_CHUNK):
            rows, starts, ends = spans[:, chunk]
            excerpts = words.excerpts(rows, starts, ends)
            yield {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts,
                "end": ends,
                "text": excerpts,
            }


def _verify_candidate_pairs(
    search: PassageSearchConfig, batches: Batches
) -> Iterator[Columns]:
    for batch in arrays.rebatch_by_text_size(batches, _TEXT_BYTES_PER_CHUNK):
        shingles_by_side = (
            list(_shingles_by_text(batch[name], search))
            for name in ("text", "source_text")
        )
        if span_batches := list(
            find_paired_spans(
                *shingles_by_side, search.min_shingles, search.min_similarity
            )
        ):
            spans = MatchedSpans(*map(np.concatenate, zip(*span_batches)))
            regions = (
                batch[name].to_numpy()[spans.source]
                for name in (*_SPAN_COLUMNS[:2], *_SOURCE_SPAN_COLUMNS[:2])
            )
            yield _spans_to_passages(spans, *regions, search)


def _spans_to_passages(
    spans: MatchedSpans,
    doc_ids: np.ndarray,
    starts: np.ndarray | int,
    source_doc_ids: np.ndarray,
    source_starts: np.ndarray,
    search: PassageSearchConfig,
) -> Columns:
    """Convert region-relative spans to document word offsets, given the start offset of each region."""
    return {
        "doc_id": doc_ids,
        "start": starts + spans.first,
        "end": starts + spans.last + search.shingle_words,
        "source_doc_id": source_doc_ids,
        "source_start": source_starts + spans.source_first,
        "source_end": source_starts + spans.source_last + search.shingle_words,
        "similarity": spans.similarity,
    }


def similar_stretches(
    query: np.ndarray, source: np.ndarray, search: PassageSearchConfig
) -> Iterator[tuple[tuple[int, int], tuple[int, int], float]]:
    """Yield the word ranges and Jaccard similarity of the near-duplicate spans in two shingle sequences.

    An alignment below the similarity threshold is split at its widest gap, and both parts are checked again.
    """
    vocabulary, codes = np.unique(np.concatenate([query, source]), return_inverse=True)
    query, source = codes[: len(query)], codes[len(query) :]
    pending = [align(query, source, search.min_shingles)]
    while pending:
        query_positions, source_positions = alignment = pending.pop()
        if (
            not len(query_positions)
            or query_positions[-1] - query_positions[0] + 1 < search.min_shingles
        ):
            continue
        ranges = (int(query_positions[0]), int(query_positions[-1])), (
            int(source_positions.min()),
            int(source_positions.max()),
        )
        shingle_masks = np.zeros((2, len(vocabulary)), bool)
        for mask, shingles, (first, last) in zip(
            shingle_masks, (query, source), ranges
        ):
            mask[shingles[first : last + 1]] = True
        similarity = np.count_nonzero(
            shingle_masks[0] & shingle_masks[1]
        ) / np.count_nonzero(shingle_masks[0] | shingle_masks[1])
        if (
            similarity >= search.min_similarity
            and ranges[1][1] - ranges[1][0] + 1 >= search.min_shingles
        ):
            yield *(
                (first, last + search.shingle_words) for first, last in ranges
            ), similarity
        else:
            gaps = np.abs(np.diff(alignment)).max(axis=0)
            widest_gaps = np.flatnonzero(gaps == gaps.max())
            split_idx = widest_gaps[len(widest_gaps) // 2] + 1
            pending += [alignment[:, :split_idx], alignment[:, split_idx:]]
