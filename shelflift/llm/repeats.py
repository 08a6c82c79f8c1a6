"""Exact substring deduplication using suffix arrays over shards of the corpus.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is the half-length substring with the
smallest hash, so identical windows have the same anchor regardless of position. Consecutive windows that share an
anchor form a segment. Partitioning segments by anchor therefore puts all occurrences of a window in the same suffix
array, at a fraction of the cost of shuffling every suffix:

1. Count anchors and extract only the segments whose anchor occurs more than once.
2. Deduplicate segments and keep a copy count, so heavily duplicated text is indexed once.
3. Split the segments of skewed anchors (too many variants) into single windows, each acting as its own anchor.
4. In each task, build enhanced suffix arrays over the segments and emit their maximal repeats.
5. Reassemble repeats that span several segments by merging the parts that occur at the same locations.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    inline,
    length,
    lit,
    md5,
    min_by,
    sequence,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from shelflift.errors import InvalidInputError
from shelflift.llm import arrays
from shelflift.llm.runtime import Batches, Columns, map_batches, materialize
from shelflift.llm.suffix_array import enhanced_suffix_array, maximal_repeats
from shelflift.llm.text import (
    ROW_KEY,
    gaps_between,
    let,
    merge_spans,
    text_bytes,
    text_or_empty,
    with_row_key,
)
from shelflift.operators.joins import lookup_join, repartition_for_explode

_TEXT_BYTES_PER_CHUNK = 2 << 20
_WINDOWS_PER_CHUNK = 1 << 14
_SUFFIX_BYTES_PER_ARRAY = 4 << 20

_DOCUMENT_KEY = ("doc_id", *ROW_KEY)
_SEGMENTS_SCHEMA = (
    "anchor long, segment binary, content binary, copies long, "
    "places array<struct<doc_id: long, _id_hash: long, _text_hash: long, start: long, last_start: long>>"
)


class RepeatedSubstrings:
    """Find substrings of at least ``min_bytes`` UTF-8 bytes that occur more than once in the documents.

    Occurrences may overlap and may be in the same document, but never span documents. ``max_variants`` limits the
    number of distinct segments per anchor in a task and does not affect which bytes are removed.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Texts are never truncated.
    Duplicate rows count as repeats of each other, and ids may be null. Empty input produces empty results.
    """

    def __init__(
        self, docs: DataFrame, min_bytes: int = 200, max_variants: int = 1024
    ) -> None:
        if min_bytes < 1:
            raise InvalidInputError("a repeat must be at least one byte long")
        self._docs = with_row_key(docs)
        self._min_bytes = min_bytes
        self._segments = materialize(_find_recurring_segments(self._docs, min_bytes))
        self._found = _repeats_in_segments(self._segments, min_bytes, max_variants)

    def groups(self) -> DataFrame:
        """Return one row per occurrence of each maximal repeat: ``repeat_id``, ``length``, ``doc_id``, ``start``.

        A repeat is split only where a long substring of it has additional occurrences. That substring forms its own
        group, which overlaps the groups before and after it. Every group lists all occurrences of its substring.
        """
        locations_df = self._places().withColumn(
            "start", explode(sequence("start", "last_start", "period"))
        )
        matches_df = lookup_join(locations_df, self._found, "segment", "inner")
        parts_df = materialize(
            matches_df.selectExpr(
                "repeat_id", "length", *_DOCUMENT_KEY, "start + offset AS start"
            )
        )
        merged_df = lookup_join(
            parts_df.drop("length"),
            _merge_overlapping_groups(parts_df),
            "repeat_id",
            "inner",
        )
        return merged_df.select("repeat_id", "length", "doc_id", "start")

    def remove(self) -> DataFrame:
        """Return every input row with all occurrences of repeated substrings removed.

        ``removed_spans`` holds the merged byte ranges that were removed, and ``kept_bytes`` the remaining bytes.
        ``kept_text`` is the remaining text, excluding characters split by a span boundary. Input columns that share
        a name with an output column are overwritten.
        """
        # A segment is shorter than two windows, so all its repeats overlap.
        range_aggs = expr("min(offset) AS low"), expr("max(offset + length) AS high")
        ranges_df = lookup_join(
            self._places(),
            self._found.groupBy("segment").agg(*range_aggs),
            "segment",
            "inner",
        )
        span = struct(expr("start + low AS start"), expr("last_start + high AS end"))
        spans_df = materialize(
            ranges_df.groupBy(*ROW_KEY).agg(
                merge_spans(collect_set(span)).alias("removed_spans")
            )
        )
        annotated_df = lookup_join(
            self._docs.drop("removed_spans"), spans_df, ROW_KEY
        ).drop(*ROW_KEY)
        content = text_or_empty().cast("binary")
        return annotated_df.withColumn(
            "removed_spans", coalesce("removed_spans", array())
        ).withColumns(
            {
                "kept_bytes": let(content, _remove_byte_spans),
                "kept_text": let(content, _remove_text_spans),
            }
        )

    def _places(self) -> DataFrame:
        """Return each segment's locations. In periodic text, a segment repeats from ``start`` to ``last_start``."""
        period = (
            (length("content") - self._min_bytes + 1).cast("bigint").alias("period")
        )
        return self._segments.select("segment", period, inline("places"))


def find_segments(
    content: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, start and end offsets, and anchor for the texts concatenated in ``content``."""
    anchor_bytes = (window + 1) // 2
    changes = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    prev_anchor_pos = -1
    for offset in range(0, len(content) - window + 1, _WINDOWS_PER_CHUNK):
        hashes = arrays.sliding_hash(
            content[offset : offset + _WINDOWS_PER_CHUNK + window - 1], anchor_bytes
        )
        anchor_positions = arrays.sliding_argmin(hashes, window - anchor_bytes + 1)
        chunk_changes = np.flatnonzero(
            np.diff(anchor_positions, prepend=prev_anchor_pos - offset)
        )
        changes.append(offset + chunk_changes)
        anchors.append(hashes[anchor_positions[chunk_changes]])
        prev_anchor_pos = offset + anchor_positions[-1]
    changes = np.concatenate(changes)
    anchors = np.concatenate(anchors).view(np.int64)
    starts = np.union1d(changes, bounds[:-1][np.diff(bounds) >= window])
    text_idx = np.searchsorted(bounds, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, len(content))[1:] - 1 + window, bounds[text_idx + 1]
    )
    valid = ends - starts >= window
    return (
        text_idx[valid],
        starts[valid],
        ends[valid],
        anchors[np.searchsorted(changes, starts[valid], "right") - 1],
    )


def _find_recurring_segments(keyed_df: DataFrame, window: int) -> DataFrame:
    texts_df = keyed_df.select(col("doc_id").cast("bigint"), *ROW_KEY, text_bytes())
    anchors_df = materialize(
        map_batches(
            texts_df,
            partial(_count_anchors, window),
            "_text_hash long, anchor long, uses long",
        )
    )
    recurring_df = (
        anchors_df.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
        .select("anchor")
    )
    matched_df = lookup_join(anchors_df, recurring_df, "anchor", "left_semi")
    anchor_sets_df = materialize(
        matched_df.groupBy("_text_hash").agg(collect_set("anchor").alias("wanted"))
    )
    return map_batches(
        lookup_join(texts_df, anchor_sets_df, "_text_hash", "inner"),
        partial(_extract_segments, window),
        _SEGMENTS_SCHEMA,
    )


def _count_anchors(window: int, batches: Batches) -> Iterator[Columns]:
    for batch in arrays.rebatch_by_text_size(batches, _TEXT_BYTES_PER_CHUNK):
        text_idx, _, _, anchors = find_segments(
            *arrays.unpack_binary_array(batch["text"]), window
        )
        runs = arrays.run_starts(text_idx, anchors)
        counts = np.diff(runs, append=len(anchors))
        yield {
            "_text_hash": batch["_text_hash"].take(text_idx[runs]),
            "anchor": anchors[runs],
            "uses": counts,
        }


def _extract_segments(window: int, batches: Batches) -> Iterator[Columns]:
    for batch in arrays.rebatch_by_text_size(batches, _TEXT_BYTES_PER_CHUNK):
        content, bounds = arrays.unpack_binary_array(batch["text"])
        segments = np.stack(find_segments(content, bounds, window))
        text_idx, starts, ends, anchors = segments[
            :, np.isin(segments[3], batch["wanted"].flatten())
        ]
        raw = content.tobytes()
        substrings = pa.array(
            (raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())),
            pa.large_binary(),
        )
        variants = substrings.dictionary_encode()
        codes = variants.indices.to_numpy()
        is_contiguous = np.append(False, starts[1:] == ends[:-1] - window + 1)[
            : len(starts)
        ]
        runs = arrays.run_starts(text_idx, codes, np.cumsum(~is_contiguous))
        order = np.argsort(codes[runs], kind="stable")
        first_in_run = runs[order]
        last_in_run = np.append(runs, len(codes))[1:][order] - 1
        locations = batch.select(_DOCUMENT_KEY).take(text_idx[first_in_run])
        for name, idx in (("start", first_in_run), ("last_start", last_in_run)):
            locations = locations.append_column(
                name, pa.array(starts[idx] - bounds[text_idx[idx]])
            )
        list_offsets = arrays.run_starts(codes[first_in_run])
        yield {
            "anchor": anchors[first_in_run[list_offsets]],
            "segment": [
                xxh3_128_digest(variant) for variant in variants.dictionary.to_pylist()
            ],
            "content": variants.dictionary,
            "copies": np.bincount(codes),
            "places": pa.ListArray.from_arrays(
                np.append(list_offsets, len(first_in_run)), locations.to_struct_array()
            ),
        }


def _repeats_in_segments(
    segments_df: DataFrame, window: int, max_variants: int
) -> DataFrame:
    """Return rows of ``segment``, ``repeat_id``, ``length`` and the repeat's ``offset`` within the segment."""
    variant_counts_df = segments_df.groupBy("anchor").agg(
        count_distinct("segment").alias("variants")
    )
    skewed_df = materialize(
        variant_counts_df.filter(col("variants") > max_variants).select("anchor")
    )
    deduped_df = _deduplicate_segments(segments_df)
    if skewed_df.isEmpty():
        return _scan_for_repeats(deduped_df, window)
    offsets = explode(sequence(lit(0), length("content") - window)).alias("shift")
    windows_df = (
        repartition_for_explode(
            _deduplicate_segments(
                lookup_join(segments_df, skewed_df, "anchor", "left_semi")
            ),
            "segment",
        )
        .select(col("segment").alias("parent"), "content", "copies", offsets)
        .withColumn("content", substring("content", col("shift") + 1, window))
        .withColumns({"anchor": xxhash64("content"), "segment": unhex(md5("content"))})
    )
    window_repeats_df = lookup_join(
        windows_df,
        _scan_for_repeats(_deduplicate_segments(windows_df), window),
        "segment",
        "inner",
    )
    segment_repeats_df = _scan_for_repeats(
        lookup_join(deduped_df, skewed_df, "anchor", "left_anti"), window
    )
    return segment_repeats_df.unionByName(
        window_repeats_df.selectExpr(
            "parent AS segment", "repeat_id", "length", "shift AS offset"
        )
    )


def _deduplicate_segments(segments_df: DataFrame) -> DataFrame:
    return segments_df.groupBy("anchor", "segment", "content").agg(
        F.sum("copies").alias("copies")
    )


def _scan_for_repeats(deduped_df: DataFrame, window: int) -> DataFrame:
    sorted_df = repartition_for_explode(deduped_df, "anchor").sortWithinPartitions(
        "anchor"
    )
    return map_batches(
        sorted_df,
        partial(_scan, window),
        "segment binary, repeat_id binary, length long, offset long",
    )


def _scan(window: int, batches: Batches) -> Iterator[Columns]:
    for batch in arrays.rebatch_by_group(batches, "anchor"):
        n_windows = (
            np.diff(arrays.unpack_binary_array(batch["content"])[1]) - window + 1
        )
        bounds = np.append(arrays.run_starts(batch["anchor"].to_numpy()), len(batch))
        for chunk in arrays.chunk_slices(
            np.add.reduceat(n_windows, bounds[:-1]) * window, _SUFFIX_BYTES_PER_ARRAY
        ):
            row_slice = slice(bounds[chunk.start], bounds[chunk.stop])
            yield _build_repeat_columns(batch[row_slice], n_windows[row_slice], window)


def _build_repeat_columns(
    segments: pa.RecordBatch, n_windows: np.ndarray, window: int
) -> Columns:
    content, bounds = arrays.unpack_binary_array(segments["content"])
    _, anchor_idx, variant_counts = np.unique(
        segments["anchor"].to_numpy(), return_inverse=True, return_counts=True
    )
    # If an anchor has a single segment, it can only match its own copies, and only the full match is maximal.
    suffixes = enhanced_suffix_array(
        content, bounds, np.where(variant_counts[anchor_idx] > 1, n_windows, 1)
    )
    repeats = list(maximal_repeats(suffixes, segments["copies"].to_numpy(), window))
    lengths, start_ranks, end_ranks = np.array(repeats, np.int64).reshape(-1, 3).T
    starts = bounds[suffixes.string[start_ranks]] + suffixes.offset[start_ranks]
    ids = [
        xxh3_128_digest(content[start : start + size])
        for start, size in zip(starts.tolist(), lengths.tolist())
    ]
    repeat_idx, occurrence_idx = arrays.expand_group_indices(end_ranks - start_ranks)
    ranks = start_ranks[repeat_idx] + occurrence_idx
    return {
        "segment": segments["segment"].take(suffixes.string[ranks]),
        "repeat_id": pa.array(ids, pa.binary()).take(repeat_idx),
        "length": lengths[repeat_idx],
        "offset": suffixes.offset[ranks],
    }


def _merge_overlapping_groups(parts_df: DataFrame) -> DataFrame:
    """Merge groups that overlap identically in every occurrence, returning the first ``repeat_id`` and full ``length``.

    Such groups have the same layout, i.e. the same locations relative to their smallest start offset. They all occur
    in one document, so its length bounds the number of groups per layout.
    """
    with_origin_df = lookup_join(
        parts_df,
        parts_df.groupBy("repeat_id").agg(F.min("start").alias("origin")),
        "repeat_id",
        "inner",
    )
    location_hash = xxhash64(*ROW_KEY, expr("start - origin")).cast("decimal(20)")
    groups_df = with_origin_df.groupBy("repeat_id", "origin", "length").agg(
        F.sum(location_hash).alias("layout")
    )
    end = expr("origin + length")
    window_spec = Window.partitionBy("layout").orderBy("origin")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs_df = groups_df.withColumn("apart", col("origin") > prev_max_end).withColumn(
        "run", count_if("apart").over(window_spec)
    )
    merge_aggs = min_by("repeat_id", "origin").alias("repeat_id"), (
        F.max(end) - F.min("origin")
    ).alias("length")
    return (
        runs_df.groupBy("layout", "run").agg(*merge_aggs).select("repeat_id", "length")
    )


def _between(content: Column, start: Column, end: Column) -> Column:
    return substring(content, (start + 1).cast("int"), (end - start).cast("int"))


def _remove_byte_spans(content: Column) -> Column:
    gaps = gaps_between(col("removed_spans"), length(content))
    # Round-trip through hex because Spark can concatenate an array of strings but not an array of binaries.
    joined = unhex(
        concat_ws(
            "",
            transform(
                gaps, lambda gap: F.hex(_between(content, gap["start"], gap["end"]))
            ),
        )
    )
    return when(F.size("removed_spans") > 0, joined).otherwise(content)


def _remove_text_spans(content: Column) -> Column:
    def find_char_boundary(offset: Column, direction: int) -> Column:
        candidates = sequence(offset, offset + 3 * direction)
        boundaries = F.filter(
            candidates,
            lambda i: ~_between(content, i, i + 1).between(lit(b"\x80"), lit(b"\xbf")),
        )
        return coalesce(get(boundaries, 0), offset)

    def decode_gap(gap: Column) -> Column:
        return _between(
            content,
            find_char_boundary(gap["start"], 1),
            find_char_boundary(gap["end"], -1),
        ).cast("string")

    return concat_ws(
        "", transform(gaps_between(col("removed_spans"), length(content)), decode_gap)
    )
