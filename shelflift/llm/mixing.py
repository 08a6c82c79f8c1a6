"""Mix sources to target weights, in fixed-size word blocks apportioned by the Sainte-Laguë method.

A source's documents are concatenated in a seeded order, once per allowed pass, and this stream is split into blocks.
Highest-quotient apportionment gives every source a whole number of blocks in every shard, so each shard has the
composition of the whole mix. A source fills its quota with full passes first, and samples the remainder from the next
pass using a seeded permutation of its blocks. One block per source may be short, so the target word count is met
exactly for any block size. Only sizes are shuffled, and only one total per source is collected to the driver.
"""

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from shelflift.errors import InvalidInputError
from shelflift.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from shelflift.llm.runtime import materialize
from shelflift.llm.text import (
    ROW_KEY,
    extract_word_spans,
    text_or_empty,
    with_row_key,
    word_count,
)
from shelflift.operators.joins import broadcast_if_small, lookup_join
from shelflift.session import shuffle_partitions, create_local_dataframe

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_MAX_BLOCK_WORDS = 1 << 16
_BLOCKS_IN_SMALLEST_TARGET = 256
_MAX_BLOCKS_IN_MEAN_TARGET = 4096

_PERMUTATION = "struct<size: long, stride: long, shift: long>"
_PLAN = (
    "source string, source_size long, target double, block_words long, passes long, quota long, "
    f"shard_ends array<long>, certain {_PERMUTATION}, drawn {_PERMUTATION}, short_turn long, short_words long"
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mixture.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sorted sources, null last.
    Sources without a weight are excluded. The mix has ``scale`` times the words of the corpus, but uses no word more
    than ``max_passes`` times. Every source gets its target, rounded to a whole word. ``block_words`` only controls the
    granularity of sampling and shard assignment, and is derived from the targets by default.
    """

    weights: Weights
    scale: float = 1.0
    max_passes: int = 1
    shards: int = 16
    block_words: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.scale < 0
            or min(
                self.max_passes,
                self.shards,
                1 if self.block_words is None else self.block_words,
            )
            < 1
        ):
            raise InvalidInputError(
                "the scale must not be negative; passes, shards and block size must be positive"
            )


class DataMixture:
    """A deterministic sample of documents, weighted by ``source`` according to a :class:`MixConfig`.

    Null and blank texts have size 0 and are never sampled. Null is a valid source. Long texts span multiple blocks.
    Rows with null or duplicate ids count as separate documents. Tied quotients go to the source that sorts first.
    Other columns do not affect sampling, regardless of their names, and empty input produces an empty mix.
    """

    def __init__(self, docs: DataFrame, config: MixConfig) -> None:
        self._docs = with_row_key(docs, "source")
        source = col("source").cast("string")
        doc_sizes = materialize(
            self._docs.select(
                "doc_id", *ROW_KEY, source, word_count(text_or_empty()).alias("size")
            )
        )
        plan_rows = _plan(
            dict(doc_sizes.groupBy("source").sum("size").collect()), config
        )
        self._plan = create_local_dataframe(docs.sparkSession, plan_rows, _PLAN)
        plan = broadcast_if_small(
            self._plan.withColumnRenamed("source", "planned"), len(plan_rows)
        )
        with_plan = lookup_join(
            _with_word_offsets(doc_sizes, config.seed),
            plan,
            col("source").eqNullSafe(col("planned")),
        )
        self._selected = with_plan.withColumn("spans", _selected_spans())

    def quotas(self) -> DataFrame:
        """Count ``blocks`` per ``source`` and ``shard``. Each has ``block_words`` words; one per source may be short."""
        ends = col("shard_ends")
        block_counts = transform(
            ends, lambda end, shard: end - coalesce(get(ends, shard - 1), lit(0))
        )
        return self._plan.select(
            "source", posexplode(block_counts).alias("shard", "blocks"), "block_words"
        )

    def spans(self) -> DataFrame:
        """Return each sampled word span: ``doc_id``, ``source``, ``epoch`` (its pass), ``start``, ``end``, ``shard``."""
        return self._selected.select("doc_id", "source", inline("spans"))

    def amounts(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        sampled_words = _count_span_words(col("spans")).alias("taken")
        return self._selected.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row once per pass that samples it, with only the sampled words as text."""
        epochs = self._selected.select(
            "*", explode(array_distinct("spans.epoch")).alias("epoch")
        )
        spans = F.filter("spans", lambda span: span["epoch"] == col("epoch"))
        samples = epochs.select(
            *ROW_KEY,
            when(_count_span_words(spans) < col("size"), spans).alias("_parts"),
        )
        unique_docs = self._docs.drop("_parts").dropDuplicates(list(ROW_KEY))
        text = when(col("_parts").isNull(), col("text")).otherwise(
            extract_word_spans(col("text"), col("_parts"))
        )
        return (
            lookup_join(samples, unique_docs, ROW_KEY, "inner")
            .withColumn("text", text)
            .drop("_parts", *ROW_KEY)
        )


def _plan(source_sizes: Mapping[Source, int], config: MixConfig) -> list[tuple]:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    source_weights = (
        config.weights(sources) if callable(config.weights) else config.weights
    )
    if not all(0 <= weight < math.inf for weight in source_weights.values()):
        raise InvalidInputError("weights must be finite and not negative")
    weights = [Fraction(source_weights.get(source, 0)) for source in sources]
    word_caps = [
        Fraction(config.max_passes * source_sizes[source]) for source in sources
    ]
    targets = allocate_capped_shares(
        Fraction(config.scale) * sum(source_sizes.values()), weights, word_caps
    )
    block_words = config.block_words or _choose_block_size(
        [target for target in targets if target]
    )
    block_caps = [-(-round(target) // block_words) for target in targets]
    n_blocks = sum(block_caps)
    cumulative_quotas = [
        allocate_sainte_lague(n_blocks * shard // config.shards, targets, block_caps)
        for shard in range(1, config.shards + 1)
    ]
    rows = []
    for source, target, shard_ends in zip(sources, targets, zip(*cumulative_quotas)):
        size = source_sizes[source]
        target_words = round(target)
        quota = shard_ends[-1]
        full_passes = target_words // max(size, 1)
        passes = min(full_passes + 1, config.max_passes)
        full_blocks = passes * size // block_words
        n_guaranteed = (
            quota if quota > full_blocks else -(-full_passes * size // block_words)
        )
        rng = random.Random(repr((config.seed, source)))
        permutations = _sample_affine_permutation(
            n_guaranteed, rng
        ), _sample_affine_permutation(max(full_blocks - n_guaranteed, 0), rng)
        # The short block is the last one sampled, or else the last in the stream, so full passes are not truncated.
        short_rank = quota - 1
        if 0 < quota == n_guaranteed:
            short_rank = (
                short_rank * permutations[0]["stride"] + permutations[0]["shift"]
            ) % n_guaranteed
        short_block = short_rank, target_words - (quota - 1) * block_words
        rows.append(
            (
                source,
                size,
                float(target),
                block_words,
                passes,
                quota,
                list(shard_ends),
                *permutations,
                *short_block,
            )
        )
    return rows


def _choose_block_size(targets: Sequence[Fraction]) -> int:
    if not targets:
        return 1
    size = max(
        min(targets) // _BLOCKS_IN_SMALLEST_TARGET,
        sum(targets) // (len(targets) * _MAX_BLOCKS_IN_MEAN_TARGET),
    )
    return min(max(size, 1), _MAX_BLOCK_WORDS)


def _sample_affine_permutation(size: int, rng: random.Random) -> dict[str, int]:
    """Sample a permutation ``n -> (n * stride + shift) % size``, bounding the stride to avoid long overflow."""
    stride = 1
    if size > 2:
        strides = iter(lambda: rng.randrange(1, min(size, 2**62 // size)), None)
        stride = next(
            candidate for candidate in strides if math.gcd(candidate, size) == 1
        )
    return {"size": size, "stride": stride, "shift": rng.randrange(max(size, 1))}


def _with_word_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``offset``, the number of words before a document in its source's seeded order.

    Each source is bucketed by the leading bits of the sort key and summed per bucket, so no task holds a whole source.
    """
    bucket_bits = (4 * shuffle_partitions(doc_sizes.sparkSession)).bit_length()
    df = doc_sizes.withColumns(
        {"lot": xxhash64(lit(seed), *ROW_KEY), "stream": xxhash64("source")}
    )
    df = df.withColumn("lane", shiftright("lot", 64 - bucket_bits))

    def sum_preceding_words(*keys: str, order_by: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("size").over(window) - col("size")

    buckets = df.groupBy("stream", "lane").agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        "stream",
        "lane",
        sum_preceding_words("stream", order_by="lane").alias("lane_offset"),
    )
    df = df.withColumn(
        "offset", sum_preceding_words("stream", "lane", order_by="lot")
    ).join(buckets, ["stream", "lane"])
    return df.withColumn("offset", expr("offset + lane_offset"))


def _selected_spans() -> Column:
    """Return the word spans of a document that fall in selected blocks, across all passes."""
    size = col("size")
    block_words = col("block_words")

    def permute(index: Column, perm: Column) -> Column:
        return when(
            index < perm["size"],
            (index * perm["stride"] + perm["shift"]) % perm["size"],
        )

    def build_epoch_spans(epoch: Column) -> Column:
        doc_start = epoch * col("source_size") + col("offset")

        def build_span(block: Column) -> Column:
            n_guaranteed = col("certain.size")
            rank = coalesce(
                permute(block, col("certain")),
                n_guaranteed + permute(block - n_guaranteed, col("drawn")),
            )
            start = greatest(block * block_words - doc_start, lit(0))
            n_words = when(rank == col("short_turn"), col("short_words")).otherwise(
                block_words
            )
            end = least(block * block_words + n_words - doc_start, size)
            shard = F.size(F.filter("shard_ends", lambda shard_end: shard_end <= rank))
            fields = (
                epoch.alias("epoch"),
                start.alias("start"),
                end.alias("end"),
                shard.alias("shard"),
            )
            return when((rank < col("quota")) & (start < end), struct(*fields))

        block_bounds = (
            call_function("div", offset, block_words)
            for offset in (doc_start, doc_start + size - 1)
        )
        return array_compact(transform(sequence(*block_bounds), build_span))

    spans = flatten(transform(sequence(lit(0), col("passes") - 1), build_epoch_spans))
    return when(size > 0, spans).otherwise(array())


def _count_span_words(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
