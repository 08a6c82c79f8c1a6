"""Column expressions for document text, shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_KEY = ("_id_hash", "_text_hash")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, aliased to ``text``."""
    return text_or_empty().cast("binary").alias("text")


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), body)[0]


def merge_spans(spans: Column) -> Column:
    """Sort and merge overlapping or adjacent spans, given as structs of ``start`` and exclusive ``end``."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, idx: coalesce(start > get(ends, idx - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, idx: coalesce(end < get(starts, idx + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, _span)

    return let(
        struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        ),
        merge,
    )


def gaps_between(spans: Column, size: Column) -> Column:
    """Return the possibly empty gaps in ``[0, size)`` around ``spans``, which must be merged as by ``merge_spans``."""
    return zip_with(
        concat(array(lit(0)), spans["end"]), concat(spans["start"], array(size)), _span
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def extract_word_spans(text: Column, spans: Column) -> Column:
    """Concatenate the words in the given zero-based spans, preserving each word's trailing whitespace."""

    def concat_spans(tokens: Column) -> Column:
        def slice_span(span: Column) -> Column:
            count = greatest(span["end"] - span["start"], lit(0))
            return F.slice(tokens, (span["start"] + 1).cast("int"), count.cast("int"))

        return concat_ws("", flatten(transform(spans, slice_span)))

    return let(
        regexp_extract_all(text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0),
        concat_spans,
    )


def with_row_key(docs: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Add ``ROW_KEY``, a join key for matching results to input rows even when ids are null or duplicated.

    Rows share a key only if they have the same ``doc_id``, text and ``extra_key_cols`` values.
    """
    return docs.withColumns(
        dict(
            zip(
                ROW_KEY,
                (xxhash64("doc_id", *extra_key_cols), xxhash64(text_or_empty())),
            )
        )
    )
