"""Synthetic test documents, including the edge cases that every operator must handle."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelflift.session import create_local_dataframe

Document = tuple[int | None, str | None, str | None]

# Names that collide with the operators' output or intermediate columns.
CLASHING_NAMES = (
    "size start end offset length kept score n_words clean_text kept_text removed_spans fingerprint root node anchor "
    "position sequence_id spans epoch given carried ids shard content count _id_hash _text_hash _removed _parts a.b"
).split()

_SYLLABLES = "ka lo mi ren tor sa vel dun é ßu ño 語 it pre ob zan".split()


def random_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_documents() -> list[Document]:
    """Return rows with nulls in each column, empty, blank and long texts, special characters, duplicate rows and ids."""
    return [
        (9000, None, "web"),
        (9001, "", None),
        (9002, " \t\r\n\x0b\x0c ", "web"),
        (None, random_text(70, 9003), "web"),
        (None, None, None),
        (9004, random_text(80, 9004), None),
        (9004, random_text(80, 9004), None),
        (9005, random_text(60, 9005), "web"),
        (9005, random_text(60, 9006), "books"),
        (9007, random_text(40_000, 9007), "books"),
        (
            9008,
            "One\u00a0word \u2003 \x00 É İ Σ 😀\r\n\n  it's   e\u0301 \u0301 <|endoftext|> \x85 \x1f end ",
            "",
        ),
        (-(2**63), "x" * 3000, "web"),
        (2**63 - 1, "two words", "web"),
    ]


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    return with_clashing_columns(
        create_local_dataframe(
            spark, rows, "doc_id long, text string, source string"
        ).coalesce(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def sorted_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def reference_component_labels(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
