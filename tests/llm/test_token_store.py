import struct
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from shelflift.llm.queries import read_table, token_parquet
from shelflift.llm.token_store import FileLayout, TokenStore
from tests.llm.corpus import documents, edge_case_documents, sorted_rows, random_text

ROWS = [
    *edge_case_documents(),
    *((i * 37 % 101, random_text(40, i), None) for i in range(101)),
]


@pytest.mark.parametrize(
    ("encoding", "recorded"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_edge_cases_round_trip_with_each_encoding(
    spark, tmp_path, word_vocabulary, plain_ids, encoding, recorded
):
    store = TokenStore(spark, str(tmp_path))
    store.write(
        documents(spark, ROWS),
        word_vocabulary,
        2,
        FileLayout(encoding, row_group_bytes=8000, page_rows=20),
    )
    stored = sorted(store.documents().collect(), key=lambda row: row.start)
    expected = [(doc_id, plain_ids(word_vocabulary, text)) for doc_id, text, _ in ROWS]
    assert sorted_rows((row.doc_id, row.ids) for row in stored) == sorted_rows(expected)
    assert [row.start for row in stored] == list(
        accumulate((len(row.ids) for row in stored[:-1]), initial=0)
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(row[0] for row in ROWS if row[0] is not None),
    ]
    footers = [
        pq.read_metadata(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))
    ]
    assert len(footers) == 2 and sum(footer.num_row_groups for footer in footers) > 2
    doc_id_chunk, *_, ids_chunk = (
        footers[0].row_group(0).column(i) for i in range(footers[0].num_columns)
    )
    assert recorded in ids_chunk.encodings
    assert doc_id_chunk.has_column_index and ids_chunk.has_offset_index


def test_store_supports_range_reads_and_pushdown_and_rejects_overwrite(
    spark, tmp_path, word_vocabulary, plain_ids
):
    rows = [(doc_id, random_text(20, doc_id), None) for doc_id in range(40)]
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, rows), word_vocabulary, 4)
    token_stream = [
        token for row in rows for token in plain_ids(word_vocabulary, row[1])
    ]
    for start, end in (
        (0, 1),
        (100, 1500),
        (len(token_stream) - 3, len(token_stream) + 9),
        (10**6, 10**7),
    ):
        range_rows = sorted(store.token_range(start, end).collect())
        assert [token for row in range_rows for token in row.ids] == token_stream[
            start:end
        ]
    token_counts_df = store.documents().filter("doc_id = 7").select("start", "n_tokens")
    plan = token_counts_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,7)" in plan and "ids#" not in plan
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, []), word_vocabulary)


def test_empty_input_writes_empty_store(spark, tmp_path, word_vocabulary):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), word_vocabulary)
    assert store.documents().collect() == store.manifest().collect() == []


def test_report_contains_offset_length_and_checksum_per_document(
    spark, small_dir, word_vocabulary, plain_ids
):
    expected, start = [], 0
    for row in sorted(read_table(spark, small_dir, "documents").collect()):
        ids = plain_ids(word_vocabulary, row.text)
        expected.append(
            (
                row.doc_id,
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert sorted(token_parquet(spark, small_dir).collect()) == expected
