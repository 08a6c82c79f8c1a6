"""Tests for CSV ingestion, CSV export and list explosion. All malformed records here are synthetic."""

import random
from datetime import datetime
from pathlib import Path

import pytest

from shelflift.errors import InvalidInputError, ConfigurationError, TableWriteError
from shelflift.ingest.csv_loads import (
    REJECTED_SALE_RECORDS,
    export_table,
    load_dimensions,
    load_sales,
)
from shelflift.ingest.lists import (
    RAGGED_CAMPAIGN_SHEETS,
    budget_list_split,
    load_campaign_sheets,
)
from shelflift.session import temporary_setting
from shelflift.sources.csv_files import export_csv, read_csv
from shelflift.sources.raw import Sources
from shelflift.sources.schemas import DIMENSIONS, PRODUCTS, SALES
from shelflift.sources.warehouse import Warehouse
from tests.support.compare import assert_matches_sql_definition, assert_same_rows
from tests.support.tables import (
    list_data_files,
    day,
    entry,
    create_dataframe,
    planned,
    values,
    write_rows,
)
from tests.support.writes import watched_writes

GOOD_RECORDS = [
    "2025-03-01,,1,1,1,2,instore ,2025-03-02 01:00:00",
    '2025-03-01,7,2,1,1,3,"",2025-03-02T01:00:00.5',
]
BAD_RECORDS = [
    "2025-03-01,7,3,1,1,n/a,online,2025-03-02 01:00:00",
    "2025-03-02,7,4,1,1,1,online",
    "2025-03-02,7,5,1,1,1,online,2025-03-03 01:00:00,surplus",
    "yesterday,7,6,1,1,1,online,2025-03-02 01:00:00",
]
RECORD_WITHOUT_ORDER_ID = "2025-03-02,7,,1,1,1,online,2025-03-03 01:00:00"


def _write_csv(
    path: Path, columns: list[str], records: list[str], line_sep: str = "\n"
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes((line_sep.join([",".join(columns), *records]) + line_sep).encode())
    return str(path.parent)


def test_csv_round_trip_preserves_strings_doubles_and_timestamps(spark, tmp_path):
    rng = random.Random(4)
    tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "0",
        "a",
        "é",
        "🛒",
        "null",
        "\\N",
        "\ufeff",
    ]

    def random_string():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(tokens, k=rng.randint(0, 5)))
        )

    timestamp = datetime(2025, 3, 30, 2, 30, 0, 999999)
    rows = [
        (
            random_string(),
            rng.random() * 10 ** rng.randint(-20, 20),
            timestamp,
            random_string(),
        )
        for _ in range(3000)
    ]
    source_df = create_dataframe(
        spark,
        "first string, number double, at timestamp_ntz, last string",
        [*rows, (None,) * 4],
    )
    export_csv(source_df, str(tmp_path / "export"))
    reloaded_df = read_csv(spark, str(tmp_path / "export"), source_df.schema)
    assert sorted(map(repr, reloaded_df.collect())) == sorted(
        map(repr, source_df.collect())
    )


def test_export_overwrites_previous_export_but_not_unrelated_files(
    spark, odd_dir, small_dir, tmp_path
):
    target = tmp_path / "export"
    for source_dir in (small_dir, odd_dir):
        assert_matches_sql_definition(
            export_table(spark, source_dir, target_dir=str(target)),
            "exported_customers",
            source_dir,
        )
    assert all(
        path.read_text().startswith("customer_id,home_address,")
        for path in target.glob("*.csv")
    )
    (target / "notes.txt").write_text("keep me")
    with pytest.raises(ConfigurationError, match="notes.txt"):
        export_table(spark, odd_dir, target_dir=str(target))
    assert (target / "notes.txt").exists()


@pytest.mark.parametrize("text", ["online", "two\nlines"])
def test_malformed_sales_are_quarantined_with_raw_record(
    spark, tmp_path, warehouse_dir, text
):
    quoted_record = GOOD_RECORDS[0].replace("instore ", f'"{text}"')
    _write_csv(
        tmp_path / "in" / "a 100%.csv",
        SALES.columns,
        [quoted_record, *BAD_RECORDS, RECORD_WITHOUT_ORDER_ID],
    )
    input_dir = _write_csv(
        tmp_path / "in" / "b.csv", SALES.columns, GOOD_RECORDS, "\r\n"
    )
    for _ in range(2):
        summary_df = load_sales(spark, input_dir, warehouse_dir=warehouse_dir)
        assert values(summary_df) == [
            (None, 0, 1, 0, 0),
            (day(1), 3, 1, 7, 2),
            (day(2), 0, 3, 0, 0),
        ]
    assert values(Sources(spark, warehouse_dir).sales, "purchase_type") == [
        ("",),
        ("instore ",),
        (text,),
    ]
    rejected_records = [
        row.raw_record
        for row in Warehouse(spark, warehouse_dir)
        .table(REJECTED_SALE_RECORDS)
        .read()
        .collect()
    ]
    assert len(rejected_records) == 5
    assert set(BAD_RECORDS) <= set(rejected_records)


def test_quarantine_write_does_not_scan_valid_records(spark, tmp_path):
    input_dir = _write_csv(
        tmp_path / "in" / "sales.csv",
        SALES.columns,
        [*GOOD_RECORDS * 50, *BAD_RECORDS * 2],
    )
    with watched_writes(REJECTED_SALE_RECORDS.name) as writes:
        summary_df = load_sales(spark, input_dir)
    assert values(summary_df) == [
        (None, 0, 2, 0, 0),
        (day(1), 100, 2, 250, 50),
        (day(2), 0, 4, 0, 0),
    ]
    with temporary_setting(spark, "spark.sql.adaptive.enabled", "false"):
        rejected_df = writes[0].rows.select("*")
        rejected_df.collect()
    scan = rejected_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 8


def test_reload_without_valid_or_rejected_records_reports_no_stale_rows(
    spark, tmp_path, warehouse_dir
):
    loads = [
        ([RECORD_WITHOUT_ORDER_ID] * 2, [(day(2), 0, 2, 0, 0)]),
        (GOOD_RECORDS, [(day(1), 2, 0, 5, 1)]),
        ([], []),
    ]
    with temporary_setting(
        spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"
    ):
        for records, expected_summary in loads:
            input_dir = _write_csv(
                tmp_path / "in" / "sales.csv", SALES.columns, records
            )
            assert (
                values(
                    load_sales(
                        spark,
                        input_dir,
                        warehouse_dir=warehouse_dir,
                        delivery="night-1",
                    )
                )
                == expected_summary
            )


def test_new_delivery_appends_and_redelivery_overwrites_its_own_rows(
    spark, tmp_path, warehouse_dir
):
    for delivery_id, records in (
        ("monday", GOOD_RECORDS),
        ("friday", GOOD_RECORDS[:1] * 5),
        ("friday", GOOD_RECORDS[:1]),
    ):
        input_dir = _write_csv(
            tmp_path / delivery_id / "sales.csv", SALES.columns, records
        )
        summary_df = load_sales(
            spark, input_dir, warehouse_dir=warehouse_dir, delivery=delivery_id
        )
    assert values(summary_df) == [(day(1), 1, 0, 2, 1)]
    assert values(Sources(spark, warehouse_dir).sales, "order_id") == [(1,), (1,), (2,)]


def test_reusing_landing_directory_does_not_lose_or_duplicate_rows(
    spark, tmp_path, warehouse_dir
):
    for name, records in (
        ("sales", GOOD_RECORDS[:1] * 5),
        ("sales", GOOD_RECORDS[1:]),
        ("more", GOOD_RECORDS[1:]),
    ):
        landing_dir = _write_csv(
            tmp_path / "landing" / f"{name}.csv", SALES.columns, records
        )
        load_sales(spark, landing_dir, warehouse_dir=warehouse_dir)
    assert values(Sources(spark, warehouse_dir).sales.groupBy("order_id").count()) == [
        (1, 5),
        (2, 2),
    ]


def test_sale_date_correction_leaves_no_stale_rows(spark, tmp_path, warehouse_dir):
    for record in (
        GOOD_RECORDS[0],
        GOOD_RECORDS[0].replace("2025-03-01", "2025-02-28"),
    ):
        input_dir = _write_csv(tmp_path / "in" / "sales.csv", SALES.columns, [record])
        load_sales(spark, input_dir, warehouse_dir=warehouse_dir, delivery="night-1")
    assert values(Sources(spark, warehouse_dir).sales, "sale_date") == [(day(0),)]


def test_large_file_is_split_across_tasks(spark, tmp_path, warehouse_dir):
    input_dir = _write_csv(
        tmp_path / "in" / "sales.csv", SALES.columns, GOOD_RECORDS * 500
    )
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "16k"):
        assert values(load_sales(spark, input_dir, warehouse_dir=warehouse_dir)) == [
            (day(1), 1000, 0, 2500, 500)
        ]
    assert len(list_data_files(f"{warehouse_dir}/staging/parsed_sale_records")) > 1


def test_header_mismatch_fails_instead_of_loading_by_position(
    spark, tmp_path, warehouse_dir
):
    input_dir = _write_csv(
        tmp_path / "in" / "a.csv", sorted(SALES.columns), GOOD_RECORDS
    )
    with pytest.raises(TableWriteError, match="header does not conform"):
        load_sales(spark, input_dir, warehouse_dir=warehouse_dir)
    assert not list_data_files(warehouse_dir)


@pytest.fixture(scope="module")
def loaded_dimensions(spark, odd_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("delivery")
    output_dir = str(tmp_path_factory.mktemp("dimensions"))
    for spec in DIMENSIONS:
        export_csv(Sources(spark, odd_dir).read(spec), str(input_dir / spec.name))
    return output_dir, load_dimensions(spark, str(input_dir), warehouse_dir=output_dir)


def test_dimensions_are_loaded_without_loss_and_profiled(
    spark, odd_dir, loaded_dimensions
):
    output_dir, profile_df = loaded_dimensions
    for spec in DIMENSIONS:
        assert_same_rows(
            Sources(spark, output_dir).read(spec), Sources(spark, odd_dir).read(spec)
        )
    addresses = [
        row.home_address for row in Sources(spark, odd_dir).customers.collect()
    ]
    non_null_addresses = [address for address in addresses if address is not None]
    assert values(profile_df.filter("column_name = 'home_address'")) == [
        (
            "dim_customer",
            "home_address",
            len(addresses),
            addresses.count(None),
            len(set(non_null_addresses)),
            len("".join(non_null_addresses)),
        )
    ]


@pytest.mark.parametrize(
    "records",
    [["1,Tea,cheap,,,2.5,007"], [",Tea,1.0,,,2.5,007"], ["1,Tea,1.0,,,2.5,007"] * 2],
)
def test_invalid_dimension_file_leaves_all_tables_unchanged(
    spark, tmp_path, loaded_dimensions, records
):
    output_dir, _ = loaded_dimensions
    files_before = list_data_files(output_dir)
    for spec in DIMENSIONS:
        _write_csv(
            tmp_path / spec.name / "all.csv",
            spec.columns,
            records if spec is PRODUCTS else [],
        )
    with pytest.raises(InvalidInputError, match="dim_product"):
        load_dimensions(spark, str(tmp_path), warehouse_dir=output_dir)
    assert list_data_files(output_dir) == files_before


def test_campaign_sheets_with_mismatched_list_lengths_are_quarantined_not_padded(
    spark, tmp_path, warehouse_dir
):
    list_pairs = [
        ([1, 2], [0.1, None]),
        ([3, 4], [0.1]),
        ([5], None),
        (None, None),
        ([], []),
    ]
    sheets = [
        planned(1, 1, 2, sheet=n, product_ids=ids, discounts=discounts)
        for n, (ids, discounts) in enumerate(list_pairs)
    ]
    write_rows(RAGGED_CAMPAIGN_SHEETS, sheets, tmp_path / "sheets" / "all.parquet")
    plan_df = load_campaign_sheets(
        spark,
        str(tmp_path / "sheets"),
        target_dir=str(tmp_path / "plan"),
        warehouse_dir=warehouse_dir,
    )
    assert values(
        plan_df,
        "campaign_name",
        "position",
        "product_id",
        "discount",
        "product_list_len",
    ) == [
        ("Campaign 1", 0, 1, 0.1, 2),
        ("Campaign 1", 1, 2, None, 2),
    ]
    assert values(
        Warehouse(spark, warehouse_dir).table(RAGGED_CAMPAIGN_SHEETS).read(), "sheet"
    ) == [(1,), (2,)]


def test_budget_list_split_overwrites_only_dates_in_input(
    spark, make_sources, warehouse_dir
):
    for budget_log in (
        [entry(1, 5, [1, 1, None]), entry(2, 6, [2])],
        [entry(2, 7, [])],
    ):
        detail_df = budget_list_split(
            spark, make_sources(budget_log=budget_log), warehouse_dir=warehouse_dir
        )
    assert values(detail_df, "spent", "product_id") == [
        (5, None),
        (5, 1),
        (5, 1),
        (7, None),
    ]
