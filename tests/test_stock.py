"""Tests for the stock ledger (full and incremental runs) and campaign shortages against hand-calculated results."""

import pytest

from shelflift.functions.dates import DayRange
from shelflift.sources.warehouse import Warehouse
from shelflift.stock.ledger import STOCK_LEDGER, stock_on_day, stock_with_replenishment
from shelflift.stock.shortages import campaign_stock_shortage
from tests.support.tables import day, planned, product, make_sale, values

LEDGER = [
    (day(1), 1, 1, 5, 3, 0, 2, 0, 2),
    (day(2), 1, 1, 2, 6, 4, 0, 10, 10),
    (day(4), 1, 1, 10, 0, 0, 10, -30, 0),
    (day(6), 1, 1, 0, -1, 0, 1, 0, 1),
]
DIMENSION_TABLES = {
    "dim_store": [{"store_id": 1}, {"store_id": 2}],
    "dim_product": [product(1)],
}


@pytest.fixture(scope="module")
def shop(make_sources):
    """Create sources where store 1 has a stockout on day 2, a duplicate delivery and a return exceeding its stock."""
    stock_key = {"store_id": 1, "product_id": 1}
    deliveries = [(2, 10), (2, 10), (4, -30)]
    return make_sources(
        **DIMENSION_TABLES,
        stock_opening=[
            stock_key | {"stock_quantity": 5},
            stock_key | {"store_id": 2, "stock_quantity": -3},
        ],
        stock_delivery=[
            dict(stock_key, delivery_id=n, delivery_date=day(n), quantity=qty)
            for n, qty in deliveries
        ],
        dwd_sale=[
            make_sale(1, items=3),
            make_sale(2, items=6),
            make_sale(6, items=-1),
            make_sale(3, 9),
            make_sale(3, store_id=None),
        ],
        dwd_campaign=[planned(1, 2, 5), planned(1, 2, 5, 9)],
    )


def test_shortfall_is_not_backordered_and_stock_is_never_negative(spark, shop):
    assert values(stock_with_replenishment(spark, shop)) == LEDGER


def test_daily_runs_backfill_gaps_and_are_idempotent(spark, shop, warehouse_dir):
    for day_number in (2, 3, 6, 6):
        ledger_df = stock_with_replenishment(
            spark,
            shop,
            days=DayRange.single(day(day_number)),
            warehouse_dir=warehouse_dir,
        )
        assert values(ledger_df) == [row for row in LEDGER if row[0] == day(day_number)]
    assert values(Warehouse(spark, warehouse_dir).table(STOCK_LEDGER).read()) == LEDGER


def test_incremental_run_resumes_from_stored_ledger_without_earlier_input(
    spark, shop, make_sources, warehouse_dir
):
    stock_with_replenishment(
        spark, shop, days=DayRange(day(1), day(2)), warehouse_dir=warehouse_dir
    )
    incremental_dir = make_sources(**DIMENSION_TABLES, dwd_sale=[make_sale(3, items=4)])
    assert values(
        stock_on_day(spark, incremental_dir, day=day(9), layers_dir=warehouse_dir)
    )[0] == (day(9), 1, 1, 6, 6, 6)
    ledger_df = stock_with_replenishment(
        spark,
        incremental_dir,
        days=DayRange.single(day(3)),
        warehouse_dir=warehouse_dir,
    )
    assert values(ledger_df) == [(day(3), 1, 1, 10, 4, 0, 6, 0, 6)]


@pytest.mark.parametrize(
    "number, stock", [(0, (5, 5, 5)), (2, (2, 0, 10)), (3, (10, 10, 10))]
)
def test_stock_on_day_covers_every_store_product_pair(spark, shop, number, stock):
    assert values(stock_on_day(spark, shop, day=day(number)).drop("date")) == [
        (1, 1, *stock),
        (2, 1, 0, 0, 0),
    ]


def test_shortages_include_inactive_days_and_value_lost_demand_at_offer_price(
    spark, shop
):
    assert values(campaign_stock_shortage(spark, shop)) == [
        (1, 1, 1, 0, 2, 6, 4, 36.0),
        (1, 2, 1, 1, 4, 0, 0, 0.0),
    ]
