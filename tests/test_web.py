"""Tests for web shop lookups and attribution against hand-calculated results."""

from datetime import datetime, timedelta

from shelflift.web.attribution import product_view_attribution
from shelflift.web.traffic import traffic_order_revenue
from shelflift.web.users import user_event_history, user_order_history
from tests.support.tables import values


def test_attribution_uses_seven_day_window_and_breaks_ties_by_highest_event_id(
    spark, make_sources
):
    viewed_at = datetime(2025, 1, 1, 12)
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    view = {
        "user_id": 1,
        "created_at": viewed_at,
        "event_type": "product",
        "uri": "/product/5",
    }
    item = {"order_id": 1, "user_id": 1, "product_id": 5, "status": "Complete"}
    prices = {
        viewed_at - microsecond: 1.0,
        viewed_at: 2.0,
        viewed_at + week: 4.0,
        viewed_at + week + microsecond: 8.0,
    }
    source_dir = make_sources(
        web_events=[
            view | {"event_id": 2, "traffic_source": "Ad"},
            view | {"event_id": 1, "traffic_source": "Search"},
        ],
        web_order_items=[
            item | {"created_at": sold_at, "sale_price": price}
            for sold_at, price in prices.items()
        ],
    )
    attributed_df = product_view_attribution(spark, source_dir)
    assert values(attributed_df, "sale_price", "traffic_source") == [
        (1.0, None),
        (2.0, "Ad"),
        (4.0, "Ad"),
        (8.0, None),
    ]


def test_order_revenue_is_sorted_by_day(spark, odd_dir):
    days = [row.order_day for row in traffic_order_revenue(spark, odd_dir).collect()]
    assert days == sorted(days) and days[0] < days[-1]


def test_event_history_is_filtered_by_user_and_sorted_by_time(spark, odd_dir):
    events = user_event_history(spark, odd_dir, user_id=2).collect()
    assert {row.user_id for row in events} == {2}
    assert [row.position for row in events] == list(range(1, len(events) + 1))
    assert events == sorted(events, key=lambda row: (row.created_at, row.event_id))


def test_order_history_uses_given_product_or_defaults_to_users_most_purchased(
    spark, make_sources
):
    common_fields = {"created_at": datetime(2025, 1, 1)}
    order_items = [(1, 1, 5), (1, 1, 5), (1, 1, 5), (2, 2, 6), (2, 2, 6), (3, 2, 7)]
    source_dir = make_sources(
        web_orders=[
            {"order_id": order, "user_id": user, **common_fields}
            for order, user in [(1, 1), (2, 2), (3, 2)]
        ],
        web_order_items=[
            dict(zip(("order_id", "user_id", "product_id"), item)) | common_fields
            for item in order_items
        ],
    )
    columns = ("order_id", "product_id", "product_units")
    assert values(user_order_history(spark, source_dir, user_id=2), *columns) == [
        (2, 6, 2),
        (3, 6, 0),
    ]
    assert values(
        user_order_history(spark, source_dir, user_id=2, product_id=7), *columns
    ) == [(2, 7, 0), (3, 7, 1)]
