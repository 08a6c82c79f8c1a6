"""Test analysis and data quality jobs against hand-calculated results, mostly using one small retail dataset."""

import math
from datetime import date, datetime

import pytest

from shelflift.functions.dates import DayRange
from shelflift.jobs import discover_jobs
from tests.support.tables import ad, day, entry, planned, product, make_sale, values

JOBS = discover_jobs()
NOON = datetime(2025, 1, 15, 12)


@pytest.fixture(scope="module")
def shop(spark, make_sources):
    """Return a function that runs a job by name against a small retail dataset.

    Product 1 is 10% off on days 10 and 11, so the baseline is days 1 to 9 and the post period is days 10 to 17.
    Product 2 has the same brand, product 3 has the same category, and product 4 is unrelated. Customer 2 first buys
    during the campaign, customer 3 has a null age, and customer 4 has no purchases.
    """
    products = [(10.0, "a", "x"), (20.0, "a", "y"), (5.0, "b", "x"), (10.0, "b", "y")]
    customers = [
        (19, 1, 2, 1, 100),
        (20, 0, 1, 1, None),
        (None, 0, 1, 2, None),
        (18, 1, 2, None, 300),
    ]
    columns = (
        "age",
        "is_vip_membership",
        "family_size",
        "ad_group",
        "annual_salary_estimate",
    )
    source_dir = make_sources(
        dim_product=[
            product(n, price, brand=brand, category=category)
            for n, (price, brand, category) in enumerate(products, 1)
        ],
        dim_customer=[
            dict(zip(columns, row), customer_id=n, occupation="Cook")
            for n, row in enumerate(customers, 1)
        ],
        dim_store=[
            {"store_id": 1, "city": "Twin", "province": "West"},
            {"store_id": 2},
        ],
        dim_city=[{"city": "Twin", "lat": 2.0}, {"city": "Twin", "lat": 1.0}],
        dwd_campaign=[planned(1, 10, 11)],
        dwd_sale=[
            make_sale(3, 1, 2),
            make_sale(3, 2, 1),
            make_sale(4, 1, 1, customer_id=3),
            make_sale(10, 1, 5),
            make_sale(10, 2, 2),
            make_sale(10, 3, 1, customer_id=None, order_id=2),
            make_sale(11, 1, 3, customer_id=2),
            make_sale(12, 1, 1, customer_id=3),
            make_sale(12, 1, 4, order_id=2, store_id=2, purchase_type="online"),
        ],
        budget_log=[entry(10, 6, [1])],
        dwd_ads=[
            ad(10, 2.0, impressions=100, clicks=4, conversions=1),
            ad(10, 1.0, clicks=1, ads_campaign_type="video"),
            ad(11, 3.0, ad_group=2),
        ],
    )
    return lambda job_name: JOBS[job_name](spark, source_dir)


@pytest.fixture
def run(spark, make_sources):
    return lambda job_name, options=None, **tables: JOBS[job_name](
        spark, make_sources(**tables), **options or {}
    )


def test_segment_sales_are_discounted_on_campaign_days_only(shop):
    columns = (
        "period",
        "product_id",
        "age_group",
        "number_of_items",
        "total_price",
        "total_discount_price",
    )
    assert values(shop("segment_product_sales"), *columns) == [
        ("baseline", 1, None, 1, 10, 10),
        ("baseline", 1, "<19", 2, 20, 20),
        ("baseline", 2, "<19", 1, 20, 20),
        ("post", 1, None, 1, 10, 10),
        ("post", 1, "20 - 29", 3, 30, 27),
        ("post", 1, "<19", 5, 50, 45),
        ("post", 2, "<19", 2, 40, 40),
        ("post", 3, None, 1, 5, 5),
    ]


def test_features_include_all_null_segment_and_exclude_post_period_only_segments(shop):
    columns = (
        "age_group",
        "occupation",
        "total_campaign_cost",
        "baseline_revenue",
        "incremental_revenue",
    )
    assert values(shop("segment_features"), *columns) == [
        (None, None, 0, None, None),
        (None, "Cook", 6, 10, None),
        ("<19", "Cook", 6, 20 + 20, (45 - 20) + (40 - 20)),
    ]


def test_report_fills_nulls_with_zero_after_computing_metrics(shop):
    columns = (
        "product_id",
        "cost_flyer",
        "baseline_revenue",
        "campaign_revenue",
        "incremental_revenue",
        "discount",
    )
    assert values(shop("campaign_product_report_zero_filled"), *columns) == [
        (1, 6, 30, 45 + 27, 42, 0.1),
        (2, 0, 20, 40, 20, None),
        (3, 0, 0, 5, 0, None),
        (4, 0, 0, 0, 0, None),
    ]


def test_other_ad_types_are_included_in_totals_only(shop):
    columns = (
        "ad_group",
        "cost_ad_total",
        "cost_ad_email",
        "cost_ad_search",
        "clicks_ad_total",
    )
    assert values(shop("ad_channel_daily"), *columns) == [
        (1, 3, 2, 0, 5),
        (2, 3, 3, 0, None),
    ]


def test_segment_profiles_include_customers_without_purchases(shop):
    columns = (
        "age_group",
        "customers",
        "buyers",
        "salary_avg",
        "orders",
        "total_price",
        "top_category",
    )
    assert values(shop("customer_segment_profile"), *columns) == [
        (None, 1, 1, None, 2, 20, "x"),
        ("20 - 29", 1, 1, None, 1, 30, "x"),
        ("<19", 2, 1, 200, 3, 170, "x"),
    ]


def test_campaign_roi_uses_equal_length_baseline(shop):
    assert values(shop("campaign_return_ranking")) == [
        (1, 3 * 6, 8 * 5 + 5 * 6, 70 - 16, 6, (54 - 6) / 6, 1)
    ]


def test_lift_by_store_includes_online_sales(shop):
    assert values(shop("campaign_lift_by_store")) == [
        (1, 1, "instore", "Twin", "West", 30, 45 + 27 + 10, 55.333333),
        (1, 2, "online", None, None, 0, 40, 40),
    ]


def test_daily_curve_uses_same_weekday_baseline(shop):
    curve = values(shop("campaign_daily_curve").drop("campaign_id", "date"))
    assert curve[:3] == [
        (0, True, 5, 2, 5, 2),
        (1, True, 3, 1, 8, 3),
        (2, False, 5, 0, 13, 3),
    ]
    assert curve[7:] == [(7, False, 0, 2, 13, 5)]


def test_halo_effect_compares_daily_revenue_at_list_price(shop):
    assert values(shop("campaign_halo_breakdown")) == [
        (1, "brand", 1, 20, 40, 2.25),
        (1, "campaign", 1, 30, 90, 3.375),
        (1, "category", 1, 0, 5, None),
        (1, "unrelated", 1, 0, 0, None),
    ]


def test_buyer_flow_counts_acquired_and_retained_buyers(shop):
    assert values(shop("campaign_buyer_flow")) == [
        (1, 0, 1, 1, 0, 1),
        (1, 1, 0, 1, 0, 0),
    ]


def test_ad_response_counts_sale_line_once_when_multiple_ads_match(shop):
    assert values(shop("ad_group_response")) == [
        (1, 1, 3, 5, 1, 2, 1, 5, 3),
        (1, 2, 3, 0, 0, 1, 0, 0, None),
    ]


def test_agency_scorecard_combines_budget_and_ad_logs(shop):
    assert values(shop("agency_scorecard")) == [
        ("north", day(1), 1, 1, 6, 6, 100, 5, 1, 0.05, 6)
    ]


def test_city_sales_deduplicate_coordinates_per_city(shop):
    assert values(
        shop("city_category_monthly").drop("month", "province", "city_long")
    ) == [
        (None, "x", None, 1, 1, 4, 40, 16),
        ("Twin", "x", 1.0, 6, 3, 13, 125, 52),
        ("Twin", "y", 1.0, 2, 1, 3, 60, 12),
    ]


def test_orders_are_keyed_by_date_and_order_id(shop):
    orders = values(shop("order_summary"))
    assert len(orders) == 7
    assert orders[2:4] == [
        (day(10), 1, 1, 1, 2, 2, 7, 1, 90, 85),
        (day(10), 2, None, 1, 1, 1, 1, 0, 5, 5),
    ]


def test_actual_lift_is_adjusted_for_non_campaign_product_growth(shop):
    expected_lift = 100 * ((80 / 30) / (45 / 20) - 1)
    actual = values(shop("campaign_forecast_check"), "real_increase", "forecast_error")
    assert actual == [pytest.approx((expected_lift, 20 - expected_lift))]


def test_basket_share_is_computed_per_phase(shop):
    assert values(shop("campaign_basket_effect").drop("campaign_id")) == [
        ("after", True, 2, 25, 0, 1),
        ("baseline", True, 2, 15, 10, 1),
        ("campaign", False, 1, 0, 5, 0.333333),
        ("campaign", True, 2, 40, 20, 0.666667),
    ]


def test_campaign_join_returns_one_row_per_match_and_keeps_unmatched_sales(run):
    discounted_df = run(
        "sale_campaign_discount",
        dim_product=[product(1)],
        dwd_sale=[make_sale(1), make_sale(2), make_sale(2, None)],
        dwd_campaign=[planned(1, 2, 3), planned(2, 2, 2, discount=None)],
    )
    assert values(
        discounted_df, "sale_date", "campaign_id", "total_discount_price"
    ) == [
        (day(1), None, 10),
        (day(2), None, None),
        (day(2), 1, 9),
        (day(2), 2, 10),
    ]


def test_top_products_include_unsold_products_and_break_ties_by_id(run):
    sales = [
        make_sale(9, 1, 2),
        make_sale(10, 4, 3),
        make_sale(10, 3, 9, purchase_type="online"),
    ]
    campaign_rows = [planned(1, 10, 11, product_id) for product_id in (1, 2, 3, 4)]
    top_products_df = run(
        "campaign_top_products", {"top": 3}, dwd_sale=sales, dwd_campaign=campaign_rows
    )
    assert values(top_products_df, "position", "product_id", "item_gain") == [
        (1, 4, 3),
        (2, 2, 0),
        (3, 3, 0),
    ]


def test_preview_sorts_nulls_last_and_keeps_duplicates(run):
    preview_df = run(
        "sale_preview",
        {"rows": 3},
        dwd_sale=[
            make_sale(2, 1),
            make_sale(1, None),
            make_sale(1, 7),
            make_sale(1, 7),
        ],
    )
    assert values(preview_df, "position", "product_id") == [(1, 7), (2, 7), (3, None)]


def test_delivery_audit_covers_sales_date_range_including_gaps(run):
    reloaded_at = datetime(2025, 3, 3)
    sales = [
        make_sale(1),
        make_sale(1, loaded_at=reloaded_at),
        make_sale(3, store_id=9),
    ]
    assert values(
        run("sale_delivery_audit", dwd_sale=sales, dim_store=[{"store_id": 1}])
    ) == [
        (1, day(1), 2, 1, 1, reloaded_at),
        (1, day(2), 0, 0, 0, None),
        (1, day(3), 0, 0, 0, None),
    ]


def test_link_audit_distinguishes_null_and_orphaned_foreign_keys(run):
    audit_df = run(
        "link_audit",
        dim_product=[product(1)],
        dwd_sale=[make_sale(1, product_id) for product_id in (1, None, 8, 8, 9)],
    )
    counts_by_fk = {row[:2]: row[2:] for row in values(audit_df)}
    assert len(counts_by_fk) == 9
    assert (
        counts_by_fk["dwd_sale", "product_id"],
        counts_by_fk["dim_store", "city"],
    ) == ((5, 1, 3, 2), (0, 0, 0, 0))


def test_unattributed_ads_report_first_matching_reason(run):
    unmatched_agency_ads = [
        ad(1, 4.0, agency_or_specialist=None),
        ad(1, 16.0, agency_or_specialist="North"),
    ]
    ads = [
        ad(9, 1.0, product_id=2),
        ad(3, 2.0),
        ad(2, 8.0),
        ad(1, 32.0),
        *unmatched_agency_ads,
    ]
    spend_df = run(
        "unattributed_ad_spend",
        dwd_ads=ads,
        dwd_campaign=[planned(1, 1, 2)],
        budget_log=[entry(1, 5, [1])],
    )
    reasons = [
        "unplanned",
        "outside_dates",
        "no_agency",
        "no_budget_line",
        "other_agency",
        "attributed",
    ]
    assert values(spend_df, "cost", "outcome") == [
        (2**power, reason) for power, reason in enumerate(reasons)
    ]


def test_attributed_spend_is_reduced_by_overstated_list_length_and_duplicated_per_ad_group(
    run,
):
    gaps_df = run(
        "budget_attribution_gap",
        dwd_campaign=[planned(1, 1, 2)],
        budget_log=[entry(1, 40, [1, 2], product_list_len=4)],
        dwd_ads=[ad(1, 1.0, ad_group=group) for group in (1, 2, 3)],
    )
    actual = {row[1]: row[2:] for row in values(gaps_df)}
    assert (len(actual), actual["Flyer Launch"], actual["Digital Push"]) == (
        5,
        (40, 20, 30, 0.75),
        (0, 0, 0, None),
    )


def test_invalid_product_lists_are_counted_by_error_type(run):
    budget_rows = [
        entry(1, 1, None),
        entry(1, 1, [1, None, None]),
        entry(1, 1, [9, 9], product_list_len=None),
    ]
    result_df = run(
        "budget_list_check", budget_log=budget_rows, dwd_campaign=[planned(1, 1, 2)]
    )
    assert values(result_df) == [(1, "north", 3, 1, 1, 1, 2, 3)]


def test_campaign_overlaps_are_detected_in_all_three_periods(run):
    campaign_rows = [
        planned(1, 1, 3),
        planned(2, 3, 4),
        planned(2, 3, 4, 2),
        planned(3, 90, 91),
    ]
    assert values(run("campaign_overlap_check", dwd_campaign=campaign_rows)) == [
        (1, "after", 2, 1, day(4), 1),
        (1, "campaign", 2, 1, day(3), 1),
        (2, "baseline", 1, 2, day(1), 1),
        (2, "campaign", 1, 1, day(3), 1),
    ]


def test_remaining_budget_is_clamped_at_zero_and_increases_after_refund(run):
    budget_rows = [
        entry(3, -4),
        entry(1, 7, estimated_budget=9),
        entry(2, 5, estimated_budget=10),
        entry(2, None),
    ]
    actual = values(
        run("budget_burn_down", budget_log=budget_rows),
        "date",
        "spent_cumulative",
        "left_budget",
    )
    assert actual == [(day(1), 7, 3), (day(2), 12, 0), (day(3), 8, 2)]


def test_discount_response_fit_estimates_threefold_quantity_lift(run):
    sales = [make_sale(1, items=2), make_sale(2, items=6), make_sale(2, items=-1)]
    fit_df = run(
        "discount_response_fit",
        dim_product=[product(1)],
        dwd_sale=sales,
        dwd_campaign=[planned(1, 2, 2)],
    )
    assert values(fit_df.drop("category")) == [
        pytest.approx((2, 1, math.log(2), 10 * math.log(3), 3))
    ]


def test_customers_with_older_accounts_are_not_counted_as_new(run):
    customers = [
        {"customer_id": customer_id, "account_created_date": day(created_day)}
        for customer_id, created_day in ((1, 0), (2, 1))
    ]
    sales = [make_sale(1, customer_id=customer_id) for customer_id in (1, 2, 3)] + [
        make_sale(40, customer_id=customer_id) for customer_id in (2, 4)
    ]
    cohorts_df = run(
        "customer_cohort_retention",
        dim_customer=customers,
        dwd_sale=sales,
        dwd_campaign=[planned(1, 40, 40)],
    )
    assert values(cohorts_df.drop("total_price")) == [
        (day(1), False, False, 0, 2, 1),
        (day(1), False, False, 1, 1, 0.5),
        (day(1), True, False, 0, 1, 1),
        (day(32), False, True, 0, 1, 1),
    ]


def test_tiers_are_equal_sized_quintiles_even_when_all_buyers_tie(run):
    sales = [
        make_sale(1, items=10 - customer_id, customer_id=customer_id)
        for customer_id in range(10)
    ]
    tiers_df = run("customer_value_tiers", dim_product=[product(1)], dwd_sale=sales)
    expected = [
        (customer_id, 1 + customer_id // 2, 5 - customer_id // 2)
        for customer_id in range(10)
    ]
    assert values(tiers_df, "customer_id", "frequency_tier", "value_tier") == expected


def test_inconsistent_web_orders_report_first_failed_check(run):
    orders = [
        {"order_id": order_id, "user_id": 1, "num_of_item": 1, "created_at": NOON}
        for order_id in (1, 2, 3, 4)
    ]
    order_user_pairs = [(1, 1), (3, 1), (3, None), (4, 1), (4, 1), (5, 1)]
    items = [
        {"order_id": order_id, "user_id": user_id, "created_at": NOON}
        for order_id, user_id in order_user_pairs
    ]
    assert values(
        run("web_order_consistency", web_orders=orders, web_order_items=items)
    ) == [
        (2, "no_items", 1, 1, 0),
        (3, "user_mismatch", 1, 1, 2),
        (4, "count_mismatch", 1, 1, 2),
        (5, "no_order", None, None, 1),
    ]


def test_new_users_date_range_includes_full_start_and_end_days(run):
    timestamps = [
        "2025-02-28T23:59:59.999999",
        "2025-03-01T00:00",
        "2025-03-02T23:59:59.999999",
        "2025-03-03T00:00",
    ]
    users = [
        {"id": user_id, "created_at": datetime.fromisoformat(ts)}
        for user_id, ts in enumerate(timestamps)
    ]
    new_users_df = run(
        "traffic_new_users", {"days": DayRange(day(1), day(2))}, web_users=users
    )
    assert values(new_users_df, "traffic_day", "user_id") == [(day(1), 1), (day(2), 2)]


def test_conversion_funnel_stages_do_not_require_previous_stage(run):
    item = {"order_id": 1, "status": "Complete", "sale_price": 2.5, "created_at": NOON}
    funnel_df = run(
        "traffic_source_conversion",
        web_users=[{"id": user_id, "created_at": NOON} for user_id in (1, 2, 3)],
        web_events=[
            {"event_id": 1, "user_id": 1, "event_type": "product", "created_at": NOON}
        ],
        web_orders=[{"order_id": 1, "user_id": 2, "created_at": NOON}],
        web_order_items=[item | {"user_id": user_id} for user_id in (2, 2, 3)],
    )
    assert values(funnel_df) == [(date(2025, 1, 1), None, 3, 1, 1, 1, 5.0)]


def test_session_continues_across_midnight_and_gap_of_exactly_30_minutes(run):
    def parse_timestamp(day_time):
        return datetime.fromisoformat(f"2025-01-0{day_time}")

    clicks = [
        ("1T23:40", "home", None),
        ("2T00:10", "cart", "Ad"),
        ("2T00:40:00.000001", "product", "Ad"),
    ]
    events = [
        {
            "event_id": event_id,
            "user_id": 1,
            "created_at": parse_timestamp(day_time),
            "event_type": event_type,
            "traffic_source": source,
        }
        for event_id, (day_time, event_type, source) in enumerate(clicks)
    ]
    order_times = ["1T23:39", "2T00:40", "2T01:10:01"]
    orders = [
        {"order_id": order_id, "user_id": 1, "created_at": parse_timestamp(day_time)}
        for order_id, day_time in enumerate(order_times)
    ]
    assert values(
        run("web_sessions", web_events=events * 2, web_orders=orders).drop(
            "user_id", "session_start"
        )
    ) == [
        (parse_timestamp("2T00:10"), None, 2, 0, True, False, 1),
        (parse_timestamp("2T00:40:00.000001"), "Ad", 1, 1, False, False, 0),
    ]


def test_product_pairs_count_each_order_once_regardless_of_basket_size(run):
    large_order_sales = [make_sale(1, product_id) for product_id in range(150)]
    small_order_sales = [
        make_sale(2, 1),
        make_sale(2, 1),
        make_sale(2, 140),
        make_sale(2, 3, -1),
        make_sale(3, 1),
        make_sale(4, 5),
        make_sale(5, 999),
    ]
    tables = {
        "dim_product": [product(product_id, brand="a") for product_id in range(150)],
        "dwd_sale": large_order_sales + small_order_sales,
    }
    assert run(
        "basket_product_pairs", {"min_orders": 1}, **tables
    ).count() == math.comb(150, 2)
    pairs_df = run("basket_product_pairs", {"min_orders": 2}, **tables)
    assert values(pairs_df) == [(1, 140, 2, 3, 2, 0.666667, 1, 1.333333, True)]
