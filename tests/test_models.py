"""Tests for the response models: holdout accuracy and recovery of known effects from synthetic data."""

import json
import random
from pathlib import Path
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from shelflift.models.campaign_response import (
    DEFAULT_SCORE,
    campaign_response_model,
    train_response_model,
)
from shelflift.models.channel_mix import (
    ADSTOCK_DAYS,
    channel_mix_model,
    marketplace_channel_mix,
)
from shelflift.models.demand_forecast import product_demand_forecast
from tests.support.compare import assert_matches_sql_definition
from tests.support.odd_tables import CAMPAIGNS, generate_edge_case_tables
from tests.support.tables import ad, day, entry, planned, product, make_sale, values


def _area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    differences = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()[None]
    return float(np.mean((differences > 0) + 0.5 * (differences == 0)))


def test_scores_rank_responders_higher_on_holdout_campaign(
    spark, medium_dir, warehouse_dir
):
    scored_df = campaign_response_model(spark, medium_dir, warehouse_dir=warehouse_dir)
    assert_matches_sql_definition(
        scored_df.drop("score"), "latest_campaign_outcomes", medium_dir
    )
    scored_pdf = scored_df.toPandas()
    auc = _area_under_roc(scored_pdf.score, scored_pdf.responded)
    assert scored_pdf.score.between(0, 1).all()
    assert auc >= max(
        0.6, _area_under_roc(scored_pdf.earlier_lines, scored_pdf.responded) - 0.05
    )

    models_dir = Path(warehouse_dir, "models")
    assert (models_dir / "campaign_response" / "metadata").exists()
    metrics = json.loads((models_dir / "campaign_response_quality.json").read_text())
    assert metrics["auc_of_score"] == pytest.approx(auc, abs=0.005)


def test_sales_on_or_after_target_start_do_not_leak_into_scores(
    spark, odd_dir, make_sources
):
    tables = generate_edge_case_tables()
    target_start = day(max(start_day for start_day, _, _ in CAMPAIGNS.values()))
    tables["dwd_sale"] = [
        sale for sale in tables["dwd_sale"] if sale["sale_date"] < target_start
    ]
    full_scores_df = campaign_response_model(spark, odd_dir)
    assert_matches_sql_definition(
        full_scores_df.drop("score"), "latest_campaign_outcomes", odd_dir
    )
    truncated_scores_df = campaign_response_model(spark, make_sources(**tables))
    assert (
        full_scores_df.where("responded").count()
        > truncated_scores_df.where("responded").count()
        == 0
    )
    np.testing.assert_allclose(
        *(
            values(df, "customer_id", "score")
            for df in (full_scores_df, truncated_scores_df)
        ),
        atol=2e-6,
    )


def test_all_customers_are_scored_without_prior_campaign_or_responses(
    spark, make_sources
):
    customers = [{"customer_id": 1}, {"customer_id": 2}]
    single_campaign_dir = make_sources(
        dim_customer=customers,
        dwd_campaign=[planned(1, 5, 6)],
        dwd_sale=[make_sale(4), make_sale(5)],
    )
    assert values(campaign_response_model(spark, single_campaign_dir)) == [
        (1, 1, 1, True, DEFAULT_SCORE),
        (2, 1, 0, False, DEFAULT_SCORE),
    ]
    no_response_dir = make_sources(
        dim_customer=customers, dwd_campaign=[planned(1, 1, 2), planned(2, 5, 6)]
    )
    assert values(campaign_response_model(spark, no_response_dir), "score") == [
        (0.0,),
        (0.0,),
    ]


@pytest.mark.parametrize(
    "job, table",
    [(channel_mix_model, "dwd_sale"), (marketplace_channel_mix, "marketplace_sale")],
)
def test_channel_mix_recovers_known_return_on_spend(spark, make_sources, job, table):
    rng, retention = random.Random(5), 0.5
    weights = retention ** np.arange(ADSTOCK_DAYS)
    plan_rows, budget_log, ads, sales = [], [], [], []
    for product_id in range(1, 31):
        plan_rows.append(planned(1, 30, 44, product_id))
        uplift = np.zeros(60)
        for day_number in range(30, 45):
            flyer_spend = rng.randint(0, 100)
            email_spend = rng.randint(0, 100)
            budget_log.append(entry(day_number, flyer_spend, [product_id]))
            ads.append(ad(day_number, float(email_spend), product_id=product_id))
            uplift[day_number : day_number + ADSTOCK_DAYS] += (
                (3.0 * flyer_spend + 0.5 * email_spend) * weights / weights.sum()
            )
        for day_number in range(1, 60):
            order_count = 3 if day(day_number).weekday() > 4 else 2
            baseline = (
                10 * product_id * order_count * (1.2 if 30 <= day_number <= 44 else 1)
            )
            items = int(baseline + uplift[day_number] + rng.gauss(0, 3))
            sales.append(
                make_sale(
                    day_number, product_id, items, order_id=product_id % order_count
                )
            )
    sales += [
        make_sale(day_number, 31, 155 * (3 if day(day_number).weekday() > 4 else 2))
        for day_number in range(1, 60)
    ]
    products = [product(product_id, 1.0) for product_id in range(1, 32)]
    source_dir = make_sources(
        dim_product=products,
        dwd_campaign=plan_rows,
        budget_log=budget_log,
        dwd_ads=ads,
        **{table: sales},
    )

    channels_pdf = (
        job(spark, source_dir, retention=retention).toPandas().set_index("channel")
    )
    returns = channels_pdf.revenue_per_spend.dropna().to_dict()
    assert returns == pytest.approx({"Flyer Launch": 3.0, "email-ads": 0.5}, abs=0.05)
    assert channels_pdf.spend["Flyer Launch"] == sum(row["spent"] for row in budget_log)
    assert (
        channels_pdf.held_out_error < 0.1 * channels_pdf.held_out_error_without_spend
    ).all()


def test_channel_mix_is_finite_on_edge_case_data(spark, odd_dir):
    channels_pdf = channel_mix_model(spark, odd_dir).toPandas()
    assert len(channels_pdf) == 10
    assert np.isfinite(channels_pdf.select_dtypes("number")).all(axis=None)


def test_training_rows_are_capped_and_all_customers_are_scored(spark, odd_dir):
    with mock.patch(
        "shelflift.models.campaign_response.train_response_model",
        wraps=train_response_model,
    ) as train_spy:
        scored_df = campaign_response_model(spark, odd_dir, max_training_rows=100)
    assert 0 < train_spy.call_args.args[0].count() <= 100
    assert_matches_sql_definition(
        scored_df.drop("score"), "latest_campaign_outcomes", odd_dir
    )


def test_demand_forecast_beats_naive_last_week_baseline(spark, medium_dir):
    forecast_pdf = product_demand_forecast(spark, medium_dir).toPandas()
    assert (
        forecast_pdf.forecast_items.between(0, np.inf, "left").all()
        and forecast_pdf.week_start.nunique() == 4
    )
    errors = (
        forecast_pdf[["forecast_items", "last_week_items"]]
        .sub(forecast_pdf.actual_items, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_items <= 0.9 * errors.last_week_items


@pytest.mark.parametrize(
    "later_sales", [[], [make_sale(57, items=500), make_sale(70, items=-3)]]
)
def test_forecast_learns_promotion_uplift_without_data_leakage(
    spark, make_sources, later_sales
):
    historical_sales = [
        make_sale(day_number, items=6 if 8 <= day_number <= 14 else 2)
        for day_number in range(1, 57)
    ]
    source_dir = make_sources(
        dim_product=[product(1), product(2)],
        dwd_sale=historical_sales + later_sales,
        dwd_campaign=[planned(1, 8, 14), planned(2, 64, 66)],
    )
    forecast_df = product_demand_forecast(spark, source_dir, first_day=day(57))
    sold_df, unsold_df = (
        forecast_df.where(f"product_id = {product_id}") for product_id in (1, 2)
    )
    assert values(sold_df, "week_start", "last_week_items", "forecast_items") == [
        (day(57), 14, 14),
        (day(64), 14, 3 * 6 + 4 * 2),
        (day(71), 14, 14),
        (day(78), 14, 14),
    ]
    assert [row[2] for row in values(sold_df)] == (
        [500, -3, 0, 0] if later_sales else [0] * 4
    )
    assert (
        values(unsold_df, "actual_items", "last_week_items", "forecast_items")
        == [(0, 0, 0)] * 4
    )
