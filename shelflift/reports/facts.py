"""Inputs to the campaign reports: the daily layers, filtered to the rows that can affect a metric."""

import logging
import posixpath
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property, partial, reduce
from operator import or_
from typing import NamedTuple, TypedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, lit

from shelflift.functions.dates import DayRange
from shelflift.functions.numbers import sums
from shelflift.functions.vocabulary import (
    PLAN_TERMS,
    REPORT_COSTS,
    SEGMENT_COLUMNS,
    age_group,
    sold_in_store,
)
from shelflift.layers.combined import COMBINED_LAYER, with_revenue
from shelflift.layers.costs import PLAN_DAY_KEY, aggregate_agency_spend
from shelflift.layers.dimensions import get_customer_segments, with_prices
from shelflift.layers.offers import with_campaigns
from shelflift.layers.sales import SALES_LAYER
from shelflift.operators.joins import lookup_join, repartition_for_explode
from shelflift.operators.stacking import union_by_name
from shelflift.reports.windows import (
    WINDOW_LENGTH,
    campaign_calendar,
    derive_windows,
    in_post_period,
    period,
    period_bounds,
)
from shelflift.session import scoped_temp_folder, run_concurrently, small_tasks
from shelflift.sources.raw import Sources
from shelflift.sources.schemas import TableSpec
from shelflift.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


class ReportOptions(TypedDict, total=False):
    """Options that every job built on :class:`ReportFacts` accepts and forwards to it."""

    window_length: int
    layers_dir: str
    history: DayRange


class _Schedule(NamedTuple):
    campaign_id: int
    own_days: DayRange
    periods: DayRange
    products: int


@dataclass
class ReportFacts:
    """Report inputs for the selected campaigns (default: all).

    If ``layers_dir`` is set, facts are read from the layers stored in that warehouse. Otherwise they are derived
    from the sources to match the combined layer, without cross joining products and dates. They cover the
    campaigns' full reporting periods unless ``history`` restricts that layer's date range.
    """

    sources: Sources
    campaign_ids: Collection[int] | None = None
    window_length: int = WINDOW_LENGTH
    layers_dir: str | None = None
    history: DayRange | None = None

    @cached_property
    def reportable_ids(self) -> Collection[int] | None:
        """``campaign_ids``, excluding campaigns that run entirely outside the dates with available data."""
        available_days = (
            self._stored(COMBINED_LAYER).stored_days()
            if self.layers_dir
            else self.history
        )
        if available_days is None:
            return self.campaign_ids
        planned_ids = {s.campaign_id for s in self._chosen}
        excluded_ids = planned_ids - {
            s.campaign_id
            for s in self._chosen
            if any(day in available_days for day in s.own_days)
        }
        return (
            sorted(set(self.campaign_ids or planned_ids) - excluded_ids)
            if excluded_ids
            else self.campaign_ids
        )

    @cached_property
    def calendar(self) -> DataFrame:
        """``report_campaign_id``, ``date`` and ``phase`` for each day in the selected campaigns' reporting periods."""
        windows = derive_windows(
            self.sources.plan, self.window_length, self.campaign_ids
        )
        days = campaign_calendar(windows, sum(len(s.periods) for s in self._chosen))
        return days.withColumnRenamed("campaign_id", "report_campaign_id")

    @cached_property
    def plan(self) -> DataFrame:
        """Plan rows for all campaigns that may overlap the reporting periods."""
        if self._span is None:
            return self.sources.plan.limit(0)
        overlaps_span = (col("start_date") <= self._span.last) & (
            col("end_date") >= self._span.first
        )
        return self.sources.plan.filter(overlaps_span)

    @cached_property
    def plan_days(self) -> int:
        """Total number of days across all rows of ``plan``."""
        overlapping = (
            s for s in self._schedules if self._span and s.own_days.overlap(self._span)
        )
        return sum(s.products * len(s.own_days) for s in overlapping)

    @cached_property
    def in_store_sales(self) -> DataFrame:
        """In-store revenue and cost per day, product and active campaign."""
        if self.layers_dir:
            sales = self._combined_layer.filter(sold_in_store())
        else:
            lines = self.sources.lines.filter(
                sold_in_store() & _in_any_period(self._visible_periods)
            )
            quantities = lines.groupBy("date", "product_id").agg(
                *sums("number_of_items")
            )
            # Repartition by product before joining prices, so the per-period aggregation needs no shuffle.
            sales = with_prices(
                repartition_for_explode(quantities, "product_id"),
                self.sources.products,
                how="inner",
            )
            sales = with_revenue(
                with_campaigns(sales, self.plan, plan_days=self.plan_days)
            )
        return sales.select(
            *PLAN_DAY_KEY, "total_price", "total_cost", "total_discount_price"
        )

    @cached_property
    def segment_sales(self) -> DataFrame:
        """In-store sales at list price per day, product and segment. Only customers are joined before aggregating."""
        group_key = ("date", "product_id", *SEGMENT_COLUMNS)
        if self.layers_dir:
            sales = (
                self._stored(SALES_LAYER)
                .read(self._period_days)
                .filter(sold_in_store())
            )
            by_segment = sales.withColumn("age_group", age_group()).groupBy(*group_key)
            return by_segment.agg(*sums("number_of_items", "total_price", "total_cost"))
        lines = self.sources.lines.filter(
            sold_in_store() & _in_any_period(self._periods)
        )
        lines = lookup_join(
            lines, get_customer_segments(self.sources.customers), "customer_id"
        )
        sales = with_prices(
            lines.groupBy(*group_key).agg(*sums("number_of_items")),
            self.sources.products,
        )
        return sales.select(*group_key, "number_of_items", "total_price", "total_cost")

    @cached_property
    def product_days(self) -> DataFrame:
        """Daily product rows with the active campaign, if any, and its terms. Costs sum without double-counting.

        Dates may be sparse, but each reporting period includes every campaign active for a product during it, plus
        a null campaign if the product has a day without one. Only rows flagged ``is_spend`` have costs.
        """
        columns = (*PLAN_DAY_KEY, *PLAN_TERMS, *REPORT_COSTS)
        if self.layers_dir:
            combined = self._combined_layer.select(*columns)
            has_campaign = col("campaign_id").isNotNull()
            # Deduplicate because the layer repeats a day's costs for each purchase type.
            return _union_spend_and_coverage(
                combined.filter(has_campaign).distinct(), combined.filter(~has_campaign)
            )
        sources = self.sources
        date_filter = _in_any_period(self._visible_periods)
        spend = aggregate_agency_spend(
            sources.budget_log.filter(date_filter),
            sources.ads.filter(date_filter),
            None,
        )
        planned_spend = lookup_join(
            spend, self.plan, ["campaign_id", "product_id"], "inner"
        )
        days = explode(lit(self._turning_days()).cast("array<date>"))
        products = repartition_for_explode(
            sources.products.select("product_id"), "product_id"
        ).withColumn("date", days)
        coverage = with_campaigns(products, self.plan, plan_days=self.plan_days)
        return _union_spend_and_coverage(
            planned_spend.filter("date BETWEEN start_date AND end_date").select(
                *columns
            ),
            coverage,
        )

    @cached_property
    def period_sales(self) -> DataFrame:
        """``in_store_sales`` joined by date to each matching ``report_campaign_id`` and ``phase``."""
        return lookup_join(self.in_store_sales, self.calendar, "date", "inner")

    @cached_property
    def period_costs(self) -> DataFrame:
        """``product_days`` joined by date to each matching ``report_campaign_id`` and ``phase``."""
        return lookup_join(self.product_days, self.calendar, "date", "inner")

    @contextmanager
    def summed_once(self) -> Iterator["ReportFacts"]:
        """Yield pre-aggregated facts so multiple reports share one scan of the sales, budget log and ads.

        The daily grain is lost: sales are aggregated per baseline and post period, and costs per phase of the post
        period only. The aggregates are materialized in the shared folder until the context exits.
        """
        spark = self.sources.spark
        group_key = ("report_campaign_id", "product_id", "phase", "campaign_id")
        by_period = self.period_sales.withColumn("phase", period()).groupBy(*group_key)
        sales = by_period.agg(
            *sums("total_price", "total_cost", "total_discount_price")
        )
        costs = self.period_costs.filter(in_post_period())
        spend = (
            costs.filter("is_spend")
            .groupBy(*group_key, *PLAN_TERMS)
            .agg(*sums(*REPORT_COSTS))
        )
        coverage = costs.filter("NOT is_spend").select(*spend.columns)
        with scoped_temp_folder(spark) as folder:
            sales, spend = run_concurrently(
                spark,
                partial(_materialize, sales, folder, "sales"),
                partial(_materialize, spend, folder, "spend"),
            )
            aggregated = copy(self)
            aggregated.period_sales, aggregated.period_costs = sales, union_by_name(
                [spend, coverage]
            )
            yield aggregated

    @cached_property
    def _schedules(self) -> list[_Schedule]:
        """One schedule per campaign, used to derive all date ranges and size bounds without rescanning the plan."""
        campaigns = self.sources.plan.groupBy(
            "campaign_id", "start_date", "end_date"
        ).agg(count("*").alias("products"))
        return [
            _Schedule(
                row.campaign_id,
                DayRange(row.start_date, row.end_date),
                DayRange(row.baseline_start, row.post_end),
                row.products,
            )
            for row in campaigns.filter("start_date <= end_date")
            .select("*", *period_bounds(self.window_length))
            .collect()
        ]

    @cached_property
    def _chosen(self) -> list[_Schedule]:
        return [
            s
            for s in self._schedules
            if self.campaign_ids is None or s.campaign_id in self.campaign_ids
        ]

    @cached_property
    def _periods(self) -> list[DayRange]:
        """Merged reporting periods of the selected campaigns. All scans are restricted to these date ranges."""
        return DayRange.merged(s.periods for s in self._chosen)

    @cached_property
    def _period_days(self) -> set[date]:
        return {day for days in self._periods for day in days}

    @cached_property
    def _span(self) -> DayRange | None:
        return (
            DayRange(self._periods[0].first, self._periods[-1].last)
            if self._periods
            else None
        )

    @cached_property
    def _visible_periods(self) -> list[DayRange]:
        history = self.history
        if history is None:
            return self._periods
        if truncated_ids := sorted(
            {
                s.campaign_id
                for s in self._chosen
                if history.overlap(s.periods) != s.periods
            }
        ):
            log.warning(
                "the history %s cuts the periods of campaigns %s, so figures cover fewer days",
                history,
                truncated_ids,
            )
        return [overlap for days in self._periods if (overlap := history.overlap(days))]

    @cached_property
    def _combined_layer(self) -> DataFrame:
        layer = self._stored(COMBINED_LAYER)
        if missing_count := len(self._period_days - layer.stored_days()):
            log.warning(
                "%s lacks %d of the days %s, so figures cover fewer days",
                layer.path,
                missing_count,
                self._span,
            )
        return layer.read(self._period_days)

    def _stored(self, layer: TableSpec) -> Table:
        return Warehouse(self.sources.spark, self.layers_dir).table(layer)

    def _turning_days(self) -> list[date]:
        """Return the boundary dates on which a period can start or a product's campaign coverage can change.

        These are the first day of each available date range, campaign start dates, and the day after each campaign
        ends. Each date represents all days up to the next boundary.
        """
        boundaries = {
            day
            for s in self._schedules
            for day in (s.own_days.first, s.own_days.last + timedelta(1))
        }
        return [
            day
            for days in self._visible_periods
            for day in days
            if day == days.first or day in boundaries
        ]


def _union_spend_and_coverage(spend: DataFrame, coverage: DataFrame) -> DataFrame:
    return union_by_name(
        [
            spend.withColumn("is_spend", lit(True)),
            coverage.withColumn("is_spend", lit(False)),
        ]
    )


def _materialize(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Unlike a checkpoint, the output is compressed."""
    path = posixpath.join(folder, name)
    with small_tasks(rows.sparkSession):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _in_any_period(periods: Collection[DayRange]) -> Column:
    return reduce(or_, (days.holds("date") for days in periods), lit(False))
