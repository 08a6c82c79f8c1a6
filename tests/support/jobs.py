"""Helpers for running jobs over the date range assumed by their SQL definitions."""

import inspect
from datetime import date
from functools import partial

from shelflift.functions.dates import DayRange
from shelflift.jobs import Job

SQL_DEFINITION_DATE_RANGE = DayRange(date(2024, 1, 1), date(2025, 4, 25))

_DENSE_JOBS = {
    "campaign_cost_sale_product_daily",
    "warehouse_backfill",
    "revenue_reconciliation",
    "rows_by_campaign",
    "sale_delivery_audit",
}


def bind_definition_date_range(job: Job) -> Job:
    if job.__name__ in _DENSE_JOBS:
        return partial(job, days=SQL_DEFINITION_DATE_RANGE)
    accepts_history = {"history", "options"} & set(inspect.signature(job).parameters)
    return partial(job, history=SQL_DEFINITION_DATE_RANGE) if accepts_history else job
