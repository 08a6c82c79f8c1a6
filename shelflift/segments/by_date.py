"""End-to-end segmentation that looks up the campaign by date instead of by ID."""

import logging
from datetime import date, timedelta
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelflift.functions.dates import DayRange
from shelflift.operators.kmeans import ClusterModel
from shelflift.reports.facts import ReportFacts, ReportOptions
from shelflift.reports.windows import campaign_headers
from shelflift.segments.features import FEATURES, build_segment_features
from shelflift.segments.model import SEED, train_segment_model
from shelflift.session import cut_lineage
from shelflift.sources.raw import Sources
from shelflift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_DAY = date(2024, 1, 13)


def get_active_campaign_ids(plan: DataFrame, day: date) -> list[int]:
    """Return the IDs of campaigns active on ``day``, sorted by start date and then ID, both descending."""
    active_df = campaign_headers(plan).filter(
        (col("start_date") <= day) & (col("end_date") >= day)
    )
    return [
        row.campaign_id
        for row in sorted(
            active_df.select("start_date", "campaign_id").collect(), reverse=True
        )
    ]


def segment_clusters_by_date(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = DEFAULT_DAY,
    seed: int = SEED,
    warehouse_dir: str | None = None,
    **options: Unpack[ReportOptions],
) -> DataFrame:
    """Cluster segments by their response to the campaign active on ``day``, over a window starting that day.

    The model is saved with the date in its file name. The result is empty if no campaign is active.
    """
    sources = Sources(spark, source_dir)
    active_ids = get_active_campaign_ids(sources.plan, day)
    if not active_ids:
        log.warning("no campaign runs on %s", day)
    elif len(active_ids) > 1:
        log.warning(
            "the campaigns %s all run on %s; taking %d", active_ids, day, active_ids[0]
        )
    facts = ReportFacts(sources, active_ids[:1], **options)
    features = cut_lineage(
        build_segment_features(
            facts, DayRange(day, day + timedelta(facts.window_length - 1))
        )
    )
    path = Warehouse(spark, warehouse_dir).path(
        "models", f"segment_clusters_{day}.json"
    )
    trained_model = train_segment_model(features, path, seed)
    model = ClusterModel.load(spark, path) or trained_model
    return model.assign(features).select("campaign_id", *FEATURES, "centroid_id")
