"""Write reports to tables partitioned by campaign."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from shelflift.sources.warehouse import Table


def publish(
    report: DataFrame, table: Table, campaign_ids: Collection[int] | None, append: bool
) -> DataFrame:
    """Overwrite the campaigns' partitions, or append if ``append`` is set, and return their stored rows."""
    if append:
        table.append(report)
    else:
        table.replace(report, campaign_ids)
    return table.read_audited(campaign_ids)
