"""Partitioning by date into tiles: size-bounded partitions, each aggregated, joined and written by one task."""

import json
import math
from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    sequence,
)

from shelflift.operators.joins import (
    broadcast_if_small,
    lookup_join,
    never_broadcast,
    repartition_for_explode,
)
from shelflift.session import create_local_dataframe

TILE = "_tile"

# Aggregating or sorting a million narrow rows takes 100 to 200 MB, regardless of how well they compress.
ROWS_PER_TASK = 1_000_000


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed to use all cores and fit each task's rows in memory."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def count_rows_per_day(rows: DataFrame) -> dict[date, int]:
    return dict(rows.filter("date IS NOT NULL").groupBy("date").count().collect())


class Tiles:
    """A partitioner that groups days into periods and hash-partitions periods too large for one task by ``key``.

    DataFrames partitioned into the same tiles are grouped and joined without a shuffle if the keys include ``TILE``.
    Every period except the last has at least ``min_days`` days.
    """

    def __init__(
        self,
        spark: SparkSession,
        sizes: Mapping[date, int],
        key: str,
        min_days: int = 1,
    ) -> None:
        self._key, self._periods, self._count = key, [], 0
        total_rows = sum(sizes.values())
        for days in _group_days_into_periods(
            sizes, total_rows / estimate_task_count(spark, total_rows), min_days
        ):
            num_tiles = max(
                1, math.ceil(sum(sizes[day] for day in days) / ROWS_PER_TASK)
            )
            self._periods.append((days, self._count, num_tiles))
            self._count += num_tiles
        calendar_rows = [
            (day, first_tile, num_tiles)
            for days, first_tile, num_tiles in self._periods
            for day in days
        ]
        calendar = create_local_dataframe(
            spark, calendar_rows, "date date, _first int, _parts int"
        )
        self._calendar = broadcast_if_small(calendar, len(calendar_rows))

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition rows into tiles by ``date`` and key, adding the tile id as the ``TILE`` column."""
        return self._move(self._label(rows))

    def attach(
        self, tiled_facts: DataFrame, facts: DataFrame, dimension: DataFrame, on: str
    ) -> DataFrame:
        """Left join ``dimension`` to ``tiled_facts``, derived from ``facts``, without reshuffling the tiles.

        Each tile ends up sorted by date. A dimension row is shuffled once for each day and tile that references it.
        """
        join_keys = ["date", on, TILE]
        matched_dimension = lookup_join(
            self._label(facts).select(*join_keys).distinct(), dimension, on, "inner"
        )
        return tiled_facts.join(
            never_broadcast(self._move(matched_dimension)), join_keys, "left"
        )

    def repeat_daily(self, rows: DataFrame) -> DataFrame:
        """Replicate each row for every ``date`` in the periods, shuffling one copy per period before exploding."""
        periods_json = json.dumps(
            [
                {
                    "_from": str(days[0]),
                    "_through": str(days[-1]),
                    "_first": first_tile,
                    "_parts": num_tiles,
                }
                for days, first_tile, num_tiles in self._periods
            ]
        )
        periods = from_json(
            lit(periods_json),
            "array<struct<_from date, _through date, _first int, _parts int>>",
        )
        replicated = repartition_for_explode(rows, self._key).select(
            "*", inline(periods)
        )
        tiled = self._move(
            replicated.select(*rows.columns, "_from", "_through", self._tile())
        )
        return tiled.select(
            *rows.columns, TILE, explode(sequence("_from", "_through")).alias("date")
        )

    def _label(self, rows: DataFrame) -> DataFrame:
        return lookup_join(rows, self._calendar, "date").select(
            *rows.columns, self._tile()
        )

    def _tile(self) -> Column:
        return coalesce(
            col("_first") + pmod(F.hash(self._key), "_parts"), lit(0)
        ).alias(TILE)

    def _move(self, rows: DataFrame) -> DataFrame:
        # Use at least two partitions, because Spark may reshuffle a single partition.
        return rows.repartitionById(max(self._count, 2), TILE)


def _group_days_into_periods(
    sizes: Mapping[date, int], target_rows: float, min_days: int
) -> Iterator[list[date]]:
    days, period_rows = [], 0
    for day, day_rows in sorted(sizes.items()):
        if len(days) >= min_days and (
            period_rows >= target_rows or period_rows + day_rows > ROWS_PER_TASK
        ):
            yield days
            days, period_rows = [], 0
        days.append(day)
        period_rows += day_rows
    if days:
        yield days
