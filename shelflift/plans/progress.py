"""Job state persisted between runs: completed steps and load-time watermarks."""

import hashlib
import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from shelflift.functions.dates import timestamp_ntz_lit
from shelflift.session import create_local_dataframe
from shelflift.sources.raw import Sources
from shelflift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Progress:
    """Tracks the completed steps of an unfinished job run."""

    def __init__(self, warehouse: Warehouse, state_key: str) -> None:
        self._warehouse = warehouse
        self._request = state_key
        self._finished = set(warehouse.read_state(state_key) or ())
        self._lock = threading.Lock()

    def has_finished(self, step: str) -> bool:
        return step in self._finished

    def run(self, step: str, action: Callable[[], object]) -> None:
        """Run the action unless a previous attempt completed the step. Interrupted steps are rerun."""
        if step in self._finished:
            log.info("%s: skipping the finished step %s", self._request, step)
            return
        action()
        with self._lock:
            self._finished.add(step)
            self._warehouse.write_state(self._request, sorted(self._finished))
        log.info("%s: finished %s", self._request, step)


@contextmanager
def resumable(warehouse: Warehouse, job: str, *arguments: object) -> Iterator[Progress]:
    """Resume an interrupted run of the job with the same arguments. Saved progress is cleared on success."""
    state_key = f"{job}.{hashlib.sha256(repr(arguments).encode()).hexdigest()[:16]}"
    yield Progress(warehouse, state_key)
    warehouse.write_state(state_key, [])


@dataclass(frozen=True)
class PendingSales:
    """A summary of the sale lines not yet processed into a table."""

    is_first_run: bool
    days: list[date]
    lines_per_day: DataFrame


@contextmanager
def new_arrivals(
    sources: Sources, warehouse: Warehouse, table_name: str
) -> Iterator[PendingSales]:
    """Find the lines loaded since the table's last refresh, and advance its watermark only if the block succeeds.

    Lines are assumed to become visible in load-time order, regardless of sale date. Many lines share a load time
    and may not appear together, so the watermark stores the latest load time along with the per-day line counts
    at that time. The next run reads from that time inclusive and subtracts those counts.
    """
    state_key = f"{table_name}.load_mark"
    watermark = warehouse.read_state(state_key)
    lines, processed_counts = sources.lines, {}
    if watermark is not None:
        lines = lines.filter(
            col("loaded_at")
            >= timestamp_ntz_lit(datetime.fromisoformat(watermark["loaded_at"]))
        )
        processed_counts = watermark["lines_per_day"]
    load_counts = lines.groupBy("date", "loaded_at").agg(count("*").alias("lines"))
    latest_load = F.max(struct("loaded_at", "lines")).alias("latest")
    day_stats = (
        load_counts.groupBy("date")
        .agg(F.sum("lines").alias("lines"), latest_load)
        .collect()
    )
    new_counts = {
        row.date: delta
        for row in day_stats
        if (delta := row.lines - processed_counts.get(str(row.date), 0))
    }
    new_counts_df = create_local_dataframe(
        sources.spark, list(new_counts.items()), "date date, new_lines bigint"
    )
    yield PendingSales(watermark is None, sorted(new_counts), new_counts_df)
    if new_counts:
        max_loaded_at = max(row.latest.loaded_at for row in day_stats)
        latest_counts = {
            str(row.date): row.latest.lines
            for row in day_stats
            if row.latest.loaded_at == max_loaded_at
        }
        warehouse.write_state(
            state_key,
            {"loaded_at": max_loaded_at.isoformat(), "lines_per_day": latest_counts},
        )
