"""Stateful and stream-static operators: watermark deduplication, windowed counts, lookups."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.plans.top_detected import name_locations

DEDUP_DELAY = "2 minutes"


def dedup_stream(
    valid: DataFrame,
    key: str = "detection_oid",
    time_col: str = "event_time",
    delay: str = DEDUP_DELAY,
) -> DataFrame:
    """Drop repeated deliveries of a key within the watermark delay.

    State for a key is kept until the watermark passes its event time plus ``delay``, so state is
    bounded by the delay; events later than the watermark are dropped and counted in the query
    progress (``numRowsDroppedByWatermark``).
    """
    return valid.withWatermark(time_col, delay).dropDuplicatesWithinWatermark([key])


def hourly_counts(
    deduped: DataFrame,
    group: str = "geographical_location_oid",
    key: str = "detection_oid",
    time_col: str = "event_time",
    width: str = "1 hour",
) -> DataFrame:
    """Rows per (tumbling event-time window, group), emitted once when the watermark passes the
    window's end (append mode)."""
    return (
        deduped.groupBy(F.window(time_col, width).alias("w"), group)
        .agg(F.count(key).alias("n"))
        .select(F.col("w.start").alias("window_start"), group, "n")
    )


class LocationNames:
    """A static snapshot of the location lookup for stream-static joins, reloadable on request.

    The snapshot is checkpointed into the session's shared folder, so every micro-batch sees the
    same names until ``request_reload`` is called; the next batch then reads the table again,
    without restarting the stream.
    """

    def __init__(self, load: Callable[[], DataFrame]):
        self._load = load
        self._snapshot: DataFrame | None = None
        self._stale = True
        self._lock = threading.Lock()

    def request_reload(self) -> None:
        with self._lock:
            self._stale = True

    def snapshot(self) -> DataFrame:
        with self._lock:
            if self._stale or self._snapshot is None:
                self._snapshot = self._load().checkpoint(eager=True)
                self._stale = False
            return self._snapshot

    def attach(self, batch: DataFrame) -> DataFrame:
        """``batch`` with ``geographical_location`` from the current snapshot."""
        return name_locations(batch, self.snapshot())
