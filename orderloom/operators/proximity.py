"""Count the events in a time window around each probe timestamp, without a range join."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import null_to_zero
from orderloom.operators.keys import top_per_key
from orderloom.operators.ordering import OrderedGroups, running_min, running_sum
from orderloom.sources.scratch import materialize

SPARSE_EVENT_THRESHOLD = 32


def find_nearby_events(
    probes: DataFrame,
    events: DataFrame,
    tolerance: timedelta,
    sparse_threshold: int = SPARSE_EVENT_THRESHOLD,
) -> DataFrame:
    """For each probe, find the count and lowest ID of the events with the same key within ``tolerance``.

    Both inputs have the columns ``id``, ``key`` and ``time`` (``TIMESTAMP_NTZ``). Returns the probes
    with ``first_event`` and ``event_count`` added.

    A range join would emit every probe-event pair for a hot key. Instead, keys with few events (the
    common case) filter a collected array. Hot keys use a sweep-line algorithm with the same result.
    """
    events_by_key = top_per_key(events, ["key"], ["id"], sparse_threshold + 1).groupBy(
        "key"
    )
    events_by_key = materialize(
        events_by_key.agg(F.collect_list(F.struct("id", "time")).alias("events")),
        "events",
    )
    is_hot_key = null_to_zero(F.array_size("events")) > sparse_threshold

    nearby_events = F.filter(
        "events",
        lambda event: event["time"].between(
            F.col("time") - tolerance, F.col("time") + tolerance
        ),
    )
    sparse_results = (
        probes.join(events_by_key, "key", "left")
        .filter(~is_hot_key)
        .select("id", "key", "time", nearby_events["id"].alias("near"))
        .withColumns(
            {
                "first_event": F.array_min("near"),
                "event_count": null_to_zero(F.array_size("near")).cast("bigint"),
            }
        )
        .drop("near")
    )
    hot_keys = events_by_key.filter(is_hot_key)
    if hot_keys.isEmpty():
        return sparse_results
    return sparse_results.unionByName(
        _sweep_events(
            *(df.join(hot_keys, "key", "left_semi") for df in (probes, events)),
            tolerance,
        )
    )


def _sweep_events(
    probes: DataFrame, events: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Find nearby events using running aggregates, with work linear in the number of probes and events.

    Time is split into buckets of twice the tolerance, so a probe's window covers the end of one bucket
    and the start of the next. The first part is aggregated backward in time and the second forward.
    """
    tolerance_seconds = int(tolerance.total_seconds())
    epoch_seconds_sql = (
        "CAST(time - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(18, 6))"
    )

    def build_sweep_points(df: DataFrame, is_probe: bool) -> DataFrame:
        endpoint_sql = f"({epoch_seconds_sql} + direction * {tolerance_seconds if is_probe else 0})"
        return df.selectExpr(
            "id", "key", "time", "explode(array(1, -1)) AS direction"
        ).selectExpr(
            "*",
            f"floor({endpoint_sql}) AS second",
            f"{endpoint_sql} * direction AS position",
            f"{is_probe} AS is_probe",
        )

    points = build_sweep_points(probes, True).unionByName(
        build_sweep_points(events, False)
    )
    points = points.withColumn(
        "span", F.col("second") - F.pmod("second", F.lit(2 * tolerance_seconds))
    ).drop("second")
    is_event = ~F.col("is_probe")
    cumulative = OrderedGroups.of(
        points, ["key", "direction", "span"], ["position", "is_probe", "id"]
    ).with_running(
        events=running_sum(is_event.cast("bigint")),
        first=running_min(F.when(is_event, F.col("id"))),
    )
    return (
        cumulative.rows.filter("is_probe")
        .groupBy("id", "key", "time")
        .agg(F.min("first").alias("first_event"), F.sum("events").alias("event_count"))
    )
