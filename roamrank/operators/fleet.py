"""Bike fleet metrics: routes between stations, rebalancing needs and hourly usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.operators.trips import (
    has_different_stations,
    side_total_aggs,
    extract_station_events,
)
from roamrank.scaling.joins import lookup_join
from roamrank.scaling.ordered import (
    HashBuckets,
    with_previous_row,
    explode_sequence,
    compute_exact_median,
    choose_range_count,
    compute_running_extremes,
    with_running_totals,
)
from roamrank.scaling.ranking import top_k
from roamrank.storage.scratch import materialize

ROUTE_COLUMNS = ["start_station_id", "end_station_id"]
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def route_counts(trips: DataFrame) -> DataFrame:
    """Return ``n_trips`` for each ordered pair of different stations."""
    return (
        trips.where(has_different_stations())
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.count("*").alias("n_trips"))
    )


def top_routes(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return each station's ``k`` most frequent destinations, with share and median duration."""
    routes = materialize(route_counts(trips))
    start_counts = routes.groupBy("start_station_id").agg(
        F.sum("n_trips").alias("n_starts")
    )
    ranked = top_k(
        routes, [F.desc("n_trips"), "end_station_id"], k, per=["start_station_id"]
    )
    duration_counts = (
        lookup_join(
            trips.select(*ROUTE_COLUMNS, "trip_duration"),
            ranked.select(*ROUTE_COLUMNS),
            ROUTE_COLUMNS,
        )
        .groupBy(*ROUTE_COLUMNS, "trip_duration")
        .count()
    )
    return (
        ranked.join(start_counts, "start_station_id")
        .join(
            compute_exact_median(duration_counts, "trip_duration", ROUTE_COLUMNS),
            ROUTE_COLUMNS,
            "left",
        )
        .selectExpr(
            "start_station_id",
            "rank_no",
            "end_station_id",
            "n_trips",
            "n_trips / n_starts AS share_of_starts",
            "median AS median_duration",
        )
    )


def daily_imbalance(trips: DataFrame) -> DataFrame:
    """Compute the bikes and free docks each station needs at midnight to meet that day's demand."""
    group_cols = ["station_id", "trip_date"]
    event_counts = (
        extract_station_events(trips)
        .groupBy(*group_cols, "time")
        .agg(*side_total_aggs())
    )
    return compute_running_extremes(
        event_counts, group_cols, "time", gain="n_ends", loss="n_starts"
    ).selectExpr(
        *group_cols,
        "n_starts",
        "n_ends",
        "-lowest AS bikes_needed",
        "highest AS docks_needed",
    )


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Find relocations, where a bike's start station differs from its previous end station."""
    sort_cols = ["start_time", "stop_time", *ROUTE_COLUMNS]
    distinct_trips = (
        trips.dropna(subset=["bike_id", "start_time"])
        .select("bike_id", *sort_cols)
        .distinct()
    )
    is_relocated = F.col("previous.end_station_id") != F.col("start_station_id")
    order_by = [F.asc_nulls_last(name) for name in sort_cols]
    return with_previous_row(
        distinct_trips, ["bike_id"], order_by, keep=is_relocated
    ).selectExpr(
        "bike_id",
        "previous.end_station_id AS from_station_id",
        "start_station_id AS to_station_id",
        "previous.stop_time AS left_at",
        "start_time AS found_at",
    )


def hourly_usage(trips: DataFrame) -> DataFrame:
    """Return distinct bikes, peak concurrent bikes and ride seconds per active wall-clock hour.

    A bike is in use from a trip's start up to its stop, and counts once where its trips overlap.
    """
    intervals = materialize(
        _explode_trips_by_hour(trips).select("hour", "bike_id", "begins", "ends")
    )
    events = intervals.selectExpr(
        "hour", "bike_id", "stack(2, begins, 1, ends, -1) AS (second, step)", "1 AS one"
    )
    n_events = 2 * intervals.count()
    # Size buckets to be half full on average, leaving headroom for skew between hours.
    n_tasks = choose_range_count(trips.sparkSession, 2 * n_events)
    hour_buckets = HashBuckets.of(events, ["hour"], n_tasks)
    bike_buckets = HashBuckets(["hour", "bike_id"], n_tasks)
    # An (hour, bike) group can be too large for one task only if its hour is too large as well.
    if hour_buckets.crowded:
        bike_buckets = HashBuckets.of(events, bike_buckets.keys, n_tasks)
    total_cols = {"n_trips": "step", "step_no": "one"}
    per_bike = with_running_totals(
        events, total_cols, ["second"], bike_buckets.keys, bike_buckets
    )
    changes = per_bike.selectExpr(
        "hour",
        "second",
        "int(n_trips > 0) - int(n_trips - step > 0) AS change",
        "step_no = 1 AS is_new_bike",
    ).where("change != 0")
    # Sort stops before starts on tied timestamps, so the running total never overcounts bikes.
    return (
        with_running_totals(
            changes, {"in_use": "change"}, ["second", "change"], ["hour"], hour_buckets
        )
        .groupBy("hour")
        .agg(
            F.count_if("is_new_bike").alias("n_bikes"),
            F.max("in_use").alias("peak_bikes"),
            F.expr("-sum(change * second) AS ridden"),
        )
        .selectExpr(
            f"{_EPOCH} + make_dt_interval(0, hour) AS hour_start",
            "n_bikes",
            "peak_bikes",
            "double(ridden) AS ride_seconds",
        )
    )


def _explode_trips_by_hour(trips: DataFrame) -> DataFrame:
    """Split trips into one row per ``hour``, with ``begins`` and ``ends`` offsets in seconds."""
    start, stop = (
        f"CAST({t} - {_EPOCH} AS DECIMAL(20, 6))" for t in ("start_time", "stop_time")
    )
    valid_trips = trips.where(
        "bike_id IS NOT NULL AND stop_time > start_time"
    ).selectExpr(
        "bike_id",
        f"{start} AS start",
        f"{stop} AS stop",
        f"int(floor({start} / 3600)) AS first",
    )
    return (
        explode_sequence(
            valid_trips, F.expr("int(ceil(stop / 3600)) - first"), "hour_no"
        )
        .withColumn("hour", F.expr("first + hour_no - 1"))
        .withColumn(
            "begins",
            F.expr("CAST(greatest(start - 3600L * hour, 0) AS DECIMAL(10, 6))"),
        )
        .withColumn(
            "ends", F.expr("CAST(least(stop - 3600L * hour, 3600) AS DECIMAL(10, 6))")
        )
    )
