"""Station locations and station traffic by day and time of day.

Daily means cover active days only: days on which a group has no trips are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions import geo, times
from roamrank.functions.numbers import to_fixed_point
from roamrank.operators.point_index import PointIndex
from roamrank.operators.trips import (
    REPORT_WEEKDAYS,
    filter_by_start_weekday,
    side_mean_aggs,
    extract_station_events,
    explode_trip_sides,
    nullify_end_columns,
)
from roamrank.scaling.joins import lookup_join
from roamrank.scaling.ranking import top_k
from roamrank.storage.scratch import materialize

# Ways to group by day: by calendar date, or by day of month (which merges days across months).
DAY_EXTRACTORS = {"date": times.date_of, "day_of_month": F.dayofmonth}
LOCATION_KEYS = ("side", "station_id", "lat", "lon")
WEEKDAY_SECTIONS = {"wednesday": times.WEDNESDAY, "sunday": times.SUNDAY}


def get_station_locations(trips: DataFrame) -> DataFrame:
    """Return the distinct ``side, station_id, lat, lon`` rows as reported, including nulls."""
    return explode_trip_sides(trips).select(*LOCATION_KEYS).distinct()


def count_trips_by_location(trips: DataFrame) -> DataFrame:
    """Compute ``n_trips`` per side and station location, keeping groups with null keys."""
    grouped = explode_trip_sides(trips).groupBy(*LOCATION_KEYS)
    return grouped.agg(F.count("*").alias("n_trips"))


def build_station_directory(trips: DataFrame) -> DataFrame:
    """List each valid station location with its latest name, active period and ``is_current`` flag."""
    location_cols = ["station_id", "lat", "lon"]
    name_history = (
        extract_station_events(trips)
        .where(geo.is_valid_point())
        .groupBy(*location_cols, "station_name")
        .agg(
            F.count("*").alias("n"),
            F.min("time").alias("first"),
            F.max("time").alias("last"),
        )
    )
    latest_name = F.when(
        F.col("station_name").isNotNull(),
        F.struct(_latest_first_sort_key("last"), "station_name"),
    )
    history = materialize(
        name_history.groupBy(*location_cols).agg(
            F.min(latest_name)["station_name"].alias("station_name"),
            F.sum("n").alias("n_events"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )
    current_locations = top_k(
        history, [F.desc("last_seen"), "lat", "lon"], 1, per=["station_id"]
    )
    return history.join(
        current_locations.select(*location_cols, "rank_no"), location_cols, "left"
    ).select(*history.columns, F.col("rank_no").isNotNull().alias("is_current"))


def _latest_first_sort_key(time_col: str) -> Column:
    """Return a sort key that orders later wall-clock times first."""
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' - {time_col}")


def snap_to_stations(trips: DataFrame) -> DataFrame:
    """Find the nearest known station location for each valid point without a station id."""
    points = materialize(
        explode_trip_sides(trips)
        .where(geo.is_valid_point())
        .groupBy(F.lit(0).alias("group"), F.col("station_id").alias("id"), "lat", "lon")
        .agg(F.count("*").alias("n_points"))
    )
    unassigned_points = points.where(F.col("id").isNull())
    index = PointIndex.build(points.where(F.col("id").isNotNull()), per_coordinate=1)
    candidates = index.neighbours_of(
        unassigned_points.select("group", "lat", "lon"), k=1
    ).select(
        "lat",
        "lon",
        F.col("match.id").alias("station_id"),
        geo.distance_km("lat", "lon", "match.lat", "match.lon").alias("km"),
    )
    nearest = top_k(
        candidates, [to_fixed_point("km"), "station_id"], 1, per=["lat", "lon"]
    )
    return unassigned_points.join(nearest, ["lat", "lon"], "left").selectExpr(
        "lat", "lon", "n_points", "station_id", "km * 1000 AS distance_m"
    )


def _count_sides_by_day(sides: DataFrame, day_key: str, *group_cols: str) -> DataFrame:
    if day_key not in DAY_EXTRACTORS:
        raise ValueError(
            f"a day is one of {', '.join(DAY_EXTRACTORS)}, not {day_key!r}"
        )
    return (
        sides.where(F.col("time").isNotNull())
        .withColumn("time_of_day", times.time_of_day("time"))
        .groupBy(
            "side",
            "station_id",
            *group_cols,
            DAY_EXTRACTORS[day_key]("time").alias("day"),
        )
        .agg(F.count("*").alias("n_trips"))
    )


def _is_station_with_starts_and_ends() -> Column:
    return F.expr(
        "station_id IS NOT NULL AND mean_starts IS NOT NULL AND mean_ends IS NOT NULL"
    )


def count_daily_trips(trips: DataFrame, day_key: str = "date") -> DataFrame:
    """Compute ``n_trips`` per side, station and that side's ``trip_date`` or ``day_of_month``."""
    day_col = "trip_date" if day_key == "date" else day_key
    return _count_sides_by_day(explode_trip_sides(trips), day_key).withColumnRenamed(
        "day", day_col
    )


def compute_daily_means(trips: DataFrame, day_key: str = "date") -> DataFrame:
    """Compute mean daily starts and ends for each station that has both."""
    daily_counts = _count_sides_by_day(explode_trip_sides(trips), day_key)
    return (
        daily_counts.groupBy("station_id")
        .agg(*side_mean_aggs())
        .where(_is_station_with_starts_and_ends())
    )


def compute_time_of_day_means(trips: DataFrame, day_key: str = "date") -> DataFrame:
    """Compute daily ``mean_trips`` per side, station and time of day, keeping null station ids."""
    daily_counts = _count_sides_by_day(
        explode_trip_sides(trips), day_key, "time_of_day"
    )
    grouped = daily_counts.groupBy("side", "station_id", "time_of_day")
    return grouped.agg(F.avg("n_trips").alias("mean_trips"))


def with_locations(metrics: DataFrame, locations: DataFrame) -> DataFrame:
    """Join ``metrics`` to the ``locations`` from :func:`get_station_locations` by side and station.

    Rows with a null station id have no location, so they appear once, with null coordinates.
    """
    located_metrics = lookup_join(locations, metrics, ["side", "station_id"])
    null_station_metrics = metrics.where(F.col("station_id").isNull())
    return null_station_metrics.unionByName(located_metrics, allowMissingColumns=True)


def build_time_of_day_profile(trips: DataFrame, day_key: str = "date") -> DataFrame:
    """Return :func:`compute_time_of_day_means` repeated for each of a station's locations."""
    return with_locations(
        materialize(compute_time_of_day_means(trips, day_key)),
        get_station_locations(trips),
    ).select("side", "station_id", "time_of_day", "lat", "lon", "mean_trips")


def build_heatmap_points(trips: DataFrame) -> DataFrame:
    """Return valid start locations per time of day, weighted by their station's mean starts."""
    valid_points = build_time_of_day_profile(nullify_end_columns(trips)).where(
        geo.is_valid_point()
    )
    return valid_points.selectExpr(
        "time_of_day", "station_id", "lat", "lon", "mean_trips AS mean_starts"
    )


def compute_weekday_means(
    trips: DataFrame, weekdays: Sequence[int] = REPORT_WEEKDAYS, day_key: str = "date"
) -> DataFrame:
    """Compute mean starts and ends per start weekday, station and time of day.

    A trip's end is attributed to the weekday it started on, even if it ends after midnight.
    """
    sides = explode_trip_sides(filter_by_start_weekday(trips, weekdays), "weekday")
    return (
        _count_sides_by_day(sides, day_key, "weekday", "time_of_day")
        .groupBy("weekday", "station_id", "time_of_day")
        .agg(*side_mean_aggs())
        .where(_is_station_with_starts_and_ends())
    )


def compute_base_counts(trips: DataFrame) -> DataFrame:
    """Compute ``n_trips`` per side, station, location, start date, day of month and time of day."""
    sides = explode_trip_sides(trips, times.date_of("start_time").alias("start_date"))
    time_cols = F.dayofmonth("time").alias("day"), times.time_of_day("time").alias(
        "time_of_day"
    )
    grouped = sides.groupBy(*LOCATION_KEYS, "start_date", *time_cols)
    return grouped.agg(F.count("*").alias("n_trips"))


def roll_up_monthly_traffic(base_counts: DataFrame) -> DataFrame:
    """Compute the ``daily``, ``time_of_day``, ``wednesday`` and ``sunday`` means per start month.

    All four sections are rolled up from the output of :func:`compute_base_counts`.
    """
    sections = F.array(
        F.lit("daily"),
        F.lit("time_of_day"),
        *[
            F.when(F.col("weekday") == weekday, name)
            for name, weekday in WEEKDAY_SECTIONS.items()
        ],
    )
    group_cols = ["month", "section", "station_id", "time_of_day"]
    return (
        base_counts.dropna(subset=["start_date", "day"])
        .withColumn("month", F.trunc("start_date", "month"))
        .withColumn("weekday", F.dayofweek("start_date"))
        .withColumn("section", F.explode(sections))
        .where(F.col("section").isNotNull())
        .withColumn("time_of_day", F.expr("if(section = 'daily', 'all', time_of_day)"))
        .groupBy(*group_cols, "side", "day")
        .agg(F.sum("n_trips").alias("n_trips"))
        .groupBy(times.month_label("month").alias("trip_month"), *group_cols[1:])
        .agg(*side_mean_aggs())
        .where((F.col("section") == "time_of_day") | _is_station_with_starts_and_ends())
    )
