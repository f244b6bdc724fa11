"""Trip-level transformations: start and end sides, distances, weekdays and validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions import geo, times
from roamrank.scaling.joins import lookup_join
from roamrank.scaling.ordered import explode_sequence, compute_exact_median
from roamrank.storage.scratch import materialize

# Maps each side of a trip to its timestamp column.
SIDE_TIME_COLUMNS = {"start": "start_time", "end": "stop_time"}
COORDINATE_COLUMNS = ("start_lat", "start_lon", "end_lat", "end_lon")
REPORT_WEEKDAYS = (times.WEDNESDAY, times.SUNDAY)


def explode_trip_sides(trips: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode each trip into a start row and an end row in a single scan.

    Rows contain ``side, station_id, station_name, lat, lon, time``. ``extra_cols`` are trip-level
    columns to include on both rows.
    """
    side_fields = ("station_id", "station_name", "lat", "lon")
    source_cols = {name: (f"start_{name}", f"end_{name}") for name in side_fields}
    # Selecting each column by side, rather than exploding structs, preserves column pruning.
    side_cols = [
        F.expr(f"if(side = 'start', {start}, {end}) AS {name}")
        for name, (start, end) in {
            **source_cols,
            "time": SIDE_TIME_COLUMNS.values(),
        }.items()
    ]
    exploded = trips.withColumn("side", F.explode(F.lit(list(SIDE_TIME_COLUMNS))))
    return exploded.select(*extra_cols, "side", *side_cols)


def nullify_end_columns(trips: DataFrame) -> DataFrame:
    """Set the end-side columns to null so that start-only queries neither read nor count them."""
    end_cols = {name for name in trips.columns if name.startswith("end_")} | {
        SIDE_TIME_COLUMNS["end"]
    }
    return trips.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in trips.dtypes
            if name in end_cols
        }
    )


def extract_station_events(trips: DataFrame) -> DataFrame:
    """Return trip sides that have a station id and time, adding ``trip_date`` and ``time_of_day``."""
    events = explode_trip_sides(trips).where(
        "station_id IS NOT NULL AND time IS NOT NULL"
    )
    return events.withColumns(
        {"trip_date": times.date_of("time"), "time_of_day": times.time_of_day("time")}
    )


def side_total_aggs(weight: Column | None = None) -> list[Column]:
    """Build ``n_starts`` and ``n_ends`` aggregates, optionally weighting each row by ``weight``."""
    row_weight = F.lit(1) if weight is None else weight
    return [
        F.sum(F.when(F.col("side") == side, row_weight).otherwise(0)).alias(
            f"n_{side}s"
        )
        for side in SIDE_TIME_COLUMNS
    ]


def side_mean_aggs(count_col: str = "n_trips") -> list[Column]:
    """Build ``mean_starts`` and ``mean_ends`` aggregates over one count per side and active day."""
    return [
        F.avg(F.when(F.col("side") == side, F.col(count_col))).alias(f"mean_{side}s")
        for side in SIDE_TIME_COLUMNS
    ]


def with_times_of_day(trips: DataFrame) -> DataFrame:
    """Add ``start_time_of_day`` and ``end_time_of_day``."""
    return trips.withColumns(
        {
            f"{side}_time_of_day": times.time_of_day(time_col)
            for side, time_col in SIDE_TIME_COLUMNS.items()
        }
    )


def filter_by_start_weekday(
    trips: DataFrame, weekdays: Sequence[int] = REPORT_WEEKDAYS
) -> DataFrame:
    """Keep trips that start on one of ``weekdays`` (1 is Sunday) and add a ``weekday`` column."""
    with_weekday = trips.withColumn("weekday", F.dayofweek("start_time"))
    return with_weekday.where(F.col("weekday").isin(*weekdays))


def has_different_stations() -> Column:
    """True for a trip between two known, different stations."""
    return F.col("start_station_id") != F.col("end_station_id")


def distance_m() -> Column:
    """Return a trip's start-to-end distance in metres, or null if either point is invalid."""
    return geo.distance_km(*COORDINATE_COLUMNS) * 1000


def compute_trip_distances(trips: DataFrame) -> DataFrame:
    """Keep trips between different stations and add ``distance_m``."""
    return trips.where(has_different_stations()).withColumn("distance_m", distance_m())


def has_valid_coordinates() -> Column:
    return geo.is_valid_point(*COORDINATE_COLUMNS[:2]) & geo.is_valid_point(
        *COORDINATE_COLUMNS[2:]
    )


def get_valid_distance_trips(trips: DataFrame) -> DataFrame:
    """Return trips eligible for distance statistics: different stations and valid coordinates."""
    return compute_trip_distances(trips.where(has_valid_coordinates()))


def summarize_distances(
    distances: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, max, mean, sample standard deviation and exact median of ``distance_m``.

    Trips are scanned once and reduced to a count per distinct distance. To avoid catastrophic
    cancellation, values are centred on the median, which is within one standard deviation of the mean.
    """
    distance_counts = materialize(distances.groupBy(*group_cols, "distance_m").count())
    medians = compute_exact_median(distance_counts, "distance_m", group_cols)
    if group_cols:
        # A struct key makes the join null-safe, because null struct fields compare equal.
        group_key = F.struct(*group_cols).alias("group")
        medians = materialize(medians.select(group_key, "median"))
        counts_with_median = lookup_join(
            distance_counts.select("*", group_key), medians, ["group"]
        )
    else:
        counts_with_median = distance_counts.withColumn(
            "median", F.lit(medians.first()[0]).cast("double")
        )
    n = F.sum("count")
    offset = F.col("distance_m") - F.col("median")
    sum_offsets = F.sum(F.col("count") * offset)
    sum_squares = F.sum(F.col("count") * offset * offset)
    return counts_with_median.groupBy(*group_cols).agg(
        F.coalesce(n, F.lit(0)).alias("n_trips"),
        F.max("distance_m").alias("max_m"),
        (F.max("median") + sum_offsets / n).alias("mean_m"),
        F.sqrt(F.try_divide(sum_squares - sum_offsets * sum_offsets / n, n - 1)).alias(
            "stddev_m"
        ),
        F.max("median").alias("median_m"),
    )


def distance_stats(trips: DataFrame) -> DataFrame:
    """Return a single row of distance statistics over all eligible trips."""
    return summarize_distances(get_valid_distance_trips(trips))


def approx_distance_quantiles(
    trips: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate distance percentiles per month and for ``all``, with rank error up to ``1 / accuracy``."""
    fractions = [percent / 100 for percent in percents]
    return (
        get_valid_distance_trips(trips)
        .where(F.col("start_time").isNotNull())
        .withColumn("trip_month", times.month_label("start_time"))
        .rollup("trip_month")
        .agg(
            F.count("*").alias("n_trips"),
            F.percentile_approx("distance_m", fractions, accuracy).alias("distance_m"),
        )
        .withColumn("pct", F.lit(list(percents)))
        .select("trip_month", "n_trips", F.inline(F.arrays_zip("pct", "distance_m")))
        .fillna({"trip_month": "all"})
        .select("trip_month", "pct", "n_trips", "distance_m")
    )


def with_validation_status(trips: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first validation status that applies to each trip.

    The errors are ``missing_time``, ``stop_before_start``, ``missing_station`` and
    ``bad_coordinates``. Valid rows are marked ``ok``, and their extra duplicates ``repeat``.
    """
    at_origin = "(start_lat = 0 AND start_lon = 0) OR (end_lat = 0 AND end_lon = 0)"
    status = (
        F.when(F.expr("start_time IS NULL OR stop_time IS NULL"), "missing_time")
        .when(F.expr("stop_time < start_time"), "stop_before_start")
        .when(
            F.expr("start_station_id IS NULL OR end_station_id IS NULL"),
            "missing_station",
        )
        .when(has_valid_coordinates() & ~F.expr(at_origin), "ok")
        .otherwise("bad_coordinates")
    )
    with_status = trips.withColumn("verdict", status)
    valid_counts = with_status.where("verdict = 'ok'").groupBy(*trips.columns).count()
    duplicates = explode_sequence(
        valid_counts.withColumn("verdict", F.lit("repeat")), F.col("count") - 1, "copy"
    )
    return (
        valid_counts.select(*trips.columns, F.lit("ok").alias("verdict"))
        .unionByName(duplicates.drop("count", "copy"))
        .unionByName(with_status.where("verdict != 'ok'"))
    )
