"""Streaming aggregations over trips.

Trips can arrive days late and must still be counted, so none of these jobs sets a watermark.
Results are partitioned by week, and each batch rewrites only the affected partitions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roamrank.functions import times
from roamrank.operators import trips as trip_ops
from roamrank.operators.zone_traffic import compute_hourly_traffic
from roamrank.operators.zones import ZoneGrid
from roamrank.storage.scratch import materialize
from roamrank.storage.table import VersionedTable
from roamrank.streaming.runtime import get_result_table, start

COUNT_COLUMNS = ("n_starts", "n_ends")


def _truncate_to_week(time_col: str) -> str:
    return f"trunc(CAST({time_col} AS DATE), 'week')"


def _sum_counts(key: list[str], counts: DataFrame) -> DataFrame:
    return counts.groupBy(*key).agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )


def station_traffic(
    trips: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain trip start and end counts per station, date and time of day."""
    key = ["station_id", "trip_date", "time_of_day"]
    table = get_result_table(trips.sparkSession, output, _truncate_to_week("trip_date"))

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            trip_ops.extract_station_events(batch_df)
            .groupBy(*key)
            .agg(*trip_ops.side_total_aggs())
        )
        table.merge(counts, partial(_sum_counts, key), batch_id)

    return start(trips, output, apply_batch, every)


def zone_traffic(
    trips: DataFrame, zones: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly trip start and end counts per zone. Zone lookups are redone in each batch."""
    grid = ZoneGrid.build(zones)
    table = get_result_table(
        trips.sparkSession, output, _truncate_to_week("hour_start")
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        sum_by_zone_hour = partial(_sum_counts, ["zone_name", "hour_start"])
        table.merge(compute_hourly_traffic(batch_df, grid), sum_by_zone_hour, batch_id)

    return start(trips, output, apply_batch, every)


def distance_stats(
    trips: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain daily distance statistics, deduplicating redelivered trips.

    Processed trips are tracked in a table rather than in the streaming state store. This state
    never expires, and a table lets each batch read only the weekly partitions it needs.
    """
    spark = trips.sparkSession
    processed_trips = VersionedTable(
        spark, f"{output}/counted", _truncate_to_week("start_time")
    )
    table = get_result_table(spark, output)
    valid_trips = trips.where(
        trip_ops.has_different_stations() & trip_ops.has_valid_coordinates()
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_trips = materialize(processed_trips.unseen(batch_df))
        distance_m = trip_ops.distance_m()
        daily_stats = new_trips.groupBy(
            times.date_of("start_time").alias("trip_date")
        ).agg(
            F.count("*").alias("n_trips"),
            F.max(distance_m).alias("max_m"),
            F.avg(distance_m).alias("mean_m"),
            F.stddev_samp(distance_m).alias("stddev_m"),
        )
        # Record trips last, so a failure between the writes yields the same new trips on replay.
        table.merge(daily_stats, _merge_daily_stats, batch_id)
        processed_trips.append(new_trips, batch_id)

    return start(
        valid_trips.where(F.col("start_time").isNotNull()), output, apply_batch, every
    )


def _merge_daily_stats(parts: DataFrame) -> DataFrame:
    """Merge partial statistics per date, adding the within- and between-group sums of squares."""
    n = F.col("n_trips")
    by_date = Window.partitionBy("trip_date")
    ss_within = (n - 1) * F.pow(F.coalesce("stddev_m", F.lit(0.0)), 2)
    ss_between = n * F.pow(F.col("mean_m") - F.col("pooled_mean"), 2)
    return (
        parts.withColumn(
            "pooled_mean",
            F.sum(n * F.col("mean_m")).over(by_date) / F.sum(n).over(by_date),
        )
        .groupBy("trip_date")
        .agg(
            F.sum(n).alias("n_trips"),
            F.max("max_m").alias("max_m"),
            F.max("pooled_mean").alias("mean_m"),
            F.sqrt(F.try_divide(F.sum(ss_within + ss_between), F.sum(n) - 1)).alias(
                "stddev_m"
            ),
        )
    )
