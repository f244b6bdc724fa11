"""Station demand analysis: usage profile clustering and trip start forecasting."""

from __future__ import annotations

import datetime
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions import times
from roamrank.functions.numbers import euclidean_distance
from roamrank.operators.trips import (
    SIDE_TIME_COLUMNS,
    extract_station_events,
    nullify_end_columns,
)
from roamrank.scaling.tasks import run_concurrently
from roamrank.storage.scratch import materialize

# The order of the elements in a usage profile vector.
PROFILE_SLOTS = [
    (side, period) for side in SIDE_TIME_COLUMNS for period in times.TIMES_OF_DAY
]


class UsageClusters(NamedTuple):
    stations: DataFrame
    centres: DataFrame


def build_usage_profiles(trips: DataFrame, event_threshold: int = 10) -> DataFrame:
    """Compute each station's ``profile``: the distribution of its starts and ends by time of day.

    Only stations with more than ``event_threshold`` events are included.
    """
    shares = [
        F.expr(f"count_if(side = '{side}' AND time_of_day = '{period}') / count(*)")
        for side, period in PROFILE_SLOTS
    ]
    return (
        extract_station_events(trips)
        .groupBy("station_id")
        .agg(F.count("*").alias("n_events"), F.array(*shares).alias("profile"))
        .where(F.col("n_events") > event_threshold)
    )


def cluster_usage_profiles(
    trips: DataFrame,
    k: int = 4,
    event_threshold: int = 10,
    seed: int = 42,
    restarts: int = 3,
) -> UsageClusters:
    """Assign usage profiles to ``k`` clusters, numbered from 1, by the lowest-cost k-means run."""
    profiles = materialize(build_usage_profiles(trips, event_threshold))
    # MLlib fails if asked for more clusters than there are distinct points.
    k = profiles.select("profile").distinct().limit(k).count()
    if k < 2:
        labelled = profiles.withColumn("prediction", F.lit(0))
    else:
        features = profiles.withColumn("features", array_to_vector("profile"))
        estimators = [
            KMeans(k=k, seed=seed + run, maxIter=100) for run in range(restarts)
        ]
        models = run_concurrently(
            trips.sparkSession,
            lambda kmeans: kmeans.fit(features),
            estimators,
            restarts,
        )
        labelled = min(models, key=lambda model: model.summary.trainingCost).transform(
            features
        )
    labelled = labelled.select(
        *profiles.columns, (F.col("prediction") + 1).alias("cluster_id")
    )
    centroid = F.array(
        *[F.avg(F.col("profile")[slot]) for slot in range(len(PROFILE_SLOTS))]
    )
    centres = labelled.groupBy("cluster_id").agg(
        F.count("*").alias("n_stations"), centroid.alias("centre")
    )
    distance = euclidean_distance("profile", "centre").alias("centre_distance")
    with_centres = labelled.join(
        F.broadcast(centres), "cluster_id"
    )  # At most k rows to broadcast
    stations = with_centres.select("station_id", "n_events", "cluster_id", distance)
    return UsageClusters(stations, centres)


def forecast_starts(
    trips: DataFrame,
    start_date: datetime.date,
    days: int = 7,
    prior_weight: float = 30.0,
) -> DataFrame:
    """Forecast each station's starts per date and time of day from trips before ``start_date``.

    A week has eight slots: four times of day, on weekdays and at weekends. Each station's
    historical distribution over the slots is smoothed towards the citywide one with a pseudo-count
    of ``prior_weight`` trips, which stabilizes estimates for low-volume stations. The result also
    includes the station's overall mean as ``baseline`` and the actual count as ``n_starts``.
    """
    if days < 1:
        raise ValueError(f"a forecast covers at least one day, not {days}")
    forecast_keys = ["station_id", "trip_date", "time_of_day"]
    slot_keys = ["is_weekend", "time_of_day"]
    starts = materialize(
        extract_station_events(nullify_end_columns(trips))
        .groupBy(*forecast_keys)
        .agg(F.count("*").alias("n"))
    )
    history = starts.where(F.col("trip_date") < start_date).withColumn(
        "is_weekend", _is_weekend()
    )
    history_start, city_total = history.agg(F.min("trip_date"), F.sum("n")).first()
    n_days = (start_date - (history_start or start_date)).days
    n_weekend_days = sum(
        (start_date.weekday() - lag) % 7 >= 5 for lag in range(1, n_days + 1)
    )

    per_station = history.groupBy("station_id").agg(F.sum("n").alias("n_station"))
    per_station_slot = history.groupBy("station_id", *slot_keys).agg(
        F.sum("n").alias("n_own")
    )
    per_slot = history.groupBy(*slot_keys).agg(
        (F.sum("n") / city_total).alias("city_share")
    )
    smoothed_count = F.col("n_own") + prior_weight * F.col("city_share")
    slot_starts = (
        F.col("n_station") * smoothed_count / (F.col("n_station") + prior_weight)
    )
    slot_days = F.when(F.col("is_weekend"), n_weekend_days).otherwise(
        n_days - n_weekend_days
    )
    baseline = F.col("n_station") / (n_days * len(times.TIMES_OF_DAY))
    horizon = F.sequence(
        F.lit(start_date), F.lit(start_date + datetime.timedelta(days - 1))
    )
    return (
        per_station.withColumn("trip_date", F.explode(horizon))
        .withColumn("time_of_day", F.explode(F.lit(list(times.TIMES_OF_DAY))))
        .withColumn("is_weekend", _is_weekend())
        .join(
            F.broadcast(per_slot), slot_keys, "left"
        )  # At most eight rows to broadcast
        .join(per_station_slot, ["station_id", *slot_keys], "left")
        .join(starts.where(F.col("trip_date") >= start_date), forecast_keys, "left")
        .fillna(0, ["n", "n_own", "city_share"])
        .select(
            *forecast_keys,
            F.col("n").alias("n_starts"),
            baseline.alias("baseline"),
            F.coalesce(F.try_divide(slot_starts, slot_days), baseline).alias(
                "forecast"
            ),
        )
    )


def _is_weekend() -> Column:
    return F.dayofweek("trip_date").isin(times.SATURDAY, times.SUNDAY)
