"""DuckDB SQL equivalents of the trip and route queries."""

from roamrank.plans.shared_sql import (
    SIDE_TOTAL_AGGS,
    TRIP_SIDES,
    TRIP_DISTANCE_M,
    time_of_day,
)

_TRIP_COLUMNS = "bike_id, start_time, stop_time, start_station_id, end_station_id"
_TIME_OF_DAY_COLUMNS = f"""{time_of_day("start_time")} AS start_time_of_day,
    {time_of_day("stop_time")} AS end_time_of_day"""

TRIP_DISTANCES = f"""
SELECT bike_id, start_time, start_station_id, end_station_id, {TRIP_DISTANCE_M} AS distance_m
FROM trips WHERE start_station_id != end_station_id
"""

TIME_OF_DAY_BUCKETS = f"SELECT {_TRIP_COLUMNS}, {_TIME_OF_DAY_COLUMNS} FROM trips"

WEEKDAY_TRIPS = f"""
SELECT {_TRIP_COLUMNS}, (dayofweek(start_time) + 1)::INT AS weekday, {_TIME_OF_DAY_COLUMNS}
FROM trips WHERE dayname(start_time) IN ('Wednesday', 'Sunday')
"""

TOP_ROUTES = """
SELECT start_station_id,
       row_number() OVER (station ORDER BY count(*) DESC, end_station_id)::INT AS rank_no,
       end_station_id, count(*) AS n_trips,
       count(*) / sum(count(*)) OVER station AS share_of_starts,
       median(trip_duration::DOUBLE) AS median_duration
FROM trips WHERE start_station_id != end_station_id
GROUP BY start_station_id, end_station_id
WINDOW station AS (PARTITION BY start_station_id)
QUALIFY rank_no <= 10
"""

BIKE_RELOCATIONS = f"""
SELECT bike_id, lag(end_station_id) OVER bike AS from_station_id, start_station_id AS to_station_id,
       lag(stop_time) OVER bike AS left_at, start_time AS found_at
FROM (SELECT DISTINCT {_TRIP_COLUMNS} FROM trips WHERE bike_id IS NOT NULL AND start_time IS NOT NULL)
WINDOW bike AS (
    PARTITION BY bike_id ORDER BY start_time, stop_time, start_station_id, end_station_id)
QUALIFY from_station_id != to_station_id
"""

DAILY_IMBALANCE = f"""
SELECT station_id, trip_date, {SIDE_TOTAL_AGGS},
       greatest(0, -min(balance))::BIGINT AS bikes_needed,
       greatest(0, max(balance))::BIGINT AS docks_needed
FROM (
    SELECT *, sum(if(side = 'end', 1, -1))
                  OVER (PARTITION BY station_id, trip_date ORDER BY side_time) AS balance
    FROM {TRIP_SIDES} WHERE station_id IS NOT NULL AND side_time IS NOT NULL
) GROUP BY station_id, trip_date
"""

HOURLY_USAGE = """
WITH uses AS (
    SELECT DISTINCT hour_start, bike_id, greatest(start_time, hour_start) AS begins,
           least(stop_time, hour_start + INTERVAL 1 HOUR) AS ends
    FROM (FROM trips WHERE bike_id IS NOT NULL AND stop_time > start_time),
         unnest(range(date_trunc('hour', start_time), stop_time, INTERVAL 1 HOUR)) hours(hour_start)
),
stretches AS (
    SELECT *, epoch_us(lead(moment) OVER (PARTITION BY hour_start ORDER BY moment))
              - epoch_us(moment) AS micros
    FROM (SELECT DISTINCT hour_start, unnest([begins, ends]) AS moment FROM uses)
),
loads AS (
    SELECT hour_start, micros, count(DISTINCT bike_id) AS in_use
    FROM stretches JOIN uses USING (hour_start)
    WHERE begins <= moment AND moment < ends GROUP BY hour_start, moment, micros
),
used AS (SELECT hour_start, count(DISTINCT bike_id) AS n_bikes FROM uses GROUP BY hour_start)
SELECT hour_start, n_bikes, max(in_use) AS peak_bikes, sum(in_use * micros) / 1e6 AS ride_seconds
FROM loads JOIN used USING (hour_start) GROUP BY ALL
"""
