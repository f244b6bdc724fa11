"""Compare every query that has an exact result with its DuckDB reference SQL."""

import pyarrow.parquet as pq
import pytest

from roamrank.plans import (
    genres,
    genres_sql,
    loads,
    loads_sql,
    models,
    models_sql,
    places,
    places_sql,
    products,
    products_sql,
    reports,
    reports_sql,
    similarity,
    similarity_sql,
    stations,
    stations_sql,
    streams,
    streams_sql,
    trips,
    trips_sql,
    zones,
    zones_sql,
)
from tests.hostile_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    make_table_from_dicts,
    plans_that_run,
    get_sample_dir,
    started_together,
)

SQL_BY_QUERY = {
    reports.place_distance_report: reports_sql.PLACE_DISTANCES,
    reports.product_rating_report: reports_sql.PRODUCT_RATINGS,
    reports.similar_movies_report: reports_sql.SIMILAR_MOVIES,
    reports.zone_traffic_report: reports_sql.ZONE_TRAFFIC,
    reports.trip_distance_report: reports_sql.TRIP_DISTANCES,
    reports.station_traffic_report: reports_sql.STATION_TRAFFIC,
    reports.genre_rankings_report: reports_sql.GENRE_RANKINGS,
    loads.places_csv_load: loads_sql.PARSED_PLACES,
    loads.trips_csv_load: loads_sql.PARSED_TRIPS,
    loads.ratings_csv_infer_schema: loads_sql.INFERRED_RATING_SCHEMAS,
    loads.catalog_json_load: loads_sql.PARSED_CATALOG,
    loads.zones_geojson_load: zones_sql.ZONE_VERTICES,
    loads.trip_validation: loads_sql.TRIP_VERDICTS,
    loads.trips_incremental_load: loads_sql.LOADED_TRIP_COUNTS,
    loads.movie_ratings_upsert: loads_sql.MERGED_RATINGS,
    loads.catalog_upsert: loads_sql.MERGED_CATALOG,
    loads.places_upsert: loads_sql.MERGED_PLACES,
    places.distance_to_point: places_sql.DISTANCE_TO_POINT,
    places.nearest_places: places_sql.NEAREST_PLACES,
    places.place_pairs_within_radius: places_sql.PAIRS_WITHIN_RADIUS,
    places.closest_pairs: places_sql.CLOSEST_PAIRS,
    places.farthest_pairs: places_sql.FARTHEST_PAIRS,
    places.extreme_pairs: places_sql.EXTREME_PAIRS,
    places.district_extreme_pairs: places_sql.DISTRICT_EXTREME_PAIRS,
    places.nearest_places_per_place: places_sql.NEAREST_NEIGHBOURS,
    places.place_density_clusters: places_sql.DENSITY_CLUSTERS,
    places.place_register_consolidation: places_sql.VENUES,
    trips.fleet_usage_report: trips_sql.HOURLY_USAGE,
    trips.trip_distances: trips_sql.TRIP_DISTANCES,
    trips.time_of_day_buckets: trips_sql.TIME_OF_DAY_BUCKETS,
    trips.weekday_trips: trips_sql.WEEKDAY_TRIPS,
    trips.top_routes_per_station: trips_sql.TOP_ROUTES,
    trips.bike_relocations: trips_sql.BIKE_RELOCATIONS,
    trips.station_daily_imbalance: trips_sql.DAILY_IMBALANCE,
    stations.station_locations: stations_sql.LOCATIONS,
    stations.station_trip_counts: stations_sql.LOCATION_COUNTS,
    stations.station_directory: stations_sql.DIRECTORY,
    stations.snap_to_nearest_station: stations_sql.SNAPPED_POINTS,
    stations.station_daily_counts: stations_sql.DAILY_COUNTS,
    stations.station_daily_means: stations_sql.DAILY_MEANS,
    stations.station_time_of_day_means: stations_sql.TIME_OF_DAY_MEANS,
    stations.station_time_of_day_profile: stations_sql.TIME_OF_DAY_PROFILE,
    stations.station_weekday_means: stations_sql.WEEKDAY_MEANS,
    stations.heatmap_frames: stations_sql.HEATMAP_POINTS,
    zones.station_zones: zones_sql.STATION_ZONES,
    zones.station_zone_counts: zones_sql.STATION_ZONE_COUNTS,
    zones.zone_trip_counts: zones_sql.ZONE_COUNTS,
    zones.two_sided_zone_totals: zones_sql.TWO_SIDED_TOTALS,
    zones.zone_trip_totals: zones_sql.ZONE_BALANCE,
    zones.busiest_zones: zones_sql.BUSIEST_ZONES,
    zones.zone_flow_matrix: zones_sql.FLOW_MATRIX,
    zones.zone_distance_stats: zones_sql.DISTANCE_STATS,
    zones.zone_weekday_profile: zones_sql.WEEKDAY_PROFILE,
    products.mean_rating: products_sql.MEAN_RATING,
    products.low_ratings_with_titles: products_sql.LOW_RATINGS_WITH_TITLES,
    products.distinct_low_ratings: products_sql.LOW_RATED_TITLES,
    products.lowest_rated_titles: products_sql.LOWEST_RATED_TITLES,
    products.low_rated_titles_export: products_sql.LOW_RATED_TITLES,
    products.lowest_mean_rated_products: products_sql.LOWEST_MEAN_RATED,
    products.brand_rating_summary: products_sql.BRAND_SUMMARY,
    products.better_rated_alternatives: products_sql.BETTER_ALTERNATIVES,
    products.copurchase_groups: products_sql.COPURCHASE_GROUPS,
    genres.movie_genres: genres_sql.ALL_GENRES,
    genres.selected_movie_genres: genres_sql.SELECTED_GENRES,
    genres.genre_counts: genres_sql.GENRE_COUNTS,
    genres.genre_ratings: genres_sql.GENRE_RATINGS,
    genres.genre_movie_stats: genres_sql.MOVIE_STATS,
    genres.genre_most_rated: genres_sql.MOST_RATED,
    genres.genre_least_rated: genres_sql.LEAST_RATED,
    genres.genre_best_rated: genres_sql.BEST_RATED,
    genres.genre_worst_rated: genres_sql.WORST_RATED,
    genres.genre_rating_trend: genres_sql.RATING_TREND,
    genres.best_unseen_in_favourite_genre: genres_sql.BEST_UNSEEN,
    similarity.movie_similarity_scores: similarity_sql.SIMILARITY_TO_TARGET,
    similarity.mean_vector_similarity: similarity_sql.MEAN_VECTOR_SIMILARITY,
    similarity.similar_movies_per_movie: similarity_sql.SIMILAR_MOVIES,
    similarity.neighbour_rating_predictions: similarity_sql.NEIGHBOUR_PREDICTIONS,
    models.ratings_train_test_split: models_sql.TRAIN_TEST_SPLIT,
    models.mean_baseline_predictions: models_sql.BASELINE_PREDICTIONS,
    models.baseline_rmse: models_sql.BASELINE_ERROR,
    streams.stream_station_traffic: streams_sql.STATION_TRAFFIC,
    streams.stream_zone_traffic: streams_sql.ZONE_TRAFFIC,
    streams.stream_trip_distance_stats: streams_sql.DISTANCE_STATS,
    streams.stream_genre_leaderboard: streams_sql.GENRE_LEADERBOARD,
    streams.stream_low_rating_feed: streams_sql.LOW_RATING_FEED,
}


@pytest.fixture(scope="module", params=["sample", "hostile"])
def data_dir(spark, request, tmp_path_factory):
    if request.param == "sample":
        return get_sample_dir()
    edge_case_dir = str(tmp_path_factory.mktemp("hostile"))
    for table, rows in generate_edge_case_tables(seed=2).items():
        pq.write_table(
            make_table_from_dicts(spark, table, rows).toArrow(),
            f"{edge_case_dir}/{table}.parquet",
        )
    return edge_case_dir


def refuse_slow_steps(plan):
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan


@pytest.fixture(scope="module")
def checks(spark, request, data_dir):
    def check_query(query):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    with plans_that_run(spark, refuse_slow_steps):
        with started_together(request, "query", check_query) as futures:
            yield futures


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_without_cross_join(checks, query):
    checks[query].result()
