"""Spatial queries on places: distance to a point, radius search, and nearest/farthest search.

Inputs have ``place_id``, ``place_name``, ``lat`` and ``lon``. Places without valid coordinates
are excluded from rankings and pairs. Rankings compare distances to the millimetre and break ties
by id.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions import geo
from roamrank.functions.numbers import to_fixed_point
from roamrank.operators.point_index import PointIndex
from roamrank.operators.proximity import radius_join
from roamrank.scaling.joins import lookup_join, repartition_for_fanout
from roamrank.scaling.ordered import with_position
from roamrank.scaling.ranking import union_sections, top_k
from roamrank.scaling.tasks import run_concurrently
from roamrank.storage.scratch import materialize

# Latitude and longitude of central Moscow, the default reference point.
CITY_CENTRE = (55.751244, 37.618423)
DISTANCE_BANDS_KM = (5, 10, 50, 100, 500, 1000, 2000, 5000)


def with_distance_to_point(
    places: DataFrame, point: tuple[float, float] = CITY_CENTRE
) -> DataFrame:
    """Return each place with its ``distance_km`` to ``point``, null for invalid coordinates."""
    lat, lon = point
    if not (abs(lat) <= 90 and abs(lon) <= 180):
        raise ValueError(f"{point} is not a latitude and a longitude")
    with_target = places.withColumns({"to_lat": F.lit(lat), "to_lon": F.lit(lon)})
    distance = geo.distance_km("lat", "lon", "to_lat", "to_lon")
    return with_target.select("place_id", "place_name", distance.alias("distance_km"))


def find_nearest_places(
    places: DataFrame, point: tuple[float, float] = CITY_CENTRE, k: int = 10
) -> DataFrame:
    """Return the ``k`` places nearest to ``point``."""
    distances = with_distance_to_point(places.where(geo.is_valid_point()), point)
    ranked = top_k(distances, [to_fixed_point("distance_km"), "place_id"], k)
    return ranked.select("rank_no", *distances.columns)


def pair_distance_km(a: str = "a", b: str = "b") -> Column:
    """Return the distance in kilometres between two structs with ``lat`` and ``lon`` fields."""
    return geo.distance_km(f"{a}.lat", f"{a}.lon", f"{b}.lat", f"{b}.lon")


def is_within_radius(distance_km: Column | str, radius_km: float) -> Column:
    """Check whether a distance, rounded to the millimetre, is at most ``radius_km``."""
    return to_fixed_point(distance_km) / 1e6 <= radius_km


def find_pairs_within_radius(places: DataFrame, radius_km: float | None) -> DataFrame:
    """Return the unique pairs of places at most ``radius_km`` apart, with ``id_a < id_b``.

    A radius of ``None`` returns all pairs, which is quadratic in the number of places.
    """
    if radius_km is None:
        radius_km = math.inf
    if radius_km < 0:
        raise ValueError(f"a radius cannot be negative: {radius_km}")
    points = places.where(geo.is_valid_point()).select(
        "place_id", "place_name", "lat", "lon", geo.unit_vector().alias("at")
    )
    return (
        radius_join(points, points, geo.km_to_chord(radius_km))
        .where(F.col("a.place_id") < F.col("b.place_id"))
        .select(
            F.col("a.place_id").alias("id_a"),
            F.col("b.place_id").alias("id_b"),
            F.col("a.place_name").alias("name_a"),
            F.col("b.place_name").alias("name_b"),
            pair_distance_km().alias("distance_km"),
        )
        .where(is_within_radius("distance_km", radius_km))
    )


def build_place_index(places: DataFrame, k: int, per: Sequence[str] = ()) -> PointIndex:
    """Build a spatial index for top-``k`` neighbour or pair queries, grouped by ``per``."""
    group = F.struct(*per) if per else F.lit(0)
    points = places.where(geo.is_valid_point()).select(
        group.alias("group"), F.col("place_id").alias("id"), "lat", "lon"
    )
    return PointIndex.build(points, per_coordinate=k + 1)


def closest_pairs(index: PointIndex, k: int = 10) -> DataFrame:
    """Return the ``k`` closest pairs per group. Co-located places have a distance of 0."""
    return _rank_pairs(index.close_pairs(k), to_fixed_point("distance_km").asc(), k)


def farthest_pairs(index: PointIndex, k: int = 10) -> DataFrame:
    """Return the ``k`` farthest pairs per group."""
    return _rank_pairs(index.far_pairs(k), to_fixed_point("distance_km").desc(), k)


def _rank_pairs(candidates: DataFrame, order: Column, k: int) -> DataFrame:
    distances = candidates.select(
        "group",
        F.least("a.id", "b.id").alias("id_a"),
        F.greatest("a.id", "b.id").alias("id_b"),
        pair_distance_km().alias("distance_km"),
    )
    return top_k(distances, [order, "id_a", "id_b"], k, per=["group"])


PAIR_FINDERS = {"closest": closest_pairs, "farthest": farthest_pairs}


def find_extreme_pairs(
    places: DataFrame,
    k: int = 10,
    per: Sequence[str] = (),
    kinds: Sequence[str] = (*PAIR_FINDERS,),
) -> DataFrame:
    """Return the ``k`` closest and farthest pairs, overall or per group, labelled by ``kind``."""
    index = build_place_index(places, k, per)
    results = run_concurrently(
        places.sparkSession, lambda kind: PAIR_FINDERS[kind](index, k), kinds, 2
    )
    pairs = union_sections(dict(zip(kinds, results)), label="kind")
    keys = [f"group.{key}" for key in per]
    return pairs.select(*keys, "kind", "rank_no", "id_a", "id_b", "distance_km")


def with_pair_names(pairs: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``name_a`` and ``name_b`` to top-k ``pairs``, which must be small enough to broadcast."""
    enriched = pairs
    for side in ("a", "b"):
        names = places.selectExpr(
            f"place_id AS id_{side}", f"place_name AS name_{side}"
        )
        enriched = F.broadcast(enriched).join(names, f"id_{side}")
    return enriched.select(*pairs.columns, "name_a", "name_b")


def find_district_extreme_pairs(places: DataFrame) -> DataFrame:
    """Return the closest and farthest pair in each district with at least two places."""
    district_keys = ["adm_area", "district"]
    valid_places = places.dropna(subset=district_keys).where(geo.is_valid_point())
    place_counts = valid_places.groupBy(*district_keys).agg(
        F.count("*").alias("n_places")
    )
    return (
        find_extreme_pairs(valid_places, k=1, per=district_keys)
        .join(place_counts, district_keys)
        .select(*district_keys, "kind", "n_places", "id_a", "id_b", "distance_km")
    )


def find_nearest_neighbours(places: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` nearest neighbours of each place, with no distance limit.

    The search runs once per distinct coordinate and fetches ``k + 1`` places, because each place
    is then excluded from its own results.
    """
    candidates = (
        build_place_index(places, k)
        .neighbours_of_own_points(k + 1)
        .select(
            "lat",
            "lon",
            F.col("match.id").alias("neighbour_id"),
            geo.distance_km("lat", "lon", "match.lat", "match.lon").alias(
                "distance_km"
            ),
        )
    )
    neighbour = F.struct("rank_no", "neighbour_id", "distance_km")
    knn_lists = (
        top_k(
            candidates,
            [to_fixed_point("distance_km"), "neighbour_id"],
            k + 1,
            per=["lat", "lon"],
        )
        .groupBy("lat", "lon")
        .agg(F.sort_array(F.collect_list(neighbour)).alias("nearest"))
    )
    without_self = F.slice(
        F.filter("nearest", lambda n: n["neighbour_id"] != F.col("place_id")), 1, k
    )
    return (
        lookup_join(
            places.select("place_id", "lat", "lon"),
            materialize(knn_lists),
            ["lat", "lon"],
        )
        .select("place_id", F.posexplode(without_self).alias("index", "other"))
        .selectExpr(
            "place_id",
            "index + 1 AS rank_no",
            "other.neighbour_id",
            "other.distance_km",
        )
    )


def estimate_pair_distance_cdf(
    places: DataFrame,
    bands_km: Sequence[int] = DISTANCE_BANDS_KM,
    standard_error: float = 0.0007,
    seed: int = 42,
) -> DataFrame:
    """Estimate the fraction of all place pairs within each distance in ``bands_km``.

    Places are arranged in a random circular order, and each is paired with the next few. This
    gives a uniform sample of pairs in which every place appears equally often. The number of
    offsets is chosen to reach roughly ``standard_error``; small inputs use every offset, so their
    result is exact.
    """
    valid_places = places.where(geo.is_valid_point()).select("place_id", "lat", "lon")
    ring = materialize(
        with_position(
            valid_places, [F.xxhash64(F.lit(seed), "place_id"), "place_id"]
        ).select("position", F.struct("lat", "lon").alias("a"))
    )
    n_places = ring.count()
    sample_size = 0.25 / standard_error**2
    n_offsets = min(n_places - 1, math.ceil(sample_size / n_places)) if n_places else 0
    shifted = (
        repartition_for_fanout(ring, "position")
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(n_offsets))))
        .where(F.col("step") > 0)
        .selectExpr(f"(position + step) % {max(n_places, 1)} AS position", "a AS b")
    )
    band_aggs = [
        F.struct(
            F.lit(threshold_km).alias("within_km"),
            F.lit(math.comb(n_places, 2)).cast("bigint").alias("n_pairs"),
            F.avg((F.col("km") <= threshold_km).cast("double")).alias("pair_share"),
        )
        for threshold_km in bands_km
    ]
    distances = shifted.join(ring, "position").select(pair_distance_km().alias("km"))
    return distances.agg(F.array(*band_aggs).alias("bands")).select(F.inline("bands"))
