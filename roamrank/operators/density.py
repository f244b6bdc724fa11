"""Density-based clustering of places: exact DBSCAN without enumerating pairs in dense cells.

Space is divided into grid cells small enough that any two places in a cell are neighbours (Gan and
Tao, "DBSCAN Revisited", 2015). Every place in a dense cell is then a core point, and clusters are
connected components of cells rather than of places.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.functions import geo
from roamrank.operators.places import is_within_radius, pair_distance_km
from roamrank.operators.proximity import radius_join
from roamrank.scaling.components import connected_components
from roamrank.scaling.joins import lookup_join, tiled_join
from roamrank.storage.scratch import materialize


def cluster_by_density(
    places: DataFrame, radius_km: float = 0.1, min_neighbours: int = 4
) -> DataFrame:
    """Assign a DBSCAN ``kind`` and ``cluster_id`` to every place with valid coordinates.

    A ``core`` place has at least ``min_neighbours`` others within the radius. Connected core places
    form a cluster, identified by its lowest core id. A ``border`` place is not core but has core
    neighbours, and takes the lowest of their cluster ids. All other places are ``noise``.
    """
    if radius_km <= 0:
        raise ValueError(f"the radius must be positive, not {radius_km}")
    valid_places = places.where(geo.is_valid_point()).select("place_id", "lat", "lon")
    sites = _aggregate_sites(valid_places, radius_km, min_neighbours)

    # Search for neighbours only from sparse cells, which bounds how often each site is matched.
    neighbour_pairs = materialize(
        radius_join(sites.where(~F.col("crowded")), sites, geo.km_to_chord(radius_km))
        .where(is_within_radius(pair_distance_km(), radius_km))
        .selectExpr("a.site", "b.site AS neighbour", "b.n_places")
    )
    neighbour_counts = neighbour_pairs.groupBy("site").agg(
        F.sum("n_places").alias("n_around")
    )
    is_core = F.col("crowded") | (F.col("n_around") > min_neighbours)
    core_sites = sites.join(neighbour_counts, "site", "left").where(is_core)
    clusters = materialize(_cluster_core_sites(materialize(core_sites), radius_km))

    neighbour_clusters = (
        neighbour_pairs.join(
            clusters.withColumnRenamed("site", "neighbour"), "neighbour"
        )
        .groupBy("site")
        .agg(F.min("cluster_id").alias("touched"))
    )
    kind = (
        F.when(F.col("cluster_id").isNotNull(), "core")
        .when(F.col("touched").isNotNull(), "border")
        .otherwise("noise")
    )
    labelled = (
        sites.join(clusters, "site", "left")
        .join(neighbour_clusters, "site", "left")
        .withColumn("kind", kind)
        .selectExpr("lat", "lon", "kind", "coalesce(cluster_id, touched) AS cluster_id")
    )
    return lookup_join(valid_places, materialize(labelled), ["lat", "lon"]).drop(
        "lat", "lon"
    )


def resolve_venues(places: DataFrame, radius_km: float = 0.025) -> DataFrame:
    """Map each place to its venue's ``venue_id`` (lowest place id) and ``n_entries`` (place count).

    Places with the same name within the radius are matched transitively, ignoring case and outer
    spaces. A place with no name or invalid coordinates, or at (0, 0), forms its own venue.
    """
    if radius_km <= 0:
        raise ValueError(f"the radius must be positive, not {radius_km}")
    join_keys = ["name", "lat", "lon"]
    cleaned = places.select(
        "place_id", F.lower(F.trim("place_name")).alias("name"), "lat", "lon"
    )
    valid = cleaned.where(
        geo.is_valid_point() & F.expr("name != '' AND (lat != 0 OR lon != 0)")
    )
    sites = _aggregate_sites(valid, radius_km, 0, "name")
    clustered = materialize(
        sites.join(_cluster_core_sites(sites, radius_km, "name"), "site")
    )
    cluster_sizes = clustered.groupBy("cluster_id").agg(F.sum("n_places").alias("size"))
    labels = lookup_join(
        clustered.select(*join_keys, "cluster_id"), cluster_sizes, ["cluster_id"]
    )
    return lookup_join(cleaned, materialize(labels), join_keys, "left").selectExpr(
        "place_id",
        "coalesce(cluster_id, place_id) AS venue_id",
        "coalesce(size, 1) AS n_entries",
    )


def _aggregate_sites(
    places: DataFrame, radius_km: float, min_neighbours: int, *group_cols: str
) -> DataFrame:
    """Return one site per group and coordinate, with its lowest place id, cell and density flag."""
    cell_size = 0.999 * geo.km_to_chord(radius_km) / math.sqrt(3)
    sites = (
        places.groupBy(*group_cols, "lat", "lon")
        .agg(F.min("place_id").alias("site"), F.count("*").alias("n_places"))
        .withColumn("at", geo.unit_vector())
        .withColumn(
            "cell",
            F.struct(
                *group_cols,
                geo.vector_from_template(f"floor(at.# / {cell_size!r}D)").alias("cube"),
            ),
        )
    )
    cells = sites.groupBy("cell").agg(
        (F.sum("n_places") > min_neighbours).alias("crowded")
    )
    return materialize(lookup_join(sites, cells, ["cell"]))


def _cluster_core_sites(
    core_sites: DataFrame, radius_km: float, *group_cols: str
) -> DataFrame:
    """Return each core site's ``cluster_id``. A cell's lowest site id, ``head``, represents it."""
    cells = core_sites.groupBy("cell", *group_cols).agg(
        F.min("site").alias("head"),
        F.min_by("lat", "site").alias("lat"),
        F.min_by("lon", "site").alias("lon"),
        *geo.bounding_box_aggs("at"),
    )
    members = lookup_join(core_sites, cells.select("cell", "head"), ["cell"])
    components = connected_components(
        _find_linked_cells(members, cells, radius_km, *group_cols)
    )
    return lookup_join(
        members, components.toDF("head", "component"), ["head"], "left"
    ).select("site", F.coalesce("component", "head").alias("cluster_id"))


def _find_linked_cells(
    members: DataFrame, cells: DataFrame, radius_km: float, *group_cols: str
) -> DataFrame:
    """Return the edges between cells that contain neighbouring core sites.

    Nearly every edge is confirmed by a site within the radius of the other cell's ``head``. The
    remaining candidates compare only the sites within the radius of the other cell's bounding box.
    """
    chord = geo.km_to_chord(radius_km)
    box_centre = geo.vector_from_template("(low.# + high.#) / 2")
    edge_keys = ["first", "second"]
    candidates = materialize(
        radius_join(
            members, cells.withColumn("at", box_centre), 1.5 * chord, *group_cols
        )
        .where(F.col("a.head") != F.col("b.head"))
        .where(
            geo.chord_lower_bound("a.at", "b.low", "b.high")
            <= chord + geo.CHORD_TOLERANCE
        )
        .select(
            F.least("a.head", "b.head").alias("first"),
            F.greatest("a.head", "b.head").alias("second"),
            (F.col("a.head") < F.col("b.head")).alias("in_first"),
            F.struct("a.lat", "a.lon").alias("point"),
            is_within_radius(pair_distance_km(), radius_km).alias("reaches_head"),
        )
    )
    confirmed = candidates.where("reaches_head").select(*edge_keys).distinct()
    unresolved = materialize(lookup_join(candidates, confirmed, edge_keys, "left_anti"))
    site_pairs = tiled_join(
        unresolved.where("in_first").select(*edge_keys, F.col("point").alias("a")),
        unresolved.where("NOT in_first").select(*edge_keys, F.col("point").alias("b")),
        edge_keys,
    )
    return confirmed.union(
        site_pairs.where(is_within_radius(pair_distance_km(), radius_km)).select(
            *edge_keys
        )
    )
