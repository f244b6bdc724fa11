"""Small random tables with ties, nulls, duplicates and extreme values. All data is synthetic."""

from __future__ import annotations

import csv
import datetime
import io
import json
import random

from roamrank.sources import schemas

IDS = [0, 1, 2, 3, 11, 589, -5, 2**31, 2**32 + 1, 2**63 - 1, -(2**63)]
TEXTS = [None, "", " ", "a", "A", " a ", "Я", "￮", "🚲", 'q"q', "c,c", "b\\", "NULL"]
PRODUCT_IDS = [None, "", " ", "p", "P", "p ", "я", "￮", "🚲", *map(str, range(12))]
GENRES = ["Drama", "Comedy", "Musical", "drama", " Drama", "", "(none)", "all"]
DAYS = [
    (2024, 1, 31),
    (2024, 2, 29),
    (2024, 3, 10),
    (2024, 3, 31),
    (2024, 4, 24),
    (2024, 11, 3),
]
DAYS += [(1969, 12, 31), (1582, 10, 10), (9999, 12, 1)]
CITY_COORDINATES = [(lat / 2, lon / 2) for lat in range(-1, 8) for lon in range(-1, 8)]
OUTLIER_OR_INVALID_COORDINATES = [(89.9, 3.0), (-60.0, 180.0), (-60.0, -179.9)]
OUTLIER_OR_INVALID_COORDINATES += [(None, 1.0), (1.0, None), (407.0, 1.0)]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    trips = _add_duplicates(rng, [_random_trip(rng) for _ in range(400)])
    places = [_place(rng, place_id) for place_id in [*IDS, *range(20, 120)]]
    products = _add_duplicates(rng, [_random_product(rng) for _ in range(30)])
    ratings = _add_duplicates(rng, [_random_movie_rating(rng) for _ in range(600)])
    catalog = [
        {"asin": row.pop("product_id"), **row}
        for row in (_random_product(rng) for _ in range(20))
    ]
    catalog_lines = [
        json.dumps(row)[: rng.choice([None] * 9 + [30])] for row in catalog
    ]
    return {
        "trips": trips,
        "zones": [
            _random_zone(rng, feature_no) for feature_no in rng.sample(range(-9, 99), 8)
        ],
        "places": places,
        "movies": [
            _random_movie(rng, movie_id) for movie_id in [*IDS[1:], *range(20, 35)]
        ],
        "movie_ratings": ratings,
        "products": products,
        "product_ratings": _add_duplicates(
            rng, [_random_product_rating(rng) for _ in range(250)]
        ),
        "trip_lines": _make_csv_line_records(
            rng, trips[:60] + [_random_trip(rng) for _ in range(60)]
        ),
        "place_lines": _make_csv_line_records(
            rng, places[:40] + [_place(rng, n) for n in range(90, 140)]
        ),
        "rating_lines": _make_csv_line_records(
            rng, [_random_movie_rating(rng) for _ in range(200)]
        ),
        "catalog_lines": _make_line_records(rng, catalog_lines),
    }


def _add_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _random_point(rng: random.Random) -> tuple:
    return rng.choice(
        CITY_COORDINATES if rng.random() < 0.85 else OUTLIER_OR_INVALID_COORDINATES
    )


def _random_trip(rng: random.Random) -> dict:
    start = datetime.datetime(
        *rng.choice(DAYS), rng.choice([0, 1, 2, 5, 6, 12, 17, 23]), 59
    )
    stop = start + datetime.timedelta(
        seconds=rng.choice([-60, 0, 0.5, 60, 3600, 29 * 86_400])
    )
    row = {"trip_duration": rng.choice([None, -1, 5, 6, 2**31 - 1])}
    row["start_time"], row["stop_time"] = (
        rng.choice([t] * 9 + [None]) for t in (start, stop)
    )
    for side in ("start", "end"):
        row[f"{side}_station_id"] = rng.choice([None, *IDS])
        row[f"{side}_station_name"] = rng.choice(TEXTS)
        row[f"{side}_lat"], row[f"{side}_lon"] = _random_point(rng)
    rider = {"user_type": rng.choice(TEXTS), "birth_year": None, "gender": 0}
    return row | {"bike_id": rng.choice([None, 1, 1, 2**40])} | rider


def _random_zone(rng: random.Random, feature_no: int) -> dict:
    x, y = rng.randrange(-1, 3), rng.randrange(-1, 3)
    exterior = [[x, y], [x + 2, y], [x + 2, y + 1], [x + 1, y + 2], [x, y + 2], [x, y]]
    hole = [
        [x + 0.25, y + 0.25],
        [x + 1, y + 0.5],
        [x + 0.25, y + 1],
        [x + 0.25, y + 0.25],
    ]
    geometry = json.dumps({"type": "Polygon", "coordinates": [exterior, hole]})
    return {
        "feature_no": feature_no,
        "zone_name": rng.choice(TEXTS[1:9]),
        "geometry_json": geometry,
    }


def _place(rng: random.Random, place_id: int) -> dict:
    lat, lon = _random_point(rng)
    if rng.random() < 0.5:
        lat = 55.75 + rng.randrange(8) * 0.0008
        lon = 37.62 + rng.randrange(4) * 0.0015
    row = dict.fromkeys(schemas.PLACES) | {"place_id": place_id, "lat": lat, "lon": lon}
    return row | {
        name: rng.choice(TEXTS[:4]) for name in ("place_name", "adm_area", "district")
    }


def _random_movie(rng: random.Random, movie_id: int) -> dict:
    genres = "|".join(rng.choices(GENRES, k=rng.randrange(5))) or None
    return {"movie_id": movie_id, "title": rng.choice(TEXTS), "genres": genres}


def _random_movie_rating(rng: random.Random) -> dict:
    return {
        "user_id": rng.choice([*IDS, *range(20, 32)]),
        "movie_id": rng.choice([*IDS, *range(20, 32)]),
        "rating": rng.choice([None, 0.5, 3.0, 3.0, 5.0]),
        "rated_epoch": rng.choice([-1, 0, 1_704_067_199, 1_704_067_200, 2**31]),
    }


def _random_product(rng: random.Random) -> dict:
    row = {
        name: rng.choice([*TEXTS, "two\r\nlines"])
        for name in ("title", "brand", "price")
    }
    for name in ("also_buy", "also_viewed"):
        row[name] = rng.choice([None, [], rng.choices([*PRODUCT_IDS, "unlisted"], k=2)])
    return row | {"product_id": rng.choice(PRODUCT_IDS)}


def _random_product_rating(rng: random.Random) -> dict:
    return {
        "product_id": rng.choice([*PRODUCT_IDS, "unlisted"]),
        "reviewer_id": rng.choice(TEXTS),
        "rating": rng.choice([None, 1.0, 2.0, 3.0, 5.0]),
        "rated_epoch": rng.choice([None, -86_400, 0, 1_715_773_433_000]),
    }


def _make_csv_line_records(rng: random.Random, rows: list[dict]) -> list[dict]:
    buffer = io.StringIO()
    for row in rows:
        fields = list(row.values())
        malformed = [fields[:2], [*fields, 1], ["n/a", *fields[1:]], []]
        csv.writer(buffer).writerow(
            fields if rng.random() < 0.8 else rng.choice(malformed)
        )
    return _make_line_records(rng, buffer.getvalue().splitlines())


def _make_line_records(rng: random.Random, lines: list[str]) -> list[dict]:
    return [
        {
            "line_id": -n,
            "file_name": f"f{n % 3}",
            "line_no": 1 + n // 3,
            "raw_line": line,
        }
        for n, line in enumerate(_add_duplicates(rng, lines))
    ]
