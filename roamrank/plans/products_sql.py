"""DuckDB reference SQL for the product queries."""

PRODUCT_TITLES = """(
    SELECT product_id, min(nullif(title, '')) AS title
    FROM products WHERE product_id != '' GROUP BY product_id)"""

_PRODUCT_RATING_STATS = f"""(
    SELECT product_id, title, avg(rating) AS average_rating, count(rating) AS num_ratings,
           count(*) FILTER (rating < 3) AS n_low
    FROM product_ratings JOIN {PRODUCT_TITLES} USING (product_id) GROUP BY ALL)"""

MEAN_RATING = "SELECT avg(rating) AS mean_rating FROM product_ratings"

LOW_RATINGS_WITH_TITLES = """
SELECT product_id, reviewer_id, rating, title FROM product_ratings JOIN products USING (product_id)
WHERE rating < 3 AND product_id != '' AND title IS DISTINCT FROM ''
"""

LOW_RATED_TITLES = f"SELECT DISTINCT rating, title FROM ({LOW_RATINGS_WITH_TITLES})"

LOWEST_RATED_TITLES = f"""
SELECT row_number() OVER (ORDER BY rating, title NULLS LAST)::INT AS rank_no, rating, title
FROM ({LOW_RATED_TITLES}) QUALIFY rank_no <= 10
"""

LOWEST_MEAN_RATED = f"""
SELECT row_number() OVER (ORDER BY average_rating, product_id)::INT AS rank_no, *
FROM {_PRODUCT_RATING_STATS} WHERE num_ratings > 10 QUALIFY rank_no <= 10
"""

BRAND_SUMMARY = """
SELECT brand, count(DISTINCT product_id) AS n_products, count(rating) AS num_ratings,
       avg(rating) AS average_rating, avg((rating < 3)::INT) AS low_share
FROM (
    SELECT product_id, min(nullif(lower(trim(brand, ' ')), '')) AS brand
    FROM products WHERE product_id != '' GROUP BY product_id
) LEFT JOIN product_ratings USING (product_id)
GROUP BY brand
"""

BETTER_ALTERNATIVES = f"""
WITH means AS {_PRODUCT_RATING_STATS}, links AS (
    SELECT product_id, unnest(also_buy) AS other FROM products
    UNION SELECT product_id, unnest(also_viewed) FROM products
)
SELECT poor.product_id, poor.average_rating, count(better.product_id) AS n_candidates,
       first(better.product_id ORDER BY better.average_rating DESC, better.product_id)
           AS alternative_id,
       max(better.average_rating) AS alternative_rating
FROM means poor
LEFT JOIN links ON links.product_id = poor.product_id
LEFT JOIN means better ON better.product_id = other AND better.num_ratings > 10
                      AND better.average_rating > poor.average_rating
WHERE poor.average_rating < 3 GROUP BY ALL
"""

COPURCHASE_GROUPS = f"""
WITH RECURSIVE
ids AS (SELECT product_id FROM {PRODUCT_TITLES}),
named AS (SELECT product_id AS a, unnest(also_buy) AS b FROM products),
links AS (
    SELECT * FROM (SELECT a, b FROM named UNION SELECT b, a FROM named) WHERE b IN (FROM ids)
),
reached(product_id, origin) AS (
    SELECT product_id, product_id FROM ids
    UNION SELECT b, origin FROM reached JOIN links ON a = product_id WHERE b > origin
),
members AS (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY product_id)
SELECT * FROM members JOIN (
    SELECT group_id, count(DISTINCT product_id) AS group_size, avg(rating) AS group_rating
    FROM members LEFT JOIN product_ratings USING (product_id) GROUP BY group_id
) USING (group_id)
"""
