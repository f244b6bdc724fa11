"""All URLs in these tests are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F

from roamrank.llm import urls
from roamrank.llm.queries import URL_RULES
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import assert_rows_equal

LONG_HOST_PREFIX = "a." * 20_000
URL_RULE_CASES = [
    (None, "", "", None, None),
    ("", "", "", None, None),
    ("example.com/en/", "", "", None, None),
    ("http://shop.com", "shop.com", "", None, None),
    ("http://shop.com?x=/", "shop.com", "", None, None),
    ("http://telecom/", "telecom", "/", None, None),
    ("http://shop.com:80/", "shop.com:80", "/", None, None),
    ("HTTP://É.Shop.COM/A#b?c", "É.shop.com", "/A", "com/", "allow"),
    ("x://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("x://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    (
        "x://m.example.com/en/1?u=x://net/es/",
        "m.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "x://a.www.example.com/en/\n",
        "a.www.example.com",
        "/en/\n",
        "www.example.com/en/",
        "allow",
    ),
    ("://net/fr/", "net", "/fr/", "net/fr/", "block"),
    (
        f"x://{LONG_HOST_PREFIX}net/es/",
        f"{LONG_HOST_PREFIX}net",
        "/es/",
        "net/es/",
        "block",
    ),
]


def generate_labelled_urls(rng, count):
    """Yield ``(url, blocked)`` pairs.

    Blocked URLs have a random hex host, many query parameters or an invalid suffix.
    """
    for _ in range(count):
        host, page = generate_text(rng, 2).split()
        suffix = rng.choice(["example", "test"])
        query = ""
        variant = rng.randrange(6)
        if variant == 0:
            host = f"{rng.getrandbits(64):x}"
        elif variant == 1:
            query = "?" + "&".join(
                f"{name}=1" for name in "abcdef"[: rng.randrange(3, 7)]
            )
        elif variant == 2:
            suffix = "invalid"
        yield f"https://{host}.{suffix}/{page}{query}", variant < 3


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    rows = URL_RULE_CASES + URL_RULE_CASES[-3:]
    pages = add_conflicting_columns(
        spark.createDataFrame([row[:1] for row in rows], "url string")
    )
    columns = ["row.url", "host", "path", "rule", "verdict"]
    assert_rows_equal(urls.apply_rules(pages, URL_RULES).select(columns), rows)
    classified_rows = urls.classify_urls(pages, URL_RULES).collect()
    assert len(classified_rows) == len(rows)
    for row in classified_rows:
        assert row.verdict == URL_RULES.get(
            row.rule, "block" if row.block_score > 0.5 else "allow"
        )


def test_lexical_features(spark):
    url_parts_df = spark.range(1).select(*urls.url_parts(F.lit("a://1.a/a/1?a&1_")))
    actual = (
        url_parts_df.withColumns(urls.lexical_features())
        .drop(*url_parts_df.columns)
        .first()
    )
    entropy = sum(n / 16 * math.log2(16 / n) for n in (4, 4, 3, 1, 1, 1, 1, 1))
    assert tuple(actual) == pytest.approx(
        (16, 3, 2, 2, 3 / 16, 1 / 3, 1, entropy, 2, 4)
    )


def test_model_trained_on_capped_sample_classifies_held_out_urls(spark):
    rng = random.Random(1)
    schema = "url string, blocked boolean"
    train_df = spark.createDataFrame(
        [*generate_labelled_urls(rng, 3_000), (None, True), ("x", None)], schema
    )
    model = urls.UrlModel.train(train_df, max_urls=800)
    classified_df = urls.classify_urls(
        spark.createDataFrame(generate_labelled_urls(rng, 500), schema), {}, model
    )
    assert classified_df.where("row.blocked = (verdict = 'block')").count() >= 490


def test_model_save_and_load_preserves_scores(spark, output):
    pages = spark.createDataFrame(
        generate_labelled_urls(random.Random(2), 200), ["url", "blocked"]
    )
    with pytest.raises(FileNotFoundError):
        urls.UrlModel.load(spark, output)
    model = urls.UrlModel.train(pages)
    model.save(output)
    actual_df = urls.classify_urls(pages, {}, urls.UrlModel.load(spark, output))
    assert sorted(actual_df.collect()) == sorted(
        urls.classify_urls(pages, {}, model).collect()
    )
    with pytest.raises(FileExistsError):
        model.save(output)


def test_block_threshold_applies_to_model_but_not_rules(spark):
    rows = [("x://a.test/", "block"), ("x://a.example/", "allow")]
    pages = spark.createDataFrame([row[:1] for row in rows], "url string")
    classified_df = urls.classify_urls(pages, {"test/": "block"}, block_above=1.0)
    assert_rows_equal(classified_df.select("url", "verdict"), rows)


@pytest.mark.parametrize(
    "rules, verdict", [({}, "allow"), ({"test/": "block"}, "block")]
)
def test_handles_single_class_or_missing_labels(spark, rules, verdict):
    pages = spark.createDataFrame([("x://a.test/",), (None,)], "url string")
    assert [row.verdict for row in urls.classify_urls(pages, rules).collect()] == [
        verdict
    ] * 2


def test_empty_input_returns_no_verdicts(spark):
    assert (
        urls.classify_urls(spark.createDataFrame([], "url string"), URL_RULES).collect()
        == []
    )
