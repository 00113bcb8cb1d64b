"""Similar games, success factors, key predictors and the launch model, on small made-up rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from ludometrics.functions.numeric import pearson
from ludometrics.operators.factors import price_against_peers, success_factors
from ludometrics.operators.launch import ENCODED, LaunchModel, fit_launch_model
from ludometrics.operators.reports import correlation_report
from ludometrics.session import materialize
from ludometrics.streaming.catalog_stream import correlation_partials, merged_correlations

NAN, INF = float("nan"), float("inf")


def jaccard(a, b):
    return len(a & b) / len(a | b)


def plain_ranks(values):
    return [sum(v < x for v in values) + (sum(v == x for v in values) + 1) / 2 for x in values]


def plain_pearson(x, y):
    mx, my = sum(x) / len(x), sum(y) / len(y)
    xy = sum((a - mx) * (b - my) for a, b in zip(x, y, strict=True))
    return xy / math.sqrt(sum((a - mx) ** 2 for a in x) * sum((b - my) ** 2 for b in y))


def test_success_factors_with_heavy_ties(spark):
    r = random.Random(5)
    rows = [(float(r.choice([0, 0, 0, 1, 2])), float(i % 7), 4.0, NAN if i % 9 else 1.0) for i in range(200)]
    rows += [(NAN, 1.0, 4.0, None), (None, 2.0, 4.0, INF), (1.0, INF, 4.0, 2.0)]
    table = spark.createDataFrame(rows, "price double, success_metric double, constant double, rare double")
    found = {f.feature: f for f in success_factors(table, ("price", "constant", "rare", "success_metric")).collect()}
    x, y = zip(*[row[:2] for row in rows[:200]], strict=True)
    price, correlation = found["price"], plain_pearson(x, y)
    assert price.pairs == 200
    assert price.correlation == pytest.approx(correlation)
    assert price.low == pytest.approx(math.tanh(math.atanh(correlation) - 1.959964 / math.sqrt(197)))
    assert price.rank_correlation == pytest.approx(plain_pearson(plain_ranks(x), plain_ranks(y)))
    assert price.significant == (not price.low <= 0 <= price.high)
    assert tuple(found["constant"])[1:] == (202, None, None, None, None, None)
    assert found["success_metric"].low == pytest.approx(1) and found["success_metric"].significant
    assert success_factors(table.limit(0), ("price",)).first().pairs == 0


def test_correlations_of_values_that_are_no_numbers(spark):
    def both(rows):
        names = "positive_ratings double, negative_ratings double, sentiment_score double, success_metric double"
        table = spark.createDataFrame(rows, names)
        parts = [correlation_partials(table.where(F.pmod(F.hash("positive_ratings"), F.lit(2)) == side)) for side in (0, 1)]
        batch = [r.correlation for r in correlation_report(table).collect()]
        assert str(batch) == str([r.correlation for r in merged_correlations(parts[0].unionByName(parts[1])).collect()])
        return batch

    got = both([(1.0, NAN, 5.0, 7.0), (2.0, 1.0, 5.0, 7.0), (3.0, 2.0, INF, 7.0)])  # the score is constant
    assert got[0] == 0 and math.isnan(got[1]) and math.isnan(got[2])
    assert math.isnan(both([(NAN, 1.0, 1.0, 2.0)] * 3)[0])
    assert math.isnan(spark.createDataFrame([(1.0, NAN), (1.0, 2.0)], "x double, y double").select(pearson("x", "y")).first()[0])


def test_prices_of_peers_equal_brute_force(spark):
    r = random.Random(9)
    rows = [(i, r.choice(["A;B", " B;A;A", "A", None, "0;", "C"]) if i % 3 else "A;B", r.choice([0.0, 1.0, 1.0, 2.5, 9.0, NAN, INF, None])) for i in range(400)]
    found = price_against_peers(spark.createDataFrame(rows, "app_id long, genres string, price double")).collect()
    groups = {}
    for i, genres, price in rows:
        tags = ";".join(sorted({t.strip() for t in (genres or "").split(";")} - {"", "0"}))
        if tags and price and math.isfinite(price) and price > 0:
            groups.setdefault(tags, []).append((i, price))
    expected = set()
    for tags, games in groups.items():
        prices = sorted(p for _, p in games)
        n = len(prices)
        median = (prices[(n - 1) // 2] + prices[n // 2]) / 2
        expected |= {(i, tags, p, n, median, sum(q < p for q in prices) / n) for i, p in games}
    assert {tuple(row) for row in found} == expected


def launches(spark, n, studios):
    r = random.Random(n)
    rows = []
    for i in range(n):
        studio = r.randrange(studios)
        success = math.exp(studio % 5 + r.random())
        rows.append((i, "Indie", [0.0, 5.0, None, NAN][i % 4], "windows", None, "0", f"studio {studio}", None, "May 1, 2020", success if i % 50 else [NAN, -1.0, None][i % 3]))
    names = "app_id long, genres string, price double, platforms string, categories string, required_age string, developer string, publisher string, release_date string, success_metric double"
    return spark.createDataFrame(rows, names)


def test_launch_model_beats_the_mean_and_can_be_reloaded(spark, scratch):
    games = launches(spark, 1_500, 40)
    model, report = fit_launch_model(games)
    row = report.first()
    assert row.train_rows + row.test_rows == 1_470
    assert row.model_rmse < 0.5 * row.baseline_rmse
    assert fit_launch_model(games)[1].first().model_rmse == pytest.approx(row.model_rmse, rel=1e-9)
    model.save(f"{scratch}/model")
    again = LaunchModel.load(spark, f"{scratch}/model")
    newcomers = launches(spark, 60, 400)  # most of their studios are unknown to the model
    scores = {r.app_id: r.expected for r in again.score(newcomers).collect()}
    assert len(scores) == 60 and all(math.isfinite(s) for s in scores.values())
    assert scores == pytest.approx({r.app_id: r.expected for r in model.score(newcomers).collect()})
    none, report = fit_launch_model(games.limit(0))
    assert none is None and tuple(report.first()) == (0, 0, None, None)


def test_launch_rows_are_not_shuffled_for_columns_with_few_values(spark):
    folds = "array_repeat(named_struct('rows', 1L, 'total', 2D), 5) AS folds"
    values = materialize(spark.range(3).selectExpr("'genres' AS column", "string(id) AS value", "5L AS rows", "10D AS total", folds))
    rows = spark.range(20).selectExpr("id AS app_id", "1D AS free", *[f"string(id % 4) AS {c}" for c in ENCODED])
    encoded = LaunchModel(values, 1.0).encoded(rows)
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    assert {r.genres: r.genres_mean for r in encoded.collect()}["3"] == 1.0
