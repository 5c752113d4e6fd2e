"""Gap filling of the daily index, registry choice and dense id numbering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hammerprice.operators import market, registry
from hammerprice.operators.ids import consecutive_ids


def d(day: int) -> dt.date:
    return dt.date(2019, 1, day)


def _quotes(spark, rows):
    return spark.createDataFrame(
        [(i + 1, d, o, o, o, o, a, v) for i, (d, o, a, v) in enumerate(rows)],
        "seq long, date date, open double, high double, low double, close double, adj_close double, volume long")


def test_gap_fill_worked_case(spark):
    quotes = _quotes(spark, [(d(2), 100.0, 102.0, 10), (d(3), 103.0, 101.0, 20), (d(4), 101.0, 105.0, 30),
                             (d(7), 106.0, 107.0, 40)])
    daily = market.daily_market_index(spark, quotes, d(1), d(8)).orderBy("date").collect()
    got = [(r["date"].day, r["open"], r["adj_close"], r["volume"]) for r in daily]
    assert got == [(1, 100.0, 100.0, 10), (2, 100.0, 102.0, 10), (3, 103.0, 101.0, 20), (4, 101.0, 105.0, 30),
                   (5, 105.0, 105.0, 30), (6, 105.0, 105.0, 30), (7, 106.0, 107.0, 40), (8, 107.0, 107.0, 40)]


def test_first_day_seed_uses_third_day_when_second_is_gap(spark):
    quotes = _quotes(spark, [(d(3), 50.0, 55.0, 7)])
    daily = market.daily_market_index(spark, quotes, d(1), d(4)).orderBy("date").collect()
    assert [(r["adj_close"], r["volume"]) for r in daily] == [(50.0, 7), (50.0, 7), (55.0, 7), (55.0, 7)]


def test_overlapping_quotes_take_first_non_null(spark):
    rows = spark.createDataFrame(
        [(1, dt.date(2020, 1, 2), None, 2.0, 1.0, 1.0, 1.0, None), (2, dt.date(2020, 1, 2), 5.0, 3.0, 1.0, 1.0, 9.0, 4)],
        "seq long, date date, open double, high double, low double, close double, adj_close double, volume long")
    r = market.market_first_per_day(rows).first()
    assert (r["open"], r["high"], r["adj_close"], r["volume"]) == (5.0, 2.0, 1.0, 4)


def test_calendar_covers_every_day(spark, medium):
    from hammerprice.jobs.tables import daily_market_index

    daily = daily_market_index(spark, medium)
    assert daily.count() == market.calendar_days(market.DEFAULT_START, market.DEFAULT_AS_OF)
    assert daily.where(F.col("adj_close").isNull() | (F.col("adj_close") == 0)).count() == 0


def test_best_model_ties_go_to_lowest_id(spark):
    scores = spark.createDataFrame(
        [(1, "a", "10000", "v"), (2, "b", "9000", "v"), (3, "c", "9000", "v"), (4, "d", "nan", "v"),
         (5, "e", "", "w"), (6, "f", None, "w")],
        "id long, path string, test_score string, environment string")
    best = {r["environment"]: (r["id"], r["score"]) for r in registry.best_model_per_variant(scores).collect()}
    assert best == {"v": (2, 9000.0), "w": (5, None)}


def test_consecutive_ids_follow_order_under_any_partitioning(spark):
    words = [f"k{i:04d}" for i in range(500)]
    df = spark.createDataFrame([(w,) for w in reversed(words)], "key string").repartition(7)
    base = spark.range(1).select(F.lit(41).cast("bigint").alias("m")).scalar()
    numbered = consecutive_ids(df, ["key"], base, partitions=5).orderBy("key").collect()
    assert [r["id"] for r in numbered] == list(range(42, 542))
    assert [r["key"] for r in numbered] == words


def test_shortest_score_text():
    assert registry.shortest_double_text(0.1 + 0.2) == "0.30000000000000004"
    assert registry.shortest_double_text(12.5) == "12.5"
