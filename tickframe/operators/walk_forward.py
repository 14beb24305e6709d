"""Forecasts judged year by year, each by a model of the years before.

A year's model needs the moments of all earlier rows.  They are sums, so the years of a series
are summed once and then added up: no year reads the rows of another one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.models import MIN_ROWS, score, solve_moments
from tickframe.schema import FEATURES


def earlier_moments(rows: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """Per ``keys`` and ``year`` of a row: its moments over the rows whose ``label_year`` lies before.

    Values are taken relative to the series' first row, which no later year changes, so that
    sums of squares stay accurate.
    """
    columns = [*features, "label"]
    k = len(features)
    first = rows.groupBy(*keys).agg(F.min_by(F.struct(*columns), "ts").alias("_first"))
    moved = rows.join(first, keys).select(*keys, "label_year", "_first", *[(F.col(c) - F.col("_first")[c]).alias(f"d{i}") for i, c in enumerate(columns)])
    pairs = [(i, j) for i in range(k + 1) for j in range(i, k + 1)]
    years = moved.groupBy(*keys, F.col("label_year").alias("year")).agg(
        F.count("*").alias("n"),
        F.any_value("_first").alias("_first"),
        *[F.sum(f"d{i}").alias(f"s{i}") for i in range(k + 1)],
        *[F.sum(F.col(f"d{i}") * F.col(f"d{j}")).alias(f"p{i}_{j}") for i, j in pairs],
        *[f(f"d{i}").alias(f"{name}{i}") for i in range(k) for name, f in (("low", F.min), ("high", F.max))],
    )
    wanted = rows.select(*keys, "year").distinct()
    before = Window.partitionBy(*keys).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    summed = ["n", *[f"s{i}" for i in range(k + 1)], *[f"p{i}_{j}" for i, j in pairs]]
    so_far = wanted.withColumn("_wanted", F.lit(True)).join(years, [*keys, "year"], "full").select(
        *keys,
        "year",
        "_wanted",
        F.first("_first", ignorenulls=True).over(before).alias("_first"),
        *[F.sum(c).over(before).alias(c) for c in summed],
        *[(F.min(f"low{i}").over(before) == F.max(f"high{i}").over(before)).alias(f"constant{i}") for i in range(k)],
    )
    n = F.col("n")

    def covariance(i: int, j: int):
        i, j = min(i, j), max(i, j)
        return (F.col(f"p{i}_{j}") - F.col(f"s{i}") * F.col(f"s{j}") / n) / (n - 1)

    def mean(i: int):
        return F.col("_first")[columns[i]] + F.col(f"s{i}") / n

    return so_far.where(F.col("_wanted") & (n >= MIN_ROWS)).select(
        *keys,
        "year",
        n.alias("n_train"),
        mean(k).alias("_ymean"),
        F.array(*[mean(i) for i in range(k)]).alias("means"),
        F.array(*[F.when(F.col(f"constant{i}"), 0.0).otherwise(F.sqrt(F.greatest(covariance(i, i), F.lit(0.0)))) for i in range(k)]).alias("stddevs"),
        F.array(*[covariance(i, j) for i in range(k) for j in range(k)]).alias("_cov"),
        F.array(*[covariance(i, k) for i in range(k)]).alias("_covy"),
    )


def walk_forward(rows: DataFrame, keys: list[str], features: list[str] = FEATURES) -> DataFrame:
    """Per series and year: how well a model of the earlier years forecasts ``label``.

    ``rows`` (keys, ts, close, features, label, label_ts) have no nulls in the label and features.
    A year needs 30 earlier rows, judged by when their label was known.  ``naive_rmse`` is the
    error if each row's own ``close`` is the forecast.
    """
    dated = rows.withColumns({"year": F.year("ts"), "label_year": F.year("label_ts")})
    by_year = [*keys, "year"]
    models = solve_moments(earlier_moments(dated, keys, features), by_year, features)
    error, naive = F.col("prediction") - F.col("label"), F.col("close") - F.col("label")
    scores = score(dated, models, by_year, features, DataFrame.join).groupBy(*by_year).agg(
        F.count("*").alias("n_test"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(naive * naive)).alias("naive_rmse"),
    )
    return models.select(*by_year, "n_train").join(scores, by_year).select(*by_year, "n_train", "n_test", "rmse", "mae", "naive_rmse")
