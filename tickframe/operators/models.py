"""One standardised least-squares model per series, fitted for all series in one plan.

Fitting never gathers a series' rows: each series is reduced to its moments
(count, means, sample deviations and covariances of features and label) by
ordinary aggregates that combine map-side.  A small per-series step then solves
the normal equations on the correlation matrix, one row per series.

With standardised features z_j = (x_j - mean_j) / sd_j, the intercept is the
mean label and the coefficients solve R b = cov(x, y) / sd, where R is the
feature correlation matrix.  A constant feature is 0 after scaling and gets a
coefficient of 0; collinear features get the minimum-norm solution, which has
the same fitted values as any other minimiser.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.schema import FEATURES, LABEL, MODEL
from tickframe.session import ship_package

DEFAULT_SEED = 42
TRAIN_SHARE = 0.7
MIN_ROWS = 30


def is_complete(features: list[str] | None = None, label: str = LABEL) -> Column:
    """Whether the label and every feature are present (nulls; NaN was read as null)."""
    cond = F.col(label).isNotNull()
    for f in features or FEATURES:
        cond = cond & F.col(f).isNotNull()
    return cond


def complete_rows(rows: DataFrame, features: list[str] | None = None, label: str = LABEL) -> DataFrame:
    """Rows whose label and every feature are present."""
    return rows.where(is_complete(features, label))


def gate(rows: DataFrame, keys: list[str], min_rows: int = MIN_ROWS) -> DataFrame:
    """Per series: ``n_complete`` and ``trained`` (at least ``min_rows`` rows)."""
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_complete"))
    return counts.withColumn("trained", F.col("n_complete") >= min_rows)


def with_series(rows: DataFrame, series: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined to ``series``, a table of one short row per series, which every task gets whole.

    Rows stay where they are, so a series that holds a large share of all rows is never gathered in one task.
    """
    return rows.join(F.broadcast(series), keys, how)


def gated(rows: DataFrame, keys: list[str], min_rows: int = MIN_ROWS) -> DataFrame:
    """Rows of series with at least ``min_rows`` rows (a semi join to the per-series counts)."""
    return with_series(rows, gate(rows, keys, min_rows).where("trained").select(*keys), keys, "left_semi")


def side_of(keys: list[Column], seed: int = DEFAULT_SEED, train_share: float = TRAIN_SHARE) -> Column:
    """``train`` or ``test`` from a seeded 64-bit hash of the row key.

    The same key and seed give the same side whatever the partitioning or row order.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 32)) / F.lit(float(1 << 32))
    return F.when(u < train_share, F.lit("train")).otherwise(F.lit("test"))


def moments(train: DataFrame, keys: list[str], features: list[str] | None = None, label: str = LABEL) -> DataFrame:
    """Per series: n_train, means, stddevs (sample), the feature covariance matrix (row-major)
    and covariances of each feature with the label.

    Two aggregates, both combined map-side: per-series means (with min and max, so a
    constant feature gets a deviation of exactly 0), then sums of products of the
    centred values.  Plain sums keep the aggregation buffer small; centring keeps them
    accurate.
    """
    features = features or FEATURES
    k = len(features)
    cols = [*features, label]
    first = train.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_train"),
        *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
        *[(F.max(c) == F.min(c)).alias(f"_k{i}") for i, c in enumerate(features)],
    )
    d = [F.col(c) - F.col(f"_m{i}") for i, c in enumerate(cols)]
    sums = [F.sum(d[i]).alias(f"_s{i}") for i in range(k + 1)]
    prods = [F.sum(d[i] * d[j]).alias(f"_p{i}_{j}") for i in range(k + 1) for j in range(i, k + 1)]
    means = first.select(*keys, *[f"_m{i}" for i in range(k + 1)])
    second = with_series(train, means, keys).groupBy(*keys).agg(*sums, *prods)
    m = first.join(second, keys)
    n = F.col("n_train")

    def cov(i: int, j: int):
        a, b = min(i, j), max(i, j)
        return (F.col(f"_p{a}_{b}") - F.col(f"_s{a}") * F.col(f"_s{b}") / n) / (n - 1)

    def sd(i: int):
        return F.when(F.col(f"_k{i}"), F.lit(0.0)).otherwise(F.sqrt(F.greatest(cov(i, i), F.lit(0.0))))

    return m.select(
        *keys,
        "n_train",
        F.col(f"_m{k}").alias("_ymean"),
        F.array(*[F.col(f"_m{i}") for i in range(k)]).alias("means"),
        F.array(*[F.when(n > 1, sd(i)) for i in range(k)]).alias("stddevs"),
        F.array(*[F.when(n > 1, cov(i, j)) for i in range(k) for j in range(k)]).alias("_cov"),
        F.array(*[F.when(n > 1, cov(i, k)) for i in range(k)]).alias("_covy"),
    )


def solve_standardized(cov: np.ndarray, covy: np.ndarray, sd: np.ndarray) -> np.ndarray:
    """Coefficients on standardised features; 0 for constant (or undefined) features."""
    k = len(sd)
    coef = np.zeros(k)
    usable = np.array([s is not None and np.isfinite(s) and s > 0 for s in sd])
    if usable.any():
        s = sd[usable].astype(float)
        corr = cov[np.ix_(usable, usable)] / np.outer(s, s)
        rhs = covy[usable] / s
        coef[usable] = np.linalg.lstsq(corr, rhs, rcond=None)[0]
    return coef


def _solve_batches(batches: Iterator[pd.DataFrame], keys: list[str], features: list[str]) -> Iterator[pd.DataFrame]:
    k = len(features)
    for pdf in batches:
        out = []
        for row in pdf.to_dict("records"):
            sd = np.array([np.nan if v is None else v for v in row["stddevs"]], dtype=float)
            cov = np.array([np.nan if v is None else v for v in row["_cov"]], dtype=float).reshape(k, k)
            covy = np.array([np.nan if v is None else v for v in row["_covy"]], dtype=float)
            if row["n_train"] < 2:
                coef = np.zeros(k)
            else:
                coef = solve_standardized(np.nan_to_num(cov), np.nan_to_num(covy), sd)
            out.append(
                {
                    **{c: row[c] for c in keys},
                    "features": list(features),
                    "means": [float(v) for v in row["means"]],
                    "stddevs": [None if not np.isfinite(v) else float(v) for v in sd],
                    "coefficients": [float(v) for v in coef],
                    "intercept": float(row["_ymean"]),
                    "n_train": int(row["n_train"]),
                }
            )
        yield pd.DataFrame(out, columns=[*keys, "features", "means", "stddevs", "coefficients", "intercept", "n_train"])


def fit(train: DataFrame, keys: list[str], features: list[str] | None = None, label: str = LABEL) -> DataFrame:
    """Model table, one row per series: features, means, stddevs, coefficients, intercept, n_train."""
    features = features or FEATURES
    return solve_moments(moments(train, keys, features, label), keys, features)


def solve_moments(m: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """Model table from the rows of :func:`moments`."""
    ship_package(m.sparkSession)
    schema = MODEL if keys == ["symbol", "timeframe"] else _model_schema(m, keys)
    return m.mapInPandas(lambda it: _solve_batches(it, keys, features), schema=schema)


def _model_schema(df: DataFrame, keys: list[str]):
    from pyspark.sql import types as T

    fields = [df.schema[k] for k in keys] + [f for f in MODEL.fields if f.name not in ("symbol", "timeframe")]
    return T.StructType(fields)


def scaled(features: list[str] | None = None) -> Column:
    """Array of standardised features given ``means``/``stddevs`` columns of a joined model (0 where sd is 0 or null)."""
    features = features or FEATURES
    return F.array(
        *[
            F.when(F.col("stddevs")[i] > 0, (F.col(f) - F.col("means")[i]) / F.col("stddevs")[i]).otherwise(F.lit(0.0))
            for i, f in enumerate(features)
        ]
    )


def prediction(features: list[str] | None = None) -> Column:
    """intercept + sum of coefficient_j * scaled feature j, for rows joined to their model."""
    features = features or FEATURES
    z = scaled(features)
    terms = [F.col("coefficients")[i] * z[i] for i in range(len(features))]
    total = F.col("intercept")
    for t in terms:
        total = total + t
    return total


def score(rows: DataFrame, models: DataFrame, keys: list[str], features: list[str] | None = None, join=with_series) -> DataFrame:
    """Rows of series that have a model, with ``prediction``.  ``join`` may be ``DataFrame.join`` where models are many."""
    joined = join(rows, models.select(*keys, "means", "stddevs", "coefficients", "intercept"), keys)
    return joined.withColumn("prediction", prediction(features)).drop("means", "stddevs", "coefficients", "intercept")


def metrics(predictions: DataFrame, keys: list[str], label: str = "label") -> DataFrame:
    """Per series: n_test, rmse, mae and r2 (1 - SSE/SST about the test labels' mean)."""
    e = F.col("prediction") - F.col(label)
    agg = predictions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(label).alias("_var"),
    )
    r2 = F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var"))
    return agg.select(*keys, "n_test", F.sqrt("_mse").alias("rmse"), "mae", r2.alias("r2"))
