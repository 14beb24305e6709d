"""The direction model against a direct minimisation of the same loss."""

import numpy as np

from tests.oracle import duckdb_frame
from tickframe.plans import models
from tickframe.plans.common import INDICATORS_SQL
from tickframe.schema import FEATURES

ROWS_SQL = (
    INDICATORS_SQL
    + f""",
nexts AS (SELECT *, lead(close) OVER s AS next_close, lead(segment) OVER s AS next_segment FROM ind WHERE timeframe = 'D1'
          WINDOW s AS (PARTITION BY symbol ORDER BY ts))
SELECT symbol, ts, segment, next_segment, next_close > close AS next_up, {", ".join(FEATURES)} FROM nexts
WHERE close IS NOT NULL AND next_close IS NOT NULL AND {" AND ".join(f"{f} IS NOT NULL" for f in FEATURES)}"""
)


def weights(x, up):
    """Intercept and coefficients that minimise mean log loss + 0.005 * their squares, by Newton's steps."""
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    ridge = np.diag([0.0] + [0.01] * (len(w) - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + ridge, x.T @ (p - up) / len(x) + ridge @ w)
    return w


def test_probabilities_equal_a_direct_minimisation(spark, sf001, tmp_path):
    rows = duckdb_frame(sf001, ROWS_SQL)
    train, test = rows[(rows.segment == "historic") & (rows.next_segment == "historic")], rows[rows.segment == "realtime"]
    mean, deviation = train[FEATURES].mean(), train[FEATURES].std()
    w = weights(((train[FEATURES] - mean) / deviation).to_numpy(float), train.next_up.to_numpy(float))
    wanted = 1 / (1 + np.exp(-(w[0] + ((test[FEATURES] - mean) / deviation).to_numpy(float) @ w[1:])))

    location = str(tmp_path / "model")
    found = models.direction_forecast(spark, sf001, location).toPandas().sort_values(["symbol", "ts"])
    test = test.assign(probability=wanted).sort_values(["symbol", "ts"])
    assert list(zip(found.symbol, found.ts, found.next_up)) == list(zip(test.symbol, test.ts, test.next_up.astype(bool))) and len(test) > 100
    assert np.abs(found.probability.to_numpy() - test.probability.to_numpy()).max() < 1e-4
    assert models.LogisticRegressionModel.load(location).numFeatures == len(FEATURES)


def test_without_training_rows_there_is_no_probability(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/price_bars.parquet").limit(0).write.parquet(str(tmp_path / "price_bars.parquet"))
    assert models.direction_forecast(spark, str(tmp_path)).collect() == []
