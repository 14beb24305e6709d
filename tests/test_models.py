"""Per-series models: the fit equals a direct least-squares solve, splits are stable, metrics follow definitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duckdb_frame
from tickframe.operators import models as ops
from tickframe.plans import models as jobs
from tickframe.plans.common import INDICATORS_SQL
from tickframe.schema import FEATURES

KEYS = ["symbol", "timeframe"]


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.drop_missing_label, jobs.DROP_MISSING_LABEL_SQL),
        (jobs.drop_incomplete_features, jobs.DROP_INCOMPLETE_FEATURES_SQL),
        (jobs.min_history_gate, jobs.MIN_HISTORY_GATE_SQL),
        (jobs.assemble_features, jobs.ASSEMBLE_FEATURES_SQL),
    ],
    ids=["drop_missing_label", "drop_incomplete_features", "min_history_gate", "assemble_features"],
)
def test_cleaning_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_split_is_stable_and_near_seventy_percent(spark, sf001):
    a = jobs.train_test_split(spark, sf001)
    b = jobs.train_test_split(spark, sf001).repartition(3)
    assert a.exceptAll(b).count() == 0
    counts = {r["side"]: r["count"] for r in a.groupBy("side").count().collect()}
    total = sum(counts.values())
    assert total >= 1000
    assert abs(counts["train"] / total - 0.7) <= 0.05


def test_fit_equals_direct_least_squares(spark, sf001):
    rows, models = jobs.fit_models(spark, sf001)
    train = rows.where("side = 'train'").select(*KEYS, *FEATURES, "close").toPandas()
    fitted = {(r["symbol"], r["timeframe"]): r for r in models.collect()}
    assert fitted
    for (symbol, tf), grp in train.groupby(KEYS):
        m = fitted[(symbol, tf)]
        x = grp[FEATURES].to_numpy(float)
        y = grp["close"].to_numpy(float)
        sd = np.array([0.0 if v is None else v for v in m["stddevs"]])
        z = np.where(sd > 0, (x - np.array(m["means"])) / np.where(sd > 0, sd, 1.0), 0.0)
        pred = m["intercept"] + z @ np.array(m["coefficients"])
        design = np.column_stack([np.ones(len(y)), x])
        beta = np.linalg.lstsq(design, y, rcond=None)[0]
        direct = design @ beta
        scale = max(1.0, float(np.abs(y).max()))
        assert np.allclose(pred, direct, rtol=1e-6, atol=1e-6 * scale), (symbol, tf)
        res = y - pred
        assert abs(res.mean()) <= 1e-6 * scale
        for j in range(x.shape[1]):
            cov = np.mean((res - res.mean()) * (x[:, j] - x[:, j].mean()))
            bound = 1e-6 * (np.std(res) * np.std(x[:, j]) + 1e-12) * len(y)
            assert abs(cov) <= max(bound, 1e-6 * scale * (np.std(x[:, j]) + 1e-12))
        assert m["n_train"] == len(y)


def test_constant_feature_gets_zero_coefficient(spark):
    rows = [("A", "D1", float(i), 5.0, float(i % 3), 2.0 * i + (i % 3) + 1.0) for i in range(40)]
    df = spark.createDataFrame(rows, "symbol string, timeframe string, a double, b double, c double, y double")
    m = ops.fit(df, KEYS, ["a", "b", "c"], "y").collect()[0]
    assert m["coefficients"][1] == 0.0
    assert m["stddevs"][1] == 0.0
    assert m["intercept"] == pytest.approx(np.mean([r[5] for r in rows]))


def test_metrics_example(spark):
    df = spark.createDataFrame([("A", "D1", 1.0, 1.0), ("A", "D1", 2.0, 2.0), ("A", "D1", 3.0, 4.0)], "symbol string, timeframe string, label double, prediction double")
    r = ops.metrics(df, KEYS).collect()[0]
    assert r["rmse"] == pytest.approx(0.577350, abs=1e-6)
    assert r["mae"] == pytest.approx(0.333333, abs=1e-6)
    assert r["r2"] == pytest.approx(0.5)


def test_saved_models_predict_the_same(spark, sf0001):
    rows, models = jobs.fit_models(spark, sf0001)
    loaded = jobs.save_and_load_models(spark, sf0001)
    test = rows.where("side = 'test'")
    a = ops.score(test, models, KEYS).select("symbol", "timeframe", "ts", "prediction")
    b = ops.score(test, loaded, KEYS).select("symbol", "timeframe", "ts", F.col("prediction").alias("p2"))
    joined = a.join(b, ["symbol", "timeframe", "ts"])
    assert joined.count() == a.count() > 0
    assert joined.where(F.abs(F.col("prediction") - F.col("p2")) > 1e-9).count() == 0


def test_training_job_runs(spark, sf0001):
    out = jobs.train_symbol_models(spark, sf0001).collect()
    assert out and all(r["n_train"] + r["n_test"] >= 30 for r in out)


def test_next_bar_forecast_equals_a_direct_fit(spark, sf0001):
    bars = duckdb_frame(sf0001, INDICATORS_SQL + "SELECT * FROM ind ORDER BY symbol, timeframe, ts")
    wanted = {}
    for key, series in bars.groupby(KEYS):
        n = len(series)
        values = series[[*FEATURES, "close"]].astype(float).to_numpy()
        x, y = values[:-1, :-1], values[1:, -1]
        complete = ~(np.isnan(x).any(axis=1) | np.isnan(y))
        at, split = np.arange(n - 1), int(np.floor(0.9 * n))
        train, test = complete & (at + 1 < split), complete & (at >= split)
        if train.sum() >= 30:
            mean, deviation = x[train].mean(axis=0), x[train].std(axis=0, ddof=1)
            design = np.column_stack([np.ones(n - 1), (x - mean) / np.where(deviation > 0, deviation, np.inf)])
            error = design[test] @ np.linalg.lstsq(design[train], y[train], rcond=None)[0] - y[test]
            wanted[key] = (int(train.sum()), int(test.sum()), np.sqrt(np.mean(error**2)), np.mean(abs(error)))
    found = {(r["symbol"], r["timeframe"]): (r["n_train"], r["n_test"], r["rmse"], r["mae"]) for r in jobs.next_bar_forecast(spark, sf0001).collect()}
    assert set(found) == set(wanted) and wanted
    for key, row in found.items():
        assert row == pytest.approx(wanted[key], rel=1e-5)


def test_rows_of_a_series_are_not_gathered_to_join_its_model(spark):
    from tickframe.operators import models as ops

    keys, features = ["symbol"], ["x"]
    rows = spark.range(100).selectExpr("concat('S', id % 2) AS symbol", "double(id) AS x", "double(2 * id + 1) AS label")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = ops.gated(rows, keys)
        scored = ops.score(kept, ops.fit(kept, keys, features, "label"), keys, features)
        plan = ops.metrics(scored, keys)._jdf.queryExecution().executedPlan().toString()
        assert all(abs(r["prediction"] - r["label"]) < 1e-6 for r in scored.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The one join by a shuffle is between two tables of one row per series.
    assert plan.count("SortMergeJoin") == 1
