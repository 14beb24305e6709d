"""Forecasts by year against a direct least-squares fit, and a model store that keeps what it doesn't retrain."""

import numpy as np
import pytest

from tickframe.operators.walk_forward import walk_forward
from tickframe.plans.models import train_into_store
from tickframe.sources.tables import read_table

FEATURES = ["a", "b", "fixed"]


def made_up_rows(days, seed=1):
    """Rows of two series with a constant feature; the label is the next row's close."""
    draw = np.random.default_rng(seed)
    rows = []
    for symbol, step in (("AAA", 9), ("BBB", 40)):
        start, close = np.datetime64("2015-01-01"), 1000 + np.cumsum(draw.normal(size=days + 1))
        for i in range(days):
            a, b = close[i] * 2 + draw.normal(), draw.normal() * 1e6
            rows.append((symbol, *(str(start + step * x) for x in (i, i + 1)), *(float(x) for x in (close[i], a, b, 5.0, close[i + 1]))))
    return rows


def frame(spark, rows):
    df = spark.createDataFrame(rows, "symbol string, ts string, label_ts string, close double, a double, b double, fixed double, label double")
    return df.withColumns({name: df[name].cast("timestamp") for name in ("ts", "label_ts")})


def direct(rows):
    found = {}
    for symbol in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == symbol]
        for year in {r[1][:4] for r in mine}:
            train, test = [r for r in mine if r[2][:4] < year], [r for r in mine if r[1][:4] == year]
            if len(train) >= 30:
                x, y = np.array([r[4:6] for r in train]), np.array([r[7] for r in train])
                mean, deviation = x.mean(axis=0), x.std(axis=0, ddof=1)
                design = lambda values: np.column_stack([np.ones(len(values)), (values - mean) / deviation])
                fitted = np.linalg.lstsq(design(x), y, rcond=None)[0]
                error = design(np.array([r[4:6] for r in test])) @ fitted - [r[7] for r in test]
                naive = np.array([r[3] - r[7] for r in test])
                found[symbol, int(year)] = (len(train), len(test), *(float(v) for v in (np.sqrt(np.mean(error**2)), np.mean(abs(error)), np.sqrt(np.mean(naive**2)))))
    return found


def test_each_year_is_judged_by_a_model_of_the_years_before(spark):
    rows = made_up_rows(150)
    found = {(r["symbol"], r["year"]): tuple(r[2:]) for r in walk_forward(frame(spark, rows), ["symbol"], FEATURES).collect()}
    wanted = direct(rows)
    assert set(found) == set(wanted) and len(found) > 10
    for key, row in found.items():
        assert row == pytest.approx(wanted[key], rel=1e-7)
    earlier = [r for r in rows if r[2] < "2017"]
    for row in walk_forward(frame(spark, earlier), ["symbol"], FEATURES).collect():
        if row["year"] < 2016:
            assert tuple(row[2:]) == pytest.approx(wanted[row["symbol"], row["year"]], rel=1e-7)


def test_models_that_are_not_retrained_stay_as_they_are(spark, sf0001, tmp_path):
    bars, store = read_table(spark, sf0001, "price_bars"), str(tmp_path / "store")
    first = {(r["symbol"], r["timeframe"]): r for r in train_into_store(spark, bars.where("datetime < '2024-07-01'"), store, "first").collect()}
    some = sorted({symbol for symbol, _ in first})[:2]
    listed = spark.createDataFrame([(symbol.upper(),) for symbol in some], "symbol string")
    second = {(r["symbol"], r["timeframe"]): r for r in train_into_store(spark, bars, store, "second", listed).collect()}
    assert set(first) <= set(second)
    assert {symbol for (symbol, _), r in second.items() if r["run"] == "second"} == set(some)
    assert all(r == first[key] for key, r in second.items() if r["run"] == "first")
