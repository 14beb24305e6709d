"""Model jobs: clean the historic segment, gate, split, standardise, fit, score, save.

The label is the close; the twelve features are the bar's other prices, volume and
indicators (see :data:`tickframe.schema.FEATURES`).  Because the features include
values computed from the same bar's close, these scores measure fit rather than
forecasting skill; :func:`next_bar_forecast` is the leak-free variant.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tickframe.operators import models as ops
from tickframe.operators.bars import dedup_bars, landed_bars
from tickframe.operators.indicators import forecast_rows, indicator_segments
from tickframe.operators.walk_forward import walk_forward
from tickframe.plans.common import INDICATORS_SQL, bars, historic, stage
from tickframe.schema import FEATURES, LABEL, MODEL, SERIES_KEYS
from tickframe.session import work_location

KEY = ["symbol", "timeframe", "ts"]


def drop_missing_label(spark: SparkSession, root: str) -> DataFrame:
    """Historic rows whose label (close) is present."""
    return historic(spark, root).where(F.col(LABEL).isNotNull()).select(*KEY, "close")


DROP_MISSING_LABEL_SQL = INDICATORS_SQL + "\nSELECT symbol, timeframe, ts, close FROM ind WHERE segment = 'historic' AND close IS NOT NULL"


def _complete(spark: SparkSession, root: str) -> DataFrame:
    return ops.complete_rows(historic(spark, root))


def drop_incomplete_features(spark: SparkSession, root: str) -> DataFrame:
    """Historic rows with the label and all twelve features present."""
    return _complete(spark, root).select(*KEY, "close", "rsi")


_COMPLETE_SQL = (
    INDICATORS_SQL
    + ",\ncomplete AS (SELECT * FROM ind WHERE segment = 'historic' AND close IS NOT NULL AND "
    + " AND ".join(f"{f} IS NOT NULL" for f in FEATURES)
    + ")"
)

DROP_INCOMPLETE_FEATURES_SQL = _COMPLETE_SQL + "\nSELECT symbol, timeframe, ts, close, rsi FROM complete"


def min_history_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per series with historic rows: complete rows and whether there are enough (30) to train."""
    counts = historic(spark, root).groupBy(*SERIES_KEYS).agg(F.count_if(ops.is_complete()).alias("n_complete"))
    return counts.withColumn("trained", F.col("n_complete") >= ops.MIN_ROWS)


MIN_HISTORY_GATE_SQL = (
    _COMPLETE_SQL
    + """
SELECT s.symbol, s.timeframe, coalesce(c.n, 0) AS n_complete, coalesce(c.n, 0) >= 30 AS trained
FROM (SELECT DISTINCT symbol, timeframe FROM ind WHERE segment = 'historic') s
LEFT JOIN (SELECT symbol, timeframe, count(*) AS n FROM complete GROUP BY ALL) c USING (symbol, timeframe)"""
)


def _sided(rows: DataFrame, seed: int = ops.DEFAULT_SEED) -> DataFrame:
    """The complete rows of series with enough of them, each with its train/test side; the complete rows are stored once."""
    stored = stage(rows.sparkSession, ops.complete_rows(rows).select(*KEY, LABEL, *FEATURES), "model-rows")
    return ops.gated(stored, SERIES_KEYS).withColumn("side", ops.side_of([F.col(c) for c in KEY], seed))


def sided_rows(spark: SparkSession, root: str, seed: int = ops.DEFAULT_SEED) -> DataFrame:
    """Complete historic rows of gated series, each with its train/test side."""
    return _sided(historic(spark, root), seed)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Complete historic rows of gated series split about 70/30 by a seeded hash of their key."""
    return sided_rows(spark, root).select(*KEY, "side")


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The twelve features of each complete historic row of a gated series, as one ordered array."""
    return sided_rows(spark, root).select(*KEY, F.array(*FEATURES).alias("features"), F.col(LABEL).alias("label"))


ASSEMBLE_FEATURES_SQL = (
    _COMPLETE_SQL
    + f"""
SELECT symbol, timeframe, ts, [{", ".join(FEATURES)}] AS features, close AS label FROM complete
WHERE (symbol, timeframe) IN (SELECT symbol, timeframe FROM complete GROUP BY ALL HAVING count(*) >= 30)"""
)


def fit_models(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(sided rows, model table) for the gated series."""
    rows = sided_rows(spark, root)
    models = ops.fit(rows.where(F.col("side") == "train"), SERIES_KEYS)
    return rows, models


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Each complete row's features standardised with its series' train means and sample deviations."""
    rows, models = fit_models(spark, root)
    joined = ops.with_series(rows, models.select(*SERIES_KEYS, "means", "stddevs"), SERIES_KEYS)
    return joined.select(*KEY, "side", ops.scaled().alias("scaled"))


def fit_linear_model(spark: SparkSession, root: str) -> DataFrame:
    """One unpenalised least-squares model of close on standardised features per gated series."""
    return fit_models(spark, root)[1]


def predict_test_rows(spark: SparkSession, root: str) -> DataFrame:
    """Test rows of each gated series with their label and the model's prediction."""
    rows, models = fit_models(spark, root)
    test = rows.where(F.col("side") == "test")
    return ops.score(test, models, SERIES_KEYS).select(*KEY, F.col(LABEL).alias("label"), "prediction")


def rmse(spark: SparkSession, root: str) -> DataFrame:
    """Per series: root mean squared error of the test predictions."""
    return ops.metrics(predict_test_rows(spark, root), SERIES_KEYS).select(*SERIES_KEYS, "n_test", "rmse")


def mae(spark: SparkSession, root: str) -> DataFrame:
    """Per series: mean absolute error of the test predictions."""
    return ops.metrics(predict_test_rows(spark, root), SERIES_KEYS).select(*SERIES_KEYS, "n_test", "mae")


def save_models(models: DataFrame, location: str, replace_all: bool = False) -> None:
    """Write the model table, one directory per series.

    By default the models of the series written replace their earlier models and other
    series keep theirs; with ``replace_all`` the location holds only these models.
    """
    models.write.mode("overwrite").option("partitionOverwriteMode", "static" if replace_all else "dynamic").partitionBy(
        "timeframe", "symbol"
    ).parquet(location)


def load_models(spark: SparkSession, location: str) -> DataFrame:
    """Read a saved model table back with its declared schema."""
    return spark.read.schema(MODEL).parquet(location).select(*MODEL.fieldNames())


def save_and_load_models(spark: SparkSession, root: str) -> DataFrame:
    """Save the per-series models to a model location and load them back."""
    location = work_location(spark, "models")
    save_models(fit_linear_model(spark, root), location, replace_all=True)
    return load_models(spark, location)


def train_symbol_models(spark: SparkSession, root: str) -> DataFrame:
    """The whole training job: clean, gate, split, fit, save, reload and score every series.

    Test metrics are computed with the reloaded models, so the saved artefacts are
    the ones that were scored.
    """
    rows, models = fit_models(spark, root)
    location = work_location(spark, "models")
    save_models(models, location)
    loaded = load_models(spark, location)
    test = rows.where(F.col("side") == "test").withColumn("label", F.col(LABEL))
    scores = ops.metrics(ops.score(test, loaded, SERIES_KEYS), SERIES_KEYS)
    out = loaded.join(scores, SERIES_KEYS, "left")
    return out.select(
        *MODEL.fieldNames(),
        F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
        "rmse",
        "mae",
        "r2",
    )


def next_bar_forecast(spark: SparkSession, root: str, horizon: int = 1) -> DataFrame:
    """Forecast the close ``horizon`` bars ahead from the current bar's features.

    Train on historic rows whose label bar is also historic, test on realtime rows:
    a chronological split with a gap, so no bar's close is both feature and label.
    """
    rows = ops.complete_rows(forecast_rows(bars(spark, root), horizon), FEATURES, "label")
    rows = stage(spark, rows, "forecast-rows")
    train = rows.where((F.col("segment") == "historic") & (F.col("label_segment") == "historic"))
    test = rows.where(F.col("segment") == "realtime")
    models = ops.fit(ops.gated(train, SERIES_KEYS), SERIES_KEYS, FEATURES, "label")
    scores = ops.metrics(ops.score(test, models, SERIES_KEYS), SERIES_KEYS)
    out = models.join(scores, SERIES_KEYS, "left")
    return out.select(
        *SERIES_KEYS,
        "n_train",
        F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
        "rmse",
        "mae",
        "r2",
    )


def walk_forward_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-bar forecasts of daily series judged year by year, by models of earlier years, beside the naive forecast."""
    rows = forecast_rows(bars(spark, root).where(F.col("timeframe") == "D1"))
    return walk_forward(stage(spark, ops.complete_rows(rows, FEATURES, "label"), "forecast-rows"), ["symbol"])


#: A model in a lasting store: also the complete rows behind it, the latest of these, and the run that wrote it.
STORED_MODEL = StructType([*MODEL, StructField("n_rows", LongType()), StructField("data_end", TimestampType()), StructField("run", StringType())])


def train_into_store(spark: SparkSession, price_bars: DataFrame, store: str, run: str, symbols: DataFrame | None = None) -> DataFrame:
    """Train a model per series of ``price_bars`` and put it into the store at ``store``; returns all models there.

    With ``symbols`` (symbol, in upper case), only their series are read and trained.  Models that
    this run doesn't write stay as they are, also those of series that are too short now.
    """
    landed = dedup_bars(landed_bars(price_bars))
    if symbols is not None:
        listed = symbols.select(F.col("symbol").alias("_listed")).distinct()
        landed = landed.join(listed, F.upper("symbol") == F.col("_listed"), "left_semi")
    rows = _sided(indicator_segments(landed).where(F.col("segment") == "historic"))
    behind = rows.groupBy(*SERIES_KEYS).agg(F.count("*").alias("n_rows"), F.max("ts").alias("data_end"))
    models = ops.fit(rows.where(F.col("side") == "train"), SERIES_KEYS).join(behind, SERIES_KEYS).withColumn("run", F.lit(run))
    save_models(models, store)
    return spark.read.schema(STORED_MODEL).parquet(store).select(*STORED_MODEL.names)


def train_direction_model(rows: DataFrame, location: str, penalty: float = 0.005) -> None:
    """Save to ``location`` one logistic model of ``next_up`` over all ``rows`` (features, next_up).

    It minimises the mean log loss plus ``penalty`` times the sum of the squared coefficients of the
    standardised features; constant features have no weight.
    """
    labelled = rows.select("features", F.col("next_up").cast("double").alias("label"))
    # The library counts half of the squares.
    model = LogisticRegression(regParam=2 * penalty, elasticNetParam=0.0, standardization=True, maxIter=500, tol=1e-7).fit(labelled)
    model.write().overwrite().save(location)


def score_direction(rows: DataFrame, location: str) -> DataFrame:
    """``rows`` with the ``probability`` that the next close is higher, by the model saved at ``location``."""
    scored = LogisticRegressionModel.load(location).setPredictionCol("").setRawPredictionCol("").transform(rows)
    return scored.withColumn("probability", vector_to_array("probability")[1])


def direction_forecast(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The probability that the next close is higher, for each held-back daily bar, by one model of all series.

    The model is kept at ``location``, or in a new folder.  It learns from historic bars whose next bar is
    historic too; without any, probabilities are null.
    """
    location = location or work_location(spark, "direction-model")
    rows = forecast_rows(bars(spark, root).where(F.col("timeframe") == "D1"))
    complete = ops.complete_rows(rows, ["close", *FEATURES], "label")
    features = array_to_vector(F.array(*FEATURES)).alias("features")
    rows = stage(spark, complete.select("symbol", "ts", "segment", "label_segment", (F.col("label") > F.col("close")).alias("next_up"), features), "direction-rows")
    train, test = rows.where("segment = 'historic' and label_segment = 'historic'"), rows.where("segment = 'realtime'")
    if train.isEmpty():
        return test.select("symbol", "ts", "next_up", F.lit(None).cast("double").alias("probability"))
    train_direction_model(train, location)
    return score_direction(test, location).select("symbol", "ts", "next_up", "probability")
