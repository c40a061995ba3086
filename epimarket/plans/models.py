"""Price models: one regression of close on the ten daily count features per instrument.

The training set (resolved quotes joined with the daily features on date) is
built once, split repeatably by a hash of symbol and date, and stored. Spark
then deals whole instruments to tasks, each at most one row per count day, and
a task fits boosted trees for one after the other. Scores for all instruments
come from one grouped aggregate over the validation predictions.

Models are kept as a table of tree nodes, filed by asset class, market and
symbol, with a hash of the rows they were trained on. A rerun on the same data
fits only the missing ones; a model of other rows is replaced.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimarket.operators.boosting import NODE_FIELDS, TreeSettings, grow_trees, predict_trees
from epimarket.operators.daily import FEATURES
from epimarket.operators.linear import fit_elastic_net
from epimarket.plans.context import Job
from epimarket.plans.counts import FEATURES_CTE
from epimarket.plans.quotes import QUOTES_CTE
from epimarket.sources.store import overwrite_table, scan_table

# Boosted-tree settings of the price models: 20 trees of depth 5, 32 bins,
# squared loss, step 0.1.
TREES = TreeSettings(trees=20, depth=5, bins=32, step=0.1)
# The alternative linear model: elastic net with regularisation 0.2, mixing
# 0.9, at most 20 iterations.
LINEAR_PARAMS = {"max_iter": 20, "reg": 0.2, "mixing": 0.9}
# Rows whose hash of '42|symbol|date' sorts before 'c' train the model (about 75%).
SPLIT_SALT = "42"
SPLIT_CUTOFF = "c"

KEY = ["asset_class", "symbol"]
SCORE_COLUMNS = ["asset_class", "symbol", "train_rows", "validate_rows", "r2", "rmse"]
PREDICTION_SCHEMA = "asset_class string, symbol string, date date, close double, prediction double"


def training_rows(quotes: DataFrame, features: DataFrame) -> DataFrame:
    """Each instrument's daily close with the same day's ten features; null closes dropped.

    The feature table has at most one row per count day, so it is broadcast.
    """
    return (quotes.where(F.col("close").isNotNull())
            .join(F.broadcast(features), "date")
            .select("asset_class", "market", "symbol", "date", "close", *FEATURES))


def split_flag() -> F.Column:
    """True for training rows: md5 of '42|symbol|yyyy-MM-dd' sorts before 'c'."""
    key = F.concat(F.lit(SPLIT_SALT + "|"), F.col("symbol"), F.lit("|"),
                   F.date_format("date", "yyyy-MM-dd"))
    return F.md5(key) < F.lit(SPLIT_CUTOFF)


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Resolved daily closes with the same day's ten count features."""
    job = Job(spark, root)
    return training_rows(job.quotes, job.features).drop("market")


def split_train_validate(spark: SparkSession, root: str) -> DataFrame:
    """Each training-set row marked as training or validation, about 75 to 25."""
    return (training_set(spark, root)
            .select("asset_class", "symbol", "date", split_flag().alias("is_train")))


# ---------------------------------------------------------------------------
# Boosted-tree models


class ModelStore:
    """Saved boosted-tree models: one folder of tree nodes per asset class, market and symbol."""

    SCHEMA = f"trained_on string, {NODE_FIELDS}, asset_class string, market string, symbol string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def nodes(self) -> DataFrame:
        """The nodes of every saved model; empty when none is saved."""
        return scan_table(self.spark, self.path, schema=self.SCHEMA)

    def models(self) -> DataFrame:
        """Asset class, symbol and ``trained_on`` of every saved model."""
        return self.nodes().where("tree = 0 AND node = 1").select(*KEY, "trained_on")

    def fit(self, rows: DataFrame, any_saved: bool = False) -> None:
        """Fit and save a model for each instrument in ``rows`` (training rows) that has none of these very rows.

        With ``any_saved``, an instrument's saved model stays whatever rows it
        was trained on. An instrument's folder is replaced as a whole.
        """
        content = F.sum(F.xxhash64("date", F.col("close") + F.lit(0.0), *FEATURES).cast("decimal(38,0)"))
        found = rows.groupBy(*KEY).agg(F.sha1(content.cast("string")).alias("trained_on"))
        missing = found.join(self.models(), KEY if any_saved else [*KEY, "trained_on"], "left_anti")
        schema = f"asset_class string, market string, symbol string, trained_on string, {NODE_FIELDS}"

        def fit_one(own: pd.DataFrame) -> pd.DataFrame:
            own = own.sort_values(["date", "close"])
            nodes = grow_trees(own[FEATURES].to_numpy(float), own["close"].to_numpy(float), TREES)
            for place, name in enumerate(["asset_class", "market", "symbol", "trained_on"]):
                nodes.insert(place, name, own[name].iloc[0])
            return nodes

        models = rows.join(missing, KEY).groupBy(*KEY).applyInPandas(fit_one, schema)
        overwrite_table(models, self.path, partition_by=["asset_class", "market", "symbol"], dynamic=True)

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` (PREDICTION_SCHEMA's first columns and the features) of instruments with a model, with its prediction."""
        def predict_one(own: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
            out = own[["asset_class", "symbol", "date", "close"]]
            if own.empty or nodes.empty:
                return out.iloc[:0].assign(prediction=pd.Series(dtype=float))
            return out.assign(prediction=predict_trees(nodes, own[FEATURES].to_numpy(float)))

        return (rows.select(*KEY, "date", "close", *FEATURES).groupBy(*KEY).cogroup(self.nodes().groupBy(*KEY))
                .applyInPandas(predict_one, PREDICTION_SCHEMA))

    def predict_days(self, features: DataFrame) -> DataFrame:
        """Every saved model's prediction for every row of ``features``: asset class, symbol, date, prediction.

        The feature table has at most one row per count day, so it travels to the tasks whole.
        """
        days = features.select("date", *FEATURES).orderBy("date").toPandas()
        x = days[FEATURES].to_numpy(float)

        def predict_one(nodes: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"asset_class": nodes["asset_class"].iloc[0], "symbol": nodes["symbol"].iloc[0],
                                 "date": days["date"], "prediction": predict_trees(nodes, x)})

        schema = "asset_class string, symbol string, date date, prediction double"
        return self.nodes().groupBy(*KEY).applyInPandas(predict_one, schema)


class ModelRun:
    """The stored, split training set of a job and the models fitted on it."""

    def __init__(self, job: Job, asset_class: str | None = None):
        self.job = job
        self.spark = job.spark
        rows = training_rows(job.quotes, job.features)
        if asset_class is not None:
            rows = rows.where(F.col("asset_class") == asset_class)
        path = job.path("models", "training_rows", asset_class or "all")
        overwrite_table(rows.withColumn("is_train", split_flag()).repartition(*KEY), path, sort_by=[*KEY, "date"])
        self.rows = scan_table(self.spark, path)
        self.results = job.path("models", "results", asset_class or "all")
        # One place for saved models, whichever job trains them.
        self.store = ModelStore(self.spark, job.path("models", "saved"))

    def sides(self) -> DataFrame:
        """Training and validation row counts of each instrument that has both."""
        return (self.rows.groupBy(*KEY)
                .agg(F.count_if("is_train").alias("train_rows"), F.count_if(~F.col("is_train")).alias("validate_rows"))
                .where("train_rows > 0 AND validate_rows > 0"))

    def side(self, is_train: bool) -> DataFrame:
        """The rows of one side, of instruments that have both."""
        return self.rows.where(F.col("is_train") == is_train).join(self.sides().select(*KEY), KEY)

    def fit(self, any_saved: bool = False) -> None:
        """Fit and save every instrument's model, but for those already saved."""
        self.store.fit(self.side(True), any_saved)

    def predictions(self) -> DataFrame:
        """Validation rows of every fitted instrument with the model's prediction."""
        return self.store.predict(self.side(False))

    def linear_predictions(self) -> DataFrame:
        """Validation rows with the prediction of a linear model per instrument; each is fitted within one task."""
        def predict_one(own: pd.DataFrame) -> pd.DataFrame:
            own = own.sort_values(["date", "close"])
            x, old = own[FEATURES].to_numpy(float), own["is_train"].to_numpy(bool)
            slopes, intercept = fit_elastic_net(x[old], own["close"].to_numpy(float)[old], **LINEAR_PARAMS)
            return own[[*KEY, "date", "close"]].assign(prediction=x @ slopes + intercept)[~old]

        rows = self.rows.join(self.sides().select(*KEY), KEY).select(*KEY, "date", "close", "is_train", *FEATURES)
        return _stored(rows.groupBy(*KEY).applyInPandas(predict_one, PREDICTION_SCHEMA), os.path.join(self.results, "linear"))

    def scores(self, predictions: DataFrame | None = None) -> DataFrame:
        """Row counts, r2 and rmse per instrument, of its saved model or of the given predictions."""
        return score(predictions or self.predictions()).join(self.sides(), KEY).select(*SCORE_COLUMNS)


def score(predictions: DataFrame) -> DataFrame:
    """``rmse`` and ``r2`` (1 - SSE/SST, null for constant closes) per instrument."""
    err = F.col("prediction") - F.col("close")
    return (predictions.groupBy(*KEY)
            .agg(F.sum(err * err).alias("sse"), (F.var_pop("close") * F.count(F.lit(1))).alias("sst"),
                 (F.max("close") > F.min("close")).alias("varied"), F.count(F.lit(1)).alias("n"))
            .select(*KEY, F.when(F.col("varied"), 1 - F.try_divide("sse", "sst")).alias("r2"),
                    F.sqrt(F.col("sse") / F.col("n")).alias("rmse")))


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write a result table and return it read back from storage."""
    overwrite_table(df, path)
    return scan_table(df.sparkSession, path)


def train_price_models(spark: SparkSession, root: str, asset_class: str | None = None) -> DataFrame:
    """Fit, score and save one boosted-tree close model per instrument."""
    run = ModelRun(Job(spark, root), asset_class)
    run.fit()
    return _stored(run.scores(), os.path.join(run.results, "scores"))


def train_stock_models(spark: SparkSession, root: str) -> DataFrame:
    """Fit, score and save one close model per stock index."""
    return train_price_models(spark, root, "stocks")


def train_crypto_models(spark: SparkSession, root: str) -> DataFrame:
    """Fit, score and save one close model per coin, every coin included."""
    return train_price_models(spark, root, "crypto")


def train_forex_models(spark: SparkSession, root: str) -> DataFrame:
    """Fit, score and save one close model per currency pair."""
    return train_price_models(spark, root, "forex")


def train_commodity_models(spark: SparkSession, root: str) -> DataFrame:
    """Fit, score and save one close model per commodity, filed by market."""
    return train_price_models(spark, root, "commodities")


def fit_linear_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit and score the alternative elastic-net linear model per instrument."""
    run = ModelRun(Job(spark, root))
    return _stored(run.scores(run.linear_predictions()), os.path.join(run.results, "linear_scores"))


def predict_close(spark: SparkSession, root: str) -> DataFrame:
    """Each instrument's held-out days with its model's predicted close."""
    run = ModelRun(Job(spark, root))
    run.fit()
    return _stored(run.predictions(), os.path.join(run.results, "predictions"))


def preview_predictions(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first ``n`` held-out predictions ordered by symbol, then date."""
    return (predict_close(spark, root).orderBy("symbol", "date").limit(n)
            .select("symbol", "date", "close", "prediction"))


def predict_with_saved_models(spark: SparkSession, root: str) -> DataFrame:
    """Reload every saved model and predict close for each day of the feature table.

    Saved models are used as they are, also when newer rows have arrived; only
    instruments without one are fitted and saved first.
    """
    job = Job(spark, root, reuse=True)
    try:
        run = ModelRun(job)
        run.fit(any_saved=True)
        return _stored(run.store.predict_days(job.features).select("symbol", "date", "prediction"),
                       os.path.join(run.results, "feature_days"))
    finally:
        job.release()


def model_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """How much each count feature matters in every instrument's saved model.

    A feature's importance is its share of the squared error that the splits
    of the model's trees remove, each tree weighted as in the prediction. A
    model without splits has ten zeros. Instruments without a saved model get
    one first.
    """
    run = ModelRun(Job(spark, root))
    run.fit(any_saved=True)
    names = F.array(*[F.lit(f) for f in FEATURES])
    gains = [F.sum(F.when(F.col("feature") == i, F.col("gain")).otherwise(0.0)) for i in range(len(FEATURES))]
    whole = F.sum("gain")
    return (run.store.nodes().groupBy(*KEY).agg(F.arrays_zip(names.alias("feature"), F.transform(
        F.array(*gains), lambda g: g).alias("gain")).alias("shares"), whole.alias("whole"))
            .select(*KEY, "whole", F.inline("shares"))
            .select(*KEY, "feature", F.coalesce(F.try_divide("gain", "whole"), F.lit(0.0)).alias("importance")))


def predict_new_days(spark: SparkSession, root: str, old_share: float = 0.75) -> DataFrame:
    """Predict close on the newest days with models that have seen only the older ones.

    The first ``old_share`` of the feature table's dates are old. One model per
    instrument is fitted on all its rows there and saved apart from those of
    ``train_price_models``; a rerun on the same old rows reuses it. Every newer
    date then gets a prediction from the saved model, next to the actual close
    where there is one.
    """
    job = Job(spark, root, reuse=True)
    try:
        dates = [r.date for r in job.features.select("date").orderBy("date").collect()]  # one per count day
        n_old = int(len(dates) * old_share)
        is_old = F.col("date").isin(dates[:n_old]) if n_old else F.lit(False)
        rows = training_rows(job.quotes, job.features)
        store = ModelStore(spark, job.path("models", "saved_on_old_days"))
        store.fit(rows.where(is_old))
        known = rows.where(is_old).select(*KEY).distinct()
        predicted = store.predict_days(job.features.where(~is_old)).join(known, KEY)
        actual = rows.where(~is_old).select(*KEY, "date", "close")
        return _stored(predicted.join(actual, [*KEY, "date"], "left").select(*KEY, "date", "close", "prediction"),
                       job.path("models", "results", "new_days"))
    finally:
        job.release()


def backtest_price_models(spark: SparkSession, root: str) -> DataFrame:
    """Error of models refitted each quarter on past days only, next to that of repeating the last known close.

    One row per instrument and calendar quarter in which it has rows, if it
    has earlier ones too. Nothing is saved.
    """
    schema = ("asset_class string, symbol string, quarter date, train_rows bigint, test_rows bigint, "
              "model_rmse double, naive_rmse double")

    def test_one(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["date", "close"])
        x, y, quarter = own[FEATURES].to_numpy(float), own["close"].to_numpy(float), own["quarter"].to_numpy()
        starts = np.flatnonzero(quarter[1:] != quarter[:-1]) + 1
        rows = []
        for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(y)]):
            actual = y[start:stop]
            guess = predict_trees(grow_trees(x[:start], y[:start], TREES), x[start:stop])
            rows.append((*own[KEY].iloc[0], quarter[start], start, stop - start,
                         float(np.sqrt(np.mean((guess - actual) ** 2))), float(np.sqrt(np.mean((y[start - 1] - actual) ** 2)))))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    job = Job(spark, root)
    return (training_rows(job.quotes, job.features).withColumn("quarter", F.trunc("date", "quarter"))
            .groupBy(*KEY).applyInPandas(test_one, schema))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names).

TRAINING_SET_CTE = f"""{QUOTES_CTE},
{FEATURES_CTE},
training_set AS (
  SELECT q.asset_class, q.symbol, q.date, q.close, f.* EXCLUDE (date)
  FROM quotes q JOIN features f USING (date) WHERE q.close IS NOT NULL)"""

TRAINING_SET_SQL = f"WITH {TRAINING_SET_CTE} SELECT * FROM training_set"

SPLIT_TRAIN_VALIDATE_SQL = f"""WITH {TRAINING_SET_CTE}
SELECT asset_class, symbol, date,
       md5('{SPLIT_SALT}|' || symbol || '|' || strftime(date, '%Y-%m-%d')) < '{SPLIT_CUTOFF}' AS is_train
FROM training_set"""
