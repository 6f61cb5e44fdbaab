"""The training job and the queries that use the trained direction model.

``train_direction_model`` reads the written training dataset, holds out the
last 15% of distinct dates, grows the boosted trees until early stopping on the
held-out log loss fires, keeps the best round, evaluates on the test side and saves the model with
its version and chosen round. Within one application the fit is shared by
every query that needs it, keyed by the dataset's inputs and the settings.
"""

from __future__ import annotations

import logging
import math
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import contributions
from tidemark.operators import insights as ins
from tidemark.operators import metrics
from tidemark.operators import model as mdl
from tidemark.operators import split as split_ops
from tidemark.plans import publishing, training
from tidemark.plans.context import MarketData
from tidemark.session import scratch_path
from tidemark.sources import sinks

log = logging.getLogger(__name__)


@dataclass
class TrainedModel:
    path: str
    info: mdl.ModelInfo
    curve: list[tuple[int, float]]
    split_date: object
    train_rows: int
    test_rows: int
    report: list[tuple[str, int, int, int]]
    # The model as it was fitted, before it was saved.
    model: PipelineModel


_fits: dict[tuple, TrainedModel] = {}
_periods: dict[tuple, list[dict]] = {}


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    sided = training.sided_dataset(spark, data_dir)
    usable = split_ops.usable_rows(sided).withColumn("label", F.col(split_ops.LABEL).cast("int"))
    cols = ["asset_id", "trading_date", *split_ops.FEATURE_COLUMNS, "label"]
    train = usable.where(F.col("side") == "train").select(*cols)
    test = usable.where(F.col("side") == "test").select(*cols)
    return sided, train, test


def train_direction_model_job(spark: SparkSession, data_dir: str,
                              params: mdl.BoostingParams = mdl.BoostingParams(),
                              model_path: str | None = None,
                              model_version: str = ins.DEFAULT_MODEL_VERSION) -> TrainedModel:
    """Fit, early-stop, evaluate and save the direction model (shared per application)."""
    key = (spark.sparkContext.applicationId, data_dir,
           training.input_stamp(spark, data_dir), params, model_path, model_version)
    if key in _fits:
        return _fits[key]
    sided, train, test = _sides(spark, data_dir)
    report = [(r["side"], r["n_rows"], r["n_kept"], r["n_dropped"])
              for r in split_ops.feature_matrix_report(sided).collect()]
    for side, n, kept, dropped in report:
        log.info("%s rows: %d, dropped for missing features: %d", side, n, dropped)
    split_day = split_ops.split_date(sided).first()["split_date"]

    train = mdl.arranged(train).persist(StorageLevel.MEMORY_AND_DISK)
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = mdl.fit_until_stopped(train, test, params)
        model = fit.model
        info = mdl.ModelInfo(model_version=model_version, best_round=fit.best_round,
                             stop_round=fit.stop_round, params=asdict(params))
        path = model_path or scratch_path(spark, "direction-model")
        mdl.save_model(spark, model, path, info)
        train_rows, test_rows = train.count(), test.count()
    finally:
        train.unpersist()
        test.unpersist()
    fitted = TrainedModel(path, info, fit.curve, split_day, train_rows, test_rows, report, model)
    top = mdl.feature_importance(spark, model).orderBy("rank").limit(15).collect()
    log.info("top feature importances: %s", [(r["feature"], r["importance"]) for r in top])
    _fits[key] = fitted
    return fitted


def _loaded(spark: SparkSession, data_dir: str) -> tuple[TrainedModel, PipelineModel]:
    fitted = train_direction_model_job(spark, data_dir)
    model, _ = mdl.load_model(spark, fitted.path)
    return fitted, model


def _scored_test(spark: SparkSession, data_dir: str, model: PipelineModel) -> DataFrame:
    _, _, test = _sides(spark, data_dir)
    return mdl.score(model, test).select("asset_id", "trading_date", "prob_up", "label")


def train_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job's result: split, sizes, kept round and test metrics."""
    fitted, model = _loaded(spark, data_dir)
    figures = metrics.evaluation(metrics.predict_class(_scored_test(spark, data_dir, model)))
    return figures.select(
        F.lit(fitted.split_date).cast("date").alias("split_date"),
        F.lit(fitted.train_rows).cast("bigint").alias("train_rows"),
        F.lit(fitted.test_rows).cast("bigint").alias("test_rows"),
        F.lit(fitted.info.best_round).cast("int").alias("best_round"),
        "accuracy", "auc", "baseline_accuracy", "improvement")


def validation_curve(spark: SparkSession, data_dir: str, params: mdl.BoostingParams = mdl.BoostingParams()) -> DataFrame:
    """Held-out binary log loss after each boosting round of an ensemble with all of them.

    Its first rounds are those of the trained model, which stops earlier.
    """
    _, train, test = _sides(spark, data_dir)
    train, test = (side.persist(StorageLevel.MEMORY_AND_DISK) for side in (mdl.arranged(train), test))
    try:
        return mdl.validation_curve(spark, mdl.train_classifier(train, params), test)
    finally:
        train.unpersist()
        test.unpersist()


def early_stopping_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the trained model's boosting stopped under its patience, and the round kept."""
    fitted = train_direction_model_job(spark, data_dir)
    return mdl.early_stop(spark.createDataFrame(fitted.curve, "round int, loss double"), fitted.info.params["patience"])


# Where each test period begins, as a share of the sorted distinct dates; the last is the usual split.
WALK_FORWARD_STARTS = (0.40, 0.55, 0.70, 0.85)


def walk_forward_periods(spark: SparkSession, data_dir: str, params: mdl.BoostingParams = mdl.BoostingParams(),
                         starts: tuple[float, ...] = WALK_FORWARD_STARTS) -> list[dict]:
    """Train and test over successive periods: each period's dates, row counts, model and scored test rows.

    A period's model learns from earlier dates only, and stops early on the latest 15% of those, so nothing
    dated inside or after a period can change its model. The periods are trained side by side, and
    within one application their models are shared by all reports on the same tables.
    """
    key = (spark.sparkContext.applicationId, data_dir, training.input_stamp(spark, data_dir), params, starts)
    if key in _periods:
        return _periods[key]
    dataset = training.training_dataset(spark, data_dir)
    # One row per trading date, so the calendar bounds it.
    dates = [r[0] for r in dataset.select("trading_date").distinct().orderBy("trading_date").collect()]
    usable = split_ops.usable_rows(dataset).withColumn("label", F.col(split_ops.LABEL).cast("int")) \
        .select("asset_id", "trading_date", *split_ops.FEATURE_COLUMNS, "label", split_ops.RETURN).persist(StorageLevel.MEMORY_AND_DISK)
    edges = [*(math.floor(len(dates) * s) for s in starts), len(dates)]
    day = F.col("trading_date")

    def evaluate(k: int) -> dict | None:
        own = dates[edges[k]:edges[k + 1]]
        if not own:
            return None
        past, test = usable.where(day < own[0]), usable.where(day.between(own[0], own[-1]))
        found = {"period": k + 1, "test_start": own[0], "test_end": own[-1], "train_rows": past.count(), "test_rows": test.count(),
                 "model": None, "scored": None}
        known = dates[:edges[k]]
        if found["train_rows"] and found["test_rows"]:
            held = known[math.floor(len(known) * (1.0 - split_ops.TEST_FRACTION))]
            fit_rows, stop_rows = mdl.arranged(past.where(day < held)).persist(StorageLevel.MEMORY_AND_DISK), past.where(day >= held)
            if not fit_rows.isEmpty() and not stop_rows.isEmpty():
                found["model"] = mdl.fit_until_stopped(fit_rows, stop_rows, params).model
                found["scored"] = mdl.score(found["model"], test)
            fit_rows.unpersist()
        return found

    with ThreadPoolExecutor(len(starts)) as pool:
        _periods[key] = [found for found in pool.map(inheritable_thread_target(spark)(evaluate), range(len(starts))) if found]
    return _periods[key]


def walk_forward_evaluation(spark: SparkSession, data_dir: str, params: mdl.BoostingParams = mdl.BoostingParams()) -> DataFrame:
    """The model's accuracy, AUC and gain over the majority class in each of four successive periods.

    A period without rows to learn from or to test has no figures.
    """
    rows = []
    for p in walk_forward_periods(spark, data_dir, params):
        figures = (None,) * 4
        if p["scored"] is not None:
            figures = metrics.evaluation(metrics.predict_class(p["scored"])).select(
                "accuracy", "auc", "baseline_accuracy", "improvement").first()
        rows.append((p["period"], p["test_start"], p["test_end"], p["train_rows"], p["test_rows"], *figures))
    return spark.createDataFrame(rows, "period int, test_start date, test_end date, train_rows bigint, test_rows bigint, "
                                       "accuracy double, auc double, baseline_accuracy double, improvement double")


def backtest_predictions(spark: SparkSession, data_dir: str, params: mdl.BoostingParams = mdl.BoostingParams()) -> DataFrame:
    """Per test date: the return of holding equal parts of all assets predicted up, beside that of holding every asset.

    Each date is scored by the model of its period, which never saw it. Growth multiplies the returns
    up to that date; a date on which nothing is picked earns nothing. There are no trading costs.
    """
    scored = [p["scored"].select("trading_date", "prob_up", split_ops.RETURN)
              for p in walk_forward_periods(spark, data_dir, params) if p["scored"] is not None]
    if not scored:
        return spark.createDataFrame([], "trading_date date, n_assets bigint, n_picked bigint, strategy_return double, "
                                         "market_return double, strategy_growth double, market_growth double")
    picked, gain = F.col("prob_up") > metrics.THRESHOLD, F.col(split_ops.RETURN)
    days = reduce(DataFrame.unionByName, scored).groupBy("trading_date").agg(
        F.count(F.lit(1)).alias("n_assets"), F.count_if(picked).alias("n_picked"),
        F.coalesce(F.avg(F.when(picked, gain)), F.lit(0.0)).alias("strategy_return"), F.avg(gain).alias("market_return"))
    # One row per date, so this window stays small.
    so_far = Window.orderBy("trading_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumns({f"{who}_growth": F.product(1 + F.col(f"{who}_return")).over(so_far) for who in ("strategy", "market")})


def score_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's up-move probability for every test-side row."""
    _, model = _loaded(spark, data_dir)
    return _scored_test(spark, data_dir, model)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split-count importance of each of the fifteen features in the saved model."""
    _, model = _loaded(spark, data_dir)
    return mdl.feature_importance(spark, model)


def model_roundtrip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the model before saving and after loading it back, side by side."""
    fitted = train_direction_model_job(spark, data_dir)
    after, _ = mdl.load_model(spark, fitted.path)
    a = _scored_test(spark, data_dir, fitted.model).select(
        "asset_id", "trading_date", F.col("prob_up").alias("prob_up_saved"))
    b = _scored_test(spark, data_dir, after).select(
        "asset_id", "trading_date", F.col("prob_up").alias("prob_up_loaded"))
    return a.join(b, ["asset_id", "trading_date"])


def evaluate_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, exact AUC and majority baseline of the saved model on the test side."""
    _, model = _loaded(spark, data_dir)
    return metrics.evaluation(metrics.predict_class(_scored_test(spark, data_dir, model))).select(
        "n_rows", "accuracy", "auc", "baseline_accuracy", "improvement")


def _model_scored(spark: SparkSession, md: MarketData, model: PipelineModel) -> DataFrame:
    scoring = ins.scoring_features(publishing.latest_rows(md))
    return ins.direction_confidence(mdl.score(model, scoring))


def score_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's direction and confidence for each eligible asset's latest features."""
    _, model = _loaded(spark, data_dir)
    return _model_scored(spark, MarketData(spark, data_dir), model).select(
        "asset_id", "trading_date", "prob_up", "direction", "confidence")


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each of the fifteen features pushed each asset's latest prediction up or down, in log odds."""
    fitted, model = _loaded(spark, data_dir)
    scored = _model_scored(spark, MarketData(spark, data_dir), model)
    explained = contributions.feature_contributions(scored, contributions.ensemble_leaves(spark, model, fitted.path))
    return explained.select("asset_id", "trading_date", "feature", "value", "contribution", "base_score", "prob_up")


def generate_insights_job(spark: SparkSession, data_dir: str, model_path: str,
                          out_dir: str | None = None,
                          existing: tuple[DataFrame, DataFrame] | None = None) -> publishing.PublishRun:
    """The publishing job with a saved model: load it first, then read the tables.

    ``existing`` has the insights and factors to continue from, such as the last run's output;
    without it, those stored in ``data_dir``. ``out_dir`` must be another folder.
    """
    model, info = mdl.load_model(spark, model_path)
    md = MarketData(spark, data_dir)
    latest = publishing.latest_rows(md)
    scoring = ins.scoring_features(latest)
    scored = ins.direction_confidence(mdl.score(model, scoring))
    top = ins.top_features(mdl.feature_importance(spark, model))
    return publishing.publish(
        spark, *(existing or (md.tables.insights(), md.tables.insight_factors())),
        ins.insight_records(scored, info.model_version),
        ins.factor_rows(scoring, top).drop("factor_rank"),
        out_dir or scratch_path(spark, "publish"), rejected=ins.rejected_assets(latest))


def generate_predictive_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The publishing job: one explained model prediction per eligible asset."""
    fitted = train_direction_model_job(spark, data_dir)
    run = generate_insights_job(spark, data_dir, fitted.path)
    written = sinks.read_dataset(spark, run.insights_path)
    factors = sinks.read_dataset(spark, run.factors_path)
    n = factors.groupBy("insight_id").agg(F.count(F.lit(1)).cast("int").alias("n_factors"))
    _, model = _loaded(spark, data_dir)
    scored = _model_scored(spark, MarketData(spark, data_dir), model).select(
        "asset_id", F.col("trading_date").alias("event_date"), "direction", "confidence")
    rows = (scored.join(run.ids, ["asset_id", "event_date"], "left")
            .join(written.select("insight_id", "title"), "insight_id", "left")
            .join(n, "insight_id", "left"))
    return rows.select("asset_id", "insight_id", "event_date", "direction", "confidence", "title",
                       F.coalesce("n_factors", F.lit(0)).cast("int").alias("n_factors"))
