"""The dataset job, the chronological split and the evaluation reports.

``build_training_dataset`` runs the dataset job: current bars, per-asset
features, asset attributes, cross-sectional means, the completeness filter,
and a Parquet write in (asset, date) order. The split and evaluation
queries read that written dataset, as the training job does.

The stand-in queries score test rows with ``prob_up = 1 - rsi_14 / 100``
instead of a fitted model, which gives every evaluation step an exact,
model-free answer.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import dataset as ds_ops
from tidemark.operators import metrics
from tidemark.operators import split as split_ops
from tidemark.operators.indicators import compute_features
from tidemark.plans.context import MarketData
from tidemark.plans.reference_sql import DATASET_PREFIX
from tidemark.session import scratch_path
from tidemark.sources import sinks

log = logging.getLogger(__name__)

_written: dict[tuple, str] = {}


def input_stamp(spark: SparkSession, data_dir: str) -> tuple:
    """Number, size and times of the input tables' files, as Spark sees them wherever they are stored."""
    paths = [os.path.join(data_dir, f"{name}.parquet") for name in ("asset_prices", "assets")]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select("path", "length", F.unix_micros("modificationTime").alias("modified")))
    return tuple(files.agg(F.count("*"), F.sum("length"), F.max("modified"),
                           F.sum(F.xxhash64("path", "length", "modified").cast("decimal(38,0)"))).first())


def run_dataset_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> str:
    """Build the training dataset from the tables in data_dir and write it.

    Returns the dataset's location. Without an output path the dataset goes
    to a fresh folder under the session's checkpoint folder, and repeated
    calls within one application reuse it while the inputs are unchanged.
    """
    key = (spark.sparkContext.applicationId, data_dir, input_stamp(spark, data_dir))
    if output_path is None and key in _written:
        return _written[key]
    path = output_path or scratch_path(spark, "training-dataset")
    dataset = ds_ops.build_dataset(MarketData(spark, data_dir).feature_table(by_range=True))
    sinks.write_dataset(dataset, path)
    if output_path is None:
        _written[key] = path
    return path


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.read_dataset(spark, run_dataset_job(spark, data_dir))


# -- dataset job and reports -------------------------------------------------

def build_training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 35-column labelled training dataset, written as Parquet and read back; its summary is logged."""
    dataset = training_dataset(spark, data_dir)
    md = MarketData(spark, data_dir)
    summary = ds_ops.stored_dataset_summary(md.raw_prices(), md.bars(value_columns=[]), dataset)
    log.info("training dataset: %s", summary.first().asDict())
    return dataset


BUILD_TRAINING_DATASET_SQL = DATASET_PREFIX + "SELECT * FROM ds"


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, bars loaded, rows dropped and kept, date range, assets kept."""
    md = MarketData(spark, data_dir)
    return ds_ops.dataset_summary(md.raw_prices(), compute_features(md.bars()))


DATASET_SUMMARY_SQL = DATASET_PREFIX + """SELECT
  (SELECT count(*) FROM asset_prices) AS raw_rows,
  (SELECT count(*) FROM cur) AS bars_loaded,
  (SELECT count(*) FROM cur) - (SELECT count(*) FROM ds) AS rows_dropped,
  (SELECT count(*) FROM ds) AS rows_kept,
  (SELECT min(trading_date) FROM ds) AS first_date,
  (SELECT max(trading_date) FROM ds) AS last_date,
  (SELECT count(DISTINCT asset_id) FROM ds) AS assets_kept"""


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset report with the distinct-asset count estimated by a sketch."""
    md = MarketData(spark, data_dir)
    return ds_ops.approx_dataset_summary(md.raw_prices(), compute_features(md.bars()))


def dataset_asset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset: training rows, date range and share of up labels."""
    return ds_ops.asset_coverage(training_dataset(spark, data_dir))


DATASET_ASSET_COVERAGE_SQL = DATASET_PREFIX + """SELECT asset_id, symbol, count(*) AS n_rows,
  min(trading_date) AS first_date, max(trading_date) AS last_date,
  avg(target_next_direction) AS up_share FROM ds GROUP BY asset_id, symbol"""


def label_balance_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trading date: training rows and share labelled up."""
    return ds_ops.label_balance(training_dataset(spark, data_dir))


LABEL_BALANCE_BY_DATE_SQL = DATASET_PREFIX + """SELECT trading_date, count(*) AS n_rows,
  CAST(sum(target_next_direction) AS BIGINT) AS n_up,
  sum(target_next_direction) / count(*) AS up_share FROM ds GROUP BY trading_date"""


# -- split -------------------------------------------------------------------

_SPLIT_CTES = """, dts AS (SELECT DISTINCT trading_date FROM ds),
nd AS (SELECT count(*) AS n, CAST(floor(count(*) * (CAST(1.0 AS DOUBLE) - CAST(0.15 AS DOUBLE))) AS BIGINT) AS k FROM dts),
rk AS (SELECT trading_date, row_number() OVER (ORDER BY trading_date) - 1 AS idx FROM dts),
sp AS (SELECT (SELECT trading_date FROM rk, nd WHERE rk.idx = nd.k) AS split_date, n AS n_dates, k AS split_index FROM nd),
sided AS (SELECT ds.*, CASE WHEN ds.trading_date < (SELECT split_date FROM sp) THEN 'train' ELSE 'test' END AS side FROM ds)
"""


def split_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date that starts the last 15% of distinct training dates."""
    return split_ops.split_date(training_dataset(spark, data_dir))


SPLIT_DATE_SQL = DATASET_PREFIX + _SPLIT_CTES + "SELECT split_date, n_dates, split_index FROM sp"


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row tagged 'train' (before the split date) or 'test'."""
    return split_ops.time_split(training_dataset(spark, data_dir)).select(
        "asset_id", "trading_date", "side")


TRAIN_TEST_SPLIT_SQL = DATASET_PREFIX + _SPLIT_CTES + "SELECT asset_id, trading_date, side FROM sided"


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split date, and row count and date range on each side."""
    ds = training_dataset(spark, data_dir)
    day = split_ops.split_date(ds).select("split_date").scalar()
    return split_ops.split_summary(ds.withColumn("side", split_ops.side_column(day)), day)


SPLIT_SUMMARY_SQL = DATASET_PREFIX + _SPLIT_CTES + """, sides AS (SELECT * FROM (VALUES ('train'), ('test')) t(side))
SELECT sides.side, (SELECT split_date FROM sp) AS split_date, count(sided.side) AS n_rows,
  min(sided.trading_date) AS first_date, max(sided.trading_date) AS last_date
FROM sides LEFT JOIN sided ON sides.side = sided.side GROUP BY sides.side"""


def sided_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_ops.time_split(training_dataset(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen ordered features and the label for each usable row; rows dropped on each side are logged."""
    sided = sided_dataset(spark, data_dir)
    for row in split_ops.feature_matrix_report(sided).collect():
        log.info("%s rows: %d, dropped for missing features: %d", row["side"], row["n_rows"], row["n_dropped"])
    return split_ops.feature_matrix(sided)


_USABLE_CTE = """, usable AS (
  SELECT asset_id, trading_date, side, return_1d, return_5d, return_10d, return_20d, price_vs_ma20,
    volatility_5d, volatility_20d, coalesce(volume_change_1d, 0.0) AS volume_change_1d,
    coalesce(volume_vs_avg, 0.0) AS volume_vs_avg, rsi_14, high_low_range, market_return_1d,
    sector_return_1d, relative_return_vs_market, relative_return_vs_sector,
    target_next_direction AS label
  FROM sided
  WHERE return_1d IS NOT NULL AND return_5d IS NOT NULL AND return_10d IS NOT NULL
    AND return_20d IS NOT NULL AND price_vs_ma20 IS NOT NULL AND volatility_5d IS NOT NULL
    AND volatility_20d IS NOT NULL AND rsi_14 IS NOT NULL AND high_low_range IS NOT NULL
    AND market_return_1d IS NOT NULL AND sector_return_1d IS NOT NULL
    AND relative_return_vs_market IS NOT NULL AND relative_return_vs_sector IS NOT NULL)
"""

def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature's distribution has moved between the training and the test period."""
    return metrics.distribution_shift(split_ops.usable_rows(sided_dataset(spark, data_dir)), split_ops.FEATURE_COLUMNS)


FEATURE_DRIFT_SQL = DATASET_PREFIX + _SPLIT_CTES + _USABLE_CTE + f""", lng AS (
  UNPIVOT usable ON {', '.join(split_ops.FEATURE_COLUMNS)} INTO NAME feature VALUE value),
c AS (SELECT feature, value, count(*) FILTER (WHERE side = 'train') AS a, count(*) FILTER (WHERE side = 'test') AS b
  FROM lng GROUP BY feature, value),
r AS (SELECT feature, value, sum(a) OVER w AS a, sum(b) OVER w AS b, sum(a) OVER p AS na, sum(b) OVER p AS nb
  FROM c WINDOW w AS (PARTITION BY feature ORDER BY value), p AS (PARTITION BY feature))
SELECT CAST(list_position({split_ops.FEATURE_COLUMNS}, feature) AS INTEGER) AS position, feature,
  min(value) FILTER (WHERE 2 * a >= na) AS train_median, min(value) FILTER (WHERE 2 * b >= nb) AS test_median,
  max(abs(a / na - b / nb)) AS drift FROM r GROUP BY feature"""


FEATURE_MATRIX_SQL = DATASET_PREFIX + _SPLIT_CTES + _USABLE_CTE + """SELECT asset_id, trading_date, side,
  [return_1d, return_5d, return_10d, return_20d, price_vs_ma20, volatility_5d, volatility_20d,
   volume_change_1d, volume_vs_avg, rsi_14, high_low_range, market_return_1d, sector_return_1d,
   relative_return_vs_market, relative_return_vs_sector] AS features, label FROM usable"""


# -- stand-in evaluation -----------------------------------------------------

def stand_in_scores(usable: DataFrame) -> DataFrame:
    """Model-free scores: prob_up = 1 - rsi_14 / 100."""
    return usable.withColumn("prob_up", F.lit(1.0) - F.col("rsi_14") / F.lit(100.0))


def _stand_in_test(spark: SparkSession, data_dir: str) -> DataFrame:
    usable = split_ops.usable_rows(sided_dataset(spark, data_dir)).where(F.col("side") == "test")
    scored = stand_in_scores(usable).withColumn("label", F.col(split_ops.LABEL).cast("int"))
    return metrics.predict_class(scored).select(
        "asset_id", "trading_date", "prob_up", "predicted_class", "label")


def predicted_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-side stand-in probabilities turned into classes (class 1 only above 0.5)."""
    return _stand_in_test(spark, data_dir)


_PRED_CTE = """, pc AS (
  SELECT asset_id, trading_date, 1.0 - rsi_14 / 100.0 AS prob_up,
    CAST(CASE WHEN 1.0 - rsi_14 / 100.0 > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted_class,
    label FROM usable WHERE side = 'test')
"""
_EVAL_PREFIX = DATASET_PREFIX + _SPLIT_CTES + _USABLE_CTE + _PRED_CTE

PREDICTED_CLASS_SQL = _EVAL_PREFIX + "SELECT * FROM pc"


def test_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test rows whose stand-in class equals the label."""
    return metrics.accuracy(_stand_in_test(spark, data_dir))


TEST_ACCURACY_SQL = _EVAL_PREFIX + """SELECT count(*) AS n_rows,
  avg(CASE WHEN predicted_class = label THEN 1.0 ELSE 0.0 END) AS accuracy FROM pc"""


def test_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the stand-in test scores, ties counting half."""
    return metrics.roc_auc(_stand_in_test(spark, data_dir))


_AUC_CTE = """, rk2 AS (
  SELECT label, rank() OVER (ORDER BY prob_up) + (count(*) OVER (PARTITION BY prob_up) - 1) / 2.0 AS r
  FROM pc), cnt AS (
  SELECT count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg,
    sum(r) FILTER (WHERE label = 1) AS rsum FROM rk2)
"""

TEST_ROC_AUC_SQL = _EVAL_PREFIX + _AUC_CTE + """SELECT n_pos, n_neg,
  CASE WHEN n_pos > 0 AND n_neg > 0
       THEN (rsum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc FROM cnt"""


def test_roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the stand-in test scores from equal-count score bins."""
    return metrics.binned_auc(_stand_in_test(spark, data_dir))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting the test majority class, and the stand-in's gain over it."""
    return metrics.majority_baseline(_stand_in_test(spark, data_dir))


MAJORITY_BASELINE_SQL = _EVAL_PREFIX + """, s AS (SELECT avg(label) AS up_share,
  avg(CASE WHEN predicted_class = label THEN 1.0 ELSE 0.0 END) AS acc FROM pc)
SELECT up_share, greatest(up_share, 1 - up_share) AS baseline_accuracy,
  acc - greatest(up_share, 1 - up_share) AS improvement FROM s"""


def stand_in_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job's report with stand-in scores in place of a fitted model."""
    sided = sided_dataset(spark, data_dir)
    usable = split_ops.usable_rows(sided)
    counts = usable.agg(F.count_if(F.col("side") == "train").alias("train_rows"),
                        F.count_if(F.col("side") == "test").alias("test_rows"))
    day = split_ops.split_date(sided).select("split_date").scalar()
    return metrics.evaluation(_stand_in_test(spark, data_dir)).select(
        day.alias("split_date"), counts.select("train_rows").scalar().alias("train_rows"),
        counts.select("test_rows").scalar().alias("test_rows"), "accuracy", "auc", "baseline_accuracy", "improvement")


STAND_IN_EVALUATION_REPORT_SQL = _EVAL_PREFIX + _AUC_CTE + """, s AS (SELECT avg(label) AS up_share,
  avg(CASE WHEN predicted_class = label THEN 1.0 ELSE 0.0 END) AS acc FROM pc)
SELECT (SELECT split_date FROM sp) AS split_date,
  (SELECT count(*) FROM usable WHERE side = 'train') AS train_rows,
  (SELECT count(*) FROM usable WHERE side = 'test') AS test_rows,
  s.acc AS accuracy,
  (SELECT CASE WHEN n_pos > 0 AND n_neg > 0
               THEN (rsum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END FROM cnt) AS auc,
  greatest(s.up_share, 1 - s.up_share) AS baseline_accuracy,
  s.acc - greatest(s.up_share, 1 - s.up_share) AS improvement FROM s"""


