"""Physical plan shape of the dataset job."""

from tidemark.operators import dataset as ds_ops
from tidemark.plans.context import MarketData


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dataset_plan_is_jvm_only_and_prunes_columns(spark, sf_dir):
    md = MarketData(spark, sf_dir)
    plan = _plan(ds_ops.build_dataset(md.feature_table()))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastHashJoin" in plan
    assert "vwap" not in plan and "trade_count" not in plan


def test_dataset_plan_shuffles_bars_twice_in_each_branch(spark, sf_dir):
    md = MarketData(spark, sf_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(ds_ops.build_dataset(md.feature_table()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One exchange on the bar key for the version merge and one on the asset for the
    # windows, for the dataset's rows and again for the close prices behind the means.
    assert plan.count("hashpartitioning(asset_id#") == 4
