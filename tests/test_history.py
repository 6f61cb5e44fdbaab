"""Published explanations of large past moves."""

import os

from pyspark.sql import functions as F

from tidemark.plans import history
from tidemark.plans.context import MarketData
from tidemark.sources.insight_store import InsightStore


def test_moves_are_published_once_beside_what_is_stored(spark, tmp_path):
    md = MarketData(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    store = InsightStore(spark, str(tmp_path / "store"))
    insights, factors = md.tables.insights(), md.tables.insight_factors()
    store.create(insights, factors)
    moves = history.explain_moves(md, store, times=2.0).collect()
    new = [m for m in moves if m.is_new]
    assert new
    for m in moves:
        assert abs(sum(p for p in (m.market_part, m.sector_part, m.own_part) if p is not None) - m.return_1d) < 1e-12
    assert insights.exceptAll(store.insights()).isEmpty() and factors.exceptAll(store.factors()).isEmpty()
    added = store.insights().join(insights, "insight_id", "left_anti")
    rows = added.select("asset_id", "event_date", "insight_type", "confidence", "model_version").collect()
    assert sorted(map(tuple, rows)) == sorted((m.asset_id, m.event_date, "historical", None, None) for m in new)
    counts = store.factors().join(added, "insight_id").groupBy("asset_id", "event_date").agg(F.count("*").alias("n"), F.sum("weight").alias("w"))
    assert {(r.asset_id, r.event_date): r.n for r in counts.collect()} == {
        (m.asset_id, m.event_date): sum(p is not None for p in (m.market_part, m.sector_part, m.own_part)) for m in new}
    assert not any(m.is_new for m in history.explain_moves(md, store, times=2.0).collect())
    assert store.insights().count() == insights.count() + len(new) and store.runs().count() == 2
