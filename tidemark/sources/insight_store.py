"""Insights and factors kept as appended versions.

A run appends its insights and their factors and changes no stored file. Its rows count from the moment
its line in the list of runs is written, which is the last thing it does: whatever a stopped run left behind is
never read. Readers take each insight's latest version, and of its factors those
that came with that version.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.publish import (
    FACTOR_COLUMNS, INSIGHT_COLUMNS, INSIGHT_KEY, PREDICTIVE, derived_insight_id, run_status,
)

RUNS_SCHEMA = "run long, version string, last_factor_id long, succeeded long, failed long, status string"


class InsightStore:
    """The tables below ``path``, a folder on shared storage that only this class writes to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def runs(self) -> DataFrame:
        """One row per completed run, in their order, with its counts and status."""
        return self.spark.read.schema(RUNS_SCHEMA).parquet(os.path.join(self.path, "runs"))

    def _append(self, rows: DataFrame, table: str) -> None:
        """Add rows to a table, in folders by month of their insight's date."""
        rows.withColumn("month", F.date_format("event_date", "yyyy-MM")) \
            .write.mode("append").partitionBy("month").parquet(os.path.join(self.path, table))

    def _versions(self, table: str, months: list[str] | None) -> DataFrame:
        """The rows of completed runs; the list of runs has one row each, so it is broadcast."""
        rows = self.spark.read.parquet(os.path.join(self.path, table)) \
            .withColumn("month", F.col("month").cast("string"))
        if months is not None:
            rows = rows.where(F.col("month").isin(months))
        return rows.join(F.broadcast(self.runs().select("run", "version")), "version")

    def _finish(self, run: int, version: str, last_factor_id: int, status: tuple[int, int, str]) -> None:
        self.spark.createDataFrame([(run, version, last_factor_id, *status)], RUNS_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(os.path.join(self.path, "runs"))

    def create(self, insights: DataFrame, factors: DataFrame) -> None:
        """Take over existing tables as the first version. Factors without an insight have no date and stay too."""
        version = F.lit(name := uuid.uuid4().hex)
        self._append(insights.select(*INSIGHT_COLUMNS, version.alias("version")), "insights")
        dated = factors.select(*FACTOR_COLUMNS).join(insights.select("insight_id", "event_date"), "insight_id", "left")
        self._append(dated.withColumn("version", version), "factors")
        self._finish(0, name, factors.agg(F.coalesce(F.max("factor_id"), F.lit(0))).first()[0], (0, 0, "success"))

    def _latest(self, months: list[str] | None = None) -> DataFrame:
        rows = F.struct("run", *[c for c in INSIGHT_COLUMNS if c != "insight_id"])
        return self._versions("insights", months).groupBy("insight_id").agg(F.max_by(rows, "run").alias("row")) \
            .select("insight_id", "row.*")

    def insights(self, run: int | None = None) -> DataFrame:
        """Every insight in its latest version, or only those that a given run was the last to publish."""
        latest = self._latest()
        return (latest if run is None else latest.where(F.col("run") == run)).select(*INSIGHT_COLUMNS)

    def factors(self) -> DataFrame:
        """The factors of every insight's latest version, and those that never had an insight."""
        latest = self._latest().select("insight_id", F.col("run").alias("latest"))
        return self._versions("factors", None).join(latest, "insight_id", "left") \
            .where(F.col("run") == F.coalesce("latest", "run")).select(*FACTOR_COLUMNS)

    def publish(self, fresh_insights: DataFrame, fresh_factors: DataFrame, insight_type: str = PREDICTIVE) -> tuple[int, int, str]:
        """Add one run: upsert its insights, all of one type, by asset and date, with exactly its factors.

        Factors belong to an asset's insight, and where they have an ``event_date``, to the one of that date.

        An insight that is there keeps its id and creation time. Only the months of fresh insights are
        read. Returns how many insights succeeded and failed, and the status; a run in which all failed raises and leaves the tables as
        they were.
        """
        name = uuid.uuid4().hex
        done = self.runs().agg(F.max("run").alias("run"), F.max("last_factor_id").alias("factor")).first()
        staged = os.path.join(self.path, "staged", name)
        fresh_insights.write.parquet(staged)
        fresh = self.spark.read.parquet(staged)
        # One row per month.
        months = [r[0] for r in fresh.select(F.date_format("event_date", "yyyy-MM")).distinct().collect() if r[0]]
        known = self._latest(months).where(F.col("insight_type") == insight_type) \
            .select(*INSIGHT_KEY, F.col("insight_id").alias("known_id"), F.col("created_at").alias("known_since"))
        made = derived_insight_id(F.col("insight_type"), F.col("asset_id"), F.col("event_date"))
        rows = fresh.join(known, INSIGHT_KEY, "left") \
            .withColumn("insight_id", F.coalesce("known_id", made)) \
            .withColumn("created_at", F.coalesce("known_since", F.current_timestamp()))
        self._append(rows.select(*INSIGHT_COLUMNS, F.lit(name).alias("version")), "insights")
        written = F.col("month").cast("string").isin(months) & (F.col("version") == name)
        own = self.spark.read.parquet(os.path.join(self.path, "insights")).where(written)
        required = ("asset_id", "insight_id") + (("confidence",) if insight_type == PREDICTIVE else ())
        status = tuple(run_status(own, required).first())
        if status[2] == "failure":
            raise RuntimeError(f"every insight failed to publish ({status[1]} failed)")
        keys = [k for k in INSIGHT_KEY if k in fresh_factors.columns]
        numbered = fresh_factors.join(own.select(*INSIGHT_KEY, "insight_id"), keys) \
            .withColumn("factor_id", F.lit(done["factor"] + 1) + F.monotonically_increasing_id())
        self._append(numbered.select(*FACTOR_COLUMNS, "event_date", F.lit(name).alias("version")), "factors")
        last = self.spark.read.parquet(os.path.join(self.path, "factors")).where(written) \
            .agg(F.coalesce(F.max("factor_id"), F.lit(done["factor"]))).first()[0]
        self._finish(done["run"] + 1, name, last, status)
        return status
