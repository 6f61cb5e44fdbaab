"""Connected components of a link table, by alternating star contractions on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

# Links in each partition that a turn starts from, so that few links don't leave many small shuffle files.
PARTITION_LINKS = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the two columns of ``links``; the component is its smallest id.

    Each turn points neighbours at the smallest id they know of, so the number of turns grows with the
    logarithm of the longest path. A turn's links are checkpointed; only their number and
    sum return to the driver.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    stars = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct().checkpoint()
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        stars = stars.coalesce(1 + state[0] // PARTITION_LINKS)
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = small.union(least).distinct().checkpoint()
    return stars.toDF("id", "component").union(stars.select("v", "v").distinct())
