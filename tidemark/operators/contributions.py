"""How much each feature pushed one prediction up or down.

A boosted ensemble's score is a sum over leaves, and each leaf is reached through bounds on a
few features. While a feature is unknown, a split on it follows both branches, in proportion to the
training rows that took each. So a leaf counts by a product with one factor per feature: 0 or 1 once
the feature is known, else a share of training rows. Shapley values of such a product depend only on which
bounds a row meets, so they are tabulated once per leaf and looked up for every row.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.model import booster
from tidemark.operators.split import FEATURE_COLUMNS


@dataclass(frozen=True)
class Leaf:
    """The features on a leaf's path, the bounds they must meet (NaN: none) and what follows from meeting them."""
    features: tuple[int, ...]
    above: tuple[float, ...]
    upto: tuple[float, ...]
    expected: float
    # Row p has each feature's Shapley value if the bounds met are the bits of p.
    effects: np.ndarray


def shapley_values(value: float, shares: Sequence[float]) -> np.ndarray:
    """Shapley values of a leaf with this value for every pattern of met bounds, one column per feature."""
    n = len(shares)
    met = (np.arange(1 << n)[:, None] >> np.arange(n) & 1).astype(float)
    orders = np.array([math.factorial(k) * math.factorial(n - 1 - k) / math.factorial(n) for k in range(n)])
    effects = np.zeros((1 << n, n))
    for own in range(n):
        # Column k: the product over the other features, summed over all ways to know k of them.
        reach = np.zeros((1 << n, n))
        reach[:, 0] = 1
        for other in set(range(n)) - {own}:
            known = reach[:, :-1] * met[:, other, None]
            reach *= shares[other]
            reach[:, 1:] += known
        effects[:, own] = value * (met[:, own] - shares[own]) * (reach @ orders)
    return effects


def tree_leaves(nodes: dict[int, Row], weight: float) -> Iterator[Leaf]:
    """The leaves of one stored tree, worth ``weight`` times what they predict."""
    paths: list[tuple[int, dict[int, tuple[float, float, float]]]] = [(0, {})]
    while paths:
        at, bounds = paths.pop()
        node = nodes[at]
        if node["leftChild"] < 0:
            above, upto, shares = zip(*bounds.values()) if bounds else ((), (), ())
            value = weight * node["prediction"]
            yield Leaf(tuple(bounds), above, upto, value * math.prod(shares), shapley_values(value, shares))
            continue
        feature, threshold = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
        above, upto, share = bounds.get(feature, (math.nan, math.nan, 1.0))
        for child, own in ((node["leftChild"], (above, threshold)), (node["rightChild"], (threshold, upto))):
            taken = nodes[child]["rawCount"] / node["rawCount"]
            paths.append((child, {**bounds, feature: (*own, share * taken)}))


def ensemble_leaves(spark: SparkSession, model: PipelineModel, path: str) -> list[Leaf]:
    """All leaves of the model saved at ``path``, in units of the log odds of class 1.

    The number of trees and their depth bound what is read here, whatever the number of training rows.
    """
    trees: dict[int, dict[int, Row]] = {}
    for r in spark.read.parquet(os.path.join(path, "stages", "1_*", "data")).select("treeID", "nodeData").collect():
        trees.setdefault(r["treeID"], {})[r["nodeData"]["id"]] = r["nodeData"]
    # The ensemble's margin is half of the log odds.
    return [leaf for k, weight in enumerate(booster(model).treeWeights) for leaf in tree_leaves(trees[k], 2 * weight)]


def feature_contributions(df: DataFrame, leaves: list[Leaf]) -> DataFrame:
    """One row per row of ``df`` and feature, with ``feature``, ``value``, ``contribution`` and ``base_score`` added.

    ``df`` has the model's features, none missing. ``base_score`` is the score with no feature known; with a
    row's contributions it adds up to the row's log odds. Features without a split contribute 0.
    """
    shared = df.sparkSession.sparkContext.broadcast(leaves)

    @F.arrow_udf("array<double>")
    def explain(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(FEATURE_COLUMNS))
            total = np.zeros(values.shape)
            for leaf in shared.value:
                if leaf.features:
                    own = values[:, leaf.features]
                    met = ~(own <= leaf.above) & ~(own > leaf.upto)
                    total[:, leaf.features] += leaf.effects[met @ (1 << np.arange(len(leaf.features)))]
            yield pa.array(list(total), pa.list_(pa.float64()))

    values = F.array(*(F.col(c).cast("double") for c in FEATURE_COLUMNS))
    names = F.array(*map(F.lit, FEATURE_COLUMNS))
    explained = df.withColumns({"_names": names, "_values": values, "_effects": explain(values)})
    return explained.select(*df.columns, F.inline(F.arrays_zip("_names", "_values", "_effects")).alias("feature", "value", "contribution")) \
        .withColumn("base_score", F.lit(math.fsum(leaf.expected for leaf in leaves)))
