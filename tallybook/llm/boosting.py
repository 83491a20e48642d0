"""Gradient-boosted trees for binary classification, fitted with Spark aggregations and scored as one SQL expression."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    lit,
    log1p,
    posexplode,
    signum,
)

from tallybook.storage.scratch import materialize, temporary_folder

# Gradients are summed as fixed-point integers in this unit, so that the trees do not depend on task order.
_GRADIENT_UNIT = 1e-6
_LEVELS_PER_LOG_UNIT = 64
_CELLS_PER_TASK = 250_000


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``shrinkage`` is the L2 penalty on leaf values; a split must exceed ``min_gain``."""

    trees: int = 12
    depth: int = 3
    bins: int = 16
    learning_rate: float = 0.5
    shrinkage: float = 1.0
    min_gain: float = 0.5


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node ``n`` has children ``2n`` (values below its threshold) and ``2n + 1``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_values: dict[int, float] | None = None, node: int = 1) -> str:
        """Return a SQL expression for a row's leaf value, or for its leaf id if ``leaf_values`` is None."""
        if node not in self.splits:
            return str(node) if leaf_values is None else f"{leaf_values[node]!r}D"
        feature, threshold = self.splits[node]
        return f"if(`{feature}` < {threshold!r}D, {self.sql(leaf_values, 2 * node)}, {self.sql(leaf_values, 2 * node + 1)})"


@dataclass(frozen=True)
class Ensemble:
    prior_log_odds: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the feature columns."""
        log_odds = " + ".join(
            [
                f"{self.prior_log_odds!r}D",
                *(tree.sql(tree.values) for tree in self.trees),
            ]
        )
        return expr(f"1 / (1 + exp(-({log_odds})))")


def fit(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    settings: BoostingConfig = BoostingConfig(),
) -> Ensemble:
    """Fit with logistic loss on all ``examples``, which need finite numeric ``features`` and a boolean ``label``.

    Features are bucketed into approximate quantile bins, and examples with identical bins are aggregated into
    one cell. Each tree level then takes one aggregation over the cells, which collects a row per node and bin.
    With empty input, every predicted probability is 0.5.
    """
    thresholds = _quantile_cuts(examples, features, settings.bins)
    binned_cols = [
        _bin_lower_bound(name, thresholds[name]).alias(name) for name in features
    ]
    cells = examples.groupBy(*binned_cols).agg(
        F.count("*").alias("_all"), count_if(label).alias("_positive")
    )
    with temporary_folder(examples.sparkSession, "boosting-cells") as temp_dir:
        return _fit_ensemble(materialize(cells, temp_dir), features, settings)


def _fit_ensemble(
    cells: DataFrame, features: Sequence[str], settings: BoostingConfig
) -> Ensemble:
    cell_count, total, positive = (
        n or 0
        for n in cells.agg(F.count("*"), F.sum("_all"), F.sum("_positive")).first()
    )
    cells = cells.coalesce(1 + cell_count // _CELLS_PER_TASK)
    ensemble = Ensemble(math.log((positive + 0.5) / (total - positive + 0.5)))
    for _ in range(settings.trees):
        tree = _grow_tree(
            cells.withColumn("_estimate", ensemble.probability()), features, settings
        )
        if not tree.splits:
            break
        ensemble = Ensemble(ensemble.prior_log_odds, (*ensemble.trees, tree))
    return ensemble


def _quantile_cuts(
    examples: DataFrame, features: Sequence[str], max_bins: int
) -> dict[str, list[float]]:
    """Compute bin thresholds from an exact log-scale histogram, which has few buckets for any count or ratio."""
    log_bucket = floor(signum("_value") * log1p(F.abs("_value")) * _LEVELS_PER_LOG_UNIT)
    histogram = examples.select(_explode_features(features)).groupBy(
        "_feature", log_bucket
    )
    buckets_by_feature = defaultdict(list)
    for feature_index, _, *stats in sorted(
        histogram.agg(F.min("_value"), F.max("_value"), F.count("*")).collect()
    ):
        buckets_by_feature[features[feature_index]].append(stats)
    thresholds: dict[str, list[float]] = {name: [] for name in features}
    for name, buckets in buckets_by_feature.items():
        remaining_rows = sum(count for _, _, count in buckets)
        bin_rows = 0
        for (_, bucket_max, count), (next_min, _, next_count) in pairwise(buckets):
            bin_rows += count
            remaining_bins = max_bins - len(thresholds[name])
            if remaining_bins > 1 and (
                len(buckets) <= max_bins
                or bin_rows + next_count / 2 >= remaining_rows / remaining_bins
            ):
                thresholds[name].append((bucket_max + next_min) / 2)
                remaining_rows = remaining_rows - bin_rows
                bin_rows = 0
    return thresholds


def _bin_lower_bound(feature: str, thresholds: Sequence[float]) -> Column:
    """Map a value to the lower bound of its bin, which every tree routes the same way as the value itself."""
    cases = " ".join(
        f"WHEN `{feature}` >= {threshold!r}D THEN {threshold!r}D"
        for threshold in reversed(thresholds)
    )
    return (
        expr(f"CASE {cases} ELSE double('-inf') END") if thresholds else lit(-math.inf)
    )


def _grow_tree(
    cells: DataFrame, features: Sequence[str], settings: BoostingConfig
) -> Tree:
    tree = Tree()
    gradient = expr(
        f"bigint((_all * _estimate - _positive) / {_GRADIENT_UNIT}D)"
    ).alias("_gradient")
    hessian = expr(
        f"bigint(_all * _estimate * (1 - _estimate) / {_GRADIENT_UNIT}D)"
    ).alias("_curvature")
    for depth in range(settings.depth):
        with_nodes = cells.select(
            *features, expr(tree.sql()).alias("_node"), gradient, hessian
        )
        exploded = with_nodes.filter(col("_node") >= 2**depth).select(
            "*", _explode_features(features)
        )
        totals = exploded.groupBy("_node", "_feature", "_value").sum(
            "_gradient", "_curvature"
        )
        histograms = defaultdict(lambda: defaultdict(list))
        for node, feature_index, threshold, *sums in sorted(totals.collect()):
            histograms[node][features[feature_index]].append(
                (threshold, *(total * _GRADIENT_UNIT for total in sums))
            )
        previous_split_count = len(tree.splits)
        for node, by_feature in histograms.items():
            candidates = (
                split
                for name, bins in by_feature.items()
                for split in _candidate_splits(name, bins, settings)
            )
            if best_split := max(candidates, default=None):
                (
                    _,
                    tree.splits[node],
                    tree.values[2 * node],
                    tree.values[2 * node + 1],
                ) = best_split
        if len(tree.splits) == previous_split_count:
            break
    return tree


def _candidate_splits(
    feature: str, bins: Sequence[tuple[float, float, float]], settings: BoostingConfig
) -> Iterator[tuple]:
    """Yield the gain, (feature, threshold) and both leaves' Newton steps for each split above ``min_gain``."""
    thresholds, gradients, hessians = zip(*bins)
    gradient = sum(gradients)
    hessian = sum(hessians)
    l2_penalty = settings.shrinkage
    for threshold, left_gradient, left_hessian in zip(
        thresholds[1:], accumulate(gradients), accumulate(hessians)
    ):
        left_step = -left_gradient / (left_hessian + l2_penalty)
        right_step = (left_gradient - gradient) / (hessian - left_hessian + l2_penalty)
        gain = (
            -left_step * left_gradient
            - right_step * (gradient - left_gradient)
            - gradient**2 / (hessian + l2_penalty)
        )
        if gain > settings.min_gain:
            yield gain, (
                feature,
                threshold,
            ), left_step * settings.learning_rate, right_step * settings.learning_rate


def _explode_features(features: Sequence[str]) -> Column:
    values = ", ".join(f"double(`{name}`)" for name in features)
    return posexplode(expr(f"array({values})")).alias("_feature", "_value")
