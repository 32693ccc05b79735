"""A sparse rule ensemble (Friedman and Popescu, Predictive Learning via Rule Ensembles, 2008).

Every path in a set of shallow boosted trees is a candidate rule. Lasso regression selects a small subset, which is
compiled into a single Spark expression.
"""

import math
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when


class Condition(NamedTuple):
    feature: str
    above: bool
    bound: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.bound:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(
    rule: Rule, features: Column | Mapping[str, np.ndarray]
) -> Column | np.ndarray:
    """Check that all conditions hold. Returns a boolean mask for named arrays, or an expression for a struct column."""
    predicates = (
        features[name] > threshold if above else features[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(operator.and_, predicates)


@dataclass(frozen=True)
class EnsembleSettings:
    """Each tree samples half of the rows and each split half of the features. `penalty` is the per-row L1 penalty."""

    trees: int = 40
    depth: int = 3
    min_leaf_rows: int = 2
    learning_rate: float = 0.15
    penalty: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds of label 1 are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    @classmethod
    def fit(
        cls,
        features: Mapping[str, np.ndarray],
        labels: np.ndarray,
        settings: EnsembleSettings = EnsembleSettings(),
    ) -> "RuleEnsemble":
        """Fit the ensemble. If either class is missing, it has no rules and predicts the smoothed positive rate."""
        prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        if len(np.unique(labels)) < 2:
            return cls(prior, {})
        # Deduplicate rules that match the same rows, keeping the shortest.
        candidates = sorted(
            _generate_candidate_rules(features, labels, settings), key=len, reverse=True
        )
        rules = list(
            {
                np.packbits(evaluate_rule(rule, features)).tobytes(): rule
                for rule in candidates
            }.values()
        )[::-1]
        design = np.column_stack(
            [
                np.ones(len(labels), bool),
                *(evaluate_rule(rule, features) for rule in rules),
            ]
        )
        intercept, *weights = fit_lasso_logistic(
            design, labels, settings.penalty
        ).tolist()
        return cls(
            intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
        )

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a Spark expression over a struct of features."""
        terms = (
            when(evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float, max_iter: int = 50
) -> np.ndarray:
    """Return weights minimizing the mean logistic loss plus `penalty` times their L1 norm, excluding the first weight.

    Each Newton step minimizes a quadratic approximation of the loss by coordinate descent.
    """
    design = design.astype(np.float32)
    weights = np.zeros(design.shape[1])
    penalties = np.r_[0, np.full(design.shape[1] - 1, penalty)]
    for _ in range(max_iter):
        probabilities = (1 + np.tanh(design @ weights.astype(np.float32) / 2)) / 2
        gradient = (
            design.T
            @ (probabilities - labels.astype(np.float32))
            / np.float64(len(labels))
        )
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) >= penalties))
        variance = np.maximum(probabilities * (1 - probabilities), 1e-4)
        hessian = (
            (design[:, active].T * variance)
            @ design[:, active]
            / np.float64(len(labels))
        )
        step = (
            _coordinate_descent(
                weights[active], gradient[active], hessian, penalties[active]
            )
            - weights[active]
        )
        # Cap the step size, since the quadratic approximation is only valid locally.
        weights[active] += step / max(1, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _coordinate_descent(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Greedily update the weight with the largest gain, so only one of a group of near-duplicate rules is non-zero."""
    weights = weights.copy()
    hessian_diag = np.diag(hessian)
    for _ in range(100 * len(weights)):
        unpenalized = weights - gradient / hessian_diag
        deltas = (
            np.sign(unpenalized)
            * np.maximum(np.abs(unpenalized) - penalties / hessian_diag, 0)
            - weights
        )
        best = np.argmax(hessian_diag * deltas**2)
        if abs(deltas[best]) < 1e-5:
            break
        weights[best] += deltas[best]
        gradient = gradient + hessian[best] * deltas[best]
    return weights


def _generate_candidate_rules(
    features: Mapping[str, np.ndarray], labels: np.ndarray, settings: EnsembleSettings
) -> list[Rule]:
    """Fit gradient-boosted regression trees and return the path to every non-root node."""
    rng = np.random.default_rng(settings.seed)
    feature_names = list(features)
    residuals, paths = labels - labels.mean(), []

    def grow_tree(path: Rule, rows: np.ndarray) -> Iterator[tuple[Rule, float]]:
        sampled_features = (
            rng.permutation(feature_names)[: (len(feature_names) + 1) // 2].tolist()
            if len(path) < settings.depth
            else []
        )
        splits = [
            (
                *_find_best_split(
                    features[name][rows], residuals[rows], settings.min_leaf_rows
                ),
                name,
            )
            for name in sampled_features
        ]
        gain, _, threshold, name = max(splits, default=(0, 0, 0, ""))
        if gain > 0:
            for above in (False, True):
                paths.append(child := (*path, Condition(name, above, threshold)))
                yield from grow_tree(
                    child, rows[(features[name][rows] > threshold) == above]
                )
        elif path:
            yield path, residuals[rows].mean()

    for _ in range(settings.trees):
        for leaf, value in list(
            grow_tree((), rng.permutation(len(labels))[: (len(labels) + 1) // 2])
        ):
            residuals[evaluate_rule(leaf, features)] -= settings.learning_rate * value
    return paths


def _find_best_split(
    values: np.ndarray, targets: np.ndarray, min_leaf_rows: int
) -> tuple[float, float, float]:
    """Return the best split's squared error reduction, relative gap width (a tiebreaker) and midpoint threshold."""
    order = np.argsort(values, kind="stable")
    values, n_left = values[order], np.arange(1, len(values))
    gaps = np.diff(values)
    n_right = len(values) - n_left
    gains = (
        np.cumsum(targets[order] - targets.mean())[:-1] ** 2
        * len(values)
        / (n_left * n_right)
    )
    valid_splits = np.flatnonzero(
        (gaps > 0) & (np.minimum(n_left, n_right) >= min_leaf_rows)
    )
    if not len(valid_splits):
        return 0.0, 0.0, 0.0
    best = valid_splits[np.argmax(gains[valid_splits])]
    return (
        round(float(gains[best]), 9),
        gaps[best] / np.ptp(values),
        float(values[best] + gaps[best] / 2),
    )
