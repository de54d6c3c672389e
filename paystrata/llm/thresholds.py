"""Threshold conditions on named features, used by decision lists and decision trees."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Condition(NamedTuple):
    """The predicate `feature > threshold` if `above`, else `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, np.ndarray] | Column) -> np.ndarray | Column:
        """Evaluate the condition on a mapping of feature arrays, or build its expression for a struct column."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


class Examples(NamedTuple):
    """In-memory training examples: one array per feature and an array of boolean labels."""

    features: dict[str, np.ndarray]
    labels: np.ndarray

    @classmethod
    def sample(cls, df: DataFrame, max_rows: int) -> Examples:
        """Sample up to `max_rows` distinct rows by lowest hash. `df` must have a `features` struct and a `label`."""
        feature_names = df.schema["features"].dataType.names
        sample_df = df.distinct().orderBy(F.xxhash64(*df.columns)).limit(max_rows)
        matrix = (
            np.array(sample_df.select("label", "features.*").collect(), float)
            .reshape(-1, len(feature_names) + 1)
            .T
        )
        return cls(dict(zip(feature_names, matrix[1:])), matrix[0] == 1)

    def where(self, mask: np.ndarray) -> Examples:
        """Return the examples selected by `mask`."""
        return Examples(
            {name: values[mask] for name, values in self.features.items()},
            self.labels[mask],
        )

    def best_condition(
        self, gain_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> Condition | None:
        """Return the condition whose matching rows maximise `gain_fn(positives, negatives)`, or None if no gain is positive.

        Candidate thresholds are midpoints between adjacent distinct values. Ties are broken by the widest relative gap.
        """
        best, best_score = None, (1e-9, 0.0)
        for name, values in self.features.items():
            unique_values, inverse = np.unique(values, return_inverse=True)
            if len(unique_values) < 2:
                continue
            cum_counts = np.cumsum(
                [np.bincount(inverse, self.labels), np.bincount(inverse, ~self.labels)],
                axis=1,
            )
            gaps = np.diff(unique_values) / (unique_values[-1] - unique_values[0])
            for above, class_counts in (
                (True, cum_counts[:, -1:] - cum_counts[:, :-1]),
                (False, cum_counts[:, :-1]),
            ):
                gains = gain_fn(*class_counts).round(9)
                split_idx = np.lexsort([gaps, gains])[-1]
                if (gains[split_idx], gaps[split_idx]) > best_score:
                    best_score = gains[split_idx], gaps[split_idx]
                    best = Condition(
                        name,
                        above,
                        float(unique_values[split_idx : split_idx + 2].mean()),
                    )
        return best
