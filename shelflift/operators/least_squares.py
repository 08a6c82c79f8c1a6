"""Linear regression from a Gram matrix (sums of products), computed in one aggregation for any input size.

The sums are additive across disjoint groups, so cross-validation and fits on feature subsets need no extra pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr


@dataclass(frozen=True)
class ProductSums:
    """The Gram matrix of the features and the target, with the target in the last row and column."""

    rows: int
    matrix: np.ndarray

    def __add__(self, other: "ProductSums") -> "ProductSums":
        return ProductSums(self.rows + other.rows, self.matrix + other.matrix)

    @classmethod
    def empty(cls, num_features: int) -> "ProductSums":
        return cls(0, np.zeros((num_features + 1, num_features + 1)))

    def keeping(self, feature_indices: Sequence[int]) -> "ProductSums":
        """Return the sums restricted to the given features and the target."""
        indices = [*feature_indices, -1]
        return ProductSums(self.rows, self.matrix[np.ix_(indices, indices)])

    def coefficients(self) -> np.ndarray:
        """Return the least-squares coefficients, without an intercept. Collinear features share their effect."""
        return self._inverse() @ self.matrix[:-1, -1]

    def squared_error(self, coefficients: np.ndarray) -> float:
        weights = np.append(coefficients, -1.0)
        return max(float(weights @ self.matrix @ weights), 0.0)

    def standard_errors(self) -> np.ndarray:
        degrees_of_freedom = max(
            self.rows - np.count_nonzero(self.matrix.diagonal()[:-1]), 1
        )
        residual_variance = self.squared_error(self.coefficients()) / degrees_of_freedom
        return np.sqrt(residual_variance * self._inverse().diagonal().clip(min=0.0))

    def _inverse(self) -> np.ndarray:
        """Return the pseudo-inverse, normalizing first so that small-scale features are not treated as collinear."""
        gram = self.matrix[:-1, :-1]
        norms = np.sqrt(gram.diagonal())
        norms[norms == 0] = 1.0
        scale = np.outer(norms, norms)
        return np.linalg.pinv(gram / scale, rcond=1e-10, hermitian=True) / scale


def sum_products(
    df: DataFrame, feature_cols: Sequence[str], target_col: str, fold: Column
) -> list[ProductSums]:
    """Collect the product sums for each value of the low-cardinality ``fold`` column. Values must not be null."""
    columns = [*feature_cols, target_col]
    upper_indices = np.triu_indices(len(columns))
    sum_exprs = ", ".join(
        f"sum(double({columns[i]}) * {columns[j]})" for i, j in zip(*upper_indices)
    )
    fold_sums = df.groupBy(fold).agg(count("*"), expr(f"array({sum_exprs})"))
    folds = []
    for _, row_count, values in sorted(fold_sums.collect()):
        matrix = np.zeros((len(columns), len(columns)))
        matrix[upper_indices] = matrix.T[upper_indices] = values
        folds.append(ProductSums(row_count, matrix))
    return folds


def held_out_error(folds: Sequence[ProductSums]) -> float | None:
    """Return the cross-validated RMSE, or None if there are fewer than two folds."""
    if len(folds) < 2:
        return None
    total_squared_error = 0.0
    for held_out in folds:
        first, *others = (fold for fold in folds if fold is not held_out)
        total_squared_error += held_out.squared_error(sum(others, first).coefficients())
    return (total_squared_error / sum(fold.rows for fold in folds)) ** 0.5
