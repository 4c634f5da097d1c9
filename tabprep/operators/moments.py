"""Least squares from sums that can be added up.

One pass over the rows gives, per group of rows, the sums of all products of the label, the
inputs and "this input is known" flags.  The sums of two groups add up to the sums of both
together, so one pass serves every model that trains on some union of groups: all months
before a date, all folds but one.  Missing inputs take the means of just the rows that a model
trains on, because the flags keep the sums apart by which inputs are known.  The squared error
of any model on any group follows from the same sums, without scoring a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.operators.models import ExactSolution, LinearModel

# Below this share of its raw sum of squares, a centred sum of squares is rounding error.
_CONSTANT = 1e-11
# Directions with a smaller share of the largest eigenvalue count as collinear.
_COLLINEAR = 1e-12


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def known_value(name: str) -> str:
    """SQL of the column as double, with NaN as NULL."""
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), CAST(NULL AS DOUBLE))"


@dataclass(frozen=True)
class Scale:
    """Shift and divisor of the label and of every input, so that products neither cancel nor overflow."""

    label: str
    features: list[str]
    centres: list[float]
    spreads: list[float]
    rows: int

    def columns(self) -> list[str]:
        """SQL of the scaled label ``_y`` and inputs ``_x0..``; missing inputs stay NULL."""
        names = [self.label, *self.features]
        aliases = ["_y", *[f"_x{i}" for i in range(len(self.features))]]
        return [
            f"({known_value(c)} - {centre!r}D) / {spread!r}D AS {alias}"
            for c, centre, spread, alias in zip(names, self.centres, self.spreads, aliases)
        ]


def measure(df: DataFrame, features: list[str], label: str) -> Scale:
    """Mean and range of the label and every input, in one aggregation."""
    names = [label, *features]
    row = df.selectExpr(*[f"{known_value(c)} AS _{i}" for i, c in enumerate(names)]).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.expr(f"{f}(_{i})").alias(f"{f}{i}") for i in range(len(names)) for f in ("avg", "min", "max")],
    ).first()
    centres, spreads = [], []
    for i in range(len(names)):
        low, high = row[f"min{i}"], row[f"max{i}"]
        varies = low is not None and high > low
        centres.append(float(row[f"avg{i}"] if varies else low or 0.0))
        spreads.append(float(high - low) if varies else 1.0)
    return Scale(label, list(features), centres, spreads, int(row["rows"]))


@dataclass(frozen=True)
class Fit:
    """A least-squares solution in scaled units: label_mean + sum(weights * (x - means))."""

    rows: int
    label_mean: float
    means: np.ndarray
    weights: np.ndarray
    known: np.ndarray
    deviations: np.ndarray
    label_deviation: float


@dataclass(frozen=True)
class Moments:
    """Summed products of (1, label, inputs with missing as 0, known flags) over some rows."""

    scale: Scale
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.scale, self.products + other.products)

    @property
    def rows(self) -> int:
        return int(round(self.products[0, 0]))

    @classmethod
    def none(cls, scale: Scale) -> Moments:
        width = 2 * len(scale.features) + 2
        return cls(scale, np.zeros((width, width)))

    def fit(self, penalty: float = 0.0) -> Fit | None:
        """Least squares with intercept; None without rows.

        Missing inputs take their mean over these rows.  An input that is constant or never
        known gets weight 0; collinear inputs get the solution of least norm.  ``penalty``
        weighs the sum of squared standardised coefficients against the mean squared error.
        """
        if self.rows == 0:
            return None
        p, d = self.products, len(self.scale.features)
        x, k = slice(2, 2 + d), slice(2 + d, 2 + 2 * d)
        count = p[0, k]
        known = count > 0.5
        means = np.where(known, p[0, x] / np.where(known, count, 1.0), 0.0)
        label_mean = p[0, 1] / p[0, 0]
        crossed = p[k, x] * means[:, None]
        s = p[x, x] - crossed - crossed.T + p[k, k] * np.outer(means, means)
        t = p[x, 1] - means * p[k, 1]
        label_square = max(p[1, 1] - p[0, 0] * label_mean**2, 0.0)
        square = np.diag(s)
        varies = known & (square > _CONSTANT * np.diag(p[x, x])) & (square > 0)
        weights = np.zeros(d)
        if varies.any():
            norm = np.sqrt(square[varies])
            correlations = s[np.ix_(varies, varies)] / np.outer(norm, norm) + penalty * np.eye(len(norm))
            weights[varies] = np.linalg.lstsq(correlations, t[varies] / norm, rcond=_COLLINEAR)[0] / norm
        deviations = np.where(varies, np.sqrt(np.maximum(square, 0.0) / p[0, 0]), 0.0)
        label_deviation = math.sqrt(label_square / p[0, 0]) if label_square > _CONSTANT * p[1, 1] else 0.0
        return Fit(self.rows, label_mean, means, weights, known, deviations, label_deviation)

    def squared_error(self, fit: Fit) -> float:
        """Sum over these rows of (prediction - label)^2, missing inputs at the fit's means."""
        w = np.concatenate([[fit.label_mean, -1.0], fit.weights, -fit.weights * fit.means])
        return max(float(w @ self.products @ w), 0.0) * self.scale.spreads[0] ** 2


def linear_model(scale: Scale, fit: Fit | None) -> LinearModel:
    """The fit in the units of the table, as a model that scores rows and can be stored.

    Without a fit (no training rows) the model predicts NULL.
    """
    if fit is None:
        return LinearModel([], {}, [], scale.label, None)
    centres, spreads = np.array(scale.centres), np.array(scale.spreads)
    means = {
        c: float(centres[i + 1] + spreads[i + 1] * fit.means[i]) for i, c in enumerate(scale.features) if fit.known[i]
    }
    used = [i for i, w in enumerate(fit.weights) if w != 0.0]
    solution = ExactSolution(
        [float(fit.weights[i] * spreads[0] / spreads[i + 1]) for i in used],
        float(centres[0] + spreads[0] * fit.label_mean),
        [0.0] * len(used),
    )
    return LinearModel(
        list(means), means, [scale.features[i] for i in used], scale.label, None, rows=fit.rows, exact=solution
    )


def _products_of_batches(features: int, group_type: pa.DataType):
    upper = np.triu_indices(2 * features + 2)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = pc.dictionary_encode(batch.column(0), null_encoding="encode")
            code = groups.indices.to_numpy(zero_copy_only=False)
            values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]])
            known = ~np.isnan(values)
            rows = np.column_stack([np.ones(len(values)), np.where(known, values, 0.0), known[:, 1:]])
            order = np.argsort(code, kind="stable")
            starts = np.flatnonzero(np.diff(code[order], prepend=-1))
            sums = [(part.T @ part)[upper] for part in np.split(rows[order], starts[1:])]
            yield pa.record_batch(
                [groups.dictionary.take(pa.array(code[order][starts])).cast(group_type), pa.array(list(sums))],
                names=["_group", "_products"],
            )

    return products


def products_by_group(df: DataFrame, scale: Scale, group: str) -> DataFrame:
    """(_group, _products): per value of ``group`` (NULL is one) the upper triangle of its ``Moments``.

    Every Arrow batch contributes one matrix product per group in it, so the shuffle carries
    sums, not rows, and a group with a third of all rows costs no task more than the others.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    inputs = df.selectExpr(f"{quoted(group)} AS _group", *scale.columns())
    kind = inputs.schema["_group"].dataType
    partial = inputs.mapInArrow(
        _products_of_batches(len(scale.features), to_arrow_type(kind)),
        f"_group {kind.simpleString()}, _products array<double>",
    )
    return partial.groupBy("_group").agg(vector_to_array(Summarizer.sum(array_to_vector("_products"))).alias("_products"))


def full_matrix(triangle: list[float], features: int) -> np.ndarray:
    """The symmetric matrix whose upper triangle ``products_by_group`` returns."""
    width = 2 * features + 2
    matrix = np.zeros((width, width))
    matrix[np.triu_indices(width)] = triangle
    return matrix + np.triu(matrix, 1).T


def moments_by_group(
    df: DataFrame, features: list[str], label: str, group: str, max_groups: int = 10_000
) -> tuple[Scale, dict[object, Moments]]:
    """The moments of every group, on the driver: for groups such as months or folds.

    More than ``max_groups`` groups are refused; fit those where they are, with
    ``grouped.fit_grouped_least_squares``.
    """
    scale = measure(df, features, label)
    rows = products_by_group(df, scale, group).limit(max_groups + 1).collect()
    if len(rows) > max_groups:
        raise ValueError(f"more than {max_groups} groups in {group}")
    return scale, {r["_group"]: Moments(scale, full_matrix(r["_products"], len(features))) for r in rows}


def fit_least_squares(df: DataFrame, features: list[str], label: str) -> tuple[Scale, Fit | None]:
    """One least-squares fit over all rows, by the same sums."""
    scale, found = moments_by_group(df.withColumn("_all", F.lit(0)), features, label, "_all")
    return scale, found[0].fit() if found else None
