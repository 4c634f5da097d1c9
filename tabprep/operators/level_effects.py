"""Least squares with one term per category level, for categories of any size.

One-hot columns limit a fit to a few thousand levels.  Here the category with the most levels
never becomes columns: its terms are taken out of the normal equations before they are solved,
which equals centring label and inputs within every level, and follow from the solution level
by level.  The driver only sees a matrix sized by the numeric inputs and the levels of the
remaining, smaller categories.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import present
from tabprep.operators.moments import Scale, known_value, measure, quoted
from tabprep.session import stored
from tabprep.sources.fields import read_fields, write_fields

# Levels of all categories but the largest one, which are columns of the solved system.
MAX_COLUMN_LEVELS = 1_000
MAX_BROADCAST_BYTES = 64 << 20
_CONSTANT = 1e-11
_TERM_SCHEMA = "code string, level string, n bigint, effect double"


@dataclass
class LevelModel:
    """Linear terms of numeric inputs plus one term per level of every code.

    ``terms`` holds (code, level as text, n, effect); NULL is a level.  Effects average to 0
    over the training rows.  ``absent`` is the term of a level that training never saw, and
    ``table_bytes`` bounds the size of each code's terms.
    """

    means: dict[str, float]
    weights: dict[str, float]
    base: float
    rows: int
    terms: DataFrame
    absent: dict[str, float]
    table_bytes: dict[str, int]

    def transform(self, df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
        """Add ``prediction_col``.  Missing inputs take the training means.

        Each code's terms are broadcast when they fit ``MAX_BROADCAST_BYTES``, else joined by
        shuffle, where adaptive execution splits the partition of a level with many rows.
        """
        total = [f"{self.base!r}D"]
        for c, w in self.weights.items():
            total.append(f"{w!r}D * coalesce({known_value(c)} - {self.means[c]!r}D, 0D)")
        out = df
        for i, (code, absent) in enumerate(self.absent.items()):
            side = self.terms.where(F.col("code") == code).select(
                F.col("level").alias(f"_level{i}"), F.col("effect").alias(f"_effect{i}")
            )
            small = self.table_bytes[code] <= MAX_BROADCAST_BYTES
            level = F.col(quoted(code)).cast("string")
            out = out.join(F.broadcast(side) if small else side, level.eqNullSafe(F.col(f"_level{i}")), "left")
            total.append(f"coalesce(_effect{i}, {absent!r}D)")
        return out.select(*[F.col(quoted(c)) for c in df.columns], F.expr(" + ".join(total)).alias(prediction_col))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model in a new folder, for ``load`` in any later session."""
        self.terms.write.parquet(f"{path}/terms")
        write_fields(spark, {name: value for name, value in vars(self).items() if name != "terms"}, f"{path}/fields")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LevelModel:
        """The model that ``save`` stored in ``path``; its predictions are the same."""
        terms = spark.read.schema(_TERM_SCHEMA).parquet(f"{path}/terms")
        return cls(**read_fields(spark, f"{path}/fields"), terms=terms)


def _design(levels: list[list[str | None]], first: int) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Rows (1, label, inputs, indicator of each level) of a batch; missing inputs are at their mean, 0.

    The columns from ``first`` on are the label, the inputs and the codes that have ``levels``.
    """

    def rows(batch: pa.RecordBatch) -> np.ndarray:
        columns = batch.columns[first:]
        split = len(columns) - len(levels)
        values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns[:split]])
        parts = [np.ones((len(values), 1)), np.nan_to_num(values, nan=0.0)]
        for column, known in zip(columns[split:], levels):
            at = pc.index_in(column, value_set=pa.array(known, pa.string())).to_numpy(zero_copy_only=False)
            parts.append((at[:, None] == np.arange(len(known))).astype(float))
        return np.hstack(parts)

    return rows


def _slices(batches: Iterator[pa.RecordBatch], size: int = 2_000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def _sum_of_products(df: DataFrame, matrix: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Sum over all rows r of ``matrix`` of r r^T: one product per Arrow batch, added up by Spark."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows = matrix(batch)
            yield pa.record_batch([pa.array([(rows.T @ rows).ravel()])], names=["_products"])

    found = df.mapInArrow(partial, "_products array<double>").agg(Summarizer.sum(array_to_vector("_products"))).first()[0]
    width = int(round(len(found) ** 0.5))
    return found.toArray().reshape(width, width)


def _sums_per_level(df: DataFrame, design: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """(level, sums): summed design rows per level in the first column; partial sums are shuffled, not rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            levels = pc.dictionary_encode(batch.column(0), null_encoding="encode")
            code = levels.indices.to_numpy(zero_copy_only=False)
            order = np.argsort(code, kind="stable")
            starts = np.flatnonzero(np.diff(code[order], prepend=-1))
            sums = np.add.reduceat(design(batch)[order], starts, axis=0)
            yield pa.record_batch([levels.dictionary.take(pa.array(code[order][starts])), pa.array(list(sums))], names=["level", "sums"])

    found = df.mapInArrow(partial, "level string, sums array<double>")
    return found.groupBy("level").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))


def fit_level_effects(
    df: DataFrame, features: list[str], codes: list[str], label: str, absent: str = "mean"
) -> LevelModel | None:
    """Least squares of ``label`` on numeric ``features`` and one free term per level of every code.

    No level serves as reference, so effects do not depend on such a choice.  NULL is a level
    of its own; missing inputs take their means; constant inputs get no weight.  The code with
    the most levels may have any number of them, the others ``MAX_COLUMN_LEVELS`` together.
    A level first met when scoring counts as the code's mean term, or with
    ``absent="rarest"`` as the rarest training level (of several, the last as text).  Returns
    None without rows.
    """
    feats = present(df, features)
    texts = [F.col(quoted(c)).cast("string").alias(f"_code{i}") for i, c in enumerate(codes)]
    rows = stored(df.select(*[F.expr(f"{known_value(c)} AS {quoted(c)}") for c in [label, *feats]], *texts), "level-input")
    scale = measure(rows, feats, label)
    if scale.rows == 0:
        return None
    sizes = rows.agg(*[F.approx_count_distinct(f"_code{i}") for i in range(len(codes))]).first()
    largest = int(np.argmax(sizes))
    others = [i for i in range(len(codes)) if i != largest]
    levels: list[list[str | None]] = []
    for i in others:
        found = rows.select(f"_code{i}").distinct().limit(MAX_COLUMN_LEVELS + 1).collect()
        levels.append(sorted((r[0] for r in found), key=lambda v: (v is not None, v)))
    if sum(map(len, levels)) > MAX_COLUMN_LEVELS:
        raise ValueError(f"the codes beside {codes[largest]} have more than {MAX_COLUMN_LEVELS} levels together")

    inputs = rows.selectExpr(f"_code{largest}", *scale.columns(), *[f"_code{i}" for i in others])
    per_level = stored(_sums_per_level(inputs, _design(levels, 1)), "level-sums")

    def level_rows(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.array(batch.column(0).to_pylist())
        return sums / np.sqrt(sums[:, :1])

    total = _sum_of_products(inputs, _design(levels, 1))
    within = total - _sum_of_products(per_level.select("sums"), level_rows)
    raw, square = np.diag(total)[2:], np.diag(within)[2:]
    varies = (square > _CONSTANT * raw) & (square > 0)
    weights = np.zeros(len(raw))
    if varies.any():
        norm = np.sqrt(square[varies])
        correlations = within[2:, 2:][np.ix_(varies, varies)] / np.outer(norm, norm)
        # Taking out the levels leaves rounding errors sized by the sums before.
        noise = 1e-14 * float((raw[varies] / square[varies]).max())
        weights[varies] = np.linalg.lstsq(correlations, within[2:, 1][varies] / norm, rcond=max(1e-12, noise))[0] / norm
    means = total[0] / total[0, 0]
    return _model(scale, codes, largest, others, levels, per_level, weights, means, total[0], absent)


def _model(
    scale: Scale, codes: list[str], largest: int, others: list[int], levels: list[list[str | None]],
    per_level: DataFrame, weights: np.ndarray, means: np.ndarray, counts: np.ndarray, absent: str,
) -> LevelModel:
    """Terms in the label's unit from the solved ``weights`` and the sums per level."""
    spark, unit, numeric = per_level.sparkSession, scale.spreads[0], len(scale.features)
    factors = ", ".join(f"{float(w)!r}D" for w in [-float(means[1]) + float(means[2:] @ weights), 1.0, *(-weights)])
    term = f"aggregate(zip_with(sums, array({factors}), (a, b) -> a * b), 0D, (a, b) -> a + b) / sums[0] * {unit!r}D"
    terms = per_level.select(
        F.lit(codes[largest]).alias("code"), "level", F.round(F.col("sums")[0]).cast("long").alias("n"), F.expr(term).alias("effect")
    )
    small, at = [], 2 + numeric
    for i, known in zip(others, levels):
        own, n = weights[at - 2 : at - 2 + len(known)], counts[at : at + len(known)]
        mean = float(own @ n) / float(n.sum())
        small += [(codes[i], level, int(round(k)), float(w - mean) * unit) for level, k, w in zip(known, n, own)]
        at += len(known)
    if small:
        terms = terms.unionByName(spark.createDataFrame(small, _TERM_SCHEMA))
    terms = stored(terms, "level-terms")
    size = F.sum(F.coalesce(F.octet_length("level"), F.lit(0)) + 32)
    found = {r["code"]: r for r in terms.groupBy("code").agg(size.alias("bytes"), F.min("n").alias("n")).collect()}
    unseen = dict.fromkeys(codes, 0.0)
    if absent == "rarest":
        for c in codes:
            rare = terms.where((F.col("code") == c) & (F.col("n") == found[c]["n"]))
            unseen[c] = float(rare.agg(F.max_by("effect", F.coalesce("level", F.lit("")))).first()[0])
    centre = scale.centres[0] + unit * float(means[1])
    return LevelModel(
        means=dict(zip(scale.features, scale.centres[1:])),
        weights={c: float(w) * unit / s for c, w, s in zip(scale.features, weights, scale.spreads[1:]) if w != 0.0},
        base=centre, rows=scale.rows, terms=terms, absent=unseen, table_bytes={c: int(found[c]["bytes"]) for c in codes},
    )
