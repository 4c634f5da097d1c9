"""Reproducible sampling and splitting.

Decisions come from ``keyed_uniform`` over a row key, so a seed gives the same rows
however the input is partitioned.  Tables without a unique key get one from
``number_copies``: the row's own values plus its occurrence number among equal rows,
so copies of a repeated row still decide independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.random import keyed_uniform, number_copies


def sample_rows(df: DataFrame, fraction: float, seed: int, key_cols: list[str] | None = None) -> DataFrame:
    """Bernoulli sample without replacement: each row is kept with probability ``fraction``.

    With ``key_cols`` naming a unique key the sample is a plain filter (no shuffle);
    otherwise rows are keyed by content and occurrence number (one aggregation).
    """
    if key_cols:
        return df.where(keyed_uniform(seed, "sample_rows", *key_cols) < F.lit(float(fraction)))
    numbered = number_copies(df, "_copy")
    kept = numbered.where(keyed_uniform(seed, "sample_rows", *df.columns, "_copy") < F.lit(float(fraction)))
    return kept.select(*df.columns)


def assign_split(
    df: DataFrame, weights: list[float], seed: int, key_cols: list[str], names: list[str], side_col: str = "side"
) -> DataFrame:
    """Tag each row with one of ``names``, chosen with probabilities proportional to ``weights``."""
    total = float(sum(weights))
    u = keyed_uniform(seed, "train_test_split", *key_cols)
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return df.withColumn(side_col, expr)


def train_test_split(
    df: DataFrame, key_cols: list[str], train_weight: float = 0.9, test_weight: float = 0.1, seed: int = 12345
) -> tuple[DataFrame, DataFrame]:
    """Disjoint (train, test) sets; each row lands in exactly one of them."""
    tagged = assign_split(df, [train_weight, test_weight], seed, key_cols, ["train", "test"], "_side")
    train = tagged.where(F.col("_side") == "train").drop("_side")
    test = tagged.where(F.col("_side") == "test").drop("_side")
    return train, test
