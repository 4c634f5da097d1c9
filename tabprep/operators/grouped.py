"""One least-squares model per group, fitted for all groups in one pass.

Spark ML fits one model per job, so fitting per group by looping over groups on the driver
would start one job per group.  Here one aggregation sums every group's products, and each
group's small system is solved where its sums are, one row per group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import present
from tabprep.operators.moments import Moments, full_matrix, known_value, measure, products_by_group
from tabprep.session import stored

MAX_BROADCAST_BYTES = 64 << 20


def fit_grouped_least_squares(
    df: DataFrame, group_col: str, features: list[str], label: str
) -> tuple[DataFrame, list[str]]:
    """Fit ``label ~ features`` with intercept separately in every group.

    Missing inputs take the group's mean.  Returns a stored table (group, n_train, ybar,
    beta, means) and the feature list; the prediction for a row is ybar + sum(beta_i *
    (x_i - means_i)).  Inputs constant or unknown within a group get weight 0; a
    rank-deficient system gets its minimum-norm solution.
    """
    feats = present(df, features)
    rows = stored(df.select(group_col, label, *[c for c in feats if c not in (group_col, label)]), "grouped-input")
    scale = measure(rows, feats, label)
    spreads, centres = scale.spreads, scale.centres

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = [Moments(scale, full_matrix(p, len(feats))).fit() for p in batch["_products"]]
            yield pd.DataFrame(
                {
                    group_col: batch["_group"],
                    "n_train": [f.rows for f in fits],
                    "ybar": [centres[0] + spreads[0] * f.label_mean for f in fits],
                    "beta": [[w * spreads[0] / s for w, s in zip(f.weights, spreads[1:])] for f in fits],
                    "means": [
                        [c + s * m if known else None for c, s, m, known in zip(centres[1:], spreads[1:], f.means, f.known)]
                        for f in fits
                    ],
                }
            )

    kind = df.schema[group_col].dataType.simpleString()
    model = products_by_group(rows, scale, group_col).mapInPandas(
        solve, f"`{group_col}` {kind}, n_train bigint, ybar double, beta array<double>, means array<double>"
    )
    return stored(model, "grouped-fits"), feats


def score_grouped(
    df: DataFrame, model: DataFrame, group_col: str, features: list[str], prediction_col: str = "prediction"
) -> DataFrame:
    """Score rows with their group's model; rows of groups without a model drop out.

    The model table is broadcast when its arrays take at most ``MAX_BROADCAST_BYTES``, and
    shuffled on the group otherwise.
    """
    small = model.count() * (16 * len(features) + 64) <= MAX_BROADCAST_BYTES
    side = model.select(group_col, F.col("ybar").alias("_ybar"), F.col("beta").alias("_beta"), F.col("means").alias("_means"))
    joined = df.join(F.broadcast(side) if small else side, on=group_col, how="inner")
    # A missing input, or one without a mean in the group, adds nothing.
    terms = [
        f"coalesce(_beta[{i}] * ({known_value(c)} - _means[{i}]), 0D)" for i, c in enumerate(features)
    ]
    return joined.select(*df.columns, F.expr(" + ".join(["_ybar", *terms])).alias(prediction_col))
