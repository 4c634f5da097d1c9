"""Reproducible per-row randomness.

Spark's ``rand(seed)`` depends on how rows are partitioned, so the same seed can
give a different sample after a repartition or on a different cluster size.  Here
a uniform number is a hash of (seed, salt, row key): it depends only on the row's
content and never on its partition, and two salts give independent streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1
_SCALE = float(1 << 53)


def keyed_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """A double in [0, 1) determined by seed, salt and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    # Same hash inputs as keyed_uniform_sql: an int seed, the salt text, the keys.
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    return h.bitwiseAND(F.lit(_MANTISSA)) / F.lit(_SCALE)


def keyed_uniform_sql(seed: int, salt: str, keys: list[str]) -> str:
    """SQL text of ``keyed_uniform`` for use inside larger SQL expressions."""
    quoted_salt = salt.replace("'", "''")
    cols = ", ".join(f"`{k}`" for k in keys)
    return f"((xxhash64({int(seed)}, '{quoted_salt}', {cols}) & {_MANTISSA}L) / {_SCALE!r}D)"


def number_copies(df: DataFrame, copy_col: str = "_copy") -> DataFrame:
    """Give each row its occurrence number among rows equal in every column.

    Equal rows are counted with one aggregation, which collapses copies on the
    map side, and then re-expanded with their occurrence number 1..n.  Together
    with the row's own values this gives a key that is unique per row and does not
    depend on partitioning, without any window over a possibly hot group.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return counted.select(
        *cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))).alias(copy_col)
    )
