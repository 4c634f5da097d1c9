"""Read ML vectors without densifying them.

A one-hot vector over raw codes can be hundreds of thousands of positions wide,
so ``vector_to_array`` (which materialises every position) is the wrong tool for
reporting which position is set.  Casting a vector to text gives its compact form,
``(size,[indices],[values])`` for sparse and ``[values]`` for dense vectors, in the
JVM and at a cost proportional to the stored entries; the parts are parsed from it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPARSE = r"^\((\d+),\[([^\]]*)\],\[([^\]]*)\]\)$"


def _numbers(text: Column, cast: str) -> Column:
    return F.when(text == "", F.array().cast(f"array<{cast}>")).otherwise(F.split(text, ",").cast(f"array<{cast}>"))


def vector_parts(col: str) -> Column:
    """A struct (size, indices, values) of a vector column; dense vectors list every index."""
    text = F.col(col).cast("string")
    is_sparse = text.startswith("(")
    dense_values = _numbers(F.regexp_extract(text, r"^\[(.*)\]$", 1), "double")
    sparse_values = _numbers(F.regexp_extract(text, _SPARSE, 3), "double")
    sparse_indices = _numbers(F.regexp_extract(text, _SPARSE, 2), "int")
    return F.struct(
        F.when(is_sparse, F.regexp_extract(text, _SPARSE, 1).cast("int")).otherwise(F.size(dense_values)).alias("size"),
        F.when(is_sparse, sparse_indices)
        .otherwise(F.sequence(F.lit(0), F.size(dense_values) - 1))
        .alias("indices"),
        F.when(is_sparse, sparse_values).otherwise(dense_values).alias("values"),
    )


def vector_size(col: str) -> Column:
    """Logical length of the vector."""
    return vector_parts(col).getField("size")


def single_active_index(col: str) -> Column:
    """0-based position of the first non-zero entry, or NULL for an all-zero vector."""
    p = vector_parts(col)
    nonzero = F.filter(
        F.arrays_zip(p.getField("indices").alias("i"), p.getField("values").alias("x")),
        lambda e: e.getField("x") != 0.0,
    )
    return F.try_element_at(nonzero, F.lit(1)).getField("i")
