"""Single-pass profiles of many columns.

Each profile is one aggregation over the table (partial aggregation on the map side,
a tiny final merge) that yields one row per group; an ``inline`` generator then
turns the wide row into one row per column.  The number of scans therefore never
grows with the number of profiled columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprep.functions.columns import is_fractional, present, value_or_null


def _q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    """A string literal for SQL text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _value_sql(df: DataFrame, name: str) -> str:
    """SQL for the column with NaN turned into NULL (floating-point columns only)."""
    if is_fractional(df, name):
        return f"nanvl({_q(name)}, CAST(NULL AS DOUBLE))"
    return _q(name)


def _per_column(
    df: DataFrame, columns: list[str], measures: dict, group_by: list[str] | None = None, position: bool = False
) -> DataFrame:
    """Aggregate ``measures`` (name -> fn(column) -> SQL text) per column, one row per column.

    All aggregates run in one ``agg``; the result is unpivoted with one ``inline``.
    Expressions are built as SQL text, so a profile of many columns costs one call
    per aggregate to plan rather than one per sub-expression.
    """
    group_by = group_by or []
    aggs = [F.expr("count(1) AS _rows")]
    for i, c in enumerate(columns):
        for m, fn in measures.items():
            aggs.append(F.expr(f"{fn(c)} AS _{m}_{i}"))
    wide = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    rows = []
    for i, c in enumerate(columns):
        parts = [f"{_text(c)} AS column_name"]
        if position:
            parts.append(f"{df.columns.index(c) + 1} AS position")
        parts += [f"_{m}_{i} AS {m}" for m in measures]
        rows.append("struct(" + ", ".join(parts) + ")")
    return wide.selectExpr(*[_q(g) for g in group_by], "_rows AS rows", "inline(array(" + ", ".join(rows) + "))")


def row_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, rows, non_null) for every column; NaN counts as present."""
    columns = columns or df.columns
    out = _per_column(df, columns, {"non_null": lambda c: f"count({_q(c)})"})
    return out.select("column_name", "rows", "non_null")


def null_profile(
    df: DataFrame, columns: list[str] | None = None, threshold: float = 0.60, group_by: list[str] | None = None
) -> DataFrame:
    """(group..., column_name, position, rows, null_fraction, flagged) per column.

    ``null_fraction`` counts NULL only (NaN is a value); ``flagged`` marks a
    fraction strictly above ``threshold``.  With ``group_by`` the profile is per group.
    """
    columns = columns or df.columns
    out = _per_column(
        df,
        columns,
        {"nulls": lambda c: f"count_if({_q(c)} IS NULL)"},
        group_by=group_by,
        position=True,
    )
    frac = F.try_divide(F.col("nulls").cast("double"), F.col("rows").cast("double"))
    return out.select(
        *(group_by or []),
        "column_name",
        "position",
        "rows",
        frac.alias("null_fraction"),
        (frac > F.lit(threshold)).alias("flagged"),
    )


def null_and_mean_profile(df: DataFrame, numeric: list[str]) -> DataFrame:
    """(column_name, position, rows, null_fraction, mean) for every column in one pass.

    ``mean`` skips NULL and NaN and is only computed for the ``numeric`` columns.
    """
    numeric_set = set(numeric)
    measures = {
        "nulls": lambda c: f"count_if({_q(c)} IS NULL)",
        "mean": lambda c: f"CAST(avg({_value_sql(df, c)}) AS DOUBLE)" if c in numeric_set else "CAST(NULL AS DOUBLE)",
    }
    out = _per_column(df, df.columns, measures, position=True)
    return out.select(
        "column_name",
        F.col("position").cast("int"),
        "rows",
        F.try_divide(F.col("nulls").cast("double"), F.col("rows").cast("double")).alias("null_fraction"),
        "mean",
    )


def column_means(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, mean) over values that are neither NULL nor NaN; NULL if none."""
    columns = present(df, columns)
    out = _per_column(df, columns, {"mean": lambda c: f"CAST(avg({_value_sql(df, c)}) AS DOUBLE)"})
    return out.select("column_name", "mean")


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Typed count, mean, sample stddev, min and max of each column over non-NULL values."""
    measures = {
        "count": lambda c: f"count({_q(c)})",
        "mean": lambda c: f"CAST(avg({_q(c)}) AS DOUBLE)",
        "stddev": lambda c: f"CAST(stddev_samp({_q(c)}) AS DOUBLE)",
        "min": lambda c: f"CAST(min({_q(c)}) AS DOUBLE)",
        "max": lambda c: f"CAST(max({_q(c)}) AS DOUBLE)",
    }
    out = _per_column(df, columns, measures)
    # stddev_samp of a single value is NaN in Spark; the sample stddev is undefined there.
    return out.select(
        "column_name",
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"),
        "min",
        "max",
    )


def category_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, n) for every non-NULL value of every column, in one aggregation.

    Values are unpivoted into one typed column, so all columns share one shuffle;
    partial aggregation collapses repeats before the exchange.
    """
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    )
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def category_frequencies(df: DataFrame, column: str) -> DataFrame:
    """(value, n, share) per distinct non-NULL value; share of the non-NULL rows."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    total = df.agg(F.count(column)).scalar()
    return counts.select("value", "n", (F.col("n") / total).alias("share"))


def cumulative_distribution(counts: DataFrame, group_col: str = "column_name") -> DataFrame:
    """Running totals of ``counts`` (group, value, n) from rarest to commonest value.

    Ties in count are broken by value, so the order is total.  Adds ``cumulative``,
    ``lower`` (= cumulative - n), ``total`` and ``cumulative_share``.
    """
    order = Window.partitionBy(group_col).orderBy("n", "value")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group_col)
    return counts.select(
        "*",
        F.sum("n").over(running).alias("cumulative"),
        F.sum("n").over(whole).alias("total"),
    ).select(
        "*",
        (F.col("cumulative") - F.col("n")).alias("lower"),
        (F.col("cumulative") / F.col("total")).alias("cumulative_share"),
    )


def category_cdf(df: DataFrame, column: str) -> DataFrame:
    """(value, n, cumulative, cumulative_share) for one column, rarest value first."""
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.lit(column).alias("column_name"), F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return cumulative_distribution(counts).select("value", "n", "cumulative", "cumulative_share")


def exact_lower_median(df: DataFrame, group_cols: list[str], value_col: str, output_col: str = "median") -> DataFrame:
    """(group..., median): the lower middle non-NULL value of each group, exactly.

    Values are first counted per (group, value) with map-side partial aggregation,
    so the sort that follows runs over distinct values, not rows; the running
    count over that sorted list (a spill-capable window) locates position
    ceil(n / 2).  No group's values are ever held in memory as one collection.
    """
    groups = [F.col(g) for g in group_cols]
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*groups, F.col(value_col).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ordered = Window.partitionBy(*groups).orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups)
    running = counts.select(
        *groups,
        "_value",
        F.sum("_n").over(ordered).alias("_through"),
        (F.sum("_n").over(ordered) - F.col("_n")).alias("_before"),
        F.sum("_n").over(whole).alias("_total"),
    )
    position = F.expr("CAST((_total + 1) DIV 2 AS BIGINT)")
    return running.where((F.col("_before") < position) & (F.col("_through") >= position)).select(
        *groups, F.col("_value").alias(output_col)
    )


def approx_quantiles(df: DataFrame, column: str, probabilities: list[float], relative_error: float = 1e-4) -> DataFrame:
    """(probability, value) from one Greenwald-Khanna sketch pass; ``value`` is an input value."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    q = F.percentile_approx(value_or_null(df, column), [float(p) for p in probabilities], accuracy)
    return df.agg(q.alias("_q")).select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(float(p)) for p in probabilities]).alias("probability"),
                F.col("_q").cast("array<double>").alias("value"),
            )
        )
    )


def approx_medians(df: DataFrame, columns: list[str], relative_error: float = 1e-4) -> DataFrame:
    """(column_name, median) per column from sketches built in one pass; NULL/NaN ignored."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    out = _per_column(
        df, columns, {"median": lambda c: f"CAST(percentile_approx({_value_sql(df, c)}, 0.5, {accuracy}) AS DOUBLE)"}
    )
    return out.select("column_name", "median")


def approx_distinct(df: DataFrame, group_col: str, column: str, rsd: float = 0.01) -> DataFrame:
    """(group, estimate of distinct non-NULL values) with HyperLogLog++ per group."""
    return df.groupBy(group_col).agg(F.approx_count_distinct(column, rsd).alias("distinct"))
