"""Missing-value repair: constants, sentinels, sparse-column removal, means,
frequency-weighted draws and decision-tree predictions.

Every imputer keeps the row count, the column order, the column types and every
known value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.columns import data_type, present, value_or_null
from tabprep.functions.random import keyed_uniform_sql
from tabprep.operators.features import assemble_features
from tabprep.operators.models import fit_tree_classifier
from tabprep.operators.profiling import category_counts, cumulative_distribution, null_profile
from tabprep.session import stored
from tabprep.sources.fields import read_fields, write_fields

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


def fill_defaults(
    df: DataFrame, booleans: dict[str, bool], zeros: list[str], ones: list[str]
) -> DataFrame:
    """Typed constant fills.

    A boolean fill only touches boolean columns (a text flag keeps its NULLs), a
    numeric fill also replaces NaN in floating-point columns.  Listed columns that
    are absent from ``df`` are skipped.
    """
    out = df
    for name, value in booleans.items():
        if name in out.columns:
            out = out.na.fill(value, [name])
    if present(out, zeros):
        out = out.na.fill(0, present(out, zeros))
    if present(out, ones):
        out = out.na.fill(1, present(out, ones))
    return out


def fill_sentinel(df: DataFrame, columns: list[str], code: int = 404) -> DataFrame:
    """Make a missing category its own level: NULL becomes ``code``; known values stay."""
    cols = present(df, columns)
    return df.na.fill(code, cols) if cols else df


def sparse_columns(df: DataFrame, threshold: float = 0.60) -> DataFrame:
    """(column_name, position, null_fraction, keep) with ``keep`` for fractions at most ``threshold``."""
    profile = null_profile(df, threshold=threshold)
    return profile.select("column_name", "position", "null_fraction", (~F.col("flagged")).alias("keep"))


def drop_sparse_columns(df: DataFrame, threshold: float = 0.60) -> DataFrame:
    """Drop every column whose NULL fraction is strictly above ``threshold``.

    One aggregation pass decides; only the column names reach the driver.
    """
    flagged = [r["column_name"] for r in sparse_columns(df, threshold).where(~F.col("keep")).collect()]
    return df.drop(*flagged)


@dataclass
class MeanFill:
    """Per-column means learned in one pass; integral columns take the truncated mean."""

    means: dict[str, float]

    def transform(self, df: DataFrame) -> DataFrame:
        fills = {}
        for c, m in self.means.items():
            if m is None or c not in df.columns:
                continue
            dt = data_type(df, c)
            fills[c] = int(m) if isinstance(dt, _INTEGRAL) else float(m)
        return df.na.fill(fills) if fills else df


def fit_mean_fill(df: DataFrame, columns: list[str]) -> MeanFill:
    """Learn the mean of each column over values that are neither NULL nor NaN."""
    cols = present(df, columns)
    if not cols:
        return MeanFill({})
    row = df.agg(*[F.avg(value_or_null(df, c)).alias(f"_{i}") for i, c in enumerate(cols)]).first()
    return MeanFill({c: row[f"_{i}"] for i, c in enumerate(cols)})


def impute_mean(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NULL (and NaN) in ``columns`` by the column mean; an all-missing column stays."""
    return fit_mean_fill(df, columns).transform(df)


def _array_sql(items: list, element_type: str) -> str:
    """SQL for a typed array constant built from one text literal.

    Constant folding turns it into a single array literal, so long lists do not
    add one expression node per element to the plan.
    """
    text = ",".join(repr(float(x)) if element_type == "double" else str(int(x)) for x in items)
    return f"CAST(split('{text}', ',') AS array<{element_type}>)"


@dataclass
class WeightedFill:
    """Learned value distributions of several columns, for frequency-weighted draws.

    ``table`` holds, per column and value, the half-open integer range
    [lower, cumulative) of the value among the column's known rows ordered from
    rarest to commonest; ``stats`` holds (total, distinct) per column and
    ``inline`` the (cumulative, value) lists of the columns with at most
    ``max_inline_values`` distinct values.
    """

    table: DataFrame
    stats: dict[str, tuple[int, int]]
    seed: int
    max_broadcast_rows: int
    inline: dict[str, tuple[list[int], list[float]]]

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the learnt frequencies in a new folder, for ``load`` in any later session."""
        self.table.write.parquet(f"{path}/values")
        write_fields(spark, {"columns": list(self.stats), "seed": self.seed}, f"{path}/fields")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WeightedFill:
        """The fill that ``save`` stored in ``path``; it draws the same values."""
        fields = read_fields(spark, f"{path}/fields")
        return _weighted_fill(spark.read.parquet(f"{path}/values"), fields["columns"], fields["seed"])

    def _draw(self, c: str, key_cols: list[str]):
        """An integer uniform on [0, total) for the NULL cells of ``c``, else NULL.

        Written as one SQL expression so that building many draws stays cheap.
        """
        total = self.stats[c][0]
        u = keyed_uniform_sql(self.seed, c, key_cols)
        return F.expr(f"CASE WHEN `{c}` IS NULL THEN least(CAST(floor({u} * {total}D) AS BIGINT), {total - 1}L) END")

    def _inline_lookup(self, c: str) -> F.Column:
        """Value whose range holds ``r``, found inside the expression (no join).

        The ranges are cut into as many equal buckets as there are values; a bucket
        names the first value that can hold its draws, so the scan after it meets
        about two candidates.  The arrays are size-checked literals of the plan.
        """
        cumulative, values = self.inline[c]
        total, k = self.stats[c]

        def holder(r_value: int, start: int) -> int:
            """0-based index of the value whose range holds ``r_value``, scanning from ``start``."""
            while cumulative[start] <= r_value:
                start += 1
            return start

        starts, lengths = [], []
        i = 0
        for b in range(k):
            first_r = (b * total + k - 1) // k  # smallest r with r * k div total == b
            last_r = ((b + 1) * total + k - 1) // k - 1
            i = holder(first_r, i)
            starts.append(i + 1)
            lengths.append(holder(last_r, i) - i + 1)
        # One SQL expression per column keeps plan construction to a single call.
        r = f"`_r_{c}`"
        bucket = f"(CAST({r} * {k}L div {total}L AS INT) + 1)"
        first = f"element_at({_array_sql(starts, 'int')}, {bucket})"
        length = f"element_at({_array_sql(lengths, 'int')}, {bucket})"
        window = f"slice({_array_sql(cumulative, 'bigint')}, {first}, {length})"
        found = f"element_at({_array_sql(values, 'double')}, {first} + size(filter({window}, x -> x <= {r})))"
        return F.expr(f"CASE WHEN {r} IS NOT NULL THEN {found} END")

    def transform(self, df: DataFrame, key_cols: list[str]) -> DataFrame:
        """Fill each NULL with a draw keyed on (seed, column, row key); known values stay.

        A draw is an integer r uniform on [0, total); the value whose range holds r
        is the draw.  Small distributions are looked up inside the projection.
        Larger ones use an equi-join on a bucket of r plus a range condition: the
        lookup table is broadcast when its row count is under ``max_broadcast_rows``,
        otherwise shuffled, with known rows carrying spread-out non-matching keys so
        no partition collects them.
        """
        active = [c for c in df.columns if c in self.stats and self.stats[c][0] > 0]
        inline = [c for c in active if c in self.inline]
        joined = [c for c in active if c not in self.inline]
        # One projection adds every draw and a second looks up the inline values,
        # so the plan grows by two nodes however many columns are filled.
        out = df.select("*", *[self._draw(c, key_cols).alias(f"_r_{c}") for c in active])
        fills = {c: f"_v_{c}" for c in active}
        out = out.select(
            "*",
            *[
                self._inline_lookup(c).alias(f"_v_{c}")
                for c in inline
            ],
        )
        for i, c in enumerate(joined):
            total, distinct = self.stats[c]
            buckets = max(1, min(distinct, (1 << 62) // max(total, 1)))
            bucket = F.expr(f"`_r_{c}` * {buckets}L div {total}L")
            lookup = (
                self.table.where(F.col("column_name") == c)
                .select(
                    F.explode(
                        F.sequence(
                            F.expr(f"lower * {buckets}L div {total}L"),
                            F.expr(f"(cumulative - 1) * {buckets}L div {total}L"),
                        )
                    ).alias(f"_b{i}"),
                    F.col("lower").alias(f"_lo{i}"),
                    F.col("cumulative").alias(f"_hi{i}"),
                    F.col("value").alias(f"_v_{c}"),
                )
            )
            if distinct + buckets <= self.max_broadcast_rows:
                out = out.withColumn(f"_k{i}", bucket)
                lookup = F.broadcast(lookup)
            else:
                spread = -1 - F.pmod(F.xxhash64(*[F.col(k) for k in key_cols]), F.lit(1 << 20))
                out = out.withColumn(f"_k{i}", F.coalesce(bucket, spread))
            cond = (
                (F.col(f"_k{i}") == F.col(f"_b{i}"))
                & (F.col(f"_r_{c}") >= F.col(f"_lo{i}"))
                & (F.col(f"_r_{c}") < F.col(f"_hi{i}"))
            )
            out = out.join(lookup, on=cond, how="left")
        return out.select(
            *[
                F.coalesce(F.col(c), F.col(fills[c]).cast(data_type(df, c))).alias(c) if c in fills else F.col(c)
                for c in df.columns
            ]
        )


def fit_weighted_fill(
    df: DataFrame,
    columns: list[str],
    seed: int = 42,
    max_broadcast_rows: int = 1_000_000,
    max_inline_values: int = 10_000,
) -> WeightedFill:
    """Learn every column's value counts in one aggregation and their running totals.

    Text columns are refused, unless they have no value at all: an empty column of a CSV file
    is read as text, and stays empty.
    """
    cols = present(df, columns)
    text = [c for c in cols if not isinstance(data_type(df, c), _NUMERIC)]
    if text:
        values = df.agg(*[F.count(c).alias(c) for c in text]).first()
        if any(values):
            raise ValueError(f"frequency-weighted fill needs numeric code columns; index these first: {[c for c in text if values[c]]}")
        cols = [c for c in cols if c not in text]
    table = cumulative_distribution(category_counts(df, cols))
    return _weighted_fill(table, cols, seed, max_broadcast_rows, max_inline_values)


def _weighted_fill(
    table: DataFrame, cols: list[str], seed: int, max_broadcast_rows: int = 1_000_000, max_inline_values: int = 10_000
) -> WeightedFill:
    """A fill from the distribution table of ``cols``.

    When the whole table has at most ``max_inline_values`` rows per column on average it is
    collected in the same job (a bounded ``limit``) and all lookups happen inside the
    projection.  Otherwise the table is stored, so later lookups never recompute the
    aggregation over the source table, and only the per-column totals and the value lists of
    the small columns reach the driver.
    """
    bound = max_inline_values * max(len(cols), 1)
    rows = table.select("column_name", "value", "cumulative", "total").limit(bound + 1).collect()
    stats = {c: (0, 0) for c in cols}
    if len(rows) > bound:
        table = stored(table, "value-distributions")
        for r in table.groupBy("column_name").agg(F.max("total").alias("total"), F.count(F.lit(1)).alias("k")).collect():
            stats[r["column_name"]] = (int(r["total"]), int(r["k"]))
        small = [c for c in cols if 0 < stats[c][1] <= max_inline_values]
        rows = table.where(F.col("column_name").isin(small)).select("column_name", "value", "cumulative", "total").collect() if small else []
    else:
        for r in rows:
            stats[r["column_name"]] = (int(r["total"]), stats[r["column_name"]][1] + 1)
        small = [c for c in cols if 0 < stats[c][1] <= max_inline_values]
        if any(stats[c][1] > max_inline_values for c in cols):
            # Some column needs the join lookup: keep its distribution materialised.
            table = stored(table, "value-distributions")
    inline: dict[str, tuple[list[int], list[float]]] = {c: ([], []) for c in small}
    for r in sorted((r for r in rows if r["column_name"] in inline), key=lambda r: (r["column_name"], r["cumulative"])):
        inline[r["column_name"]][0].append(int(r["cumulative"]))
        inline[r["column_name"]][1].append(float(r["value"]))
    return WeightedFill(table, stats, seed, max_broadcast_rows, inline)


def impute_weighted(df: DataFrame, columns: list[str], key_cols: list[str], seed: int = 42) -> DataFrame:
    """Replace each NULL in ``columns`` by a draw from that column's observed frequencies.

    Value v is drawn with probability n_v / known rows, independently per row
    (keyed on ``key_cols``) and per column (the column name salts the hash).  An
    all-NULL column stays NULL.
    """
    return fit_weighted_fill(df, columns, seed).transform(df, key_cols)


@dataclass
class TreeFill:
    """A fitted classification tree that predicts a category column from other columns."""

    target: str
    cats: list[str]
    nums: list[str]
    means: dict[str, float]
    sentinel: int
    indexer: object
    labels: list[str]
    tree: object
    target_type: T.DataType
    rows: int = 0

    def _features(self, part: DataFrame) -> DataFrame:
        filled_nums = [
            f"coalesce(nanvl(CAST(`{c}` AS DOUBLE), CAST(NULL AS DOUBLE)), {float(self.means[c])!r}D) AS _num{i}"
            for i, c in enumerate(self.nums)
        ]
        sentinel_cats = [f"coalesce(CAST(`{c}` AS STRING), '{int(self.sentinel)}') AS _cat{i}" for i, c in enumerate(self.cats)]
        prepared = part.selectExpr("*", *sentinel_cats, *filled_nums)
        cat_names = [f"_cat{i}" for i in range(len(self.cats))]
        indexed = self.indexer.transform(prepared) if self.indexer is not None else prepared
        # A code unseen in training counts as the commonest one, so no column has more
        # levels than there are training rows.
        folded = {}
        for name, labels in zip(cat_names, self.indexer.labelsArray if self.indexer else []):
            attribute = {"ml_attr": {"type": "nominal", "name": f"{name}_idx", "vals": list(labels)}} if len(labels) > 1 else {}
            index = F.col(f"{name}_idx")
            folded[f"{name}_idx"] = F.when(index < len(labels), index).otherwise(0.0).alias(f"{name}_idx", metadata=attribute)
        indexed = indexed.select(*[folded.get(n, F.col(f"`{n}`")) for n in indexed.columns])
        num_names = [f"_num{i}" for i in range(len(self.nums))]
        return assemble_features(indexed, [f"{c}_idx" for c in cat_names] + num_names, "_features")

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """``df`` with ``output_col``: the predicted category, in the target's type."""
        scored = self.tree.transform(self._features(df))
        decoded = IndexToString(inputCol="_predicted_index", outputCol="_predicted", labels=self.labels).transform(scored)
        return decoded.select(*df.columns, F.col("_predicted").cast(self.target_type).alias(output_col))

    def transform(self, df: DataFrame) -> DataFrame:
        """Predict the category where it is missing; known values stay."""
        target = F.coalesce(F.col(self.target), F.col("_filled")).alias(self.target)
        return self.predict(df, "_filled").select(*[target if c == self.target else F.col(c) for c in df.columns])

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the tree with its levels and means in a new folder, for ``load`` in any later session."""
        self.tree.save(f"{path}/tree")
        if self.indexer is not None:
            self.indexer.save(f"{path}/levels")
        fields = {name: value for name, value in vars(self).items() if name not in ("tree", "indexer")}
        write_fields(spark, fields | {"target_type": self.target_type.simpleString()}, f"{path}/fields")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeFill:
        """The fill that ``save`` stored in ``path``; it predicts the same values."""
        fields = read_fields(spark, f"{path}/fields")
        fields["target_type"] = T.DataType.fromDDL(fields["target_type"])
        indexer = StringIndexerModel.load(f"{path}/levels") if fields["cats"] else None
        return cls(**fields, indexer=indexer, tree=DecisionTreeClassificationModel.load(f"{path}/tree"))


def fit_tree_fill(
    df: DataFrame,
    target: str,
    category_features: list[str],
    numeric_features: list[str],
    sentinel: int = 404,
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 42,
) -> TreeFill | None:
    """Train a Gini tree for ``target`` on the rows of ``df`` where it is known.

    Inputs: ``category_features`` (NULL as ``sentinel``, indexed as nominal
    features) and ``numeric_features`` (NULL and NaN as means of the known rows).
    The target is never an input.  Returns None when no target value is known.
    """
    cats = [c for c in present(df, category_features) if c != target]
    nums = [c for c in present(df, numeric_features) if c != target]
    # Every pass below reads this narrow copy instead of what ``df`` is made of.
    known = stored(df.where(F.col(target).isNotNull()).select(target, *dict.fromkeys(cats + nums)), "tree-input")
    n_known = known.count()
    if n_known == 0:
        return None
    means = fit_mean_fill(known, nums).means
    usable_nums = [c for c in nums if means.get(c) is not None]
    cat_names = [f"_cat{i}" for i in range(len(cats))]
    label_indexer = StringIndexer(inputCol="_target_text", outputCol="_label", stringOrderType="frequencyDesc").fit(
        known.select(F.col(target).cast("string").alias("_target_text"))
    )
    sentinel_cats = [F.coalesce(F.col(c).cast("string"), F.lit(str(sentinel))).alias(f"_cat{i}") for i, c in enumerate(cats)]
    # The codes enter the tree as nominal features, so the tree splits on sets of levels
    # and the feature count stays at one per column rather than one per level.
    indexer = (
        StringIndexer(inputCols=cat_names, outputCols=[f"{c}_idx" for c in cat_names], handleInvalid="keep").fit(
            known.select(*sentinel_cats)
        )
        if cat_names
        else None
    )
    arity = max([len(labels) for labels in indexer.labelsArray] if indexer else [0])
    fill = TreeFill(
        target, cats, usable_nums, means, sentinel, indexer, list(label_indexer.labels), None,
        data_type(df, target), n_known,
    )
    train = label_indexer.transform(fill._features(known).withColumn("_target_text", F.col(target).cast("string")))
    fill.tree = fit_tree_classifier(train, "_features", "_label", max_depth, max(max_bins, arity), seed)
    return fill


def weighted_fill_frequencies(df: DataFrame, columns: list[str], key_cols: list[str], seed: int = 42) -> DataFrame:
    """Per column and value: its share among known cells next to its share among drawn cells.

    The gap flags travel through the fill as extra columns, so one pass over the
    filled table, unpivoted and aggregated per (column, value), yields both shares.
    Returns (column_name, value, known_cells, drawn_cells, known_share, drawn_share).
    """
    cols = present(df, columns)
    flagged = df.select(*df.columns, *[F.col(c).isNull().alias(f"_gap{i}") for i, c in enumerate(cols)])
    filled = fit_weighted_fill(df, cols, seed).transform(flagged, key_cols)
    long = filled.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"), F.col(f"_gap{i}").alias("drawn"))
                    for i, c in enumerate(cols)
                ]
            )
        )
    ).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(
        F.count_if(~F.col("drawn")).alias("known_cells"), F.count_if(F.col("drawn")).alias("drawn_cells")
    )
    per_column = Window.partitionBy("column_name")
    return counts.select(
        "column_name",
        "value",
        "known_cells",
        "drawn_cells",
        F.try_divide(F.col("known_cells"), F.sum("known_cells").over(per_column)).cast("double").alias("known_share"),
        F.try_divide(F.col("drawn_cells"), F.sum("drawn_cells").over(per_column)).cast("double").alias("drawn_share"),
    )


def impute_tree(
    df: DataFrame,
    target: str,
    category_features: list[str],
    numeric_features: list[str],
    sentinel: int = 404,
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 42,
) -> DataFrame:
    """Fill NULLs of ``target`` with a classification tree trained where it is known.

    Every row is scored in the pass that keeps known values.  Without any known value the
    input is returned unchanged.
    """
    fill = fit_tree_fill(df, target, category_features, numeric_features, sentinel, max_depth, max_bins, seed)
    return fill.transform(df) if fill else df
