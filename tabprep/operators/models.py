"""Least-squares regression and classification trees.

The global fits use Spark ML: ``LinearRegression`` with the normal-equation solver
accumulates the Gram matrix in one distributed pass and solves the small system on
the driver; ``DecisionTreeClassifier`` trains level by level on binned features.
Only fitted coefficients and per-feature means (sized by the column count) reach
the driver.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import present
from tabprep.operators.features import assemble_features
from tabprep.session import stored
from tabprep.sources.fields import read_fields, write_fields


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _clean(c: str) -> Column:
    """The column as double with NaN turned into NULL."""
    x = F.col(c).cast("double")
    return F.nanvl(x, F.lit(None).cast("double"))


@dataclass
class ExactSolution:
    """Minimum-norm least-squares coefficients on centred inputs: y = ybar + sum(beta_i * (x_i - centre_i))."""

    beta: list[float]
    ybar: float
    centres: list[float]

    def prediction(self, inputs: list[Column]) -> Column:
        pred = F.lit(float(self.ybar))
        for b, c, x in zip(self.beta, self.centres, inputs):
            if b != 0.0:
                pred = pred + F.lit(float(b)) * (x - F.lit(float(c)))
        return pred


def solve_exactly(df: DataFrame, inputs: list[Column], label: Column) -> ExactSolution:
    """Least squares with intercept from the centred normal equations in one aggregation.

    Used when Spark ML's Cholesky solve fails (collinear inputs, or fewer rows than
    inputs) and it falls back to an iterative optimiser: the small system is then
    solved with a rank-revealing minimum-norm solve instead.
    """
    from tabprep.operators.moments import fit_least_squares, linear_model

    names = [f"_c{i}" for i in range(len(inputs))]
    frame = df.select(label.alias("_label"), *[x.alias(c) for x, c in zip(inputs, names)])
    model = linear_model(*fit_least_squares(frame, names, "_label"))
    weights = dict(zip(model.used, model.exact.beta))
    return ExactSolution([weights.get(c, 0.0) for c in names], model.exact.ybar, [model.means.get(c, 0.0) for c in names])


def fell_back(model: LinearRegressionModel) -> bool:
    """True when Spark ML left the normal equations for its iterative optimiser."""
    return model.hasSummary and model.summary.totalIterations > 0


@dataclass
class LinearModel:
    """A least-squares fit plus the training means that fill its missing inputs.

    ``features`` are the requested inputs present in the training data with at
    least one value; ``used`` are those that entered the solve.  A feature that is
    constant after filling is absorbed by the intercept and left out, which leaves
    the fitted values unchanged and keeps the normal equations well posed.
    """

    features: list[str]
    means: dict[str, float]
    used: list[str]
    label: str
    regression: LinearRegressionModel | None
    constant: float | None = None
    rows: int = 0
    exact: ExactSolution | None = None

    def filled_inputs(self, df: DataFrame) -> list[Column]:
        """``_x0..`` columns: the used features as double, missing values taking the means.

        Each input is centred by its training mean.  Fitted values are unchanged,
        but the solver's sums of squares no longer cancel for features whose mean
        is large next to their spread (coordinates, years, assessed values).
        """
        return [
            F.expr(
                f"coalesce(nanvl(CAST({_quoted(c)} AS DOUBLE), CAST(NULL AS DOUBLE)), {float(self.means[c])!r}D)"
                f" - {float(self.means[c])!r}D AS _x{i}"
            )
            for i, c in enumerate(self.used)
        ]

    def transform(self, df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
        """Add ``prediction_col``; the input columns are returned unchanged."""
        if self.exact is not None:
            return df.withColumn(prediction_col, self.exact.prediction(self.filled_inputs(df)))
        if self.regression is None:
            return df.withColumn(prediction_col, F.lit(self.constant).cast("double"))
        inputs = df.select(*[F.col(c) for c in df.columns], *self.filled_inputs(df))
        assembled = assemble_features(inputs, [f"_x{i}" for i in range(len(self.used))], "_features")
        scorer = self.regression.copy().setFeaturesCol("_features").setPredictionCol(prediction_col)
        return scorer.transform(assembled).select(*df.columns, prediction_col)

    def coefficients(self) -> dict[str, float]:
        if self.exact is not None:
            return dict(zip(self.used, self.exact.beta))
        if self.regression is None:
            return {}
        return dict(zip(self.used, self.regression.coefficients.toArray().tolist()))

    def intercept(self) -> float | None:
        """Intercept on the original (uncentred) feature scale."""
        if self.regression is None and self.exact is None:
            return self.constant
        coefs = self.coefficients()
        if self.exact is not None:
            centred = self.exact.ybar - sum(b * c for b, c in zip(self.exact.beta, self.exact.centres))
        else:
            centred = float(self.regression.intercept)
        return centred - sum(coefs[c] * float(self.means[c]) for c in self.used)

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model in a new folder, for ``load`` in any later session."""
        if self.regression is not None:
            self.regression.save(f"{path}/regression")
        fields = {name: value for name, value in vars(self).items() if name not in ("regression", "exact")}
        fields |= {"fitted": self.regression is not None, "exact": self.exact and asdict(self.exact)}
        write_fields(spark, fields, f"{path}/fields")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """The model that ``save`` stored in ``path``; its predictions are the same."""
        fields = read_fields(spark, f"{path}/fields")
        regression = LinearRegressionModel.load(f"{path}/regression") if fields.pop("fitted") else None
        exact = fields.pop("exact")
        return cls(**fields, regression=regression, exact=ExactSolution(**exact) if exact else None)


def fit_linear_regression(
    df: DataFrame, features: list[str], label: str, means: dict[str, float] | None = None
) -> LinearModel:
    """Unregularised least squares with intercept of ``label`` on ``features``.

    Missing inputs (NULL or NaN) take the feature's mean over ``df`` unless
    ``means`` is given.  Features absent from ``df`` or without any value are
    skipped.  Label and features are stored first, so that what ``df`` is made of (a join,
    parsed text) is computed once, not for each pass: one for means, ranges and counts, and
    those of Spark ML's normal equations.
    """
    feats = present(df, features)
    df = stored(df.select(label, *[c for c in feats if c != label]), "regression-input")
    aggs = [F.count(F.lit(1)).alias("rows"), F.avg(F.col(label).cast("double")).alias("ybar")]
    for i, c in enumerate(feats):
        v = _clean(c)
        aggs += [F.avg(v).alias(f"m{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"), F.count(v).alias(f"n{i}")]
    row = df.agg(*aggs).first()
    fill = {c: (means.get(c) if means is not None else row[f"m{i}"]) for i, c in enumerate(feats)}
    kept = [c for c in feats if fill.get(c) is not None]
    kept_means = {c: float(fill[c]) for c in kept}

    def constant_after_fill(i: int, c: str) -> bool:
        lo, hi, known = row[f"lo{i}"], row[f"hi{i}"], row[f"n{i}"]
        if known == 0:
            return True
        return lo == hi and (known == row["rows"] or float(lo) == kept_means[c])

    used = [c for i, c in enumerate(feats) if c in kept and not constant_after_fill(i, c)]
    if row["rows"] == 0:
        return LinearModel(kept, kept_means, [], label, None, None, 0)
    if not used:
        return LinearModel(kept, kept_means, [], label, None, float(row["ybar"]), int(row["rows"]))
    model = LinearModel(kept, kept_means, used, label, None, None, int(row["rows"]))
    prepared = df.select(F.col(label).cast("double").alias("_label"), *model.filled_inputs(df))
    assembled = assemble_features(prepared, [f"_x{i}" for i in range(len(used))], "_features")
    lr = LinearRegression(
        featuresCol="_features",
        labelCol="_label",
        predictionCol="prediction",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        solver="normal",
    )
    model.regression = lr.fit(assembled)
    if fell_back(model.regression):
        model.exact = solve_exactly(df, model.filled_inputs(df), F.col(label).cast("double"))
    return model


def fit_tree_classifier(
    df: DataFrame, features_col: str, label_col: str, max_depth: int = 5, max_bins: int = 32, seed: int = 42
):
    """Multiclass Gini decision tree of bounded depth on an assembled feature column."""
    tree = DecisionTreeClassifier(
        featuresCol=features_col,
        labelCol=label_col,
        predictionCol="_predicted_index",
        probabilityCol="_probability",
        rawPredictionCol="_raw",
        impurity="gini",
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
    )
    return tree.fit(df)


def score_rows(model: LinearModel, df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Apply a fitted model to a table and add a prediction column."""
    return model.transform(df, prediction_col)
