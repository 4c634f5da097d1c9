"""Categorical encoding and feature assembly with Spark ML transformers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.vectors import single_active_index, vector_size


def index_categories(
    df: DataFrame, columns: list[str], suffix: str = "_idx", handle_invalid: str = "keep"
) -> tuple[StringIndexerModel, DataFrame]:
    """Index each column to 0..k-1 by descending frequency, ties by text ascending.

    With ``handle_invalid='keep'`` NULL and unseen values get index k.  Values are
    compared as exact text (numbers through their decimal text, so 10 sorts before 9).
    """
    indexer = StringIndexer(
        inputCols=columns,
        outputCols=[c + suffix for c in columns],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )
    model = indexer.fit(df)
    return model, model.transform(df)


def decode_labels(df: DataFrame, index_col: str, labels: list[str], output_col: str) -> DataFrame:
    """Map an index column back to its label text (the inverse of ``index_categories``)."""
    return IndexToString(inputCol=index_col, outputCol=output_col, labels=labels).transform(df)


def one_hot_codes(df: DataFrame, columns: list[str], suffix: str = "vect") -> DataFrame:
    """One-hot encode raw non-negative integer codes into ``<col>vect``.

    The code itself is the vector position: the width is the largest code seen when
    fitting, and that largest code encodes as all zeros (the dropped last level).
    """
    encoder = OneHotEncoder(inputCols=columns, outputCols=[c + suffix for c in columns], dropLast=True)
    return encoder.fit(df).transform(df)


def _fold_unseen(indexed: DataFrame, indexer: StringIndexerModel, columns: list[str]) -> DataFrame:
    """Fold the unseen-level index k into the reference level k-1.

    The folded column is declared nominal with k values, so the encoder takes its
    width from the fitted labels instead of scanning the data for the largest index.
    """
    folded = []
    for c, labels in zip(columns, indexer.labelsArray):
        k = max(len(labels), 1)
        # A nominal attribute needs two values; a single level is left for the encoder to scan.
        meta = {"ml_attr": {"type": "nominal", "name": c + "_idx", "vals": list(labels)}} if k >= 2 else {}
        folded.append(F.least(F.col(c + "_idx"), F.lit(float(k - 1))).alias(c + "_idx", metadata=meta))
    names = {c + "_idx" for c in columns}
    return indexed.select(*[F.col(n) for n in indexed.columns if n not in names], *folded)


@dataclass
class CategoryEncoding:
    """Fitted frequency indexing plus one-hot encoding for several string columns.

    The least frequent level of each column is the reference (all zeros), and a
    level never seen while fitting also encodes as all zeros, so it adds nothing.
    """

    indexer: StringIndexerModel
    encoder: object
    columns: list[str]

    def transform(self, df: DataFrame) -> DataFrame:
        return self.encoder.transform(_fold_unseen(self.indexer.transform(df), self.indexer, self.columns))


def fit_category_encoding(df: DataFrame, columns: list[str]) -> CategoryEncoding:
    """Index by descending frequency and one-hot encode into ``<col>_enc``."""
    indexer = StringIndexer(
        inputCols=columns,
        outputCols=[c + "_idx" for c in columns],
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    ).fit(df)
    indexed = _fold_unseen(indexer.transform(df), indexer, columns)
    encoder = OneHotEncoder(
        inputCols=[c + "_idx" for c in columns], outputCols=[c + "_enc" for c in columns], dropLast=True
    ).fit(indexed)
    return CategoryEncoding(indexer, encoder, columns)


def one_hot_strings(df: DataFrame, column: str) -> DataFrame:
    """``<col>_idx`` by descending frequency and ``<col>_enc`` one-hot with the rarest level all zeros."""
    return fit_category_encoding(df, [column]).transform(df)


def assemble_features(df: DataFrame, columns: list[str], output_col: str = "features") -> DataFrame:
    """Concatenate numeric columns, in list order, into one vector.  NULL or NaN is an error."""
    return VectorAssembler(inputCols=columns, outputCol=output_col, handleInvalid="error").transform(df)


def vector_as_array(col: str) -> F.Column:
    """A dense ``array<double>`` view of a vector column (for narrow vectors only)."""
    return vector_to_array(F.col(col))


def flatten_one_hot(col: str) -> tuple[F.Column, F.Column]:
    """(vector_size, active_index) of a one-hot vector without densifying it."""
    return vector_size(col), single_active_index(col)
