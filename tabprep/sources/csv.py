"""Headered CSV in and out.

Reads infer types from the text unless a schema is given; text columns can be
pinned to strings so that codes such as ``0100`` keep their leading zeros.  Writes
are parallel (one file per task); a single output file is opt-in because it funnels
the whole table through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Quotes inside values are doubled (RFC 4180) and blanks are kept verbatim, so
# text survives a write and a read unchanged.  Reads stay splittable: values with
# embedded line breaks need ``multi_line=True``, which reads each file in one task.
_COMMON = {"header": "true", "escape": '"'}
_WRITE = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    text_columns: list[str] | None = None,
    multi_line: bool = False,
    sampling_ratio: float = 1.0,
) -> DataFrame:
    """Read a headered CSV file or folder with types inferred from the text.

    Inference is a full extra pass over the files; with ``schema`` it is skipped,
    which is the right choice for large recurring inputs.  ``sampling_ratio`` below 1
    infers from a sample of the lines instead (faster, but a rare value outside the
    sample can then fail to parse).  ``text_columns`` keeps the named columns as
    strings whatever their text looks like.
    """
    reader = spark.read.options(**_COMMON).option("multiLine", str(multi_line).lower())
    if schema is not None:
        return reader.schema(schema).csv(path)
    inferred = reader.option("inferSchema", "true").option("samplingRatio", str(sampling_ratio)).csv(path)
    if not text_columns:
        return inferred
    pinned = set(text_columns)
    patched = T.StructType(
        [
            T.StructField(f.name, T.StringType(), True) if f.name in pinned else f
            for f in inferred.schema.fields
        ]
    )
    return spark.read.options(**_COMMON).option("multiLine", str(multi_line).lower()).schema(patched).csv(path)


def read_csv_raw(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a headered CSV with every column as text and no inference pass."""
    return spark.read.options(**_COMMON).option("multiLine", str(multi_line).lower()).csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write ``df`` as a headered CSV folder.

    ``mode`` is ``errorifexists`` (refuse an existing folder) or ``overwrite``
    (replace the folder as a whole); appending is not offered, so a folder never
    mixes files of two writes.  ``single_file`` coalesces to one task first.
    """
    if mode not in ("errorifexists", "error", "overwrite"):
        raise ValueError(f"unsupported write mode {mode!r}: use 'errorifexists' or 'overwrite'")
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**_COMMON).options(**_WRITE).csv(path)


def csv_round_trip(spark: SparkSession, df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write ``df`` to a new CSV folder and read it back with ``df``'s schema."""
    write_csv(df, path, single_file=single_file)
    return read_csv_inferred(spark, path, schema=df.schema)
