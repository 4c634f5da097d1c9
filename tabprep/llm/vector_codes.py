"""Compression of vectors into short codes by product quantisation.

A vector is cut into equal parts, and each part is replaced by the index of the nearest entry
of that part's codebook.  Codebooks are trained by Lloyd's rounds over all vectors: assign
every part to its nearest entry, then move each entry to the mean of its parts.  A part whose
entry did not move compares only the entries that did with its stored distance; the others
scan the whole codebook.  Components are whole numbers, so all distances are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.tables import WorkTables

MAX_BROADCAST_LABELS = 1_000_000
_STATE = "vec_id bigint, label string, vector array<bigint>, entries array<int>, distances array<bigint>"


@dataclass
class Codebooks:
    """``entries[p][i]`` is entry i for part p; ``moved[p][i]`` tells whether the last round changed it."""

    entries: np.ndarray
    moved: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_vectors(df: DataFrame, vec_id: str, vector: str, label: str, scale: int) -> DataFrame:
    """Complete vectors with each component x as floor(scale * x).

    Rows whose vector is NULL or empty, or holds a NULL, NaN or infinite component, are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return df.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite).select(
        F.col(vec_id).alias("vec_id"),
        F.col(label).cast("string").alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every part to every entry.  Floating point is used only where it is exact."""
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    kind = np.float64 if 4 * largest**2 * parts.shape[1] < 2**53 else np.int64
    parts, entries = parts.astype(kind), entries.astype(kind)
    squares = (parts**2).sum(axis=1)[:, None] - 2 * (parts @ entries.T) + (entries**2).sum(axis=1)
    return squares.astype(np.int64)


def nearest_entries(
    parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, assigned: np.ndarray, stored: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and its distance; of equally near entries the lowest index.

    ``assigned`` (-1 at first) and ``stored`` are the result for the entries as they were before
    those in ``moved`` changed.
    """
    assigned, stored = assigned.copy(), stored.copy()
    lost = (assigned < 0) | moved[assigned]
    if lost.any():
        found = _distances(parts[lost], entries)
        assigned[lost] = found.argmin(axis=1)
        stored[lost] = found.min(axis=1)
    changed = np.flatnonzero(moved)
    if len(changed) and not lost.all():
        found = _distances(parts[~lost], entries[changed])
        best, distance = changed[found.argmin(axis=1)], found.min(axis=1)
        old, kept = assigned[~lost], stored[~lost]
        better = (distance < kept) | ((distance == kept) & (best < old))
        assigned[~lost], stored[~lost] = np.where(better, best, old), np.where(better, distance, kept)
    return assigned, stored


def _assign(state: DataFrame, books: Codebooks) -> DataFrame:
    """The state with entries and distances brought up to date with ``books``."""
    count = len(books.entries)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            vectors = _matrix(batch["vector"], rows).reshape(rows, count, -1)
            entries, distances = _matrix(batch["entries"], rows).copy(), _matrix(batch["distances"], rows).copy()
            for p in range(count):
                entries[:, p], distances[:, p] = nearest_entries(
                    vectors[:, p], books.entries[p], books.moved[p], entries[:, p], distances[:, p]
                )
            offsets = pa.array(np.arange(0, rows * count + 1, count, dtype=np.int32))
            found = [pa.ListArray.from_arrays(offsets, pa.array(x.ravel())) for x in (entries, distances)]
            yield pa.record_batch([batch["vec_id"], batch["label"], batch["vector"], *found], names=batch.schema.names)

    return state.mapInArrow(assign, _STATE)


def _sums(state: DataFrame, books: Codebooks) -> DataFrame:
    """(part, entry, n, s0..): how many parts each entry has and their sum.

    A task adds up its own parts first, so one row per entry and task is shuffled, however many
    vectors are equal.
    """
    count, size, width = books.entries.shape
    names = [f"s{i}" for i in range(width)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.zeros((count, size), np.int64)
        sums = np.zeros((count, size, width), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch["vector"], batch.num_rows).reshape(batch.num_rows, count, -1)
                entries = _matrix(batch["entries"], batch.num_rows)
                for p in range(count):
                    np.add.at(sums[p], entries[:, p], vectors[:, p])
                    number[p] += np.bincount(entries[:, p], minlength=size)
        part, entry = np.nonzero(number)
        columns = [part, entry, number[part, entry], *sums[part, entry].T]
        yield pa.record_batch([pa.array(np.ascontiguousarray(c)) for c in columns], names=["part", "entry", "n", *names])

    partial = state.select("vector", "entries").mapInArrow(
        add_up, "part bigint, entry bigint, n bigint, " + ", ".join(f"{c} bigint" for c in names)
    )
    return partial.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("n", *names)])


def train_codes(
    df: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    parts: int = 4,
    size: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> tuple[DataFrame, Codebooks]:
    """Codes of all complete vectors: (vec_id, label, vector, entries, distances), and the codebooks.

    Each codebook starts with the parts of the ``size`` vectors of smallest ``vec_id`` (fewer if
    there are fewer) and is trained for ``rounds``.  An entry without parts stays as it is.  Only
    the codebooks and their sums reach the driver, and their size does not depend on the number
    of vectors.  Other columns of ``df`` are ignored, whatever their names; repeated rows keep
    their own codes; an empty table gives empty codebooks.  Vectors must have one length that
    is a multiple of ``parts``; others are an error.
    """
    work = WorkTables(df.sparkSession, "vector-codes")
    none = F.array_repeat(F.lit(-1), parts)
    state = whole_vectors(df, vec_id, vector, label, scale).select(
        "*", none.alias("entries"), none.cast("array<bigint>").alias("distances")
    )
    state = work.keep(state, "vectors")
    lengths = state.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if lengths[0] is None:
        return state, Codebooks(np.zeros((parts, 0, 0), np.int64), np.zeros((parts, 0), bool))
    if lengths[0] != lengths[1] or lengths[0] % parts:
        raise ValueError(f"vectors have {lengths[0]} to {lengths[1]} components; need one multiple of {parts}")
    first = np.array([r["vector"] for r in state.orderBy("vec_id", "vector").select("vector").limit(size).collect()])
    entries = first.reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    books = Codebooks(entries, np.ones(entries.shape[:2], bool))
    for number in range(rounds + 1):
        previous, state = state, work.keep(_assign(state, books), f"round-{number}")
        work.drop(previous)
        if number < rounds:
            entries = books.entries.copy()
            for part, entry, n, *sums in _sums(state, books).collect():
                entries[part, entry] = np.array(sums) // n
            books = Codebooks(entries, (entries != books.entries).any(axis=2))
    return state, books


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all embeddings.

    ``code`` holds two hex digits per part, ``error`` the squared distance to the coded vector,
    ``label_error`` its sum over the vectors with the same label, and ``codebooks_sha256``
    names the codebooks that decode them.
    """
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codes, books = train_codes(vectors)
    error = F.aggregate("distances", F.lit(0).cast("bigint"), lambda a, b: a + b)
    code = F.array_join(F.transform("entries", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))), "")
    rows = codes.select("vec_id", code.alias("code"), error.alias("error"), "label")
    labels = WorkTables(spark, "label-errors").keep(
        rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "labels"
    )
    side = F.broadcast(labels) if labels.count() <= MAX_BROADCAST_LABELS else labels
    return rows.join(side, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
