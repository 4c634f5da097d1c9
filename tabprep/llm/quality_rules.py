"""Quality rules on repetition, from a suffix array over each text's words.

Neighbours in the suffix array share the longest prefixes, so the longest repeat that
starts at a word is the larger of its two longest-common-prefix values: the deepest
prefix interval holding that suffix.  The union of those spans is the part of the text
that some repeated passage covers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.words import Words, slices, words_of

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
MEASURES = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,longest_repeat:bigint>"
)


def repeat_lengths(words: Words) -> np.ndarray:
    """For each word, how many words the longest passage starting there has that occurs
    at least twice in its text (0: none).

    The suffix array is built by prefix doubling for all texts of the run at once.  Each
    round sorts only the suffixes that still share a prefix with another one.  The ranks
    of every round are kept, and longest common prefixes are read off them in descending
    powers of two.
    """
    n = len(words.starts)
    if n == 0:
        return np.zeros(0, np.int64)
    _, ids = np.unique(words.hashes(), return_inverse=True)
    keys = words.rows * np.int64(n) + ids
    order = np.argsort(keys, kind="stable")
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = _group_starts(keys[order])
    suffixes = order.copy()
    ends = words.first[1:][words.rows]
    levels = [rank.copy()]
    active = _unsettled(suffixes, rank)
    step = 1
    while len(active):
        later = np.minimum(active + step, n)
        second = np.where(active + step < ends[active], rank[later], -1) + 1
        order = np.lexsort((second, rank[active]))
        active, second = active[order], second[order]
        old = rank[active]
        places = old + np.arange(len(old)) - _group_starts(old)
        changed = np.ones(len(old), bool)
        changed[1:] = (old[1:] != old[:-1]) | (second[1:] != second[:-1])
        suffixes[places] = active
        rank[active] = places[np.maximum.accumulate(np.where(changed, np.arange(len(old)), 0))]
        levels.append(rank.copy())
        active = _unsettled(active, rank)
        step *= 2
    left, right = suffixes[:-1], suffixes[1:]
    close = np.flatnonzero(levels[0][left] == levels[0][right])
    left, right = left[close], right[close]
    shared = np.zeros(len(close), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        at = levels[level]
        shared += (at[np.minimum(left + shared, n)] == at[np.minimum(right + shared, n)]) * (1 << level)
    longest = np.zeros(n, np.int64)
    longest[left] = shared
    np.maximum.at(longest, right, shared)
    return longest


def _group_starts(values: np.ndarray) -> np.ndarray:
    """For sorted values, the index at which each one's run of equal values starts."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))


def _unsettled(suffixes: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Of suffixes in rank order, those that share their rank with a neighbour."""
    at = rank[suffixes]
    same = np.zeros(len(at) + 1, bool)
    same[1:-1] = at[1:] == at[:-1]
    return suffixes[same[1:] | same[:-1]]


def covered_words(longest: np.ndarray, min_repeat: int) -> np.ndarray:
    """Whether each word lies in a repeated passage of at least ``min_repeat`` words."""
    marks = np.zeros(len(longest) + 1, np.int64)
    starts = np.flatnonzero(longest >= min_repeat)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + longest[starts], -1)
    return np.cumsum(marks[:-1]) > 0


def _line_and_symbol_counts(text: str | None) -> tuple[int, int, int]:
    if not text:
        return 0, 0, 0
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    chars = len(text) - sum(map(text.count, BLANKS))
    return chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines))


def measure_repetition(texts: DataFrame, text: str = "text", min_repeat: int = 5, into: str = "measures") -> DataFrame:
    """Add a struct of size, symbol, line and repetition counts of each text.

    ``n_repeat_words`` counts the words inside passages of at least ``min_repeat`` words
    that occur twice or more in the text, the first occurrence included, and
    ``longest_repeat`` is the length of the longest such passage in words (0: none).  A null
    or empty text has zeros everywhere.  Repeated rows get the same result each, and an
    existing column named as ``into`` is replaced.
    """

    @F.arrow_udf(MEASURES)
    def measures(column: pa.Array) -> pa.Array:
        parts = []
        for low, high in slices(column):
            part = column.slice(low, high - low)
            words = words_of(part)
            longest = repeat_lengths(words)
            longest = np.where(longest >= min_repeat, longest, 0)
            covered = covered_words(longest, min_repeat)
            top = np.zeros(high - low, np.int64)
            np.maximum.at(top, words.rows, longest)
            counts = np.array([_line_and_symbol_counts(x.as_py()) for x in part], np.int64)
            repeated = np.bincount(words.rows[covered], minlength=high - low)
            parts.append(np.column_stack([np.diff(words.first), counts, repeated, top]))
        table = np.concatenate(parts) if parts else np.zeros((0, 6), np.int64)
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]
        return pa.StructArray.from_arrays([pa.array(table[:, i], pa.int64()) for i in range(6)], names)

    return texts.withColumn(into, measures.asNondeterministic()(F.col(text)))


def judge_repetition(
    texts: DataFrame,
    text: str = "text",
    min_words: int = 10,
    max_covered: float = 0.2,
    max_longest: int = 100,
    into: str = "measures",
) -> DataFrame:
    """Add the repetition counts and a verdict to each text.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_covered`` of the
    words inside repeated passages.  ``kept``: the text passes that and its longest
    repeated passage has at most ``max_longest`` words.  A null or empty text fails.
    """
    measured = measure_repetition(texts, text, into=into)
    words, repeated = F.col(f"{into}.n_words"), F.col(f"{into}.n_repeat_words")
    failed = (words < min_words) | (repeated > max_covered * words)
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col(f"{into}.longest_repeat") <= max_longest)
    )


def keep_clean(texts: DataFrame, text: str = "text") -> DataFrame:
    """Only the texts that the repetition rules keep, with their own columns."""
    columns = texts.columns
    wrapped = texts.select(F.struct(*columns).alias("row"), F.col(text).alias("text"))
    return judge_repetition(wrapped).filter("kept").select("row.*")


def repetition_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and verdict of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge_repetition(documents).select("doc_id", "measures.*", "base_failed", "kept")
