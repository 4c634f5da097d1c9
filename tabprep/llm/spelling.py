"""Spelling variants: words one edit apart, grouped under their commonest form.

Words one edit apart have nearly the same letters: as sets of (letter, occurrence) they differ
in two members at most.  The letters are dealt into four parts, so two of the parts are equal
in both words, and one half of the word is too.  Each word therefore enters a join under every
pair of parts with either half, and the few words that share such a signature are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from zlib import crc32

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.tables import WorkTables

# Runs of A-Z, a-z and U+00C0 to U+00FF, in lower-cased UTF-8.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
PARTS = 4
_FLUSH = 300_000


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) over all texts: maximal runs of Latin letters, with only A to Z lower-cased.

    Shorter and rarer words are left out.  A NULL text has no words.  Each task adds up its own
    counts before the shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            kept = [(w, n) for w, n in found.items() if len(w) >= min_length]
            found.clear()
            words = pa.array([w for w, _ in kept], pa.binary()).cast(pa.string())
            return pa.record_batch([words, pa.array([n for _, n in kept], pa.int64())], names=["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                found.update(LETTERS.findall((value.as_py() or "").encode().lower()))
                if len(found) > _FLUSH:
                    yield flush()
        yield flush()

    partial = docs.select(text).mapInArrow(count, "word string, n bigint").where(F.length("word") >= min_length)
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _letter_parts(word: str) -> list[str]:
    """The word's letters, sorted and dealt into parts by letter and occurrence."""
    parts, previous, occurrence = [""] * PARTS, "", 0
    for letter in sorted(word):
        occurrence = occurrence + 1 if letter == previous else 0
        previous = letter
        parts[(ord(letter) * 5 // 2 + occurrence) % PARTS] += letter
    return parts


def signatures(word: str) -> Iterator[tuple[int, bool, bool]]:
    """(signature, left, right): two words one edit apart share one, left in the one and right in the other.

    Words of equal length differ in two members, which spoil two of the four parts.  A longer
    word has one more, so one of two pairs of parts stays whole.
    """
    parts, size = _letter_parts(word), len(word)
    equal = [(size, pair, True, True) for pair in combinations(range(PARTS), 2)]
    shorter = [(size, pair, True, False) for pair in ((0, 1), (2, 3))]
    longer = [(size - 1, pair, False, True) for pair in ((0, 1), (2, 3))]
    for length, (i, j), left, right in equal + shorter + longer:
        half = length // 2
        for end, same in enumerate((word[:half], word[size - length + half :])):
            key = f"{left and right} {i}{j}{end} {parts[i]} {parts[j]} {same}"
            yield length << 32 | crc32(key.encode()), left, right


def near_words(words: DataFrame, work: WorkTables) -> DataFrame:
    """(word, n, near, near_n) for all pairs, both ways, that differ by exactly one letter
    inserted, deleted or replaced.  ``words`` holds distinct words with their counts."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = [], []
            for row, word in enumerate(batch["word"].to_pylist()):
                for entry in signatures(word):
                    at.append(row)
                    found.append(entry)
            columns = [pc.take(batch[c], pa.array(at, pa.int32())) for c in ("word", "n")]
            types = (pa.int64(), pa.bool_(), pa.bool_())
            columns += [pa.array(c, t) for c, t in zip(zip(*found) if found else ([], [], []), types)]
            yield pa.record_batch(columns, names=["word", "n", "signature", "left", "right"])

    signed = words.select("word", "n").mapInArrow(
        sign, "word string, n bigint, signature bigint, `left` boolean, `right` boolean"
    )
    signed = work.keep(signed, "signatures")
    one = signed.where("left").select("signature", "word", "n")
    two = signed.where("right").select("signature", F.col("word").alias("near"), F.col("n").alias("near_n"))
    ordered = (F.length("word") < F.length("near")) | (F.col("word") < F.col("near"))
    pairs = one.join(two, "signature").where(ordered & (F.levenshtein("word", "near", 1) == 1))
    pairs = work.keep(pairs.select("word", "n", "near", "near_n").distinct(), "pairs")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """(word, n, form, root, n_near, form_n) for every row of ``words`` (word, n).

    A word's form is its near word with the largest count, of several the first in code-point
    order, if that is at least ``ratio`` times the word's own; else NULL.  ``root`` is where
    forms lead in the end, the word itself without any.  Counts grow by ``ratio`` at each step,
    so forms never lead in a circle.  Words must be distinct; an empty table gives an empty one.
    """
    work = WorkTables(words.sparkSession, "spelling")
    words = work.keep(words.select("word", "n"), "words")
    best = near_words(words, work).groupBy(F.col("word").alias("_word")).agg(
        F.count("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    top = -F.col("best.rank")
    has_form = top >= ratio * F.col("n")
    rows = words.join(best, F.col("word") == F.col("_word"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, top).alias("form_n"),
    )
    rows = work.keep(rows, "forms")
    roots = work.keep(rows.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        # Every step doubles the distance that a root has moved along the forms.
        onward = roots.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        found = roots.join(onward, F.col("root") == F.col("_word"), "left")
        previous, roots = roots, work.keep(
            found.select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("went_on")), "roots"
        )
        work.drop(previous)
        if not roots.where("went_on").limit(1).count():
            break
    return rows.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
