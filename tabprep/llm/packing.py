"""Packs tokenised documents into sequences by bounded-space best-fit.

A fixed number of sequences is open at a time.  A piece goes to the open sequence with the
least free space that still holds it.  If none does and no more may be opened, the fullest
one closes.  Open sequences are found through a bitset keyed by free space.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabprep.llm.bpe import Bounded, byte_letters
from tabprep.llm.tables import WorkTables

WORD_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
UNUSUAL = re.compile("[^\x00-\x1b -ſ]")
LETTERS = byte_letters()
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"


class WordTokens:
    """Token ids as little-endian unsigned 32-bit integers, with a vocabulary whose pieces
    never reach across white space and whose letters count in lower case.

    Each word is looked up or encoded on its own.  A text with special tokens, letters
    beyond Latin or separator characters goes through the tokenizer as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.pieces = Bounded(self.piece, 200_000)
        self.words = Bounded(self.word, 300_000)

    def forget(self) -> None:
        """Empty the caches."""
        self.pieces.clear()
        self.words.clear()
        pa.default_memory_pool().release_unused()

    def piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else piece.encode().decode("latin-1")
        return array("I", [token.id for token in self.model.tokenize(letters.translate(LETTERS))]).tobytes()

    def word(self, word: str) -> bytes:
        word = word.lower()
        if word.isalpha():
            return self.pieces[word]
        if word[:-1].isalpha() and not word[-1].isalnum():
            return self.pieces[word[:-1]] + self.pieces[word[-1]]
        return b"".join(map(self.pieces.__getitem__, WORD_PIECES.findall(word)))

    def __call__(self, text: str) -> bytes:
        if UNUSUAL.search(text) or any(token in text for token in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.words.__getitem__, text.split()))


def token_pieces(texts: DataFrame, vocabulary: str, length: int = 4096, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """Each text (``doc_id``, ``text``) as token ids followed by ``end_id``, cut into pieces
    of at most ``length``.  A null text counts as empty and is one piece with only ``end_id``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(vocabulary)
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokens(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            )
        # The worker process goes on to other stages, which need the memory.
        tokens.forget()

    return texts.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(cut, PIECE_SCHEMA)


class BestFit:
    """Open sequences by free space.  ``place`` returns a piece's sequence and offset."""

    def __init__(self, size: int, open_limit: int):
        self.size, self.open_limit = size, open_limit
        self.spaces = 0
        self.open: dict[int, list[int]] = {}
        self.count = self.opened = 0

    def _take(self, least: int) -> tuple[int, int] | None:
        """The fullest open sequence with at least ``least`` free, removed, and its free space."""
        if not (found := self.spaces >> least):
            return None
        free = least + (found & -found).bit_length() - 1
        sequence = self.open[free].pop()
        if not self.open[free]:
            del self.open[free]
            self.spaces ^= 1 << free
        self.count -= 1
        return sequence, free

    def place(self, length: int) -> tuple[int, int]:
        found = self._take(length)
        if not found:
            if self.count == self.open_limit:
                self._take(0)
            found = self.opened, self.size
            self.opened += 1
        sequence, free = found
        if left := free - length:
            self.open.setdefault(left, []).append(sequence)
            self.spaces |= 1 << left
            self.count += 1
        return sequence, self.size - free


def _pack(size: int, open_limit: int):
    """Packs the batches of one partition.  ``group`` numbers its sequences; ``left_open``
    has the tokens of a sequence that is still open at the end, on its first piece's row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = BestFit(size, open_limit)
        for batch in batches:
            placed = [fit.place(n) for n in batch.column("length").to_pylist()]
            table = np.array(placed, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(table[:, 0]), pa.array(table[:, 1])], [*batch.schema.names, "bin", "offset"]
            )

    return pack


def pack_pieces(pieces: DataFrame, size: int = 4096, open_limit: int = 1024, round_rows: int = 1_000_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``size``.

    Rows are packed partition by partition.  The sequences that a partition leaves partly
    filled are then packed as pieces themselves, in rounds of ``round_rows``, so that many
    small partitions cost few sequences.  Offsets in a sequence are gapless from 0.
    Sequence numbers have gaps.  No rows in, no rows out.
    """
    work = WorkTables(pieces.sparkSession, "packing")
    columns = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset", "part", "bin")]
    rows = pieces.select(*columns).withColumn("part", F.spark_partition_id())
    schema = rows.withColumn("bin", F.lit(0).cast("bigint")).withColumn("offset", F.lit(0).cast("bigint")).schema
    packed = work.keep(rows.mapInArrow(_pack(size, open_limit), schema), "packed")
    fills = packed.groupBy("part", "bin").agg(F.sum("length").alias("length"))
    partly = work.keep(fills.filter(F.col("length") < size), "partly")
    parts = max(1, -(-partly.count() // round_rows))
    again = partly.repartition(parts, F.xxhash64("part", "bin")).sortWithinPartitions(F.desc("length"), "part", "bin")
    again = again.withColumnRenamed("bin", "old").withColumn("group", F.spark_partition_id())
    schema = again.withColumn("bin", F.lit(0).cast("bigint")).withColumn("offset", F.lit(0).cast("bigint")).schema
    merged = work.keep(again.mapInArrow(_pack(size, 1 << 30), schema), "merged")
    target = merged.select("part", F.col("old").alias("bin"), F.col("offset").alias("base"), "group", F.col("bin").alias("joined"))
    place = F.when(F.col("joined").isNull(), F.shiftleft(F.col("part").cast("bigint"), 36) + F.col("bin")).otherwise(
        -1 - F.shiftleft(F.col("group").cast("bigint"), 36) - F.col("joined")
    )
    return (
        packed.join(target, ["part", "bin"], "left")
        .withColumn("sequence_id", place)
        .withColumn("offset", F.col("offset") + F.coalesce("base", F.lit(0)))
        .drop("part", "bin", "base", "group", "joined")
    )


def pack_texts(texts: DataFrame, vocabulary: str, size: int = 4096, with_ids: bool = True) -> DataFrame:
    """Tokenise texts (``doc_id``, ``text``) and pack them into sequences of ``size`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, the token
    ``ids`` themselves (null without ``with_ids``), ``offset`` and ``sequence_id``.  Only
    texts longer than a sequence are cut.  Repeated rows are packed each.
    """
    return pack_pieces(token_pieces(texts, vocabulary, size, with_ids=with_ids), size)


def pack_documents_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens, with the 49k word
    vocabulary in ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR)."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_texts(documents, vocabulary, with_ids=False).drop("ids")
