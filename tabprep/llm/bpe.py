"""Byte-level BPE encoding and decoding with a priority queue of merges.

The symbols of a piece of text form a doubly linked list.  The queue holds its adjacent
pairs by merge rank; entries whose symbols have changed since are skipped when they come
up.  Decoding concatenates the bytes of the vocabulary entries.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Callable

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BLANK_BEFORE_SPACE = re.compile(r"\s ")
ROUND_TRIP = "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Bounded(dict):
    """Remembers a function's results.  It is emptied at ``limit`` entries, so memory stays
    bounded; common arguments are soon back."""

    def __init__(self, function: Callable[[str], object], limit: int = 200_000):
        self.function, self.limit = function, limit

    def __missing__(self, key: str) -> object:
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value


class BytePairEncoder:
    """Encodes texts with a vocabulary file of the tokenizers library (byte-level BPE).

    Special tokens written out in a text become their own ids, as in that library.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
        letters = byte_letters()
        values = {letter: b for b, letter in letters.items()}
        self.byte_ids = [vocabulary[letters[b]] for b in range(256)]
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
        self.ranks = {(vocabulary[left], vocabulary[right]): rank for rank, (left, right) in enumerate(pairs)}
        self.merged = [vocabulary[left + right] for left, right in pairs]
        self.bytes_of = {i: bytes(map(values.get, token)) for token, i in vocabulary.items() if set(token) <= values.keys()}
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.pieces = Bounded(lambda piece: self.merge(piece.encode()))
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece.

        A queue entry has a pair's rank above the position of its left symbol.  ``current``
        has the rank of the pair that now starts at each position, so an entry that differs
        from it is stale.
        """
        ids = [self.byte_ids[b] for b in piece]
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        rank_of, merged, push, pop = self.ranks.get, self.merged, heapq.heappush, heapq.heappop
        current = [*map(rank_of, zip(ids, ids[1:])), None]
        shift = end.bit_length()
        mask = (1 << shift) - 1
        queue = [rank << shift | at for at, rank in enumerate(current) if rank is not None]
        heapq.heapify(queue)
        while queue:
            entry = pop(queue)
            at = entry & mask
            rank = entry >> shift
            if current[at] != rank:
                continue
            token = ids[at] = merged[rank]
            other = after[at]
            current[other] = rank = None
            nearest = after[at] = after[other]
            if nearest < end:
                before[nearest] = at
                if (rank := rank_of((token, ids[nearest]))) is not None:
                    push(queue, rank << shift | at)
            current[at] = rank
            if (previous := before[at]) >= 0:
                rank = current[previous] = rank_of((ids[previous], token))
                if rank is not None:
                    push(queue, rank << shift | previous)
        tokens, at = [], 0
        while at < end:
            tokens.append(ids[at])
            at = after[at]
        return tokens

    def encode(self, text: str) -> list[int]:
        ids = []
        for part in self.special_pattern.split(text) if any(token in text for token in self.special) else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for piece in PIECES.findall(part):
                    ids += self.pieces[piece]
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


class RoundTrip:
    """Digests of a text's token ids and of the text decoded from them.

    Pieces never reach across a space that follows a visible character, so such texts are
    encoded word by word.
    """

    def __init__(self, path: str):
        self.encoder = BytePairEncoder(path)
        self.spaced = Bounded(self.spaced_word, 700_000)

    def entry(self, ids: list[int]) -> tuple[str, bytes]:
        """The ids as written and their bytes."""
        return ",".join(map(str, ids)), b"".join(map(self.encoder.bytes_of.__getitem__, ids))

    def parts(self, text: str) -> tuple[str, bytes]:
        return self.entry(self.encoder.encode(text))

    def spaced_word(self, word: str) -> tuple[str, bytes]:
        """The entry of a word after a space.  Most are letters, with or without a mark at the end."""
        if word.isalpha():
            return self.entry(self.encoder.merge(b" " + word.encode()))
        if word[:-1].isalpha() and word[-1] in ".,;:!?|#*$%&":
            (ids, data), (last, end) = self.spaced[word[:-1]], self.entry(self.encoder.pieces[word[-1]])
            return f"{ids},{last}", data + end
        return self.parts(" " + word)

    def __call__(self, text: str) -> tuple[int, str, str]:
        if text.startswith(" ") or BLANK_BEFORE_SPACE.search(text):
            parts = [self.parts(text)]
        else:
            first, *rest = text.split(" ")
            parts = [self.parts(first), *map(self.spaced.__getitem__, rest)]
        ids, decoded = zip(*parts)
        content = b"".join(decoded).decode("utf-8", "replace").encode()
        written = ",".join(filter(None, ids)).encode()
        n_tokens = written.count(b",") + 1 if written else 0
        return n_tokens, hashlib.sha256(written).hexdigest(), hashlib.sha256(content).hexdigest()


def encode_round_trip(texts: DataFrame, vocabulary: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """Encode each text, decode the ids again, and add the count and both digests.

    The struct ``into`` has ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the decoded text in UTF-8).  Null and empty texts
    have no tokens and the digests of nothing.  ``vocabulary`` is a file that every
    executor can open.  An existing column named as ``into`` is replaced.
    """
    loaded: list[RoundTrip] = []

    @F.arrow_udf(ROUND_TRIP)
    def digests(column: pa.Array) -> pa.Array:
        if not loaded:
            loaded.append(RoundTrip(vocabulary))
        rows = [loaded[0](x.as_py() or "") for x in column]
        fields = list(zip(*rows)) or [(), (), ()]
        kinds = [("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
        return pa.StructArray.from_arrays([pa.array(v, k) for v, (_, k) in zip(fields, kinds)], [n for n, _ in kinds])

    return texts.withColumn(into, digests.asNondeterministic()(F.col(text)))


def token_digests_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document under the 50k byte-level vocabulary in
    ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR)."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_round_trip(documents, vocabulary).select("doc_id", "tokens.*")
