"""Near duplicates by SimHash fingerprints and BK-trees.

Two fingerprints that differ in at most three bits agree in three of six bit blocks.
Fingerprints are therefore dealt into shards by each choice of three blocks, and every
shard has a BK-tree: a node's children are keyed by their Hamming distance to it, and a
search follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.components import connected_components
from tabprep.llm.tables import WorkTables

HASHES_AT_ONCE = 1 << 15


def shingle_hashes(text: str | None, shingle: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of ``shingle`` words in lower case, or of all words if
    there are fewer."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends)]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, ends[min(shingle, len(words)) - 1 :])
    return np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """The bits that more than half of the hashes have; 0 for none."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at : at + HASHES_AT_ONCE].astype(">u8")
        counts += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def with_fingerprint(texts: DataFrame, text: str = "text", shingle: int = 3, into: str = "fingerprint") -> DataFrame:
    """Add the 64-bit SimHash of each text's word shingles (0 for a null or empty text)."""

    @F.arrow_udf("bigint")
    def fingerprints(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint(shingle_hashes(x.as_py(), shingle)) for x in column], pa.int64())

    return texts.withColumn(into, fingerprints.asNondeterministic()(F.col(text)))


class HammingTree:
    """A BK-tree over 64-bit integers that also keeps track of which values are linked."""

    def __init__(self):
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []
        self.parents: list[int] = []

    def within(self, value: int, radius: int) -> list[int]:
        """Indexes of the values that differ from ``value`` in at most ``radius`` bits."""
        found, waiting = [], [0] if self.values else []
        while waiting:
            node = waiting.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            for edge, child in self.children[node].items():
                if abs(edge - distance) <= radius:
                    waiting.append(child)
        return found

    def group(self, node: int) -> int:
        while (parent := self.parents[node]) != node:
            self.parents[node] = self.parents[parent]
            node = parent
        return node

    def link(self, value: int, radius: int) -> list[int]:
        """One value within ``radius`` of each linked group that has one; the groups become one."""
        groups = {self.group(node): node for node in self.within(value, radius)}
        for group in groups:
            self.parents[group] = min(groups)
        return [self.values[node] for node in groups.values()]

    def add(self, value: int) -> None:
        node, new = 0, len(self.values)
        while new:
            node_children = self.children[node]
            edge = (self.values[node] ^ value).bit_count()
            if edge not in node_children:
                node_children[edge] = new
                break
            node = node_children[edge]
        self.values.append(value)
        self.children.append({})
        self.parents.append(new)


def _shard_links(radius: int):
    """Links within shards whose rows arrive together, those that form the tree first."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree = None, HammingTree()
        for batch in batches:
            left, right = [], []
            values = batch.column("fingerprint").to_numpy().view(np.uint64).tolist()
            columns = [batch.column(name).to_pylist() for name in ("choice", "block", "shard", "in_tree")]
            for value, choice, block, part, in_tree in zip(values, *columns):
                if shard != (choice, block, part):
                    shard, tree = (choice, block, part), HammingTree()
                if in_tree:
                    tree.add(value)
                near = tree.link(value, radius)
                left += [value] * len(near)
                right += near
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(side, np.uint64).view(np.int64)) for side in (left, right)], ["u", "v"]
            )

    return search


def fingerprint_links(fingerprints: DataFrame, radius: int = 3, blocks: int = 6, tree_size: int = 20_000) -> DataFrame:
    """Pairs (u, v) of distinct ``fingerprint`` values that connect all those within ``radius``."""
    agree = blocks - radius
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << bounds[i + 1]) - (1 << bounds[i])) for i in chosen) for chosen in combinations(range(blocks), agree)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("block")) for i, mask in enumerate(signed)))
    rows = fingerprints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    shards = rows.groupBy("choice", "block").count().filter("count > 1")
    dealt = (
        rows.join(shards, ["choice", "block"])
        .withColumn("parts", F.ceil(F.col("count") / tree_size))
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("parts")))
        .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
        .select("fingerprint", "choice", "block", "shard", (F.col("shard") == F.col("own")).alias("in_tree"))
    )
    together = dealt.repartition("choice", "block", "shard").sortWithinPartitions("choice", "block", "shard", F.desc("in_tree"))
    return together.mapInArrow(_shard_links(radius), "u bigint, v bigint").filter("u != v").distinct()


def near_groups(texts: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per text: ``doc_id``, ``fingerprint`` (bigint) and ``component_id``.

    Texts whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Null and empty texts
    have fingerprint 0 and are linked like others.  Repeated rows get equal results each.
    """
    work = WorkTables(texts.sparkSession, "simhash")
    thin = texts.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    marked = work.keep(with_fingerprint(thin, shingle=shingle).drop("text"), "fingerprints")
    links = fingerprint_links(marked.select("fingerprint").distinct(), radius)
    groups = connected_components(links, work).withColumnsRenamed({"node": "fingerprint", "root": "linked"})
    named = marked.join(groups, "fingerprint", "left").withColumn("linked", F.coalesce("linked", "fingerprint"))
    smallest = named.groupBy("linked").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "linked").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(texts: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3, radius: int = 3) -> DataFrame:
    """The texts without near duplicates: of each linked group the smallest ``doc_id`` stays.

    Rows that share a ``doc_id`` go or stay together.
    """
    groups = near_groups(texts, text, doc_id, shingle, radius)
    dropped = groups.filter("doc_id > component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return texts.join(dropped, doc_id, "left_anti")


def near_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
