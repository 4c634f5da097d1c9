"""Balanced shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns several points of a ring.  A document goes to the first point clockwise
of its own place.  A full shard passes documents on to the next point whose shard has room.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELLS = 1 << 16


def ring_points(shards: int, points: int) -> list[tuple[int, int]]:
    """Sorted (cell, shard) of each shard's virtual nodes.  A shard's nodes do not depend
    on how many other shards there are."""
    place = lambda shard, i: int.from_bytes(hashlib.sha256(f"{shard}/{i}".encode()).digest()[:8]) % CELLS
    return sorted((place(shard, i), shard) for shard in range(shards) for i in range(points))


def fill_ring(counts: dict[int, int], shards: int, points: int, slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Where the documents of each ring cell go.

    ``counts``: documents per cell.  Returns (cell, from_rank, to_rank, shard, first_slot):
    of a cell's documents, those ranked from ``from_rank`` up to ``to_rank`` go to
    ``shard`` and take its slots from ``first_slot`` on.  With no ``slack`` the shards'
    capacities add up to the number of documents and differ by one at most.
    """
    total = sum(counts.values())
    room = [int((total // shards + (shard < total % shards)) * (1 + slack)) for shard in range(shards)]
    used = [0] * shards
    ring = ring_points(shards, points)
    plan = []
    at = 0
    for cell in sorted(counts):
        while at < len(ring) and ring[at][0] < cell:
            at += 1
        done, step = 0, at
        while done < counts[cell]:
            shard = ring[step % len(ring)][1]
            if take := min(counts[cell] - done, room[shard] - used[shard]):
                plan.append((cell, done, done + take, shard, used[shard]))
                used[shard] += take
                done += take
            step += 1
    return plan


def assign_shards(rows: DataFrame, shards: int = 8, key: str = "doc_id", points: int = 128, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    With no ``slack`` the shards' row counts differ by one at most; with ``slack`` 0.1 a
    shard may take a tenth more than its share, and fewer rows move when shards are added.
    The rows are counted on a grid of 65,536 ring cells.  Only these counts reach the
    Spark driver, and the plan sent back has one row per cell plus one for each time that
    a shard fills up within a cell.  Rows with equal or null keys share a cell and are
    placed one after another.  No rows in, no rows out.
    """
    spark = rows.sparkSession
    placed = rows.withColumn("_place", F.xxhash64(key)).withColumn("_cell", F.expr(f"cast(pmod(_place, {CELLS}) as int)"))
    counts = {r[0]: r[1] for r in placed.groupBy("_cell").count().collect()}
    plan = spark.createDataFrame(
        fill_ring(counts, shards, points, slack), "_cell int, _from bigint, _to bigint, shard int, _slot bigint"
    )
    ranked = placed.selectExpr("*", f"row_number() over (partition by _cell order by _place, `{key}`) - 1 as _rank")
    found = ranked.drop("shard", "slot").join(F.broadcast(plan), "_cell").filter("_rank >= _from and _rank < _to")
    return found.withColumn("slot", F.expr("_slot + _rank - _from")).drop("_place", "_cell", "_rank", "_from", "_to", "_slot")


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, shards differing by one row at most."""
    sizes = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        F.expr("cast(coalesce(octet_length(text), 0) + 1 as bigint)").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(sizes).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
