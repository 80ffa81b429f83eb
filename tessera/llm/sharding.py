"""Deal rows to shards by a consistent-hash ring on which no shard takes more than its share.

Every shard owns many points (virtual nodes) of a ring.  A row belongs to the
shard of the next point clockwise from its own hash.  Where a shard would
exceed its share, the rows beyond it go on clockwise to the next shard with
room.  All other rows stay where the plain ring puts them, so a changed table
or shard count moves few rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import read_table

#: Arcs into which the ring is divided; rows are counted per arc.
ARCS = 8192
#: Points each shard owns.
VIRTUAL_NODES = 128


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES, arcs: int = ARCS) -> list[int]:
    """The shard that owns each arc: the one whose point comes next clockwise."""
    points: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.md5(f"{shard}:{node}".encode()).digest()
            points.setdefault(int.from_bytes(digest[:8], "big") % arcs, shard)
    owners, owner = [0] * arcs, points[min(points)]
    for arc in range(arcs - 1, -1, -1):
        owner = points.get(arc, owner)
        owners[arc] = owner
    return owners


def deal_arcs(counts: dict[int, int], shards: int, owners: list[int]) -> list[tuple[int, int, int, int]]:
    """Where the rows of each arc go: (arc, first rank, shard, first slot), by arc and rank.

    Shares are whole numbers that differ by at most one and add up to all rows.
    First every shard takes rows of its own arcs up to its share; what is left
    of an arc then goes clockwise, passing only shards that are full.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    share, parts, rest = list(room), [], []
    for arc in sorted(counts):
        shard = owners[arc]
        taken = min(counts[arc], room[shard])
        if taken:
            parts.append((arc, 0, shard, share[shard] - room[shard]))
            room[shard] -= taken
        if taken < counts[arc]:
            rest.append((arc, taken))
    for arc, rank in rest:
        at = arc
        while rank < counts[arc]:
            at = (at + 1) % len(owners)
            shard = owners[at]
            taken = min(counts[arc] - rank, room[shard])
            if taken:
                parts.append((arc, rank, shard, share[shard] - room[shard]))
                room[shard] -= taken
                rank += taken
    return sorted(parts)


def assign_shards(rows: DataFrame, keys: list[str | Column], shards: int, arcs: int = ARCS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    ``keys`` place a row on the ring and should tell rows apart; rows with equal
    keys follow one another.  Shards differ by at most one row.  Null keys are
    allowed; an empty table gives no rows.  Columns named shard or slot are
    replaced.  Only the number of rows per arc comes to Spark's driver.
    """
    spark = rows.sparkSession
    keyed = rows.drop("shard", "slot").select(
        F.struct("*").alias("row"), F.struct(*keys).alias("key"), F.xxhash64(*keys).alias("position")
    )
    placed = keyed.withColumn("arc", F.pmod("position", F.lit(arcs)).cast("int"))
    counts = {r["arc"]: r["count"] for r in placed.groupBy("arc").count().collect()}
    parts: dict[int, list[tuple[int, int, int]]] = {}
    for arc, rank, shard, slot in deal_arcs(counts, shards, ring(shards, arcs=arcs)) if counts else []:
        parts.setdefault(arc, []).append((rank, shard, slot))
    plan = spark.createDataFrame(
        list(parts.items()), "arc int, parts array<struct<rank: long, shard: int, slot: long>>"
    )
    nth = F.row_number().over(Window.partitionBy("arc").orderBy("position", "key")) - 1
    part = F.element_at(F.filter("parts", lambda p: p["rank"] <= F.col("nth")), -1)
    return (
        placed.withColumn("nth", nth)
        .join(F.broadcast(plan), "arc")  # at most one row per arc
        .withColumn("part", part)
        .select(
            "row.*",
            F.col("part.shard").alias("shard"),
            (F.col("part.slot") + F.col("nth") - F.col("part.rank")).alias("slot"),
        )
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all of ``documents`` to eight shards whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(docs, ["doc_id", "text_crc32", "size"], 8).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )
