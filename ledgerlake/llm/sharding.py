"""Deal documents to shards on a consistent-hash ring with bounded loads.

Each shard owns many points (virtual nodes) on a ring of hashes; a document
belongs to the next point clockwise.  A shard takes documents until it is full;
what does not fit continues clockwise to the next point whose shard has room.
With capacities that add up to the number of documents every shard ends full,
so the counts differ by one at most, while most documents stay where the plain
ring puts them.

The overflow is worked out on counts: one number per arc of the ring, which
``shards * points`` bounds whatever the size of the table.  The plan that comes
back says which ranks of each arc go to which shard, and documents meet it in a
join on the arc.  Long arcs are ranked in slices of the hash order.

Defined results: NULL texts have no bytes; a NULL doc_id is a key like others;
repeated rows are dealt one by one; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import documents, hash_slice
from ledgerlake.session import cut_lineage

SHARDS = 16
POINTS = 64
ROWS_PER_SLICE = 20_000


def ring(spark: SparkSession, shards: int, points: int) -> list[tuple[int, int]]:
    """(hash, shard) of every virtual node, in ring order."""
    nodes = (spark.range(shards * points)
                  .select(F.xxhash64(F.lit("node"), F.col("id")).alias("at"),
                          (F.col("id") % shards).cast("int").alias("shard")))
    return sorted((r["at"], r["shard"]) for r in nodes.collect())


def settle(nodes: list[tuple[int, int]], load: dict[int, int], capacity: list[int]) -> list[tuple]:
    """Deal the counts of the arcs: (arc, first rank, end rank, shard, first slot).

    In each turn every arc offers what it has left to the node one further on,
    so documents that are near a node come before those that travelled.
    """
    room, filled, parts = list(capacity), [0] * len(capacity), []
    waiting = {arc: (0, n) for arc, n in load.items() if n}
    for step in range(len(nodes)):
        for arc in sorted(waiting):
            shard = nodes[(arc + step) % len(nodes)][1]
            start, end = waiting[arc]
            take = min(room[shard], end - start)
            if take:
                parts.append((arc, start, start + take, shard, filled[shard]))
                room[shard] -= take
                filled[shard] += take
                waiting[arc] = (start + take, end)
        waiting = {arc: r for arc, r in waiting.items() if r[0] < r[1]}
        if not waiting:
            break
    return parts


def assign(docs: DataFrame, shards: int = SHARDS, points: int = POINTS) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to ``docs``,
    which has ``doc_id`` and ``tie``, a value that orders rows of one doc_id."""
    spark = docs.sparkSession
    nodes = ring(spark, shards, points)
    keyed = cut_lineage(docs.withColumn("_at", F.xxhash64(F.lit("key"), "doc_id", "tie")))
    slice_of = hash_slice(F.col("_at"), keyed.count(), ROWS_PER_SLICE)
    places = [at for at, _ in nodes]
    # The arc of a hash is the number of nodes before it, found by halving.
    bounds = F.array(*[F.lit(at) for at in places])
    halves = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(places).bit_length()))])
    arc = F.aggregate(halves, F.lit(0), lambda low, half: F.when(
        (low + half <= len(places)) & (F.get(bounds, low + half - 1) < F.col("_at")), low + half)
        .otherwise(low))
    sliced = keyed.withColumn("_slice", slice_of).withColumn("_arc", arc % len(places))
    counts = sliced.groupBy("_arc", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    load = {r["_arc"]: r["n"] for r in counts.groupBy("_arc").agg(F.sum("_n").alias("n")).collect()}
    total = sum(load.values())
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    parts = spark.createDataFrame(settle(nodes, load, capacity) or [(0, 0, 0, 0, 0)],
                                  "_in int, _from long, _to long, shard int, _slot long")
    earlier = Window.partitionBy("_arc").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = counts.select("_arc", "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("_arc", "_slice").orderBy("_at", "doc_id", "tie")
    ranked = (sliced.withColumn("_rank", F.row_number().over(inside) - 1)
                    .join(carried, ["_arc", "_slice"])
                    .withColumn("_rank", F.col("_rank") + F.col("_base")))
    return (ranked.join(F.broadcast(parts), (F.col("_arc") == F.col("_in"))
                        & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
                  .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_from"))
                  .select(*docs.columns, "shard", "slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shard and its place there; shards hold equal
    numbers of documents (to one)."""
    facts = documents(spark, data_dir, "doc_id", "text").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    dealt = assign(facts.withColumn("tie", F.struct("text_crc32", "size")))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
