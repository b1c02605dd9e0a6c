"""Audit how text filters interact: what each removes in any order of application.

Filters overlap, so what one removes depends on those before it.  Every document gets
a mask of the filters it fails; the masks are counted, and all orders follow from the
counts.  The filters are: A few words, B few distinct words, C many capitals, D
markup symbols, and E a text that an earlier document already has.

E needs whole texts to meet.  They are inserted in radix tries (compressed: an edge
holds all characters up to the next branch), which keep the smallest doc_id where a
text ends; a document with a larger one is a later copy.  Tries of single batches
come first, so that of a text with very many copies one row a batch goes on.  The
rest is dealt out by ranges of text prefixes.  A prefix is as long as needed: where
many texts start alike it grows until a range holds them, and hashes of the texts
take over where even long prefixes agree.

Defined results: NULL texts are empty texts; documents without a doc_id are neither
copies nor make others copies; rows that share a doc_id are not copies of each other;
repeated labels count once; an empty table has no parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import documents, in_python
from ledgerlake.session import ship_package, workspace
from ledgerlake.tables import read_table

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"

RANGE_BYTES = 64 << 20
PREFIX_BYTES = (16, 256, 4096)

AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


class Node:
    """The end of an edge; ``least`` is the smallest id of the texts that end here."""

    __slots__ = ("edge", "least", "below")

    def __init__(self, edge: bytes) -> None:
        self.edge, self.least, self.below = edge, None, {}


def shared(a: bytes, b: bytes) -> int:
    """How many leading bytes agree; compares halves, as long texts often agree far."""
    low, high = 0, min(len(a), len(b))
    while high - low > 16:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low + len(commonprefix([a[low:high], b[low:high]]))


def insert(root: Node, text: bytes, doc_id) -> Node:
    """Put ``text`` into the trie below ``root``; returns the node where it ends, which
    stays valid while the trie grows."""
    node, at = root, 0
    while at < len(text):
        following = node.below.get(text[at])
        if following is None:
            following = node.below[text[at]] = Node(text[at:])
            at = len(text)
        elif text.startswith(following.edge, at):
            at += len(following.edge)
        else:
            # The texts part within this edge: a new node takes its first half.
            same = shared(following.edge, text[at:at + len(following.edge)])
            branch = node.below[text[at]] = Node(following.edge[:same])
            following.edge = following.edge[same:]
            branch.below[following.edge[0]] = following
            following, at = branch, at + same
        node = following
    if node.least is None or doc_id < node.least:
        node.least = doc_id
    return node


def failed_rules(raw: bytes, characters: int) -> int:
    """The mask of the filters that look at a single text."""
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    failed = (len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
              100 * capitals > MAX_CAPITAL_PERCENT * characters, len(raw) != len(raw.translate(None, SYMBOLS)))
    return sum(bit << k for k, bit in enumerate(failed))


def judge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Masks of each batch, with the texts that may be copies of others elsewhere."""
    for batch in batches:
        ids, texts, sizes = (batch.column(name).to_pylist() for name in ("doc_id", "text", "characters"))
        root = Node(b"")
        ends = [None if i is None else insert(root, text, i) for i, text in zip(ids, texts)]
        masks, sent, seen = [], [], set()
        for i, text, size, end in zip(ids, texts, sizes, ends):
            later = end is not None and i > end.least
            masks.append(failed_rules(text, size) | (COPY if later else 0))
            # One row a text goes on, with its smallest id.
            first = end is not None and not later and id(end) not in seen
            if first:
                seen.add(id(end))
            sent.append(text if first else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(name) for name in ("doc_id", "part", "hash")]
            + [pa.array(masks, pa.int32()), pa.array(sent, pa.binary())],
            ["doc_id", "part", "hash", "mask", "text"])


def copies_in_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one range whose text has a smaller id there."""
    root, rows = Node(b""), []
    schema = None
    for batch in batches:
        ids, hashes, texts = (batch.column(name) for name in ("doc_id", "hash", "text"))
        schema = pa.schema([("doc_id", ids.type), ("hash", hashes.type)])
        rows += [(i, h, insert(root, text, i)) for i, h, text in
                 zip(ids.to_pylist(), hashes.to_pylist(), texts.to_pylist())]
    later = [(i, h) for i, h, end in rows if i > end.least]
    if later:
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*later), schema.types)],
                                         schema=schema)


def with_range_key(texts: DataFrame) -> DataFrame:
    """Add ``key``: the shortest listed prefix of the text that no more than
    ``RANGE_BYTES`` of texts share, else the longest with a hash of the text."""
    keyed = texts.withColumn("key", F.substring("text", 1, PREFIX_BYTES[0]))
    longer = [F.substring("text", 1, n) for n in PREFIX_BYTES[1:]]
    hashed = F.concat(F.substring("text", 1, PREFIX_BYTES[-1]), F.unhex(F.hex("hash")))
    for key in (*longer, hashed):
        crowded = (keyed.groupBy(F.col("key").alias("crowd")).agg(F.sum(F.octet_length("text")).alias("bytes"))
                        .where(F.col("bytes") > RANGE_BYTES).select("crowd"))
        if crowded.isEmpty():
            break
        keyed = (keyed.join(crowded, F.col("key") == F.col("crowd"), "left")
                      .withColumn("key", F.when(F.col("crowd").isNotNull(), key).otherwise(F.col("key")))
                      .drop("crowd"))
    return keyed


def failed_filters(docs: DataFrame, part: str = "lang") -> DataFrame:
    """The filters that each row of ``docs`` fails: doc_id, part, and mask, in which
    bit k stands for the k-th of ``FILTERS``."""
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    given = docs.select("doc_id", F.coalesce(F.col(part), F.lit("")).alias("part"), F.xxhash64(text).alias("hash"),
                        F.char_length(text).alias("characters"), text.cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    ship_package(spark)
    # Written once: the masks and the texts are read separately, each without the other.
    folder = workspace(spark, "filter_audit")
    (given.mapInArrow(judge_batches, f"doc_id {kind}, part string, hash long, mask int, text binary")
          .write.parquet(f"{folder}/judged"))
    judged = spark.read.parquet(f"{folder}/judged")
    texts = judged.where(F.col("text").isNotNull()).select("doc_id", "hash", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    copies = (with_range_key(texts).repartitionByRange(size // RANGE_BYTES + 1, "key").drop("key")
              .mapInArrow(copies_in_range, f"doc_id {kind}, hash long").distinct()
              .withColumn("copied", F.lit(COPY)))
    return (judged.drop("text").join(copies, ["doc_id", "hash"], "left")
                  .select("doc_id", "part", F.col("mask").bitwiseOR(F.coalesce("copied", F.lit(0))).alias("mask")))


def order_tables() -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """Every (order, step), and for each whether a document with a mask counts."""
    masks = np.arange(1 << len(FILTERS))
    rows, kept, removed, redundant, alone = [], [], [], [], []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            fails, gone = (masks & bit) > 0, (masks & before) > 0
            before |= bit
            rows.append(("".join(order), step))
            kept.append((masks & before) == 0)
            removed.append(fails & ~gone)
            redundant.append(fails & gone)
            alone.append(masks == bit)
    return rows, {name: np.array(table, dtype=np.int64) for name, table in
                  (("kept", kept), ("removed", removed), ("redundant", redundant), ("unique_fails", alone))}


def audit(counts: DataFrame) -> DataFrame:
    """All orders and steps of each part, from ``counts`` (part, mask, n, good, toxic)."""
    # At most one entry a mask.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, tables = order_tables()
        letters = np.array([order[step - 1] for order, step in rows])
        for frame in frames:
            for part, cells in zip(frame["part"], frame["cells"]):
                held = np.zeros((3, 1 << len(FILTERS)), np.int64)
                for cell in cells:
                    held[:, cell["mask"]] = cell["n"], cell["good"], cell["toxic"]
                out = pd.DataFrame(rows, columns=["filter_order", "step"])
                out.insert(0, "part", part)
                for name, table in tables.items():
                    out[name] = table @ held[0]
                out["good_lost"], out["toxic_lost"] = (tables["removed"] @ held[k] for k in (1, 2))
                out["shapley"] = out["removed"].groupby(letters).transform("sum")
                yield out

    return in_python(parts, run, AUDIT)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each filter removes from the documents of every language, in all orders."""
    failed = failed_filters(documents(spark, data_dir, "doc_id", "text", "lang"))
    labels = (read_table(spark, data_dir, "labels", "doc_id", "quality", "toxic").groupBy("doc_id")
              .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                   F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    counts = (failed.join(labels, "doc_id", "left").groupBy("part", "mask")
                    .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                         F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    return audit(counts)
