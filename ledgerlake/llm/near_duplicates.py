"""Join documents whose five-word shingles overlap, with a MinHash LSH forest.

1. *Classes.*  Documents with the same set of shingles form a class; one member
   stands for all in the steps below.
2. *Tries.*  MinHash values give every class a key in each of ``TREES`` tries, a
   prefix of one length for the whole table: the longest up to ``MAX_DEPTH`` at
   which two texts at the threshold still meet in some trie with a chance of
   ``RECALL``.  Classes with the same key meet in a node.
3. *Verification.*  All classes that meet are compared on their whole sets of
   shingles, each pair in the first trie where it meets.  Crowded nodes are split
   into blocks, and every two blocks are compared in a task of their own.  A
   comparison returns a row for each class, with its number of partners and the
   smallest class it is linked to, so pairs are never written out.
4. *Groups.*  Linked classes form groups.

``n_links`` is the number of other rows that are copies or near copies of a row.

Defined results: words are runs of characters other than ASCII white space; a text
of one to four words is one shingle; NULL and empty texts have no shingles and are
copies of each other only; repeated rows are copies; a NULL doc_id never names a
group that has another member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import documents, in_python
from ledgerlake.session import cut_lineage

SHINGLE = 5
THRESHOLD = 0.8
TREES = 20
MAX_DEPTH = 8
RECALL = 0.999
# Classes in a block of a crowded node, and shingles of them.
BLOCK_CLASSES = 1024
BLOCK_SHINGLES = 1_000_000
# Shingles compared at once.
WIDTH = 2048
# Shingles hashed at once, so that a long text needs no more memory than others.
BLOCK = 512


def prefix_length(threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """The longest prefix at which texts at the threshold still meet often enough."""
    return next((depth for depth in range(MAX_DEPTH, 1, -1)
                 if 1 - (1 - threshold ** depth) ** TREES >= recall), 1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words."""
    words = (text or "").encode("utf-8", "replace").split()
    if not words:
        return np.zeros(0, np.uint64)
    # Hash each word once and mix five neighbours.
    word = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - SHINGLE + 1)
    mixed = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE, len(words))):
        mixed = (mixed ^ word[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signatures(docs: DataFrame, depth: int) -> DataFrame:
    """Per row: ``text_hash``, ``class`` (of equal sets), its ``size`` and ``keys``, one per trie."""
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 1 << 63, TREES * depth, np.uint64) | np.uint64(1)
    weights = rng.integers(1, 1 << 63, depth, np.uint64) | np.uint64(1)

    def keys(found: np.ndarray) -> np.ndarray:
        least = np.min([(factors[:, None] * found[k:k + BLOCK]).min(1) for k in range(0, len(found), BLOCK)], axis=0)
        least = least.reshape(TREES, depth)
        return ((least ^ (least >> np.uint64(31))) * weights).sum(1, dtype=np.uint64).view(np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
                "class": np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64),
                "size": [len(s) for s in sets],
                "keys": [keys(s) if len(s) else np.zeros(0, np.int64) for s in sets]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return in_python(keyed, run, f"doc_id {kind}, text_hash long, class long, size long, keys array<long>")


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(class, shingles) of the texts in ``wanted`` (class, text_hash)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"class": batch["class"], "shingles": [shingles(t).view(np.int64) for t in batch["text"]]})

    # Equal texts are reduced to one before they are compared.
    texts = (docs.select("text").withColumn("text_hash", F.xxhash64("text")).join(wanted, "text_hash")
                 .groupBy("class").agg(F.first("text").alias("text")))
    return in_python(texts, run, "class long, shingles array<long>")


def blocks(members: DataFrame) -> DataFrame:
    """Deal the members (tree, key, class, size) of each node to comparisons:
    (cell, tree, part, inner, class).  A cell compares the classes of one block with
    each other (``inner``) or those of two blocks, told apart by ``part``."""
    # Nodes of several tries with the same members are compared once, in the first.
    same = [F.count(F.lit(1)).alias("_n"), F.bit_xor("class").alias("_xor"),
            F.min("class").alias("_low"), F.max("class").alias("_high")]
    nodes = (members.groupBy("tree", "key").agg(*same, F.sum("size").alias("_size")).where("_n > 1")
                    .groupBy("_n", "_xor", "_low", "_high", "_size").agg(F.min(F.struct("tree", "key")).alias("_node"))
                    .select("_node.*", F.ceil(F.greatest(F.col("_n") / BLOCK_CLASSES, F.col("_size") / BLOCK_SHINGLES))
                                        .alias("_blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    return (members.join(nodes, ["tree", "key"])
                   .withColumn("part", F.pmod(F.xxhash64("class", "tree"), "_blocks")).withColumn("_other", other)
                   .select(F.xxhash64("tree", "key", F.least("part", "_other"), F.greatest("part", "_other")).alias("cell"),
                           "tree", "part", (F.col("part") == F.col("_other")).alias("inner"), "class"))


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    kept = shared[column]
    owner, column = owner[kept], (np.cumsum(shared) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    for first in range(0, int(shared.sum()), WIDTH):
        low, high = np.searchsorted(column, [first, first + WIDTH])
        held = np.zeros((n, min(WIDTH, int(shared.sum()) - first)), np.float32)
        held[owner[low:high], column[low:high] - first] = 1
        common += held @ held.T
    return common.astype(np.float64)


def compared(cell: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """(class, root, links) of the classes in a cell that have partners there: the
    smallest class they are linked to, and the rows of their partners."""
    sets, part, keys = list(cell["shingles"]), cell["part"].to_numpy(), np.stack(cell["keys"].to_list())
    common, sizes = common_shingles(sets), np.array([len(s) for s in sets])
    linked = common >= threshold * (sizes[:, None] + sizes - common)
    if cell["inner"].iloc[0]:
        np.fill_diagonal(linked, False)
    else:
        linked &= part[:, None] != part
    # Pairs that met in an earlier trie are counted there.
    for earlier in keys.T[:cell["tree"].iloc[0]]:
        linked &= earlier[:, None] != earlier
    root = cell["class"].to_numpy()
    while True:
        lower = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(1))
        if (lower == root).all():
            break
        root = lower
    links = linked @ cell["copies"].to_numpy()
    return pd.DataFrame({"class": cell["class"].to_numpy(), "root": root, "links": links})[links > 0]


def verified(cells: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """(class, root, links) of all cells; ``sets`` has (class, copies, keys, shingles)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []
        for batch in batches:
            # The last cell of a batch may go on in the next one.
            starts = np.flatnonzero(np.diff(batch["cell"].to_numpy(), prepend=batch["cell"].iloc[0])).tolist()
            if rest and rest[0]["cell"].iloc[0] != batch["cell"].iloc[0]:
                starts = [0, *starts]
            found, last = [], 0
            for start in starts:
                found.append(compared(pd.concat([*rest, batch.iloc[last:start]]), threshold))
                rest, last = [], start
            rest.append(batch.iloc[last:])
            if found:
                yield pd.concat(found)
        if rest:
            yield compared(pd.concat(rest), threshold)

    dealt = cells.join(sets, "class").repartition("cell").sortWithinPartitions("cell")
    return in_python(dealt, run, "class long, root long, links long")


def grouped(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Give linked classes the smallest label of their group: (class, label)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    while True:
        near = (both.join(labels.select(F.col("class").alias("b"), F.col("label").alias("_near")), "b")
                    .groupBy(F.col("a").alias("class")).agg(F.min("_near").alias("_near")))
        lower = (labels.join(near, "class", "left").select("class", F.col("label").alias("_old"),
                                                           F.least("label", "_near").alias("label")))
        # A label is itself a class; taking over that class's new label halves the way.
        root = (lower.where("label < _old").groupBy(F.col("_old").alias("_of")).agg(F.min("label").alias("_root")))
        after = cut_lineage(lower.join(root, F.col("label") == F.col("_of"), "left")
                                 .select("class", "_old", F.least("label", "_root").alias("label")))
        labels = after.select("class", "label")
        if not after.where("label < _old").limit(1).count():
            return labels


def labelled(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``text_hash``, ``label`` (of its group)
    and ``n_links``."""
    signed = cut_lineage(signatures(docs, prefix_length(threshold)))
    classes = signed.groupBy("class").agg(F.first("keys").alias("keys"), F.first("size").alias("size"),
                                          F.min("text_hash").alias("text_hash"), F.count(F.lit(1)).alias("copies"))
    members = classes.select("class", "size", F.posexplode("keys").alias("tree", "key"))
    cells = cut_lineage(blocks(members))
    involved = classes.join(cells.select("class").distinct(), "class")
    sets = shingle_sets(docs, involved.select("class", "text_hash")).join(classes.select("class", "copies", "keys"), "class")
    found = cut_lineage(verified(cells, sets, threshold))
    links = found.groupBy("class").agg(F.sum("links").alias("_links"))
    labels = grouped(links.select("class", F.col("class").alias("label")),
                     found.where("class != root").select(F.col("class").alias("a"), F.col("root").alias("b")).distinct())
    known = (classes.select("class", "copies").join(labels, "class", "left").join(links, "class", "left")
                    .select("class", F.coalesce("label", "class").alias("label"),
                            (F.col("copies") - 1 + F.coalesce("_links", F.lit(0))).alias("n_links")))
    return signed.join(known, "class").select("doc_id", "text_hash", "label", "n_links")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``text_hash``, ``class_id`` (smallest
    doc_id of its group) and ``n_links``."""
    rows = labelled(docs, threshold)
    group = rows.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    return rows.join(group, "label").select("doc_id", "text_hash", "class_id", "n_links")


def without_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One document of each group: the one with the smallest doc_id; one without a
    doc_id only where the whole group has none."""
    first = (labelled(docs.select("doc_id", "text"), threshold).groupBy("label")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("_no_id"), F.col("doc_id").alias("_id"),
                                 F.col("text_hash").alias("_text"))).alias("_first")).select("_first.*"))
    alike = Window.partitionBy("doc_id", "_hash").orderBy("_hash")
    return (docs.withColumn("_hash", F.xxhash64("text"))
                .join(first, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text")), "left_semi")
                .withColumn("_nth", F.row_number().over(alike)).where("_nth = 1").select(*docs.columns))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and its number of links."""
    found = near_duplicates(documents(spark, data_dir, "doc_id", "text"))
    return found.select("doc_id", "class_id", "n_links")
