"""Find benchmark passages in training documents with spaced seeds.

A spaced seed compares some of the words in a window and ignores the others, so
a passage with replaced words still shares hashes with its original.  Every
window of every document is hashed under each mask and looked up among the
hashes of the benchmark's windows.  A hit fixes how the document lies against
the item.  Where enough words agree over the whole item (or the part of it that the
document has room for), all of it is reported.  Otherwise the hit is extended to both
sides as long as enough words agree; passages that follow each other with a few words
left out, added or changed between them are joined, and long ones are reported.

The benchmark is a stated query set.  It is processed in blocks of at most
``BLOCK_WORDS`` words, so what each pass sends to the executors is bounded; the
documents are never shuffled.  Items shorter than a mask are compared whole.

Defined results: words are compared in small letters and without punctuation;
NULL and empty texts and items match nothing; repeated rows are reported each;
an empty benchmark gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import documents, in_python
from ledgerlake.tables import read_table

# 1: compared, 0: ignored
MASKS = ("110100110101", "111010010111", "101101000111011")
MIN_AGREE = 0.8
# Least part of an item that a document must hold, and least words of it.
MIN_PART = 0.5
MIN_WORDS = 10
# A passage of so many words is reported, however long its item is.
LONG_PASSAGE = 20
# Most words left out, added or changed between passages that are joined.
GAP = 10
BLOCK_WORDS = 2_000_000
BATCH_WORDS = 1_000_000
SCHEMA = "item_id long, first_word long, n_words long, agree double, text_hash long"
WORDS = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def passages(same: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, words that agree) of the stretches of ``same`` in which at least
    ``MIN_AGREE`` of the words agree, each as long as this helps."""
    cost = MIN_AGREE / (1 - MIN_AGREE)
    out, left = [], [(0, len(same))]
    while left:
        low, high = left.pop()
        if high - low < GAP // 2:
            continue
        height = np.concatenate([[0.0], np.cumsum(np.where(same[low:high], 1.0, -cost))])
        gain = height - np.minimum.accumulate(height)
        end = int(gain.argmax())
        if gain[end] < GAP // 2:
            continue
        start = int(height[:end + 1].argmin())
        out.append((low + start, low + end, int(same[low + start:low + end].sum())))
        left += [(low, low + start), (low + end, high)]
    return out


def joined(parts: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int]]:
    """Join passages (start, end, words that agree, place of the item's first word)
    that follow each other in the document as in the item."""
    out: list[tuple[int, int, int, int]] = []
    for start, end, agree, begin in sorted(parts):
        if out:
            first, last, before, at = out[-1]
            both = min(before + agree - max(0, last - start), max(end, last) - first)
            if start - last <= GAP and abs(begin - at) <= GAP and end > last and both >= MIN_AGREE * (end - first):
                out[-1] = (first, end, both, begin)
                continue
        out.append((start, end, agree, begin))
    return [part[:3] for part in out]


class ItemIndex:
    """Words of a block of items as codes, and their windows by seed hash."""

    def __init__(self, items: list[tuple[int, str]]):
        rng = np.random.default_rng(5)
        self.items = [(i, words_of(text)) for i, text in items]
        self.items = [(i, words) for i, words in self.items if words]
        self.vocabulary: dict[str, int] = {}
        for _, words in self.items:
            for word in words:
                self.vocabulary.setdefault(word, len(self.vocabulary) + 1)
        lengths = [len(words) for _, words in self.items]
        self.starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        self.codes = np.array([self.vocabulary[w] for _, words in self.items for w in words], np.uint64)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        spaced = [np.flatnonzero([c == "1" for c in mask]) for mask in MASKS]
        least = min(len(mask) for mask in MASKS)
        self.seeds = []
        for offsets, span, short in ([(o, len(m), False) for o, m in zip(spaced, MASKS)]
                                     + [(np.arange(n), n, True) for n in sorted({n for n in lengths if n < least})]):
            factors = rng.integers(1, 1 << 63, len(offsets), np.uint64) | np.uint64(1)
            hashes = self.hashes(self.codes, offsets, span, factors)
            at = np.arange(len(hashes))
            size = np.array(lengths, np.int64)[owner[at]]
            inside = owner[at] == owner[at + span - 1]
            at = at[inside & ((size == span) if short else (size >= least))]
            order = at[np.argsort(hashes[at], kind="stable")]
            self.seeds.append((offsets, span, factors, hashes[order], order, owner[order]))

    @staticmethod
    def hashes(codes: np.ndarray, offsets: np.ndarray, span: int, factors: np.ndarray) -> np.ndarray:
        n = len(codes) - span + 1
        out = np.zeros(max(0, n), np.uint64)
        for offset, factor in zip(offsets, factors):
            if n > 0:
                out += (codes[offset:offset + n] * factor) ^ (codes[offset:offset + n] << np.uint64(17))
        return out

    def search(self, codes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """(document, item_id, first word, words, share that agrees) for texts laid
        end to end, each closed by a 0 that no item has."""
        found = set()
        for offsets, span, factors, keys, places, owners in self.seeds:
            if not len(keys) or len(codes) < span:
                continue
            mine = self.hashes(codes, offsets, span, factors)
            # Only windows whose first and last words occur in the items can match.
            at = np.flatnonzero((codes[:len(mine)] != 0) & (codes[span - 1:] != 0))
            low = np.searchsorted(keys, mine[at], "left")
            n = np.searchsorted(keys, mine[at], "right") - low
            at, low, n = at[n > 0], low[n > 0], n[n > 0]
            which = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            item = owners[which]
            begin = (np.repeat(at, n) - (places[which] - self.starts[item])).tolist()
            for edge in (0, span - 1):
                found.update(zip(np.searchsorted(ends, np.repeat(at, n) + edge, "right").tolist(), item.tolist(), begin))
        for (d, item), group in groupby(sorted(found), key=lambda hit: hit[:2]):
            length = int(self.starts[item + 1] - self.starts[item])
            least = max(min(MIN_WORDS, length), MIN_PART * length)
            first, last = int(ends[d - 1]) if d else 0, int(ends[d]) - 1
            whole, parts = [], []
            for *_, begin in group:
                low, high = max(begin, first), min(begin + length, last)
                own = self.codes[self.starts[item] + low - begin:self.starts[item] + high - begin]
                same = own == codes[low:high]
                if high - low >= least and same.mean() >= MIN_AGREE:
                    whole.append((low, high, int(same.sum())))
                else:
                    parts += [(low + start, low + end, agree, begin) for start, end, agree in passages(same)]
            long = [(low, high, agree) for low, high, agree in joined(parts) if high - low >= min(least, LONG_PASSAGE)
                    and not any(low < end and start < high for start, end, _ in whole)]
            for low, high, agree in whole + long:
                yield d, self.items[item][0], low - first, high - low, agree / (high - low)


def overlaps(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    """Overlaps of ``docs`` (doc_id, text) with one block of items."""
    sent = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = ItemIndex(sent.value)
        known = index.vocabulary.get
        for batch in batches:
            ids, codes, ends = [], [], []

            def flush() -> pd.DataFrame:
                rows = list(index.search(np.array(codes, np.uint64), np.array(ends, np.int64)))
                out = pd.DataFrame(rows, columns=["doc", "item_id", "first_word", "n_words", "agree"])
                of = [ids[d] for d in out.pop("doc")]
                out.insert(0, "doc_id", pd.array([i for i, _ in of], "Int64"))
                out["text_hash"] = np.array([h for _, h in of], np.int64)
                return out

            for doc_id, missing, text, text_hash in zip(batch["doc_id"], batch["doc_id"].isna(), batch["text"],
                                                        batch["text_hash"]):
                codes += [known(w, 0) for w in words_of(text)]
                codes.append(0)
                ids.append((None if missing else int(doc_id), text_hash))
                ends.append(len(codes))
                if len(codes) >= BATCH_WORDS:
                    yield flush()
                    ids, codes, ends = [], [], []
            if ids:
                yield flush()

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return in_python(keyed, run, f"doc_id long, {SCHEMA}")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every overlap of a document with a benchmark item (item_id, text)."""
    spark = docs.sparkSession
    n_words = F.size(F.split(F.col("text"), r"\s+"))
    before = Window.orderBy("item_id", "text").rowsBetween(Window.unboundedPreceding, -1)
    items = (benchmark.where(F.length("text") > 0).select("item_id", "text")
                      .withColumn("_block", F.floor(F.coalesce(F.sum(n_words).over(before), F.lit(0)) / BLOCK_WORDS)))
    result = spark.createDataFrame([], f"doc_id long, {SCHEMA}")
    for block in sorted(r[0] for r in items.select("_block").distinct().collect()):
        rows = items.where(F.col("_block") == block).select("item_id", "text").collect()
        result = result.unionByName(overlaps(docs, [(r["item_id"], r["text"]) for r in rows]))
    return result


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the item and the place."""
    return find_leaks(documents(spark, data_dir, "doc_id", "text"), read_table(spark, data_dir, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    leaked = (find_leaks(docs, benchmark)
              .select(F.col("doc_id").alias("_leaked"), F.col("text_hash").alias("_text")).distinct())
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("_leaked"))
                     & (F.xxhash64("text") == F.col("_text")), "left_anti")
