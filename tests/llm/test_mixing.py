"""The mix of sources: shards as drawn, targets kept, and the columns of the whole job, on
texts made up for the tests."""

from __future__ import annotations

import math
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from ledgerlake.llm import mixing


def plain_targets(sizes):
    """Fill all sources by weight, and share the excess of full ones among the rest."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {name: k % 3 + 1 for k, name in enumerate(names)}
    left, target, open_names = sum(sizes.values()), {}, set(names)
    while open_names:
        level = left / sum(weights[n] for n in open_names)
        full = {n for n in open_names if weights[n] * level > 3 * sizes[n]}
        if not full:
            return target | {n: weights[n] * level for n in open_names}
        for name in full:
            target[name] = 3 * sizes[name]
            left -= target[name]
        open_names -= full
    return target


def test_columns_of_every_document(spark, tmp_path):
    texts = [None, "", "é\u00a0one word", *("word " * n for n in (3, 900, 4_000, 250))]
    rows = [(i, texts[i % len(texts)], [None, "b", "a", "Z", "b", "b"][i % 6], "extra") for i in range(400)]
    rows += rows[5:9]
    (spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(4)
          .write.parquet(str(tmp_path / "documents.parquet")))
    found = [tuple(r) for r in mixing.source_mix(spark, str(tmp_path)).collect()]
    again = [tuple(r) for r in mixing.source_mix(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(again, key=str)
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in rows}
    sizes = Counter()
    for i, _, source, _ in rows:
        sizes[source] += words[i]
    targets, taken = plain_targets(sizes), Counter()
    assert sorted(r[0] for r in found) == sorted(r[0] for r in rows)
    for doc_id, size, source_size, target, words_taken, source, shards in found:
        assert (size, source_size) == (words[doc_id], sizes[source]) and words_taken <= 3 * size
        assert math.isclose(target, targets[source]) and bool(shards) == (words_taken > 0)
        taken[source] += words_taken
    assert all(abs(taken[s] - targets[s]) <= 2 * mixing.BLOCK_WORDS for s in targets)


def test_shard_counts_vary_as_drawn(spark):
    sources = spark.createDataFrame([("a", 0, 60_000), ("b", 60_000, 20_000)], "source string, stratum long, n_slots long")
    counts = mixing.draw_counts(spark, sources, 80_000, seed=3, shard_blocks=200).collect()
    for source, total in (("a", 60_000), ("b", 20_000)):
        found = [r["n"] for r in counts if r["source"] == source]
        mean = total / 400
        assert sum(found) == total and len(found) == 400
        # The variance of a multinomial count is its mean, nearly.
        assert 0.75 < sum((n - mean) ** 2 for n in found) / 400 / mean < 1.25


def test_long_texts_are_cut_in_one_pass(spark):
    docs = spark.createDataFrame([(1, "some words " * 80_000, "a"), (2, "x", "b")], "doc_id long, text string, source string")
    began = time.monotonic()
    assert mixing.mixed_documents(docs).agg(F.sum(F.length("text"))).first()[0] > 800_000
    assert time.monotonic() - began < 30
