"""Repeated passages against a search of every string, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pandas as pd
import pytest
import zstandard

from ledgerlake.llm import repeated_passages
from ledgerlake.llm.repeated_passages import (CROWD_ROWS, GROUP_BYTES, LENGTH, deal, match, pack_numbers,
                                              pack_places)


def made_up_texts():
    """A third of the texts hold one passage between parts of their own; others share
    pieces of it, are copies, or are short, empty, missing or very long."""
    rng = random.Random(4)

    def own(n):
        return "".join(rng.choice("abcdefgh ") for _ in range(n))

    shared = own(300)
    rows = []
    for i in range(150):
        kind = i % 6
        text = (own(rng.randint(5, 90)) + shared + own(rng.randint(5, 90)) if kind < 2 else
                own(40) + shared[rng.randint(0, 200):][:rng.randint(45, 70)] + own(40) if kind == 2 else
                rng.choice(rows)[1] if kind == 3 and rows else own(rng.choice([0, 10, 49, 50, 200])))
        rows.append((i, text))
    return [*rows, (200, None), (201, "é文🙂" * 30), (202, "x" + "é文🙂" * 30), (203, own(30_000) + shared), rows[7],
            (None, shared)]


def plain_cuts(rows):
    first = {}
    raws = [(i, (text or "").encode()) for i, text in rows]
    for i, raw in raws:
        for at in range(len(raw) - LENGTH + 1) if i is not None else ():
            piece = raw[at:at + LENGTH]
            first[piece] = min(i, first.get(piece, i))
    for i, raw in raws:
        gone = bytearray(len(raw))
        for at in range(len(raw) - LENGTH + 1) if i is not None else ():
            if first[raw[at:at + LENGTH]] < i:
                gone[at:at + LENGTH] = b"\1" * LENGTH
        spans = sum(a and not b for a, b in zip(gone, b"\0" + gone))
        kept = bytes(c for c, out in zip(raw, gone) if not out)
        yield i, len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("crowd_rows,group_bytes", [(CROWD_ROWS, GROUP_BYTES), (-10**9, 0), (2, 2_000)],
                         ids=["usual", "all crowded", "partly crowded"])
def test_passages_equal_a_search_of_every_string(spark, tmp_path, monkeypatch, crowd_rows, group_bytes):
    rows = made_up_texts()
    (spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, places string").repartition(5)
          .write.parquet(str(tmp_path / "documents.parquet")))
    usual = repeated_passages.repeated_places
    monkeypatch.setattr(repeated_passages, "repeated_places",
                        lambda docs, key: usual(docs, key, crowd_rows, group_bytes))
    found = repeated_passages.document_passages(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_cuts(rows), key=str)


def test_a_crowded_string_leaves_each_pack_once():
    """However many documents hold a string, one row a pack goes on for it."""
    text = b"".join(bytes([97 + k % 7, 97 + k % 11]) for k in range(30))
    packed = pack_places([(i, 0, 0, text) for i in range(400)], zstandard.ZstdCompressor())
    strings = next(repeated_passages.settle_batches(iter([pd.DataFrame({"packed": [packed]})])))
    assert strings["string"].notna().sum() == len(text) - LENGTH + 1


def test_near_copies_are_told_apart_by_the_whole_stretch():
    # Two stretches with equal bytes at both sides; their hashes differ in one high bit.
    facts = [[1, 1], [0, 0], [0, 0], [60, 60], [1, 1 | 1 << 40], [7, 7], [9, 9]]
    packed = zstandard.ZstdCompressor().compress(pack_numbers([np.array(fact, np.int64) for fact in facts]))
    settled, wanted = match([packed])
    assert len(settled) == 0 and list(wanted["doc_id"]) == [1, 2]


def test_batches_are_packed_together(spark):
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz ", np.uint8)
    made_up = [letters[np.random.default_rng(k).integers(0, len(letters), 1_600_000)].tobytes().decode() for k in range(3)]
    docs = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string").coalesce(1)
    dealt = deal(docs.selectExpr("doc_id", "0L as text_hash", "text"), 2).where("bucket >= 0")
    assert sorted(r.bucket for r in dealt.collect()) == [0, 1]
