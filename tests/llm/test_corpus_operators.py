"""Corpus operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import (contamination, mixing, near_duplicates, personal_data, quality_bands,
                            repeated_passages, secret_scan, sharding, token_frames, toxicity)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, empty and NULL texts, NULL ids, repeated rows, one long
    text, and a column whose name an operator also uses."""
    base = prose(1, 200)
    texts = [base, base, base.replace(base.split()[50], "changed"), prose(2, 300), prose(3, 40) + "\n" + base[:400],
             "", None, "one", prose(4, 20_000), "é ü ñ " * 30, prose(5, 60)]
    rows = [(i, t, "en", None if i % 4 == 0 else f"s{i % 3}", len(t or ""), "x") for i, t in enumerate(texts)]
    rows += [rows[3], (None, prose(6, 50), "en", "s1", 1, "x"), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def texts_by_id(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


def test_every_operator_takes_an_empty_table(spark, empty):
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert mixing.mix_report(empty).count() == 0
    assert mixing.mixed_documents(empty).count() == 0
    assert toxicity.score_texts(empty, toxicity.fit_on(empty, labels)).count() == 0
    assert repeated_passages.cut_passages(empty).count() == 0
    assert sharding.assign(empty.select("doc_id", F.lit(1).alias("tie"))).count() == 0
    assert quality_bands.judge_texts(empty).count() == 0
    assert contamination.find_leaks(empty, items).count() == 0
    assert token_frames.encoded_documents(empty).count() == 0
    assert near_duplicates.without_near_duplicates(empty).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0
    assert secret_scan.find_secrets(empty).count() == 0


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_report(docs, block_words=16).collect()
    assert len(rows) == docs.count()
    assert sum(r["size"] for r in rows) == pytest.approx(sum({r["source"]: r["target"] for r in rows}.values()))
    taken = {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        assert r["target"] <= 3 * r["source_size"] + 1e-6
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    for r in rows:
        assert abs(taken[r["source"]] - r["target"]) <= 48
    mixed = mixing.mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    words = sum(len((t or "").encode().split()) for _, t in texts_by_id(mixed))
    assert words == sum(taken.values())


def test_toxic_words_are_learned_and_placed(spark):
    rng = random.Random(3)
    # Insults made up for the test.
    rows = [(i, f"{prose(i, 30)} {rng.choice(['zorkish', 'blarg'])} {prose(i + 999, 9)}" if i % 3 == 0 else prose(i, 40),
             int(i % 3 == 0)) for i in range(240)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_texts(frame, toxicity.fit_on(frame, frame.select("doc_id", "toxic")))
    held = scored.where(toxicity.held_out()).collect()
    assert np.mean([(r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in held]) >= 0.95
    spans = [r["text"][s["start"]:s["end"]] for r in held if r["toxic"] for s in r["toxic_spans"]]
    assert spans and set(spans) <= {"zorkish", "blarg"}


def test_passages_that_a_text_repeats_are_compared_with_earlier_texts(spark):
    line, rest = prose(8, 30)[:90], prose(9, 40)
    rows = [(1, "<" + line[8:80] + ">" + prose(7, 20)), (2, f"{line}|{rest}|{line}|")]
    got = repeated_passages.cut_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in got.collect()}
    cut = line[:8] + line[80:]
    assert kept == {1: rows[0][1], 2: f"{cut}|{rest}|{cut}|"}


def test_passages_equal_a_plain_search(docs):
    rows = [(i, (t or "").encode()) for i, t in texts_by_id(docs)]
    first = {}
    for i, raw in rows:
        for p in range(len(raw) - 49 if i is not None else 0):
            first[raw[p:p + 50]] = min(i, first.get(raw[p:p + 50], i))
    wanted = []
    for i, raw in rows:
        gone = bytearray(len(raw))
        for p in range(len(raw) - 49 if i is not None else 0):
            if first[raw[p:p + 50]] < i:
                gone[p:p + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        wanted.append((str(i), len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept))
    got = [(str(r["doc_id"]), r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
           for r in repeated_passages.cut_passages(docs).collect()]
    assert sorted(got) == sorted(wanted)


def test_shards_are_full_and_gapless(docs):
    dealt = sharding.assign(docs.select("doc_id", F.xxhash64("text").alias("tie")), shards=4, points=8).collect()
    places = {}
    for r in dealt:
        places.setdefault(r["shard"], []).append(r["slot"])
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_quality_counts_and_bands():
    import zstandard
    pack = zstandard.ZstdCompressor(level=3)
    n_words, letters, symbols, lines, repeats, failed, kept, *_ = quality_bands.judge("a b c d e f\na b c d e #\n\nx\nx", pack)
    assert (n_words, letters, symbols, lines, repeats, failed) == (14, 14, 1, 1, 10, True)
    assert quality_bands.judge(prose(1, 500), pack)[6]
    noise = random.Random(1)
    junk = " ".join("".join(chr(noise.randint(33, 126)) for _ in range(9)) for _ in range(400))
    assert not quality_bands.judge(junk, pack)[6]
    assert quality_bands.judge(None, pack)[:7] == (0, 0, 0, 0, 0, True, False)


def test_leaks_survive_replaced_words(spark):
    item = prose(7, 40)
    words = item.split()
    changed = " ".join("other" if k in (9, 22, 33) else w for k, w in enumerate(words))
    frame = spark.createDataFrame([(1, f"{prose(8, 90)} {item.upper()}, {prose(9, 9)}"), (2, f"{prose(8, 30)} {changed}"),
                                   (3, prose(10, 300)), (4, None), (None, item), (6, " ".join(words[:12]))],
                                  "doc_id long, text string")
    items = spark.createDataFrame([(70, item), (71, None), (72, ""), (73, "short one here")], "item_id long, text string")
    found = contamination.find_leaks(frame, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 70), (2, 70), (None, 70)}
    assert [r["first_word"] for r in found if r["doc_id"] == 1] == [90]
    left = contamination.without_leaks(frame, items).collect()
    assert {r["doc_id"] for r in left} == {3, 4, 6}


def test_leaks_are_found_by_a_part_of_an_item(spark):
    item, long = prose(60, 50).split(), prose(61, 900).split()
    around = prose(62, 60), prose(63, 60)
    parts = [item[5:44], item[:25] + item[26:], item[:25] + ["added"] + item[25:], long[300:420], item[:12], long[:15]]
    rows = [(i, " ".join([around[0], *part, around[1]])) for i, part in enumerate(parts)]
    items = spark.createDataFrame([(80, " ".join(item)), (81, " ".join(long))], "item_id long, text string")
    found = contamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["first_word"], r["n_words"]) for r in found) == [
        (0, 80, 60, 39), (1, 80, 60, 49), (2, 80, 60, 51), (3, 81, 60, 120)]


def test_token_files_give_back_every_document(docs, spark, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_frames.TOKENIZER))
    wanted = sorted((i is not None, i or 0, zlib.crc32(np.array(
        tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes())) for i, t in texts_by_id(docs))
    got = sorted(token_frames.encoded_documents(docs).collect(), key=lambda r: r["start"])
    assert sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["ids_crc32"]) for r in got) == wanted
    assert [r["start"] for r in got] == [sum(x["n_tokens"] for x in got[:k]) for k in range(len(got))]
    assert [r["doc_id"] or -1 for r in got] == sorted(r["doc_id"] or -1 for r in got)
    manifest = token_frames.write_tokens(docs, token_frames.TOKENIZER, str(tmp_path)).collect()
    one = [d for f in manifest for d in token_frames.read_documents(f["path"], {8})]
    assert [d for d, _ in one] == [8]


@pytest.mark.parametrize("text", ["it's I'LL don't''s <|endoftext|> x", "ÀÉß 12a3\x0b\x0cy", "Σας ΣΑΣ", "áb c", "x\x1cy \x85z"])
def test_word_encoder_equals_the_library(text):
    encoder = token_frames.WordEncoder(token_frames.TOKENIZER)
    wanted = np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert encoder.encode([text, "other", text]) == [wanted, encoder.encode(["other"])[0], wanted]


def test_near_duplicates_equal_a_plain_join(docs, spark):
    rows = [r for r in texts_by_id(docs) if r[0] is not None]
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for i, t in rows}
    group = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b]:
                assert (len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])) == (group[a] == group[b])
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id in (0, 1, 2)").count() == 1 and kept.where("doc_id = 3").count() == 1


def test_near_duplicates_are_found_among_texts_of_one_template(spark):
    """Pairs just above the threshold, in a crowd of texts just below it."""
    template, rows = prose(40, 172), []
    for i in range(300):
        own = prose(1000 + i, 7)
        rows += [(2 * i, f"{template} {own} {prose(2000 + i, 21)}"), (2 * i + 1, f"{template} {own} {prose(3000 + i, 21)}")]
    met = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in met} == {i: i - i % 2 for i in range(600)}


def test_near_duplicates_count_every_partner(spark, monkeypatch):
    """A crowd of copies edited in different places, in nodes split into blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 16)
    base, rows = prose(30, 200).split(), []
    for i in range(90):
        words, rng = list(base), random.Random(i)
        for place in rng.sample(range(200), i % 4):
            words[place] = f"edit{i}"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, t in rows if (w := t.split())}
    alike = {(a, b) for a in sets for b in sets if a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    met = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    wanted = {i: sum(a == i for a, _ in alike) for i in sets}
    assert 0 < min(wanted.values()) < max(wanted.values()) == 89
    # Pairs at the threshold meet with a chance of 0.9997.
    assert sum(abs(r["n_links"] - wanted[r["doc_id"]]) for r in met) <= 0.001 * len(alike)
    assert {r["class_id"] for r in met} == {0}


def test_documents_without_an_own_id_are_kept(spark):
    texts = [prose(50 + i, 60) for i in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3])]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted(
        [(0, texts[0]), (0, texts[1]), (7, texts[2]), (7, texts[3])])


def test_contexts_reveal_unknown_identifiers(spark):
    # Phone numbers made up for the test.
    rows = [(i, f"ü call me at +1 (974) 555-34{i:02d} or so") for i in range(10)]
    rows += [(20, "please call me at 555-1234 now"), (21, None), (22, "in the year 2024 1234")]
    found = {r["doc_id"]: [tuple(s) for s in r["found"]] for r in
             personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[3] == [(13, 3, 30)] and found[20] == [(18, 3, 26)] and found[21] == found[22] == []


def test_contexts_reveal_spaced_numbers_and_names(spark):
    # Phone numbers and addresses made up for the test.
    rows = [(i, f"call me at +1 (974) 555-34{i:02d} or so") for i in range(10)]
    rows += [(i, f"please write to anna{i}@example.org or so") for i in range(10, 20)]
    rows += [(20, "call me at 974 555 3412 now"), (21, "call me at (974) 555-3412, please"), (22, "call me at 5 now"),
             (23, "please write to anna@localhost now"), (24, "please write to them now")]
    found = {r["doc_id"]: [tuple(s) for s in r["found"]] for r in
             personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i] for i in range(20, 25)] == [[(11, 3, 23)], [(11, 3, 25)], [], [(16, 0, 30)], []]


def test_secrets_with_and_without_a_form(spark):
    # Keys made up for the test.
    rows = [(1, "é key Zx8Kq2LmN5vB7tRw3YpD9sHf and getUserAccountNumberFromTable2"), (2, None),
            (3, "API_KEY: 'abcdefghijkl' token=short 0123456789abcdef0")]
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["found"]] for r in
             secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [("random", 6, 30)], 2: [], 3: [("assign", 0, 22), ("hex", 36, 53)]}
