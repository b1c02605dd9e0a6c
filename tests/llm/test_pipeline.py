"""The corpus pipeline on documents made up for the test: each stage's decisions take effect."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = ["".join(random.Random(k).choices("abcdefghilmnoprstu", k=6)) for k in range(3_000)]


def text(seed, n=150):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def write(spark, folder, rows):
    columns = "doc_id long, text string, lang string, source string, n_chars long, toxicity string"
    spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or ""), "own") for i, t in rows], columns) \
         .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int("vileword" in (t or ""))) for i, t in rows if i < 200],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, text(9_999, 60))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_takes_effect(spark, tmp_path):
    rows = [(i, text(i) + (" vileword vileword you vileword" * 8 if i % 5 == 0 else "")) for i in range(300)]
    copies = [(400 + i, rows[i][1]) for i in (1, 2, 3)] + [(1, rows[1][1])]
    leak = (500, f"{text(7_000)} {text(9_999, 60)} {text(7_001)}")
    write(spark, tmp_path, [*rows, *copies, leak, (600, None), (601, "")])
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        if name != "token files":
            assert out.columns == docs.columns
            out.write.parquet(str(tmp_path / name))
            docs = spark.read.parquet(str(tmp_path / name))
            kept[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
    toxic = {i for i, _ in rows if i % 5 == 0}
    clean = {i for i, _ in rows} - toxic
    assert not toxic & set(kept["toxicity"]) and clean <= set(kept["toxicity"])
    assert sum(i in (1, 401) for i in kept["near duplicates"]) == 1 and len(clean & set(kept["near duplicates"])) >= len(clean) - 3
    assert 500 in kept["near duplicates"] and 500 not in kept["benchmark decontamination"]
    assert set(kept["source mix"]) <= set(kept["benchmark decontamination"])
    assert sorted(r["doc_id"] for r in out.collect()) == sorted(kept["source mix"])


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    write(spark, tmp_path, [(1, "x")])
    empty = tmp_path / "empty"
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(str(tmp_path / f"{name}.parquet")).limit(0).write.parquet(str(empty / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
