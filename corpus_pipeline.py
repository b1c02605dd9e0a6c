"""Prepare a training corpus: from raw documents to token files.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame.  Its
result is written as Parquet and read again as the next stage's ``docs``, so a
lost executor costs one stage at most.  All stages but the last return the columns
of ``documents``; the last returns where each document's token ids lie.

NULL texts count as empty: they are clean, and the mix, which counts words, leaves them
out.  Of repeated rows one stays, as of other near duplicates.  An empty table passes all
stages and gives no rows.  Further columns of the documents stay up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import contamination, mixing, near_duplicates, token_frames, toxicity
from ledgerlake.session import workspace
from ledgerlake.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity.fit_on(docs, read_table(spark, data_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return contamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files, and each document's place in them."""
    return token_frames.encoded_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    folder = workspace(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
