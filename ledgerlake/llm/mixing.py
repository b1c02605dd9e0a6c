"""Mix sources to target weights.

Each source's words are packed into blocks of a fixed length.  A mix takes as
many blocks of a source as its target asks for, dealt at random over output
shards of about equal length:

1. *targets*: sources share the size of the corpus by weight; a source stops
   at ``max_repeats`` times its own size and the excess goes to the others;
2. *draw*: every block that a source supplies draws its shard.  So the counts of a
   source over the shards are multinomial, while their total is its target, exact to
   one block;
3. *slots*: the n-th block that a source supplies is looked up through that
   source's own pseudorandom permutation of block numbers, so no block is
   taken again before all blocks of the source were taken;
4. *join*: slots and blocks meet on (source, block number).

Everything is DataFrame expressions.  The running positions that packing needs
are summed inside slices of a hash order and carried over from one row per
slice, so a source with a third of all rows is spread over many tasks.

Defined results: NULL and empty texts have size 0 and are never taken; NULL is
a source of its own; repeated rows are packed separately; an empty table gives
an empty mix; extra columns are ignored by the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import documents, hash_slice, word_count
from ledgerlake.session import cut_lineage

BLOCK_WORDS = 128
SHARD_BLOCKS = 4096
ROWS_PER_SLICE = 20_000
# A prime above any number of blocks, so multiplying by it permutes 0..n-1.
STRIDE = 2 ** 62 - 57


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ..., ``cycle``, repeating, in code point order (NULL last).

    ``sources`` has one row per source, so one task can order it.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))


def with_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add ``target``: shares of the total size by ``weight``, none above
    ``max_repeats`` times ``source_size``.

    Sources are filled to a common level per unit of weight.  In the order of
    the level at which each reaches its cap, the first source that the level
    left over by the earlier ones does not fill sets the level.
    """
    cap = F.col("source_size") * max_repeats
    by_level = Window.orderBy((cap / F.col("weight")), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
             / F.sum("weight").over(onward))
    return (sources.withColumn("_level", level)
                   .withColumn("_fits", F.col("_level") * F.col("weight") <= cap)
                   .withColumn("_level", F.first(F.when(F.col("_fits"), F.col("_level")), True)
                                          .over(everything))
                   .withColumn("target", F.least(cap.cast("double"), F.col("_level") * F.col("weight")))
                   .drop("_level", "_fits"))


def permuted(index: Column, n: Column, shift: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0..n-1."""
    wide = index.cast("decimal(18,0)") * F.lit(STRIDE).cast("decimal(19,0)") + F.pmod(shift, n)
    return (wide % n.cast("decimal(18,0)")).cast("long")


def pack(sized: DataFrame, rows: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Lay the rows of each source end to end: ``first`` is the number of the
    source's words before the row.  Needs ``source``, ``row_hash``, ``size``."""
    sliced = sized.withColumn("_slice", hash_slice(F.col("row_hash"), rows, ROWS_PER_SLICE))
    totals = sliced.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    earlier = (Window.partitionBy("source").orderBy("_slice")
                     .rowsBetween(Window.unboundedPreceding, -1))
    carried = totals.select(F.col("source").alias("_source"), F.col("_slice").alias("_of"),
                            F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_carried"))
    inside = (Window.partitionBy("source", "_slice").orderBy("row_hash", "doc_id")
                    .rowsBetween(Window.unboundedPreceding, -1))
    return (sliced.withColumn("first", F.coalesce(F.sum("size").over(inside), F.lit(0)))
                  .join(carried, F.col("source").eqNullSafe(F.col("_source"))
                        & (F.col("_slice") == F.col("_of")))
                  .withColumn("first", F.col("first") + F.col("_carried"))
                  .drop("_slice", "_source", "_of", "_carried"))


def draw_counts(spark: SparkSession, sources: DataFrame, total: int, seed: int,
                shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """Blocks of each source in each output shard: (shard, source, n), multinomial for
    each source.

    ``sources`` gives ``stratum``, the first of the source's ``n_slots`` numbers out of
    ``total``.  The numbers are made and drawn in many tasks, whatever their source.
    """
    shards = max(1, round(total / shard_blocks))
    drawn = spark.range(total).select(
        F.col("id").alias("number"), F.floor(F.col("id") / shard_blocks).alias("cell"),
        F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(shards)).alias("shard"))
    last = F.col("stratum") + F.col("n_slots") - 1
    cells = (sources.where("n_slots > 0")
                    .select("source", "stratum", last.alias("last"),
                            F.explode(F.sequence(F.floor(F.col("stratum") / shard_blocks),
                                                 F.floor(last / shard_blocks))).alias("cell")))
    return (drawn.join(cells, "cell").where("number between stratum and last")
                 .groupBy("shard", "source").agg(F.count(F.lit(1)).alias("n")))


def slots(counts: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """One row per block taken: (shard, source, block)."""
    earlier = (Window.partitionBy("source").orderBy("shard")
                     .rowsBetween(Window.unboundedPreceding, -1))
    numbered = counts.withColumn("_start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    known = sources.select(F.col("source").alias("_source"), "n_blocks")
    each = (numbered.join(known, F.col("source").eqNullSafe(F.col("_source")))
                    .withColumn("_slot", F.explode(F.sequence(F.col("_start"),
                                                              F.col("_start") + F.col("n") - 1))))
    # Every pass over the source's blocks starts the permutation elsewhere.
    turn = F.floor(F.col("_slot") / F.col("n_blocks"))
    block = permuted(F.col("_slot") % F.col("n_blocks"), F.col("n_blocks"),
                     F.xxhash64(F.lit(seed), F.coalesce(F.col("source"), F.lit("")), turn))
    return each.select("shard", "source", block.alias("block"))


def plan_mix(docs: DataFrame, weigh=cyclic_weights, max_repeats: int = 3,
             block_words: int = BLOCK_WORDS, seed: int = 17) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (doc_id, text, source).

    Returns ``rows`` (one per document: doc_id, source, row_hash, size, first),
    ``sources`` (one per source: size, weight, target, blocks and slots) and
    ``pieces`` (one per document and block taken: source, first, from_word,
    n_words, times, shards).
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                    F.xxhash64("doc_id", "text").alias("row_hash")))
    rows = sized.count()
    sources = with_targets(weigh(sized.groupBy("source").agg(F.sum("size").alias("source_size"))),
                           max_repeats)
    blocks = F.ceil(F.col("source_size") / block_words)
    wanted = F.round(F.col("target") * blocks / F.greatest(F.col("source_size"), F.lit(1)))
    order = (Window.orderBy(F.col("source").asc_nulls_last())
                   .rowsBetween(Window.unboundedPreceding, -1))
    sources = cut_lineage(
        sources.withColumn("n_blocks", blocks)
               .withColumn("n_slots", F.coalesce(wanted, F.lit(0)).cast("long"))
               .withColumn("stratum", F.coalesce(F.sum("n_slots").over(order), F.lit(0))))
    total = sources.agg(F.coalesce(F.sum("n_slots"), F.lit(0))).first()[0]
    packed = cut_lineage(pack(sized, rows, block_words))
    taken = (slots(draw_counts(docs.sparkSession, sources, total, seed), sources, seed)
             .groupBy(F.col("source").alias("_source"), F.col("block").alias("_block"))
             .agg(F.count(F.lit(1)).alias("times"), F.collect_list("shard").alias("shards")))
    end = F.col("first") + F.col("size")
    spans = packed.where("size > 0").select(
        "source", "first", end.alias("_end"),
        F.explode(F.sequence(F.floor(F.col("first") / block_words),
                             F.floor((end - 1) / block_words))).alias("block"))
    start = F.greatest(F.col("first"), F.col("block") * block_words)
    pieces = (spans.join(taken, F.col("source").eqNullSafe(F.col("_source"))
                         & (F.col("block") == F.col("_block")))
                   .select("source", "first", (start - F.col("first")).alias("from_word"),
                           (F.least(F.col("_end"), (F.col("block") + 1) * block_words) - start)
                           .alias("n_words"), "times", "shards"))
    return packed, sources, pieces


def _on_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join per-row facts back: a row with words starts at its own position."""
    return left.join(right, F.col("source").eqNullSafe(F.col("_source"))
                     & (F.col("first") == F.col("_first")) & (F.col("size") > 0), "left")


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """Per document: its size, its source's size and target, the words of it that the mix
    takes (repeats counted), its source, and the output shards that take them."""
    packed, sources, pieces = plan_mix(docs, **options)
    taken = (pieces.groupBy(F.col("source").alias("_source"), F.col("first").alias("_first"))
                   .agg(F.sum(F.col("n_words") * F.col("times")).alias("_taken"),
                        F.array_sort(F.array_distinct(F.flatten(F.collect_list("shards")))).alias("shards")))
    known = sources.select(F.col("source").alias("_of"), "source_size", "target")
    return (_on_row(packed, taken).join(known, F.col("source").eqNullSafe(F.col("_of")))
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce(F.col("_taken"), F.lit(0)).alias("taken"), "source",
                    F.coalesce("shards", F.array().cast("array<long>")).alias("shards")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    A document that the mix takes ``k`` times gives ``k`` rows with its
    doc_id.  A row holds the words of the blocks taken at least that often, in
    their order and with the white space before them; a document taken whole
    keeps its text as it is.  ``n_chars``, if present, follows the text.
    """
    packed, _, pieces = plan_mix(docs, **options)
    parts = (pieces.groupBy(F.col("source").alias("_source"), F.col("first").alias("_first"))
                   .agg(F.array_sort(F.collect_list(F.struct("from_word", "n_words", "times")))
                         .alias("_parts")))
    # Rows with the same id and text are interchangeable; a number tells them apart.
    same = Window.partitionBy("_id", "_hash").orderBy("_first")
    chosen = (_on_row(packed, parts).where(F.col("_parts").isNotNull())
              .select(F.col("doc_id").alias("_id"), F.col("row_hash").alias("_hash"), "_first",
                      F.col("size").alias("_size"), "_parts")
              .withColumn("_copy", F.row_number().over(same)).drop("_first"))
    alike = Window.partitionBy("doc_id", "_row_hash").orderBy("_row_hash")
    numbered = (docs.withColumn("_row_hash", F.xxhash64("doc_id", "text"))
                    .withColumn("_number", F.row_number().over(alike)))
    joined = numbered.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id"))
                           & (F.col("_row_hash") == F.col("_hash"))
                           & (F.col("_number") == F.col("_copy")))
    times = F.array_max(F.transform("_parts", lambda p: p["times"]))
    each = joined.withColumn("_time", F.explode(F.sequence(F.lit(1).cast("long"), times)))
    here = F.filter("_parts", lambda p: p["times"] >= F.col("_time"))
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    # As an element of an array, the words are found once for all parts of a text.
    cut = F.get(F.transform(F.array(words), lambda found: F.concat_ws("", F.flatten(F.transform(
        "_here", lambda p: F.slice(found, (p["from_word"] + 1).cast("int"), p["n_words"].cast("int")))))), F.lit(0))
    whole = F.aggregate("_here", F.lit(0).cast("long"), lambda a, p: a + p["n_words"]) == F.col("_size")
    each = each.withColumn("_here", here).withColumn("text", F.when(whole, F.col("text")).otherwise(cut))
    if "n_chars" in docs.columns:
        each = each.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return each.select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents takes of each document."""
    return mix_report(documents(spark, data_dir, "doc_id", "source", "text"))
