"""Judge web addresses: by rules where one fits, by a learned model elsewhere.

A rule names a host and the start of a path, and allows or blocks what it fits; of
several the longest wins.  The addresses that rules settle are labelled examples for
gradient-boosted trees, which judge all others by what an address looks like: its
length and depth, the share of digits, the entropy of its characters, its parameters,
and how often rules block its top-level domain.  Both kinds of examples weigh the same
in total, since rules do not show how common each kind is.

Spark's own functions and trees do all of the work.  The trees learn from at most
``TRAIN_ROWS`` examples, picked by hash; everything else covers all rows.

Defined results: NULL addresses and those without ``://`` have neither host nor path
and fit no rule; repeated rows agree; where rules do not give examples of both kinds,
what they leave open is allowed; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import cut_lineage
from ledgerlake.tables import read_table

# (verdict, host and start of the path).
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))
TRAIN_ROWS = 10_000
TREES = 10
DEPTH = 4
# A top-level domain with few examples keeps close to the overall share of blocked ones.
PRIOR_ROWS = 20
FEATURES = ("length", "depth", "digits", "entropy", "parameters", "suffix_blocked")


def address(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in small letters) and path of a web address."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as (verdict, rule); NULL if none does.  A list for
    tens of rules: each is tried on every row."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, start = rule.partition("/")
        fits = (F.concat(F.lit("."), host).endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Bits per character; the characters are sorted and their runs measured."""
    def grow(state: Column, character: Column) -> Column:
        same = state["last"] == character
        return F.struct(character.alias("last"), F.when(same, state["run"] + 1).otherwise(F.lit(1.0)).alias("run"),
                        F.when(same, state["sum"]).otherwise(state["sum"] + weight(state["run"])).alias("sum"))

    def weight(run: Column) -> Column:
        return run * F.log2(F.greatest(run, F.lit(1.0)))

    characters = F.array_sort(F.regexp_extract_all(text, F.lit(r"([\s\S])"), 1))
    start = F.struct(F.lit("").alias("last"), F.lit(0.0).alias("run"), F.lit(0.0).alias("sum"))
    size = F.greatest(F.char_length(text), F.lit(1)).cast("double")
    return F.aggregate(characters, start, grow, lambda end: F.log2(size) - (end["sum"] + weight(end["run"])) / size)


def with_features(judged: DataFrame) -> DataFrame:
    """Add ``FEATURES`` to ``judged`` (url, host, path, label)."""
    url = F.coalesce(F.col("url"), F.lit(""))
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    length = F.char_length(url).cast("double")
    local = judged.withColumns({
        "length": length,
        "depth": F.regexp_count("path", F.lit("[^/]+")).cast("double"),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1.0)),
        "entropy": entropy(url),
        "parameters": F.regexp_count(query, F.lit("[^&]+")).cast("double"),
        "suffix": F.regexp_extract("host", r"([^.]*)$", 1)})
    # One row for each top-level domain.
    seen = local.groupBy("suffix").agg(F.count("label").alias("labelled"),
                                       F.coalesce(F.sum("label"), F.lit(0.0)).alias("blocked"))
    overall = seen.agg(F.coalesce(F.try_divide(F.sum("blocked"), F.sum("labelled")), F.lit(0.0))).scalar()
    shares = seen.select("suffix", ((F.col("blocked") + PRIOR_ROWS * overall) / (F.col("labelled") + PRIOR_ROWS))
                         .alias("suffix_blocked"))
    return local.join(shares, "suffix", "left")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Host, path, rule, verdict and the model's score (0 to 1, higher: block) for each
    row of ``pages`` (page_id, url); the score is NULL where a rule decides."""
    host, path = address(F.col("url"))
    ruled = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn(
        "found", fitting_rule(F.col("host"), F.col("path"), rules))
    judged = cut_lineage(with_features(ruled.withColumn(
        "label", (F.col("found.verdict") == "block").cast("double"))))
    examples = cut_lineage(judged.where(F.col("label").isNotNull()).select("label", "url", *FEATURES)
                           .orderBy(F.xxhash64("url"), "url").limit(TRAIN_ROWS).drop("url"))
    open_rows = judged.where(F.col("label").isNull())
    sizes = {row["label"]: row["count"] for row in examples.groupBy("label").count().collect()}
    if len(sizes) == 2:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, seed=1)
        weighted = examples.withColumn("weight", F.when(F.col("label") == 1, 1 / sizes[1]).otherwise(1 / sizes[0]))
        scored = trees.fit(vectors.transform(weighted)).transform(vectors.transform(open_rows))
        open_rows = scored.withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    else:
        open_rows = open_rows.withColumn("score", F.lit(0.0))
    names = ("page_id", "host", "path", "rule", "verdict", "score")
    settled = judged.where(F.col("label").isNotNull()).select(
        "page_id", "host", "path", "found.rule", "found.verdict", F.lit(None).cast("double").alias("score"))
    learned = (open_rows.withColumn("rule", F.lit(None).cast("string"))
                        .withColumn("verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow")))
    return settled.unionByName(learned.select(*names))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(read_table(spark, data_dir, "pages", "page_id", "url"))
