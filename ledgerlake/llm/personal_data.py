"""Find personal data: known forms, and identifiers that their context gives away.

Addresses, card and phone numbers have forms that regular expressions describe.
Other identifiers (a local phone number, a customer number) look like any other
number, but stand in the same places.  The known forms serve as seeds:

1. the words before each seed become a lexical pattern;
2. all documents are read for the places where these patterns occur at all, and
   for identifiers without a known form that follow them;
3. patterns and instances form a graph, which Spark scores in turns: a pattern is
   as good as the share of its places that trusted instances fill, an instance is
   as trusted as its best pattern; seeds are fully trusted;
4. identifiers after patterns that end up good enough are reported with the kind
   of the pattern's seeds.

Patterns go to the tasks in blocks of bounded size.  Documents are not shuffled;
only seeds, patterns and the identifiers found are.

Defined results: NULL and empty texts have no spans; positions count code points,
the end exclusive; repeated rows give the same result each; where no pattern
reaches ``MIN_SEEDS`` seeds, only known forms are reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import documents, in_python
from ledgerlake.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
# Characters that a match can begin with, and the form.  A form that matches within a run
# of these matches from the run's start as well.
EMAIL = r"A-Za-z0-9._%+-", r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"0-9", r"[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# An identifier without a known form: a run with at least four digits, up to a full stop
# behind the last one.
UNKNOWN = re.compile(r"[A-Za-z0-9@._+-]+")
TO_LAST_DIGIT = re.compile(r"[0-9][^0-9.]*(?=[^0-9]*\Z)")
# After patterns of cards and phones, a number may go on behind spaces and brackets.
NUMBER = re.compile(r"(?<![A-Za-z0-9@._+-])\(?[0-9]+(?:[\x20().-]{1,2}[0-9]{2,})*")
# After patterns of addresses, names joined by signs count without digits as well.
HANDLE = re.compile(r"(?<![A-Za-z0-9@._%+-])[A-Za-z0-9%+-]+(?:[@._][A-Za-z0-9%+-]+)+")
DIGIT = re.compile(r"[0-9]")
# Words directly before a place, on its line.
CONTEXT_WORDS = 2
MIN_SEEDS = 5
MIN_SCORE = 0.5
TURNS = 3
BLOCK_PATTERNS = 200_000


def passes_luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        value = int(c) * (1 + k % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


class Form:
    """Finds the leftmost matches that do not overlap, as ``finditer`` does, in time that
    grows with the text: it starts at the beginning of runs and behind the last match."""

    def __init__(self, first: str, pattern: str):
        self.here, self.next = re.compile(pattern), re.compile(f"(?<![{first}]){pattern}")

    def find(self, text: str) -> Iterator[re.Match]:
        at = 0
        while match := self.here.match(text, at) or self.next.search(text, at):
            yield match
            at = match.end()


FIND_EMAIL, FIND_IP = Form(*EMAIL), Form(*IP)


def in_byte(part: str) -> bool:
    digits = part.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every known form, sorted."""
    out = []
    if "@" in text:
        out += [(m.start(), 0, m.end()) for m in FIND_EMAIL.find(text)]
    if DIGIT.search(text):
        out += [(m.start(), 1, m.end()) for m in FIND_IP.find(text) if all(map(in_byte, m[0].split(".")))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                out.append((m.start(), 2, m.end()))
        if "+" in text:
            out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
                    if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out)


def context(text: str, start: int) -> str:
    """The pattern of a place: the last words before it on its line."""
    size = 200
    while True:
        low = max(0, start - size)
        line = text.rfind("\n", low, start) + 1
        words = text[max(low, line):start].lower().split()
        # The first word may be cut where the line goes on before it.
        if line or not low or len(words) > CONTEXT_WORDS:
            return " ".join(words[-CONTEXT_WORDS:])
        size *= 4


def digit_runs(text: str) -> list[tuple[int, int]]:
    """Identifiers without a known form."""
    return [(m.start(), m.start() + TO_LAST_DIGIT.search(m[0]).end()) for m in UNKNOWN.finditer(text)
            if len(DIGIT.findall(m[0])) >= 4]


def unknown_spans(text: str, wanted: dict[str, set[int]]) -> list[tuple[int, int, str]]:
    """(start, end, pattern) of identifiers without a known form directly after a
    pattern; ``wanted`` has the kinds of each pattern's seeds."""
    digits = DIGIT.search(text)
    runs = digit_runs(text) if digits else []
    starts = [start for start, _ in runs]
    taken = bytearray(len(text))
    for start, _, end in known_spans(text):
        taken[start:end] = b"\1" * (end - start)
    out: list[tuple[int, int, str]] = []

    def add(start: int, end: int, kinds: set[int]) -> None:
        if taken.find(1, start, end) < 0:
            pattern = context(text, start)
            if wanted.get(pattern, set()) & kinds:
                out.append((start, end, pattern))
                taken[start:end] = b"\1" * (end - start)

    for m in NUMBER.finditer(text) if digits else ():
        if 4 <= sum(c.isdigit() for c in m[0]) <= 19:
            # The last part may have letters.
            inside = runs[bisect_left(starts, m.start()):bisect_left(starts, m.end())]
            add(m.start(), max([m.end(), *(end for _, end in inside)]), {2, 3})
    for start, end in runs:
        add(start, end, {0, 1, 2, 3})
    for m in HANDLE.finditer(text):
        add(m.start(), m.end(), {0})
    return sorted(out)


def scan(docs: DataFrame) -> DataFrame:
    """Known forms of each row, and its seeds as (pattern, instance, kind)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans, seeds = [], []
            for text in batch["text"]:
                found = known_spans(text or "")
                spans.append([{"start": a, "kind": k, "end": b} for a, k, b in found])
                seeds.append([{"pattern": context(text, a), "instance": text[a:b], "kind": k} for a, k, b in found])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "base": spans, "seeds": seeds})

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_python(keyed, run, f"doc_id {kind}, text_hash long, base array<struct<start:int,kind:int,end:int>>, "
                                  "seeds array<struct<pattern:string,instance:string,kind:int>>")


def places(docs: DataFrame, patterns: dict[str, set[int]]) -> DataFrame:
    """Where a block of patterns occurs: rows without a start count a pattern's
    places in a batch, the others are identifiers without a known form."""
    sent = docs.sparkSession.sparkContext.broadcast(patterns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = sent.value
        for batch in batches:
            counts: Counter = Counter()
            rows = []
            for text, text_hash in zip(batch["text"], batch["text_hash"]):
                here: Counter = Counter()
                for line in (text or "").lower().split("\n"):
                    words = line.split()
                    # Two words are a place only if something follows them.
                    here.update(p for p in map(" ".join, zip(words, words[1:-1])) if p in wanted)
                counts.update(here)
                if here:
                    rows += [(pattern, 0, text_hash, start, end, text[start:end])
                             for start, end, pattern in unknown_spans(text, wanted)]
            rows += [(p, n, None, None, None, None) for p, n in counts.items()]
            names = ["pattern", "n", "text_hash", "start", "end", "instance"]
            columns = dict(zip(names, zip(*rows))) if rows else {name: [] for name in names}
            # Nullable integers: as floats, hashes would lose their last digits.
            yield pd.DataFrame({name: pd.array(values, "Int64") if name in ("text_hash", "start", "end")
                                else pd.Series(values, dtype=object) for name, values in columns.items()}, columns=names)

    keyed = docs.select("text", F.xxhash64("text").alias("text_hash"))
    return in_python(keyed, run, "pattern string, n long, text_hash long, start int, end int, instance string")


def good_patterns(seeds: DataFrame, found: DataFrame) -> DataFrame:
    """Score the graph of patterns and instances; (pattern, kind) worth trusting."""
    total = found.groupBy("pattern").agg(F.sum("n").alias("places"))
    unseen = found.where("start is not null").groupBy("pattern", "instance").agg(F.count(F.lit(1)).alias("times"))
    known = seeds.groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("trusted"),
                                                 F.count_distinct("instance").alias("seeds"))
    graph = known.join(total, "pattern").where(F.col("seeds") >= MIN_SEEDS)
    scores = graph.withColumn("score", F.least(F.lit(1.0), F.col("trusted") / F.greatest("places", "trusted")))
    for _ in range(TURNS):
        trust = (unseen.join(scores.select("pattern", "kind", "score"), "pattern")
                       .groupBy("instance", "kind").agg(F.max("score").alias("trust")))
        gained = (unseen.join(trust, "instance").groupBy("pattern", "kind")
                        .agg(F.sum(F.col("times") * F.col("trust")).alias("gained")))
        scores = cut_lineage(
            graph.join(gained, ["pattern", "kind"], "left")
                 .withColumn("score", F.least(F.lit(1.0), (F.col("trusted") + F.coalesce(F.col("gained"), F.lit(0.0)))
                                              / F.greatest("places", "trusted")))
                 .drop("gained"))
    best = Window.partitionBy("pattern").orderBy(F.col("score").desc(), "kind")
    return (scores.where(F.col("score") >= MIN_SCORE).withColumn("_nth", F.row_number().over(best))
                  .where("_nth = 1").select("pattern", "kind"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``found``: arrays of (start, kind, end), sorted;
    kinds are positions in KINDS, and ``found`` adds what patterns discover."""
    scanned = cut_lineage(scan(docs))
    seeds = (scanned.select(F.explode("seeds").alias("s")).select("s.*")
                    .where(F.size(F.split("pattern", " ")) == CONTEXT_WORDS))
    patterns = (seeds.groupBy("pattern", "kind").agg(F.count_distinct("instance").alias("n"))
                     .where(F.col("n") >= MIN_SEEDS).groupBy("pattern").agg(F.collect_set("kind").alias("kinds")))
    blocks = -(-patterns.count() // BLOCK_PATTERNS)
    if not blocks:
        return scanned.select("doc_id", "base", F.col("base").alias("found"))
    of = F.pmod(F.xxhash64("pattern"), F.lit(blocks))
    found = cut_lineage(reduce(DataFrame.unionByName, [
        places(docs, {r["pattern"]: set(r["kinds"]) for r in patterns.where(of == b).collect()}) for b in range(blocks)]))
    extra = (found.where("start is not null").join(good_patterns(seeds, found), "pattern")
                  .groupBy(F.col("text_hash").alias("_text"))
                  .agg(F.collect_set(F.struct("start", "kind", "end")).alias("_extra")))
    return (scanned.join(extra, F.col("text_hash") == F.col("_text"), "left")
                   .select("doc_id", "base", F.when(F.col("_extra").isNull(), F.col("base")).otherwise(
                       F.array_sort(F.concat("base", "_extra"))).alias("found")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document."""
    found = find_personal_data(documents(spark, data_dir, "doc_id", "text"))
    names = F.array(*[F.lit(kind) for kind in KINDS])

    def joined(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(order: int):
        return F.size(F.filter("base", lambda s: s["kind"] == order)).cast("long").alias(f"n_{KINDS[order]}")

    return found.select("doc_id", *[count(k) for k in range(len(KINDS))],
                        F.sha2(joined("base").cast("binary"), 256).alias("base_sha256"), joined("found").alias("spans"))
