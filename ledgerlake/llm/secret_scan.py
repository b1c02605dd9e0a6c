"""Find secrets: known forms, and strings that only chance explains.

Known forms are assignments to a secret's name, access key ids and long
hexadecimal strings.  Keys without such a form show in their letters: a key is
drawn at random from an alphabet, while names and numbers are not.  Each long
run of key characters with a digit is tested as follows:

* its encoding is inferred from its characters (hexadecimal, base 32, letters
  and digits, base 64);
* three tests measure how even its use of that alphabet is (chi-squared), how often
  it runs from one part of the alphabet into another, and how far neighbours are
  correlated.  None of them may contradict a random draw;
* names and numbers glued together repeat letters, stay in a part of the alphabet and
  have correlated neighbours.  How far such strings stray in the three tests is known
  for each encoding, so the tests together give the chance that a name looks as random
  as this string: its p-value.  The same deviation says less about a short string;
* within each band of lengths, the Benjamini-Hochberg procedure picks the strings to
  report, so that few of them are names.

All of it is column expressions.  Java's regular expressions give matches but no
positions; these follow from the lengths of the matches and of the text between.

Defined results: NULL and empty texts have no spans; positions count code
points, the end exclusive; repeated rows give the same result each.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import documents
from ledgerlake.session import cut_lineage

# kind, pattern, group whose length counts, least length
FORMS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}"
CAPITALS, SMALL, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Parts of each alphabet, in order of choice; then what names and numbers score in the
# tests (share of equal pairs, changes of part, correlation) as mean and spread of one
# character, and the spread of the three together.
ENCODINGS = (
    ((DIGITS, "abcdef"), ((0.130, 0.19), (0.077, 0.35), (0.593, 0.79), 2.42)),
    ((DIGITS, "ABCDEF"), ((0.130, 0.19), (0.077, 0.35), (0.593, 0.79), 2.42)),
    (("ABCDEFGHIJKLM", "NOPQRSTUVWXYZ234567"), ((0.066, 0.11), (0.401, 0.70), (0.475, 0.98), 2.24)),
    ((CAPITALS, SMALL, DIGITS), ((0.056, 0.11), (0.173, 0.84), (0.587, 1.53), 2.47)),
    ((CAPITALS, SMALL, DIGITS, "+/-_"), ((0.062, 0.10), (0.330, 0.85), (0.425, 1.70), 2.09)),
)
# Least |z| at which one of the three tests contradicts randomness (p about 0.001).
CONTRADICTION = 3.3
FALSE_DISCOVERIES = 0.01
BANDS = (24, 32, 48, 64)
MOST_EVIDENCE = 3_000


def spans(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Matches as an array of (start, end, found), leftmost and not overlapping;
    those whose ``group`` has fewer than ``least`` characters are dropped."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    between = F.split(text, pattern, -1)
    each = F.arrays_zip(found.alias("m"), measured.alias("g"), F.slice(between, 1, F.size(found)).alias("b"))
    empty = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["b"])
        end = start + F.length(match["m"])
        span = F.struct(start.alias("start"), end.alias("end"), match["m"].alias("found"))
        return F.struct(end.alias("at"), F.when(F.length(match["g"]) >= least, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(each, start, step, lambda s: s["spans"])).otherwise(empty)


def total(values: Column, term) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, v: a + term(v))


def by_encoding(found: Column, value) -> Column:
    """``value`` (of an entry of ENCODINGS) for the first alphabet that has all characters."""
    return F.coalesce(*[F.when(found.rlike(f"^[{''.join(entry[0])}]+$"), value(entry)) for entry in ENCODINGS[:-1]],
                      value(ENCODINGS[-1]))


def randomness(found: Column) -> Column:
    """Struct of ``plausible`` (no test contradicts randomness over the inferred alphabet)
    and ``evidence``: minus 100 times the decimal logarithm of the p-value, rounded down."""
    letters = F.split(found, "")
    n = F.length(found).cast("double")
    alphabet = by_encoding(found, lambda e: F.lit("".join(e[0])))
    parts = by_encoding(found, lambda e: F.lit("".join(str(k) * len(part) for k, part in enumerate(e[0]))))
    # For each part of the alphabet, the chance that a random character lies in it, squared.
    staying = by_encoding(found, lambda e: F.lit(sum(len(p) ** 2 for p in e[0]) / len("".join(e[0])) ** 2))
    size = F.length(alphabet)
    counts = F.transform(F.array_distinct(letters), lambda c: F.size(F.filter(letters, lambda x: x == c)))
    squares = total(counts, lambda c: c * c)
    chi_z = (squares * size / n - n - (size - 1)) / F.sqrt(2.0 * (size - 1) * (n - 1) / n)
    codes = F.transform(letters, lambda c: F.instr(alphabet, c) - (size + 1) / 2)
    kinds = F.split(F.call_function("translate", found, alphabet, parts), "")

    def neighbours(values: Column, term) -> Column:
        return F.aggregate(F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values) - 1), term),
                           F.lit(0.0), lambda a, v: a + v)

    changes = neighbours(kinds, lambda a, b: (a != b).cast("double")) / (n - 1)
    changes_z = (changes - (1 - staying)) * F.sqrt((n - 1) / (staying * (1 - staying)))
    serial = neighbours(codes, lambda a, b: (a * b).cast("double")) / F.greatest(
        total(codes, lambda v: v * v), F.lit(1e-9))
    # Keys that people make up change more often than chance would: only few changes count.
    plausible = F.greatest(F.abs(chi_z), -changes_z, F.abs(serial * F.sqrt(n))) < CONTRADICTION

    def unlike_names(entry) -> Column:
        (pairs, a), (change, b), (link, c), together = entry[1]
        equal = (squares - n) / (n * (n - 1))
        return ((pairs - equal) / a + (changes - change) / b + (link - serial) / c) * F.sqrt(n) / together

    z = F.greatest(by_encoding(found, unlike_names), F.lit(0.0))
    # The upper tail of the normal distribution, to about a hundredth.
    evidence = (0.717 * z + 0.416 * z * z + math.log(2)) * (100 / math.log(10))
    return F.struct(plausible.alias("plausible"), F.least(F.floor(evidence), F.lit(MOST_EVIDENCE)).cast("int").alias("evidence"))


def band(length: Column) -> Column:
    out = F.lit(len(BANDS))
    for k in reversed(range(len(BANDS))):
        out = F.when(length < BANDS[k], k).otherwise(out)
    return out


def limits(tested: DataFrame) -> list[int]:
    """The least evidence to report in each band of lengths.

    Evidence has at most ``MOST_EVIDENCE`` steps, so there are few different values,
    however many strings were tested.
    """
    seen = (tested.select(F.explode("tested").alias("t"))
                  .groupBy(band(F.col("t.end") - F.col("t.start")).alias("band"), F.col("t.evidence").alias("evidence"))
                  .agg(F.count(F.lit(1)).alias("n")).collect())
    out = []
    for k in range(len(BANDS) + 1):
        ranked = sorted(((r["evidence"], r["n"]) for r in seen if r["band"] == k), reverse=True)
        m, upto, limit = sum(n for _, n in ranked), 0, MOST_EVIDENCE + 1
        for evidence, n in ranked:
            upto += n
            limit = evidence if 10 ** (-evidence / 100) <= FALSE_DISCOVERIES * upto / m else limit
        out.append(limit)
    return out


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``base`` and ``found``: arrays of (start,
    order, kind, end), sorted; ``found`` adds strings that look random."""
    text = F.coalesce(F.col("text"), F.lit(""))
    raw = docs.select("doc_id", *[spans(text, p, g, least).alias(kind) for kind, p, g, least in FORMS],
                      spans(text, RUN).alias("runs"))

    def tag(column: str, order: int, kind: str) -> Column:
        return F.transform(column, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"),
                                                      F.lit(kind).alias("kind"), s["end"].alias("end")))

    known = F.array_sort(F.concat(*[tag(kind, k, kind) for k, (kind, *_) in enumerate(FORMS)]))
    based = raw.select("doc_id", known.alias("base"), "runs")
    unknown = F.filter("runs", lambda r: ~F.exists("base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    tested = F.transform(unknown, lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"),
                                                     randomness(r["found"]).alias("r")))
    flat = F.transform(tested, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"),
                                                  t["r"]["plausible"].alias("plausible"), t["r"]["evidence"].alias("evidence")))
    judged = cut_lineage(based.select("doc_id", "base", flat.alias("tested")))
    least = F.array(*[F.lit(limit) for limit in limits(judged)])
    chosen = F.filter("tested", lambda t: t["plausible"]
                      & (t["evidence"] >= F.get(least, band(t["end"] - t["start"]))))
    extra = F.transform(chosen, lambda s: F.struct(s["start"].alias("start"), F.lit(len(FORMS)).alias("order"),
                                                   F.lit("random").alias("kind"), s["end"].alias("end")))
    return judged.select("doc_id", "base", F.array_sort(F.concat("base", extra)).alias("found"))


def span_text(found: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document."""
    found = find_secrets(documents(spark, data_dir, "doc_id", "text"))
    return found.select(
        "doc_id", *[count_of(kind) for kind, *_ in FORMS],
        F.sha2(span_text("base").cast("binary"), 256).alias("base_sha256"), span_text("found").alias("spans"))
