"""Score documents for toxicity with a linear-chain conditional random field.

Only whole documents carry labels, so the labels of words are derived first:
words, and beginnings of words, that turn up in toxic documents far more often
than in others mark a word; marked words of toxic documents are labelled toxic,
all other words are not.  A chain of two states is trained on these words.  What
a word says is how strong its mark is; what its neighbours say comes through the
transitions.  Forward-backward gives every word's probability of being toxic.  A
document's score follows from the expected number of toxic words and their share,
calibrated on the labelled documents; its offending spans are the runs of words
that are more likely toxic than not.

A chain covers ``CHAIN`` words; longer texts are several chains, so any length
is scored whole.

The model is fitted on the driver from at most ``MAX_EXAMPLES`` labelled
documents, the first in the order of a hash of their id.  Scoring covers all
documents and reads nothing but their text.

Defined results: NULL and empty texts have no toxic words and get the score of
such texts; labels that are NULL are ignored; rows with one doc_id are scored
each by its own text; without toxic examples every score is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import documents, in_python
from ledgerlake.tables import read_table

MAX_EXAMPLES = 5_000
MAX_EXAMPLE_BYTES = 32 << 20
CHAIN = 64
# A mark needs this many toxic documents, and to be so much likelier there.
MIN_DOCUMENTS = 5
MIN_ODDS = 8.0
# Lengths of the beginnings that can mark a word.
BEGINNINGS = (5, 6, 7, 8)
LEVELS = 8
BATCH = 500
CACHED_WORDS = 500_000
WORDS = re.compile(r"[^\W\d_]+")


def marks_of(word: str) -> list[str]:
    """A word and its beginnings (with a dash), each of which may be a mark."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


def forward_backward(levels: np.ndarray, lengths: np.ndarray, emit: np.ndarray, step: np.ndarray,
                     weight: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Probability of state 1 at each place, and the expected number of each pair
    of states, chains counted by ``weight``.

    ``levels``: chains by places; ``emit``: score of state 1 by level; ``step``:
    scores of transitions.  Two states need one number each way: the odds of
    state 1 given what lies before (``ahead``) and after (``behind``).
    """
    n, width = levels.shape
    says = np.exp(emit)[levels.T]
    (m00, m01), (m10, m11) = np.exp(step)
    ahead, behind = np.empty((width, n)), np.ones((width, n))
    ahead[0] = says[0]
    for t in range(1, width):
        ahead[t] = says[t] * (m01 + m11 * ahead[t - 1]) / (m00 + m10 * ahead[t - 1])
    pairs = np.zeros((2, 2))
    for t in range(width - 2, -1, -1):
        live = lengths > t + 1
        later = says[t + 1] * behind[t + 1]
        parts = (m00 + 0 * later, m01 * later, m10 * ahead[t], m11 * ahead[t] * later)
        share = live * weight / sum(parts)
        pairs += np.reshape([(part * share).sum() for part in parts], (2, 2))
        behind[t] = np.where(live, (m10 + m11 * later) / (m00 + m01 * later), 1.0)
    odds = ahead * behind
    return (odds / (1 + odds)).T * (np.arange(width) < lengths[:, None]), pairs


def chains(levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's levels as rows of CHAIN places, and the length of each row."""
    rows = -(-len(levels) // CHAIN)
    out = np.zeros(rows * CHAIN, np.int64)
    out[:len(levels)] = levels
    lengths = np.full(rows, CHAIN)
    if rows:
        lengths[-1] = len(levels) - (rows - 1) * CHAIN
    return out.reshape(rows, CHAIN), lengths


@dataclass
class Model:
    """Marks with their levels, the chain's weights, and the calibration."""

    marks: dict[str, int]
    emit: np.ndarray
    step: np.ndarray
    weights: np.ndarray

    def __post_init__(self):
        self.seen: dict[str, int] = {}
        # Chains without a mark are alike but for their length.
        lengths = np.arange(1, CHAIN + 1)
        self.quiet = forward_backward(np.zeros((CHAIN, CHAIN), np.int64), lengths, self.emit, self.step)[0].sum(1)

    def level(self, word: str) -> int:
        found = self.seen.get(word)
        if found is None:
            if len(self.seen) >= CACHED_WORDS:
                self.seen.clear()
            found = self.seen[word] = max(self.marks.get(m, 0) for m in marks_of(word))
        return found

    def levels(self, text: str) -> np.ndarray:
        known, words = self.seen, WORDS.findall(text.lower())
        try:
            return np.array([known[w] for w in words], np.int64)
        except KeyError:
            return np.array([self.level(w) for w in words], np.int64)

    def read(self, texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Per text (number of words, expected toxic words), and each word's
        probability (left at 0 in chains without a mark)."""
        levels = [self.levels(text) for text in texts]
        parts = [chains(own) for own in levels]
        rows, lengths = (np.concatenate(part) for part in zip(*parts))
        owner = np.repeat(np.arange(len(texts)), [len(r) for r, _ in parts])
        marked = rows.any(1)
        likely = np.zeros(rows.shape)
        expected = np.zeros(len(rows))
        expected[~marked] = self.quiet[lengths[~marked] - 1]
        if marked.any():
            likely[marked], _ = forward_backward(rows[marked], lengths[marked], self.emit, self.step)
            expected[marked] = likely[marked].sum(1)
        starts = np.cumsum([0] + [len(r) for r, _ in parts])
        words = [likely[a:b].reshape(-1)[:len(own)] for a, b, own in zip(starts, starts[1:], levels)]
        return np.column_stack([[len(own) for own in levels], np.bincount(owner, expected, len(texts))]), words

    def score(self, facts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(inputs(facts) @ self.weights, -30, 30)))


def inputs(facts: np.ndarray) -> np.ndarray:
    """Inputs of the calibration from (words, expected toxic words)."""
    n, expected = np.atleast_2d(facts).T
    share = expected / np.maximum(n, 1)
    return np.column_stack([np.ones(len(n)), np.log1p(expected), np.minimum(100 * share, 5), np.minimum(expected, 1)])


def find_marks(texts: list[str], toxic: np.ndarray) -> dict[str, int]:
    """Levels of the marks: 1 for the weakest to LEVELS - 1 for the strongest."""
    bad, good = Counter(), Counter()
    for text, label in zip(texts, toxic):
        (bad if label else good).update({m for w in set(WORDS.findall(text.lower())) for m in marks_of(w)})
    odds = ((toxic == 0).sum() + 1) / ((toxic == 1).sum() + 1)
    out = {}
    for mark, n in bad.items():
        ratio = (n + 0.5) / (good[mark] + 0.5) * odds
        if n >= MIN_DOCUMENTS and ratio >= MIN_ODDS:
            out[mark] = min(LEVELS - 1, 1 + int(math.log2(ratio / MIN_ODDS)))
    return out


def fit(texts: list[str], toxic: np.ndarray, turns: int = 150) -> Model | None:
    """Train on labelled texts; None without examples of both kinds."""
    if not (toxic == 1).any() or not (toxic == 0).any():
        return None
    model = Model(find_marks(texts, toxic), np.zeros(LEVELS), np.zeros((2, 2)), np.zeros(4))
    rows, lengths, truth = [], [], []
    for text, label in zip(texts, toxic):
        r, n = chains(model.levels(text))
        rows.append(r)
        lengths.append(n)
        truth.append((r > 0) & bool(label))
    rows, lengths, truth = np.concatenate(rows), np.concatenate(lengths), np.concatenate(truth).astype(np.int64)
    # Chains that are equal in levels and labels are trained once, by their number.
    packed, weight = np.unique(np.column_stack([rows * 2 + truth, lengths]).astype(np.int16), axis=0, return_counts=True)
    packed = packed.astype(np.int64)
    rows, truth, lengths = packed[:, :-1] // 2, packed[:, :-1] % 2, packed[:, -1]
    inside = np.arange(CHAIN) < lengths[:, None]
    times = np.broadcast_to(weight[:, None], rows.shape)
    seen = np.bincount(rows[inside], (truth * times)[inside], LEVELS)
    follow = inside[:, 1:]
    moves = np.bincount((truth[:, :-1] * 2 + truth[:, 1:])[follow], times[:, 1:][follow], 4).reshape(2, 2)
    used = np.bincount(rows[inside], times[inside], LEVELS) + 10
    emit, step = np.zeros(LEVELS), np.zeros((2, 2))
    speed = [np.zeros(LEVELS), np.zeros((2, 2))]
    for _ in range(turns):
        likely, pairs = forward_backward(rows, lengths, emit, step, weight)
        hopes = np.bincount(rows[inside], (likely * times)[inside], LEVELS)
        # Each weight moves by its error relative to how often it applies.
        speed[0] = 0.5 * speed[0] + 2.0 * ((seen - hopes) / used - 0.002 * emit)
        speed[1] = 0.5 * speed[1] + 1.0 * ((moves - pairs) / used.sum() - 0.002 * step)
        emit, step = emit + speed[0], step + speed[1]
    model = Model(model.marks, emit, step, np.zeros(4))
    facts = np.concatenate([model.read(texts[k:k + BATCH])[0] for k in range(0, len(texts), BATCH)])
    x, weights = inputs(facts), np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(4), slope)
    model.weights = weights
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Model | None:
    """Fit on the labelled documents that are not held out: at most ``max_examples``, and
    no more than ``MAX_EXAMPLE_BYTES`` of text, picked by hash."""
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
                   .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    examples = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
                    .select("text", "toxic", F.xxhash64("doc_id", "text").alias("order"))
                    .orderBy("order").limit(max_examples))
    so_far = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(Window.orderBy("order"))
    rows = examples.withColumn("bytes", so_far).where(F.col("bytes") <= MAX_EXAMPLE_BYTES).drop("bytes").collect()
    return fit([r["text"] or "" for r in rows], np.array([int(r["toxic"] > 0) for r in rows], np.int64))


def toxic_spans(text: str, likely: np.ndarray) -> list[dict[str, int]]:
    """Runs of words that are more likely toxic than not."""
    toxic, found = np.flatnonzero(likely >= 0.5).tolist(), []
    if toxic:
        # Lower-casing may, rarely, split a word and so add places at the end.
        places = [m.span() for m in WORDS.finditer(text)]
        for t in toxic:
            if t < len(places):
                start, end = places[t]
                if found and t and found[-1]["end"] == places[t - 1][1]:
                    found[-1]["end"] = end
                else:
                    found.append({"start": start, "end": end})
    return found


def score_texts(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``toxicity`` and ``toxic_spans`` (code points, end exclusive), which
    take the place of columns with these names."""
    docs = docs.drop("toxicity", "toxic_spans")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        judge = sent.value
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                part = batch.iloc[start:start + BATCH]
                texts = [text or "" for text in part["text"]]
                if judge is None:
                    yield part.assign(toxicity=0.0, toxic_spans=[[] for _ in texts])
                    continue
                facts, likely = judge.read(texts)
                yield part.assign(toxicity=judge.score(facts), toxic_spans=list(map(toxic_spans, texts, likely)))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return in_python(docs, run, f"{fields}, toxicity double, toxic_spans array<struct<start:int,end:int>>")


def without_toxic(docs: DataFrame, model: Model | None) -> DataFrame:
    """The rows of ``docs`` that are more likely clean than toxic, with all their columns."""
    own = {name: f"_own_{name}" for name in ("toxicity", "toxic_spans") if name in docs.columns}
    clean = score_texts(docs.withColumnsRenamed(own), model).where(F.col("toxicity") < 0.5)
    return (clean.drop("toxicity", "toxic_spans").withColumnsRenamed({own[name]: name for name in own})
                 .select(*docs.columns))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of the others."""
    docs = documents(spark, data_dir, "doc_id", "text")
    scored = score_texts(docs, fit_on(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans")
