"""Quality rules: word and repetition counts, and compression bands.

Repetitive text compresses far better than prose, and noise (keys, encoded
data, random characters) hardly at all.  Each text is compressed with zstandard
as a whole and in chunks of a fixed size.  Short texts carry more overhead, so
the accepted band of ratios depends on the length of what was compressed; a
text is rejected if the whole, or more than a fifth of its chunks, falls
outside.  Chunks find a bad stretch that the rest of a long text would hide.

Defined results: NULL and empty texts have no words, fail the base rules and
are not kept; texts too short to compress meaningfully have no band; every row
is judged by itself, so repeated rows agree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.common import documents, in_python

# Accepted ratios (compressed / raw bytes) by raw length: (up to, lowest, highest).
BANDS = ((100, 0.0, float("inf")), (200, 0.45, 1.5), (350, 0.50, 0.90), (500, 0.45, 0.85),
         (1_000, 0.40, 0.80), (2_000, 0.36, 0.75), (5_000, 0.33, 0.70), (20_000, 0.30, 0.65),
         (float("inf"), 0.25, 0.65))
CHUNK_BYTES = 2_000
MAX_BAD_CHUNKS = 0.2
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
SYMBOLS = b"#*$%&|<>"

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, ratio double, bad_chunks double")


def repeated_words(words: list[bytes]) -> int:
    """Words inside any window of five words that occurs more than once."""
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    seen, covered, upto = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if seen[window] > 1:
            covered += at + WINDOW - max(at, upto)
            upto = at + WINDOW
    return covered


def repeated_lines(raw: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def in_band(length: int, ratio: float) -> bool:
    return next(low <= ratio <= high for upto, low, high in BANDS if length <= upto)


def compression(raw: bytes, pack: zstandard.ZstdCompressor) -> tuple[float, float]:
    """(ratio of the whole text, share of its chunks outside their band).

    The last chunk takes the remainder, so that none is too short to judge.
    """
    ratio = len(pack.compress(raw)) / max(1, len(raw))
    n = max(1, len(raw) // CHUNK_BYTES)
    if n == 1:
        return ratio, 0.0
    edges = [k * CHUNK_BYTES for k in range(n)] + [len(raw)]
    bad = sum(not in_band(b - a, len(pack.compress(raw[a:b])) / (b - a))
              for a, b in zip(edges, edges[1:]))
    return ratio, bad / n


def judge(text: str | None, pack: zstandard.ZstdCompressor) -> tuple:
    """All columns of SCHEMA for one text."""
    # Splitting bytes divides at exactly the ASCII white space.
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    letters = len((text or "")) - (len(raw) - sum(map(len, words)))
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
    ratio, bad = compression(raw, pack)
    kept = not failed and in_band(len(raw), ratio) and bad <= MAX_BAD_CHUNKS
    return (len(words), letters, len(raw) - len(raw.translate(None, SYMBOLS)), repeated_lines(raw),
            repeats, failed, kept, ratio, bad)


def judge_texts(docs: DataFrame) -> DataFrame:
    """Counts, ratios and verdict for each row of ``docs`` (doc_id, text)."""
    names = [part.split()[0] for part in SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            rows = [judge(text, pack) for text in batch["text"]]
            out = pd.DataFrame(rows, columns=names)
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_python(docs.select("doc_id", "text"), run, f"doc_id {kind}, {SCHEMA}")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_texts(documents(spark, data_dir, "doc_id", "text"))
