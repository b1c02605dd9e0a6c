"""Turn documents into fill-in-the-middle examples with piece tables.

A model learns to fill gaps from texts whose middle comes last.  Nothing is copied
to move the parts: a document is a list of pieces, each a (buffer, start, end) that
points into bytes which never change, here the text and the sentinels.  Cutting a
document splits pieces, a form puts the parts in another order, and the order's
inverse restores the text from the output.  Hashes read the pieces one by one.

A text is cut between tokens, which are runs of letters and single other characters.
Where it is cut, and whether and how it is rearranged, depends on the seed and doc_id
alone, so reruns agree however the table is partitioned.

Defined results: NULL texts are empty; empty texts, and texts that hold a sentinel,
stay plain; a missing doc_id counts as empty text in the draw; every row is
rearranged by itself, so repeated rows agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from ledgerlake.llm.common import documents
from ledgerlake.session import ship_package

Piece = tuple[bytes, int, int]

# Sentinels of prefix, middle and suffix.
SENTINELS = (b"<P>", b"<M>", b"<S>")
PREFIX, MIDDLE, SUFFIX = range(3)
# The order of the parts in each form.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}


def cut(pieces: Sequence[Piece], at: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces before and after byte ``at`` of what ``pieces`` spell."""
    before, after = [], []
    for buffer, start, end in pieces:
        middle = min(max(start, start + at), end)
        if start < middle:
            before.append((buffer, start, middle))
        if middle < end:
            after.append((buffer, middle, end))
        at -= end - start
    return before, after


def spell(pieces: Sequence[Piece]) -> bytes:
    return b"".join(memoryview(buffer)[start:end] for buffer, start, end in pieces)


def digest(pieces: Sequence[Piece]) -> str:
    """SHA-256 of what the pieces spell, without joining them."""
    hashed = hashlib.sha256()
    for buffer, start, end in pieces:
        hashed.update(memoryview(buffer)[start:end])
    return hashed.hexdigest()


def token_starts(raw: bytes) -> np.ndarray:
    """Where the tokens of a UTF-8 text begin."""
    codes = np.frombuffer(raw, np.uint8)
    letter = ((codes | 0x20) >= ord("a")) & ((codes | 0x20) <= ord("z"))
    inside = (codes & 0xC0) == 0x80  # the later bytes of a character
    inside[1:] |= letter[1:] & letter[:-1]
    return np.flatnonzero(~inside)


def characters(pieces: Sequence[Piece]) -> int:
    return sum(int(np.count_nonzero((np.frombuffer(buffer, np.uint8)[start:end] & 0xC0) != 0x80))
               for buffer, start, end in pieces)


def draw(seed: int, doc_id) -> list[int]:
    """Four numbers below 2**32 that belong to this document."""
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(drawn[k:k + 8], 16) for k in range(0, 32, 8)]


def arrange(raw: bytes, numbers: list[int], plain_from: int, spm_below: int) -> tuple:
    """(tokens, form, parts of the text, pieces of the output)."""
    whole = [(raw, 0, len(raw))]
    starts = token_starts(raw)
    n = len(starts)
    if not raw or numbers[2] % 100 >= plain_from or any(mark in raw for mark in SENTINELS):
        return n, "plain", None, whole
    first, second = sorted(number % (n + 1) for number in numbers[:2])
    edge = [int(starts[k]) if k < n else len(raw) for k in (first, second)]
    prefix, rest = cut(whole, edge[0])
    middle, suffix = cut(rest, edge[1] - edge[0])
    form = "spm" if numbers[3] % 100 < spm_below else "psm"
    parts = (prefix, middle, suffix)
    output = [piece for part in FORMS[form]
              for piece in ((SENTINELS[part], 0, len(SENTINELS[part])), *parts[part])]
    return n, form, parts, output


def restore(output: bytes, form: str) -> list[Piece]:
    """The pieces of ``output`` that spell the text it was made from."""
    rest = [(output, 0, len(output))]
    if form == "plain":
        return rest
    order = FORMS[form]
    parts: dict[int, list[Piece]] = {}
    for part, following in zip(order, (*order[1:], None)):
        _, rest = cut(rest, len(SENTINELS[part]))
        start = len(output) - sum(end - begin for _, begin, end in rest)
        end = len(output) if following is None else output.index(SENTINELS[following], start)
        parts[part], rest = cut(rest, end - start)
    return [piece for part in (PREFIX, MIDDLE, SUFFIX) for piece in parts[part]]


def _columns(rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> list[pa.Array]:
    values = zip(*rows) if rows else [()] * len(fields)
    return [pa.array(column, kind) for column, (_, kind) in zip(values, fields)]


def _with_columns(df: DataFrame, run: Callable[..., tuple], inputs: Sequence[str],
                  fields: list[tuple[str, pa.DataType]], drop: Sequence[str] = ()) -> DataFrame:
    """``df`` with what ``run`` makes of each row's ``inputs``, without the columns in
    ``drop``.  All others pass through as they are."""
    names = [name for name, _ in fields]
    kept = [f for f in df.schema if f.name not in (*drop, *names)]
    schema = T.StructType(kept + [T.StructField(name, from_arrow_type(kind)) for name, kind in fields])

    def batches(arriving: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arriving:
            rows = [run(*values) for values in zip(*(batch.column(name).to_pylist() for name in inputs))]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + _columns(rows, fields),
                                             [f.name for f in schema])

    ship_package(df.sparkSession)
    return df.mapInArrow(batches, schema)


def rearranged(docs: DataFrame, seed: int = 1, plain_from: int = 90, spm_below: int = 20) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) as a fill-in-the-middle example.

    ``plain_from`` is the percentage of documents to rearrange, ``spm_below`` the
    percentage of those whose suffix comes first.  Returns doc_id, n (tokens), form,
    the characters of prefix and middle, the output as UTF-8 and its hash.
    """
    def run(doc_id, raw) -> tuple:
        n, form, parts, output = arrange(raw, draw(seed, doc_id), plain_from, spm_below)
        sizes = (None, None) if parts is None else (characters(parts[PREFIX]), characters(parts[MIDDLE]))
        return n, form, *sizes, spell(output), digest(output)

    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("raw"))
    return _with_columns(texts, run, ["doc_id", "raw"], [
        ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
        ("output", pa.binary()), ("output_sha256", pa.string())], drop=["raw"])


def restored(examples: DataFrame) -> DataFrame:
    """``examples`` with ``text``, the UTF-8 bytes that ``output`` and ``form`` were made
    from, and its hash, in place of ``output``."""
    def run(form, output) -> tuple:
        pieces = restore(output, form)
        return spell(pieces), digest(pieces)

    return _with_columns(examples, run, ["form", "output"],
                         [("text", pa.binary()), ("restored_sha256", pa.string())], drop=["output"])


def document_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was rearranged, with hashes of the output and of the text
    restored from it."""
    return restored(rearranged(documents(spark, data_dir, "doc_id", "text"))).drop("text")
