"""Write token ids as seekable zstandard files and read documents back.

A file is a row of independent zstandard frames, each with the ids of a few
documents, and a seek table behind them:

    frame            zstandard frame with a content checksum, holding
                     n (uint32), n doc ids (int64), n flags (uint8, 1: the doc
                     id is NULL), n lengths (uint32), then all ids (uint32)
    seek table       one entry for each frame: ENTRY
    trailer          number of frames and MAGIC: TRAILER

All numbers are little-endian.  A reader takes the trailer, then the table,
then only the frames whose range of doc ids it wants.  Each entry has the CRC
of its compressed frame, so damage is found before decompression.

Documents are written in ascending doc_id order (NULL first; rows of one doc_id
by a hash of their text), one file for each range of ids.  A task names its file
anew on every attempt and reports it in the manifest; files of lost attempts are
never read.  NULL and empty texts give the end id alone; an empty table gives
no files.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.common import documents, in_python
from ledgerlake.session import workspace

# Looked up below the folder that TOKENIZER_DIR names where the path is relative.
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
FRAME_IDS = 1 << 16
# Runs in each half of an encoder's memory, and characters encoded at once.
CACHED_RUNS = 500_000
BATCH_CHARS = 1_000_000
# offset, compressed bytes, CRC-32 of them, documents, smallest and largest doc id
ENTRY = struct.Struct("<QIIIqq")
TRAILER = struct.Struct("<I8s")
MAGIC = b"IDFRAMES"
MANIFEST = "part int, path string, n_docs long, n_tokens long, first_id long, last_id long"


class WordEncoder:
    """Token ids of texts, with the ids of the same word looked up once.

    Where a tokenizer lower-cases, drops white space and ends every word with a
    marked token, the words of a text do not influence each other.  Plain texts
    (ASCII and Latin-1 letters, on which every step works letter by letter) are
    then split by the tokenizer's own pattern, and only words not seen lately go
    through the library.  All other texts and tokenizers go through it whole.
    """

    PLAIN = regex.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")

    def __init__(self, path: str):
        path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            setup = json.load(f)
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in setup["added_tokens"]) or "(?!)")
        # Ids of runs between white space: those met lately, and those met before them.
        self.runs: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.split = None
        marker = setup["model"].get("end_of_word_suffix")
        steps = [s["type"] for s in (setup.get("normalizer") or {}).get("normalizers", [])]
        first = ((setup.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
        if marker and steps == ["NFC", "Replace", "Lowercase"] and first.get("invert"):
            self.split = regex.compile(first["pattern"]["Regex"])
            # Single words in small letters need neither the normaliser nor the pattern.
            rest = setup["pre_tokenizer"]["pretokenizers"][1:]
            words = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, *rest]}
            self.by_word = Tokenizer.from_str(json.dumps(setup | {"normalizer": None, "pre_tokenizer": words}))
            vocabulary = self.tokenizer.get_vocab()
            self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends[[i for token, i in vocabulary.items() if token.endswith(marker)]] = True

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word, from one call of the library."""
        found = self.by_word.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(found.ids, "<u4")
        cuts = np.flatnonzero(self.ends[ids]) + 1
        raw, start, known = ids.tobytes(), 0, {}
        for word, cut in zip(words, (4 * cuts).tolist(), strict=True):
            known[word] = raw[start:cut]
            start = cut
        return known

    def recall(self, missing: set[str]) -> None:
        """Look runs up that are not in ``self.runs``, or learn them, all together."""
        if len(self.runs) > CACHED_RUNS:
            # What is not met again before the next change is forgotten.
            self.old, self.runs = self.runs, {}
        known = missing & self.old.keys()
        self.runs.update((run, self.old[run]) for run in known)
        new = {run: self.split.findall(run) for run in missing - known}
        if new:
            ids = self.learn(list({word for words in new.values() for word in words}))
            self.runs.update((run, b"".join([ids[word] for word in words])) for run, words in new.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out, waiting, missing = [], [], set()
        for text in texts:
            if self.split is None or not self.PLAIN.fullmatch(text) or self.special.search(text):
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                out.append(np.array(ids, "<u4").tobytes())
                continue
            runs = text.lower().split()
            ids = list(map(self.runs.get, runs))
            if None in ids:
                gaps = [k for k, known in enumerate(ids) if known is None]
                missing.update([runs[k] for k in gaps])
                waiting.append((len(out), ids, [(k, runs[k]) for k in gaps]))
                out.append(b"")
            else:
                out.append(b"".join(ids))
        if missing:
            self.recall(missing)
            for at, ids, gaps in waiting:
                for k, run in gaps:
                    ids[k] = self.runs[run]
                out[at] = b"".join(ids)
        return out


@lru_cache(maxsize=1)
def encoder_for(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so words stay known."""
    return WordEncoder(path)


def pack_frame(docs: list[tuple[int | None, bytes]]) -> bytes:
    ids = np.array([0 if i is None else i for i, _ in docs], "<i8")
    flags = np.array([i is None for i, _ in docs], "u1")
    lengths = np.array([len(tokens) // 4 for _, tokens in docs], "<u4")
    return b"".join([struct.pack("<I", len(docs)), ids.tobytes(), flags.tobytes(), lengths.tobytes(),
                     *(tokens for _, tokens in docs)])


def unpack_frame(raw: bytes) -> Iterator[tuple[int | None, bytes]]:
    (n,) = struct.unpack_from("<I", raw)
    ids = np.frombuffer(raw, "<i8", n, 4).tolist()
    flags = np.frombuffer(raw, "u1", n, 4 + 8 * n).tolist()
    ends = 4 + 13 * n + 4 * np.cumsum(np.frombuffer(raw, "<u4", n, 4 + 9 * n), dtype=np.int64)
    start = 4 + 13 * n
    for doc_id, missing, end in zip(ids, flags, ends.tolist()):
        yield None if missing else doc_id, raw[start:end]
        start = end


class FrameWriter:
    """Appends documents to one file."""

    def __init__(self, out):
        self.out, self.at, self.table = out, 0, []
        self.waiting, self.bytes = [], 0
        self.pack = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        self.waiting.append((doc_id, tokens))
        self.bytes += len(tokens)
        if self.bytes >= 4 * FRAME_IDS:
            self.flush()

    def flush(self) -> None:
        if self.waiting:
            frame = self.pack.compress(pack_frame(self.waiting))
            known = [i for i, _ in self.waiting if i is not None] or [0]
            self.table.append((self.at, len(frame), zlib.crc32(frame), len(self.waiting), min(known), max(known)))
            self.out.write(frame)
            self.at += len(frame)
            self.waiting, self.bytes = [], 0

    def close(self) -> None:
        self.flush()
        self.out.write(b"".join(ENTRY.pack(*row) for row in self.table))
        self.out.write(TRAILER.pack(len(self.table), MAGIC))


def read_documents(path: str, wanted: set[int] | None = None) -> Iterator[tuple[int | None, bytes]]:
    """(doc_id, ids as bytes) of a file in order; with ``wanted``, only those
    documents, from only the frames that can hold them."""
    store, name = fs.FileSystem.from_uri(path)
    unpack = zstandard.ZstdDecompressor()
    with store.open_input_file(name) as f:
        size = f.size()
        n, magic = TRAILER.unpack(f.read_at(TRAILER.size, size - TRAILER.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        table = f.read_at(n * ENTRY.size, size - TRAILER.size - n * ENTRY.size)
        for at, length, crc, _, low, high in ENTRY.iter_unpack(table):
            if wanted is not None and not any(low <= w <= high for w in wanted):
                continue
            frame = f.read_at(length, at)
            if zlib.crc32(frame) != crc:
                raise ValueError(f"{path} is damaged at byte {at}")
            for doc_id, tokens in unpack_frame(unpack.decompress(frame)):
                if wanted is None or doc_id in wanted:
                    yield doc_id, tokens


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files below ``folder``, which exists.

    Returns the manifest, one row for each file in order, as written.
    """
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, out = encoder_for(tokenizer), None
        n_docs = n_tokens = 0
        first = last = None
        path = f"{folder}/{uuid.uuid4().hex}.ids"
        for batch in batches:
            texts = batch["text"].fillna("")
            # Equal parts of about BATCH_CHARS, whose new words are learned together.
            part = texts.str.len().cumsum() // BATCH_CHARS
            for _, rows in batch.assign(text=texts).groupby(part, sort=True):
                if out is None:
                    store, name = fs.FileSystem.from_uri(path)
                    out = store.open_output_stream(name)
                    writer = FrameWriter(out)
                encoded = encoder.encode(rows["text"].tolist())
                for doc_id, missing, tokens in zip(rows["doc_id"], rows["doc_id"].isna(), encoded):
                    doc_id = None if missing else int(doc_id)
                    writer.add(doc_id, tokens + end)
                    n_docs, n_tokens = n_docs + 1, n_tokens + len(tokens) // 4 + 1
                    first, last = doc_id if first is None else first, doc_id
        if out is not None:
            writer.close()
            out.close()
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "path": [path], "n_docs": [n_docs],
                                "n_tokens": [n_tokens], "first_id": pd.array([first], "Int64"),
                                "last_id": pd.array([last], "Int64")})

    order = [F.col("doc_id").asc_nulls_first(), F.col("_tie")]
    placed = (docs.select("doc_id", "text").withColumn("_tie", F.xxhash64("text"))
                  .repartitionByRange(*order).sortWithinPartitions(*order).drop("_tie"))
    in_python(placed, run, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def token_positions(manifest: DataFrame) -> DataFrame:
    """Read all files of ``manifest`` back: per document its place in the whole
    row of ids, its number of ids and their CRC-32."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                rows = []
                for doc_id, tokens in read_documents(path):
                    rows.append((doc_id, start, len(tokens) // 4, zlib.crc32(tokens)))
                    start += len(tokens) // 4
                out = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                yield out.astype({"doc_id": "Int64"})

    # One row for each file; the files before a file give its first position.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    spread = files.repartition(max(1, manifest.count()), "part").select("path", "start")
    return in_python(spread, run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_documents(docs: DataFrame, tokenizer: str = TOKENIZER) -> DataFrame:
    """Write ``docs`` to files in a new shared folder and read them back."""
    manifest = write_tokens(docs, tokenizer, workspace(docs.sparkSession, "token_frames"))
    return token_positions(manifest)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER) -> DataFrame:
    """Place, length and checksum of every document's token ids."""
    return encoded_documents(documents(spark, data_dir, "doc_id", "text"), tokenizer)
