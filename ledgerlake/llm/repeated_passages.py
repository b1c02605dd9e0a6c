"""Remove passages that an earlier document already has, keeping the first copy.

Every byte covered by a string of ``LENGTH`` bytes that also occurs in a document
with a smaller doc_id goes.  A suffix array over the corpus would show these
strings: wherever neighbours in suffix order agree on ``LENGTH`` bytes, the
previous or next entry from an earlier document is an earlier match (the longest
previous factor).  One array over the corpus does not fit anywhere, so the
suffixes are dealt out such that equal strings always meet:

1. *Stretches.*  The least hash among the short pieces of a string picks its
   bucket.  Neighbouring strings mostly share that piece, so a text becomes a few
   stretches, each with all strings that share their piece.  Only hashes are sent: of
   the stretch, and of the piece with ``SIDE`` bytes before and behind it.  Later
   copies within a batch of texts are settled there.
2. *Matches.*  In a bucket, equal stretches are settled by their smallest doc_id.
   Two others can only share a string if they share the bytes on one side of the
   piece; the text of those that do is fetched.  A piece that very many texts hold is
   not compared here: its stretches go on directly.
3. *Strings.*  The strings of these stretches are put in suffix order, and in runs that
   agree on all bytes those with a smaller doc_id before or behind them are repeats.
   Where a bucket has too many strings for one task, batches are settled first, and
   Spark finds the smallest doc_id of each string that is left.
4. *Texts.*  The places found are joined with the texts and cut out.

Strings are judged on the input, matches never cross documents, and the number of
buckets follows the size of the corpus.

Defined results: NULL texts are empty; texts shorter than ``LENGTH`` bytes are
kept; rows with one doc_id do not remove from each other; rows without a doc_id
neither remove nor lose anything.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import documents, in_python
from ledgerlake.session import ship_package, workspace

LENGTH = 50
PIECE = 16
# A string around a piece has half of its other bytes, or more, on one side.
SIDE = (LENGTH - PIECE) // 2
BATCH_BYTES = 1_000_000
# So many batches are packed together: the more buckets there are, the less one batch has for each.
PACK_BATCHES = 8
BUCKET_BYTES = 4_000_000
BASE = 0x9E3779B97F4A7C15
PLACES = "doc_id long, text_hash long, start long, end long"
SETTLED, CROWDED = -1, -2
# Strings of more bytes than this are not compared in one task.  Larger buckets are split
# by their pieces, into as many parts as they need, up to PARTS.
GROUP_BYTES = 3_000_000
PARTS = 16
PACKED = 5_000
# A bucket is crowded if a batch has this many times its share of stretches for it, and more.
CROWD, CROWD_ROWS = 4, 100
STRINGS = "doc_id long, text_hash long, start long, string binary"


class Rolling:
    """Hashes of all strings of one length in a byte array, modulo 2**64."""

    def __init__(self, size: int):
        self.powers = self.series(BASE, size + 1)
        self.inverse = self.series(pow(BASE, -1, 1 << 64), size + 1)

    @staticmethod
    def series(base: int, size: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    def sums(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=out[1:])
        return out

    def between(self, sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return (sums[end] - sums[start]) * self.inverse[:len(sums)][start]

    def windows(self, sums: np.ndarray, length: int) -> np.ndarray:
        return self.between(sums, slice(0, len(sums) - length), slice(length, len(sums)))


def mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def stretches(data: np.ndarray, ends: np.ndarray, rolling: Rolling) -> tuple[np.ndarray, ...]:
    """(first string, number of strings, place of the shared piece, its hash, text)
    of each stretch in texts laid end to end."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 5
    pieces = mix(rolling.windows(rolling.sums(data), PIECE))
    # The position in the low bits finds the piece again; ties go to the left.
    least = (pieces & np.uint64(0xFFFFFFFFC0000000)) | np.arange(len(pieces), dtype=np.uint64)
    width, target = 1, LENGTH - PIECE + 1
    while 2 * width <= target:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = target - width
    least = np.minimum(least[:len(least) - rest], least[rest:])[:n]
    text = np.searchsorted(ends, np.arange(n), "right")
    whole = np.arange(n) + LENGTH <= ends[text]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, n))
    keep = whole[first]
    first, count = first[keep], count[keep]
    at = (least[first] & np.uint64(0x3FFFFFFF)).astype(np.int64)
    return first, count, at, pieces[at], text[first]


def places(ids: np.ndarray, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    """Rows of PLACES; places of one text that touch are joined."""
    order = np.lexsort((start, hashes, ids))
    ids, hashes, start, end = ids[order], hashes[order], start[order], end[order]
    if len(ids):
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1]) | (start[1:] > end[:-1])
        first = np.flatnonzero(new)
        ids, hashes, start, end = ids[first], hashes[first], start[first], np.maximum.reduceat(end, first)
    return pd.DataFrame({"doc_id": ids, "text_hash": hashes, "start": start, "end": end})


def pack_numbers(columns: list[np.ndarray]) -> bytes:
    """Columns of numbers, with bytes of equal weight side by side, as they compress best."""
    table = np.array([c.astype(np.int64) for c in columns])
    return np.ascontiguousarray(table.view(np.uint8).reshape(len(table), -1, 8).transpose(0, 2, 1)).tobytes()


def unpack_numbers(raw: bytes, columns: int) -> np.ndarray:
    table = np.frombuffer(raw, np.uint8).reshape(columns, 8, -1).transpose(0, 2, 1)
    return table.copy().view(np.int64)[:, :, 0]


def deal(docs: DataFrame, buckets: int, crowd_rows: int = CROWD_ROWS) -> DataFrame:
    """Hashes of the stretches of ``docs`` (doc_id, text_hash, text), packed by bucket;
    the bucket SETTLED has places settled in the batch, CROWDED has places to compare."""
    def find(ids: list, hashes: list, texts: list, rolling: Rolling) -> tuple[pd.DataFrame, list[np.ndarray]]:
        """Places settled in one batch, and the facts on its other stretches."""
        order = sorted(range(len(ids)), key=ids.__getitem__)
        ids, hashes = np.array(ids, np.int64)[order], np.array(hashes, np.int64)[order]
        texts = [texts[k] for k in order]
        ends = np.cumsum([len(t) for t in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        if len(data) >= len(rolling.powers):
            rolling = Rolling(len(data))
        first, count, at, piece, text = stretches(data, ends, rolling)
        size = count + LENGTH - 1
        sums = rolling.sums(data)
        same = mix(rolling.between(sums, first, first + size)) ^ size.astype(np.uint64)
        _, lead, group = np.unique(same, return_index=True, return_inverse=True)
        lead = lead[group]
        equal = (size == size[lead]) & (ids[text] > ids[text[lead]])
        which = np.flatnonzero(equal)
        if len(which):
            # Equal hashes are checked on the bytes themselves.
            here, there = (data[ranges(first[k], size[which])] for k in (which, lead[which]))
            cuts = np.cumsum(size[which]) - size[which]
            equal[which] = np.logical_and.reduceat(here == there, cuts)
        begin = first - (ends - [len(t) for t in texts])[text]
        settled = places(ids[text][equal], hashes[text][equal], begin[equal], (begin + size)[equal])
        left = np.flatnonzero(~equal)
        bucket = (piece[left] >> np.uint64(8)) % np.uint64(buckets)
        first, size, at, text = first[left], size[left], at[left], text[left]

        def side(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            """24 bits of a hash; 0 where the stretch does not hold these bytes."""
            inside = (start >= first) & (end <= first + size)
            start, end = np.where(inside, start, 0), np.where(inside, end, 0)
            return np.where(inside, np.maximum(mix(rolling.between(sums, start, end)) >> np.uint64(40), np.uint64(1)), 0)

        # The size of a stretch is below 256.
        part_of = (piece[left] >> np.uint64(48)) % np.uint64(PARTS)
        return settled, [bucket.astype(np.int32), ids[text], hashes[text], begin[left],
                         (size | part_of.astype(np.int64) << 8).astype(np.int32),
                         (same[left] >> np.uint64(16)).astype(np.int64), side(at - SIDE, at + PIECE).astype(np.int32),
                         side(at, at + PIECE + SIDE).astype(np.int32)]

    def send(found: list[tuple[pd.DataFrame, list[np.ndarray]]], pack) -> pd.DataFrame:
        settled = pd.concat([places for places, _ in found])
        rows = [(SETTLED, pack.compress(pack_numbers([settled[c] for c in settled])))] if len(settled) else []
        bucket, *facts = (np.concatenate(fact) for fact in zip(*(facts for _, facts in found)))
        order = np.argsort(bucket, kind="stable")
        bucket, facts = bucket[order], [fact[order] for fact in facts]
        cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            part = [fact[low:high] for fact in facts]
            if high - low > CROWD * len(bucket) / buckets + crowd_rows:
                # The bucket learns from an empty entry that others are not there.
                rows.append((int(bucket[low]), b""))
                owner = int(bucket[low]) * PARTS + (part[3] >> 8).astype(np.int64)
                rows.append((CROWDED, pack.compress(pack_numbers([*part[:3], part[2] + (part[3] & 255), owner]))))
                continue
            part[0] = np.diff(part[0], prepend=0)
            rows.append((int(bucket[low]), pack.compress(pack_numbers(part))))
        return pd.DataFrame(rows, columns=["bucket", "packed"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rolling, pack = Rolling(2 * BATCH_BYTES), zstandard.ZstdCompressor(level=3)
        ids, hashes, texts, size, found = [], [], [], 0, []
        for batch in batches:
            for doc_id, text_hash, text in zip(batch["doc_id"], batch["text_hash"], batch["text"]):
                raw = text.encode("utf-8", "surrogatepass")
                ids.append(doc_id)
                hashes.append(text_hash)
                texts.append(raw)
                size += len(raw)
                if size >= BATCH_BYTES:
                    found.append(find(ids, hashes, texts, rolling))
                    ids, hashes, texts, size = [], [], [], 0
                    if len(found) == PACK_BATCHES:
                        yield send(found, pack)
                        found = []
        if ids:
            found.append(find(ids, hashes, texts, rolling))
        if found:
            yield send(found, pack)

    return in_python(docs.select("doc_id", "text_hash", "text"), run, "bucket long, packed binary")


def match(packed: list[bytes]) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Places in one bucket that an earlier document has, and places whose strings
    must be compared, with their part of the bucket."""
    unpack, parts = zstandard.ZstdDecompressor(), [np.zeros((7, 0), np.int64)]
    for blob in filter(None, packed):
        part = unpack_numbers(unpack.decompress(blob), 7)
        part[0] = np.cumsum(part[0])
        parts.append(part)
    ids, hashes, start, size, whole, before, behind = np.concatenate(parts, axis=1)
    part, size = size >> 8, size & 255
    # Equal stretches agree in all three hashes and their size.  Near copies share the bytes
    # at both sides, so that the 48 bits of the whole stretch alone must tell them apart.
    more = behind << 32 | before << 8 | size
    order = np.lexsort((ids, more, whole))
    head = np.ones(len(order), bool)
    head[1:] = (whole[order][1:] != whole[order][:-1]) | (more[order][1:] != more[order][:-1])
    lead = np.empty(len(order), np.int64)
    lead[order] = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
    gone = ids > ids[lead]
    settled = places(ids[gone], hashes[gone], start[gone], (start + size)[gone])
    wanted = ~gone if b"" in packed else np.zeros(len(ids), bool)
    for side in (before, behind):
        held = np.flatnonzero(~gone & (side > 0))
        held = held[np.lexsort((ids[held], side[held]))]
        if len(held):
            cuts = np.flatnonzero(np.diff(side[held], prepend=-1))
            last = np.append(cuts[1:], len(held)) - 1
            several = ids[held[cuts]] < ids[held[last]]
            wanted[held[np.repeat(several, last - cuts + 1)]] = True
    return settled, pd.DataFrame({"doc_id": ids[wanted], "text_hash": hashes[wanted], "start": start[wanted],
                                  "end": (start + size)[wanted], "part": part[wanted]})


def later_strings(group: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """All strings of the stretches in ``group`` (doc_id, text_hash, start, bytes): their
    bytes' place in ``data``, the stretch that holds them, whether another document
    with a smaller id has them here, and ``data``."""
    ids = group["doc_id"].to_numpy(np.int64)
    size = group["bytes"].map(len).to_numpy(np.int64)
    data = np.frombuffer(b"".join(group["bytes"]), np.uint8)
    at, count = np.cumsum(size) - size, size - LENGTH + 1
    string, owner = ranges(at, count), np.repeat(np.arange(len(size), dtype=np.int32), count)
    rolling = Rolling(len(data))
    value = rolling.between(rolling.sums(data), string, string + LENGTH)
    order = np.argsort(value, kind="stable")
    alike = value[order][1:] == value[order][:-1]
    twice = np.zeros(len(value), bool)
    twice[order[1:][alike]] = twice[order[:-1][alike]] = True
    del value, order
    late, which = np.zeros(len(string), bool), np.flatnonzero(twice)
    if len(which):
        # Suffix order to LENGTH bytes, compared eight bytes at a time.
        padded = np.append(data, np.zeros(8, np.uint8))
        words = [np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)[string[which] + k])
                 .view(">u8").reshape(-1) for k in (*range(0, LENGTH - 8, 8), LENGTH - 8)]
        order = np.lexsort([ids[owner[which]], *words[::-1]])
        new = np.ones(len(order), bool)
        new[1:] = np.any([word[order][1:] != word[order][:-1] for word in words], axis=0)
        # In a run the smallest id comes first: what has a larger one has an earlier match.
        least = ids[owner[which]][order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        late[which[order]] = ids[owner[which]][order] > least
    return string - at[owner], owner, late, data, string


def settle(group: pd.DataFrame) -> pd.DataFrame:
    """Places of the strings in ``group`` (packed stretches) that an earlier document has."""
    group = unpack_places(group["packed"])
    offset, owner, late, _, _ = later_strings(group)
    ids, hashes, start = (group[c].to_numpy(np.int64) for c in ("doc_id", "text_hash", "start"))
    owner, begin = owner[late], start[owner[late]] + offset[late]
    return places(ids[owner], hashes[owner], begin, begin + LENGTH)


def settle_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Strings of packed stretches (STRINGS); those with an earlier match in the same pack
    come without their bytes."""
    for batch in batches:
        for packed in batch["packed"]:
            group = unpack_places([packed])
            offset, owner, late, data, string = later_strings(group)
            raw = data.tobytes()
            found = group[["doc_id", "text_hash", "start"]].iloc[owner].reset_index(drop=True)
            found["start"] += offset
            found["string"] = [None if gone else raw[at:at + LENGTH] for at, gone in zip(string.tolist(), late.tolist())]
            yield found


def settle_crowded(stretched: DataFrame) -> DataFrame:
    """What ``settle`` finds, for buckets with too many strings for one task."""
    folder = workspace(stretched.sparkSession, "repeated_passages") + "/strings"
    in_python(stretched, settle_batches, STRINGS).write.parquet(folder, compression="zstd")
    strings = stretched.sparkSession.read.parquet(folder)
    # Two hashes of a string, 128 bits, are sent in its place.
    hashed = strings.where(F.col("string").isNotNull()).select(
        "doc_id", "text_hash", "start", F.xxhash64("string").alias("one"), F.xxhash64(F.lit(1), "string").alias("two"))
    # A batch sends each string once for each of its first documents, however many have it.
    least = (hashed.groupBy("one", "two").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("last"))
                   .where("last > least").drop("last"))
    later = hashed.join(least, ["one", "two"]).where(F.col("doc_id") > F.col("least")).drop("one", "two", "least")
    return (strings.where(F.col("string").isNull()).drop("string").unionByName(later)
                   .withColumn("end", F.col("start") + LENGTH).select("doc_id", "text_hash", "start", "end"))


def pack_places(rows: list[tuple[int, int, int, bytes]], pack: zstandard.ZstdCompressor) -> bytes:
    """(doc_id, text_hash, start, bytes) of some stretches in little space."""
    ids, hashes, start, found = zip(*rows)
    numbers = pack_numbers([np.array(c, np.int64) for c in (ids, hashes, start, list(map(len, found)))])
    return pack.compress(len(rows).to_bytes(8, "little") + numbers + b"".join(found))


def unpack_places(packed: Iterable[bytes]) -> pd.DataFrame:
    unpack, parts = zstandard.ZstdDecompressor(), []
    for blob in packed:
        raw = unpack.decompress(blob)
        upto = 8 + 32 * int.from_bytes(raw[:8], "little")
        ids, hashes, start, size = unpack_numbers(raw[8:upto], 4)
        ends = (upto + np.cumsum(size)).tolist()
        parts.append(pd.DataFrame({"doc_id": ids, "text_hash": hashes, "start": start,
                                   "bytes": [raw[a:b] for a, b in zip([upto, *ends], ends)]}))
    return pd.concat(parts, ignore_index=True)


def fetch(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the places in ``wanted`` (PLACES and bucket), packed by bucket."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            rows = defaultdict(list)
            for doc_id, text_hash, text, spots in zip(*(batch[c] for c in ("doc_id", "text_hash", "text", "spots"))):
                raw = text.encode("utf-8", "surrogatepass")
                for s in spots:
                    rows[s["bucket"]].append((doc_id, text_hash, s["start"], raw[s["start"]:s["end"]]))
            # Long lists are cut, so that no entry is too large to work on.
            yield pd.DataFrame([(bucket, pack_places(found[k:k + PACKED], pack)) for bucket, found in rows.items()
                                for k in range(0, len(found), PACKED)], columns=["bucket", "packed"])

    spots = wanted.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("bucket", "start", "end")).alias("spots"))
    # Rows that are equal in both have equal places, which need to be fetched once.
    texts = docs.join(spots, ["doc_id", "text_hash"]).select("doc_id", "text_hash", "text", "spots")
    return in_python(texts, run, "bucket long, packed binary")


def repeated_places(docs: DataFrame, key: Column, crowd_rows: int = CROWD_ROWS,
                    group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Places (PLACES, in bytes) of ``docs`` that an earlier document has; ``key`` tells
    rows of one doc_id apart.  The limits only decide how work is dealt out."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    long = (docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
                .select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("text_hash"), "text"))

    def run(of: tuple, group: pd.DataFrame) -> pd.DataFrame:
        if of[0] == SETTLED:
            unpack = zstandard.ZstdDecompressor()
            rows = np.concatenate([unpack_numbers(unpack.decompress(b), 4) for b in group["packed"]], axis=1)
            return pd.DataFrame(rows.T, columns=["doc_id", "text_hash", "start", "end"]).assign(bucket=SETTLED)
        if of[0] == CROWDED:
            unpack = zstandard.ZstdDecompressor()
            rows = np.concatenate([unpack_numbers(unpack.decompress(b), 5) for b in group["packed"]], axis=1)
            return pd.DataFrame(rows.T, columns=["doc_id", "text_hash", "start", "end", "bucket"])
        settled, wanted = match(list(group["packed"]))
        wanted["bucket"] = of[0] * PARTS + wanted.pop("part")
        return pd.concat([settled.assign(bucket=SETTLED), wanted])

    ship_package(spark)
    # These places need no company; a salt spreads them.
    salt = F.when(F.col("bucket").isin(SETTLED, CROWDED), F.pmod(F.xxhash64("packed"), F.lit(1 << 20))).otherwise(0)
    folder = workspace(spark, "repeated_passages") + "/matches"
    (deal(long, max(1, size // BUCKET_BYTES), crowd_rows).groupBy("bucket", salt.alias("salt"))
     .applyInPandas(run, f"{PLACES}, bucket long").write.parquet(folder, compression="zstd"))
    matches = spark.read.parquet(folder)
    # From here on a bucket is one of the parts.  Those that are large by themselves hold a
    # piece of very many texts; small ones share a group.
    open_places = matches.where(F.col("bucket") != SETTLED)
    parts = open_places.groupBy("bucket").agg(F.sum(F.col("end") - F.col("start")).alias("bytes"))
    whole, room = F.floor(F.col("bucket") / PARTS), F.lit(group_bytes)
    groups = (parts.where(F.col("bytes") <= room).groupBy(whole.alias("whole"))
                   .agg(F.least(F.ceil(F.sum("bytes") / F.greatest(room, F.lit(1))), F.lit(PARTS)).alias("groups")))
    # Crowded parts get negative numbers.
    dealt = parts.withColumn("whole", whole).join(groups, "whole", "left").select("bucket", F.when(
        F.col("bytes") > room, -1 - F.col("bucket")).otherwise(F.col("whole") * PARTS + F.col("bucket") % F.col("groups"))
        .alias("to"))
    fetched = fetch(long, open_places.join(dealt, "bucket").drop("bucket").withColumnRenamed("to", "bucket"))
    crowded = not parts.where(F.col("bytes") > room).isEmpty()
    if crowded:
        # The texts are sent once for both kinds.
        folder = workspace(spark, "repeated_passages") + "/stretches"
        fetched.write.parquet(folder, compression="none")
        fetched = spark.read.parquet(folder)
    found = matches.where(F.col("bucket") == SETTLED).drop("bucket").unionByName(
        fetched.where("bucket >= 0").groupBy("bucket").applyInPandas(settle, PLACES))
    return found.unionByName(settle_crowded(fetched.where("bucket < 0"))) if crowded else found


def text_key(docs: DataFrame) -> Column:
    """What tells rows of one doc_id apart: a hash of the text where any doc_id is
    repeated, and nothing to send where none is."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    return F.xxhash64("text") if repeated.limit(1).count() else F.lit(0).cast("long")


def cut_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``n_bytes``, ``n_removed``, ``n_spans`` and the
    bytes that are left, ``kept``."""
    key = text_key(docs)
    found = (repeated_places(docs, key).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("places")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spots in zip(batch["text"], batch["places"]):
                raw, kept, upto, removed, spans = (text or "").encode("utf-8", "surrogatepass"), [], 0, 0, 0
                for spot in spots if spots is not None else ():
                    start, end = spot["start"], spot["end"]
                    if start > upto or not spans:
                        kept.append(raw[upto:start])
                        spans += 1
                        upto = start
                    removed += max(0, end - upto)
                    upto = max(upto, end)
                rows.append((len(raw), removed, spans, b"".join(kept) + raw[upto:]))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    joined = (docs.select("doc_id", "text", key.alias("_text"))
                  .join(found, (F.col("doc_id") == F.col("_id")) & (F.col("_text") == F.col("_hash")), "left")
                  .select("doc_id", "text", "places"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_python(joined, run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    cut = cut_passages(documents(spark, data_dir, "doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
