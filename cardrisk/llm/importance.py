"""Choosing texts that resemble a target, by the words and word pairs that both hold.

Texts repeat many lines (licences, menus, headers), and whole texts are repeated as
well.  So a text is cut at its newlines, and the features of each distinct line are
read once for the whole corpus.  The counts take them as often as the line occurs, and
a text's weight is put together from its lines.  Pairs of words on either side of a
newline belong to no line and are read with the texts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.ordered import running_sums
from cardrisk.llm.words import column, in_batches, prepare, spread, sums
from cardrisk.sources.sinks import materialized

#: Bytes that words hold: digits, lower-case letters and everything outside ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_HAS_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
#: What each value of the CRC-32 register's low byte adds when it is shifted out.
_CRC = np.array([zlib.crc32(bytes([255 - i])) ^ 0xFF000000 for i in range(256)], np.uint32)
#: Words longer than this are read one by one.
LONG_WORD = 64


def _advance(register: np.ndarray, data: np.ndarray) -> np.ndarray:
    return _CRC[(register ^ data) & 255] ^ register >> 8


def _read_on(register: np.ndarray, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The CRC-32 registers after each word's bytes, all words a byte at a time."""
    register, order = register.copy(), np.argsort(-size, kind="stable")
    long = int(np.searchsorted(-size[order], -LONG_WORD, "left"))
    for i in order[:long].tolist():
        word = data[start[i] : start[i] + size[i]].tobytes()
        register[i] = zlib.crc32(word, int(register[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    order = order[long:]
    lasting = len(order) - np.cumsum(np.bincount(size[order], minlength=1)) if len(order) else []
    state, at = register[order], start[order]
    for k, n in enumerate(lasting):
        state[:n] = _advance(state[:n], data[at[:n] + k])
    register[order] = state
    return register


class Words:
    """Where the words of some texts are, and the features that they form.

    Text ``i`` has the words ``ends[i] .. ends[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.ascii_lower(texts).cast(pa.large_binary())
        borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(texts.buffers()[2], np.uint8)[borders[0] : borders[-1]] if texts.buffers()[2] else np.zeros(0, np.uint8)
        borders = borders - borders[0]
        # A zero before each text keeps words of neighbouring texts apart.
        self.data = np.zeros(len(raw) + len(texts) + 1, np.uint8)
        self.data[np.arange(len(raw)) + np.repeat(np.arange(1, len(texts) + 1), np.diff(borders))] = raw
        edges = np.flatnonzero(np.diff(WORD_BYTES[self.data].astype(np.int8))) + 1
        self.start, self.size = edges[::2], edges[1::2] - edges[::2]
        self.ends = np.searchsorted(self.start, borders + np.arange(len(texts) + 1))

    def buckets(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """The bucket of each word, and of each word with the one before it (not for a text's first word)."""
        blank = np.full(len(self.start), 0xFFFFFFFF, np.uint32)
        single = _read_on(blank, self.data, self.start, self.size)
        pairs = np.ones(len(self.start), bool)
        pairs[self.ends[:-1][self.ends[:-1] < self.ends[1:]]] = False
        second = np.flatnonzero(pairs)
        pair = _read_on(_advance(single[second - 1], np.uint8(32)), self.data, self.start[second], self.size[second])
        return (single ^ 0xFFFFFFFF) % buckets, (pair ^ 0xFFFFFFFF) % buckets

    def features(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of all features, text by text, and where each text's begin and end."""
        single, pair = self.buckets(buckets)
        count = np.diff(self.ends)
        many = np.maximum(2 * count - 1, 0)
        ends = np.concatenate([[0], np.cumsum(many)])
        found = np.zeros(ends[-1], np.uint16 if buckets <= 65536 else np.uint32)
        found[spread(ends[:-1], count)] = single
        found[spread(ends[:-1] + count, np.maximum(count - 1, 0))] = pair
        return found, ends

    def across_lines(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of word pairs with a newline between them, and where each text's begin and end."""
        lines = np.searchsorted(np.flatnonzero(self.data == 10), self.start)
        second = np.flatnonzero(np.diff(lines, prepend=lines[:1]))
        second = np.setdiff1d(second, self.ends[:-1])  # a text's first word has none before it
        blank = np.full(len(second), 0xFFFFFFFF, np.uint32)
        first = _advance(_read_on(blank, self.data, self.start[second - 1], self.size[second - 1]), np.uint8(32))
        pair = _read_on(first, self.data, self.start[second], self.size[second])
        return ((pair ^ 0xFFFFFFFF) % buckets).astype(np.uint16 if buckets <= 65536 else np.uint32), np.searchsorted(second, self.ends)


def _binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value per text from the values of all texts."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64) * values.itemsize), pa.py_buffer(values)]).cast(pa.binary())


def _values(binaries: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``_binaries``."""
    kind = np.dtype(np.uint16 if buckets <= 65536 else np.uint32)
    ends = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(binaries), np.int64))]) // kind.itemsize
    return np.frombuffer(b"".join(binaries.to_pylist()), kind), ends


def _line_keys(text: Column) -> Column:
    """Two independent digests of each line that holds a word."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_HAS_WORD))
    return F.transform(lines, _line_key)


def _line_key(line: Column) -> Column:
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


def segments(docs: DataFrame, buckets: int, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """The texts as keys of their lines, and the distinct lines with their features.

    The first table has a row per text: its number ``row``, the columns ``keep``, ``lines`` and the
    buckets ``crossing`` of word pairs across newlines.  The second has the
    key ``a``, ``b`` of each distinct line, its number of ``copies`` in all texts and its ``features``.
    """
    prepare(docs.sparkSession)
    text = F.col("text").cast("string")
    given = docs.select(*keep, _line_keys(text).alias("lines"), F.when(text.contains("\n"), text).alias("text"))

    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_batches(batches):
            found = _binaries(*Words(column(batch, "text")).across_lines(buckets))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*batch.schema.names[:-1], "crossing"])

    schema = given.drop("text").withColumn("crossing", F.lit(b"")).schema
    texts = given.mapInArrow(cross, schema).withColumn("row", F.monotonically_increasing_id())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_batches(batches):
            found = _binaries(*Words(column(batch, "line")).features(buckets))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), batch.column("copies"), found], ["a", "b", "copies", "features"])

    lines = docs.select(F.explode(F.split(text, "\n")).alias("line")).where(F.col("line").rlike(_HAS_WORD))
    lines = lines.groupBy("line").agg(F.count("*").alias("copies")).select(_line_key(F.col("line")).alias("key"), "copies", "line")
    lines = lines.select("key.*", "copies", "line").mapInArrow(read, "a long, b long, copies long, features binary")
    return materialized(texts, "texts-by-line"), materialized(lines, "distinct-lines")


def bucket_counts(texts: DataFrame, lines: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in in_batches(batches):
            found, ends = _values(batch.column("features"), buckets)
            copies = np.repeat(np.asarray(batch.column("copies"), np.int64), np.diff(ends))
            # Float sums would lose units beyond 2**53; copies of one batch stay far below.
            total += np.bincount(found, weights=copies, minlength=buckets).astype(np.int64)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    rows = lines.select("copies", "features").union(texts.select(F.lit(1).cast("long"), "crossing"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in rows.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():  # a row per bucket
        total[bucket] = n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket a thousand times the log of how much likelier it is in the target, rounded down; one is added to every count."""
    s, t = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, target: DataFrame, buckets: int = 10_000) -> DataFrame:
    """``doc_id``, ``n_features`` and ``weight`` of every text: the mean gain of its features, rounded down.

    Features are lower-cased words and pairs of neighbouring words, hashed into ``buckets`` by CRC-32;
    repeats count.  ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``.  Null texts and
    texts without words have no features and the weight 0; repeated rows are weighed each;
    empty tables give no rows or count as nothing.
    """
    wanted = bucket_counts(*segments(target, buckets), buckets)
    texts, lines = segments(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), buckets, keep=("doc_id",))
    gain = gains(bucket_counts(texts, lines, buckets), wanted)

    def add(name: str) -> object:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_batches(batches):
                found, ends = _values(batch.column(name), buckets)
                rest = [c for c in batch.schema.names if c != name]
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], pa.array(np.diff(ends)), pa.array(sums(gain[found], ends))], [*rest, "n", "gain"])

        return run

    known = lines.select("a", "b", "features").mapInArrow(add("features"), "a long, b long, n long, gain long")
    held = texts.select("row", F.inline("lines"))
    inside = held.join(known, ["a", "b"]).groupBy("row").agg(F.sum("n").alias("n_in"), F.sum("gain").alias("gain_in"))
    crossing = texts.select("row", "doc_id", "crossing").mapInArrow(add("crossing"), "row long, doc_id long, n long, gain long")
    total = lambda outer, inner: F.col(outer) + F.coalesce(inner, F.lit(0))
    both = crossing.join(inside, "row", "left").select("doc_id", "row", total("n", "n_in").alias("n_features"), total("gain", "gain_in").alias("gain"))
    # Integer division rounds towards zero, so what is below zero is moved by the remainder first.
    down = F.call_function("div", F.col("gain") - F.pmod("gain", "n_features"), F.col("n_features"))
    return both.select("doc_id", "row", "n_features", F.when(F.col("n_features") > 0, down).otherwise(0).cast("long").alias("weight"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, buckets: int = 10_000) -> DataFrame:
    """Draw ``percent`` % of the texts with at least ``min_words`` words, without replacement, the likelier the more they resemble ``target``.

    Each text's ``score`` is its weight plus Gumbel noise (in thousandths) that depends on ``seed`` and ``doc_id`` alone; the highest
    scores are drawn, and of equal ones those with the smaller ``doc_id`` (null last).  Returns every text's ``doc_id``,
    ``n_features``, ``weight``, ``score`` and ``rank`` (from 1; null if not drawn).  See ``weigh`` for odd rows.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    noise = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = materialized(weigh(docs, target, buckets).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(noise)))), "text-scores")
    able = F.col("n_features") >= 2 * min_words - 1
    quota = scored.where(able).count() * percent // 100
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    ranked = running_sums(scored.where(able), order, {"rank": F.lit(1)})
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank")).cast("long"))
    rest = scored.where(~able).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop("row")
