"""Removal of long repeated passages, found by suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.words import in_batches, prepare
from cardrisk.sources.sinks import materialized

#: Bytes looked at together when anchors are chosen; bytes that a shard aims at, and the most that one anchor may bring.
PART, SHARD, MOST = 1 << 20, 4 << 20, 16 << 20
FACTOR = 0x9E3779B97F4A7C15


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Digests:
    """Polynomial digests, modulo 2**64, of any stretch of some bytes."""

    values = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64, endpoint=False)
    powers = _powers(FACTOR, PART + 1)
    inverse = _powers(pow(FACTOR, -1, 2**64), PART + 1)

    def __init__(self, data: np.ndarray):
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[data] * self.powers[: len(data)], dtype=np.uint64)])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        x = (self.total[stop] - self.total[start]) * self.inverse[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def least_before(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``values[i : i + width]`` for every i that has so many."""
    n = len(values)
    whole = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    whole[:n] = values
    blocks = whole.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def stretches(data: np.ndarray, ends: np.ndarray, size: int, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Neighbouring strings of ``size`` bytes that share their anchor.

    ``data`` holds texts that end at ``ends``.  Yields the first start, number of strings, anchor and
    digest of each stretch.  The anchor of a string is its run of ``width`` bytes with the
    least digest, so equal strings have equal anchors.
    """
    step = PART - size
    for low in range(0, max(len(data) - size + 1, 0), step):
        part = data[low : low + step + size - 1]
        digests, at = Digests(part), np.arange(len(part) - width + 1)
        order = digests.of(at, at + width) >> np.uint64(20) << np.uint64(20) | at.astype(np.uint64)
        anchor = (least_before(order, size - width + 1) & np.uint64((1 << 20) - 1)).astype(np.int64)
        start = np.arange(len(anchor)) + low
        text = np.searchsorted(ends, start, "right")
        inside = start + size <= ends[text]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(new)
        many = np.diff(np.append(first, len(anchor)))
        first, many = first[inside[first]], many[inside[first]]
        yield first + low, many, digests.of(anchor[first], anchor[first] + width), digests.of(first, first + many + size - 1)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text ends."""
    texts = texts.cast(pa.large_binary())
    borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    return data[borders[0] : borders[-1]], borders[1:] - borders[0]


def find_stretches(texts: DataFrame, size: int, width: int) -> DataFrame:
    """The stretches of every text of ``row`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_batches(batches):
            data, ends = bytes_of(batch.column("text"))
            begins, rows = np.concatenate([[0], ends[:-1]]), np.asarray(batch.column("row"))
            for first, many, anchor, digest in stretches(data, ends, size, width):
                text = np.searchsorted(ends, first, "right")
                found = {"row": rows[text], "start": first - begins[text], "n": many.astype(np.int32), "anchor": anchor.view(np.int64), "digest": digest.view(np.int64)}
                yield pa.RecordBatch.from_pydict(found)

    return texts.mapInArrow(run, "row long, start long, n int, anchor long, digest long")


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and each one's rank.

    Larsson and Sadakane's refinement: suffixes that agree in their first ``h`` bytes are ordered by the
    ranks of what follows, which doubles ``h``; only groups that still tie are looked at again.
    """
    n, h = len(data), 7
    padded = np.zeros(n + h, np.int64)
    padded[:n] = data.astype(np.int64) + 1
    key = np.zeros(n, np.int64)
    for k in range(h):
        key = key << 9 | padded[k : k + n]
    places, suffixes = np.arange(n), np.argsort(key)
    key = key[suffixes]
    order, rank = suffixes.copy(), np.zeros(n + 1, np.int64)
    while len(places):
        new = np.ones(len(places) + 1, bool)
        new[1:-1] = key[1:] != key[:-1]
        order[places] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(new[:-1], places, 0)) + 1  # rank 0 is the end of the data
        tied = ~(new[:-1] & new[1:])
        places, suffixes = places[tied], suffixes[tied]
        if len(places):
            key = rank[suffixes] << 32 | rank[np.minimum(suffixes + h, n)]
            sorting = np.argsort(key)
            key, suffixes, h = key[sorting], suffixes[sorting], 2 * h
    return order, rank[:n] - 1


def common_prefixes(data: np.ndarray, order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in order.

    Kasai's rule: from one suffix to the next, the shared length falls by one unless the bytes before the
    pair differ.  So only suffixes after such a difference are compared.
    """
    n = len(data)
    before = np.where(rank > 0, order[rank - 1], -1)
    fresh = np.ones(n, bool)
    fresh[1:] = (before[1:] < 1) | (data[:-1] != data[before[1:] - 1])
    start = np.flatnonzero(fresh & (before >= 0))
    padded = np.zeros(n + 8, np.uint8)
    padded[:n] = data
    eight = np.lib.stride_tricks.as_strided(padded.view(np.uint8), (n + 1, 8), (1, 1))
    length, at = np.zeros(n, np.int64), start
    for words in (True, False):
        at = start
        while len(at):
            i, j = at + length[at], before[at] + length[at]
            room = np.maximum(i, j) + (8 if words else 1) <= n
            at, i, j = at[room], i[room], j[room]
            same = (eight[i] == eight[j]).all(axis=1) if words else data[i] == data[j]
            at = at[same]
            length[at] += 8 if words else 1
    reach = np.zeros(n, np.int64)
    reach[start] = length[start] + start
    return np.maximum(np.maximum.accumulate(reach) - np.arange(n), 0)


def repeated_starts(data: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` bytes from each place on also start at another place; only places that ``counts`` marks matter."""
    order, rank = suffix_array(data)
    kind = np.cumsum(common_prefixes(data, order, rank)[order] < size)
    return counts & (np.bincount(kind, counts[order])[kind][rank] > 1)


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true values begin and end."""
    steps = np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def repeated(texts: DataFrame, size: int, widths: tuple[int, ...], most: int = MOST) -> DataFrame:
    """``row``, ``start`` and ``stop`` of all runs of places where strings of ``size`` bytes start that also start elsewhere.

    Equal strings have equal anchors, so they meet in the shard of their anchor.  Equal stretches
    are counted, and one of each is kept.  An anchor that still brings more than ``most`` bytes to its shard
    is a phrase with many surroundings: its stretches are dealt again by anchors of the next of
    ``widths``.  The last one is ``size``, where counting settles everything.
    """
    kind, length = ["anchor", "digest", "n"], F.col("n") + (size - 1)
    found = materialized(find_stretches(texts, size, widths[0]), "text-stretches")
    kinds = materialized(found.groupBy(*kind).agg(F.count("*").alias("copies"), F.min(F.struct("row", "start")).alias("at")), "stretch-kinds")
    settled = kinds.where("copies > 1").select(*kind, F.lit(0).alias("low"), F.col("n").alias("high"))
    if len(widths) > 1:
        anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum(length).alias("size")).where("kinds > 1")
        unsure = kinds.join(anchors, "anchor").select("at.*", *kind, "copies", (F.col("size") > most).alias("crowded"))
        asked = unsure.groupBy("row").agg(F.collect_list(F.struct("start", *kind, "copies", "crowded")).alias("parts"))  # no more than the text itself has
        whole = F.col("text").cast("binary")
        cut = F.transform("parts", lambda p: F.struct(*[p[c].alias(c) for c in (*kind, "copies", "crowded")], F.substring(whole, (p["start"] + 1).cast("int"), p["n"] + (size - 1)).alias("text")))
        parts = texts.join(asked, "row").select(F.explode(cut).alias("p")).select(F.monotonically_increasing_id().alias("row"), "p.*")
        parts = materialized(parts, "stretch-texts")
        total = parts.agg(F.sum(length), F.max("crowded")).first()
        shards = max(1, -(-(total[0] or 0) // SHARD))

        def run(rows: pd.DataFrame) -> pd.DataFrame:
            data = np.frombuffer(b"".join(rows["text"]), np.uint8)
            many = rows["n"].to_numpy(np.int64)
            begin = np.cumsum(many + size - 1) - (many + size - 1)
            edges = np.zeros(len(data) + 1, np.int8)
            edges[begin] = 1
            edges[begin + many] -= 1
            low, high = _runs(repeated_starts(data, np.cumsum(edges[:-1], dtype=np.int8) > 0, size))
            part = np.searchsorted(begin, low, "right") - 1
            out = rows[["anchor", "digest", "n", "copies"]].iloc[part].assign(low=low - begin[part], high=high - begin[part])
            return out[out["copies"] == 1].drop(columns="copies")

        dealt = parts.where("not crowded").withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
        settled = settled.union(dealt.groupBy("shard").applyInPandas(run, "anchor long, digest long, n int, low int, high int"))
        if total[1]:
            crowded = parts.where("crowded")
            again = repeated(crowded.select("row", "text"), size, widths[1:], most)
            again = again.join(crowded.where("copies = 1").select("row", *kind), "row")
            settled = settled.union(again.select(*kind, F.col("start").cast("int"), F.col("stop").cast("int")))
    settled = materialized(settled, "repeated-stretches")
    return found.join(settled, kind).select("row", (F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high")).alias("stop"))


def remove_repeats(docs: DataFrame, size: int = 400, most: int = MOST) -> DataFrame:
    """Cut from every whole text what belongs to a string of ``size`` bytes that also starts elsewhere.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Texts are UTF-8 bytes, null is the empty text, and
    matches never cross texts.  All copies of a passage go, the first one too, and so do repeated rows.

    Returns per row ``doc_id``, ``n_bytes`` of the text, ``spans`` (array of ``start`` and ``stop``, the runs removed, in
    order) and ``kept_text`` (binary, as a cut may fall inside a character).
    """
    prepare(docs.sparkSession)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = materialized(texts, "numbered-texts")
    widths = tuple(sorted({min(size, w) for w in (64, 4 * size // 5, size)}))
    found = repeated(texts.select("row", "text"), size, widths, most)
    found = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("found"))
    schema = "doc_id long, n_bytes long, spans array<struct<start:long,stop:long>>, kept_text binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_batches(batches):
            data, ends = bytes_of(batch.column("text"))
            begins, found = np.concatenate([[0], ends[:-1]]), batch.column("found")
            sizes, flat = np.diff(np.asarray(found.offsets)), found.flatten()
            text = np.repeat(np.flatnonzero(np.asarray(found.is_valid())), sizes[np.asarray(found.is_valid())])
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, begins[text] + np.asarray(flat.field("start")), 1)
            np.add.at(edges, begins[text] + np.asarray(flat.field("stop")) + size - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            spans, kept = [], []
            for low, high in zip(begins, ends):
                runs = _runs(gone[low:high])
                spans.append([{"start": a, "stop": b} for a, b in zip(*(r.tolist() for r in runs))])
                kept.append(data[low:high][~gone[low:high]].tobytes())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(ends - begins), pa.array(spans, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept_text"])

    return texts.join(found, "row", "left").select("doc_id", "text", "found").mapInArrow(run, schema)
