"""Documents that are nearly the same, by banded min-max hashes of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.components import components, named
from cardrisk.llm.rows import flagged, numbered
from cardrisk.llm.words import codes, column, in_batches, prepare, split_words
from cardrisk.sources.sinks import materialized, passing_tables

#: Bands times values per band; every permutation gives two values.
BANDS, BAND_ROWS = 24, 5
#: Bytes kept of each shingle's hash.
HASH_BYTES = 6

#: Rows in a block when the rest of a family meets.
BLOCK = 500


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, and where each text's begin and end.

    A shingle is ``words_each`` neighbouring lower-cased words; a text with fewer words is one shingle.
    """
    flat, offsets = split_words(texts, lower=True)
    at, distinct = codes(flat)
    words = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False) if len(distinct) else np.zeros(0, np.uint64)
    words = np.concatenate([words[at], np.zeros(words_each, np.uint64)])
    n = np.diff(offsets)
    place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], n)
    left = np.repeat(n, n) - place  # words from here to the text's end
    first = (left >= words_each) | (place == 0)
    start, room, total = np.flatnonzero(first), left[first], np.zeros(int(first.sum()), np.uint64)
    for k in range(words_each):
        total = _mixed(total + np.where(k < room, words[start + k], np.uint64(0)) + np.uint64(k + 1))
    doc = np.repeat(np.arange(len(n)), n)[first].astype(np.uint64)
    bits = np.uint64(8 * HASH_BYTES)
    keyed = np.unique(doc << bits | total >> (np.uint64(64) - bits))
    ends = np.searchsorted(keyed, np.arange(len(n) + 1, dtype=np.uint64) << bits)
    return keyed & ((np.uint64(1) << bits) - np.uint64(1)), ends


def _band_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The band keys of each non-empty set, from the least and greatest value under each permutation."""
    rng, mixed = np.random.default_rng(7), _mixed(hashes + np.uint64(1))
    values = np.empty((len(starts), BANDS * BAND_ROWS), np.uint64)
    for k in range(BANDS * BAND_ROWS // 2):
        turn, by = rng.integers(1, 2**63, 2, np.uint64)
        shuffled = (mixed ^ turn) * (by | np.uint64(1))
        values[:, 2 * k], values[:, 2 * k + 1] = np.minimum.reduceat(shuffled, starts), np.maximum.reduceat(shuffled, starts)
    keys = np.empty((len(starts), BANDS), np.uint64)
    for band in range(BANDS):
        # Values of different permutations fill a band, so that none holds both ends of one.
        keys[:, band] = reduce(lambda key, v: _mixed(key + v), values[:, band::BANDS].T, np.uint64(band) + np.zeros(len(starts), np.uint64))
    return keys.view(np.int64)


def signatures(docs: DataFrame, words_each: int, row: str | None = None) -> DataFrame:
    """Read every text once and write down per row its set size, two sums that name the set, its band keys and its hashes.

    The column ``row`` numbers the rows; without one they are numbered here.
    """
    prepare(docs.sparkSession)
    schema = "row long, doc_id long, n_shingles long, name long, second long, keys array<long>, hashes binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_batches(batches):
            hashes, ends = shingle_sets(column(batch, "text"), words_each)
            full = np.flatnonzero(np.diff(ends))
            keys, names = np.zeros((0, BANDS), np.int64), np.zeros((2, batch.num_rows), np.int64)
            if len(full):
                keys = _band_keys(hashes, ends[full])
                for name, salt in zip(names, (3, 5)):
                    name[full] = np.add.reduceat(_mixed(hashes + np.uint64(salt)), ends[full]).view(np.int64)
            some = np.zeros(batch.num_rows + 1, np.int32)
            some[1:] = np.cumsum(np.diff(ends) > 0) * BANDS
            data = np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
            binary = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer((HASH_BYTES * ends).astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(np.diff(ends)), pa.array(names[0]), pa.array(names[1]),
                 pa.ListArray.from_arrays(pa.array(some), pa.array(keys.ravel())), binary],
                ["row", "doc_id", "n_shingles", "name", "second", "keys", "hashes"])

    number = F.monotonically_increasing_id() if row is None else F.col(row)
    texts = docs.select(number.alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return materialized(texts.mapInArrow(run, schema), "shingle-signatures")


def _unpacked(value: bytes) -> np.ndarray:
    full = np.zeros((len(value) // HASH_BYTES, 8), np.uint8)
    full[:, :HASH_BYTES] = np.frombuffer(value, np.uint8).reshape(-1, HASH_BYTES)
    return full.view("<u8").ravel()


def _alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two whole sets share at least ``percent`` hundredths of their union."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that are alike."""
    one, two = (sets.select(F.col("row").alias(c), F.col("hashes").alias(f"{c}_set")) for c in "ab")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_batches(batches):
            keep = [_alike(_unpacked(x.as_py()), _unpacked(y.as_py()), percent) for x, y in zip(batch.column("a_set"), batch.column("b_set"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(one, "a").join(two, "b").select("a", "b", "a_set", "b_set").mapInArrow(run, "a long, b long")


def _rest(families: DataFrame, grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the groups that are still apart within a family of candidates.

    All rows outside a family's largest group meet all rows of the family, dealt as
    pairs of blocks of about ``BLOCK`` rows.  A task returns one link for each two
    groups that it joins, never all pairs.
    """
    placed = families.join(grouped.select(F.col("node").alias("row"), F.col("component").alias("group")), "row", "left")
    placed = placed.withColumn("group", F.coalesce("group", "row"))
    groups = placed.groupBy("family", "group").agg(F.count("*").alias("n"))
    wide = groups.groupBy("family").agg(F.max(F.struct("n", "group")).alias("top"), F.sum("n").alias("all"), F.count("*").alias("groups")).where("groups > 1")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    placed = placed.join(wide, "family").select("family", "row", "group", (F.col("group") != F.col("top.group")).alias("apart"),
                                               blocks(F.col("all") - F.col("top.n")).alias("lefts"), blocks(F.col("all")).alias("rights"))
    dealt = lambda n: F.pmod(F.xxhash64("row"), n).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    left = placed.where("apart").withColumn("i", dealt(F.col("lefts"))).withColumn("j", all_of(F.col("rights"))).withColumn("side", F.lit(0))
    right = placed.withColumn("j", dealt(F.col("rights"))).withColumn("i", all_of(F.col("lefts"))).withColumn("side", F.lit(1))
    names = ["family", "i", "j", "side", "row", "group"]
    met = left.select(*names).union(right.select(*names)).join(sets.select("row", "hashes"), "row")
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["side", "row"])
        x, y = rows[rows["side"] == 0], rows[rows["side"] == 1]
        root = {g: g for g in rows["group"]}

        def top(g: int) -> int:
            while root[g] != g:
                root[g] = g = root[root[g]]
            return g

        links, ys, yg, sets = [], y["row"].to_numpy(), y["group"].to_numpy(), [_unpacked(h) for h in y["hashes"]]
        if not len(x) or not len(y):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        sizes = np.array([len(h) for h in sets])
        known, number = np.unique(np.concatenate(sets), return_inverse=True)
        begin = np.cumsum(sizes) - sizes
        for row, group, hashes in zip(x["row"], x["group"], map(_unpacked, x["hashes"])):
            place = np.searchsorted(known, hashes)
            held = np.zeros(len(known) + 1, np.int32)
            held[place] = known[np.minimum(place, len(known) - 1)] == hashes
            shared = np.add.reduceat(held[number], begin)
            for k in np.flatnonzero((100 * shared >= percent * (sizes + len(hashes) - shared)) & (yg != group)):
                if (g := top(group)) != (h := top(yg[k])):
                    root[max(g, h)] = min(g, h)
                    links.append((row, ys[k]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return met.groupBy("family", "i", "j").applyInPandas(run, "a long, b long")


def _grouped(signed: DataFrame, percent: int) -> DataFrame:
    """The group of every row of ``signatures``."""
    full = signed.where("n_shingles > 0")
    name = ["n_shingles", "name", "second"]
    classes = full.groupBy(*name).agg(F.min("row").alias("class"))
    members = materialized(full.select("row", *name).join(classes, name).select("row", "class"), "shingle-classes")
    own = flagged(signed.select("row", "keys"), members.select("row", (F.col("row") == F.col("class")).alias("own")), ["own"]).where("own")
    banded = own.select("row", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    banded = materialized(banded.join(shared, "key"), "band-members")
    central = banded.groupBy("row").agg(F.sum("size").alias("company"))
    hubs = banded.join(central, "row").groupBy("key").agg(F.max(F.struct("company", "row")).alias("hub")).select("key", F.col("hub.row").alias("b"))
    tried = materialized(banded.select("key", F.col("row").alias("a")).join(hubs, "key").where("a <> b").select("a", "b").distinct(), "star-pairs")
    met = banded.select("row", F.lit(True).alias("met")).distinct()
    candidates = materialized(flagged(signed.select("row", "hashes"), met, ["met"]).where("met").drop("met"), "candidate-sets")
    links = materialized(_confirmed(tried, candidates, percent), "confirmed-links")
    related = components(tried)
    families = related.select(F.col("node").alias("row"), F.col("component").alias("family"))
    families = families.union(related.select("component", "component").distinct())
    links = links.union(_rest(families, components(links), candidates, percent))
    grouped = components(links)

    placed = members.join(grouped.withColumnRenamed("node", "class"), "class", "left").select("row", F.coalesce("component", "class").alias("group"))
    return named(signed.select("row", "doc_id", "n_shingles").join(placed, "row", "left").withColumn("group", F.coalesce("group", "row")), "doc_id")


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80, row: str | None = None) -> DataFrame:
    """Group documents whose sets of ``words_each``-word shingles share ``percent`` hundredths or more of their union.

    Returns per row ``row`` (its number in the column named so, or a new one), ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable by
    links) and ``kept`` (true for one row of each group, one with that id).  Rows without words
    link with nothing and are kept.  A row without a ``doc_id`` links like any other but names a
    group only if all its ids are null; repeated rows are copies, of which one is kept.

    Equal sets are one class from the start.  Classes that share a band key are candidates, a
    pair at the threshold with a chance above 0.9999; each link is confirmed on whole sets.  In a band, every
    class first meets the one that shares most bands with others, which ties up
    large groups of copies with one link each.  Groups that stay apart although bands
    connect them then meet in blocks.
    """
    with passing_tables(docs.sparkSession):
        return _grouped(signatures(docs, words_each, row), percent)


def drop_near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates."""
    rows = numbered(docs)
    found = near_duplicates(rows.select("row", "doc.doc_id", "doc.text"), words_each, percent, "row")
    return flagged(rows, found, ["kept"]).where("kept").select("doc.*")
