"""Text likelihood by context-tree weighting over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.words import codes, in_batches, prepare, split_words, spread, sums
from cardrisk.session import shuffles_cleared
from cardrisk.sources.sinks import materialized

#: Bytes of context at most; a context and its next byte fill one number.
DEPTH = 6
#: What stands before each text, and the end after it; a space follows each word.
BEFORE, END = "\0" * (DEPTH - 1) + " ", "\n"
#: Bytes of text whose contexts a task holds at a time.
RUN_BYTES = 1_000_000
#: Grams that are weighed at a time; more only where one pair of bytes has more.
PORTION = 50_000
#: Code lengths travel in steps of this part of a bit.
STEPS = 4096


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series at x + 8."""
    z = x + 8
    series = (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return series - np.log(np.prod([x + k for k in range(8)], axis=0))


#: The same for the many small counts, after adding a half or one.
_SMALL = {more: _log_gamma(np.arange(1 << 14) + more) for more in (0.5, 1.0)}


def _log_gamma_of(counts: np.ndarray, more: float) -> np.ndarray:
    table = _SMALL[more]
    found, large = table[np.minimum(counts, len(table) - 1).astype(np.int64)], counts >= len(table)
    found[large] = _log_gamma(counts[large] + more)
    return found


def block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of any sequence with so many zeros and ones under the Krichevsky-Trofimov estimate."""
    return _log_gamma_of(zeros, 0.5) + _log_gamma_of(ones, 0.5) - np.log(np.pi) - _log_gamma_of(zeros + ones, 1.0)


class Trees:
    """Context trees of all bit positions between some depths, deepest first.

    A node is a context and the bits of the next byte so far.  Each keeps its own
    estimate of a one and its share in the mix with the deeper contexts.  In the order of context and next byte, the
    grams below a node lie side by side.  ``below`` gives the log weighted probabilities
    of the nodes beneath the deepest level by name, ``top`` those of the last level.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, depths: range, below: tuple[np.ndarray, np.ndarray] | None = None):
        self.levels, deeper = [], None
        for depth in depths:
            mask = (1 << 8 * depth + 8) - 1
            keys, parent = np.unique(grams & mask, return_inverse=True)
            counts = np.bincount(parent, weights=counts, minlength=len(keys))
            estimate, share = np.empty((len(keys), 8)), np.ones((len(keys), 8))
            names, nodes = [], []
            for bit in range(8):
                new = np.diff(keys >> 8 - bit, prepend=-1) != 0
                first, node = np.flatnonzero(new), np.cumsum(new) - 1
                both = np.bincount(node, weights=counts, minlength=len(first))
                ones = np.bincount(node, weights=counts * (keys >> 7 - bit & 1), minlength=len(first))
                own = weighted = block_probability(both - ones, ones)
                name = keys[first] >> 8 << 8 | 1 << bit | (keys[first] & 255) >> 8 - bit
                children = None
                if deeper is not None:
                    children = np.bincount(node[parent[deeper[bit][0]]], weights=deeper[bit][1], minlength=len(first))
                elif below is not None:
                    children = below[1][np.searchsorted(below[0], name)]
                if children is not None:
                    weighted = np.logaddexp(own, children) - np.log(2)
                    share[:, bit] = np.exp(own - np.log(2) - weighted)[node]
                estimate[:, bit] = ((ones + 0.5) / (both + 1))[node]
                names.append(name)
                nodes.append((first, weighted))
            self.levels.append((mask, keys, estimate, share))
            grams, deeper = keys, nodes
            self.top = np.concatenate(names), np.concatenate([weighted for _, weighted in nodes])

    def mixed(self, grams: np.ndarray, chance: np.ndarray | float = 0.0) -> np.ndarray:
        """The chance of a one at each bit of the grams' last bytes, given what deeper trees say."""
        for mask, keys, estimate, share in self.levels:
            at = np.searchsorted(keys, grams & mask)
            chance = share[at] * estimate[at] + (1 - share[at]) * chance
        return chance


def code_length(grams: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Bits that the last byte of each gram takes, given the chance of a one at each of its bits."""
    ones = (grams[:, None] >> np.arange(7, -1, -1) & 1) == 1
    return -np.log2(np.where(ones, one, 1 - one)).sum(axis=1)


class Texts(NamedTuple):
    """Some texts: each byte with the six before it, each word's number, where each text's part of both ends, and the distinct words' names."""

    grams: np.ndarray
    gram_ends: np.ndarray
    words: np.ndarray
    word_ends: np.ndarray
    names: np.ndarray


def read_texts(texts: pa.Array) -> Texts:
    """Lower-cased words, each followed by a space, and an end.  Contexts run on from word to word and start anew with each text."""
    flat, word_ends = split_words(texts, lower=True)
    joined = pc.binary_join(pa.LargeListArray.from_arrays(word_ends, flat), " ")
    last = pa.array(np.where(np.diff(word_ends) > 0, " " + END, END).tolist(), joined.type)
    whole = pc.binary_join_element_wise(pa.scalar(BEFORE, joined.type), joined, last, pa.scalar("", joined.type)).cast(pa.large_binary())
    begins = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset : whole.offset + len(whole) + 1]
    data = np.frombuffer(whole.buffers()[2], np.uint8)[begins[0] : begins[-1]]
    grams = np.zeros(len(data) - DEPTH, np.int64)
    for k in range(DEPTH + 1):
        grams <<= 8
        grams |= data[k : k + len(grams)]
    size = np.diff(begins) - DEPTH
    at, words = codes(flat)
    names = pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False) if len(words) else np.zeros(0, np.uint64)
    return Texts(grams[spread(begins[:-1] - begins[0], size)], np.concatenate([[0], np.cumsum(size)]), at, word_ends, names.view(np.int64))


def _runs(table: pa.Table) -> Iterator[tuple[pa.Table, Texts]]:
    """The rows in runs of about ``RUN_BYTES``, with their texts."""
    size = np.cumsum(np.asarray(pc.binary_length(table.column("text"))), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(size // RUN_BYTES)) + 1).tolist(), len(size)]
    for start, stop in zip(cuts, cuts[1:]):
        run = table.slice(start, stop - start)
        yield run, read_texts(run.column("text").combine_chunks())


def added(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of some ordered lists, in order, and the sum of each one's counts; one range of keys at a time, to save memory."""
    longest, done = max((keys for keys, _ in lists), key=len), []
    edges = longest[:: len(longest) // 16 + 1][1:]
    cuts = [[0, *np.searchsorted(keys, edges), len(keys)] for keys, _ in lists]
    for i in range(len(edges) + 1):
        keys, at = np.unique(np.concatenate([k[c[i] : c[i + 1]] for (k, _), c in zip(lists, cuts)]), return_inverse=True)
        counts = np.concatenate([n[c[i] : c[i + 1]] for (_, n), c in zip(lists, cuts)])
        done.append((keys, np.bincount(at, weights=counts, minlength=len(keys)).astype(np.int64)))
    return np.concatenate([k for k, _ in done]), np.concatenate([n for _, n in done])


def _counted(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct grams and word names of all rows, each with its count in the training rows."""
    grams, names = [], []
    for run, texts in _runs(table):
        learnt = np.asarray(run.column("trained").combine_chunks()).astype(np.int64)
        marked = np.sort(texts.grams << 1 | np.repeat(learnt, np.diff(texts.gram_ends)))
        first = np.flatnonzero(np.diff(marked, prepend=-1))
        grams.append((marked[first] >> 1, (np.diff(first, append=len(marked)) * (marked[first] & 1)).astype(np.int32)))
        counts, order = np.bincount(texts.words, weights=np.repeat(learnt, np.diff(texts.word_ends)), minlength=len(texts.names)), np.argsort(texts.names)
        names.append((texts.names[order], counts[order]))
    return [added(grams), added(names)]


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed by their bytes' places, as high bytes are mostly equal."""
    return zstandard.compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def pack_rows(table: pa.Table) -> bytes:
    """Whole rows as one compressed value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack_rows(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _dealt(keys: np.ndarray, shares: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys' order by share, and where each share ends in it."""
    share = (keys & 65535) * 40_503 % 65_521 % shares
    return np.argsort(share, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(share, minlength=shares))])


REPORT = "part long, share int, grams binary, seen binary, names binary, counts binary"
#: The reports of all groups, and for each one row more, without a share, that holds its texts.
GROUPS = f"{REPORT}, rows binary"


def report(part: int, grams: np.ndarray, seen: np.ndarray, names: np.ndarray, counts: np.ndarray, shares: int) -> pa.Table:
    """What one group of texts holds, a row per share of the model.  Grams whose contexts end in the same two bytes are in one share."""
    columns = {"part": np.full(shares, part, np.int64), "share": np.arange(shares, dtype=np.int32)}
    for (key, keys), (count, n), dealt in ((("grams", grams), ("seen", seen), grams >> 8), (("names", names), ("counts", counts), names)):
        order, ends = _dealt(dealt, shares)
        keys, n = keys[order], n[order]
        columns[key] = pa.array([pack(np.diff(keys[a:b], prepend=0)) for a, b in zip(ends, ends[1:])], pa.binary())
        columns[count] = pa.array([pack(n[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())
    return pa.table(columns)


def _whole(table: pa.Table) -> list[pa.RecordBatch]:
    """The rows with all columns of ``GROUPS``."""
    kinds = [(name, {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[kind]) for name, kind in map(str.split, GROUPS.split(", "))]
    return pa.table({n: table.column(n) if n in table.column_names else pa.nulls(len(table), kind) for n, kind in kinds}).to_batches()


def _merged(table: pa.Table, key: str, count: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys of one share and their counts over all groups, each group's keys as places in these, and where each group ends."""
    lists = [np.cumsum(unpack(x)) for x in table.column(key).to_pylist()]
    keys, at = np.unique(np.concatenate(lists), return_inverse=True)
    counts = np.concatenate([unpack(x) for x in table.column(count).to_pylist()])
    return keys, np.bincount(at, weights=counts, minlength=len(keys)), at, np.concatenate([[0], np.cumsum([len(x) for x in lists])])


def _portions(grams: np.ndarray) -> list[np.ndarray]:
    """Places of the grams in portions; those whose contexts end in the same two bytes stay together."""
    pairs = grams >> 8 & 65535
    order = np.argsort(pairs, kind="stable")
    first = np.flatnonzero(np.diff(pairs[order], prepend=-1))
    return np.split(order, first[1:][np.diff(first // PORTION) > 0]) if len(grams) else []


def answers(reports: DataFrame) -> tuple[DataFrame, int, int]:
    """For each row of ``reports``, in its order: the code length in ``bits`` of each gram's last byte, given those before it, and each word's count.

    Also returns how many words, and how many distinct ones, training has.  Each share of the model is weighed alone.  What
    lies above the shares, 256 contexts of one byte at most, is weighed once from their results.
    """
    lower = lambda grams, seen: Trees(grams, seen, range(DEPTH, 1, -1))

    def tops(table: pa.Table) -> pa.Table:
        grams, seen, _, _ = _merged(table, "grams", "seen")
        counts = _merged(table, "names", "counts")[1]
        found = [("words", np.arange(2), np.array([counts.sum(), np.count_nonzero(counts)]))]
        for own in _portions(grams):
            keys, weighted = lower(grams[own], seen[own]).top
            found += [("nodes", keys & 65535, weighted), ("pairs", grams[own] & 65535, seen[own])]
        sums_of = [(kind, *np.unique(keys, return_inverse=True), values) for kind, keys, values in found]
        return pa.concat_tables([pa.table({"kind": [kind] * len(keys), "key": keys, "value": np.bincount(at, weights=values)}) for kind, keys, at, values in sums_of])

    # At most 256 contexts times 255 bit positions, and as many times 256 bytes.
    with shuffles_cleared(reports.sparkSession):  # the reports are shuffled again below
        above = reports.groupBy("share").applyInArrow(tops, "kind string, key long, value double").groupBy("kind", "key").agg(F.sum("value").alias("value")).toPandas().sort_values("key")
    of = {kind: (rows["key"].to_numpy(np.int64), rows["value"].to_numpy(float)) for kind, rows in above.groupby("kind")}
    upper = Trees(*of["pairs"], range(1, -1, -1), of["nodes"]) if "pairs" in of else None

    def price(table: pa.Table) -> pa.Table:
        grams, seen, at, ends = _merged(table, "grams", "seen")
        bits = np.zeros(len(grams), np.int64)
        for own in _portions(grams):
            one = upper.mixed(grams[own], lower(grams[own], seen[own]).mixed(grams[own]))
            bits[own] = np.rint(code_length(grams[own], one) * STEPS)
        bits = bits[at]
        _, counts, name, name_ends = _merged(table, "names", "counts")
        return pa.table({
            "part": table.column("part"), "share": table.column("share"),
            "bits": pa.array([pack(bits[a:b]) for a, b in zip(ends, ends[1:])], pa.binary()),
            "counts": pa.array([pack(counts[name[a:b]]) for a, b in zip(name_ends, name_ends[1:])], pa.binary()),
        })

    words, distinct = map(int, of["words"][1]) if "words" in of else (0, 0)
    return reports.groupBy("share").applyInArrow(price, "part long, share int, bits binary, counts binary"), words, distinct


def score(docs: DataFrame, training: Column, group_chars: int = 10_000_000) -> DataFrame:
    """The log10 probability of every whole text under a model of the ``training`` rows' texts.

    A text is its lower-cased words, each followed by a space, and an end.  Each byte is
    eight binary decisions.  For every decision, trees over the up to six bytes before it,
    across words, weigh Krichevsky-Trofimov estimates of all depths.
    ``base_score`` is the add-half estimate over whole words and the end.

    Each task reads its texts in groups of about ``group_chars`` bytes.  A group is written once, compressed, with
    its distinct words and byte contexts; these are counted over the corpus, and only what a
    group needs comes back to it, so no task holds the whole model.

    Returns per row ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score``, ``score`` and ``bits_per_byte``.  Null texts are empty, and repeated rows count each.
    Without training rows every byte has the chance 1/256.
    """
    prepare(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("trained"))
    total = rows.agg(F.sum(F.length("text")).alias("chars"), F.count_if("trained").alias("texts")).first()
    size, texts = total["chars"] or 0, total["texts"]
    shares = min(1000, max(8, size // 4_000_000))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, chars = TaskContext.get().partitionId() << 32, [], 0

        def described() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            held.clear()
            yield from _whole(pa.table({"part": [part], "rows": [pack_rows(table)]}))
            (grams, seen), (names, counts) = _counted(table)
            yield from _whole(report(part, grams, seen, names, counts, shares))

        for batch in in_batches(batches, 100):
            held.append(batch)
            chars += pc.sum(pc.binary_length(batch.column("text"))).as_py()
            if chars >= group_chars:
                yield from described()
                part, chars = part + 1, 0
        if held:
            yield from described()

    groups = materialized(rows.mapInArrow(describe, GROUPS), "corpus-counts")
    answered, words, distinct = answers(groups.where("share is not null").drop("rows"))
    all_tokens, kinds = words + texts, distinct + (texts > 0)

    def rate(group: pa.Table, given: pa.Table) -> pa.Table:
        table = unpack_rows(group.column("rows")[0].as_py())
        (grams, _), (names, _) = _counted(table)
        given = given.sort_by("share")
        price, count = np.zeros(len(grams)), np.zeros(len(names), np.int64)
        price[_dealt(grams >> 8, shares)[0]] = np.concatenate([unpack(x) for x in given.column("bits").to_pylist()]) / STEPS
        count[_dealt(names, shares)[0]] = np.concatenate([unpack(x) for x in given.column("counts").to_pylist()])
        base = lambda c: np.log10((c + 0.5) / (all_tokens + 0.5 * (kinds + 1)))
        done = []
        for run, read in _runs(table):
            own, at = np.unique(read.grams, return_inverse=True)
            bits = sums(price[np.searchsorted(grams, own)][at], read.gram_ends)
            known = count[np.searchsorted(names, read.names)][read.words]
            tokens = np.diff(read.word_ends) + 1
            done.append(pa.table({
                "doc_id": run.column("doc_id"), "trained": run.column("trained"), "n_tokens": tokens, "n_known": sums(known > 0, read.word_ends) + int(texts > 0),
                "train_tokens": np.full(len(tokens), all_tokens), "base_score": sums(base(known), read.word_ends) + base(texts),
                "score": -bits * np.log10(2), "bits_per_byte": bits / np.diff(read.gram_ends),
            }))
        return pa.concat_tables(done)

    schema = "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    return groups.where("share is null").select("part", "rows").groupBy("part").cogroup(answered.groupBy("part")).applyInArrow(rate, schema)
