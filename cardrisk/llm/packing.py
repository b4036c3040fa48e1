"""Packing tokenized documents into fixed windows by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.words import WordEncoder, column, encoder, in_batches, prepare, spread, tokenizer_path

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Pieces that are handed on at a time: looking up their ids takes many times their size.
PIECES = 500


def best_fit(lengths: np.ndarray, window: int) -> np.ndarray:
    """The window number of each piece (1 to ``window`` long): longest first, each into the tightest open window.

    A segment tree over the remaining capacities 0 to ``window`` counts the open
    windows below each node; the tightest fit is its first counted leaf at or
    after the piece's length.
    """
    leaves = 1 << window.bit_length()
    tree, stacks = [0] * (2 * leaves), [[] for _ in range(leaves)]
    put, opened = np.empty(len(lengths), np.int64), 0

    def count(capacity: int, by: int) -> None:
        node = capacity + leaves
        while node:
            tree[node] += by
            node >>= 1

    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        node = need + leaves
        while node > 1 and not tree[node]:
            while node & 1:  # a right child: nothing to its right below this parent
                node >>= 1
            node = node + 1 if node else 0
        if node > 1:
            while node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            left = node - leaves
            into = stacks[left].pop()
            count(left, -1)
        else:
            left, into, opened = window, opened, opened + 1
        if left > need:
            stacks[left - need].append(into)
            count(left - need, 1)
        put[piece] = into
    return put


def lay_out(lengths: np.ndarray, window: int, loose: float) -> tuple[np.ndarray, ...]:
    """Pieces as ``(piece, skipped, length, sequence, offset)`` arrays, one entry for each part that is stored.

    A window filled below the share ``loose`` is stored as shorter sequences whose
    lengths are powers of two, which need no padding; pieces are cut at their borders.
    """
    into = best_fit(lengths, window)
    order = np.lexsort((np.arange(len(lengths)), into))
    size, into = lengths[order], into[order]
    fill = np.bincount(into, weights=lengths[order]).astype(np.int64) if len(into) else np.zeros(0, np.int64)
    begin = np.cumsum(fill) - fill
    at = np.cumsum(size) - size  # all windows end to end
    cuts = [begin]
    for w in np.flatnonzero(fill < loose * window).tolist():
        left, where = int(fill[w]), int(begin[w])
        while left:
            part = 1 << (left.bit_length() - 1)
            cuts.append(np.array([where]))
            where, left = where + part, left - part
    cuts = np.unique(np.concatenate(cuts))
    starts = np.unique(np.concatenate([at, cuts]))
    ends = np.append(starts[1:], size.sum())
    piece, sequence = np.searchsorted(at, starts, "right") - 1, np.searchsorted(cuts, starts, "right") - 1
    return order[piece], starts - at[piece], ends - starts, sequence, starts - cuts[sequence]


def pack(docs: DataFrame, tokenizer_file: str | None = None, window: int = 2048, end_id: int = 1,
         buffer_tokens: int = 6_000_000, loose: float = 0.94) -> DataFrame:
    """Cut every document's ids, closed by ``end_id``, into pieces and lay the pieces into sequences.

    Documents longer than a window first give full windows, which stand alone.  The
    rest of each document is packed best-fit decreasing among the documents that a
    task holds at once (``buffer_tokens``), so nothing is shuffled and a rerun task
    gives the same pieces.  Sequences hold at most ``window`` ids; they are padded to
    ``window`` unless their length is a power of two (see ``lay_out``).

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (unsigned little-endian 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence.  A null or empty text is ``end_id`` alone; a null
    ``doc_id`` stays null; repeated rows are packed each; an empty table gives no rows.
    """
    prepare(docs.sparkSession)
    path = tokenizer_path(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            names = pa.concat_arrays([h[0] for h in held])
            ids = np.concatenate([h[1] for h in held])
            total = np.concatenate([h[2] for h in held])
            held.clear()
            begin = np.cumsum(total) - total
            full, rest = total // window, total % window
            whole = np.repeat(np.arange(len(total)), full)
            nth = np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full)
            some = np.flatnonzero(rest)
            piece, skipped, length, into, offset = lay_out(rest[some], window, loose)
            doc = np.concatenate([whole, some[piece]])
            start = np.concatenate([nth * window, full[some[piece]] * window + skipped])
            length = np.concatenate([np.full(len(whole), window), length])
            into = np.concatenate([np.arange(len(whole)), len(whole) + into]) + sequence
            offset = np.concatenate([np.zeros(len(whole), np.int64), offset])
            sequence = int(into.max()) + 1
            for low in range(0, len(doc), PIECES):
                of = slice(low, low + PIECES)
                ends = np.concatenate([[0], np.cumsum(length[of])])
                data = ids[spread(begin[doc[of]] + start[of], length[of])]
                binary = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(doc[of])), pa.array(start[of]), pa.array(length[of]), binary, pa.array(total[doc[of]]), pa.array(into[of]), pa.array(offset[of])],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )

        for batch in in_batches(batches):
            ids, ends = encoder(WordEncoder, path).encode(column(batch, "text"))
            held.append((batch.column("doc_id"), np.insert(ids, ends[1:], np.uint32(end_id)).astype("<u4"), np.diff(ends) + 1))
            if sum(len(h[1]) for h in held) >= buffer_tokens:
                yield from packed()
        if held:
            yield from packed()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, SCHEMA)
