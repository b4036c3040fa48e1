"""Token ids in compact binary files.

A file holds the ids of whole documents, one after the other, in blocks of ``BLOCK`` ids
(the last one may be shorter).  A block's 32-bit ids are transposed into four
planes, of all lowest bytes, all second bytes and so on, since bytes of one place resemble each
other; each plane is compressed with zstandard on its own.  Layout, all numbers little-endian:

    the compressed planes of all blocks
    index, compressed with zstandard:
        int64: number of blocks, number of documents
        per block, int64: number of ids; then for all blocks, int64: size of each of its four planes
        per document, int64: doc_id; then for all documents, int64: number of ids; then, one byte each: 1 if it has a doc_id
    int64: size of the compressed index
    ``MAGIC``

Any block can be read alone.  Files lie in a folder that all machines share, with a Parquet table
``manifest`` that lists them in order.  A task that runs twice leaves a file that the manifest does not list.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.llm.words import SpacedWordEncoder, column, encoder, in_batches, prepare, tokenizer_path
from cardrisk.sources.sinks import write_table

BLOCK, MAGIC = 1 << 16, b"IDPLANE1"
#: Ids that a reader hands on at a time, if a document is not longer.
READ_IDS = 1_000_000


def _open(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder and its path there."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


def planes(ids: np.ndarray) -> list[bytes]:
    """The four compressed byte planes of some ids."""
    packer = zstandard.ZstdCompressor(level=1)
    return [packer.compress(p.tobytes()) for p in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(data: list[bytes], size: int) -> np.ndarray:
    """The reverse of ``planes``."""
    unpacker, ids = zstandard.ZstdDecompressor(), np.empty((size, 4), np.uint8)
    for place, plane in enumerate(data):
        ids[:, place] = np.frombuffer(unpacker.decompress(plane, max_output_size=size), np.uint8)
    return ids.view("<u4").ravel()


class IdFileWriter:
    """Writes one file; holds at most one block of ids and the index."""

    def __init__(self, out: pa.NativeFile):
        self.out = out
        self.held: list[np.ndarray] = []
        self.blocks: list[list[int]] = []
        self.names: list[pa.Array] = []
        self.sizes: list[np.ndarray] = []

    def _block(self, ids: np.ndarray) -> None:
        data = planes(ids)
        for plane in data:
            self.out.write(plane)
        self.blocks.append([len(ids), *map(len, data)])

    def add(self, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Add documents: their names, all their ids end to end, and how many each has."""
        self.names.append(doc_ids)
        self.sizes.append(sizes)
        ids = np.concatenate([*self.held, ids])
        whole = len(ids) // BLOCK * BLOCK
        for start in range(0, whole, BLOCK):
            self._block(ids[start : start + BLOCK])
        self.held = [ids[whole:].copy()]

    def close(self) -> tuple[int, int]:
        """Write what is left and the index; returns the numbers of documents and ids."""
        if self.held and len(self.held[0]):
            self._block(self.held[0])
        names = pa.concat_arrays(self.names) if self.names else pa.array([], pa.int64())
        sizes = np.concatenate([np.zeros(0, np.int64), *self.sizes])
        blocks = np.array(self.blocks, np.int64).reshape(-1, 5)
        numbers = [np.array([len(blocks), len(names)]), blocks[:, 0], blocks[:, 1:].ravel(), np.asarray(names.fill_null(0)), sizes]
        index = b"".join(n.astype("<i8").tobytes() for n in numbers) + np.asarray(names.is_valid()).astype(np.uint8).tobytes()
        index = zstandard.ZstdCompressor().compress(index)
        self.out.write(index + np.array([len(index)], "<i8").tobytes() + MAGIC)
        return len(names), int(sizes.sum())


def read_file(source: pa.NativeFile) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The documents of a file in portions: their names, all their ids end to end, and how many each has."""
    size = source.size()
    source.seek(size - 16)
    tail = source.read(16)
    if tail[8:] != MAGIC:
        raise ValueError("not a file of token ids, or not written to its end")
    length = int(np.frombuffer(tail, "<i8", 1)[0])
    source.seek(size - 16 - length)
    index = zstandard.ZstdDecompressor().decompress(source.read(length))
    n_blocks, n_docs = np.frombuffer(index, "<i8", 2).tolist()
    numbers = np.frombuffer(index, "<i8", 5 * n_blocks + 2 * n_docs, 16)
    counts, widths, numbers = numbers[:n_blocks], numbers[n_blocks : 5 * n_blocks].reshape(-1, 4), numbers[5 * n_blocks :]
    named = np.frombuffer(index, np.uint8, n_docs, len(index) - n_docs).astype(bool)
    names, sizes = pa.array(numbers[:n_docs], mask=~named), numbers[n_docs:]
    ends, parts = np.cumsum(sizes), []
    waiting, done, passed = 0, 0, 0  # ids read but not handed on; documents and ids handed on
    source.seek(0)
    for block in range(n_blocks):
        data = [source.read(w) for w in widths[block].tolist()]
        parts.append(from_planes(data, int(counts[block])))
        waiting += int(counts[block])
        upto = int(np.searchsorted(ends, passed + waiting, "right"))
        if upto > done and (waiting >= READ_IDS or block == n_blocks - 1):
            ids = np.concatenate(parts)
            taken = int(ends[upto - 1]) - passed
            yield names.slice(done, upto - done), ids[:taken], sizes[done:upto]
            parts, done, passed, waiting = [ids[taken:].copy()], upto, passed + taken, waiting - taken


def write_ids(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = 2) -> None:
    """Encode whole texts and write their ids, each text closed by ``end_id``, in ascending order of ``doc_id`` (null first).

    ``folder`` is a new one that all machines share.  Equal ids are ordered by their texts.  A null or empty text is ``end_id`` alone, repeated rows are written each, and an
    empty table gives a manifest without documents.  ``tokenizer_file`` is a byte-level BPE
    (``byte_bpe_50k.json`` by default).  Texts are encoded once, after they are in order.
    """
    prepare(docs.sparkSession)
    path = tokenizer_path(tokenizer_file, "byte_bpe_50k.json")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        name = f"ids-{task.partitionId():06d}-{task.taskAttemptId()}.bin"
        with system.open_output_stream(f"{root}/{name}") as out:
            writer = IdFileWriter(out)
            for batch in in_batches(batches):
                ids, ends = encoder(SpacedWordEncoder, path).encode(column(batch, "text"))
                writer.add(batch.column("doc_id"), np.insert(ids, ends[1:], np.uint32(end_id)), np.diff(ends) + 1)
            n_docs, n_ids = writer.close()
        yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "file": [name], "n_docs": [n_docs], "n_ids": [n_ids]}, schema=_MANIFEST)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The digest spreads an id that very many rows share.
    rows = rows.withColumn("digest", F.xxhash64("text")).repartitionByRange("doc_id", "digest").sortWithinPartitions("doc_id", "digest", "text")
    write_table(rows.select("doc_id", "text").mapInArrow(write, "part long, file string, n_docs long, n_ids long"), f"{folder}/manifest")


_MANIFEST = pa.schema([("part", pa.int64()), ("file", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())])


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in a folder that ``write_ids`` wrote: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (unsigned little-endian 32-bit)."""
    prepare(spark)
    files = spark.read.parquet(f"{folder}/manifest").where("n_docs > 0")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    files = files.select("part", "file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        for batch in in_batches(batches):
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with system.open_input_file(f"{root}/{file}") as source:
                    for names, ids, sizes in read_file(source):
                        ends = np.concatenate([[0], np.cumsum(sizes)])
                        binary = pa.Array.from_buffers(pa.large_binary(), len(names), [None, pa.py_buffer(4 * ends), pa.py_buffer(ids.astype("<u4"))])
                        yield pa.RecordBatch.from_arrays([names, pa.array(start + ends[:-1]), binary.cast(pa.binary())], ["doc_id", "start", "ids"])
                        start += int(ends[-1])

    spread_out = files.repartitionByRange(max(1, files.count()), "part").select("file", "start")
    return spread_out.mapInArrow(read, "doc_id long, start long, ids binary")
