"""Helpers for tasks that read whole texts as Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from cardrisk.session import ship_package

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows per Arrow batch: texts may be long, so a batch holds few of them.
BATCH_ROWS = 1000


def prepare(spark: SparkSession) -> None:
    """Make this package importable in tasks and keep their Arrow batches small."""
    ship_package(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column with null read as the empty text."""
    return pc.fill_null(batch.column(name), "")


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in one flat array, and where each text's words begin and end in it."""
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    flat, offsets = lists.flatten(), np.asarray(lists.offsets, dtype=np.int64)
    offsets = offsets - offsets[0]
    full = np.asarray(pc.not_equal(flat, ""))
    if full.all():
        return flat, offsets
    before = np.concatenate([[0], np.cumsum(full)])  # white space at either end of a text leaves empty words
    return flat.filter(pa.array(full)), before[offsets]


def codes(flat: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each word's number in a list of the distinct words, and that list."""
    coded = flat.dictionary_encode()
    return np.asarray(coded.indices, dtype=np.int64), coded.dictionary


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length`` of every run, one run after the other."""
    lengths = np.asarray(lengths, dtype=np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(np.asarray(starts, dtype=np.int64) - before, lengths) + np.arange(lengths.sum())


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two neighbouring offsets."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


#: Bytes of ASCII punctuation, and those after which it always starts a token of its own: digits and letters.
_MARKS, _ALNUM = np.zeros(256, bool), np.zeros(256, bool)
_ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARKS[0x21:0x7F] = ~_ALNUM[0x21:0x7F]
#: The last byte of U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000, and the byte before it.
_WIDE_LAST, _WIDE_BEFORE = np.zeros(256, bool), np.zeros(256, bool)
_WIDE_LAST[[0x85, 0xA0, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F]] = True
_WIDE_BEFORE[[0xC2, 0x9A, 0x80, 0x81]] = True


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Buffer | None]:
    """Where each text begins and ends, the bytes of all, and the buffer that holds them."""
    borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    return borders, np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8), buffer


def _cut(borders: np.ndarray, buffer: pa.Buffer) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(borders) - 1, [None, pa.py_buffer(borders), buffer])


def without_marks(words: pa.Array, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words with the punctuation at their ends as words of its own, which leaves fewer distinct ones."""
    borders, data, buffer = _buffers(words)
    if not len(words) or borders[0] == borders[-1]:
        return words, offsets
    ends, begins = borders[1:].copy(), borders[:-1]
    todo = np.flatnonzero(ends > begins)
    while len(todo := todo[(ends[todo] > begins[todo]) & _MARKS[data[ends[todo] - 1]]]):
        ends[todo] -= 1
    cut = (ends > begins) & (ends < borders[1:])
    cut[cut] = _ALNUM[data[ends[cut] - 1]]
    cut &= ~np.asarray(pc.match_substring(words, "<|"))  # may name a token of its own
    before = np.concatenate([[0], np.cumsum(cut)])
    return _cut(np.sort(np.concatenate([borders, ends[cut]])), buffer), offsets + before[offsets]


class WordEncoder:
    """Token ids of whole texts, asking the tokenizer for each distinct word once.

    Right for tokenizers that never join text across white space, drop the white space
    itself, and keep letters and digits apart from punctuation after them.  At most
    ``keep`` words, and those of one batch, are remembered.
    """

    def __init__(self, tokenizer_file: str, keep: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.keep = Tokenizer.from_file(tokenizer_file), keep
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)  # known word n has the ids ends[n] .. ends[n + 1]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts in one array, and where each text's begin and end."""
        flat, offsets = split_words(texts)
        return without_marks(flat.cast(pa.large_string()), offsets)

    def _learn(self, words: pa.Array) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.known = pa.concat_arrays([self.known, words])

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word of the texts, and where each text's words begin and end."""
        flat, offsets = self.split(texts)
        at, distinct = codes(flat)
        if len(self.known) > self.keep:
            self.forget()
        numbers = pc.index_in(distinct, value_set=self.known)
        new = np.asarray(numbers.is_null())
        numbers = np.array(pc.fill_null(numbers, 0), np.int64)
        numbers[new] = len(self.known) + np.arange(new.sum())
        if new.any():
            self._learn(distinct.filter(pa.array(new)))
        return numbers[at], offsets

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        numbers, offsets = self.look_up(texts)
        return sums(self.ends[numbers + 1] - self.ends[numbers], offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin and end."""
        numbers, offsets = self.look_up(texts)
        sizes = self.ends[numbers + 1] - self.ends[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[spread(self.ends[numbers], sizes)], ends[offsets]


class SpacedWordEncoder(WordEncoder):
    """The same for byte-level tokenizers that keep white space, the last space with the word after it.

    A text is cut wherever white space follows something else, which is always a border between tokens.
    """

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        borders, data, buffer = _buffers(texts.cast(pa.large_string()))
        if borders[-1] == borders[0]:
            return pa.array([], pa.large_string()), np.zeros(len(texts) + 1, np.int64)
        own = data[borders[0] : borders[-1]]
        cuts = np.flatnonzero((own[1:] <= 32) & (own[:-1] > 32)) + borders[0] + 1
        # Some other characters end in the same two bytes as white space outside ASCII, which only makes a piece longer.
        cuts = cuts[~(_WIDE_LAST[data[cuts - 1]] & _WIDE_BEFORE[data[np.maximum(cuts - 2, 0)]])]
        starts = np.union1d(cuts, borders[:-1][borders[:-1] < borders[1:]])
        return without_marks(_cut(np.append(starts, borders[-1]), buffer), np.searchsorted(starts, borders))


@lru_cache(maxsize=1)
def encoder(kind: type[WordEncoder], tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps the words it has learnt from task to task."""
    return kind(tokenizer_file)


def tokenizer_path(tokenizer_file: str | None, name: str = "word_bpe_49k.json") -> str:
    """The given file, or the one called ``name`` (by default a BPE that drops white space) in the folder that ``TOKENIZER_DIR`` names."""
    return tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_batches(batches: Iterator[pa.RecordBatch], rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches that hold rows, in parts of at most ``rows``.

    After each batch, memory that Arrow keeps for later goes back to the system, as Python workers outlive their tasks.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()
