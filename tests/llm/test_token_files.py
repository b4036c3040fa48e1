import io
import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cardrisk.llm import token_files
from cardrisk.llm.words import SpacedWordEncoder, WordEncoder

TEXTS = [
    None, "", " ", "a  b", " a b ", "x  y　 z   w  \n  v\t q", "(hi) 'tis it's  's\n\n foo <|endoftext|>, bar<|endoftext|>",
    "\2 a \2 b\2c", "\u0085 \u0085", "à la é ï  x", "\x1c \x1f  a", "a\n \n b", "日本 語 。", "1 2  3   4.5, -- --  --", "Word, WORD. word's (word) " * 900,
]


@pytest.mark.parametrize(("kind", "name"), [(WordEncoder, "word_bpe_49k.json"), (SpacedWordEncoder, "byte_bpe_50k.json")])
def test_encoders_equal_the_tokenizer(kind, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [t or "" for t in TEXTS]
    whole, encoder = Tokenizer.from_file(path), kind(path, keep=5)
    for part in (texts, texts[5:], texts[:3]):
        ids, ends = encoder.encode(pa.array(part, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [whole.encode(t, add_special_tokens=False).ids for t in part]


def test_documents_come_back_in_order(spark, tmp_path):
    rows = [(i * 7 % 15 - 3, t, "mine") for i, t in enumerate(TEXTS)] + [(None, "no name", "x"), (2, "twice", "x"), (2, "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    token_files.write_ids(docs, str(tmp_path / "ids"), end_id=2)
    found = token_files.read_ids(spark, str(tmp_path / "ids")).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    own = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found]
    assert sorted(own, key=str) == sorted(((i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in rows), key=str)
    assert [r["start"] for r in found] == [0, *np.cumsum([len(ids) for _, ids in own])[:-1].tolist()]


def test_files_of_many_blocks(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 100)
    monkeypatch.setattr(token_files, "READ_IDS", 250)
    draw, out = np.random.default_rng(1), io.BytesIO()
    out.close = lambda: None
    sizes = [draw.integers(0, 90, 30), np.zeros(0, np.int64), np.array([1000, 1]), np.array([0, 0])]
    given = [(pa.array([*range(len(s) - 1), None][: len(s)], pa.int64()), draw.integers(0, 2**32, s.sum()).astype(np.uint32), s) for s in sizes]
    writer = token_files.IdFileWriter(pa.PythonFile(out, "w"))
    for part in given:
        writer.add(*part)
    assert writer.close() == (34, sum(s.sum() for s in sizes))
    read = list(token_files.read_file(pa.BufferReader(out.getvalue())))
    assert [x for names, _, _ in read for x in names.to_pylist()] == [x for names, _, _ in given for x in names.to_pylist()]
    for place in (1, 2):
        assert np.array_equal(np.concatenate([r[place] for r in read]), np.concatenate([g[place] for g in given]))


def test_an_empty_table(spark, tmp_path):
    token_files.write_ids(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"))
    assert token_files.read_ids(spark, str(tmp_path / "none")).count() == 0
