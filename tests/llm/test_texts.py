"""Secrets, toxicity, likelihood, mixing, packing and length counts on small texts made up for the tests."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardrisk.llm import context_tree, lengths, mixing, packing, secrets, toxicity
from cardrisk.llm.words import in_batches

SCHEMA = "doc_id long, text string, source string, lang string"
# Invented credentials.
ACCESS, HEX = "AKIA" + "Q7" * 9, "0123456789abcdef" * 2


def documents(spark, texts, sources=("a",)):
    return spark.createDataFrame([(i, t, sources[i % len(sources)], None) for i, t in enumerate(texts)], SCHEMA)


def test_secrets_that_few_owners_hold_are_redacted(spark):
    texts = [f"é key {ACCESS}.", f"see {HEX} there", f"see {HEX} here", f"or {HEX}", f"{HEX}", "Password: 'hunter22'", "token = abc", None, ""]
    docs = documents(spark, texts, sources=tuple("abcdefghi"))
    found = [(r["kind"], r["start"], r["end"], r["live"]) for r in secrets.judge(secrets.scan(docs)).orderBy("row", "start").collect() if r["kind"] != "opaque"]
    assert found[0] == ("access", 6, 6 + len(ACCESS), True)
    assert found[1:5] == [("hex", s, s + 32, False) for s in (4, 4, 3, 0)]
    assert [f[0] for f in found[5:]] == ["assign"]
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(docs).collect()}
    assert clean[0] == "é key [SECRET]." and clean[1] == texts[1] and "hunter22" not in clean[5] and clean[6] == texts[6] and clean[7] is None
    assert secrets.redact(docs.where("false")).count() == 0


def test_copies_of_a_secret_are_one_use_and_many_uses_are_an_example(spark):
    passage = "The deployment notes of the old cluster say that the key is {} and that it must be changed every month."
    shared = [f"{'intro ' * i}{passage.format(HEX)}{' outro' * i}" for i in range(1, 7)]  # one passage in different documents of six sources
    copied = [f"copy of key {ACCESS} here"] * 6
    example = [f"page {i} shows {HEX[::-1]} as sample {i}" for i in range(60)]  # one source uses it all over
    texts = shared + copied + example
    rows = [(i, t, f"source{i % 6}" if i < 12 else "manual", None) for i, t in enumerate(texts)]
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(secrets.MARK in clean[i] for i in range(12))
    assert all(clean[i] == texts[i] for i in range(12, len(texts)))


def test_toxicity_of_unseen_texts(spark):
    rng = np.random.default_rng(4)
    good, bad = ["river", "stone", "cloud", "garden", "window"], ["grumblefoot", "snarkwit"]
    texts = [" ".join(rng.choice(good, 20).tolist() + (rng.choice(bad, 3).tolist() if i % 3 == 0 else [])) for i in range(300)] + ["", None]
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    scored = toxicity.score(docs, toxicity.fit(docs, labels)).where("doc_id >= 200").collect()
    assert all(0 <= r["score"] <= 1 for r in scored) and len(scored) == 102
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in scored if r["text"])
    nothing = toxicity.fit(docs, labels.where("false"))
    assert toxicity.score(docs, nothing).select("score").distinct().count() == 1


def test_likelihoods_count_words_and_prefer_known_text(spark):
    texts = ["the cat sat on the mat", "The dog sat on the cat", "the dog", "zqx vvkw jjq", "", None]
    scored = sorted(context_tree.score(documents(spark, texts), F.col("doc_id") < 2).collect(), key=lambda r: r["doc_id"])
    tokens = [(t or "").lower().split() + [None] for t in texts]
    known = Counter(w for t in tokens[:2] for w in t)
    total, kinds = sum(known.values()), len(known)
    for row, words in zip(scored, tokens):
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in known for w in words), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((known[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words))
        assert row["score"] < 0
    assert scored[2]["bits_per_byte"] < scored[3]["bits_per_byte"]


def test_chances_of_all_next_bytes_sum_to_one(spark):
    counts = {"ab": 5, "ac": 2, "b ": 3}
    grams = np.array([ord(" ") << 16 | ord(x) << 8 | ord(y) for x in "a" for y in map(chr, range(256))])
    seen = np.array([counts.get(chr(g >> 8 & 255) + chr(g & 255), 0) for g in grams])
    none = np.zeros(0, np.int64)
    reports = context_tree.report(0, grams, seen, none, none, 8).to_pandas()
    priced, _, _ = context_tree.answers(spark.createDataFrame(reports, context_tree.REPORT))
    bits = np.concatenate([context_tree.unpack(r["bits"]) for r in priced.collect()]) / context_tree.STEPS
    assert len(bits) == 256 and sum(2.0**-bits) == pytest.approx(1, rel=1e-3)


def test_likelihoods_equal_context_trees_walked_one_by_one(spark):
    texts = ["the cat sat on the mat", "The dog sat on the cat", "a cat on a mat", "dogs sat", "é the", ""]
    depth, zeros_ones = context_tree.DEPTH, Counter()

    def decisions(text):
        words = text.lower().split()
        data = (context_tree.BEFORE + "".join(w + " " for w in words) + context_tree.END).encode()
        for i in range(depth, len(data)):
            bits = f"{data[i]:08b}"
            yield from ((data[i - depth : i], bits[:k], int(bits[k])) for k in range(8))

    for text in texts[:3]:
        for context, before, bit in decisions(text):
            zeros_ones.update((context[depth - d :], before, bit) for d in range(depth + 1))
    nodes = {key[:2] for key in zeros_ones}

    def weighted(context, before):  # the log probability of all decisions below a node, and of the node's own estimate
        a, b = (zeros_ones[context, before, x] for x in (0, 1))
        own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.log(math.pi) - math.lgamma(a + b + 1)
        if len(context) == depth:
            return own, own
        below = sum(weighted(c, p)[0] for c, p in nodes if p == before and len(c) == len(context) + 1 and c.endswith(context))
        return np.logaddexp(own, below) - math.log(2), own

    def chance(context, before, bit):
        mixed = 0.5
        for d in range(depth, -1, -1):
            node = context[depth - d :], before
            a, b = (zeros_ones[*node, x] for x in (0, 1))
            total, own = weighted(*node) if a + b else (0.0, 0.0)
            share = 1.0 if d == depth else math.exp(own - math.log(2) - total) if a + b else 0.5
            mixed = share * ((b if bit else a) + 0.5) / (a + b + 1) + (1 - share) * mixed
        return mixed

    scored = {r["doc_id"]: r["score"] for r in context_tree.score(documents(spark, texts), F.col("doc_id") < 3).collect()}
    for i, text in enumerate(texts):
        assert scored[i] == pytest.approx(sum(math.log10(chance(*d)) for d in decisions(text)), rel=1e-3)


def test_likelihood_depends_on_the_order_of_words(spark):
    texts = ["salt and pepper or bread and butter"] * 20 + ["pepper and salt", "and pepper salt", "bread and butter", "butter bread and"]
    scored = {r["doc_id"]: r for r in context_tree.score(documents(spark, texts), F.col("doc_id") < 20, group_chars=200).collect()}
    assert len(scored) == len(texts)
    assert scored[22]["score"] > scored[23]["score"] + 0.5 and scored[20]["score"] != scored[21]["score"]
    assert scored[22]["base_score"] == pytest.approx(scored[23]["base_score"])


def test_counts_and_texts_are_stored_compressed():
    numbers = np.arange(10_000) * 3
    assert (context_tree.unpack(context_tree.pack(numbers)) == numbers).all() and len(context_tree.unpack(context_tree.pack(numbers[:0]))) == 0
    assert len(context_tree.pack(numbers)) < numbers.nbytes / 2
    table = pa.table({"doc_id": [1, None], "text": ["the cat " * 1000, ""], "trained": [True, False]})
    assert context_tree.unpack_rows(context_tree.pack_rows(table)).equals(table) and len(context_tree.pack_rows(table)) < 4000


def test_tasks_take_batches_in_small_parts():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(n))}) for n in (7, 0, 3)]
    assert [b.column("n").to_pylist() for b in in_batches(iter(batches), 3)] == [[0, 1, 2], [3, 4, 5], [6], [0, 1, 2]]


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(6)
    texts = [" ".join(["w"] * int(n)) for n in rng.integers(0, 300, 600)] + [None]
    docs = documents(spark, texts, sources=("a", "a", "a", "b", "c", None))
    mixed = mixing.mix(docs).collect()
    assert len(mixed) == len(texts) and all(0 <= r["taken"] <= 2 * r["size"] for r in mixed)
    taken, target = Counter(), {}
    for r in mixed:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 64 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in mixed))
    words = mixing.mixed_documents(docs).select(F.sum(F.size(F.filter(F.split("text", r"\s+"), lambda w: w != "")))).first()[0]
    assert words == sum(taken.values())
    assert mixing.mix(docs.where("false")).count() == 0


def test_packing_is_an_exact_round_trip(spark):
    rng = np.random.default_rng(8)
    texts = [" ".join(rng.choice(["alpha", "βeta", "gamma-ray", "x1", "the"], int(n))) for n in rng.integers(0, 400, 200)] + ["the cat " * 4000, "", None]
    pieces = packing.pack(documents(spark, texts)).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [1]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
    stored = 0
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        size = int(sequence["length"].sum())
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and size <= 2048
        stored += size if size & (size - 1) == 0 else 2048
    assert pieces["doc_id"].nunique() == len(texts) and stored < 1.03 * pieces["length"].sum()


def test_length_histogram_answers_every_limit(spark):
    sizes = [0, 0, 3, 5, 5, 9000, 12]
    histogram = lengths.length_histogram(spark.createDataFrame([(n,) for n in sizes], "n_tokens long"))
    assert sum(r["n_docs"] for r in histogram.collect()) == len(sizes)
    limits = spark.createDataFrame([(n,) for n in (0, 4, 5, 100, 10000)], "limit long")
    kept = {r["limit"]: r["truncated_tokens"] for r in lengths.at_limits(histogram, limits).collect()}
    assert kept == {n: sum(min(n, s) for s in sizes) for n in (0, 4, 5, 100, 10000)}
