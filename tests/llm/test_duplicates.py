"""Near-duplicate groups and repeated passages against brute force."""

from collections import Counter

import numpy as np
import pytest

from cardrisk.llm import mixing, near_duplicates, repeats
from cardrisk.llm.rows import flagged

SCHEMA = "doc_id long, text string, source string, row string"  # `row` clashes with a name used inside


def made_up_texts():
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        base = list(rng.choice(words, int(rng.integers(40, 400))))
        for edits in (0, 0, 1, 2, 5, 20):
            text = list(base)
            for at in rng.integers(0, len(text), edits):
                text[at] = str(rng.choice(words))
            texts.append(" ".join(text))
    return [*texts, "", None, "  \n ", "one", "One", "two words", "é" * 500, "é" * 500]


def shingles(text, n=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA).drop("row")
    found = near_duplicates.near_duplicates(docs, 3, 85)
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 85 * len(x | y) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    want = [(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))]
    assert sorted(map(tuple, found.select("doc_id", "n_shingles", "component_id", "kept").collect())) == want


def test_one_of_each_group_stays_with_all_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text, "a", "x"), (1, text, "a", "x"), (None, text, None, None), (2, None, None, None), (3, "", "b", "y")], SCHEMA)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=lambda r: r["doc_id"]) == [(1, text, "a", "x"), (2, None, None, None), (3, "", "b", "y")]
    assert near_duplicates.drop_near_duplicates(docs.where("false")).count() == 0


@pytest.mark.parametrize("job", [near_duplicates.drop_near_duplicates, mixing.mixed_documents])
def test_texts_are_not_shuffled(spark, tmp_path, job):
    texts = [" ".join(f"w{n}x{i % 40}" for i in range(60)) for n in range(2000)]
    spark.createDataFrame([(i, t, "ab"[i % 2], "x") for i, t in enumerate(texts)], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/docs")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")  # 2000 documents are then many
    try:
        result = job(spark.read.parquet(f"{tmp_path}/docs"))
        plan = result._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan and result.count() >= 2000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_flags_reach_their_rows(spark):
    numbers = [0, 1, 7, 8, 32767, 32768, 32769, 65536, (1 << 40) - 1, 1 << 40, (5 << 40) + 12345]
    rows = spark.createDataFrame([(n, str(n)) for n in numbers], "row long, text string")
    flags = spark.createDataFrame([(n, k % 2 == 0, k % 3 == 0) for k, n in enumerate(numbers[:-1])], "row long, even boolean, third boolean")
    found = flagged(rows, flags, ["even", "third"]).orderBy("row").collect()
    assert found == [(n, str(n), k % 2 == 0 and n != numbers[-1], k % 3 == 0) for k, n in enumerate(numbers)]


def without_repeats(texts, size):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[p : p + size] for t in texts for p in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = set()
        for p in range(len(t) - size + 1):
            if seen[t[p : p + size]] > 1:
                gone.update(range(p, p + size))
        out.append((len(t), len(gone), bytes(b for p, b in enumerate(t) if p not in gone)))
    return out


@pytest.mark.parametrize("most", [repeats.MOST, 2000])  # the smaller one deals common phrases again
def test_repeated_passages_match_all_strings(spark, most):
    texts = [*made_up_texts(), "a" * 900, "\0" * 130]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA)
    found = sorted(repeats.remove_repeats(docs, 120, most).collect())
    got = [(r["n_bytes"], sum(s["stop"] - s["start"] for s in r["spans"]), bytes(r["kept_text"])) for r in found]
    assert got == without_repeats(texts, 120)


def test_repeats_of_an_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("text", [b"banana", b"\0" * 20, b"abc" * 400, bytes(np.random.default_rng(1).integers(0, 2, 2000, np.uint8))])
def test_suffix_array_and_common_prefixes(text):
    data = np.frombuffer(text, np.uint8)
    order, rank = repeats.suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = repeats.common_prefixes(data, order, rank)
    for i, j in zip(order[:-1], order[1:]):
        n = shared[j]
        assert text[i : i + n] == text[j : j + n] and text[i + n : i + n + 1] != text[j + n : j + n + 1]
