"""Vector search and grouping against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.llm import nearest, vector_links


def brute_top(rows, queries, k):
    out = []
    for q in queries:
        (own,) = [v for i, v in rows if i == q]
        ranked = sorted((-int(np.dot(own, v)), i) for i, v in rows if i != q)[:k]
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)]
    return out


@pytest.mark.parametrize("count", [3, 9000])  # the larger table has several cells
def test_nearest_vectors_match_all_products(spark, count):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-9, 9, 4).astype(float).tolist()) for i in range(count)]  # small numbers give many ties
    vectors = spark.createDataFrame(rows, "id long, v array<double>")
    found = nearest.top_k(vectors, F.col("id") % 1000 == 0, k=5).collect()
    assert sorted(map(tuple, found)) == brute_top(rows, range(0, count, 1000), 5)


def test_repeated_query_rows_ask_once(spark):
    rng = np.random.default_rng(7)
    rows = [(i, rng.integers(-9, 9, 4).astype(float).tolist()) for i in range(9000)]
    vectors = spark.createDataFrame(rows + [rows[0], rows[0], rows[3000]], "id long, v array<double>")
    found = nearest.top_k(vectors, F.col("id").isin(0, 3000), k=5).where("id not in (0, 3000)").collect()
    expected = [r for r in brute_top(rows, (0, 3000), 5) if r[2] not in (0, 3000)]
    assert sorted(map(tuple, found)) == expected


def test_nearest_of_an_empty_table(spark):
    vectors = spark.createDataFrame([], "id long, v array<double>")
    assert nearest.top_k(vectors, F.col("id") > 0).count() == 0


def groups_by_all_pairs(rows, cosine):
    usable = lambda v: v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    unit = {i: np.array(v) / np.linalg.norm(v) for i, _, v in rows if usable(v)}
    label = {i: l for i, l, _ in rows}
    links = {i: {j for j in unit if i in unit and i != j and label[i] is not None and label[i] == label[j] and unit[i] @ unit[j] >= cosine} for i in label}
    out = []
    for i in label:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out.append((i, len(links[i]), min(seen), i == min(seen)))
    return sorted(out)


@pytest.mark.parametrize("block", [4000, 40])  # small blocks cut labels into cells and cells into blocks
def test_vector_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK", block)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 6))
    rows = [(i, int(rng.integers(0, 2)), (centres[i % 60] + rng.normal(size=6) * 0.12).tolist()) for i in range(600)]
    rows += [(600, None, [1.0] * 6), (601, 1, None), (602, 1, [0.0] * 6), (603, 1, [float("nan")] * 6), (604, 1, [None, 1.0]), (605, 0, rows[0][2]), (606, 0, rows[0][2])]
    vectors = spark.createDataFrame(rows, "id long, label int, vector array<double>")
    found = vector_links.vector_groups(vectors).select("id", "n_links", "component_id", "kept").collect()
    assert sorted(map(tuple, found)) == groups_by_all_pairs(rows, 0.98)
