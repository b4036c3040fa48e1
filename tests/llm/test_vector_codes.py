import hashlib
import math
import random

import numpy as np

from cardrisk.llm import vector_codes

SCHEMA = "vec_id long, label int, vector array<float>, codes string"


def expected(rows, parts, entries, rounds):
    """Every part compared with every entry in every round."""
    kept = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][2]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    first = sorted(kept, key=lambda r: (r[0] is None, r[0] or 0, r[2]))[:entries]
    books = [[cut(v, p) for _, _, v in first] for p in range(parts)]
    nearest = lambda v, p: min(range(len(books[p])), key=lambda e: (away(cut(v, p), books[p][e]), e))
    for _ in range(rounds):
        codes = [[nearest(v, p) for p in range(parts)] for _, _, v in kept]
        for p in range(parts):
            for e in range(len(books[p])):
                own = [cut(v, p) for (_, _, v), c in zip(kept, codes) if c[p] == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = [(i, l, [nearest(v, p) for p in range(parts)], sum(away(cut(v, p), books[p][nearest(v, p)]) for p in range(parts))) for i, l, v in kept]
    by_label = {l: sum(e for _, m, _, e in found if m == l) for _, l, _, _ in found}
    return sorted(((i, c, e, by_label[l], digest) for i, l, c, e in found), key=str)


def test_equals_comparing_with_every_entry(spark):
    draw = random.Random(5)
    rows = [(i, draw.choice([1, 2, None]), [round(draw.gauss(0, 0.02), 2) for _ in range(8)]) for i in range(300)]
    rows += [rows[7], (None, 1, [0.5] * 8), (900, 1, None), (901, 2, [None] + [0.1] * 7), (902, 2, [float("nan")] * 8), (903, 2, []), (904, 3, [float("inf")] * 8)]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    as_floats = [(i, l, v and [None if x is None else float(np.float32(x)) for x in v]) for i, l, v in rows]
    for parts, entries, rounds in ((4, 9, 2), (2, 40, 3), (8, 1, 1)):
        found = vector_codes.vector_codes(df, parts, entries, rounds)
        found = [(r["vec_id"], r["codes"], r["error"], r["label_error"], r["codebooks_sha256"]) for r in found.collect()]
        assert sorted(found, key=str) == expected(as_floats, parts, entries, rounds)


def test_moved_entries_alone_give_the_same_as_all():
    draw = np.random.default_rng(3)
    points, before = draw.integers(-9, 9, (500, 2)).astype(float), draw.integers(-9, 9, (20, 2)).astype(float)
    after = before.copy()
    after[[0, 7, 19]] = after[[3, 3, 4]]
    moved = (after != before).any(axis=1)
    one, two = vector_codes.reassign(points, *vector_codes.assign(points, before), after, moved), vector_codes.assign(points, after)
    assert (one[0] == two[0]).all() and (one[1] == two[1]).all()


def test_an_empty_table(spark):
    assert vector_codes.vector_codes(spark.createDataFrame([], SCHEMA)).count() == 0
