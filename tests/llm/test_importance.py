import hashlib
import math
import re
import zlib

from cardrisk.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

DOCS = [
    (1, "The Cat sat.\nthe cat sat\n\n  \nOn the mat, ñandú 7"),
    (2, None), (3, ""), (4, "\n\n"), (5, "one"), (6, "one\ntwo"), (7, "x" * 300 + " end " + "y" * 64 + "\nx"),
    (7, "x" * 300 + " end " + "y" * 64 + "\nx"), (None, "the cat " * 15), (8, "the cat " * 15), (9, "The Cat\n" * 40), (10, "sat on " * 700), (-4, "über\r\nmaß the cat\t" * 9),
]
TARGET = [("the cat sat on the mat",), (None,), ("sat\non",)]


def features(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def expected(docs, target, percent, least, seed, buckets):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = [0] * buckets, [0] * buckets
    for counts, texts in ((s, [d for _, d in docs]), (t, [x for x, in target])):
        for text in texts:
            for f in features(text):
                counts[bucket(f)] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    rows = []
    for doc_id, text in docs:
        own = features(text)
        weight = sum(gain[bucket(f)] for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    able = sorted((r for r in rows if r[1] >= 2 * least - 1), key=lambda r: (-r[3], r[0] is None, r[0]))
    for n, r in enumerate(able):
        r.append(n + 1 if n < len(able) * percent // 100 else None)
    return sorted((tuple(r) if len(r) == 5 else (*r, None) for r in rows), key=str)


def test_equals_reading_every_text(spark):
    docs = spark.createDataFrame([(*d, "mine", 1) for d in DOCS], "doc_id long, text string, line string, row long").repartition(3)
    target = spark.createDataFrame(TARGET, "text string")
    for percent, buckets in ((25, 10_000), (60, 50)):
        found = importance.resample(docs, target, percent, 5, 7, buckets).select("doc_id", "n_features", "weight", "score", "rank")
        assert sorted(map(tuple, found.collect()), key=str) == expected(DOCS, TARGET, percent, 5, 7, buckets)


def test_lines_are_read_once(spark):
    docs = spark.createDataFrame([(1, "a b\na b\nc"), (2, "a b")], "doc_id long, text string")
    texts, lines = importance.segments(docs, 100)
    assert sorted(r["copies"] for r in lines.collect()) == [1, 3]
    assert importance.bucket_counts(texts, lines, 100).sum() == 9 + 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b " * 20)], "doc_id long, text string")
    assert importance.resample(none, some).count() == 0
    assert importance.resample(some, none).count() == 1
