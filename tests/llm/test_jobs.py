"""The corpus jobs and the pipeline on one small folder, whose tables also come with columns named like those used inside."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardrisk.llm import jobs

JOBS = (
    jobs.nearest_vectors, jobs.near_vector_groups, jobs.repeated_passages, jobs.secret_spans, jobs.text_likelihoods, jobs.toxicity_scores, jobs.near_duplicate_groups,
    jobs.source_mix, jobs.packed_sequences, jobs.token_length_histogram, jobs.benchmark_like_sample, jobs.token_id_files, jobs.short_vector_codes,
)
# Made up for the test: none of these opens anything.
SECRETS = ["password = hunter2hunter2", "AKIA" + "Q7" * 9, "0f" * 16, "token:abc", 'api_key="sk.live/12345"']


def made_up_tables():
    draw = random.Random(4)
    words = [f"{a}{b}" for a in ("sun", "rain", "hill", "Tree", "ñu") for b in ("", "s", "ed", "ing,", ".")]
    docs = []
    for i in range(120):
        text = " ".join(draw.choices(words, k=draw.choice([3, 40, 300])))
        docs.append((i, text + (" vile nasty scum" * 3 if i % 4 == 0 else "") + (" " + draw.choice(SECRETS) if i % 5 == 0 else ""), "en", draw.choice(["web", "books", None]), 0))
    copied = next(d[1] for d in docs if d[0] % 4 and len(d[1]) > 1500)
    docs += [(120, copied, "en", "web", 0), (121, copied + " end", "en", "books", 0), (122, None, None, None, None), (123, "", "en", "web", 0)]
    vectors = [(i, [draw.gauss(0, 1) for _ in range(16)], i % 3) for i in range(150)]
    vectors += [(150, vectors[4][1], 1), (151, None, 1), (152, [float("nan")] * 16, 1)]
    return {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "embeddings": (vectors, "vec_id long, embedding array<float>, label int"),
        "benchmark": ([(0, "sun rain hill")], "item_id long, text string"),
        "labels": ([(i, 1, int(i % 4 == 0)) for i in range(100)], "doc_id long, quality int, toxic int"),
    }


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The same tables plain and with further columns."""
    plain, wide = (str(tmp_path_factory.mktemp(n)) for n in ("plain", "wide"))
    for name, (rows, schema) in made_up_tables().items():
        df = spark.createDataFrame(rows, schema).coalesce(2)
        df.write.parquet(f"{plain}/{name}.parquet")
        more = {c: F.lit("x") for c in ("row", "id", "score", "group", "words", "ids", "weight", "kept", "doc") if c not in df.columns}
        df.withColumns(more).write.parquet(f"{wide}/{name}.parquet")
    return plain, wide


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_further_columns_change_nothing(spark, folders, job):
    plain, wide = ([tuple(r) for r in job(spark, f).collect()] for f in folders)
    assert len(plain) > 1 and sorted(map(str, plain)) == sorted(map(str, wide))


def test_base_spans_equal_plain_search(spark, folders):
    kinds = (("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6), ("access", "(AKIA[A-Z0-9]+)", 20), ("hex", "([0-9a-f]+)", 24))
    texts = {r[0]: r[1] or "" for r in made_up_tables()["documents"][0]}
    found = jobs.secret_spans(spark, folders[0]).collect()
    assert len(found) == len(texts)
    for r in found:
        spans = [(m.start(), n, m.end(), kind) for n, (kind, pattern, least) in enumerate(kinds) for m in re.finditer(pattern, texts[r["doc_id"]]) if len(m[1]) >= least]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[3] == k for s in spans) for k, _, _ in kinds]


def test_pipeline_stages(spark, folders):
    docs = spark.read.parquet(f"{folders[1]}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folders[1])
        path = f"{folders[1]}/after-{name}"
        result.write.parquet(path)
        before, docs = docs, spark.read.parquet(path)
        assert docs.columns == before.columns and 0 < docs.count()
        ids = {r["doc_id"] for r in docs.collect()}
        if name == "toxicity":
            assert not ids & set(range(0, 100, 4)) and ids >= set(range(1, 100, 4))
        if name == "near_duplicates":
            assert not ids & {120, 121}
        if name == "secrets":
            assert docs.where("text like '%hunter2%'").count() == 0
    packed = corpus_pipeline.run(spark, folders[0])
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
