"""A toxicity score from the characters of whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.words import codes, column, in_batches, prepare, split_words, spread
from cardrisk.sources.sinks import materialized

GRAMS = (4, 5, 7)
#: Texts whose grams a task holds at a time: all of them when it learns, only the model's when it scores.
LEARNT_ROWS, SCORED_ROWS = 250, 500


def word_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The runs of four, five and seven bytes of each distinct word with a space at either end, as numbers, and where each word's begin and end."""
    words = words.cast(pa.large_binary())
    ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8) if words.buffers()[2] else np.zeros(0, np.uint8)
    size = np.diff(ends)
    padded = np.full(int(size.sum()) + 2 * len(size), 32, np.int64)
    begin = np.cumsum(size + 2) - size - 2
    padded[spread(begin + 1, size)] = data[ends[0] : ends[-1]]
    counts = [np.maximum(size + 3 - n, 0) for n in GRAMS]
    every = sum(counts)
    ends = np.concatenate([[0], np.cumsum(every)])
    grams, first = np.zeros(ends[-1], np.int64), ends[:-1]
    for n, count in zip(GRAMS, counts):
        at, into = spread(begin, count), spread(first, count)
        for k in range(n):
            grams[into] = grams[into] << 8 | padded[at + k]
        first = first + count
    return grams, ends


def _document_grams(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct grams as ``(document, gram)``; with a sorted list ``known``, only those, by their place in it."""
    flat, offsets = split_words(texts, lower=True)
    at, distinct = codes(flat)
    grams, ends = word_grams(distinct)
    if known is not None:
        place = np.searchsorted(known, grams)
        kept = known[np.minimum(place, len(known) - 1)] == grams if len(known) else np.zeros(len(grams), bool)
        ends = np.concatenate([[0], np.cumsum(kept)])[ends]
        grams = place[kept]
    doc = np.repeat(np.arange(len(texts)), np.diff(offsets))
    useful = np.flatnonzero(ends[at + 1] > ends[at])
    pairs = np.unique(doc[useful] * len(distinct) + at[useful]) if len(distinct) else np.zeros(0, np.int64)
    doc, word = np.divmod(pairs, max(len(distinct), 1))
    many = ends[word + 1] - ends[word]
    names, number = (np.arange(len(known)), grams) if known is not None else np.unique(grams, return_inverse=True)
    both = np.unique(np.repeat(doc, many) * max(len(names), 1) + number[spread(ends[word], many)])
    doc, number = np.divmod(both, max(len(names), 1))
    return doc, names[number]


@dataclass
class ToxicityModel:
    """Sorted grams, the weight of each when it occurs, and the constant."""

    grams: np.ndarray
    weights: np.ndarray
    constant: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        doc, gram = _document_grams(texts, self.grams)
        margin = self.constant + np.bincount(doc, weights=self.weights[gram], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_grams: int = 2000, regularization: float = 0.001) -> ToxicityModel:
    """Learn ``toxic`` (0 or 1) from the texts of labelled documents.

    Features are the runs of four, five and seven bytes inside lower-cased words that a text holds,
    each scaled by its naive Bayes log-count ratio; a logistic regression weighs them.
    At most ``max_rows`` labelled rows, chosen by a hash of their id, and the
    ``max_grams`` grams that tell most about the label (by likelihood ratio) are used.  Rows without text,
    id or label teach nothing; with fewer than two classes the score is constant.
    """
    prepare(docs.sparkSession)
    chosen = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id", "toxic").limit(max_rows)  # bounded, so it may be broadcast
    sample = docs.where("text is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    sample = materialized(sample.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("toxic", "text"), "labelled-texts")
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 5.0 if 1 in n else -5.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_batches(batches, LEARNT_ROWS):
            doc, gram = _document_grams(column(batch, "text"))
            names, number = np.unique(gram, return_inverse=True)
            toxic = np.bincount(number, weights=np.asarray(batch.column("toxic"))[doc], minlength=len(names)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(toxic), pa.array(np.bincount(number, minlength=len(names)) - toxic)], ["gram", "toxic", "clean"])

    held = sample.mapInArrow(count, "gram long, toxic long, clean long").groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = F.log((F.col("toxic") + 1) / (n[1] + 2)) - F.log((F.col("clean") + 1) / (n[0] + 2))
    seen, share = F.col("toxic") + F.col("clean"), n[1] / (n[0] + n[1])
    part = lambda c, p: F.when(c > 0, c * F.log(c / (seen * p))).otherwise(0.0)
    strength = part(F.col("toxic"), share) + part(F.col("clean"), 1 - share)
    best = held.select("gram", ratio.alias("ratio"), strength.alias("strength")).orderBy(F.desc("strength"), "gram").limit(max_grams).toPandas().sort_values("gram")
    grams, ratios = best["gram"].to_numpy(np.int64), best["ratio"].to_numpy()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_batches(batches, LEARNT_ROWS):
            doc, gram = _document_grams(column(batch, "text"), grams)
            ends = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.ListArray.from_arrays(pa.array(ends), pa.array(gram.astype(str)))], ["label", "grams"])

    rows = sample.mapInArrow(features, "label int, grams array<string>")
    present = CountVectorizerModel.from_vocabulary([str(i) for i in range(len(grams))], inputCol="grams", outputCol="present").setBinary(True)
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(ratios), inputCol="present", outputCol="features").transform(present.transform(rows))
    model = LogisticRegression(regParam=regularization, maxIter=60, standardization=False).fit(materialized(scaled.select("label", "features"), "toxicity-features"))
    return ToxicityModel(grams, model.coefficients.toArray() * ratios, float(model.intercept))


def score(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] | None = None, out: str = "score") -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``out`` (0 to 1, higher: more likely toxic) from the whole text; a null text scores as the empty one."""
    prepare(docs.sparkSession)
    kept = [c for c in keep or docs.columns if c != out]
    schema = docs.select(*[F.col(f"`{c}`") for c in kept]).withColumn(out, F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_batches(batches, SCORED_ROWS):
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(model.scores(column(batch, "text")))], [*kept, out])

    return docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*kept, "text"])]).mapInArrow(run, schema)
