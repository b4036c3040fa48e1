"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept.  All but the last
return the columns of ``documents``; ``n_chars`` follows the text.  An empty table
passes every stage, and rows with nulls follow the rules of each stage's operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm import mixing, near_duplicates, packing, secrets, toxicity
from cardrisk.sources.sinks import materialized
from cardrisk.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as its text now is."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return docs if length is None else docs.withColumn("n_chars", length)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the classifier, learnt from the labelled ones, does not call toxic."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    name = max(docs.columns, key=len) + "_toxicity"  # no column of the documents is called that
    return toxicity.score(docs, model, out=name).where(F.col(f"`{name}`") < 0.5).drop(name)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking credentials replaced by a mark."""
    return _measured(secrets.redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts that the weighted mix takes; a text taken twice is two rows, and one not taken is none."""
    return _measured(mixing.mixed_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, laid into windows of 2048 ids."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
