"""The corpus jobs: each applies one operator to the tables in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm import (
    context_tree, importance, lengths, mixing, near_duplicates, nearest, packing, repeats, secrets, token_files, toxicity, vector_codes, vector_links,
)
from cardrisk.llm.vectors import usable
from cardrisk.session import work_path
from cardrisk.sources.tables import read_table


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """What every context limit would keep and lose of the documents."""
    return lengths.length_histogram(lengths.encoded_lengths(read_table(spark, folder, "documents")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The documents packed into windows of 2048 ids, with a checksum of each piece's ids."""
    pieces = packing.pack(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mix(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "passes", "cuts")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, and how many of them look live."""
    scanned = secrets.scan(read_table(spark, folder, "documents"), keep=("doc_id",))
    found = scanned.select("row", "doc_id").join(secrets.by_row(secrets.judge(scanned)), "row", "left")
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    kind = lambda name: F.size(F.filter(spans, lambda s: s["kind"] == name)).cast("long")
    return found.select(
        "doc_id", kind("assign").alias("n_assign"), kind("access").alias("n_access"), kind("hex").alias("n_hex"),
        F.sha2(_listed(F.filter(spans, lambda s: s["kind"] != "opaque")), 256).alias("base_sha256"), _listed(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live"),
    )


def _remainder(doc_id: str = "doc_id") -> Column:
    """The fold of a document: the CRC-32 of its id's digits, modulo 5."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled documents outside fold 0."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, folder, "labels").where(_remainder() != 0))
    # Only the score leaves the task, not the text.
    scored = toxicity.score(docs, model, keep=("doc_id",))
    return scored.select("doc_id", F.coalesce(_remainder() == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document that shares 85 % of its three-word shingles with another."""
    groups = near_duplicates.near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"), words_each=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding with all others, in steps of 1/1024."""
    vector = F.col("embedding").cast("array<double>")
    whole = F.transform(vector, lambda x: F.floor(x * 1024).cast("double"))
    vectors = read_table(spark, folder, "embeddings").where(usable(vector)).select(F.col("vec_id").alias("id"), whole.alias("v"))
    return nearest.top_k(vectors, F.col("id") % 100 == 0).withColumnRenamed("id", "vec_id")


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each embedding that another of its label matches with a cosine of 0.98 or more."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    return vector_links.vector_groups(vectors).select(F.col("id").alias("vec_id"), "n_links", "component_id", "kept")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's text is under a model of the documents outside fold 1."""
    docs = read_table(spark, folder, "documents")
    scored = context_tree.score(docs, _remainder() != 1)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that the documents hold more than once."""
    cut = repeats.remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda s, x: s + x["stop"] - x["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn the likelier the more their words resemble the benchmark's."""
    drawn = importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents as files of token ids, read back: where each one starts, its number of ids and their checksum."""
    path = work_path(spark, "token-ids")
    token_files.write_ids(read_table(spark, folder, "documents"), path)
    read = token_files.read_ids(spark, path)
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def short_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding as sixteen codebook entries, with its coding error and that of its label."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return vector_codes.vector_codes(vectors).select("vec_id", code.alias("code"), "error", "label_error", "codebooks_sha256")
