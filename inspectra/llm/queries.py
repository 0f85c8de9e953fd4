"""The corpus operators over the landed tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm import bpe, languages, licences, packing, quality, secret_scan, sharding, simhash, token_counts, vector_search
from inspectra.sources.tables import read_table

SHARDS = 40
NEAR_DUPLICATES = {"shingle_words": 4, "radius": 4}
CONTEXT_TOKENS = 1024


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence statement in the corpus and the family it names."""
    return licences.scan_licences(documents(spark, tables_dir), licences.train_licences(spark))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every 20th embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.exact_top_k(vectors, F.col("vec_id") % 20 == 0, k=20, scale=64)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    converted = bpe.encode_and_decode(documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json"))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return converted.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, in shards of near-equal bytes."""
    placed = sharding.assign_shards(documents(spark, tables_dir), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, tables_dir), **NEAR_DUPLICATES)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures, rule votes, quality probability and verdict for every document."""
    judged = quality.judge(documents(spark, tables_dir))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def held_out() -> Column:
    """A third of the documents, told by id, that the language model never learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of every document, by a model learnt from the labelled documents that are not held out."""
    texts = documents(spark, tables_dir)
    model = languages.learn_languages(texts.where(~held_out()))
    found = texts.select("doc_id", held_out().alias("held_out"), languages.identify_languages(texts, model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score", "found.languages")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every credential in the corpus."""
    forest = secret_scan.train_forest(secret_scan.labelled_findings(spark))
    return secret_scan.scan_secrets(documents(spark, tables_dir), forest)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    pieces = packing.pack_documents(documents(spark, tables_dir), tokenizer_path("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_budgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``CONTEXT_TOKENS``."""
    counts = token_counts.count_tokens(documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
