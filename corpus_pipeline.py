"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept. Its result is stored in
the folder the executors share and read again by the next, so a lost executor
costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm import languages, packing, quality, secret_scan, simhash
from inspectra.llm.queries import NEAR_DUPLICATES, documents, tokenizer_path
from inspectra.plans.warehouse import stored


def small_batches(spark: SparkSession) -> None:
    """Hand documents to Python workers 2,000 at a time instead of 10,000: texts are long, and JVM and worker each hold a batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2000)


def unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, stored with a unique number in every row, and the name of that column: ids may be null or repeated."""
    key = unused(docs, "row")
    return stored(docs.withColumn(key, F.monotonically_increasing_id())), key


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a known language and correct their label; text without letters goes."""
    small_batches(spark)
    model = languages.learn_languages(docs)
    found = unused(docs, "found")
    known = docs.withColumn(found, languages.identify_languages(docs, model)).where(F.col(found)["lang_pred"] != "und")
    return known.withColumn("lang", F.col(found)["lang_pred"]).drop(found)


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that are probably good."""
    # Each document stands for its own id, so the verdict comes beside it and nothing is joined.
    whole = docs.select(F.struct("*").alias("document"), "text")
    return quality.judge(whole, id_col="document").where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies."""
    small_batches(spark)
    rows, key = keyed(docs)
    place = unused(rows, "place")
    # Rows without an id come last, equal ids in the order of the rows.
    placed = rows.withColumn(place, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(key).alias("row")))
    groups = simhash.near_duplicates(placed, **NEAR_DUPLICATES, id_col=place)
    copies = stored(groups.where(F.col(place)["row"] != F.col("component_id")["row"]).select(F.col(place)["row"].alias(key)))
    return rows.join(copies, key, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every credential in the texts; no document goes."""
    small_batches(spark)
    forest = secret_scan.train_forest(secret_scan.labelled_findings(spark))
    rows, key = keyed(docs)
    found = stored(secret_scan.scan_secrets(rows, forest, id_col=key))
    # A document's credentials are bounded by the length of its text.
    spans = unused(rows, "spans")
    by_document = found.groupBy(key).agg(F.collect_list(F.struct("start", "length")).alias(spans))
    cleaned = rows.join(by_document, key, "left").withColumn("text", secret_scan.masked(F.col("text"), F.col(spans)))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and lay the documents into sequences."""
    small_batches(spark)
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
