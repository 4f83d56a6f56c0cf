"""A training corpus from raw documents: good ones, once each, without shared passages, mixed by source and tokenised.

``run(spark, folder)`` applies the stages to ``<folder>/documents.parquet``
(``doc_id, text, lang, source, n_chars``); the quality model is fitted on
``<folder>/labels.parquet``.  Every stage but the last returns the same columns.

Ids may be null or repeat: stages judge rows by id and text.  A null text counts
as empty and stays null until it is encoded.  A table without documents gives
one without rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm import byte_bpe, ordinal_quality, simhash, substring_dedup, temperature_mixing
from changeflow.llm.staging import staged


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely poor or toxic than good."""
    ratings = ordinal_quality.grades_of_labels(spark.read.parquet(f"{folder}/labels.parquet"))
    model = ordinal_quality.fit_ratings(docs, ratings, 3)
    return ordinal_quality.grade(docs, model, 2).where(F.col("tail_probability") >= ordinal_quality.LEAST_TAIL).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the least id.

    Rows are told apart by id and text: two texts under one id are judged alone,
    and of rows that repeat both, one stays.
    """
    row = F.xxhash64("doc_id", "text").alias("row")
    groups = (simhash.near_duplicates(docs.select(row.alias("doc_id"), "text"))
              .groupBy(F.col("doc_id").alias("row")).agg(F.max("component_id").alias("component"), F.count("*").alias("copies")))
    rows = staged(groups.join(docs.groupBy(row).agg(F.min("doc_id").alias("id")), "row"), "grouped-rows")
    first = rows.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"), F.count("*").alias("rows"))
    others = rows.join(first.where("rows > 1"), "component").where("row <> first.row").select("row")
    kept = docs.withColumn("row", F.xxhash64("doc_id", "text")).join(others, "row", "left_anti")
    repeated = rows.where("copies > 1").select("row")
    once = kept.join(repeated, "row", "left_semi").dropDuplicates(["row"])
    return kept.join(repeated, "row", "left_anti").unionByName(once).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds."""
    kept = substring_dedup.remove_repeats(docs)
    changed = {"text": F.col("kept_text"),
               "n_chars": F.when(F.col("n_removed") > 0, F.char_length("kept_text").cast("long")).otherwise(F.col("doc.n_chars"))}
    return kept.select(*(changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat small sources until the mixture is even enough: a document comes once for each epoch that takes it."""
    return temperature_mixing.mix(docs).select("doc.*")


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts: ``doc_id, n_tokens``, and ``ids`` as little-endian unsigned 32-bit integers.

    ``epoch`` numbers the copies of a document from 0; in the order of ``epoch``
    and ``place``, every epoch is shuffled anew.
    """
    encoded = byte_bpe.encode(docs, byte_bpe.multilingual_ranks()).withColumn("row", F.xxhash64("doc_id", "ids"))
    copies = Window.partitionBy("row").orderBy("doc_id")  # as many as the mixture has epochs
    return (encoded.withColumn("epoch", F.row_number().over(copies) - 1)
            .select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids", "epoch",
                    F.xxhash64("row", "epoch").alias("place")))


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mixture", mix_sources),
    ("token ids", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages in turn, each written to a table and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
