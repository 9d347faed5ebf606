"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_folder)`` and works on all that the stage before it kept.
All but the last return the columns of ``documents``; ``run`` writes each result as a table before
the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.near_duplicates import near_duplicates
from rivulet.llm.packing import pack, read_definition
from rivulet.llm.personal_data import personal_data, redacted
from rivulet.llm.quality_rules import language_references, quality
from rivulet.llm.repeated_passages import remove_repeats
from rivulet.llm.tables import table, written


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with another text and its length in characters."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return docs.where(quality("text", "lang", language_references(docs))["kept"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows are told apart by a number of their own, so a document delivered twice or without an id
    stays once too, and different texts under one id all stay.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered")
    groups = near_duplicates(rows.select("number", "row.text"), id_col="number").select("number", "component_id")
    named = written(groups.join(rows.select("number", "row.doc_id"), "number"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number"))["number"]
    kept = named.groupBy("component_id").agg(first.alias("number"))
    copies = named.select("number").join(kept, "number", "left_anti")
    return rows.join(copies, "number", "left_anti").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 35 words or more that occur elsewhere too; other texts stay as they are."""
    cleaned = remove_repeats(docs)
    row = F.col("row").withField("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("row.text")))
    return with_text(cleaned.select(row.alias("row")).select("row.*"), F.col("text"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of personal data in the place of each."""
    found = personal_data(docs)
    row = F.col("row").withField("text", redacted(F.col("row.text"), F.col("spans")))
    return with_text(found.select(row.alias("row")).select("row.*"), F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of token sequences ready for training."""
    return pack(docs, read_definition())


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
