"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept and is written before the
next one starts. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.functions.lineage import job_output_dir
from closeline.llm.near_duplicates import drop_near_duplicates
from closeline.llm.packing import pack
from closeline.llm.quality_rules import keep_good
from closeline.llm.substring_dedup import remove_repeats
from closeline.llm.tables import read, tokenizer_file


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier place has too; n_chars counts what is left."""
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("document")
    cleaned = remove_repeats(docs.select("doc_id", "text", whole))
    columns = {c: F.col(f"document.`{c}`") for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*(column.alias(c) for c, column in columns.items()))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens, one row per piece with its ids."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each one's result is a Parquet table in the checkpoint folder."""
    docs, folder = read(spark, sf_dir, "documents"), job_output_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
