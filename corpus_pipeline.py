"""Prepare a folder's documents for training a language model.

Toxic documents go, then those of poor quality, then all but one of each group
of near copies. Secrets are masked in the texts that are left, and these are packed into
token sequences. Each stage is a function of the session, the documents that
the stage before it kept, and the folder with the labels that models learn
from; all but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import jobs, packing, quality_model, secret_scan, set_join, toxicity
from encore.llm.texts import tokenizer_file
from encore.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold."""
    model = toxicity.fit_toxicity(jobs.documents(spark, folder), jobs.labels(spark, folder))
    return docs.where(toxicity.toxicity_score(model) < jobs.TOXIC_FROM)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that reach the quality threshold."""
    model = quality_model.fit_quality(jobs.documents(spark, folder), jobs.labels(spark, folder))
    measured = docs.select(F.struct("*").alias("document"), quality_model.text_statistics("text").alias("statistics"))
    return measured.where(model.score("statistics") >= jobs.GOOD_FROM).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near copies, and one row of it."""
    groups = set_join.similar_documents(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; n_chars follows."""
    network = secret_scan.train_network(*secret_scan.labelled_findings(jobs.documents(spark, folder)))
    return secret_scan.redact_secrets(docs, network).withColumn(
        "n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast("long")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the texts into sequences of 1,024 tokens: the pieces with their ids and places."""
    return packing.pack_documents(docs, tokenizer_file(jobs.BYTE_BPE), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each one's result is stored and read again."""
    docs = jobs.documents(spark, folder)
    target = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
