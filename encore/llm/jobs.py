"""The corpus operators applied to the stored tables of a folder.

Each function takes the session and the folder that holds ``documents``,
``labels`` and ``embeddings`` (Parquet), works on the whole table, and returns one
row per document, piece or vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder, stored
from . import (byte_bpe, fingerprints, lexical_search, packing, quality_model, quality_rules, resampling, secret_scan,
               set_join, token_counts, token_files, toxicity, vector_dedup)
from .samples import may_learn_from
from .texts import tokenizer_file

BYTE_BPE = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 512
SEQUENCE_TOKENS = 1024
TOXIC_FROM = 0.3
GOOD_FROM = 0.7


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many the patterns find, a digest of those, and all spans."""
    docs = documents(spark, folder)
    network = secret_scan.train_network(*secret_scan.labelled_findings(docs))
    found = secret_scan.find_secrets(docs, network)

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and decision, and whether its label was kept from training."""
    docs = documents(spark, folder)
    model = toxicity.fit_toxicity(docs, labels(spark, folder))
    scored = docs.select("doc_id", (~may_learn_from()).alias("held_out"), toxicity.toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and decision, and whether its label was kept from training."""
    docs = documents(spark, folder)
    model = quality_model.fit_quality(docs, labels(spark, folder))
    measured = docs.select("doc_id", (~may_learn_from()).alias("held_out"),
                           quality_model.text_statistics().alias("statistics"))
    scored = measured.select("doc_id", "held_out", model.score("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def line_quality_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Words, symbols and repetition of every document, and whether its lines are content worth keeping."""
    docs = documents(spark, folder)
    return quality_rules.apply_rules(docs, quality_rules.fit_line_field(docs, labels(spark, folder))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "content_share")


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    counts = token_counts.count_tokens(documents(spark, folder), tokenizer_file(BYTE_BPE))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by token ranks and decode it again; digests of the ids and of the bytes."""
    coded = byte_bpe.encode_and_decode(documents(spark, folder), tokenizer_file(BYTE_RANKS))
    return coded.select("doc_id", F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; where each piece lies, and a checksum of its ids."""
    packed = packing.pack_documents(documents(spark, folder), tokenizer_file(BYTE_BPE), SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id",
                         "offset")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to record files in order of their id, and report what the files hold."""
    target = run_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), tokenizer_file(BYTE_BPE), target)
    with token_files.few_files_at_once(spark):
        records = stored(token_files.read_token_files(spark, target).select(
            "doc_id", "file", "first", "n_tokens", F.crc32("ids").alias("ids_crc32")), "token-records")
    return records.join(token_files.file_starts(spark, target), "file").select(
        "doc_id", (F.col("file_start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of near copies and the lowest document id that chains of them reach."""
    return set_join.similar_documents(documents(spark, folder))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near copies, their lowest id, and whether it is the one to keep."""
    linked = vector_dedup.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, as first suspects of contamination."""
    return lexical_search.search(documents(spark, folder), benchmark(spark, folder))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of all documents, drawn by how much their words resemble the benchmark's."""
    return resampling.resample(documents(spark, folder), benchmark(spark, folder))


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how like it is to that of an edited copy and of the next document."""
    docs = documents(spark, folder)
    lexicon = fingerprints.lexicon(docs)
    texts = fingerprints.with_edited_texts(docs)
    made = stored(texts.select(
        "doc_id", "next", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.parts(F.col("text"), lexicon).alias("own"),
        fingerprints.parts(F.col("edited"), lexicon).alias("changed")), "fingerprints")
    following = made.groupBy(F.col("doc_id").alias("next")).agg(F.min("own").alias("following"))
    own = F.col("own")
    return made.join(following, "next").select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(own).alias("fingerprint"),
        fingerprints.as_text(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.likeness(own, F.col("changed")).alias("near_edited"),
        fingerprints.likeness(own, F.col("following")).alias("near_next"))
