"""Files of token sequences in length-delimited binary records, with an offset index.

A record is its payload's length (8 bytes), a masked checksum of those bytes
(4), the payload, a masked checksum of the payload (4) and a line feed. The
payload is the document's id (8 bytes), the bytes per token id (2 or 4) and the
ids; all numbers are little-endian. Records follow each other in ascending order of
the document id, over files of about ``FILE_BYTES``, named by ascending numbers.

Spark's own writer and readers move the bytes, so a lost task leaves no partial
file and any file system that Spark reaches will do. The index is a table of
each record's file and offset, so that records can be read in any order.
"""

from __future__ import annotations

import contextlib
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .texts import id_and_text, slices
from .words import text_encoder

FILE_BYTES = 8 << 20
BATCH_BYTES = "8m"
_FILES_PER_TASK = 1_000_000


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated and offset, so that checksums of data holding checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int, ids: np.ndarray) -> bytes:
    """One record."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    payload = struct.pack("<qB", doc_id, width) + ids.astype(f"<u{width}").tobytes()
    size = struct.pack("<Q", len(payload))
    return b"".join([size, struct.pack("<I", masked_checksum(size)), payload,
                     struct.pack("<I", masked_checksum(payload)), b"\n"])


def read_frame(data: memoryview, at: int) -> tuple[int, np.ndarray, int]:
    """The document id and token ids of the record at an offset, and where the next one starts."""
    size, check = struct.unpack_from("<QI", data, at)
    if masked_checksum(data[at:at + 8]) != check:
        raise ValueError(f"damaged record length at offset {at}")
    payload = data[at + 12:at + 12 + size]
    if masked_checksum(payload) != struct.unpack_from("<I", data, at + 12 + size)[0]:
        raise ValueError(f"damaged record at offset {at}")
    doc_id, width = struct.unpack_from("<qB", payload)
    return doc_id, np.frombuffer(payload[9:], f"<u{width}"), at + size + 17


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document, append ``end_id``, and write ``folder/records`` and ``folder/index``.

    ``id_col`` is an integer and not null. A null or empty text gives a record
    of the end id alone; repeated rows give a record each, in any order among
    themselves. An empty table gives empty folders.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(shared.value)
        end = struct.pack("<I", end_id)
        file_no = TaskContext.get().partitionId() * _FILES_PER_TASK
        filled = 0
        for batch in slices(batches):
            files, frames = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                record = frame(doc_id, np.frombuffer(encoder.ids(text) + end, "<u4"))
                if filled and filled + len(record) > FILE_BYTES:
                    file_no, filled = file_no + 1, 0
                filled += len(record)
                files.append(file_no)
                frames.append(record[:-1])  # the writer adds the line feed
            yield pd.DataFrame({"file": files, "doc_id": batch["doc_id"], "record": frames})

    ordered = (id_and_text(docs, id_col, text_col)
               .select(F.col(id_col).cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    (ordered.mapInPandas(encode, "file long, doc_id long, record binary")
     .sortWithinPartitions("file", "doc_id")
     .select("file", F.col("record").cast("string").alias("value"))
     .write.partitionBy("file").option("lineSep", "\n").text(f"{folder}/records"))

    with few_files_at_once(spark):
        _records(spark, folder, with_ids=False).drop("ids").write.parquet(f"{folder}/index")


@contextlib.contextmanager
def few_files_at_once(spark: SparkSession) -> Iterator[None]:
    """While this lasts, Python workers get a file or two at a time instead of Spark's usual 64 MB.

    Spark reads the setting when an action runs, so that must happen inside.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, BATCH_BYTES)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """Number and content of every record file."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder}/records")
    return files.where("length > 0").select(F.regexp_extract("path", "/file=([0-9]+)/", 1).cast("long").alias("file"),
                                            "content")


def _records(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Every record in turn: doc_id, file, at (its offset), first (ids before it in the file), n_tokens, ids."""

    names = ["doc_id", "file", "at", "first", "n_tokens", "ids"]

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_no, content in zip(batch["file"], batch["content"]):
                data, at, first, rows = memoryview(content), 0, 0, []
                while at < len(data):
                    doc_id, ids, after = read_frame(data, at)
                    rows.append((doc_id, file_no, at, first, len(ids), ids.astype("<u4").tobytes() if with_ids else None))
                    at, first = after, first + len(ids)
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                yield pd.DataFrame(rows, columns=names)

    return _files(spark, folder).mapInPandas(walk, "doc_id long, file long, at long, first long, n_tokens long, ids binary")


def file_starts(spark: SparkSession, folder: str) -> DataFrame:
    """How many token ids all earlier files hold, per file: one row for each file of ``FILE_BYTES``."""
    totals = spark.read.parquet(f"{folder}/index").groupBy("file").agg(F.sum("n_tokens").alias("held"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("file", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("file_start"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All records: doc_id, file, first (ids before it in its file), n_tokens and ids (little-endian unsigned 32-bit).

    A record whose checksum doesn't match raises an error.
    """
    return _records(spark, folder).select("doc_id", "file", "first", "n_tokens", "ids")


def read_chosen(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """The records of the documents in ``wanted`` (doc_id), found through the index: doc_id and ids."""
    places = (spark.read.parquet(f"{folder}/index").join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
              .groupBy("file").agg(F.sort_array(F.collect_list("at")).alias("places")))
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content, offsets in zip(batch["content"], batch["places"]):
                found = [read_frame(memoryview(content), at)[:2] for at in offsets]
                yield pd.DataFrame({"doc_id": [i for i, _ in found], "ids": [ids.astype("<u4").tobytes() for _, ids in found]})

    return _files(spark, folder).join(places, "file").select("content", "places").mapInPandas(pick, "doc_id long, ids binary")
