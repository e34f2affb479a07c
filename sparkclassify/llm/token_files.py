"""Tokenised corpora on disk: documents in order, as compressed blocks of token ids.

A token file is a Parquet file with one row per block: ``part`` and ``block``
give its place, ``doc_ids`` and ``lengths`` list its documents, ``n_ids`` counts
its ids, and ``data`` holds the coded ids.  Blocks decode on their own, and a
document never spans two of them.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkclassify.llm.context_coder import decode, encode
from sparkclassify.session import run_folder
from sparkclassify.sources.tables import read_table

END_ID = 2
IDS_A_BLOCK = 1 << 20
BYTES_A_FILE = 64 << 20
MEMO_LIMIT = 1_000_000
FILE_SCHEMA = "part int, block int, doc_ids array<long>, lengths array<long>, n_ids long, data binary"

#: Where cutting before a space would change the tokens: inside a run of white space.
INSIDE_WHITE_SPACE = re.compile(r"\s \s|\s \Z")


class TextEncoder:
    """Encodes texts as bytes of little-endian 32-bit ids, with an end id each.

    Byte-level BPE never merges across a space before a word, so each piece
    between spaces is encoded once and remembered.  Texts that hold one of the
    tokenizer's added tokens are encoded whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.end = np.array([end_id], "<u4").tobytes()
        self.memo: dict[str, bytes] = {}

    def _encode(self, pieces: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def encode(self, text: str | None) -> bytes:
        if not text:
            return self.end
        if INSIDE_WHITE_SPACE.search(text) or any(t in text for t in self.added):
            return self._encode([text])[0] + self.end
        first, *rest = text.split(" ")
        new = list(set(rest).difference(self.memo))
        if new:
            if len(self.memo) > MEMO_LIMIT:
                self.memo.clear()
                new = list(set(rest))
            self.memo.update(zip(new, self._encode([" " + p for p in new])))
        head = self._encode([first]) if first else []
        return b"".join([*head, *map(self.memo.__getitem__, rest), self.end])


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write ``doc_id`` and ``text`` as token files, in ascending order of ``doc_id``, nulls first.

    Null texts hold the end id only; repeated rows stay.  The tokenizer file is
    read on the driver and sent with the job.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    spark = documents.sparkSession
    shared, vocabulary = spark.sparkContext.broadcast(tokenizer_json), _vocabulary(tokenizer_json, end_id)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = TextEncoder(shared.value, end_id), TaskContext.get().partitionId(), 0
        ids: list[bytes] = []
        doc_ids: list[int | None] = []
        size = 0

        def drain() -> pa.RecordBatch:
            lengths = [len(x) // 4 for x in ids]
            data = encode(np.frombuffer(b"".join(ids), "<u4"), vocabulary)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([number], pa.int32()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "n_ids": pa.array([sum(lengths)], pa.int64()), "data": pa.array([data], pa.binary())})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(encoder.encode(text.as_py()))
                doc_ids.append(doc_id)
                size += len(ids[-1]) // 4
                if size >= IDS_A_BLOCK:
                    yield drain()
                    ids, doc_ids, size, number = [], [], 0, number + 1
        if ids:
            yield drain()

    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(blocks, FILE_SCHEMA).write.parquet(path)


def _vocabulary(tokenizer_json: str, end_id: int) -> int:
    from tokenizers import Tokenizer

    return max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the token files: ``doc_id``, ``start`` and ``ids`` as little-endian bytes.

    ``start`` counts the ids of all documents before it.  Damaged blocks stop the job.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = decode(batch["data"][row].as_py())
                lengths = np.array(batch["lengths"][row].as_py(), np.int64)
                ends = np.cumsum(lengths)
                column = pa.Array.from_buffers(pa.large_binary(), len(lengths), [
                    None, pa.py_buffer(4 * np.concatenate([[0], ends])), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_ids"][row].values,
                    "start": pa.array(ends - lengths + batch["before"][row].as_py()),
                    "ids": column.cast(pa.binary())})

    stored = spark.read.parquet(path)
    sizes = stored.groupBy("part", "block").agg(F.sum("n_ids").alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("part_n"))
    before_part = parts.select("part", (F.sum("part_n").over(Window.orderBy("part")) - F.col("part_n"))
                               .alias("before_part"))
    starts = (sizes.withColumn("before", F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n"))
              .join(before_part, "part").select("part", "block", (F.col("before") + F.col("before_part")).alias("before")))
    return stored.join(starts, ["part", "block"]).select("before", "doc_ids", "lengths", "data").mapInArrow(
        documents, "doc_id long, start long, ids binary")


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files, read them back, and list where each document lies."""
    path = f"{run_folder(spark, 'tokens')}/blocks"
    write_token_files(read_table(spark, root, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
