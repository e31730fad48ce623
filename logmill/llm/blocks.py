"""Documents packed into blocks of a few megabytes, and questions that blocks ask each other.

Finding repeats means asking, for very many hashes, whether other documents hold
them too.  A row for each hash would cost far more than the text itself.  Here
whole blocks of documents send sorted arrays of hashes instead:

1. ``pack_documents`` stores documents as blocks of compressed text;
2. each block sends every distinct hash once, in one array for each bucket of the
   hash space, so a hash that a third of all documents hold still weighs no more
   than one entry for each block;
3. one task for each bucket compares the arrays and answers the blocks;
4. each block is joined with its answers.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.tables import store

BLOCK_BYTES = 2 << 20
BLOCK_SCHEMA = "block LONG, ids BINARY, sizes BINARY, body BINARY"
MESSAGE_SCHEMA = "bucket INT, block LONG, kind INT, keys BINARY, marks BINARY"


@dataclass
class Block:
    """Texts of some documents as one array of bytes, each followed by a line feed."""

    block: int
    ids: np.ndarray
    sizes: np.ndarray
    text: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """First byte of each document."""
        return np.concatenate(([0], np.cumsum(self.sizes + 1)[:-1])) if len(self.sizes) else self.sizes


def pack_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Store (doc_id, text) as blocks of about ``block_bytes``; null texts count as empty.

    A document is never cut.  Inside a block, documents are in the order of their ids.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3)

        def row(rows: list) -> pa.RecordBatch:
            rows.sort(key=lambda r: r[0])
            body = b"".join(t + b"\n" for _, t in rows)
            block = int.from_bytes(os.urandom(8), "little") >> 1
            return pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int64()),
                "ids": pa.array([np.array([r[0] for r in rows], dtype=np.int64).tobytes()], pa.binary()),
                "sizes": pa.array([np.array([len(r[1]) for r in rows], dtype=np.int64).tobytes()], pa.binary()),
                "body": pa.array([squeeze.compress(body)], pa.binary())})

        rows, held = [], 0
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            for doc_id, text in zip(batch.column(0).to_pylist(), texts):
                text = text.as_py() or b""
                rows.append((doc_id, text))
                held += len(text)
                if held >= block_bytes:
                    yield row(rows)
                    rows, held = [], 0
        if rows:
            yield row(rows)

    return store(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, BLOCK_SCHEMA), "blocks")


def read_blocks(table: pa.Table | pa.RecordBatch) -> Iterator[Block]:
    for row in table.to_pylist():
        body = zstandard.ZstdDecompressor().decompress(row["body"])
        yield Block(row["block"], np.frombuffer(row["ids"], dtype=np.int64),
                    np.frombuffer(row["sizes"], dtype=np.int64), np.frombuffer(body, dtype=np.uint8))


def bucket_count(df: DataFrame) -> int:
    """Buckets of the hash space: four for each shuffle partition of the session."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def messages(block: int, kind: int, buckets: np.ndarray, keys: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket with the keys and marks that go there, in their order."""
    order = np.argsort(buckets, kind="stable")
    found, first = np.unique(buckets[order], return_index=True)
    parts = [order[a:b] for a, b in zip(first, [*first[1:], len(order)])]
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array(found.astype(np.int32)), "block": pa.array([block] * len(found), pa.int64()),
        "kind": pa.array([kind] * len(found), pa.int32()),
        "keys": pa.array([keys[p].tobytes() for p in parts], pa.binary()),
        "marks": pa.array([marks[p].tobytes() for p in parts], pa.binary())})


def gather(table: pa.Table, keys: np.dtype, marks: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and marks of all rows, and for each of them the number of its row."""
    parts = [np.frombuffer(x.as_py(), dtype=keys) for x in table.column("keys")]
    given = [np.frombuffer(x.as_py(), dtype=marks) for x in table.column("marks")]
    rows = np.repeat(np.arange(len(parts), dtype=np.int64), [len(x) for x in parts])
    return (np.concatenate([*parts, np.zeros(0, dtype=keys)]), np.concatenate([*given, np.zeros(0, dtype=marks)]), rows)


def answers(table: pa.Table, kind: int, keys: np.ndarray, marks: np.ndarray, rows: np.ndarray) -> pa.Table:
    """Send keys and marks back to the blocks of the given rows."""
    order = np.argsort(rows, kind="stable")
    found, first = np.unique(rows[order], return_index=True)
    parts = [order[a:b] for a, b in zip(first, [*first[1:], len(order)])]
    take = lambda name: table.column(name).to_numpy()[found]
    return pa.table({
        "bucket": pa.array(take("bucket"), pa.int32()), "block": pa.array(take("block"), pa.int64()),
        "kind": pa.array([kind] * len(found), pa.int32()),
        "keys": pa.array([keys[p].tobytes() for p in parts], pa.binary()),
        "marks": pa.array([marks[p].tobytes() for p in parts], pa.binary())})


def ask(blocks: DataFrame, write: Callable[[Block], Iterator[pa.RecordBatch]],
        resolve: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Messages of all blocks, answered bucket by bucket."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in read_blocks(batch):
                yield from write(block)

    return answered(blocks.mapInArrow(send, MESSAGE_SCHEMA), resolve)


def answered(sent: DataFrame, resolve: Callable[[pa.Table], pa.Table]) -> DataFrame:
    return sent.groupBy("bucket").applyInArrow(resolve, MESSAGE_SCHEMA)


def with_answers(blocks: DataFrame, replies: DataFrame, read: Callable[[Block, pa.Table], pa.Table],
                 schema: str) -> DataFrame:
    """Apply ``read`` to each block and the answers that it got."""

    def both(packed: pa.Table, got: pa.Table) -> pa.Table:
        return pa.concat_tables([read(block, got) for block in read_blocks(packed)])

    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(both, schema)
