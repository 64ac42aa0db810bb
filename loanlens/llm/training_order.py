"""Token sequences in training order, in shards of fixed stride.

Every sequence of tokens has a number, and a keyed permutation of these
numbers (a Feistel network that walks on until it hits a valid number) gives
its slot in the training order. A shard holds a run of slots, each with the
same number of bytes, so that a reader can start at any slot without an index.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.conversation_tree import SPLIT, default_rank_file, encodable_parts
from loanlens.llm.tables import task_count, written
from loanlens.llm.textblocks import mix

SHARD_SCHEMA = "shard long, first_slot long, n_sequences long, stride_bytes long, doc_ids array<long>, tokens binary"


def permuted(number: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slots (below ``total``) of the given numbers (below ``total``), a permutation fixed by ``key``."""
    half = np.uint64(max((max(total - 1, 1).bit_length() + 1) // 2, 1))
    mask = (np.uint64(1) << half) - np.uint64(1)
    slot, open_ = number.astype(np.uint64), np.ones(len(number), bool)
    while open_.any():
        left, right = slot[open_] >> half, slot[open_] & mask
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 4 + turn) % (1 << 64))) & mask)
        slot[open_] = left << half | right
        open_ = slot >= np.uint64(total)
    return slot.astype(np.int64)


def training_shards(
    documents: DataFrame, rank_file: str, length: int = 512, sequences: int = 512, key: int = 2024
) -> DataFrame:
    """Tokenises ``documents(doc_id, text)`` into shards of ``sequences`` slots of ``length`` tokens.

    A document ends with the end-of-text token and is cut into sequences; its last one is filled up with
    that token. Tokens are little-endian numbers of 16 bits, or of 32 if the vocabulary needs them. Null and empty texts have no tokens and no
    sequence; repeated rows are kept. ``doc_ids`` names the document of each slot. The last shard may be
    shorter. Sequences are numbered in the order of the input's partitions, so that equal input files and
    ``key`` give the same order again.
    """

    pad = max_token(rank_file) + 1
    kind = np.dtype("<u2" if pad < 1 << 16 else "<u4")
    stride = kind.itemsize * length

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, parts = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                if text:
                    encoded = [encoding.encode_to_numpy(part, disallowed_special=()) for part in encodable_parts(text)]
                    tokens = np.append(np.concatenate(encoded), pad).astype(kind)
                    own = [tokens[at : at + length].tobytes() for at in range(0, len(tokens), length)]
                    ids += [doc_id] * len(own)
                    parts += own
            places = pa.array(range(number, number + len(ids)), pa.int64())
            number += len(ids)
            columns = [pa.array([task] * len(ids), pa.int64()), places, pa.array(ids, pa.int64()), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["task", "place", "doc_id", "tokens"])

    cut = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(tokenise, "task long, place long, doc_id long, tokens binary")
    cut = written(cut, "sequences")
    counts = sorted(cut.groupBy("task").count().collect())  # one row for each task that wrote
    starts = dict(zip((r.task for r in counts), np.cumsum([0, *(r["count"] for r in counts)]).tolist(), strict=False))
    total = sum(r["count"] for r in counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.array([starts[t] for t in batch.column(0).to_pylist()], np.int64)
            slots = permuted(first + np.asarray(batch.column(1)), total, key)
            columns = [pa.array(slots // sequences), pa.array(slots), batch.column(2), batch.column(3)]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "slot", "doc_id", "tokens"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filler = np.full(length, pad, kind).tobytes()
        shard, first, ids, parts = None, 0, [], []

        def row() -> pa.RecordBatch:
            values = [shard, first, len(ids), stride, ids, b"".join(parts)]
            return pa.RecordBatch.from_pylist([dict(zip(names, values, strict=True))], schema=kinds)

        names = ["shard", "first_slot", "n_sequences", "stride_bytes", "doc_ids", "tokens"]
        kinds = pa.schema([*((n, pa.int64()) for n in names[:4]), ("doc_ids", pa.list_(pa.int64())), ("tokens", pa.binary())])
        for batch in batches:
            for own, slot, doc_id, tokens in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != shard:
                    if ids:
                        yield row()
                    shard, first, ids, parts = own, slot, [], []
                ids.append(doc_id)
                parts.append(tokens + filler[len(tokens) :])
        if ids:
            yield row()

    placed = cut.mapInArrow(place, "shard long, slot long, doc_id long, tokens binary")
    parts = task_count(documents.sparkSession, total * stride)
    # Files follow the training order, so that a reader who resumes opens only those from there on.
    return placed.repartitionByRange(parts, "shard").sortWithinPartitions("slot").mapInArrow(join, SHARD_SCHEMA)


def max_token(rank_file: str) -> int:
    """The highest token id of a ``.tiktoken`` file."""
    with open(rank_file, "rb") as lines:
        return max(int(line.split()[1]) for line in lines)


def read_slots(shards: DataFrame, first_slot: int = 0) -> DataFrame:
    """``slot``, ``doc_id`` and ``tokens`` of every sequence from ``first_slot`` on; earlier shards are not read."""
    at = F.posexplode("doc_ids").alias("at", "doc_id")
    rows = shards.where(F.col("first_slot") + F.col("n_sequences") > first_slot).select("first_slot", "stride_bytes", "tokens", at)
    own = F.substring("tokens", (F.col("at") * F.col("stride_bytes") + 1).cast("int"), F.col("stride_bytes").cast("int"))
    return rows.select((F.col("first_slot") + F.col("at")).alias("slot"), "doc_id", own.alias("tokens")).where(F.col("slot") >= first_slot)


def corpus_shards(spark, sf_dir: str) -> DataFrame:
    """All documents as token sequences in training order."""
    return training_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_rank_file())
