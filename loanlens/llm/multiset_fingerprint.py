"""Fingerprints of documents that add up over their paragraphs.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of the vectors of its paragraphs, lane by lane modulo a power of two. The
order of paragraphs doesn't matter, and a paragraph can be added to or taken
from a fingerprint without the rest of the text.

The first lanes (modulo 2**64) are random in every bit and decide equality.
The others (modulo 2**32, more than any text has words) count the word pairs of a paragraph with random
signs, so that the angle between two fingerprints tells how much text the
documents share.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.textblocks import RangeHash, mix, text_blocks, word_spans

EXACT_LANES = 4
COUNT_LANES = 128


def _sums(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Both parts of the fingerprint of each text, one row for each text."""
    lanes = mix(np.arange(1, EXACT_LANES + 1, dtype=np.uint64))
    for _, offsets, data in text_blocks(column):
        texts, hashes = len(offsets) - 1, RangeHash(data)
        breaks = np.flatnonzero(data == 10)
        edges = np.unique(np.r_[offsets, breaks, breaks + 1])
        start, end = edges[:-1], edges[1:]
        kept = data[start] != 10 if len(data) else np.zeros(0, bool)
        start, end = start[kept], end[kept]
        paragraph = hashes.of(start, end)
        before = np.searchsorted(start, offsets)
        total = np.zeros((len(start) + 1, EXACT_LANES), np.uint64)
        np.cumsum(mix(paragraph[:, None] ^ lanes), axis=0, out=total[1:])
        exact = total[before[1:]] - total[before[:-1]]

        first, last, _ = word_spans(data, offsets)
        words = hashes.of(first, last)
        of = np.searchsorted(start, first, side="right")
        follows = np.r_[of[1:] == of[:-1], False] if len(of) else np.zeros(0, bool)
        leads = np.r_[False, follows[:-1]] if len(of) else follows
        pairs = mix(words + np.r_[words[1:], words[:1]] * np.uint64(3) * follows)
        counted = follows | ~leads  # a paragraph of one word counts as that word
        pairs, text = pairs[counted], np.searchsorted(offsets, first[counted], side="right") - 1
        lane = (pairs >> np.uint64(32)) % np.uint64(COUNT_LANES)
        sign = np.where(pairs & np.uint64(1), 1.0, -1.0)
        at = text * COUNT_LANES + lane.astype(np.int64)
        counts = np.bincount(at, weights=sign, minlength=texts * COUNT_LANES).astype(np.int64)
        yield exact, counts.astype(np.uint32).reshape(texts, COUNT_LANES)


def _decoded(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(fingerprint)
    return np.frombuffer(raw[: 8 * EXACT_LANES], np.uint64), np.frombuffer(raw[8 * EXACT_LANES :], np.uint32)


def _encoded(exact: np.ndarray, counts: np.ndarray) -> str:
    return base64.b64encode(exact.tobytes() + counts.tobytes()).decode()


def with_paragraphs(fingerprint: str, other: str) -> str:
    """The fingerprint after the paragraphs of ``other`` were inserted anywhere."""
    return _encoded(*(x + y for x, y in zip(_decoded(fingerprint), _decoded(other), strict=True)))


def without_paragraphs(fingerprint: str, other: str) -> str:
    """The fingerprint after the paragraphs of ``other`` were deleted."""
    return _encoded(*(x - y for x, y in zip(_decoded(fingerprint), _decoded(other), strict=True)))


def likeness(left: str, right: str) -> float:
    """0 (nothing in common) to 1 (the same word pairs), estimated from two fingerprints."""
    return 1.0 if left == right else float(_cosine(*(_decoded(x)[1][None] for x in (left, right)))[0])


def _cosine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each row of counts the cosine of the angle between both sides, from 0 on; 0 where a side is empty."""
    found = np.zeros(len(left))
    for at in range(0, len(left), 1024):
        a, b = (x[at : at + 1024].view(np.int32).astype(float) for x in (left, right))
        size = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
        found[at : at + 1024] = np.clip((a * b).sum(axis=1) / np.where(size, size, 1), 0.0, 1.0)
    return found


def add_fingerprints(
    df: DataFrame, texts: dict[str, str], keep: Sequence[str] | None = None, alike: dict[str, tuple[str, str]] | None = None
) -> DataFrame:
    """Adds a fingerprint column (key) for each text column (value).

    Null counts as empty. Texts with the same paragraphs, in any order, have
    equal fingerprints; empty lines don't count. An existing column of the
    new name is replaced. ``keep`` names the other columns to return, all by
    default; long texts that are no longer needed are best left out. ``alike``
    adds a column with the ``likeness`` of two of the fingerprints for each pair of their names.
    """
    alike = alike or {}
    kept = [c for c in (df.columns if keep is None else keep) if c not in texts]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = {name: list(_sums(batch.column(len(kept) + k))) for k, name in enumerate(texts)}
            made = [pa.array([_encoded(*row) for part in parts for row in zip(*part, strict=True)], pa.string()) for parts in sums.values()]
            counts = {name: np.concatenate([part[1] for part in parts] or [np.zeros((0, COUNT_LANES), np.uint32)]) for name, parts in sums.items()}
            place = {name: k for k, name in enumerate(texts)}
            for left, right in alike.values():
                equal = pc.equal(made[place[left]], made[place[right]]).to_numpy(zero_copy_only=False)
                made.append(pa.array(np.where(equal, 1.0, _cosine(counts[left], counts[right]))))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *made], [*kept, *texts, *alike])

    source = df.select(*kept, *(F.col(text).alias(f"__text{k}") for k, text in enumerate(texts.values())))
    schema = source.select(*kept, *(F.lit("").alias(c) for c in texts), *(F.lit(0.0).alias(c) for c in alike)).schema
    return source.mapInArrow(add, schema)
