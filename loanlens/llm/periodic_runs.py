"""Runs of words that repeat with a period, such as stuck generators or copied table rows leave behind.

A run is a stretch of words in which words one period apart are equal, over
four periods or more. Runs are found by block convolution. At each dyadic
scale the text is cut into blocks of that many words, and a number-theoretic
transform gives the exact sum of squared differences between a block and every
place in the window that follows it. A sum of zero means that the block occurs
there again, so that its distance is a possible period. From these seeds the
stretch is extended to both sides, word by word.

A period ``q`` is looked for with the largest block of at most ``(3q + 1) / 2``
words. Four periods always hold a whole such block and its next occurrence,
so no run is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.textblocks import RangeHash, mix, text_blocks, word_spans

LEAST_WORDS, LEAST_PERIODS = 6, 4
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

#: A prime with roots of unity for transforms of up to 2**27 numbers, and a generator of its residues.
PRIME, GENERATOR = 2_013_265_921, 31
BATCH_NUMBERS = 1 << 18

_roots: dict[tuple[int, bool], np.ndarray] = {}


def _root_powers(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half`` (or of its inverse)."""
    if (half, inverse) not in _roots:
        root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
        root = pow(root, -1, PRIME) if inverse else root
        powers = np.ones(1, np.uint64)
        while len(powers) < half:
            powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % np.uint64(PRIME)])
        _roots[half, inverse] = powers
    return _roots[half, inverse]


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in the order that ``_inverse`` takes."""
    prime, half = np.uint64(PRIME), rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(left + right) % prime, (left + prime - right) * _root_powers(half, False) % prime], axis=2)
        half //= 2
    return rows.reshape(len(rows), -1)


def _inverse(rows: np.ndarray) -> np.ndarray:
    prime, size, half = np.uint64(PRIME), rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1] * _root_powers(half, True) % prime
        rows = np.stack([(left + right) % prime, (left + prime - right) % prime], axis=2)
        half *= 2
    return rows.reshape(len(rows), -1) * np.uint64(pow(size, -1, PRIME)) % prime


def zero_mismatches(words: np.ndarray, blocks: np.ndarray, size: int, near: int, far: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks of ``size`` words and the distances ``near`` to ``far`` at which they seem to occur again.

    Words are compared by small numbers drawn from their hashes, so small that
    no sum of squares reaches the prime. Equal words never differ; different
    words that share a number have to be told apart afterwards.
    """
    values = (words >> np.uint64(40)) % np.uint64(min(256, math.isqrt((PRIME - 1) // size) + 1))
    values = np.concatenate([values, np.zeros(far + 2 * size, np.uint64)])
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * values)])
    places = far - near + 1
    starts, distances = [], []
    for at in range(0, len(blocks), max(BATCH_NUMBERS // (2 * size), 1)):
        block = blocks[at : at + max(BATCH_NUMBERS // (2 * size), 1)]
        turned = np.zeros((len(block), 2 * size), np.uint64)
        turned[:, -np.arange(size)] = values[block[:, None] + np.arange(size)]
        window = values[block[:, None] + near + np.arange(2 * size)]
        products = _inverse(_transform(turned) * _transform(window) % np.uint64(PRIME))[:, :places]
        there = block[:, None] + near + np.arange(places)
        own = (squares[block + size] - squares[block])[:, None]
        row, place = np.nonzero(own + squares[there + size] - squares[there] == 2 * products)
        starts.append(block[row])
        distances.append(near + place)
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, distance = np.concatenate(starts), np.concatenate(distances)
    inside = start + distance + size <= len(words)
    return start[inside], distance[inside]


def _recurs(words: np.ndarray, start: np.ndarray, size: int, distance: np.ndarray) -> np.ndarray:
    """Whether the ``size`` words from each start are the same ones at its distance."""
    step, every = max((1 << 20) // size, 1), np.arange(size)
    parts = [
        (words[start[at : at + step, None] + every] == words[(start + distance)[at : at + step, None] + every]).all(axis=1)
        for at in range(0, len(start), step)
    ]
    return np.concatenate(parts) if parts else np.zeros(0, bool)


def _extended(words: np.ndarray, start: int, end: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``start`` to ``end`` whose words all recur one period later."""
    step = 64
    while start:
        low = max(start - step, 0)
        differs = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(differs):
            start = low + int(differs[-1]) + 1
            break
        start, step = low, 2 * step
    step, last = 64, len(words) - period
    while end < last:
        high = min(end + step, last)
        differs = np.flatnonzero(words[end:high] != words[end + period : high + period])
        if len(differs):
            end += int(differs[0])
            break
        end, step = high, 2 * step
    return start, end


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run among hashed words, by start and period."""
    order = np.argsort(words, kind="stable")
    again = np.full(len(words), len(words) + 1)  # how far each word is from its next occurrence
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    covered = np.zeros(len(words), np.int64)  # where the last known run over a word ends
    runs, size, farthest = [], 2, again
    while LEAST_PERIODS * ((2 * size + 1) // 3) <= len(words):
        near, far = (2 * size + 1) // 3, (4 * size + 1) // 3 - 1
        while len(farthest) > len(words) // size:
            farthest = farthest[: len(farthest) // 2 * 2].reshape(-1, 2).max(axis=1)
        # A block can only recur in the window if each of its words does, and
        # inside a run of a smaller period it has no new period to offer.
        blocks = np.flatnonzero(farthest <= far) * size
        blocks = blocks[covered[blocks] < blocks + far + size]
        start, period = zero_mismatches(words, blocks, size, near, far)
        new = covered[start] < start + period + size
        start, period = start[new], period[new]
        new = _recurs(words, start, size, period)
        order = np.lexsort((start[new], period[new]))
        start, period = start[new][order], period[new][order]
        first = np.ones(len(start), bool)  # of blocks in a row that recur at one distance
        first[1:] = (period[1:] != period[:-1]) | (start[1:] != start[:-1] + size)
        late, known = [], (0, 0)
        for s, q in zip(start[first].tolist(), period[first].tolist(), strict=True):
            if covered[s] >= s + q + size or (known[0] == q and s + size <= known[1]):
                continue
            begin, end = _extended(words, s, s, q)
            known = (q, end)
            length = end - begin + q
            if length >= max(LEAST_WORDS, LEAST_PERIODS * q):
                runs.append((begin, length, q))
                if q <= size:
                    np.maximum(covered[begin : end + q], end + q, out=covered[begin : end + q])
                else:
                    late.append((begin, end + q))
        for begin, end in late:
            np.maximum(covered[begin:end], end, out=covered[begin:end])
        size *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _joined(data: np.ndarray, first: np.ndarray, last: np.ndarray, before: np.ndarray, kept: np.ndarray) -> pa.Array:
    """For each text its kept words, joined by single spaces."""
    ahead = np.concatenate([[0], np.cumsum(kept)])[before]
    begins = np.zeros(len(kept), bool)
    words = np.flatnonzero(kept)
    begins[words[ahead[:-1][ahead[:-1] < ahead[1:]]]] = True
    gap = np.where(begins[words], 0, 1)
    length = last[words] - first[words] + gap
    to = np.concatenate([[0], np.cumsum(length)])
    source = np.repeat(first[words] - gap - to[:-1], length) + np.arange(to[-1])
    text = data[source]
    text[to[:-1][gap == 1]] = 32
    offsets = pa.py_buffer(to[ahead].astype(np.int64))
    return pa.Array.from_buffers(pa.large_string(), len(before) - 1, [None, offsets, pa.py_buffer(text)])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, all ``runs`` and the ``collapsed`` text of every row of ``documents``.

    Words are parted by spaces and the controls 9 to 13, and numbered from 0.
    A run spans at least six words and four periods, has no smaller period
    and can't be extended to either side. ``collapsed`` keeps only the first
    period of each run, with single spaces between words. Null and empty
    texts have no runs and an empty collapsed text; repeated rows get equal
    results. Each text is judged alone, so that rows never meet.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column(1)):
                first, last, before = word_spans(data, offsets)
                texts = len(offsets) - 1
                text = np.repeat(np.arange(texts, dtype=np.uint64), np.diff(before))
                found = find_runs(mix(RangeHash(data).of(first, last) ^ mix(text)))
                kept, of = np.ones(len(first), bool), np.zeros(len(found), np.int64)
                for at, (start, length, period) in enumerate(found):
                    kept[start + period : start + length] = False
                    of[at] = text[start]
                fields = np.array(found, np.int64).reshape(-1, 3)
                fields[:, 0] -= before[of]
                runs = pa.StructArray.from_arrays([pa.array(x) for x in fields.T], fields=list(RUNS.value_type))
                ends = pa.array(np.searchsorted(of, np.arange(texts + 1)).astype(np.int32))
                columns = [
                    batch.column(0).slice(row, texts),
                    pa.array(np.diff(before).astype(np.int64)),
                    pa.ListArray.from_arrays(ends, runs, type=RUNS),
                    _joined(data, first, last, before, kept).cast(pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    source = documents.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    runs = "array<struct<start: bigint, length: bigint, period: bigint>>"
    return source.mapInArrow(collapse, f"doc_id {kind}, n_words bigint, runs {runs}, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, and of those the one
    with the smallest period. Without runs its four columns are null.
    """
    most = F.aggregate(
        "runs",
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapse_runs(documents).withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
