"""Toxicity scores from compression distance under two zstandard dictionaries.

One dictionary holds the text windows that mark toxic documents, the other
those that mark ordinary ones; both end with the same common windows. Every
window of a text is compressed with them. It speaks for toxicity if it becomes as
short under the toxic dictionary as the windows that this was made of, and
stays longer under the ordinary one. The largest difference of a document, calibrated on
labelled documents that did not shape the dictionaries, is its score.

Windows begin with the space before a word. Each word gives one for the whole
of it, since marking words often share their first letters with ordinary ones,
and one for each length of its beginning, so that inflected forms share the
window of their stem. Very long words are cut, so that the whole text is covered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from statistics import median_low

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.textblocks import LOWER, RangeHash, mix, text_blocks, word_spans

WINDOW = 32
#: Bytes of the beginnings of words that are windows of their own.
STEMS = range(5, 16)
CACHED_WINDOWS = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Windows of both dictionaries, their common end, and the calibrated score of each compression difference (index 0: none)."""

    toxic: bytes
    ordinary: bytes
    common: bytes
    scores: tuple[float, ...]


def _windows(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, Callable[[int], bytes]]]:
    """For each block of texts: number of texts, text of each window, its hash, and a function that spells it."""
    for _, offsets, data in text_blocks(column):
        data = LOWER[data]
        starts, ends, before = word_spans(data, offsets)
        counts = -(-(ends - starts) // WINDOW)
        word = np.repeat(np.arange(len(starts)), counts)
        nth = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
        first = starts[word] + nth * WINDOW
        last = np.minimum(first + WINDOW, ends[word])
        kind = (nth == 0) + 2 * (last == ends[word])  # 1: begins the word, 2: ends it
        stems = [np.flatnonzero(ends - starts > size) for size in STEMS]
        word = np.concatenate([word, *stems])
        first = np.concatenate([first, *(starts[x] for x in stems)])
        last = np.concatenate([last, *(starts[x] + size for x, size in zip(stems, STEMS, strict=True))])
        kind = np.r_[kind, np.ones(len(word) - len(kind), np.int64)]
        value = mix(RangeHash(data).of(first, last) + kind.astype(np.uint64))

        def spell(k: int, data=data, first=first, last=last, kind=kind) -> bytes:
            return b" " * int(kind[k] & 1) + data[first[k] : last[k]].tobytes() + b" " * int(kind[k] >> 1)

        yield len(offsets) - 1, np.searchsorted(before, word, side="right") - 1, value, spell


def _distance(model: ToxicityModel) -> Callable[[np.ndarray, np.ndarray, Callable[[int], bytes]], np.ndarray]:
    """Bytes that each window saves under the toxic dictionary, compared with the ordinary one."""
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=14, chain_log=14, search_log=10, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_checksum=0, write_dict_id=0,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    compress = []
    for content in (model.ordinary, model.toxic):
        trained = zstandard.ZstdCompressionDict(content + model.common, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        trained.precompute_compress(compression_params=settings)
        compress.append(zstandard.ZstdCompressor(dict_data=trained, compression_params=settings).compress)
    plain, marked = compress
    # The shared end of the dictionaries behind each window keeps its block worth compressing.
    end = b"\0" + model.common[-48:]
    # Marking windows become one reference each; one that only resembles them leaves bytes over and is longer.
    limit = median_low(len(marked(window + end)) for window in model.toxic.split(b"\0"))
    known: dict[int, int] = {}

    def distance(windows: np.ndarray, at: np.ndarray, spell: Callable[[int], bytes]) -> np.ndarray:
        if len(known) > CACHED_WINDOWS:
            known.clear()
        found = []
        for window, k in zip(windows.tolist(), at.tolist(), strict=True):
            saved = known.get(window)
            if saved is None:
                text = spell(k) + end
                size = len(marked(text))
                known[window] = saved = len(plain(text)) - size if size <= limit else 0
            found.append(saved)
        return np.array(found, np.int64)

    return distance


def _differences(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    """Replaces the text, the last column, by the largest saving of any window of it."""
    distance = _distance(model)
    for batch in batches:
        best = [np.zeros(0, np.int64)]
        for texts, text, value, spell in _windows(batch.column(batch.num_columns - 1)):
            own = np.zeros(texts, np.int64)
            if len(value):
                distinct, first, at = np.unique(value, return_index=True, return_inverse=True)
                np.maximum.at(own, text, distance(distinct, first, spell)[at])
            best.append(own)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(best))], [*batch.schema.names[:-1], "saved"])


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _rising(counts: dict[int, tuple[int, int]], prior: float) -> tuple[float, ...]:
    """Share of toxic documents by difference, pooled so that it never falls (isotonic regression)."""
    pools: list[list[float]] = []
    for difference in range(max([0, *counts]) + 1):
        toxic, total = counts.get(difference, (0, 0))
        pools.append([toxic + prior * 0.5, total + 0.5, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last, strict=True)]
    return tuple(toxic / total for toxic, total, n in pools for _ in range(int(n)))


def train_toxicity(
    documents: DataFrame, labels: DataFrame, max_documents: int = 40_000, max_windows: int = 4_000
) -> ToxicityModel:
    """Learns from labelled documents outside the held-out quarter.

    ``max_documents`` bounds the labelled sample, drawn by a hash of the id;
    ``max_windows`` bounds each part of a dictionary. A text that occurs
    several times counts once. Without a toxic label every score is 0.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_documents / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(known), "doc_id")  # at most about max_documents ids
        .groupBy(F.xxhash64("text").alias("same"))
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .select("doc_id", "toxic", (F.pmod("same", F.lit(3)) == 0).alias("calibrates"))
    )
    sample = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "calibrates", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch.column(0)).astype(np.int64)
            row = 0
            for texts, text, value, spell in _windows(batch.column(1)):
                order = np.lexsort((text, value))
                value, text = value[order], text[order]
                once = np.r_[True, (value[1:] != value[:-1]) | (text[1:] != text[:-1])] if len(value) else np.zeros(0, bool)
                value, text, order = value[once], text[once], order[once]
                _, first = np.unique(value, return_index=True)
                if len(first):
                    hits = np.add.reduceat(toxic[row + text], first)
                    total = np.diff(np.r_[first, len(value)])
                    window = pa.array([spell(k) for k in order[first].tolist()], pa.binary())
                    yield pa.RecordBatch.from_arrays([window, pa.array(hits), pa.array(total)], ["window", "hits", "total"])
                row += texts

    sizes = sample.where("not calibrates").agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not sizes[1] or sizes[0] == sizes[1]:
        return ToxicityModel(b"", b"", b" " * 64, (float(bool(sizes[1])),))
    rate = sizes[1] / sizes[0]
    counts = sample.where("not calibrates").select("toxic", "text").mapInArrow(count, "window binary, hits long, total long")
    counts = counts.groupBy("window").agg(F.sum("hits").alias("hits"), F.sum("total").alias("total")).where("total >= 5").cache()

    def part(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)

    hits, total = F.col("hits"), F.col("total")
    evidence = 2 * (part(hits, total * rate) + part(total - hits, total * (1 - rate)))
    weighed = counts.withColumn("evidence", F.when(hits > total * rate, evidence).otherwise(-evidence))
    # A likelihood ratio that chance would hardly reach among so many windows.
    certain = 20 + 2 * float(np.log(max(counts.count(), 1)))
    ends = {
        "toxic": weighed.where((F.col("evidence") > certain) & (hits > 0.8 * total)).orderBy(F.desc("evidence"), "window"),
        "ordinary": weighed.where(F.col("evidence") < -certain / 4).orderBy("evidence", "window"),
        "common": weighed.where(F.abs("evidence") < certain / 4).orderBy(F.desc("total"), "window"),
    }
    text = {k: b"".join(bytes(r.window) + b"\0" for r in reversed(x.limit(max_windows).collect())) for k, x in ends.items()}
    counts.unpersist()
    common = text["common"][-8_000:].rjust(64)
    model = ToxicityModel(text["toxic"], text["ordinary"], common, ())
    scored = sample.where("calibrates").select("toxic", "text").mapInArrow(
        lambda batches: _differences(batches, model), f"toxic {dict(sample.dtypes)['toxic']}, saved long"
    )
    seen = scored.groupBy(F.greatest("saved", F.lit(0)).alias("saved")).agg(F.sum("toxic"), F.count("*")).collect()
    return replace(model, scores=_rising({r[0]: (r[1], r[2]) for r in seen}, rate))


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (score >= threshold) for every row.

    The whole text is judged. Null and empty texts get the score of a text
    without any sign of toxicity. Repeated rows get equal scores.
    """
    scores = F.array(*(F.lit(float(x)) for x in model.scores))
    at = F.least(F.greatest("saved", F.lit(0)), F.lit(len(model.scores) - 1)).cast("int")
    saved = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _differences(batches, model), "doc_id long, saved long"
    )
    scored = saved.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), scores[at].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_toxicity(documents, train_toxicity(documents, labels))
