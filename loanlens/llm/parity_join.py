"""Similarity join of documents on word shingles by parity sketches.

A document's set of shingles is hashed into a row of 64-bit words: every
shingle flips one bit. Each shingle in which two sets differ flips at most
one bit, so the Hamming distance of two sketches never exceeds the symmetric
difference of the sets. Two sets with a Jaccard similarity of ``t`` differ in
at most ``(|A| + |B|) * (1 - t) / (1 + t)`` shingles. With more words than
that, similar sets agree in at least one whole word, so that an equality join
on single words finds every similar pair. Documents are compared within bands
of set sizes, since similar sets have similar sizes.

No step lists the pairs of a group. Documents with equal sets are one node.
In each bucket of the join, members are first held against the smallest
member only; after that, only members whose components still differ are.
Sketches are sent for those buckets alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components
from loanlens.llm.tables import BATCH_BYTES, id_filter, passes, session_setting, task_count, written
from loanlens.llm.textblocks import LOWER, RangeHash, mix, text_blocks, word_spans

FLUSH_KEYS = 1 << 18
SKETCH_BITS = 512
TEXT_BYTES = 1 << 19  # hashed at once; the hashes take over 20 times as much memory
PART_BYTES = 8 << 20


def _shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text: ``width`` words, or all words of a shorter text."""
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for _, offsets, data in text_blocks(column, TEXT_BYTES):
        data = LOWER[data]
        starts, ends, before = word_spans(data, offsets)
        words = RangeHash(data).of(starts, ends)
        n = max(len(words) - width + 1, 0)
        runs = np.zeros(n, np.uint64)
        for k in range(width):
            runs += words[k : k + n] * factors[k]
        runs = mix(runs)
        for first, last in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
            if last - first >= width:
                yield np.unique(runs[first : last - width + 1])
            elif last > first:
                yield mix(np.array([(words[first:last] * factors[: last - first]).sum() + np.uint64(last - first)]))
            else:
                yield runs[:0]


class SizeBands:
    """Bands of set sizes; similar sets lie in one band or in two neighbouring ones."""

    def __init__(self, percent: int):
        self.percent, self.starts = percent, [1, 2]

    def band(self, size: int) -> int:
        while self.starts[-1] <= size:
            self.starts.append(max(self.starts[-1] + 1, (self.starts[-1] - 1) * 100 // self.percent + 1))
        return int(np.searchsorted(self.starts, size, side="right")) - 1

    def differences(self, band: int) -> int:
        """The most shingles in which similar sets of this band and the next differ."""
        while len(self.starts) < band + 3:
            self.band(self.starts[-1])
        largest = self.starts[band + 2] - 1
        return 2 * largest * (100 - self.percent) // (100 + self.percent)


def _join_keys(hashes: np.ndarray, bands: SizeBands) -> np.ndarray:
    """Keys of sketch words, for the document's own band and for the one below.

    Words with few shingles are shared by unrelated documents. The sketch has some more words than similar
    sets differ in, and each document sends one more than that number, in an order that depends on the words
    alone: those with most bits first. Of the words that two similar sets share, the first in this order
    has no more than the differing ones before it on either side, so both documents send it.
    """
    keys = []
    own = bands.band(len(hashes))
    for band in (own - 1, own):
        differences = bands.differences(band) if band >= 0 else 0
        if not differences:
            continue  # such sets are similar only if equal
        # At a low similarity the words hold few shingles, so that more of them are too light to tell texts apart.
        words = differences + 1 + differences // (3 if bands.percent < 85 else 25)
        at = ((hashes >> np.uint64(32)) * np.uint64(words)) >> np.uint64(32)
        flips = np.bincount((at * np.uint64(64) + (hashes & np.uint64(63))).astype(np.int64), minlength=64 * words)
        sketch = np.packbits((flips & 1).astype(np.uint8).reshape(words, 64), axis=1).view(np.uint64)[:, 0]
        key = mix(sketch + mix(np.uint64(band << 32) + np.arange(words, dtype=np.uint64)))
        if words > differences + 1:
            key = key[np.lexsort((key, -np.bitwise_count(sketch).astype(np.int64)))[: differences + 1]]
        keys.append(key)
    return np.concatenate(keys) if keys else hashes[:0]


def _sketch(hashes: np.ndarray, bits: int = SKETCH_BITS) -> bytes:
    """The parity of the shingles over ``bits`` bits, a power of two."""
    at = ((hashes >> np.uint64(8)) % np.uint64(bits)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=bits) & 1).astype(np.uint8)).tobytes()


def _full_sketch(hashes: np.ndarray) -> bytes:
    """A sketch with at least a bit for each shingle, so that it tells large sets apart, too."""
    return _sketch(hashes, 64 * _sketch_words(len(hashes)))


def _sketch_words(size: int) -> int:
    """Words of the full sketch of a set."""
    return max(SKETCH_BITS, 1 << size.bit_length()) // 64


def _folded(sketch: np.ndarray, words: int) -> np.ndarray:
    """The same set's sketch with fewer words."""
    while len(sketch) > words:
        sketch = sketch[: len(sketch) // 2] ^ sketch[len(sketch) // 2 :]
    return sketch


def _distance(left: np.ndarray, right: np.ndarray) -> int:
    """Hamming distance of two sketches; the longer one is folded to the length of the other."""
    words = min(len(left), len(right))
    return int(np.bitwise_count(_folded(left, words) ^ _folded(right, words)).sum(dtype=np.int64))


def _digest(hashes: np.ndarray) -> tuple[int, int, int]:
    """Size and two sums of a set; equal for equal sets only."""
    return (len(hashes), *np.array([hashes.sum(), mix(hashes).sum()], np.uint64).view(np.int64).tolist())


def _packed(parts: int, keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Rows for the shuffle: all keys that go to one part as one binary value, the columns beside them.

    High bits choose the part, and only the low half of a key is sent: a part is small enough that few
    different keys look equal there. Such a pair is compared in vain.
    """
    part = (keys >> np.uint64(40)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
    for p in np.flatnonzero(edges[1:] > edges[:-1]).tolist():
        own = order[edges[p] : edges[p + 1]]
        yield (p, keys[own].astype(np.uint32).tobytes(), *(x[own].tobytes() for x in columns))


def _dealt(rows: DataFrame, parts: int) -> DataFrame:
    """``rows`` with one task for each part; by the hash of its number, a part would often share a task with others."""
    return rows.repartitionById(parts, F.col("part").cast("int"))


def _pairs_batch(pairs: list[np.ndarray]) -> pa.RecordBatch:
    found = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *pairs]), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def _to_smallest(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the smallest id of each, and pairs of that id and every other one of the key."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.r_[True, keys[1:] != keys[:-1]] if len(keys) else np.zeros(0, bool)
    least = ids[first][np.cumsum(first) - 1] if len(keys) else ids
    apart = least != ids
    return keys[first], ids[first], np.stack([least[apart], ids[apart]], axis=1)


def _candidates(texts: DataFrame, width: int, percent: int, parts: int) -> DataFrame:
    """Pairs (smallest member, other member) of every bucket of equal keys.

    A task reduces each key to its smallest member before the shuffle, so a
    bucket with most of the corpus sends one row for each task. Of equal sets
    that follow each other in a task, only the first is looked at.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = SizeBands(percent), {}
        keys, ids, held = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            key, least, pairs = _to_smallest(np.concatenate(keys), np.concatenate(ids))
            rows = [(*row, False) for row in _packed(parts, key, least)]
            pairs = np.unique(pairs, axis=0)
            if len(pairs):
                rows.append((int(pairs[0, 0]) % parts, pairs[:, 0].tobytes(), pairs[:, 1].tobytes(), True))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["part", "keys", "ids", "done"])

        for batch in batches:
            for node, hashes in zip(batch.column(0).to_pylist(), _shingle_sets(batch.column(1), width), strict=True):
                same = _digest(hashes)
                if seen.get(same, node + 1) <= node:
                    continue
                seen[same] = node
                own = _join_keys(hashes, bands)
                keys.append(own)
                ids.append(np.full(len(own), node, np.int64))
                held += len(own)
                if held >= FLUSH_KEYS:
                    yield from flush()
                    keys, ids, held = [], [], 0
                    seen.clear()
        if held:
            yield from flush()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, pairs = [], [], []
        for batch in batches:
            for left, right, done in zip(batch.column(1), batch.column(2), batch.column(3).to_pylist(), strict=True):
                right = np.frombuffer(right.as_buffer(), np.int64)
                if done:
                    pairs.append(np.stack([np.frombuffer(left.as_buffer(), np.int64), right], axis=1))
                else:
                    keys.append(np.frombuffer(left.as_buffer(), np.uint32))
                    ids.append(right)
        if keys:
            pairs.append(_to_smallest(np.concatenate(keys), np.concatenate(ids))[2])
        yield _pairs_batch(pairs)

    sent = texts.mapInArrow(send, "part long, keys binary, ids binary, done boolean")
    return _dealt(sent, parts).mapInArrow(meet, "a long, b long").distinct()


def _mixed_keys(sets: DataFrame, labels: DataFrame, parts: int) -> np.ndarray:
    """A bitmap that the keys pass whose bucket has several components, and few others.

    Each task sends a key once, so that a bucket with most of the corpus is no large group.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(1)]
            components = np.repeat(np.asarray(batch.column(0)), [len(x) for x in own])
            if not len(components):
                continue
            keys, least, pairs = _several(np.concatenate(own), components)
            rows = [(*row, False) for row in _packed(parts, keys, least)]
            if len(pairs):
                rows.append((int(pairs[0]) % parts, pairs.astype(np.uint32).tobytes(), b"", True))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["part", "keys", "components", "done"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, components, mixed = [], [], [np.zeros(0, np.uint32)]
        for batch in batches:
            for key, component, done in zip(batch.column(1), batch.column(2), batch.column(3).to_pylist(), strict=True):
                (mixed if done else keys).append(np.frombuffer(key.as_buffer(), np.uint32))
                if not done:
                    components.append(np.frombuffer(component.as_buffer(), np.int64))
        if keys:
            mixed.append(_several(np.concatenate(keys), np.concatenate(components))[2])
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(mixed)).astype(np.int64))], ["node"])

    sent = sets.join(labels, "node").select("component", "keys").mapInArrow(send, "part long, keys binary, components binary, done boolean")
    return id_filter(written(_dealt(sent, parts).mapInArrow(meet, "node long"), "mixed-keys"))


def _several(keys: np.ndarray, components: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the smallest component of each, and the keys with more than one."""
    order = np.argsort(keys)
    keys, components = keys[order], components[order]
    edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else order
    if not len(edges):
        return keys, components, keys
    least, most = (f.reduceat(components, edges) for f in (np.minimum, np.maximum))
    return keys[edges], least, keys[edges][least != most]


def _open_pairs(sets: DataFrame, labels: DataFrame, parts: int, percent: int) -> DataFrame:
    """Pairs of one bucket whose components differ and whose sketches allow the similarity.

    Each document sends its sketch once to every part that gets keys of it: ``sets`` should have
    only keys whose bucket has several components.
    """
    names = ["part", "keys", "at", "ids", "components", "sizes", "sketches"]
    kinds = [np.uint32, np.int32, np.int64, np.int64, np.int64, np.uint64]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(3)]
            lengths = [len(x) for x in own]
            if not sum(lengths):
                continue
            ids, components, sizes = (np.asarray(batch.column(k)) for k in range(3))
            sketches, rows = batch.column(4).to_pylist(), []
            for part, keys, at in _packed(parts, np.concatenate(own), np.repeat(np.arange(len(own)), lengths)):
                used, at = np.unique(np.frombuffer(at, np.int64), return_inverse=True)
                described = (x[used].tobytes() for x in (ids, components, sizes))
                rows.append((part, keys, at.astype(np.int32).tobytes(), *described, b"".join(sketches[k] for k in used.tolist())))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[list[np.ndarray]] = [[] for _ in kinds]
        documents = 0
        for batch in batches:
            for row in zip(*batch.columns[1:], strict=True):
                values = [np.frombuffer(x.as_buffer(), kind) for x, kind in zip(row, kinds, strict=True)]
                values[1] = values[1].astype(np.int64) + documents
                documents += len(values[2])
                for held, value in zip(columns, values, strict=True):
                    held.append(value)
        if not documents:
            return
        keys, at, ids, components, sizes, sketches = (np.concatenate(x) for x in columns)
        words = np.array([_sketch_words(size) for size in sizes.tolist()])
        ends = np.cumsum(words)
        order = np.lexsort((components[at], keys))
        keys, at = keys[order], at[order]
        of = components[at]
        edges = np.r_[np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]), len(keys)]
        mixed = of[edges[:-1]] != of[edges[1:] - 1]
        pairs: list[np.ndarray] = []
        for first, last in zip(edges[:-1][mixed].tolist(), edges[1:][mixed].tolist(), strict=True):
            behind = np.searchsorted(of[first:last], of[first:last], side="right")
            members = at[first:last]
            least = int(words[members].min())  # sets of one bucket have similar sizes
            compared = np.stack([_folded(sketches[ends[k] - words[k] : ends[k]], least) for k in members.tolist()])
            for place, (x, other) in enumerate(zip(members.tolist(), behind.tolist(), strict=True)):
                others = members[other:]  # sorted by component: those of other components begin there
                apart = np.bitwise_count(compared[other:] ^ compared[place]).sum(axis=1, dtype=np.int64)
                near = others[apart * (100 + percent) <= (sizes[others] + sizes[x]) * (100 - percent)]
                if len(near):
                    pairs.append(np.sort(np.stack([np.full(len(near), ids[x]), ids[near]], axis=1), axis=1))
            if len(pairs) > FLUSH_KEYS:
                yield _pairs_batch(pairs)
                pairs = []
        yield _pairs_batch(pairs)

    joined = sets.join(labels, "node").select("node", "component", "n", "keys", "sketch")
    schema = ", ".join(f"{x} {'long' if x == 'part' else 'binary'}" for x in names)
    return _dealt(joined.mapInArrow(send, schema), parts).mapInArrow(meet, "a long, b long").distinct()


def _described(texts: DataFrame, nodes: DataFrame, schema: str, describe: Callable[[np.ndarray], tuple], width: int) -> DataFrame:
    """``node`` and what ``describe`` tells of its set of shingles, for the texts of ``nodes`` and few others."""
    listed, names = id_filter(nodes), [x.split()[0] for x in schema.split(", ")]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(np.asarray(batch.column(0)), listed)))
            rows = [describe(s) for s in _shingle_sets(batch.column(1), width)]
            if rows:
                columns = [batch.column(0), *(pa.array(x) for x in zip(*rows, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, ["node", *names])

    return texts.mapInArrow(compute, f"node long, {schema}")


def _nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sketches allow the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for size, left, right in zip(batch.column(2).to_pylist(), batch.column(3), batch.column(4), strict=True):
                apart = _distance(*(np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right)))
                near.append(apart * (100 + percent) <= size * (100 - percent))
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    left = sketches.select(F.col("node").alias("a"), F.col("n").alias("n_left"), F.col("sketch").alias("left"))
    right = sketches.select(F.col("node").alias("b"), F.col("n").alias("n_right"), F.col("sketch").alias("right"))
    both = pairs.join(right, "b").join(left, "a").select("a", "b", F.col("n_left") + F.col("n_right"), "left", "right")
    return both.mapInArrow(compare, "a long, b long").distinct()


def _similar(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose sets reach the similarity, by the sets themselves."""

    shingles = _described(texts, _nodes(pairs), "hashes binary", lambda hashes: (hashes.tobytes(),), width)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    left = shingles.select(F.col("node").alias("a"), F.col("hashes").alias("left"))
    right = shingles.select(F.col("node").alias("b"), F.col("hashes").alias("right"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right").mapInArrow(verify, "a long, b long")


def similar_documents(
    documents: DataFrame, width: int = 3, percent: int = 90, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Words are runs of anything but white space, with A-Z in lower case. A
    document's set has its distinct runs of ``width`` words; a shorter text
    is one shingle. Returns ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest id reachable over similar pairs, for every input row:

    - null, empty and blank texts have no shingles and stay alone;
    - rows with one id are one node, linked with what any of them resembles;
    - a row without an id belongs to the component of its exact copies, if any;
    - an empty table gives an empty result; further columns are ignored.
    """
    # A batch exists several times over, in Spark and in Python, for each task that an executor runs.
    with session_setting(documents.sparkSession, BATCH_BYTES, "4m"):
        return _similar_documents(documents, width, percent, id_column, text_column)


def _similar_documents(documents: DataFrame, width: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text"))
    texts = rows.where(F.col("node").isNotNull())
    bands = SizeBands(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_digest(s) for s in _shingle_sets(batch.column(1), width)]
            if found:
                columns = [batch.column(0), *(pa.array(x) for x in zip(*found, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, ["node", "n", "sum1", "sum2"])

    described = written(rows.mapInArrow(describe, "node long, n long, sum1 long, sum2 long"), "shingle-counts")
    same = ["n", "sum1", "sum2"]
    sets = described.where("n > 0 and node is not null").groupBy(*same).agg(F.min("node").alias("node"))
    sets = written(sets, "shingle-sets")
    # Two bands, each with a key and an id of eight bytes for about every difference that it allows.
    total = 32 * (sets.agg(F.sum("n")).first()[0] or 0) * 2 * (100 - percent) / (100 + percent)
    parts = task_count(spark, total, PART_BYTES)

    pairs = written(_of_first_copies(_candidates(texts, width, percent, parts), described, sets), "candidates")
    nodes = written(_nodes(pairs), "candidate-ids")
    sketches = _described(texts, nodes, "n long, sketch binary", lambda s: (len(s), _full_sketch(s)), width)
    sketches = written(sketches, "full-sketches")
    possible = written(_possible(pairs, sketches, percent), "possible")
    links = written(_similar(possible, texts, width, percent), "similar")
    labels = connected_components(links.unionByName(_same_id(described, sets)))
    labels = nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))

    met = _described(texts, nodes, "keys binary", lambda s: (_join_keys(s, bands).tobytes(),), width)
    mixed = _mixed_keys(met, labels, parts)

    def sketched(hashes: np.ndarray) -> tuple[int, bytes, bytes]:
        keys = _join_keys(hashes, bands)
        keys = keys[passes((keys & np.uint64((1 << 32) - 1)).astype(np.int64), mixed)]
        return len(hashes), keys.tobytes(), _full_sketch(hashes) if len(keys) else b""

    met = _described(texts, nodes, "n long, keys binary, sketch binary", sketched, width).where("octet_length(keys) > 0")
    rest = _open_pairs(met, labels, parts, percent).join(pairs, ["a", "b"], "left_anti")
    rest = written(_possible(rest, sketches, percent), "open-pairs")
    more = written(_similar(rest, texts, width, percent), "similar")
    labels = connected_components(links.unionByName(more).unionByName(_same_id(described, sets)))

    grouped = sets.join(labels, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    return described.join(grouped, same, "left").select(
        F.col("node").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("component_id")
    )


def _of_first_copies(pairs: DataFrame, described: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs with each copy replaced by the smallest id with an equal set. Ids with several texts stay."""
    text = F.struct("n", "sum1", "sum2")
    single = described.where("n > 0").groupBy("node").agg(F.min(text).alias("s"), F.max(text).alias("t")).where("s = t")
    copies = single.select("node", "s.*").join(sets.withColumnRenamed("node", "first"), ["n", "sum1", "sum2"])
    copies = copies.where("node != first").select("node", "first")
    for end in ("a", "b"):
        pairs = pairs.join(copies.withColumnRenamed("node", end), end, "left").withColumn(end, F.coalesce("first", end)).drop("first")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()


def _same_id(described: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the sets of rows that share an id but not a text."""
    named = described.where("n > 0").select("node", "n", "sum1", "sum2").distinct()
    several = named.groupBy("node").agg(F.count("*").alias("rows")).where("rows > 1").select("node")
    own = named.join(several, "node").join(sets.select("n", "sum1", "sum2", F.col("node").alias("b")), ["n", "sum1", "sum2"])
    return own.select(F.col("node").alias("a"), "b")


def document_groups(spark, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
