"""Periodic runs, even shards and the conversation trie against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from math import comb

import numpy as np
import pytest

from loanlens.llm.conversation_trie import conversation_trie
from loanlens.llm.even_shards import hypergeometric, shares, shuffle_into_shards
from loanlens.llm.periodic_runs import collapse_runs, find_runs, run_report
from loanlens.llm.textblocks import mix


def _runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal run by comparing all words at all distances."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i : j + q]
            smaller = any(run[p:] == run[:-p] for p in range(1, q))
            if j > i and len(run) >= max(6, 4 * q) and not smaller:
                found.append((i, len(run), q))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_a_comparison_of_all_distances():
    draw = random.Random(5)
    for case in range(1500):
        words = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randint(0, 60))]
        if case % 2:
            at, period = draw.randint(0, len(words)), draw.randint(1, 12)
            words[at:at] = [k % period for k in range(draw.randint(3, 7) * period)]
        if case % 5 == 0:
            words = (words[:9] + [4] * 8) * 5
        assert find_runs(mix(np.array(words, np.uint64) + np.uint64(case * 101))) == _runs(words)


def test_runs_of_odd_documents(spark):
    texts = {1: "a b " * 4 + "end", 2: None, 3: "", 4: " \n\t ", 5: "x " * 40_000, 6: "so it\tgoes", 7: "é ü\n" * 9, 8: "a b " * 3}
    rows = [(i, text, 7) for i, text in texts.items()] + [(1, texts[1], 7), (None, "z " * 6, 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(1)
    found = collapse_runs(documents).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (texts.get(row.doc_id, "z " * 6) or "").split()
        assert row.n_words == len(words)
        runs = [(0, 40_000, 1)] if row.doc_id == 5 else _runs(words)
        assert [tuple(r) for r in row.runs] == runs
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    report = {r.doc_id: r for r in run_report(documents).collect()}
    assert report[1][1:6] == (1, 0, 8, 2, 4000) and report[1].runs_sha256 == hashlib.sha256(b"0,8,2\n").hexdigest()
    assert report[2][1:6] == (0, None, None, None, None) and report[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_report(documents.limit(0)).count() == 0


@pytest.mark.parametrize(("good", "bad", "sample"), [(5, 7, 4), (1, 9, 5), (10, 2, 6), (4, 4, 8)])
def test_hypergeometric_frequencies(good, bad, sample):
    draw, times = np.random.default_rng(1), 20_000
    seen = Counter(hypergeometric(draw, good, bad, sample) for _ in range(times))
    for k in range(sample + 1):
        chance = comb(good, k) * comb(bad, sample - k) / comb(good + bad, sample)
        assert abs(seen[k] / times - chance) < 0.015


def test_shards_have_exact_sizes_whatever_the_partitions(spark):
    rows = spark.createDataFrame([(i % 400, None if i % 7 else "t", i) for i in range(1000)] + [(1, "t", -1)] * 500, "n int, bucket string, shard int")
    dealt = [sorted(map(repr, shuffle_into_shards(rows.repartition(parts), 7, seed=3).collect())) for parts in (1, 5)]
    assert dealt[0] == dealt[1]
    found = shuffle_into_shards(rows, 7, seed=3).collect()
    assert Counter((r.n, r.bucket) for r in found) == Counter((r.n, r.bucket) for r in rows.collect())
    slots = {shard: sorted(r.slot for r in found if r.shard == shard) for shard in range(7)}
    assert all(slots[shard] == list(range(215 if shard < 2 else 214)) for shard in slots)
    # The 500 equal rows spread over all shards: about 71 in each.
    assert all(45 < sum(r.shard == shard and r.n == 1 and r.bucket == "t" for r in found) < 100 for shard in slots)
    assert shuffle_into_shards(rows.limit(0), 7).count() == 0


def test_buckets_agree_on_one_matrix_without_meeting():
    rows, sizes, alone = [1, 2, 0, 3], [3, 2, 1], Counter()
    paths = [[(3, 3), (1, 2) if bucket < 2 else (0, 3)] for bucket in range(4)]
    for seed in range(3000):
        matrix = [shares(path, bucket, sizes, seed) for bucket, path in enumerate(paths)]
        assert [sum(row) for row in matrix] == rows and [sum(column) for column in zip(*matrix, strict=True)] == sizes
        alone[matrix[0].index(1)] += 1
    assert all(abs(alone[shard] / 3000 - sizes[shard] / 6) < 0.04 for shard in range(3))


def test_trie_matches_all_prefixes(spark):
    draw = random.Random(8)
    turns = [("user", "a b"), ("assistant", "c"), (None, None), ("user", "b\na a")]
    said = {c: [draw.choice(turns) for _ in range(draw.choice([0, 1, 2, 5, 9]))] for c in range(60)}
    said |= {c: said[c - 60] for c in range(60, 75)} | {80: [turns[0]] * 700, 81: [turns[0]] * 650 + [turns[1]]}
    rows = [(c, v, "x") for c, v in said.items()] + [(90, None, "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turns array<struct<role: string, text: string>>, depth string").repartition(3)
    said = {c: tuple((r or "", t or "") for r, t in v or ()) for c, v, _ in rows}
    members: dict[tuple, list[int]] = {}
    for c in sorted(said):
        for d in range(len(said[c]) + 1):
            members.setdefault(said[c][:d], []).append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = leaves[p] or 1
        saved[p] += (len(members[p]) - 1) * (len(p[-1][1].split()) if p else 0)
        if p:
            leaves[p[:-1]] += leaves[p]
            saved[p[:-1]] += saved[p]
    want = []
    for p, own in members.items():
        ends = ",".join(str(c) for c in own if len(said[c]) == len(p))
        parent = members[p[:-1]][0] if p else None
        want.append((own[0], len(p), parent, len(own), children[p], leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest()))
    assert sorted(map(tuple, conversation_trie(frame).collect())) == sorted(want)
    assert conversation_trie(frame.limit(0)).count() == 0
