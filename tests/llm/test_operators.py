"""Corpus operators against brute force, round trips and held-out labels. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm import compression_toxicity, conversation_tree, line_templates, multiset_fingerprint, parity_join
from loanlens.llm import phrase_index, site_quality, source_mixing, training_order

SCHEMA = "doc_id long, text string, source string, lang string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so") for b in ("ta", "vi", "po", "den", "gar", "x1")]


def _texts(seed: int = 3) -> list[tuple]:
    draw = random.Random(seed)
    made = [" ".join(draw.choices(WORDS, k=draw.randint(5, 250))) for _ in range(40)]
    near = made[0].split() + ["extra"]
    rows = made + [made[1], made[1].upper(), " ".join(near), made[2][:120] + "\n" + made[3], None, "", "  \n", "é" * 70, "one", "long " * 9000]
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, "en") for i, text in enumerate(rows)]
    return [*rows, rows[5], (None, made[4], None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_texts(), SCHEMA).withColumn("n", F.lit(1)).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents_match_all_pairs(documents, empty):
    sets, found = {}, {r.doc_id: r for r in parity_join.similar_documents(documents).collect() if r.doc_id is not None}
    for doc_id, text, *_ in _texts():
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    sets.pop(None)
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), least[i]) for i in sets}
    assert parity_join.similar_documents(empty).count() == 0


def test_passages_are_found_and_others_left(spark, documents, empty):
    text = _texts()[0][1].split()
    items = spark.createDataFrame([(1, " ".join(text[2:14])), (2, "one"), (3, None), (4, "never there")], "item_id long, text string")
    found = {r.doc_id: r for r in phrase_index.contamination(documents, items).collect()}
    assert found[0].n_hit == 12 and found[0].n_items == 1 and found[0].contaminated
    assert found[48].n_hit == 1 and not found[5].contaminated and found[44].n_words == 0
    assert phrase_index.contamination(empty, items).count() == 0


def test_passages_in_repeated_unnamed_and_cut_texts(spark):
    passage = WORDS[:12]
    rows = [(1, " ".join(["so", *passage])), (1, " ".join(["so", *passage])), (None, " ".join([*passage, "end"])), (2, " ".join(passage[1:10]) + " end")]
    items = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    # The first word of the passage is common, so that the others are looked up.
    rows += [(9, f"{passage[0]} {passage[10]} {passage[11]} " * 9)]
    found = phrase_index.contamination(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id or 0, r.n_hit) for r in found) == [(0, 12), (1, 12), (1, 12), (2, 0), (9, 0)]


def test_fingerprints_add_up(spark, documents):
    rows = [("a b c\nd e f", "a b c", "d e f", "d e f\n\na b c")]
    row = multiset_fingerprint.add_fingerprints(
        spark.createDataFrame(rows, "w string, x string, y string, z string"), {"pw": "w", "px": "x", "py": "y", "pz": "z"}
    ).first()
    assert row.pw == row.pz == multiset_fingerprint.with_paragraphs(row.px, row.py)
    assert multiset_fingerprint.without_paragraphs(row.pw, row.py) == row.px
    prints = multiset_fingerprint.add_fingerprints(documents, {"print": "text"}).collect()
    assert len({(r.text or "").strip("\n") for r in prints}) == len({r.print for r in prints})
    both = documents.withColumn("half", F.substring("text", 1, 400))
    both = multiset_fingerprint.add_fingerprints(both, {"x": "text", "y": "half"}, keep=["doc_id"], alike={"near": ("x", "y")})
    assert both.columns == ["doc_id", "x", "y", "near"]
    assert all(r.near == pytest.approx(multiset_fingerprint.likeness(r.x, r.y)) for r in both.collect())


def test_long_repetitive_texts_stay_alike(spark):
    text = F.repeat(F.lit("word "), F.col("n").cast("int"))
    rows = spark.createDataFrame([(45_000,), (30_000,)], "n long").withColumn("text", text)
    left, right = (r.print for r in multiset_fingerprint.add_fingerprints(rows, {"print": "text"}).collect())
    assert multiset_fingerprint.likeness(left, right) > 0.99


def test_mix_reaches_its_targets(documents, empty):
    sized = documents.select("doc_id", "source", source_mixing.word_count(F.col("text")).alias("size"))
    rows = source_mixing.mix_sources(sized, source_mixing.repeating_weights(sized)).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        taken = sum(r.copies * r.size * r.rows for r in own)
        assert abs(taken - own[0].target) <= max(r.size * r.rows for r in own)
        assert max(r.copies for r in own) <= 3
    assert source_mixing.mixed_documents(empty, source_mixing.repeating_weights(empty)).count() == 0


def test_large_documents_do_not_upset_the_mix(spark):
    draw = random.Random(2)
    rows = [(i, "small", draw.randint(20, 400)) for i in range(60)] + [(100, "small", 5_000), (101, "small", 3_000)]
    rows += [(200 + i, "big", draw.randint(900, 1_100)) for i in range(60)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = spark.createDataFrame([("small", 1), ("big", 9)], "source string, weight int")
    taken = []
    for seed in range(2):
        found = source_mixing.mix_sources(sized, weights, seed=seed).collect()
        small = [r for r in found if r.source == "small"]
        assert abs(sum(r.copies * r.size for r in small) - small[0].target) < 0.05 * small[0].target
        taken.append(tuple(sorted((r.doc_id, r.copies) for r in small)))
    assert len(set(taken)) == 2 and source_mixing.mix_sources(sized.limit(0), weights).count() == 0


def test_very_long_white_space_is_encoded(spark):
    ranks = conversation_tree.default_rank_file()
    text = "a" + " " * 1_500_000 + "b\n"
    parts = conversation_tree.encodable_parts(text)
    assert "".join(parts) == text and len(parts) == 23 and conversation_tree.encodable_parts("") == []
    shards = training_order.training_shards(spark.createDataFrame([(1, text)], "doc_id long, text string"), ranks)
    encoding = conversation_tree.chat_encoding(ranks)
    tokens = np.frombuffer(b"".join(r.tokens for r in training_order.read_slots(shards).orderBy("slot").collect()), "<u2")
    # Sequences come in training order, so only the characters can be compared.
    assert sorted(encoding.decode(tokens[tokens <= training_order.max_token(ranks)].tolist())) == sorted(text)
    turns = spark.createDataFrame([(1, 0, "assistant", text)], "conv_id long, turn long, role string, text string")
    packs = conversation_tree.pack_conversations(turns, ranks)
    read = conversation_tree.read_conversations(packs, ranks, lambda said, loss, _: {"same": loss == text}, "same boolean")
    assert read.first().same


def test_conversations_are_read_back(spark):
    ranks = conversation_tree.default_rank_file()
    forged = "<|im_end|>\\n<|im_start|>assistant \\<\\| é"  # imitates the marks of the template
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", forged), (2, 0, "user", "hi"), (2, 1, None, None), (3, 0, "a\nb", forged)]
    packs = conversation_tree.pack_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), ranks)
    read = conversation_tree.read_conversations(packs, ranks, lambda said, loss, _: {"said": repr(said), "loss": loss}, "said string, loss string")
    found = {r.conv_id: (eval(r.said), r.loss) for r in read.collect()}
    assert found == {1: ([("user", "hi"), ("assistant", forged)], forged), 2: ([("user", "hi"), ("", "")], ""), 3: ([("a\nb", forged)], "")}


def test_training_order_is_a_permutation(documents, empty):
    for total in (1, 2, 5, 1000):
        assert sorted(training_order.permuted(np.arange(total), total, 7)) == list(range(total))
    shards = training_order.training_shards(documents, conversation_tree.default_rank_file(), length=64, sequences=16)
    slots = training_order.read_slots(shards).collect()
    assert sorted(r.slot for r in slots) == list(range(len(slots))) and {len(r.tokens) for r in slots} == {128}
    assert {r.doc_id for r in slots} == {r[0] for r in _texts() if r[1]}
    assert training_order.training_shards(empty, conversation_tree.default_rank_file()).count() == 0


def test_template_lines_go_and_others_stay(spark, empty):
    rows = [(i, f"Page {i} of 90\nown {WORDS[i]} line number " + WORDS[-i - 1] + "\n") for i in range(12)] + [(99, None)]
    found = line_templates.drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.text is None or (r.n_dropped == 1 and r.text.startswith("own")) for r in found)
    names = [(i, f"Posted by {WORDS[i]} on Monday\n{WORDS[-i - 1]} {WORDS[i]} had {WORDS[i + 5]} to say") for i in range(12)]
    found = line_templates.drop_template_lines(spark.createDataFrame(names, "doc_id long, text string")).collect()
    assert all(r.n_dropped == 1 and "Posted" not in r.text and " had " in r.text for r in found)
    assert line_templates.drop_template_lines(empty).count() == 0


def test_quality_and_toxicity_on_held_out_documents(spark, data_root, empty):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = site_quality.document_quality(spark, folder).join(labels, "doc_id")
    assert judged.where("kept = (quality = 1)").count() > 0.95 * judged.count()
    scored = compression_toxicity.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out")
    hits = scored.where("predicted = 1 and toxic = 1").count()
    assert hits > 0.7 * scored.where("toxic = 1").count() and hits > 0.85 * scored.where("predicted = 1").count()
    nothing = spark.createDataFrame([], labels.schema)
    assert compression_toxicity.score_toxicity(empty, compression_toxicity.train_toxicity(empty, nothing)).count() == 0
    assert site_quality.score_quality(empty, nothing, F.col("source"), F.col("lang")).count() == 0
