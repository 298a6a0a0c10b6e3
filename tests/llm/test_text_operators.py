"""Operators on texts, compared with plain versions on small rows; all texts are made up for the tests."""

import os
import random
from collections import Counter
from math import log10
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from larder.llm.bpe import ByteBpe, BytePairEncoder, rank_file
from larder.llm.components import connected_components
from corpus_pipeline import drop_repeated_lines, keep_one_of_each_class
from larder.llm import ctw
from larder.llm.ctw import DEPTH, byte_keys, leaves, log_chances, scored, weigh, words
from larder.llm.jaccard import near_documents
from larder.llm.lines import SHORTEST, segment_keys, within, without_repeated_lines
from larder.llm.mixing import bisect_exponent, mixed
from larder.llm.passages import chunks, repeated_passages
from larder.llm.quality import quality_score, train_quality
from larder.session import work_path

SCHEMA = "doc_id long, text string, node string, source string"


def phrase(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Near copies, an exact copy, a repeated row, odd texts and a column with a clashing name."""
    base = phrase(1, 120)
    near = base.replace(base.split()[50], "changed", 1)
    texts = [(1, base), (2, near), (3, base), (4, phrase(2, 80)), (5, None), (6, ""), (7, " \n "), (8, "short text"), (9, "short text"),
             (10, phrase(3, 30_000)), (10, phrase(3, 30_000)), (None, base)]
    return spark.createDataFrame([(i, t, "x", None if i == 4 else "s") for i, t in texts], SCHEMA).cache()


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j + 1] + 1, new[j] + 1, row[j] + (x != y)))
        row = new
    return row[-1]


def test_close_lines_share_a_key_and_verify():
    rng = random.Random(4)
    for _ in range(3000):
        a = "".join(rng.choices("abc", k=rng.randint(4, 12)))
        b = "".join(c if rng.random() < 0.9 else rng.choice(["", "a", "bc"]) for c in a)
        for edits in (1, 2, 3):
            close = distance(a, b) <= edits
            assert within(a, b, edits) == close, (a, b)
            if close and min(len(a), len(b)) > edits:
                assert set(segment_keys(a, edits)) & set(segment_keys(b, edits)), (a, b)


def test_repeated_lines_leave_all_but_the_first_place(spark):
    line = phrase(5, 12)
    assert len(line) >= SHORTEST
    rows = [(1, f"{line}\nown\nown"), (2, f"first\n{line[:-1]}x\nlast"), (3, f"  {line} "), (4, None), (5, ""), (None, line)]
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text, r.removed_lines) for r in found} == {
        (1, f"{line}\nown", 1), (2, "first\nlast", 1), (3, "", 1), (4, None, 0), (5, "", 0), (None, line, 0)}


def test_short_lines_repeat_only_equal_ones_and_scraps_go(spark):
    text = "\n".join(phrase(i, 12) for i in range(20, 26))
    rows = [(1, f"{text}\nAll rights reserved.\n\nPart 1"), (2, f"{text}\nAll rights reserved.\n\nPart 2"), (3, "Own words\n\nAll rights reserved."), (4, "Part 1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text"))
    found = {r.doc_id: (r.text, r.removed_lines) for r in without_repeated_lines(docs).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("\nPart 2", 7), 3: ("Own words\n", 1), 4: ("", 1)}
    assert {r.doc_id: r.text for r in drop_repeated_lines(spark, docs, "").collect()} == {1: rows[0][1], 3: "Own words\n"}


def test_near_documents(documents):
    found = {r.doc_id: (r.class_id, r.n_links, r.kept) for r in near_documents(documents).collect()}
    assert found == {1: (1, 2, True), 2: (1, 2, False), 3: (1, 2, False), 4: (4, 0, True), 5: (5, 0, True), 6: (6, 0, True),
                     7: (7, 0, True), 8: (8, 1, True), 9: (8, 1, False), 10: (10, 0, True)}
    assert near_documents(documents.limit(0)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 160)] + [(5, 5), (7, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 160)}


def test_repeated_passages_survive_insertions(documents, spark):
    passage = phrase(9, 80)
    rows = spark.createDataFrame([(1, f"{phrase(10, 40)} {passage} {phrase(11, 9)}"), (2, f"{phrase(12, 33)} new {passage}"), (3, phrase(13, 90)), (4, None)], "doc_id long, text string")
    (found,) = repeated_passages(rows).collect()
    text = rows.where("doc_id = 2").first().text[found.start : found.end].strip()
    assert (found.doc_id, found.first_doc_id) == (2, 1) and text in passage and found.n_words == len(text.split()) > 50
    assert {r.doc_id for r in repeated_passages(documents).collect()} == {2, 3}
    assert chunks("x" * 100_000)[1][-1] == 100_000


def test_every_copied_passage_of_fifty_words_is_found(spark):
    rows = [(2 * i + side, f"{phrase(1000 + 2 * i + side, 30)} {phrase(5000 + i, 51)} {phrase(9000 + 2 * i + side, 30)}")
            for i in range(500) for side in (0, 1)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(2 * i + 1, 2 * i) for i in range(500)}


def test_chunks_that_are_copied_from_many_places_are_no_passage(spark):
    parts = [phrase(i, 8) for i in range(40)]
    rows = [*enumerate(parts), (100, " ".join(parts))]
    assert repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0


def test_passages_without_white_space(spark):
    rng = random.Random(4)
    one, two, copied = ("".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(60)) for _ in range(3))
    (found,) = repeated_passages(spark.createDataFrame([(1, one + copied), (2, copied + two)], "doc_id long, text string")).collect()
    assert found.doc_id == 2 and (copied + two)[found.start : found.end] in copied


def test_tokens_match_the_public_tokenizer(documents):
    file = rank_file()
    encoder = BytePairEncoder(open(file, "rb").read())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    public = tiktoken.Encoding("public", pat_str=pattern, mergeable_ranks=encoder.ranks, special_tokens={})
    rng = random.Random(2)
    letters = [chr(c) for c in range(256)] + list(" 　​中文😀́") + [" "] * 40 + list("the ing") * 8
    for _ in range(4000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 40)))
        assert encoder.encode(text).tolist() == public.encode_ordinary(text), repr(text)
    bpe = ByteBpe(file)
    ids = documents.select("text", bpe.encode(F.col("text")).alias("ids"))
    for row in ids.select("*", bpe.decode(F.col("ids")).alias("back")).collect():
        assert row.ids == public.encode_ordinary(row.text or "") and bytes(row.back) == (row.text or "").encode()


def test_tree_gives_probabilities_and_beats_word_counts(spark):
    keys, n = np.unique(byte_keys("abracadabra abracadabra " * 30), return_counts=True)
    levels = weigh(*leaves(keys, n), None, DEPTH, 0)[0]
    for context in [*np.unique(keys >> 8)[:20], 12345]:
        assert (10.0 ** log_chances(np.arange(256) + (int(context) << 8), levels)).sum() == pytest.approx(1)
    assert log_chances(byte_keys("abracadabra"), levels).sum() > log_chances(byte_keys("bacarbadara"), levels).sum()
    rows = spark.createDataFrame([(i, phrase(i % 40, 60) if i % 9 else None, i % 5 != 1) for i in range(200)], "doc_id long, text string, training boolean")
    found = {r.doc_id: r for r in scored(rows).collect()}
    counts = Counter(w for r in rows.collect() if r.training for w in [*words(r.text), b"\n"])
    total, scale = sum(counts.values()), log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    for row in rows.collect():
        tokens = [*words(row.text), b"\n"]
        got = found[row.doc_id]
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert got.base_score == pytest.approx(sum(log10(counts[t] + 0.5) - scale for t in tokens))


def test_every_context_of_the_training_texts_counts(spark, monkeypatch):
    for name, value in (("PART", 20_000), ("TOGETHER", 2)):
        monkeypatch.setattr(ctw, name, value)
    rng = random.Random(8)
    # Random made-up letters: far more than 32,000 contexts, nearly all of them met once.
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=2000)) for _ in range(60)]
    rows = spark.createDataFrame([(i, t, i < 50) for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, training boolean")
    found = {r.doc_id: r.score for r in scored(rows).collect()}
    keys, n = np.unique(np.concatenate([byte_keys(t) for t in texts[:50]]), return_counts=True)
    levels = weigh(*leaves(keys, n), None, DEPTH, 0)[0]
    assert len(np.unique(keys >> 8)) > 32_000
    assert found == {i: pytest.approx(log_chances(byte_keys(t), levels).sum(), rel=1e-5) for i, t in enumerate([*texts, texts[0]])}
    assert found[60] == found[0]


def test_scoring_texts_of_rare_words_stores_at_most_twice_their_size(spark):
    # Random made-up words, most of them met once.
    texts = [phrase(i, 2000) for i in range(200)]
    folder = Path(work_path(spark, "llm"))

    def size():
        return sum(file.stat().st_size for file in folder.rglob("*.parquet"))

    before = size()
    assert scored(spark.createDataFrame([(i, t, i % 5 != 1) for i, t in enumerate(texts)], "doc_id long, text string, training boolean")).count() == 200
    assert size() - before < 2 * sum(map(len, texts))


def test_quality_of_held_out_texts(spark):
    rows = [(i, phrase(i, 60) if i % 3 else " ".join([phrase(i, 1).upper() + "!!"] * 40), int(i % 3 > 0)) for i in range(300)]
    texts = spark.createDataFrame([r[:2] for r in rows] + [(999, None), (1000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 5] + [(None, 1), (3, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in texts.select("doc_id", quality_score(F.col("text"), train_quality(texts, labels)).alias("score")).collect()}
    assert all((scores[i] >= 0.3) == bool(good) for i, _, good in rows) and 0 < scores[999] == scores[1000] < 1
    unlabelled = texts.select(quality_score(F.col("text"), train_quality(texts, labels.limit(0))).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in unlabelled)


def test_mixture_meets_its_limits(documents, spark):
    shares = spark.createDataFrame([(0.9,), (0.09,), (0.01,)], "share double")
    exponent = bisect_exponent(shares, most_repeats=3.0)
    assert 90 ** (1 - exponent) == pytest.approx(3.0, abs=1e-3)
    weights = np.array([0.9, 0.09, 0.01]) ** bisect_exponent(shares, entropy=0.9)
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.9, abs=1e-3)
    found = mixed(documents).groupBy("doc_id", "epoch").count().collect()
    assert {r.doc_id for r in found} == {r.doc_id for r in documents.collect()}
    assert mixed(documents.limit(0)).count() == 0


def test_every_pass_permutes_its_blocks_and_weights_hold_throughout(spark):
    sizes = {"large": 6000, "middle": 1500, "small": 500}
    rows = [(i, "one two three", name, "own") for name, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _mix string")
    found = mixed(docs, most_repeats=2.5).orderBy("position").toPandas()
    assert set(found["_mix"]) == {"own"} and found["position"].between(0, 1.02).all()
    small = found[found["source"] == "small"]
    turns = [small[small["epoch"] == e]["block"].drop_duplicates().tolist() for e in (0, 1)]
    assert turns[0] != turns[1] and set(turns[0]) == set(turns[1]) and turns[0] != sorted(turns[0])
    assert len(small) == pytest.approx(2.5 * 500, rel=0.02)
    # A partial pass takes the first blocks of its own order, not the lowest numbers.
    assert max(small[small["epoch"] == 2]["block"]) > 900
    for part in np.array_split(found["source"].to_numpy(), 4):
        assert (part == "small").mean() == pytest.approx((found["source"] == "small").mean(), abs=0.04)


def test_copies_without_an_id_or_with_a_shared_one_go(spark, tmp_path):
    texts = [phrase(i, 30) for i in (31, 32, 33)]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[0]), (None, texts[1]), (1, texts[2])]
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text")).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    for stage in (drop_repeated_lines, keep_one_of_each_class):
        left = stage(spark, docs, "")
        assert left.columns == docs.columns and sorted(r.text for r in left.collect()) == sorted(texts)
