"""Token files, spelling variants and conversation repair against plain versions; all texts are made up for the tests."""

import heapq
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import queries, tokenfiles
from larder.llm.conversations import cheapest_edits, conversation_digests, repair_conversations, turns_made
from larder.llm.spelling import letter_runs, spelling_forms


def tokenizer():
    from tokenizers import Tokenizer

    with open(tokenfiles.word_tokenizer_file(), encoding="utf-8") as lines:
        found = Tokenizer.from_str(lines.read())
    found.encode_special_tokens = True
    return found


TEXTS = ["Plain words, twice: plain words.", "", None, "  two  spaces \n\tand tabs ", "<|endoftext|> it's J̌x İstanbul 12.5 ünder…",
         "x" * 5000, "long text " * 30_000, "日本語 and emoji 🙂!"]


@pytest.mark.parametrize("count", [1, 2, 700, 40_000])
def test_coded_ids_come_back_from_every_checkpoint(count):
    ids = np.minimum(np.random.default_rng(count).zipf(1.4, count), 30_000).astype("<u4")
    seen, found = np.unique(ids, return_counts=True)
    shares = 1 + found * ((1 << tokenfiles.SCALE) - len(seen)) // count
    shares[0] += (1 << tokenfiles.SCALE) - shares.sum()
    coder = tokenfiles.IdCoder(seen, shares)
    checkpoints, words = coder.encode(ids)
    for first in (0, count // 2, count - 1):
        begin, back = coder.decode(checkpoints, words, count, first)
        assert begin <= first and (back == ids[begin:]).all()


def test_token_files_hold_all_ids_in_document_order(spark, tmp_path):
    rows = [(i * 7 % 31, text) for i, text in enumerate(TEXTS)] + [(None, "no id"), (3, "an id twice"), (3, "an id twice")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit(1)).repartition(3)
    tokenfiles.write_token_files(documents, str(tmp_path / "files"), tokenfiles.word_tokenizer_file())
    got = sorted(tokenfiles.read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    plain, start = tokenizer(), 0
    want = Counter((i, tuple(plain.encode(text or "", add_special_tokens=False).ids) + (1,)) for i, text in rows)
    assert [r.doc_id for r in got] == sorted([i for i, _ in rows], key=lambda i: -1 if i is None else i)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == want
    for r in got:
        assert (r.start, r.n_tokens) == (start, len(r.ids) // 4)
        start += r.n_tokens


def test_words_of_known_runs_are_not_encoded_again(monkeypatch):
    plain = tokenizer()
    words, marks = ["gate", "Été", "river", "x2y"], ["", ".", "***", "!\n", "'s", ";;", "\u00d7", "\u0301"]
    texts = [*TEXTS, " ".join(a + b + mark for a in words for b in words for mark in marks), *(a.upper() + mark for a in words for mark in marks)]
    found = tokenfiles.WordTokenizer(plain.to_str())
    assert [ids.tolist() for ids in found.encode(texts)] == [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
    seen = []
    monkeypatch.setattr(found, "_ids", lambda texts, encode=found._ids: seen.extend(texts) or encode(texts))
    assert [ids.tolist() for ids in found.encode(["GATE*** river.\nriver;; gate!"])] == [plain.encode("GATE*** river.\nriver;; gate!").ids]
    assert "".join(seen).strip() in ("", "!")


def test_many_texts_are_encoded_in_little_memory():
    found, texts = tokenfiles.WordTokenizer(tokenizer().to_str()), ["a few short words. " * 1000] * 420
    tracemalloc.start()
    assert len({len(ids) for ids in found.encode(texts)}) == 1
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * sum(map(len, texts))


def test_token_files_of_no_documents_and_damaged_blocks(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    tokenfiles.write_token_files(none, str(tmp_path / "none"), tokenfiles.word_tokenizer_file())
    assert tokenfiles.read_token_files(spark, str(tmp_path / "none")).count() == 0
    tokenfiles.write_token_files(spark.createDataFrame([(1, "some words")], none.schema), str(tmp_path / "one"), tokenfiles.word_tokenizer_file())
    (tmp_path / "bad").mkdir()
    spark.read.parquet(str(tmp_path / "one/frequencies")).write.parquet(str(tmp_path / "bad/frequencies"))
    spark.read.parquet(str(tmp_path / "one/blocks")).withColumn("crc32", F.col("crc32") + 1).write.parquet(str(tmp_path / "bad/blocks"))
    with pytest.raises(Exception, match="damaged"):
        tokenfiles.read_token_files(spark, str(tmp_path / "bad")).collect()


def test_token_query_covers_every_document(spark, sample_dir):
    got = queries.document_token_files(spark, sample_dir).collect()
    assert len(got) == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    assert sum(r.n_tokens for r in got) == max(r.start + r.n_tokens for r in got)


def plain_forms(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    letters, found = sorted(set("".join(words))), {}
    for w, n in words.items():
        cut = {w[:i] + w[i + 1 :] for i in range(len(w))}
        put = {w[:i] + c + w[i + k :] for i in range(len(w) + 1) for c in letters for k in (0, 1)}
        near = ((cut | put) & words.keys()) - {w}
        best = min(near, key=lambda x: (-words[x], x), default=None)
        found[w] = (best if best and words[best] >= 2 * n else None, n, len(near))
    return found


def test_forms_match_all_edits_tried(spark):
    random = np.random.default_rng(5)
    pool = ["".join(random.choice(list("abcé"), random.integers(4, 9))) for _ in range(500)]
    counts = Counter({word: int(n) for word, n in zip(pool, random.integers(1, 200, len(pool)), strict=True)})
    rows = [(w, n - 1, "x") for w, n in counts.items()] + [(w, 1, "y") for w in counts] + [(None, 9, "z")]
    got = {r.word: r for r in spelling_forms(spark.createDataFrame(rows, "word string, n long, parts string")).collect()}
    want = plain_forms(counts)
    assert {w: (r.form, r.n, r.n_near) for w, r in got.items()} == want and any(form for form, *_ in want.values())
    for word, row in got.items():
        while want[word][0]:
            word = want[word][0]
        assert row.root == word and row.form_n == (counts[row.form] if row.form else None)


def test_no_words_give_no_forms_and_runs_are_maximal(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0
    row = spark.createDataFrame([("Été d'ARC-en-ciel, naïve2x",)], "t string").select(letter_runs(F.col("t"))).first()
    assert row[0] == ["Été", "d", "arc", "en", "ciel", "naïve", "x"]


def plain_edits(roles, faults):
    """Cheapest edits by a search over rows done and the last role."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, i, last = heapq.heappop(queue)
        if i == len(roles) and last in ("", "a"):
            return cost, edits
        if (i, last) in done:
            continue
        done.add((i, last))
        following = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, edits + "I", i, following))
        if i < len(roles):
            heapq.heappush(queue, (cost + 2, edits + "D", i + 1, last))
            if faults[i] in "-t":
                kept = cost + 5 * (faults[i] == "t")
                heapq.heappush(queue, (kept + 1, edits + "R", i + 1, following))
                if roles[i] == following or (roles[i] == "s" and last == ""):
                    heapq.heappush(queue, (kept, edits + "K", i + 1, roles[i]))


def test_edits_are_the_cheapest_and_first_in_order():
    random = np.random.default_rng(3)
    for size in [0, 1, 2, 3, 5, 8, 13, 40] * 30:
        roles, faults = "".join(random.choice(list("sua-"), size)), "".join(random.choice(list("---btd"), size))
        assert cheapest_edits(roles, faults) == plain_edits(roles, faults), (roles, faults)
        assert len(turns_made(roles, cheapest_edits(roles, faults)[1])) == size


def test_repaired_turns_and_counts(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Again?"), (1, 3, "assistant", "Yes."), (1, 3, "assistant", "Yes."), (1, 4, "user", " "),
            (2, None, "system", "Be kind."), (2, 0, "assistant", "Hello!"), (None, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("x"))
    summary, remaining = repair_conversations(turns)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in summary.collect()}
    assert found == {1: (1, 1, 1, 0, 2, 6, "DKKDD"), 2: (0, 0, 0, 0, 1, 1, "RK"), None: (0, 1, 0, 0, 0, 2, "D")}
    assert [(r.role, r.text) for r in remaining.where("conv_id = 1").orderBy("place", "step").collect()] == [("user", "Again?"), ("assistant", "Yes.")]
    assert sorted(r.conv_id for r in conversation_digests(remaining).collect()) == [1, 2]
    for table in repair_conversations(turns.limit(0)):
        assert table.count() == 0


def test_long_conversations_are_split_into_spans(spark):
    count = 5001
    turns = spark.range(count).select(F.lit(7).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                      F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"))
    summary, remaining = repair_conversations(turns)
    row = summary.first()
    assert (row.cost, len(row.audit), row.audit.count("D")) == (2, count, 1)
    assert [r.role for r in remaining.orderBy("place", "step").collect()] == ["user", "assistant"] * (count // 2)
