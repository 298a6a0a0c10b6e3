"""Passages that repeat an earlier part of the corpus, by content-defined chunking.

A gear rolling hash over the last sixteen bytes is taken at the end of every word; a
text is cut where it is lowest among the words nearby. The cuts depend on these words
alone: text inserted before a passage moves its chunks but does not change them. One
chunk is so short that any large corpus has it by chance, so a digest covers a few
chunks in a row. Equal digests are copies, and copies that touch form a passage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.storage import stored

#: Words on either side of a cut that have no lower hash; a chunk has about twice as many.
NEARBY = 2
#: Neighbouring chunks under one digest, about fifteen words.
CHUNKS = 3
#: Words of a reported passage at least. A copied passage loses about a chunk at either end,
#: so one of fifty words is found with this many or more.
LEAST_WORDS = 20

_GEAR = np.random.default_rng(5).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunks(text: str | None) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Digests of all runs of ``CHUNKS`` chunks, with their end, start, words before the end and words before the start.

    Ends and starts count characters; a text with fewer chunks is one run. Chinese and
    Japanese characters count as words. Other text without white space is cut after about
    every thousandth character that the hash picks, so that no chunk grows without limit.
    """
    raw = (text or "").encode("utf-8", "replace")
    data = np.frombuffer(raw, dtype=np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    if space.all():
        return [], *[np.empty(0, dtype=np.int64)] * 4
    rolled = _GEAR[data]
    for width in (1, 2, 4, 8):
        rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint32(width))
    rolled = (rolled * np.uint32(0x9E3779B1)) >> np.uint32(8)
    ends_word = np.append(space[1:], True) & ~space
    ends_word[2:] |= (data[:-2] >= 0xE3) & (data[:-2] <= 0xE9)
    begins = np.append((data[1:] & 0xC0) != 0x80, True)
    cut = begins & ~space & (rolled % 1021 == 0)
    at = np.flatnonzero(ends_word)
    around = np.pad(rolled[at], NEARBY, constant_values=np.iinfo(np.uint32).max)
    lowest = np.lib.stride_tricks.sliding_window_view(around, 2 * NEARBY + 1).min(axis=1)
    cut[at[rolled[at] == lowest]] = True
    cut[np.flatnonzero(~space)[-1]] = True
    cuts = np.append(0, np.flatnonzero(cut) + 1)
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))[cuts]
    words = np.append(0, np.cumsum(ends_word))[cuts]
    run = min(CHUNKS, len(cuts) - 1)
    digests = [xxhash.xxh3_64_intdigest(raw[a:b].strip()) - (1 << 63) for a, b in zip(cuts[:-run].tolist(), cuts[run:].tolist(), strict=True)]
    return digests, characters[run:], characters[:-run], words[run:], words[:-run]


def repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, start, end, n_words, first_doc_id)`` of passages that an earlier place has too.

    Earlier is a smaller document id, or the same text and a place nearer its start.
    ``start`` and ``end`` count characters; ``first_doc_id`` is the smallest document
    that has some of the passage. Null ids and texts without words have no
    passages; rows that repeat an id aren't compared with each other.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")

    def digests(frames):
        """Every text's different digests."""
        for frame in frames:
            found = [np.unique(np.array(chunks(t)[0], dtype=np.int64)) for t in frame["text"]]
            yield pd.DataFrame({"digest": np.concatenate([np.empty(0, np.int64), *found]),
                                "doc_id": np.repeat(frame["doc_id"].to_numpy(np.int64), [len(f) for f in found])})

    def places(frames):
        """Every chunk with its place and whether its text has the digest before."""
        for frame in frames:
            found = [chunks(t) for t in frame["text"]]
            sizes = [len(f[0]) for f in found]
            columns = {"doc_id": np.repeat(frame["doc_id"].to_numpy(np.int64), sizes),
                       "digest": np.fromiter((x for f in found for x in f[0]), np.int64, sum(sizes))}
            for i, name in enumerate(("end", "start", "last_word", "first_word"), 1):
                columns[name] = np.concatenate([f[i] for f in found] or [[]]).astype(np.int32)
            again = np.ones(sum(sizes), dtype=bool)
            for size, until in zip(sizes, np.cumsum(sizes), strict=True):
                again[until - size + np.unique(columns["digest"][until - size : until], return_index=True)[1]] = False
            yield pd.DataFrame({**columns, "again": again})

    # Numbers alone tell which digests repeat. The texts are cut a second time for the places, which costs less than storing every chunk.
    # Read from a table, both sides of the join are plain shuffles, which Spark splits where one digest has very many rows.
    repeated = stored(
        texts.mapInPandas(digests, "digest long, doc_id long").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "first"), "repeated_chunks")
    copied = (
        texts.mapInPandas(places, "doc_id long, digest long, end int, start int, last_word int, first_word int, again boolean")
        .join(repeated, "digest", "left").where("again or first < doc_id")
        .select("doc_id", "start", "end", "first_word", "last_word", F.coalesce("first", "doc_id").alias("first"))
        .repartition("doc_id").dropDuplicates(["doc_id", "start"])
    )
    in_order = Window.partitionBy("doc_id").orderBy("start")
    apart = F.coalesce(F.col("start") > F.lag("end").over(in_order), F.lit(True))
    return (
        copied.withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(in_order))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.max("last_word") - F.min("first_word")).cast("long").alias("n_words"),
             F.min("first").alias("first_doc_id"))
        .where(F.col("n_words") >= least_words).drop("passage")
    )
