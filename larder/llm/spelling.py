"""Grouping of spelling variants: words that differ by one letter from a more frequent word.

A word's letters are treated as a binary vector with one component per letter and
occurrence (the first e, the second e, ...). A replaced letter changes two components,
an inserted or deleted one changes one. The components are dealt into parts by a hash.
Two changes touch at most two parts, so two words that differ by a replacement agree on
all but some two of them: each word gets a signature for every way of leaving two parts
out. Words whose lengths differ by one agree on all but one part. As one edit also leaves
the first or the last half of a word as it is, each signature includes one of the halves,
which keeps anagrams apart. Words are joined on equal signatures and verified by edit
distance within the join, so every pair of near words is found and no other leaves it.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.storage import stored

#: Parts that the components of a word's letters are dealt into.
PARTS = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """Maximal runs of Latin letters of a text, only A to Z put in lower case; null gives null."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), 0)


@lru_cache(maxsize=100_000)
def _component(letter: str, occurrence: int) -> int:
    return int.from_bytes(blake2b(f"{occurrence}{letter}".encode(), digest_size=8).digest())


def letter_parts(word: str) -> list[int]:
    """For each part, the joined hashes of the word's components in it."""
    parts, seen = [0] * PARTS, {}
    for letter in word:
        seen[letter] = occurrence = seen.get(letter, 0) + 1
        component = _component(letter, occurrence)
        parts[component % PARTS] ^= component
    return parts


@F.arrow_udf(T.ArrayType(T.LongType()))
def _part_hashes(words: pa.Array) -> pa.Array:
    hashes = np.array([letter_parts(word) for word in words.to_pylist()], np.uint64).reshape(-1, PARTS)
    return pa.FixedSizeListArray.from_arrays(hashes.view(np.int64).ravel(), PARTS).cast(pa.list_(pa.int64()))


def _signed(words: DataFrame, left_out: int, shorter: Column) -> DataFrame:
    """Rows of ``words`` once per signature and half; ``shorter`` is the length of the pair's shorter word."""
    half = F.floor(shorter / 2).cast("int")
    halves = F.array(F.xxhash64(F.lit(0), shorter, F.left("word", half)), F.xxhash64(F.lit(1), shorter, F.right("word", shorter - half)))
    ways = [F.struct(F.lit(i), *[F.col("parts")[k] for k in kept]) for i, kept in enumerate(combinations(range(PARTS), PARTS - left_out))]
    return words.select("word", "n", "parts", F.explode(halves).alias("half")).select(
        "word", "n", F.explode(F.array(*[F.xxhash64("half", way) for way in ways])).alias("signature")
    )


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` (with ``a_n``, ``b_n``) of different words at one edit, each pair once.

    ``words`` has distinct ``word`` and a count ``n``.
    """
    length = F.char_length("word")
    parted = stored(words.select("word", "n", _part_hashes("word").alias("parts")), "letter_parts")

    def joined(left: DataFrame, right: DataFrame, order: str) -> DataFrame:
        # The estimated size of exploded rows is far too small, so a broadcast is ruled out.
        both = left.toDF("a", "a_n", "signature").join(right.toDF("b", "b_n", "signature").hint("merge"), "signature")
        return both.where(f"{order} and levenshtein(a, b, 1) = 1").select("a", "a_n", "b", "b_n")

    equal = _signed(parted, 2, length)
    shorter, longer = _signed(parted, 1, length), _signed(parted, 1, length - 1)
    return joined(equal, equal, "a < b").unionByName(joined(shorter, longer, "a <> b")).distinct()


def _followed(forms: DataFrame) -> DataFrame:
    """``word`` and the last word that its forms lead to, ``root``, for words that have a form.

    Every round doubles the steps taken. A form is at least twice as frequent as its word,
    so a chain has at most 63 steps and six rounds reach every end.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    moved = True
    while moved:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = reached.join(further, "root", "left")
        reached = stored(step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        moved = not reached.where("moved").isEmpty()
        reached = reached.drop("moved")
    return reached


def spelling_forms(counts: DataFrame, shortest: int = 5, fewest: int = 3, times: int = 2) -> DataFrame:
    """The more frequent word that each word is probably a variant of.

    ``counts`` has ``word`` and its occurrences ``n``, in one or several rows per word; other
    columns are ignored, and so are rows without a word. Words take part if they have at
    least ``shortest`` code points and ``fewest`` occurrences. Of a word's near words, those
    one edit away, the most frequent one (ties: the first in code-point order) is its
    ``form`` if it occurs at least ``times`` as often. Returns one row per word: ``word``,
    ``form``, ``root`` (where following forms ends; the word itself without a form), ``n``,
    ``n_near`` (near words) and ``form_n``. An empty table gives no rows.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could lead in circles")
    words = stored(
        counts.where(F.char_length("word") >= shortest).groupBy("word").agg(F.sum("n").cast("long").alias("n")).where(F.col("n") >= fewest),
        "spelling_words",
    )
    pairs = stored(near_words(words), "near_words")
    both = pairs.union(pairs.select("b", "b_n", "a", "a_n"))
    best = both.groupBy(F.col("a").alias("word"), F.col("a_n").alias("n")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("rank"), F.col("b").alias("word"))).alias("best")
    )
    has_form = -F.col("best.rank") >= times * F.col("n")
    near = stored(best.select("word", "n_near", F.when(has_form, F.col("best.word")).alias("form"),
                              F.when(has_form, -F.col("best.rank")).alias("form_n")), "spelling_forms")
    roots = _followed(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"
    )
