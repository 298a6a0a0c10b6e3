"""Removal of repeated lines, small edits included.

Equal lines of any length are the same. So are lines of ``SHORTEST`` characters or more
within ``edits`` insertions, deletions or replacements of characters. Such a line is cut
into ``edits + 1`` segments; after so few edits, one segment must be found unchanged in
the other line, near its own place. So each line is indexed by its segments, for its
length, and probes the substrings where segments of lines as long or shorter could
stand. Lines that meet are verified by a bit-parallel edit distance on a band around the
diagonal.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.groups import candidate_groups, verified_links
from larder.llm.storage import stored

#: Lines with fewer characters repeat only equal ones: one edit may change all that they say.
SHORTEST = 30
#: Edits between lines that count as the same.
EDITS = 1
#: Parts that each class of repeated lines is dealt into.
PARTS = 8


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and size of the ``edits + 1`` segments of a line, the longer ones last."""
    size, longer = divmod(length, edits + 1)
    out, start = [], 0
    for i in range(edits + 1):
        width = size + (i >= edits + 1 - longer)
        out.append((start, width))
        start += width
    return out


def probes(length: int, edits: int) -> list[tuple[int, int, int, int]]:
    """``(indexed length, segment, start, size)`` of every substring a line must look up.

    With ``i`` segments before it and ``edits - i`` after it, an unchanged first
    segment has moved by at most ``i`` places counted from the left end and by at
    most ``edits - i`` counted from the right one.
    """
    out = []
    for other in range(max(edits + 1, length - edits), length + 1):
        for i, (start, size) in enumerate(segments(other, edits)):
            shift = length - other
            first = max(0, start - i, start + shift - (edits - i))
            last = min(length - size, start + i, start + shift + (edits - i))
            out += [(other, i, at, size) for at in range(first, last + 1)]
    return out


@lru_cache(maxsize=100_000)
def _plan(length: int, edits: int) -> tuple[tuple[int, int, int, int], ...]:
    return tuple(sorted(set(probes(length, edits))))


def segment_keys(line: str, edits: int = EDITS) -> list[int]:
    """Keys of a line's own segments and of all its probes; lines within the edits share one."""
    return [xxhash.xxh3_64_intdigest(line[at : at + size].encode("utf-8", "replace"), other * 64 + i) - (1 << 63)
            for other, i, at, size in _plan(len(line), edits)]


def _shared_start(a: str, b: str) -> int:
    """Length of the longest common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within(a: str, b: str, edits: int) -> bool:
    """Whether the edit distance of two lines is at most ``edits``.

    One bit set per number of edits holds the prefixes of ``a`` that the part of
    ``b`` read so far can become; only prefixes at most ``edits`` off the diagonal
    are kept, so a step costs the same for lines of any length.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    same = _shared_start(a, b)
    a, b = a[same:], b[same:]
    same = _shared_start(a[::-1], b[::-1])
    a, b = a[: len(a) - same], b[: len(b) - same]
    full = (1 << (2 * edits + 1)) - 1
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << (i + edits)
    reached = [((1 << (k + 1)) - 1) << edits & full for k in range(edits + 1)]
    for j, c in enumerate(b):
        match = places.get(c, 0) >> j & full
        before, reached = reached, [reached[0] & match]
        for k in range(1, edits + 1):
            step = before[k] & match | before[k - 1] | before[k - 1] >> 1 | reached[k - 1] << 1
            reached.append(step & full)
        if not reached[edits]:
            return False
    return bool(reached[edits] >> (len(a) - len(b) + edits) & 1)


def close_lines(left: list[str], right: list[str], edits: int = EDITS) -> np.ndarray:
    """Which pairs of lines are within ``edits``; letter counts rule out most pairs first."""
    if len(left) * len(right) <= 100:
        return np.array([[within(a, b, edits) for b in right] for a in left])
    counts = [np.stack([np.bincount(np.frombuffer(x.encode("utf-8", "replace"), np.uint8) & 63, minlength=64) for x in side]).astype(np.int32)
              for side in (left, right)]
    # One edit changes the bytes of at most two characters.
    apart = np.zeros((len(left), len(right)), dtype=np.int32)
    for letter in range(64):
        apart += np.abs(counts[0][:, letter, None] - counts[1][None, :, letter])
    out = apart <= 8 * edits
    for i, j in zip(*np.nonzero(out), strict=True):
        out[i, j] = within(left[i], right[j], edits)
    return out


def _occurrences(documents: DataFrame) -> DataFrame:
    """``(doc_id, line_no, line, node)`` of every line that isn't blank."""
    lines = documents.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    line = F.btrim("line", F.lit(" \t\r"))
    return lines.withColumn("line", line).where("line <> ''").withColumn("node", F.xxhash64("line"))


def repeated_lines(documents: DataFrame, edits: int = EDITS) -> DataFrame:
    """``(doc_id, lines)``: the numbers, from 0, of the lines that repeat an earlier one.

    Equal lines and lines linked by chains of at most ``edits`` edits form a class,
    whose occurrence with the smallest document id and line number stays. White space
    at the ends doesn't count. Lines are told apart by a 64-bit hash.
    """

    def index(frames):
        for frame in frames:
            frame = frame.drop_duplicates("node")
            keys = [segment_keys(line, edits) for line in frame["line"]]
            sizes = [len(k) for k in keys]
            yield pd.DataFrame({"key": np.fromiter(chain.from_iterable(keys), np.int64, sum(sizes)),
                                "node": np.repeat(frame["node"].to_numpy(np.int64), sizes)})

    lines = _occurrences(documents)
    long = lines.where(F.length("line") >= SHORTEST).select("node", "line")
    keys = stored(long.mapInPandas(index, "key long, node long"), "segments")
    groups = stored(candidate_groups(keys), "line_candidates")
    # Each different line is shuffled once, then meets its group where it is.
    candidates = (
        long.dropDuplicates(["node"]).join(groups, "node")
        .select("component", "node", F.lit(1).cast("long").alias("copies"), F.col("line").alias("payload"))
    )
    links = verified_links(candidates, lambda left, right: close_lines(left, right, edits))
    classes = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    places = stored(
        lines.select("node", F.struct("doc_id", "line_no").alias("place")).join(classes, "node", "left")
        .select(F.coalesce("component", "node").alias("class"), "place"),
        "line_places",
    )
    repeated = places.groupBy("class").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    # A class may hold a large share of all lines, so its places are dealt into parts.
    parts = repeated.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return (
        places.withColumn("part", F.pmod(F.hash("place"), F.lit(PARTS)))
        .join(parts, ["class", "part"]).where("place <> first").select("place.*")
        .groupBy("doc_id").agg(F.collect_set("line_no").alias("lines"))
    )


def without_repeated_lines(documents: DataFrame, edits: int = EDITS, count: str = "removed_lines") -> DataFrame:
    """The documents with repeated lines taken out of ``text``, and their number as column ``count``.

    Rows with a null id or text and blank lines stay as they are;
    rows that repeat an id lose the same lines. Other columns are passed on; one named
    like ``count`` is replaced.
    """
    documents = documents.drop(count)
    found = repeated_lines(documents, edits).select(F.col("doc_id").alias("doc_id"), F.col("lines").alias(count))
    joined = documents.join(found, "doc_id", "left").select(*documents.columns, count)
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(count, i)), "\n")
    return joined.withColumn("text", F.when(F.col(count).isNull(), F.col("text")).otherwise(kept)).withColumn(
        count, F.when(F.col(count).isNull(), 0).otherwise(F.size(count)))
