"""Language-model scores of texts by context-tree weighting.

Bytes are predicted bit by bit. Every context of up to five preceding bytes counts the
bits that followed it in the training texts, and Krichevsky-Trofimov estimates from
these counts are mixed over all depths with the weights of context-tree weighting.
Contexts are told apart by 64 classes of bytes. Every context that the training texts
hold is a node, so the tree grows with them. It is a stored table: contexts that share
their nearest ``SHARED`` bytes are weighted in one task, and only sums over shorter
contexts, whose number is bounded by the classes, meet in one place. Texts are scored
in chunks, each joined with the probabilities of the bytes and contexts that it holds and
with the counts of its words. What a chunk asks for and gets is listed once for all its
texts, and compressed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from larder.llm.storage import stored

#: Longest context in bytes, and nearest bytes that one task's contexts share.
DEPTH, SHARED = 5, 3
#: Bytes of text for each part of the tree and of the words, and parts at most: every chunk has a row for each.
PART, WORD_PART, MOST_PARTS = 4_000_000, 32_000_000, 4096
#: Bytes of text that are scored together, and such chunks that look up a part of the tree together.
CHUNK, TOGETHER = 8_000_000, 64
#: End of a text: it can't occur inside a word.
END = b"\n"


def _classes() -> np.ndarray:
    """Class 0 to 63 of each byte: letters and space alone, the rest by kind."""
    out = np.full(256, 30, dtype=np.uint32)
    out[ord("a") : ord("z") + 1] = np.arange(1, 27)
    out[ord("0") : ord("9") + 1] = 29
    out[ord(" ")], out[END[0]] = 27, 28
    out[128:] = 31 + np.arange(128) % 33
    return out


CLASSES = _classes()


def words(text: str | None) -> list[bytes]:
    """Words of a text with A to Z in lower case; only ASCII white space splits them."""
    return (text or "").encode("utf-8", "replace").lower().split()


def line(text: str | None) -> bytes:
    """The words of a text joined by single spaces, and its end."""
    return b" ".join(words(text)) + END


def contexts(data: np.ndarray) -> np.ndarray:
    """The classes of the ``DEPTH`` bytes before each byte, the nearest in the lowest six bits."""
    codes = np.concatenate([np.full(DEPTH, CLASSES[END[0]]), CLASSES[data]])
    out = np.zeros(len(data), dtype=np.uint64)
    for back in range(1, DEPTH + 1):
        out |= codes[DEPTH - back : len(codes) - back].astype(np.uint64) << np.uint64(6 * (back - 1))
    return out


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive values, by Stirling's series from x + 8."""
    y, product = x + 8, np.ones_like(x)
    for i in range(8):
        product *= x + i
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - np.log(product)


def _within(depth: int) -> int:
    """Mask that cuts the context of a node to ``depth`` bytes."""
    return (1 << 6 * depth + 8) - 1


def _steps(keys: np.ndarray):
    """Node and next bit of each of the eight bits of a byte; a node is a context and the bits before."""
    byte = keys & 255
    for level in range(8):
        yield keys - byte + (1 << level | byte >> (8 - level)), byte >> (7 - level) & 1


def leaves(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted nodes of full depth with their zeros and ones, from contexts with a next byte."""
    node, bit = (np.concatenate(x) for x in zip(*_steps(keys), strict=True))
    node, row = np.unique(node, return_inverse=True)
    n = np.tile(n, 8)
    return node, np.bincount(row, n * (1 - bit), len(node)), np.bincount(row, n * bit, len(node))


def weigh(node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, split: np.ndarray | None, depth: int, last: int):
    """Levels of the tree from depth ``last`` to ``depth``, and the sums that the level above needs.

    A level has its sorted nodes, the weight of each against its longer contexts and its
    own probability of a one. ``split`` is the log probability by longer contexts.
    """
    levels = []
    while True:
        own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
        both = own if split is None else np.logaddexp(own, split)
        levels.append((node, np.exp(own - both), (ones + 0.5) / (zeros + ones + 1)))
        below = own if split is None else both - np.log(2)
        if depth == last:
            return levels[::-1], (node, zeros, ones, below)
        depth -= 1
        node, row = np.unique(node & _within(depth), return_inverse=True)
        zeros, ones, split = (np.bincount(row, x, len(node)) for x in (zeros, ones, below))


def log_chances(keys: np.ndarray, levels: list) -> np.ndarray:
    """Log10 probability of the byte after the context of each key.

    ``levels`` starts at depth 0. Where a longer context was never met, the longest one
    that was speaks for it.
    """
    out = np.zeros(len(keys))
    for wanted, bit in _steps(keys):
        mixed, left, rest = np.zeros(len(keys)), np.ones(len(keys)), np.full(len(keys), 0.5)
        for depth, (node, share, one) in enumerate(levels):
            if not len(node):
                continue
            cut = wanted & _within(depth)
            at = np.minimum(np.searchsorted(node, cut), len(node) - 1)
            met = node[at] == cut
            weight = np.where(met, share[at], 0)
            mixed += left * weight * one[at]
            left *= 1 - weight
            rest = np.where(met, one[at], rest)
        chance = mixed + left * rest
        out += np.log10(np.where(bit == 1, chance, 1 - chance))
    return out


def byte_keys(text: str | None) -> np.ndarray:
    """Context and byte, in the lowest eight bits, of every byte of a text's words and its end."""
    return _line_keys(line(text))


def _line_keys(line: bytes) -> np.ndarray:
    data = np.frombuffer(line, dtype=np.uint8)
    return (contexts(data) << np.uint64(8) | data).astype(np.int64)


def _packed(numbers: np.ndarray) -> bytes:
    return zlib.compress(numbers.astype(np.int64).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.int64)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted numbers as their differences, which compress well."""
    return _packed(np.diff(keys, prepend=0))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data))


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """Part of the tree that holds the context of each key, by its nearest ``SHARED`` bytes."""
    shared = (keys >> 8 & (1 << 6 * SHARED) - 1).astype(np.uint64)
    return ((shared * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def _merged(keys: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with the sums of their counts."""
    found, row = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(row, np.concatenate(n), len(found)).astype(np.int64)


def _chunks(frames: Iterable[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    """Each chunk with its rows, which follow one another."""
    waiting, held = None, []
    for frame in frames:
        for chunk, rows in frame.groupby("chunk", sort=False):
            if chunk != waiting and held:
                yield waiting, pd.concat(held)
                held = []
            waiting = chunk
            held.append(rows)
    if held:
        yield waiting, pd.concat(held)


def _by_part(part: np.ndarray) -> list[np.ndarray]:
    """Places of the equal numbers in ``part``, in order."""
    order = np.argsort(part, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(part[order])) + 1)


def _tokens(data: bytes) -> pa.Array:
    """Tokens that each end in a space, which stays with them."""
    offsets = np.append(0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _line_tokens(lines: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words and ends of all lines in a row, and their number in each line."""
    spaced = [(line[:-1] + b" " if len(line) > 1 else b"") + END + b" " for line in lines]
    return _tokens(b"".join(spaced)).dictionary_encode(), np.array([x.count(b" ") for x in spaced])


def word_counts(texts: DataFrame, size: int) -> DataFrame:
    """How often training texts have the different tokens of each chunk, as lists: ``(chunk, keys, found)``.

    ``total`` and ``different`` sum to the number of training tokens and of different ones.
    """
    parts = min(size // WORD_PART + 1, MOST_PARTS)

    def count(frames):
        for chunk, rows in _chunks(frames):
            tokens, sizes = _line_tokens([line(text) for text in rows["text"]])
            names = tokens.dictionary.to_pylist()
            n = np.bincount(tokens.indices.to_numpy(), np.repeat(rows["training"].to_numpy(bool), sizes), len(names))
            part = np.fromiter(map(zlib.crc32, names), np.int64, len(names)) % parts
            yield pd.DataFrame([(chunk, part[at[0]], zlib.compress(b"".join([names[i] for i in at]), 1), _packed(n[at])) for at in _by_part(part)],
                               columns=["chunk", "part", "keys", "n"])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        lists = [zlib.decompress(keys) for keys in rows["keys"]]
        tokens = _tokens(b"".join(lists)).dictionary_encode()
        row = tokens.indices.to_numpy()
        n = np.bincount(row, np.concatenate([_unpacked(x) for x in rows["n"]]), len(tokens.dictionary)).astype(np.int64)
        found = np.split(n[row], np.cumsum([x.count(b" ") for x in lists])[:-1])
        first = np.arange(len(rows)) == 0
        return pd.DataFrame({"chunk": rows["chunk"], "keys": rows["keys"], "found": [_packed(x) for x in found],
                             "total": first * n.sum(), "different": first * np.count_nonzero(n)})

    lists = texts.select("chunk", "text", "training").mapInPandas(count, "chunk long, part long, keys binary, n binary")
    return lists.groupBy("part").applyInPandas(add_up, "chunk long, keys binary, found binary, total long, different long")


def context_logs(texts: DataFrame, size: int) -> DataFrame:
    """Log10 probability of the different bytes and contexts of each chunk, as lists: ``(chunk, keys, found)``."""
    parts = min(size // PART + 1, MOST_PARTS)

    def count(frames):
        """Contexts with a next byte of each chunk by part, and how often training texts have them."""
        for chunk, rows in _chunks(frames):
            keys = [byte_keys(text) for text in rows["text"]]
            learned = np.repeat(rows["training"].to_numpy(bool), [len(k) for k in keys])
            # The lowest bit tells training texts, so that one sort does for both.
            both = np.sort(np.concatenate(keys) << 1 | learned)
            starts = np.flatnonzero(np.concatenate([[True], both[1:] >> 1 != both[:-1] >> 1]))
            keys, n = both[starts] >> 1, np.add.reduceat(both & 1, starts)
            part = _part(keys, parts)
            yield pd.DataFrame([(chunk, part[at[0]], _packed_keys(keys[at]), _packed(n[at])) for at in _by_part(part)],
                               columns=["chunk", "part", "keys", "n"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        keys, n = [_unpacked_keys(k) for k in rows["keys"]], [_unpacked(x) for x in rows["n"]]
        keys, n = _merged([k[m > 0] for k, m in zip(keys, n, strict=True)], [m[m > 0] for m in n])
        return pd.DataFrame({"part": rows["part"].iloc[:1], "keys": [_packed_keys(keys)], "n": [_packed(n)]})

    def subtree(rows: pd.DataFrame):
        return weigh(*leaves(_unpacked_keys(rows["keys"].iloc[0]), _unpacked(rows["n"].iloc[0])), None, DEPTH, SHARED)

    def sums(frames):
        for frame in frames:
            for i in range(len(frame)):
                node, zeros, ones, split = subtree(frame.iloc[i : i + 1])[1]
                yield pd.DataFrame({"node": node & _within(SHARED - 1), "zeros": zeros, "ones": ones, "split": split}).groupby("node", as_index=False).sum()

    packed = "part long, keys binary, n binary"
    keys = stored(texts.select("chunk", "text", "training").mapInPandas(count, f"chunk long, {packed}"), "chunk_bytes")
    # A part that all chunks have is merged, and later looked up, for some chunks at a time.
    groups = (keys.select("chunk").distinct().count() // TOGETHER) + 1
    keys = keys.withColumn("group", F.pmod(F.xxhash64("chunk"), F.lit(groups)).cast("int"))
    tree = keys.groupBy("part", "group").applyInPandas(merge, packed)
    tree = stored(tree.groupBy("part").applyInPandas(merge, packed) if groups > 1 else tree, "tree")
    found = (
        tree.mapInPandas(sums, "node long, zeros double, ones double, split double")
        .groupBy("node").agg(F.sum("zeros"), F.sum("ones"), F.sum("split")).orderBy("node").toArrow()
    )
    top = weigh(*(found.column(i).to_numpy() for i in range(4)), SHARED - 1, 0)[0]
    sent = texts.sparkSession.sparkContext.broadcast(top)

    def look_up(nodes: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(wanted):
            return pd.DataFrame({"chunk": [], "keys": [], "found": []})
        levels = sent.value + subtree(nodes)[0]
        lists = [_unpacked_keys(k) for k in wanted["keys"]]
        different, row = np.unique(np.concatenate(lists), return_inverse=True)
        logs = np.split(log_chances(different, levels).astype(np.float32)[row], np.cumsum([len(k) for k in lists])[:-1])
        return pd.DataFrame({"chunk": wanted["chunk"], "keys": wanted["keys"], "found": [x.tobytes() for x in logs]})

    spread = tree.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    return (
        spread.groupBy("part", "group").cogroup(keys.select("part", "group", "chunk", "keys").groupBy("part", "group"))
        .applyInPandas(look_up, "chunk long, keys binary, found binary")
    )


def _pack_lines(frames):
    """One row for all texts of a chunk."""
    for chunk, rows in _chunks(frames):
        yield pd.DataFrame({"chunk": [chunk], "ids": [_packed(rows["id"].to_numpy())], "lines": [zlib.compress(b"".join(map(line, rows["text"])), 1)]})


def _score_lines(chunk: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Scores of a chunk's texts from the counts of its words and the probabilities of its contexts."""
    counts, contexts = known[known["of_words"]], known[~known["of_words"]]
    names, n = _tokens(b"".join(map(zlib.decompress, counts["keys"]))), np.concatenate([_unpacked(x) for x in counts["found"]])
    key = np.concatenate([_unpacked_keys(k) for k in contexts["keys"]])
    log = np.concatenate([np.frombuffer(x, np.float32) for x in contexts["found"]])
    order = np.argsort(key, kind="stable")
    key, log, out = key[order], log[order], []
    for ids, data in zip(chunk["ids"], chunk["lines"], strict=True):
        lines = zlib.decompress(data).splitlines(keepends=True)
        tokens, sizes = _line_tokens(lines)
        row, starts = tokens.indices.to_numpy(), np.cumsum(sizes) - sizes
        met = n[pc.index_in(tokens.dictionary, value_set=names).to_numpy()]
        out.append(pd.DataFrame({
            "id": _unpacked(ids), "n_tokens": sizes, "n_known": np.add.reduceat((met > 0).astype(np.int64)[row], starts),
            "logs": np.add.reduceat(np.log10(met + 0.5)[row], starts),
            "score": [log[np.searchsorted(key, _line_keys(x))].sum(dtype=np.float64) for x in lines],
        }))
    return pd.concat(out)


@F.pandas_udf(LongType())
def _chunk(sizes: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Number of the chunk of each text within its partition, from the sizes of the texts."""
    total = 0
    for size in sizes:
        until = total + size.cumsum()
        yield until // CHUNK
        total = int(until.iloc[-1]) if len(until) else total


def scored(documents: DataFrame, training: str = "training") -> DataFrame:
    """Scores of all rows by models of the rows whose boolean column ``training`` is true.

    Adds ``n_tokens`` (words and the end), ``n_known`` (those met in training),
    ``train_tokens``, ``base_score`` (word frequencies, half a count added to each
    different word and to one unknown) and ``score`` (the context tree) to the columns
    other than ``text``. Both scores are log10 probabilities of the words in lower case
    joined by single spaces. Null texts count as empty; columns with these names are
    replaced.
    """
    others = [c for c in documents.columns if c not in ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    texts = stored(
        documents.select(F.struct(*others).alias("row"), "text", F.coalesce(F.col(training), F.lit(False)).alias("training"),
                         F.monotonically_increasing_id().alias("id"), (F.shiftleft(F.spark_partition_id().cast("long"), 32) + _chunk(size)).alias("chunk")),
        "texts", compression="zstd")
    bytes_of_text = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = stored(word_counts(texts, bytes_of_text), "word_counts")
    total, different = counts.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("different"), F.lit(0))).first()
    known = counts.select("chunk", "keys", "found", F.lit(True).alias("of_words")).union(
        context_logs(texts, bytes_of_text).withColumn("of_words", F.lit(False)))
    scores = (
        texts.select("chunk", "id", "text").mapInPandas(_pack_lines, "chunk long, ids binary, lines binary").groupBy("chunk")
        .cogroup(known.groupBy("chunk")).applyInPandas(_score_lines, "id long, n_tokens long, n_known long, logs double, score double")
    )
    scale = float(np.log10(total + 0.5 * (different + 1)))
    return texts.select("id", "row").join(scores, "id").select(
        "row.*", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * scale).alias("base_score"), "score")
