"""Token ids of a corpus in compressed files, in document order.

The ids of all documents share one frequency table. Documents are packed, whole, into
blocks of about a million ids, and each block is compressed on its own by a range
asymmetric numeral system: many interleaved coder states take the ids in turn, so that a
step handles one id of each state at once. Every few hundred steps a checkpoint keeps the
states and the place in the stream, from which decoding can start, and every block has a
checksum. Any number of tasks can therefore read blocks, or parts of them, side by side.

A folder holds two Parquet tables. ``frequencies`` has the table; ``blocks`` has one row per
block: the ``part`` of the corpus it lies in, the ids of that part before it, its documents
with their lengths, the checkpoints, the compressed words and the checksum.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from larder.llm.storage import stored

#: Ids of a block, give or take its last document; most coder states; steps between checkpoints.
BLOCK, LANES, CHECKPOINT = 1 << 20, 1024, 256
#: Frequencies sum to two to this power; states stay at or above two to the 32nd.
SCALE, LOWEST = 20, 1 << 32
#: Runs whose ids one Python process remembers before it starts anew, runs encoded in one call, and characters of texts taken together.
REMEMBERED, AT_ONCE, CHARACTERS = 1_000_000, 10_000, 2_000_000
SPACE, LETTER, DIGIT, MARK, ODD = range(5)

BLOCK_COLUMNS = ("part int, position long, n_tokens long, documents array<struct<doc_id {id}, n_tokens long>>, "
                 "checkpoints array<struct<word long, states binary>>, words binary, crc32 long")


def _kinds() -> np.ndarray:
    """Kind of each byte of UTF-8 text. Of letters beyond ASCII, only those of Latin-1 aren't odd."""
    out = np.full(256, ODD, np.uint8)
    out[33:127] = MARK
    out[[9, 10, 11, 12, 13, 32]], out[48:58], out[65:91], out[97:123] = SPACE, DIGIT, LETTER, LETTER
    # The byte 0xC3 starts a Latin-1 letter, unless a multiplication or division sign follows.
    out[0xC3], out[0x80:0xC0] = LETTER, LETTER
    # Apostrophes start contractions, which are cut in another way.
    out[[0x97, 0xB7, ord("'")]] = ODD
    return out


KINDS = _kinds()


class WordTokenizer:
    """Ids of texts by a tokenizer that drops white space.

    Such a tokenizer never joins letters across a space, so a text's ids are those of its
    words in a row. Most words are made of runs of letters, single digits and runs of marks,
    which the tokenizer takes one by one. Far fewer runs than words differ, so each run is
    encoded once, many in one call: the last id of each stands for a token that ends in the
    tokenizer's word end, which shows where its ids stop. Words with odd bytes stay whole.
    """

    def __init__(self, description: str):
        self.known: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(description)
        # In a text, the name of a special token is ordinary text.
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_end[[i for token, i in vocabulary.items() if token.endswith(self.tokenizer.model.end_of_word_suffix or "\n")]] = True
        if self._ids(["a b\n\tc"]) != [b"".join(self._ids(["a", "b", "c"]))]:
            raise ValueError("the tokenizer keeps white space, so texts can't be encoded word by word")
        runs = ["the", ".", "the", ",;", "1", "2", "the", "3", "!", "thé"]
        self.cuts = self._ids(["".join(runs)]) == [b"".join(self._ids(runs))]
        self.same_case = self._ids(["THE"]) == self._ids(["the"])

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text; none for null or empty. Few texts are worked on at a time."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text or "")
            if size >= CHARACTERS:
                yield from self._encode(waiting)
                waiting, size = [], 0
        if waiting:
            yield from self._encode(waiting)

    def _encode(self, texts: list[str | None]) -> list[np.ndarray]:
        data = [(text or "").encode() + b"\n" for text in texts]
        ends, data = np.cumsum([len(text) for text in data]), b"".join(data)
        starts = self._starts(KINDS[np.frombuffer(data, np.uint8)])
        offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        runs = pa.Array.from_buffers(pa.string(), len(starts), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
        ids = self._known_ids(runs.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.array([len(x) // 4 for x in ids])
        row = runs.indices.to_numpy()
        until = np.cumsum(sizes[row])
        # The place of every id among those of the different runs.
        place = np.repeat((np.cumsum(sizes) - sizes)[row] - until + sizes[row], sizes[row]) + np.arange(until[-1])
        return np.split(np.frombuffer(b"".join(ids), "<u4")[place], until[np.searchsorted(starts, ends[:-1]) - 1])

    def _starts(self, kind: np.ndarray) -> np.ndarray:
        """Where runs, odd words and white space start."""
        space = kind == SPACE
        words = np.append(0, np.flatnonzero(space[1:] != space[:-1]) + 1)
        whole = np.logical_or.reduceat(kind == ODD, words) if self.cuts else np.ones(len(words), bool)
        starts = np.append(0, np.flatnonzero((kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)) + 1)
        word = np.searchsorted(words, starts, "right") - 1
        return starts[~whole[word] | (starts == words[word])]

    def _known_ids(self, runs: list[str]) -> list[bytes]:
        if self.same_case:
            runs = [run.lower() if run.isascii() else run for run in runs]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set(runs).difference(self.known))
        for at in range(0, len(new), AT_ONCE):
            self._learn(new[at : at + AT_ONCE])
        return list(map(self.known.__getitem__, runs))

    def _learn(self, runs: list[str]) -> None:
        letters = [run for run in runs if run.isalpha()] if self.cuts else []
        ids = self._ids([" ".join(letters)])[0]
        ends = ((np.flatnonzero(self.is_end[np.frombuffer(ids, "<u4")]) + 1) * 4).tolist()
        if len(ends) == len(letters):
            self.known.update((run, ids[a:b]) for run, a, b in zip(letters, [0, *ends], ends, strict=False))
        rest = [run for run in runs if run not in self.known]
        self.known.update(zip(rest, self._ids(rest), strict=True))


@lru_cache(maxsize=1)
def _word_tokenizer(description: str) -> WordTokenizer:
    """The tokenizer of this process. Later steps clear it, as the runs it knows take much memory."""
    return WordTokenizer(description)


class IdCoder:
    """Compression of ids by a table of frequencies, which are positive and sum to ``2 ** SCALE``."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray):
        self.frequency = np.zeros(int(ids.max(initial=0)) + 1, np.uint64)
        self.frequency[ids] = frequencies
        self.start = np.cumsum(self.frequency) - self.frequency
        self.id_of_slot = np.repeat(np.arange(len(self.frequency), dtype="<u4"), self.frequency.astype(np.int64))

    def encode(self, ids: np.ndarray) -> tuple[list[tuple[int, bytes]], bytes]:
        """Checkpoints (place in the stream and states), first to last, and the stream of 32-bit words."""
        lanes = max(1, min(LANES, len(ids) // CHECKPOINT))
        states, stream, written, checkpoints = np.full(lanes, LOWEST, np.uint64), [], 0, []
        for step in reversed(range(-(-len(ids) // lanes))):
            row = ids[step * lanes : (step + 1) * lanes]
            state, frequency = states[: len(row)], self.frequency[row]
            # A state that the next id would push past 64 bits gives its lower half away first.
            full = state > (frequency << np.uint64(64 - SCALE)) - np.uint64(1)
            stream.append(state[full].astype("<u4"))
            written += len(stream[-1])
            state = np.where(full, state >> np.uint64(32), state)
            whole, rest = np.divmod(state, frequency)
            states[: len(row)] = (whole << np.uint64(SCALE)) + rest + self.start[row]
            if step % CHECKPOINT == 0:
                checkpoints.append((written, states.astype("<u8").tobytes()))
        words = np.concatenate([np.empty(0, "<u4"), *reversed(stream)])
        return [(written - place, saved) for place, saved in reversed(checkpoints)], words.tobytes()

    def decode(self, checkpoints: list[tuple[int, bytes]], stream: bytes, count: int, first: int = 0) -> tuple[int, np.ndarray]:
        """Ids from the last checkpoint at or before id ``first`` up to ``count``, and the number of the first one."""
        if not count:
            return 0, np.empty(0, "<u4")
        lanes = len(checkpoints[0][1]) // 8
        skipped = first // (lanes * CHECKPOINT)
        place, saved = checkpoints[skipped]
        states, words = np.frombuffer(saved, "<u8").astype(np.uint64), np.frombuffer(stream, "<u4")
        begin = skipped * lanes * CHECKPOINT
        ids = np.empty(count - begin, "<u4")
        for at in range(0, len(ids), lanes):
            state = states[: len(ids) - at]
            slot = state & np.uint64((1 << SCALE) - 1)
            row = ids[at : at + lanes] = self.id_of_slot[slot]
            state = self.frequency[row] * (state >> np.uint64(SCALE)) + slot - self.start[row]
            short = np.flatnonzero(state < LOWEST)
            state[short] = state[short] << np.uint64(32) | words[place : place + len(short)]
            place += len(short)
            states[: len(state)] = state
        return begin, ids


def _tokens(text: Column, description: str, end_id: int) -> Column:
    """Ids of whole texts with ``end_id`` after them, as the bytes of 16-bit integers if these can hold all ids."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        # One per process, so that the runs of earlier tasks are known.
        tokenizer = _word_tokenizer(description)
        kind = _width(len(tokenizer.is_end))
        found = tokenizer.encode(text.as_py() for text in texts)
        return pa.array([np.append(ids, end_id).astype(kind).tobytes() for ids in found], pa.binary())

    return encode(text)


def _width(ids: int) -> str:
    return "<u2" if ids <= 1 << 16 else "<u4"


def _frequencies(tokens: DataFrame, kind: str) -> DataFrame:
    """How often each id occurs, scaled to a sum of ``2 ** SCALE`` with at least one for every id seen."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _word_tokenizer.cache_clear()
        found = np.zeros(0, np.int64)
        for batch in batches:
            for value in batch.column(0):
                more = np.bincount(np.frombuffer(value.as_buffer(), kind), minlength=len(found))
                more[: len(found)] += found
                found = more
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], ["id", "n"])

    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    everything = Window.partitionBy()
    share = F.floor(F.col("n") / F.sum("n").over(everything) * (F.lit(1 << SCALE) - F.count("*").over(everything))) + 1
    scaled = counts.select("id", share.cast("long").alias("share"))
    # The most frequent id takes what rounding leaves.
    left = F.lit(1 << SCALE) - F.sum("share").over(everything)
    place = F.row_number().over(Window.orderBy(F.desc("share"), "id"))
    return scaled.select("id", (F.col("share") + F.when(place == 1, left).otherwise(0)).alias("frequency"))


def _coder(frequencies: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The frequency table; it has at most one row per entry of the vocabulary."""
    rows = frequencies.collect()
    return np.array([r.id for r in rows], np.int64), np.array([r.frequency for r in rows], np.int64)


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Store the ids of all ``documents`` (``doc_id``, ``text``) under ``folder``, in ascending ``doc_id`` order.

    ``end_id`` follows every document; null and empty texts have nothing else. Null ids come
    first. Rows that share an id are all kept, side by side. Other columns are ignored. The
    folder must not hold token files yet. An empty table gives files without blocks.
    """
    with open(tokenizer_file, encoding="utf-8") as lines:
        description = lines.read()
    kind = _width(max(Tokenizer.from_str(description).get_vocab().values()) + 1)
    tokens = stored(documents.select("doc_id", _tokens(F.col("text"), description, end_id).alias("ids")), "document_ids")
    _frequencies(tokens, kind).write.parquet(f"{folder}/frequencies")
    table = _coder(documents.sparkSession.read.parquet(f"{folder}/frequencies"))
    id_type = documents.schema["doc_id"].dataType
    schema = T._parse_datatype_string(BLOCK_COLUMNS.format(id=id_type.simpleString()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _word_tokenizer.cache_clear()
        coder, part, position = IdCoder(*table), TaskContext.get().partitionId(), 0
        names, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(texts).astype("<u4")
            checkpoints, words = coder.encode(ids)
            row = {
                "part": part, "position": position, "n_tokens": size,
                "documents": [{"doc_id": name, "n_tokens": len(text)} for name, text in zip(names, texts, strict=True)],
                "checkpoints": [{"word": place, "states": states} for place, states in checkpoints],
                "words": words, "crc32": zlib.crc32(ids),
            }
            return pa.RecordBatch.from_pylist([row], arrow_schema)

        arrow_schema = None
        for batch in batches:
            if arrow_schema is None:
                arrow_schema = _arrow_blocks(batch.schema.field("doc_id").type)
            for name, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                names.append(name)
                texts.append(np.frombuffer(ids.as_buffer(), kind))
                size += len(texts[-1])
                if size >= BLOCK:
                    yield block()
                    position += size
                    names, texts, size = [], [], 0
        if texts:
            yield block()

    order = ["doc_id", F.xxhash64("ids")]
    tokens.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids").mapInArrow(pack, schema).write.parquet(f"{folder}/blocks")


def _arrow_blocks(id_type: pa.DataType) -> pa.Schema:
    document = pa.struct([("doc_id", id_type), ("n_tokens", pa.int64())])
    checkpoint = pa.struct([("word", pa.int64()), ("states", pa.binary())])
    return pa.schema([("part", pa.int32()), ("position", pa.int64()), ("n_tokens", pa.int64()), ("documents", pa.list_(document)),
                      ("checkpoints", pa.list_(checkpoint)), ("words", pa.binary()), ("crc32", pa.int64())])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the files under ``folder``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A block whose ids don't match its
    checksum fails the job.
    """
    table = _coder(spark.read.parquet(f"{folder}/frequencies"))
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row per part, of which a corpus has as many as one shuffle has partitions.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    placed = blocks.join(parts.select("part", before.alias("before")), "part").withColumn("start", F.col("before") + F.col("position"))
    id_type = blocks.schema["documents"].dataType.elementType["doc_id"].dataType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _word_tokenizer.cache_clear()
        coder = IdCoder(*table)
        for batch in batches:
            documents = batch.column("documents")
            for i in range(batch.num_rows):
                checkpoints = [(c["word"], c["states"]) for c in batch.column("checkpoints")[i].as_py()]
                count, start = batch.column("n_tokens")[i].as_py(), batch.column("start")[i].as_py()
                _, ids = coder.decode(checkpoints, batch.column("words")[i].as_py(), count)
                if zlib.crc32(ids) != batch.column("crc32")[i].as_py():
                    raise ValueError(f"the block at id {start} is damaged")
                names, sizes = documents[i].values.flatten()
                ends = np.cumsum(sizes.to_numpy())
                starts = ends - sizes.to_numpy()
                texts = pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([names, pa.array(start + starts), sizes, texts], ["doc_id", "start", "n_tokens", "ids"])

    columns = placed.select("start", "n_tokens", "documents", "checkpoints", "words", "crc32")
    return columns.mapInArrow(unpack, f"doc_id {id_type}, start long, n_tokens long, ids binary")


def word_tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
