"""Byte-level BPE encoding and decoding with a public rank file.

A text is split by the tokenizer's pattern and each piece is encoded on its own. An
Aho-Corasick automaton over the vocabulary, with bytes written as Latin-1
characters, finds every token in a piece. The encoder takes the longest token at
each place and steps back where a token can't follow the one before it. Two tokens
can follow each other exactly if merging their joined bytes by rank gives the two
again; the answers are remembered. A sequence whose neighbours all pass this test is
the one that merging the whole piece gives.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern of the rank files; white space is Unicode's White_Space property.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A space at which a text can't be cut: one before white space or the end.
LOOSE_SPACE = re.compile(r" (?![^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000])")
#: Words, pieces and token pairs whose answers one Python process remembers at most.
REMEMBERED, REMEMBERED_PIECES, REMEMBERED_PAIRS = 300_000, 700_000, 700_000


class BytePairEncoder(dict):
    """Encoder of one rank file.

    The pattern always splits before a space that a character other than white space
    follows. So a text whose spaces are all of that kind is cut there, and the ids of
    each word with its space are remembered. This dictionary holds them, as the bytes
    of 32-bit integers.
    """

    def __init__(self, rank_lines: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.lengths = [len(t) for t in self.tokens]
        #: For each token the longest other token that it begins with, or -1.
        self.shorter = [next((self.ranks[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ranks), -1) for t in self.tokens]
        self.pieces: dict[str, bytes] = {}
        self.follows: dict[int, bool] = {}
        self.split = regex.compile(PATTERN).findall

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; none for null or empty."""
        if not text:
            return np.empty(0, np.int32)
        if LOOSE_SPACE.search(text):
            return np.frombuffer(self._encode_all(text), np.int32)
        first, *words = text.split(" ")
        return np.frombuffer(self._encode_all(first) + b"".join(map(self.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def __missing__(self, word: str) -> bytes:
        ids = self._encode_all(" " + word)
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def _encode_all(self, text: str) -> bytes:
        """Ids of a text by the pattern's pieces."""
        out = []
        # Latin letters after a space are one piece; that needs no pattern.
        plain = text[:1] == " " and text[1:].isalpha() and max(text) < "\u0250"
        for piece in (text,) if plain else self.split(text):
            ids = self.pieces.get(piece)
            if ids is None:
                ids = array("i", self._encode_piece(piece.encode("utf-8"))).tobytes()
                if len(self.pieces) < REMEMBERED_PIECES:
                    self.pieces[piece] = ids
            out.append(ids)
        return b"".join(out)

    def _encode_piece(self, piece: bytes) -> tuple[int, ...]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return (whole,)
        size, lengths, shorter, follows = len(piece), self.lengths, self.shorter, self.follows
        # Matches come by their ends, so the last one kept for a start is the longest there.
        longest = {end - lengths[rank]: rank for end, rank in self.automaton.iter(piece.decode("latin-1"))}
        ids: list[int] = []
        dead = bytearray(size + 1)
        place, token = 0, longest[-1]
        while place < size:
            while token >= 0:
                end = place + lengths[token]
                if not dead[end]:
                    if not ids:
                        break
                    pair = ids[-1] << 20 | token
                    fits = follows.get(pair)
                    if fits is None:
                        fits = self._merge(self.tokens[ids[-1]] + self.tokens[token]) == [ids[-1], token]
                        if len(follows) < REMEMBERED_PAIRS:
                            follows[pair] = fits
                    if fits:
                        break
                token = shorter[token]
            if token >= 0:
                ids.append(token)
                place, token = end, longest.get(end - 1, -1)
            else:
                # At most one valid sequence leads to a place, so a place that failed stays closed.
                dead[place] = 1
                token = ids.pop()
                place -= lengths[token]
        return tuple(ids)

    def _merge(self, piece: bytes) -> list[int]:
        """Merge neighbouring parts, lowest rank first and leftmost on ties, until none can merge."""
        rank, none = self.ranks.get, len(self.tokens)
        cuts = list(range(len(piece) + 1))
        pairs = [rank(piece[i : i + 2], none) for i in range(len(piece) - 1)]
        while pairs and (low := min(pairs)) < none:
            i = pairs.index(low)
            del cuts[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = rank(piece[cuts[i] : cuts[i + 2]], none)
            if i:
                pairs[i - 1] = rank(piece[cuts[i - 1] : cuts[i + 1]], none)
        return [self.ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:], strict=False)]


@lru_cache(maxsize=2)
def _encoder(rank_lines: bytes) -> BytePairEncoder:
    return BytePairEncoder(rank_lines)


class ByteBpe:
    """Encoding and decoding of columns by one rank file, read where this object is made.

    The file's content travels with the job, so executors need no access to its path.
    """

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.rank_lines = lines.read()

    def encode(self, text: Column) -> Column:
        """Array of token ids of whole texts; null and empty texts get an empty array."""
        lines = self.rank_lines

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            encoder = _encoder(lines)
            ids = [encoder.encode(value.as_py()) for value in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """Bytes of token id arrays; a null array gives no bytes."""
        lines = self.rank_lines

        @F.arrow_udf("binary")
        def decode(arrays: pa.Array) -> pa.Array:
            encoder = _encoder(lines)
            return pa.array([encoder.decode(value.values.to_numpy()) if value.is_valid else b"" for value in arrays], pa.binary())

        return decode(ids)


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> str:
    """Path of a rank file in ``folder``, which defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
