"""Byte-pair encoding and decoding of whole texts.

A piece of text (a word with its leading space, a number, ...) is encoded by
backtracking: an Aho-Corasick automaton finds the longest vocabulary entry at
every position, and a greedy walk takes it if it is *compatible* with the
token before it, that is, if merging by rank would not join across the cut.
Otherwise it tries the next shorter entry, and gives up the previous token
when none is left.  Positions found to be dead ends are never tried again, so
the time is linear in the length.  The result equals merging by rank.

Decoding gathers bytes from one array through a table of offsets.

Token ids are kept packed, four little-endian bytes each, in a binary column.

Defined results: a null text encodes to no tokens and decodes to the empty
text; added tokens (such as an end marker) written in a text become their own
ids.  Other columns pass through; a column that has the name of the output is
replaced.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.sources.tables import read_table

#: How byte-level tokenizers cut a text into pieces before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Encoded pieces and judged pairs remembered by one Python worker, at most.
REMEMBERED = 250_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in byte-level vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec(dict):
    """Encoder and decoder of one vocabulary; as a dict, piece -> packed ids."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = byte_letters()
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        #: Tokens by rank: the 256 bytes, then the merges in their order.
        rank = {letter: i for i, letter in enumerate(letters)}
        self.parts: list[tuple[int, int]] = [(i, i) for i in range(256)]
        self.joined: dict[tuple[int, int], int] = {}
        for merge in merges:
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = (rank[left], rank[right])
            new = rank.setdefault(left + right, len(self.parts))
            self.joined[pair] = new
            if new == len(self.parts):
                self.parts.append(pair)
        raw = {r: bytes(letters[c] for c in s) for s, r in rank.items()}
        self.size = [len(raw[r]) for r in range(len(raw))]
        self.ids = np.zeros(len(raw), "<u4")
        for s, r in rank.items():
            self.ids[r] = vocab[s]
        self.search = ahocorasick.Automaton()
        by_text = {b.decode("latin-1"): r for r, b in raw.items()}
        self.reach = max(map(len, by_text))
        #: The longest vocabulary entry that begins each state of the automaton.
        self.entry: dict[str, int] = {"": -1}
        for s in sorted(by_text):
            self.search.add_word(s, by_text[s])
            for n in range(1, len(s) + 1):
                if s[:n] not in self.entry:
                    self.entry[s[:n]] = by_text.get(s[:n], self.entry[s[: n - 1]])
        self.search.make_automaton()
        #: The longest vocabulary entry that is a proper prefix of each token, or -1.
        self.shorter = [-1] * len(raw)
        for s, r in by_text.items():
            self.shorter[r] = self.entry[s[:-1]]
        self.compatible: dict[tuple[int, int], bool] = {}

        pieces = {vocab[s]: raw[r] for s, r in rank.items()} | {i: s.encode() for s, i in self.added.items()}
        texts = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
        self.letters = np.frombuffer(b"".join(texts), np.uint8)
        self.split_added = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None

    def fits(self, left: int, right: int) -> bool:
        """Whether merging by rank leaves a cut between these two tokens.

        The merges that made both tokens are undone from the latest to the
        earliest; at each step the two tokens at the cut must not have a
        merge that would have come first.
        """
        key = (left, right)
        known = self.compatible.get(key)
        if known is not None:
            return known
        if len(self.compatible) >= REMEMBERED:
            self.compatible.clear()
        limit, good = len(self.parts) + 1, True
        while True:
            if self.joined.get((left, right), limit) < limit:
                good = False
                break
            if left > right:
                limit, inner = left, self.parts[left][1]
                if left < 256:
                    break
                left = inner
            else:
                # of two merges of one rank, the one on the left comes first
                limit, inner = right + 1, self.parts[right][0]
                if right < 256:
                    if left < 256:
                        break
                    limit, left = left, self.parts[left][1]
                else:
                    right = inner
        self.compatible[key] = good
        return good

    def ranks(self, piece: bytes) -> list[int]:
        """The tokens of one piece."""
        letters, n = piece.decode("latin-1"), len(piece)
        size, shorter, reach, prefix, entry = self.size, self.shorter, self.reach, self.search.longest_prefix, self.entry
        closed: set[int] = set()
        taken: list[int] = []
        at, last, token = 0, -1, -1
        while at < n:
            if token < 0:
                ahead = letters[at : at + reach]
                token = entry[ahead[: prefix(ahead)]]
            while token >= 0 and (at + size[token] in closed or (last >= 0 and not self.fits(last, token))):
                token = shorter[token]
            if token >= 0:
                taken.append(token)
                at += size[token]
                last, token = token, -1
            else:
                # a dead end: give up the token before it and go on with a shorter one
                closed.add(at)
                token = taken.pop()
                at -= size[token]
                last = taken[-1] if taken else -1
        return taken

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        packed = self.ids[self.ranks(piece.encode())].tobytes()
        if len(piece) < 100:
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The packed ids of a text."""
        if not self.split_added or not self.split_added.search(text):
            return b"".join(map(self.__getitem__, PIECES.findall(text)))
        out, at = [], 0
        for found in self.split_added.finditer(text):
            out += map(self.__getitem__, PIECES.findall(text[at : found.start()]))
            out.append(self.added[found[0]].to_bytes(4, "little"))
            at = found.end()
        return b"".join([*out, *map(self.__getitem__, PIECES.findall(text[at:]))])

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed, "<u4")
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        before = np.cumsum(sizes) - sizes
        where = np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))
        return self.letters[where].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> Codec:
    """The codec of a vocabulary, built once in each Python process."""
    return Codec(tokenizer_json)


def encode(df: DataFrame, tokenizer_json: str, text: str = "text", output: str = "token_ids") -> DataFrame:
    """Add the packed token ids of a text column.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file (a
    few MB, whatever the data's size).
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(vocabulary.value)
        for batch in batches:
            yield pa.array([own.encode(t.as_py() or "") for t in batch], pa.binary())

    return df.withColumn(output, packed(F.col(text)))


def decode(df: DataFrame, tokenizer_json: str, token_ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the text of a column of packed token ids."""
    vocabulary = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(vocabulary.value)
        for batch in batches:
            yield pa.array([own.decode(t.as_py() or b"") for t in batch], pa.string())

    return df.withColumn(output, text(F.col(token_ids)))


def encode_and_decode(df: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """Add ``coded``: the packed ``token_ids`` of a text column and the text ``decoded`` from them.

    Both come from one Python worker, which holds the vocabulary once.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("token_ids binary, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(vocabulary.value)
        for batch in batches:
            packed = [own.encode(t.as_py() or "") for t in batch]
            columns = pa.array(packed, pa.binary()), pa.array([own.decode(p) for p in packed], pa.string())
            yield pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    return df.withColumn("coded", both(F.col(text)))


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file beside the application.

    By default, ``byte_bpe_50k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    vocabulary = read_tokenizer(tokenizer)
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return encode_and_decode(documents, vocabulary).select(
        "doc_id",
        (F.octet_length("coded.token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
