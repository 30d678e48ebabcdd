"""Byte-level BPE through a sentencepiece model made from a rank file.

A rank file lists the vocabulary's byte strings in the order of their merges.
:func:`piece_model` writes them as a sentencepiece BPE model: every byte
becomes the letter that stands for it in byte-level vocabularies, and a piece's
score is its negative rank, so the merge of the lowest rank is the best one.
The model's normalisation is the identity, and it adds no white space.

A text is cut by the split pattern into pre-tokens, each of which is encoded on its own.
Decoding maps the ids back to their pieces' bytes.

Defined results: a null text encodes to no tokens and decodes to no bytes;
there are no special tokens, so their names are ordinary text; ids outside the
vocabulary decode to nothing.  Other columns pass through; a column that has
the name of an output is replaced.
"""

from __future__ import annotations

import base64
import os
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.llm.bpe import PIECES, byte_letters
from nightload.sources.tables import read_table

#: Pre-tokens remembered by one Python worker, at most, and their longest length.
REMEMBERED, SHORT = 250_000, 50
#: A byte that no UTF-8 text holds; it stands between pre-tokens encoded together.
SEPARATOR = b"\xff"


def varint(n: int) -> bytes:
    """A number in groups of seven bits, the lowest first."""
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def message(field: int, content: bytes) -> bytes:
    """A string or an inner message as a field of a protocol buffer."""
    return varint(field << 3 | 2) + varint(len(content)) + content


def number(field: int, value: int) -> bytes:
    """An integer, a flag or an enumeration's value as a field of a protocol buffer."""
    return varint(field << 3) + varint(value)


def read_ranks(content: bytes) -> list[bytes]:
    """The byte strings of a rank file, by rank; ranks must be 0, 1, 2, ..."""
    ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, content.splitlines())}
    return [ranked[i] for i in range(len(ranked))]


def piece_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model of byte strings listed by rank; ids are ranks.

    The unknown piece, which every model must have, comes last and is never
    used, as each byte is a piece.
    """
    letters = {b: c for c, b in byte_letters().items()}
    normal, unknown, bpe = 1, 2, 2
    pieces = [(("".join(letters[b] for b in token)), -rank, normal) for rank, token in enumerate(tokens)]
    out = [
        message(1, message(1, piece.encode()) + varint(2 << 3 | 5) + struct.pack("<f", score) + number(3, kind))
        for piece, score, kind in [*pieces, ("<unk>", 0, unknown)]
    ]
    trainer = number(3, bpe) + number(40, len(tokens))
    # no space before a text, none removed, none replaced
    identity = message(1, b"identity") + number(3, 0) + number(4, 0) + number(5, 0)
    return b"".join([*out, message(2, trainer), message(3, identity)])


class PieceCodec:
    """Encoder and decoder of one rank file."""

    def __init__(self, ranks: bytes, pattern: regex.Pattern = PIECES):
        #: Packed ids of pre-tokens met before.
        self.known: dict[str, bytes] = {}
        self.tokens = read_ranks(ranks)
        self.split = pattern.findall
        self.model = sentencepiece.SentencePieceProcessor(model_proto=piece_model(self.tokens))
        self.letters = {b: c for c, b in byte_letters().items()} | {SEPARATOR[0]: "\n"}

    def encode(self, text: str | None) -> bytes:
        """The packed ids of a text, four bytes each."""
        words, known = self.split(text or ""), self.known
        new = [*{*words}.difference(known)]
        if new:
            # one call for all: no merge joins them across a letter that the model doesn't know
            shown = SEPARATOR.join(map(str.encode, new)).decode("latin-1").translate(self.letters)
            ids = np.array(self.model.encode(shown), "<i4")
            ends = 4 * np.append(np.flatnonzero(ids == len(self.tokens)), len(ids))
            packed = ids.tobytes()
            known.update(zip(new, map(packed.__getitem__, map(slice, [0, *(ends[:-1] + 4).tolist()], ends.tolist())), strict=True))
        packed = b"".join(map(known.__getitem__, words))
        if len(known) > REMEMBERED:
            known.clear()
        for word in new:
            if len(word) > SHORT:
                known.pop(word, None)
        return packed

    def decode(self, ids: np.ndarray) -> bytes:
        known = ids[(ids >= 0) & (ids < len(self.tokens))]
        return b"".join(map(self.tokens.__getitem__, known.tolist()))


@lru_cache(maxsize=1)
def piece_codec(ranks: bytes) -> PieceCodec:
    """The codec of a rank file, built once in each Python process."""
    return PieceCodec(ranks)


def id_lists(packed: list[bytes]) -> pa.Array:
    """Packed ids as lists of integers."""
    offsets = np.cumsum([0, *(len(p) // 4 for p in packed)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))


def _coder(df: DataFrame, ranks: bytes, column: Column, kind: str) -> Column:
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        own = piece_codec(shared.value)
        return id_lists([own.encode(t.as_py()) for t in texts])

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        own = piece_codec(shared.value)
        return pa.array([own.decode(np.array(ids.as_py() or [], int)) for ids in lists], pa.binary())

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        own = piece_codec(shared.value)
        packed = [own.encode(t.as_py()) for t in texts]
        back = pa.array([own.decode(np.frombuffer(p, "<i4")) for p in packed], pa.binary())
        return pa.StructArray.from_arrays([id_lists(packed), back], ["token_ids", "decoded"])

    return {"encode": encoded, "decode": decoded, "both": both}[kind](column)


def encode(df: DataFrame, ranks: bytes, text: str = "text", output: str = "token_ids") -> DataFrame:
    """Add the token ids of a text column; ``ranks`` is the content of a rank file (under 1 MB)."""
    return df.withColumn(output, _coder(df, ranks, F.col(text), "encode"))


def decode(df: DataFrame, ranks: bytes, token_ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the bytes that a column of token ids stands for."""
    return df.withColumn(output, _coder(df, ranks, F.col(token_ids), "decode"))


def encode_and_decode(df: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Add ``coded``: the ``token_ids`` of a text column and the bytes ``decoded`` from them.

    Both come from one Python worker, which holds the vocabulary once.
    """
    return df.withColumn("coded", _coder(df, ranks, F.col(text), "both"))


def read_rank_file(path: str | None = None) -> bytes:
    """The content of a rank file beside the application.

    By default, ``byte_bpe_50k.tiktoken`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def piece_encoded_documents(spark: SparkSession, base_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return encode_and_decode(documents, read_rank_file(rank_file)).select(
        "doc_id",
        F.size("coded.token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("coded.token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
