"""Encoding through the sentencepiece model, against the library that defines rank files."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from nightload.llm import bpe, piece_bpe


@pytest.fixture(scope="module")
def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=bpe.PIECES.pattern, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_on_every_document(spark, odd_dir, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect() if r.doc_id is not None}
    found = {r.doc_id: r for r in piece_bpe.piece_encoded_documents(spark, odd_dir).collect()}
    assert texts.keys() <= found.keys()
    for doc_id, text in texts.items():
        ids = library.encode_ordinary(text)
        row = found[doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_strange_texts_round_trip(spark, library):
    made = random.Random(3)
    texts = [None, "", " ", "\n\n  x", "<|endoftext|>", "▁ Ġ", "\x00\x1c\x85", "a" * 50_000, "漢字é\U0001f600" * 50]
    texts += ["".join(made.choice("abeinorst '.\n\t1é漢 ") for _ in range(90)) for _ in range(300)]
    rows = spark.createDataFrame([(t, "other") for t in texts], "text string, coded string")
    ranks = piece_bpe.read_rank_file()
    for row in piece_bpe.decode(piece_bpe.encode(rows, ranks), ranks).collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode() and row.coded == "other"
    assert piece_bpe.encode_and_decode(rows.limit(0), ranks).count() == 0
    unknown = spark.createDataFrame([([-1, 0, 10**6],), (None,)], "token_ids array<int>")
    assert [bytes(r.decoded) for r in piece_bpe.decode(unknown, ranks).collect()] == [b"!", b""]


def test_every_token_encodes_as_the_library_does(library):
    codec = piece_bpe.PieceCodec(piece_bpe.read_rank_file())
    whole = [t.decode() for t in codec.tokens if len(bpe.PIECES.findall(t.decode("utf-8", "ignore"))) == 1 and t.decode("utf-8", "ignore").encode() == t]
    assert len(whole) > 40_000
    assert [bytes(codec.encode(t)) for t in whole] == [b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary(t)) for t in whole]
