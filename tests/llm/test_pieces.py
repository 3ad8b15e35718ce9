"""Token ids and counts against the SentencePiece library."""

import os
import random

import pytest
import sentencepiece

from starlayout.llm.pieces import count_tokens, cuts, decode_ids, encode_texts, load, read_model

ODD = [None, "", " ", "   ", "a", " a", "a ", "a  b", "  a  b  ", "one two\nthree\t four", "<s> </s> <unk> <0x0A>",
       "▁x ▁", "naïve café 東京 🦜🦜", "\x00 　 ﬁ", "x" * 3000, "word " * 50,
       "▁▂▃ ▁ ▁ x", " ▁ ▁ x", "▁▂▃ " * 30]


@pytest.fixture(scope="module")
def proto():
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def unbroken(rng, n):
    """Made-up text without spaces, in which pieces depend on their neighbours."""
    return "".join(rng.choice(["the", "er", "in", "A", "tion", "s", "0", "é", "\n", "ou"]) for _ in range(n))


def test_ids_counts_and_decoding_equal_the_library(spark, proto):
    library = sentencepiece.SentencePieceProcessor(model_proto=proto)
    rng = random.Random(4)
    texts = [*ODD, unbroken(rng, 200), f"{unbroken(rng, 90)} and {unbroken(rng, 60)}  ", "a b " * 80, ODD[10]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # Small limits send most texts through chunks, cut inside words where they must be.
    found = encode_texts(docs, proto, giant=60, chunk=50).select(
        "doc_id", "token_ids", decode_ids(proto).alias("decoded"), count_tokens(proto).alias("n")
    )
    rows = found.orderBy("doc_id").collect()
    ids = [library.encode(text or "") for text in texts]
    assert [row.token_ids for row in rows] == ids
    assert [row.n for row in rows] == list(map(len, ids))
    assert [row.decoded for row in rows] == [library.decode(one) for one in ids]


def test_cuts_prefer_spaces():
    assert cuts("aaa bbb cccccccccc", 8) == [(0, False), (7, False), (15, True), (18, False)]


def test_stretches_have_the_ids_of_the_text(proto):
    pieces = load(proto)
    library = sentencepiece.SentencePieceProcessor(model_proto=proto)
    for text in map(pieces.spaced, filter(None, ODD)):
        for most in (1, 4, 11):
            stretches = pieces.split(text, most)
            assert " ".join(stretches) == text
            assert sum(library.encode(stretches), []) == library.encode(text)


def test_decoding_keeps_nulls_and_mends_broken_bytes(spark, proto):
    library = sentencepiece.SentencePieceProcessor(model_proto=proto)
    half = library.encode("🦜")[:-1]  # made up: a character cut in two
    lists = [None, [], half, library.encode("a b"), None]
    rows = spark.createDataFrame([(i, ids) for i, ids in enumerate(lists)], "i int, token_ids array<int>").coalesce(1)
    found = [row[0] for row in rows.orderBy("i").select(decode_ids(proto)).collect()]
    assert found[:2] + found[3:] == [None, "", "a b", None]
    assert found[2].strip("\ufffd") == ""


def test_no_documents(spark, proto):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), proto).count() == 0
