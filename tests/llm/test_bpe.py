"""Test BPE encoding and decoding, using the tokenizers library as the reference."""

import random
import re
import string
from hashlib import sha256
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import BPE

from shelflift.llm import bpe, queries
from shelflift.llm.merges import BpeModel
from shelflift.llm.tokenizing import PLAIN_LETTERS, load_tokenizer
from shelflift.session import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, read_table_rows
from tests.support import index_by_key, column

EDGE_CASE_FRAGMENTS = [
    *"aab's \n\t.,!<|1É́  \x1cΣ🧺日",
    "<|endoftext|>",
    "'ll",
    "  ",
    "ing",
]
TEXTS = st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec(request, tokenizer_dir):
    tokenizer = load_tokenizer(tokenizer_dir / request.param)
    return tokenizer, bpe.Encoder(tokenizer), bpe.Decoder(tokenizer)


@settings(deadline=None, derandomize=True, max_examples=200)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_encode_and_decode_match_reference(codec, texts):
    tokenizer, encoder, decoder = codec
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = encoder(pa.array(texts))
    assert encoded.to_pylist() == expected
    assert decoder(encoded) == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
    ]


@settings(deadline=None, derandomize=True)
@given(
    st.randoms(),
    st.lists(st.text("abc", min_size=1, max_size=14), min_size=20, max_size=20),
)
def test_encode_matches_reference_for_random_merges(rng, words):
    tokens, merges = ["a", "b"], []
    for _ in range(20):
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 8:
            tokens.append("".join(pair))
            merges.append(pair)
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    expected = [
        [token.id for token in BPE(vocabulary, merges).tokenize(word)] for word in words
    ]
    for piece_length in (64, 3, 1):
        with patch("shelflift.llm.merges._PIECE_CHARACTERS", piece_length):
            ids, counts = BpeModel(vocabulary, merges).encode(words)
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters, "acgt", "日本語の文", "!-=.", "a"], ids=len
)
def test_encode_matches_reference_for_long_words(codec, alphabet):
    tokenizer, encoder, _ = codec
    word = "".join(random.Random(1).choices(alphabet, k=30_001))
    texts = [word, f"b{word} and {word[:65]} {word[:129]}"]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder(pa.array(texts)).to_pylist() == expected


def test_encode_matches_reference_for_all_plain_letters(codec):
    tokenizer, encoder, _ = codec
    letters = re.findall(f"[{PLAIN_LETTERS}]", "".join(map(chr, range(0xD800))))
    shuffled_letters = random.Random(1).sample(letters, len(letters))
    text = " ".join(map(str.__add__, letters, shuffled_letters)) + " \n\nİΣ ΟΔΟΣ word\n"
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder(pa.array([text])).to_pylist() == [ids]


def test_encodes_added_token_inside_word():
    tokenizer = load_tokenizer()
    tokenizer.add_special_tokens(["MASK"])
    ids = tokenizer.encode("an unMASKed word", add_special_tokens=False).ids
    assert tokenizer.token_to_id("MASK") in ids
    assert bpe.Encoder(tokenizer)(pa.array(["an unMASKed word"])).to_pylist() == [ids]


def test_rejects_only_invalid_candidate_tokenizations():
    model = BpeModel(
        {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4}, [["b", "c"], ["a", "b"]]
    )
    words = ["abab", "abc", "bca"]
    tokens, word_indices = model.propose(*model.spell(words))
    assert tokens.tolist() == [4, 4, 4, 2, 3, 0]
    assert model.refuted(tokens, word_indices).tolist() == [1]
    assert model.encode(words)[0].tolist() == [4, 4, 0, 3, 3, 0]


def test_byte_level_round_trip_is_lossless(spark, tokenizer_dir):
    path = tokenizer_dir / "byte_bpe_50k.json"
    decoded_df = bpe.decode(
        bpe.encode(create_documents_df(spark, EDGE_CASE_TEXTS), path), path
    )
    assert column(decoded_df, "doc_id", "decoded") == {
        doc_id: text or "" for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_decode_skips_null_and_unknown_ids(spark):
    rows = enumerate([None, [], [None, 0, -1, 10**6, 1]])
    decoded_df = bpe.decode(
        create_literal_df(spark, rows, "doc_id long, token_ids array<int>")
    )
    assert column(decoded_df, "doc_id", "decoded") == {0: "", 1: "", 2: '! "'}


@pytest.mark.parametrize("corpus", ["small", "odd_corpus"])
def test_token_digests_match_reference(request, spark, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    tokenizer = load_tokenizer()
    actual = index_by_key(
        queries.document_token_digests(spark, corpus_dir).distinct(), "doc_id"
    )
    for row in read_table_rows(corpus_dir):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = [sha256(text.encode()).hexdigest() for text in hash_inputs]
        assert list(actual[row["doc_id"]].values()) == [
            row["doc_id"],
            len(ids),
            *digests,
        ]
