"""Test the prefix dynamic programming BPE encoder against the `tokenizers` library."""

import struct
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.texts import collect_multiset, documents, make_edge_case_rows
from tickloom.llm import bpe
from tickloom.llm.bpe import decode_documents, encode_documents
from tickloom.llm.byte_pairs import BytePairCodec
from tickloom.llm.corpus import tokenizer_path
from tickloom.llm.queries import BYTE_PAIR_FILE

FRAGMENTS = [*"aaeht   .-=0\n\t'sé漢\x1c\x85\xa0\u2003\u3000\u0558\U00011de0", "'ll"]
FRAGMENTS += ["<|endoftext|>", "<|end"]


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(tokenizer_path(BYTE_PAIR_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(BYTE_PAIR_FILE))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encoding_matches_tokenizers_library(codec, library, texts):
    ids = bpe.unpack_ids(bpe.encode_texts(pa.array(texts), codec))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert bpe.decode_ids(ids, codec) == texts


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decoding_matches_tokenizers_library(codec, library, ids):
    expected = library.decode(ids, skip_special_tokens=False)
    assert bpe.decode_ids(pa.array([ids], pa.list_(pa.int32())), codec) == [expected]


@pytest.mark.parametrize("seed", range(8))
def test_tied_and_preempted_merges_match_tokenizers_library(tmp_path, seed):
    random, tokens, merges = Random(seed), ["a", "b"], []
    while len(merges) < 25:
        left, right = random.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    tokens = sorted({*tokens, *pre_tokenizers.ByteLevel.alphabet()})
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    codec = BytePairCodec(tmp_path / "tokenizer.json")
    texts = ["".join(random.choices("ab", k=length % 40)) for length in range(300)]
    ids = bpe.unpack_ids(bpe.encode_texts(pa.array(texts), codec))
    assert ids.to_pylist() == [tokenizer.encode(text).ids for text in texts]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, codec, library, packed):
    encoded_df = encode_documents(
        documents(spark, make_edge_case_rows()), codec, packed=packed, decode=True
    )
    expected = Counter(
        (doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows()
    )
    assert collect_multiset(encoded_df, "doc_id", "decoded") == expected
    assert (
        collect_multiset(decode_documents(encoded_df, codec), "doc_id", "text")
        == expected
    )
    for row in encoded_df.collect():
        ids = library.encode(row.decoded, add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids == (struct.pack(f"<{len(ids)}I", *ids) if packed else ids)


def test_decoding_skips_null_ids(spark, codec):
    df = spark.createDataFrame(
        [(1, None), (2, [None, 64])], "doc_id long, ids array<int>"
    )
    assert dict(decode_documents(df, codec).collect()) == {1: "", 2: "a"}


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(tokenizer_path("word_bpe_49k.json"))
