import hashlib
import json
import random
import struct
import sys
from itertools import product

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import (
    make_documents_df,
    preserves_clashing_columns,
    random_text,
    table,
    with_clashing_columns,
)
from themeloom.llm.arrays import to_lists
from themeloom.llm.bpe import Tokenizer, Vocabulary, default_tokenizer_path
from themeloom.llm.jobs import bpe_round_trip, read_corpus_table
from themeloom.llm.pretokens import character_classes, split_words

FRAGMENTS = [*"aeinrstvmd''  \n\u3000-0🙂", "ll", "re", "<|endoftext|>"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \n\n\ttabs\r\n ",
    "I'll say it's 'quoted', DON'T 3.14",
    "a<|endoftext|>b <|endoftext|><|endoftext|> <|endoftext",
    "锂电池 🙂 ñandú   \x00\x1f\x85 é",
    "a" * 50_001,
    "=" * 999 + " " * 999,
]


@pytest.fixture(scope="module")
def spec() -> dict:
    with open(default_tokenizer_path(), encoding="utf-8") as file:
        return json.load(file)


@pytest.fixture(scope="module")
def library(spec) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_str(json.dumps(spec))


@pytest.fixture(scope="module")
def encoder(spec):
    return Vocabulary.from_json(spec).encoder


def expected_ids(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=1000, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=4,
    )
)
def test_encoding_matches_reference_for_arbitrary_texts(encoder, library, texts):
    assert encoder.encode(texts).to_pylist() == [
        expected_ids(library, text) for text in texts
    ]


def test_pretokenization_matches_reference_for_short_texts(library):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("sl1' \né!", repeat=length)
    ]
    words, counts = split_words(texts, character_classes(), ())
    expected = [
        [
            text[slice(*span)].encode()
            for _, span in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        for text in texts
    ]
    assert to_lists(words, counts).to_pylist() == expected


def test_encoding_matches_reference_for_recent_unicode_characters(encoder, library):
    code_points = [
        0x558,
        0x88F,
        0xA7CB,
        0x105C0,
        0x11DE0,
        0x323B0,
        *range(0xE000, sys.maxunicode, 499),
    ]
    text = "".join(
        f"a{chr(code_point)}'s 1{chr(code_point)}'t " for code_point in code_points
    )
    assert encoder.encode([text]).to_pylist() == [expected_ids(library, text)]


def test_tokens_unreachable_by_merges_are_not_emitted(spec):
    byte_vocab = {
        token: token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token_id < 256
    }
    merges = [["a", "b"], ["b", "c"], ["a", "bc"], ["a", "a"], ["a", "aa"], ["aa", "a"]]
    vocab = byte_vocab | {"ab": 256, "bc": 257, "abc": 258, "aa": 259, "aaa": 260}
    small_spec = spec | {
        "added_tokens": [],
        "model": spec["model"] | {"vocab": vocab, "merges": merges},
    }
    reference = tokenizers.Tokenizer.from_str(json.dumps(small_spec))
    encoder = Vocabulary.from_json(small_spec).encoder
    rng = random.Random(1)
    for text in ("".join(rng.choices("aabc", k=9)) for _ in range(300)):
        assert encoder.encode([text]).to_pylist() == [expected_ids(reference, text)]


def test_rejects_unsupported_tokenizer_config(spec):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json(spec | {"normalizer": {"type": "Lowercase"}})


def test_edge_case_texts_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(0), 30_000), "twice", "twice"]
    docs = with_clashing_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    ).selectExpr("*", "1 AS token_ids")
    tokenizer = Tokenizer(spark)
    rows = tokenizer.decode(tokenizer.encode(docs)).collect()
    assert [row.token_ids for row in rows] == [
        expected_ids(library, text) for text in texts
    ]
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert preserves_clashing_columns(rows)
    assert (
        tokenizer.decode(tokenizer.encode(make_documents_df(spark, []))).collect() == []
    )


def test_decoding_matches_reference_for_invalid_utf8_and_unknown_ids(spark, library):
    rng = random.Random(2)
    id_lists = [
        [],
        [64, 99_999, 65],
        expected_ids(library, "🙂锂")[1:],
        *(rng.choices(range(256), k=8) for _ in range(200)),
    ]
    df = Tokenizer(spark).decode(
        table(
            spark,
            [(ids,) for ids in [*id_lists, None, [None, -1]]],
            "token_ids ARRAY<INT>",
        )
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.decoded for row in df.collect()] == [*expected, "", ""]


def test_round_trip_job_returns_digests_for_every_document(spark, library, data_root):
    expected = set()
    for doc in read_corpus_table(spark, f"{data_root}/sf0.001", "documents").collect():
        ids = expected_ids(library, doc.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc.text.encode()
        expected.add(
            (
                doc.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert set(bpe_round_trip(spark, f"{data_root}/sf0.001").collect()) == expected


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        default_tokenizer_path()
