import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from newsloom.llm import bpe, queries
from newsloom.llm.tables import read_table
from newsloom.llm.tokenizing import get_tokenizer_path
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    get_test_data_dir,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" '\n\tstrevmld0.é漢🙂  ",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|",
    "aa",
]


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec(get_tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))


def expected_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=400, deadline=None, database=None)
@for_all(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_encode_matches_reference_tokenizer(codec, library, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == expected_token_ids(
        library, texts
    )


def test_encodes_long_words_and_rare_characters(codec, library):
    rng = random.Random(1)
    texts = [
        "a" * 300_001,
        " " * 9_999,
        "".join(rng.choices("acgt", k=20_000)),
        "=-" * 5_000,
    ]
    texts.append(
        "".join(f"{chr(code_point)}'s1" for code_point in range(0xE000, 0x33000, 7))
    )
    assert codec.encode(pa.array(texts)).to_pylist() == expected_token_ids(
        library, texts
    )


@settings(max_examples=200, deadline=None, database=None)
@for_all(st.lists(st.lists(st.integers(90, 255) | st.integers(0, 50_300))))
def test_decode_matches_reference_tokenizer(codec, library, id_sequences):
    decoded = codec.decode(pa.array(id_sequences, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [
        library.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]


def test_round_trip_preserves_edge_case_rows_and_extra_columns(spark, codec):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000)]),
        (None, "no id"),
        (4, "one"),
        (4, "two"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "ids", "DECODED", "_source"
    )
    result_df = bpe.decode(bpe.encode(docs_df, codec), codec)
    assert result_df.columns == [
        "doc_id",
        "text",
        "_source",
        "odd.name",
        "ids",
        "decoded",
    ]
    actual = [(row.doc_id, row.decoded, row["_source"]) for row in result_df.collect()]
    assert actual == [(doc_id, text or "", "mine") for doc_id, text in rows]


def test_null_and_unknown_ids_are_skipped(spark, codec):
    ids_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 99_999, 65],)], "ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(ids_df, codec).collect()] == ["", "ab"]


def test_handles_empty_input(spark, codec):
    assert bpe.round_trip(documents(spark, []), codec).count() == 0


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec(get_tokenizer_path(queries.WORD_TOKENIZER))


def test_digests_match_reference_on_sample_data(spark, library):
    actual = index_by_id(queries.bpe_round_trip(spark, get_test_data_dir("sf0.001")))
    docs = read_table(spark, get_test_data_dir("sf0.001"), "documents").collect()
    assert len(actual) == len(docs)
    for doc, ids in zip(docs, expected_token_ids(library, [doc.text for doc in docs])):
        hash_inputs = ",".join(map(str, ids)), doc.text
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs]
        assert actual[doc.doc_id] == (doc.doc_id, len(ids), *digests)
