import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from newsloom.llm import queries
from newsloom.llm.piece_memo import PieceCache
from newsloom.llm.tables import read_table
from newsloom.llm.token_store import PlaneFormat, read_token_store, write_token_store
from newsloom.llm.tokenizing import TextEncoder, get_tokenizer_path
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    get_test_data_dir,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [*" '\n\x0bsSJaΣ0.,!=≮̌ \x1c\x00|~", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def either(request):
    path = get_tokenizer_path(request.param)
    return TextEncoder(path), Tokenizer.from_file(path)


@pytest.fixture
def encoder():
    return TextEncoder(get_tokenizer_path(queries.WORD_TOKENIZER))


def expected_token_stream(texts: dict) -> dict:
    reference_tokenizer = Tokenizer.from_file(
        get_tokenizer_path(queries.WORD_TOKENIZER)
    )
    stream, offset = {}, 0
    for doc_id, text in sorted(texts.items()):
        token_ids = [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        stream[doc_id] = (
            doc_id,
            offset,
            len(token_ids),
            np.array(token_ids, "<u4").tobytes(),
        )
        offset += len(token_ids)
    return stream


@settings(max_examples=400, deadline=None, database=None)
@for_all(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_cached_encoding_matches_reference_tokenizer(either, texts):
    encoder, reference_tokenizer = either
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_full_cache_keeps_entries_and_reencodes_misses():
    cache = PieceCache(most_bytes=10)
    encode_calls = []

    def encode_pieces(pieces):
        encode_calls.append(pieces.to_pylist())
        return pa.array(map(list, encode_calls[-1]), pa.list_(pa.int32()))

    for pieces in [b"a", b"b", b"a"], [b"c", b"b", b"a"], [b"c", b"c", b"a"]:
        token_ids = cache.encode(pa.array(pieces), np.array([0, 3]), encode_pieces)
        assert token_ids.to_pylist() == [list(b"".join(pieces))]
    assert encode_calls == [[b"a", b"b"], [b"c"], [b"c"]]


def test_compress_emits_one_frame_per_block_and_plane():
    token_ids = np.array([0x0102, 0x0304, 0x0507], np.uint32)
    frames = PlaneFormat("byte", block_ids=2).compress(token_ids, 2)
    assert list(map(zstandard.decompress, frames)) == [b"\2\4", b"\1\3", b"\7", b"\5"]
    bits = [
        zstandard.decompress(frame)[0] >> 5
        for frame in PlaneFormat("bit").compress(token_ids, 2)
    ]
    assert bits == [
        0b001,
        0b101,
        0b011,
        0,
        0,
        0,
        0,
        0,
        0b111,
        0b010,
        0b001,
        0,
        0,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("planes", ["byte", "bit"])
@pytest.mark.parametrize("id_bytes", [1, 2, 4])
@pytest.mark.parametrize("count", [1, 100, 1_001])
def test_plane_compression_round_trip(planes, id_bytes, count):
    token_ids = np.random.default_rng(count).integers(
        0, 256**id_bytes, count, np.uint32
    )
    plane_format = PlaneFormat(planes, block_ids=100)
    assert (
        plane_format.expand(plane_format.compress(token_ids, id_bytes), id_bytes, count)
        == token_ids
    ).all()


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_edge_case_rows_are_stored_in_doc_id_order(
    spark, encoder, tmp_path, no_broadcasts, planes
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 20_000),
        *(generate_text(seed, 30) for seed in range(60)),
    ]
    texts = {(37 * i) % 101 - 50: text for i, text in enumerate(texts)} | {2**62: "z"}
    rows = [*texts.items(), (None, "no id"), (2**62, "z"), (2**62, "a"), (2**62, None)]
    docs_df = with_conflicting_columns(documents(spark, rows), "ids", "shard", "start")
    write_token_store(
        docs_df, str(tmp_path), encoder, 1, PlaneFormat(planes, 256), chunk_ids=1_000
    )
    expected = expected_token_stream(texts)
    assert index_by_id(read_token_store(spark, str(tmp_path))) == expected

    index = spark.read.parquet(f"{tmp_path}/index").orderBy("first_doc_id").collect()
    assert len(index) > len({chunk.shard for chunk in index}) > 1
    assert [chunk.start + chunk.n_ids for chunk in index[:-1]] == [
        c.start for c in index[1:]
    ]
    assert all((tmp_path / "chunks" / chunk.file).exists() for chunk in index)
    for token_range in range(700, 3_000), range(5, 5), range(10**9, 10**10):
        assert index_by_id(read_token_store(spark, str(tmp_path), token_range)) == {
            doc_id: row
            for doc_id, row in expected.items()
            if max(row[1], token_range.start) < min(row[1] + row[2], token_range.stop)
        }


def test_empty_store_can_be_read_but_not_overwritten(spark, encoder, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), encoder, 1)
    assert read_token_store(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(documents(spark, {1: "a"}), str(tmp_path), encoder, 1)


def test_token_store_digests_match_reference_checksums(spark):
    docs = read_table(spark, get_test_data_dir("sf0.001"), "documents").collect()
    expected = expected_token_stream({doc.doc_id: doc.text for doc in docs})
    actual = index_by_id(
        queries.token_store_digests(spark, get_test_data_dir("sf0.001"))
    )
    assert actual == {
        doc_id: (*row[:3], zlib.crc32(row[3])) for doc_id, row in expected.items()
    }
