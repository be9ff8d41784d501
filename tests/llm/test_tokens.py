"""Test token counts, BPE and token files against the reference tokenizer libraries and with exact round trips."""

import base64
import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, unhex

from cupel.llm import queries, token_store
from cupel.llm.bit_packing import TokenFile, get_bit_width, pack, unpack, write_file
from cupel.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from cupel.llm.merge_replay import Merges
from cupel.llm.pieces import cut_nowhere
from cupel.llm.ragged import Ragged
from cupel.llm.token_counts import count_tokens
from cupel.llm.tokenizer import Tokenizer, tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, sample_texts
from tests.rows import to_tuples

PARTS = [
    *"ab .,'s1\n\t\r\u00a0\u0085\u2028\u3000\x1cé©…日😀",
    "  ",
    "the",
    "ll",
    "<|endoftext|>",
]
BATCHES = st.lists(
    st.lists(st.sampled_from(PARTS), max_size=25).map("".join), min_size=1, max_size=5
)
TEXTS = [*EDGE_CASE_TEXTS, generate_text(1, 30_000), "a"]
TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
BYTE_RANKS = {bytes([value]): value for value in range(256)}


def library_encoder(name: str):
    path = tokenizer_path(name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    if name.endswith(".json"):
        hf_tokenizer = tokenizers.Tokenizer.from_file(path)
        return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load(tokenizer_path(queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def expected_ids() -> list[list[int]]:
    encode = library_encoder(queries.TOKENIZER_FILE)
    return [encode(text or "") for text in TEXTS]


@pytest.mark.parametrize("name", TOKENIZER_FILES + RANK_FILES)
def test_chunked_encoding_matches_full_text_encoding(name, sample_dir):
    vocabulary = (ByteBpe if name.endswith(".tiktoken") else Tokenizer).load(
        tokenizer_path(name)
    )
    encoder = vocabulary.encoder()
    encode = library_encoder(name)
    assert getattr(vocabulary, "cut", None) is not cut_nowhere

    def assert_matches_library(texts):
        assert encoder.ids(pa.array(texts)).to_lists().to_pylist() == list(
            map(encode, texts)
        )
        assert encoder.counts(pa.array(texts)).tolist() == [
            len(encode(text)) for text in texts
        ]

    assert_matches_library([*TEXTS[1:], *sample_texts(sample_dir, 100)])
    assert_matches_library(
        [f"a{chr(code)} {chr(code)}  b{chr(code)}\n\n1" for code in range(0x0800)]
    )
    settings(deadline=None, max_examples=200)(given(BATCHES)(assert_matches_library))()


def test_count_tokens_handles_edge_cases_and_duplicates(spark, tokenizer, expected_ids):
    docs = documents(spark, [(None, text) for text in TEXTS])
    counts = docs.select(count_tokens("text", tokenizer, batch_bytes=1_000))
    assert to_tuples(counts) == [(len(ids),) for ids in expected_ids]
    assert docs.limit(0).select(count_tokens("text", tokenizer)).isEmpty()


def test_invalid_utf8_counts_as_replacement_characters(spark, tokenizer):
    # Synthetic text, deliberately corrupted.
    counts = spark.range(1, numPartitions=1).select(
        count_tokens(unhex(lit("61FF62")).cast("string"), tokenizer)
    )
    assert counts.first()[0] == len(library_encoder(queries.TOKENIZER_FILE)("a\ufffdb"))


def test_bpe_round_trips_edge_cases(spark):
    bpe = ByteBpe.load(tokenizer_path(queries.RANKS_FILE))
    encode = library_encoder(queries.RANKS_FILE)
    docs = documents(spark, [(1, text) for text in TEXTS]).coalesce(2)
    round_trip_df = docs.select(bpe.encode("text").alias("ids")).select(
        "ids", bpe.decode("ids")
    )
    assert to_tuples(round_trip_df) == [
        (encode(text or ""), (text or "").encode()) for text in TEXTS
    ]
    assert docs.limit(0).select(bpe.round_trip("text")).isEmpty()
    ids_df = spark.sql(
        "VALUES (array(64, 65)), (NULL), (array(64, NULL)), (array(-1)), (array(50256)), (array())"
    )
    assert to_tuples(ids_df.coalesce(1).select(bpe.decode("col1"))) == [
        (b"ab",),
        *[(None,)] * 4,
        (b"",),
    ]


def test_merges_apply_in_rank_order_left_to_right():
    merges = Merges.from_ranks(
        {**BYTE_RANKS, b"bc": 256, b"ab": 257, b"aa": 258, b"aaaa": 259, b"abc": 260}
    )
    words = Ragged.of_bytes(pa.array(["abc", "", "aaaaaaa", "abab", "a", "a"]))
    assert merges.replay(words).to_lists().to_pylist() == [
        [260],
        [],
        [259, 258, 97],
        [257, 257],
        [97],
        [97],
    ]


@pytest.mark.parametrize("ranks", [{b"a": 0}, {**BYTE_RANKS, b"abc": 256, b"ab": 257}])
def test_rejects_invalid_merge_ranks(ranks):
    with pytest.raises(ValueError):
        Merges.from_ranks(ranks)


def test_bit_width_is_minimal_for_vocabulary_size():
    assert [
        get_bit_width(size) for size in (1, 2, 3, 256, 257, 32_000, 50_257, 65_537)
    ] == [1, 1, 2, 8, 9, 15, 16, 17]
    with pytest.raises(ValueError):
        pack(np.array([8]), 3)


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_pack_as_single_little_endian_integer(bits):
    for count in (0, 1, 8, 29):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, count)
        expected = sum(int(value) << bits * index for index, value in enumerate(ids))
        assert pack(ids, bits) == expected.to_bytes((count * bits + 7) // 8, "little")
        assert unpack(pack(ids, bits), bits, count).tolist() == ids.tolist()


def test_token_file_supports_random_access():
    rows = [
        list(range(100 * index, 100 * index + length))
        for index, length in enumerate([3, 30, 0, 1, 9, 12])
    ]
    sink = pa.BufferOutputStream()
    batches = [
        (np.array([-5, 0, 2]), Ragged.of_lists(rows[:3])),
        (np.array([7, 8, 90]), Ragged.of_lists(rows[3:])),
    ]
    write_file(sink, batches, bits=11, block_tokens=3)
    content, ids = sink.getvalue(), sum(rows, [])
    token_file = TokenFile(pa.BufferReader(content))
    for start in range(len(ids) + 1):
        for stop in range(start, len(ids) + 1, 5):
            assert token_file.tokens(start, stop).tolist() == ids[start:stop]
    assert [
        token_file.document(doc_id).tolist() for doc_id in (-5, 0, 2, 7, 8, 90)
    ] == rows
    with pytest.raises(KeyError):
        token_file.document(1)
    with pytest.raises(ValueError):
        TokenFile(pa.BufferReader(content[:-1]))


def test_token_store_deduplicates_and_sorts_documents(
    spark, folder, tokenizer, expected_ids
):
    rows = [(7 * index - 20, text) for index, text in enumerate(TEXTS)]
    docs = documents(
        spark, [*reversed(rows), rows[5], (rows[4][0], ""), (None, "no id")]
    )
    token_store.write_tokens(docs, f"{folder}/a store", tokenizer, end_id=2)
    Path(folder, "a store", "shards", "lost-attempt.tokens").write_bytes(
        b"half written"
    )
    stored_rows = sorted(to_tuples(token_store.read_tokens(spark, f"{folder}/a store")))
    offsets = np.cumsum([0, *(len(ids) + 1 for ids in expected_ids)])
    assert stored_rows == [
        (doc_id, offset, len(ids) + 1, np.array([*ids, 2], "<u4").tobytes())
        for (doc_id, _), offset, ids in zip(rows, offsets, expected_ids)
    ]


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    spark, folder, tokenizer
):
    token_store.write_tokens(documents(spark, []), folder, tokenizer, end_id=2)
    assert token_store.read_tokens(spark, folder).isEmpty()
    with pytest.raises(AnalysisException):
        token_store.write_tokens(documents(spark, []), folder, tokenizer, end_id=2)


def test_token_queries_match_reference_libraries(spark, sample_dir):
    docs = to_tuples(
        pq.read_table(
            f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
        ).sort_by("doc_id")
    )
    encode = library_encoder(queries.RANKS_FILE)
    lengths = []
    round_trips = []
    packed = []
    offset = 0
    for doc_id, text in docs:
        ids = np.array(encode(text), "<u4")
        content = text.encode()
        lengths.append((doc_id, len(content), len(ids), len(ids) > 1024))
        round_trips.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(content).hexdigest(),
            )
        )
        packed.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(ids.tobytes() + b"\2\0\0\0"))
        )
        offset += len(ids) + 1
    assert sorted(to_tuples(queries.token_lengths(spark, sample_dir))) == lengths
    assert (
        sorted(to_tuples(queries.bpe_round_trip_digests(spark, sample_dir)))
        == round_trips
    )
    assert sorted(to_tuples(queries.packed_token_digests(spark, sample_dir))) == packed
