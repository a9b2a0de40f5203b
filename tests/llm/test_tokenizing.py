"""Test chunked encoding and sequence packing against the tokenizer library and exhaustive search."""

import json
import os
import random
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fareline.llm.bpe import Codec, read_tokenizer
from fareline.llm.packing import (
    find_optimal_cuts,
    pack_documents,
    explode_sequence_pieces,
)
from fareline.llm.tokenizing import (
    ChunkEncoder,
    chunk_texts,
    decode_documents,
    encode_documents,
)
from tests.comparing import get_physical_plan, collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_words

TEXT_FRAGMENTS = (
    "the",
    "aaa",
    "É",
    "ß",
    "İ",
    "Σ",
    "ж",
    "\u0301",
    "'s",
    "'",
    ".",
    "!?",
    "7",
    " ",
    "  ",
    "\n",
    "<|endoftext|>",
)
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=80
).map("".join)


def encode_token_ids(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec_and_library(request):
    tokenizer_json = read_tokenizer(Path(os.environ["TOKENIZER_DIR"]) / request.param)
    return Codec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(TEXTS, min_size=1, max_size=6), st.sampled_from([2, 16, 512]))
def test_chunked_encoding_matches_full_text_encoding(
    codec_and_library, texts, chunk_bytes
):
    codec, reference = codec_and_library
    encoded = ChunkEncoder(codec, {}).encode(chunk_texts(pa.array(texts), chunk_bytes))
    assert encoded == [encode_token_ids(reference, text) for text in texts]
    expected = [
        reference.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)
        for ids in encoded
    ]
    assert codec.decode(pa.array(encoded)).to_pylist() == expected


def test_bpe_merges_match_reference_across_unicode_characters(codec_and_library):
    codec, reference = codec_and_library
    rng = random.Random(5)
    chars = [chr(code_point) for code_point in range(0x21, 0x520)]
    texts = [
        f"{char} a{char}, {char}{rng.choice(chars)}{char}ing's {char * 70}"
        for char in chars
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        encode_token_ids(reference, text) for text in texts
    ]


def test_chunk_boundary_context_expands_for_cross_word_merges():
    merges = [("a", " "), ("a ", "a "), ("a a ", "a a "), (" ", "b")]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*"ab ", *map("".join, merges)])
    }
    tokenizer_json = json.dumps(
        {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": vocabulary, "merges": merges},
        }
    )
    rng = random.Random(6)
    texts = [" ".join(rng.choices("aab", k=200)) for _ in range(40)]
    encoded = ChunkEncoder(Codec(tokenizer_json), {}).encode(
        chunk_texts(pa.array(texts), 16)
    )
    assert encoded == [
        encode_token_ids(Tokenizer.from_str(tokenizer_json), text) for text in texts
    ]


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = " ".join(generate_words(random.Random(7), 3000))
    first, second = chunk_texts(
        pa.array([f"a {passage}", f"another start {passage} and end"]), 512
    )
    assert len(first) > 20 and len(set(second) - set(first)) <= 3


def test_every_row_is_encoded_and_decoded_without_a_shuffle(spark, corpus, tokenizer):
    rows = [*corpus, corpus[0], (None, "no id")]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "1 AS token_ids", "2 AS decoded", "3 AS hash"
    )
    decoded_df = decode_documents(
        encode_documents(docs_df, chunk_bytes=64, shared_chunks=20)
    )
    assert "Exchange" not in get_physical_plan(decoded_df)
    actual = decoded_df.collect()
    assert [row[:2] for row in actual] == rows
    single_pass_df = encode_documents(docs_df, shared_chunks=0, decode=True)
    assert (
        get_physical_plan(single_pass_df).count(") ArrowEvalPython") == 1
        and single_pass_df.collect() == actual
    )
    for row in actual:
        assert (row.token_ids, row.n_tokens, row.hash) == (
            ids := encode_token_ids(tokenizer, row.text),
            len(ids) // 4,
            3,
        )
        assert row.decoded == tokenizer.decode(
            np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_optimal_cuts_have_minimum_cost(segments):
    positions = [0, *np.cumsum([length for length, _ in segments]).tolist()]
    penalties = dict(
        zip(positions, [0, *(penalty for _, penalty in segments)], strict=True)
    )

    def compute_cost(cuts):
        return sum(
            10 - end + start + penalties[end] if end - start <= 10 else np.inf
            for start, end in pairwise(cuts)
        )

    candidates = [
        (0, *inner, positions[-1])
        for count in range(len(segments))
        for inner in combinations(positions[1:-1], count)
    ]
    actual = find_optimal_cuts(positions, list(penalties.values()), 10)
    assert tuple(actual) in candidates and compute_cost(actual) == min(
        map(compute_cost, candidates)
    )


def test_packing_preserves_all_tokens_in_order_regardless_of_partitioning(
    spark, corpus, tokenizer
):
    rows = [*corpus, corpus[0]]
    docs_df = create_documents_df(spark, [*rows, (None, "no id")]).selectExpr(
        "*", "'x' AS shard"
    )
    packed_df, repacked_df = (
        pack_documents(df, max_tokens=100, shard_bytes=30_000)
        for df in (docs_df, docs_df.repartition(3))
    )
    sequences = collect_sorted(packed_df)
    assert (
        sequences == collect_sorted(repacked_df)
        and len({row[0] >> 32 for row in sequences}) > 3
    )
    eos_bytes = (1).to_bytes(4, "little")
    assert b"".join(row[3] for row in sequences) == b"".join(
        encode_token_ids(tokenizer, text) + eos_bytes for _, text in sorted(rows)
    )
    for _, size, padding, *_ in sequences:
        assert 0 < size <= 100 and padding == (100 - size) * (size.bit_count() > 1)


def test_cuts_prefer_document_boundaries_then_sentence_boundaries(spark):
    docs_df = create_documents_df(
        spark,
        enumerate(["a b. c d. e f.", "a b c d e. f g h i j. k", *EDGE_CASE_TEXTS[:2]]),
    )
    pieces = collect_sorted(
        explode_sequence_pieces(pack_documents(docs_df, max_tokens=11)),
        "doc_id",
        "start",
        "length",
        "sequence_id",
    )
    assert pieces == [
        (0, 0, 10, 0),
        (1, 0, 6, 1),
        (1, 6, 8, 2),
        (2, 0, 1, 2),
        (3, 0, 1, 2),
    ]
