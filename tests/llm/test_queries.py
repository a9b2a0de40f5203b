"""Test the predefined queries on realistic tables against brute force, the tokenizer library or held-out labels."""

import math
import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from fareline.llm import queries
from fareline.statements import statement
from tests.comparing import connect, collect_sorted, run_concurrently
from tests.llm import brute_force

SCHEMAS = {
    "near_duplicate_components": "doc_id:bigint,n_shingles:bigint,component_id:bigint,representative_id:bigint",
    "language_model_scores": "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
    "base_score:double,score:double",
    "exact_top_matches": "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    "repeated_passage_removal": "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    "quality_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "secret_spans": "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    "token_round_trip": "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    "packed_pieces": "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,sequence_id:bigint,"
    "offset:bigint",
    "approximate_neighbours": "query_id:bigint,rank:int,vec_id:bigint,score:double",
    "repeated_substring_removal": "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
}


def sha256_hex(value):
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def started(spark, data_dir):
    def run_query(name):
        result_df = getattr(queries, name)(spark, data_dir)
        assert result_df.schema.simpleString() == f"struct<{SCHEMAS[name]}>"
        return collect_sorted(result_df)

    return run_concurrently(run_query, SCHEMAS)


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    futures = started(spark, sample_dir)
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def from_nothing(spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_documents")
    for table in ("documents", "labels", "embeddings"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{table}.parquet")[:0],
            data_dir / f"{table}.parquet",
        )
    return started(spark, str(data_dir))


def test_near_duplicate_components(result, sample_corpus):
    roots = brute_force.components(
        list(dict(sample_corpus)), list(brute_force.find_similar_pairs(sample_corpus))
    )
    expected = [
        (doc_id, len(brute_force.get_shingles(text)), roots[doc_id])
        for doc_id, text in sample_corpus
    ]
    assert [row[:3] for row in result("near_duplicate_components")] == expected


def test_exact_top_matches(result, sample_vectors):
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in sample_vectors
    ]
    assert result("exact_top_matches") == brute_force.top_k_matches(
        [row for row in quantized if row[0] % 50 == 0], quantized, 5
    )


def test_repeated_passage_removal(result, sample_corpus):
    removal_flags = brute_force.flag_repeated_words(sample_corpus)
    for actual, (doc_id, text) in zip(
        result("repeated_passage_removal"), sample_corpus, strict=True
    ):
        kept_words = brute_force.drop_flagged(
            brute_force.split_words(text), flags := removal_flags[doc_id]
        )
        assert actual == (
            doc_id,
            len(flags),
            sum(flags),
            sha256_hex(" ".join(kept_words)),
        )


def test_quality_scores_predict_held_out_labels(result, sample_dir, sample_corpus):
    labels = (
        pq.read_table(f"{sample_dir}/labels.parquet")
        .to_pandas()
        .set_index("doc_id")["quality"]
    )
    rows = result("quality_scores")
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, _ in sample_corpus
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in rows
    )
    for label in (0, 1):
        correct = [
            predicted == label
            for doc_id, held_out, _, predicted in rows
            if held_out and labels.get(doc_id) == label
        ]
        assert np.mean(correct) >= 0.9


def test_secret_spans(result, sample_corpus):
    for (*actual, spans), (doc_id, text) in zip(
        result("secret_spans"), sample_corpus, strict=True
    ):
        known_spans = [
            ":".join(map(str, secret))
            for secret in brute_force.known_secrets(text, whole=True)
        ]
        counts = [
            sum(span.startswith(kind) for span in known_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert actual == [doc_id, *counts, sha256_hex(",".join(known_spans))]
        assert set(known_spans) <= set(spans.split(",")) if known_spans else spans == ""


def test_assignment_spans_start_at_key_name_and_sort_by_start_offset(spark, tmp_path):
    # These credentials are made up for the test.
    expected_spans = {
        "😀 Token = 'abcdef' token=short": "assign:2:17",
        "secret=" + "a" * 24: "assign:0:31,hex:7:31",
        "0" * 23 + "apikey:AKIA" + "A" * 16: "hex:0:24,assign:23:50,access:30:50",
        None: "",
    }
    docs_df = spark.createDataFrame(
        enumerate(expected_spans), "doc_id long, text string"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted(
        queries.secret_spans(spark, str(tmp_path)), "doc_id", "base_sha256", "spans"
    )
    assert actual == [
        (doc_id, sha256_hex(spans), spans)
        for doc_id, spans in enumerate(expected_spans.values())
    ]


def test_language_model_beats_count_baseline_on_held_out_texts(result, sample_corpus):
    train_texts = [
        text
        for doc_id, text in sample_corpus
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    token_counts, known_counts, expected_base_scores = zip(
        *brute_force.score_with_add_one_smoothing(
            train_texts, [text for _, text in sample_corpus]
        ),
        strict=True,
    )
    _, held_out, *actual_counts, train_tokens, base_scores, scores = map(
        np.array, zip(*result("language_model_scores"))
    )
    assert [tuple(column) for column in actual_counts] == [token_counts, known_counts]
    assert set(train_tokens) == {np.array(token_counts)[~held_out].sum()}
    assert base_scores == pytest.approx(expected_base_scores, rel=1e-10)
    assert scores[held_out].sum() > 0.97 * base_scores[held_out].sum()


def test_token_round_trip(result, sample_corpus, tokenizer):
    encodings = tokenizer.encode_batch_fast(
        [text for _, text in sample_corpus], add_special_tokens=False
    )
    for actual, (doc_id, _), encoding in zip(
        result("token_round_trip"), sample_corpus, encodings, strict=True
    ):
        decoded = tokenizer.decode(ids := encoding.ids, skip_special_tokens=False)
        assert actual == (
            doc_id,
            len(ids),
            sha256_hex(np.array(ids, "<u4").tobytes()),
            sha256_hex(decoded),
        )


def test_packed_pieces(result, sample_corpus, tokenizer):
    encodings = tokenizer.encode_batch_fast(
        [text for _, text in sample_corpus], add_special_tokens=False
    )
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for (doc_id, _), encoding in zip(sample_corpus, encodings, strict=True)
    }
    doc_offsets = dict.fromkeys(ids_by_doc, 0)
    sequence_lengths = {}
    for doc_id, start, length, checksum, doc_tokens, sequence_id, offset in result(
        "packed_pieces"
    ):
        assert (start, offset, doc_tokens) == (
            doc_offsets[doc_id],
            sequence_lengths.get(sequence_id, 0),
            len(ids_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(
            ids_by_doc[doc_id][start : start + length].tobytes()
        )
        doc_offsets[doc_id], sequence_lengths[sequence_id] = (
            start + length,
            offset + length,
        )
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) <= 2048
        and np.mean(list(sequence_lengths.values())) > 0.97 * 2048
    )


def test_approximate_neighbours(result, sample_vectors):
    exact = brute_force.top_k_matches(
        [row for row in sample_vectors if row[0] % 20 == 0], sample_vectors, 20
    )
    actual = result("approximate_neighbours")
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert len(
        {(row[0], *row[2:]) for row in actual} & {(row[0], *row[2:]) for row in exact}
    ) >= 0.95 * len(exact)


def test_repeated_substring_removal(result, sample_corpus):
    removal_flags = brute_force.flag_repeated_bytes(sample_corpus)
    for actual, (doc_id, text) in zip(
        result("repeated_substring_removal"), sample_corpus, strict=True
    ):
        kept_bytes = bytes(
            brute_force.drop_flagged(text.encode(), flags := removal_flags[doc_id])
        )
        assert actual == (
            doc_id,
            len(flags),
            sum(flags),
            len(brute_force.find_flagged_spans(flags)),
            sha256_hex(kept_bytes),
        )


@pytest.mark.parametrize("name", ["exact_top_matches", "repeated_passage_removal"])
def test_query_matches_reference_sql(result, sample_dir, name):
    assert result(name) == sorted(connect(sample_dir).sql(statement(name)).fetchall())


@pytest.mark.parametrize("name", SCHEMAS)
def test_empty_input_returns_no_rows(from_nothing, name):
    assert from_nothing[name].result() == []
