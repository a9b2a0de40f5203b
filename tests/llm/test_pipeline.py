"""End-to-end pipeline tests on realistic documents with injected test cases. The credentials and spam are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import collect_sorted
from tests.llm import brute_force
from tests.llm.corpora import apply_random_edits

ORIGINAL, COPY, NEAR_COPY, QUOTING, LEAKING, JUNK, BLANK = range(9001, 9008)


@pytest.fixture(scope="module")
def source(sample_dir, sample_corpus, tmp_path_factory):
    rng = random.Random(8)
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    high_quality_ids = {
        row["doc_id"] for row in labels.to_pylist() if row["quality"] == 1
    }
    reference_text = max(
        (
            text
            for doc_id, text in sample_corpus
            if doc_id in high_quality_ids and "=" not in text
        ),
        key=len,
    )
    vocabulary = [word for word in reference_text.split(" ") if len(word) < 16]
    original_words, quoting_words, leaking_words = (
        rng.choices(vocabulary, k=400) for _ in range(3)
    )
    injected_docs = {
        ORIGINAL: original_words,
        COPY: original_words,
        NEAR_COPY: apply_random_edits(rng, original_words, 3),
        QUOTING: quoting_words + original_words[100:160],
        LEAKING: [*leaking_words, "password=hunter2hunter2"],
        JUNK: ["BUY!!"] * 300,
        None: leaking_words,
    }
    table = pq.read_table(f"{sample_dir}/documents.parquet")[:500]
    injected_texts = {
        doc_id: " ".join(words) for doc_id, words in injected_docs.items()
    }
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in injected_texts.items()
    ]
    table = pa.concat_tables(
        [table, pa.Table.from_pylist([*rows, rows[0], {"doc_id": BLANK}], table.schema)]
    )
    for conflicting_column in ("score", "row", "n_removed", "block"):
        table = table.append_column(conflicting_column, pa.array(["own"] * len(table)))
    source_dir = tmp_path_factory.mktemp("planted")
    pq.write_table(table, source_dir / "documents.parquet")
    pq.write_table(labels, source_dir / "labels.parquet")
    return source_dir


@pytest.fixture(scope="module")
def stages(spark, source):
    output_dir = (
        corpus_pipeline.run(spark, str(source)).inputFiles()[0].rsplit("/", 2)[0]
    )
    return [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]


@pytest.fixture(scope="module")
def texts(stages):
    return [dict(stage.select("doc_id", "text").collect()) for stage in stages[:-1]]


def test_intermediate_stages_preserve_input_columns(spark, source, stages):
    for stage in stages[:-1]:
        assert stage.dtypes == spark.read.parquet(f"{source}/documents.parquet").dtypes
    assert set(
        collect_sorted(
            stages[3], "score", "row", "n_removed", "n_chars <=> length(text)"
        )
    ) == {(*["own"] * 3, True)}


def test_quality_filter_drops_spam_and_keeps_clean_documents(texts):
    assert (
        JUNK not in texts[0]
        and {ORIGINAL, COPY, NEAR_COPY, QUOTING, LEAKING} <= texts[0].keys()
    )


def test_deduplication_keeps_one_unchanged_document_per_component(stages, texts):
    input_rows = sorted(row for row in texts[0].items() if row[0] is not None)
    roots = brute_force.components(
        list(dict(input_rows)), list(brute_force.find_similar_pairs(input_rows))
    )
    assert roots[COPY] == roots[NEAR_COPY] == ORIGINAL
    assert collect_sorted(stages[1], "doc_id", "text") == [
        row for row in input_rows if roots[row[0]] == row[0]
    ]


def test_duplicate_passages_are_removed_from_later_documents(texts):
    duplicate_flags = brute_force.flag_repeated_words(list(texts[1].items()))
    assert sum(duplicate_flags[QUOTING]) >= 60
    for doc_id, text in texts[1].items():
        expected_words = brute_force.drop_flagged(
            brute_force.split_words(text), duplicate_flags[doc_id]
        )
        assert brute_force.split_words(texts[2][doc_id]) == expected_words


def test_secrets_are_redacted(texts):
    assert (
        texts[3].keys() == texts[2].keys() and texts[3][ORIGINAL] == texts[0][ORIGINAL]
    )
    assert texts[3][LEAKING].endswith("password=[SECRET]")
    assert not any(map(brute_force.known_secrets, texts[3].values()))


def test_cleaned_texts_are_tokenized_and_packed(stages, texts, tokenizer):
    cleaned = [text or "" for _, text in sorted(texts[3].items())]
    expected_ids = [
        token
        for encoding in tokenizer.encode_batch_fast(cleaned, add_special_tokens=False)
        for token in (*encoding.ids, 1)
    ]
    packed_rows = collect_sorted(stages[4], "sequence_id", "offset", "token_ids")
    assert (
        b"".join(row[2] for row in packed_rows)
        == np.array(expected_ids, "<u4").tobytes()
    )


def test_empty_input_produces_empty_output(spark, source, tmp_path):
    for file_name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(source / file_name)[:0], tmp_path / file_name)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
