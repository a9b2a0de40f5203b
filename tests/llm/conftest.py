"""Corpus, embedding and tokenizer fixtures for the text and vector operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fareline.llm.bpe import read_tokenizer
from tests.llm.corpora import generate_dedup_corpus


@pytest.fixture(scope="session")
def corpus() -> list[tuple[int, str | None]]:
    return generate_dedup_corpus()


@pytest.fixture(scope="session")
def sample_corpus(sample_dir: str) -> list[tuple[int, str | None]]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return sorted(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def sample_vectors(sample_dir: str) -> list[tuple[int, list[float]]]:
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    return list(
        zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())
