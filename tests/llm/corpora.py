"""Small synthetic corpora and vector datasets with many edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fareline.sources.scratch import create_small_df

_SYLLABLES = (
    "an",
    "er",
    "ti",
    "on",
    "ble",
    "é",
    "ñ",
    "ß",
    "sch",
    "ou",
    "ka",
    "mi",
    "zu",
    "lo",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "two  words\n",
    "É é İ ΟΔΟΣ e\u0301 中文 😀 a\u00a0b \x1c \x00 \ufeff",
    "it's I'LL 12.5% <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
    "ha " * 400,
    "ha " * 90 + "end",
    "a" * 101,
    "xy" * 2000,
    "中" * 500,
)


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words, some ending with a period."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + rng.choice(["."] + [""] * 9)
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy with random word substitutions, deletions and insertions."""
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return edited


def generate_dedup_corpus(seed: int = 0) -> list[tuple[int, str | None]]:
    """Generate a corpus for deduplication tests.

    Includes exact duplicates, near-duplicates around the similarity threshold, a chain of successive
    edits, shared passages and one very long document.
    """
    rng = random.Random(seed)
    passages = [generate_words(rng, size) for size in (12, 13, 14, 20, 60)]
    texts = [generate_words(rng, rng.randint(1, 120)) for _ in range(40)]
    for _ in range(40):
        passage = rng.choice(passages)
        texts.append(
            generate_words(rng, rng.randint(0, 30))
            + passage
            + generate_words(rng, rng.randint(0, 9))
            + passage[3:18]
        )
    for size in (6, 30, 150):
        original = generate_words(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, size // 25 + 1))
            for _ in range(25)
        ]
    edit_chain = [generate_words(rng, 200)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 4))
    long_text = generate_words(rng, 15_000)
    texts += [*edit_chain, long_text, long_text[2000:5000]]
    mixed_whitespace_texts = [
        "".join(word + rng.choice([" "] * 30 + ["\n", "  "]) for word in text)
        for text in texts[::2]
    ]
    all_texts = [
        *mixed_whitespace_texts,
        *map(" ".join, texts[1::2]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 5000), len(all_texts) - 2)]
    rng.shuffle(doc_ids)
    return list(zip(doc_ids, all_texts, strict=True))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def create_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "double"
) -> DataFrame:
    return create_small_df(spark, rows, f"vec_id long, embedding array<{element_type}>")


def generate_clustered_vectors(
    count: int, dimension: int, num_clusters: int, cluster_std: float
) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(num_clusters, dimension))
    return centroids[rng.integers(num_clusters, size=count)] + rng.normal(
        0, cluster_std, (count, dimension)
    )
