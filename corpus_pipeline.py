"""Corpus pipeline that filters, deduplicates, redacts and packs raw documents into training sequences.

Each stage takes the session, the previous stage's output and the source table directory. All stages except the last
preserve their input columns. Each result is materialized to shared storage and read back, so losing an executor only
requires recomputing part of one stage.

See each operator for how it handles null or empty text, ties and column name collisions. Near-duplicate removal also
drops rows with a null ``doc_id`` and keeps at most one row per ``doc_id``. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.jaccard import drop_near_duplicates
from fareline.llm.packing import pack_documents, explode_sequence_pieces
from fareline.llm.passages import remove_repeated_passages
from fareline.llm.quality import filter_by_quality
from fareline.llm.queries import quality_model, read_table
from fareline.llm.secret_scan import redact_secrets
from fareline.sources.scratch import new_scratch_path, stored


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled documents in ``sf_dir``."""
    return filter_by_quality(docs, quality_model(spark, sf_dir))


def near_duplicate_filter(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def passage_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document. Documents left with no words are retained."""
    return _apply_text_operator(docs, remove_repeated_passages)


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker."""
    return _apply_text_operator(docs, redact_secrets)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per piece, with its token IDs and their checksum."""
    return explode_sequence_pieces(pack_documents(docs)).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality_filter", quality_filter),
    ("near_duplicate_filter", near_duplicate_filter),
    ("passage_removal", passage_removal),
    ("secret_redaction", secret_redaction),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the materialized sequence pieces."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Transform ``text`` with ``operator``, updating ``n_chars`` (if present) where the length changed."""
    other_columns = F.struct("*").withField("text", F.lit("")).alias("row")
    wrapped_df = docs.select(
        "doc_id", "text", F.length("text").alias("earlier_length"), other_columns
    )
    row = F.col("row").withField("text", F.col("text"))
    length = F.length("text")
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(length != F.col("earlier_length"), length).otherwise(row["n_chars"]),
        )
    return operator(wrapped_df).select(row.alias("row")).select("row.*")
