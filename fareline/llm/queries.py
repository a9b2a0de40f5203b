"""Queries that run each operator on a full table in a data directory, using standard settings.

Texts, spans and token ids are reported as digests, so that runs can be compared without storing the corpus again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.boosting import BoostedTrees
from fareline.llm.jaccard import JaccardJoin
from fareline.llm.language_model import score_texts, train_language_model
from fareline.llm.neighbours import build_index, search_index
from fareline.llm.packing import pack_documents, explode_sequence_pieces
from fareline.llm.passages import remove_repeated_passages
from fareline.llm.quality import fit_quality_model, score_quality
from fareline.llm.secret_scan import RULES, scan_secrets
from fareline.llm.suffix_dedup import remove_repeated_substrings
from fareline.llm.tokenizing import encode_documents
from fareline.llm.voronoi import quantize_vectors, top_inner_products


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.8."""
    return JaccardJoin(_read_texts(spark, data_dir)).components()


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 inner-product matches for every 50th vector, after quantizing to steps of 1/256."""
    vectors = quantize_vectors(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in an earlier document and return counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir))
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the quality classifier on the ``labels`` table, holding out one third for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(_assign_fold(3) != 1)
    return fit_quality_model(_read_texts(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it was held out from training."""
    scored = score_quality(_read_texts(spark, data_dir), quality_model(spark, data_dir))
    return scored.select(
        "doc_id",
        (_assign_fold(3) == 1).alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based secrets, plus ``kind:start:end`` for all its secrets.

    A span covers the full match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        span = F.concat_ws(":", secret["kind"], secret["match_start"], secret["end"])
        rule_order = F.array_position(F.lit([*kinds, "random"]), secret["kind"])
        return F.struct(
            secret["match_start"].alias("start"),
            rule_order.alias("rule"),
            span.alias("span"),
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["span"], ","
        )

    kinds = [rule.kind for rule in RULES]
    return scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        _sha256(format_spans(filter_by_kind(*kinds))).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a language model and a count baseline fitted on 6/7 of the corpus."""
    docs = _read_texts(spark, data_dir)
    held_out = _assign_fold(7) == 2
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    scored = score_texts(docs, model).withColumn("held_out", held_out)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    decoded = encode_documents(_read_texts(spark, data_dir), decode=True)
    return decoded.select(
        "doc_id",
        "n_tokens",
        _sha256("token_ids").alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return the position of each document piece."""
    return explode_sequence_pieces(pack_documents(_read_texts(spark, data_dir))).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours of every 20th vector, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier in the corpus and return counts and a digest of the remaining bytes."""
    return remove_repeated_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``, so other tools can reproduce the split. Null ids go to fold 0."""
    return (
        F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
        % num_folds
    )


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)
