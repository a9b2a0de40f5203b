"""A document quality classifier using gradient-boosted trees on document-level text statistics.

The model is trained on a bounded sample of labelled documents. Scoring is map-only and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.arrays import iter_slices
from fareline.llm.boosting import BoostedTrees, fit_boosted_trees
from fareline.llm.frames import Columns, map_batches, split_text_batches
from fareline.llm.text_statistics import STATISTICS, text_statistics
from fareline.sources.scratch import reliable_checkpoint

_SAMPLING_HASH_BUCKETS = 1 << 53


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> BoostedTrees:
    """Train a classifier for ``labels.quality`` (0 or 1, keyed by ``doc_id``) on at most ``max_examples`` documents.

    Examples are sampled by a hash of ``doc_id`` and deduplicated to one row per id. Null or non-binary labels, labels
    with no matching document and ids with conflicting labels are ignored. With no examples, every score is 0.5.
    """
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    valid_labels = reliable_checkpoint(
        mean_labels.filter("label IN (0, 1)").join(
            docs.select("doc_id"), "doc_id", "semi"
        )
    )
    # Downsample first so that the limit does not collect a full sample from every partition.
    sample_key = (
        F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_HASH_BUCKETS))
        / _SAMPLING_HASH_BUCKETS
    )
    downsampled = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * max_examples
    )
    sample = downsampled.orderBy(sample_key, "doc_id").limit(max_examples)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            statistics = dict(
                zip(STATISTICS, text_statistics(batch["text"]).T, strict=True)
            )
            yield {"doc_id": batch["doc_id"], "label": batch["label"], **statistics}

    examples = map_batches(
        docs.select("doc_id", F.col("text").cast("string")).join(
            F.broadcast(sample), "doc_id"
        ),
        extract_features,
        ", ".join(
            ["doc_id long", "label double", *(f"{name} double" for name in STATISTICS)]
        ),
    )
    deduplicated = examples.groupBy("doc_id").agg(
        F.max(F.struct("label", *STATISTICS)).alias("example")
    )
    table = deduplicated.select("doc_id", "example.*").toArrow().sort_by("doc_id")
    features = np.column_stack([table[name].to_numpy() for name in STATISTICS])
    return fit_boosted_trees(features, table["label"].to_numpy())


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add or replace the ``score`` column with the probability that each text is high quality.

    The score depends only on the full ``text``, so identical texts get identical scores. Null text is scored as an
    empty string. Empty input returns an empty DataFrame.
    """

    @F.arrow_udf("double")
    def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_slices(texts):
                yield pa.array(model.probabilities(text_statistics(texts[batch_slice])))

    return docs.withColumn("score", quality_score(F.col("text").cast("string")))


def filter_by_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``threshold``, with all columns unchanged."""
    scored = score_quality(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") >= threshold).select("row.*")
