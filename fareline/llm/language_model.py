"""Train a log-bilinear language model on a full corpus and use it to score texts.

Texts are tokenized into ASCII-lowercased words followed by an EOS token. The network predicts a bounded set of
symbols: one for each of the most frequent tokens, and suffix classes for the rest. Within a class, token probabilities
come from add-one smoothed corpus counts, with one pseudocount reserved for unknown words. Probabilities therefore sum
to one over the full vocabulary, which stays in a DataFrame and is joined rather than collected.

Training uses local gradient descent with parameter averaging. In each of a few passes, every task updates the current
weights on its own partition, and Spark averages the results. Every training token is used once per epoch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.arrays import to_list_array, lengths_to_offsets, to_byte_buffer
from fareline.llm.frames import Columns, map_batches, split_text_batches
from fareline.llm.hashing import mix64
from fareline.llm.log_bilinear import LogBilinear, Trainer
from fareline.llm.words import TokenizedTexts
from fareline.sources.scratch import new_scratch_path, stored

EOS_TOKEN = ""
NUM_SUFFIX_CLASSES = 256
_SUFFIX_BYTES = 3
_MAX_COMMON_TOKEN_LENGTH = 32
_NUM_WEIGHT_SHARDS = 64
_COUNT_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    A common token has a relative frequency of at least ``1 / common_one_in``, so there are at most ``common_one_in``
    of them. Their counts are sent to every task, which keeps them out of the join. This threshold only affects results
    if it leaves fewer than ``own_symbols`` common tokens.
    """

    own_symbols: int = 768
    context: int = 2
    dimension: int = 16
    epochs: int = 1
    passes_per_epoch: int = 3
    learning_rate: float = 0.03
    common_one_in: int = 1 << 21


class _Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts, in the same layout as ``TokenizedTexts``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class _Lexicon:
    """Common tokens by descending count, and each symbol's smoothed count. The top tokens have dedicated symbols."""

    tokens: pa.Array
    counts: np.ndarray
    shares: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens that are not common."""
        indices = (
            pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        )
        token_symbols = indices + NUM_SUFFIX_CLASSES
        return (
            np.where(
                token_symbols < len(self.shares),
                token_symbols,
                _get_suffix_classes(tokens),
            ),
            np.append(self.counts, 0)[indices],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with its corpus statistics. ``counts`` holds the ``count`` of every training ``token``."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: _Lexicon
    network: LogBilinear


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count tokens and train on every ``text`` in full, including duplicates. A null text is a single EOS token.

    Empty input yields a uniform distribution over suffix classes. The weights depend slightly on how the texts are
    partitioned; the counts do not.
    """
    texts = docs.select(F.col("text").cast("string"))
    batch_counts = map_batches(
        texts, _count_tokens, "token string, ending int, count long"
    )
    counts = batch_counts.groupBy("token").agg(
        F.max("ending").alias("ending"), F.sum("count").alias("count")
    )
    counts = stored(counts, new_scratch_path(docs.sparkSession, "token-counts"))
    class_totals = np.zeros((2, NUM_SUFFIX_CLASSES), np.int64)
    for suffix_class, *sums in (
        counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    ):
        class_totals[:, suffix_class] = sums
    train_tokens, distinct_tokens = class_totals.sum(axis=1).tolist()

    is_frequent = F.col("count") >= math.ceil(train_tokens / config.common_one_in)
    common_tokens = counts.filter(
        is_frequent & (F.octet_length("token") <= _MAX_COMMON_TOKEN_LENGTH)
    ).toArrow()
    common_tokens = common_tokens.sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    top_tokens = common_tokens[: config.own_symbols]
    top_counts = top_tokens["count"].to_numpy() + 1
    class_counts = (
        class_totals.sum(axis=0)
        + 1
        - np.bincount(top_tokens["ending"].to_numpy(), top_counts, NUM_SUFFIX_CLASSES)
    )
    smoothed_counts = np.concatenate((class_counts, top_counts))
    lexicon = _Lexicon(
        common_tokens["token"].combine_chunks(),
        common_tokens["count"].to_numpy(),
        smoothed_counts,
    )

    network = LogBilinear.untrained(
        smoothed_counts / smoothed_counts.sum(), config.context, config.dimension
    )
    num_passes = config.epochs * config.passes_per_epoch
    for pass_idx in range(num_passes):
        in_pass = (
            F.pmod(F.xxhash64("text"), F.lit(config.passes_per_epoch))
            == pass_idx % config.passes_per_epoch
        )
        network = _train_epoch(
            network,
            lexicon,
            texts.filter(in_pass),
            config.learning_rate / (1 + pass_idx),
            pass_idx,
        )
    return LanguageModel(
        counts.select("token", "count"), train_tokens, distinct_tokens, lexicon, network
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is the add-one smoothed unigram
    baseline. A null text is a single EOS token. Null and duplicate ids are passed through. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    lexicon, network = model.lexicon, model.network

    def compute_partial_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Compute every score term except the rare-token counts, which are joined in later."""
        for batch in split_text_batches(batches):
            vocabulary, codes, offsets = _tokenize(batch["text"])
            symbols, counts = lexicon.look_up(vocabulary)
            is_rare = (counts == 0)[codes]
            symbols = symbols[codes]
            log_prob_per_count = (
                network.log_probabilities(symbols, offsets)
                - np.log(lexicon.shares)[symbols]
            )
            yield {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_common": np.diff(offsets - lengths_to_offsets(is_rare)[offsets]),
                "common_shares": np.add.reduceat(
                    np.log10(counts + 1)[codes], offsets[:-1]
                ),
                "per_share": np.add.reduceat(log_prob_per_count, offsets[:-1])
                / math.log(10),
                "rare": to_list_array(
                    vocabulary.take(codes[is_rare]),
                    lengths_to_offsets(is_rare)[offsets],
                ),
            }

    partial_scores = map_batches(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
        compute_partial_scores,
        "doc_id long, n_tokens long, n_common long, common_shares double, per_share double, rare array<string>",
    )
    scores_with_id = partial_scores.withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    stored_scores = stored(
        scores_with_id, new_scratch_path(docs.sparkSession, "partial-scores")
    )
    rare_token_stats = (
        stored_scores.select("row_no", F.explode("rare").alias("token"))
        .join(model.counts, "token")
        .groupBy("row_no")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_shares"),
        )
    )
    log_count_sum = F.col("common_shares") + F.coalesce("rare_shares", F.lit(0))
    log_total_count = math.log10(model.train_tokens + model.distinct_tokens + 1)
    return stored_scores.join(rare_token_stats, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (log_count_sum - F.col("n_tokens") * log_total_count).alias("base_score"),
        (log_count_sum + F.col("per_share")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> _Tokens:
    words = TokenizedTexts(pc.ascii_lower(texts))
    return _Tokens(
        pa.concat_arrays(
            [words.vocabulary, pa.array([EOS_TOKEN], words.vocabulary.type)]
        ),
        np.insert(words.codes, words.bounds[1:], len(words.vocabulary)),
        lengths_to_offsets(words.counts + 1),
    )


def _get_suffix_classes(tokens: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(tokens)
    data = np.append(data, np.uint8(0))
    suffixes = np.zeros(len(tokens), np.int64)
    for i in range(1, _SUFFIX_BYTES + 1):
        suffixes = (
            suffixes << 8 | data[np.where(np.diff(offsets) >= i, offsets[1:] - i, -1)]
        )
    return (mix64(suffixes) % NUM_SUFFIX_CLASSES).astype(np.int32)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_text_batches(batches, _COUNT_BATCH_BYTES):
        vocabulary, codes, _ = _tokenize(batch["text"])
        counts = np.bincount(codes)
        seen_tokens = vocabulary.filter(counts > 0)
        yield {
            "token": seen_tokens,
            "ending": _get_suffix_classes(seen_tokens),
            "count": counts[counts > 0],
        }


def _train_epoch(
    network: LogBilinear,
    lexicon: _Lexicon,
    texts: DataFrame,
    learning_rate: float,
    pass_idx: int,
) -> LogBilinear:
    """Run one pass and return the token-weighted mean of the task models. Each weight shard is reduced separately."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        trainer = Trainer(
            network, learning_rate, (pass_idx, TaskContext.get().partitionId())
        )
        for batch in split_text_batches(batches):
            vocabulary, codes, offsets = _tokenize(batch["text"])
            trainer.learn(lexicon.look_up(vocabulary)[0][codes], offsets)
        if trainer.symbols_seen:
            weights = trainer.model.weights
            yield {
                "part": np.arange(_NUM_WEIGHT_SHARDS),
                "tokens": np.full(_NUM_WEIGHT_SHARDS, trainer.symbols_seen),
                "weights": to_list_array(
                    weights,
                    np.arange(_NUM_WEIGHT_SHARDS + 1)
                    * len(weights)
                    // _NUM_WEIGHT_SHARDS,
                ),
            }

    def average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sum, total_tokens = 0, 0
        for batch in batches:
            token_counts = batch["tokens"].to_numpy()
            weighted_sum += token_counts @ batch[
                "weights"
            ].flatten().to_numpy().reshape(len(batch), -1)
            total_tokens += token_counts.sum()
        yield pa.record_batch(
            {"part": batch["part"][:1], "weights": [weighted_sum / total_tokens]}
        )

    task_weights = map_batches(
        texts, train_partition, "part long, tokens long, weights array<float>"
    )
    shards = (
        task_weights.groupBy("part")
        .applyInArrow(average_weights, "part long, weights array<double>")
        .toArrow()
        .sort_by("part")
    )
    weights = shards["weights"].combine_chunks().flatten().to_numpy().astype(np.float32)
    return replace(network, weights=weights) if len(weights) else network
