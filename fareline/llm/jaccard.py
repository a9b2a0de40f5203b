"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under several global orderings.

Under any global shingle ordering, two sufficiently similar sets have overlapping prefixes. Every ordering used here
puts rarer shingles first; they differ in how they rank shingles of similar frequency. The first ordering generates
candidate pairs, the others filter them, and only the remaining pairs are intersected. Shingles unique to one document
sort first in every ordering, so most documents have only unique shingles in their prefixes and are pruned within
their block.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
    run_starts,
)
from fareline.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from fareline.llm.components import find_connected_components
from fareline.llm.frames import (
    Columns,
    checkpoint_and_clean_shuffles,
    with_group_totals,
)
from fareline.llm.hashing import mix64, rolling_hash
from fareline.llm.tally import MESSAGE_SCHEMA, BlockAggregator, prefilter_key_bits
from fareline.llm.words import TokenizedTexts

_HOLDERS_PER_TASK = 256
_BYTES_PER_WORD = 6


class JaccardJoin:
    """Link documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle. A text that is
    null or has no words has no shingles or links. Rows with a null ``doc_id`` are dropped. Rows with the same
    ``doc_id`` each get their own set and output row, but links refer only to the id. Other columns are ignored. A very
    long text results in one oversized block, and empty input produces empty output.

    ``members`` has each row's ``doc_id``, ``n_shingles`` and ``representative_id``, the smallest id with the same set.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        n_orderings: int = 3,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        if not 0 < threshold <= 1 or min(shingle_words, n_orderings) < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words and orders at least 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._orders = n_orderings
        blocks = BlockedCorpus(docs.select("doc_id", "text"), block_bytes)
        shingle_sets = checkpoint_and_clean_shuffles(
            _build_ordered_shingle_sets(
                blocks, shingle_words, self._threshold, n_orderings
            )
        )
        set_summaries = shingle_sets.select("doc_id", "n_shingles", "digest")
        linkable = with_group_totals(
            set_summaries.filter("digest IS NOT NULL"),
            "digest",
            "doc_id",
            representative_id=(F.min, F.col("doc_id")),
        )
        singletons = set_summaries.filter("digest IS NULL").withColumn(
            "representative_id", F.col("doc_id")
        )
        members = checkpoint_and_clean_shuffles(
            linkable.unionByName(singletons).hint("rebalance")
        )
        representatives = members.filter("doc_id = representative_id").select(
            "doc_id", "digest"
        )
        self._sets = checkpoint_and_clean_shuffles(
            shingle_sets.join(representatives, ["doc_id", "digest"], "semi").drop(
                "digest"
            )
        )
        self.members = members.select("doc_id", "n_shingles", "representative_id")

    def links(self) -> DataFrame:
        """Return every link between representatives as ``left_id`` < ``right_id`` and their ``similarity``.

        The number of links is quadratic in the size of a near-duplicate cluster. ``components`` skips most of them.
        """
        singleton_components = self._sets.withColumn("component_id", F.col("doc_id"))
        return self._verified(self._pairs_across(self._postings(singleton_components)))

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other rows each row links to, including its duplicates.

        Duplicates are not expanded: a link between two representatives counts once per member at its other end.
        Different sets whose representatives share an id count as one group.
        """
        group_sizes = self.members.groupBy("representative_id").agg(
            F.count_if(F.col("n_shingles") > 0).alias("copies")
        )
        edges = self.links().selectExpr(
            "stack(2, left_id, right_id, right_id, left_id) AS (one, other)"
        )
        neighbour_counts = (
            edges.distinct()
            .join(group_sizes.toDF("other", "copies"), "other")
            .select("one", "copies")
        )
        duplicate_counts = group_sizes.selectExpr(
            "representative_id", "copies - 1 AS copies"
        )
        counts = (
            duplicate_counts.union(neighbour_counts)
            .groupBy("representative_id")
            .agg(F.sum("copies").alias("n_links"))
        )
        return self.members.join(counts, "representative_id").selectExpr(
            *self.members.columns, "if(n_shingles > 0, n_links, 0) AS n_links"
        )

    def components(self) -> DataFrame:
        """Return ``members`` with ``component_id``, the smallest id in each row's connected component.

        Each set is first compared with a single leader, which connects most of a large cluster. All candidate pairs
        that still span different components are then verified, so no link that could affect the result is missed.
        """
        prefixes = self._sets.select("doc_id", "n_shingles", "n_shared", "prefix_0")
        leader_pairs = self._pairs_with_leaders(
            self._postings(prefixes.withColumn("component_id", F.col("doc_id")))
        )
        roots = find_connected_components(
            self._verified(leader_pairs).select("left_id", "right_id")
        )
        remaining_links = self._verified(
            self._pairs_across(
                self._postings(_with_component_id(prefixes, "doc_id", roots))
            )
        )
        roots = find_connected_components(
            roots.union(remaining_links.select("left_id", "right_id"))
        )
        labelled = _with_component_id(self.members, "representative_id", roots)
        return labelled.select(
            "doc_id", "n_shingles", "component_id", "representative_id"
        )

    def _enough(
        self, overlap: Column, left_size_col: str, right_size_col: str
    ) -> Column:
        """Check whether ``overlap`` meets the Jaccard threshold for the two set sizes, using integer arithmetic."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator)
            >= (F.col(left_size_col) + F.col(right_size_col)) * numerator
        )

    @staticmethod
    def _postings(shingle_sets: DataFrame) -> DataFrame:
        """Build an inverted index of the first prefixes, with each shingle's posting count (``holders``) and ``leader``.

        ``room`` counts the shingles from this position onward, an upper bound on the overlap if this is the first
        common shingle. The leader has the highest ratio of ``room`` to set size, so it is the least modified document
        in a near-duplicate cluster.
        """
        exploded = shingle_sets.select(
            "doc_id", "component_id", "n_shingles", "n_shared", F.posexplode("prefix_0")
        )
        postings = exploded.selectExpr(
            "col AS shingle",
            "doc_id",
            "component_id",
            "n_shingles",
            "n_shared - pos AS room",
        )
        leader_sort_key = F.expr(
            "struct(-room / n_shingles AS rank, doc_id, component_id, n_shingles, room)"
        )
        return with_group_totals(
            postings,
            "shingle",
            "doc_id",
            leader=(F.min, leader_sort_key),
            holders=(F.sum, F.lit(1)),
            first_component=(F.min, F.col("component_id")),
            last_component=(F.max, F.col("component_id")),
        ).filter("first_component != last_component")

    def _pairs_with_leaders(self, postings: DataFrame) -> DataFrame:
        is_candidate = self._enough(
            F.least("room", "leader.room"), "n_shingles", "leader.n_shingles"
        )
        candidates = postings.filter(
            is_candidate & (F.col("doc_id") != F.col("leader.doc_id"))
        )
        return candidates.groupBy(F.col("doc_id").alias("left_id")).agg(
            F.min("leader")["doc_id"].alias("right_id")
        )

    def _pairs_across(self, postings: DataFrame) -> DataFrame:
        """Return cross-component candidate pairs. At least one side of each pair is outside the leader's component."""
        n_salt_buckets = F.ceil(F.col("holders") / _HOLDERS_PER_TASK)
        outside_leader_component = F.col("component_id") != F.col("leader.component_id")
        flagged_postings = checkpoint_and_clean_shuffles(
            postings.select(
                "shingle",
                "doc_id",
                "component_id",
                "n_shingles",
                "room",
                n_salt_buckets.alias("parts"),
                outside_leader_component.alias("stray"),
            )
        )
        replicated_postings = flagged_postings.filter("stray").withColumn(
            "part", F.expr("explode(sequence(0, parts - 1))")
        )
        salted_postings = flagged_postings.withColumn(
            "part", F.expr("pmod(xxhash64(doc_id), parts)")
        )
        return (
            replicated_postings.alias("one")
            .join(salted_postings.alias("other"), ["shingle", "part"])
            .filter("one.component_id != other.component_id")
            .filter(
                self._enough(
                    F.least("one.room", "other.room"),
                    "one.n_shingles",
                    "other.n_shingles",
                )
            )
            .selectExpr(
                "least(one.doc_id, other.doc_id) AS left_id",
                "greatest(one.doc_id, other.doc_id) AS right_id",
            )
            .distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that pass the other orderings' prefix filters and meet the similarity threshold."""
        joined = pairs.join(
            self._sets.alias("one"), F.expr("left_id = one.doc_id")
        ).join(self._sets.alias("other"), F.expr("right_id = other.doc_id"))
        filters = [
            f"arrays_overlap(one.prefix_{order}, other.prefix_{order})"
            for order in range(1, self._orders)
        ]
        passes_filters = F.expr(" AND ".join(filters) or "true")
        overlap = F.when(
            passes_filters, F.size(F.array_intersect("one.shared", "other.shared"))
        )
        similarity = overlap / (
            F.col("one.n_shingles") + F.col("other.n_shingles") - overlap
        )
        verified_pairs = joined.filter(
            self._enough(overlap, "one.n_shingles", "other.n_shingles")
        )
        return verified_pairs.select(
            "left_id", "right_id", similarity.alias("similarity")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its columns.

    Rows with a null ``doc_id`` are dropped. Rows with the same ``doc_id`` are deduplicated, keeping the greatest text.
    Texts that are null or have no words are all kept, since they have no links. See ``JaccardJoin`` for other details.
    """
    components = JaccardJoin(docs, shingle_words, threshold).components()
    canonical_docs = docs.join(
        components.filter("doc_id = component_id").select("doc_id"), "doc_id", "semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("text"))
    )
    ranked = canonical_docs.select(
        F.struct(docs["*"]).alias("row"), row_number.alias("place")
    )
    return ranked.filter("place = 1").select("row.*")


def _with_component_id(rows: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF(node_col, "component_id"), node_col, "left")
    return joined.withColumn("component_id", F.coalesce("component_id", node_col))


def _build_ordered_shingle_sets(
    blocks: BlockedCorpus, width: int, threshold: Fraction, n_orderings: int
) -> DataFrame:
    """Compute each document's set size and, for linkable documents, the set digest, shared shingles and prefixes."""
    aggregator = BlockAggregator(
        blocks.count, key_bits=prefilter_key_bits(blocks.total_bytes // _BYTES_PER_WORD)
    )

    def count_shingles(block: Block) -> Columns:
        _, shingles = _hash_shingles(block.texts, width)
        return aggregator.parcels(
            block.number, shingles, np.ones(len(shingles), np.int64)
        )

    def build_sets(block: Block, responses: pa.Table) -> Columns:
        rows, shingles = _hash_shingles(block.texts, width)
        (doc_freqs,) = aggregator.totals(
            responses, shingles, np.ones(len(shingles), np.int64)
        )
        sizes = np.bincount(rows, minlength=len(block.texts))
        n_shared = np.bincount(rows[doc_freqs > 1], minlength=len(block.texts))
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        prefix_sizes = (n_shared - min_overlap.clip(1) + 1).clip(0)
        linkable = prefix_sizes > 0

        keep_mask = (doc_freqs > 1) & linkable[rows]
        rows, shingles, doc_freqs, offsets = (
            rows[keep_mask],
            shingles[keep_mask],
            doc_freqs[keep_mask],
            lengths_to_offsets(n_shared * linkable),
        )
        prefix_indices = expand_ranges(offsets[:-1], prefix_sizes)
        prefix_offsets = lengths_to_offsets(prefix_sizes)
        prefixes = [
            shingles[
                _argsort_shingles(rows, shingles, doc_freqs, order)[prefix_indices]
            ]
            for order in range(n_orderings)
        ]
        unique_markers = np.where(
            n_shared < sizes, mix64(block.doc_ids) + mix64(sizes, seed=1), np.uint64(0)
        )
        return {
            "doc_id": block.doc_ids,
            "n_shingles": sizes,
            "n_shared": n_shared,
            "digest": pc.if_else(
                linkable, _compute_set_digests(shingles, offsets, unique_markers), None
            ),
            "shared": to_list_array(shingles.view(np.int64), offsets),
            **{
                f"prefix_{n}": to_list_array(prefix.view(np.int64), prefix_offsets)
                for n, prefix in enumerate(prefixes)
            },
        }

    prefix_columns = ", ".join(
        f"prefix_{order} array<long>" for order in range(n_orderings)
    )
    schema = f"doc_id long, n_shingles long, n_shared long, digest binary, shared array<long>, {prefix_columns}"
    return blocks.apply_with(
        aggregator.answers(blocks.apply(count_shingles, MESSAGE_SCHEMA)),
        build_sets,
        schema,
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct shingles, ordered by row."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than the shingle width still forms a single shingle.
    padded_offsets = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[expand_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = mix64(
        rolling_hash(padded, width)[expand_ranges(padded_offsets[:-1], counts)]
    )
    dedup_keys = shingles + np.repeat(mix64(np.arange(len(counts))), counts)
    sort_indices = np.argsort(dedup_keys)
    keep_mask = np.zeros(len(sort_indices), bool)
    keep_mask[sort_indices[run_starts(dedup_keys[sort_indices])]] = True
    return (
        offsets_to_row_indices(lengths_to_offsets(counts))[keep_mask],
        shingles[keep_mask],
    )


def _argsort_shingles(
    rows: np.ndarray, shingles: np.ndarray, holders: np.ndarray, order: int
) -> np.ndarray:
    """Return indices that sort each row's shingles by log2 document frequency bucket, then by the ordering's hash."""
    freq_buckets = np.log2(holders).astype(np.uint64)
    sort_indices = np.argsort(freq_buckets << 58 | mix64(shingles, order) >> 6)
    return sort_indices[
        np.sort(rows[sort_indices] << 32 | np.arange(len(rows))) & 0xFFFFFFFF
    ]


def _compute_set_digests(
    shared: np.ndarray, offsets: np.ndarray, unique_markers: np.ndarray
) -> pa.Array:
    """Compute 128-bit digests that match for equal sets. Shingles unique to a set are represented by its marker."""
    halves = []
    for seed in range(2):
        cumulative_sums = np.concatenate(
            (np.zeros(1, np.uint64), np.cumsum(mix64(shared, seed)))
        )
        halves.append(np.diff(cumulative_sums[offsets]) + mix64(unique_markers, seed))
    return to_binary_array(np.column_stack(halves).ravel(), 2 * np.arange(len(offsets)))
