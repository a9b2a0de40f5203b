"""Partition a corpus into task-sized blocks for algorithms that make several passes over the texts.

Texts are shuffled once, by a hash of their id, so a large source or group of duplicates does not cause skew. Later
passes in the same query reuse that shuffle output, together with the messages that other tasks sent to the block.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.llm.frames import Columns, arrow_schema, to_arrow_table

BLOCK_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 64


def estimate_row_bytes() -> Column:
    """Estimate a document's bytes for block sizing. Includes a fixed overhead, since even empty rows use memory."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    )


class Block:
    """The documents of one block within a task, sorted so their order is deterministic across passes and retries."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number: int = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"].to_numpy()
        self.texts: pa.Array = rows["text"].combine_chunks()
        self.other_columns = rows["other_columns"]


class BlockedCorpus:
    """Documents with a non-null id, hashed into ``count`` blocks of about ``block_bytes``. Texts are never split."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        docs = docs.filter(F.col("doc_id").isNotNull())
        self.total_bytes: int = docs.agg(F.sum(estimate_row_bytes())).first()[0] or 0
        self.count = self.total_bytes // block_bytes + 1
        self._columns = docs.columns
        self._rows = docs.select(
            self.block_of("doc_id").alias("block"),
            F.col("doc_id").cast("long"),
            F.col("text").cast("string"),
            F.struct("*").dropFields("text").alias("other_columns"),
        ).repartition("block")

    def block_of(self, id_col: str) -> Column:
        """Return the block number for the document id in ``id_col``."""
        return F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(self.count))

    def apply(self, func: Callable[[Block], Columns], columns: str) -> DataFrame:
        """Apply ``func`` to each block, with ``columns`` as the output schema."""
        schema = arrow_schema(columns)
        return self._grouped().applyInArrow(
            lambda rows: to_arrow_table(func(Block(rows)), schema), columns
        )

    def apply_with(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        columns: str | StructType,
    ) -> DataFrame:
        """Cogroup the documents with ``messages`` on ``block`` and apply ``func`` to each block and its messages."""
        schema = arrow_schema(columns)
        cogrouped = self._grouped().cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, msgs: to_arrow_table(func(Block(rows), msgs), schema), columns
        )

    def rewrite(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        columns: str,
    ) -> DataFrame:
        """Add or replace document columns with the output of ``func``, which must include ``text``."""
        output_schema = StructType.fromDDL(columns)
        rewritten = self.apply_with(
            messages,
            lambda block, msgs: {
                **func(block, msgs),
                "other_columns": block.other_columns,
            },
            StructType([*output_schema, self._rows.schema["other_columns"]]),
        )
        passthrough_cols = {
            name.lower(): F.col("other_columns")[name].alias(name)
            for name in self._columns
        }
        return rewritten.select(
            *(
                passthrough_cols | {name: F.col(name) for name in output_schema.names}
            ).values()
        )

    def _grouped(self) -> GroupedData:
        # Copy the DataFrame on each use so Spark does not treat two passes as an ambiguous self-join.
        return self._rows.toDF(*self._rows.columns).groupBy("block")
