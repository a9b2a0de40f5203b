"""A Parquet table with one row per key and month that supports upserts through merge-on-read.

Late-arriving rows are spread across all earlier months, so rewriting the affected partitions would
quickly amount to rewriting the whole table. Instead, each change writes only its new rows and the
keys it replaces, and reads anti-join the two:

    rows/change_no=<n>/<month column>=<month>/
    replaced/change_no=<n>/<month column>=<month>/
    _finished/<n>.<name>

A change is committed once its marker exists. The next change overwrites any uncommitted output.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from fareline.operators.combine import (
    get_broadcast_threshold,
    join_null_safe,
    union_all,
)
from fareline.operators.conform import conform_to_schema
from fareline.sources.files import FileSystemClient
from fareline.sources.scratch import (
    TABLE_OPTIONS,
    create_empty_df,
    scratch_folder,
    stored,
    written_unsorted,
)

_CHANGE_NO_FIELD = StructField("change_no", IntegerType())
_COMPACTION = "compaction"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# There are too few months to balance the write tasks, so each month is salted into slices first.
_MIN_SLICES_PER_MONTH = 4
# About 400,000 keys, which are much larger when broadcast than in Parquet.
_SMALL_KEY_SET_BYTES = 2 * 1024**2

Rewrite = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A single-writer, merge-on-read table stored in one directory and partitioned by month.

    Input rows must match ``schema``. If given, ``expand`` derives the stored columns from them
    just before the write, so that merges sort and shuffle narrow rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        month_column: str,
        expand: Rewrite = lambda rows: rows,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.month_column = month_column
        self._identity = [*keys, month_column]
        self._expand = expand
        self._no_rows = expand(create_empty_df(spark, schema))
        self._files = FileSystemClient(spark)

    def read(self, months: Column | None = None, as_of: int | None = None) -> DataFrame:
        """Return the current rows, or the snapshot at change ``as_of``, which later changes do not affect.

        The ``months`` predicate prunes both sides of the anti-join. A table that was never written reads as empty.
        """
        change_nos = self._changes_in_effect(as_of)
        if not change_nos:
            return self._no_rows
        return union_all(self._current_rows(change_nos, months)).selectExpr(
            *self._no_rows.columns
        )

    def exists(self) -> bool:
        """Return whether any change has been committed, even an empty one."""
        return bool(self._finished_changes())

    def last_change(self) -> int:
        """Return the latest committed change number, or 0 if there is none."""
        return max(self._finished_changes(), default=0)

    def months_changed_since(self, change_no: int) -> list[Column]:
        """Return the non-null months with rows added or replaced after ``change_no``, without scanning data."""
        later_changes = range(change_no + 1, self.last_change() + 1)
        return _to_date_literals(
            _parse_partition_months(
                self._month_folders("rows", later_changes)
                + self._month_folders("replaced", later_changes)
            )
        )

    def upsert(
        self,
        rows: DataFrame,
        resolve: Rewrite | None = None,
        name: str | None = None,
        from_files: bool = False,
    ) -> None:
        """Insert rows with new keys and replace existing rows with matching keys.

        With ``resolve``, duplicate keys are allowed and new rows need not take precedence: it receives the new and
        matching existing rows and returns one row per key. An upsert with a ``name`` is applied only once.

        The input is staged so that it is computed once. Set ``from_files`` for rows read directly from immutable files:
        only their keys are staged, and only for months already in the table, since no others can match.
        """
        with scratch_folder(self.spark, "upsert") as staging_dir:
            keys, months = rows.select(*self._identity), None
            if self.exists():
                if from_files:
                    in_existing_months = self.months_of(
                        self._month_folders("rows", self._changes_in_effect())
                    )
                    keys = stored(keys.filter(in_existing_months), staging_dir)
                else:
                    rows = stored(rows, staging_dir)
                    keys = rows.select(*self._identity)
                months = self.months_of(keys)
            self.revise(
                name or f"upsert-{uuid.uuid4().hex}",
                matching=keys,
                revised=lambda existing_df: (
                    resolve(existing_df.unionByName(rows)) if resolve else rows
                ),
                months=months,
            )

    def months_of(self, rows: DataFrame | Sequence[str]) -> Column:
        """Build a predicate for the months in a DataFrame or in partition paths. Paths are parsed, not scanned."""
        month_col = F.col(self.month_column)
        if isinstance(rows, DataFrame):
            # Collect as strings, since a faulty clock can produce a year outside Python's date range.
            names = {
                name
                for (name,) in rows.select(month_col)
                .distinct()
                .select(month_col.cast("string"))
                .collect()
            }
        else:
            names = _parse_partition_months(rows)
        in_months = month_col.isin(_to_date_literals(names))
        return in_months | month_col.isNull() if None in names else in_months

    def revise(
        self,
        name: str,
        matching: DataFrame,
        revised: Rewrite,
        months: Column | None = None,
        candidates: Rewrite = lambda rows: rows,
    ) -> None:
        """Replace matching rows with the result of applying ``revised`` to them, exactly once per ``name``.

        A row matches if it is in ``months``, passes the ``candidates`` filter and joins to ``matching`` on all of
        that DataFrame's columns. Matches are found by key alone, and only their partitions are read in full.
        """
        changes = self._finished_changes()
        if name in changes.values():
            return
        change_no = max(changes, default=0) + 1
        outdated_df = create_empty_df(self.spark, self.schema)
        if changes:
            candidate_df = candidates(self.read(months))
            matched_df = join_null_safe(
                candidate_df, matching.distinct(), matching.columns, "semi"
            )
            self._write(
                "replaced",
                change_no,
                self._by_month(matched_df.select(*self._identity)),
            )
            pruned_df = candidate_df.filter(
                self.months_of(self._month_folders("replaced", [change_no]))
            )
            outdated_df = conform_to_schema(
                union_all(self._join_replaced(pruned_df, [change_no], "semi")),
                self.schema,
            )
        self._finish(
            change_no, name, self._expand(self._by_month(revised(outdated_df)))
        )

    def rebuild(self, keys: DataFrame, source: DataFrame, resolve: Rewrite) -> None:
        """Recompute ``keys`` by applying ``resolve`` to their ``source`` rows, deleting keys that have none.

        The result does not depend on existing rows, so the table is not scanned. The source is read once.
        """
        change_no = self.last_change() + 1
        self._write(
            "replaced",
            change_no,
            self._by_month(keys.select(*self._identity).distinct()),
        )
        candidate_df = source.filter(
            self.months_of(self._month_folders("replaced", [change_no]))
        )
        resolved_df = self._resolve_replaced(candidate_df, change_no, resolve)
        self._finish(
            change_no,
            f"rebuild-{uuid.uuid4().hex}",
            self._expand(self._by_month(resolved_df)),
        )

    def compact(self, least_changes: int = 1) -> None:
        """Rewrite the current rows as one plain Parquet table if at least ``least_changes`` follow the base change.

        Reads then need no join. After the commit, the ``superseded_folders`` are no longer part of the table.
        Rows of the base change are already partitioned by month, so they are copied without another shuffle.
        """
        change_nos = self._changes_in_effect()
        if len(change_nos) > least_changes:
            unshuffled_df, *shuffled_dfs = self._current_rows(change_nos)
            is_base = F.col("change_no") == change_nos[0]
            rebalanced_df = self._by_month(
                union_all([unshuffled_df.filter(~is_base), *shuffled_dfs])
            )
            current_df = (
                unshuffled_df.filter(is_base)
                .unionByName(rebalanced_df)
                .selectExpr(*self._no_rows.columns)
            )
            with written_unsorted(current_df) as rows:
                self._finish(change_nos[-1] + 1, _COMPACTION, rows)

    def plain_folder(self) -> str | None:
        """Return the directory holding exactly the current rows, if there is one, as after a compaction."""
        change_nos = self._changes_in_effect()
        return self._folder("rows", change_nos[0]) if len(change_nos) == 1 else None

    def superseded_folders(self) -> list[str]:
        """List the directories that predate the last compaction. They can be deleted once no reader is using them."""
        superseded_changes = range(1, min(self._changes_in_effect(), default=1))
        paths = [
            self._folder(kind, change_no)
            for kind in ("rows", "replaced")
            for change_no in superseded_changes
        ]
        return list(filter(self._files.exists, paths))

    def _changes_in_effect(self, as_of: int | None = None) -> range:
        changes = {
            n: name
            for n, name in self._finished_changes().items()
            if as_of is None or n <= as_of
        }
        base_change_no = max(
            (change_no for change_no, name in changes.items() if name == _COMPACTION),
            default=1,
        )
        return range(base_change_no, max(changes, default=0) + 1)

    def _folder(self, kind: str, change_no: int) -> str:
        return f"{self.path}/{kind}/change_no={change_no}"

    def _month_folders(self, kind: str, change_nos: Sequence[int]) -> list[str]:
        return [
            entry.path
            for change_no in change_nos
            for entry in self._files.matching(f"{self._folder(kind, change_no)}/*")
        ]

    def _scan(
        self, kind: str, fields: Sequence[StructField], paths: Sequence[str]
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType([*fields, _CHANGE_NO_FIELD])).option(
            "basePath", f"{self.path}/{kind}"
        )
        return reader.parquet(*paths)

    def _replaced_keys(self, paths: Sequence[str]) -> DataFrame:
        keys = self._scan(
            "replaced", [self.schema[name] for name in self._identity], paths
        )
        return keys.withColumnRenamed("change_no", "replaced_in")

    def _current_rows(
        self, change_nos: Sequence[int], months: Column | None = None
    ) -> list[DataFrame]:
        rows = self._scan(
            "rows",
            self._no_rows.schema.fields,
            [self._folder("rows", change_no) for change_no in change_nos],
        )
        return self._join_replaced(
            rows, change_nos[1:], "anti", "change_no < replaced_in", months
        )

    def _join_replaced(
        self,
        rows: DataFrame,
        change_nos: Sequence[int],
        how: str,
        extra_condition: str = "true",
        months: Column | None = None,
    ) -> list[DataFrame]:
        """Semi- or anti-join with the keys replaced by the given changes, returning one or two DataFrames.

        The first covers months with few enough keys to broadcast. The second covers months with large
        key sets, such as the month of a corrected file, and is the only one that may need a shuffle.
        """
        month_filter = F.lit(True) if months is None else months

        def join_with_keys(df: DataFrame, key_paths: Sequence[str]) -> DataFrame:
            if not key_paths:
                return df.filter(month_filter if how == "anti" else "false")
            keys = self._replaced_keys(key_paths).filter(month_filter)
            return join_null_safe(
                df.filter(month_filter), keys, self._identity, how, extra_condition
            )

        small_key_paths, large_key_paths = self._key_folders(change_nos)
        if not large_key_paths:
            return [join_with_keys(rows, small_key_paths)]
        has_large_key_set = F.coalesce(self.months_of(large_key_paths), F.lit(False))
        return [
            join_with_keys(rows.filter(~has_large_key_set), small_key_paths),
            join_with_keys(rows.filter(has_large_key_set), large_key_paths),
        ]

    def _resolve_replaced(
        self, source: DataFrame, change_no: int, resolve: Rewrite
    ) -> DataFrame:
        """Apply ``resolve`` to the rows whose keys a change replaced, for a source not partitioned by month.

        A split join would fully scan such a source twice. Instead, months with small key sets are filtered during
        the scan and the others only after ``resolve``, so that duplicates of a hot key are never shuffled.
        """
        small_key_paths, large_key_paths = self._key_folders([change_no])
        if not (small_key_paths and large_key_paths):
            return resolve(union_all(self._join_replaced(source, [change_no], "semi")))
        joined_df = join_null_safe(
            source, self._replaced_keys(small_key_paths), self._identity, "left"
        )
        candidate_df = joined_df.filter(
            F.col("replaced_in").isNotNull() | self.months_of(large_key_paths)
        ).drop("replaced_in")
        return join_null_safe(
            resolve(candidate_df),
            self._replaced_keys(small_key_paths + large_key_paths),
            self._identity,
            "semi",
        )

    def _key_folders(self, change_nos: Sequence[int]) -> tuple[list[str], list[str]]:
        """Split the replaced-key paths into as many months as fit in one broadcast, and the remaining months."""
        max_bytes = min(get_broadcast_threshold(self._no_rows), _SMALL_KEY_SET_BYTES)
        change_paths = [self._folder("replaced", change_no) for change_no in change_nos]
        if sum(map(self._files.size, change_paths)) <= max_bytes:
            return change_paths, []
        entries = [
            entry
            for change_path in change_paths
            for entry in self._files.matching(f"{change_path}/*")
        ]
        bytes_by_month = Counter()
        for entry in entries:
            bytes_by_month[entry.name] += self._files.size(entry.path)
        months_by_size = sorted(bytes_by_month, key=bytes_by_month.get)
        cumulative_bytes = dict(
            zip(
                months_by_size,
                accumulate(map(bytes_by_month.get, months_by_size)),
                strict=True,
            )
        )
        small_key_paths = [
            entry.path for entry in entries if cumulative_bytes[entry.name] <= max_bytes
        ]
        return small_key_paths, [
            entry.path for entry in entries if cumulative_bytes[entry.name] > max_bytes
        ]

    def _write(self, kind: str, change_no: int, rows: DataFrame) -> None:
        writer = (
            rows.write.mode("overwrite")
            .options(**TABLE_OPTIONS)
            .partitionBy(self.month_column)
        )
        writer.parquet(self._folder(kind, change_no))

    def _by_month(self, rows: DataFrame) -> DataFrame:
        # Unlike repartitioning, rebalancing lets adaptive query execution split a large month across many tasks.
        salted_df = rows.withColumn(
            "_slice", F.pmod(F.xxhash64(*self.keys), F.lit(_MIN_SLICES_PER_MONTH))
        )
        rebalanced_df = salted_df.hint("rebalance", self.month_column, "_slice").drop(
            "_slice"
        )
        return rebalanced_df.sortWithinPartitions(self.month_column)

    def _finish(self, change_no: int, name: str, rows: DataFrame) -> None:
        self._write("rows", change_no, rows)
        self._files.touch(f"{self.path}/_finished/{change_no}.{name}")

    def _finished_changes(self) -> dict[int, str]:
        markers = (
            entry.name.split(".", 1)
            for entry in self._files.matching(f"{self.path}/_finished/*")
        )
        return {int(change_no): name for change_no, name in markers}


def _parse_partition_months(paths: Iterable[str]) -> set[str | None]:
    names = (unquote(path.rpartition("=")[2]) for path in paths)
    return {None if name == _NULL_PARTITION else name for name in names}


def _to_date_literals(names: set[str | None]) -> list[Column]:
    return [F.lit(name).cast("date") for name in sorted(names - {None})]
