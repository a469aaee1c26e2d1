"""Partitioned Parquet tables with cheap, atomic updates that never block readers.

Each write creates a new folder and then commits a journal entry listing all current folders, so a job that fails
before the commit leaves the table unchanged. A merge writes only the incoming rows, as a delta. Deltas are merged
with the base files on read and written into them by compaction. Only one writer per table is supported at a time.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, lit, spark_partition_id
from pyspark.sql.types import LongType, StringType, StructType

from quotemill.functions.dates import SECONDS_PER_DAY
from quotemill.operators.joins import split_by_keys
from quotemill.schema import build_schema
from quotemill.settings import FILE_ROWS, MAX_DELTAS, SMALL_FILE_BYTES
from quotemill.sources import files
from quotemill.sources.journal import Journal
from quotemill.sources.tables import empty_table

# Write sequence number: rows from later writes have higher values.
WRITE_NO_COL = "write_no"
_PARTITION_COL = "partition"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = "40"
# Auto-compaction rewrites a partition only when its ratio of delta rows to base rows reaches this threshold.
_REWRITE_THRESHOLD = 0.25


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, unique key and SQL partition expression.

    Rows with the same key must map to the same partition. An existing table keeps its original partition
    expression. Merging requires `resolve`, which reduces rows to one per key and must be safe to reapply to its
    own output. Resolved rows that match the SQL predicate `deleted` are tombstones and are excluded from the table.
    """

    schema: StructType
    key: Sequence[str]
    partition_by: str
    resolve: Callable[[DataFrame], DataFrame] | None = None
    deleted: str = "false"


def partition_by_period(period: str, date_col: str = "date") -> str:
    """Return a SQL expression to partition by 'year', 'month' or 'day': '2024', '2024-03', '2024-03-01' or 'undated'."""
    name_length = {"year": 4, "month": 7, "day": 10}[period]
    return f"coalesce(left(cast({date_col} AS string), {name_length}), 'undated')"


def partition_by_week(timestamp_col: str) -> str:
    """Return a SQL expression to partition by weeks since the epoch, which is independent of the time zone."""
    return f"floor(unix_seconds({timestamp_col}) / {7 * SECONDS_PER_DAY})"


def is_versioned(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains a versioned table."""
    return files.exists(spark, f"{path}/journal")


class MergeResult(NamedTuple):
    """The partitions affected by a merge, and its `updates` read back from storage."""

    partitions: list[str]
    updates: DataFrame


class VersionedTable:
    """A table as of its latest journal entry. Reopen it to see commits from other processes."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._journal = Journal(spark, f"{path}/journal")
        self._written = set()

    @property
    def exists(self) -> bool:
        return self._journal.number > 0

    @property
    def version(self) -> int:
        """The current version, incremented by each merge or replace."""
        return self._state["version"]

    @property
    def versions(self) -> range:
        """The versions that can still be read."""
        return range(self._state["oldest"], self.version + 1)

    @property
    def stamps(self) -> dict[str, str]:
        """A change token per partition, updated whenever its rows may have changed."""
        return self._state["stamps"]

    @property
    def notes(self) -> dict:
        """The commit metadata of the latest version."""
        return self._state["notes"]

    def partitions_in(self, *periods: str) -> list[str]:
        """Return the existing `partition_by_period` partitions within the given periods, such as '2024'."""
        return [name for name in self.stamps if name.startswith(periods)]

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot of `partitions` (default: all) at `version` (default: latest), unaffected by later writes.

        Regardless of delta size, only rows whose key appears in a delta are shuffled, plus a few false positives.
        """
        state = self._state_of(self.version if version is None else version)
        requested_partitions = set(
            state["stamps"] if partitions is None else partitions
        )
        delta_partitions = requested_partitions & _count_delta_rows(state).keys()
        df = self._bases(state, requested_partitions - delta_partitions)
        if delta_partitions:
            unshuffled_df, shuffled_df = self._resolved(state, delta_partitions)
            df = df.union(unshuffled_df).union(shuffled_df)
        return self._undeleted(df)

    def create(self, df: DataFrame) -> None:
        """Create the table with `df` as version 0, shuffling only if needed to avoid small files."""
        if self.exists:
            raise FileExistsError(f"There is already a table at {self.path}")
        labelled_df = self._labelled(df)
        avg_file_rows = (
            labelled_df.groupBy(spark_partition_id(), _PARTITION_COL)
            .count()
            .agg(avg("count"))
            .first()[0]
            or 0
        )
        bases = self._write_bases(
            labelled_df
            if avg_file_rows >= FILE_ROWS.get(self.spark)
            else self._gathered(df)
        )
        self._journal.add(self._state | {"bases": bases, "stamps": bases})

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        notes: dict | None = None,
    ) -> None:
        """Overwrite `partitions` (default: the whole table) with `df`, which may also add new partitions."""
        retained = _exclude_partitions(
            self._state, self.stamps if partitions is None else partitions
        )
        bases = self._write_bases(self._gathered(df))
        if conflicting_partitions := sorted(bases.keys() & retained["stamps"].keys()):
            raise ValueError(
                f"Rows belong to partitions that are not being replaced: {conflicting_partitions}"
            )
        self._add_version(
            notes,
            bases=retained["bases"] | bases,
            deltas=retained["deltas"],
            stamps=retained["stamps"] | bases,
        )

    def merge(self, updates: DataFrame, notes: dict | None = None) -> MergeResult:
        """Upsert `updates` as a delta that the layout resolves on read, without reading or rewriting existing rows.

        Runs compaction first if the number of deltas has reached `MAX_DELTAS`.
        """
        if len(self._state["deltas"]) >= MAX_DELTAS.get(self.spark):
            self.compact(_REWRITE_THRESHOLD)
        new_delta = self._write_delta(updates)
        deltas = [
            delta for delta in (*self._state["deltas"], new_delta) if delta["rows"]
        ]
        self._add_version(
            notes,
            deltas=deltas,
            stamps=self.stamps | dict.fromkeys(new_delta["rows"], new_delta["folder"]),
        )
        return MergeResult(
            list(new_delta["rows"]),
            self._load([new_delta["folder"]], self.layout.schema),
        )

    def compact(self, min_delta_ratio: float = 0) -> None:
        """Rewrite partitions whose delta-to-base row ratio is at least `min_delta_ratio`, applying their deltas.

        The remaining deltas are combined into one. The table's contents and version do not change.
        """
        state = self._state
        delta_counts = _count_delta_rows(self._state)
        if not delta_counts:
            return
        base_df = self._labelled(
            self._bases(state, delta_counts if min_delta_ratio else ())
        )
        base_counts = dict(base_df.groupBy(_PARTITION_COL).count().collect())
        to_rewrite = {
            name
            for name, count in delta_counts.items()
            if count >= min_delta_ratio * base_counts.get(name, 0)
        }
        bases = _exclude_partitions(state, to_rewrite)["bases"] | (
            self._fold(state, to_rewrite) if to_rewrite else {}
        )
        remaining = delta_counts.keys() - to_rewrite
        deltas = (
            [self._write_delta(self.layout.resolve(self._deltas(state, remaining)))]
            if remaining
            else []
        )
        self._journal.add(state | {"bases": bases, "deltas": deltas})

    def expire(self, keep_versions: int) -> None:
        """Expire all but the latest `keep_versions` versions and delete unreferenced folders written by this instance.

        Folders from earlier runs are never deleted here; `unused_folders` lists them.
        """
        if keep_versions < 1:
            raise ValueError("At least the newest version must be kept")
        if len(self.versions) > keep_versions:
            self._journal.add(self._state | {"oldest": self.versions[-keep_versions]})
        for folder in self._written - self._used_folders():
            files.remove_folder(self.spark, f"{self.path}/{folder}")
            self._written.remove(folder)

    def unused_folders(self) -> list[str]:
        """List the folders that no retained version references, including those left by interrupted writes."""
        write_folders = [
            f"data/{name}" for name in files.list_names(self.spark, f"{self.path}/data")
        ]
        data_folders = {
            folder
            for write_folder in write_folders
            for folder in self._partition_folders(write_folder).values()
        }
        data_folders |= {
            write_folder
            for write_folder in write_folders
            if write_folder.endswith(".delta")
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(data_folders - self._used_folders())
        ]

    @property
    def _state(self) -> dict:
        return self._journal.latest or self._empty_state()

    def _empty_state(self) -> dict:
        contents = {"bases": {}, "deltas": [], "stamps": {}, "notes": {}}
        return {
            "version": 0,
            "oldest": 0,
            "partition_by": self.layout.partition_by,
        } | contents

    def _states(self) -> Iterator[dict]:
        """Yield the journal entry of each retained version, newest first."""
        state = self._state
        yield state
        while state["version"] > self.versions.start:
            state = (
                self._journal.entry(state["previous"])
                if state["previous"]
                else self._empty_state()
            )
            yield state

    def _state_of(self, version: int) -> dict:
        if version not in self.versions:
            available_versions_msg = (
                f"{self.path} has versions {self.versions.start} to {self.version}"
            )
            raise LookupError(
                f"Version {version} has expired or never existed; {available_versions_msg}"
            )
        return next(state for state in self._states() if state["version"] == version)

    def _used_folders(self) -> set[str]:
        referenced = set()
        for state in self._states():
            referenced.update(
                state["bases"].values(), (delta["folder"] for delta in state["deltas"])
            )
        return referenced

    def _add_version(self, notes: dict | None, **changes) -> None:
        commit_info = {
            "version": self.version + 1,
            "previous": self._journal.number,
            "notes": notes or {},
        }
        self._journal.add(self._state | commit_info | changes)

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_table(self.spark, schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _bases(self, state: dict, partitions: Collection[str]) -> DataFrame:
        return self._load(
            [folder for name, folder in state["bases"].items() if name in partitions],
            self.layout.schema,
        )

    def _deltas(self, state: dict, partitions: Collection[str]) -> DataFrame:
        """Read the delta rows of `partitions`, restricting each delta to the partitions the journal still lists for it."""
        active = [
            (delta, names)
            for delta in state["deltas"]
            if (names := delta["rows"].keys() & partitions)
        ]
        predicates = (
            (col(WRITE_NO_COL) == delta[WRITE_NO_COL])
            & col(_PARTITION_COL).isin(*names)
            for delta, names in active
        )
        schema = build_schema(
            self.layout.schema,
            **{WRITE_NO_COL: LongType(), _PARTITION_COL: StringType()},
        )
        return (
            self._load([delta["folder"] for delta, _ in active], schema)
            .filter(reduce(or_, predicates))
            .drop(_PARTITION_COL)
        )

    def _resolved(
        self, state: dict, partitions: Collection[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Merge base and delta rows, returning (rows read directly from the base files, shuffled rows)."""
        base_df = self._bases(state, partitions)
        delta_df = self._deltas(state, partitions)
        columns = self.layout.schema.names
        if state["bases"].keys().isdisjoint(partitions):
            return base_df, self.layout.resolve(delta_df).select(*columns)
        delta_row_count = sum(
            count
            for name, count in _count_delta_rows(state).items()
            if name in partitions
        )
        unresolved_df, false_positives_df, unshuffled_df = split_by_keys(
            base_df, delta_df, self.layout.key, delta_row_count
        )
        return unshuffled_df, self.layout.resolve(
            unresolved_df.fillna({WRITE_NO_COL: 0})
        ).select(*columns).union(false_positives_df)

    def _undeleted(self, df: DataFrame) -> DataFrame:
        return df.filter(f"NOT ({self.layout.deleted})")

    def _fold(self, state: dict, partitions: Collection[str]) -> dict[str, str]:
        """Compact deltas into new base files. Unchanged rows in large files are copied without a shuffle."""
        unshuffled_df, shuffled_df = map(
            self._undeleted, self._resolved(state, partitions)
        )
        if state["bases"].keys().isdisjoint(partitions):
            return self._write_bases(self._gathered(shuffled_df))
        is_small_file = col("_metadata.file_size") < SMALL_FILE_BYTES.get(self.spark)
        copied_df = self._labelled(unshuffled_df.filter(~is_small_file))
        return self._write_bases(
            copied_df.union(
                self._gathered(shuffled_df.union(unshuffled_df.filter(is_small_file)))
            )
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        partition = expr(self._state["partition_by"]).cast("string")
        return df.select(*self.layout.schema.names, partition.alias(_PARTITION_COL))

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it to avoid small files. Spark splits oversized partitions."""
        return self._labelled(df).hint("rebalance", _PARTITION_COL)

    def _partition_folders(self, write_folder: str) -> dict[str, str]:
        prefix = f"{_PARTITION_COL}="
        names = files.list_names(self.spark, f"{self.path}/{write_folder}")
        return {
            name.removeprefix(prefix): f"{write_folder}/{name}"
            for name in names
            if name.startswith(prefix)
        }

    def _write_bases(self, labelled_df: DataFrame) -> dict[str, str]:
        write_folder = f"data/{self._journal.number + 1}-{uuid.uuid4().hex}"
        # Use concurrent per-partition file writers so tasks can skip the sort, unless the session overrides this.
        # The setting is not restored: that would break a write in another thread that was planned without a sort.
        conf = labelled_df.sparkSession.conf
        conf.set(_OPEN_FILES_SETTING, conf.get(_OPEN_FILES_SETTING, _MAX_OPEN_FILES))
        labelled_df.write.partitionBy(_PARTITION_COL).parquet(
            f"{self.path}/{write_folder}"
        )
        folders = self._partition_folders(write_folder)
        self._written.update(folders.values())
        return folders

    def _write_delta(self, df: DataFrame) -> dict:
        write_no = self._journal.number + 1
        folder = f"data/{write_no}-{uuid.uuid4().hex}.delta"
        delta_df = self._labelled(df).withColumn(
            WRITE_NO_COL, lit(write_no).cast("long")
        )
        delta_df.hint("rebalance", _PARTITION_COL).write.parquet(
            f"{self.path}/{folder}"
        )
        self._written.add(folder)
        counts = (
            self._load([folder], build_schema(**{_PARTITION_COL: StringType()}))
            .groupBy(_PARTITION_COL)
            .count()
            .collect()
        )
        return {"folder": folder, WRITE_NO_COL: write_no, "rows": dict(counts)}


def _count_delta_rows(state: dict) -> Counter:
    """Count the delta rows in each partition."""
    return sum((Counter(delta["rows"]) for delta in state["deltas"]), Counter())


def _exclude_partitions(state: dict, partitions: Collection[str]) -> dict:
    """Return the state's bases, deltas and stamps without the given partitions."""

    def drop_excluded(by_partition: dict) -> dict:
        return {
            name: value
            for name, value in by_partition.items()
            if name not in partitions
        }

    deltas = [
        delta | {"rows": row_counts}
        for delta in state["deltas"]
        if (row_counts := drop_excluded(delta["rows"]))
    ]
    return {
        "bases": drop_excluded(state["bases"]),
        "deltas": deltas,
        "stamps": drop_excluded(state["stamps"]),
    }
