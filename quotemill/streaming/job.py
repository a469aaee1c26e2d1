"""Base classes for streaming jobs with a checkpoint, an output table and idempotent micro-batches.

Corrections can arrive years late, so no watermarks are used. Late data is never dropped, and results do not
depend on arrival order or batch boundaries.
"""

from abc import ABC, abstractmethod
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from quotemill.sources.versioned import TableLayout, VersionedTable

# State is unbounded without watermarks, so keep it on disk in RocksDB, not on the heap, unless the session overrides this.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Maintains the table at `<folder>/table` and resumes from `<folder>/checkpoint` after a restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table_path = f"{folder}/table"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before its micro-batches are passed to `apply`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because the last batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its latest batch."""

    def start(
        self,
        stream: DataFrame,
        every: str | None = None,
        keep_versions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with the trigger interval `every`, such as '5 minutes', or with `availableNow` if omitted.

        If set, `keep_versions` limits the versions each table retains; unreferenced files from this run are deleted.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.apply(batch, batch_id)
            for table in vars(self).values():
                if keep_versions is not None and isinstance(table, VersionedTable):
                    table.expire(keep_versions)

        for key, default in STATE_DEFAULTS.items():
            self.spark.conf.set(key, self.spark.conf.get(key, default))
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class RunningTotalsJob(StreamJob):
    """A job that adds each batch to a table of running totals.

    Addition is not idempotent, so the batch ID is committed with the totals to detect replays.

    To detect redeliveries, the streaming state counts each distinct row's occurrences. Unlike `dropDuplicates`, this
    pre-aggregates heavily duplicated rows before the shuffle. A row is new if the batch has all its occurrences so far.
    """

    layout: TableLayout

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = VersionedTable(
            spark, self.table_path, replace(self.layout, resolve=self._combined)
        )

    @abstractmethod
    def events(self, stream: DataFrame) -> DataFrame:
        """Select the rows and columns of the stream to deduplicate and aggregate."""

    @abstractmethod
    def tally(self, batch: DataFrame) -> DataFrame:
        """Map a batch's distinct events, each with `copies` and `is_new`, to increments in the table's schema."""

    @abstractmethod
    def totals(self) -> list[Column]:
        """Return the aggregate expressions that combine table rows with the same key."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        events_df = self.events(stream)
        counts_df = events_df.groupBy(*events_df.columns).agg(
            count("*").alias("copies_so_far")
        )
        return counts_df.unionByName(events_df, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.table.notes.get("batch_id", -1):
            # The batch is already committed, but must still be consumed so that the state store advances.
            batch.write.format("noop").mode("append").save()
            return
        delivery_count = count_if(isnull("copies_so_far"))
        by_event = batch.groupBy(*batch.drop("copies_so_far").columns)
        events_df = by_event.agg(
            delivery_count.alias("copies"),
            (delivery_count == F.max("copies_so_far")).alias("is_new"),
        )
        self.table.merge(self._combined(self.tally(events_df)), {"batch_id": batch_id})

    def _combined(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.layout.key).agg(*self.totals())
