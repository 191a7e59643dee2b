"""Base classes for streaming jobs: storage layout, query startup and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, shiftright
from pyspark.sql.streaming import StreamingQuery

from lobbygraph.plans.lineage import short_lived_intermediates
from lobbygraph.schema import EVENT_SCHEMA
from lobbygraph.settings import DEFAULT_SETTINGS, WalkSettings
from lobbygraph.sources.keyed_table import KeyedTable

MAX_TICKET_PARTITIONS = 4096


class StreamingJob(ABC):
    """Processes files arriving in ``feed`` and stores its tables and checkpoint in ``folder``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Tables skip batches
    they have already committed, so nothing is lost or applied twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: str,
        folder: str,
        settings: WalkSettings = DEFAULT_SETTINGS,
    ) -> None:
        self.spark = spark
        self.feed = feed
        self.folder = folder
        self.settings = settings

    @abstractmethod
    def stream(self, **options: str) -> DataFrame:
        """Build the job's streaming DataFrame."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from storage."""

    def start(self, interval: str | None = None, **options: str) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If it is None, process the available files and stop.

        ``options`` are passed to the source, for example ``maxFilesPerTrigger``.
        """
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            self.stream(**options)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._store_and_tidy)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, **options: str) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(**options).awaitTermination()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_intermediates():
            self.store(batch_df, batch_id)


class TicketJob(StreamingJob):
    """Aggregates the event feed into a ticket table and maintains views derived from it.

    There is no watermark, because events must be applied however late they arrive. The state is one
    small row per ticket, and each batch emits only the rows it changed. Tickets are partitioned by ID
    range, so a batch of recent tickets touches few partitions.
    """

    ticket_schema: str
    ticket_keys: tuple[str, ...] = ("ticket_id",)
    ticket_range_bits = 16

    def __init__(
        self,
        spark: SparkSession,
        feed: str,
        folder: str,
        settings: WalkSettings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, feed, folder, settings)
        self.ticket_part = pmod(
            shiftright("ticket_id", self.ticket_range_bits), lit(MAX_TICKET_PARTITIONS)
        )
        self.tickets = self.table(
            "tickets", self.ticket_schema, *self.ticket_keys, part=self.ticket_part
        )

    def table(
        self, name: str, schema: str, *keys: str, part: Column | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys, part)

    @abstractmethod
    def reduce(self, events: DataFrame) -> DataFrame:
        """Aggregate the event stream into rows for ``tickets``, with a ``deleted`` flag."""

    def refresh(self, batch_id: int) -> None:
        """Update the job's derived view after the batch is committed to ``tickets``."""

    def stream(self, **options: str) -> DataFrame:
        return self.reduce(
            self.spark.readStream.schema(EVENT_SCHEMA)
            .options(**options)
            .parquet(self.feed)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.tickets.has(batch_id):
            # Spark commits a batch's state only when its rows are consumed, even for a replayed batch.
            batch_df.write.format("noop").mode("append").save()
        self.tickets.upsert(batch_id, batch_df)
        self.refresh(batch_id)


class TicketIndex:
    """A secondary index: a copy of a job's tickets, partitioned by its view's numeric grouping key.

    Tickets with a null grouping key or pool are excluded.
    """

    def __init__(self, job: TicketJob, name: str, group_key: Column) -> None:
        self._tickets = job.tickets
        self._group = group_key
        self.table = job.table(
            name,
            f"{job.ticket_schema}, group bigint",
            "group",
            "ticket_id",
            part=col("group"),
        )

    def follow(self, batch_id: int) -> None:
        """Apply the batch's ticket changes to the index."""
        before, after = (
            tickets.withColumn("group", self._group).dropna(
                subset=["group", "pool_name"]
            )
            for tickets in self._tickets.changed_by(batch_id)
        )
        self.table.replace(batch_id, before, after)

    def touched_by(self, batch_id: int) -> DataFrame:
        """Update the index and return all tickets in groups where the batch added, removed or updated a ticket."""
        self.follow(batch_id)
        return self.table.read(batch_id, self.table.parts_changed_by(batch_id))
