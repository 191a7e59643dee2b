"""Streaming ingestion of player exports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from lobbygraph.functions.text import join_fields, extract_fields
from lobbygraph.operators.features import unusable_reason
from lobbygraph.plans.joins import count_and_skew_join
from lobbygraph.plans.projections import with_columns_no_pushdown
from lobbygraph.schema import PLAYER_SCHEMA
from lobbygraph.sources.commits import CommitLog
from lobbygraph.sources.records import OK, ValidationResult, validate_exports
from lobbygraph.sources.text import list_first_files, number_lines, stream_lines
from lobbygraph.streaming.job import StreamingJob


class ExportIngest(StreamingJob):
    """Appends valid players to a table and quarantines rejected lines, with exactly-once semantics.

    An export must appear in the feed folder atomically, e.g. by a rename. The part files of a
    multi-part export may still be read in different batches; only the first one has a header.
    """

    @cached_property
    def batches(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/batches")

    def stream(self, **options: str) -> DataFrame:
        return stream_lines(self.spark, self.feed, **options)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < len(self.batches):
            return
        first_files = list_first_files(batch_df.sparkSession, self.feed).withColumn(
            "opens_export", lit(True)
        )
        lines = count_and_skew_join(
            number_lines(batch_df, self.feed), first_files, ["path"], "left"
        )
        validated = validate_exports(
            lines, is_header=(col("line_no") == 1) & col("opens_export").isNotNull()
        ).rows

        is_unusable = (col("verdict") == OK) & unusable_reason(
            self.settings.attributes
        ).isNotNull()
        verdict = when(is_unusable, "unusable").otherwise(col("verdict"))
        line = col("player_line")
        attribute_fields = extract_fields(
            line, dict.fromkeys(a.column for a in self.settings.attributes)
        )
        validation = ValidationResult(
            with_columns_no_pushdown(
                validated.select("*", *attribute_fields), {"verdict": verdict}
            )
        )
        with self.batches.commit() as folder:
            validation.accepted.select("source", *extract_fields(line)).write.parquet(
                f"{folder}/players"
            )
            validation.rejected.select(
                "source", "player_line", "verdict"
            ).write.parquet(f"{folder}/quarantine")

    def players(self) -> DataFrame:
        return self._read("players", f"source string, {PLAYER_SCHEMA}")

    def quarantine(self) -> DataFrame:
        return self._read(
            "quarantine", "source string, player_line string, verdict string"
        )

    def result(self) -> DataFrame:
        """Return the union of accepted and quarantined lines as ``source``, ``player_line`` and ``verdict``."""
        accepted = self.players().select(
            "source", join_fields().alias("player_line"), lit(OK).alias("verdict")
        )
        return accepted.unionByName(self.quarantine())

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{commit.path}/{table}" for commit in self.batches.commits()]
        )
