"""Streaming jobs that keep the cleaned league and provider tables current.

Export lines arrive as a file stream in delivery order and are added to snapshot
stores (see ``snapshot_store``). The cleaned table is a view over the stored lines:
it applies the rules of the batch jobs to all lines that have arrived, so an
interrupted and restarted stream ends with the same table as an uninterrupted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkit.operators.dedup import keep_distinct
from panelkit.operators.snapshots import current_files, current_lines, drop_header_lines
from panelkit.plans.league import type_league_lines
from panelkit.plans.provider import clean_provider
from panelkit.sources.schemas import ADVANCED_LINE_SCHEMA, LEAGUE_LINE_SCHEMA, PERGAME_LINE_SCHEMA
from panelkit.streaming.snapshot_store import SnapshotStore


def read_line_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of Parquet export lines with a declared all-text schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(stream: DataFrame, apply_batch, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


class LeagueIngest:
    """Maintains the cleaned league table under ``root`` from a stream of league lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = SnapshotStore(spark, f"{root}/league_lines", LEAGUE_LINE_SCHEMA)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return _start(stream, self.store.apply, checkpoint, available_now)

    def table(self) -> DataFrame:
        """The rows of ``clean_league``; only lines that share their keys are shuffled to drop repeated ones."""
        lines = self.store.delivered()
        current = drop_header_lines(current_lines(lines, files=current_files(lines)), "row_index")
        return type_league_lines(keep_distinct(current, ["source_file", "row_index"]))


class ProviderIngest:
    """Maintains the cleaned provider table from advanced and per-game line streams.

    Both streams are consumed by one streaming query (a union tagged by kind), and
    either may run ahead: per-game values attach once both sides are stored.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.advanced = SnapshotStore(spark, f"{root}/advanced_lines", ADVANCED_LINE_SCHEMA)
        self.pergame = SnapshotStore(spark, f"{root}/pergame_lines", PERGAME_LINE_SCHEMA)

    @staticmethod
    def union(advanced: DataFrame, pergame: DataFrame) -> DataFrame:
        return advanced.withColumn("_kind", F.lit("advanced")).unionByName(
            pergame.withColumn("_kind", F.lit("pergame")), allowMissingColumns=True
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.advanced.apply(batch.where(F.col("_kind") == "advanced"), batch_id)
        self.pergame.apply(batch.where(F.col("_kind") == "pergame"), batch_id)

    def start(
        self, advanced: DataFrame, pergame: DataFrame, checkpoint: str, available_now: bool = True
    ) -> StreamingQuery:
        return _start(self.union(advanced, pergame), self.apply_batch, checkpoint, available_now)

    def table(self) -> DataFrame:
        lines = [self.advanced.delivered(), self.pergame.delivered()]
        return clean_provider(*lines, *map(current_files, lines))
