"""Streaming checks for sources that are still being loaded."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tieout.distributed.joins import BROADCAST_ROWS
from tieout.frames import null_safe_join, create_local_df
from tieout.functions.columns import named
from tieout.operators.pairing import compare
from tieout.operators.status import DIFFERENT, RIGHT_ONLY
from tieout.plans.definition import ComparisonDefinition
from tieout.session import parallel_map
from tieout.sources.extract import LINE_KEY, RecordFormat, deduplicate_lines, is_record
from tieout.storage.exports import IncrementalExport
from tieout.storage.files import AnyPath
from tieout.streaming.monitor import Monitor, without_nearby_copies


class ChunkStager(Monitor):
    """Stages an extract's chunks as they arrive and tracks each chunk's completeness.

    Valid records go to ``staged`` and malformed ones to ``quarantine``. Both are deduplicated, no
    matter how late a duplicate arrives. The findings have one row per chunk, including its number
    of missing lines.
    """

    def __init__(
        self, spark: SparkSession, folder: AnyPath, record_format: RecordFormat
    ):
        super().__init__(spark, folder)
        self.form = record_format
        self.staged = self.export("staged")
        self.quarantine = self.export("quarantine")
        self.receipts = self.export("receipts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        lines_df = without_nearby_copies(stream.select(*LINE_KEY, "record_text"))
        parsed_df = self.form.parse(deduplicate_lines(lines_df))
        for sink, df in self._split(parsed_df).items():
            sink.create(df.schema)
        return parsed_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        outputs = self._split(batch_df)
        parallel_map(
            self.spark, lambda sink: sink.append(outputs[sink], batch=batch_id), outputs
        )

    def findings(self) -> DataFrame:
        record_count = F.sum("records")
        staged_count = F.sum("staged")
        expected_count = F.greatest(F.max("last_line"), F.lit(0))
        return (
            self.receipts.read()
            .groupBy("chunk_id")
            .agg(
                F.bool_or("header").alias("has_header"),
                record_count.alias("record_count"),
                staged_count.alias("staged_count"),
                (record_count - staged_count).alias("rejected_count"),
                (expected_count - F.sum("numbered")).alias("missing_count"),
            )
        )

    def _split(self, parsed_df: DataFrame) -> dict[IncrementalExport, DataFrame]:
        chunk_stats_df = parsed_df.groupBy("chunk_id").agg(
            F.bool_or(~is_record()).alias("header"),
            F.count_if(is_record()).alias("records"),
            F.count_if(is_record() & F.isnull("reject_reason")).alias("staged"),
            F.count_if(F.col("record_no") >= 1).alias("numbered"),
            F.max("record_no").alias("last_line"),
        )
        return {
            self.staged: self.form.accepted(parsed_df),
            self.quarantine: self.form.rejected(parsed_df),
            self.receipts: chunk_stats_df,
        }


class LoadValidator(Monitor):
    """Validates a replica's rows against the live table as they are loaded.

    The findings are the loaded rows that are right-only or different, with their
    ``changed_columns``. Both tables must enforce the primary key.
    """

    stateful = False

    def __init__(
        self, live_df: DataFrame, folder: AnyPath, definition: ComparisonDefinition
    ):
        super().__init__(live_df.sparkSession, folder)
        self.live = live_df
        self.definition = definition
        self.exceptions = self.export("exceptions")

    def prepare(self, stream: DataFrame) -> DataFrame:
        empty_df = create_local_df(self.spark, [], stream.schema)
        self.exceptions.create(self._check(self.live, empty_df).schema)
        return stream

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.exceptions.append(
            self._check(self._live_rows_near(batch_df), batch_df), batch=batch_id
        )

    def findings(self) -> DataFrame:
        return self.exceptions.read()

    def _live_rows_near(self, batch_df: DataFrame) -> DataFrame:
        """Filter the live table to the rows that could match a batch.

        Loads usually arrive in key order, so a range filter on an integer leading key skips most
        of the live table's files. For small batches, the keys are broadcast in a semi join so that
        only matching rows are shuffled.
        """
        key = list(self.definition.primary_key)
        live_df = self.live
        leading_key = named(key[0])
        row_count, min_key, max_key = batch_df.agg(
            F.count("*"), F.min(leading_key), F.max(leading_key)
        ).first()
        if isinstance(batch_df.schema[key[0]].dataType, IntegralType):
            live_df = live_df.filter(leading_key.between(min_key, max_key))
        if row_count > BROADCAST_ROWS:
            return live_df
        return null_safe_join(
            live_df, F.broadcast(batch_df.select(*map(named, key))), key, "left_semi"
        )

    def _check(self, live_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        comparison = compare(live_df, batch_df, self.definition, enforced_key=True)
        # Filtering to the loaded rows reduces the full outer join to a one-sided join.
        comparison = replace(comparison, pairs=comparison.pairs.filter("in_right"))
        changed_columns = comparison.changed_names()
        return comparison.key_status(
            RIGHT_ONLY, DIFFERENT, changed_columns=changed_columns
        )


class DuplicateKeyMonitor(Monitor):
    """Emits an alert in the batch where a key is first duplicated, and keeps it up to date.

    Each alert has the key's ``row_count`` and the minimum and maximum of ``time_column``.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: AnyPath, key: Sequence[str], time_column: str
    ):
        super().__init__(spark, folder)
        self.key = key
        self.time = time_column
        self.alerts = self.table("alerts", key)

    def prepare(self, stream: DataFrame) -> DataFrame:
        counts_df = stream.groupBy(*map(named, self.key)).agg(
            F.count("*").alias("row_count"),
            F.min(named(self.time)).alias(f"first_{self.time}"),
            F.max(named(self.time)).alias(f"last_{self.time}"),
        )
        self.alerts.create(counts_df.schema)
        return counts_df.filter(F.col("row_count") > 1)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.merge(batch_df, batch=batch_id)

    def findings(self) -> DataFrame:
        return self.alerts.read()
