"""Data quality monitoring for streaming ingestion."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, unix_micros

from shardwright.functions.times import DEFAULT_ZONE, utc_day
from shardwright.names import column
from shardwright.operators.validation import parse_local_time
from shardwright.streaming.base import StreamingJob
from shardwright.streaming.tables import RollingTable


class IngestMonitor(StreamingJob):
    """Counts missing ids, invalid timestamps and late rows per UTC ingestion date.

    There is no watermark, so late rows are never dropped. The state still stays small because it
    holds only one row per calendar day.

    Attributes:
        days: Cumulative counts, one row per `received_day`.
    """

    output_mode = "update"
    state_partitions = 4

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        id_field: str,
        local_time_field: str,
        received_field: str,
        zone: str = DEFAULT_ZONE,
        late_after: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, root)
        self._id_field = id_field
        self._received_field = received_field
        self._local_time_field = local_time_field
        self._zone = zone
        self._late_micros = late_after // timedelta(microseconds=1)
        self.days = RollingTable(spark, f"{root}/days", _latest_counts)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        received_at = column(self._received_field)
        delay_micros = unix_micros(received_at) - unix_micros("_reported")
        return (
            parse_local_time(stream_df, self._local_time_field, "_reported", self._zone)
            .groupBy(utc_day(received_at).alias("received_day"))
            .agg(
                count("*").alias("row_count"),
                count_if(column(self._id_field).isNull()).alias("missing_ids"),
                expr("count_if(outcome = 'malformed') AS malformed_times"),
                expr("count_if(outcome = 'impossible') AS impossible_times"),
                count_if(delay_micros > self._late_micros).alias("late_rows"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.days.has(batch_id):
            # State is only committed when the batch is evaluated, so force evaluation even on replay.
            batch_df.write.format("noop").mode("append").save()
        self.days.add(batch_id, batch_df)


def _latest_counts(days: DataFrame) -> DataFrame:
    """Return the latest counts for each day.

    Each micro-batch emits cumulative totals for the days it updated. Totals never decrease, so the
    maximum is the latest value.
    """
    max_counts = [
        F.max(name).alias(name) for name in days.columns if name != "received_day"
    ]
    return days.groupBy("received_day").agg(*max_counts)
