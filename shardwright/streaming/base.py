"""Shared streaming job infrastructure: checkpointing and replay of stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shardwright.runtime import scratch_path, get_shuffle_partitions
from shardwright.sources.files import Folder
from shardwright.sources.parquet import with_origin

FILES_PER_BATCH = 10_000

# Keep state on executor disks in RocksDB, and checkpoint only each batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Creates a streaming DataFrame in the job's own SparkSession.
StreamSource = Callable[[SparkSession], DataFrame]


def parquet_stream_source(
    landing_dir: str, schema: StructType, files_per_batch: int = FILES_PER_BATCH
) -> StreamSource:
    """Create a streaming source that recursively reads Parquet files arriving under `landing_dir`."""

    def read_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return with_origin(
            reader.parquet(landing_dir, recursiveFileLookup=True), delivery=0
        )

    return read_stream


class StreamingJob(ABC):
    """Base class for streaming jobs that store their output tables and checkpoint under `root`.

    Spark reprocesses a batch if the job stopped before it was checkpointed. `apply` must therefore
    be idempotent and skip anything it has already committed for that batch.

    Attributes:
        output_mode: Streaming output mode, which determines the rows of `transform`'s result in each batch.
        state_partitions: Number of state store partitions. Defaults to the number of shuffle partitions.
    """

    output_mode = "append"
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply transformations that are defined once on the stream rather than per batch."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of `transform`'s result."""

    def start(self, source: StreamSource, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. `trigger` is forwarded to the writer, e.g. `processingTime="1 minute"`.

        The job runs in its own SparkSession, so its configuration does not affect the caller's.
        """
        session = self.spark.newSession()
        conf = self.spark.conf
        inherited_conf = {
            key: value
            for key, value in conf.getAll.items()
            if session.conf.get(key, None) != value
        }
        shuffle_conf = {
            "spark.sql.shuffle.partitions": self.state_partitions
            or get_shuffle_partitions(self.spark)
        }
        for key, value in (inherited_conf | STATE_STORE_CONFIG | shuffle_conf).items():
            try:
                session.conf.set(key, value)
            except AnalysisException as error:
                # A second `getOrCreate` can leave configs in a session that can only be set on a new SparkContext.
                if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                    raise
        writer = (
            self.transform(source(session))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/progress")
            .foreachBatch(self.apply)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, source: StreamSource) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(source, availableNow=True).awaitTermination()

    def replay(self, path: str, schema: StructType, num_deliveries: int) -> None:
        """Test a new job by replaying a stored table as multiple out-of-order deliveries.

        The job stops after each delivery and resumes from its checkpoint for the next, as it
        does when a scheduler calls `catch_up`.
        """
        df = self.spark.read.schema(schema).parquet(path)
        delivery_col = pmod(
            F.hash("_metadata.file_path", "_metadata.row_index"), lit(num_deliveries)
        )
        with scratch_path(self.spark) as temp_path:
            temp_dir = Folder(self.spark, temp_path)
            df.withColumn("delivery", delivery_col).write.partitionBy(
                "delivery"
            ).parquet(temp_dir.path("held"))
            df.limit(0).write.parquet(temp_dir.path("landing"))
            source = parquet_stream_source(temp_dir.path("landing"), schema)
            for delivery in range(num_deliveries):
                if temp_dir.exists(f"held/delivery={delivery}"):
                    temp_dir.move(f"held/delivery={delivery}", f"landing/{delivery}")
                self.catch_up(source)
