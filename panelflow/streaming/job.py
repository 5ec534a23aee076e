"""Base class for checkpointed streaming jobs that read files from an input folder."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, pmod
from pyspark.sql.streaming import StreamingQuery

from panelflow.runtime import new_scratch_path
from panelflow.sources.folders import Folder

# Process a backlog in micro-batches of this size, so that an interruption loses little work.
_MAX_BATCH_BYTES = 64 * 2**30


class StreamJob(ABC):
    """A job that merges incoming Parquet files with a given `schema` into tables at `location`.

    Revisions can arrive months late and must still be applied, so there is no watermark. A state
    store would grow into a second copy of the tables, so the tables themselves hold the state.
    `absorb` must be idempotent because Spark may replay a micro-batch after a restart. Together
    with the checkpoint, this gives exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.schema = schema

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> None:
        """Apply a micro-batch to the output tables."""

    def follow(self, folder: str, schema: str) -> DataFrame:
        options = {"recursiveFileLookup": True, "maxBytesPerTrigger": _MAX_BATCH_BYTES}
        return self.spark.readStream.schema(schema).options(**options).parquet(folder)

    def arrivals(self, input_path: str) -> DataFrame:
        """Return the streaming DataFrame of input rows."""
        return self.follow(input_path, self.schema)

    def start(self, input_path: str, interval: str | None = None) -> StreamingQuery:
        """Poll `input_path` for new files every `interval`, or once if no interval is given."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.arrivals(input_path)
            .writeStream.foreachBatch(lambda batch_df, _: self.absorb(batch_df))
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, input_path: str) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(input_path).awaitTermination()

    def replay(self, df: DataFrame, num_batches: int = 3) -> None:
        """Backfill a new job from `df` in batches, restarting the query for each."""
        folder = Folder(self.spark, new_scratch_path(self.spark, "replay"))
        staging = folder / "waiting"
        input_folder = folder / "inbox"
        batch_id = pmod(monotonically_increasing_id(), num_batches)
        df.withColumn("turn", batch_id).write.partitionBy("turn").parquet(staging.path)
        input_folder.create()
        for name in staging.names():
            if name.startswith("turn="):
                (staging / name).rename(input_folder / name.removeprefix("turn="))
                self.catch_up(input_folder.path)
