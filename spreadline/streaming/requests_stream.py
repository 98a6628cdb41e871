"""Answer prediction requests continuously with the model fixed at start.

Scoring a request is stateless, so the stream uses the batch plan unchanged.
Each micro-batch writes its answers and its rejected rows into folders named by
the batch id with overwrite: a batch replayed after a restart replaces its own
output instead of adding to it, and the checkpoint makes the source resume after
the last committed batch, so no row is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spreadline import session as ss


def start_request_stream(spark: SparkSession, source_dir: str, answers: str, quarantine: str, checkpoint: str,
                         answer: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
                         glob: str = "requests*.parquet", schema: StructType | None = None,
                         files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream; ``answer`` maps a batch of raw requests to (answers, rejected)."""
    ss.checkpoint_dir(spark)
    if schema is None:
        schema = spark.read.parquet(f"{source_dir.rstrip('/')}/{glob}").schema
    reader = spark.readStream.format("parquet").schema(schema).option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    requests = reader.load(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        good, bad = answer(batch)
        good.write.mode("overwrite").parquet(f"{answers.rstrip('/')}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch={batch_id}")

    writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_request_stream(spark: SparkSession, source_dir: str, answers: str, quarantine: str, checkpoint: str,
                       answer: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
                       glob: str = "requests*.parquet", files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available, stop, and return all answers written so far."""
    query = start_request_stream(spark, source_dir, answers, quarantine, checkpoint, answer, glob,
                                 files_per_trigger=files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(answers).drop("batch")


def quarantined(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.parquet(quarantine).drop("batch").withColumn("reasons", F.col("reasons"))
