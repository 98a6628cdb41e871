"""Keep the team-game feature table current while plays keep arriving.

The plays are read as a file stream and rolled up by a streaming aggregation in
update mode: Spark's state store keeps one aggregation buffer per team-game, so
a late play or a correction updates its key's row however late it lands, and
the state survives restarts through the checkpoint. Each micro-batch adds the
rows it changed, marked with its number, and a key's latest row counts. Nothing
is replaced in place, so a stop at any point loses no row, and a batch that is
replayed only adds equal rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spreadline import session as ss
from spreadline.operators.aggregate import derive_season, drop_null_keys, team_game_measures
from spreadline.presets import football as fb


def _add_changes(batch: DataFrame, batch_id: int, output: str) -> None:
    changed = batch.select(*[F.col(c).cast(t).alias(c) for c, t in fb.FEATURE_COLUMNS.items()])
    changed.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(output)


def latest_features(spark: SparkSession, output: str) -> DataFrame:
    """The current feature table: each team-game as the last batch that changed it left it."""
    rows = spark.read.parquet(output).groupBy(*fb.FEATURE_KEYS).agg(
        F.max_by(F.struct(*[c for c in fb.FEATURE_COLUMNS if c not in fb.FEATURE_KEYS]), "batch").alias("latest"))
    return rows.select(*fb.FEATURE_KEYS, "latest.*").select(*fb.FEATURE_COLUMNS)


def start_features_stream(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                          glob: str = "plays*.parquet", schema: StructType | None = None,
                          files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming roll-up; returns the running ``StreamingQuery``."""
    ss.checkpoint_dir(spark)
    if schema is None:
        schema = spark.read.parquet(f"{source_dir.rstrip('/')}/{glob}").schema
    reader = spark.readStream.format("parquet").schema(schema).option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    plays = reader.load(source_dir)
    rows = drop_null_keys(derive_season(plays))
    agg = rows.groupBy(*fb.FEATURE_KEYS).agg(*team_game_measures())
    writer = (agg.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: _add_changes(batch, batch_id, output)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_features_stream(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                        glob: str = "plays*.parquet", files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available, stop, and return the feature table."""
    query = start_features_stream(spark, source_dir, output, checkpoint, glob, files_per_trigger=files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return latest_features(spark, output)
