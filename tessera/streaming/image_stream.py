"""Streaming image scoring with a saved classifier.

The fitted ``PipelineModel`` is loaded once when the stream starts; scoring is a
stateless transform of each micro-batch, so the file sink plus the checkpoint make
the output exactly-once across stops and restarts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.images import train_image_mlp
from tessera.session import scratch_path
from tessera.sources.tables import SCHEMAS, table_path


def scored_stream(images: DataFrame, model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    ok = images.where(F.size("pixels") == F.col("height") * F.col("width") * F.col("channels"))
    feats = ok.withColumn("features", array_to_vector(F.transform("pixels", lambda p: p / 255.0)))
    out = model.transform(feats).withColumn("probability", F.array_max(vector_to_array("probability")))
    return out.where(F.col("probability") >= threshold).select(
        "image_id", F.col("prediction").cast("int").alias("predicted"), "probability")


def start_image_scoring(spark: SparkSession, images_dir: str, model_path: str, out: str, checkpoint: str,
                        file_glob: str | None = None, threshold: float = 0.5) -> StreamingQuery:
    model = PipelineModel.load(model_path)
    reader = spark.readStream.schema(SCHEMAS["image_samples"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = scored_stream(reader.parquet(images_dir), model, threshold)
    return (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(out))


def image_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the image network, then score ``image_samples`` arriving as a stream
    and return the confident predictions (top probability at least 0.5)."""
    _, path = train_image_mlp(spark, data_dir)
    root = scratch_path(spark, "image-stream")
    q = start_image_scoring(spark, f"{table_path(data_dir, 'image_samples')}*", path, f"{root}/scored", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/scored")
