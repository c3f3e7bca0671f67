"""The trade topic: reading records as a stream and writing records.

On a cluster the topic is Kafka (``format="kafka"``; the connector jar must
be on the classpath). Offline, and in tests, a folder of landed record files
with the same ``value`` column stands in for it; its files are read in name
order, and ``maxFilesPerTrigger`` bounds each micro-batch like
``maxOffsetsPerTrigger`` does for Kafka.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators.trades import TOPIC_RECORD_SCHEMA


def read_topic_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                      options: dict[str, str] | None = None,
                      schema: str = TOPIC_RECORD_SCHEMA) -> DataFrame:
    """A streaming DataFrame of topic records.

    ``fmt="kafka"``: ``source`` is the topic name; pass
    ``kafka.bootstrap.servers`` in ``options``. A first start takes the latest
    offsets unless ``startingOffsets`` says otherwise; a restart goes on from its
    checkpoint.
    Any file format: ``source`` is the folder of landed record files, read
    with the declared record schema.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        return from_broker(spark.readStream.format("kafka").option("subscribe", source)
                           .options(**{"startingOffsets": "latest", **opts}).load())
    return spark.readStream.format(fmt).schema(schema).options(**opts).load(source)


def from_broker(messages: DataFrame) -> DataFrame:
    """The broker's message columns as topic records.

    ``record_id`` is unique over all partitions: the partition stands above the
    lower 48 bits, which hold the offset.
    """
    partition, offset = F.col("partition").cast("bigint"), F.col("offset").cast("bigint")
    return messages.select(
        (F.shiftleft(partition, 48) + offset).alias("record_id"),
        F.col("partition").cast("int").alias("topic_partition"), offset.alias("record_offset"),
        F.col("timestamp").alias("broker_time"), "value")


def write_records(records: DataFrame, target: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> None:
    """Write unkeyed records (a ``value`` column) to a topic or a folder.

    Kafka receives only ``value`` (no key); a folder keeps every column of
    ``records`` so each record stays identifiable.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        (records.select("value").write.format("kafka").option("topic", target)
         .options(**opts).save())
        return
    records.write.format(fmt).options(**opts).mode("append").save(target)
