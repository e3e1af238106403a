"""Publishing keyed messages to topics.

With a Kafka cluster, messages go through Spark's Kafka sink with
``kafka.acks=all`` (every in-sync replica acknowledges). Without one, a Parquet
topic store stands in: one folder per topic, a partition chosen by key hash as
a producer's default partitioner would.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laptrace.sources import paths

STORE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("session_no", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])


def publish_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Write (topic, key, value) rows to Kafka, waiting for all replicas."""
    (messages.select("topic", F.col("key").cast("string"), "value")
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.acks", "all")
     .save())


def store_rows(messages: DataFrame, partitions: int = 6) -> DataFrame:
    """Messages with all columns of a topic store, each in a partition chosen by its key."""
    cols = {f.name: F.col(f.name) if f.name in messages.columns else F.lit(None).cast(f.dataType)
            for f in STORE_SCHEMA.fields}
    cols["partition"] = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
    return messages.select(*[c.alias(n) for n, c in cols.items()])


def reject_reason() -> Column:
    """Why a message cannot be published; null for one that can."""
    return (F.when(F.col("topic").isNull() | (F.col("topic") == ""), "no_topic")
            .when(F.col("key").isNull() | (F.col("key") == ""), "no_key")
            .when(F.col("value").isNull() | (F.octet_length("value") == 0), "no_value"))


def publish(messages: DataFrame, store: str, kafka_servers: str | None = None) -> DataFrame:
    """Append messages to a topic store in one pass, a folder per topic and the rejected ones apart.

    Where Kafka servers are named, what this call stored then goes to Kafka, from
    the store, so a failed send is repeated without making the messages again.
    Returns the messages published, read back.
    """
    spark, batch = messages.sparkSession, uuid.uuid4().hex
    path = f"{store}/batch={batch}"
    rows = store_rows(messages).withColumn("rejected", reject_reason())
    rows.write.partitionBy("rejected", "topic").parquet(path)
    stored = read_store(spark, path)
    if kafka_servers:
        publish_kafka(stored, kafka_servers)
    return stored


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Messages in a topic store (empty when nothing was published yet)."""
    return _rows(spark, store).where(F.col("rejected").isNull()).drop("rejected")


def read_rejected(spark: SparkSession, store: str) -> DataFrame:
    """Messages that could not be published, with the reason in ``rejected``."""
    return _rows(spark, store).where(F.col("rejected").isNotNull())


def _rows(spark: SparkSession, store: str) -> DataFrame:
    schema = T.StructType([*STORE_SCHEMA.fields, T.StructField("rejected", T.StringType())])
    if not paths.exists(spark, store):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(store).select(schema.names)

