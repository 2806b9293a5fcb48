"""The hourly pageview topic: Kafka in production, a recorded log offline.

Messages are unkeyed UTF-8 values. Readers return the columns the parsers
expect: topic, kafka_partition, kafka_offset, kafka_ts (arrival time) and
value (bytes). Reading starts from the earliest offset, so a new checkpoint
replays the whole topic and a restarted one resumes where it stopped.

A recorded log is a folder of Parquet files with those columns (the
service's stored topic table is one). The file source reads it as a stream
in file order; ``maxFilesPerTrigger`` bounds each micro-batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from trendlens.sources.folders import move, names

TOPIC = "pageviews-hourly"

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# A delivered log also tells each message's period.
DELIVERED_SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("period", T.StringType())])

FILE_MESSAGES = 50_000     # in one staged file, so that many tasks can read a large period


def read_kafka(spark: SparkSession, servers: str, topic: str = TOPIC,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the topic from its earliest offset (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"), "value")


def log_glob(path: str) -> str:
    """A glob naming exactly one file or folder, as the file stream source wants."""
    parent, name = os.path.split(path.rstrip("/"))
    return f"{parent}/{{{name}}}"


def read_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A recorded topic (one Parquet file or a folder of them) as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(log_glob(path)).select(*MESSAGE_SCHEMA.fieldNames())


def stage_by_arrival(messages: DataFrame, path: str, every: str = "6 hours", offset: str = "30 minutes") -> str:
    """Write messages into one folder for each period of arrival, named so that names sort by time.

    Periods start every ``every``, counted from ``offset`` past midnight. Large periods are
    written by several tasks, and as many files, which the tasks of a micro-batch share.
    """
    period = F.date_format(F.window("kafka_ts", every, every, offset).start, "yyyyMMdd'T'HHmmss")
    (messages.select(*MESSAGE_SCHEMA.fieldNames(), period.alias("period")).hint("rebalance", "period")
     .write.option("maxRecordsPerFile", FILE_MESSAGES).partitionBy("period").parquet(path))
    return path


def deliver(spark: SparkSession, staged: str, log: str) -> Iterator[str]:
    """Move one period at a time from ``staged`` into ``log``, oldest first, and name it.

    A period's folder appears in the log whole, so a stream that reads the log between
    two deliveries takes one period as one batch. A later call goes on with what is left.
    """
    for period in names(spark, staged):
        move(spark, f"{staged}/{period}", f"{log}/{period}")
        yield period


def read_deliveries(spark: SparkSession, log: str) -> DataFrame:
    """The periods delivered to ``log``, now and later, as a stream."""
    return spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{log}/period=*").select(*MESSAGE_SCHEMA.fieldNames())


def _next_offset(spark: SparkSession, path: str) -> int:
    try:
        last = spark.read.schema(MESSAGE_SCHEMA).parquet(path).agg(F.max("kafka_offset")).first()[0]
    except AnalysisException:   # no log yet
        last = None
    return 0 if last is None else last + 1


def to_kafka_records(values: DataFrame) -> DataFrame:
    """Unkeyed UTF-8 records from a string ``value`` column."""
    return values.select(F.encode(F.col("value"), "UTF-8").alias("value"))


def publish_kafka(values: DataFrame, servers: str, topic: str = TOPIC) -> None:
    """Publish string values as unkeyed UTF-8 messages (needs the Kafka connector)."""
    (to_kafka_records(values).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def publish_log(values: DataFrame, path: str, topic: str = TOPIC, partitions: int = 8) -> str:
    """Append string values to a recorded log as messages.

    Messages are spread over ``partitions`` log partitions by a hash of the
    value, like unkeyed producers spreading load; offsets are unique, rise
    with the arrival time within a partition and go on from those of earlier
    appends. The arrival time is that of an ``arrival`` column, where there is
    one and it is not null, else the append time. The number of tasks and files
    follows the size of the data, not that of the topic.
    """
    start = _next_offset(values.sparkSession, path)
    arrival = F.coalesce("arrival", F.current_timestamp()) if "arrival" in values.columns else F.current_timestamp()
    order = ["kafka_partition", "kafka_ts", "_spread"]
    msgs = (values.select(F.encode("value", "UTF-8").alias("value"), arrival.alias("kafka_ts"))
            .withColumn("_spread", F.xxhash64("value"))
            .withColumn("kafka_partition", F.pmod("_spread", F.lit(partitions)).cast("int"))
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .select(F.lit(topic).alias("topic"), "kafka_partition",
                    (F.monotonically_increasing_id() + start).alias("kafka_offset"),
                    "kafka_ts", "value"))
    msgs.write.mode("append").parquet(path)
    return path
