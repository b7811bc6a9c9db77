"""Reading the threat-event topic as envelope rows, in batch or as a stream.

A topic is read either from Kafka (when the connector is on the classpath) or
from a folder of landed Parquet envelope rows with the schema ``ENVELOPE``.
Both give the same six columns, so every operator downstream is agnostic of
the transport.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatflow.files import is_file
from threatflow.schema import DEFAULT_TOPIC, ENVELOPE, ENVELOPE_COLUMNS, IDENTITY
from threatflow.session import stored

_READ_AT = "_read_at"
_ROW, _KEPT = "_row", "_kept"


@dataclass(frozen=True)
class TopicSource:
    """Where a topic's records come from.

    * ``path``: folder (or single file) of landed envelope rows in Parquet.
    * ``bootstrap_servers``: Kafka brokers; used instead of ``path`` when set.
    * ``topic``: the topic to read; landed folders may hold several topics, of
      which None reads all.  From Kafka, None reads the topics of ``ranges``.
    * ``ranges``: Kafka only; by topic and partition, the first offset that batch reads
      take and the one they end before (see ``offset_ranges``).  A job that scans the
      topic twice then sees the same records twice.
    * ``max_files_per_trigger`` / ``max_offsets_per_trigger``: rate limits for
      streams over files or Kafka.
    * ``min_partitions``: Kafka only; split topic partitions into at least
      this many Spark tasks (set it to the cluster's core count).
    * ``clean``: the folder holds each record once, as ``streaming.landing``
      writes it.  Other landed folders may hold a record twice (same identity).
    * ``dedupe_delay``: on such folders, streams drop a copy read within this much
      processing time of the first (state is kept that long per identity).  Batch
      reads drop all copies.  Kafka never delivers an offset twice.
    """

    path: str | None = None
    topic: str | None = DEFAULT_TOPIC
    bootstrap_servers: str | None = None
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None
    clean: bool = False
    dedupe_delay: str | None = "1 day"
    min_partitions: int | None = None
    ranges: dict[str, dict[int, tuple[int, int]]] | None = None
    kafka_options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None


def kafka_options(source: TopicSource, streaming: bool) -> dict[str, str]:
    """Options for Spark's Kafka source: subscribe from the earliest offset.

    Spark tracks positions in its own checkpoint, so no consumer group offsets
    are committed to the brokers.
    """
    opts = {
        "kafka.bootstrap.servers": source.bootstrap_servers,
        "subscribe": source.topic or ",".join(sorted(source.ranges)),
        "startingOffsets": "earliest",
    }
    if source.min_partitions:
        # A key-hash partitioner puts each record kind on one topic partition;
        # splitting big partitions into several tasks spreads the hot one.
        opts["minPartitions"] = str(source.min_partitions)
    if not streaming:
        opts["endingOffsets"] = "latest"
        if source.ranges:
            for side, name in enumerate(("startingOffsets", "endingOffsets")):
                opts[name] = json.dumps(
                    {t: {str(p): r[side] for p, r in source.ranges[t].items()} for t in opts["subscribe"].split(",")}
                )
    if streaming and source.max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(source.max_offsets_per_trigger)
    opts.update({k: str(v) for k, v in source.kafka_options.items()})
    return opts


def offset_ranges(spark: SparkSession, source: TopicSource) -> dict[str, dict[int, tuple[int, int]]]:
    """What the brokers hold now: by topic and partition, the first offset and one past the last.

    `source.topic` may name several topics, separated by commas.
    """
    jvm = spark.sparkContext._jvm
    settings = jvm.java.util.Properties()
    for name, value in kafka_options(source, True).items():
        if name.startswith("kafka."):
            settings.setProperty(name.removeprefix("kafka."), value)
    for part in ("key", "value"):
        settings.setProperty(f"{part}.deserializer", "org.apache.kafka.common.serialization.ByteArrayDeserializer")
    client = jvm.org.apache.kafka.clients.consumer.KafkaConsumer(settings)
    try:
        ranges = {}
        for topic in source.topic.split(","):
            numbers = [p.partition() for p in client.partitionsFor(topic)]
            places = [jvm.org.apache.kafka.common.TopicPartition(topic, n) for n in numbers]
            first, end = client.beginningOffsets(places), client.endOffsets(places)
            ranges[topic] = {n: (first.get(p), end.get(p)) for n, p in zip(numbers, places)}
        return ranges
    finally:
        client.close()


def kafka_package(spark: SparkSession) -> str:
    """Maven coordinate of the Kafka connector matching the running Spark."""
    version = spark.version
    scala = "2.13" if int(version.split(".")[0]) >= 4 else "2.12"
    return f"org.apache.spark:spark-sql-kafka-0-10_{scala}:{version}"


def _landed_reader(spark: SparkSession, streaming: bool):
    reader = spark.readStream if streaming else spark.read
    return reader.schema(ENVELOPE)


def _stream_path(spark: SparkSession, path: str) -> str:
    """A stream lists a folder.  A single landed file is given as a glob that
    matches only that file (its last character as a one-letter class)."""
    return f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path


def landed_rows(spark: SparkSession, source: TopicSource) -> DataFrame:
    """A stream of all rows of a landed folder, copies and every topic included."""
    reader = _landed_reader(spark, True)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    return reader.parquet(_stream_path(spark, source.path))


def read_log(spark: SparkSession, source: TopicSource) -> DataFrame:
    """All envelope rows of the landed log or of the Kafka topic, as stored.

    Copies landed twice are kept: this is the raw log for audits.
    """
    if source.is_kafka:
        df = spark.read.format("kafka").options(**kafka_options(source, False)).load()
        return df.select(*ENVELOPE_COLUMNS)
    return _landed_reader(spark, False).parquet(source.path)


def read_topic(spark: SparkSession, source: TopicSource, kind: str | None = None) -> DataFrame:
    """Bounded scan of one topic from earliest to latest, each record once.

    With `kind`, only records whose key bytes equal it.  A log in few files is
    spread over the cluster, as its records are parsed next.
    """
    df = read_log(spark, source)
    if source.is_kafka:
        return of_kind(df, kind)
    df = of_kind(df if source.topic is None else df.where(F.col("topic") == F.lit(source.topic)), kind)
    cores = spark.sparkContext.defaultParallelism
    few = df.rdd.getNumPartitions() < cores
    df = df.select(*ENVELOPE_COLUMNS) if source.clean else drop_landed_copies(df)
    return df.repartition(cores, *IDENTITY) if few else df


def of_kind(df: DataFrame, kind: str | None) -> DataFrame:
    """Records whose key bytes equal the UTF-8 bytes of `kind`; all for None.

    The comparison is on the binary key, so that it reaches the scan.
    """
    return df if kind is None else df.where(F.col("key") == F.lit(kind.encode("utf-8")))


def read_topic_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The topic as a stream from its earliest retained record."""
    if source.is_kafka:
        df = spark.readStream.format("kafka").options(**kafka_options(source, True)).load()
        return df.select(*ENVELOPE_COLUMNS)
    df = landed_rows(spark, source).select(*ENVELOPE_COLUMNS).where(F.col("topic") == F.lit(source.topic))
    if source.dedupe_delay and not source.clean:
        # Copies are matched within a window of read time, which only grows:
        # a watermark on transport time would drop real records that land
        # late, while this one never drops anything but a repeated identity.
        df = (
            df.withColumn(_READ_AT, F.current_timestamp())
            .withWatermark(_READ_AT, source.dedupe_delay)
            .dropDuplicatesWithinWatermark(IDENTITY)
            .drop(_READ_AT)
        )
    return df


def row_place() -> F.Column:
    """A number for the place of each row in its file."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def drop_landed_copies(df: DataFrame) -> DataFrame:
    """One row per record identity (topic, partition, offset) of rows read from files.

    A first pass over the identities alone finds records that were landed more than
    once and the copy to keep; the others are then left out by their place in the files.
    Values are read once, and Spark can leave them where they are: the list of copied
    records is written before it is joined, so its size is known.
    """
    placed = df.withColumn(_ROW, row_place())
    copied = placed.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("n"), F.min(_ROW).alias(_KEPT)).where(F.col("n") > 1)
    copied = stored(copied.drop("n"), "copied-records")
    kept = F.col(_KEPT).isNull() | (F.col(_KEPT) == F.col(_ROW))
    return placed.join(copied, IDENTITY, "left").where(kept).select(*df.columns)
