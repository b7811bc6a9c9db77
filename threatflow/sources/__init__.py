"""Sources: the topic (Kafka or landed Parquet) and the side tables."""

from threatflow.sources.tables import (
    CONSUMER_COMMITS,
    DOCUMENT_ARCHIVE,
    IP_PROFILE_STATE,
    SCORED_REQUESTS,
    TOPIC_LOG,
    LiveTables,
    landed_topic,
    live_tables,
    read_table,
    table_path,
)
from threatflow.sources.topic import (
    TopicSource,
    drop_landed_copies,
    kafka_options,
    kafka_package,
    offset_ranges,
    read_log,
    read_topic,
    read_topic_stream,
)

__all__ = [
    "CONSUMER_COMMITS",
    "DOCUMENT_ARCHIVE",
    "IP_PROFILE_STATE",
    "SCORED_REQUESTS",
    "TOPIC_LOG",
    "LiveTables",
    "TopicSource",
    "drop_landed_copies",
    "kafka_options",
    "kafka_package",
    "landed_topic",
    "live_tables",
    "offset_ranges",
    "read_log",
    "read_table",
    "read_topic",
    "read_topic_stream",
    "table_path",
]
