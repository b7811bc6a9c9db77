"""Schemas and wire-level constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Topic, record kinds (message keys) and thresholds used by the producers and
# monitors of the event stream.  All of them are parameters of the jobs; these
# are only the defaults.
DEFAULT_TOPIC = "request-threats"
THREAT_KIND = "threat_metrix"
PREDICTION_KIND = "prediction_data"
HIGH_SCORE_THRESHOLD = 80.0
PRODUCER_UTC_OFFSET_HOURS = 7  # producers stamp `time` in local wall clock at UTC+7
PLOT_EVENTS = 5  # events kept by the desktop plot
CHART_POINTS = 16  # points kept by the browser chart
TOP_IPS = 20  # profile rows shown by the profiler

# Envelope rows as a streaming message source delivers them.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# A record is identified by where it sits in the log.
IDENTITY = ["topic", "partition", "offset"]
# Default arrival order: transport time, then position in the log.
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]

# The nine fields of a threat event, in wire order, with their typed form.
EVENT = T.StructType(
    [
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("ipaddress", T.StringType()),
        T.StructField("origin_payload", T.StringType()),
        T.StructField("decode_payload", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("hash", T.StringType()),
        T.StructField("rbd_xss", T.BooleanType()),
        T.StructField("rbd_sqli", T.BooleanType()),
        T.StructField("rbd_unknown", T.BooleanType()),
    ]
)
EVENT_FIELDS = [f.name for f in EVENT.fields]
TEXT_FIELDS = ["ipaddress", "origin_payload", "decode_payload", "hash"]
FLAG_FIELDS = ["rbd_xss", "rbd_sqli", "rbd_unknown"]

# The same event as it travels on the wire: `time` is text.
WIRE_EVENT = T.StructType(
    [T.StructField("time", T.StringType())] + [f for f in EVENT.fields if f.name != "time"]
)
