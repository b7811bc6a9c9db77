"""Column expressions for the monitoring views: severity, rule marks and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatflow.schema import HIGH_SCORE_THRESHOLD

# Label prefixes of the three rule flags, in flag order (xss, sqli, unknown).
FLAG_LABELS = {"rbd_xss": "XSS: ", "rbd_sqli": "SQLi: ", "rbd_unknown": "UNKNOWN: "}
FLAG_STATUS_COLUMNS = {"rbd_xss": "xss_status", "rbd_sqli": "sqli_status", "rbd_unknown": "unknown_status"}
FLAG_LABEL_COLUMNS = {"rbd_xss": "xss_label", "rbd_sqli": "sqli_label", "rbd_unknown": "unknown_label"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_high(score: Column | str, threshold: float = HIGH_SCORE_THRESHOLD) -> Column:
    """True when the score is a number, not NaN, strictly above the threshold.

    Spark orders NaN above every number, so the NaN guard is required.
    """
    s = _col(score)
    return F.coalesce(~F.isnan(s) & (s > F.lit(threshold)), F.lit(False))


def severity(score: Column | str, threshold: float = HIGH_SCORE_THRESHOLD) -> Column:
    """'high' (shown red) or 'normal' (shown green); null scores are normal."""
    return F.when(is_high(score, threshold), F.lit("high")).otherwise(F.lit("normal"))


def rule_status(flag: Column | str) -> Column:
    """'hit' when the flag is true, else 'clear' (false and null alike)."""
    return F.when(_col(flag), F.lit("hit")).otherwise(F.lit("clear"))


def flag_text(flag: Column | str) -> Column:
    """`True`, `False` or `null`, as the desktop plot prints a flag."""
    f = _col(flag)
    return F.when(f.isNull(), F.lit("null")).otherwise(F.initcap(f.cast("string")))


def flag_label(name: str, flag: Column | str | None = None) -> Column:
    """`XSS: True`, `SQLi: False`, `UNKNOWN: null` ..."""
    return F.concat(F.lit(FLAG_LABELS[name]), flag_text(flag if flag is not None else name))


def clock_label(ts: Column | str) -> Column:
    """Time of day `HH:mm:ss` of a zoneless timestamp."""
    return F.substring(_col(ts).cast(T.TimestampNTZType()).cast("string"), 12, 8)


def ip_label(ip: Column | str) -> Column:
    """`IP: <address>`, or `IP: null`."""
    return F.concat(F.lit("IP: "), F.coalesce(_col(ip), F.lit("null")))


def point_label(score: Column | str, ip: Column | str) -> Column:
    """Chart hover text `Score: <score> (IP: <ip>)`; a null score prints no number
    and a null address prints `undefined`."""
    return F.concat(
        F.lit("Score: "),
        F.coalesce(_col(score).cast("string"), F.lit("")),
        F.lit(" (IP: "),
        F.coalesce(_col(ip), F.lit("undefined")),
        F.lit(")"),
    )


def record_log_line(topic, partition, offset, key_text, value_text) -> Column:
    """`<topic>:<partition>:<offset>: key=<key> value=<value>`; null prints `null`."""
    return F.concat(
        _col(topic),
        F.lit(":"),
        _col(partition).cast("string"),
        F.lit(":"),
        _col(offset).cast("string"),
        F.lit(": key="),
        F.coalesce(_col(key_text), F.lit("null")),
        F.lit(" value="),
        F.coalesce(_col(value_text), F.lit("null")),
    )
