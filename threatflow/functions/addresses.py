"""Classification of address text as sent by the producers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One decimal octet 0-255 without leading zeros or signs.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"

# IPv6 (RFC 4291 text forms, any letter case): eight groups, one `::` run of
# zero groups, and an optional dotted IPv4 tail in place of the last two groups.
_H = r"[0-9A-Fa-f]{1,4}"
_V4 = rf"{_OCTET}(\.{_OCTET}){{3}}"
IPV6_PATTERN = (
    "^("
    rf"({_H}:){{7}}{_H}"
    rf"|({_H}:){{1,7}}:"
    rf"|({_H}:){{1,6}}:{_H}"
    rf"|({_H}:){{1,5}}(:{_H}){{1,2}}"
    rf"|({_H}:){{1,4}}(:{_H}){{1,3}}"
    rf"|({_H}:){{1,3}}(:{_H}){{1,4}}"
    rf"|({_H}:){{1,2}}(:{_H}){{1,5}}"
    rf"|{_H}:(:{_H}){{1,6}}"
    rf"|:((:{_H}){{1,7}}|:)"
    rf"|({_H}:){{6}}{_V4}"
    rf"|::({_H}:){{0,5}}{_V4}"
    rf"|{_H}::({_H}:){{0,4}}{_V4}"
    rf"|({_H}:){{2}}:({_H}:){{0,3}}{_V4}"
    rf"|({_H}:){{3}}:({_H}:){{0,2}}{_V4}"
    rf"|({_H}:){{4}}:({_H}:){{0,1}}{_V4}"
    rf"|({_H}:){{5}}:{_V4}"
    r")\z"
)


def address_form(ip: Column | str) -> Column:
    """'ipv4' for canonical dotted quads, 'ipv6' for valid IPv6 text, else 'other'."""
    c = F.col(ip) if isinstance(ip, str) else ip
    return (
        F.when(c.rlike(IPV4_PATTERN), F.lit("ipv4"))
        .when(c.rlike(IPV6_PATTERN), F.lit("ipv6"))
        .otherwise(F.lit("other"))
    )
