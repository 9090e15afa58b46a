"""IPv4 dotted-quad checks and conversions as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One decimal octet 0..255 without leading zeros.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
# Four octets separated by dots, nothing before or after (\z: no trailing newline either).
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def is_ipv4(text: Column) -> Column:
    """True when the text is a canonical dotted quad; null input gives null."""
    return text.rlike(IPV4_PATTERN)


def ipv4_to_long(text: Column) -> Column:
    """Dotted quad to its 32-bit number a*2^24 + b*2^16 + c*2^8 + d (null if invalid)."""
    parts = F.split(text, r"\.")
    number = (
        F.shiftleft(parts.getItem(0).cast("long"), 24)
        + F.shiftleft(parts.getItem(1).cast("long"), 16)
        + F.shiftleft(parts.getItem(2).cast("long"), 8)
        + parts.getItem(3).cast("long")
    )
    return F.when(is_ipv4(text), number)


def long_to_ipv4(number: Column) -> Column:
    """32-bit number back to dotted-quad text."""
    octets = [F.shiftright(number, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)]
    return F.concat_ws(".", *octets)
