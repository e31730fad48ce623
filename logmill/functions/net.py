"""IP address helpers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_IPV4_SHAPE = r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$"


def ipv4_to_long(ip: Column) -> Column:
    """Dotted-quad IPv4 text to its unsigned 32-bit number, else null.

    Each of the four decimal parts must lie in 0..255; IPv6 and any other
    text give null.
    """
    parts = F.split(ip, r"\.")
    octets = [F.try_element_at(parts, F.lit(i)).try_cast("long") for i in range(1, 5)]
    in_range = None
    for o in octets:
        cond = o <= F.lit(255)
        in_range = cond if in_range is None else in_range & cond
    number = (octets[0] * F.lit(1 << 24) + octets[1] * F.lit(1 << 16)
              + octets[2] * F.lit(1 << 8) + octets[3])
    return F.when(ip.rlike(_IPV4_SHAPE) & in_range, number)
