"""Lasting pseudonyms for network addresses inside text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_BYTE = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_HEX = "0-9A-Fa-f"
_AFTER = r"(?![A-Za-z0-9]|\.[0-9])"
# Four numbers without leading zeros.
IPV4 = rf"(?<![A-Za-z0-9.]){_BYTE}(?:\.{_BYTE}){{3}}{_AFTER}"
# A run of hex digits and colons with two colons in a row or exactly seven; one colon at its end is left out.
IPV6 = (rf"(?<![A-Za-z0-9.:])(?=[{_HEX}:]*::|(?:[{_HEX}]*:){{7}}[{_HEX}]+:?(?![{_HEX}:]))"
        rf"(?:[{_HEX}:]*::|[{_HEX}:]*[{_HEX}])(?=:?(?![{_HEX}:])){_AFTER}")
ADDRESS = f"{IPV6}|{IPV4}"
ROUNDS = 6


def _ipv4_pseudonym(address: Column, secret: Column) -> Column:
    """Another IPv4 address; different addresses never share one.

    The halves of the 32-bit number are mixed in rounds that could be undone with the secret, so
    the whole is a permutation of all addresses.
    """
    part = F.transform(F.split(address, r"\."), lambda p: p.cast("int"))
    halves = F.struct((part[0] * 256 + part[1]).alias("a"), (part[2] * 256 + part[3]).alias("b"))

    def mix(state: Column, number: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", secret, number.cast("string"), state["b"].cast("string")), 256)
        return F.struct(state["b"].alias("a"), state["a"].bitwiseXOR(F.conv(F.substring(digest, 1, 4), 16, 10).cast("int")).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, mix, lambda s: F.concat_ws(
        ".", F.shiftright(s["a"], 8), s["a"] % 256, F.shiftright(s["b"], 8), s["b"] % 256))


def _ipv6_pseudonym(address: Column, secret: Column) -> Column:
    """Eight groups from a keyed digest of the address as it is written."""
    digest = F.sha2(F.concat_ws(":", secret, F.lit("v6"), address), 256)
    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.substring(digest, i * 4 + 1, F.lit(4))), ":")


def pseudonymize_addresses(text: Column, secret: str) -> Column:
    """``text`` with every IPv4 and IPv6 address replaced by another one of its kind.

    The same secret always gives an address the same pseudonym.  Anything else stays as it is.
    """
    key = F.lit(secret)
    between = F.split(text, ADDRESS, -1)
    names = F.transform(F.regexp_extract_all(text, F.lit(ADDRESS), F.lit(0)), lambda a: F.when(
        F.contains(a, F.lit(":")), _ipv6_pseudonym(a, key)).otherwise(_ipv4_pseudonym(a, key)))
    return F.when(F.size(between) == 1, text).otherwise(
        F.array_join(F.zip_with(between, names, lambda words, name: F.concat(words, F.coalesce(name, F.lit("")))), ""))
