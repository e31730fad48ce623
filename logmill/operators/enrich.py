"""Lookups that enrich access events: place from IPv4 ranges, device and
operating system from ordered user-agent rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from logmill.functions.grok import evaluate_once
from logmill.functions.net import ipv4_to_long

# Ranges are keyed by the /24 address blocks they cover, so the range lookup is
# an equi-join on the block followed by a bounds check, never a nested loop.
BLOCK_SHIFT = 8
# Rules are compiled into CASE WHEN chains of at most this many patterns.
RULE_CHUNK = 64
GEO_FIELDS = ("geo_ip", "country_name", "city_name", "lat", "lon")


def _range_blocks(ranges: DataFrame) -> DataFrame:
    """One row per (range, address block it touches)."""
    return ranges.select(
        F.explode(F.sequence(F.shiftright("ip_start", BLOCK_SHIFT),
                             F.shiftright("ip_end", BLOCK_SHIFT))).alias("_block"),
        F.col("ip_start").alias("_ip_start"), F.col("ip_end").alias("_ip_end"),
        F.col("country_name").alias("_country_name"), F.col("city_name").alias("_city_name"),
        F.col("lat").alias("_lat"), F.col("lon").alias("_lon"),
    )


def block_key(events: DataFrame, ip_num: Column) -> Column:
    """Address block of each event; others get negative keys that match nothing.

    Those keys come from the line's id, or from the whole row where there is none, so
    events without an IPv4 address spread over a shuffle instead of sharing one key.
    """
    row = ["line_id"] if "line_id" in events.columns else [
        c for c, kind in events.dtypes if "map<" not in kind]
    return F.coalesce(F.shiftright(ip_num, BLOCK_SHIFT), -1 - F.pmod(F.xxhash64(*row), F.lit(2**40)))


def enrich_geo(events: DataFrame, ranges: DataFrame, ip_col: str = "clientip") -> DataFrame:
    """Attach ``geo_ip``, ``country_name``, ``city_name``, ``lat`` and ``lon``.

    An IPv4 address inside a range (both ends included) takes that range's
    place and ``geo_ip`` is the address; IPv6, other text and addresses in
    no range leave all five null.  Every event keeps exactly one row, since
    ranges do not overlap.

    Spark broadcasts the block table below its own size threshold; a larger one
    is joined by shuffling both sides on the block, where adaptive execution
    splits hot blocks.
    """
    ranges = ranges.filter(F.col("ip_start").isNotNull() & F.col("ip_end").isNotNull())
    blocks = _range_blocks(ranges)
    keyed = events.withColumn("_ip_num", ipv4_to_long(F.col(ip_col)))
    keyed = keyed.withColumn("_ip_block", block_key(events, F.col("_ip_num")))
    cond = ((keyed["_ip_block"] == blocks["_block"])
            & keyed["_ip_num"].between(blocks["_ip_start"], blocks["_ip_end"]))
    joined = keyed.join(blocks, cond, "left")
    hit = F.col("_ip_start").isNotNull()
    return joined.select(
        *[F.col(c) for c in events.columns],
        F.when(hit, F.col(ip_col)).alias("geo_ip"),
        F.col("_country_name").alias("country_name"),
        F.col("_city_name").alias("city_name"),
        F.col("_lat").alias("lat"),
        F.col("_lon").alias("lon"),
    )


def load_rules(rules: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """(pattern, value) pairs per attribute, each list in priority order.

    The rule table is small configuration, so it is read to the driver in
    one job to build expressions.
    """
    rows = rules.select("priority", "attribute", "pattern", "value").collect()
    rows.sort(key=lambda r: r["priority"])
    by_attribute: dict[str, list[tuple[str, str]]] = {}
    for r in rows:
        by_attribute.setdefault(r["attribute"], []).append((r["pattern"], r["value"]))
    return by_attribute


def first_matching_rule(text: Column, rules: list[tuple[str, str]], default: str) -> Column:
    """Value of the first rule whose regex is found in ``text``, else ``default``.

    Rules are compiled into CASE WHEN chains of ``RULE_CHUNK`` patterns; the
    chains are combined with ``coalesce`` in order, so the first matching
    rule wins however many rules there are.  Null or empty text gets
    ``default``.
    """
    chains = []
    for start in range(0, len(rules), RULE_CHUNK):
        chain = None
        for pattern, value in rules[start:start + RULE_CHUNK]:
            cond = text.rlike(pattern)
            chain = F.when(cond, F.lit(value)) if chain is None else chain.when(cond, F.lit(value))
        chains.append(chain)
    found = F.coalesce(*chains) if len(chains) > 1 else (chains[0] if chains else F.lit(None))
    return (F.when(text.isNull() | (text == ""), F.lit(default))
            .otherwise(F.coalesce(found.cast("string"), F.lit(default))))


def enrich_user_agent(events: DataFrame, rules: DataFrame, agent_col: str = "agent",
                      default: str = "Other") -> DataFrame:
    """Add ``device`` and ``os`` from the ordered rule table.

    For each attribute the rule with the lowest priority whose pattern (a
    case-sensitive regex) occurs anywhere in the agent wins; no match, a
    null or an empty agent give ``Other``.  Crawler rules come first, so a
    crawler posing as a phone is a ``Spider``.
    """
    agent = F.col(agent_col)
    by_attribute = load_rules(rules)
    return evaluate_once(events, {
        "device": first_matching_rule(agent, by_attribute.get("device", []), default),
        "os": first_matching_rule(agent, by_attribute.get("os", []), default),
    })
