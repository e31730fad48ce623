"""Shards of nearly equal size that never separate copies of a text.

Texts are ordered by a hash of their content, so copies stand together and form groups that
can't be cut.  A shard is a contiguous run of groups.  Binary search finds the smallest
capacity with which the groups fit into the shards, filling them greedily for each check.

The search runs on a summary: the last group of each stretch of so many bytes.  Where the
summary can't tell whether a capacity suffices, Spark summarises just those stretches more
finely, until the capacity is exact.  So the summary stays small for any number of texts.

A document's shard follows from its hash and a few bounds, without a join.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmill.llm.positions import numbered
from logmill.llm.tables import read_corpus, store

SHARDS = 8
#: Stretches into which one look at the groups divides them.
STRETCHES = 8192
#: Bits of the hash that choose the part in which sizes are added up.
PART_BITS = 12


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one more; a null text counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def text_key(text: Column) -> Column:
    """Hash that orders texts; null and empty texts share it."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def group_ends(sizes: DataFrame) -> DataFrame:
    """(key, end) of every group: the bytes of all groups up to and with it, in the order of keys."""
    groups = sizes.groupBy("key").agg(F.sum("size").alias("size")).withColumn("part", F.shiftright("key", 64 - PART_BITS))
    parts = groups.groupBy("part").agg(F.sum("size").alias("bytes"))
    # At most 2 ** PART_BITS rows, whatever the input.
    parts = parts.select("part", (F.sum("bytes").over(Window.orderBy("part")) - F.col("bytes")).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("part").orderBy("key"))
    return groups.join(F.broadcast(parts), "part").select("key", (F.col("before") + inside).alias("end"))


class _Summary:
    """Some ends of groups, and between which of them further groups end."""

    def __init__(self, groups: DataFrame, total: int):
        self.groups, self.total = groups, total
        self.ends, self.keys, self.hides = [0], [None], [False]
        self._look([(0, total, max(1, total // STRETCHES))])

    def _look(self, spans: list[tuple[int, int, int]]) -> None:
        """Add the first and last end of each stretch of ``width`` bytes inside the (low, high, width) spans."""
        inside = reduce(lambda a, b: a | b, [(F.col("end") > low) & (F.col("end") <= high) for low, high, _ in spans])
        stretch = reduce(lambda rest, span: F.when(F.col("end") > span[0], F.struct(F.lit(span[0]), F.expr(f"(end - {span[0]}L) DIV {span[2]}L")))
                         .otherwise(rest), spans, F.lit(None))
        place = F.struct("end", "key")
        found = (self.groups.where(inside).groupBy(stretch.alias("stretch"))
                 .agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n")).collect())
        known = dict(zip(self.ends, zip(self.keys, self.hides)))
        for r in found:
            known[r["last"]["end"]] = r["last"]["key"], r["n"] > 2
            known[r["first"]["end"]] = r["first"]["key"], False
        self.ends = sorted(known)
        self.keys = [known[end][0] for end in self.ends]
        self.hides = [known[end][1] for end in self.ends]

    def last_end(self, at: int, hopeful: bool) -> int:
        """Last end up to ``at``: the last known one, or the best that hidden groups might offer."""
        if at >= self.total:
            return self.total
        i = bisect_right(self.ends, at)
        return at if hopeful and self.hides[i] else self.ends[i - 1]

    def fill(self, capacity: int, shards: int, hopeful: bool) -> list[int]:
        """Where each shard ends if it takes all groups that fit."""
        cuts, at = [], 0
        for _ in range(shards):
            at = self.last_end(at + capacity, hopeful)
            cuts.append(at)
        return cuts

    def capacity(self, shards: int, hopeful: bool) -> int:
        low, high = -(-self.total // shards), self.total
        while low < high:
            middle = (low + high) // 2
            if self.fill(middle, shards, hopeful)[-1] == self.total:
                high = middle
            else:
                low = middle + 1
        return low

    def smallest_capacity(self, shards: int) -> int:
        """Smallest capacity with which all groups fit, exact for all groups, hidden ones too."""
        while True:
            low, high = self.capacity(shards, True), self.capacity(shards, False)
            if low == high:
                return low
            first = [0, *self.fill(low, shards, False)[:-1]]
            last = [0, *self.fill(high, shards, True)[:-1]]
            spans = []
            for a, b in zip(first, last):
                hidden = [i for i in range(bisect_right(self.ends, a + low), min(bisect_right(self.ends, b + high) + 1, len(self.ends)))
                          if self.hides[i] and (not spans or self.ends[i] > spans[-1][1])]
                if hidden:
                    start, end = self.ends[hidden[0] - 1], self.ends[hidden[-1]]
                    # At least halves the widest gap, so that the search ends.
                    widest = max(self.ends[i] - self.ends[i - 1] for i in hidden)
                    spans.append((start, end, max(1, min(widest // 2, (end - start) * shards // STRETCHES))))
            self._look(spans)


def even_cuts(ends: np.ndarray, shards: int, capacity: int) -> list[int]:
    """Indexes of the ``shards`` ends at which to cut, no shard above ``capacity`` and the smallest as large as can be.

    Filling each shard up to the capacity would leave the last ones short or empty.
    """
    def reachable(least: int) -> list[np.ndarray]:
        steps = [np.arange(len(ends)) == 0]
        for _ in range(shards):
            before = np.concatenate(([0], np.cumsum(steps[-1])))
            low = np.searchsorted(ends, ends - capacity, "left")
            high = np.searchsorted(ends, ends - least, "right")
            steps.append(before[np.maximum(high, low)] > before[low])
        return steps

    low, high = 0, int(ends[-1]) // shards
    while low < high:
        middle = (low + high + 1) // 2
        if reachable(middle)[-1][-1]:
            low = middle
        else:
            high = middle - 1
    steps, cuts = reachable(low), [len(ends) - 1]
    for i in range(shards - 1, 0, -1):
        end = ends[cuts[-1]]
        fits = np.flatnonzero(steps[i] & (ends >= end - capacity) & (ends <= end - low))
        cuts.append(int(fits[np.abs(ends[fits] - end * i // (i + 1)).argmin()]))
    return cuts[::-1]


def shard_bounds(sizes: DataFrame, shards: int = SHARDS) -> list[int | None]:
    """Largest key of each shard but the last; None where nothing comes before the next shard.

    ``sizes`` has the columns ``key`` and ``size``, with sizes of at least 1.
    """
    groups = store(group_ends(sizes), "group-ends")
    total = groups.agg(F.max("end")).first()[0]
    if total is None:
        return [None] * (shards - 1)
    summary = _Summary(groups, total)
    capacity = summary.smallest_capacity(shards)
    return [summary.keys[i] for i in even_cuts(np.array(summary.ends), shards, capacity)[:-1]]


def shard_of(key: Column, bounds: list[int | None]) -> Column:
    """Shard of a text with this key."""
    return sum((F.lit(1) if bound is None else (key > bound).cast("int") for bound in bounds), F.lit(0)).cast("int")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write all columns of ``docs`` below ``path``, one folder ``shard=N`` for each shard.

    A column ``shard`` of the input is replaced.
    """
    key = text_key(F.col("text"))
    bounds = shard_bounds(docs.select(key.alias("key"), text_size(F.col("text")).alias("size")), shards)
    docs.withColumn("shard", shard_of(key, bounds)).write.partitionBy("shard").parquet(path)


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and place in it (``slot``, gapless from 0) of every document, without the texts.

    Every row gets a place, also rows without ``doc_id`` or ``text`` and repeated ones.  With
    fewer different texts than shards, some shards stay empty.  The same documents always get
    the same places.
    """
    text = F.col("text")
    sizes = store(docs.select("doc_id", text_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
                              text_key(text).alias("key")), "text-sizes")
    placed = sizes.withColumn("shard", shard_of(F.col("key"), shard_bounds(sizes, shards)))
    return (numbered(placed, "shard", ["key", "doc_id"], "shard-rows")
            .select("doc_id", "size", "text_crc32", "shard", F.col("position").alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of all documents with nearly equal bytes; no text has copies in two shards.

    ``law`` names what the shards keep even.  ``grown_shard`` is for laws under which a further
    shard leaves most rows in place, and null here.
    """
    return assign_shards(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
