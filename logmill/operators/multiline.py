"""Fold multi-line records (stack traces, continuation lines) into events.

Each line belongs to the latest start line at or above it in the same
file; lines before a file's first start form one event of their own.

A per-file window would put a whole file in one task, and one file may hold
a large share of all lines.  Instead each file is cut into chunks of
``chunk_lines`` consecutive line numbers, and each chunk is folded on its own
(``fold_pieces``).  Only the first and the last piece of a chunk can belong to
an event that goes on elsewhere; ``join_pieces`` puts those together.  So the
text of nearly all lines is shuffled once, and work per task is bounded by
the chunk size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from logmill.functions.text import strip_line_end

DEFAULT_CHUNK_LINES = 100_000


def starts_dated_header() -> Column:
    """A line starting ``[yyyy-MM-ddT`` opens a new event."""
    return F.col("message").rlike(r"^\[\d{4}-\d{2}-\d{2}T")


def starts_unindented() -> Column:
    """A non-empty line whose first character is not a space or tab opens a new event."""
    first = F.substring(F.col("message"), 1, 1)
    return (F.length("message") > 0) & ~first.isin(" ", "\t")


def fold_pieces(lines: DataFrame, is_start: Column, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Fold the lines of each chunk into events or parts of events.

    ``starts`` tells whether a piece begins with a start line, and ``open`` whether
    lines from before or after the chunk may belong to it.  Other columns as in
    ``fold_lines``.  Lines that arrive in several batches, each file's in order, may be
    folded batch by batch.
    """
    columns = ["line_id", "file_path", "line_no", *(c for c in lines.columns if c == "shipped_at")]
    cleaned = lines.select(*columns, strip_line_end(F.col("message")).alias("message"))
    chunk = ["file_path", "_chunk"]
    running = Window.partitionBy(*chunk).orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = (cleaned.withColumn("_chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)))
              .withColumn("_start", F.max(F.when(is_start, F.col("line_no"))).over(running)))
    ordered = F.array_sort(F.collect_list(F.struct(F.col("line_no").alias("o"), F.col("message").alias("m"))))
    pieces = marked.groupBy(*chunk, "_start").agg(
        F.min_by("line_id", "line_no").alias("event_id"),
        F.min("line_no").alias("first_line_no"),
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.array_join(F.transform(ordered, lambda x: x["m"]), "\n").alias("message"),
        *(F.min_by(c, "line_no").alias(c) for c in columns[3:]))
    starts = F.col("_start").isNotNull()
    last = F.col("_start") == F.max("_start").over(Window.partitionBy(*chunk))
    return pieces.withColumns({"starts": starts, "open": ~starts | last}).drop("_chunk", "_start")


def join_pieces(pieces: DataFrame) -> DataFrame:
    """Whole events from the open pieces of ``fold_pieces``: each start with the pieces up to the next one.

    A file has at most two open pieces for each chunk or batch.
    """
    so_far = Window.partitionBy("file_path").orderBy("first_line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = F.array_sort(F.collect_list(F.struct(F.col("first_line_no").alias("o"), F.col("message").alias("m"))))
    return (pieces.withColumn("_event", F.count_if(F.col("starts")).over(so_far)).groupBy("file_path", "_event").agg(
        F.min_by("event_id", "first_line_no").alias("event_id"),
        F.array_join(F.transform(ordered, lambda x: x["m"]), "\n").alias("message"),
        F.sum("n_lines").cast("int").alias("n_lines"),
        *(F.min_by(c, "first_line_no").alias(c) for c in pieces.columns if c == "shipped_at"),
        F.min("first_line_no").alias("first_line_no")).drop("_event"))


def fold_lines(lines: DataFrame, is_start: Column, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Fold lines into events.

    Input: ``line_id``, ``file_path``, ``line_no`` and ``message`` (one
    trailing CR is removed first).  Output, one row per event:
    ``event_id`` (line id of its first line), ``file_path``,
    ``first_line_no``, ``n_lines`` and ``message`` (its lines joined by
    newlines in order), and ``shipped_at`` of its first line if there is such a column.
    """
    pieces = fold_pieces(lines, is_start, chunk_lines)
    whole = pieces.where(~F.col("open")).drop("starts", "open")
    return whole.unionByName(join_pieces(pieces.where("open")))


def assemble_multiline(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Events of pattern-layout logs: a dated ``[yyyy-MM-ddT`` header starts each."""
    return fold_lines(lines, starts_dated_header(), chunk_lines)


def fold_stack_traces(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Events of logs without timestamps: any unindented line starts one."""
    return fold_lines(lines, starts_unindented(), chunk_lines)
