"""Patterns of log messages: the words that stay the same, with variable ones masked."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def message_pattern(message: Column) -> Column:
    """First line of a message with every word that holds a digit masked as ``*``.

    Words are divided by spaces, tabs and carriage returns and joined by one space;
    neighbouring ``*`` become one.  Blank first lines give an empty text.
    """
    words = F.filter(F.split(F.substring_index(message, "\n", 1), r"[ \t\r]+"), lambda w: w != "")
    masked = F.transform(words, lambda w: F.when(w.rlike("[0-9]"), F.lit("*")).otherwise(w))
    # A possessive run, so that thousands of masked words need no stack.
    return F.regexp_replace(F.array_join(masked, " "), r"(?<![^ ])\*(?: \*(?![^ ]))++", "*")
