"""Text helpers for raw log lines."""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F


def strip_line_end(col: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF files."""
    return F.regexp_replace(col, r"\r\z", "")


def strip_trailing_blanks(col: Column) -> Column:
    """Remove every trailing carriage return and space."""
    return F.rtrim(col, F.lit(" \r"))


def null_if_dash(col: Column) -> Column:
    """Web logs write ``-`` for an absent value."""
    return F.when(col != F.lit("-"), col)


def glob_to_regex(glob: str) -> str:
    """Translate a path glob to an anchored Java regex.

    ``*`` matches any characters except ``/``, ``?`` one such character and
    ``**`` any characters including ``/``.
    """
    out = ["^"]
    i = 0
    while i < len(glob):
        ch = glob[i]
        if glob.startswith("**", i):
            out.append(".*")
            i += 2
            continue
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
        i += 1
    out.append("$")
    return "".join(out)
