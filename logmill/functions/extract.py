"""Ordered patterns built from named, reusable parts; the first that matches gives the fields.

A pattern is a regular expression in which ``%{PART}`` stands for a part, ``%{PART:field}`` also
captures it and ``%{PART:field:type}`` casts what was captured.  Parts may use other parts and
capture fields themselves.  Plain groups must not capture (``(?:...)``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

from logmill.functions.grok import SEP

_PART = re.compile(r"%\{(\w+)(?::([\w.]+))?(?::(\w+))?\}")


class Patterns:
    """Patterns for the same text, compiled to one expression.

    ``patterns`` maps names to patterns.  A pattern must match the whole text, unless
    ``anywhere``: then its leftmost match counts.
    """

    def __init__(self, patterns: dict[str, str], parts: dict[str, str], anywhere: bool = False):
        self.types: dict[str, str] = {}
        self.regexes: dict[str, str] = {}
        self.captured: dict[str, list[str]] = {}
        for name, pattern in patterns.items():
            fields: list[str] = []
            regex = self._expand(pattern, parts, fields)
            if re.compile(regex).groups != len(fields) or len(set(fields)) != len(fields):
                raise ValueError(f"pattern {name} has a plain capturing group or a field twice")
            self.regexes[name] = rf"\A[\s\S]*?(?:{regex})[\s\S]*\z" if anywhere else rf"\A(?:{regex})\z"
            self.captured[name] = fields
        self.fields = list(dict.fromkeys(f for fields in self.captured.values() for f in fields))

    def _expand(self, pattern: str, parts: dict[str, str], fields: list[str]) -> str:
        def part(found: re.Match) -> str:
            name, field, kind = found.groups()
            if field:
                fields.append(field)
                if kind:
                    self.types[field] = kind
            return f"({'' if field else '?:'}{self._expand(parts[name], parts, fields)})"

        return _PART.sub(part, pattern)

    def match(self, text: Column) -> Column:
        """Struct of the name of the first matching ``pattern`` and the captured ``values``; null without a match.

        Evaluate it once per row (``evaluate_once``) and read the fields with ``field``.
        """
        found = None
        for name, regex in self.regexes.items():
            groups = {field: i for i, field in enumerate(self.captured[name], 1)}
            # One match writes all groups into one text, in the order of ``fields``.
            joined = F.regexp_replace(text, regex, SEP.join(f"${groups[f]}" if f in groups else "" for f in self.fields))
            values = F.split(joined, SEP)
            # A text that holds the separator itself is matched once for each group.
            exact = F.array(*(F.regexp_extract(text, regex, groups[f]) if f in groups else F.lit("") for f in self.fields))
            row = F.struct(F.lit(name).alias("pattern"), F.when(F.size(values) == len(self.fields), values).otherwise(exact).alias("values"))
            found = F.when(text.rlike(regex), row) if found is None else found.when(text.rlike(regex), row)
        return found

    def field(self, matched: Column, field: str) -> Column:
        """A captured field; null if the matching pattern doesn't have it, empty if it took no part."""
        having = [name for name, fields in self.captured.items() if field in fields]
        value = F.when(matched["pattern"].isin(having), matched["values"][self.fields.index(field)])
        return value.try_cast(self.types[field]) if field in self.types else value
