"""JSON documents whose fields are written dotted, nested or partly dotted.

``{"node.name": "n1"}``, ``{"node": {"name": "n1"}}`` and any mix in deeper paths mean the same
field.  At every depth, the dotted spelling beats the nested one; fields beside it survive.

Fields known in advance are read with ``from_json`` into a schema that lists all their spellings
(``spelled_schema`` and ``field_value``).  ``document_fields`` walks documents of any shape.  No
built-in function does that, so it is a small Python function over Arrow batches.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

_STRINGS = ArrayType(StringType())
FIELD_LIST = ArrayType(StructType().add("field", StringType()).add("kinds", _STRINGS).add("texts", _STRINGS))


def spelled_schema(fields: list[str], leaf: str = "STRING") -> str:
    """DDL schema with every spelling of the dotted ``fields``."""
    def grow(tree: dict, parts: list[str]) -> None:
        tree[".".join(parts)] = None
        for i in range(1, len(parts)):
            grow(tree.setdefault(".".join(parts[:i]), {}), parts[i:])

    def ddl(tree: dict | None) -> str:
        if tree is None:
            return leaf
        return f"STRUCT<{', '.join(f'`{key}`: {ddl(below)}' for key, below in tree.items())}>"

    top: dict = {}
    for field in fields:
        grow(top, field.split("."))
    return ddl(top)


def field_value(decoded: Column, field: str) -> Column:
    """Value of a field in an object decoded with ``spelled_schema``."""
    parts = field.split(".")
    spellings = [decoded[field]]
    for i in range(len(parts) - 1, 0, -1):
        spellings.append(field_value(decoded[".".join(parts[:i])], ".".join(parts[i:])))
    return F.coalesce(*spellings)


class _Number(str):
    """A JSON number as it was written."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


_decode = json.JSONDecoder(parse_int=_Number, parse_float=_Number, parse_constant=_refuse, strict=False).decode


def _merge(into: dict, key: str, value: object) -> None:
    """Put a value below a key; of two objects, all fields stay and those of the new one win."""
    old = into.get(key)
    if isinstance(old, dict) and isinstance(value, dict):
        for name, inner in value.items():
            _merge(old, name, inner)
    else:
        into[key] = value


def nested(value: object) -> object:
    """A decoded JSON value with all dotted keys made nested and without nulls."""
    if isinstance(value, list):
        return [nested(v) for v in value if v is not None]
    if not isinstance(value, dict):
        return value
    out: dict = {}
    for key in sorted(value, key=lambda k: k.count(".")):
        if value[key] is None:
            continue
        inner, parts = nested(value[key]), key.split(".")
        if not all(parts):
            parts = [key]
        for part in reversed(parts[1:]):
            inner = {part: inner}
        _merge(out, parts[0], inner)
    return out


def _collect(value: object, field: str, found: dict[str, tuple[list[str], list[str]]]) -> None:
    """Add the kinds and texts of a value and of all values below it to ``found``."""
    if isinstance(value, list):
        for element in value:
            _collect(element, field, found)
        return
    kinds, texts = found.setdefault(field, ([], []))
    if isinstance(value, dict):
        kind = "object"
        for key, inner in value.items():
            _collect(inner, f"{field}.{key}", found)
    else:
        kind = "boolean" if isinstance(value, bool) else "number" if isinstance(value, _Number) else "string"
        texts.append(str(value).lower() if kind == "boolean" else str(value).encode(errors="replace").decode())
    if kind not in kinds:
        kinds.append(kind)


def fields_of(text: str | None) -> list[tuple[str, list[str], list[str]]] | None:
    """(field, kinds, texts) for every field of a JSON object; None for other text."""
    try:
        value = _decode(text) if text else None
        if not isinstance(value, dict):
            return None
        found: dict = {}
        for key, inner in nested(value).items():
            _collect(inner, key, found)
    except (ValueError, RecursionError):
        return None
    return [(field.encode(errors="replace").decode(), kinds, texts) for field, (kinds, texts) in found.items() if kinds]


@F.arrow_udf(FIELD_LIST)
def document_fields(text: pa.Array) -> pa.Array:
    """Every field of a JSON object with its kinds and values; null for text that is no object.

    ``field`` is the full dotted path; objects are fields too, without values of their own.
    ``kinds`` are among ``string``, ``number``, ``boolean`` and ``object``.  ``texts`` are the plain
    values, numbers as they were written.  An array counts as its elements.  Nulls and empty
    arrays give nothing, and the last of equal keys wins.  Objects nested hundreds of levels deep
    count as text.
    """
    strings = pa.list_(pa.string())
    kind = pa.list_(pa.struct([("field", pa.string()), ("kinds", strings), ("texts", strings)]))
    return pa.array([fields_of(t) for t in text.to_pylist()], kind)
