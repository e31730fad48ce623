"""Combined-format web access lines to typed access events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from logmill.functions.dates import MONTH_ALTERNATION
from logmill.functions.grok import capture_groups, evaluate_once, group
from logmill.functions.text import null_if_dash, strip_trailing_blanks

PARSE_FAILURE = "_grokparsefailure"

# clientip ident auth [dd/Mon/yyyy:HH:MM:SS +hhmm] "request" status bytes "referrer" "agent"
ACCESS_LINE = (
    r'^([^ ]+) ([^ ]+) ([^ ]+) '
    r'\[(\d{2}/(?:' + MONTH_ALTERNATION + r')/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] '
    r'"([^"]*)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"$'
)
ACCESS_GROUPS = 9
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

ACCESS_FIELDS = ("clientip", "ident", "auth", "event_time", "verb", "request",
                 "httpversion", "response", "bytes", "referrer", "agent")


def request_parts(req: Column) -> tuple[Column, Column, Column]:
    """Split ``VERB target HTTP/x`` into verb, target and version.

    ``VERB target`` has no version; any other request keeps the whole text
    as the target; ``-`` nulls all three.
    """
    tokens = F.split(req, " ")
    n = F.size(tokens)
    clean = ~F.array_contains(tokens, "")
    third = F.try_element_at(tokens, F.lit(3))
    with_version = clean & (n == 3) & third.startswith("HTTP/") & (F.length(third) > 5)
    without_version = clean & (n == 2)
    split_ok = with_version | without_version
    is_dash = req == "-"
    verb = F.when(~is_dash & split_ok, F.try_element_at(tokens, F.lit(1)))
    target = (F.when(is_dash, F.lit(None).cast("string"))
              .when(split_ok, F.try_element_at(tokens, F.lit(2)))
              .otherwise(req))
    version = F.when(~is_dash & with_version, F.substring(third, 6, 1 << 30))
    return verb, target, version


def failure_tags(ok: Column) -> Column:
    """``[]`` for a parsed record, ``['_grokparsefailure']`` otherwise."""
    return F.when(ok, F.array().cast("array<string>")).otherwise(F.array(F.lit(PARSE_FAILURE)))


def structure_access_log(lines: DataFrame, message: str = "message") -> DataFrame:
    """Parse access lines into events; lines that do not parse are kept and tagged.

    Input columns are carried through; ``message`` stays the line as given.
    Adds the typed fields of ``ACCESS_FIELDS`` and ``tags``: ``[]`` when the
    whole line parses, ``['_grokparsefailure']`` otherwise (then every parsed
    field is null).  The time is converted from its local offset to UTC.
    Trailing carriage returns and spaces are ignored.
    """
    line = strip_trailing_blanks(F.col(message))
    g_col = capture_groups(line, ACCESS_LINE, ACCESS_GROUPS)
    # The match, its groups and the time are computed once per line; the
    # fields above are cheap lookups into them, pruned when unused.
    staged = evaluate_once(lines, {
        "_m": line.rlike(ACCESS_LINE),
        "_g": g_col,
        "_ts": F.try_to_timestamp(F.element_at(g_col, 4), F.lit(ACCESS_TIME_FORMAT)),
    })

    def g(i: int) -> Column:
        return group(F.col("_g"), i)

    ok = F.col("_m") & F.col("_ts").isNotNull()
    verb, target, version = request_parts(g(5))
    fields = {
        "clientip": g(1),
        "ident": null_if_dash(g(2)),
        "auth": null_if_dash(g(3)),
        "event_time": F.col("_ts"),
        "verb": verb,
        "request": target,
        "httpversion": version,
        "response": g(6).try_cast("int"),
        "bytes": null_if_dash(g(7)).try_cast("bigint"),
        "referrer": null_if_dash(g(8)),
        "agent": null_if_dash(g(9)),
    }
    cols = [F.when(ok, expr).alias(name) for name, expr in fields.items()]
    return staged.select(*lines.columns, *cols, failure_tags(ok).alias("tags"))


def parsed_only(events: DataFrame) -> DataFrame:
    """Events whose line parsed (empty ``tags``)."""
    return events.filter(F.size("tags") == 0)


def failed_only(events: DataFrame) -> DataFrame:
    """Lines that did not parse."""
    return events.filter(F.array_contains("tags", PARSE_FAILURE))
