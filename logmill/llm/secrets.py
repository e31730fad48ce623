"""Secrets in texts: rules are narrowed down by a trigram index and then verified.

Each rule's regular expression says which trigrams a match must hold.  The index has,
for every trigram that some rule needs, the documents with it.  A rule's Boolean query
over these postings gives its candidates, and only they are searched with the expression
itself.  Rules without a needed trigram search every text.  All work on rows is done by
Spark SQL functions.
"""

from __future__ import annotations

import re._parser as regex_parser
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm.tables import read_corpus, store


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and how long the text of ``group`` has to be.

    Matches that are too short are dropped, but still use up their text.  Masking hides
    what ``mask_pattern`` finds, which asks for the length itself and so also finds
    secrets that begin inside such a short match.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    mask_pattern: str | None = None


_ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]"""

BASE_RULES = (
    Rule("assign", _ASSIGN + "+)", 2, 8, _ASSIGN + "{8,})"),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES

#: One entry for each literal stretch of an expression: the sets of trigrams of which one must be there.
TrigramQuery = tuple[tuple[frozenset[str], ...], ...]


def trigram_query(pattern: str) -> TrigramQuery:
    """Trigrams, in lower case, that every match of ``pattern`` holds: all of one set of each entry."""
    stretches: list[set[str]] = []

    def strings(items, most: int = 64) -> set[str] | None:
        """All lower-cased strings that the items match, or None when they are many."""
        found = {""}
        for op, value in items:
            name = str(op)
            if name == "LITERAL":
                options = {chr(value).lower()}
            elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
                options = {chr(v).lower() for _, v in value}
            elif name == "SUBPATTERN":
                options = strings(value[3])
            elif name == "BRANCH":
                branches = [strings(b) for b in value[1]]
                options = None if None in branches else set().union(*branches)
            elif name == "MAX_REPEAT" and value[1] <= 2:
                once = strings(value[2])
                options = once and {"".join([s] * n) for s in once for n in range(value[0], value[1] + 1)}
            else:
                options = None
            if options is None or len(found) * len(options) > most:
                return None
            found = {a + b for a in found for b in options}
        return found

    run: list = []
    for item in [*regex_parser.parse(pattern), None]:
        if item is not None and strings([*run, item]) is not None:
            run.append(item)
        else:
            stretches.append(strings(run))
            run = [item] if item is not None and strings([item]) is not None else []
    needed = [{frozenset(s[k : k + 3] for k in range(len(s) - 2)) for s in stretch}
              for stretch in stretches if min(map(len, stretch)) >= 3]
    # A set that holds another one adds nothing to the choice.
    return tuple(tuple(sorted((a for a in sets if not any(b < a for b in sets)), key=sorted)) for sets in needed)


def trigram_index(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Postings (trigram, doc_id) of the trigrams that the rules ask for."""
    wanted = sorted({g for r in rules for stretch in trigram_query(r.pattern) for s in stretch for g in s})
    folded = docs.select("doc_id", F.lower("text").alias("folded"))
    held = F.array_compact(F.array(*(F.when(F.contains("folded", F.lit(g)), F.lit(g)) for g in wanted)))
    return folded.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query a document answers.  Rules without one are left out."""
    def answers(rule: Rule, held: Column) -> Column:
        one_of = [reduce(Column.__or__, [F.size(F.array_except(F.array(*map(F.lit, sorted(s))), held)) == 0 for s in stretch])
                  for stretch in trigram_query(rule.pattern)]
        return reduce(Column.__and__, one_of)

    kinds = [F.when(answers(r, F.col("held")), F.lit(r.kind)) for r in rules if trigram_query(r.pattern)]
    return (index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
            .select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0))


def _matches(text: Column, rule: Rule) -> tuple[Column, Column, Column]:
    """All matches, the texts of the rule's group in them, and the gaps around them."""
    pattern = F.lit(rule.pattern)
    return (F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group)),
            F.split(text, rule.pattern, -1))


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """Matches that are long enough, as (start, number, end, kind) in code points."""
    whole, group, gaps = _matches(text, rule)
    pieces = F.transform(F.arrays_zip(whole.alias("whole"), group.alias("part"), gaps.alias("gap")), lambda x: F.struct(
        F.length(x["gap"]).alias("gap"), F.length(x["whole"]).alias("whole"), F.length(x["part"]).alias("part")))
    none = F.array().cast("array<struct<start:int,number:int,end:int,kind:string>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["whole"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("number"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(x["part"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), found).otherwise(none)


def _to_search(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    found = candidates(store(trigram_index(docs, rules), "trigrams"), rules)
    return docs.join(found.withColumnsRenamed({"kinds": "secret_kinds"}), "doc_id", "left")


def _applies(rule: Rule) -> Column:
    # The index can't tell rows without a doc_id apart, so they are searched with every rule.
    return F.col("doc_id").isNull() | F.array_contains("secret_kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, secrets): spans of all secrets of each text, by start and then by rule.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Matches of one rule don't
    overlap; those of different rules may.  Null and empty texts have no secrets.  Rows without a
    ``doc_id`` are searched with all rules.
    """
    rows = _to_search(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), rules)
    none = F.array().cast("array<struct<start:int,number:int,end:int,kind:string>>")
    spans = [F.when(_applies(r), _spans(F.col("text"), r, n)).otherwise(none) for n, r in enumerate(rules)]
    return rows.select("doc_id", F.array_sort(F.concat(*spans)).alias("secrets"))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; ``n_chars`` follows where it is there.

    All rows and columns stay.  Null texts stay null.  Rows without a ``doc_id`` are masked too.
    """
    columns = docs.columns
    text = F.col("text")
    out = _to_search(docs, rules)
    for rule in rules:
        hidden = F.regexp_replace(text, F.lit(rule.mask_pattern or rule.pattern), F.lit(mask))
        out = out.withColumn("text", F.when(_applies(rule), hidden).otherwise(text))
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.when(text.isNotNull(), F.length(text)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.select(*columns)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document, with a digest of the basic kinds."""
    found = find_secrets(read_corpus(spark, data_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["number"] < len(BASE_RULES))
    return found.select("doc_id", *(count(r.kind) for r in BASE_RULES), F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))
