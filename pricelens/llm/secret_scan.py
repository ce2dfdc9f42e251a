"""Secret scan: a trigram index decides which rules run on which text.

From every rule's regular expression comes a Boolean query over trigrams that
each match must contain. Each text's index entry lists which of the queries'
trigrams it holds; a rule's expression runs only on texts whose entry satisfies
its query, and a rule without mandatory trigrams scans every text. The entry
stays in the row of its text, so postings meet without a shuffle.

Everything is a column expression: no Python workers, no shuffle.
"""

from __future__ import annotations

from itertools import product
from re import _constants as sre
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets: name, expression, group that holds the value, its least length.
BASE_RULES = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
MORE_RULES = [
    ("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 0, 1),
    ("github", r"\b(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}", 0, 1),
    ("github_fine", r"github_pat_[A-Za-z0-9_]{22,}", 0, 1),
    ("slack", r"\b(?:xoxa|xoxb|xoxp|xoxr|xoxs)-[A-Za-z0-9-]{10,}", 0, 1),
    ("google", r"AIza[A-Za-z0-9_-]{35}", 0, 1),
    ("stripe", r"\b(?:sk|rk)_live_[A-Za-z0-9]{16,}", 0, 1),
    ("jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 1),
    ("url_login", r"://[A-Za-z0-9._-]{1,64}:[^\s:@/]{3,64}@", 0, 1),
]
KINDS = [name for name, *_ in BASE_RULES + MORE_RULES]

#: More alternatives than this make one mandatory part of a query useless.
MOST_ALTERNATIVES = 64


def _strings(tree) -> set[str] | None:
    """Every string that ``tree`` can match, or None if there are too many."""
    found = {""}
    for op, arg in tree:
        if op is sre.LITERAL:
            part = {chr(arg)}
        elif op is sre.IN and all(kind is sre.LITERAL for kind, _ in arg):
            part = {chr(code) for _, code in arg}
        elif op is sre.SUBPATTERN:
            part = _strings(arg[3])
        elif op is sre.BRANCH:
            branches = [_strings(b) for b in arg[1]]
            part = None if None in branches else set().union(*branches)
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and arg[1] == 1:
            part = _strings(arg[2])
            part = part and part | {""}
        elif op is sre.AT:
            part = {""}
        else:
            part = None
        if part is None or len(found) * len(part) > MOST_ALTERNATIVES:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """Lower-case trigrams that each match of ``pattern`` must contain.

    An AND over parts of the expression, of an OR over their alternatives, of an
    AND over trigrams. An empty list means that the rule has to scan every text.
    """
    query, run = [], {""}

    def close() -> None:
        if min(map(len, run)) >= 3:
            query.append([sorted({s[i:i + 3].lower() for i in range(len(s) - 2)}) for s in sorted(run)])

    for node in parser.parse(pattern):
        strings = _strings([node])
        if strings is None or len(run) * len(strings) > MOST_ALTERNATIVES:
            close()
            run = strings or {""}
        else:
            run = {a + b for a, b in product(run, strings)}
    close()
    return query


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches, in code points (end exclusive), whose value is long enough."""
    gaps = F.split(text, pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(F.slice(gaps, 1, F.size(hits)).alias("gap"), hits.alias("hit"), values.alias("value"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        found = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("order"), end.alias("end"),
                         F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= least, F.array_append(
            state["found"], found)).otherwise(state["found"]).alias("found"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), F.expr(NO_SPANS).alias("found")), step,
                       lambda s: s["found"])


NO_SPANS = "cast(array() as array<struct<start:int,`order`:int,`end`:int,kind:string>>)"
OUTPUTS = ("n_assign", "n_access", "n_hex", "base_sha256", "spans", "secrets")


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find secrets in every whole text.

    Returns every row and column of ``docs`` with ``n_assign``, ``n_access`` and
    ``n_hex`` (spans of the three base kinds), ``base_sha256`` (of their
    ``kind:start:end`` list in order of start, then kind), ``spans`` (the same
    list with all kinds, as text) and ``secrets`` (it as an array). Positions
    count code points, the end is exclusive. Columns of these names are replaced.
    Null and empty texts have no spans; repeated rows get the same result each.
    """
    kept = [c for c in docs.columns if c not in OUTPUTS]
    rules = BASE_RULES + MORE_RULES
    queries = {kind: trigram_query(pattern) for kind, pattern, *_ in rules}
    trigrams = sorted({t for q in queries.values() for part in q for option in part for t in option})
    body = F.coalesce(docs[f"`{text}`"], F.lit(""))
    # the caller's columns travel as one, so that no name can clash with those used here
    out = docs.select(F.struct(*[docs[f"`{c}`"] for c in kept]).alias("_kept"), body.alias("_text"), F.lower(body).alias("_lower"))
    held = F.struct(*[F.contains("_lower", F.lit(t)).alias(f"t{i}") for i, t in enumerate(trigrams)])
    out = out.withColumn("_held", held).drop("_lower")

    def candidate(query: list) -> Column:
        every = F.lit(True)
        for part in query:
            some = F.lit(False)
            for option in part:
                both = F.lit(True)
                for t in option:
                    both = both & F.col(f"_held.t{trigrams.index(t)}")
                some = some | both
            every = every & some
        return every

    def found(group: list) -> Column:
        return F.array_sort(F.concat(*[
            F.when(candidate(queries[kind]) & F.col("_text").rlike(pattern),
                   _spans(F.col("_text"), kind, pattern, value, least)).otherwise(F.expr(NO_SPANS))
            for kind, pattern, value, least in group]))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("_base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    out = out.withColumn("_base", found(BASE_RULES)).withColumn("_more", found(MORE_RULES))
    out = out.withColumn("secrets", F.array_sort(F.concat("_base", "_more")))
    return out.select(
        *[F.col("_kept")[c].alias(c) for c in kept],
        *[count(kind) for kind, *_ in BASE_RULES],
        F.sha2(listed("_base"), 256).alias("base_sha256"), listed("secrets").alias("spans"), "secrets")
