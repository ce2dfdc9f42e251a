"""License scan: ordered signature rules over the words of each text.

A text is reduced to its lower-case words joined by single spaces. Every rule is
a regular expression over those words with a keyword that its matches must
contain. A text first has to hold one of a few stems, then a rule's keyword,
before the rule's expression runs. Where detections overlap, one that lies
inside a detection of the same or a higher priority is suppressed.

Everything is a column expression, so the scan needs neither Python workers nor
a shuffle, and a text never leaves its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that are always counted, with their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: License label, expression for its name, SPDX identifier as words.
LICENSES = [
    ("mit", "mit", "mit"),
    ("mit-0", "mit no attribution", "mit 0"),
    ("apache-1.1", "apache(?: software)?(?: licen[sc]e)?(?: version)? 1 1", "apache 1 1"),
    ("apache-2.0", "apache(?: software)?(?: licen[sc]e)?(?: version)?(?: v?2(?: 0)?)?", "apache 2 0"),
    ("bsd-2-clause", "(?:2|two) clause bsd|bsd 2 clause|simplified bsd|freebsd", "bsd 2 clause"),
    ("bsd-3-clause", "(?:3|three) clause bsd|bsd 3 clause|(?:new|modified|revised) bsd", "bsd 3 clause"),
    ("bsd-4-clause", "(?:4|four) clause bsd|bsd 4 clause|original bsd", "bsd 4 clause"),
    ("0bsd", "zero clause bsd|0bsd", "0bsd"),
    ("gpl-2.0", "(?:gnu )?(?:general public licen[sc]e|gpl)(?: version)? v?2(?: 0)?", "gpl 2 0"),
    ("gpl-3.0", "(?:gnu )?(?:general public licen[sc]e|gpl)(?: version)? v?3(?: 0)?", "gpl 3 0"),
    ("lgpl-2.1", "(?:gnu )?(?:lesser general public licen[sc]e|lgpl)(?: version)? v?2 1", "lgpl 2 1"),
    ("lgpl-3.0", "(?:gnu )?(?:lesser general public licen[sc]e|lgpl)(?: version)? v?3(?: 0)?", "lgpl 3 0"),
    ("agpl-3.0", "(?:gnu )?(?:affero general public licen[sc]e|agpl)(?:(?: version)? v?3(?: 0)?)?", "agpl 3 0"),
    ("gfdl", "gnu free documentation", "gfdl 1 3"),
    ("mpl-1.1", "(?:mozilla public(?: licen[sc]e)?|mpl)(?: version)? 1 1", "mpl 1 1"),
    ("mpl-2.0", "(?:mozilla public(?: licen[sc]e)?|mpl)(?:(?: version)? v?2(?: 0)?)?", "mpl 2 0"),
    ("epl-1.0", "eclipse public(?: licen[sc]e)?(?: version)? v?1 0", "epl 1 0"),
    ("epl-2.0", "eclipse public(?: licen[sc]e)?(?:(?: version)? v?2 0)?", "epl 2 0"),
    ("cddl-1.0", "common development and distribution", "cddl 1 0"),
    ("cpl-1.0", "common public", "cpl 1 0"),
    ("eupl-1.2", "european union public", "eupl 1 2"),
    ("osl-3.0", "open software", "osl 3 0"),
    ("afl-3.0", "academic free", "afl 3 0"),
    ("artistic-1.0", "artistic(?: licen[sc]e)? 1 0", "artistic 1 0"),
    ("artistic-2.0", "artistic(?:(?: licen[sc]e)? 2 0)?", "artistic 2 0"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib(?: libpng)?", "zlib"),
    ("boost-1.0", "boost software", "bsl 1 0"),
    ("busl-1.1", "business source", "busl 1 1"),
    ("sspl-1.0", "server side public", "sspl 1 0"),
    ("elastic-2.0", "elastic", "elastic 2 0"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl|do what the fuck you want to public", "wtfpl"),
    ("python-2.0", "python software foundation|psf", "python 2 0"),
    ("php-3.01", "php", "php 3 01"),
    ("ruby", "ruby", "ruby"),
    ("postgresql", "postgresql", "postgresql"),
    ("openssl", "openssl", "openssl"),
    ("ncsa", "university of illinois ncsa open source|ncsa", "ncsa"),
    ("ms-pl", "microsoft public", "ms pl"),
    ("ms-rl", "microsoft reciprocal", "ms rl"),
    ("ofl-1.1", "(?:sil )?open font", "ofl 1 1"),
    ("odbl-1.0", "open database|odbl", "odbl 1 0"),
    ("odc-by", "open data commons attribution", "odc by 1 0"),
    ("pddl-1.0", "public domain dedication and", "pddl 1 0"),
    ("cc0-1.0", "creative commons zero|cc0(?: 1 0)?", "cc0 1 0"),
    ("cc-by-4.0", "creative commons attribution(?: 4 0)?(?: international)?", "cc by 4 0"),
    ("cc-by-sa", "creative commons attribution share ?alike", "cc by sa 4 0"),
    ("cc-by-nc", "creative commons attribution non ?commercial", "cc by nc 4 0"),
    ("cc-by-nd", "creative commons attribution no ?deriv(?:ative)?s?", "cc by nd 4 0"),
    ("cc-by-nc-sa", "creative commons attribution non ?commercial share ?alike", "cc by nc sa 4 0"),
    ("cc-by-nc-nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s?", "cc by nc nd 4 0"),
]

#: Ways a text names a license: expression around the name, keyword, priority.
FRAMES = [
    ("(?:released|licen[sc]ed|distributed|available|published|provided) under (?:the )?"
     "(?:terms of (?:the )?)?(?:{name})(?: licen[sc]e)?", " under ", 80),
    ("(?:{name}) licen[sc]e", " licen", 60),
    ("licen[sc]e (?:is )?(?:the )?(?:{name})", " licen", 50),
]

#: Notices that name no license of the list: label, expression, keyword, priority.
NOTICES = [
    ("gpl", "(?:gnu )?general public licen[sc]e", " general public ", 40),
    ("gpl-2.0", "(?:gnu )?general public licen[sc]e(?: version)? v?2(?: 0)?", " general public ", 45),
    ("gpl-3.0", "(?:gnu )?general public licen[sc]e(?: version)? v?3(?: 0)?", " general public ", 45),
    ("lgpl", "(?:gnu )?lesser general public licen[sc]e", " lesser general ", 45),
    ("cc-by", "cc by(?: \\d 0)?", " cc by ", 40),
    ("cc-by-sa", "cc by sa(?: \\d 0)?", " cc by sa ", 45),
    ("cc-by-nc", "cc by nc(?: \\d 0)?", " cc by nc ", 45),
    ("cc-by-nd", "cc by nd(?: \\d 0)?", " cc by nd ", 45),
    ("cc-by-nc-sa", "cc by nc sa(?: \\d 0)?", " cc by nc sa ", 47),
    ("cc-by-nc-nd", "cc by nc nd(?: \\d 0)?", " cc by nc nd ", 47),
    ("reserved", "all rights reserved", " all rights reserved ", 30),
    ("reserved", "(?:some|no) rights reserved", " rights reserved ", 20),
    ("copyright", "copyright (?:c )?(?:19|20)\\d\\d", " copyright ", 10),
    ("public-domain", "(?:dedicated to|placed in|released into|in) the public domain", " public domain ", 30),
    ("proprietary", "proprietary and confidential", " proprietary ", 30),
    ("proprietary", "do not (?:copy|redistribute|distribute)", " do not ", 15),
    ("eula", "end user licen[sc]e agreement", " end user ", 50),
]

#: A text without any of these holds no keyword-gated match worth looking for.
STEMS = (" licen", " unlicen", " under ", " spdx ", "rights reserved ", " copyright ", " cc by ",
         " public domain ", " proprietary ", " do not ")


def signature_rules() -> list[tuple[str, str, str, int]]:
    """All rules as (label, expression, keyword, priority), highest priority first."""
    rules = [(label, f" spdx licen[sc]e identifier {spdx}(?= )", " spdx ", 100)
             for label, _, spdx in LICENSES]
    rules += [(label, f" {frame.format(name=name)}(?= )", keyword, priority)
              for label, name, _ in LICENSES for frame, keyword, priority in FRAMES]
    rules += [(label, f" {notice}(?= )", keyword, priority) for label, notice, keyword, priority in NOTICES]
    return sorted(rules, key=lambda r: -r[3])


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _detections(words: Column, rule: Column) -> Column:
    """Places of one rule, as word positions (end exclusive)."""
    gaps = F.split(words, rule["pattern"], -1)
    hits = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
    steps = F.arrays_zip(F.slice(gaps, 1, F.size(hits)).alias("gap"), hits.alias("hit"))
    empty = F.expr("cast(array() as array<struct<first:int,last:int,priority:int,label:string>>)")

    def step(state: Column, x: Column) -> Column:
        first = state["at"] + _spaces(x["gap"])
        last = first + _spaces(x["hit"])
        found = F.struct(first.alias("first"), last.alias("last"), rule["priority"].alias("priority"),
                         rule["label"].alias("label"))
        return F.struct(last.alias("at"), F.array_append(state["found"], found).alias("found"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda s: s["found"])


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what each whole text says about its license.

    Returns every row and column of ``docs`` with ``n_words``, ``n_base`` (places
    of the base phrases), ``first_word`` and ``last_word`` (smallest and largest
    start of those places, in words from 0, else null), ``base_labels``,
    ``labels`` (with those of the rules; distinct, sorted, joined by commas),
    ``score`` (0 for no sign of a license, up to 1 for an SPDX line) and
    ``detections`` (what is left after suppression: first word, end, priority,
    label). Columns of these names are replaced. Null and empty texts have no
    words, no places and score 0; repeated rows get the same result each.
    """
    rules = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(pattern).alias("pattern"),
                               F.lit(keyword).alias("keyword"), F.lit(priority).alias("priority"))
                      for label, pattern, keyword, priority in signature_rules()])
    none = "cast(array() as array<struct<first:int,last:int,priority:int,label:string>>)"
    kept = [c for c in docs.columns if c not in OUTPUTS]
    # the caller's columns travel as one, so that no name can clash with those used here
    out = docs.select(F.struct(*[docs[f"`{c}`"] for c in kept]).alias("_kept"), F.regexp_replace(
        F.concat(F.lit(" "), F.lower(F.coalesce(docs[f"`{text}`"], F.lit(""))), F.lit(" ")),
        SEPARATORS, " ").alias("_words"))
    words = F.col("_words")
    likely = F.lit(False)
    for stem in STEMS:
        likely = likely | F.contains(words, F.lit(stem))

    places = [F.split(words, f" {phrase}(?= )", -1) for phrase in BASE_PHRASES]
    out = out.withColumn("n_words", (_spaces(words) - 1).cast("long"))
    # each phrase: number of places, first start, last start
    base = F.array(*[F.struct(
        (F.size(p) - 1).alias("n"), _spaces(p[0]).alias("first"),
        (F.col("n_words") - (_spaces(F.element_at(p, -1)) - 1) - len(phrase.split())).alias("last"),
        F.lit(label).alias("label")) for p, (phrase, label) in zip(places, BASE_PHRASES.items())])
    out = out.withColumn("_base", F.when(F.contains(words, F.lit(" cc by ")) | F.contains(
        words, F.lit(" general public license ")) | F.contains(words, F.lit(" all rights reserved ")),
        F.filter(base, lambda b: b["n"] > 0)).otherwise(F.expr(
            "cast(array() as array<struct<n:int,first:int,last:bigint,label:string>>)")))
    out = out.withColumn("_found", F.when(likely, F.flatten(F.transform(
        F.filter(rules, lambda r: F.contains(words, r["keyword"])), lambda r: _detections(words, r))))
        .otherwise(F.expr(none)))
    out = out.withColumn("detections", F.array_sort(F.array_distinct(F.filter("_found", lambda a: ~F.exists(
        "_found", lambda b: (b["first"] <= a["first"]) & (b["last"] >= a["last"]) & (
            (b["priority"] > a["priority"]) | ((b["priority"] == a["priority"])
                                              & (b["last"] - b["first"] > a["last"] - a["first"]))))))))
    base_labels = F.array_distinct(F.transform("_base", lambda b: b["label"]))
    labels = F.array_union(base_labels, F.transform("detections", lambda d: d["label"]))
    return out.select(
        *[F.col("_kept")[c].alias(c) for c in kept], "n_words",
        F.aggregate("_base", F.lit(0).cast("long"), lambda s, b: s + b["n"]).alias("n_base"),
        F.array_min(F.transform("_base", lambda b: b["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform("_base", lambda b: b["last"])).alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        (F.greatest(F.coalesce(F.array_max(F.transform("detections", lambda d: d["priority"])), F.lit(0)),
                    F.when(F.size("_base") > 0, 30).otherwise(0)) / 100.0).alias("score"),
        "detections")


OUTPUTS = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections")
