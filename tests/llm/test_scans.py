"""License and secret scans against plain regular expressions, over made-up texts."""

from __future__ import annotations

import hashlib
import re

from pricelens.llm.license_scan import signature_rules, scan_licenses
from pricelens.llm.secret_scan import BASE_RULES, scan_secrets, trigram_query

NOTICES = [
    "Released under the MIT License.", "cc by CC-BY cc\nby", "GNU General Public License version 3; All rights reserved.",
    "SPDX-License-Identifier: Apache-2.0", "general public\tlicense", "accc by", "All rights. Reserved",
    "Creative Commons Attribution Share-Alike license",
]


def test_license_places_and_labels(spark, odd, empty):
    df = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")
    got = {r.doc_id: r for r in scan_licenses(df).collect()}
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    for i, text in enumerate(NOTICES):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(words))
                  if tuple(words[at:at + len(phrase)]) == phrase]
        r = got[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert 0 <= r.score <= 1 and set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""}
    assert got[0].labels == "mit" and got[3].labels == "apache-2.0" and got[3].score == 1
    # the longer name holds the shorter one
    assert got[7].labels == "cc-by-sa" and "gpl-3.0" in got[2].labels
    assert len(signature_rules()) > 200
    assert scan_licenses(odd).count() == odd.count() and scan_licenses(empty).count() == 0


# credentials made up for the test
SECRETS = [
    'password = "hunter2hunter2"', "token: abc", "secret: token: abcdefgh", "API_KEY=x1y2z3; apikey : 'ABCDEFG'",
    "AKIA" + "A1" * 8, "AKIA123", "00ff" * 6 + "g" + "ab" * 11, "é password:Zürich1234567 漢 token=漢字abcdef",
    "ghp_" + "a1B2" * 9, "-----BEGIN RSA PRIVATE KEY-----", "https://user:pa55word@host/",
]


def test_secret_spans(spark, odd, empty):
    df = spark.createDataFrame(list(enumerate(SECRETS)), "doc_id long, text string")
    got = {r.doc_id: r for r in scan_secrets(df).collect()}
    plain = [(re.compile(BASE_RULES[0][1], re.ASCII), 2, 6), (re.compile("AKIA[A-Z0-9]+"), 0, 20),
             (re.compile("[0-9a-f]+"), 0, 24)]
    for i, text in enumerate(SECRETS):
        spans = sorted((m.start(), k, m.end()) for k, (rule, group, least) in enumerate(plain)
                       for m in rule.finditer(text) if len(m[group]) >= least)
        listed = ",".join(f"{BASE_RULES[k][0]}:{a}:{b}" for a, k, b in spans)
        r = got[i]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == n for _, k, _ in spans) for n in range(3)], text
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
    assert [got[i].spans.split(":")[0] for i in (8, 9, 10)] == ["github", "private_key", "url_login"]
    assert scan_secrets(odd).count() == odd.count() and scan_secrets(empty).count() == 0


def test_trigram_queries():
    assert trigram_query("abcd[0-9]+(?:xyz|uvw)") == [[["abc", "bcd"]], [["uvw"], ["xyz"]]]
    assert trigram_query("[0-9a-f]{24,}") == []
    assert trigram_query("AB?CD") == [[["abc", "bcd"], ["acd"]]]
