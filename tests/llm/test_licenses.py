import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storeline.llm.license_rules import PHRASES, TRUST, all_rules
from storeline.llm.licenses import scan_licenses
from tests.llm.texts import odd_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
RULES = [(group["keyword"], rule) for group in all_rules() for rule in group["rules"]]


@settings(max_examples=2 * len(RULES), derandomize=True, suppress_health_check=list(HealthCheck), deadline=None)
@given(st.data())
def test_texts_that_a_rule_matches_hold_its_keyword(data):
    keyword, rule = data.draw(st.sampled_from(RULES))
    plain = rule["pattern"].replace("(?= )", " ").replace(".{", "[a-z]{")
    text = data.draw(st.from_regex(plain, fullmatch=True))
    assert keyword in text


def brute_force(text):
    """Every detection compared with every other one."""
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    line = " " + " ".join(words) + " "
    hits = []
    for keyword, rule in RULES:
        for m in re.finditer(rule["pattern"], line):
            start = line[: m.start()].count(" ")
            hits.append((start, -start - m[0].count(" "), rule["level"], rule["label"], rule["base"]))
    hits.sort()
    kept = [
        h for i, h in enumerate(hits)
        if not any(g[0] <= h[0] and g[1] <= h[1] and g[2] <= h[2] for g in hits[:i])
    ]
    phrases = [(h[0], h[3]) for h in hits if h[4]]
    return len(words), phrases, [(h[0], -h[1], h[3]) for h in kept], max([TRUST[h[2]] for h in kept], default=0)


def test_detections_equal_brute_force(spark):
    texts = odd_texts() + [
        "This work is licensed under the GNU General Public License, version 3.",
        "MIT License mit license; MIT-LICENSE\nTHE MIT LICENCE summit license mit licenses",
        "CC BY-NC-SA 4.0 / cc by cc by 2.5, see https://creativecommons.org/licenses/by-nc-sa/4.0/",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met. Licensed under the Apache License, Version 2.0 or the new BSD licence.",
        "GNU GENERAL PUBLIC LICENSE Version 2 or later. All rights reserved. SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception",
        "é" * 50 + " apache license " * 300,
        "the apache\x00license, an Apache Licénse and der Mit Lizenz nach",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, `Trust.n` string")
    found = scan_licenses(docs.selectExpr("*", "1 as TRUST", "2 as _words"))
    assert found.columns == ["doc_id", "text", "Trust.n", "n_words", "phrases", "licenses", "trust"]
    for row in found.collect():
        n_words, phrases, licenses, trust = brute_force(texts[row.doc_id])
        assert row.n_words == n_words
        assert [tuple(p) for p in row.phrases] == phrases
        assert [(x.start, x.end, x.label) for x in row.licenses] == licenses
        assert row.trust == trust
        assert {label for _, label in phrases} <= set(PHRASES.values())
    assert scan_licenses(docs.limit(0)).count() == 0
