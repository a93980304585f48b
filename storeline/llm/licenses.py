"""Finds the licenses that texts name or quote, by ordered rules, with Spark's own functions only.

A text is reduced to its words. Each keyword that it holds opens the rules that stand under it, and every match becomes
a detection: a range of words with a label and a level. A detection that lies inside another one counts only if its
level is better, so that a license's full name isn't reported again as that of a shorter one.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.frames import column, without
from storeline.llm.license_rules import TRUST, all_rules

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RULES = "array<struct<keyword: string, rules: array<struct<level: int, label: string, pattern: string, base: boolean>>>>"
MARK = "\n"  # stands in no text once it is reduced to words
# Ordered as detections are compared: earlier, then longer, then better.
DETECTION = "struct<start: int, back: int, level: int, label: string, base: boolean>"
ADDED = ["n_words", "phrases", "licenses", "trust"]


def word_text(text: Column) -> Column:
    """The words in lower case, each after a space, and a space at the end.

    Only A-Z matter to the rules. Of all other letters, lower() turns just the Kelvin sign into an ASCII one (k)."""
    words = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), SEPARATORS, " "))
    return F.lower(F.concat(F.lit(" "), words, F.lit(" ")))


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def matches(words: Column, rule: Column) -> Column:
    """Every match of a rule as a detection. Marks around the matches cut the text into parts, of which every second
    one is a match; the spaces before it are the words before it."""
    parts = F.split(F.regexp_replace(words, rule["pattern"], F.lit(f"{MARK}$0{MARK}")), MARK)
    nothing = F.from_json(F.lit('{"at": 0, "inside": false, "found": []}'), f"at int, inside boolean, found array<{DETECTION}>")

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + spaces(part)
        match = F.struct(
            state["at"].alias("start"), (-end).alias("back"), rule["level"].alias("level"), rule["label"].alias("label"),
            rule["base"].alias("base"))
        found = F.when(state["inside"], F.array_append(state["found"], match)).otherwise(state["found"])
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), found.alias("found"))

    return F.when(F.size(parts) > 1, F.aggregate(parts, nothing, step, lambda state: state["found"]))


def outermost(detections: Column) -> Column:
    """Detections, in order, without those that lie inside one of the same or a better level."""
    levels = len(TRUST)
    start = F.from_json(
        F.lit(json.dumps({"ends": [0] * levels, "kept": []})), f"ends array<int>, kept array<{DETECTION}>")

    def step(state: Column, found: Column) -> Column:
        # For each level, how far the detections of this level and better ones have come.
        covered = F.element_at(state["ends"], found["level"]) >= -found["back"]
        ends = F.transform(state["ends"], lambda end, i: F.when(i + 1 >= found["level"], F.greatest(end, -found["back"])).otherwise(end))
        return F.struct(ends.alias("ends"), F.when(covered, state["kept"]).otherwise(F.array_append(state["kept"], found)).alias("kept"))

    return F.aggregate(detections, start, step, lambda state: state["kept"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with the licenses found in their ``text``:

    - ``n_words``: words of letters, digits and signs beyond ASCII
    - ``phrases``: all places of the plain phrases in ``license_rules.PHRASES``: start (word, from 0) and label
    - ``licenses``: detections by all rules but those inside others: start, end, label and trust (0 to 1)
    - ``trust``: that of the best detection, 0 if there is none

    Null and empty texts have no words. Columns of ``docs`` with these names give way. Rows are handled one by one,
    without a shuffle, so repeated rows have equal results.
    """
    rules = F.from_json(F.lit(json.dumps(all_rules())), RULES)
    words = without(docs, [*ADDED, "_words", "_found"]).withColumn("_words", word_text(F.col("text")))
    text = F.col("_words")
    opened = F.filter(rules, lambda group: F.contains(text, group["keyword"]))
    found = F.flatten(F.transform(opened, lambda group: F.flatten(
        F.filter(F.transform(group["rules"], lambda rule: matches(text, rule)), lambda hits: hits.isNotNull()))))
    n_words = F.when(F.length(text) > 2, spaces(text) - 1).otherwise(0).cast("long")
    kept = [column(c) for c in words.columns if c != "_words"]
    found = words.select(*kept, n_words.alias("n_words"), F.array_sort(found).alias("_found"))
    trust = F.create_map(*[F.lit(x) for pair in TRUST.items() for x in pair])
    named = lambda hit, *more: F.struct(hit["start"].alias("start"), *more, hit["label"].alias("label"))
    licenses = F.transform(outermost(F.col("_found")), lambda hit: named(hit, (-hit["back"]).alias("end"), trust[hit["level"]].alias("trust")))
    phrases = F.transform(F.filter("_found", lambda hit: hit["base"]), lambda hit: named(hit))
    found = found.select(*kept, "n_words", phrases.alias("phrases"), licenses.alias("licenses"))
    return found.withColumn("trust", F.coalesce(F.array_max("licenses.trust"), F.lit(0.0)))
