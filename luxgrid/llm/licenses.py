"""Licence detection with ordered signature rules.

Each rule is a name, an identifier or a key sentence of a licence, tried in the
forms it is used in, and only where its keyword occurs.
Overlapping detections are resolved by containment: what lies within a longer
detection, or within an equal one of higher priority, is dropped.  Everything
is built from column functions, so a table is scanned in one pass without a
shuffle.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luxgrid.llm.license_rules import AS_IS, GATE, LINK, LINKS, PHRASE_SCORE, PHRASES, SIGNATURES, TAG

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DETECTION = "struct<first:int,last:int,label:string,priority:int,score:double>"
#: Detections of one text that are walked through together.
PART = 128
#: Stands before a match; no word line holds it.
MARK = "\x01"
WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def word_line(text: Column) -> Column:
    """The words of a text in lower case (A-Z only), each after one space, and a space at the end."""
    return F.concat(F.lit(" "), F.ltrim(F.regexp_replace(F.concat(F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(" ")), SEPARATORS, " ")))


def linked(line: Column) -> Column:
    """A word line with a mark before every "or" and "and" that joins identifiers after an SPDX tag."""
    return F.when(F.contains(line, F.lit(TAG)), F.regexp_replace(line, LINKS, f"$1 {LINK}$2")).otherwise(line)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(line: Column, pattern: Column) -> Column:
    """First and last word of every place where the words of ``pattern`` stand, as an array of structs."""
    whole = F.concat(F.lit(" (?:"), pattern, F.lit(")(?= )"))

    def numbered(hits: Column) -> Column:
        # the line starts with a space, so the part before a word has that word's number
        parts = F.split(F.regexp_replace(line, whole, F.lit(MARK + "$0")), " ")
        starts = F.filter(F.transform(parts, lambda part, i: F.when(F.endswith(part, F.lit(MARK)), i)), lambda i: i.isNotNull())
        return F.zip_with(starts, hits, lambda at, hit: F.struct(at.alias("first"), (at + _spaces(hit) - 1).alias("last")))

    found = F.filter(F.array(F.regexp_extract_all(line, whole, F.lit(0))), lambda hits: F.size(hits) > 0)
    return F.flatten(F.transform(found, numbered))


def _detect(line: Column, rules: list[tuple[str, str, str]], forms: list[tuple[int, float, str, str]]) -> Column:
    """Where each rule (label, keyword, pattern) holds in one of the forms (priority, score, keyword, pattern around the rule's)."""
    text = lambda value, name: F.lit(value).alias(name)
    names = F.array(*[F.struct(text(label, "label"), text(f" {word}", "keyword"), text(pattern, "pattern")) for label, word, pattern in rules])
    uses = F.array(*[F.struct(text(rank, "priority"), text(score, "score"), text(word, "keyword"), text(form, "form")) for rank, score, word, form in forms])

    def places(rule: Column, use: Column) -> Column:
        return F.transform(
            _places(line, F.replace(use["form"], F.lit("{name}"), rule["pattern"])),
            lambda p: F.struct(p["first"].alias("first"), p["last"].alias("last"), rule["label"].alias("label"), use["priority"].alias("priority"), use["score"].alias("score")),
        )

    tried = lambda column: F.filter(column, lambda r: F.contains(line, r["keyword"]))
    return F.flatten(F.transform(tried(names), lambda rule: F.flatten(F.transform(tried(uses), lambda use: places(rule, use)))))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _outermost(found: Column, none: Column) -> Column:
    """Detections that lie within no longer one and share their place with none of higher priority, in text order.

    Sorted by first word, the longest and surest first, a detection lies within
    another only if it lies within the one before it that reaches farthest.
    Parts of the text are walked through on their own, each from the farthest of
    the parts before it, as every step of a walk copies what the walk has kept.
    """
    reach = lambda d: F.struct(d["last"].alias("last"), (-d["first"]).alias("start"), (-d["priority"]).alias("rank"))
    ordered = F.array_sort(F.transform(found, lambda d: F.struct(d["first"].alias("first"), (-d["last"]).alias("back"), d["priority"].alias("priority"), d.alias("d"))))

    def walk(state: Column, entry: Column) -> Column:
        d, top = entry["d"], state["top"]
        free = top.isNull() | (top["last"] < d["last"]) | (top == reach(d))
        return F.when(free, F.struct(reach(d).alias("top"), F.array_append(state["kept"], d).alias("kept"))).otherwise(state)

    def settle(parts: Column) -> Column:
        farthest = F.transform(parts, lambda part: F.array_max(F.transform(part, lambda e: reach(e["d"]))))
        return _bound(
            farthest,
            lambda far: F.flatten(
                F.transform(
                    parts,
                    lambda part, i: F.aggregate(part, F.struct(F.array_max(F.slice(far, 1, i)).alias("top"), none.alias("kept")), walk, lambda state: state["kept"]),
                )
            ),
        )

    cut = lambda rows: F.transform(F.sequence(F.lit(1), F.size(rows), F.lit(PART)), lambda at: F.slice(rows, at, PART))
    return F.when(F.size(found) == 0, none).otherwise(_bound(_bound(ordered, cut), settle))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus n_words, phrases, detections and score.

    ``phrases`` holds every place of a plain licence phrase and ``detections``
    what the signature rules leave after suppression, both as (first, last word
    from 0, label, priority, score).  ``score`` is the surest of them, 0 without
    any.  A null text is empty.  Columns of ``docs`` with these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast(f"array<{DETECTION}>")
    out = docs.withColumn("n_words", F.regexp_count(body, F.lit(WORDS)).cast("long"))
    out = out.withColumn("_line", F.when(body.rlike(GATE), word_line(body))).withColumn("_line", linked(F.col("_line")))
    out = out.withColumn("phrases", F.when(F.col("_line").isNull(), none).otherwise(_detect(F.col("_line"), [(label, words, words) for label, words in PHRASES], [(5, PHRASE_SCORE, "", AS_IS)])))
    out = out.withColumn("_all", F.when(F.col("_line").isNull(), none).otherwise(F.flatten(F.array(*[_detect(F.col("_line"), rules, forms) for rules, forms in SIGNATURES]))))
    out = out.withColumn("detections", _outermost(F.col("_all"), none))
    surest = F.array_max(F.transform(F.concat("phrases", "detections"), lambda d: d["score"]))
    return out.withColumn("score", F.coalesce(surest, F.lit(0.0))).drop("_line", "_all")
