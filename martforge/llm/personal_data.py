"""Personal data in whole texts, found and scored with DataFrame functions alone.

Four strict formats (e-mail addresses, IP addresses, payment cards, phone numbers) always count.
Beside them, generous generators propose long codes, groups of digits, bank accounts, dates and streets.  Boosted trees judge
the proposals by their format and by what stands around them; those above a limit that is set for
nine right ones in ten are personal data too.

The trees learn from all of the corpus's own proposals, counted by their features.  Proposals that a strict
format covers, or that a text names (as a password, say, or a date of birth), are the examples to find; the
trees see neither of these two facts, only format and surroundings.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.documents import read_table
from martforge.llm.trees import BINS, BoostedTrees, fit_patterns, least_score
from martforge.session import stage_counted, stage_table

KINDS = ["email", "ip", "card", "phone"]

# Each starts only where a run of its characters starts, so that a long run is read once.  The card
# format matches whole runs of 16 to 19 digits with single blanks or hyphens between them.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSED = {
    "code": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+",
    "number": r"(?<![0-9])[0-9](?:[ ().-]{0,2}[0-9]){6,}+",
    "account": r"(?=[A-Z])(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
    "date": r"(?=[0-9])(?<![0-9./-])(?:[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4})(?![0-9])",
    "street": r"(?=[0-9])(?<![0-9])[0-9]{1,5} (?:[A-Z][a-z]+ ){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd)(?![A-Za-z])",
}
AROUND = 24
NAMED = (r"(?i)(key|token|secret|password|passwd|pwd|credential|iban|account|passport|ssn|security|birth|born|dob|address|lives)"
         r"(?: (?:no\.?|number|is|on|at))?\s*[=:]?\s*[\"']?$")
FEW_PATTERNS = 20_000  # up to so many are added up on the driver, with the same result
FOLDS = 3
RIGHT = 0.9
BLOCK = 512
SPAN = "array<struct<kind:string,start:int,end:int>>"
MATCHES = "array<struct<kind:string,start:int,end:int,value:string,before:string,after:string>>"


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What an array of whole numbers comes to after each of them, from 0 on.

    Results are gathered in blocks, since each step copies the array it adds to.
    """
    def after_each(block: Column, begin: Column) -> Column:
        return F.slice(F.aggregate(block, F.array(begin), lambda done, value: F.array_append(done, combine(F.element_at(done, -1), value))), 2, BLOCK)

    def in_blocks(whole: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(BLOCK)), lambda at: F.slice(whole, at, BLOCK))
        ends = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine))
        begins = F.aggregate(ends, F.array(F.lit(0)), lambda done, end: F.array_append(done, combine(F.element_at(done, -1), end)))
        pairs = F.arrays_zip(blocks.alias("block"), F.slice(begins, 1, F.size(begins) - 1).alias("begin"))
        return F.flatten(F.transform(pairs, lambda pair: after_each(pair["block"], pair["begin"])))

    return named(values, in_blocks)


def larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def matches(text: Column, kind: str, pattern: str) -> Column:
    """Matches of a pattern as (kind, start, end, value, before, after), placed by the lengths of the texts between them.

    ``before`` and ``after`` hold up to AROUND characters each, and reach across the neighbouring match but no further.
    """
    def placed(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda p: F.length(p["gap"]) + F.length(p["value"])), lambda a, b: a + b)
        return F.transform(F.arrays_zip(parts.alias("part"), ends.alias("end")), lambda p: F.struct(
            F.lit(kind).alias("kind"), (p["end"] - F.length(p["part"]["value"])).alias("start"), p["end"].alias("end"), p["part"]["value"].alias("value"),
            F.right(F.concat(F.right(p["part"]["last"], F.lit(AROUND)), F.right(p["part"]["gap"], F.lit(AROUND))), F.lit(AROUND)).alias("before"),
            F.left(F.concat(F.left(p["part"]["rest"], F.lit(AROUND)), F.left(p["part"]["next"], F.lit(AROUND))), F.lit(AROUND)).alias("after")))

    def parts(both: Column) -> Column:
        values, gaps = both["values"], both["gaps"]
        count = F.size(values)
        return F.arrays_zip(F.slice(gaps, 1, count).alias("gap"), values.alias("value"), F.slice(gaps, 2, count).alias("rest"),
                            F.slice(F.concat(F.array(F.lit("")), values), 1, count).alias("last"),
                            F.slice(F.concat(values, F.array(F.lit(""))), 2, count).alias("next"))

    def spans(values: Column) -> Column:  # a text without matches is read once
        both = F.struct(values.alias("values"), F.split(text, pattern, -1).alias("gaps"))
        return F.when(F.size(values) > 0, named(named(both, parts), placed)).otherwise(F.array().cast(MATCHES))

    return F.coalesce(named(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans), F.array().cast(MATCHES))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others add up to a multiple of ten."""
    number = F.reverse(digits(value))
    total = F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda sum_, i: sum_ + F.when(
        i % 2 == 1, F.substring(number, i, F.lit(1)).cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.substring(number, i, F.lit(1)).cast("int") + 1)))
    return total % 10 == 0


def is_byte(part: Column) -> Column:
    short = F.ltrim(part, F.lit("0"))
    return (F.length(short) <= 3) & (F.coalesce(F.when(F.length(short) <= 3, short).try_cast("int"), F.lit(0)) <= 255)


CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), is_byte),
    "card": passes_luhn,
    "phone": lambda value: F.length(digits(value)).between(8, 15),
}
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}


def strict_spans(text: Column) -> Column:
    """Spans of the four strict formats, by kind and then by place."""
    def of(kind: str) -> Column:
        likely = F.when(F.contains(text, F.lit(SIGNS[kind])), text)
        return F.filter(matches(likely, kind, FORMATS[kind]), lambda span: CHECKS[kind](span["value"]))

    return F.transform(F.concat(*map(of, KINDS)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def part(letters: Column, value: Column) -> Column:
    """Length against that of ``value`` in thousandths, so that there are few different ones."""
    return F.floor(1000 * F.length(letters) / F.length(value)) / 1000


def share(value: Column, kind: str) -> Column:
    return part(F.regexp_replace(value, f"[^{kind}]", ""), value)


def features(span: Column) -> list[Column]:
    """Format of a proposal, and what stands before and after it."""
    value, before, after = span["value"], span["before"], span["after"]
    return [*[span["kind"] == kind for kind in PROPOSED], F.length(value), share(value, "0-9"), share(value, "A-Z"), share(value, "a-f0-9"), share(value, " ().-"),
            part(F.regexp_replace(value, "(?<=[0-9])[0-9]+|(?<=[A-Za-z])[A-Za-z]+", ""), value),
            before.rlike(r"[=:]\s*[\"']?$"), before.rlike(r"[\"'(]$"), before.rlike(r"\+$"), before.rlike(r"[0-9]\W{0,2}$"),
            after.rlike(r"^[\"')]"), after.rlike(r"^\W{0,2}[0-9]"), before.rlike(r"(?i)(tel|phone|call|fax|card|id)\W{0,4}$")]


def with_cover(found: Column, strict: Column) -> Column:
    """Each span, in order, with whether it overlaps a strict one.

    In the order of their starts, it does so if a strict span before it ends past its start, or one after it starts before its end.
    """
    last = 2**31 - 1
    both = F.array_sort(F.concat(
        F.transform(strict, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(None).cast(MATCHES)[0].alias("span"))),
        F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s.alias("span")))))

    def covered(spans: Column) -> Column:
        ends = running(F.transform(spans, lambda s: F.when(s["span"].isNull(), s["end"]).otherwise(0)), larger)
        starts = running(F.transform(F.reverse(spans), lambda s: F.when(s["span"].isNull(), last - s["start"]).otherwise(0)), larger)
        placed = F.arrays_zip(spans.alias("own"), ends.alias("reached"), F.reverse(starts).alias("left"))
        return F.transform(F.filter(placed, lambda p: p["own"]["span"].isNotNull()), lambda p: F.struct(
            p["own"]["span"].alias("span"), ((p["reached"] > p["own"]["start"]) | (p["left"] > last - p["own"]["end"])).alias("covered")))

    return named(both, covered)


def proposals(text: Column, strict: Column) -> Column:
    """Generously proposed spans with their features ``x`` and whether they are examples to find."""
    def judged(span: Column) -> Column:
        span, covered = span["span"], span["covered"]
        return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), covered.alias("covered"),
                        (covered | span["before"].rlike(NAMED)).alias("wanted"),
                        F.array(*[f.cast("double") for f in features(span)]).alias("x"))

    found = F.concat(*[matches(text, kind, pattern) for kind, pattern in PROPOSED.items()])
    return F.transform(with_cover(found, strict), judged)


def as_expression(model: BoostedTrees, x: Column) -> Column:
    """The trees' sum as nested conditions."""
    def node(tree: int, at: int) -> Column:
        inner = model.feature.shape[1]
        if at >= inner:
            return F.lit(float(model.value[tree, at - inner]))
        if not np.isfinite(model.limit[tree, at]):
            return node(tree, 2 * at + 1)
        return F.when(x[int(model.feature[tree, at])] > float(model.limit[tree, at]), node(tree, 2 * at + 2)).otherwise(node(tree, 2 * at + 1))

    total = F.lit(model.base)
    for tree in range(len(model.value)):
        total = total + node(tree, 0)
    return total


def fit_judge(found: DataFrame) -> tuple[BoostedTrees | None, float]:
    """Trees from all proposals, and the least sum at which nine in ten are right.

    Equal proposals are counted first.  Their copies are dealt over the folds in turn, from a place that only
    depends on the pattern; the limit comes from trees that have not seen the copy they judge.
    """
    proposed = found.select(F.explode("proposed").alias("p")).groupBy("p.x", "p.wanted").agg(F.count("*").alias("n"))
    first = F.xxhash64("x", "wanted")
    unseen = [F.floor((F.col("n") + FOLDS - 1 - F.pmod(fold - first, F.lit(FOLDS))) / FOLDS) for fold in range(FOLDS)]
    patterns, different = stage_counted(proposed.select("x", "wanted", F.array("n", *[F.col("n") - u for u in unseen]).alias("weights")), "span-patterns")
    if not different:
        return None, np.inf
    seen = [F.get("weights", F.lit(m)) for m in range(FOLDS + 1)]
    steps = F.array(*map(F.lit, np.linspace(0, 1, BINS)[1:-1].tolist()))
    size = len(features(F.col("p")))
    sums = patterns.agg(*[F.struct(F.sum(n), F.coalesce(F.sum(F.when(F.col("wanted"), n)), F.lit(0))) for n in seen],
                        *[F.percentile(F.get("x", F.lit(j)), steps, seen[0]) for j in range(size)]).first()
    totals, cuts = [tuple(total) for total in sums[:FOLDS + 1]], [np.unique(at) for at in sums[FOLDS + 1:]]
    if not 0 < totals[0][1] < totals[0][0]:
        return None, np.inf
    rows = patterns.toArrow() if different <= FEW_PATTERNS else patterns
    models = fit_patterns(rows, totals, cuts, trees=20, depth=3, rate=0.3)
    least = least_score(rows, models, RIGHT)
    return models[0], float(np.log(least / (1 - least))) if 0 < least < 1 else np.inf


def personal_spans(docs: DataFrame) -> DataFrame:
    """``docs`` as a struct ``doc`` with ``strict`` spans and ``proposed`` ones.

    A NULL text counts as empty.  Any other columns, NULLs and repeated rows come through unchanged.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    found = docs.select(F.struct("*").alias("doc")).withColumn("strict", strict_spans(text))
    return found.withColumn("proposed", proposals(text, F.col("strict")))


def judge(found: DataFrame) -> DataFrame:
    model, least = fit_judge(found)
    chosen = F.filter("proposed", lambda p: ~p["covered"] & (as_expression(model, p["x"]) >= least)) if np.isfinite(least) else F.array()
    kept = F.transform(chosen, lambda p: F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end"))) if np.isfinite(least) else F.array()
    return found.withColumn("judged", kept.cast(SPAN)).drop("proposed")


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = judge(stage_table(personal_spans(docs).select("doc.doc_id", "strict", "proposed"), "personal-spans"))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
                        listed(F.concat("strict", F.array_sort("judged"))).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with the name of its kind in place of each span; overlapping spans become one.

    The text is cut at every BLOCK-th span first, since finding a place in a text takes time with its distance from the start.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))

    def cut(parts: Column) -> Column:
        first = parts[0]["done"]
        near = F.substring(text, first + 1, F.element_at(parts, -1)["span"]["start"] - first)
        return named(near, lambda near: F.array_join(F.transform(parts, lambda p: F.concat(
            F.substring(near, p["done"] - first + 1, p["span"]["start"] - p["done"]), F.lit("["), F.upper(p["span"]["kind"]), F.lit("]"))), ""))

    def shown(both: Column) -> Column:
        parts = F.filter(F.arrays_zip(both["spans"].alias("span"), F.slice(F.concat(F.array(F.lit(0)), both["ends"]), 1, F.size(both["spans"])).alias("done")),
                         lambda p: p["span"]["start"] >= p["done"])
        blocks = named(parts, lambda parts: F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK)), lambda at: F.slice(parts, at, BLOCK)))
        return F.concat(F.array_join(F.transform(blocks, cut), ""), F.substring(text, F.element_at(both["ends"], -1) + 1, F.length(text)))

    both = named(ordered, lambda spans: F.struct(spans.alias("spans"), running(F.transform(spans, lambda s: -s["back"]), larger).alias("ends")))
    return F.when(F.size(spans) > 0, named(both, shown)).otherwise(text)


def redact(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, without the personal data in their texts."""
    found = judge(stage_table(personal_spans(docs), "personal-documents"))
    clean = redacted(F.col("doc.text"), F.concat("strict", "judged"))
    return found.select(*[(clean if name == "text" else F.col("doc")[name]).alias(name) for name in docs.columns])
