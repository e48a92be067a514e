"""Personal data in texts: fixed patterns, and further spans accepted by weak supervision.

Everything runs as DataFrame expressions. Only tables of vote patterns, whose size the
number of labelers bounds, reach the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .words import own_ids, saved, unique_ids

KINDS = ("email", "ip", "card", "phone")

# Each pattern starts where the previous match ended or where no earlier start could
# match, and never backtracks, so the time is linear even in texts without spaces.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Spellings that the fixed patterns miss: "name (at) host (dot) org", eight groups of
# hexadecimal digits, card groups joined by dots, and phone numbers without a country code.
LOOSE_PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[] ?at ?[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9.])[0-9]{4}(?:\.[0-9]{4}){3}(?![0-9.])",
    "phone": r"(?<![0-9(+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
}
# A text without these cannot hold the kind, and its pattern is not tried.
_NEEDS = {
    ("email", True): "@", ("email", False): "at", ("ip", True): ".", ("ip", False): ":",
    ("card", True): "", ("card", False): ".", ("phone", True): "+", ("phone", False): "",
}

# Gazetteers: leading digits of card issuers, generic and frequent country domains.
CARD_ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65|35)"
DOMAINS = r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|uk|eu|at|ch|it|nl)$"
# Words that announce each kind, in English, German, French and Spanish.
CUES = {
    "email": r"\b(e-?mails?|mail|contact|kontakt|correo|courriel|write to|reach)\b",
    "ip": r"\b(ip|host|server|address|adresse|direcci[oó]n|login)\b",
    "card": r"\b(card|credit|visa|mastercard|karte|kreditkarte|carte|tarjeta|payment)\b",
    "phone": r"\b(phone|tel|telefon|telefono|tel[eé]fono|t[eé]l[eé]phone|call|mobile|fax|cell|handy|ruf)\b",
}
LABELERS = ("pattern", "checksum", "gazetteer", "context", "table")
# Least probability for a span that no fixed pattern confirms.
ACCEPT = 0.9
_CONTEXT = 40


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal-data spans of every document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id`` and
    ``found``, an array of ``(start, end, kind, fixed, probability)`` ordered by start
    and then kind; offsets count code points, the end is exclusive. Spans of the
    fixed patterns (``fixed``) always stay. Looser spellings are added where the
    trained classifier gives them ``ACCEPT`` or more and no fixed span overlaps. NULL,
    blank and clean texts have an empty array; an empty table gives no rows. Rows
    without an id or with a repeated one have the spans of their own text.
    """
    docs, names = unique_ids(docs.select("doc_id", "text"))
    spans = saved(candidate_spans(docs))
    scored = spans.withColumn("probability", span_probability(spans))
    kind = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    entry = F.struct("start", kind.alias("rank"), "end", "kind", "fixed", "probability")
    by_doc = (
        scored.where(F.col("fixed") | (F.col("probability") >= ACCEPT))
        .groupBy("doc_id").agg(F.array_sort(F.collect_list(entry)).alias("all"))
        .withColumn("sure", F.filter("all", lambda s: s["fixed"]))
    )
    free = lambda s: ~F.exists("sure", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    found = F.filter("all", lambda s: s["fixed"] | free(s))
    result = docs.select("doc_id").join(by_doc.select("doc_id", found.alias("found")), "doc_id", "left").select(
        "doc_id", F.coalesce("found", F.array().cast(by_doc.select("all").schema[0].dataType)).alias("found")
    )
    return own_ids(result, names, "doc_id")


def candidate_spans(docs: DataFrame) -> DataFrame:
    """Every valid fixed span and every loose one, with a vote of each labeler (1, 0 or -1)."""
    text = F.coalesce("text", F.lit(""))
    tries = []
    for fixed, patterns in ((True, PATTERNS), (False, LOOSE_PATTERNS)):
        for kind, pattern in patterns.items():
            possible = F.contains(text, F.lit(_NEEDS[kind, fixed])) & (F.lit(kind == "email") | text.rlike("[0-9]"))
            tries.append(F.when(possible, F.struct(
                F.lit(kind).alias("kind"), F.lit(fixed).alias("fixed"),
                F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"), F.lit(pattern).alias("pattern"),
            )))
    tried = docs.select("doc_id", text.alias("text"), F.explode(F.array(*tries)).alias("t")).where("size(t.matches) > 0")
    # The text between matches gives their places: a match starts after all earlier text.
    gaps = reduce(
        lambda rest, p: F.when(F.col("t.pattern") == p, F.split("text", p, -1)).otherwise(rest),
        [*PATTERNS.values(), *LOOSE_PATTERNS.values()], F.array().cast("array<string>"),
    )
    parts = F.transform(gaps, lambda g: F.struct(F.length(g).alias("skipped"), F.right(g, F.lit(_CONTEXT)).alias("before"), F.left(g, F.lit(2)).alias("head")))
    pieces = tried.select("doc_id", "t.kind", "t.fixed", "t.matches", parts.alias("parts")).select(
        "doc_id", "kind", "fixed",
        F.posexplode(F.arrays_zip(F.col("matches").alias("match"), F.slice("parts", 1, F.size("matches")).alias("gap"), F.slice("parts", 2, F.size("matches")).alias("next"))),
    )
    upto = Window.partitionBy("doc_id", "kind", "fixed").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    length = F.length("col.match")
    placed = pieces.select(
        "doc_id", "kind", "fixed", F.col("col.match").alias("match"), F.lower("col.gap.before").alias("before"),
        F.col("col.next.head").alias("after"), F.sum(F.col("col.gap.skipped") + length).over(upto).alias("end"),
    ).withColumn("start", F.col("end") - F.length("match"))
    valid = placed.withColumn("digits", F.regexp_replace("match", "[^0-9]", "")).where(~F.col("fixed") | _valid())
    return valid.select("doc_id", "kind", "fixed", "start", "end", *[v.alias(n) for n, v in _votes().items()])


def _by_kind(**rules: Column) -> Column:
    return reduce(lambda rest, k: F.when(F.col("kind") == k, rules[k]).otherwise(rest), rules, F.lit(None))


def _valid() -> Column:
    """Checks on a whole match of a fixed pattern; a match that fails is dropped."""
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    digits = F.length("digits")
    return _by_kind(
        email=F.lit(True),
        ip=F.col("match").rlike(rf"^{part}\.{part}\.{part}\.{part}$"),
        card=digits.between(14, 19) & F.call_function("luhn_check", "digits"),
        phone=digits.between(10, 15),
    )


def _votes() -> dict[str, Column]:
    """Votes for (1) and against (-1) a span being personal data; 0 abstains."""
    vote = lambda yes, no=F.lit(False): F.when(yes, 1).when(no, -1).otherwise(0)
    digits, match = F.length("digits"), F.col("match")
    known = _by_kind(
        email=match.rlike(DOMAINS), ip=~match.rlike(r"^(0|127|255)\."), card=F.col("digits").rlike(CARD_ISSUERS),
        phone=F.col("digits").rlike("^(1?[2-9]|[2-9])"),
    )
    return {
        "pattern": vote(F.col("fixed")),
        "checksum": F.when(F.col("kind") == "card", vote(F.call_function("luhn_check", "digits"), ~F.call_function("luhn_check", "digits"))).otherwise(0),
        "gazetteer": vote(known, ~known),
        "context": vote(_by_kind(**{k: F.col("before").rlike(c) for k, c in CUES.items()})),
        # Numbers in a row of numbers are rather a table than a contact.
        "table": vote(F.lit(False), (F.col("kind") != "email") & (F.col("before").rlike(r"[0-9][\s|,;]*$") | F.col("after").rlike(r"^[\s|,;]*[0-9|]"))),
    }


def span_probability(spans: DataFrame) -> Column:
    """Classifier for spans, as an expression: trained on labels that the votes imply."""
    rows = spans.groupBy("kind", *LABELERS).count().collect()  # at most 4 kinds times 3 votes for each labeler
    table = sorted((r["kind"], tuple(r[name] for name in LABELERS), r["count"]) for r in rows)
    weights = train_classifier(table, estimate_labels(table))
    linear = reduce(lambda total, name: total + F.col(name) * F.lit(weights[name]), LABELERS, F.lit(weights["bias"]))
    for kind in KINDS:
        linear = linear + F.when(F.col("kind") == kind, F.lit(weights[kind])).otherwise(F.lit(0.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear))


def estimate_labels(table: list[tuple], rounds: int = 50) -> list[float]:
    """Probability of personal data for each ``(kind, votes, count)``, by expectation-maximisation.

    Starts from the majority of votes, then alternates between each labeler's rate of
    every vote among true and among false spans, and the labels those rates imply.
    """
    belief = [min(0.95, max(0.05, 0.5 + 0.25 * sum(votes))) for _, votes, _ in table]
    for _ in range(rounds):
        total = sum(n for _, _, n in table)
        prior = (1 + sum(b * n for b, (_, _, n) in zip(belief, table, strict=True))) / (2 + total)
        rates = []
        for i in range(len(LABELERS)):
            seen = {(v, truth): 1.0 for v in (-1, 0, 1) for truth in (True, False)}
            for b, (_, votes, n) in zip(belief, table, strict=True):
                seen[votes[i], True] += b * n
                seen[votes[i], False] += (1 - b) * n
            sums = {truth: sum(seen[v, truth] for v in (-1, 0, 1)) for truth in (True, False)}
            rates.append({key: value / sums[key[1]] for key, value in seen.items()})
        belief = []
        for _, votes, _ in table:
            odds = math.log(prior / (1 - prior)) + sum(
                math.log(rate[v, True] / rate[v, False]) for rate, v in zip(rates, votes, strict=True)
            )
            belief.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
    return belief


def train_classifier(table: list[tuple], labels: list[float], rounds: int = 400) -> dict[str, float]:
    """Logistic regression on kind and votes with the estimated labels as soft targets."""
    weights = dict.fromkeys(("bias", *LABELERS, *KINDS), 0.0)
    total = sum(n for _, _, n in table) or 1
    for _ in range(rounds):
        slope = {name: 0.001 * w for name, w in weights.items()}
        for (kind, votes, n), label in zip(table, labels, strict=True):
            linear = weights["bias"] + weights[kind] + sum(weights[x] * v for x, v in zip(LABELERS, votes, strict=True))
            error = (1 / (1 + math.exp(-linear)) - label) * n / total
            for name, value in (("bias", 1), (kind, 1), *zip(LABELERS, votes, strict=True)):
                slope[name] += error * value
        for name in weights:
            weights[name] -= 1.0 * slope[name]
    return weights
