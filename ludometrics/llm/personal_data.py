"""Personal data in texts: labelers vote on candidate spans, and a classifier learned from the votes decides.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone
numbers that count in any case.  Looser patterns propose more spans.  Format,
gazetteer, cue-word and neighbour labelers vote on each, expectation
maximisation estimates how reliable each labeler is, and the resulting
probabilities train the classifier of spans.  All of it is Spark expressions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import join, new_run_dir

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

# A run of address characters is tried once, from its start or from where the last match ended.
_RUN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
EMAIL_PATTERN = _RUN + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
SPELLED_EMAIL_PATTERN = _RUN + r" ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++"
# Everything in which the patterns below can match.
NUMBERS_PATTERN = r"\+?[0-9][ ().0-9+-]{5,}[0-9]"
IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
GROUPED_CARD_PATTERN = r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
GROUPED_PHONE_PATTERN = r"(?:\+[0-9]{1,3}[ .-]?)?(?<![0-9])(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])"
BYTE_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

# Gazetteer: common top-level domains, public first parts of IP addresses, card issuers and country calling codes.
KNOWN = {
    EMAIL: r"(?i)\W(com|org|net|edu|gov|info|io|eu|de|at|ch|fr|be|es|mx|it|nl|pl|uk|us|ca|au|jp|cn|in|br)$",
    IP: r"^0*([1-9]|[1-9][0-9]|1[0-9]{2}|2[01][0-9]|22[0-3])\.",
    CARD: r"^(4|5[1-5]|2[2-7]|3[47]|6)",
    PHONE: r"^\+?(1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])",
}
# Words that announce a value, in English, German, French and Spanish.
CUES = {
    EMAIL: r"\b(e-?mail|mail|contact|kontakt|correo|courriel)\b",
    IP: r"\b(ip|host|server|address|adresse|serveur|servidor|client)\b",
    CARD: r"\b(card|credit|visa|mastercard|karte|kreditkarte|carte|tarjeta|payment)\b",
    PHONE: r"\b(phone|tel|telephone|call|fax|mobile|telefon|anruf|appel|tél|teléfono|llame)\b",
}
OTHER_CUES = r"\b(token|version|isbn|issn|order|invoice|id|sha|hash|serial|rechnung|facture|factura)\b"

# Shares of true values and of chance ones that pass the format check; one in ten numbers has a card's check digit.
FORMAT_PASSES = (0.98, 0.1)
_BUCKETS = 1_024  # of features, for each kind
_BLOCK = 256
_CONTEXT = 40


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def located(text: Column, pattern: str) -> Column:
    """All matches, left to right without overlap: ``start`` in code points, ``text`` and what is ``before`` and ``after``.

    Starts are running totals over matches and the gaps between them, built
    in blocks so that a text full of matches takes no quadratic time.
    """
    part = "struct<start:int,text:string,before:string,after:string>"

    def one(total: Column, m: Column) -> Column:
        start = total["at"] + F.length(m["gap"])
        before, after = F.lower(F.right(m["gap"], F.lit(_CONTEXT))), F.lower(F.left(m["next"], F.lit(_CONTEXT)))
        found = F.struct(start.alias("start"), m["text"].alias("text"), before.alias("before"), after.alias("after"))
        return F.struct((start + F.length(m["text"])).alias("at"), F.concat(total["out"], F.array(found)).alias("out"))

    def block(total: Column, matches: Column) -> Column:
        start = F.struct(total["at"].alias("at"), F.array().cast(f"array<{part}>").alias("out"))
        done = F.aggregate(matches, start, one)
        return _let(done, lambda d: F.struct(d["at"].alias("at"), F.concat(total["out"], F.array(d["out"])).alias("out")))

    def place(s: Column) -> Column:
        matches = F.transform(
            s["found"], lambda m, i: F.struct(m.alias("text"), F.get(s["gaps"], i).alias("gap"), F.get(s["gaps"], i + 1).alias("next"))
        )
        numbers = F.sequence(F.lit(0), F.floor((F.size(s["found"]) - 1) / _BLOCK).cast("int"))
        blocks = _let(matches, lambda all_: F.transform(numbers, lambda b: F.slice(all_, b * _BLOCK + 1, F.lit(_BLOCK))))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{part}>>").alias("out"))
        return F.flatten(F.aggregate(blocks, start, block)["out"])

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    both = F.struct(found.alias("found"), F.split(text, pattern, -1).alias("gaps"))
    return F.when(text.rlike(pattern), _let(both, place)).otherwise(F.array().cast(f"array<{part}>"))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_valid(kind: int, text: Column) -> Column:
    digits = F.length(_digits(text))
    return {
        EMAIL: text.contains("@"),
        IP: text.rlike(BYTE_PARTS),
        CARD: digits.between(12, 19) & F.call_function("luhn_check", _digits(text)),
        PHONE: text.startswith("+") & digits.between(9, 15),
    }[kind]


def _votes(kind: int, m: Column, valid: Column) -> Column:
    """One letter for each labeler: y, n, or - where it has no opinion."""
    cue = F.when(m["before"].rlike(CUES[kind]), "y").when(m["before"].rlike(OTHER_CUES), "n").otherwise("-")
    glued = m["before"].rlike(r"[\w=/#\"-]$") | m["after"].rlike(r"^[\w=/#\"-]")
    known = m["text"].rlike(KNOWN[kind])
    return F.concat(F.when(valid, "y").otherwise("n"), F.when(known, "y").otherwise("n"), cue, F.when(glued, "n").otherwise("y"))


def _spans(kind: int, text: Column, pattern: str, strict: bool, offset: Column | int = 0, area: Column | None = None) -> Column:
    """The matches of a pattern as candidate spans of one kind; strict patterns keep valid ones only."""

    def span(m: Column) -> Column:
        if area is not None:  # what lies around the area is also around a match at its edge
            around = {side: F.when(m[side] == "", area[side]).otherwise(m[side]) for side in ("before", "after")}
            m = {"start": m["start"], "text": m["text"], **around}
        valid = _is_valid(kind, m["text"])
        start = m["start"] + offset
        shape = F.regexp_replace(F.regexp_replace(F.left(m["text"], F.lit(_CONTEXT)), "[0-9]", "9"), "[A-Za-z]+", "a")
        features = [
            F.concat(F.lit("shape "), shape),
            F.concat(F.lit("start "), F.left(_digits(m["text"]), F.lit(2))),
            F.concat(F.lit("before "), F.regexp_extract(m["before"], r"(\w+)\W*$", 1)),
            F.concat(F.lit("after "), F.regexp_extract(m["after"], r"^\W*(\w+)", 1)),
            F.concat(F.lit("valid "), valid.cast("string")),
        ]
        buckets = F.array(*[(F.pmod(F.xxhash64(f), F.lit(_BUCKETS)) + kind * _BUCKETS).cast("int") for f in features])
        return F.struct(
            start.alias("start"),
            F.lit(kind).alias("kind"),
            (start + F.length(m["text"])).alias("end"),
            (F.lit(strict) & valid).alias("base"),
            F.concat(F.lit(str(kind)), _votes(kind, m, valid)).alias("votes"),
            buckets.alias("features"),
        )

    found = F.transform(located(text, pattern), span)
    return F.filter(found, lambda s: s["base"]) if strict else found


def candidate_spans(text: Column) -> Column:
    """All spans that strict or loose patterns propose; loose ones only where no strict one is."""
    text = F.coalesce(text.cast("string"), F.lit(""))

    def of_numbers(area: Column) -> Column:
        def spans(kind: int, pattern: str, strict: bool) -> Column:
            return _spans(kind, area["text"], pattern, strict, area["start"], area)

        return F.concat(
            spans(IP, IP_PATTERN, True),
            spans(CARD, CARD_PATTERN, True),
            spans(PHONE, PHONE_PATTERN, True),
            spans(CARD, GROUPED_CARD_PATTERN, False),
            spans(PHONE, GROUPED_PHONE_PATTERN, False),
        )

    def without_covered(spans: Column) -> Column:
        def is_covered(s: Column) -> Column:
            return F.exists(spans, lambda b: b["base"] & (b["start"] < s["end"]) & (s["start"] < b["end"]))

        return F.filter(spans, lambda s: s["base"] | ~is_covered(s))

    numbers = F.transform(located(text, NUMBERS_PATTERN), lambda a: _let(of_numbers(a), without_covered))
    emails = F.concat(_spans(EMAIL, text, EMAIL_PATTERN, True), _spans(EMAIL, text, SPELLED_EMAIL_PATTERN, False))
    return F.array_sort(F.concat(F.flatten(numbers), emails))


def estimate_labels(counts: Iterable[tuple[str, int]], rounds: int = 100) -> dict[str, float]:
    """Probability that a span with given votes is personal data, by expectation maximisation.

    ``counts`` maps vote patterns, led by the digit of their kind, to how often
    they occur.  Labelers are taken as independent given the truth; each has
    its own rates of every vote.  Only the rates of the format check are given,
    which tells the two classes apart even if few labelers have an opinion.
    The start is the share of yes votes.
    """
    counts = sorted(counts)
    truth = {votes: (votes.count("y") + 0.5) / (votes.count("y") + votes.count("n") + 1) for votes, _ in counts}
    for _ in range(rounds):
        mass = defaultdict(lambda: 1.0)
        for votes, n in counts:
            for label, p in ((1, truth[votes]), (0, 1 - truth[votes])):
                mass[votes[0], label] += n * p
                for labeler, vote in enumerate(votes[1:]):
                    mass[votes[0], label, labeler, vote] += n * p
        for votes, _ in counts:
            odds = math.log(mass[votes[0], 1] / mass[votes[0], 0])
            for labeler, vote in enumerate(votes[1:]):
                if labeler == 0:
                    yes, no = (rate if vote == "y" else 1 - rate for rate in FORMAT_PASSES)
                else:
                    yes, no = (mass[votes[0], label, labeler, vote] / (mass[votes[0], label] + 2) for label in (1, 0))
                odds += math.log(yes / no)
            truth[votes] = 1 / (1 + math.exp(-max(min(odds, 500), -500)))
    return truth


@dataclass
class SpanClassifier:
    """Log-odds that a feature adds, and those of each kind before any feature is seen."""

    weights: list[float]
    priors: list[float]

    def accepts(self, span: Column) -> Column:
        def constant(values: list[float]) -> Column:
            return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")

        weights, priors = constant(self.weights), constant(self.priors)
        odds = F.aggregate(span["features"], F.get(priors, span["kind"]), lambda total, f: total + F.get(weights, f))
        return span["base"] | (odds > 0)

    def spans(self, candidates: Column) -> Column:
        """The accepted spans in order of their start, then their kind."""
        return F.filter(candidates, self.accepts)


def fit_span_classifier(candidates: DataFrame, column: str = "candidates") -> SpanClassifier:
    """Learn from the votes on all candidate spans of a table.

    One row for each vote pattern and one for each feature bucket reach the
    driver, whatever the size of the table.  Without candidates all weights are 0.
    """
    spans = candidates.select(F.explode(column).alias("s")).select("s.votes", "s.kind", "s.features")
    truth = estimate_labels([(r.votes, r["count"]) for r in spans.groupBy("votes").count().collect()])
    table = F.str_to_map(F.lit(";".join(f"{votes}={p!r}" for votes, p in truth.items())), F.lit(";"), F.lit("="))
    labelled = spans.withColumn("p", F.try_element_at(table, F.col("votes")).cast("double"))
    sums = labelled.select("p", F.explode("features").alias("f")).groupBy("f").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no"))
    found = {r.f: (round(r.yes, 6), round(r.no, 6)) for r in sums.collect()}
    weights, priors = [0.0] * (_BUCKETS * len(KINDS)), []
    for kind in range(len(KINDS)):
        own = {f: both for f, both in found.items() if f // _BUCKETS == kind}
        yes, no = (1 + sum(both[label] for both in own.values()) for label in (0, 1))
        priors.append(round(math.log(yes / no), 6))
        for f, (y, n) in own.items():
            weights[f] = round(math.log((y + yes / (yes + no)) / (n + no / (yes + no)) * no / yes), 6)
    return SpanClassifier(weights, priors)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, SpanClassifier]:
    """``doc_id`` and ``spans`` (start, kind, end, base) of every row, and the classifier learned on the way.

    Starts and ends count code points; ends are exclusive.  ``kind`` is an
    index into ``KINDS``, and ``base`` marks what the strict patterns found.
    Null and empty texts have no spans.  Repeated rows and rows without an id
    are treated as any other; only the two columns named are read.
    """
    path = join(new_run_dir(docs.sparkSession, "personal-data"), "candidates")
    docs.select(F.col(id_col).alias("doc_id"), candidate_spans(F.col(text_col)).alias("candidates")).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    model = fit_span_classifier(rows)
    return rows.select("doc_id", model.spans(F.col("candidates")).alias("spans")), model


def masked(text: Column, model: SpanClassifier) -> Column:
    """The text with every accepted span replaced by its kind in brackets; null stays null."""

    def step(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        name = F.get(F.array(*[F.lit(f"[{kind}]") for kind in KINDS]), s["kind"])
        out = F.when(s["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], F.array(F.concat(between, name))))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda done: F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return _let(F.aggregate(model.spans(candidate_spans(text)), start, step), rest)
