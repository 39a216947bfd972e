"""Personal data in text: exact patterns, and further spans found by weak supervision.

Four exact patterns (e-mail, IP address, payment card, phone number) give the
base spans, which always stay. Looser patterns give candidates that the exact
ones miss: spelled-out e-mail addresses, phone numbers without a country code,
card numbers with a wrong check digit. Three kinds of labelers vote on every
candidate: the shape of the match (regex), lists of known parts (gazetteer) and
the words before it (context). Nobody labels by hand: expectation-maximisation
over the votes of the whole corpus estimates how reliable each labeler is, and
its posteriors train the classifier that decides on the candidates.

Everything runs as DataFrame expressions. Only the counts of vote patterns, at
most a few hundred rows, reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")

#: A match may start where its first run of characters starts, or where the match before it ended.
#: Possessive runs keep the search linear in texts without white space.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Looser forms, whose matches are only candidates.
SPELLED_EMAIL = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]{1,63}+"
                 r"(?: ?[\[(] ?dot ?[\])] ?[A-Za-z0-9-]{1,63}+|\.[A-Za-z0-9-]{1,63}+)++")
LOCAL_PHONE = r"(?<![\w+.(-])(?:\([0-9]{2,5}\)[ -]?|[0-9]{2,5}[ /-])[0-9]{3,4}[ -][0-9]{3,4}(?![\w-])"

#: Words that announce each kind of data, in English, German, French and Spanish.
CONTEXT_WORDS = {
    "email": "mail|e-mail|email|contact|kontakt|correo|courriel|write to",
    "card": "card|visa|mastercard|karte|carte|tarjeta|credit|payment|iban|konto",
    "phone": "phone|tel|telefon|téléphone|teléfono|call|fax|mobile|mobil|handy|móvil|whatsapp",
}
#: Known parts: common top-level domains, first digits of card networks, area codes of service numbers.
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\(?0?(?:800|855|866|877|888|900|212|310|415|555|30|40|89|91|93)\D",
}
LABELERS = ("shape", "gazetteer", "context")
CONTEXT_CHARS = 40

SPAN = "struct<kind:string,start:int,end:int>"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with places: an array of ``start, end, said``.

    The pieces between the matches come from splitting at the same pattern;
    adding up the lengths of both gives each match its place in characters.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    both = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"), found.alias("said"))
    spans = "array<struct<start:int,end:int,said:string>>"
    placed = F.aggregate(
        both, F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {spans})").alias("spans")),
        lambda a, m: F.struct(
            (a["at"] + m["gap"] + F.coalesce(F.char_length(m["said"]), F.lit(0))).alias("at"),
            F.when(m["said"].isNotNull(), F.concat(a["spans"], F.array(F.struct(
                (a["at"] + m["gap"]).alias("start"),
                (a["at"] + m["gap"] + F.char_length(m["said"])).alias("end"), m["said"].alias("said")))))
            .otherwise(a["spans"]).alias("spans")),
        lambda a: a["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(F.expr(f"cast(array() as {spans})"))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def digits(said: Column) -> Column:
    return F.regexp_replace(said, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""
    values = F.transform(F.reverse(F.split(number, "")), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(F.get(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]),
                                                   d.cast("int"))))
    return F.aggregate(values, F.lit(0), lambda a, v: a + F.coalesce(v, F.lit(0))) % 10 == 0


def base_spans(text: Column) -> dict[str, Column]:
    """The spans of the exact patterns by kind; a match that fails its check is dropped, not retried."""
    digit_count = lambda m: F.char_length(digits(m["said"]))
    some_digits = text.rlike("[0-9][0-9. ()-]{5}")
    none = F.expr("cast(array() as array<struct<start:int,end:int,said:string>>)")
    return {
        "email": F.when(F.contains(text, F.lit("@")), matches(text, EMAIL)).otherwise(none),
        "ip": F.when(some_digits, F.filter(matches(text, IP), lambda m: F.forall(
            F.split(m["said"], r"\."), lambda part: (F.char_length(F.ltrim(part, F.lit("0"))) <= 3)
            & (F.substring(F.ltrim(part, F.lit("0")), 1, 3).try_cast("int").isNull()
               | (F.substring(F.ltrim(part, F.lit("0")), 1, 3).try_cast("int") <= 255))))).otherwise(none),
        "card": F.when(some_digits, F.filter(matches(text, CARD), lambda m: digit_count(m).between(13, 19)
                                             & passes_luhn(digits(m["said"])))).otherwise(none),
        "phone": F.when(F.contains(text, F.lit("+")), F.filter(
            matches(text, PHONE), lambda m: digit_count(m).between(9, 15))).otherwise(none),
    }


def candidate_spans(text: Column) -> dict[str, Column]:
    """Matches of the looser patterns by kind; they may still turn out to be nothing."""
    none = F.expr("cast(array() as array<struct<start:int,end:int,said:string>>)")
    some_digits = text.rlike("[0-9][0-9. ()/-]{5}")
    return {
        "email": F.when(text.rlike(r"[\[(] ?at ?[\])]"), matches(text, SPELLED_EMAIL)).otherwise(none),
        "card": F.when(some_digits, F.filter(matches(text, CARD), lambda m: F.char_length(digits(m["said"])).between(13, 19)
                                             & ~passes_luhn(digits(m["said"])))).otherwise(none),
        "phone": F.when(some_digits, matches(text, LOCAL_PHONE)).otherwise(none),
    }


def votes(kind: str, said: Column, before: Column) -> list[Column]:
    """One vote per labeler on a candidate: 1 for, 0 against."""
    shape = {
        "email": said.rlike(r"(?i)[\[(] ?dot ?[\])]"),
        "card": said.rlike(r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$|^3[0-9]{14}$"),
        "phone": said.rlike(r"^(?:\([0-9]{3}\)[ -]?|[0-9]{3}-)[0-9]{3}-[0-9]{4}$"),
    }[kind]
    known = digits(said) if kind == "card" else said
    context = before.rlike(rf"(?i)\b(?:{CONTEXT_WORDS[kind]})\b")
    return [v.cast("int") for v in (shape, known.rlike(GAZETTEER[kind]), context)]


@dataclass
class Reliability:
    """Of one kind: how many candidates are real, and how often labelers vote for real and false ones."""

    real: float
    for_real: list[float]
    for_false: list[float]

    def posterior(self, pattern: tuple[int, ...]) -> float:
        real, false = self.real, 1 - self.real
        for vote, p, q in zip(pattern, self.for_real, self.for_false):
            real *= p if vote else 1 - p
            false *= q if vote else 1 - q
        return real / (real + false)


def estimate_reliability(counts: dict[tuple[int, ...], int], rounds: int = 200) -> Reliability:
    """Expectation-maximisation over vote patterns, starting from labelers that are mostly right.

    One pseudo-count on either side keeps a labeler that always votes alike from
    becoming certain.
    """
    n_labelers = len(next(iter(counts)))
    now = Reliability(0.5, [0.8] * n_labelers, [0.2] * n_labelers)
    for _ in range(rounds):
        weight = {p: now.posterior(p) for p in counts}
        real = sum(n * weight[p] for p, n in counts.items())
        total = sum(counts.values())
        share = lambda i, w: (1 + sum(n * w(p) for p, n in counts.items() if p[i])) / (
            2 + sum(n * w(p) for p, n in counts.items()))
        new = Reliability((1 + real) / (2 + total), [share(i, weight.__getitem__) for i in range(n_labelers)],
                          [share(i, lambda p: 1 - weight[p]) for i in range(n_labelers)])
        settled = math.isclose(new.real, now.real, abs_tol=1e-9)
        now = new
        if settled:
            break
    return now


def find_personal_data(docs: DataFrame, text_col: str = "text", out_col: str = "spans") -> DataFrame:
    """``docs`` with base spans and all spans of every whole text.

    Adds ``base_<out_col>`` and ``<out_col>``: arrays of ``kind, start, end`` in
    characters, the end exclusive, by kind (email, ip, card, phone) and start.
    An added span never overlaps a base span.

    Defined cases: a null or empty text has no spans. Repeated rows are searched
    each on their own. Where no candidate exists, only base spans remain. All
    columns of ``docs`` but the text stay, in front of the new ones.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    labelled = lambda kind, spans: F.transform(spans, lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    base = base_spans(text)
    loose = candidate_spans(text)

    def judged(kind: str, spans: Column) -> Column:
        def one(m: Column) -> Column:
            before = F.substring(text, F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
                                 F.least(m["start"], F.lit(CONTEXT_CHARS)))
            return F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                            F.array(*votes(kind, m["said"], before)).alias("votes"),
                            F.char_length(digits(m["said"])).alias("digits"))
        return F.transform(spans, one)

    kept = [F.col(c) for c in docs.columns if c != text_col]
    searched = stored(docs.select(
        F.struct(*kept).alias("row"), F.concat(*[labelled(k, base[k]) for k in KINDS]).alias("base"),
        F.concat(*[judged(k, loose[k]) for k in loose]).alias("loose")), "personal-data")
    clear = F.filter("loose", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    searched = searched.withColumn("loose", clear)

    accepted = _accepts(searched)
    added = F.transform(F.filter("loose", accepted), lambda c: F.struct(c["kind"], c["start"], c["end"]))
    order = lambda spans: F.flatten(F.array(*[F.sort_array(of_kind(spans, kind)) for kind in KINDS]))
    return searched.select("row.*", F.col("base").alias(f"base_{out_col}"),
                           order(F.concat("base", added.cast(f"array<{SPAN}>"))).alias(out_col))


def _accepts(searched: DataFrame):
    """The classifier trained on the labelers' votes over all candidates, as an expression."""
    patterns = searched.select(F.explode("loose").alias("c")).groupBy(
        "c.kind", "c.votes", F.least("c.digits", F.lit(20)).alias("digits")).agg(F.count(F.lit(1)).alias("n")).collect()
    by_kind: dict[str, dict[tuple[int, ...], int]] = {}
    for row in patterns:
        counts = by_kind.setdefault(row["kind"], {})
        counts[tuple(row["votes"])] = counts.get(tuple(row["votes"]), 0) + row["n"]
    reliability = {kind: estimate_reliability(counts) for kind, counts in by_kind.items()}
    examples = []
    for row in patterns:
        real = reliability[row["kind"]].posterior(tuple(row["votes"]))
        features = [*map(float, row["votes"]), row["digits"] / 20, *(float(row["kind"] == k) for k in KINDS)]
        examples += [(1.0, real * row["n"], *features), (0.0, (1 - real) * row["n"], *features)]
    if not examples:
        return lambda c: F.lit(False)
    names = [f"f{i}" for i in range(len(examples[0]) - 2)]
    table = searched.sparkSession.createDataFrame(examples, ["label", "weight", *names]).coalesce(1)
    model = LogisticRegression(weightCol="weight", regParam=1e-3).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(table))
    weight = [float(w) for w in model.coefficients]
    n = len(LABELERS)

    def accepted(c: Column) -> Column:
        score = F.lit(float(model.intercept)) + F.least(c["digits"], F.lit(20)) / 20 * weight[n]
        for i in range(n):
            score = score + F.get(c["votes"], F.lit(i)) * weight[i]
        for i, kind in enumerate(KINDS):
            score = score + F.when(c["kind"] == kind, weight[n + 1 + i]).otherwise(0.0)
        return score > 0

    return accepted
