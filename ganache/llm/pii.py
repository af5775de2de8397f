"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is a built-in column expression, so a scan is one pass over the
table without a shuffle.  Texts are read whole.

* ``email``, ``ip``, ``card``, ``phone`` are kept whenever their own check
  holds (parts up to 255, Luhn, digit counts); their score is informative.
* ``iban`` (mod-97) and ``ssn`` (no checksum) are kept from ``MIN_SCORE`` on,
  which an ``ssn`` reaches only near a word that names it, before or after,
  or in a list with one that does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ganache.llm.spans import CONTEXT_CHARS, find_spans, in_order, let, running, span_text

MIN_SCORE = 0.5
CONTEXT_WEIGHT = 0.3

# Characters of an iban by country, and the countries whose numbers have only digits after the code.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
DIGIT_COUNTRIES = set("AE AT BA BE CR CZ DE DK EE ES FI FO GL HR HU IL IS LT LY ME MR NO PL PT RS SE SI SK ST TL TN VA XK".split())


def iban_pattern() -> str:
    """Account numbers of each country's own length, so that what follows is never taken in."""
    forms = []
    for length, countries in IBAN_COUNTRIES.items():
        for kind, chosen in (("0-9", set(countries.split()) & DIGIT_COUNTRIES),
                             ("A-Z0-9", set(countries.split()) - DIGIT_COUNTRIES)):
            if chosen:
                forms.append(f"(?:{'|'.join(sorted(chosen))})[0-9]{{2}}(?: ?[{kind}]){{{length - 4}}}")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: its pattern, prior score, words near it that name it and words before it that speak against it."""

    name: str
    pattern: str
    prior: float
    words: str
    against: str = r"\b(?:example|sample|version|invoice|order)\b"


# Each pattern starts only where a run of its characters starts (or where the
# last match ended), which gives the same matches in linear time.
BASE_KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         0.8, r"\b(?:e-?mail|contact|write to|mailto)\b"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, r"\b(?:ip|host|address|server|login)\b"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){13,}+", 0.7, r"\b(?:card|visa|mastercard|credit|payment)\b"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, r"\b(?:phone|tel|call|mobile|fax)\b"),
]
ADDED_KINDS = [
    Kind("iban", iban_pattern(), 0.8, r"\b(?:iban|account|bank|transfer)\b"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, r"\b(?:ssns?|social security)\b"),
]
KIND_NAMES = [k.name for k in BASE_KINDS + ADDED_KINDS]


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    weighted = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(weighted, F.lit(0), lambda a, d: a + d) % 10 == 0


def mod97_valid(code: Column) -> Column:
    """Whether an account number (capitals and digits) leaves 1 when divided by 97."""
    moved = F.concat(F.substring(code, 5, 1000), F.substring(code, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        letter = F.ascii(char) >= 65
        value = F.when(letter, F.ascii(char) - 55).otherwise(F.ascii(char) - 48)
        return (rest * F.when(letter, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def confirmed(kind: str, value: Column) -> Column:
    """The check each kind must pass after its pattern matched."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^(?:{BYTE}\.){{3}}{BYTE}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & luhn_valid(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "iban":
        return mod97_valid(F.regexp_replace(value, " ", ""))
    return F.lit(True)


def named_in_runs(spans: Column) -> Column:
    """The spans, ``named`` also where another span of the same run is.

    Spans with at most ``CONTEXT_CHARS`` characters between them form a run, so
    a whole list shares the word at its start or end.
    """
    def either(earlier: Column, own: Column) -> Column:
        return F.struct((earlier["apart"] | own["apart"]).alias("apart"),
                        (own["named"] | (~own["apart"] & earlier["named"])).alias("named"))

    def shared(spans: Column) -> Column:
        def apart(a: Column, b: Column) -> Column:
            return F.coalesce(b["start"] - a["end"] > CONTEXT_CHARS, F.lit(True)).alias("apart")

        before = running(F.transform(spans, lambda s, i: F.struct(apart(F.get(spans, i - 1), s), s["named"].alias("named"))), either)
        after = F.reverse(running(F.reverse(F.transform(
            spans, lambda s, i: F.struct(apart(s, F.get(spans, i + 1)), s["named"].alias("named")))), either))
        return let(F.struct(before.alias("before"), after.alias("after")), lambda found: F.transform(
            spans, lambda s, i: s.withField("named", F.get(found["before"], i)["named"] | F.get(found["after"], i)["named"])))

    return let(spans, shared)


def kind_entities(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind with their score."""
    def placed(s: Column) -> Column:
        near = F.lower(F.concat_ws(" ", s["left"], s["right"]))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["before"].alias("before"),
                        near.rlike(kind.words).alias("named"))

    def scored(s: Column) -> Column:
        score = (F.lit(kind.prior) + F.when(s["named"], CONTEXT_WEIGHT).otherwise(0.0)
                 - F.when(F.lower(s["before"]).rlike(kind.against), CONTEXT_WEIGHT).otherwise(0.0))
        return F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                        F.round(F.least(score, F.lit(1.0)), 2).alias("score"))

    spans = F.filter(find_spans(text, kind.pattern), lambda s: confirmed(kind.name, s["value"]))
    spans = F.transform(named_in_runs(F.transform(spans, placed)), scored)
    return F.filter(spans, lambda s: s["score"] >= MIN_SCORE) if kind in ADDED_KINDS else spans


def entities(text: Column) -> Column:
    """Array of (kind, start, end, score) of the personal data in ``text``; a null text has none."""
    whole = F.coalesce(text, F.lit(""))
    return in_order(F.concat(*[kind_entities(whole, k) for k in BASE_KINDS + ADDED_KINDS]), KIND_NAMES)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``entities``.

    Null and empty texts give an empty array, repeated rows repeat, an empty
    table gives an empty one; other columns of ``docs`` are not read.
    """
    return docs.select(F.col(id_col), entities(F.col(text_col)).alias("entities"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: matches per kind, a digest of the base spans and all spans as text."""
    found = scan(docs)
    base = F.filter("entities", lambda s: s["kind"].isin([k.name for k in BASE_KINDS]))
    kinds = F.transform("entities", lambda s: s["kind"])
    return found.select(
        "doc_id", *[(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KIND_NAMES],
        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("entities")).alias("spans"),
        F.array_min(F.transform("entities", lambda s: s["score"])).alias("lowest_score"))
