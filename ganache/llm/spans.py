"""Where a regular expression matches inside a text column, with built-in functions only.

``regexp_extract_all`` gives the matched strings and ``split`` the pieces
between them; both walk the text leftmost first without overlaps, so the
running length of pieces and matches is the position of every match.
Patterns must not match the empty string.  Repeated groups should be
possessive, so that a long run of digits cannot exhaust the matcher's stack.

Running values are found by doubling: each step combines every element with the
one 1, 2, 4, ... places before it.  A text with very many matches so costs
little more per match than one with a few.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept from each side of a match, for rules that look at nearby words.
CONTEXT_CHARS = 40

SPAN = "struct<start:int,end:int,value:string,before:string,left:string,right:string>"


def head(text: Column) -> Column:
    """The first ``CONTEXT_CHARS`` characters."""
    return F.substring(text, 1, CONTEXT_CHARS)


def tail(text: Column) -> Column:
    """The last ``CONTEXT_CHARS`` characters."""
    return F.substring(text, -CONTEXT_CHARS, CONTEXT_CHARS)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array, all elements up to it combined.

    ``combine(earlier, own)`` must be associative.
    """
    def all_steps(values: Column) -> Column:
        shifts = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda shift: shift < F.size(values))
        return F.aggregate(shifts, values, lambda found, shift: F.transform(found, lambda own, i: F.when(
            i >= shift, combine(F.get(found, i - shift), own)).otherwise(own)))

    return let(values, all_steps)


def find_spans(text: Column, pattern: str) -> Column:
    """Array of (start, end, value, before, left, right) of every match, in text order.

    Offsets count code points, ``end`` is exclusive.  ``left`` and ``right``
    hold up to ``CONTEXT_CHARS`` characters of the text on either side, other
    matches included; ``before`` is the part of ``left`` after the previous
    match.  A text without a match gives an empty array.
    """
    # The piece after the last match comes without a value.
    pairs = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                       lambda v, p: F.struct(v.alias("value"), F.coalesce(v, F.lit("")).alias("match"), p.alias("piece")))

    def spans(pairs: Column) -> Column:
        ends = running(F.transform(pairs, lambda p: F.length(p["piece"]) + F.length(p["match"])), lambda a, b: a + b)
        lefts = running(F.transform(pairs, lambda p: tail(F.concat(tail(p["piece"]), tail(p["match"])))),
                        lambda earlier, own: tail(F.concat(earlier, own)))
        rights = F.reverse(running(
            F.reverse(F.transform(pairs, lambda p: head(F.concat(head(p["piece"]), head(p["match"]))))),
            lambda later, own: head(F.concat(own, later))))

        def span(around: Column) -> Column:
            return F.transform(pairs, lambda p, i: F.struct(
                (F.get(around["ends"], i) - F.length(p["match"])).alias("start"),
                F.get(around["ends"], i).alias("end"), p["value"].alias("value"), tail(p["piece"]).alias("before"),
                tail(F.concat(F.coalesce(F.get(around["lefts"], i - 1), F.lit("")), tail(p["piece"]))).alias("left"),
                F.coalesce(F.get(around["rights"], i + 1), F.lit("")).alias("right")))

        return let(F.struct(ends.alias("ends"), lefts.alias("lefts"), rights.alias("rights")), span)

    found = F.filter(let(pairs, spans), lambda s: s["value"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined with commas."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def in_order(spans: Column, kinds: list[str]) -> Column:
    """Spans sorted by start, then by the position of their kind in ``kinds``."""
    order = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"), s.alias("span")))
    return F.transform(F.sort_array(keyed), lambda k: k["span"])
