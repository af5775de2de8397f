"""Quality rules as a ledger: every rule is evaluated once, policies are applied afterwards.

``measure`` stores per document the raw measurements and ``failed``, an
integer with one bit per failed rule.  A policy is a versioned set of rules;
whether a document passes is one bitwise AND, and so is the ablation, which
counts per rule how many documents only that rule removes.  All of it is
built-in functions, without a shuffle before the ablation's few counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ganache.session import materialize

SPACES = r"[ \t-\r]+"
WINDOW = 5


def window_hashes(words: Column) -> Column:
    """A 64-bit hash of each window of five words."""
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)) \
        .otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))


def covered_words(hashes: Column) -> Column:
    """Words lying in a window whose hash occurs more than once, the first such window included.

    Equal windows stand side by side after sorting; each start of a repeated
    window then covers five words, less where the next start is nearer.
    """
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.aggregate(
        F.array(ordered), F.lit(0).cast("long"),
        lambda _, o: F.aggregate(
            F.array(F.sort_array(F.transform(F.filter(o, lambda e, k: F.coalesce(
                (F.get(o, k - 1)["h"] == e["h"]), F.lit(False)) | F.coalesce(
                    (F.get(o, k + 1)["h"] == e["h"]), F.lit(False))), lambda e: e["i"]))),
            F.lit(0).cast("long"),
            lambda _, at: F.aggregate(F.transform(at, lambda i, k: F.least(
                F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)))),
                F.lit(0).cast("long"), lambda a, n: a + n)))


# name -> whether a document fails it, over the measurements of ``measure``.
# The place in this list is the rule's bit; append new rules at the end.
RULES: list[tuple[str, str]] = [
    ("few_words", "n_words < 10"),
    ("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    ("many_symbols", "10 * n_symbols > 3 * n_words"),
    ("shouting", "5 * n_marks > 2 * n_words"),
    ("repeated_lines", "n_lines >= 4 and 2 * n_dup_lines > n_lines"),
    ("long_words", "word_chars > 40 * n_words"),
    ("stuttering", "10 * n_stutters > 3 * n_words"),
]
POLICIES: dict[str, list[str]] = {
    "base": ["few_words", "repeated_windows"],
    "v1": [name for name, _ in RULES],
}


def mask(policy: str) -> int:
    """The bits of the rules in ``policy``."""
    return sum(1 << place for place, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ledger: one row per row of ``docs`` with measurements and ``failed`` bits.

    A null text counts as empty and fails ``few_words``; other columns of
    ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col).alias("_id"), text.alias("text"),
        F.filter(F.split(text, SPACES), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"))
    hashed = split.withColumn("windows", window_hashes(F.col("words")))
    measured = hashed.select(
        F.col("_id").alias(id_col), F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.length("text") - F.length(F.translate("text", "!?", ""))).cast("long").alias("n_marks"),
        F.size(F.filter("words", lambda w, i: w == F.get("words", i - 1))).cast("long").alias("n_stutters"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), covered_words(F.col("windows")))
        .otherwise(F.lit(0)).cast("long").alias("n_repeat_words"))
    bits = [F.when(F.expr(rule), F.lit(1 << place)).otherwise(F.lit(0)).cast("long")
            for place, (_, rule) in enumerate(RULES)]
    return measured.withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits))


def passes(failed: Column, policy: str) -> Column:
    """Whether no rule of ``policy`` is among the failed bits."""
    return failed.bitwiseAND(F.lit(mask(policy)).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and documents that only it removes."""
    hit = F.col("failed").bitwiseAND(F.lit(mask(policy)).cast("long"))
    rules = [(1 << place, name) for place, (name, _) in enumerate(RULES) if name in POLICIES[policy]]
    counted = ledger.agg(*[c for bit, name in rules for c in (
        F.count_if(hit.bitwiseAND(F.lit(bit).cast("long")) != 0).alias(f"{name}_all"),
        F.count_if(hit == bit).alias(f"{name}_alone"))])
    return counted.select(F.explode(F.array(*[F.struct(
        F.lit(name).alias("rule"), F.col(f"{name}_all").alias("n_failed"),
        F.col(f"{name}_alone").alias("n_only_this_rule")) for _, name in rules])).alias("r")).select("r.*")


def quality_report(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """Per document: the measurements, the failed bits and the verdicts of the base and chosen policy.

    ``ablation`` is the same in every row: what each rule of the policy removes from the whole table.
    """
    ledger = materialize(measure(docs))
    removed = ablation(ledger, policy).agg(F.sort_array(F.collect_list(F.struct("*"))).alias("ablation"))
    return ledger.crossJoin(F.broadcast(removed)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(F.col("failed"), "base")).alias("base_failed"),
        (passes(F.col("failed"), "base") & passes(F.col("failed"), policy)).alias("kept"), "failed", "ablation")
