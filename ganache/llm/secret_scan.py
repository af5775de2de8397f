"""Credentials in texts, judged by who else wrote them down.

Patterns propose candidates.  Ordinary words and names of variables after
"secret:" or "token =" are no credentials.  Of the others, one that only few
owners and repositories hold looks live; one that many wrote into texts of
their own is an example.  So candidates are counted over the whole corpus:
distinct owners and distinct repositories per hash of the secret value.

A leaked key does not become harmless when the text around it is copied.
Places with the same surroundings therefore count once, for the first owner
and repository that have them.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ganache.llm.spans import CONTEXT_CHARS, find_spans, in_order, span_text
from ganache.session import materialize

# Secrets that more owners or more repositories wrote down count as examples.
# An owner may well use one live key in several repositories.
MAX_OWNERS = 2
MAX_REPOSITORIES = 10
PLACEHOLDER = "[secret removed]"

ASSIGN = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
# kind -> (pattern, group that is the secret, shortest secret)
BASE_KINDS = {
    "assign": (ASSIGN, 1, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
}
ADDED_KINDS = {
    "github": (r"(?<![A-Za-z0-9_])gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    "slack": (r"(?<![A-Za-z0-9])xox[abprs]-[A-Za-z0-9-]{20,}", 0, 25),
    "url": (r"://[^\s/:@]{1,64}+:([^\s/:@]{8,128})@", 1, 8),
}
KINDS = BASE_KINDS | ADDED_KINDS
# Characters of a span that follow its secret.
AFTER_SECRET = {"url": 1}
# Several names with dots between them, as programs write them.
NAME_PATH = r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)+$"


def credential_like(kind: Column, secret: Column) -> Column:
    """Whether a value may be a credential: of a known format, or with letters and digits and not a path of names."""
    return kind.isin("access", "github", "slack") | (
        secret.rlike("[0-9]") & secret.rlike("[A-Za-z]") & ~secret.rlike(NAME_PATH))


def surroundings(span: Column) -> Column:
    """Hashes of the text to the left and to the right of a span.

    Where the text ends early, the other side fills up, so that two texts
    ending with the same secret still differ.
    """
    left, right = span["left"], span["right"]
    return F.array(F.xxhash64(left, F.left(right, CONTEXT_CHARS - F.length(left))),
                   F.xxhash64(right, F.right(left, CONTEXT_CHARS - F.length(right))))


def candidates(text: Column) -> Column:
    """Array of (kind, start, end, secret, around) of everything in ``text`` that may be a credential."""
    whole = F.coalesce(text, F.lit(""))

    def of_kind(kind: str) -> Column:
        pattern, group, shortest = KINDS[kind]
        found = F.transform(find_spans(whole, pattern), lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            F.regexp_extract(s["value"], pattern, group).alias("secret"), surroundings(s).alias("around")))
        return F.filter(found, lambda s: F.length(s["secret"]) >= shortest)

    return in_order(F.concat(*map(of_kind, KINDS)), list(KINDS))


def ownership(found: DataFrame) -> DataFrame:
    """Per secret hash: ``n_owners``, ``n_repositories`` and ``live``.

    ``found`` has one row per candidate with ``key``, ``owner``,
    ``repository`` and ``around``.  A copied passage may begin or end with the
    secret, so both sides are counted and the lower count holds.  Repeats are
    removed within each task first, so a secret that a third of all documents
    contain does not gather in one.
    """
    places = found.select("key", "owner", "repository", F.posexplode("around").alias("side", "context")) \
        .groupBy("key", "side", "context").agg(F.min(F.struct("owner", "repository")).alias("first"))
    sides = places.groupBy("key", "side").agg(
        F.count_distinct("first.owner").alias("n_owners"), F.count_distinct("first.repository").alias("n_repositories"))
    return sides.groupBy("key").agg(F.min("n_owners").alias("n_owners"), F.min("n_repositories").alias("n_repositories")) \
        .withColumn("live", (F.col("n_owners") <= MAX_OWNERS) & (F.col("n_repositories") <= MAX_REPOSITORIES))


def judged(docs: DataFrame, keep: list[Column], owner: Column, repository: Column, text: Column) -> DataFrame:
    """Every row of ``docs`` as ``keep`` columns with ``spans``: (kind, start, end, secret, around, verdict).

    The verdict is ``live``, ``copied`` or, for what is no credential, ``word``.

    A null text has no spans.  A null owner counts as one more owner.
    """
    rows = materialize(docs.select(
        *keep, F.monotonically_increasing_id().alias("_row"), F.coalesce(owner.cast("string"), F.lit("")).alias("_owner"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("_repository"), candidates(text).alias("_found")))
    each = rows.select("_row", F.col("_owner").alias("owner"), F.col("_repository").alias("repository"),
                       F.explode("_found").alias("span")) \
        .withColumns({"key": F.sha2("span.secret", 256), "around": F.col("span.around")})
    verdict = F.when(~credential_like(F.col("span.kind"), F.col("span.secret")), "word") \
        .when(F.col("live"), "live").otherwise("copied")
    spans = each.join(ownership(each), "key").groupBy("_row").agg(
        F.collect_list(F.struct("span.*", verdict.alias("verdict"))).alias("spans"))
    found = rows.join(spans, "_row", "left").drop("_row", "_owner", "_repository", "_found")
    none = F.array().cast(spans.schema["spans"].dataType)
    return found.withColumn("spans", in_order(F.coalesce("spans", none), list(KINDS)))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: base matches per kind with a digest, all spans as text, live and copied secrets.

    ``verdicts`` says ``live``, ``copied`` or ``word`` for each of ``spans``, in the same order.
    Documents are taken as repositories and their sources as owners.
    """
    found = judged(docs, [F.col("doc_id")], F.col("source"), F.col("doc_id"), F.col("text"))
    base = F.filter("spans", lambda s: s["kind"].isin(list(BASE_KINDS)))
    kinds = F.transform("spans", lambda s: s["kind"])
    return found.select(
        "doc_id", *[(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"),
        F.array_join(F.transform("spans", lambda s: s["verdict"]), ",").alias("verdicts"),
        *[F.size(F.filter("spans", lambda s: s["verdict"] == verdict)).cast("long").alias(f"n_{verdict}")
          for verdict in ("live", "copied")])


@F.arrow_udf(StringType())
def with_placeholders(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Texts with a placeholder for each stretch of characters (start, end); stretches may overlap."""
    changed = []
    for text, stretches in zip(texts.to_pylist(), places.to_pylist()):
        if text is None or stretches is None:
            changed.append(None)
            continue
        parts, done = [], 0
        for start, end in sorted((place["start"], place["end"]) for place in stretches):
            if start >= done:
                parts += [text[done:start], PLACEHOLDER]
            done = max(done, end)
        changed.append("".join([*parts, text[done:]]))
    return pa.array(changed, pa.string())


def without_live_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, source and more) with live secrets replaced where they were found; all rows stay.

    ``n_chars`` follows the new text if there is such a column.  Only texts
    with a live secret go through Python.
    """
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    after = F.create_map(*[F.lit(x) for pair in AFTER_SECRET.items() for x in pair])

    def place(span: Column) -> Column:
        end = span["end"] - F.coalesce(F.try_element_at(after, span["kind"]), F.lit(0))
        return F.struct((end - F.length(span["secret"])).alias("start"), end.alias("end"))

    live = judged(docs, [key.alias("_key")], F.col("source"), F.col("doc_id"), F.col("text")) \
        .select("_key", F.transform(F.filter("spans", lambda s: s["verdict"] == "live"), place).alias("_places")) \
        .where(F.size("_places") > 0).dropDuplicates(["_key"])
    packed = docs.select(F.struct("*").alias("_doc"), key.alias("_key")).join(live, "_key", "left")
    text = F.when(F.col("_places").isNotNull(), F.col("_doc.text"))
    cleaned = packed.withColumn("_text", F.coalesce(with_placeholders(text, F.col("_places")), F.col("_doc.text")))
    changed = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return cleaned.select(*[F.coalesce(changed[c], F.col("_doc")[c]).alias(c) if c in changed else
                            F.col("_doc")[c].alias(c) for c in docs.columns])
