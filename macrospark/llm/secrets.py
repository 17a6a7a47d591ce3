"""Secrets in texts, weighed by who else holds them.

Patterns find candidate credentials. Every candidate's value is then counted
over the whole corpus: a value that many owners hold is a copied example, while
one that stays with its owner looks live. All of it runs as built-in Spark
expressions and joins.

Offsets count characters, the end is exclusive. Matches of one kind never
overlap; a match that is too short is dropped and the search goes on behind it.
Null and empty texts have no spans. A null repository or owner counts as one of
its own. Repeated rows are separate documents.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrospark.llm.shared import unused, written


class Kind(NamedTuple):
    """``value`` is the group of ``pattern`` that holds the secret (0: all of it);
    values under ``least`` characters are dropped."""

    name: str
    pattern: str
    value: int = 0
    least: int = 1


# Where a run of characters is the whole match, its least length is part of the
# pattern: the outcome is the same and short runs never become matches.
KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Kind("access", r"AKIA[A-Z0-9]{14,}"),
    Kind("hex", r"[0-9a-f]{16,}"),
    Kind("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    # The span is the header, which all keys share, so the value takes in the key behind it.
    Kind("pem", r"(?=(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*(?:-[^-]+){0,8}))"
                r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 1),
)


def spans_of(text: Column, kind: Kind, order: int) -> Column:
    """Array of the kind's spans in ``text``: start, kind's place in the list,
    end, name and value. The texts between the matches give their places."""
    whole = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
    value = F.regexp_extract_all(text, F.lit(kind.pattern), kind.value)
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), whole.alias("match"),
                         value.alias("value"))
    zero = F.lit(0).cast("int")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")

    def add(so_far: Column, part: Column) -> Column:
        start = so_far["upto"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(kind.name).alias("kind"), part["value"].alias("value"))
        return F.struct(F.coalesce(end, start).alias("upto"),
                        F.when(F.length(part["value"]) >= kind.least,
                               F.array_append(so_far["spans"], span))
                        .otherwise(so_far["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(zero.alias("upto"), none.alias("spans")), add)["spans"]
    return F.when(text.rlike(kind.pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, the spans of every kind by start, then kind."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    spans = F.concat(*[spans_of(whole, kind, i) for i, kind in enumerate(kinds)])
    return docs.withColumn("secrets", F.array_sort(spans))


def value_owners(found: DataFrame, repository: str, owner: str) -> DataFrame:
    """For the hash of each value: in how many repositories and with how many
    owners it appears. Distinct pairs are counted in stages, so a value that is
    in every document never gathers in one task."""
    values = found.select(F.struct(repository).alias("repository"), F.struct(owner).alias("owner"),
                          F.explode("secrets.value").alias("value"))
    held = values.select(F.sha2("value", 256).alias("value"), "owner", "repository").distinct()
    per_owner = held.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
    return per_owner.groupBy("value").agg(F.sum("n").alias("n_repositories"),
                                          F.count(F.lit(1)).alias("n_owners"))


def scan_secrets(docs: DataFrame, repository: str, owner: str, example_owners: int = 3,
                 kinds: tuple[Kind, ...] = KINDS, text: str = "text") -> DataFrame:
    """The secrets of every document, without its text, with ``n_live`` and
    ``n_examples``: spans whose value fewer, or at least, ``example_owners``
    owners hold in the whole corpus."""
    found = find_secrets(docs, kinds, text).drop(text)
    row = unused(found, "row")
    found = written(found.withColumn(row, F.monotonically_increasing_id()), "secrets")
    owners = value_owners(found, repository, owner)
    spans = found.select(row, F.explode("secrets.value").alias("value"))
    spans = spans.select(row, F.sha2("value", 256).alias("value"))
    example = (F.col("n_owners") >= example_owners).cast("long")
    counts = (spans.join(owners, "value").groupBy(row)
              .agg(F.sum(1 - example).alias("n_live"), F.sum(example).alias("n_examples")))
    return found.join(counts, row, "left").drop(row).fillna(0, ["n_live", "n_examples"])


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
