"""Cleaning operators and the three cleaning policies.

* ``impute``: missing macros take their diet's mean, then the column mean taken
  after that fill; a missing label becomes the text ``nan``.
* ``trim``: rows with a missing macro are dropped, then a three-sigma filter
  runs on protein, carbs and fat in turn, each over the previous survivors.
* ``skip``: nothing is filled or dropped; means ignore missing cells.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrospark.functions import clean_label, null_if_token, parse_number
from macrospark.functions.numeric import exact_mean
from macrospark.schema import MACROS
from macrospark.session import join_small

MISSING_LABEL = "nan"


def normalize_labels(df: DataFrame, cols=("diet_type", "cuisine_type")) -> DataFrame:
    """Strip outer Unicode white space and lower-case labels; tokens become null."""
    return df.withColumns({c: clean_label(c) for c in cols if c in df.columns})


def coerce_numeric(df: DataFrame, cols=MACROS) -> DataFrame:
    """Parse macro text into doubles; unparseable text becomes null."""
    return df.withColumns({c: parse_number(c) for c in cols if c in df.columns})


def clean_rows(df: DataFrame, text_cols=("recipe_name", "extraction_day", "extraction_time"),
               parse_once: bool = False) -> DataFrame:
    """The shared first step of every policy: labels cleaned, macros parsed,
    other text cells kept raw with missing tokens nulled.

    With ``parse_once`` the cleaned values are produced by a generator (one
    struct per row), which the optimizer does not push filters beneath: every
    cell is parsed once instead of once per predicate that refers to it (the
    trim passes refer to each macro several times). The generator also keeps
    later projections from pruning the cleaning, so it is used only where rows
    are filtered on cleaned values; select the needed raw columns first.
    """
    exprs = {c: null_if_token(c) for c in text_cols if c in df.columns}
    exprs.update({c: clean_label(c) for c in ("diet_type", "cuisine_type") if c in df.columns})
    exprs.update({c: parse_number(c) for c in MACROS if c in df.columns})
    if not parse_once:
        return df.withColumns(exprs)
    cols = [F.col(f"`{c}`") for c in df.columns if c not in exprs]
    row = F.struct(*[exprs[c].alias(c) for c in df.columns if c in exprs])
    out = df.select(*cols, F.inline(F.array(row)))
    return out.select(*df.columns)


def fill_missing_label(df: DataFrame, cols=("diet_type",)) -> DataFrame:
    """Under impute a missing label is the text ``nan`` and forms its own group."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(MISSING_LABEL)) for c in cols})


def group_macro_stats(df: DataFrame, key: str = "diet_type", cols=MACROS,
                      scope=()) -> DataFrame:
    """Per group: line count, and per macro the mean and count of present values.

    ``scope`` adds outer keys (for example one snapshot) so several independent
    inputs are cleaned in one pass.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [exact_mean(c).alias(f"_mean_{c}") for c in cols]
    aggs += [F.count(c).alias(f"_k_{c}") for c in cols]
    return df.groupBy(*scope, key).agg(*aggs)


def impute_fill_values(stats: DataFrame, key: str = "diet_type", cols=MACROS,
                       scope=()) -> DataFrame:
    """Per group, the value a missing macro takes under the full impute policy.

    The diet mean when the diet has values; otherwise the column mean taken
    after the diet fill, which equals sum(n_g * mean_g) / sum(n_g) over the
    groups that have a mean (n_g counts every line of the group).

    The column mean is a window over the aggregated groups (one row per group,
    partitioned by ``scope``), so the statistics are computed once and no
    window ever spans the data itself.
    """
    w = Window.partitionBy(*scope) if scope else Window.partitionBy()
    glob = {}
    for c in cols:
        m = F.col(f"_mean_{c}")
        glob[f"_global_{c}"] = F.try_divide(F.sum(F.col("_n") * m).over(w),
                                            F.sum(F.when(m.isNotNull(), F.col("_n"))).over(w))
    joined = stats.withColumns(glob)
    return joined.select(
        *scope, key, "_n",
        *[F.col(f"_mean_{c}") for c in cols],
        *[F.col(f"_k_{c}") for c in cols],
        *[F.coalesce(F.col(f"_mean_{c}"), F.col(f"_global_{c}")).alias(f"_fill_{c}") for c in cols],
    )


def impute_group_mean(df: DataFrame, key: str = "diet_type", cols=MACROS) -> DataFrame:
    """Fill each missing macro with its group's mean, leaving gaps where the
    group has no value. Expects cleaned rows with the key already filled."""
    stats = group_macro_stats(df, key, cols)
    out = join_small(df, stats.select(key, *[f"_mean_{c}" for c in cols]), on=key)
    return out.withColumns(
        {c: F.coalesce(F.col(c), F.col(f"_mean_{c}")) for c in cols}
    ).drop(*[f"_mean_{c}" for c in cols])


def impute_macros(df: DataFrame, key: str = "diet_type", cols=MACROS, scope=()) -> DataFrame:
    """The full impute fill: group mean, then the post-fill column mean."""
    fills = impute_fill_values(group_macro_stats(df, key, cols, scope), key, cols, scope)
    out = join_small(df, fills.select(*scope, key, *[f"_fill_{c}" for c in cols]),
                     on=[*scope, key])
    return out.withColumns(
        {c: F.coalesce(F.col(c), F.col(f"_fill_{c}")) for c in cols}
    ).drop(*[f"_fill_{c}" for c in cols])


def impute_policy(raw: DataFrame, cuisine_missing_as_label: bool = True) -> DataFrame:
    """Clean raw extract rows under the impute policy: every line kept, labels
    filled with ``nan``, macros imputed."""
    cleaned = fill_missing_label(clean_rows(raw), ["diet_type"])
    if cuisine_missing_as_label and "cuisine_type" in cleaned.columns:
        cleaned = fill_missing_label(cleaned, ["cuisine_type"])
    return impute_macros(cleaned)


def all_present(cols=MACROS):
    """True when every one of ``cols`` is non-null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def drop_missing(df: DataFrame, cols=MACROS) -> DataFrame:
    """Keep rows whose macros are all present."""
    return df.where(all_present(cols))


def sigma_bounds(df: DataFrame, col: str, k: float = 3.0):
    """Inclusive bounds mean -/+ k sample standard deviations of ``col``.

    One aggregate job returns a single row; the bounds then enter the next
    filter as literals, so the final plan is a plain scan and filter rather
    than a tree that references its input once per pass. Both bounds are null
    when fewer than two rows remain.
    """
    m, s = F.avg(col), F.stddev_samp(col)
    row = df.agg((m - F.lit(k) * s).alias("lo"), (m + F.lit(k) * s).alias("hi")).first()
    return row["lo"], row["hi"]


def trim_bounds(df: DataFrame, cols=MACROS, k: float = 3.0):
    """The (column, lower, upper) bounds of each sequential three-sigma pass.

    Each pass uses the mean and sample deviation of its own input, so the
    passes cannot be fused. The three statistics jobs read a cached copy of
    these columns alone, so they are parsed once for all of them; the cache is
    released.
    """
    cached = df.select(*cols).persist()
    try:
        bounds, current = [], cached
        for c in cols:
            lo, hi = sigma_bounds(current, c, k)
            bounds.append((c, lo, hi))
            current = current.where(_within(c, lo, hi))
    finally:
        cached.unpersist()
    return bounds


def trim_passes(df: DataFrame, cols=MACROS, k: float = 3.0, bounds=None):
    """The sequential three-sigma filter; returns the survivors after each pass.

    Bounds are inclusive; with fewer than two rows the deviation is null and
    nothing survives. The returned plans filter the input with literal bounds.
    """
    bounds = trim_bounds(df, cols, k) if bounds is None else bounds
    out, current = [], df
    for c, lo, hi in bounds:
        current = current.where(_within(c, lo, hi))
        out.append(current)
    return out


def _within(c: str, lo, hi):
    return F.col(c).between(F.lit(lo).cast("double"), F.lit(hi).cast("double"))


def trim_outliers(df: DataFrame, cols=MACROS, k: float = 3.0) -> DataFrame:
    """Survivors of the sequential three-sigma filter."""
    return trim_passes(df, cols, k)[-1]


def trim_policy(raw: DataFrame) -> DataFrame:
    """Clean raw rows under the trim policy: drop incomplete rows, trim outliers."""
    return trim_outliers(drop_missing(clean_rows(raw, parse_once=True)))


def skip_policy(raw: DataFrame) -> DataFrame:
    """Clean raw rows under the skip policy: nothing filled or dropped."""
    return clean_rows(raw)
