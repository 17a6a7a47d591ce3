"""Per-snapshot views of landed CSV uploads: each upload cleaned, imputed and
turned into documents on its own, all uploads in one distributed pass.

The upload id is an outer key of every aggregate (``scope``), so one groupBy
computes every file's statistics; nothing loops over files on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrospark.functions import clean_label, parse_number
from macrospark.operators.clean import MISSING_LABEL, impute_macros
from macrospark.operators.documents import diet_documents, recipe_documents
from macrospark.schema import MACROS
from macrospark.sources.uploads import missing_columns, parse_uploads, scan_records

SCOPE = ("upload_id",)


def utc_iso_seconds(ts: Column) -> Column:
    """An instant as 'yyyy-MM-ddTHH:mm:ss+00:00' in UTC. Seconds are counted from
    the epoch, so neither the session's time zone nor its clock changes matter."""
    wall = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=F.unix_seconds(ts))
    return F.concat(F.replace(wall.cast("string"), F.lit(" "), F.lit("T")), F.lit("+00:00"))


def valid_records(parsed: DataFrame) -> DataFrame:
    """Cleaned records of uploads that pass header validation, labels filled
    with 'nan' and macros parsed (not yet imputed)."""
    # Validity is a property of each parsed upload row: a filter, not a join.
    recs = scan_records(parsed.where(F.size(missing_columns(F.col("mapped"))) == 0))
    return recs.withColumns({
        "diet_type": F.coalesce(clean_label("diet_type"), F.lit(MISSING_LABEL)),
        "cuisine_type": F.coalesce(clean_label("cuisine_type"), F.lit(MISSING_LABEL)),
        **{c: parse_number(c) for c in MACROS},
    })


def diet_documents_per_upload(uploads: DataFrame, generated_at=None, source=None) -> DataFrame:
    """Diet documents each valid upload would produce on its own."""
    cleaned = valid_records(parse_uploads(uploads))
    gen = generated_at if generated_at is not None else F.lit(None).cast("string")
    src = source if source is not None else F.lit(None).cast("string")
    return diet_documents(cleaned, gen, src, scope=SCOPE)


def recipe_documents_per_upload(uploads: DataFrame, generated_at=None, source=None) -> DataFrame:
    """Recipe documents each valid upload would produce on its own; ids use
    each record's position in its file."""
    cleaned = valid_records(parse_uploads(uploads))
    imputed = impute_macros(cleaned, scope=SCOPE)
    gen = generated_at if generated_at is not None else F.lit(None).cast("string")
    src = source if source is not None else F.lit(None).cast("string")
    return recipe_documents(imputed, gen, src, has_name=F.col("has_recipe_name"),
                            has_cuisine=F.col("has_cuisine_type"), scope=SCOPE)
