"""Landed CSV snapshots: one row per upload with the whole file as text.

Each snapshot is parsed on its own row with Spark's regular-expression
functions, so files are parsed in parallel across tasks and no file passes
through the driver. Parsing follows the usual CSV rules: the first record is
the header; fields are comma-separated; a field that begins with a double quote
may hold commas, line breaks and doubled quotes, and other quotes are plain text;
LF or CRLF ends a record, a CR alone is text; blank lines (empty or only spaces
and tabs) are skipped and take no position.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrospark.functions import null_if_token, strip_ws
from macrospark.schema import HEADER_MAP, KNOWN_COLUMNS, REQUIRED_COLUMNS

# The quantifiers are possessive: they never go back, so fields of any length fit
# the stack. A quoted section stands at a field's start; one left open runs to the end.
QUOTED = r'"((?:[^"]++|"")*+)"?+'
FIELD = rf'(?:{QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf'{FIELD}(?:,{FIELD})*+'
# A field followed by its comma (a comma is appended to each record first).
FIELD_PATTERN = rf'({FIELD}),'
BLANK_RECORD = r"^[ \t]*\z"


def split_records(text: Column) -> Column:
    """All non-blank records of a CSV text, header first."""
    recs = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)
    return F.filter(recs, lambda r: ~r.rlike(BLANK_RECORD))


def unquote(field: Column) -> Column:
    """The text of a field: without the quotes around its quoted section, if it
    begins with one, and with that section's doubled quotes made single."""
    inside = F.replace(F.regexp_extract(field, f"^{QUOTED}", 1), F.lit('""'), F.lit('"'))
    behind = F.regexp_replace(field, f"^{QUOTED}", "")
    return F.when(field.startswith('"'), F.concat(inside, behind)).otherwise(field)


def split_fields(record: Column) -> Column:
    """The unquoted fields of one record."""
    raw = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, unquote)


def header_key(h: Column) -> Column:
    """Header key: stripped of outer white space, lower-cased, spaces deleted."""
    return F.replace(F.lower(strip_ws(h)), F.lit(" "), F.lit(""))


def _header_lookup() -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in HEADER_MAP.items()))


def mapped_name(h: Column) -> Column:
    """The known column a header maps to, or the header unchanged."""
    return F.coalesce(F.try_element_at(_header_lookup(), header_key(h)), h)


def parse_uploads(uploads: DataFrame, distinct: bool = False,
                  keys=("upload_id", "file_name", "landed_at")) -> DataFrame:
    """One row per distinct upload: its header fields as written, their mapped
    names, and its data records (raw record text, in file order).

    Copies of a notification (same upload_id) are dropped first, unless the
    caller passes ``distinct=True`` for input already free of copies. ``keys`` are
    the columns that tell what a text is and come along.
    """
    u = uploads if distinct else uploads.dropDuplicates(["upload_id"])
    recs = split_records(F.col("content"))
    with_recs = u.select(*keys, recs.alias("_recs"))
    headers = F.when(F.size("_recs") > 0, split_fields(F.element_at("_recs", 1))) \
        .otherwise(F.array().cast("array<string>"))
    data = F.filter("_recs", lambda r, i: i > 0)
    parsed = with_recs.select(*keys, headers.alias("headers"), data.alias("records"))
    return parsed.withColumn("mapped", F.transform("headers", mapped_name))


def normalize_headers(parsed: DataFrame) -> DataFrame:
    """One row per header field: position, header as written, mapped name and
    whether another header of the same file maps to the same name."""
    fields = parsed.select("upload_id", "mapped",
                           F.posexplode("headers").alias("position", "header"))
    out = fields.select(
        "upload_id", F.col("position").cast("long").alias("position"), "header",
        mapped_name(F.col("header")).alias("mapped_name"), "mapped")
    clash = F.size(F.filter("mapped", lambda m: m == F.col("mapped_name"))) > 1
    return out.select("upload_id", "position", "header", "mapped_name", clash.alias("clash"))


def missing_columns(mapped: Column) -> Column:
    """Required columns no header maps to, in the order they are reported."""
    req = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return F.filter(req, lambda c: ~F.array_contains(mapped, c))


def require_columns(parsed: DataFrame) -> DataFrame:
    """Per upload: whether diet, cuisine and all macro columns are present."""
    missing = missing_columns(F.col("mapped"))
    return parsed.select("upload_id", (F.size(missing) == 0).alias("passed"),
                         missing.alias("missing"), F.col("mapped").alias("found"))


def scan_records(parsed: DataFrame, keep=("upload_id", "file_name", "landed_at")) -> DataFrame:
    """Every data record of every upload under the eight known column names,
    with its 0-based position in its file. Cells are raw text (not trimmed);
    empty or missing-token cells and absent columns are null.

    Also carries ``has_<column>`` flags telling whether the file had the column.
    """
    positions = {c: F.array_position("mapped", c).cast("int") for c in KNOWN_COLUMNS}
    base = parsed.select(*keep,
                         *[positions[c].alias(f"_pos_{c}") for c in KNOWN_COLUMNS],
                         F.posexplode("records").alias("row_idx", "_rec"))
    fields = base.withColumn("_f", split_fields(F.col("_rec")))
    cells = {}
    for c in KNOWN_COLUMNS:
        pos = F.col(f"_pos_{c}")
        cells[c] = null_if_token(F.when(pos > 0, F.try_element_at("_f", pos)))
    return fields.select(
        *keep, F.col("row_idx").cast("long").alias("row_idx"),
        *[cells[c].alias(c) for c in KNOWN_COLUMNS],
        *[(F.col(f"_pos_{c}") > 0).alias(f"has_{c}") for c in KNOWN_COLUMNS],
    )
