"""Text expressions: missing-value tokens, Unicode white-space stripping, labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells exactly equal to one of these are missing, as a CSV reader with default
# settings treats them (the empty string included). Padded tokens are not missing.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Every character Python's str.strip() removes: ASCII white space, the
# information separators U+001C..U+001F, NEL, no-break space and the Unicode
# space separators, line and paragraph separators.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c) -> Column:
    """Null when the cell is null or exactly one of NULL_TOKENS."""
    c = _col(c)
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (inner spaces stay)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def unicode_lower(c) -> Column:
    """Lower-case with Unicode case rules."""
    return F.lower(_col(c))


def clean_label(c) -> Column:
    """A label as the analyses group it: missing tokens become null, then the
    text is stripped of outer white space and lower-cased."""
    return unicode_lower(strip_ws(null_if_token(c)))
