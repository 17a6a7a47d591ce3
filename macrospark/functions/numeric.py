"""Numeric expressions: strict decimal parsing, half-to-even rounding, ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from macrospark.functions.text import null_if_token, strip_ws

# A decimal number: optional sign, digits with at most one point (digits on at
# least one side), optional exponent. Infinity is accepted in any case.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The characters a decimal number may contain, and the spellings of infinity.
DECIMAL_CHARS = "0123456789eE.+-"
INFINITY_WORDS = ["inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """Parse raw text into a double; anything unparseable becomes null.

    Spark's own cast accepts forms such as ``12d`` or ``0x1p3`` and NaN, so the
    stripped text is checked against a strict pattern first. The result is never
    NaN.
    """
    text = strip_ws(null_if_token(c))
    # Java's parser, behind Spark's cast, accepts exactly DECIMAL_PATTERN among
    # texts made only of DECIMAL_CHARS; a character test is far cheaper than a
    # regular expression and rules out forms such as 12d, 0x1p3 and NaN.
    plain = F.translate(text, DECIMAL_CHARS, "") == F.lit("")
    infinite = F.lower(text).isin(INFINITY_WORDS)
    return F.when(plain | infinite, text.try_cast("double"))


def round_half_even(c, decimals: int) -> Column:
    """R(x, d) = rint(x * 10^d) / 10^d: half to even on the scaled double.

    Neither ``round`` nor ``bround`` is equivalent: both round the exact decimal
    expansion of the double instead of the scaled double.
    """
    scale = float(10 ** decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def safe_ratio(numerator, denominator, eps: float = 1e-9) -> Column:
    """numerator / (denominator + eps); a zero denominator gives a large finite value."""
    return F.try_divide(_col(numerator), _col(denominator) + F.lit(eps))


def exact_mean(c) -> Column:
    """Mean of the present values of ``c``, independent of summation order where
    decimals allow it.

    Double sums differ in the last bits between partitionings, which flips a
    mean that lies exactly on a rounding tie. So the values are summed exactly
    as DECIMAL(38,18) and divided once. A group with a value that this type
    cannot hold unchanged, or whose sum exceeds it, takes the mean of doubles.
    """
    x = _col(c)
    decimal = x.try_cast("decimal(38,18)")
    changed = F.count_if(x.isNotNull() & ~decimal.cast("double").eqNullSafe(x))
    return F.coalesce(F.when(changed == 0, F.try_sum(decimal).cast("double") / F.count(x)), F.avg(x))
