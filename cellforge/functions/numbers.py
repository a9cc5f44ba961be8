"""Numeric parsing of text and exact decimal rounding of doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite number in plain decimal notation: optional sign, digits, optional
# fraction. Empty text, "-", "NaN" and "Infinity" do not match.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


# From here on every double is a whole number, so there is nothing to round.
LARGE = 2.0 ** 53


def is_decimal_text(col: str | Column) -> Column:
    """True when the trimmed text is a finite decimal number."""
    return F.trim(F.col(col) if isinstance(col, str) else col).rlike(DECIMAL_TEXT)


def decimal_text_to_double(col: str | Column) -> Column:
    """Trimmed decimal text as a double; null for null or non-numeric text."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(DECIMAL_TEXT), c.cast("double"))


def round_half_up_exact(col: str | Column, digits: int) -> Column:
    """Round a double half away from zero, judged on its exact binary value.

    Spark's ``round`` and ``format_string`` round the shortest decimal text of
    a double, so 1.00005 (stored as 1.0000499999...) becomes 1.0001. Here a
    tie in the text is resolved from the double's bits: with x = m * 2^e and
    tie = T / 10^(digits+1), x lies below the tie when m * 10^(digits+1) <
    T * 2^-e, compared in exact decimal arithmetic. Returns decimal(38, digits);
    NaN and infinities give null.
    """
    x = F.col(col) if isinstance(col, str) else col
    scale = 10 ** (digits + 1)
    ax = F.abs(x)
    # Whole part and fraction are exact doubles; apart, their texts have digits to spare.
    small = F.when(ax < LARGE, ax)
    whole = F.floor(small)
    dx = (whole.cast("decimal(20,0)") + (small - whole).cast("decimal(18,18)")).cast("decimal(38,18)")
    shifted = dx * F.lit(scale)
    # The remainder keeps all decimals; the product would round some away.
    unit, half = (F.lit(text).cast("decimal(38,18)") for text in (f"1e-{digits}", f"5e-{digits + 1}"))
    is_tie = dx % unit == half
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), ax).cast("long")
    mant = F.bitwise_not(F.shiftleft(F.lit(-1).cast("long"), 52)).bitwiseAND(bits).bitwiseOR(
        F.shiftleft(F.lit(1).cast("long"), 52))
    neg_exp = F.lit(1075) - F.shiftright(bits, 52).bitwiseAND(F.lit(2047))
    low = F.least(neg_exp, F.lit(62))
    high = F.greatest(neg_exp - F.lit(62), F.lit(0))
    # Powers of two up to 2^62 are exact as doubles and as longs.
    pow_low = F.pow(F.lit(2.0), low.cast("double")).cast("long").cast("decimal(38,0)")
    pow_high = F.pow(F.lit(2.0), high.cast("double")).cast("long").cast("decimal(38,0)")
    lhs = mant.cast("decimal(38,0)") * F.lit(scale).cast("decimal(38,0)")
    rhs = F.floor(shifted).cast("decimal(38,0)") * pow_low * pow_high
    below = is_tie & (neg_exp > 0) & (lhs < rhs)
    step = F.lit(10 ** -digits).cast(f"decimal(38,{digits})")
    up = F.round(dx, digits).cast(f"decimal(38,{digits})")
    mag = F.when(below, up - step).otherwise(up)
    out = F.when(x < 0, -mag).otherwise(mag)
    large = F.coalesce(x.try_cast("long").try_cast(f"decimal(38,{digits})"), x.try_cast(f"decimal(38,{digits})"))
    out = F.when(ax < LARGE, out).otherwise(large)
    return F.when(~(F.isnan(x) | (ax == F.lit(float("inf")))), out)


def fixed_text(col: str | Column, digits: int) -> Column:
    """Text with exactly ``digits`` decimals, rounded half up on the exact value.

    Null, NaN and infinities print as ``NaN``. Values too large for a decimal
    print as their shortest text.
    """
    x = F.col(col) if isinstance(col, str) else col
    finite = F.abs(x) < float("inf")
    return F.coalesce(round_half_up_exact(x, digits).cast("string"), F.when(finite, double_text(x)), F.lit("NaN"))


def double_text(col: str | Column) -> Column:
    """The shortest text of a double, as the JVM prints it (16.0, 1.0E7)."""
    x = F.col(col) if isinstance(col, str) else col
    return x.cast("double").cast("string")
