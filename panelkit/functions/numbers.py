"""Lenient number parsing and the derived measures built on it.

Export cells are text. A cell counts as a number when, after stripping
surrounding U+0020 spaces, it is a plain decimal numeral such as ``7``,
``-0.9`` or ``.512``. Everything else (empty text, ``-``, thousands
separators like ``1,234``, column titles) is not a number. The check is a
regular expression evaluated inside the JVM, and the cast is a ``try_cast``,
so the expressions behave the same with ANSI mode on or off.

Expressions on named columns are written as Spark SQL text, which builds
each one in a single call to the JVM; plans over dozens of measure columns
stay cheap to construct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.text import quote

# A decimal numeral: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_NUMERAL = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# A whole number as used for line numbers (``row_index``, ``rk``).
WHOLE_NUMBER = "^[0-9]+$"


def is_decimal_numeral(c: Column | str) -> Column:
    """True when the text parses as a number; null when the text is null."""
    if isinstance(c, str):
        return F.expr(f"trim({quote(c)}) RLIKE '{DECIMAL_NUMERAL}'")
    return F.trim(c).rlike(DECIMAL_NUMERAL)


def parse_decimal(c: Column | str) -> Column:
    """Text to double, or null when the text is not a decimal numeral."""
    if isinstance(c, str):
        q = quote(c)
        return F.expr(f"CASE WHEN trim({q}) RLIKE '{DECIMAL_NUMERAL}' THEN try_cast(trim({q}) AS DOUBLE) END")
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_NUMERAL), t.try_cast("double"))


def is_whole_number(c: Column | str) -> Column:
    """False for null and for text that is not a whole number (header lines)."""
    if isinstance(c, str):
        return F.expr(f"coalesce(trim({quote(c)}) RLIKE '{WHOLE_NUMBER}', false)")
    return F.coalesce(F.trim(c).rlike(WHOLE_NUMBER), F.lit(False))


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round a double to ``scale`` decimals with halves away from zero.

    Spark rounds the shortest decimal representation of the double, so 0.35
    gives 0.4 while a float 0.35 widened to double (0.3499999940395355) gives 0.3.
    """
    if isinstance(c, str):
        return F.expr(f"round(CAST({quote(c)} AS DOUBLE), {int(scale)})")
    return F.round(c.cast("double"), scale)


def guarded_ratio(num: Column | str, den: Column | str, scale: int = 4) -> Column:
    """``num / den`` rounded; 0.0 when the denominator is 0 or null.

    When the denominator is non-zero and the numerator is null the ratio is null.
    """
    if isinstance(num, str) and isinstance(den, str):
        n, d = quote(num), quote(den)
        return F.expr(f"round(CASE WHEN {d} != 0 THEN {n} / {d} ELSE 0.0D END, {int(scale)})")
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.round(F.when(d != 0, n / d).otherwise(F.lit(0.0)), scale)


def flag_greater(a: Column | str, b: Column | str) -> Column:
    """1 when ``a > b``; 0 for ties and when either side is null."""
    if isinstance(a, str) and isinstance(b, str):
        return F.expr(f"CASE WHEN {quote(a)} > {quote(b)} THEN 1 ELSE 0 END")
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.when(a > b, F.lit(1)).otherwise(F.lit(0))
