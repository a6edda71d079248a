"""Text expressions: the linking name key and accent folding.

Accent folding means canonical decomposition (Unicode NFD) followed by the
removal of every code point in U+0300-U+036F, without recomposition. Spark
SQL has no normalisation function, so the decomposition calls ICU's
``Normalizer.decompose`` (ICU ships with Spark for collations) through the
built-in ``reflect`` expression. That keeps the work inside the JVM for every
script, including Hangul and Indic text that one-to-one ``translate`` tables
cannot decompose. Letters without a canonical decomposition (ø, đ, ł, ß) and
no-break spaces are left as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression for the Combining Diacritical Marks block.
COMBINING_MARKS = "[\\x{0300}-\\x{036F}]"
# The same class inside a SQL string literal, where backslashes are escaped.
COMBINING_MARKS_SQL = COMBINING_MARKS.replace("\\", "\\\\")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote(name: str) -> str:
    """Back-quote a column name so that ``%``, ``/``, spaces and dots are literal."""
    return "`" + name.replace("`", "``") + "`"


def canonical_decomposition(c: Column | str) -> Column:
    """Unicode NFD of a string column; null stays null."""
    if isinstance(c, str):
        q = quote(c)
        return F.expr(f"CASE WHEN {q} IS NOT NULL THEN reflect('com.ibm.icu.text.Normalizer', 'decompose', {q}, false) END")
    c = _col(c)
    nfd = F.call_function(
        "reflect",
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("decompose"),
        c,
        F.lit(False),
    )
    return F.when(c.isNotNull(), nfd)


def fold_accents(c: Column | str) -> Column:
    """NFD, then delete U+0300-U+036F. ``é`` gives ``e``; ``ø`` stays."""
    return F.regexp_replace(canonical_decomposition(c), F.lit(COMBINING_MARKS), F.lit(""))


def name_key(c: Column | str) -> Column:
    """The linking key of a player name.

    Strip outer U+0020 spaces (tabs and no-break spaces stay), lower-case,
    then fold accents, and strip again what a lone accent kept from the end. A null
    name gives a null key, and the key of a key is the key itself.
    """
    if isinstance(c, str):
        q = quote(c)
        return F.expr(
            f"trim(regexp_replace(CASE WHEN {q} IS NOT NULL THEN reflect('com.ibm.icu.text.Normalizer', "
            f"'decompose', lower(trim({q})), false) END, '{COMBINING_MARKS_SQL}', ''))"
        )
    return F.trim(fold_accents(F.lower(F.trim(_col(c)))))


def contains_any(c: Column | str, tokens: list[str], case_sensitive: bool = False) -> Column:
    """1 when the text contains any token, else 0 (null text gives 0)."""
    if isinstance(c, str) and all("'" not in t and "\\" not in t for t in tokens):
        text = f"upper({quote(c)})" if not case_sensitive else quote(c)
        wanted = [t.upper() for t in tokens] if not case_sensitive else tokens
        tests = " OR ".join(f"contains({text}, '{t}')" for t in wanted)
        return F.expr(f"CASE WHEN coalesce({tests}, false) THEN 1 ELSE 0 END")
    c = _col(c)
    if not case_sensitive:
        c = F.upper(c)
        tokens = [t.upper() for t in tokens]
    hit = None
    for t in tokens:
        cond = c.contains(t)
        hit = cond if hit is None else (hit | cond)
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def period_key(name: Column | str, period: Column | str, base: int = 2000) -> Column:
    """``"<name> <period - base>"`` such as ``"ana vale 19"``; null when either part is null."""
    n = _col(name)
    p = _col(period)
    return F.concat(n, F.lit(" "), (p - F.lit(base)).cast("string"))
