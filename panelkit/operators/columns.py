"""Column-level table operators: names, casts, trimming and overlap resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.numbers import parse_decimal
from panelkit.functions.text import quote


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip surrounding whitespace from every column name; two names that collide are an error."""
    stripped = [c.strip() for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, stripped):
        if new in seen:
            raise ValueError(f"column names {seen[new]!r} and {original!r} both become {new!r}")
        seen[new] = original
    return df.toDF(*stripped)


def cast_columns(df: DataFrame, columns: list[str], to: str = "double") -> DataFrame:
    """Parse text ``columns`` as decimal numerals (null when not a number) and cast them to ``to``.

    ``to="float"`` holds the values as 32-bit floats, as some exports are read.
    """
    wanted = set(columns)
    return df.select(
        *[
            parse_decimal(c).cast(to).alias(c) if c in wanted else F.col(quote(c))
            for c in df.columns
        ]
    )


def cast_all_except(df: DataFrame, keep: list[str], to: str = "double") -> DataFrame:
    """Cast every column except the identifiers in ``keep``."""
    keep_set = set(keep)
    return cast_columns(df, [c for c in df.columns if c not in keep_set], to)


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Trim surrounding U+0020 spaces from every string column (tabs and no-break spaces stay)."""
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[F.trim(F.col(quote(c))).alias(c) if c in strings else F.col(quote(c)) for c in df.columns])


def drop_overlap(left: DataFrame, right: DataFrame, keys: list[str], also_drop: list[str] = ()) -> DataFrame:
    """``right`` without the non-key columns ``left`` already has (compared case-insensitively).

    Dropping them before a join lets the left table's values win and keeps
    the joined schema free of duplicate names; ``also_drop`` removes synonyms.
    """
    key_set = {k.lower() for k in keys}
    taken = {c.lower() for c in left.columns} - key_set
    extra = {c.lower() for c in also_drop}
    return right.select(
        *[F.col(quote(c)) for c in right.columns if c.lower() in key_set or (c.lower() not in taken and c.lower() not in extra)]
    )
