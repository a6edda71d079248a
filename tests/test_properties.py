"""Property tests: the column expressions against plain-Python versions of the same rules."""

import re
import unicodedata

from hypothesis import example, given, settings
from hypothesis import strategies as st

from panelkit.functions import name_key, parse_decimal

NUMERAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def python_parse(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if NUMERAL.fullmatch(t) else None


def python_key(text):
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.strip(" ").lower())
    return "".join(ch for ch in decomposed if not 0x300 <= ord(ch) <= 0x36F).strip(" ")


cells = st.one_of(st.none(), st.text(alphabet="0123456789.-+, eE\t", max_size=8))
names = st.one_of(
    st.none(),
    st.text(alphabet="abcXYZ éÉüÜñÑøØłŁßđĐçÇ ́̈", max_size=12),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(cells, min_size=1, max_size=40))
def test_parse_decimal_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_decimal("s")).collect()]
    assert got == [python_parse(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(names, min_size=1, max_size=40))
@example(["X \u0301", "\u0301 X"])
def test_name_key_matches_rule_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string").select(name_key("s").alias("k"))
    keys = [r.k for r in df.collect()]
    assert keys == [python_key(v) for v in values]
    assert [r[0] for r in df.select(name_key("k")).collect()] == keys
