import unicodedata

from pyspark.sql import functions as F

from panelkit.functions import (
    contains_any,
    flag_greater,
    fold_accents,
    guarded_ratio,
    is_whole_number,
    name_key,
    parse_decimal,
    round_half_up,
)


def col_values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_decimal(spark):
    rows = [(".512",), (" 7 ",), ("",), ("-",), ("1,234",), (None,), ("-.020",), ("GP",), ("12.",), ("1e5",)]
    got = col_values(spark, rows, "s string", parse_decimal("s"))
    assert got == [0.512, 7.0, None, None, None, None, -0.02, None, 12.0, None]


def test_parse_decimal_under_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        got = col_values(spark, [("x",), ("3",)], "s string", parse_decimal("s"))
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == [None, 3.0]


def test_whole_number(spark):
    got = col_values(spark, [("12",), ("INDEX",), ("Rk",), (None,), (" 3 ",)], "s string", is_whole_number("s"))
    assert got == [True, False, False, False, True]


def test_threshold_after_cast(spark):
    rows = [("9.0",), ("10.0",), ("64.0",), ("65.0",), (None,)]
    df = spark.createDataFrame(rows, "gp string").select(parse_decimal("gp").alias("gp"))
    assert df.where(F.col("gp") >= 10).count() == 3
    assert df.where(F.col("gp") >= 65).count() == 1


def test_guarded_ratio(spark):
    rows = [(1.0, 3.0), (5.0, 0.0), (5.0, None), (None, 3.0), (57.0, 800.0)]
    got = col_values(spark, rows, "w double, gp double", guarded_ratio("w", "gp"))
    assert got == [0.3333, 0.0, 0.0, None, 0.0713]


def test_round_half_up_sees_float_widening(spark):
    df = spark.createDataFrame([(0.35,)], "x double")
    row = df.select(round_half_up("x", 1).alias("d"), round_half_up(F.col("x").cast("float"), 1).alias("f")).first()
    assert (row.d, row.f) == (0.4, 0.3)


def test_flag_greater(spark):
    got = col_values(spark, [(3.0, 2.0), (2.0, 2.0), (None, 2.0)], "w double, l double", flag_greater("w", "l"))
    assert got == [1, 0, 0]


def test_frontcourt_flag(spark):
    rows = [("PF",), ("SG-SF",), ("PG",), (None,), ("c",)]
    assert col_values(spark, rows, "p string", contains_any("p", ["SF", "PF", "C"])) == [1, 1, 0, 0, 1]
    assert col_values(spark, rows, "p string", contains_any("p", ["sf", "pf", "c"], case_sensitive=True)) == [0, 0, 0, 0, 1]


def test_fold_accents_examples(spark):
    # Made-up names.
    rows = [("Marić",), ("Đurišić",), ("Søren",), ("Straße",), (None,), ("Łukasz",)]
    got = col_values(spark, rows, "s string", fold_accents("s"))
    assert got == ["Maric", "Đurisic", "Søren", "Straße", None, "Łukasz"]


def python_fold(s):
    return "".join(ch for ch in unicodedata.normalize("NFD", s) if not 0x300 <= ord(ch) <= 0x36F)


def test_fold_accents_matches_nfd_rule(spark):
    # Invented mixed-script strings, including Hangul, Greek, Cyrillic and Devanagari.
    samples = ["Ångström café", "한국어 텍스트", "Ελληνικά ά", "йод ёж", "क़ ड़", "ḱṓ ǅ", "a b", "ȩ́"]
    got = col_values(spark, [(s,) for s in samples], "s string", fold_accents("s"))
    assert got == [python_fold(s) for s in samples]


def test_name_key_links_spellings(spark):
    # Made-up spellings of one made-up name.
    rows = [(" Éli Marić",), ("eli maric",), ("ELI MARIĆ  ",), ("Eli Maric ",)]
    got = col_values(spark, rows, "s string", name_key("s"))
    assert got[0] == got[1] == got[2] == "eli maric"
    assert got[3] == "eli maric "


def test_name_key_idempotent(spark):
    # Made-up names.
    rows = [(" Zøvo Selvo",), ("Jaßvojas Moganmařsel",), ("Quiñ Kelpa  ",), (None,)]
    df = spark.createDataFrame(rows, "s string").select(name_key("s").alias("k"))
    twice = [r[0] for r in df.select(name_key("k")).collect()]
    once = [r[0] for r in df.collect()]
    assert once == twice
