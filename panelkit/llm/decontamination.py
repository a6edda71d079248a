"""Find documents that hold benchmark questions, also with other numbers or names in them.

Texts become templates: words are lower-cased, and numbers, units and names (words
with a capital first letter) give way to typed placeholders. Text in capitals shows no
names, so the benchmark is also looked up without placeholders for them. Windows of five template words of
the benchmark are hash-joined with those of all documents. Where most windows of
a question are found, the words behind its placeholders are compared: in a copy with
other parameters, each old value has one new value throughout.

Short questions, arithmetic and text in scripts without spaces have no window with enough plain words. They are looked
up as they stand, by windows of literal words, where each character of such a script is a word.

Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import written
from panelkit.sources.tables import read_table

WINDOW = 5
#: Windows of five words must hold so many that are no placeholders.
MIN_PLAIN = 2
#: Least share of a question's windows that a document must hold, and of its slots that must be consistent.
MIN_SHARE, MIN_CONSISTENT = 0.8, 0.8
UNITS = (
    "mm cm m km in ft yd mi mg g kg lb oz ml l s sec min h hr hours minutes seconds days weeks months years miles meters "
    "metres inches feet yards grams kilograms pounds ounces liters litres dollars euros cents percent degrees"
).split()
NUMBER, UNIT, NAME = 1, 2, 3
#: Fewer literal words are too common to show that a document holds the question.
MIN_LITERAL = 3
_NO_SPACES = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
LITERAL_WORD = rf"[{_NO_SPACES}]|[\p{{L}}\p{{N}}&&[^{_NO_SPACES}]]+"


def words_of(text: Column) -> Column:
    """The runs of letters and digits of ``text``."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def with_template(texts: DataFrame, words: str, with_names: bool = True) -> DataFrame:
    """``texts`` with ``template``: a hash per word of the column ``words``, and a small number for each placeholder."""

    def canonical(word: Column, at: Column) -> Column:
        lower = F.get("lower_words", at)
        return (
            F.when((lower >= "0") & (lower < ":"), F.lit(NUMBER))
            .when((word != lower) & (word != F.upper(word)) & F.lit(with_names), F.lit(NAME))
            .when(lower.isin(UNITS), F.lit(UNIT))
            .otherwise(F.xxhash64(lower))
            .cast("bigint")
        )

    lowered = texts.withColumn("lower_words", F.transform(words, F.lower))
    return lowered.withColumn("template", F.transform(words, canonical)).drop("lower_words")


def _windows(template: str) -> Column:
    """Structs of ``at`` and ``key`` for each window of the array column ``template``."""

    def window(at: Column) -> Column:
        words = [F.get(template, at + k) for k in range(WINDOW)]
        return F.struct(at.alias("at"), F.xxhash64(*words).alias("key"))

    starts = F.sequence(F.lit(0), F.size(template) - WINDOW)
    return F.when(F.size(template) >= WINDOW, F.transform(starts, window))


def _plain_enough(template: str) -> Column:
    """Whether the window at ``at`` has enough words that are no placeholders."""
    words = F.slice(template, F.col("at") + 1, WINDOW)
    return F.size(F.filter(words, lambda word: ~word.isin(NUMBER, UNIT, NAME))) >= MIN_PLAIN


def _literal_windows(texts: DataFrame, key: str, widths: list[int]) -> DataFrame:
    """``key``, ``n_literal`` words, and ``width``, ``at`` and ``hash`` of each window of literal words of ``text``."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(LITERAL_WORD), F.lit(0))
    found = texts.select(key, words.alias("words"), F.explode(F.array(*map(F.lit, widths))).alias("width"))
    found = found.withColumn("n_literal", F.size("words")).where("n_literal >= width")

    def window(at: Column) -> Column:
        return F.struct(at.alias("at"), F.xxhash64(F.slice("words", at + 1, F.col("width"))).alias("hash"))

    starts = F.sequence(F.lit(0), F.col("n_literal") - F.col("width"))
    return found.select(key, "n_literal", "width", F.inline(F.transform(starts, window)).alias("at", "hash"))


def _verbatim(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id`` and ``item_id`` where one of ``texts`` holds all literal words of an item in a row."""
    widths = list(range(MIN_LITERAL, WINDOW + 1))
    asked = _literal_windows(items, "item_id", widths).where(F.col("width") == F.least("n_literal", F.lit(WINDOW)))
    asked = written(asked.withColumnRenamed("at", "item_at"), "literal-windows")
    used = [row["width"] for row in asked.select("width").distinct().collect()]
    if not used:
        return texts.where("false").select("doc_id", F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"))
    windows = _literal_windows(texts, "doc_id", used).drop("n_literal")
    return (
        windows.join(asked, ["width", "hash"])
        .groupBy("doc_id", "item_id", "n_literal", "width", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.countDistinct("item_at").alias("n"))
        .where(F.col("n") == F.col("n_literal") - F.col("width") + 1)
        .select("doc_id", "item_id")
        .distinct()
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item found in it.

    ``share`` is the share of the item's windows that the document holds,
    ``consistency`` the share of its slots whose values map to one value each, and
    ``exact`` says whether no slot has another value. Items without a window of enough plain words are found where all
    their words stand in a row; those of one or two words are not looked up. Null texts count as empty, rows
    without an id are not reported, repeated rows are reported once, and an empty table gives no rows.
    """
    items = (
        benchmark.where(F.col(item_col).isNotNull())
        .select(F.col(item_col).alias("item_id"), words_of(F.col(item_text_col)).alias("item_words"))
        .dropDuplicates(["item_id"])
    )

    def item_windows(with_names: bool) -> DataFrame:
        found = with_template(items, "item_words", with_names)
        found = found.select("item_id", "template", F.inline(_windows("template")).alias("at", "key"))
        return found.where(_plain_enough("template")).select("item_id", F.col("at").alias("item_at"), "key")

    windows = item_windows(with_names=True)
    nameless = item_windows(with_names=False).join(windows.select("item_id", "item_at"), ["item_id", "item_at"], "left_semi")
    keys = written(windows.union(nameless).distinct(), "benchmark-windows")
    items = items.join(keys.groupBy("item_id").agg(F.countDistinct("item_at").alias("n_windows")), "item_id")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    others = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).dropna()
    literal = _verbatim(texts, others.dropDuplicates(["item_id"]).join(keys.select("item_id").distinct(), "item_id", "left_anti"))
    windows = with_template(texts.select("doc_id", words_of(F.col("text")).alias("words")), "words").select(
        "doc_id", F.inline(_windows("template")).alias("at", "key")
    )
    # Where a question lies in a document: all its windows are found at one distance, or at few if words were added.
    places = (
        windows.join(keys, "key")
        .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set("item_at").alias("found"))
        .groupBy("doc_id", "item_id")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n_found"),
            F.max(F.struct(F.size("found").alias("n"), F.col("shift"))).alias("best"),
        )
        .join(items, "item_id")
        .where(F.col("n_found") >= MIN_SHARE * F.col("n_windows"))
    )
    places = written(places.select("*", F.col("best.shift").alias("shift")).drop("best"), "benchmark-places")

    # Usually few documents: their ids are broadcast if small, and only their texts are looked at again.
    suspects = written(places.select("doc_id").distinct(), "suspect-documents")
    suspects = written(texts.join(suspects, "doc_id", "left_semi"), "suspect-texts")

    def slot(placeholder: Column, at: Column) -> Column:
        new = F.get("words", at + F.col("shift"))
        return F.when((placeholder <= NAME) & (placeholder >= NUMBER), F.struct(F.get("item_words", at).alias("old"), new.alias("new")))

    slots = F.filter(F.transform("template", slot), lambda x: x.new.isNotNull())
    values = F.size(F.array_distinct(F.transform("slots", lambda x: x.old)))
    return (
        with_template(suspects.join(places, "doc_id").withColumn("words", words_of(F.col("text"))), "item_words")
        .withColumn("slots", slots)
        .select(
            "doc_id",
            "item_id",
            (F.col("n_found") / F.col("n_windows")).alias("share"),
            F.when(F.size("slots") == 0, 1.0).otherwise(values / F.size(F.array_distinct("slots"))).alias("consistency"),
            F.forall("slots", lambda x: x.old == x.new).alias("exact"),
        )
        .where(F.col("consistency") >= MIN_CONSISTENT)
        .dropDuplicates(["doc_id", "item_id"])
        .union(literal.select("doc_id", "item_id", F.lit(1.0), F.lit(1.0), F.lit(True)))
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = find_leaks(docs, benchmark, id_col, text_col).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(written(found, "leaking-documents"), id_col, "left_anti")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` that hold items of ``benchmark``."""
    return find_leaks(*(read_table(spark, tables_dir, name) for name in ("documents", "benchmark")))
