"""Drop lines whose template recurs across documents.

Lines are parsed as log parsers do it. A tree of fixed depth sorts them by their number
of words and their leading words, and once more by their last words, so that a field may
stand at either end. Within a leaf, a word that a good part of the lines hold at one place is fixed there,
and all others are variable fields, as words with digits always are. The fixed words are the
template; one that many unrelated documents hold is boilerplate.

Ordinary sentences can also begin alike. A template with fields therefore needs many fixed words, or
must account for a good part of all lines, long or short, that begin (or end) with its words.

Copies of one document share all their lines, which says nothing about the lines.
Each document carries three min-hashes of its runs of five words. Documents that agree in two of them are
copies, and each counts as its share of their group.

Everything here is made of DataFrame functions. Hot templates are summed before
the shuffle, and a leaf keeps few fixed words for each place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.columns import unused
from panelkit.llm.storage import written
from panelkit.operators.lineage import written_side
from panelkit.sources.tables import read_table

#: A template recurs if so many unrelated documents hold it.
MIN_DOCUMENTS = 5
#: Copies are recognised by runs of so many words. Where copies are only 0.8 alike, up to this share
#: of them have min-hashes of their own and seem unrelated.
SHINGLE_WORDS, STRAY_COPIES = 5, 0.1
#: Words that lead to a leaf, and how many do in lines of ``LONG_LINE`` words or more.
LEADING_WORDS, LEADING_WORDS_OF_LONG, LONG_LINE = 2, 3, 8
#: A word is fixed at its place if this share of the leaf's documents hold it there.
FIXED_IN = 0.1
#: Least share of fixed words in a template. With fewer than ``MANY_FIXED`` of them,
#: the template must also account for ``ALIKE`` of the lines that begin or end with its words.
MIN_FIXED, MANY_FIXED, ALIKE = 0.5, 6, 0.3

#: Stands for a word with digits.
VARIABLE = 0


def _words(line: Column) -> Column:
    """Hashes of a line's words, 0 for those with digits; a line without letters has none."""
    hashed = F.transform(F.split(line, " "), lambda w: F.when(w.rlike("[0-9]"), VARIABLE).otherwise(F.hash(w)))
    return F.when(line.rlike(r"\p{L}"), hashed).otherwise(F.array().cast("array<int>"))


def _keys(words: Column) -> Column:
    """A line's whole template, its two leaves, and its first and last words whatever its length."""
    n = F.size(words)
    fixed = F.size(F.array_remove(words, VARIABLE))
    depth = F.when(n >= LONG_LINE, LEADING_WORDS_OF_LONG).otherwise(LEADING_WORDS)
    ends = {
        "front": F.xxhash64(F.lit("front"), n, F.slice(words, 1, depth)),
        "back": F.xxhash64(F.lit("back"), n, F.slice(words, -depth, depth)),
        "first": F.xxhash64(F.lit("first"), F.slice(words, 1, LEADING_WORDS)),
        "last": F.xxhash64(F.lit("last"), F.slice(words, -LEADING_WORDS, LEADING_WORDS)),
    }
    return F.struct(
        F.when((fixed > 0) & (fixed >= MIN_FIXED * n), F.xxhash64(F.lit("whole"), words)).alias("whole"),
        *(F.when(n > LEADING_WORDS, key).alias(name) for name, key in ends.items()),
    )


def _shingle(word: Column, at: Column) -> Column:
    """A hash of the five words of ``all`` from ``at`` on, at about one word in four; null at the others."""
    following = [F.get("all", at + k) for k in range(1, SHINGLE_WORDS)]
    return F.when(word.bitwiseAND(F.lit(3)) == 1, F.xxhash64(word, *following))


def _parsed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row``, ``doc_id``, the ``words`` and ``keys`` of each line, and the ``agreements`` that copies share."""
    split = docs.select(
        F.col(id_col).alias("doc_id"),
        F.transform(F.split(F.coalesce(text_col, F.lit("")), "\n"), _words).alias("words"),
    )
    flat = split.select("*", F.flatten("words").alias("all"))
    hashed = flat.select("doc_id", "words", "all", F.array_compact(F.transform("all", _shingle)).alias("shingles"))
    other_order = F.transform("shingles", lambda x: x.bitwiseXOR(F.lit(0x2AAAAAAAAAAAAAAA)))
    orders = {"a": F.array_min("shingles"), "b": F.array_max("shingles"), "c": F.array_min(other_order)}
    least = hashed.select("doc_id", "words", *(F.coalesce(x, F.xxhash64("all")).alias(name) for name, x in orders.items()))
    pairs = [F.xxhash64(F.lit(x + y), x, y) for x, y in ("ab", "ac", "bc")]
    return least.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id", "words", F.transform("words", _keys).alias("keys"), F.array(*pairs).alias("agreements"),
    )


def _with_weights(parsed: DataFrame) -> DataFrame:
    """``parsed`` with ``weight``, one divided by the number of a document's copies."""
    agreements = parsed.select("row", F.explode("agreements").alias("agreement"))
    groups = written(agreements.groupBy("agreement").agg(F.count("*").alias("copies")).where("copies > 1"), "copies")
    copied = agreements.join(groups, "agreement").groupBy("row").agg(F.max("copies").alias("copies"))
    return parsed.join(written_side(copied, "copied-documents"), "row", "left").withColumn(
        "weight", 1 / F.coalesce("copies", F.lit(1))
    )


def _unrelated() -> list[Column]:
    """The number of unrelated documents among those of a group, and of all."""
    return [F.round(F.sum("weight")).cast("long").alias("documents"), F.count("*").alias("copies")]


def _recurs(min_documents: int) -> Column:
    return (F.col("documents") >= min_documents) & (F.col("documents") >= STRAY_COPIES * F.col("copies"))


def _with_fields(lines: DataFrame, often: DataFrame, min_documents: int) -> DataFrame:
    """``doc_id``, ``line``, ``template`` and ``documents`` of the lines whose template has variable words."""
    sides = F.array(
        F.struct(F.col("key.front").alias("leaf"), F.col("key.first").alias("begin")),
        F.struct(F.col("key.back").alias("leaf"), F.col("key.last").alias("begin")),
    )
    placed = F.transform("words", lambda w, at: F.when(w != VARIABLE, F.hash(at, w)))
    in_leaf = often.select(F.col("key").alias("leaf"), F.col("documents").alias("in_leaf"))
    leaves = written_side(in_leaf, "crowded-leaf-sizes")
    sorted_in = lines.where("key.front IS NOT NULL").select("row", "doc_id", "line", "weight", "words", F.explode(sides).alias("side"))
    crowded = written(
        sorted_in.select("row", "doc_id", "line", "weight", "words", "side.*")
        .join(leaves, "leaf")
        .select("row", "doc_id", "line", "weight", "leaf", "begin", "in_leaf", F.filter(placed, F.isnotnull).alias("placed"), F.size("words").alias("n")),
        "crowded-leaves",
    )
    fixed = (
        crowded.select("leaf", "in_leaf", "weight", F.explode("placed").alias("word"))
        .groupBy("leaf", "in_leaf", "word")
        .agg(F.sum("weight").alias("held"))
        .where((F.col("held") >= min_documents - 0.5) & (F.col("held") >= FIXED_IN * F.col("in_leaf")))
        .groupBy("leaf")
        .agg(F.collect_list("word").alias("fixed"))
    )
    matched = crowded.join(written(fixed, "fixed-words"), "leaf").withColumn("literal", F.array_intersect("placed", "fixed"))
    matched = matched.where(F.size("literal") >= MIN_FIXED * F.col("n")).select(
        "row", "doc_id", "line", "weight", "begin",
        F.size("literal").alias("n_fixed"), F.xxhash64("leaf", F.array_sort("literal")).alias("template"),
    )
    matched = written(matched, "lines-with-fields")
    alike = often.select(F.col("key").alias("begin"), F.col("documents").alias("alike"))
    templates = (
        matched.groupBy("template", "begin", "n_fixed", "row")
        .agg(F.first("weight").alias("weight"), F.sum("weight").alias("lines"))
        .groupBy("template", "begin", "n_fixed")
        .agg(*_unrelated(), F.sum("lines").alias("lines"))
        .where(_recurs(min_documents))
        .join(alike, "begin", "left")
        .where((F.col("n_fixed") >= MANY_FIXED) | (F.col("lines") >= ALIKE * F.col("alike")))
    )
    templates = written(templates.select("template", "documents"), "templates-with-fields")
    return matched.join(templates, "template").select("doc_id", "line", "template", "documents")


def recurring_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """``doc_id``, ``line`` (its number from 0), ``template`` and ``documents`` of each recurring line.

    ``documents`` is the number of unrelated documents that hold the template. Lines without a letter
    never recur. Null and empty texts and an empty table have no lines. Rows without an id still count
    but are not listed. Rows that repeat an id are listed as one document.
    """
    parsed = _with_weights(written(_parsed(docs, id_col, text_col), "parsed-lines"))
    # Templates and leaves count once a document, lines that begin or end alike each time.
    once = F.array_distinct(F.concat("keys.whole", "keys.front", "keys.back"))
    held = F.concat(once, "keys.first", "keys.last")
    often = written(
        parsed.select("weight", F.explode(held).alias("key"))
        .where("key IS NOT NULL")
        .groupBy("key")
        .agg(*_unrelated())
        .where(F.col("documents") >= min_documents),
        "frequent-keys",
    )
    lines = parsed.select("row", "doc_id", "weight", "words", F.posexplode("keys").alias("line", "key"))
    lines = lines.withColumn("words", F.get("words", F.col("line")))
    whole = lines.select("doc_id", "line", F.col("key.whole").alias("template")).join(
        often.where(_recurs(min_documents)).select(F.col("key").alias("template"), "documents"), "template"
    )
    return (
        whole.select("doc_id", "line", "template", "documents")
        .union(_with_fields(lines, often, min_documents))
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id", "line")
        .agg(F.max(F.struct("documents", "template")).alias("best"))
        .select("doc_id", "line", "best.template", "best.documents")
    )


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the recurring lines cut out of its texts; every row stays.

    A null text stays null, and a text that held nothing else becomes empty.
    """
    key, cut = unused(docs, "recurring_in"), unused(docs, "recurring")
    found = (
        recurring_lines(docs, id_col, text_col)
        .groupBy(F.col("doc_id").alias(key))
        .agg(F.collect_set("line").alias(cut))
    )
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, at: ~F.array_contains(cut, at)), "\n")
    return (
        docs.join(found, F.col(id_col) == F.col(key), "left")
        .withColumn(text_col, F.when(F.col(cut).isNull(), F.col(text_col)).otherwise(kept))
        .select(*docs.columns)
    )


def recurring_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of ``documents`` whose template recurs."""
    return recurring_lines(read_table(spark, tables_dir, "documents"))
