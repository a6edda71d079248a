"""Find secrets in texts by patterns and by reading assignments.

Fixed patterns find assignments to the best-known names, access key ids and long
hexadecimal strings. A small lexer then reads source and configuration syntax
(``name = "..."``, ``"name": "..."``, ``name := ...``, ``name => ...``) as pairs of a name and a
literal. A name that is set to an earlier constant takes over that constant's
literal, so ``k = "..."; db_password = k`` reports the literal of ``k``. A literal is
reported if its target name and its characters make it likely to be a secret.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.batches import text_slices
from panelkit.sources.tables import read_table

#: In the order in which spans of equal start are listed; ``literal`` spans come from the lexer.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
MIN_ASSIGNED = 6

#: A declared type, as in ``name: str = "..."``.
TYPE = r"&?[A-Za-z_][\w.]*(?:\[[^\]\n=]{0,60}\]+|<[^>\n=]{0,60}>+)?\??(?: ?\| ?[A-Za-z_][\w.]*){0,5}"
PAIR = re.compile(
    rf"""(?<![\w.$-])([A-Za-z_$][\w.$-]*)["']?[ \t]*(?::[ \t]*({TYPE})[ \t]*=(?![=>])|:=|=>|[:=])[ \t]*"""
    r"""(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([^\s"'`,;(){}\[\]<>=][\w$.+/=-]*))"""
)
#: A bare value of a configuration up to white space; a call or an index is code, and ``,name=`` begins the next pair.
BARE = re.compile(r"""(?![A-Za-z_$][\w$.]*[(\[{])(?:(?![,;&][\w.$-]+["']?[:=])[^\s"'`])*(?<![,;)}\]])""")
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: How strongly a part of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 1.0, "apikey": 1.0,
    "credential": 1.0, "credentials": 1.0, "private": 0.6, "auth": 0.6, "key": 0.6, "pass": 0.6, "signing": 0.4,
    "access": 0.4, "encryption": 0.4, "session": 0.3, "client": 0.2,
}
MIN_SCORE, MIN_LITERAL = 0.7, 8

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
SPANS_DDL = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"


def secret_score(name: str, literal: str) -> float:
    """How likely ``literal`` is a secret when assigned to ``name``: 0 to 1."""
    if len(literal) < MIN_LITERAL or re.search(r"\s", literal):
        return 0.0
    named = min(1.0, sum(SENSITIVE.get(part.lower(), 0.0) for part in NAME_PART.findall(name)))
    kinds = sum(bool(re.search(kind, literal)) for kind in ("[a-z]", "[A-Z]", "[0-9]", r"[^A-Za-z0-9]"))
    variety = min(1.0, len(set(literal)) / MIN_LITERAL)
    return named * variety * (1.0 if kinds > 1 else 0.6)


def assigned_literals(text: str) -> Iterator[tuple[str, int, int]]:
    """``(name, start, end)`` of each literal and the name it is assigned to, constants followed."""
    constants: dict[str, tuple[int, int]] = {}
    for match in PAIR.finditer(text):
        name, group = match[1], match.lastindex
        span = match.span(group)
        if group == 5:
            alone = match.start() == 0 or text[match.start() - 1].isspace()
            if alone and (bare := BARE.match(text, span[0])) and bare.end() > span[1]:
                span = bare.span()
            else:
                span = constants.get(match[5], span)
        constants[name] = span
        yield name, *span
        if match[2]:  # "settings: password=..." looks like a declaration, too
            yield match[2], *span


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)`` in ``text`` by start and kind, in characters, end exclusive."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        known = sorted((start, end) for _, start, end in found)
        starts, furthest = [start for start, _ in known], list(accumulate((end for _, end in known), max))
        literals = {
            (start, end)
            for name, start, end in assigned_literals(text)
            if secret_score(name, text[start:end]) >= MIN_SCORE
        }
        # A literal lies in a known span if one that starts no later ends no earlier.
        at = {x: bisect_right(starts, x[0]) - 1 for x in literals}
        found += [("literal", *x) for x, k in at.items() if k < 0 or furthest[k] < x[1]]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` of every row: a list of ``kind``, ``start`` and ``end`` (exclusive).

    Positions count Unicode code points. A null or empty text has no spans, repeated
    rows are repeated in the result, an empty table gives an empty one, and other
    columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            spans = [[dict(zip(("kind", "start", "end"), x)) for x in find_spans(text)] for text in texts]
            columns = [pa.array(ids, pa.int64()), pa.array(spans, pa.list_(SPAN))]
            yield pa.record_batch(columns, names=["doc_id", "spans"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(scan, SPANS_DDL)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and list the secrets in every text of ``documents``."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(number(kind) for kind in KINDS if kind != "literal"),
        F.sha2(listed(F.filter("spans", lambda x: x.kind != "literal")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        number("literal"),
    )
