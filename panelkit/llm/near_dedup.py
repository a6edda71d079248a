"""Near-duplicate documents by weighted MinHash over word shingles.

A document is the multiset of its five-word shingles. BagMinHash lets every shingle
run a Poisson process over its weight: the weight axis is cut into intervals of
doubling width, points fall on them at random times, and a point counts if it lies
below the shingle's weight. Each point also picks one of the signature's
registers, which keeps its earliest time. Two documents agree in a register with a
probability of their weighted Jaccard similarity.

Registers are banded. Documents that share a band are compared with a leader of the
band, never with each other, and join their groups if the shingles of both texts overlap enough.
The signatures themselves, cut to a byte a register, tell first which pairs have a chance.

That joins large groups cheaply, but can leave two copies among thousands of pages of one template apart,
since no leader of their crowded bands resembles them enough. The documents of all bands that still hold several
groups are therefore joined exactly. Each has its shingles ordered from rare to frequent. Two similar
documents have one of their first shingles in common, as too few others are left to make up for it, and the places
of that shingle bound how many more they can share. Every pair within this bound that is not in one group yet is
compared. Groups are the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.batches import text_slices
from panelkit.llm.components import connected_components
from panelkit.llm.shingles import WordHashes, mixed, shingles
from panelkit.llm.storage import written
from panelkit.sources.tables import read_table

MIN_SIMILARITY = 0.8
#: 25 bands of 5 registers miss a pair of similarity 0.8 once in 20,000 times.
BANDS, ROWS = 25, 5
REGISTERS = BANDS * ROWS
#: Shingles are counted in this many classes; any order of the shingles gives the same pairs, a good one fewer candidates.
FREQUENCY_CLASSES = 2**18
#: About as many documents of the largest group are compared with the rest first, then four times as many each turn, up to all.
FIRST_MEMBERS = 16
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def bag_signatures(bags: list[np.ndarray], registers: int = REGISTERS) -> np.ndarray:
    """One row of ``registers`` 64-bit values for each multiset of 64-bit hashes; all 0 if it is empty."""
    counted = [np.unique(bag, return_counts=True) for bag in bags]
    sizes = np.array([len(bag) for bag in bags], np.float64)
    doc = np.repeat(np.arange(len(bags)), [len(x) for x, _ in counted])
    item = np.concatenate([x for x, _ in counted] or [np.empty(0, np.uint64)])
    weight = np.concatenate([n for _, n in counted] or [np.empty(0, np.int64)])
    earliest = np.full(len(bags) * registers, np.inf)
    horizon = registers * (np.log(registers) + 3) / np.maximum(sizes, 1)
    waiting = np.flatnonzero(sizes)
    while len(waiting):
        rows = np.isin(doc, waiting)
        level, start = 0, 0  # intervals [0, 1), [1, 2), [2, 4), [4, 8) ...
        while True:
            rows = rows & (weight > start)
            if not rows.any():
                break
            width = max(1, start)
            who, w = doc[rows], weight[rows]
            state = mixed(item[rows] + np.uint64(int(GOLDEN) * (level + 1) % 2**64))
            time = np.zeros(len(who))
            while len(who):
                state = state + GOLDEN
                bits = mixed(state)
                time = time - np.log((bits >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / width
                alive = time < horizon[who]
                who, w, state, time, bits = who[alive], w[alive], state[alive], time[alive], mixed(bits[alive])
                counts = start + (bits >> np.uint64(32)) % np.uint64(width) < w
                register = (bits[counts] & np.uint64(0xFFFFFFFF)) % np.uint64(registers)
                np.minimum.at(earliest, who[counts] * registers + register.astype(np.int64), time[counts])
            level, start = level + 1, max(1, 2 * start)
        waiting = waiting[np.isinf(earliest.reshape(len(bags), registers)[waiting]).any(axis=1)]
        horizon[waiting] *= 2
    earliest[np.isinf(earliest)] = 0
    return earliest.view(np.uint64).reshape(len(bags), registers)


def band_keys(signatures: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """A 64-bit key for each band of ``rows`` registers of each signature."""
    bands = signatures.reshape(len(signatures), -1, rows)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for row in range(rows):
        keys = mixed(keys * GOLDEN + bands[:, :, row])
    return keys.view(np.int64)


def least_agreement(similarity: float) -> int:
    """Registers in which nearly all pairs of this similarity agree: four standard deviations below the mean."""
    return int(REGISTERS * similarity - 4 * (REGISTERS * similarity * (1 - similarity)) ** 0.5)


def numbered(bag: np.ndarray) -> np.ndarray:
    """A different 32-bit hash for each member of a sorted multiset: equal values are told apart by their number."""
    repeat = np.arange(len(bag)) - np.searchsorted(bag, bag)
    return (mixed(bag + GOLDEN * repeat.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _key_lists(keys: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), keys.shape[1]).cast(pa.list_(pa.int64()))


def _sketch(docs: DataFrame) -> DataFrame:
    """``id``, a digest of the words, the band keys and the ``signature`` of each row of ``docs`` (``id``, ``text``)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for ids, texts in text_slices(batches):
            words = [hashes.of(text) for text in texts]
            signatures = bag_signatures([shingles(x) for x in words])
            digests = [xxhash.xxh3_128_digest(x.tobytes()) for x in words]
            short = [x.tobytes() for x in mixed(signatures).astype(np.uint8)]
            columns = [pa.array(ids, pa.int64()), pa.array(digests, pa.binary()), _key_lists(band_keys(signatures))]
            yield pa.record_batch([*columns, pa.array(short, pa.binary())], names=["id", "digest", "bands", "signature"])

    return docs.mapInArrow(sketch, "id long, digest binary, bands array<long>, signature binary")


def _bags(docs: DataFrame) -> DataFrame:
    """``id`` and the numbered shingles (``bag``) of each row of ``docs`` (``id``, ``text``)."""

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for ids, texts in text_slices(batches):
            found = [pa.array(numbered(np.sort(shingles(hashes.of(text))))) for text in texts]
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(ends, pa.concat_arrays(found))], names=["id", "bag"])

    return docs.mapInArrow(bags, "id long, bag array<int>")


def _first_shingles(bags: DataFrame, least: float) -> DataFrame:
    """``id``, ``size`` and the rarest shingles (``first``) of each of ``bags``: similar documents have one of them in common."""
    kind = F.pmod("shingle", F.lit(FREQUENCY_CLASSES)).alias("kind")
    counts = bags.select(F.explode("bag").alias("shingle")).groupBy(kind).count().toArrow()
    frequency = np.zeros(FREQUENCY_CLASSES, np.int64)
    frequency[counts["kind"].to_numpy()] = counts["count"].to_numpy()

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for bag in batch.column("bag"):
                shingle = bag.values.to_numpy()
                ordered = shingle[np.lexsort((shingle, frequency[shingle % FREQUENCY_CLASSES]))]
                found.append(ordered[: len(ordered) - int(np.ceil(least * len(ordered) - 1e-6)) + 1])
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int32), *found])))
            sizes = pc.list_value_length(batch.column("bag"))
            yield pa.record_batch([batch.column("id"), sizes, lists], names=["id", "size", "first"])

    return bags.select("id", "bag").mapInArrow(first, "id long, size int, first array<int>")


def _possible_pairs(firsts: DataFrame, least: float, part: int) -> DataFrame:
    """The pairs of ``firsts`` in different groups whose similarity can be ``least`` or more.

    One in ``part`` documents is compared with all others that share a first shingle; with 1 no pair is left out. Of the
    largest group that has a shingle no two documents meet, so a large group costs little once it has formed.
    """
    places = firsts.select("id", "root", "members", "size", F.posexplode("first").alias("place", "shingle"))
    # How many shingles a document has from this one on.
    places = written(places.withColumn("rest", F.col("size") - F.col("place")).drop("place"), "first-shingles")
    largest = F.max(F.struct("members", "root"))["root"].alias("largest")
    shared = places.groupBy("shingle").agg(largest, F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    outside = places.join(shared.select("shingle", "largest"), "shingle").where("root <> largest")
    chosen = places.where(F.pmod(F.xxhash64("id"), F.lit(part)) == 0)
    others = chosen.select("shingle", F.struct("id", "root", "size", "rest").alias("y"))
    # Similar documents have this share of the shingles of both in common.
    share = least / (1 + least) - 1e-9
    enough = F.least("rest", "y.rest") >= share * (F.col("size") + F.col("y.size"))
    ends = {"a": F.least, "b": F.greatest}
    columns = [end("id", "y.id").alias(name) for name, end in ends.items()]
    columns += [end("root", "y.root").alias(f"root_{name}") for name, end in ends.items()]
    return outside.join(others, "shingle").where("root <> y.root").where(enough).select(*columns).distinct()


def _promising(pairs: DataFrame, signatures: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` whose signatures agree as often as those of pairs of similarity ``least`` do."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, REGISTERS) for c in ("x", "y"))
                enough = (x == y).sum(axis=1) >= least_agreement(least)
                yield batch.select(["a", "b", "root_a", "root_b"]).filter(pa.array(enough))

    both = pairs.join(signatures.toDF("a", "x"), "a").join(signatures.toDF("b", "y"), "b")
    return both.select("a", "b", "root_a", "root_b", "x", "y").mapInArrow(compare, "a long, b long, root_a long, root_b long")


def _links(pairs: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` whose multisets of shingles have a Jaccard similarity of ``least`` or more."""
    both = pairs.join(bags.toDF("a", "bag_a"), "a").join(bags.toDF("b", "bag_b"), "b")
    common = F.size(F.array_intersect("bag_a", "bag_b"))
    all_members = F.size("bag_a") + F.size("bag_b") - F.col("common")
    return both.withColumn("common", common).where(F.col("common") >= least * all_members).select("root_a", "root_b")


def _led_pairs(members: DataFrame) -> DataFrame:
    """Pairs of the members of each band (``band``, ``id``) with its leader; bands of similar documents mostly have the same."""
    leaders = members.groupBy("band").agg(F.max(F.struct(F.xxhash64("id"), "id"))["id"].alias("leader"))
    a, b = F.least("id", "leader"), F.greatest("id", "leader")
    led = members.join(leaders, "band").where("id <> leader").select(a.alias("a"), b.alias("b")).distinct()
    return led.select("a", "b", F.col("a").alias("root_a"), F.col("b").alias("root_b"))


def _merged(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    """The groups ``roots`` after their ``links``; groups that were there before move with their roots."""
    merged = connected_components(links, "root_a", "root_b")
    if roots is None:
        return merged
    moved = roots.join(merged.toDF("root", "to"), "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    return written(moved.union(merged.join(roots, "node", "left_anti")), "groups")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """``doc_id`` and ``group_id`` (the smallest id of its group) of every id in ``docs``.

    Documents with the same words in the same order are one group, also those without
    any words; null texts count as empty. Rows that repeat an id are one document,
    rows without an id are left out, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    sketches = written(_sketch(texts), "bag-signatures")
    copies = written(sketches.groupBy("digest").agg(F.min("id").alias("id")), "first-copies")
    bands = written(
        sketches.join(copies.select("id").distinct(), "id", "left_semi").select("id", F.explode("bands").alias("band")), "bands"
    )
    # Only bands with several documents can link any.
    shared = bands.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least <> most")
    members = written(bands.join(shared.select("band"), "band").distinct(), "shared-bands")
    bags = written(_bags(texts.join(members.select("id").distinct(), "id", "left_semi")).dropDuplicates(["id"]), "bags")
    signatures = sketches.select("id", "signature").dropDuplicates(["id"])

    def linked(pairs: DataFrame) -> DataFrame:
        return written(_links(_promising(pairs, signatures, min_similarity), bags, min_similarity), "links")

    tried = written(_led_pairs(members), "led-pairs")
    roots = _merged(None, linked(tried))
    placed = _with_roots(members, roots)
    several = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
    # In a band of two the leader has met everyone.
    several = several.where(F.col("n") > 2).where("low <> high")
    still_open = placed.join(several.select("band"), "band").select("id").distinct()
    firsts = written(_first_shingles(bags.join(still_open, "id", "left_semi"), min_similarity), "open-documents")
    part = None
    while part != 1:
        grouped = _with_roots(firsts, roots)
        sizes = written(grouped.groupBy("root").agg(F.count("*").alias("members")), "group-sizes")
        if part is None:  # a few documents of the largest group first, as most others find their group by them
            largest = sizes.agg(F.max("members")).first()[0] or 1
            part = 4 ** max(0, (largest // FIRST_MEMBERS).bit_length() // 2)
        else:
            part //= 4
        pairs = _possible_pairs(grouped.join(sizes, "root"), min_similarity, part)
        pairs = written(pairs.join(tried.select("a", "b"), ["a", "b"], "left_anti"), "possible-pairs")
        tried = tried.union(pairs)
        roots = _merged(roots, linked(pairs))
    groups = _with_roots(copies, roots)
    return (
        sketches.select("id", "digest")
        .join(groups.select("digest", F.col("root").alias("group_id")), "digest")
        .groupBy(F.col("id").alias("doc_id"))
        .agg(F.min("group_id").alias("group_id"))
    )


def _with_roots(rows: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``rows`` (with ``id``) and the ``root`` of each id, itself if nothing links it."""
    if roots is None:
        return rows.withColumn("root", F.col("id"))
    known = rows.join(roots.toDF("id", "known"), "id", "left")
    return known.select(*rows.columns, F.coalesce("known", "id").alias("root"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates; rows without an id stay."""
    groups = near_duplicate_groups(docs, id_col, text_col)
    extra = written(groups.where("doc_id <> group_id").select(F.col("doc_id").alias(id_col)), "near-duplicates")
    return docs.join(extra, id_col, "left_anti")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every row of ``documents``."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
