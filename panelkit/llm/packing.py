"""Pack tokenized documents into fixed-length training sequences.

Harmonic packing puts a piece of ``n`` tokens into class ``capacity // n``: a bin
of class ``k`` takes exactly ``k`` pieces, because each is longer than
``capacity / (k + 1)`` and at most ``capacity / k``. What is then still free in the
bin is shorter than any piece of the class, so the head of the class's next
piece fills it, and the rest of that piece goes to the class of its new length.
Every task packs its own rows: nothing is shuffled, and a task holds less than
one bin of tokens per class.
"""

from __future__ import annotations

import os
import string
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.batches import text_slices
from panelkit.sources.tables import read_table

CAPACITY = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
#: Words and punctuation whose ids each Python worker remembers.
CACHED_PARTS = 800_000
PIECE_COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


class WordTokenizer:
    """Token ids of many texts at once, with the ids of each distinct word computed once.

    It serves tokenizers that lower-case texts, drop white space and split letters from
    other characters. The ids of a text are then those of its words in a row, and
    those of a word are the ids of its letters and of the punctuation after them.
    The cache of such parts starts anew once it holds ``max_parts``.
    """

    PUNCTUATION = string.punctuation.replace("'", "")

    def __init__(self, path: str, max_parts: int = CACHED_PARTS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer, self.max_parts = Tokenizer.from_file(path), max_parts
        self._clear()

    def _clear(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids, self.starts, self.lengths = array("I"), array("q"), array("q")

    def _part_codes(self, parts: pa.Array) -> np.ndarray:
        """The number of each part; new parts are tokenized."""
        encoded = parts.dictionary_encode()
        distinct = encoded.dictionary.to_pylist()
        codes, tokenize = self.codes, self.tokenizer.model.tokenize
        for part in distinct:
            if part not in codes:
                if part.isalpha() and part.isascii():  # only the vocabulary model has work to do
                    ids = [token.id for token in tokenize(part.lower())]
                else:
                    ids = self.tokenizer.encode(part, add_special_tokens=False).ids
                codes[part] = len(codes)
                self.starts.append(len(self.ids))
                self.lengths.append(len(ids))
                self.ids.extend(ids)
        numbers = np.fromiter(map(codes.__getitem__, distinct), np.int64, len(distinct))
        return numbers[encoded.indices.to_numpy()]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.codes) > self.max_parts:
            self._clear()
        rows = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        words = rows.flatten().dictionary_encode()
        distinct = words.dictionary
        letters = pc.utf8_rtrim(distinct, self.PUNCTUATION)
        plain = pc.utf8_is_alpha(letters)
        after = pc.if_else(plain, pc.replace_substring_regex(distinct, r"^\pL+", ""), "")
        parts = np.stack([self._part_codes(pc.if_else(plain, letters, distinct)), self._part_codes(after)], axis=1)
        parts = parts[words.indices.to_numpy()].ravel()
        ids, starts, lengths = (np.array(x) for x in (self.ids, self.starts, self.lengths))
        lengths = lengths[parts]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = ids[np.repeat(starts[parts] - ends[:-1], lengths) + np.arange(ends[-1])]
        return np.split(ids, ends[2 * np.cumsum(pc.list_value_length(rows).to_numpy())[:-1]])


@cache
def word_tokenizer(path: str, max_parts: int) -> WordTokenizer:
    """One tokenizer per Python worker, which serves all its tasks."""
    return WordTokenizer(path, max_parts)


class HarmonicPacker:
    """Fills bins of ``capacity`` tokens; ``add`` and ``flush`` return the pieces of finished bins.

    A piece is ``(doc, start, ids)``; a finished bin is a list of pieces. All bins
    are full but those of ``flush``, whose sizes are powers of two and need no
    padding either.
    """

    def __init__(self, capacity: int = CAPACITY):
        self.capacity = capacity
        self.open: dict[int, list] = defaultdict(list)
        self.used: dict[int, int] = defaultdict(int)

    def add(self, doc, ids: np.ndarray) -> list[list]:
        done, start = [], 0
        while len(ids) - start >= self.capacity:
            done.append([(doc, start, ids[start : start + self.capacity])])
            start += self.capacity
        while start < len(ids):
            k = self.capacity // (len(ids) - start)
            free = self.capacity - self.used[k]
            if len(self.open[k]) < k:
                self.open[k].append((doc, start, ids[start:]))
                self.used[k] += len(ids) - start
                start = len(ids)
                if self.used[k] < self.capacity:
                    continue
            else:
                self.open[k].append((doc, start, ids[start : start + free]))
                start += free
            done.append(self.open.pop(k))
            del self.used[k]
        return done

    def flush(self) -> list[list]:
        left = [piece for k in sorted(self.open) for piece in self.open[k]]
        total = sum(len(ids) for _, _, ids in left)
        self.open.clear()
        self.used.clear()
        done: list[list] = []
        free = 0
        for doc, start, ids in left:
            at = 0
            while at < len(ids):
                if not free:
                    free = self.capacity if total >= self.capacity else 1 << (total.bit_length() - 1)
                    total -= free
                    done.append([])
                part = ids[at : at + free]
                done[-1].append((doc, start + at, part))
                at += len(part)
                free -= len(part)
        return done


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_ID,
    capacity: int = CAPACITY,
    cached_parts: int = CACHED_PARTS,
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` (a power of two) tokens.

    Returns one row per piece: ``doc_id``, ``start`` (its document's tokens before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit token ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. Each document is its text's ids and
    then ``end_id``; a null or empty text is ``end_id`` alone. Repeated rows are
    packed as often as they come, an empty table gives no rows, and other columns
    are ignored. The tokenizer file must be readable at ``tokenizer_path`` on
    every executor. Python workers keep the ids of up to ``cached_parts`` words (about
    400 bytes each) for later tasks; fewer cost more time and change nothing else.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = word_tokenizer(tokenizer_path, cached_parts), HarmonicPacker(capacity)
        sequences = count(TaskContext.get().partitionId() << 40)

        def rows(bins: list[list]) -> pa.RecordBatch:
            out = []
            for pieces, sequence in zip(bins, sequences):
                offset = 0
                for (doc, tokens), start, ids in pieces:
                    out.append((doc, start, len(ids), ids.astype("<u4").tobytes(), tokens, sequence, offset))
                    offset += len(ids)
            types = [pa.binary() if name == "ids" else pa.int64() for name in PIECE_COLUMNS]
            columns = zip(*out) if out else [[]] * len(types)
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=PIECE_COLUMNS)

        for docs, texts in text_slices(batches):
            done = []
            for doc, ids in zip(docs, tokenizer.encode(texts)):
                done += packer.add((doc, len(ids) + 1), np.append(ids, np.uint32(end_id)))
            yield rows(done)
        yield rows(packer.flush())
        pa.default_memory_pool().release_unused()

    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return texts.mapInArrow(pack, ", ".join(f"{c} {'binary' if c == 'ids' else 'long'}" for c in PIECE_COLUMNS))


def pack_training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all ``documents``; each piece's ids are given by their CRC-32."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
