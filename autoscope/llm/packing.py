"""Packing tokenised documents into training sequences of fixed length.

Documents are dealt into random groups and each group is packed on its own,
so groups can be as many as there are tasks, and a lost one is redone alone.
A document longer than a sequence fills whole sequences first. What is left
is placed by first-fit decreasing; a tournament tree over the free room of
all open sequences finds the first that fits in logarithmic time. Then the
emptiest sequences are cut up to fill the gaps of the others, and what the
last one holds goes to sequences whose lengths are powers of two, which need
no padding.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from autoscope.llm.hashing import slices

# Documents packed together; their unfinished ends are held in memory.
GROUP = 4096
# Gaps shorter than this aren't worth another cut.
SHORTEST_CUT = 8


class RoomTree:
    """Free room of numbered sequences, with the largest room known for every power-of-two run of them."""

    def __init__(self, sequences: int, room: int):
        self.leaves = 1 << max(sequences - 1, 0).bit_length()
        self.most = [room] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Takes room in the first sequence that has enough, and returns its number."""
        most, at = self.most, 1
        while at < self.leaves:
            at *= 2
            if most[at] < size:
                at += 1
        most[at] -= size
        number = at - self.leaves
        while at > 1:
            at //= 2
            most[at] = max(most[2 * at], most[2 * at + 1])
        return number


def pack(sizes: list[int], length: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of pieces ``(item, start, size)`` that hold all items of at most ``length`` tokens."""
    tree = RoomTree(len(sizes), length)
    sequences: dict[int, list[tuple[int, int, int]]] = {}
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        sequences.setdefault(tree.place(sizes[item]), []).append((item, 0, sizes[item]))
    full = sorted(sequences.values(), key=lambda s: -sum(n for *_, n in s))
    gaps = [length - sum(n for *_, n in s) for s in full]
    at = 0
    while full and at < len(full) - 1:
        if gaps[at] < SHORTEST_CUT:
            at += 1
            continue
        item, start, size = full[-1].pop()
        moved = min(size, gaps[at])
        full[at].append((item, start + size - moved, moved))
        gaps[at] -= moved
        if moved < size:
            full[-1].append((item, start, size - moved))
        if not full[-1]:
            full.pop()
    if full and gaps[len(full) - 1] >= SHORTEST_CUT:
        yield from _powers_of_two(full.pop())
    yield from full


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    left = sum(n for *_, n in pieces)
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        own = []
        while room:
            item, start, size = pieces.pop()
            taken = min(size, room)
            own.append((item, start + size - taken, taken))
            room -= taken
            if taken < size:
                pieces.append((item, start, size - taken))
        yield own


class TokenBytes:
    """Token ids of texts, as little-endian 32-bit numbers.

    Where a tokenizer drops white space, words don't affect each other, so
    each distinct word is tokenised once and remembered.
    """

    MOST_WORDS = 1_200_000
    PLAIN = re.compile("([a-zß-öø-ÿ]*)([!-&(-/:-@\\[-`{-~]*)")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = not self.tokenizer.encode(" \n", add_special_tokens=False).ids
        self.words: dict[str, bytes] = {"": b""}
        self.plain: dict[str, bytes] = {"": b""}
        self.spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # The short cut past the tokenizer's own splitting holds for this one only if it gives the same ids.
        probe = "Été größer, straße... (naïve) x|y; OF the!?"
        self.short_cut = self.by_word and all(
            self._plain(m) == self._encode(w) for w in probe.split() if (m := self.PLAIN.fullmatch(w.lower()))
        )

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _plain(self, match: re.Match) -> bytes:
        out = b""
        for part in match.groups():
            ids = self.plain.get(part)
            if ids is None:
                spelled = part if part.isascii() else self.spell.pre_tokenize_str(part)[0][0]
                ids = b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(spelled)])
                self.plain[part] = ids
            out += ids
        return out

    def __call__(self, text: str) -> bytes:
        if not self.by_word:
            return self._encode(text)
        if len(self.words) + len(self.plain) > self.MOST_WORDS:
            self.words, self.plain = {"": b""}, {"": b""}
        known = self.words
        split = text.replace("\n", " ").split(" ")
        for word in set(split).difference(known):
            match = self.PLAIN.fullmatch(word.lower()) if self.short_cut else None
            known[word] = self._plain(match) if match else self._encode(word)
        return b"".join(map(known.__getitem__, split))


def word_tokenizer(folder: str | None = None) -> str:
    """The path of the lower-case word tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 2,
    length: int = 4096,
    with_ids: bool = True,
) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``length`` tokens.

    ``id_col, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and,
    with ``with_ids``, the token ``ids``. A document's tokens are those of its
    text and ``end_id``; ``start`` counts the ones before the piece, and
    ``offset`` is the piece's place in its sequence. ``tokenizer`` is the path
    of a tokenizer file, which only this process needs to reach. A null or empty text is ``end_id`` alone. Repeated
    rows are packed as often as they occur; other columns are ignored.
    """
    fields = docs.select(id_col).schema
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    for name in names:
        fields = fields.add(name, "long")
    if with_ids:
        fields = fields.add("ids", ArrayType(IntegerType()))
    end = np.array([end_id], "<u4").tobytes()
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenBytes(shared.value)
        sequence = TaskContext.get().partitionId() << 40
        rest: list[tuple[object, int, bytes, int]] = []  # id, start, ids, tokens of the document
        rows: list[tuple] = []

        def add(item: tuple, start: int, size: int, offset: int) -> None:
            doc, before, ids, total = item
            ids = ids[4 * start : 4 * (start + size)]
            rows.append((doc, before + start, size, zlib.crc32(ids), total, sequence, offset, ids))

        def flush() -> pa.RecordBatch:
            *columns, ids = zip(*rows)
            arrays = [pa.array(columns[0], fields_arrow)] + [pa.array(c, pa.int64()) for c in columns[1:]]
            if with_ids:
                ends = np.cumsum([0, *columns[2]], dtype=np.int32)
                arrays.append(pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<i4"))))
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, fields.names)

        def close() -> None:
            nonlocal sequence
            for pieces in pack([len(x[2]) // 4 for x in rest], length):
                offset = 0
                for item, start, size in pieces:
                    add(rest[item], start, size, offset)
                    offset += size
                sequence += 1
            rest.clear()

        fields_arrow = None
        for batch in batches:
            fields_arrow = batch.schema.field(0).type
            for part in slices(batch, "_text"):
                for doc, text in zip(part.column(0).to_pylist(), part.column("_text").to_pylist()):
                    ids = tokens(text or "") + end
                    total = len(ids) // 4
                    whole = total - total % length
                    for start in range(0, whole, length):
                        add((doc, 0, ids, total), start, length, 0)
                        sequence += 1
                    if whole < total:
                        rest.append((doc, whole, ids[4 * whole :], total))
                    if len(rest) == GROUP:
                        close()
                    if len(rows) >= 2000:
                        yield flush()
        close()
        if rows:
            yield flush()

    # A fixed random order, so that a task that is run again makes the same sequences.
    dealt = docs.select(id_col, F.col(text_col).alias("_text"), F.xxhash64(id_col, F.lit("deal")).alias("_deal"))
    dealt = dealt.repartition("_deal").sortWithinPartitions("_deal", id_col, F.length("_text")).select(id_col, "_text")
    return dealt.mapInArrow(run, fields)


def packed_documents(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens; ``tokenizers`` is the folder of tokenizer files."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return pack_documents(docs, word_tokenizer(tokenizers), with_ids=False)
