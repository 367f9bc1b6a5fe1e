"""Aligning the tokens that two tokenizers make of the same text.

Both token lists spell the same bytes, so a token is placed by the number of
bytes up to its end. The ends that both lists share cut the text into the
smallest groups of whole tokens on either side, and the tokens that end there
are linked. Many texts are aligned at once, as if they were one.

Of two tokens that end together one is the ending of the other. So the two
vocabularies bound the number of different links, however large the corpus:
their counts can be sent to every task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, StringType

from autoscope.llm.hashing import slices, text_bytes
from autoscope.llm.pieces import SPACE, piece_model, read_model
from autoscope.session import materialize, settings

# The rule by which byte-level tokenizers cut a text before merging.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Rows whose links are summed at once; a batch may hold millions of links.
ROWS = 200
# Bytes of texts or links that Spark hands to Python at once. By default it counts only rows, and those of long texts
# fill a task's memory several times: in Spark, on the way and in Python.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


class Alignment(NamedTuple):
    """The tokens of consecutive texts by both tokenizers, and the number of tokens up to the end of each group.

    Those of text i are at ``left_first[i]:left_first[i + 1]``, and so on.
    """

    left_ids: np.ndarray
    right_ids: np.ndarray
    left_ends: np.ndarray
    right_ends: np.ndarray
    left_first: np.ndarray
    right_first: np.ndarray
    group_first: np.ndarray


def _lists(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(first.astype(np.int32), values.astype(np.int32))


def _own_ends(ends: np.ndarray, first: np.ndarray, group_first: np.ndarray) -> pa.ListArray:
    """Ends counted from the beginning of each text."""
    return _lists(ends - np.repeat(first[:-1], np.diff(group_first)), group_first)


IDS = ArrayType(IntegerType())
#: Columns made of an alignment: their type, and the values for all its texts.
Results = dict[str, tuple[DataType, Callable[[Alignment], pa.Array]]]
ALL_LISTS: Results = {
    "left_ids": (IDS, lambda x: _lists(x.left_ids, x.left_first)),
    "right_ids": (IDS, lambda x: _lists(x.right_ids, x.right_first)),
    "left_ends": (IDS, lambda x: _own_ends(x.left_ends, x.left_first, x.group_first)),
    "right_ends": (IDS, lambda x: _own_ends(x.right_ends, x.right_first, x.group_first)),
}


def read_byte_tokenizer(path: str) -> dict[bytes, int]:
    """The bytes and id of every token in a byte-level BPE tokenizer file."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # Files spell each byte as one visible letter: itself if visible in Latin-1, else the next one from 256 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    vocabulary = {bytes(map(byte.__getitem__, t)): i for t, i in model["vocab"].items() if set(t) <= byte.keys()}
    made = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if made != sorted(made):
        raise ValueError(f"{path}: tokens must be numbered in the order of their merges")
    tokens = set(made) | {vocabulary[bytes([b])] for b in range(256)}
    return {t: i for t, i in vocabulary.items() if i in tokens}


def _sizes(tokens: dict[int, bytes]) -> np.ndarray:
    sizes = np.zeros(max(tokens) + 1, np.int64)
    sizes[list(tokens)] = [len(t) for t in tokens.values()]
    return sizes


def align(left: list[list[int]], right: list[list[int]], left_sizes: np.ndarray, right_sizes: np.ndarray) -> Alignment:
    """Aligns the token ids of each text, given the number of bytes that every id stands for."""
    firsts = [np.cumsum([0, *map(len, ids)]) for ids in (left, right)]
    a, b = (np.fromiter(chain.from_iterable(ids), np.int64, first[-1]) for ids, first in zip((left, right), firsts))
    # Both spell the same bytes, so ends of different texts never meet.
    left_at, right_at = np.cumsum(left_sizes[a]), np.cumsum(right_sizes[b])
    left_ends, right_ends = np.flatnonzero(np.isin(left_at, right_at)) + 1, np.flatnonzero(np.isin(right_at, left_at)) + 1
    return Alignment(a, b, left_ends, right_ends, *firsts, np.searchsorted(left_ends, firsts[0], "right"))


def align_texts(
    docs: DataFrame, byte_tokenizer: str, model: str, text_col: str = "text", results: Results = ALL_LISTS
) -> DataFrame:
    """``docs`` with the tokens of a byte-level tokenizer (left) and a piece model (right), cut into groups.

    Adds ``left_ids, right_ids`` and ``left_ends, right_ends``, the number of
    tokens up to the end of each group, or the ``results`` asked for. Both
    tokenizers read a space and the text. A text that is null or empty, or
    that the piece model doesn't spell byte for byte, has no tokens. Paths
    need to be reachable from this process only. Equal rows get equal
    results, an empty table gives an empty one, and columns with the added
    names are replaced.
    """
    context = docs.sparkSession.sparkContext
    with open(model, "rb") as file:
        shared = context.broadcast((read_byte_tokenizer(byte_tokenizer), file.read(), read_model(model).spelled))
    kept = [c for c in docs.columns if c not in results]
    fields = docs.select(*kept).schema
    for name, (kind, _) in results.items():
        fields = fields.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        ranks, pieces, spelled = shared.value
        left = tiktoken.Encoding("left", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        right = SentencePieceProcessor(model_proto=pieces)
        left_sizes, right_sizes = _sizes({i: t for t, i in ranks.items()}), _sizes(dict(enumerate(spelled)))

        for batch in batches:
            for part in slices(batch, 0, 1 << 20):
                # Byte-level tokens always spell their text; the pieces do, but that this letter is their space.
                texts = ["" if not text or SPACE in text else text for text in part.column(0).to_pylist()]
                found = align(
                    [left.encode_ordinary(" " + text) if text else [] for text in texts],
                    [right.encode(text) if text else [] for text in texts],
                    left_sizes,
                    right_sizes,
                )
                made = [make(found) for _, make in results.values()]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *made], fields.names)

    return docs.select(text_col, *kept).mapInArrow(run, fields)


def groups_texts(found: Alignment) -> Iterator[bytes]:
    """The groups of each text in order, as in ``1,2|7;3|8,9``: left ids, a bar, right ids."""
    # Every id is spelled with what follows it: a comma, or a bar or semicolon at the end of its side of a group.
    n = 1 + max(found.left_ids.max(initial=0), found.right_ids.max(initial=0))
    numbers = pa.array(np.arange(n)).cast(pa.string())
    spelled = pa.concat_arrays([pc.binary_join_element_wise(numbers, end, "") for end in ",|;"]).cast(pa.large_string())
    left, right = found.left_ids.copy(), found.right_ids.copy()
    left[found.left_ends - 1] += n
    right[found.right_ends - 1] += 2 * n
    # A left token stands behind the right ones of the groups before, a right token behind the left ones of its own group too.
    before = np.concatenate(([0], found.right_ends[:-1]))[: len(found.right_ends)]
    order = np.empty(len(left) + len(right), np.int64)
    order[np.arange(len(left)) + np.repeat(before, np.diff(found.left_ends, prepend=0))] = left
    order[np.arange(len(right)) + np.repeat(found.left_ends, np.diff(found.right_ends, prepend=0))] = right
    data, offsets = text_bytes(spelled.take(pa.array(order)))
    ends = offsets[found.left_first + found.right_first]
    for a, b in zip(ends, ends[1:]):
        yield data[a : max(a, b - 1)].tobytes()


def groups_digests(found: Alignment) -> pa.Array:
    """The SHA-256 of each text's groups; empty if there are no tokens."""
    return pa.array([sha256(groups).hexdigest() if groups else "" for groups in groups_texts(found)], pa.string())


#: Numbers of tokens, groups and links, a digest of the groups, and the ids that each link joins.
SUMMARY: Results = {
    "n_a": (LongType(), lambda x: pa.array(np.diff(x.left_first))),
    "n_b": (LongType(), lambda x: pa.array(np.diff(x.right_first))),
    "n_groups": (LongType(), lambda x: pa.array(np.diff(x.group_first))),
    "n_links": (LongType(), lambda x: pa.array(np.diff(x.group_first))),
    "groups_sha256": (StringType(), groups_digests),
    "left": (IDS, lambda x: _lists(x.left_ids[x.left_ends - 1], x.group_first)),
    "right": (IDS, lambda x: _lists(x.right_ids[x.right_ends - 1], x.group_first)),
}


def link_counts(linked: DataFrame) -> DataFrame:
    """``left, right, n, best``: how often two ids are linked, and whether no left id is linked more with the right one.

    ``linked`` has the array columns ``left`` and ``right``.
    """
    links = linked.select(F.explode(F.arrays_zip("left", "right")).alias("link")).select("link.left", "link.right")
    counts = links.groupBy("left", "right").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("right")))


def link_sums(left: pa.ListArray, right: pa.ListArray, codes: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
    """The sum over each row's links of every weight; ``codes`` are the links that have weights, in order."""
    sums = np.zeros((len(weights), len(left)), np.int64)
    for row in range(0, len(left), ROWS):
        a, b = left.slice(row, ROWS), right.slice(row, ROWS)
        at = np.searchsorted(codes, (a.flatten().to_numpy().astype(np.int64) << 32) | b.flatten().to_numpy())
        ends = np.cumsum([0, *a.value_lengths().to_pylist()])
        for own, weight in zip(sums, weights):
            own[row : row + ROWS] = np.diff(np.concatenate(([0], np.cumsum(weight[at])))[ends])
    return sums


def with_link_sums(summaries: DataFrame, counts: DataFrame) -> DataFrame:
    """Each row's sum of the corpus-wide counts of its links, and how many of them are the best of their right id."""
    # One of two linked tokens is the ending of the other, so this table is bounded by the vocabularies.
    table = counts.toArrow()
    code = (table["left"].to_numpy().astype(np.int64) << 32) | table["right"].to_numpy()
    order = np.argsort(code)
    number, best = table["n"].to_numpy()[order], table["best"].to_numpy()[order].astype(np.int64)
    shared = summaries.sparkSession.sparkContext.broadcast((code[order], number, best))
    kept = [c for c in summaries.columns if c not in ("left", "right")]
    fields = summaries.select(*kept).schema.add("n_best", "long").add("count_sum", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, number, best = shared.value
        for batch in batches:
            sums = link_sums(batch.column("left"), batch.column("right"), codes, [best, number])
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + list(map(pa.array, sums)), fields.names)

    return summaries.mapInArrow(run, fields)


def document_alignments(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document; ``tokenizers`` is the folder of their files."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align_texts(docs, os.path.join(folder, "byte_bpe_50k.json"), piece_model(folder), results=SUMMARY)
    with settings(spark, SMALL_BATCHES):
        # Read twice, for the counts and for the sums.
        summaries = materialize(aligned.drop("text"), "aligned_documents")
        # Written here, since the setting holds for what runs in this block.
        return materialize(with_link_sums(summaries, link_counts(summaries)), "document_alignments")
