"""Encoding texts into the pieces of a SentencePiece BPE model, and back, in time proportional to their length.

Byte-pair merging has one result, and that of a prefix ends in one token. A
token can follow another only if merging their joined letters gives the two
again. So a table of the last token of every prefix is filled from left to
right: an automaton names all pieces that end at a letter, and the one that
can follow the last token of the prefix before it is entered. The tokens are
then read off the table backwards. No merge queue is needed, however long a
text without spaces is.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from autoscope.llm.hashing import slices

SPACE = "▁"
# One letter, and a run of what is neither a letter nor a space.
LETTER, OTHER = r"[^\W\d_¹²³]", rf"[^\w{SPACE}]+|[\d_¹²³]+"


class PieceModel(NamedTuple):
    """What encoding and decoding need to know of a model file."""

    scores: dict[str, float]  # of the pieces that merging can make
    ids: dict[str, int]
    byte_ids: list[int]
    begin: int
    end: int
    spelled: list[bytes]  # the bytes that each id stands for


def read_model(path: str) -> PieceModel:
    """The model in a file, which must be of the BPE kind, with byte fallback, and leave letters as they are."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kinds, normal = model.SentencePiece, model.normalizer_spec
    known = {kinds.NORMAL, kinds.UNKNOWN, kinds.CONTROL, kinds.BYTE}
    if (
        model.trainer_spec.model_type != model.trainer_spec.BPE
        or not model.trainer_spec.byte_fallback
        or model.trainer_spec.treat_whitespace_as_suffix
        or normal.precompiled_charsmap
        or normal.remove_extra_whitespaces
        or not normal.add_dummy_prefix
        or model.trainer_spec.unk_id != 0
        or any(p.type not in known for p in model.pieces)
        or not {c for p in model.pieces if p.type == kinds.NORMAL for c in p.piece} <= {p.piece for p in model.pieces}
    ):
        raise ValueError(f"{path}: only BPE models with byte fallback and without normalisation can be read")
    ids = {p.piece: i for i, p in enumerate(model.pieces)}
    spelled = []
    for p in model.pieces:
        if p.type == kinds.NORMAL:
            spelled.append(p.piece.replace(SPACE, " ").encode())
        elif p.type == kinds.BYTE:
            spelled.append(bytes([int(p.piece[3:5], 16)]))
        else:
            spelled.append(model.trainer_spec.unk_surface.encode() if p.type == kinds.UNKNOWN else b"")
    return PieceModel(
        {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL},
        {p.piece: ids[p.piece] for p in model.pieces if p.type == kinds.NORMAL},
        [ids[f"<0x{b:02X}>"] for b in range(256)],
        model.trainer_spec.bos_id,
        model.trainer_spec.eos_id,
        spelled,
    )


class PieceEncoder:
    """Piece ids of texts, as little-endian 32-bit numbers, without begin and end.

    Words and pairs of pieces are remembered. A copy that is sent to a task
    starts empty, and all later tasks of the same worker share it.
    """

    # Words and pairs that are remembered, and the longest such word.
    MOST_KNOWN, LONGEST_KNOWN = 300_000, 64

    def __init__(self, model: PieceModel):
        import ahocorasick

        self.model = model
        self.automaton = ahocorasick.Automaton()
        for piece in model.scores:
            self.automaton.add_word(piece, (model.ids[piece], len(piece)))
        self.automaton.make_automaton()
        self.pieces = {i: piece for piece, i in model.ids.items()} | {0: ""}
        self.words: dict[str, bytes] = {}
        self.follows: dict[int, bool] = {}
        # No merge reaches across a place where no piece has such neighbours. So if pieces hold spaces only in front, and
        # letters only among letters, texts fall into words there.
        pairs = {p[i : i + 2] for p in model.scores for i in range(len(p) - 1)}
        letter = re.compile(LETTER).match
        mixed = any(b == SPACE != a or (a != SPACE and bool(letter(a)) != bool(letter(b))) for a, b in pairs)
        self.split = re.compile("(?s).+" if mixed else f"{SPACE}*(?:{LETTER}+|(?:{OTHER})+)|{SPACE}+")

    def __reduce__(self):
        return PieceEncoder, (self.model,)

    def merge(self, letters: str) -> list[str]:
        """What byte-pair merging makes of a few letters: the best-scored neighbours first, the left of equals."""
        parts, scores = list(letters), self.model.scores
        while True:
            made = [(-scores[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in scores]
            if not made:
                return parts
            at = min(made)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def can_follow(self, before: int, piece: int) -> bool:
        """Whether a piece can stand behind another, or behind a place that no merge crosses (0)."""
        tokens = [t for t in (self.pieces[before], self.pieces[piece]) if t]
        return self.merge("".join(tokens)) == tokens

    def encode_word(self, word: str) -> bytes:
        follows, size = self.follows, len(self.pieces)
        # The id and length of the last token of every prefix; a letter that is no piece has id 0 and merges with nothing.
        last = [(0, 0)]
        for at, token in self.automaton.iter(word):
            filled = len(last)
            if at + 1 < filled:
                continue
            while filled <= at:
                last.append((0, 1))
                filled += 1
            pair = last[at + 1 - token[1]][0] * size + token[0]
            fits = follows.get(pair)
            if fits is None:
                if len(follows) > self.MOST_KNOWN:
                    follows.clear()
                fits = follows[pair] = self.can_follow(*divmod(pair, size))
            if fits:
                last.append(token)
        last.extend([(0, 1)] * (len(word) + 1 - len(last)))
        ids, at = [], len(word)
        while at:
            token, length = last[at]
            at -= length
            ids.extend([token] if token else [self.model.byte_ids[b] for b in reversed(word[at].encode())])
        return np.array(ids[::-1], "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if not text:
            return b""
        known = self.words
        split = self.split.findall(SPACE + text.replace(" ", SPACE))
        out = []
        for word in split:
            ids = known.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(word) <= self.LONGEST_KNOWN:
                    if len(known) > self.MOST_KNOWN:
                        known.clear()
                    known[word] = ids
            out.append(ids)
        return b"".join(out)


def decode_ids(model: PieceModel, ids: list[int]) -> str:
    """The text that ids stand for, without the space that encoding puts before it."""
    spelled = b"".join(map(model.spelled.__getitem__, ids))
    first = next((i for i in ids if model.spelled[i]), None)
    return spelled[first is not None and model.spelled[first][:1] == b" " :].decode("utf-8", "replace")


@F.arrow_udf(StringType())
def ids_sha256(ids: pa.Array) -> pa.Array:
    """The SHA-256 of each list, as little-endian unsigned 32-bit numbers, in lower-case hexadecimal."""
    return pa.array([sha256(np.asarray(x.values).astype("<u4").tobytes()).hexdigest() for x in ids])


def piece_model(folder: str | None = None) -> str:
    """The path of the piece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def id_lists(ids: list[bytes]) -> pa.ListArray:
    """A list column from each row's 32-bit ids."""
    ends = np.cumsum([0, *[len(x) // 4 for x in ids]], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<i4")))


def encode_texts(docs: DataFrame, model: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the piece ids of each whole text, between the begin and end ids.

    ``model`` is the path of a model file, which only this process needs to
    reach. A null or empty text has the begin and end ids alone. Equal rows
    get equal ids, and an empty table gives an empty one; a column named
    ``ids_col`` is replaced, all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceEncoder(read_model(model)))

    kept = [c for c in docs.columns if c != ids_col]
    fields = docs.select(*kept).schema.add(ids_col, ArrayType(IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value
        begin, end = (np.array([i], "<u4").tobytes() for i in (encode.model.begin, encode.model.end))
        for batch in batches:
            for part in slices(batch, 0, 1 << 20):
                ids = id_lists([begin + encode(text or "") + end for text in part.column(0).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns[1:], ids], fields.names)

    return docs.select(text_col, *kept).mapInArrow(run, fields)


def decode_texts(rows: DataFrame, model: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``rows`` with the text that their ids stand for; a null list gives an empty text.

    A column named ``text_col`` is replaced, all others stay.
    """
    shared = rows.sparkSession.sparkContext.broadcast(read_model(model))

    @F.arrow_udf(StringType())
    def decode(lists: pa.Array) -> pa.Array:
        # Arrow makes an object of its own for each id of a list, numpy a plain number.
        ids = (x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else [] for x in lists)
        return pa.array([decode_ids(shared.value, x) for x in ids], pa.string())

    return rows.withColumn(text_col, decode(ids_col))


def document_pieces(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to; ``tokenizers`` is the folder of model files."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    model = piece_model(tokenizers)
    decoded = decode_texts(encode_texts(docs, model).drop("text"), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
