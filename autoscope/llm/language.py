"""Language identification by averaged subword embeddings.

A text's runs of three and four bytes within its words are hashed to
embeddings; their average goes through a linear layer and a softmax. The
model is fitted with stochastic gradient descent in numpy on a bounded sample.
A temperature and the score below which a text is rejected are calibrated on
sample texts left out of the fit.

Averaging and the linear layer are both linear, so for prediction they are
folded into one table with a row of class scores for each subword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoscope.llm.hashing import Texts, slices, text_bytes
from autoscope.llm.samples import held_out, labelled_sample

BUCKET_BITS = 16
UNKNOWN = "und"
# Bytes as they are read: A-Z as a-z, other ASCII characters as the edge of a word.
_LETTERS = np.array([b | 0x20 if chr(b).isalpha() or b >= 0x80 else 0x20 for b in range(128)] + [*range(128, 256)], np.uint32)


def subwords(texts: Texts) -> Iterator[np.ndarray]:
    """The subword buckets of each text."""
    b = _LETTERS[texts.data]
    three = b[:-2] | (b[1:-1] << np.uint32(8)) | (b[2:] << np.uint32(16))
    four = three[:-1] | (b[3:] << np.uint32(24))
    shift = np.uint32(32 - BUCKET_BITS)
    three = (three * np.uint32(2654435761)) >> shift
    four = ((four ^ (four >> np.uint32(15))) * np.uint32(2246822519)) >> shift
    for start, end in zip(texts.offsets, texts.offsets[1:]):
        yield np.concatenate((three[start : max(end - 2, start)], four[start : max(end - 3, start)]))


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # subword bucket x language
    bias: np.ndarray
    temperature: float
    reject_below: float

    # Evidence that every text starts with: short texts stay unsure.
    PRIOR = 8

    def logits(self, buckets: np.ndarray) -> np.ndarray:
        if not len(buckets):
            return self.bias
        return self.scores[buckets].sum(axis=0, dtype=np.float64) / (len(buckets) + self.PRIOR) + self.bias

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        e = np.exp((logits - logits.max(axis=-1, keepdims=True)) * self.temperature)
        return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[str], languages: list[str], *, size: int = 16, epochs: int = 8, rate: float = 0.5, seed: int = 5) -> LanguageModel:
    """A model from labelled texts; every fifth is left for calibration."""
    names = sorted(set(languages))
    target = np.array([names.index(x) for x in languages], np.int64)
    rng = np.random.default_rng(seed)
    features = []
    for text in texts:
        buckets = next(subwords(text_bytes(pa.array([text]))))
        values, counts = np.unique(buckets, return_counts=True)
        features.append((values, (counts / max(len(buckets), 1)).astype(np.float32)))
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, size)).astype(np.float32)
    layer = np.zeros((size, len(names)), np.float32)
    learn = [i for i in range(len(texts)) if i % 5 or len(texts) < 50]
    check = [i for i in range(len(texts)) if i % 5 == 0]
    steps = epochs * len(learn)
    for step in range(steps):
        if step % len(learn) == 0:
            rng.shuffle(learn)
        i = learn[step % len(learn)]
        values, weights = features[i]
        if not len(values):
            continue
        now = rate * (1 - step / steps)
        own = vectors[values]
        mean = weights @ own
        logits = mean @ layer
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[target[i]] -= 1
        back = layer @ error
        layer -= now * np.outer(mean, error)
        # Weights add up to one; the square root lets rare subwords learn too.
        vectors[values] = own - now * np.outer(np.sqrt(weights), back)
    model = LanguageModel(names, vectors @ layer, np.zeros(len(names)), 1.0, 0.0)
    held = np.array([model.logits(next(subwords(text_bytes(pa.array([texts[i]]))))) for i in check])
    truth = target[check]
    losses = {}
    for model.temperature in (0.5, 1, 1.5, 2, 3, 4, 6, 8):
        losses[model.temperature] = -np.log(model.probabilities(held)[np.arange(len(truth)), truth] + 1e-9).mean()
    model.temperature = min(losses, key=losses.get)
    # At most one in a thousand texts of a known language is rejected, and none that is likelier than not.
    model.reject_below = float(min(0.5, np.quantile(model.probabilities(held).max(axis=1), 0.001)))
    return model


def learn_languages(docs: DataFrame, per_language: int = 500) -> LanguageModel | None:
    """A model fitted on up to ``per_language`` documents of each ``lang``; None if there are none."""
    rows = labelled_sample(docs, docs, "lang", per_language).orderBy(F.xxhash64("text"), "label").collect()
    return fit([r.text for r in rows], [r.label for r in rows]) if rows else None


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``lang_rejected``.

    Texts that are null or hold no letter are ``und``, with score 0, and
    rejected; so is everything without a model. Whole texts are read. Columns
    of ``docs`` with these names are replaced; rows keep their number.
    """
    names = ["lang_pred", "score", "lang_rejected"]
    kept = docs.select(*[c for c in docs.columns if c not in names])
    kept = kept.withColumn("_text", F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)))
    fields = kept.drop("_text").schema
    for name, kind in zip(names, ("string", "double", "boolean")):
        fields = fields.add(name, kind)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text", 2 << 20):
                text = part.column("_text")
                best = [(UNKNOWN, 0.0, True)] * part.num_rows
                if model:
                    given = text.is_valid().to_numpy(zero_copy_only=False)
                    logits = np.array([model.logits(x) for x in subwords(text_bytes(text))])
                    shares = model.probabilities(logits)
                    top = shares.argmax(axis=1)
                    best = [
                        (model.languages[k], float(s[k]), bool(s[k] < model.reject_below)) if ok else (UNKNOWN, 0.0, True)
                        for k, s, ok in zip(top, shares, given)
                    ]
                found = [pa.array(x, t) for x, t in zip(zip(*best), (pa.string(), pa.float64(), pa.bool_()))]
                yield pa.RecordBatch.from_arrays(part.columns[:-1] + found, part.schema.names[:-1] + names)

    return kept.mapInArrow(predict, fields)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    found = identify(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "lang_rejected")
