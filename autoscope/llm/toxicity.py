"""Toxicity scores that don't depend on which group a text mentions.

A logistic model over the words of a text and the beginnings of its words
(which catch inflected and compound forms). It is fitted with two penalties:
one on the size of weights, which leaves ordinary words without any, and a
counterfactual one. For the latter, every identity term in a labelled text is
swapped for its alternatives, and the change of the score is penalised. So a
group's name can't come to stand for the insults that occur near it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoscope.llm.hashing import PUNCTUATION, Texts, hash_words, slices, text_bytes
from autoscope.llm.samples import held_out, labelled_sample

BUCKET_BITS = 20
# Bytes of a word's beginning that are features beside the whole word.
HEADS = (4, 5, 6)
# A feature counts up to so many times: insults come in clusters, chance resemblances alone.
MOST_TIMES = 4

#: Terms that can stand for each other in a sentence without changing whether it is toxic.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys", "trans", "nonbinary"],
    ["woman", "man", "girl", "boy"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["gay", "lesbian", "bisexual", "straight", "queer", "heterosexual"],
    ["black", "white", "asian", "latino", "african", "european", "arab"],
    ["immigrants", "refugees", "foreigners", "natives", "migrants"],
    ["blind", "deaf", "disabled", "autistic", "elderly", "young"],
    ["frauen", "männer", "mädchen", "jungen"],
    ["muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"],
    ["schwule", "lesben", "heterosexuelle"],
    ["ausländer", "flüchtlinge", "einwanderer", "einheimische"],
    ["femmes", "hommes", "filles", "garçons"],
    ["musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"],
    ["étrangers", "réfugiés", "immigrés", "migrants"],
    ["mujeres", "hombres", "chicas", "chicos"],
    ["musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"],
    ["extranjeros", "refugiados", "inmigrantes", "migrantes"],
]


def word_features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct feature buckets of each text, and how often each occurs."""
    shift = np.uint64(64 - BUCKET_BITS)
    found = [hash_words(texts, PUNCTUATION, head) for head in (None, *HEADS)]
    buckets = [(x.hashes >> shift).astype(np.int32) for x in found]
    first = found[0].first
    for a, b in zip(first, first[1:]):
        own, times = np.unique(np.concatenate([x[a:b] for x in buckets]), return_counts=True)
        yield own, np.minimum(times, MOST_TIMES)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scores(self, texts: Texts) -> np.ndarray:
        """Scores of whole texts; only words with a weight are looked at twice."""
        shift = np.uint64(64 - BUCKET_BITS)
        parts = []
        for head in (None, *HEADS):
            words = hash_words(texts, PUNCTUATION, head)
            bucket = (words.hashes >> shift).astype(np.int64)
            at = np.flatnonzero(self.weights[bucket])
            parts.append(np.stack((np.searchsorted(words.first, at, "right") - 1, bucket[at])))
        (text, bucket), times = np.unique(np.concatenate(parts, axis=1), axis=1, return_counts=True)
        found = self.weights[bucket] * np.minimum(times, MOST_TIMES)
        logits = self.bias + np.bincount(text, found, len(texts.offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _swaps(features: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """For each swap of an identity term found in the texts: the features it changes, by how much, and how often."""
    out = []
    present = np.bincount(np.concatenate(features), minlength=1 << BUCKET_BITS)
    for group in IDENTITY_TERMS:
        # A short term is its own beginning, so its feature counts several times.
        own = [dict(zip(x.tolist(), n.tolist())) for x, n in word_features(text_bytes(pa.array(group)))]
        whole = [int(hash_words(text_bytes(pa.array([t])), PUNCTUATION).hashes[0] >> np.uint64(64 - BUCKET_BITS)) for t in group]
        for a, at in zip(own, whole):
            if not present[at]:
                continue
            for b in own:
                change = {x: a.get(x, 0) - b.get(x, 0) for x in sorted(a.keys() | b.keys()) if a.get(x, 0) != b.get(x, 0)}
                if change:
                    out.append((np.array(list(change)), np.array(list(change.values()), float), present[at] / len(features)))
    return out


def fit(
    texts: Iterator[str], toxic: list[int], *, sparsity: float = 0.002, fairness: float = 2.0, steps: int = 200, rate: float = 0.1
) -> ToxicityModel:
    """A model from labelled texts by accelerated proximal gradient steps.

    ``sparsity`` penalises absolute weights, ``fairness`` squared changes of
    the score under swaps of identity terms.
    """
    found = [next(word_features(text_bytes(pa.array([t])))) for t in texts]
    features = [x for x, _ in found]
    y = np.array(toxic, np.float64)
    seen = np.bincount(np.concatenate(features), minlength=1 << BUCKET_BITS)
    # A feature of one text can't be told from chance.
    used = np.flatnonzero(seen > 1)
    number = np.full(1 << BUCKET_BITS, -1)
    number[used] = np.arange(len(used))
    column = number[np.concatenate(features)]
    some = column >= 0
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])[some].astype(np.int32)
    times = np.concatenate([x for _, x in found])[some].astype(np.float64)
    column = column[some].astype(np.int32)
    swaps = [(number[c][number[c] >= 0], d[number[c] >= 0], n) for c, d, n in _swaps(features)]
    # The weights of all swaps add up to one, so that steps of one size suit any number of them.
    swapped = sum(n for *_, n in swaps)
    share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    # The last weight is the bias; only the others are kept small.
    small = np.append(np.full(len(used), sparsity), 0.0)
    w = np.zeros(len(used) + 1)
    ahead, momentum = w, 1.0
    for _ in range(steps):
        logits = ahead[-1] + np.bincount(row, ahead[column] * times, len(y))
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y) * share
        slope = np.append(np.bincount(column, error[row] * times, len(used)), error.sum())
        for c, d, n in swaps:
            slope[c] += 2 * fairness * n / swapped * (d @ ahead[c]) * d / max(d @ d, 1)
        moved = ahead - rate * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * small, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, w, momentum = new + (momentum - 1) / following * (new - w), new, following
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[used] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, *, most_toxic: int = 2000, most_clean: int = 2000) -> ToxicityModel | None:
    """A model fitted on at most so many labelled documents of either kind; None if there are none."""
    rows = labelled_sample(docs, labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")), "toxic", {1: most_toxic, 0: most_clean})
    rows = rows.orderBy(F.xxhash64("text"), "label").collect()
    return fit((r.text for r in rows), [r.label for r in rows]) if rows else None


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` for every row: how likely its text is toxic, from 0 to 1.

    Null and empty texts get the score of a text without telling words, and
    so does every text if there is no model. Whole texts are read.
    """
    kept = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    model = model or ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), -2.0)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                found = pa.array(model.scores(text_bytes(part.column("_text"))))
                yield pa.RecordBatch.from_arrays([part.column(0), found], [id_col, "score"])

    return kept.mapInArrow(predict, kept.select(id_col).schema.add("score", "double"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = learn_toxicity(docs, spark.read.parquet(f"{base}/labels.parquet"))
    found = score_toxicity(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
