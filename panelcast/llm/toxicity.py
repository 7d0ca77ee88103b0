"""Score texts for toxicity after learning from confirmed toxic examples and unlabelled text.

Texts that nobody has marked as toxic are not all harmless, so they can't serve
as negative examples. Positive-unlabelled learning estimates the risk on
harmless text as that on unlabelled text less the share that its toxic part
must contribute. That difference can't really be below zero; when it gets there
the classifier has started to learn single examples by heart, and the step is
turned around.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from panelcast.llm.workers import Remembered, arrow_batch, slices

WORD = re.compile(r"\w+")
TOXIC_EXAMPLES = 4_000
UNLABELLED_EXAMPLES = 8_000
# Inflected insults share their first letters, so these count as features too.
STEM_LENGTHS = (4, 5)
# A feature has weight if its frequency in toxic and in unlabelled texts differs by so many standard errors.
LEAST_DIFFERENCE = 4.0
STEPS = 500
RATE = 0.1
PENALTY = 1e-5


def features(word: str) -> list[int]:
    """Keys of a word and of its stems."""
    return [zlib.crc32(x.encode()) - 2**31 for x in (word, *(word[:n] + "-" for n in STEM_LENGTHS if len(word) >= n))]


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def text_features(text: str | None) -> list[int]:
    return [key for word in words_of(text) for key in features(word)]


@dataclass(frozen=True)
class Classifier:
    """Logistic weights of features; a text's score adds up over its distinct words."""

    weights: dict[int, float]
    bias: float

    def scorer(self):
        weight = Remembered(lambda word: sum([self.weights.get(key, 0.0) for key in features(word)]))
        return lambda text: float(1 / (1 + np.exp(-np.clip(self.bias + sum([weight[w] for w in words_of(text)]), -30, 30))))


def informative(toxic: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """The features that are clearly more or less frequent in toxic texts, in ascending order."""
    in_toxic, n = np.unique(np.concatenate([np.unique(t) for t in toxic]), return_counts=True)
    in_any, m = np.unique(np.concatenate([np.unique(t) for t in unlabelled]), return_counts=True)
    keys = np.union1d(in_toxic, in_any)
    a, b = np.zeros(len(keys)), np.zeros(len(keys))
    a[np.searchsorted(keys, in_toxic)], b[np.searchsorted(keys, in_any)] = n, m
    shared = (a + b) / (len(toxic) + len(unlabelled))
    error = np.sqrt(shared * (1 - shared) * (1 / len(toxic) + 1 / len(unlabelled))) + 1e-12
    return keys[np.abs(a / len(toxic) - b / len(unlabelled)) >= LEAST_DIFFERENCE * error]


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> Classifier:
    """Minimise the non-negative risk of a logistic classifier over the features of each text.

    `prior` is the share of toxic texts among the unlabelled. Without toxic
    examples every text scores 0.
    """
    if not toxic or not unlabelled or prior <= 0:
        return Classifier({}, -np.inf)
    prior = min(prior, 0.99)
    keys = informative(toxic, unlabelled)
    texts = [*toxic, *unlabelled]
    used = [t[np.isin(t, keys)] for t in texts]
    row = np.repeat(np.arange(len(texts)), [len(t) for t in used])
    column = np.searchsorted(keys, np.concatenate(used))
    positive = np.arange(len(texts)) < len(toxic)
    share = np.where(positive, prior / len(toxic), 1 / len(unlabelled))

    weights, bias = np.zeros(len(keys)), np.log(prior / (1 - prior))
    mean, square = np.zeros(len(keys) + 1), np.zeros(len(keys) + 1)
    for step in range(1, STEPS + 1):
        margin = np.bincount(row, weights[column], len(texts)) + bias
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_harmless = np.logaddexp(0, margin)
        harmless_risk = (share * as_harmless)[~positive].sum() - (share * as_harmless)[positive].sum()
        pull = np.where(positive, -share, share) * chance
        if harmless_risk >= 0:
            slope = pull + np.where(positive, share * (chance - 1), 0)
        else:
            slope = -pull
        gradient = np.append(np.bincount(column, slope[row], len(keys)) + PENALTY * weights, slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        change = RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return Classifier(dict(zip(keys.tolist(), weights.tolist())), float(bias))


def _sample(rows: DataFrame, most: int) -> DataFrame:
    """At most `most` of the ids, chosen by their hash; few more than that are ever sorted."""
    share = min(1.0, 1.5 * most / max(1, rows.count()))
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    return rows.select("doc_id", order.alias("order")).where(F.col("order") <= share * 1_000_000).orderBy("order", "doc_id").limit(most).select("doc_id")


def _features_of(docs: DataFrame, ids: DataFrame) -> list[np.ndarray]:
    """The features of the chosen texts; `ids` is a bounded sample, so it is broadcast and the result fits the caller."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([text_features(t.as_py()) for t in batch.column(0)], pa.list_(pa.int32()))], ["keys"])

    found = docs.join(F.broadcast(ids), "doc_id", "left_semi").select("text").mapInArrow(keys, "keys array<int>").toArrow()["keys"]
    return [np.asarray(x.values, np.int32) for x in found]


def train(docs: DataFrame, labels: DataFrame, *, toxic_examples: int = TOXIC_EXAMPLES, unlabelled_examples: int = UNLABELLED_EXAMPLES) -> Classifier:
    """Fit on bounded samples: texts that `labels` marks as toxic, and texts of `docs` whose labels are not looked at.

    The share of toxic texts is that among the labelled ones.
    """
    marked = docs.select("doc_id").join(labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic"), "doc_id")
    prior = marked.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    toxic = _features_of(docs, _sample(marked.where(F.col("toxic") == 1), toxic_examples))
    unlabelled = _features_of(docs, _sample(docs.select("doc_id"), unlabelled_examples))
    return fit(toxic, unlabelled, prior)


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """`doc_id` and `score` (0 to 1, higher: likelier toxic) of every row, from its whole text alone.

    A null or empty text gets the score of a text without known words. Other
    columns are ignored, repeated rows are scored each for itself, an empty
    table gives no rows.
    """
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), StructField("score", DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, arrow = classifier.scorer(), to_arrow_schema(schema)
        for batch in slices(batches):
            yield arrow_batch(arrow, batch.column(0), [scorer(text.as_py()) for text in batch.column(1)])

    return docs.select("doc_id", "text").mapInArrow(scored, schema)
