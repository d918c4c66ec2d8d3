"""Score how likely a text is toxic, from labelled texts.

A linear classifier over the character n-grams of words. Each n-gram's presence is
scaled by its naive Bayes log-count ratio (how much likelier it is in toxic than in
clean texts), and a logistic regression weighs the scaled features. N-grams whose
ratio is within chance of zero would add nothing but noise and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkhaus.llm.arrow import MEMO_WORDS, map_batches, raw_texts, slices
from chunkhaus.session import ensure_importable, fresh_folder

#: Lengths of the n-grams, with a space at either end of a word.
LENGTHS = (4, 5)
#: N-grams are hashed to this many features.
FEATURES = 1 << 18
#: Labelled rows the classifier is fitted on, at most: those with the smallest hashes of their id.
MAX_LABELLED = 50_000
#: Standard errors that a feature's log-count ratio must lie from zero.
MIN_DEVIATION = 5.0
#: Weight of the squared coefficients in the fit, for each labelled row.
RIDGE = 1e-4
#: Steps of the fit, at most, and the relative change of its loss at which it ends.
MAX_STEPS = 200
TOLERANCE = 1e-6


class WordFeatures(dict):
    """Feature numbers of a word's n-grams, of those in ``chosen`` if it is given."""

    def __init__(self, chosen: set[int] | None = None):
        self.chosen = chosen

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        padded = f" {word.decode('utf-8', 'replace')} "
        found = {crc32(padded[i : i + n].encode()) % FEATURES for n in LENGTHS for i in range(len(padded) - n + 1)}
        found = tuple(found if self.chosen is None else found & self.chosen)
        if len(self) > MEMO_WORDS:
            self.clear()
        if len(word) < 64:
            self[word] = found
        return found

    def of(self, text: bytes) -> set[int]:
        """The features of a whole text, A-Z taken as lower case."""
        return set().union(*map(self.__getitem__, set(text.lower().split())))


@dataclass(frozen=True)
class ToxicityModel:
    """What each feature's presence adds to the log-odds, and the log-odds of a text without any."""

    weights: dict[int, float]
    bias: float


def _presence_counts(labelled: DataFrame) -> DataFrame:
    """For every feature, the number of toxic and of clean texts that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = WordFeatures(), np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            for part in slices(batch):
                for text, toxic in zip(raw_texts(part), part.column("toxic").to_pylist()):
                    counts[toxic, list(words.of(text))] += 1
        held = np.flatnonzero(counts.sum(axis=0))
        for start in range(0, len(held), 10_000):
            some = held[start : start + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, counts[::-1, some])], names=["feature", "toxic", "clean"])

    rows = labelled.mapInArrow(count, "feature long, toxic long, clean long")
    return rows.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _present_features(labelled: DataFrame, features: list[int]) -> DataFrame:
    """``toxic`` of each text and ``held``, those of ``features`` that it holds, as words."""
    names = set(features)
    memo: list[WordFeatures] = []

    def present(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not memo:
            memo.append(WordFeatures(names))
        held = [list(map(str, memo[0].of(text))) for text in raw_texts(batch)]
        return pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(held, pa.list_(pa.string()))], names=["toxic", "held"])

    return map_batches(labelled, present, "toxic int, held array<string>")


def _fit_weights(labelled: DataFrame, ratios: dict[int, float]) -> tuple[list[float], float]:
    """The weight of each feature's presence and the bias, fitted over the rows where they lie."""
    spark = labelled.sparkSession
    work = fresh_folder(spark, "labelled-features")
    _present_features(labelled, list(ratios)).write.parquet(work)
    counter = CountVectorizerModel.from_vocabulary(list(map(str, ratios)), inputCol="held", outputCol="present").setBinary(True)
    scaler = ElementwiseProduct(scalingVec=Vectors.dense(list(ratios.values())), inputCol="present", outputCol="features")
    fit = LogisticRegression(labelCol="toxic", regParam=RIDGE, standardization=False, maxIter=MAX_STEPS, tol=TOLERANCE)
    model = fit.fit(scaler.transform(counter.transform(spark.read.parquet(work))))
    return (model.coefficients.toArray() * np.array(list(ratios.values()))).tolist(), model.intercept


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from the texts of ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``max_labelled`` labels are used, so they can be broadcast to the texts.
    Only the counts of significant features reach the driver; the texts' features stay in
    Spark, which fits the weights over them. Rows with a null id or label are left out.
    Without labels of both kinds, or without significant features, all texts get the
    same score; without any labels the model calls nothing toxic.
    """
    ensure_importable(docs.sparkSession)
    usable = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    classes = dict(chosen.groupBy("toxic").count().collect())
    toxic, clean = (F.col(name) + 0.5 for name in ("toxic", "clean"))
    ratio = F.log(toxic / (classes.get(1, 0) + 1)) - F.log(clean / (classes.get(0, 0) + 1))
    counts = _presence_counts(labelled).withColumn("ratio", ratio)
    kept = counts.where(F.abs("ratio") > MIN_DEVIATION * F.sqrt(1 / toxic + 1 / clean)).select("feature", "ratio")
    ratios = dict(sorted(map(tuple, kept.collect())))
    if len(classes) < 2 or not ratios:
        return ToxicityModel({}, float(np.log((classes.get(1, 0) + 0.5) / (classes.get(0, 0) + 1.5))))
    weights, bias = _fit_weights(labelled, ratios)
    return ToxicityModel(dict(zip(ratios, weights)), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each row's whole ``text``; a null text counts as empty."""
    memo: list[WordFeatures] = []

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not memo:
            memo.append(WordFeatures(set(model.weights)))
        odds = [model.bias + sum(map(model.weights.__getitem__, sorted(memo[0].of(text)))) for text in raw_texts(batch)]
        scores = 1 / (1 + np.exp(-np.clip(np.array(odds, float), -500, 500)))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"
    return map_batches(docs.select("doc_id", "text"), score, schema)
