"""Held-out accuracy on made-up texts, some of which hold made-up insults."""

import random

from chunkhaus.llm.toxicity import fit_toxicity, score_toxicity

from .samples import documents

INSULTS = ["blockhead", "nincompoop", "dunderhead"]


def corpus(spark, n):
    rng = random.Random(n)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("aeinrstlo", k=rng.randint(2, 8))) for _ in range(rng.randint(3, 80))]
        toxic = int(i % 6 == 0)
        for _ in range(toxic * rng.randint(1, 3)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS).title())
        rows.append((i, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)


def test_unseen_texts_are_told_apart(spark):
    seen, unseen = corpus(spark, 900), corpus(spark, 301)
    model = fit_toxicity(seen, seen.select("doc_id", "toxic"))
    rows = score_toxicity(unseen, model).join(unseen, "doc_id").collect()
    assert sum((r.score >= 0.5) == r.toxic for r in rows) >= 0.99 * len(rows)


def test_odd_texts_and_labels(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(1, 1), (4, 0), (4, 0), (7, None), (None, 1), (10, 5)], "doc_id long, toxic int")
    rows = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)


def test_without_labels_nothing_is_toxic(spark):
    docs = documents(spark)
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < 0.5 for r in score_toxicity(docs, model).collect())
    assert score_toxicity(docs.limit(0), model).count() == 0
