"""Tasks hold few texts, vectors and similarities at once, however long their batches are."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from chunkhaus.functions import vectors
from chunkhaus.functions.embedding import embed_column
from chunkhaus.functions.text import analyze, terms_of_tokens


def test_model_gets_few_texts_at_once(spark):
    class BatchLengths:
        """A model whose vectors tell how many texts it was given together."""

        dim = 1

        def __call__(self, texts):
            return np.full((len(texts), 1), len(texts))

    texts = spark.range(1000).coalesce(1).select("id", F.when(F.col("id") > 0, F.col("id").cast("string")).alias("text"))
    rows = embed_column(texts, "text", embedder_factory=BatchLengths).orderBy("id").collect()
    assert len(rows) == 1000 and rows[0].embedding is None
    assert max(row.embedding[0] for row in rows[1:]) <= 256


def test_similarities_held_at_once_are_bounded():
    batch = pa.RecordBatch.from_pydict({"id": list(range(5000))})
    for queries in (1, 4096):
        parts = list(vectors._slices(iter([batch]), queries))
        assert sum(part.num_rows for part in parts) == 5000
        assert max(part.num_rows for part in parts) * queries * 8 <= 8 << 20


def test_best_chunks_of_many_slices_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    # Small whole numbers, so that many similarities are equal.
    chunks, queries = rng.integers(1, 4, size=(3000, 3)), rng.integers(1, 4, size=(7, 3))
    rows = [(i, [float(x) for x in v], f"text {i}") for i, v in enumerate(chunks)]
    table = spark.createDataFrame(rows, "id long, embedding array<float>, content string").coalesce(1)
    block = vectors.QueryBlock.build(np.arange(7), queries)
    found = vectors.top_k_cosine(table, block, 20, None, ["content"], dim=3).collect()
    unit = lambda v: v / np.linalg.norm(v, axis=1)[:, None]
    expected = np.sort(unit(queries) @ unit(chunks).T, axis=1)[:, ::-1][:, :20]
    for query in range(7):
        hits = [row for row in found if row.query_id == query]
        assert np.allclose(sorted((row.similarity for row in hits), reverse=True), expected[query])
        assert all(row.content == f"text {row.id}" for row in hits)


def test_every_text_of_a_long_batch_is_analysed(spark):
    texts = spark.range(600).coalesce(1).selectExpr("id", "concat('wort', id) AS content")
    assert {row.id: row.positions for row in analyze(texts, ["id"], "content").collect()} == {i: [1] for i in range(600)}


def test_tokens_of_few_texts_are_objects_at_once():
    class Texts(list):
        """Texts that tell how many of them are taken out together."""

        taken = []

        def slice(self, start, length):
            part = self[start : start + length]
            self.taken.append(len(part))
            return pa.array(part, pa.list_(pa.string()))

    terms = terms_of_tokens(Texts([["wort", "wort"]] * 600), frozenset(), True)
    assert terms.to_pylist() == [[{"lexeme": "wort", "positions": [1, 2]}]] * 600 and max(Texts.taken) <= 256
