"""The stages on a small made-up corpus."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_dir):
    rng = random.Random(5)
    nouns = ["".join(rng.choices("aeioulnrst", k=6)) for _ in range(400)]
    tale = lambda: "\n".join(" ".join(rng.choice(["the", "of", "and", *rng.choices(nouns, k=4)]) for _ in range(12)) for _ in range(40))
    tales = [tale() for _ in range(6)]
    texts = [*tales, tales[0] + " again", "$$$ ### " * 30, None, tales[1] + "\n" + tale()]
    rows = [(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, tmp_dir)
        assert docs.columns == columns
        kept[name] = {r.doc_id for r in docs.collect()}
    assert kept["quality rules"] == {0, 1, 2, 3, 4, 5, 6, 9} == kept["line dedup"]
    assert set(range(6)) <= kept["near copies"] == kept["passage dedup"]


def test_the_whole_run_packs_documents(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    assert packed.count() > 0
