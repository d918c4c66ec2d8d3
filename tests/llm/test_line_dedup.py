"""Repeated lines against a plain loop over all documents."""

from collections import defaultdict

from chunkhaus.llm.line_dedup import drop_repeated_lines

from .samples import documents, text_by_id

BLANKS = " \t\n\x0b\f\r"
LOWER = {upper: upper + 32 for upper in range(65, 91)}


def expected(texts):
    holders = defaultdict(set)
    keys = {i: [line.strip(BLANKS).translate(LOWER) for line in (text or "").split("\n")] for i, text in texts.items()}
    for i, own in keys.items():
        for key in own:
            holders[key].add(i)
    out = {}
    for i, own in keys.items():
        kept = [line for line, key in zip((texts[i] or "").split("\n"), own) if len(key) < 10 or min(holders[key]) == i]
        out[i] = (len(own), len(own) - len(kept), "\n".join(kept))
    return out


def test_only_the_first_document_keeps_a_line(spark):
    docs = documents(spark)
    rows = drop_repeated_lines(docs).select("row.doc_id", "row.hash_1", "n_lines", "n_dropped", "kept_text").collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in rows} == expected(text_by_id(docs))
    assert {r.hash_1 for r in rows} == {"a"}


def test_a_line_in_every_document_and_long_bitmaps(spark):
    common = "a line that every document holds"
    texts = ["\n".join([common] * (i % 3) + [f"own line of {i} number {k}" for k in range(i * 10)] + [common, "shared ending"]) for i in range(40)]
    docs = documents(spark, texts)
    rows = drop_repeated_lines(docs).select("row.doc_id", "n_lines", "n_dropped", "kept_text").collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected(text_by_id(docs))


def test_rows_that_share_an_id_or_lack_one(spark):
    rows = [(1, "the same long line"), (1, "the same long line"), (2, "the same long line\nb"), (None, "the same long line"), (None, None)]
    kept = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "kept_text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, rows[0][1]), (1, rows[0][1]), (2, "b"), (None, rows[0][1]), (None, "")], key=str)


def test_an_empty_table(spark):
    assert drop_repeated_lines(documents(spark).limit(0)).count() == 0
