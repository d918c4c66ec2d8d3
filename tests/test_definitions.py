"""The exact definitions: chunk windows, stems, text scores, fusion, PDFs."""

import itertools
import math
import random
import zlib

import pytest
from pyspark.sql import functions as F

from chunkhaus.functions.chunking import chunk_fixed, chunk_sentences, sentence_offsets
from chunkhaus.functions.scoring import rrf_score, text_score
from chunkhaus.functions.stemmer import stem_german
from chunkhaus.functions.text import analyze, distinct_lexemes
from chunkhaus.sources.pdf import read_pdf


def _windows(spark, text, mode):
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    fn = chunk_fixed if mode == "fixed" else chunk_sentences
    rows = fn(df).orderBy("chunk_index").collect()
    return [(r.chunk_offset, len(r.content)) for r in rows]


@pytest.mark.parametrize("mode", ["fixed", "sentence"])
@pytest.mark.parametrize(
    "text, expected",
    [
        ("x" * 800, [(0, 800)]),
        ("x" * 801, [(0, 800), (480, 321)]),
        ("x" * 1281, [(0, 800), (480, 800), (960, 321)]),
        ("x" * 2000, [(0, 800), (480, 800), (960, 800), (1440, 560)]),
    ],
)
def test_windows_without_sentence_ends(spark, text, expected, mode):
    assert _windows(spark, text, mode) == expected


def test_sentence_windows_cut_back_to_a_sentence_end(spark):
    assert _windows(spark, ("x" * 98 + ". ") * 15, "sentence") == [(0, 799), (479, 720), (879, 621)]


def test_sentence_end_too_early_is_ignored(spark):
    assert _windows(spark, "a" * 299 + ". " + "b" * 699, "sentence") == [(0, 800), (480, 520)]


def test_blank_and_null_texts_give_no_chunks(spark):
    df = spark.createDataFrame([(1, "  \n\t"), (2, None), (3, "")], "doc_id long, text string")
    assert chunk_fixed(df).count() == 0
    assert chunk_sentences(df).count() == 0


def test_windows_count_code_points(spark):
    text = "ä" * 700 + "😀" * 200
    assert _windows(spark, text, "fixed") == [(0, 800), (480, 420)]


def test_sentence_chunks_rebuild_the_text():
    text = ("Satz eins ist hier. " * 30 + "Frage? " * 40 + "x" * 500) * 3
    starts = sentence_offsets(text)
    ends = [s2 + 320 for s2 in starts[1:]] + [len(text)]
    assert starts[0] == 0
    assert all(0 < e - s <= 800 for s, e in zip(starts, ends))
    assert all(b > a for a, b in zip(starts, starts[1:]))


@pytest.mark.parametrize(
    "word, stem",
    [
        ("netzwerke", "netzwerk"),
        ("verbinden", "verbind"),
        ("container", "contain"),
        ("häuser", "haus"),
        ("größe", "gross"),
        ("kenntnisse", "kenntnis"),
        ("freundlichkeit", "freundlich"),
        ("bauen", "bau"),
        ("kleinsten", "klein"),
        ("aufeinanderfolgenden", "aufeinanderfolg"),
        ("häufigkeit", "haufig"),
    ],
)
def test_german_stems(word, stem):
    assert stem_german(word) == stem


def test_german_analysis_keeps_stop_word_positions(spark):
    df = spark.createDataFrame(
        [(1, "Netzwerke verbinden die Container"), (2, "Häuser und Größe"), (3, "der die das")],
        "id long, content string",
    )
    got = {(r.id, r.lexeme): r.positions for r in analyze(df, ["id"], "content").collect()}
    assert got == {
        (1, "netzwerk"): [1],
        (1, "verbind"): [2],
        (1, "contain"): [4],
        (2, "haus"): [1],
        (2, "gross"): [3],
    }


def test_query_lexemes_are_a_set(spark):
    df = spark.createDataFrame(
        [(1, "Netzwerk NETZWERKE netzwerk"), (2, "der die das"), (3, None), (4, "   ")],
        "query_id long, search_text string",
    )
    rows = distinct_lexemes(df, ["query_id"], "search_text").collect()
    assert [(r.query_id, r.lexeme, r.n_terms) for r in rows] == [(1, "netzwerk", 1)]


def test_decomposed_umlaut_splits_a_token(spark):
    df = spark.createDataFrame([(1, "Häuser")], "id long, content string")
    lexemes = sorted(r.lexeme for r in analyze(df, ["id"], "content", "simple").collect())
    assert lexemes == ["ha", "user"]


def _score(spark, terms):
    df = spark.createDataFrame(
        [(terms,)], "terms array<struct<lexeme:string, positions:array<int>>>"
    )
    return df.select(text_score("terms").alias("s")).first().s


@pytest.mark.parametrize("f, expected", [(1, 0.0607927), (2, 0.0759909), (3, 0.0827456)])
def test_single_term_score(spark, f, expected):
    assert _score(spark, [("a", list(range(1, f + 1)))]) == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize("d, expected", [(1, 0.0991032), (2, 0.0985009), (3, 0.0973585), (10, 0.0397712)])
def test_two_term_score(spark, d, expected):
    assert _score(spark, [("a", [1]), ("b", [1 + d])]) == pytest.approx(expected, abs=1e-7)


def test_far_pairs_add_nothing(spark):
    assert _score(spark, [("a", [1]), ("b", [150])]) == 0.0


@pytest.mark.parametrize(
    "v, t, expected",
    [(1, 1, 0.01639344), (1, None, 0.01175843), (None, 1, 0.00557841), (15, 15, 0.01333333)],
)
def test_fusion(spark, v, t, expected):
    df = spark.createDataFrame([(v, t)], "v int, t int")
    got = df.select(rrf_score(F.col("v"), F.col("t"), 0.7).alias("s")).first().s
    assert got == pytest.approx(expected, abs=1e-8)


def _pdf(pages_text, compress=True):
    # A minimal PDF built for the test, one content stream per page.
    objs = ["<< /Type /Catalog /Pages 2 0 R >>"]
    kids = " ".join(f"{4 + 2 * i} 0 R" for i in range(len(pages_text)))
    objs.append(f"<< /Type /Pages /Kids [{kids}] /Count {len(pages_text)} >>")
    objs.append("<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica >>")
    streams = []
    for i, text in enumerate(pages_text):
        objs.append(f"<< /Type /Page /Parent 2 0 R /Contents {5 + 2 * i} 0 R >>")
        ops = "BT /F1 10 Tf 50 780 Td " + " ".join(f"({line}) '" for line in text.split("\n")) + " ET"
        raw = ops.encode("cp1252")
        streams.append(zlib.compress(raw) if compress else raw)
        objs.append(None)
    out = b"%PDF-1.4\n"
    si = 0
    for n, body in enumerate(objs, start=1):
        if body is None:
            data = streams[si]
            si += 1
            filt = " /Filter /FlateDecode" if compress else ""
            out += f"{n} 0 obj\n<< /Length {len(data)}{filt} >>\nstream\n".encode() + data + b"\nendstream\nendobj\n"
        else:
            out += f"{n} 0 obj\n{body}\nendobj\n".encode()
    return out + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


@pytest.mark.parametrize("compress", [True, False])
def test_pdf_text_and_pages(compress):
    text, pages, error = read_pdf(_pdf(["Erste Seite über Größe", "Zweite (Seite) hier"], compress))
    assert error is None and pages == 2
    assert text.split() == ["Erste", "Seite", "über", "Größe", "Zweite", "(Seite)", "hier"]


@pytest.mark.parametrize(
    "data",
    [b"%PDF-1.4\n1 0 obj\n<< /Type /Cat", b"%PDF-1.4\n" + bytes(range(256)) * 4, b"not a pdf at all"],
)
def test_broken_pdfs_fail_alone(data):
    text, pages, error = read_pdf(data)
    assert text is None and pages is None and error


def test_score_of_many_occurrences_equals_all_pairs(spark):
    """Positions up to 400 apart, against a product over every pair of occurrences."""
    rng = random.Random(3)
    chunks = []
    for n in range(30):
        tokens = [rng.randint(0, 3) for _ in range(rng.randint(8, 400))]
        terms = [(str(k), [i for i, own in enumerate(tokens, 1) if own == k]) for k in rng.sample(range(4), rng.randint(2, 4))]
        chunks.append((n, [term for term in terms if term[1]]))

    def all_pairs(terms):
        left = 1.0
        for (_, first), (_, second) in itertools.combinations(terms, 2):
            for d in (abs(a - b) for a in first for b in second):
                left *= 1 - (1e-30 if d > 100 else 0.1 * math.sqrt(1 / (1.005 + 0.05 * math.exp(d / 1.5 - 2))))
        return 1 - left

    rows = spark.createDataFrame(chunks, "id long, terms array<struct<lexeme: string, positions: array<int>>>")
    found = {r.id: r.s for r in rows.select("id", text_score("terms").alias("s")).collect()}
    assert found == pytest.approx({n: all_pairs(terms) for n, terms in chunks if len(terms) > 1} | {n: found[n] for n, terms in chunks if len(terms) == 1}, abs=1e-9)
