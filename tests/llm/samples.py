"""Small corpora that the tests build; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, hash_1 string, row string, word int, line string, part int"


def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, very long and oddly encoded texts, and random ones."""
    rng = random.Random(7)
    shared = "  This line is shared by MANY documents\t"
    texts = [None, "", "", " ", "\n", "\n\n\n", "word", "short\nshort\nshort", shared, shared.upper(), f"{shared}\nown words here\n{shared}"]
    texts += ["é ﬁ ｆ １　x\t\r\x00y", "<s> </s><|endoftext|> ▁a I'll", "🙂漢字", "a" * 3000, "x" + " " * 77 + "y", "a\t\n\n b\x1c \x1d!\x85  ", "ÀÉ Ärger ÄRGER ärger line"]
    texts += ["lorem ipsum dolor sit amet " * 600, "unbroken" * 900]
    words = ["alpha", "beta", "gamma", "delta", "the", "of", "$$$", "Über", "|", "x"]
    for _ in range(60):
        rows = [" ".join(rng.choices(words, k=rng.randint(0, 12))) for _ in range(rng.randint(1, 9))]
        texts.append("\n".join(rows))
    return texts + texts[-20:]


def documents(spark, texts=None):
    """The texts as rows in mixed order, with extra columns named like the operators' own."""
    texts = odd_texts() if texts is None else texts
    rows = [(3 * i + 1, text, "a", None, 5, "l", 0) for i, text in enumerate(texts)]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def text_by_id(frame) -> dict[int, str | None]:
    return {row.doc_id: row.text for row in frame.select("doc_id", "text").collect()}
