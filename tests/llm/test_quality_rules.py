"""Quality measures against plain Python."""

import re
from collections import Counter

from chunkhaus.llm.quality_rules import STOP_WORDS, judge_quality

from .samples import documents, text_by_id


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    twice = Counter(windows)
    covered = {k for i, window in enumerate(windows) if twice[window] > 1 for k in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols, stop_words = len(re.findall(r"[#*$%&|<>]", text)), sum(word in STOP_WORDS for word in words)
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), stop_words, failed


def test_measures_equal_a_plain_count(spark):
    docs = documents(spark)
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "base_failed"]
    rows = judge_quality(docs).select("row.doc_id", "kept", *columns).collect()
    assert {r.doc_id: tuple(r)[2:] for r in rows} == {i: measures(text) for i, text in text_by_id(docs).items()}
    assert not any(r.kept and r.base_failed for r in rows)


def test_prose_is_kept_and_junk_is_not(spark):
    prose = "The river was high that spring, and the people of the village moved to a house on the hill."
    junk = " ".join(f"{word}$$$ ###" for word in prose.split())
    rows = judge_quality(documents(spark, [prose, junk, "Der Fluss war hoch und die Leute zogen mit allem, was sie hatten, auf den Berg."])).collect()
    assert {r.row.doc_id: r.kept for r in rows} == {1: True, 4: False, 7: True}


def test_an_empty_table(spark):
    assert judge_quality(documents(spark).limit(0)).count() == 0
