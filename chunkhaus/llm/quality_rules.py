"""Accept or reject documents by simple measures of their text.

The rules are a table of measures with their bounds. It is compiled into one
projection of Spark expressions, so that a document is judged where it is read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkhaus.llm.expressions import let, lines, words

#: Frequent short words of English, German, French and Spanish prose.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "was", "are", "this",
    "der", "die", "das", "und", "ein", "mit", "von", "zu", "den", "des", "ist", "nicht",
    "le", "la", "les", "de", "et", "des", "un", "une", "en", "que", "dans", "pour",
    "el", "los", "las", "del", "y", "que", "una", "por", "con", "para", "no", "se",
]
#: Characters of markup, tables and code.
SYMBOLS = "[#*$%&|<>]"
#: Words in a window that is looked for elsewhere in the text.
WINDOW = 5
#: Fewer words fail a document.
MIN_WORDS = 10
#: So much of a document's words may lie in repeated windows, in hundredths.
MAX_REPEATED = 20


@dataclass(frozen=True)
class Rule:
    """A measure that must lie between two bounds, both included."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: Measures are SQL over the columns that ``measure_quality`` adds.
RULES = [
    Rule("mean_word_length", "word_chars / n_words", 2, 15),
    Rule("symbols_per_word", "n_symbols / n_words", most=0.1),
    Rule("stop_words_per_word", "n_stop_words / n_words", 0.02),
    Rule("repeated_lines", "n_dup_lines / n_lines", most=0.3),
]


def _repeated_words(own: Column) -> Column:
    """How many words lie in a window of WINDOW words that the text holds twice or more."""
    starts = F.sequence(F.lit(0), F.size(own) - WINDOW)
    hashes = F.transform(starts, lambda i: F.struct(F.xxhash64(*[F.get(own, i + k) for k in range(WINDOW)]).alias("hash"), i.alias("at")))

    def twice(ranked: Column) -> Column:
        """Starts of windows whose neighbour in the order by hash is the same window."""
        same = lambda i, k: F.coalesce(F.get(ranked, i)["hash"] == F.get(ranked, i + k)["hash"], F.lit(False))
        found = F.filter(F.sequence(F.lit(0), F.size(ranked) - 1), lambda i: same(i, 1) | same(i, -1))
        return F.sort_array(F.transform(found, lambda i: F.get(ranked, i)["at"]))

    def covered(at: Column) -> Column:
        """Each start covers the words up to the next start, the window's length at most."""
        steps = F.zip_with(at, F.slice(at, 2, F.greatest(F.size(at), F.lit(1))), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    counted = let(F.sort_array(hashes), lambda ranked: let(twice(ranked), covered))
    return F.when(F.size(own) > WINDOW, counted).otherwise(0).cast("long")


def measure_quality(docs: DataFrame) -> DataFrame:
    """``row`` (a struct of all columns as given) and the measures of its whole text, as long.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines`` (lines
    with a word), ``n_dup_lines`` (those equal to an earlier one), ``n_repeat_words``
    (words in windows of five that occur again) and ``n_stop_words``. A null text has
    no words.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    stop_words = F.array(*[F.lit(word) for word in sorted(set(STOP_WORDS))])

    def measured(own: Column, full: Column) -> Column:
        measures = {
            "n_words": F.size(own),
            "word_chars": F.length(F.array_join(own, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_lines": F.size(full),
            "n_dup_lines": F.size(full) - F.size(F.array_distinct(full)),
            "n_repeat_words": _repeated_words(own),
            "n_stop_words": F.size(F.filter(own, lambda word: F.array_contains(stop_words, word))),
        }
        return F.struct(*[value.cast("long").alias(name) for name, value in measures.items()])

    full = F.filter(lines(text), lambda line: line.rlike("[^ \\t-\\r]"))
    rows = docs.select(F.struct("*").alias("row"))
    measures = let(words(text), lambda own: let(full, lambda full: measured(own, full)))
    # As a generated row, the measures are computed once; a filter on them would else compute them anew.
    return rows.select("row", F.explode(F.array(measures)).alias("m")).select("row", "m.*")


def judge_quality(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``failed_rules`` to the measures of each row.

    A document with fewer than MIN_WORDS words, or with more than MAX_REPEATED
    hundredths of its words in repeated windows, fails at once; the others must pass
    every rule. ``failed_rules`` names the rules broken.
    """
    failed = []
    for rule in rules:
        value = F.expr(rule.measure)
        bounds = [value < rule.least] * (rule.least is not None) + [value > rule.most] * (rule.most is not None)
        failed.append(F.when(reduce(Column.__or__, bounds), rule.name))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = measure_quality(docs).withColumn("base_failed", base)
    judged = judged.withColumn("failed_rules", F.when(F.col("n_words") > 0, F.array_compact(F.array(*failed))).otherwise(F.array().cast("array<string>")))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
