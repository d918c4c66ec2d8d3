"""Text matches: a block of requests is held in every task, and analysed chunks stream past it.

A chunk matches a request when it holds all its lexemes. Each chunk is compared in the
task that has it, so pairs of requests and chunks are never shuffled; a search for the best
matches sends on only each request's best ones of a task. Requests that ask the same are
compared once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chunkhaus.functions.scoring import score_of_positions
from chunkhaus.session import ensure_importable

#: Requests compared in one pass over the chunks.
REQUEST_BLOCK = 1 << 16
#: Chunks whose positions are Python objects at the same time.
CHUNKS_AT_ONCE = 256
#: Matches gathered before the best are picked or all are sent on.
MATCHES_AT_ONCE = 1 << 17

_OUT = "query_id long, id long, n_terms int, score double"


@dataclass
class Questions:
    """The distinct questions of a block of requests, found by their rarest lexeme."""

    lexemes: pa.Array
    # Number of a lexeme -> the sets of lexemes led by it, each with its (question, category) pairs.
    led_by: dict[int, list[tuple[tuple[int, ...], list[tuple[int, str | None]]]]]
    n_terms: np.ndarray
    query_ids: np.ndarray  # question by question
    starts: np.ndarray  # where each question's query_ids begin, and the end
    between: np.ndarray  # the lowest and highest score that each question still looks for

    @staticmethod
    def build(
        query_ids: list[int], lexemes: list[str], categories: list[str | None], least: list[float] | None = None, most: list[float] | None = None
    ) -> "Questions":
        """From one entry for each request and lexeme."""
        spans = dict(zip(query_ids, zip(least, most))) if least else {}
        requests = defaultdict(set)
        for query_id, lexeme, category in zip(query_ids, lexemes, categories):
            requests[query_id, category].add(lexeme)
        asked = defaultdict(list)
        for (query_id, category), words in requests.items():
            asked[tuple(sorted(words)), category].append(query_id)
        held = Counter(word for words, _ in asked for word in words)
        number = {word: i for i, word in enumerate(held)}
        sets = defaultdict(list)
        for question, (words, category) in enumerate(asked):
            sets[words].append((question, category))
        led_by = defaultdict(list)
        for words, questions in sets.items():
            codes = tuple(number[word] for word in sorted(words, key=held.get))
            led_by[codes[0]].append((codes, questions))
        return Questions(
            pa.array(list(number), pa.string()),
            dict(led_by),
            np.array([len(words) for words, _ in asked], dtype=np.int32),
            np.array([i for ids in asked.values() for i in ids], dtype=np.int64),
            np.cumsum([0, *map(len, asked.values())]),
            np.array([(min(spans[i][0] for i in ids), max(spans[i][1] for i in ids)) for ids in asked.values()] if spans else []),
        )

    def rows(self, questions: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> Iterator[pa.RecordBatch]:
        """One row for each request that asks a matched question."""
        counts = np.diff(self.starts)[questions]
        ends = np.cumsum(counts)
        first = 0
        while first < len(questions):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] - counts[first] + MATCHES_AT_ONCE, "right")))
            n = counts[first:last]
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            asked = np.repeat(questions[first:last], n)
            columns = [self.query_ids[self.starts[asked] + place], np.repeat(ids[first:last], n), self.n_terms[asked], np.repeat(scores[first:last], n)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "id", "n_terms", "score"])
            first = last


def _matches(
    batches: Iterator[pa.RecordBatch], asked: Questions, at_once: int = CHUNKS_AT_ONCE
) -> Iterator[tuple[int, list[int], tuple[int, ...], list[list[int]]]]:
    """(id, questions, their lexemes, positions of these) for each chunk and set of lexemes that it holds."""
    for batch in (long.slice(i, at_once) for long in batches for i in range(0, long.num_rows, at_once)):
        terms = batch.column("terms")
        chunk = np.repeat(np.arange(len(terms)), pc.fill_null(pc.list_value_length(terms), 0).to_numpy(zero_copy_only=False))
        flat = terms.flatten()
        codes = pc.index_in(pc.struct_field(flat, "lexeme"), value_set=asked.lexemes)
        known = np.flatnonzero(codes.is_valid().to_numpy(zero_copy_only=False))
        held = defaultdict(dict)
        positions = pc.struct_field(flat, "positions").take(pa.array(known)).to_pylist()
        for row, code, places in zip(chunk[known].tolist(), codes.take(pa.array(known)).to_pylist(), positions):
            held[row][code] = places
        ids = batch.column("id").to_pylist()
        categories = batch.column("category").to_pylist()
        for row, own in held.items():
            for code in own:
                for wanted, questions in asked.led_by.get(code, ()):
                    if all(other in own for other in wanted):
                        allowed = [q for q, category in questions if category is None or category == categories[row]]
                        if allowed:
                            yield ids[row], allowed, wanted, [own[other] for other in wanted]


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """Each question's k matches of highest score, ties to the smaller id."""
    found = found[np.lexsort((found["id"], -found["score"], found["question"]))]
    return found[np.arange(len(found)) - np.searchsorted(found["question"], found["question"]) < k]


def match_questions(
    chunk_terms: DataFrame,
    asked: Questions,
    k: int | None,
    score_of: Callable[[list[list[int]]], float] = score_of_positions,
    at_once: int = CHUNKS_AT_ONCE,
) -> DataFrame:
    """(query_id, id, n_terms, score) of matches; with ``k``, each request's k best of every task.

    ``chunk_terms`` has ``id, category, terms``, one row for each chunk.
    """
    spark = chunk_terms.sparkSession
    ensure_importable(spark)
    shared = spark.sparkContext.broadcast(asked)
    kind = np.dtype([("question", np.int32), ("id", np.int64), ("score", np.float64)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: Questions = shared.value
        best, new = np.empty(0, kind), []
        least = [-1.0] * len(asked.n_terms)
        for chunk, questions, _, positions in _matches(batches, asked, at_once):
            score = score_of(positions)
            new += [(question, chunk, score) for question in questions if score >= least[question]]
            if len(new) >= MATCHES_AT_ONCE:
                found, new = np.array(new, kind), []
                if k is None:
                    yield from asked.rows(found["question"], found["id"], found["score"])
                    continue
                best = _best(np.concatenate([best, found]), k)
                full = np.arange(len(best)) - np.searchsorted(best["question"], best["question"]) == k - 1
                for question, score in zip(best["question"][full].tolist(), best["score"][full].tolist()):
                    least[question] = score
        found = np.concatenate([best, np.array(new, kind)])
        found = found if k is None else _best(found, k)
        yield from asked.rows(found["question"], found["id"], found["score"])

    return chunk_terms.select("id", "category", "terms").mapInArrow(run, _OUT)


def count_matches(chunk_terms: DataFrame, asked: Questions) -> DataFrame:
    """(query_id, n): how many chunks of each task match a request."""
    spark = chunk_terms.sparkSession
    ensure_importable(spark)
    shared = spark.sparkContext.broadcast(asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: Questions = shared.value
        totals = np.zeros(len(asked.n_terms), dtype=np.int64)
        for _, questions, _, _ in _matches(batches, asked):
            totals[questions] += 1
        n = np.repeat(totals, np.diff(asked.starts))
        yield pa.RecordBatch.from_arrays([pa.array(asked.query_ids[n > 0]), pa.array(n[n > 0])], names=["query_id", "n"])

    return chunk_terms.select("id", "category", "terms").mapInArrow(run, "query_id long, n long")


def matched_lexemes(chunk_terms: DataFrame, asked: Questions, score_of: Callable[[list[list[int]]], float], at_once: int) -> DataFrame:
    """(id, lexeme), once each: the lexemes by which a row of ``chunk_terms`` matches questions with a score they look for."""
    spark = chunk_terms.sparkSession
    ensure_importable(spark)
    shared = spark.sparkContext.broadcast(asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: Questions = shared.value
        for key, found in groupby(_matches(batches, asked, at_once), key=itemgetter(0)):
            lexemes = set()
            for _, questions, wanted, positions in found:
                least, most = asked.between[questions].T
                score = score_of(positions)
                if ((least <= score) & (score <= most)).any():
                    lexemes.update(wanted)
            own = asked.lexemes.take(pa.array(sorted(lexemes), pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array([key] * len(own), pa.int64()), own], names=["id", "lexeme"])

    return chunk_terms.select("id", "category", "terms").mapInArrow(run, "id long, lexeme string")
