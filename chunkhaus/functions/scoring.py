"""Text relevance and rank fusion as native Spark expressions.

The text score weighs every position 0.1 and has no length normalisation and no
IDF. One distinct query lexeme occurring f times scores sum(0.1 / j^2, j = 1..f)
divided by 1.64493406685. Several lexemes score 1 - prod(1 - c) over every pair
of occurrences of two different lexemes at token distance d, with
c = 0.1 * sqrt(1 / (1.005 + 0.05 * exp(d / 1.5 - 2))), or 1e-30 beyond d = 100.
Scores are rounded to 9 decimals so that summation order cannot change a rank.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from chunkhaus.schema import RRF_K, RRF_MISSING_RANK

SCORE_DECIMALS = 9
#: Lexemes farther apart add 1e-30 to a score, which is less than a double can tell from nothing.
PAIR_DISTANCE = 100
#: What two neighbouring lexemes add to a score, the most that any pair can.
NEAREST_PAIR = 0.1 * math.sqrt(1 / (1.005 + 0.05 * math.exp(1 / 1.5 - 2)))


def repeated_score_sql(count: str) -> str:
    """SQL for the score of a single lexeme that occurs ``count`` times."""
    return f"aggregate(sequence(1, {count}), 0D, (acc, j) -> acc + 0.1D / (j * j)) / 1.64493406685D"


def text_score_sql(terms: str = "terms") -> str:
    """SQL for the score of ``terms``: array<struct<lexeme, positions>> of one chunk.

    Occurrences are sorted by position once. A token has one lexeme, so each is paired
    with the PAIR_DISTANCE next ones at most; pairs farther apart change no score.
    """
    occurrences = (
        f"array_sort(flatten(transform({terms}, (t, i) -> "
        f"transform(t.positions, p -> named_struct('p', p, 'k', i)))))"
    )
    pair = (
        f"CASE WHEN b.k = occ[i].k OR b.p - occ[i].p > {PAIR_DISTANCE} THEN 1D "
        "ELSE 1D - 0.1D * sqrt(1D / (1.005D + 0.05D * exp((b.p - occ[i].p) / 1.5D - 2D))) END"
    )
    several = (
        f"transform(array({occurrences}), occ -> 1D - aggregate(sequence(0, size(occ) - 1), 1D, (acc, i) -> "
        f"acc * aggregate(slice(occ, i + 2, {PAIR_DISTANCE}), 1D, (acc2, b) -> acc2 * ({pair}))))[0]"
    )
    single = repeated_score_sql(f"size({terms}[0].positions)")
    return (
        f"round(CASE WHEN size({terms}) = 1 THEN {single} ELSE {several} END, "
        f"{SCORE_DECIMALS})"
    )


#: What is left of 1 beside a pair of lexemes at each distance.
_BESIDE = [1 - 0.1 * math.sqrt(1 / (1.005 + 0.05 * math.exp(d / 1.5 - 2))) for d in range(PAIR_DISTANCE + 1)]


def score_of_positions(positions: list[list[int]]) -> float:
    """The same score for one chunk inside a task; ``positions`` has one list for each lexeme."""
    if len(positions) == 1:
        return round(sum(0.1 / (j * j) for j in range(1, len(positions[0]) + 1)) / 1.64493406685, SCORE_DECIMALS)
    occurrences = sorted((place, lexeme) for lexeme, places in enumerate(positions) for place in places)
    left = 1.0
    for i, (place, lexeme) in enumerate(occurrences, 1):
        beside = 1.0
        for later, other in occurrences[i : i + PAIR_DISTANCE]:
            if other != lexeme and later - place <= PAIR_DISTANCE:
                beside *= _BESIDE[later - place]
        left *= beside
    return round(1 - left, SCORE_DECIMALS)


def text_score(terms: str = "terms") -> Column:
    return F.expr(text_score_sql(terms))


def rrf_score(v_rank: Column, t_rank: Column, vector_weight: float) -> Column:
    """Weighted reciprocal rank fusion; a missing rank counts as 1000."""
    w = F.lit(float(vector_weight))
    v = F.coalesce(v_rank, F.lit(RRF_MISSING_RANK)).cast("double")
    t = F.coalesce(t_rank, F.lit(RRF_MISSING_RANK)).cast("double")
    return w / (F.lit(float(RRF_K)) + v) + (F.lit(1.0) - w) / (F.lit(float(RRF_K)) + t)
