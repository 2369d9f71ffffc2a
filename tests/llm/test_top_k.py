import math
import random

import pytest

from assaylake.llm import queries
from assaylake.llm.top_k import quantize, top_k
from assaylake.sources.tables import literal_table
from assaylake.statements import load_statement
from tests.llm.support import run_corpus_sql, with_conflicting_columns
from tests.support import rows_of


def run_top_k(spark, rows: list[tuple], k: int, **options) -> list[tuple]:
    df = literal_table(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)
    vectors = with_conflicting_columns(quantize(with_conflicting_columns(df)))
    return rows_of(top_k(vectors.where("vec_id % 10 = 0"), vectors, k, **options))


def brute_force(rows: list[tuple], k: int) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for query_id, query in dict(
        sorted(row for row in vectors if row[0] % 10 == 0)
    ).items():
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in vectors
            if i != query_id
        ]
        neighbors = enumerate(sorted(scores)[:k], start=1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in neighbors
        ]
    return results


@pytest.mark.parametrize(
    "options", [{}, {"lists": 1}, {"lists": 9, "block_bytes": 1500}]
)
def test_search_matches_brute_force(spark, options):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.uniform(-1, 1) for _ in range(7)]) for vec_id in range(-20, 300)
    ]
    rows += [(vec_id, [0.5] * 7) for vec_id in range(300, 420)]
    rows += [
        (500, None),
        (510, [1, None]),
        (520, [math.nan]),
        (530, [-math.inf]),
        (None, [9.0]),
    ]
    rows += [(540, []), (550, [0.0] * 7), (561, [1.0] * 9)]
    rows += [(560, [3.0]), (560, [3.0]), (560, [2.0])]
    assert run_top_k(spark, rows, 5, **options) == brute_force(rows, 5)


def test_handles_negative_score_cutoff(spark):
    rng = random.Random(1)
    rows = [(10 * n + 1, [rng.uniform(0, 1) for _ in range(6)]) for n in range(200)]
    rows.append((0, [-0.7] * 6))
    assert run_top_k(spark, rows, 5, lists=3) == brute_force(rows, 5)


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(0, [2.0**22, 1 / 256]), *((n, [2.0**22, n / 256]) for n in range(1, 9))]
    assert run_top_k(spark, rows, 3) == brute_force(rows, 3)
    saturated = run_top_k(spark, [(0, [1e30]), (1, [1e30]), (2, [-1e30])], 2)
    assert saturated == [(0, 1, 1, 2**63 - 1), (0, 2, 2, -(2**63))]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    rows = [(vec_id, [1.0, -vec_id]) for vec_id in range(count)]
    assert run_top_k(spark, rows, 5) == brute_force(rows, 5)


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_corpus_sql(data_dir, load_statement("nearest_vectors"))
    assert expected and rows_of(queries.nearest_vectors(spark, data_dir)) == expected
