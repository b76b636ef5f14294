"""Result comparison helpers and single-machine reference implementations."""

import math
from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from matinee.sources.warehouse import SCHEMAS

Vectors = dict[int, np.ndarray]


def rows_of(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, counting duplicates but ignoring row order and rounding."""
    actual, expected = (
        sorted(rows_of(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def group_ranked_lists(
    rows: Iterable[dict], group_key: str
) -> dict[object, list[dict]]:
    """Group rows by key in rank order, asserting ranks 1..n and unique movies in each group."""
    ranked_lists = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["rec_rank"]):
        ranked_lists[row[group_key]].append(row)
    for entries in ranked_lists.values():
        assert [entry["rec_rank"] for entry in entries] == list(
            range(1, len(entries) + 1)
        )
        assert len({entry["movie_id"] for entry in entries}) == len(entries)
    return dict(ranked_lists)


def solve_als_half_step(
    ratings: list[dict], id_col: str, fixed_factors: Vectors, reg_param: float = 0.1
) -> Vectors:
    """Solve one side's ALS factors, one entity at a time, with the other side held fixed."""
    fixed_id_col = "movie_id" if id_col == "user_id" else "user_id"
    ratings_by_entity = defaultdict(list)
    for row in ratings:
        ratings_by_entity[row[id_col]].append(row)
    factors = {}
    for entity_id, rows in ratings_by_entity.items():
        features = np.array([fixed_factors[row[fixed_id_col]] for row in rows])
        gram = features.T @ features + reg_param * len(rows) * np.eye(features.shape[1])
        factors[entity_id] = np.linalg.solve(
            gram, features.T @ [row["rating"] for row in rows]
        )
    return factors


class ReferenceALS:
    """Reference alternating least squares model, initialised from the given movie factors."""

    def __init__(
        self,
        ratings: list[dict],
        movies: Vectors,
        iterations: int = 15,
        reg_param: float = 0.1,
    ):
        self.users, self.movies = {}, movies
        for _ in range(iterations):
            self.users = solve_als_half_step(ratings, "user_id", self.movies, reg_param)
            self.movies = solve_als_half_step(
                ratings, "movie_id", self.users, reg_param
            )

    def scorable(self, rows: list[dict]) -> list[dict]:
        return [
            r
            for r in rows
            if r["user_id"] in self.users and r["movie_id"] in self.movies
        ]

    def predict(self, row: dict) -> float:
        return float(self.users[row["user_id"]] @ self.movies[row["movie_id"]])

    def rmse(self, rows: list[dict]) -> float:
        errors = [row["rating"] - self.predict(row) for row in self.scorable(rows)]
        return math.sqrt(np.mean(np.square(errors)))

    def loss(self, rows: list[dict]) -> float:
        samples = (
            (r["rating"], self.users[r["user_id"]], self.movies[r["movie_id"]])
            for r in rows
        )
        return float(
            sum(
                (rating - u @ m) ** 2 + 0.1 * (u @ u + m @ m)
                for rating, u, m in samples
            )
        )


def _sort_key(row: dict) -> tuple:
    exact_key = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    return exact_key, [
        round(value, 5) for value in row.values() if isinstance(value, float)
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    if isinstance(found, dict) and isinstance(wanted, dict):
        return list(found) == list(wanted) and _values_match(
            [*found.values()], [*wanted.values()]
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return type(found) is type(wanted) and found == wanted
