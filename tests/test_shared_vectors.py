"""Test that large-scale ALS stores each vector once per block group and yields the same model."""

from pathlib import Path

import pyarrow as pa
import pytest

from matinee import AlsSettings, Warehouse, split_by_time
from matinee.kernels import least_squares
from matinee.operators import als
from matinee.plans.models import saved_model
from matinee.recommenders import tuning
from matinee.runtime import session_settings, get_shared_folder
from tests.support import assert_same_rows, rows_of
from tests.test_als import compute_expected_resumed_factors
from tests.test_disk_use import list_shuffle_files
from tests.test_least_squares import MOVIE_FACTORS, make_block, send_vectors_to_blocks

NO_SHUFFLED_PAIRS_CONF = {"spark.matinee.shuffledPairs": 0}


def test_large_training_stores_factors_once_and_leaves_no_shuffle_files(spark):
    ratings = spark.range(600).selectExpr(
        "id % 30 AS user_id", "id div 30 movie_id", "3F rating"
    )
    initial_shuffle_files = list_shuffle_files(spark)
    with session_settings(
        spark, NO_SHUFFLED_PAIRS_CONF | {"spark.matinee.pairsPerBlock": 100}
    ):
        with als.training(ratings, [4], 0.1) as trainer:
            trainer.iterate(trainer.random_start(1), 2)
            assert list_shuffle_files(spark) <= initial_shuffle_files
            files = Path(get_shared_folder(spark)).glob(
                "stage-*/rows/block=*/*.parquet"
            )
            messages = spark.read.parquet(*map(str, files)).filter("size(arrays) = 2")
            assert (
                messages.selectExpr("sum(length(arrays[1]))").first()[0] == 30 * 4 * 8
            )


@pytest.mark.usefixtures("as_if_large")
def test_multiple_block_groups_with_hot_keys_match_reference_model(
    spark, odd_dir, output
):
    data = Warehouse(spark, odd_dir)
    conf = {"spark.matinee.blocksPerTeam": 5}
    movie_ids = saved_model(data).factors.movies.select("movie_id")
    with session_settings(
        spark, NO_SHUFFLED_PAIRS_CONF | conf | {"spark.matinee.pairsPerBlock": 20}
    ):
        with als.training(
            data.ratings().join(movie_ids, "movie_id"), [10], 0.1
        ) as trainer:
            assert (
                trainer._users._placement.hot is not None
                and trainer._users._n_teams > 1
            )
        factors = saved_model(data).resume(data.ratings(), 2, output).factors
    assert_same_rows(
        factors.stacked().drop("n_ratings"),
        compute_expected_resumed_factors(odd_dir, 2),
    )


@pytest.mark.parametrize(
    ("experiment", "choices"),
    [(tuning.sweep_ranks, {"ranks": (2, 3)}), (tuning.training_curve, {})],
)
def test_block_groups_do_not_change_tuning_results(spark, odd_dir, experiment, choices):
    split = split_by_time(Warehouse(spark, odd_dir).ratings()).stored()
    settings = AlsSettings(3, 2)
    expected = rows_of(experiment(split, settings=settings, **choices))
    with session_settings(spark, NO_SHUFFLED_PAIRS_CONF):
        assert_same_rows(experiment(split, settings=settings, **choices), expected)


@pytest.mark.parametrize("order", [(0, 1, 2), (1, 0, 2), (2, 1, 0)])
def test_block_keeps_only_referenced_vectors_regardless_of_row_order(order):
    rows = pa.concat_tables(
        [make_block([7, 8, 9], [2, 2, 2]), send_vectors_to_blocks(0, 0, 1)]
    )
    rows = rows.append_column("is_block", [[True, False, False]]).take(list(order))
    batches = least_squares.apply_with_shared_messages(
        rows.to_batches(2), lambda _, msgs: msgs
    )
    unpacked = least_squares._unpack_rows(pa.Table.from_batches(batches), ("i8", "f8"))
    actual = sorted((ids.tolist(), vectors.tolist()) for ids, vectors in unpacked)
    assert actual == [([], []), ([2], MOVIE_FACTORS[1].tolist())]
