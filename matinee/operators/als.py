"""Alternating least squares for explicit ratings, with regularisation weighted by rating counts.

This minimises the same loss as MLlib's ALS. MLlib cannot be used directly: it supports only 32-bit
ids, processes all of a user's ratings in one task, and offers neither warm starts nor access to
the state between iterations.

Duplicate ratings of a user-movie pair are first summed into one row. The pairs are then partitioned
into blocks twice, by user and by movie, and cached; hot entities are split across several blocks.
After that only factors are shuffled, once to each block that needs them. These shuffles are much
larger than the ratings, so the block count is kept low and each job runs only as many iterations
and models as fit a disk budget.

On large inputs even one such shuffle is too big. Factors are then written once per bounded group
of blocks, and each block filters that copy for what it needs. This trades more reads for fewer
writes.
"""

import copy
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import cycle
from typing import Self

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from matinee.functions.ratings import USER_MOVIE_KEY
from matinee.kernels.least_squares import (
    N_ROUTING_ARRAYS,
    PACKED_SCHEMA,
    SOLUTION_SCHEMA,
    RidgeProblem,
    bundle_pairs,
    finalize_and_route,
    solve_split_entities,
    apply_with_shared_messages,
    pack_bundles,
    send_vectors,
    solve_and_send,
    solve_block,
)
from matinee.operators.frames import SEPARATE_TASKS_CONF, one_partition_per_group
from matinee.operators.skew import HOT_KEY_ROWS, hot_keys
from matinee.runtime import (
    SHUFFLE_CLEANUP_KEY,
    Limit,
    run_concurrently,
    materialize,
    rolling_store,
    clone_session,
)

# A block may exceed this by up to 50% if that saves a wave of tasks.
PAIRS_PER_BLOCK = Limit("spark.matinee.pairsPerBlock", 3 << 20)
_LEAST_PAIRS_PER_BLOCK = 20_000

# Maximum bytes of factors shuffled per job, unless one iteration of one model needs more.
JOB_SHUFFLE_BYTES = Limit("spark.matinee.jobShuffleBytes", 2 << 30)

# Above this many pairs, block groups share materialized factors. This takes two jobs per iteration.
SHUFFLED_PAIRS = Limit("spark.matinee.shuffledPairs", 1 << 20)
BLOCKS_PER_TEAM = Limit("spark.matinee.blocksPerTeam", 32)

# One regularisation value for all models trained together, or one per model.
Penalties = float | Sequence[float]

# Checkpoint interval. Limits how many iterations Spark recomputes after losing an executor.
ITERATIONS_PER_SAVE = 5

# Steps form long chains that pass a few packed rows between fixed partitions. AQE, codegen and full
# plan descriptions bring no benefit, and shuffle files are not needed once a chain is materialized.
# Small Arrow batches reuse their buffers, whereas a large one is copied each time it doubles.
# For the same reason, stored blocks (very wide rows) are read one at a time.
_SETTINGS_FOR_STEPS = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.codegen.wholeStage": False,
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.enableVectorizedReader": False,
    "spark.sql.ui.explainMode": "simple",
    SHUFFLE_CLEANUP_KEY: True,
    **SEPARATE_TASKS_CONF,
}

# Packed rows are located by partition pruning. Their arrays are unique and never filtered on, so
# dictionary encoding and column statistics are disabled.
_BY_BLOCK = {
    "partition_by": ["block"],
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}


@dataclass(frozen=True)
class AlsSettings:
    rank: int = 20
    iterations: int = 15
    regularisation: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.regularisation <= 0:
            raise ValueError(
                f"rank, iterations and regularisation must be positive: {self}"
            )


@dataclass(frozen=True)
class Solution:
    """Factors after an iteration, as ``id``, ``n_ratings``, ``features`` and ``explained``.

    ``explained`` holds, per model, the entity's sum of squared ratings minus its squared error at
    the time it was solved. Movies are solved last, so their values give the training error.
    """

    users: DataFrame
    movies: DataFrame


def init_random_factors(ids: DataFrame, ranks: Sequence[int], seed: int) -> DataFrame:
    """Generate a roughly unit-length vector per ``id`` and rank, deterministic in the id and seed."""
    uniform = f"xxhash64({int(seed)}L, id, dim) / pow(2, 63)"
    model_vectors = (
        F.expr(f"transform(sequence(1, {rank}), dim -> {uniform} * sqrt(3 / {rank}))")
        for rank in ranks
    )
    return ids.select("id", F.concat(*model_vectors).alias("features"))


def choose_block_count(n_pairs: int, pairs_per_block: int, cores: int) -> int:
    """Choose a block count, rounded to the nearest multiple of ``cores`` for large inputs.

    Each extra block costs a copy of most factors, and a partial last wave leaves cores idle.
    """
    target_blocks = n_pairs / pairs_per_block
    if target_blocks > cores:
        return cores * round(target_blocks / cores)
    return max(
        math.ceil(target_blocks), min(cores, 2 + n_pairs // _LEAST_PAIRS_PER_BLOCK)
    )


class ALSTrainer:
    """Runs ALS iterations over rating blocks, training one model per entry of ``ranks``."""

    def __init__(
        self, pairs: DataFrame, ranks: Sequence[int], regularisation: Penalties
    ):
        spark = self._spark = pairs.sparkSession
        pairs = materialize(pairs, into=clone_session(spark, _SETTINGS_FOR_STEPS))
        n_pairs = pairs.count()
        cores = spark.sparkContext.defaultParallelism
        n_blocks = choose_block_count(n_pairs, PAIRS_PER_BLOCK.of(spark), cores)
        hot_key_jobs = (
            partial(hot_keys, pairs, [key], tolerated=n_pairs // n_blocks)
            for key in USER_MOVIE_KEY
        )
        by_user, by_movie = (
            _BlockPlacement(key, n_blocks, hot)
            for key, hot in zip(USER_MOVIE_KEY, run_concurrently(spark, *hot_key_jobs))
        )
        assigned_pairs = by_movie.place(by_user.place(pairs, "movie_id"), "user_id")
        if not isinstance(regularisation, Sequence):
            regularisation = [regularisation] * len(ranks)
        problem = RidgeProblem(tuple(ranks), tuple(regularisation))
        self.ranks = problem.ranks
        self._pairs = pairs
        self._n_pairs = n_pairs
        self._problem = problem
        self._in_teams = n_pairs > SHUFFLED_PAIRS.of(spark)
        n_groups = (
            math.ceil(n_blocks / BLOCKS_PER_TEAM.of(spark))
            if self._in_teams
            else n_blocks
        )
        with ExitStack() as stack:
            store = stack.enter_context(rolling_store(pairs.sparkSession, keep=2))
            store_messages = stack.enter_context(rolling_store(pairs.sparkSession))
            side_factory = (
                partial(_GroupedFactorSide, store=store_messages)
                if self._in_teams
                else _FactorSide
            )

            def build_side(
                placement: _BlockPlacement, partner: _BlockPlacement
            ) -> _FactorSide:
                packed = store(
                    _pack_blocks(assigned_pairs, placement, partner, n_groups),
                    **_BY_BLOCK,
                )
                return stack.enter_context(
                    closing(side_factory(packed, placement, problem, n_groups))
                )

            self._users = build_side(by_user, by_movie)
            self._movies = build_side(by_movie, by_user)
            self._held = stack.pop_all()

    def iterations_per_job(self) -> int:
        """Return the number of iterations that fit in ``JOB_SHUFFLE_BYTES``, at least one."""
        return max(1, self._fitting(self.ranks))

    def in_turns(self) -> list[Self]:
        """Return one trainer per batch of consecutive models that fits a job, sharing the blocks."""
        (ranks, penalties), trainers, start = self._problem, [], 0
        for end in range(1, len(ranks) + 1):
            if end == len(ranks) or not self._fitting(ranks[start : end + 1]):
                trainer = copy.copy(self)
                problem = RidgeProblem(ranks[start:end], penalties[start:end])
                trainer.ranks, trainer._problem = problem.ranks, problem
                trainer._users, trainer._movies = self._users.posed(
                    problem
                ), self._movies.posed(problem)
                trainers.append(trainer)
                start = end
        return trainers

    def random_start(self, seed: int) -> DataFrame:
        movies = self._pairs.selectExpr("movie_id AS id").distinct()
        return init_random_factors(movies, self.ranks, seed)

    def solve_users(self, movies: DataFrame) -> DataFrame:
        """Solve for user factors, given fixed factors for all rated movies."""
        return materialize(
            self._users.solve(self._movies.send(movies)), into=self._spark
        )

    def solve_movies(self, users: DataFrame) -> DataFrame:
        """Solve for movie factors, given fixed factors for all users who rated them."""
        return materialize(
            self._movies.solve(self._users.send(users)), into=self._spark
        )

    def iterate(
        self,
        movies: DataFrame,
        iterations: int,
        save_checkpoint: Callable[[DataFrame, int], DataFrame] | None = None,
    ) -> Solution:
        """Train starting from factors for all rated movies. Each iteration solves users, then movies.

        After each job the movie factors are materialized and the job's shuffle files are deleted.
        Every few iterations the factors are instead passed to ``save_checkpoint`` with the number
        of completed iterations. The callback must return the stored copy.
        """
        completed = 0
        max_chained = (
            ITERATIONS_PER_SAVE if self._in_teams else self.iterations_per_job()
        )
        with rolling_store(self._spark) as store:
            while True:
                until_checkpoint = ITERATIONS_PER_SAVE - completed % ITERATIONS_PER_SAVE
                step = min(max_chained, until_checkpoint, iterations - completed)
                messages_to_users, completed = (
                    self._relay(movies, step - 1),
                    completed + step,
                )
                if completed == iterations:
                    return self._stored_iteration(
                        messages_to_users, partial(materialize, into=self._spark)
                    )
                movies = self._movies.solve(
                    self._users.solve_and_send(messages_to_users)
                )
                should_checkpoint = save_checkpoint and step == until_checkpoint
                movies = (
                    save_checkpoint(movies, completed)
                    if should_checkpoint
                    else store(movies)
                )

    def each_iteration(
        self, movies: DataFrame, iterations: int
    ) -> Iterator[list[Solution]]:
        """Like :meth:`iterate`, but yield every iteration's solution, in job-sized batches.

        Each batch is readable only until the next one is requested.
        """
        step = self.iterations_per_job()
        with rolling_store(self._spark, keep=2 * step) as store:
            for completed in range(0, iterations, step):
                solutions = []
                for _ in range(min(step, iterations - completed)):
                    solutions.append(
                        self._stored_iteration(self._movies.send(movies), store)
                    )
                    movies = solutions[-1].movies
                yield solutions

    def close(self) -> None:
        self._held.close()

    def _fitting(self, ranks: Sequence[int]) -> int:
        """Return the number of iterations that fit in the shuffle budget.

        An iteration sends at most one id and vector per rated pair in each direction.
        """
        max_iteration_bytes = 2 * max(1, self._n_pairs) * 8 * (1 + sum(ranks))
        return JOB_SHUFFLE_BYTES.of(self._spark) // max_iteration_bytes

    def _stored_iteration(
        self, messages_to_users: DataFrame, store: Callable
    ) -> Solution:
        users = store(self._users.solve(messages_to_users))
        return Solution(users, store(self._movies.solve(self._users.send(users))))

    def _relay(self, movies: DataFrame, iterations: int) -> DataFrame:
        messages = self._movies.send(movies)
        for _ in range(iterations):
            messages = self._movies.solve_and_send(self._users.solve_and_send(messages))
        return messages


@contextmanager
def training(
    ratings: DataFrame,
    ranks: Sequence[int],
    regularisation: Penalties,
    rating: str = "rating",
) -> Iterator[ALSTrainer]:
    """Yield a trainer for rows with non-null ids and ``rating``. Results stay valid after exit."""
    pairs = (
        ratings.dropna(subset=[*USER_MOVIE_KEY, rating])
        .groupBy(*(F.col(key).cast("long").alias(key) for key in USER_MOVIE_KEY))
        .agg(F.count("*").alias("n_ratings"), F.sum(rating).alias("total"))
    )
    trainer = ALSTrainer(pairs, ranks, regularisation)
    try:
        yield trainer
    finally:
        trainer.close()


@dataclass(frozen=True)
class _BlockPlacement:
    """Assigns an entity's pairs to its primary block, salting hot keys across subsequent blocks."""

    key: str
    n_blocks: int
    hot: DataFrame | None

    def block(self, id_col: str, offset: str = "0") -> Column:
        primary_block = f"pmod(xxhash64({id_col}), {self.n_blocks})"
        return F.expr(f"int(({primary_block} + {offset}) % {self.n_blocks})")

    def with_ways(self, rows: DataFrame) -> DataFrame:
        """Add ``ways``, the number of blocks that the row's entity is split across."""
        if self.hot is None:
            return rows.withColumn("ways", F.lit(1))
        n_splits = F.ceil(F.col("group_size") / HOT_KEY_ROWS.of(rows.sparkSession))
        split_counts = self.hot.select(
            self.key, F.least(n_splits, F.lit(self.n_blocks)).alias("ways")
        )
        return rows.join(split_counts, self.key, "left").fillna({"ways": 1})

    def place(self, pairs: DataFrame, partner_key: str) -> DataFrame:
        columns = {
            f"{self.key}_block": self.block(
                self.key, f"pmod(hash({partner_key}), ways)"
            ),
            f"{self.key}_is_split": F.col("ways") > 1,
        }
        return self.with_ways(pairs).withColumns(columns).drop("ways")


def _pack_blocks(
    pairs: DataFrame,
    placement: _BlockPlacement,
    partner: _BlockPlacement,
    n_groups: int,
) -> DataFrame:
    """Pack pairs into one row per block. Materialize before caching, or shuffle files stay on disk.

    Each block's messages are routed to the first block of each partner block group.
    """
    rows = pairs.selectExpr(
        f"{placement.key}_block AS block",
        f"{placement.key} AS id",
        f"{placement.key}_is_split AS is_split",
        f"{partner.key} AS partner_id",
        f"{partner.key}_block % {n_groups} AS partner_block",
        "n_ratings",
        "total",
    )
    bundles = rows.mapInArrow(bundle_pairs, PACKED_SCHEMA)
    by_block = bundles.repartitionById(placement.n_blocks, "block").groupBy("block")
    return by_block.applyInArrow(pack_bundles, PACKED_SCHEMA)


def _select_routes(packed: DataFrame) -> DataFrame:
    return packed.withColumn("arrays", F.slice("arrays", 1, N_ROUTING_ARRAYS))


class _FactorSide:
    """The user or movie blocks, one per partition, and the ALS steps that run on them."""

    def __init__(
        self,
        packed: DataFrame,
        placement: _BlockPlacement,
        problem: RidgeProblem,
        n_groups: int,
    ):
        self._placement = placement
        self._problem = problem
        self._n_teams = n_groups
        self._blocks = self._in_blocks(packed).persist()
        self._grouped_blocks = self._blocks.groupBy("block")
        self._grouped_routes = _select_routes(self._blocks).groupBy("block")

    def posed(self, problem: RidgeProblem) -> Self:
        """Return a copy that solves ``problem`` using the same cached blocks."""
        side = copy.copy(self)
        side._problem = problem
        return side

    def send(self, factors: DataFrame) -> DataFrame:
        """Pack this side's factors into messages for the other side's blocks."""
        placement = self._placement
        routed_factors = (
            placement.with_ways(factors.withColumn(placement.key, F.col("id")))
            .withColumn("offset", F.expr("explode(sequence(0, ways - 1))"))
            .select(placement.block("id", "offset").alias("block"), "id", "features")
        )
        by_block = self._in_blocks(routed_factors).groupBy("block")
        return self._grouped_routes.cogroup(by_block).applyInArrow(
            send_vectors, PACKED_SCHEMA
        )

    def solve(self, messages: DataFrame) -> DataFrame:
        """Solve for this side's factors from the other side's messages."""
        problem = self._problem
        solutions = self._solved_by_block(messages)
        if self._placement.hot is not None:
            by_primary_block = self._in_blocks(self._homeward(solutions))
            solutions = by_primary_block.groupBy("block").applyInArrow(
                lambda rows: solve_split_entities(rows.drop_columns("block"), problem),
                SOLUTION_SCHEMA,
            )
        return solutions.drop("unfinished")

    def solve_and_send(self, messages: DataFrame) -> DataFrame:
        """Solve for this side's factors and pack them into messages for the other side.

        Takes one stage, or two if split entities must first be merged in their primary block.
        """
        problem, n_groups = self._problem, self._n_teams
        if self._placement.hot is None:
            return self._on_delivery(
                messages,
                lambda block, incoming: solve_and_send(block, incoming, problem),
                PACKED_SCHEMA,
            )
        return self._beside(
            self._homeward(self._solved_by_block(messages))
        ).applyInArrow(
            lambda block, rows: finalize_and_route(block, rows, problem, n_groups),
            PACKED_SCHEMA,
        )

    def close(self) -> None:
        self._blocks.unpersist()

    def _solved_by_block(self, messages: DataFrame) -> DataFrame:
        problem = self._problem
        return self._on_delivery(
            messages,
            lambda block, incoming: solve_block(block, incoming, problem),
            SOLUTION_SCHEMA,
        )

    def _on_delivery(
        self, messages: DataFrame, step_fn: Callable, schema: str
    ) -> DataFrame:
        return self._beside(messages).applyInArrow(step_fn, schema)

    def _homeward(self, solutions: DataFrame) -> DataFrame:
        return solutions.withColumn("block", self._placement.block("id"))

    def _in_blocks(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._placement.n_blocks, "block")

    def _beside(self, rows: DataFrame) -> PandasCogroupedOps:
        """Cogroup each cached block with the rows routed to it, without shuffling the blocks."""
        return self._grouped_blocks.cogroup(self._in_blocks(rows).groupBy("block"))


class _GroupedFactorSide(_FactorSide):
    """A side whose tasks read their block and their block group's messages from storage.

    Writing messages deletes the previous ones, so a step's result is readable only until the next
    write. Blocks are cached only when split entities need to be finalized.
    """

    def __init__(
        self,
        packed: DataFrame,
        placement: _BlockPlacement,
        problem: RidgeProblem,
        n_groups: int,
        store: Callable[..., DataFrame],
    ):
        super().__init__(packed, placement, problem, n_groups)
        self._store = store
        self._grouped_routes = self._in_blocks(_select_routes(packed)).groupBy("block")
        self._each_block = self._apart(packed, placement.n_blocks, is_block=True)

    def _on_delivery(
        self, messages: DataFrame, step_fn: Callable, schema: str
    ) -> DataFrame:
        stored = self._store(messages, compression="none", **_BY_BLOCK)
        group_messages = self._apart(stored, self._n_teams, is_block=False)
        task_inputs = one_partition_per_group(
            zip(self._each_block, cycle(group_messages))
        )
        return task_inputs.mapInArrow(
            lambda rows: apply_with_shared_messages(rows, step_fn), schema
        )

    @staticmethod
    def _apart(stored: DataFrame, count: int, is_block: bool) -> list[DataFrame]:
        tagged = stored.withColumn("is_block", F.lit(is_block))
        return [tagged.where(f"block = {block}") for block in range(count)]
