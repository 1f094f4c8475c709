"""Test how often jobs scan and shuffle the ratings when user tables are too large to broadcast."""

import random
import re

import pytest
from starcast.plans import evaluation, evaluation_sql, serving, serving_sql
from starcast.sources.sized import BROADCAST_BYTES_KEY
from tests.support import (
    assert_same_rows,
    recorded_plans,
    run_sql,
    settings,
    write_tables,
)

YEAR = 31_557_600


@pytest.fixture
def many_users(spark, as_if_huge, tmp_path):
    """Yield a data directory skewed to one user; only user tables exceed the broadcast threshold."""
    rng = random.Random(3)
    users = [0] * 300 + list(range(600))
    rows = [
        (user, rng.randrange(5), rng.randrange(6), rng.randrange(10**6))
        for user in users
    ]
    tables = dict.fromkeys(["ratings", "test_ratings", "holdout_ratings"], rows)
    tables["saved_effects"] = [
        (user, "user", user, None, None, 0.5) for user in range(400)
    ]
    tables["saved_user_factors"] = [
        (user, [user / 600] * 10) for user in range(0, 600, 2)
    ]
    tables["saved_movie_factors"] = [(1, [0.5] * 10)]
    with settings(spark, {BROADCAST_BYTES_KEY: "5000"}):
        yield write_tables(tmp_path, **tables)


def assert_ratings_shuffled_once(plans, n_passes):
    """Assert two scans per pass: one for the shuffle, one for hot-key rows, which bypass it."""
    scans = [re.findall(r"FileScan parquet \S*rated_at", plan) for plan in plans]
    join_counts = [
        len(re.findall(r"SortMergeJoin \[coalesce\(user_id", plan)) for plan in plans
    ]
    assert sum(join_counts) == n_passes and all(
        len(s) == 2 * n for s, n in zip(scans, join_counts) if n
    )
    assert not any(
        re.search(r"FileScan parquet \S*(b_user|of_user)", plan) for plan in plans
    )


@pytest.mark.parametrize(
    ("job", "sql", "n_passes"),
    [
        (evaluation.tenure_effect_trial, evaluation_sql.TENURE_EFFECT_TRIAL, 3),
        (serving.score_unrated_rows, serving_sql.SCORE_UNRATED_ROWS, 1),
    ],
    ids=["effects and tenure", "effects and factors"],
)
def test_joining_two_user_tables_shuffles_ratings_once(
    spark, many_users, job, sql, n_passes
):
    with recorded_plans() as plans:
        assert_same_rows(job(spark, many_users), run_sql(sql, many_users))
    assert_ratings_shuffled_once(plans, n_passes)


def test_backtest_does_not_explode_ratings_for_outlier_years(spark, tmp_path):
    rng = random.Random(4)
    timestamps = [rng.randrange(3 * YEAR) for _ in range(200)] + [
        n * YEAR + 10**6 for n in range(5, 55)
    ]
    rows = [
        (rng.randrange(20), rng.randrange(9), rng.randrange(6), ts) for ts in timestamps
    ]
    data_dir = write_tables(tmp_path, ratings=rows)
    with recorded_plans() as plans:
        actual = evaluation.yearly_backtest(spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql(evaluation_sql.YEARLY_BACKTEST, data_dir))
    assert len(actual) == 52 and not any(
        "Generate" in plan or "Expand" in plan for plan in plans
    )
