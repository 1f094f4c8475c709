import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from starcast.functions.ratings import RATING_COLUMNS
from starcast.plans import splits
from starcast.sources import tables
from starcast.sources.outputs import read_output
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted,
    write_tables,
)

EXACT_SPLITS = [
    (splits.holdout_split, 10, "pool", "holdout"),
    (splits.train_test_split, 5, "train", "test"),
]


def read_stored_ratings(data_dir):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/ratings.parquet").to_pylist()
    ]


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(("job", "one_in", "unpicked", "kept"), EXACT_SPLITS)
def test_split_samples_exact_count_per_stratum_and_separates_cold_start_ids(
    request, spark, data, job, one_in, unpicked, kept
):
    data_dir = request.getfixturevalue(data)
    split_df = job(spark, data_dir)
    assert_same_rows(
        split_df.select(*RATING_COLUMNS),
        tables.read_valid_ratings(spark, data_dir, "ratings"),
    )

    rows = split_df.collect()
    edges = np.unique(
        np.quantile([row.rating for row in rows], [0, 0.25, 0.5, 0.75, 1])
    )
    assert all(
        row.stratum == max(1, np.searchsorted(edges, row.rating)) for row in rows
    )
    for stratum in {row.stratum for row in rows}:
        is_sampled = [row.subset != unpicked for row in rows if row.stratum == stratum]
        assert sum(is_sampled) == math.ceil(len(is_sampled) / one_in)

    known_users = {row.user_id for row in rows if row.subset == unpicked}
    known_movies = {row.movie_id for row in rows if row.subset == unpicked}
    for row in (row for row in rows if row.subset != unpicked):
        assert (row.subset == kept) == (
            row.user_id in known_users and row.movie_id in known_movies
        )


def test_split_depends_on_seed_but_not_row_order(spark, odd_dir, tmp_path):
    reversed_dir = write_tables(tmp_path, ratings=read_stored_ratings(odd_dir)[::-1])
    original = collect_sorted(splits.train_test_split(spark, odd_dir))
    assert collect_sorted(splits.train_test_split(spark, reversed_dir)) == original
    assert collect_sorted(splits.train_test_split(spark, odd_dir, seed=9)) != original


def test_cold_start_rows_return_to_pool_but_are_dropped_from_test_set(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", ratings=[(user, 1, 3.0, 0) for user in range(20)]
    )
    splits.holdout_split(spark, data_dir, str(tmp_path / "first"))
    splits.train_test_split(spark, data_dir, str(tmp_path / "second"))
    holdout_output, train_test_output = (
        read_output(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    assert [holdout_output.table(name).count() for name in ("pool", "holdout")] == [
        20,
        0,
    ]
    assert [
        train_test_output.table(name).count() for name in ("train", "test", "dropped")
    ] == [16, 0, 4]


@pytest.mark.parametrize(
    ("stars", "expected"),
    [
        ([], []),
        ([4.0] * 11, [(1, 4.0, 4.0, 11, 2, 3)]),
        ([1.0, 5.0], [(1, 1.0, 2.0, 1, 1, 1), (4, 4.0, 5.0, 1, 1, 1)]),
    ],
    ids=["no ratings", "all equal", "empty strata"],
)
def test_strata_of_degenerate_ratings(spark, tmp_path, stars, expected):
    data_dir = write_tables(tmp_path, ratings=[(1, 1, rating, 0) for rating in stars])
    assert collect_sorted(splits.rating_strata(spark, data_dir)) == expected


def assert_about_a_fifth(mask: pd.Series):
    assert abs(mask.sum() - len(mask) / 5) <= 3 * math.sqrt(len(mask))


def get_stratification_groups(pdf: pd.DataFrame):
    most_active_user_pdf = pdf[pdf["user_id"] == pdf["user_id"].mode()[0]]
    return [pdf, most_active_user_pdf, *(group for _, group in pdf.groupby("rating"))]


def test_folds_are_balanced(spark, medium_dir):
    folds_pdf = splits.cross_validation_folds(spark, medium_dir).toPandas()
    for group in get_stratification_groups(folds_pdf):
        for fold in range(1, 6):
            assert_about_a_fifth(group["fold"] == fold)


def test_approx_split_is_balanced_and_avoids_shuffle(spark, medium_dir):
    split_df = splits.approx_stratified_split(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(split_df)
    split_pdf = split_df.toPandas().drop_duplicates()
    assert not split_pdf.duplicated(list(RATING_COLUMNS)).any()
    for group in get_stratification_groups(split_pdf):
        assert_about_a_fifth(group["is_test"])


def test_approx_split_assignments_are_stable_as_data_grows(spark, odd_dir, tmp_path):
    subset_dir = write_tables(tmp_path, ratings=read_stored_ratings(odd_dir)[:150])
    before, after = (
        collect_sorted(splits.approx_stratified_split(spark, data_dir))
        for data_dir in (subset_dir, odd_dir)
    )
    assert set(before) < set(after)


def test_return_rejected_to_pool_does_not_lose_or_duplicate_rows_on_rerun(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        pool_df = splits.return_rejected_to_pool(spark, odd_dir, str(tmp_path))
    remaining_df = read_output(spark, str(tmp_path)).table("holdout")
    ratings_df = tables.read_table(spark, odd_dir, "ratings")
    holdout_df = tables.read_table(spark, odd_dir, "holdout_ratings")
    assert_same_rows(
        pool_df.drop("returned").union(remaining_df), ratings_df.union(holdout_df)
    )
