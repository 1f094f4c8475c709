import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starcast.functions import metrics
from starcast.functions.ratings import sampling_hash
from starcast.operators.features import with_calendar
from starcast.operators.frames import local_table
from starcast.sources.tables import RATING_SCHEMA
from tests.odd_rows import BOUNDARY_TIMESTAMPS


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(-(2**31), 2**31 - 1), max_size=200))
def test_calendar_keys_match_standard_library(spark, timestamps):
    df = local_table(
        spark, [(ts,) for ts in [*BOUNDARY_TIMESTAMPS, *timestamps]], "rated_at int"
    )
    for ts, year, week, weekday in with_calendar(df).collect():
        if ts is None:
            assert (year, week, weekday) == (None, None, None)
            continue
        instant = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ts)
        offset_from_sunday = instant - dt.datetime.combine(week, dt.time())
        assert (year, weekday, week.strftime("%A")) == (
            instant.year,
            f"{instant:%A}",
            "Sunday",
        )
        assert dt.timedelta(days=-3.5) <= offset_from_sunday < dt.timedelta(days=3.5)


@pytest.mark.parametrize(
    ("rows", "strict", "imputed"),
    [
        ([(3.0, 1.0), (4.0, 4.0)], math.sqrt(2), math.sqrt(2)),
        ([(3.0, 3.0), (4.0, None)], None, math.sqrt(0.5)),
        ([(1.0, 1.0), (3.0, 3.0), (5.0, None), (0.0, None)], None, math.sqrt(13 / 4)),
        ([(3.0, None)], None, None),
        ([], None, None),
    ],
)
def test_null_prediction_makes_rmse_null_unless_imputed(spark, rows, strict, imputed):
    pred = col("pred")
    scored_df = local_table(spark, rows, "rating double, pred double")
    actual = scored_df.agg(metrics.rmse(pred), metrics.imputed_rmse(pred)).first()
    assert list(actual) == pytest.approx([strict, imputed])


def test_sampling_hash_distinguishes_null_positions(spark):
    ratings_df = local_table(
        spark, [(None, 7, 3.0, 1), (7, None, 3.0, 1)], RATING_SCHEMA
    )
    assert ratings_df.select(sampling_hash(seed=1)).distinct().count() == 2
