import numpy as np
import pytest
from starcast.operators.frames import local_table
from starcast.operators.summaries import compute_histograms
from tests.support import collect_sorted

FRACTIONS = (0, 0.1, 0.25, 0.5, 0.75, 1)


def test_histograms_assign_edge_values_to_upper_bin_within_float_tolerance(spark):
    spread_df = local_table(spark, [(0.0,), (1 - 1e-12,), (4.0,)], "x double")
    near_constant_df = local_table(spark, [(2.0,), (2 + 1e-12,)], "x double")
    bins_df = compute_histograms(
        {"spread": spread_df, "flat": near_constant_df}, n_bins=4
    )
    counts_df = bins_df.select("name", "bin", "n_values")
    assert [count for _, _, count in collect_sorted(counts_df)] == [
        2,
        0,
        0,
        0,
        1,
        1,
        0,
        1,
    ]
