"""Test iterative rate analyses against brute-force reference results."""

import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from statistics import mean, pvariance

import pytest

from tallyhouse.plans.rate_chains import find_shortest_paths_to_usd
from tallyhouse.plans.rate_consensus import compute_rate_consensus
from tallyhouse.plans.rates import VERSION_ORDER, filter_valid_rates
from tallyhouse.queries.rates import clipped_rate_consensus
from tallyhouse.schemas import RATE_VERSIONS
from tallyhouse.sources.dataset import Dataset
from tests.support import assert_rows, make_df, collect_tuples, make_rate_version

DAY = "2024-05-01"


def clip(values: list[Fraction]) -> list[Fraction]:
    mean_value = mean(values)
    variance = pvariance(values)
    inliers = [value for value in values if (value - mean_value) ** 2 <= 9 * variance]
    return inliers if inliers == values else clip(inliers)


def assert_consensus(actual_df, versions_df):
    groups = defaultdict(list)
    for _, *key, rate, _ in collect_tuples(
        filter_valid_rates(versions_df).orderBy(*VERSION_ORDER)
    ):
        groups[tuple(key)].append(rate)
    expected = []
    for key, rates in sorted(groups.items()):
        inliers = clip([Fraction(rate) for rate in rates])
        stats = (
            len(rates),
            len(inliers),
            pytest.approx(float(mean(inliers)), rel=1e-12),
        )
        expected.append((*key, *stats, rates[-1], Fraction(rates[-1]) not in inliers))
    assert sorted(collect_tuples(actual_df)) == expected


@pytest.mark.parametrize("end_values", [2, 1000])
def test_consensus_matches_iterative_sigma_clipping(spark, end_values):
    rng = random.Random(3)
    groups = {
        "exactly at the limit": ["1.1"] * 18 + ["1.7"] * 2,
        "just beyond it": ["1.1"] * 10 + ["1.10000001"],
        "outliers that hide each other": ["1"] * 40
        + ["1.01", "10", "1000", "9999999999.99999999"],
        "both ends": [
            f"{rng.gauss(5, rng.choice([0.01] * 9 + [0.5])):.8f}" for _ in range(300)
        ],
        "single": ["2", "0", "-1", None],
    }
    rates = [
        (code, rate) for code, group in enumerate(groups.values()) for rate in group
    ]
    rows = [
        make_rate_version(index, code, DAY, rate)
        for index, (code, rate) in enumerate(rates)
    ]
    versions_df = make_df(
        spark, [*rows, make_rate_version(-1, None, DAY, "1")], RATE_VERSIONS
    )
    assert_consensus(
        compute_rate_consensus(versions_df, end_values=end_values), versions_df
    )


def test_consensus_converges_over_many_iterations(spark):
    # Each outlier masks the next, and with one value per tail each iteration removes only one.
    rates = [Decimal(4**power) / 10**8 for power in [*[0] * 20, *range(1, 29)]]
    versions_df = make_df(
        spark,
        [make_rate_version(n, 978, DAY, r) for n, r in enumerate(rates)],
        RATE_VERSIONS,
    )
    assert_consensus(compute_rate_consensus(versions_df, end_values=1), versions_df)


def test_consensus_matches_reference_on_source_extracts(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_consensus(
        clipped_rate_consensus(spark, data_dir),
        Dataset(spark, data_dir).rate_versions(),
    )


def test_shortest_paths_handle_many_hops_and_break_ties_by_lowest_next_currency(spark):
    path_length = 24
    edges = [(1, 840, 2), *((code, code - 1, 2) for code in range(2, path_length + 1))]
    edges += [
        (50, 840, 7),
        (60, 50, 1),
        (60, 1, 3),
        (70, 71, 1),
        (71, 70, 1),
        (840, 1, 1),
    ]
    rows = [
        make_rate_version(0, base, DAY, Decimal(rate), quote=quote)
        for base, quote, rate in edges
    ]
    assert_rows(
        find_shortest_paths_to_usd(make_df(spark, rows, RATE_VERSIONS)).drop(
            "date_update"
        ),
        [(code, code, code - 1 or 840, 2.0**code) for code in range(1, path_length + 1)]
        + [
            (50, 1, 840, 7.0),
            (60, 2, 1, 6.0),
            (70, None, None, None),
            (71, None, None, None),
        ],
    )
