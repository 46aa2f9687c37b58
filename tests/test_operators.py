"""Compare the generic operators with brute-force results on the small- and large-input paths."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from tallyhouse.functions.dates import DateWindow
from tallyhouse.operators.calendar import count_daily_with_zero_fill
from tallyhouse.operators.compare import differences, fingerprint
from tallyhouse.operators.ordered import OrderedGroups, as_of_join, with_row_number
from tallyhouse.operators.quantiles import exact_percentiles
from tallyhouse.operators.skew import (
    BROADCAST_MAX_BYTES_CONF,
    HOT_KEY_MIN_ROWS_CONF,
    HotKeys,
    is_broadcastable,
    lookup_join,
)
from tests.support import assert_rows, make_df, collect_tuples

SKEWED_KEYS = ["hot"] * 6 + [None] * 4 + list("abcdefgh")


def get_max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_only_keys_exceeding_average_task_size_are_hot(spark, as_if_large):
    df = make_df(spark, [(key,) for key in SKEWED_KEYS * 5], "key string")
    hot_keys = HotKeys.of(df, ["key"])
    assert set(collect_tuples(df.where(hot_keys.is_hot))) == {("hot",), (None,)}


def test_hot_key_is_detected_with_many_shuffle_tasks(spark, configure, monkeypatch):
    configure(HOT_KEY_MIN_ROWS_CONF, 2)
    monkeypatch.setattr("tallyhouse.operators.skew.shuffle_tasks", lambda _: 20_000)
    # Tasks average 20 rows. Key 0 has 80, so it is hot despite being under 1/4096 of the table.
    df = spark.range(400_000).select(greatest(col("id") - 79, lit(0)).alias("key"))
    hot_keys = HotKeys.of(df, ["key"])
    assert len(hot_keys.pieces) == 1
    assert df.where(hot_keys.is_hot & (col("key") == 0)).count() == 80


def test_broadcast_threshold_uses_bytes_not_row_count(spark, configure):
    configure(BROADCAST_MAX_BYTES_CONF, 1000)
    assert is_broadcastable(make_df(spark, [("short",)] * 5, "text string"))
    assert not is_broadcastable(make_df(spark, [("x" * 2000,)], "text string"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, either_size, how):
    df = make_df(
        spark, [(key, n) for n, key in enumerate(SKEWED_KEYS * 5)], "key string, n int"
    )
    lookup_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, found int"
    )
    assert_rows(
        lookup_join(df, lookup_df, ["key"], how),
        collect_tuples(df.join(lookup_df, "key", how)),
    )


def test_ordered_group_operations_match_brute_force(spark, either_size):
    rng = random.Random(1)
    data = [
        (rng.choice(SKEWED_KEYS), ts, rng.choice([None] * 20 + [1, 5, -3]))
        for ts in range(300)
    ]
    value_col = col("value")
    actual = (
        OrderedGroups.of(
            make_df(spark, data, "key string, at int, value int"), ["key"], ["at"]
        )
        .running_sum(total=col("at"))
        .running_min(least=value_col)
        .fill_forward(filled=value_col)
        .reversed()
        .previous(next_at=col("at"))
        .to_frame()
    )
    expected = []
    for key, ts, value in data:
        window_rows = [row for row in data if row[0] == key and row[1] <= ts]
        non_nulls = [row[2] for row in window_rows if row[2] is not None]
        next_ts = min(
            (row[1] for row in data if row[0] == key and row[1] > ts), default=None
        )
        running_sum = sum(row[1] for row in window_rows)
        running_min, filled = (
            (min(non_nulls), non_nulls[-1]) if non_nulls else (None, None)
        )
        expected.append((key, ts, value, running_sum, running_min, filled, next_ts))
    assert_rows(actual, expected)


def test_identical_rows_are_distributed_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(1600, numPartitions=16).selectExpr(
        "'hot' AS key", "1 AS at"
    )
    groups = OrderedGroups.of(duplicates_df, ["key"], ["at"])
    totals = groups.running_sum(n=lit(1)).to_frame().checkpoint()
    assert get_max_partition_rows(totals) <= 400
    assert sorted(collect_tuples(totals.select("n"))) == [(n,) for n in range(1, 1601)]


def test_split_groups_are_deterministic_after_shuffle_output_loss(spark, as_if_large):
    df = spark.range(500, numPartitions=5).selectExpr("'hot' AS key", "id")
    totals = (
        OrderedGroups.of(df, ["key"], ["id"]).running_sum(total=col("id")).to_frame()
    )
    expected = [("hot", n, n * (n + 1) // 2) for n in range(500)]
    assert sorted(totals.collect()) == expected
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(totals.collect()) == expected


def test_as_of_join_matches_latest_update_at_or_before_each_row(spark, either_size):
    rng = random.Random(2)
    times = [None, *range(25)]
    rows = [(rng.choice(SKEWED_KEYS), rng.choice(times)) for _ in range(200)]
    updates = [
        (rng.choice(SKEWED_KEYS), rng.choice(times), sequence) for sequence in range(60)
    ]
    actual = as_of_join(
        make_df(spark, rows, "key string, at int"),
        make_df(spark, updates, "key string, issued int, sequence int"),
        ["key"],
        "at",
        ["issued", "sequence"],
    )

    def get_update_as_of(key, ts):
        candidates = [
            (update_ts, sequence)
            for update_key, update_ts, sequence in updates
            if None not in (key, ts, update_ts)
            and update_key == key
            and update_ts <= ts
        ]
        return max(candidates, default=(None, None))

    assert_rows(actual, [(*row, *get_update_as_of(*row)) for row in rows])


def test_row_numbers_are_consecutive_and_sorted_nulls_first(spark):
    keys = SKEWED_KEYS * 20
    actual = with_row_number(
        make_df(spark, [(key,) for key in keys], "key string"), ["key"], "n"
    )
    sorted_keys = sorted(keys, key=lambda key: (key is not None, key))
    assert_rows(actual, [(key, n) for n, key in enumerate(sorted_keys, start=1)])


@pytest.mark.parametrize("bits", [3, 25, 63])
def test_exact_percentiles_match_nearest_rank(spark, bits):
    rng = random.Random(bits)
    data = [
        (
            rng.choice(SKEWED_KEYS),
            rng.randrange(-(2**bits), 2**bits) >> rng.randrange(bits),
        )
        for _ in range(400)
    ]
    percents = {"lowest": 0, "p7": 7, "median": 50, "p99": 99, "highest": 100}
    groups = defaultdict(list)
    for key, value in sorted(data, key=lambda row: row[1]):
        groups[key].append(value)

    def percentile(values, percent):
        return values[max(math.ceil(Fraction(percent * len(values), 100)), 1) - 1]

    df = make_df(
        spark, [*data, ("hot", None), ("only null", None)], "key string, value long"
    )
    assert_rows(
        exact_percentiles(df, ["key"], "value", percents),
        [
            (
                key,
                len(values),
                *(percentile(values, percent) for percent in percents.values()),
            )
            for key, values in groups.items()
        ],
    )


def test_daily_counts_zero_fill_missing_days_for_every_key(spark):
    data = [("a", "2024-05-02"), ("a", "2024-05-02"), ("outside", "2024-06-01")]
    window = DateWindow.of("2024-05-01", "2024-05-03")
    df = make_df(spark, data, "key string, day date")
    counts = {"a": [0, 2, 0], "outside": [0, 0, 0]}
    assert_rows(
        count_daily_with_zero_fill(df, ["key"], "day", window, n=lit(True)),
        [(key, day, n) for key in counts for day, n in zip(window.days(), counts[key])],
    )


def test_comparisons_ignore_row_order_but_not_duplicates_or_null_positions(spark):
    def to_df(*rows):
        return make_df(spark, rows, "a int, b int")

    baseline_df = to_df((1, None), (2, 2), (2, 2))
    assert fingerprint(baseline_df) == fingerprint(to_df((2, 2), (1, None), (2, 2)))
    assert fingerprint(baseline_df) != fingerprint(to_df((None, 1), (2, 2), (2, 2)))
    assert_rows(
        differences(baseline_df, to_df((1, None), (2, 2), (3, 3)), ("old", "new")),
        [("old", 2, 2), ("new", 3, 3)],
    )
