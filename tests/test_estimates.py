"""Compare sketches and samples with exact results, on the extracts and on edge-case data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.profiling import sample_for_audit
from tallyhouse.queries import profiles
from tallyhouse.sources.dataset import Dataset
from tests.awkward import write_extracts
from tests.support import assert_rows, run_sql, collect_tuples


@pytest.fixture(scope="module", params=["extracts", "awkward"])
def folder(request, data_root, tmp_path_factory):
    if request.param == "extracts":
        return data_root / "sf0.1"
    return write_extracts(tmp_path_factory.mktemp("awkward"))


def query_exact_rows(statement, folder):
    return collect_tuples(run_sql(statement, folder))


def collect_by_key(df):
    return {row[:2]: row[2:] for row in collect_tuples(df)}


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=3)


def test_daily_profile(spark, folder):
    expected = query_exact_rows(
        """SELECT if(grouping(day) = 1, 'all', 'day'), day, count(*),
                  count(DISTINCT operation_id), count(DISTINCT account_number_from)
           FROM (SELECT *, transaction_dt::DATE AS day FROM bank_transactions)
           GROUP BY ROLLUP (day)""",
        folder,
    )
    assert collect_by_key(profiles.approx_daily_profile(spark, str(folder))) == {
        (scope, day): (row_count, approx_count(id_count), approx_count(account_count))
        for scope, day, row_count, id_count, account_count in expected
    }


def test_active_accounts(spark, folder):
    expected = query_exact_rows(
        """WITH used AS (
               SELECT transaction_dt::DATE AS day, currency_code, account_number_from AS account
               FROM bank_transactions
               WHERE day IS NOT NULL AND account IS NOT NULL
           )
           SELECT d.day, currency_code, count(*) FILTER (u.day = d.day),
                  count(DISTINCT account) FILTER (u.day > d.day - 7), count(DISTINCT account)
           FROM (SELECT DISTINCT day, currency_code FROM used) d JOIN used u USING (currency_code)
           WHERE u.day BETWEEN d.day - 29 AND d.day
           GROUP BY d.day, currency_code""",
        folder,
    )
    assert collect_by_key(profiles.approx_active_accounts(spark, str(folder))) == {
        (day, currency): (row_count, approx_count(active_7d), approx_count(active_30d))
        for day, currency, row_count, active_7d, active_30d in expected
    }


def test_amount_quantiles(spark, folder):
    expected = query_exact_rows(
        """SELECT transaction_dt::DATE AS day, currency_code, list(amount ORDER BY amount)
           FROM bank_transactions WHERE day IS NOT NULL AND amount IS NOT NULL GROUP BY ALL""",
        folder,
    )
    actual = collect_by_key(profiles.approx_amount_quantiles(spark, str(folder)))
    assert len(actual) == len(expected)
    for day, currency, amounts in expected:
        n, *estimates = actual[day, currency]
        assert n == len(amounts)
        for p, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert min_rank - (0.005 * n + 1) <= p * n <= max_rank + (0.005 * n + 1)


def test_heavy_accounts(spark, folder):
    counts = Counter(
        query_exact_rows(
            """SELECT currency_code, account_number_from FROM bank_transactions
               WHERE currency_code IS NOT NULL AND account_number_from IS NOT NULL""",
            folder,
        )
    )
    totals = Counter(currency for currency, _ in counts.elements())
    actual = collect_by_key(profiles.heavy_accounts(spark, str(folder)))
    assert {
        key for key, n in counts.items() if n >= 0.01 * totals[key[0]]
    } <= actual.keys()
    for key, (row_count, estimate) in actual.items():
        assert row_count == totals[key[0]]
        assert counts[key] >= 0.005 * row_count
        assert abs(estimate - counts[key]) <= 0.005 * row_count


def test_audit_sample_is_stratified_uniform_and_deterministic(spark, folder):
    strata = defaultdict(set)
    for row in collect_tuples(pq.read_table(folder / "bank_transactions.parquet")):
        if row[-1]:
            strata[row[-1].date(), row[2]].add(row)
    sample = collect_tuples(profiles.audit_sample(spark, str(folder)))
    assert Counter((row[0], row[5], row[1], row[2]) for row in sample) == Counter(
        (*key, sample_index + 1, len(rows))
        for key, rows in strata.items()
        for sample_index in range(min(5, len(rows)))
    )
    assert len({row[3:] for row in sample}) == len(sample)
    assert all(row[3:] in strata[row[0], row[5]] for row in sample)
    in_first_half = [
        sum(other[-1] < row[-1] for other in strata[row[0], row[5]]) < row[2] / 2
        for row in sample
        if row[2] >= 20
    ]
    assert (
        len(in_first_half) < 1000
        or 0.45 < sum(in_first_half) / len(in_first_half) < 0.55
    )
    repartitioned_df = Dataset(spark, str(folder)).transactions().repartition(5)
    assert_rows(sample_for_audit(repartitioned_df), sample)
