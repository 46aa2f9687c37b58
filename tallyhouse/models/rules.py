"""Infer additional data quality rules from historical data and validate them on recent data.

A rule is a SQL condition that nearly all historical rows in its scope satisfy. Ranges and allowed
values are tables with one row per scope or value, evaluated with a join, so their number is not
limited. Rules are not dropped for covering few rows; each reports its supporting row count.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    expr,
    format_string,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    max_by,
    percentile_approx,
    regexp_replace,
    sqrt,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.cluster import checkpoint, run_concurrently
from tallyhouse.functions.dates import day_literal
from tallyhouse.operators.keys import filter_not_null
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.mart import with_transaction_date
from tallyhouse.schemas import CURRENCY_PAIR, RATE_RECORDS, TRANSACTIONS

# The view or table that ``known_value`` conditions query for the suggested rules.
RULES_VIEW = "suggested_rules"
# An allowed value must appear on at least two days, and on average once per this many days.
RECURS_WITHIN_DAYS = 7
# Lengths and dates in this fraction of either tail are treated as outliers.
RARE_VALUE_SHARE = 0.001
# A range spans these quantiles of the historical values, widened by a margin relative to each bound.
RANGE_QUANTILES = (0.01, 0.99)


@dataclass(frozen=True)
class RuleColumns:
    """The columns of a table for which each kind of rule is inferred."""

    table_name: str
    columns: Sequence[str]
    categories: Sequence[str]
    identifiers: Sequence[str]
    measure: str
    measure_scope: Sequence[str]
    range_margin: float


TRANSACTION_RULE_COLUMNS = RuleColumns(
    table_name="bank_transactions",
    columns=[name for name in TRANSACTIONS.names if name != "transaction_dt"],
    categories=["currency_code", "country", "status", "transaction_type"],
    identifiers=["operation_id", "account_number_from"],
    measure="amount",
    measure_scope=["currency_code"],
    range_margin=5.0,
)
RATE_RULE_COLUMNS = RuleColumns(
    table_name="rate_versions",
    columns=[name for name in RATE_RECORDS.names if name != "date_update"],
    categories=CURRENCY_PAIR,
    identifiers=[],
    measure="currency_with_div",
    measure_scope=CURRENCY_PAIR,
    range_margin=1.1,
)


class Rule(NamedTuple):
    """A SQL ``condition`` that should hold for the rows matching ``scope``."""

    column_name: str
    kind: str
    condition: str
    scope: str = "true"


def suggest(
    transactions: DataFrame, versions: DataFrame, recent_days: int = 14
) -> DataFrame:
    """Suggest rules for both sources, holding out the last ``recent_days`` for validation.

    ``max_failure_rate`` is the proposed threshold: the historical rate plus a margin for sampling
    error. ``holds`` indicates whether the recent days meet it. Each ``allowed_value`` rule lists
    one ``value`` of its column, and the column's ``known_value`` rule looks those up in this
    result, which must be stored or registered as ``suggested_rules``.
    """
    transactions = with_transaction_date(transactions)
    # Use a high quantile instead of the maximum so a few future dates cannot move the cutoff.
    latest_date = transactions.agg(
        percentile_approx("date_update", 1 - RARE_VALUE_SHARE)
    ).first()[0]
    cutoff_date = latest_date - timedelta(days=recent_days) if latest_date else None
    transaction_rules, rate_rules = run_concurrently(
        transactions.sparkSession,
        lambda: _suggest_table_rules(
            transactions, TRANSACTION_RULE_COLUMNS, cutoff_date
        ),
        lambda: _suggest_table_rules(versions, RATE_RULE_COLUMNS, cutoff_date),
    )
    return transaction_rules.union(rate_rules)


def _suggest_table_rules(
    rows: DataFrame, config: RuleColumns, cutoff_date: date | None
) -> DataFrame:
    is_past = col("date_update") <= day_literal(cutoff_date)
    rows = filter_not_null(rows.withColumn("is_past", is_past), "is_past")
    column_rules = [
        *(Rule(name, "not_null", f"{name} IS NOT NULL") for name in config.columns),
        *_suggest_length_rules(rows.where("is_past"), config.identifiers),
    ]
    results = [
        _evaluate_rules(rows, column_rules),
        *_evaluate_allowed_values(rows, config),
        _evaluate_ranges(rows, config),
    ]
    results_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), results
    )
    return _with_failure_thresholds(results_df).select(
        lit(config.table_name).alias("table_name"), "*"
    )


def _rule_result_columns(
    *rule: Column | str, rows: Column, failures: Column
) -> list[Column]:
    """Build columns for the fields of a ``Rule`` and its evaluated and failed row counts."""
    fields = [
        lit(value).alias(name) for name, value in zip(Rule._fields, rule, strict=True)
    ]
    return [*fields, rows.alias("rows"), failures.alias("failures")]


def _suggest_length_rules(history: DataFrame, columns: Sequence[str]) -> Iterator[Rule]:
    if not columns:
        return
    quantiles = history.agg(
        *(
            percentile_approx(length(c), [RARE_VALUE_SHARE, 1 - RARE_VALUE_SHARE])
            for c in columns
        )
    )
    for name, bounds in zip(columns, quantiles.first()):
        if bounds:
            condition = f"length({name}) BETWEEN {bounds[0]} AND {bounds[1]}"
            yield Rule(name, "length", condition, f"{name} IS NOT NULL")


def _evaluate_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate a small set of rules on historical and recent rows in one pass."""

    def build_result(rule: Rule) -> Column:
        failures = expr(f"count_if({rule.scope} AND NOT ({rule.condition}))")
        return struct(
            *_rule_result_columns(
                *rule, rows=expr(f"count_if({rule.scope})"), failures=failures
            )
        )

    period_results = rows.groupBy("is_past").agg(
        array(*map(build_result, rules)).alias("trials")
    )
    return period_results.select("is_past", inline("trials"))


def _evaluate_allowed_values(rows: DataFrame, config: RuleColumns) -> list[DataFrame]:
    """Infer the allowed values of each categorical column and count values outside that set.

    Among values that differ only in case or padding, only the most frequent is allowed.
    """
    keys = ["column_name", "value"]
    name = col("column_name")
    count = col("count")
    string_df = rows.withColumns({c: col(c).cast("string") for c in config.categories})
    unpivoted = string_df.unpivot(["is_past", "date_update"], config.categories, *keys)
    counts = checkpoint(
        filter_not_null(unpivoted, "value")
        .groupBy(*keys, "is_past")
        .agg(F.count("*").alias("count"), count_distinct("date_update").alias("days"))
    )
    past_counts = counts.where("is_past")
    max_days = past_counts.agg(F.max("days")).first()[0] or 0
    allowed = (
        past_counts.where(
            col("days") >= max(min(2, max_days), max_days // RECURS_WITHIN_DAYS)
        )
        .groupBy("column_name", lower(trim("value")))
        .agg(max_by("value", struct("count", "value")).alias("value"))
        .select(*keys, lit(True).alias("is_allowed"))
    )
    flagged_counts = counts.join(allowed, keys, "left")
    escaped_value = regexp_replace("value", r"(['\\])", r"\\$1")
    equals = format_string("%s = '%s'", name, escaped_value)
    is_known = format_string(
        f"string(%1$s) IN (SELECT value FROM {RULES_VIEW} WHERE kind = 'allowed_value' "
        f"AND table_name = '{config.table_name}' AND column_name = '%1$s')",
        name,
    )
    is_not_null = format_string("%s IS NOT NULL", name)
    unknown_count = when(isnull("is_allowed"), count).otherwise(0)
    allowed_value_cols = _rule_result_columns(
        name, "allowed_value", equals, equals, rows=count, failures=unknown_count
    )
    known_value_cols = _rule_result_columns(
        name, "known_value", is_known, is_not_null, rows=count, failures=unknown_count
    )
    return [
        flagged_counts.where("is_allowed").select(
            "is_past", "value", *allowed_value_cols
        ),
        flagged_counts.select("is_past", *known_value_cols),
    ]


def _evaluate_ranges(rows: DataFrame, config: RuleColumns) -> DataFrame:
    """Infer and evaluate a range (three significant digits) per scope with a positive past value."""
    name = config.measure
    keys = config.measure_scope
    margin = config.range_margin
    non_null_df = filter_not_null(rows, *keys, name)
    bounds = percentile_approx(col(name).cast("double"), RANGE_QUANTILES)
    ranges = (
        non_null_df.where(col("is_past") & (col(name) > 0))
        .groupBy(*keys)
        .agg(
            format_string("%.3g", bounds[0] / margin).cast("double").alias("low"),
            format_string("%.3g", bounds[1] * margin).cast("double").alias("high"),
        )
    )
    condition = format_string(f"{name} BETWEEN %s AND %s", "low", "high")
    scope = " AND ".join([*(f"{key} = %s" for key in keys), f"{name} IS NOT NULL"])
    rule = name, "range", condition, format_string(scope, *keys)
    out_of_range_count = count_if(~col(name).between(col("low"), col("high")))
    return (
        lookup_join(non_null_df, checkpoint(ranges), keys, "inner")
        .groupBy(*keys, "low", "high", "is_past")
        .agg(
            *_rule_result_columns(*rule, rows=F.count("*"), failures=out_of_range_count)
        )
        .drop(*keys, "low", "high")
    )


def _with_failure_thresholds(results_df: DataFrame) -> DataFrame:
    """Return one row per rule with its failure rates and a threshold from the historical rate."""
    rule_counts = (
        results_df.groupBy(*Rule._fields, "value")
        .agg(
            *(
                zeroifnull(F.sum(when(in_period, col(metric)))).alias(
                    f"{period}_{metric}"
                )
                for period, in_period in (
                    ("past", col("is_past")),
                    ("recent", ~col("is_past")),
                )
                for metric in ("rows", "failures")
            )
        )
        .where(col("past_rows") > 0)
    )
    # Adding one failure keeps the threshold above zero; three standard errors cover sampling noise.
    smoothed_rate = (col("past_failures") + 1) / col("past_rows")
    margin = 3 * sqrt(
        smoothed_rate / col("past_rows")
        + smoothed_rate / greatest("recent_rows", lit(1))
    )
    return rule_counts.select(
        *Rule._fields,
        "value",
        "past_rows",
        (col("past_failures") / col("past_rows")).alias("past_failure_rate"),
        least(smoothed_rate + margin, lit(1.0)).alias("max_failure_rate"),
        "recent_rows",
        try_divide("recent_failures", "recent_rows").alias("recent_failure_rate"),
    ).withColumn("holds", col("recent_failure_rate") <= col("max_failure_rate"))
