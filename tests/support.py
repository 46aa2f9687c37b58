"""Test data builders and assertion helpers. All payment data is synthetic."""

from collections import Counter
from collections.abc import Callable, Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from tallyhouse import schemas
from tallyhouse.sources.csv_files import SourceFiles
from tallyhouse.sources.dataset import MartInputs

PARSERS_BY_TYPE = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}


def payment(
    operation_id,
    amount,
    timestamp,
    currency=840,
    account="ann",
    status="settled",
    kind="fee",
):
    return (operation_id, account, currency, "NL", status, kind, amount, timestamp)


def make_rate_version(
    version_id, currency, rate_date, rate, updated_at=None, quote=840
):
    return (version_id, currency, quote, rate_date, rate, updated_at)


def make_change(change_id, new_state, withdrawn=False):
    return (change_id, "2024-05-09 00:00:00", withdrawn, *new_state)


def make_withdrawal(change_id, operation_id):
    return make_change(change_id, (operation_id, *[None] * 7), withdrawn=True)


# Two days of valid transactions; the EUR rate has one correction.
PAYMENTS = [
    payment("p1", "100.00", "2024-05-01 08:00:00"),
    payment("p2", "20.50", "2024-05-01 23:59:59.999999"),
    payment("p3", "85.00", "2024-05-01 12:30:00", currency=978, account="bo"),
    payment("p4", "200.00", "2024-05-02 00:00:00"),
]
RATE_VERSION_ROWS = [
    make_rate_version(1, 840, "2024-05-01", "1", "2024-05-01 06:00:00"),
    make_rate_version(2, 978, "2024-05-01", "1.09", "2024-05-01 07:00:00"),
    make_rate_version(3, 978, "2024-05-01", "1.20", "2024-05-01 06:00:00"),
    make_rate_version(4, 840, "2024-05-02", "1", "2024-05-02 06:00:00"),
]
MART_ROWS = [
    ("2024-05-01", 840, "120.50", "120.50", 2),
    ("2024-05-01", 978, "85.00", "92.65", 1),
    ("2024-05-02", 840, "200.00", "200.00", 1),
]


def coerce_rows(rows: Iterable[tuple], schema: StructType) -> list[tuple]:
    """Parse string values into dates, timestamps and decimals according to ``schema``."""
    parsers = [PARSERS_BY_TYPE.get(type(field.dataType), str) for field in schema]
    return [
        tuple(
            parse(value) if isinstance(value, str) else value
            for parse, value in zip(parsers, row, strict=True)
        )
        for row in rows
    ]


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in coerce_rows(rows, schema)]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def staged(
    spark: SparkSession, payments=PAYMENTS, versions=RATE_VERSION_ROWS
) -> MartInputs:
    return MartInputs(
        make_df(spark, payments, schemas.TRANSACTIONS),
        make_df(spark, versions, schemas.RATE_VERSIONS),
    )


def write_csv(path: Path, rows: Iterable[tuple], schema: StructType) -> str:
    lines = [schema.names, *rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            ",".join("" if v is None else str(v) for v in line) + "\n" for line in lines
        ),
        encoding="utf-8",
    )
    return str(path)


def write_source_files(
    output_dir: Path, payments=PAYMENTS, versions=RATE_VERSION_ROWS
) -> SourceFiles:
    return SourceFiles(
        write_csv(output_dir / "payments.csv", payments, schemas.TRANSACTIONS),
        write_csv(
            output_dir / "rates.csv",
            [row[1:] for row in versions],
            schemas.RATE_RECORDS,
        ),
    )


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    assert Counter(collect_tuples(df)) == Counter(coerce_rows(expected, df.schema))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, comparing floats with a relative tolerance of 1e-9."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    sort_key_indices = [
        index
        for index, dtype in enumerate(actual.schema.types)
        if dtype != pa.float64()
    ]

    def sort_rows(table: pa.Table) -> list[tuple]:
        return sorted(
            collect_tuples(table),
            key=lambda row: [(row[i] is None, row[i]) for i in sort_key_indices],
        )

    assert sort_rows(actual) == [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in sort_rows(expected)
    ]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its tasks read from files."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()
