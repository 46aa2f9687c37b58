"""Column types, table schemas and keys shared by the whole library."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# ISO 4217 numeric codes of the reporting currencies.
USD = 840
EUR = 978

TEXT = StringType()
CODE = IntegerType()
COUNT = LongType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 4)
TOTAL = DecimalType(28, 4)
RATE = DecimalType(18, 8)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate ``base_schemas`` and append one nullable field per keyword argument."""
    base_fields = [field for base in base_schemas for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


TRANSACTIONS = schema(
    operation_id=TEXT,
    account_number_from=TEXT,
    currency_code=CODE,
    country=TEXT,
    status=TEXT,
    transaction_type=TEXT,
    amount=MONEY,
    transaction_dt=TIME,
)

# Maximum length the warehouse accepts for each text column, in code points.
TEXT_WIDTHS = {
    "operation_id": 64,
    "account_number_from": 64,
    "country": 64,
    "status": 32,
    "transaction_type": 64,
}

TRANSACTION_CHANGES = schema(
    schema(change_id=COUNT, received_at=TIME, withdrawn=FLAG), TRANSACTIONS
)

# Despite its name, currency_with_div is a multiplier: base amount x rate = quote amount.
LEGACY_RATES = schema(
    currency_code=CODE,
    currency_code_with=CODE,
    date_update=DATE,
    currency_with_div=RATE,
)
RATE_RECORDS = schema(LEGACY_RATES, rate_updated_at=TIME)
RATE_VERSIONS = schema(schema(source_row_number=COUNT), RATE_RECORDS)

MART = schema(
    date_update=DATE,
    currency_from=CODE,
    amount_total=MONEY,
    amount_usd_total=MONEY,
    transaction_count=COUNT,
)

ARCHIVED_LINES = schema(file_name=TEXT, line_no=COUNT, line_text=TEXT)

JOB_RUNS = schema(
    dag_id=TEXT,
    run_id=TEXT,
    logical_date=DATE,
    state=TEXT,
    started_at=TIME,
    ended_at=TIME,
)
TASK_ATTEMPTS = schema(
    dag_id=TEXT,
    run_id=TEXT,
    task_id=TEXT,
    try_number=COUNT,
    state=TEXT,
    started_at=TIME,
    ended_at=TIME,
)

CURRENCY_PAIR = ["currency_code", "currency_code_with"]
RATE_KEY = [*CURRENCY_PAIR, "date_update"]
CURRENCY_DAY = ["currency_code", "date_update"]
MART_KEY = ["date_update", "currency_from"]
