"""Small source extracts that cover edge cases. All values are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse import schemas
from tests.support import make_arrow_table, payment

DAYS = [
    *(
        "2023-12-31",
        "2024-01-01",
        "2024-01-02",
        "2024-01-09",
        "2024-01-31",
        "2024-02-01",
    ),
    *(
        "2024-02-15",
        "2024-02-29",
        "2024-03-09",
        "2024-03-10",
        "2024-03-11",
        "2024-03-31",
    ),
]
# 02:30 on 10 March falls in the daylight saving gap of the test time zone.
TIMES_OF_DAY = [
    "00:00:00",
    "01:59:30",
    "02:30:00",
    "02:31:00",
    "02:31:00.000001",
    "23:59:59.999999",
]
CURRENCIES = [840, 840, 978, 978, 826, 392, 0, None]
TEXTS = [
    "",
    " ",
    "a",
    "a ",
    "A",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f4b6" * 32,
    "x" * 65,
    None,
]
AMOUNTS = [
    "0",
    "0.0001",
    "0.125",
    "-7",
    "19.99",
    "19.99",
    "1234.505",
    "98765432109.8765",
    None,
]
RATES = ["1", "0.5", "0.51", "0.51000001", "1.08649999", "0.00000001", "0", "-1", None]

TRANSACTION_HEADER = ",".join(schemas.TRANSACTIONS.names)
RATE_HEADER = ",".join(schemas.RATE_RECORDS.names)

# Some of these lines are intentionally malformed.
TRANSACTION_FILES = {
    "plain.csv": [
        TRANSACTION_HEADER,
        "t1,ann,840,NL,settled,fee,10.00005,2024-01-01 00:00:00",
        "",
        't2,"b,""o""", +0978 ,NULL,"",c:\\, -1.00005 ,2024-01-01 23:59:59.999999,surplus',
        ",ann,826,,,,5,2024-03-10 02:30:00.5",
        "t3,ann,840,NL,settled,fee,7",
    ],
    "_other order+%20 \u00e9/2.csv": [
        '"amount",memo,currency_code,transaction_dt,"operation_id"',
        '3.5,"one, two",978,2024-01-02 12:00:00,T1',
        "99999999999999.99994,,392,,t4",
    ],
    "007": [TRANSACTION_HEADER],
    "faults.csv": [
        TRANSACTION_HEADER,
        "t5,ann,2147483648,NL,settled,fee,99999999999999.99995,2024-02-30 00:00:00",
        f"t6,{'x' * 65},840.0,NL,{'s' * 33},fee,1e3,2024-01-01T00:00:00",
        "t7,ann,\u0668,NL,settled,fee,.5,2024-01-01 24:00:00",
        "t8,ann,840,NL,settled,fee,5., 2024-01-01 00:00:00",
        "t9,ann",
        " ",
        TRANSACTION_HEADER,
        "t10,ann,840,NL,settled,fee,1,2024-01-03 00:00:00",
    ],
    "repeats.csv": [
        TRANSACTION_HEADER,
        "t9,bo,840,NL,settled,fee,2,2024-01-01 10:00:00",
    ],
    "misnamed.csv": ["operation_id,currency_code,Amount", "t11,840,1"],
}
RATE_FILES = {
    "B.csv": [
        RATE_HEADER,
        "978,840,2024-01-01,1.1,2024-01-01 06:00:00",
        "",
        "840,840,,1,",
    ],
    "a.csv": [
        "rate_updated_at,currency_with_div,date_update,currency_code_with,currency_code",
        "2024-01-01 06:00:00,1.200000005,2024-01-01,840,978",
        ",9,2024-01-01,840,978",
        "2024-01-01 06:00:00,1,2024-01-01,840,840",
        "2024-01-01 06:00:00,1,,978,840",
    ],
    "c.csv": [
        RATE_HEADER,
        "978,840,2024-1-2,n/a,0000-01-01 00:00:00",
        "978,840,2024-01-02,1.3,",
    ],
}


def write_extracts(output_dir: Path, seed: int = 0, empty: bool = False) -> Path:
    """Write all nine tables to ``output_dir`` with edge-case rows, or no rows if ``empty``."""
    rng = random.Random(seed)
    transactions = _generate_transactions(rng)
    runs = _generate_job_runs(rng)
    tables = {
        "bank_transactions": (transactions, schemas.TRANSACTIONS),
        "rate_versions": (_generate_rate_versions(rng), schemas.RATE_VERSIONS),
        "transaction_changes": (_generate_changes(rng), schemas.TRANSACTION_CHANGES),
        "transaction_csv": (
            _build_archived_lines(TRANSACTION_FILES),
            schemas.ARCHIVED_LINES,
        ),
        "rate_csv": (_build_archived_lines(RATE_FILES), schemas.ARCHIVED_LINES),
        "prior_metrics": (_generate_mart_rows(rng), schemas.MART),
        "legacy_rates": (
            [row[1:5] for row in _generate_rate_versions(rng)[:20]] * 2,
            schemas.LEGACY_RATES,
        ),
        "job_runs": (runs, schemas.JOB_RUNS),
        "task_attempts": (_generate_task_attempts(rng, runs), schemas.TASK_ATTEMPTS),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table([] if empty else rows, schema),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def _random_timestamp(rng: random.Random, day: str | None = None) -> str | None:
    return (
        f"{day or rng.choice(DAYS)} {rng.choice(TIMES_OF_DAY)}"
        if rng.random() > 0.05
        else None
    )


def _transaction(rng: random.Random, operation_id: str | None) -> tuple:
    return (
        operation_id,
        rng.choice(["pool"] * 10 + TEXTS),
        rng.choice(CURRENCIES),
        rng.choice(TEXTS),
        rng.choice(["settled", "declined", " Declined", "s" * 33, None]),
        rng.choice(["fee", "refund", "", None]),
        rng.choice(AMOUNTS),
        _random_timestamp(rng),
    )


def _generate_transactions(rng: random.Random) -> list[tuple]:
    ids = [*TEXTS, None, *(f"op{rng.randrange(1500)}" for _ in range(500))]
    retry_rows = [
        payment(f"retry{n % 40}", "19.99", "2024-03-10 02:30:00", 978, "pool")
        for n in range(250)
    ]
    extreme_date_rows = [
        payment(f"op{n}", "1", f"{day} 12:00:00.5")
        for n, day in enumerate(["0001-01-01", "1969-12-31", "9999-12-31"])
    ]
    return (
        [_transaction(rng, operation_id) for operation_id in ids]
        + retry_rows
        + extreme_date_rows
    )


def _generate_rate_versions(rng: random.Random) -> list[tuple]:
    keys = [
        (
            rng.choice(CURRENCIES),
            rng.choice([840] * 8 + CURRENCIES),
            rng.choice([*DAYS, None]),
        )
        for _ in range(200)
    ]
    keys += [(978, 840, "2024-03-10")] * 100
    return [
        (
            3 * n,
            *key,
            rng.choice(RATES),
            _random_timestamp(rng, rng.choice([key[2], key[2], None])),
        )
        for n, key in enumerate(keys)
    ]


def _generate_changes(rng: random.Random) -> list[tuple]:
    ids = ["", "a ", "retry1", *(f"op{n}" for n in range(30))]
    changes = [
        (n, f"{rng.choice(DAYS[-4:])} 03:00:00.5", rng.random() < 0.3)
        + _transaction(rng, rng.choice(ids))
        for n in range(80)
    ]
    return changes + changes[::3]


def _generate_mart_rows(rng: random.Random) -> list[tuple]:
    column_choices = [
        [*DAYS, "2024-02-11", "2024-04-05", None],
        CURRENCIES,
        AMOUNTS,
        AMOUNTS,
        [0, 3, None],
    ]
    rows = [tuple(map(rng.choice, column_choices)) for _ in range(60)]
    return rows + rows[::5]


def _generate_job_runs(rng: random.Random) -> list[tuple]:
    runs = [("stopped", "r0", "2023-12-30", "failed", None, None)]
    for n in range(300):
        start = datetime(2024, 3, 10) + timedelta(minutes=30 * rng.randrange(100))
        end = start + timedelta(minutes=rng.choice([-30, 0, 30, 30, 45, 600]))
        runs.append(
            (
                rng.choice(["busy", "busy", "Busy", ""]),
                f"r{n}",
                date(2023, 12, 29) + timedelta(days=rng.randrange(97)),
                rng.choice(["success", "success", "Success", "failed", None]),
                rng.choice([start] * 9 + [None]),
                rng.choice([end] * 99 + [None]),
            )
        )
    return runs


def _generate_task_attempts(rng: random.Random, runs: list[tuple]) -> list[tuple]:
    return [
        (
            *run[:2],
            task,
            attempt,
            rng.choice(["success", "failed", None]),
            _random_timestamp(rng),
            _random_timestamp(rng),
        )
        for run in [*runs, ("gone", "r1")]
        for task in ("load_sources_to_staging", "build_global_metrics_mart", "notify")
        for attempt in range(1, rng.randrange(4))
    ]


def _build_archived_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (file_name, line_number, line)
        for file_name, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]
