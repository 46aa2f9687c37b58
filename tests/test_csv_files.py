"""Reading CSV files from disk. The data is synthetic, and some lines are deliberately malformed."""

import csv
import gzip
import re
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import udf

from tallyhouse.schemas import ARCHIVED_LINES, RATE_RECORDS, TRANSACTIONS
from tallyhouse.sources import csv_lines
from tallyhouse.sources.archive import restore_files
from tallyhouse.sources.csv_files import parse_lines, read_files
from tallyhouse.sources.csv_inference import infer_columns
from tests.support import assert_rows, make_df, count_rows_read

HEADER = "operation_id,currency_code,amount"


def test_columns_are_mapped_by_each_files_header(spark, tmp_path):
    (tmp_path / "a b+c.csv").write_bytes(
        f"\ufeff{HEADER}\r\n\r\np1,840,1.5\r\n".encode()
    )
    (tmp_path / "z.csv.gz").write_bytes(
        gzip.compress(b'amount,note,"operation_id",currency_code\n2,"x,y","p""2",978')
    )
    records = read_files(spark, str(tmp_path), TRANSACTIONS).well_formed()
    assert_rows(
        records.select(
            "file_name", "line_no", "operation_id", "currency_code", "amount"
        ),
        [("a b+c.csv", 3, "p1", 840, "1.5"), ("z.csv.gz", 2, 'p"2', 978, "2")],
    )


def test_line_and_row_numbers_are_correct_across_file_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    line_numbers = [n for n in range(2, 400) if n % 7]
    for name in ("a.csv", "b.csv"):
        lines = [f"{n},840,1" if n in line_numbers else "" for n in range(2, 400)]
        header = "currency_code,currency_code_with,currency_with_div"
        (tmp_path / name).write_text("\n".join([header, *lines]))
    records = read_files(spark, str(tmp_path), RATE_RECORDS).well_formed()
    expected = [(name, n, n) for name in ("a.csv", "b.csv") for n in line_numbers]
    assert_rows(
        records.select("source_row_number", "file_name", "line_no", "currency_code"),
        [(row_number, *row) for row_number, row in enumerate(expected, start=1)],
    )


def test_special_characters_round_trip_with_standard_quoting(spark, tmp_path):
    texts = [
        "".join(chars)
        for n in range(4)
        for chars in product('a ,"\\#\t\u2028', repeat=n)
    ]
    rows = [*zip(texts, texts), *zip(texts, reversed(texts))]
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        with open(
            tmp_path / f"{quoting}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.writer(file, quoting=quoting)
            writer.writerow(["operation_id", "currency_code", "amount", "country"])
            writer.writerows((first, 840, 1, last) for first, last in rows)
    records = read_files(spark, str(tmp_path), TRANSACTIONS).well_formed()
    expected = [(first or None, last or None) for first, last in rows]
    assert_rows(records.select("operation_id", "country"), expected * 2)


def test_malformed_records_list_all_invalid_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{HEADER},transaction_dt\np1,EUR,,soon\np2,840,1,\n"
    )
    assert_rows(
        read_files(spark, str(tmp_path / "*.csv"), TRANSACTIONS).malformed(),
        [("a.csv", 2, "p1,EUR,,soon", "amount,currency_code,transaction_dt")],
    )


def test_restored_part_files_are_read_as_one_file(spark, tmp_path, as_if_large):
    line_numbers = [2, 3, 4, 9, 10, 40, *range(50, 90)]
    lines = [
        ("big.csv", 1, HEADER),
        *(("big.csv", n, f"p,{n},1") for n in line_numbers),
    ]
    folder = restore_files(
        make_df(spark, lines, ARCHIVED_LINES), str(tmp_path), lines_per_piece=7
    )
    assert len(list(tmp_path.glob("*/part-*"))) > 5
    records = read_files(spark, folder, TRANSACTIONS).well_formed()
    assert_rows(
        records.select("source_row_number", "file_name", "line_no", "currency_code"),
        [
            (row_number, "big.csv", n, n)
            for row_number, n in enumerate(line_numbers, start=1)
        ],
    )
    assert_rows(
        infer_columns(spark, folder).select("records", "inferred_type"),
        [
            (len(line_numbers), type_name)
            for type_name in ("text", "integer", "integer")
        ],
    )


def test_restore_preserves_file_names_and_carriage_returns(spark, tmp_path):
    names = [
        "операции_по_картам_за_первое_января" * 9 + ".csv",
        "_late.csv",
        ".a,b/c@1%.csv",
    ]
    texts = [HEADER, "a\rb,840,1", '"c\rd",840,1', "e,840,1\r"]
    lines = [(name, n, text) for name in names for n, text in enumerate(texts, start=1)]
    folder = restore_files(make_df(spark, lines, ARCHIVED_LINES), str(tmp_path))
    records = read_files(spark, folder, TRANSACTIONS).records
    expected = [(2, "a\rb", None), (3, "c\rd", None), (4, "e", "amount")]
    assert_rows(
        records.select("file_name", "line_no", "operation_id", "bad_fields"),
        [(name, *record) for name in names for record in expected],
    )


@pytest.mark.parametrize("pattern", ["", "*.csv", "_late.csv"])
def test_rejects_data_files_spark_treats_as_hidden(spark, tmp_path, pattern):
    for name in ("a.csv", "_SUCCESS", ".b.csv.tmp"):
        (tmp_path / name).write_text(f"{HEADER}\np1,840,1\n")
    assert read_files(spark, str(tmp_path), TRANSACTIONS).records.count() == 1
    (tmp_path / "_late.csv").write_text(f"{HEADER}\np2,840,1\n")
    with pytest.raises(ValueError, match="_late.csv"):
        read_files(spark, str(tmp_path / pattern), TRANSACTIONS)


def test_rejects_cr_only_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(f"{HEADER}\rp1,840,1\r".encode())
    with pytest.raises(ValueError, match="end in CR"):
        read_files(spark, str(tmp_path), TRANSACTIONS)


def test_lines_are_read_once_and_numbered_without_shuffle(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text(f"{HEADER}\np1,840,1\n")
    lines_read = spark.sparkContext.accumulator(0)
    count_udf = udf(
        lambda text: lines_read.add(1) or text, "string"
    ).asNondeterministic()
    scanned = csv_lines.scan_lines(spark.read, str(tmp_path))
    lines = csv_lines.ScannedLines.store(
        scanned.withColumn("line_text", count_udf("line_text"))
    )
    records = parse_lines(lines, TRANSACTIONS).well_formed()
    assert (records.count(), lines_read.value) == (1, 2)
    records.explain()
    assert not re.search("Exchange (range|hash)|Sort", capsys.readouterr().out)
    csv_lines._compute_split_metadata(lines.stored).explain()
    assert "SortAggregate" not in capsys.readouterr().out


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_preserves_quoted_newlines_across_splits(
    spark, tmp_path, configure, either_size, ending
):
    configure("spark.sql.files.maxPartitionBytes", 600)
    texts = [
        "".join(chars) for n in (1, 2, 3) for chars in product('a,"\r\n', repeat=n)
    ]
    with open(tmp_path / "a.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_NONNUMERIC, lineterminator=ending)
        writer.writerows([["operation_id", "currency_code", "amount", "country"], []])
        writer.writerows((text, n, 1, text) for n, text in enumerate(texts))
    records = read_files(spark, str(tmp_path), TRANSACTIONS, multiline=True).records
    assert_rows(
        records.select("currency_code", "operation_id", "country", "bad_fields"),
        [(n, text, text, None) for n, text in enumerate(texts)],
    )


@pytest.mark.parametrize("batch_rows", [2, 1000])
def test_multiline_read_uses_no_window_function(
    spark, tmp_path, configure, capsys, batch_rows
):
    configure("spark.sql.files.maxPartitionBytes", 90)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    block = '"a\n\n""b",840,1,"c\r\nd"\n\nplain,840,1,"e"\n'
    # A stray quote in the header or an unclosed quote at EOF must not affect other records.
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_bytes(
            f'{HEADER},country,5"\n{block * 9}z,840,1,"f\ng'.encode()
        )
    records = read_files(spark, str(tmp_path), TRANSACTIONS, multiline=True).records
    expected_per_file = [
        *((2 + 6 * n, 1 + 4 * n, 'a\n\n"b', "c\r\nd") for n in range(9)),
        *((7 + 6 * n, 4 + 4 * n, "plain", "e") for n in range(9)),
        (56, 37, "z", "f\ng"),
    ]
    assert_rows(
        records.select(
            "file_name", "line_no", "source_row_number", "operation_id", "country"
        ),
        [
            (name, line_no, row_offset + row_number, *fields)
            for name, row_offset in (("a.csv", 0), ("b.csv", 38))
            for line_no, row_number, *fields in expected_per_file
        ],
    )
    records.explain()
    assert "Window" not in capsys.readouterr().out


@pytest.mark.parametrize("batch_rows", [1, 3, 1000])
def test_multiline_read_handles_duplicates_and_blanks(
    spark, tmp_path, configure, batch_rows
):
    configure("spark.sql.files.maxPartitionBytes", 500)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    multiline = '"a\r\nb",840,1\r\n' * 40
    edge_cases = 'p,840,1\np,840,1\n\n,840,1\n"c\n\n\nd",840,1\n,,\n'
    (tmp_path / "a.csv").write_bytes(
        f"{HEADER}\n{multiline}{edge_cases}{multiline}z,840,1".encode()
    )
    (tmp_path / "b.csv").write_text(HEADER)
    files = read_files(spark, str(tmp_path), TRANSACTIONS, multiline=True)
    assert_rows(
        files.records.select(
            "line_no", "source_row_number", "operation_id", "bad_fields"
        ),
        [
            *((2 + 2 * n, 1 + 2 * n, "a\r\nb", None) for n in range(40)),
            (82, 81, "p", None),
            (83, 82, "p", None),
            (85, 83, None, None),
            (86, 84, "c\n\n\nd", None),
            (90, 86, None, "amount,currency_code"),
            *((91 + 2 * n, 87 + 2 * n, "a\r\nb", None) for n in range(40)),
            (171, 167, "z", None),
        ],
    )


@pytest.mark.parametrize("spanning, plain, scans", [(300, 3, 1.6), (3, 300, 2.1)])
def test_multiline_scan_count_is_bounded(
    spark, tmp_path, configure, spanning, plain, scans
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    text = f"{HEADER}\n" + '"a\nb",840,1\n' * spanning + "p,840,1\n" * plain
    (tmp_path / "a.csv").write_text(text)
    lines = csv_lines.ScannedLines.read(spark, str(tmp_path))
    rows_read = count_rows_read(spark, lambda: lines.records(multiline=True).collect())
    assert 1 <= rows_read / text.count("\n") < scans
    assert lines.plain_lines_are_few == (plain < spanning)


def test_record_exceeding_max_lines_raises(spark, tmp_path, configure, monkeypatch):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    monkeypatch.setattr(csv_lines, "MAX_RECORD_LINES", 5)
    (tmp_path / "a.csv").write_text(
        f'{HEADER}\n"a\nb",840,1\n"' + "c\n" * 5 + '",840,1'
    )
    with pytest.raises(PySparkException, match="Unclosed quote in line 4 of a.csv"):
        read_files(spark, str(tmp_path), TRANSACTIONS, multiline=True)


def test_unclosed_quote_exceeding_max_lines_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_lines, "MAX_RECORD_LINES", 5)
    (tmp_path / "a.csv").write_text(f'{HEADER}\n"' + "p,840,1\n" * 9)
    with pytest.raises(PySparkException, match="Unclosed quote in line 2 of a.csv"):
        read_files(spark, str(tmp_path), TRANSACTIONS, multiline=True).records.collect()


def test_rejects_duplicate_file_names(spark, tmp_path):
    for folder in ("monday", "tuesday"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "a.csv").write_text(HEADER)
    with pytest.raises(ValueError, match="a.csv"):
        read_files(spark, str(tmp_path / "*"), TRANSACTIONS)
