"""Tests for CSV ingestion. The malformed records are synthetic test data."""

import csv
from itertools import product

import pyarrow.parquet as pq
import pytest

from tests import odd_marketplace
from tests.support import collect_sorted_rows
from tillsight.plans.ingestion import load_source_csvs
from tillsight.sources.catalog import Catalog, table_path
from tillsight.sources.literals import create_literal_df
from tillsight.sources.schemas import COLUMNS, SOURCE_TABLES, get_table_schema
from tillsight.sources.text_files import (
    CORRUPT_RECORD_COLUMN,
    read_csv,
    read_csv_by_name,
    write_csv,
)


def export(path, header, rows=()):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])


def empty_strings_to_null(rows):
    return sorted(
        (tuple(None if value == "" else value for value in row) for row in rows),
        key=repr,
    )


@pytest.fixture
def csv_dir(tmp_path):
    tables = odd_marketplace.build_tables()
    for name in SOURCE_TABLES:
        export(tmp_path / f"{name}.csv", COLUMNS[name], tables[name])
    return tmp_path


def test_load_preserves_values_and_duplicate_rows(spark, csv_dir):
    summary_df = load_source_csvs(spark, str(csv_dir), output_dir=str(csv_dir / "out"))
    tables = odd_marketplace.build_tables()
    for name in SOURCE_TABLES:
        loaded_rows = [
            tuple(row.values())
            for row in pq.read_table(table_path(csv_dir / "out", name)).to_pylist()
        ]
        assert sorted(loaded_rows, key=repr) == empty_strings_to_null(tables[name])
    assert dict(collect_sorted_rows(summary_df.select("table_name", "row_count"))) == {
        n: len(tables[n]) for n in SOURCE_TABLES
    }


def test_csv_round_trip_preserves_rows(spark, odd_dir, tmp_path):
    reviews_df = Catalog(spark, odd_dir)["order_reviews"]
    write_csv(reviews_df.repartition(3), str(tmp_path / "reviews.csv"))
    loaded_df = read_csv(
        spark, str(tmp_path / "reviews.csv"), get_table_schema("order_reviews")
    )
    assert sorted(collect_sorted_rows(loaded_df), key=repr) == empty_strings_to_null(
        reviews_df.collect()
    )


def test_csv_round_trip_preserves_special_character_sequences(spark, tmp_path):
    values = [
        "".join(chars) for chars in product(["", "a", *',"\\\n\r #\0\ufeff'], repeat=3)
    ]
    rows = list(zip(values, reversed(values)))
    write_csv(
        create_literal_df(spark, rows, "first string, last string"),
        str(tmp_path / "runs.csv"),
    )
    loaded_df = read_csv(spark, str(tmp_path / "runs.csv"), "first string, last string")
    assert sorted(collect_sorted_rows(loaded_df), key=repr) == empty_strings_to_null(
        rows
    )


def test_load_matches_columns_by_name_and_quarantines_corrupt_records(
    spark, csv_dir, reports
):
    header = [
        "payment_value",
        "note",
        "payment_installments",
        "payment_type",
        "payment_sequential",
        "order_id",
    ]
    records = [
        [9.5, "fine", 2, "card", 1, "a"],
        ["much", "", 1, "card", 1, "b"],
        [1, "short"],
        [*"1234567"],
    ]
    export(csv_dir / "pay.csv", header, records)
    load_source_csvs(
        spark,
        str(csv_dir),
        output_dir=str(csv_dir / "out"),
        file_names={"order_payments": "pay.csv"},
    )

    assert collect_sorted_rows(
        Catalog(spark, str(csv_dir / "out"))["order_payments"]
    ) == [("a", 1, "card", 2, 9.5)]
    corrupt_df = spark.read.json(
        str(csv_dir / "out/misfits/order_payments.json")
    ).select(CORRUPT_RECORD_COLUMN)
    assert collect_sorted_rows(corrupt_df) == [
        ("1,2,3,4,5,6,7",),
        ("1,short",),
        ("much,,1,card,1,b",),
    ]
    assert "order_payments: 3 records don't fit" in reports.text


def test_load_fails_before_writing_if_file_or_column_is_missing(spark, csv_dir):
    with pytest.raises(FileNotFoundError, match="nowhere.csv is missing"):
        load_source_csvs(
            spark,
            str(csv_dir),
            output_dir=str(csv_dir / "out"),
            file_names={"sellers": "nowhere.csv"},
        )
    export(csv_dir / "sellers.csv", ["seller_id", "seller_city"])
    with pytest.raises(ValueError, match="sellers.csv lacks the columns seller_state"):
        load_source_csvs(spark, str(csv_dir), output_dir=str(csv_dir / "out"))
    assert not (csv_dir / "out").exists()


def read_bytes(spark, directory, content, multi_line):
    (directory / "file.csv").write_bytes(content)
    return collect_sorted_rows(
        read_csv_by_name(
            spark,
            str(directory / "file.csv"),
            {"id": "string", "state": "string"},
            multi_line,
        )
    )


@pytest.mark.parametrize(
    "content", [b"id,state\r\n1,AA\n2,BB\n3,CC\r\n", b"id,state\n1,AA\r\n2,BB\n3,CC"]
)
def test_mixed_line_endings_are_rejected_only_in_multi_line_mode(
    spark, tmp_path, content
):
    assert read_bytes(spark, tmp_path, content, False) == [
        ("1", "AA", None),
        ("2", "BB", None),
        ("3", "CC", None),
    ]
    with pytest.raises(ValueError, match="some records with CRLF and others with LF"):
        read_bytes(spark, tmp_path, content, True)


@pytest.mark.parametrize("multi_line", [False, True])
def test_whitespace_only_lines_are_skipped(spark, tmp_path, multi_line):
    assert read_bytes(spark, tmp_path, b"id,state\r\n   \r\n1,AA", multi_line) == [
        ("1", "AA", None)
    ]


def test_embedded_newline_requires_multi_line_mode(spark, tmp_path):
    content = b'id,state\n5" disk,"first\nsecond"\n'
    assert read_bytes(spark, tmp_path, content, True) == [
        ('5" disk', "first\nsecond", None)
    ]
    with pytest.raises(ValueError, match="isn't declared multi-line"):
        read_bytes(spark, tmp_path, content, False)


def test_load_reports_line_count_of_record_with_unclosed_quote(spark, csv_dir, reports):
    lines = [
        ",".join(COLUMNS["order_reviews"]),
        'a,o,5,"never closed,',
        "b,o,4,,",
        "c,o,3,,",
        "d,o,2,,",
        "",
    ]
    (csv_dir / "order_reviews.csv").write_text("\n".join(lines))
    load_source_csvs(spark, str(csv_dir))
    assert (
        "order_reviews: 1 records don't fit the schema; their 4 lines were left out"
        in reports.text
    )


def test_single_line_mode_splits_file_into_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    rows = [(number, 'a "quoted", word') for number in range(200)]
    export(tmp_path / "large.csv", ["number", "text"], rows)
    loaded_df = read_csv(
        session,
        str(tmp_path / "large.csv"),
        "number int, text string",
        multi_line=False,
    )
    assert (
        collect_sorted_rows(loaded_df) == rows and loaded_df.rdd.getNumPartitions() > 1
    )
