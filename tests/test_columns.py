"""Tests for strict parsing, fingerprints and quality rules. Malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StructType,
    TimestampType,
)

from laketier.functions.csv_lines import parse_csv_fields
from laketier.functions.hashing import fingerprint
from laketier.functions.parsing import parse_text
from laketier.functions.text import decode_folder_name, encode_folder_name
from laketier.operators import quality
from laketier.plans.screening import QuarantineRouter
from laketier.sources.table import Table
from tests.awkward_tables import EMAILS, FILE_NAMES, TEXTS
from tests.support import day, frame, collect_sorted_tuples


def evaluate_expression(spark, expression, texts):
    df = frame(spark, "text string", [(text,) for text in texts])
    return dict(
        collect_sorted_tuples(
            df.select("text", expression(col("text")).alias("result"))
        )
    )


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            LongType(),
            {"-7": -7, "007": 7},
            ["+7", " 7", "7\n", "7.0", "", "٣", str(2**63)],
        ),
        (DoubleType(), {"-1.5": -1.5, "2": 2.0}, ["1e3", ".5", "1.", "NaN", "1d"]),
        (DecimalType(4, 2), {"1.250": Decimal("1.25")}, ["1.255", "100", "1."]),
        (BooleanType(), {"TRUE": True, "false": False}, ["yes", "1", "t"]),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-02", "today"],
        ),
        (
            TimestampType(),
            {"2024-01-02 12:00:00": day(2.5)},
            ["2024-01-02 24:00:00", "now"],
        ),
    ],
    ids=lambda value: value.simpleString() if isinstance(value, DataType) else "",
)
def test_parse_text_accepts_only_expected_format(spark, data_type, accepted, refused):
    parsed = evaluate_expression(
        spark, lambda text: parse_text(text, data_type), [*accepted, *refused]
    )
    assert parsed == accepted | dict.fromkeys(refused)


def test_parse_csv_fields_round_trips_csv_writer_output(spark):
    rng, expected = random.Random(5), {}
    for max_length in [*range(40), 100_000]:
        fields = [
            "".join(rng.choices('a ,"\n\\é', k=rng.randint(0, max_length)))
            for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        line = buffer.getvalue().removesuffix("\r\n")
        expected[line] = [
            (name, field or None) for name, field in zip("abc", fields, strict=True)
        ]
    assert (
        evaluate_expression(
            spark, lambda line: parse_csv_fields(line, lit("A,b,c")), expected
        )
        == expected
    )


def test_fingerprint_is_sensitive_to_value_and_null_positions(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    hashed_df = frame(spark, "x string, y string", pairs * 2).select(
        fingerprint(["x", "y"])
    )
    assert hashed_df.distinct().count() == len(pairs)


def test_folder_name_encoding_round_trips(spark):
    def round_trip(text):
        return decode_folder_name(encode_folder_name(text))

    assert evaluate_expression(spark, round_trip, FILE_NAMES) == {
        name: name for name in FILE_NAMES
    }


def test_standardize_text_is_idempotent(spark):
    df = frame(
        spark, "a string, b string, c string", [(text,) * 3 for text in TEXTS + EMAILS]
    )
    standardized_df = quality.standardize_text(df, ["a"], ["b"], ["c"])
    assert collect_sorted_tuples(
        quality.standardize_text(standardized_df, ["a"], ["b"], ["c"])
    ) == collect_sorted_tuples(standardized_df)


def test_all_rows_are_valid_without_rules(spark):
    valid_df, invalid_df = quality.split_valid(spark.range(3), {})
    assert (valid_df.count(), invalid_df.count()) == (3, 0)


def test_quarantines_rejected_rows_with_original_values_and_errors(
    spark, table, tmp_path
):
    schema = StructType().add("id", "integer", nullable=False).add("size", "integer")
    rows = [("1", None, "a"), (None, "large", "b"), ("x", "3", "c")]
    router = QuarantineRouter(table, Table(spark, f"{tmp_path}/rejected"))
    router.by_schema(frame(spark, "id string, size string, extra string", rows), schema)
    assert collect_sorted_tuples(router.accepted.read()) == [(1, None)]
    assert collect_sorted_tuples(router.rejected.read()) == [
        (*rows[1], "id,size"),
        (*rows[2], "id"),
    ]
