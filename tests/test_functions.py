from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from leadline.functions import dates, sql, terms, text
from tests.builders import at, settings


def evaluate(spark, inputs, *columns):
    df = spark.range(1).select(F.explode(F.lit(list(inputs))).alias("cell"))
    return {
        row[0]: tuple(row[1:]) if len(columns) > 1 else row[1]
        for row in df.select("cell", *columns).collect()
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_manual_dates_are_parsed_with_first_valid_format(spark, ansi):
    expected = {
        "2025-3-4": (at("2025-03-04"), 1),
        " 2025-03-04 23:59:59 ": (at("2025-03-04 23:59:59"), 2),
        "03/04/2025": (at("2025-03-04"), 3),
        "13/4/2025": (at("2025-04-13"), 4),
        "2024-02-29T00:00:01": (at("2024-02-29 00:00:01"), 5),
    }
    invalid_inputs = [
        "",
        "NA",
        "2025",
        "2025-02-29",
        "13/13/2025",
        "2025-03-04 24:00:00",
        "2025-03-04\n",
        "0000-01-01",
        "٢٠٢٥-1-1",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(
            spark,
            [*expected, *invalid_inputs],
            dates.parse_manual_date("cell"),
            dates.detect_manual_date_format("cell"),
        )
    assert actual == {**expected, **dict.fromkeys(invalid_inputs, (None, None))}


def test_dotted_dates_require_exact_format(spark):
    inputs = [
        "01.02.2025",
        "01.02.2025 10:30",
        "1.2.2025",
        "31.02.2025",
        "01.02.2025 25:00",
    ]
    actual = evaluate(
        spark, inputs, dates.DOTTED_DAY.date("cell"), dates.DOTTED_MINUTE.date("cell")
    )
    expected_date = date(2025, 2, 1)
    assert list(actual.values()) == [
        (expected_date, None),
        (None, expected_date),
        (None, None),
        (None, None),
        (None, None),
    ]


def test_day_arithmetic_floors_and_ignores_session_time_zone(spark):
    start = "TIMESTAMP_NTZ '2025-03-29 02:30:00'"
    expected = {
        "2025-03-29 02:29:59": -1,
        "2025-03-29 02:30:00": 0,
        "2025-03-30 02:29:59": 0,
        "2025-03-27 02:30:00": -2,
    }
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert (
            evaluate(
                spark,
                expected,
                F.expr(sql.days_between(dates.ISO_SECOND.sql("cell"), start)),
            )
            == expected
        )
        assert spark.sql(f"SELECT {sql.add_days(start, 1)}").first()[0] == at(
            "2025-03-30 02:30:00"
        )


def test_parse_unsigned_int_accepts_only_ascii_digits(spark):
    expected = {
        "007": 7,
        "9" * 18: int("9" * 18),
        "9" * 19: None,
        "+1": None,
        " 1": None,
        "1\n": None,
        "1.0": None,
        "": None,
    }
    assert evaluate(spark, expected, text.parse_unsigned_int("cell")) == expected


def test_payment_terms_are_split_by_position(spark):
    expected = {
        "30% PI 0d 70% CI 0d 0% BL 45d": (30, 70, 0, 45),
        "15% PI 0d 85% CI 5d": (15, 85, 0, 0),
        "12.5% PI 0d 87.5% CI 0d 0% BL 0d": (None, None, 0, 0),
        "Net 30": (None, 0, 0, 0),
        None: (None, 0, 0, 0),
    }
    assert (
        evaluate(spark, expected, *terms.split_by_position("cell").values()) == expected
    )


def test_credit_days_below_threshold_are_zero(spark):
    expected = {
        "100% BL 44d": 0,
        "100% BL 45d": 45,
        "BL " + "9" * 30: 0,
        "": 0,
        None: 0,
    }
    assert evaluate(spark, expected, F.expr(terms.credit_days_sql("cell"))) == expected


def test_sql_literal_round_trips_special_characters(spark):
    inputs = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "line\nbreak",
        "100\\%",
        "制品",
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(sql.literal, inputs)).first()) == inputs
