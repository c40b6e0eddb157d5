"""Compare column expressions with plain Python results. All malformed inputs are synthetic."""

from __future__ import annotations

import itertools
from datetime import date

import pytest
from pyspark.sql import functions as F

from lotledger.errors import SchemaMismatchError
from lotledger.functions.dates import first_date_id_after, is_valid_date_id, sale_date
from lotledger.functions.delimited import split_fields, parse_integer
from lotledger.functions.sales import model_category, revenue_per_unit
from lotledger.schemas import BIGINT, HEADER_NAMES, INT, SALES, conform_to_schema
from lotledger.session import session_settings
from tests.support import create_df, make_sale, create_sales_df


def evaluate(spark, expression, schema: str, rows: list[tuple]) -> list:
    return [
        value
        for (value,) in create_df(spark, rows, schema).select(expression).collect()
    ]


def reference_parse_csv_line(line: str) -> list[str] | None:
    remaining = line.removesuffix("\r") + ","
    fields = []
    while remaining:
        if remaining[0] == '"':
            field, remaining = "", remaining[1:]
            while remaining and remaining[0] != '"':
                step = 2 if remaining[:2] in ('\\"', "\\\\") else 1
                field = field + remaining[step - 1]
                remaining = remaining[step:]
            if not remaining.startswith('",'):
                return None
            remaining = remaining[2:]
        else:
            field, remaining = remaining.split(",", 1)
        fields.append(field)
    return fields


def test_split_fields_matches_reference_parser_on_short_lines(spark):
    lines = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product('é,"\\\r', repeat=n)
    ]
    parsed_lines = evaluate(
        spark, split_fields(F.col("line")), "line string", [(x,) for x in lines]
    )
    assert parsed_lines == list(map(reference_parse_csv_line, lines))


def test_split_fields_parses_very_long_quoted_line(spark):
    line = '"' + 'a\\"' * 50_000 + '"' + ',"b"' * 20_000
    [fields] = evaluate(spark, split_fields(F.col("line")), "line string", [(line,)])
    assert fields == ['a"' * 50_000] + ["b"] * 20_000


@pytest.mark.parametrize("kind, limit", [(INT, 2**31), (BIGINT, 2**63)])
def test_parse_integer_accepts_only_in_range_ascii_integers(spark, kind, limit):
    valid_cases = {"0": 0, "+7": 7, "-007": -7, "0" * 30 + "1": 1, str(-limit): -limit}
    invalid_inputs = [
        str(limit),
        "1.0",
        "1.",
        "1e3",
        " 7",
        "7 ",
        "7\t",
        "7L",
        "+",
        "--1",
        "٣",
        "",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    actual = evaluate(
        spark, parse_integer(F.col("t"), kind), "t string", [(t,) for t in expected]
    )
    assert actual == [*expected.values()]


def test_valid_date_id_requires_dt_prefix_and_five_ascii_digits(spark):
    date_ids = [
        "DT00000",
        "DT99999",
        "DT1341",
        "dt01457",
        "DT01457 ",
        "DT01457\n",
        "DT0145٣",
        "",
        None,
    ]
    actual = evaluate(
        spark,
        is_valid_date_id(),
        "date_id string",
        [(date_id,) for date_id in date_ids],
    )
    assert actual == [True, True] + [False] * 7


@pytest.mark.parametrize(
    "mark", [None, "", "DT", "DT00041", "DT00041 ", "DT5", "DT99999", "dt1"]
)
def test_first_date_id_after_handles_arbitrary_watermarks(mark):
    later_ids = (
        date_id for day in range(100_000) if (date_id := f"DT{day:05d}") > (mark or "")
    )
    assert first_date_id_after(mark) == next(later_ids, None)


def test_sale_date_accepts_only_valid_dates_from_2000_to_2099(spark):
    def reference_sale_date(year, month, day):
        try:
            return date(year, month, day) if 2000 <= year <= 2099 else None
        except (TypeError, ValueError):
            return None

    years = [None, -(2**31), 23, 1999, 2000, 2023, 2024, 2099, 2100, 2**31 - 1]
    date_parts = list(
        itertools.product(years, [None, *range(-1, 14)], [None, *range(-1, 33)])
    )
    dates = evaluate(
        spark, sale_date(), "sale_year int, sale_month int, sale_day int", date_parts
    )
    assert dates == list(itertools.starmap(reference_sale_date, date_parts))


def test_model_category_is_id_prefix_before_first_hyphen(spark):
    expected = {
        "Aro-M1": "Aro",
        "A-B-C": "A",
        "Cor9": "Cor9",
        "-M9": "",
        "A–B": "A–B",
        None: None,
    }
    rows = [(model_id,) for model_id in expected]
    assert evaluate(spark, model_category(), "model_id string", rows) == [
        *expected.values()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_revenue_per_unit_returns_null_for_zero_units(spark, ansi):
    rows = [(5, 2), (5, -2), (5, 0), (None, 1), (5, None)]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        prices = evaluate(
            spark, revenue_per_unit(), "revenue long, units_sold long", rows
        )
    assert prices == [2.5, -2.5, None, None, None]


def test_conform_to_schema_accepts_csv_header_names(spark):
    sales_df = create_sales_df(spark, make_sale()).drop("load_no")
    assert conform_to_schema(
        sales_df.withColumnsRenamed(HEADER_NAMES), SALES
    ).first().asDict() == (sales_df.first().asDict())


def test_schema_error_reports_missing_columns_and_type_mismatches(spark):
    invalid_df = (
        create_sales_df(spark, make_sale())
        .drop("date_id")
        .withColumn("revenue", F.lit("1"))
    )
    with pytest.raises(
        SchemaMismatchError, match="revenue should be bigint.*date_id.*is missing"
    ):
        conform_to_schema(invalid_df, SALES)
