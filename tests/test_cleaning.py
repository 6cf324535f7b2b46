import base64
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tallyhouse.functions import text
from tallyhouse.operators import cleaning
from tallyhouse.operators.merge import union_history
from tallyhouse.plans.budget.workbook import strict_typed_load
from tallyhouse.sources.tables import open_database
from tests.support import assert_same_rows, evaluate, make_df, rows_of, write_dataset


@pytest.fixture
def sheet(spark):
    return make_df(
        spark,
        "`.LSL` int, `net amount` string, `a``b` double",
        [(1, "2.50", 1.0), (2, None, float("nan"))],
    )


def test_supports_dots_spaces_and_backticks_in_column_names(sheet):
    selected_df = cleaning.copy_by_position(
        cleaning.select_by_position(sheet, 1, 0), 1, "the.copy"
    )
    assert selected_df.columns == [
        "net amount",
        ".LSL",
        "the.copy",
    ] and selected_df.first() == ("2.50", 1, 1)
    typed_df = cleaning.cast_columns(
        sheet, {"net amount": "decimal(4,2)", ".LSL": "string"}
    )
    assert typed_df.first() == ("1", Decimal("2.5"), 1)
    assert [cleaning.drop_missing(sheet, [name]).count() for name in sheet.columns] == [
        2,
        1,
        1,
    ]


def test_rename_columns_swaps_names_and_rejects_missing_columns(sheet):
    assert cleaning.rename_columns(sheet, {".LSL": "a`b", "a`b": ".LSL"}).columns == [
        "a`b",
        "net amount",
        ".LSL",
    ]
    with pytest.raises(ValueError, match="absent"):
        cleaning.rename_columns(sheet, {"absent": "x"})


def test_derived_columns_can_reference_earlier_ones(spark):
    expressions = {"helper": col("id") + 1, "id": col("helper") * 2}
    assert rows_of(
        cleaning.derive_columns(spark.range(2), expressions, drop=["helper"])
    ) == [(2,), (4,)]


@pytest.mark.parametrize(
    ("value", "target"),
    [
        ("NULL", "double"),
        ("30d", "double"),
        ("1.005", "decimal(9,2)"),
        ("2024-1", "date"),
        ("", "int"),
    ],
)
def test_invalid_value_raises_in_cast_and_is_null_in_try_cast(spark, value, target):
    df = make_df(spark, "entry string", [(value,)])
    assert rows_of(cleaning.try_cast_columns(df, {"entry": target})) == [(None,)]
    with pytest.raises(PySparkException, match="entry cannot be converted"):
        cleaning.cast_columns(df, {"entry": target}).collect()


def test_invalid_rows_are_quarantined_with_failing_columns(spark, tmp_path):
    rows = [
        {"row_id": 1, "units_text": "3"},
        {"row_id": 2, "entry_date": "TBD", "units_text": "3", "amount_text": ""},
    ]
    write_dataset(tmp_path, "budget_sheet", rows)
    assert_same_rows(
        strict_typed_load(spark, str(tmp_path), f"{tmp_path}/out"), [(1, None, 3, None)]
    )
    rejected_df = spark.table(
        f"{open_database(spark, f'{tmp_path}/out')}.rejected_budget"
    )
    assert_same_rows(
        rejected_df.select("row_id", "failing_columns"),
        [(2, ["entry_date", "amount_text"])],
    )


def test_exclude_values_is_safe_from_sql_injection(spark):
    values = ["it's", "back\\slash", "') OR ('a' = 'a", "${spark.app.name}", "{braces}"]
    df = make_df(spark, "`the.code` string", zip([*values, None, "kept"]))
    assert_same_rows(cleaning.exclude_values(df, {"the.code": values}), [("kept",)])
    assert cleaning.exclude_values(df, {"the.code": []}).count() == 7
    with pytest.raises(ValueError, match="None"):
        cleaning.exclude_values(df, {"the.code": [None]})


def test_union_history_drops_superseded_dates_from_history_only(spark):
    current_df = make_df(
        spark, "kind string, day int", [("a", 1), ("a", None), ("no", 2), (None, 2)]
    )
    history_df = make_df(
        spark,
        "day int, kind string",
        [(1, "h"), (None, "h"), (2, "h"), (2, "h"), (2, "no")],
    )
    combined_df = union_history(current_df, history_df, {"kind": ["no"]}, {"day": [1]})
    assert_same_rows(combined_df, [("a", 1), ("a", None), ("h", 2), ("h", 2)])


@pytest.mark.parametrize(
    ("closed", "kept"),
    [("both", [1, 2, 3]), ("left", [1, 2]), ("right", [2, 3]), ("neither", [2])],
)
def test_filter_range_inclusive_and_exclusive_bounds(spark, closed, kept):
    assert_same_rows(
        cleaning.filter_range(spark.range(5), "id", 1, 3, closed), zip(kept)
    )


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text("a._|\\ é")), st.text("._|\\ ", min_size=1, max_size=2))
def test_split_column_treats_separator_as_literal(spark, values, separator):
    assert evaluate(spark, text.split_column("x", separator), "string", values) == [
        v.split(separator) for v in values
    ]


def test_base64_has_no_line_breaks(spark):
    contents = [b"", b"a", bytes(range(256))]
    encoded = evaluate(spark, text.base64_text("x"), "binary", contents)
    assert encoded == [base64.b64encode(content).decode() for content in contents]


def test_recode_other_and_recode_map(spark):
    values = ["A", "a", "", None]
    assert evaluate(spark, text.recode_other("x", ["A"], "?"), "string", values) == [
        "A",
        "?",
        "",
        "?",
    ]
    assert evaluate(
        spark, text.recode_map("x", {"A": "a", "a": "b"}), "string", values
    ) == ["a", "b", "", None]
