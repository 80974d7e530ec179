"""Inputs that must fail or change nothing: line breaks in numbers, null keys, swapped CSV headers."""

import pytest

from bazaar.functions.columns import valid_integer_text, valid_money_text, valid_timestamp_text
from bazaar.sources.csv import read_csv_export


def test_trailing_line_breaks_do_not_convert(spark):
    # Deliberately corrupted values, made up for the test.
    df = spark.createDataFrame([("5", "10.00", "2018-01-01"), ("5\r", "10.00\n", "2018-01-01\r\n"), ("5\n", "10.00\r\n", "2018-01-01\n")],
                               "i string, m string, t string")
    got = df.select(valid_integer_text("i"), valid_money_text("m"), valid_timestamp_text("t")).collect()
    assert [tuple(r) for r in got] == [(True, True, True), (False, False, False), (False, False, False)]


def test_csv_with_swapped_header_fails(spark, tmp_path):
    (tmp_path / "x.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_export(spark, str(tmp_path / "x.csv"), ["a", "b"]).collect()
    assert read_csv_export(spark, str(tmp_path / "x.csv"), ["b", "a"]).collect() == [("1", "2")]
