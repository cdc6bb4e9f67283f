"""Stacking of tables with differing columns, against rows written by hand."""

import datetime

import pytest

from panelbeta.operators.stacking import stack


def test_names_order_types_and_gaps(spark):
    first = spark.createDataFrame([(1, 2, "x", datetime.date(2020, 1, 2))], "Id int, size int, label string, day date")
    second = spark.createDataFrame([(5, 0.5, 7), (5, 0.5, 7)], "LABEL long, SIZE double, id long")
    third = spark.createDataFrame([(datetime.datetime(2021, 3, 4, 5),)], "day timestamp")
    found = stack([first, second, third])
    assert found.schema.simpleString() == "struct<Id:bigint,size:double,label:string,day:timestamp>"
    assert sorted(map(tuple, found.collect()), key=str) == [
        (1, 2.0, "x", datetime.datetime(2020, 1, 2)),
        (5 + 2, 0.5, "5", None),
        (5 + 2, 0.5, "5", None),
        (None, None, None, datetime.datetime(2021, 3, 4, 5)),
    ]


def test_number_with_text_gives_text(spark):
    found = stack([spark.range(1).selectExpr("1.5D AS a"), spark.range(1).selectExpr("'b' AS a")])
    assert sorted(r.a for r in found.collect()) == ["1.5", "b"]


def test_what_cannot_be_stacked(spark):
    with pytest.raises(TypeError):
        stack([spark.range(1).selectExpr("array(1) AS a"), spark.range(1).selectExpr("1 AS a")])
    with pytest.raises(ValueError):
        stack([spark.createDataFrame([(1, 2)], "a int, A int")])
