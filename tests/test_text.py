from shopfloor.functions.text import counter_value


def test_counter_is_digits_only(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), (" 12",), ("",), (None,)], "v string")
    assert [x[0] for x in rows.select(counter_value("v")).collect()] == [12, None, None, None, None]
