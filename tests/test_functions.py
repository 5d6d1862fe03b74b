import pytest

from shiftlens.functions import percent_share, percent_text, signed_percent_label, thousands, title_case


def one(spark, expr, *cols, schema):
    return [r[0] for r in spark.createDataFrame(cols, schema).select(expr).collect()]


def test_percent_share_halves_away_from_zero(spark):
    rows = [(29, 20000), (1, 3), (2, 3), (1, 8), (-29, 20000), (0, 5), (5, 0), (None, 4), (1, 32)]
    got = one(spark, percent_share("v", "t"), *rows, schema="v bigint, t bigint")
    assert got == [0.15, 33.33, 66.67, 12.5, -0.15, 0.0, None, None, 3.13]


def test_title_case(spark):
    names = [("DOÑA ANA",), ("O'NEAL",), ("ST. MARY'S",), ("SMITH-JONES",), ("miami-dade",), (" LEADING",), ("X",), ("",), (None,)]
    got = one(spark, title_case("n"), *names, schema="n string")
    assert got == ["Doña Ana", "O'Neal", "St. Mary'S", "Smith-Jones", "Miami-Dade", " Leading", "X", "", None]


@pytest.mark.parametrize("value,text", [(50.0, "50.0%"), (-0.17, "-0.17%"), (43.75, "43.75%"), (100.0, "100.0%"), (None, None)])
def test_percent_text(spark, value, text):
    assert one(spark, percent_text("x"), (value,), schema="x double") == [text]


def test_thousands(spark):
    got = one(spark, thousands("x"), (1234,), (-1234,), (0,), (1234567,), (None,), schema="x bigint")
    assert got == ["1,234", "-1,234", "0", "1,234,567", None]


def test_signed_label_uses_real_sign(spark):
    got = one(spark, signed_percent_label("x"), (3.71,), (-1.5,), (None,), schema="x double")
    assert got == ["+3.71%", "-1.50%", "N/A"]
