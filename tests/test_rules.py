"""Column rules on hand-made values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from reelhouse import functions as R


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def apply(spark, rule, values, typ="string"):
    df = one_col(spark, values, typ)
    return [r[0] for r in df.select(rule(F.col("v"))).collect()]


def test_month_start_is_utc_whatever_the_session_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    got = apply(spark, R.month_start, [1577836799, 1577836800, 0, -1, 1893456000], "bigint")
    assert got == [
        dt.date(2019, 12, 1),
        dt.date(2020, 1, 1),
        dt.date(1970, 1, 1),
        dt.date(1969, 12, 1),
        dt.date(2030, 1, 1),
    ]


def test_primary_genre(spark):
    got = apply(spark, R.primary_genre, ["Drama|War", " Drama |War", "|War", None, "(no genres listed)", " Noir\t"])
    assert got == ["Drama", "Drama", "", "Unknown", "Unknown", "Noir"]


def test_title_year(spark):
    titles = ["Harbor (1995)", "Harbor (1984) (2001)", "Harbor (1995) ", "Harbor (1995)\r", "Harbor (2006-2007)", "Harbor", None]
    assert apply(spark, R.title_year, titles) == [1995, 2001, None, None, None, None, None]


def test_safe_int(spark):
    values = ["0012345", "862.0", "1e3", "bad", "", "1.5", "tt0200451", "n/a", "99999999999999999999", None]
    assert apply(spark, R.safe_int, values) == [12345, 862, 1000, None, None, None, None, None, None, None]
    assert apply(spark, R.safe_int, ["10e-1", "-250E-1", "2500e-2", "1e-30", "0e-5"]) == [1, -25, 25, None, 0]


def test_safe_double(spark):
    assert apply(spark, R.safe_double, ["7.4", "bad", "NaN", "", None]) == [7.4, None, None, None, None]


def test_imdb_tconst(spark):
    got = apply(spark, R.imdb_tconst, [12345, 12345678, 1234567890, None], "bigint")
    assert got == ["tt0012345", "tt12345678", "tt1234567890", None]


def test_first_value(spark):
    got = apply(spark, R.first_value, ["nm1,nm2", "a|b", "a|b,c", "\\N", "  ", ",nm2", None, " nm3 "])
    assert got == ["nm1", "a", "a|b", None, None, "", None, "nm3"]


def test_null_sentinel(spark):
    assert apply(spark, R.null_sentinel, ["\\N", "a\\Nb", "x"]) == [None, "a\\Nb", "x"]


def test_calendar(spark):
    df = spark.createDataFrame([(dt.date(2009, 9, 1),)], "m date")
    row = df.select(*R.calendar_columns("m")).first()
    assert tuple(row) == (200909, 2009, 9, "September", "Q3", "2009-09", 2000)


def test_release_date_year(spark):
    assert apply(spark, R.release_date_year, ["1999-03-31", "", "1999-02-30", "1999-3-31", None]) == [
        1999,
        None,
        None,
        None,
        None,
    ]


def test_round_rating_ties_to_even(spark):
    got = apply(spark, R.round_rating, [3.03125, 3.09375, 10 / 3], "double")
    assert got == [3.0312, 3.0938, 3.3333]


def test_number_and_year_rules_are_strict(spark):
    """Made-up values that only look like numbers or years."""
    from reelhouse.functions import scalars

    ints = {"1e-19": None, "5.0000000000000000001": None, "862.0": 862, "1e3": 1000, " 7 ": 7, "7.5": None, "12a": None}
    doubles = {"7.4d": None, "7.4f": None, "0x1p3": None, "7.4": 7.4, "1e3": 1000.0, "NaN": None}
    years = {"Harbor (1995)\n": None, "Harbor (1995)\r": None, "Harbor (1995)": 1995}
    for rule, cases in ((scalars.safe_int, ints), (scalars.safe_double, doubles), (scalars.title_year, years)):
        rows = spark.createDataFrame([(k,) for k in cases], "v string")
        assert {r.v: r.x for r in rows.select("v", rule("v").alias("x")).collect()} == cases
