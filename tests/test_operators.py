"""Operators checked against brute force on small made-up rows, odd rows included."""

import datetime as dt
import itertools
import random
from decimal import Decimal
from hypothesis import strategies as st
from pyspark.sql import functions as F

from relata.functions import exact_avg, int_avg, norm_text, round_div, years_between
from relata.operators.keys import dense_number
from relata.operators.ranking import page


def test_exact_average_rounds_once_half_away_from_zero(spark):
    rows = [(Decimal("10.01"), 3), (Decimal("-10.01"), 3), (Decimal("0.05"), 2), (Decimal("-0.05"), 2),
            (Decimal("1.00"), 0), (None, 2)]
    df = spark.createDataFrame(rows, "s decimal(20,2), n long")
    got = [r.a for r in df.select(exact_avg(F.col("s"), F.col("n")).alias("a")).collect()]
    assert got == [Decimal("3.34"), Decimal("-3.34"), Decimal("0.03"), Decimal("-0.03"), None, None]


def test_round_div_is_exact_where_six_place_rounding_is_not(spark):
    # 0.0049999 rounds to 0.00; rounding first to six places would give 0.01.
    df = spark.createDataFrame([(Decimal("49999"), Decimal("10000000"))], "a decimal(20,0), b decimal(20,0)")
    assert df.select(round_div(F.col("a"), F.col("b"), 2, "decimal(10,2)")).first()[0] == Decimal("0.00")


def test_integer_average_truncates_toward_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (5, 0)], "s long, n long")
    assert [r[0] for r in df.select(int_avg(F.col("s"), F.col("n"))).collect()] == [3, -3, None]


def test_text_match_ignores_case_and_trailing_spaces_only(spark):
    df = spark.createDataFrame([("ACTIVE ",), (" active",), (None,)], "s string")
    assert [r[0] for r in df.select(norm_text("s") == "active").collect()] == [True, False, None]


def test_year_difference_counts_calendar_years(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 31),), (None,)], "d date")
    assert [r[0] for r in df.select(years_between("2025-01-05", "d")).collect()] == [1, None]


intervals = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 30), st.one_of(st.none(), st.integers(0, 30))),
    min_size=0, max_size=25,
)


def test_dense_numbers_follow_the_order_whatever_the_partitioning(spark):
    keys = list(range(500))
    random.Random(7).shuffle(keys)
    df = spark.createDataFrame([(k, k % 3) for k in keys], "k int, g int")
    for parts in (1, 5, 13):
        got = dense_number(df.repartition(parts), ["g", "k"], "n", start=11, partitions=parts)
        rows = sorted(got.collect(), key=lambda r: r.n)
        assert [r.n for r in rows] == list(range(11, 511))
        assert [(r.g, r.k) for r in rows] == sorted((k % 3, k) for k in keys)


def test_page_breaks_ties_and_places_nulls_last(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 5), (4, 9)], "emp_id int, salary int")
    order = [F.col("salary").desc_nulls_last(), F.col("emp_id")]
    got = [(r.position, r.emp_id) for r in page(df, order, 1, 2).orderBy("position").collect()]
    assert got == [(2, 2), (3, 3)]
