"""Typing and validation rules of single values."""

from decimal import Decimal

from pyspark.sql import functions as F

from histlake.functions import parsing as P


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


def test_trim_removes_spaces_only(spark):
    assert one(spark, P.trim_spaces, "  gold\t ") == "gold\t"


def test_title_case_splits_on_spaces(spark):
    assert one(spark, P.title_case, "winston-salem") == "Winston-salem"
    assert one(spark, P.title_case, "port  fenvorfield") == "Port  Fenvorfield"
    assert one(spark, P.title_case, "dRÅZELSTAD") == "Dråzelstad"


def test_strict_timestamps(spark):
    ok = one(spark, P.strict_timestamp, "2025-03-01 10:11:12")
    assert ok is not None and (ok.hour, ok.minute, ok.second) == (10, 11, 12)
    assert one(spark, P.strict_timestamp, "2025-03-01T10:11:12") == ok
    assert one(spark, P.strict_timestamp, "2024-02-29 23:59:59").day == 29
    for bad in ("12:30:00", "2025-02-30 10:00:00", "2025-02-28 24:00:00", "2025-02-28 23:59:60", "2025-02-28 23:60:00",
                "2025-13-01 00:00:00", "31/01/2025 10:00", "soon", "", "2025-1-01 10:00:00"):
        assert one(spark, P.strict_timestamp, bad) is None, bad


def test_flags(spark):
    for text, want in (("TRUE", True), ("1", True), ("False", False), ("0", False)):
        assert one(spark, P.parse_flag, text) is want
    for bad in ("yes", "", "n", "2", None):
        assert one(spark, P.parse_flag, bad) is None


def test_quantities(spark):
    assert one(spark, P.parse_quantity, "7") == 7
    assert one(spark, P.parse_quantity, "2147483647") == 2147483647
    for bad in ("07", "+7", "7.0", "0", "-1", "2147483648", "two", "", "1e3"):
        assert one(spark, P.parse_quantity, bad) is None, bad


def test_prices_round_half_up_before_the_sign_test(spark):
    cases = {"1.005": Decimal("1.01"), "-0.004": Decimal("0.00"), "1e2": Decimal("100.00"), "12.340": Decimal("12.34"), "-0.005": Decimal("-0.01")}
    for text, want in cases.items():
        assert one(spark, P.parse_price, text) == want, text
    for bad in ("NaN", "1,000", "$12", "abc", "1e400", "99999999999999999.99"):
        assert one(spark, P.parse_price, bad) is None, bad


def test_amount_overflow_is_null(spark):
    df = spark.createDataFrame([(2147483647, Decimal("9999999999999999.99"))], "q int, p decimal(18,2)")
    assert df.select(P.order_amount(F.col("q"), F.col("p")).alias("a")).first().a is None
    df = spark.createDataFrame([(3, Decimal("1.01"))], "q int, p decimal(18,2)")
    assert df.select(P.order_amount(F.col("q"), F.col("p")).alias("a")).first().a == Decimal("3.03")


def test_email_shape(spark):
    def ok(s):
        return spark.createDataFrame([(s,)], "v string").select(F.col("v").rlike(P.EMAIL_SHAPE).alias("r")).first().r

    assert ok("a@b.c")
    for bad in ("a@@b.c", "a b@c.d", "ab.c", "a@b", "a@b.c\n", ""):
        assert not ok(bad), repr(bad)
