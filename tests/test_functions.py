"""Parsers of free text, numbers, money, dates, codes and contacts, on small made-up values."""

import datetime as dt
from decimal import Decimal

from cairn.functions import codes, dates, numbers, text


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr).collect()]


def test_markers_and_clean_text(spark):
    vals = ["  Hello  ", "", " N/A ", "unknown", "?", "<blank>", "TBC", "--", None, "None"]
    got = one_column(spark, vals, text.clean_text("v"))
    assert got == ["Hello", None, None, None, None, None, "TBC", "--", None, None]


def test_collapse_whitespace(spark):
    assert one_column(spark, ["  12   Main \t St ", "-"], text.clean_collapsed("v")) == ["12 Main St", None]


def test_plain_decimal_and_whole_numbers(spark):
    vals = ["3 bed", "03", "three", "zero", "21 days", "3.0", "3.5", "-3", "1.2.3", "N/A", None, "2.00004"]
    got = one_column(spark, vals, numbers.whole_number("v", numbers.NUMBER_WORDS))
    assert got == [3, 3, 3, None, 21, 3, None, -3, None, None, None, 2]
    dec = one_column(spark, ["19.95 km", "1.23456", "-0.00005", "abc"], numbers.plain_decimal("v"))
    assert dec == [Decimal("19.9500"), Decimal("1.2346"), Decimal("-0.0001"), None]


def test_a_number_is_stripped_of_other_text_once(spark):
    for parser in (numbers.plain_decimal("v"), numbers.whole_number("v"), numbers.money("v")):
        plan = spark.createDataFrame([("3 bed",)], "v string").select(parser.alias("n"))._jdf.queryExecution().analyzed().toString()
        assert plan.count("regexp_replace") == 1
    vals = ["-0", "-0.4", "99999999999999", "999999999999999", "0.00004", "7.99996", ".5", "5.", "12\n"]
    assert one_column(spark, vals, numbers.whole_number("v")) == [0, None, 99999999999999, None, 0, 8, None, None, 12]


def test_display_prices(spark):
    vals = ["$1.25M", "$780k", "Offers Over $900,000", "POA", "Contact agent", "1 250 000", "$2.5 m", ""]
    got = one_column(spark, vals, numbers.display_price("v"))
    assert got == [Decimal("1250000.00"), Decimal("780000.00"), Decimal("900000.00"), None, None,
                   Decimal("1250000.00"), Decimal("2500000.00"), None]


def test_land_area(spark):
    vals = ["650m2", "650.0 sqm", "0.065 ha", "0.5 hectare", "12 sq m", "-5", "99999999", "big"]
    got = one_column(spark, vals, numbers.area_sqm("v"))
    assert got == [Decimal("650.00"), Decimal("650.00"), Decimal("650.00"), Decimal("5000.00"),
                   Decimal("12.00"), None, None, None]


def test_money_and_rates(spark):
    assert one_column(spark, ["$1,234.50", "AUD 99.00", "aud 7", "12", "x"], numbers.money("v")) == [
        Decimal("1234.50"), Decimal("99.00"), Decimal("7.00"), Decimal("12.00"), None]
    assert one_column(spark, ["22%", "22", "0.22", " 5% ", "n/a"], numbers.rate_fraction("v")) == [
        Decimal("0.2200"), Decimal("0.2200"), Decimal("0.2200"), Decimal("0.0500"), None]


def test_flexible_dates(spark):
    vals = ["2021-03-05", "05/03/2021", "03/25/2021", "05-03-2021", "5 Mar 2021", "mar 5, 2021", "Mar-21",
            "Jan-85", "31/02/2021", "2021/03/05", "5/3/2021", " ", None]
    got = one_column(spark, vals, dates.flexible_date("v"))
    assert got == [dt.date(2021, 3, 5), dt.date(2021, 3, 5), dt.date(2021, 3, 25), dt.date(2021, 3, 5),
                   dt.date(2021, 3, 5), dt.date(2021, 3, 5), dt.date(2021, 3, 1), dt.date(1985, 1, 1),
                   None, None, None, None, None]
    prec = one_column(spark, ["Mar-21", "2021-03-05", "garbage", "", None], dates.date_precision("v"))
    assert prec == ["month", "day", "day", "unknown", "unknown"]


def test_state_codes_and_postcodes(spark):
    vals = ["V.I.C", "victoria", "Q'land", "Tassie", "nsw", " New South Wales ", "N/A"]
    assert one_column(spark, vals, codes.state_code("v")) == ["VIC", "VIC", None, None, "NSW", "NSW", None]
    assert one_column(spark, ["3000", "30000", " 2 000 ", "abc"], codes.postcode("v")) == ["3000", None, "2000", None]
    df = spark.createDataFrame([("VIC", "3000"), ("VIC", "2000"), (None, "3000"), ("NT", "0800"), ("ACT", None)],
                               "s string, p string")
    got = [r[0] for r in df.select(codes.postcode_state_mismatch("s", "p")).collect()]
    assert got == [False, True, True, False, True]


def test_property_types_first_match_wins(spark):
    vals = ["Townhouse", "Semi-Detached", "Villa Unit", "apt", "Flat", "House", None, "Vacant land"]
    got = one_column(spark, vals, codes.categorise("v"))
    assert got == ["townhouse", "duplex", "unit_apartment", "unknown", "unit_apartment", "house", "unknown", "land"]


def test_yes_no(spark):
    vals = ["Y.", "yes", "TRUE", "0", "No!", "maybe", "", None]
    assert one_column(spark, vals, codes.yes_no("v")) == [True, True, True, False, False, None, None, None]


def test_phone_masking(spark):
    # Made-up phone numbers for the test.
    df = spark.createDataFrame([("03 5550 1234",), ("12",), ("N/A",), ("+61 3 5550 1234",)], "v string")
    df = df.select(codes.phone_digits("v").alias("d"))
    got = [(r[0], r[1]) for r in df.select(codes.mask_phone("d"), codes.phone_plausible("d")).collect()]
    assert got == [("******1234", True), (None, False), (None, False), ("********1234", True)]
