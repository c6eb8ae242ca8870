from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import lit

from tablesmith.functions import dates, money, periods, text
from tablesmith.functions.hashtags import build_object_path
from tablesmith.sources.inputs import create_literal_df
from tests.samples import DST_GAP_TIMESTAMP
from tests.support import collect_rows


def assert_column_outputs(spark, schema, columns, cases):
    """Assert that ``columns`` evaluate as specified in ``cases``, a mapping of input rows to expected output rows."""
    assert collect_rows(
        create_literal_df(spark, cases, schema).select(*columns)
    ) == list(cases.values())


def test_parse_partial_date(spark):
    cases = {
        ("1975", "Feb", "31", None): (1975, 2, 31),
        (None, None, None, None): (0, 0, 0),
        ("+975", "02", "7 ", None): (0, None, 0),
        ("1975", "Feb", "3", "1981 Mar-Apr"): (1981, 3, 0),
        ("1975", "Feb", "3", "1981"): (1981, None, 0),
        ("1975", "Feb", "3", ""): (0, None, 0),
    }
    assert_column_outputs(
        spark,
        "y string, m string, d string, t string",
        dates.parse_partial_date("y", "m", "d", "t").values(),
        cases,
    )


def test_truncate_to_seconds_ignores_session_time_zone(spark):
    timestamps = [DST_GAP_TIMESTAMP, datetime(1969, 12, 31, 23, 59, 59, 5)]
    cases = {(ts,): (ts.replace(microsecond=0),) for ts in timestamps}
    assert_column_outputs(
        spark, "t timestamp_ntz", [dates.truncate_to_seconds("t")], cases
    )


def test_split_duration_rounds_down(spark):
    assert_column_outputs(
        spark,
        "ms bigint",
        dates.split_duration("ms").values(),
        {(7_199_999,): (1, 59), (59_999,): (0, 0)},
    )


def test_month_rolls_up_to_year_and_to_quarter_if_known(spark):
    cases = {
        (0,): ([0, 13],),
        (3,): ([3, 13, 14],),
        (4,): ([4, 13, 15],),
        (12,): ([12, 13, 17],),
    }
    assert_column_outputs(
        spark, "month int", [periods.covering_periods("month")], cases
    )


def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = {
        (Decimal("0.01"), 2): (Decimal("0.01"),),
        (Decimal("-0.01"), 2): (Decimal("-0.01"),),
        (Decimal("4999999999.99"), 10**12): (Decimal("0.00"),),
        (Decimal(10**26), 3 * 10**9): (Decimal("33333333333333333.33"),),
        (Decimal(1), 0): (None,),
    }
    assert_column_outputs(
        spark,
        "total decimal(38,2), n bigint",
        [money.rounded_ratio("total", "n", 2)],
        cases,
    )


def test_normalize_name(spark):
    cases = {
        (" O'Brién-ZOË ",): ("obrien zoe",),
        ("ΟΔΟΣ",): ("οδος",),
        ("οδός",): ("οδος",),
        (None,): ("",),
    }
    assert_column_outputs(spark, "name string", [text.normalize_name("name")], cases)


def test_build_object_path_strips_hash_signs(spark):
    cases = {("#lake",): ("lake/Hut.jpg",), ("###lake",): ("lake/Hut.jpg",)}
    assert_column_outputs(
        spark, "tag string", [build_object_path("tag", lit("Hut.jpg"))], cases
    )
