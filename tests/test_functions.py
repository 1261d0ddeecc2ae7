import re
import string
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from forecourt.functions import (
    change_time,
    changed_since,
    comparable_text,
    epoch_micros,
    money_sum,
    month_start,
    ratio,
    title_case,
    to_money,
    wall_clock,
)
from forecourt.runtime.frames import create_local_df
from tests.networks import parse_timestamp
from tests.support import settings, tuples


def evaluate(spark, column_fn, data_type, values):
    df = create_local_df(spark, zip(values), f"value {data_type}")
    return [result for (result,) in df.select(column_fn("value")).collect()]


def test_title_case_examples(spark):
    expected = {
        "ÁGUAS de embu-guaçu": "Águas De Embu-Guaçu",
        "loja II (zona sul) s/a": "Loja Ii (Zona Sul) S/A",
        "JOÃO D'ÁVILA": "João D'ávila",
        " a - b\tc\n": " A - B\tC\n",
        "ana MARIA 3D x=Y": "Ana maria 3d X=y",
        "": "",
        None: None,
    }
    assert evaluate(spark, title_case, "string", expected) == list(expected.values())


@hypothesis_settings(max_examples=20, deadline=None, database=None)
@given(st.lists(st.text(string.printable + "áÇõ ́🚗", max_size=20), min_size=20))
def test_title_case_matches_regex_reference(spark, texts):
    separators = set(string.whitespace + string.punctuation) - set("'`=")
    word_pattern = re.compile(f"[^{re.escape(''.join(separators))}]+")
    expected = [
        word_pattern.sub(lambda match: match[0].capitalize(), text) for text in texts
    ]
    assert evaluate(spark, title_case, "string", texts) == expected


def test_comparable_text_normalizes_only_case_and_ascii_whitespace(spark):
    texts = ["  Ana\t\nMARIA ", "Ána Maria", " \t", None]
    expected = ["ana maria", "ána maria", None, None]
    assert evaluate(spark, comparable_text, "string", texts) == expected


def test_to_money_rounds_half_away_from_zero(spark):
    amounts = [Decimal("100.005"), Decimal("-100.005"), Decimal("99999999.994"), None]
    expected = [Decimal("100.01"), Decimal("-100.01"), Decimal("99999999.99"), None]
    assert evaluate(spark, to_money, "decimal(12,3)", amounts) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_money_raises_on_overflow(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="99999999.995 does not fit"):
            evaluate(spark, to_money, "decimal(12,3)", [Decimal("99999999.995")])


def test_money_sum_is_exact_when_cents_exceed_int64(spark):
    groups = {
        "large": [("99999999.99", 9_000_000_000), ("0.01", 1)],
        "signs": [("-100.99", 3), ("0.50", 1), ("-0.01", 1), (None, 5)],
    }
    rows = [
        (name, amount and Decimal(amount), weight)
        for name, terms in groups.items()
        for amount, weight in terms
    ]
    df = create_local_df(
        spark, [*rows, ("none", None, 1)], "name string, paid dec(10,2), n long"
    )
    assert dict(tuples(df.groupBy("name").agg(money_sum("paid", "n")))) == {
        "large": Decimal("899999999910000000.01"),
        "signs": Decimal("-302.48"),
        "none": None,
    }


def test_ratio_is_null_for_zero_or_null_denominator(spark):
    df = create_local_df(spark, [(1, 4), (1, 0), (1, None)], "part int, whole int")
    assert tuples(df.select(ratio("part", "whole"))) == [(0.25,), (None,), (None,)]


def test_timestamp_functions_ignore_session_time_zone(spark):
    dst_gap_timestamp = parse_timestamp("2024-03-10 02:30")
    timestamps = [dst_gap_timestamp, parse_timestamp("1969-12-31 23:59:59.999999")]
    micros = [
        (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        for timestamp in timestamps
    ]
    months = [parse_timestamp("2024-03-01"), parse_timestamp("1969-12-01")]
    assert evaluate(spark, epoch_micros, "timestamp_ntz", timestamps) == micros
    assert evaluate(spark, month_start, "timestamp_ntz", timestamps) == months
    assert spark.range(1).select(wall_clock(timestamps[0])).first()[0] == timestamps[0]


def test_changed_since_matches_change_time_filter(spark):
    timestamps = [
        None,
        parse_timestamp("2024-01-01"),
        parse_timestamp("2024-01-02"),
        parse_timestamp("2024-01-03"),
    ]
    df = create_local_df(
        spark,
        [(created, updated) for created in timestamps for updated in timestamps],
        "data_inclusao timestamp_ntz, data_atualizacao timestamp_ntz",
    )
    cutoff = wall_clock(parse_timestamp("2024-01-02"))
    assert tuples(df.filter(changed_since(cutoff))) == tuples(
        df.filter(change_time() >= cutoff)
    )
