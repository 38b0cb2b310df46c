"""Tests for scores, trade signals and signal strengths under standard and custom rules."""

from __future__ import annotations

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from barsignals import standard_rules
from barsignals.functions.expressions import literal
from barsignals.functions.scores import format_one_decimal
from barsignals.operators.analysis import add_scores
from barsignals.operators.cleaning import deduplicate_history
from barsignals.operators.profiles import score_by_profiles
from barsignals.runtime import create_local_df
from barsignals.schema import LABELS
from tests.comparing import assert_same_rows
from tests.frames import get_executed_plan, collect_sorted_tuples

STRONG_BUY_LABELS = {"MA_Cross": "突破MA20", "MACD_Div": "底背離", "Trend": "偏多"}
CASES = {
    "unscored signals": (
        {"SR_Signal": "接近支撐位", "Anomaly": "Anomaly", "Trend": "偏空"},
        (0.0, 0.5, "", ""),
    ),
    "null labels": (dict.fromkeys(LABELS), (0.0, 0.0, "", "")),
    "a buy at exactly 3": (
        {"MA_Cross": "突破MA20", "KD_Signal": "K上穿D", "Trend": "偏多"},
        (3.0, 0.0, "買入", "多頭3.0分"),
    ),
    "a strong buy at exactly 4": (
        STRONG_BUY_LABELS,
        (4.0, 0.0, "強烈買入", "多頭4.0分"),
    ),
    "volume only ever buys": (
        {
            "MA_Cross": "跌破MA20",
            "MACD_Div": "頂背離",
            "Trend": "偏空",
            "Volume_Anomaly": "量能異常",
        },
        (0.7, 4.0, "強烈賣出", "空頭4.0分"),
    ),
    "just short of 3": (
        {
            "MACD_Cross": "黃金交叉",
            "Volume_Anomaly": "量能異常",
            "CCI_Signal": "CCI上穿零軸",
            "Trend": "偏空",
        },
        (2.9999999999999996, 0.5, "", ""),
    ),
    "just short of 4": (
        {
            "MACD_Cross": "死亡交叉",
            "RSI_Signal": "超買",
            "Trend": "偏空",
            "CCI_Signal": "CCI超買",
        },
        (0.0, 3.9999999999999996, "賣出", "空頭4.0分"),
    ),
    "a sell beats a strong buy": (
        {
            **STRONG_BUY_LABELS,
            "RSI_Signal": "超買",
            "BB_Signal": "突破上軌",
            "KD_Signal": "KD超買",
        },
        (4.0, 3.2, "賣出", "空頭3.2分"),
    ),
}


def score_labels(spark, labels, **kwargs):
    labels_df = create_local_df(
        spark,
        [[labels.get(name, "") for name in LABELS]],
        ", ".join(f"{n} string" for n in LABELS),
    )
    return tuple(add_scores(labels_df, **kwargs).drop(*LABELS).first())


@pytest.mark.parametrize("case", CASES)
def test_standard_scores(spark, case):
    labels, expected = CASES[case]
    assert score_labels(spark, labels) == expected


def test_custom_weights_and_threshold(spark):
    rules = standard_rules({"macd_div": 0.25})
    assert score_labels(spark, STRONG_BUY_LABELS, rules=rules, min_signals=2) == (
        2.25,
        0.0,
        "買入",
        "多頭2.2分",
    )
    with pytest.raises(ValueError, match="unknown weights"):
        standard_rules({"macd": 1.0})


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.floats(0, 1e12) | st.integers(0, 10**6).map(lambda n: n / 100),
        min_size=50,
        max_size=200,
    )
)
@example([3.15, 3.25, 3.35, 0.05, 1234.55, 2.9999999999999996, -1.25])
def test_strength_rounding_matches_python_formatting(spark, scores):
    formatted_scores = collect_sorted_tuples(
        create_local_df(spark, zip(scores), "score double"),
        "score",
        format_one_decimal("score"),
    )
    assert formatted_scores == [(score, f"{score:.1f}") for score in sorted(scores)]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(), min_size=10, max_size=30))
@example(["it's", "\\", "\\u0041", "${spark.app.name}", "a\\%b", "''", "\n"])
def test_sql_literal_round_trips_any_string(spark, texts):
    assert (
        list(
            create_local_df(spark, [[1]], "one int")
            .selectExpr(*map(literal, texts))
            .first()
        )
        == texts
    )


def test_inlined_and_joined_profiles_produce_same_scores(spark, awkward_dir):
    history_df = deduplicate_history(
        spark.read.parquet(f"{awkward_dir}/trade_signals_1d.parquet"), LABELS
    ).rows
    profiles_df = spark.read.parquet(f"{awkward_dir}/score_profiles.parquet")
    inlined_df = score_by_profiles(history_df, profiles_df)
    joined_df = score_by_profiles(history_df, profiles_df, max_inlined=2)
    assert_same_rows(joined_df.select(inlined_df.columns), inlined_df)
    assert "Join" not in get_executed_plan(inlined_df)
    assert not any(
        join_type in get_executed_plan(joined_df)
        for join_type in ("Cartesian", "NestedLoop")
    )
