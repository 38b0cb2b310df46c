"""Tests for signals against hand-computed cases: thresholds, ties, missing values, warm-up and precedence."""

from __future__ import annotations

from math import inf, nan

import pytest
from pyspark.sql import functions as F

from barsignals import STANDARD, Rule, SchemaError, Signal
from barsignals.functions import signals
from barsignals.functions.scores import SCORED_LABELS
from barsignals.operators.analysis import label_bars
from barsignals.plans.scoring import score_bars
from barsignals.schema import LABELS
from tests.comparing import assert_same_rows
from tests.frames import make_series_df, collect_sorted_tuples

CASES = {
    "a close on a band is no break": (
        signals.bollinger(),
        {
            "close_price": [111, 110, 90, 89, None],
            "bb_upper": [110] * 5,
            "bb_lower": [90] * 5,
        },
        ["突破上軌", "", "", "突破下軌", ""],
    ),
    "one band is enough": (
        signals.bollinger(),
        {"close_price": [111, 89], "bb_upper": [110, None], "bb_lower": [nan, 90]},
        ["突破上軌", "突破下軌"],
    ),
    "ties and missing values are bearish": (
        signals.trend(),
        {"close_price": [11, 10, 9, 11, nan], "ma20": [10, 10, 10, None, 10]},
        ["偏多", "偏空", "偏空", "偏空", "偏空"],
    ),
    "every RSI limit": (
        signals.rsi(),
        {"rsi_14": [70, 69.9, 65, 64.9, 35.1, 35, 30.1, 30, nan, inf]},
        [
            "超買",
            "接近超買",
            "接近超買",
            "",
            "",
            "接近超賣",
            "接近超賣",
            "超賣",
            "",
            "",
        ],
    ),
    "another RSI column and limits": (
        signals.rsi("rsi_6", overbought=80, oversold=20, near=10),
        {"rsi_6": [80, 70, 69, 30, 20, nan]},
        ["超買", "接近超買", "", "接近超賣", "超賣", ""],
    ),
    "support wins in narrow bands": (
        signals.support_resistance(),
        {
            "close_price": [108, 100, 91, 100],
            "bb_upper": [110, 110, 110, 101],
            "bb_lower": [90, 90, 90, 99],
        },
        ["接近壓力位", "", "接近支撐位", "接近支撐位"],
    ),
    "Williams limits are inclusive": (
        signals.williams_r(),
        {"willr": [-20, -21, -79, -80, None]},
        ["WILLR超買", "", "", "WILLR超賣", ""],
    ),
    "leaving a tie crosses, the first bar and a gap don't": (
        signals.ma_cross(),
        {"ma5": [3, 2, 3, 2, 1, None, 3, 1], "ma20": [2] * 8},
        ["", "", "突破MA20", "", "跌破MA20", "", "", "跌破MA20"],
    ),
    "NaN never crosses": (
        signals.ma_cross(),
        {"ma5": [1, nan, 1], "ma20": [2] * 3},
        [""] * 3,
    ),
    "MACD crosses both ways": (
        signals.macd_cross(),
        {"dif": [-1, 1, 1, -1], "macd": [0] * 4},
        ["", "黃金交叉", "", "死亡交叉"],
    ),
    "EMAs cross both ways": (
        signals.ema_cross(),
        {"ema12": [9, 11, 10, 9], "ema26": [10] * 4},
        ["", "EMA黃金交叉", "", "EMA死亡交叉"],
    ),
    "a KD zone beats a cross, and is strict": (
        signals.kd(),
        {
            "k_value": [40, 60, 40, 90, 10, 20, 80],
            "d_value": [50, 50, 50, 85, 15, 15, 85],
        },
        ["", "K上穿D", "K下穿D", "KD超買", "KD超賣", "K上穿D", "K下穿D"],
    ),
    "a CCI cross beats a zone": (
        signals.cci(),
        {"cci": [-100, 150, 100, 0, -150, -150, 0, 50]},
        [
            "CCI超賣",
            "CCI上穿零軸",
            "CCI超買",
            "",
            "CCI下穿零軸",
            "CCI超賣",
            "",
            "CCI上穿零軸",
        ],
    ),
    "momentum turns on leaving zero": (
        signals.momentum(),
        {"mom": [1, 0, 1, -1, -0.0, -1]},
        ["", "", "動量轉正", "動量轉負", "", "動量轉負"],
    ),
    "a bottom, a top and a confirmed high": (
        signals.macd_divergence(),
        {"close_price": [10] * 10 + [9, 11, 12], "dif": [1] * 10 + [2, 1, 3]},
        [""] * 10 + ["底背離", "頂背離", ""],
    ),
    "no divergence on the tenth bar": (
        signals.macd_divergence(),
        {"close_price": [10] * 9 + [9], "dif": [1] * 9 + [2]},
        [""] * 10,
    ),
    "no divergence with a hole in the look-back": (
        signals.macd_divergence(),
        {"close_price": [10] * 10 + [9], "dif": [None] + [1] * 9 + [2]},
        [""] * 11,
    ),
    "the earliest anomaly": (
        signals.return_anomaly(),
        {"close_price": [100] * 20 + [110]},
        [""] * 20 + ["Anomaly"],
    ),
    "a fall is an anomaly": (
        signals.return_anomaly(),
        {"close_price": [100] * 20 + [90]},
        [""] * 20 + ["Anomaly"],
    ),
    "no anomaly on the twentieth bar": (
        signals.return_anomaly(),
        {"close_price": [100] * 19 + [110]},
        [""] * 20,
    ),
    "equal returns are no anomaly": (
        signals.return_anomaly(),
        {"close_price": [3.0**n for n in range(25)]},
        [""] * 25,
    ),
    "a missing close is carried forward": (
        signals.return_anomaly(),
        {"close_price": [100] + [None] * 40 + [110]},
        [""] * 41 + ["Anomaly"],
    ),
    "no return after a zero close": (
        signals.return_anomaly(),
        {"close_price": [0] + [100] * 19 + [110]},
        [""] * 21,
    ),
    "volume needs no warm-up, and its limit is strict": (
        signals.volume_anomaly(),
        {"volume": [100, 300, 1000, None, 100]},
        ["", "", "量能異常", "", ""],
    ),
}


def collect_labels(bars_df, signal):
    return [
        label
        for _, label in collect_sorted_tuples(
            label_bars(bars_df, [signal]).rows, "datetime", signal.column
        )
    ]


@pytest.mark.parametrize("case", CASES)
def test_labels(spark, case):
    signal, input_columns, expected = CASES[case]
    assert collect_labels(make_series_df(spark, **input_columns), signal) == expected


def test_lookback_does_not_cross_series_boundaries(spark):
    above_df = make_series_df(spark, "A", ma5=[3] * 4, ma20=[2] * 4)
    below_df = make_series_df(spark, "a", ma5=[1] * 4, ma20=[2] * 4)
    assert collect_labels(above_df.union(below_df), signals.ma_cross()) == [""] * 8


def test_results_are_independent_of_future_bars_and_input_order(spark, data_dir):
    bars_df = spark.read.parquet(f"{data_dir}/stock_data_1d.parquet")
    cutoff_filter = "datetime < '2024-09-01'"
    assert_same_rows(
        STANDARD.apply(bars_df.where(cutoff_filter).repartition(5)).rows,
        STANDARD.apply(bars_df).rows.where(cutoff_filter),
    )


def test_sample_data_covers_every_label_and_trade_signal(spark, data_dir):
    results = score_bars(spark, data_dir).toArrow()
    labels_by_column = {
        name: set(results[name].to_pylist()) - {""}
        for name in (*LABELS, "Trade_Signal")
    }
    assert all(
        label in labels_by_column[column]
        for rules in SCORED_LABELS.values()
        for column, label, _ in rules
    )
    assert sum(map(len, labels_by_column.values())) == 32 + 4


def test_custom_signal_can_use_column_api_across_slices(scaled_spark):
    rising_signal = Signal(
        "Rising",
        ("close_price",),
        lambda window: F.when(
            F.col("close_price") > F.lag("close_price", 30).over(window.spec), "up"
        ).otherwise(""),
        lookback=30,
    )
    assert (
        collect_labels(
            make_series_df(scaled_spark, close_price=list(range(100))), rising_signal
        )
        == [""] * 30 + ["up"] * 70
    )


def test_extending_and_tuning_do_not_mutate_standard_analysis():
    extra_signal = Signal("Extra", ("turnover",), lambda _: "''", lookback=40)
    custom_analysis = STANDARD.extended(
        extra_signal, Rule("buy", "Extra", "x", 1)
    ).tuned(signals.rsi("rsi_6"))
    assert (
        len(custom_analysis.signals),
        custom_analysis.lookback,
        custom_analysis.rules[-1].column,
    ) == (15, 40, "Extra")
    assert set(custom_analysis.inputs) ^ set(STANDARD.inputs) == {
        "turnover",
        "rsi_6",
        "rsi_14",
    }
    assert (len(STANDARD.signals), len(STANDARD.rules), STANDARD.lookback) == (
        14,
        29,
        20,
    )
    with pytest.raises(ValueError, match="same column"):
        STANDARD.extended(signals.trend())


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, data_dir):
    bars_df = (
        spark.read.parquet(f"{data_dir}/stock_data_1d.parquet")
        .drop("ma5", "cci")
        .withColumn("mom", F.lit("x"))
    )
    with pytest.raises(
        SchemaError, match="missing columns ma5, cci; mom is string, not a number"
    ):
        STANDARD.apply(bars_df)


def test_overwriting_input_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="Trend"):
        label_bars(
            make_series_df(spark, close_price=[1], ma20=[1], trend=[0.3]),
            [signals.trend()],
        )
