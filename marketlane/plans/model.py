"""Forecasting jobs: the encoder-decoder over scaled bar windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.operators import forecast, lstm, ordering, sequences
from marketlane.operators.series import carried_forward, series_bars
from marketlane.plans import bars
from marketlane.schemas import SERIES_KEYS, SIGNALS
from marketlane.session import fresh_dir
from marketlane.sources import tables


def _windows(spark: SparkSession, root: str) -> DataFrame:
    return forecast.complete_windows(bars.supervised_windows(spark, root))


def untrained_model(seed: int = 0) -> dict:
    """A deterministic untrained model; pass trained weights (``load_model``) in production."""
    return lstm.init_params(seed=seed, zero_head=False)


def encode_windows(spark: SparkSession, root: str) -> DataFrame:
    """Encoder outputs per input step and final states for every complete scaled window."""
    return forecast.encode_windows(_windows(spark, root), untrained_model()).drop("seed")


def decode_windows(spark: SparkSession, root: str, horizon: int = 4) -> DataFrame:
    """The decoder unrolled over the horizon from each window's encoder state and last input row."""
    params = untrained_model()
    return forecast.decode_windows(forecast.encode_windows(_windows(spark, root), params), params, horizon)


def fit_forecaster(spark: SparkSession, root: str, epochs: int = 10) -> DataFrame:
    """Train on all series' complete scaled windows; one loss row per epoch."""
    _, history = forecast.fit(spark, _windows(spark, root), epochs=epochs)
    rows = [(h["epoch"], h["windows"], h["train_mse"]) for h in history]
    return spark.createDataFrame(rows, "epoch int, windows bigint, train_mse double")


def forecast_windows(spark: SparkSession, root: str, epochs: int = 10, horizon: int = 4) -> DataFrame:
    """Train the forecaster, then forecast the next bars of all six signals for every window."""
    w = _windows(spark, root)
    params, _ = forecast.fit(spark, w, epochs=epochs)
    return forecast.forecast_windows(w, params, horizon)


def next_bar_forecasts(spark: SparkSession, root: str, epochs: int = 10, inputs: int = 6, horizon: int = 4,
                       path: str | None = None) -> DataFrame:
    """Train the forecaster, forecast the bars after the last one of every series in real prices, and store them.

    Missing values of the last bars take the nearest earlier ones. A series with fewer than
    ``inputs`` bars, or without any value of a signal by then, has no forecast.
    """
    series = series_bars(tables.bars(spark, root))
    scaler = sequences.fit_scaler(series)
    recent = ordering.top_k(carried_forward(series, SIGNALS), inputs, [F.col("t").desc()])
    step = F.struct("t", F.col("scaled").alias("row"))
    last = (sequences.apply_scaler(recent, scaler).groupBy(*SERIES_KEYS)
            .agg(F.max("t").alias("window_id"), F.transform(F.array_sort(F.collect_list(step)), lambda s: s["row"]).alias("inputs"))
            .where((F.size("inputs") == inputs) & ~F.exists("inputs", lambda row: F.exists(row, lambda x: x.isNull()))))
    params, _ = forecast.fit(spark, _windows(spark, root), epochs=epochs)
    ahead = forecast.forecast_windows(last, params, horizon).select(
        *SERIES_KEYS, F.col("window_id").alias("last_t"), F.posexplode("predictions").alias("step", "row"))
    out = ahead.join(scaler, SERIES_KEYS).select(
        *SERIES_KEYS, (F.col("step") + 1).cast("int").alias("step"), "last_t",
        *[(F.col("row")[i] * F.col(f"_sd_{c}") + F.col(f"_mu_{c}")).alias(c) for i, c in enumerate(SIGNALS)])
    path = path or fresh_dir(spark, "forecasts")
    out.write.mode("overwrite").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def forecaster_training(spark: SparkSession, root: str, epochs: int = 10,
                        out_dir: str | None = None) -> DataFrame:
    """The experiment end to end: leak-free split and scaling, training, held-out loss, saved model."""
    base = out_dir or fresh_dir(spark, "forecaster")
    w = bars.split_then_scale(spark, root)
    params, history = forecast.fit(spark, w.where(F.col("part") == "train"), epochs=epochs,
                                   test=w.where(F.col("part") == "test"))
    forecast.save_model(spark, params, f"{base}/model")
    rows = [(h["epoch"], h["windows"], h["test_windows"], h["train_mse"], h["test_mse"]) for h in history]
    losses = spark.createDataFrame(
        rows, "epoch int, train_windows bigint, test_windows bigint, train_mse double, test_mse double")
    losses.coalesce(1).write.mode("overwrite").parquet(f"{base}/losses")
    return spark.read.parquet(f"{base}/losses")
