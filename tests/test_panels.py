"""Feature panel, directional lines, densities and channel scaling against plain NumPy, pandas and SQL."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tessera.operators.density import joint_density
from tessera.operators.pixels import aspect_crop, augmented, channel_statistics, standardized
from tessera.plans import applicants, images, quotes
from tessera.plans.panels import portfolio_feature_panel
from tests.oracle import assert_same


def smoothed(values, n=14):
    """Weighted mean of all past values, each step back worth 13/14 of the one before."""
    out = []
    for t in range(len(values)):
        weights = np.array([(13 / 14) ** i for i in range(t + 1)])
        past = np.array(values[t::-1][:t + 1] if t else values[:1], float)
        known = ~np.isnan(past)
        out.append((weights * np.nan_to_num(past)).sum() / weights[known].sum() if known.any() else np.nan)
    return np.array(out)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_feature_panel(spark, request, scratch, which):
    data = request.getfixturevalue(which)
    panel = portfolio_feature_panel(spark, data, f"{scratch}/panel").toPandas()
    bars = quotes.bars(spark, data).toPandas()
    for split in ("train", "test"):
        assert set(spark.read.parquet(f"{scratch}/panel/{split}").toPandas().split) == {split}
    days = np.sort(panel.day.unique())
    assert set(days[-(int(0.15 * len(days) + 1e-9) - 1):]) == set(panel.day[panel.split == "test"])
    for ticker, rows in panel.groupby("ticker"):
        rows, own = rows.sort_values("day").reset_index(drop=True), bars[bars.ticker == ticker].sort_values("day")
        own.loc[own.open == 0, "open"] = np.nan
        assert len(rows) == len(days)
        known = own.set_index("day")[["open", "high", "low", "close", "turnover"]].ffill()
        expected = known.reindex(known.index.union(rows.day)).ffill().loc[rows.day]
        assert np.allclose(rows[expected.columns], expected, equal_nan=True)
        change = rows.close.diff().to_numpy()[1:]
        gain, loss = smoothed(np.maximum(change, 0)), smoothed(np.maximum(-change, 0))
        assert np.allclose(rows.rsi[14:], (100 * gain / (gain + loss))[13:], equal_nan=True) and rows.rsi[:14].isna().all()
        before = rows.close.shift(1)
        spread = pd.concat([rows.high - rows.low, (rows.high - before).abs(), (rows.low - before).abs()], axis=1).max(axis=1)
        assert np.allclose(rows.atr, spread.rolling(14).mean(), equal_nan=True)


def test_directional_lines(spark, sf0001):
    found = quotes.quote_directional_index(spark, sf0001).toPandas()
    bars = quotes.bars(spark, sf0001).toPandas()
    assert len(found) == len(bars)
    ticker = bars.ticker.value_counts().index[0]
    b, f = (x[x.ticker == ticker].sort_values("day").reset_index(drop=True) for x in (bars, found))
    before = b.close.shift(1)
    atr = pd.concat([b.high - b.low, (b.high - before).abs(), (b.low - before).abs()], axis=1).max(axis=1).rolling(14).mean()
    plus = 100 * smoothed(np.maximum(b.high.diff(), 0).to_numpy()) / atr
    minus = 100 * smoothed(np.maximum(-b.low.diff(), 0).to_numpy()) / atr
    dx = 100 * (plus - minus).abs() / (plus + minus).abs()
    adx = smoothed(((13 * dx.shift(1) + dx) / 14).to_numpy())
    for column, expected in (("plus_di", plus), ("minus_di", minus), ("adx", adx)):
        assert np.allclose(f[column], expected, equal_nan=True)


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_density_and_scaling_match_sql(spark, request, which):
    data = request.getfixturevalue(which)
    assert_same(applicants.applicant_joint_density(spark, data), data, applicants.APPLICANT_JOINT_DENSITY_SQL, ["i", "j"], abs_=1e-15)
    assert_same(images.image_dataset_scaling(spark, data), data, images.IMAGE_DATASET_SCALING_SQL, ["image_id"])


def test_density_without_spread(spark):
    for rows in ([], [(1.0, 2.0)], [(1.0, 2.0), (1.0, 5.0), (None, 7.0)]):
        assert joint_density(spark.createDataFrame(rows, "x double, y double"), "x", "y").count() == 0


def test_scaling_of_colour_images(spark):
    rng = np.random.default_rng(2)  # made-up images: three channels of two sizes, and one of four channels
    rows = [(k, 3, [float(v) for pixel in zip(rng.random(n), 5 + rng.random(n) / 1e3, np.full(n, 0.1)) for v in pixel])
            for k, n in enumerate((6, 20, 35))]
    train = spark.createDataFrame(rows, "image_id long, channels int, pixels array<double>")
    every = train.unionByName(spark.createDataFrame([(9, 4, [0.5, 5.0, 0.1, 1.0])], train.schema))
    found = {r[0]: r[1] for r in every.crossJoin(channel_statistics(train)).select("image_id", standardized("pixels", "channels", "statistics")).collect()}
    values = np.concatenate([np.reshape(found[k], (-1, 3)) for k in range(3)])
    assert np.allclose(values.mean(0), 0, atol=1e-9) and np.allclose(values.std(0), [1, 1, 0]) and found[9][3] is None


def test_variants_keep_aspect_and_channels():
    assert aspect_crop(20, 60, 1.0) == (20, 20) and aspect_crop(60, 20, 0.9, 2.0) == (9, 18)
    grey = np.random.default_rng(1).random((20, 60)) * 0.8
    image = np.stack([grey, grey / 2, np.zeros_like(grey)], axis=2)
    for seed in range(5):
        found = augmented(image, np.random.default_rng(seed), 16)
        assert found.shape == (16, 16, 3) and np.allclose(found[:, :, 1], found[:, :, 0] / 2) and found[:, :, 0].std() > 0.01
        assert not found[:, :, 2].any()
