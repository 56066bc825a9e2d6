"""Operators on images kept as flat arrays: row by row, the channels of a pixel side by side."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def channel_statistics(images: DataFrame) -> DataFrame:
    """Mean and population deviation per channel over all pixels of all images, as one row.

    ``images`` has ``pixels`` and ``channels``; sizes and numbers of channels may differ. The row's
    ``statistics`` is an array of (channel, mean, deviation) in order of channel, as long as the most
    channels of an image, whatever the number of images. A channel that never changes has deviation 0.
    """
    values = images.select("channels", F.posexplode("pixels").alias("at", "value"))
    found = values.groupBy((F.col("at") % F.col("channels")).alias("channel")).agg(
        F.avg("value").alias("mean"), F.when(F.min("value") == F.max("value"), 0.0).otherwise(F.stddev_pop("value")).alias("deviation"))
    return found.agg(F.sort_array(F.collect_list(F.struct("channel", "mean", "deviation"))).alias("statistics"))


def standardized(pixels: str, channels: str, statistics: str) -> Column:
    """Centre and scale every value by its channel; 0 where the deviation is 0, null for unknown channels."""
    def scaled(value: Column, at: Column) -> Column:
        own = F.get(statistics, at % F.col(channels))
        return F.when(own["deviation"] == 0, 0.0).otherwise((value - own["mean"]) / own["deviation"])

    return F.transform(pixels, scaled)


def aspect_crop(height: int, width: int, zoom: float, ratio: float = 1.0) -> tuple[int, int]:
    """Height and width of the largest part of an image with ``ratio`` (width / height), times ``zoom``."""
    tall = min(height, width / ratio) * zoom
    return min(height, max(1, round(tall))), min(width, max(1, round(tall * ratio)))


def augmented(image: np.ndarray, rng: np.random.Generator, size: int) -> np.ndarray:
    """A random variant of an image of shape (height, width, channels), as a square of ``size``.

    Crops a square with up to 15 % zoom, flips, turns, shears, shifts and brightens it; all channels
    change alike. Values between pixels are bilinear.
    """
    h, w, _ = image.shape
    ch, cw = aspect_crop(h, w, rng.uniform(0.85, 1.0))
    top, left = rng.integers(0, h - ch + 1), rng.integers(0, w - cw + 1)
    crop = image[top:top + ch, left:left + cw]
    if rng.random() < 0.5:
        crop = crop[:, ::-1]
    if rng.random() < 0.2:
        crop = crop[::-1]
    angle, shear = math.radians(rng.uniform(-15, 15)), rng.uniform(-0.1, 0.1)
    shift = rng.uniform(-0.1, 0.1, size=2) * size
    # From each pixel of the result back to its place in the crop.
    turn = np.array([[math.cos(angle), shear - math.sin(angle)], [math.sin(angle), math.cos(angle)]])
    target = np.indices((size, size)).reshape(2, -1) + 0.5 - size / 2 - shift[:, None]
    place = (turn @ target) * np.array([[ch], [cw]]) / size + np.array([[ch], [cw]]) / 2 - 0.5
    place = np.clip(place, 0, [[ch - 1], [cw - 1]])
    low = np.floor(place).astype(int)
    high = np.minimum(low + 1, [[ch - 1], [cw - 1]])
    y, x = (place - low)[:, :, None]
    found = (crop[low[0], low[1]] * (1 - y) * (1 - x) + crop[high[0], low[1]] * y * (1 - x)
             + crop[low[0], high[1]] * (1 - y) * x + crop[high[0], high[1]] * y * x)
    return np.clip(found * rng.uniform(0.8, 1.2), 0.0, 1.0).reshape(size, size, -1)
