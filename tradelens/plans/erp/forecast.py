"""Daily demand of each brand, learned from past sales."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.plans.erp.models import current_sales_items, kept_sales_orders

#: Days forecast at once, and as many held back before them to choose the model.
HORIZON = 28
#: Days from which the level and the weekly pattern may be learned.
LEVEL_DAYS = (28, 56, 112, 224)
PATTERN_DAYS = (0, 56, 112, 224, 448)


def daily_quantities(sales_items: DataFrame, sales_orders: DataFrame, materials: DataFrame) -> DataFrame:
    """(brand, day, quantity): units sold, summed per material before the brand is looked up."""
    lines = current_sales_items(sales_items.select("item_id", "order_id", "material_id", "quantity", "loaded_at"))
    sold = (lines.join(kept_sales_orders(sales_orders).select("order_id", "order_date"), "order_id")
            .groupBy("material_id", F.col("order_date").alias("day")).agg(F.sum("quantity").alias("quantity")))
    return (sold.join(materials.select("material_id", "brand"), "material_id")
            .groupBy("brand", "day").agg(F.sum("quantity").alias("quantity")))


def forecast(past: np.ndarray, days: int, level_days: int, pattern_days: int) -> np.ndarray:
    """Mean of the last ``level_days``, shaped by how each weekday of the last ``pattern_days`` differs from the mean."""
    level = past[-level_days:].mean() if len(past) else 0.0
    recent = past[len(past) - min(pattern_days, len(past)) // 7 * 7:]
    if not recent.sum():
        return np.full(days, level)
    weekdays = recent.reshape(-1, 7).mean(axis=0)
    return level * np.resize(weekdays / weekdays.mean(), days)


def learned_forecast(past: np.ndarray, days: int = HORIZON) -> np.ndarray:
    """The forecast of the model that did best on the last ``days`` of ``past``, learning from the days before them."""
    before, held_back = past[:-days], past[-days:]
    options = [(level, pattern) for pattern in PATTERN_DAYS for level in LEVEL_DAYS]
    error = lambda option: float(((forecast(before, len(held_back), *option) - held_back) ** 2).sum())
    return forecast(past, days, *min(options, key=error))


def forecast_demand(quantities: DataFrame, days: int = HORIZON) -> DataFrame:
    """Forecast and actual quantity of each brand for the last ``days`` with sales of any brand.

    Only earlier days are learned from. Brands without earlier sales have no
    row. A brand's past has one row a day, so it always fits one task.
    """
    dates = quantities.withColumns({"begin": F.min("day").over(Window.partitionBy("brand")), "last": F.max("day").over(Window.partitionBy())})

    def each_brand(rows: pd.DataFrame) -> pd.DataFrame:
        last, begin = pd.Timestamp(rows["last"].iloc[0]), pd.Timestamp(rows["begin"].iloc[0])
        series = pd.Series(rows["quantity"].to_numpy(), pd.to_datetime(rows["day"])).reindex(pd.date_range(begin, last), fill_value=0)
        ahead = pd.date_range(last - pd.Timedelta(days=days - 1), last)
        past = series[series.index < ahead[0]]
        return pd.DataFrame({"brand": rows["brand"].iloc[0], "forecast_date": ahead.date,
                             "forecast_quantity": np.maximum(learned_forecast(past.to_numpy(float), days), 0.0),
                             "actual_quantity": series.reindex(ahead, fill_value=0).to_numpy()})

    return dates.where(F.col("begin") <= F.date_sub("last", days)).groupBy("brand").applyInPandas(each_brand, "brand string, forecast_date date, forecast_quantity double, actual_quantity long")
