"""Spells of days in which an item is used far more often than usual."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_runs(days: np.ndarray, used: np.ndarray, before: np.ndarray, share: float, factor: float) -> list[tuple]:
    """The runs of days that an item's use at ``factor`` times its ``share`` explains best.

    ``days`` are the places of the days with uses, ``used`` their numbers of
    records with the item, and ``before[i]`` counts all records before day
    ``i``.  Each run costs the logarithm of the number of days.  Returns first
    day, last day, uses and weight.  Only days with uses can begin or end a run.
    """
    hit, miss, cost = math.log(factor), math.log((1 - factor * share) / (1 - share)), math.log(len(before) - 1)
    closed: tuple = (0.0, 0, None)  # total weight, less days are better, last run and what was closed before it
    open_run = None
    previous = None
    for day, n in zip(days.tolist(), used.tolist(), strict=True):
        gain = n * hit + (float(before[day + 1] - before[day]) - n) * miss
        new = (closed[0] - cost + gain, closed[1] - 1, day, n, closed)
        if open_run is not None:
            between = float(before[day] - before[previous + 1]) * miss
            longer = (open_run[0] + between + gain, open_run[1] - (day - previous), open_run[2], open_run[3] + n, open_run[4])
            new = max(longer, new, key=lambda run: run[:2])
        open_run, previous = new, day
        if new[:2] > closed[:2]:
            closed = (new[0], new[1], (new[2], day, new[3], new[0] - new[4][0], new[4]))
    runs = []
    while closed[2] is not None:
        *run, closed = closed[2]
        runs.append(tuple(run))
    return runs[::-1]


def item_bursts(uses: DataFrame, records_by_day: DataFrame, factor: float = 5.0) -> DataFrame:
    """``item``, ``first_day``, ``last_day``, ``n`` and ``weight`` of every burst.

    ``uses`` has ``item``, ``day`` and ``n``, the records of that day with the
    item; ``records_by_day`` has ``day`` and ``records``.  An item's bursts are
    the separate runs of days with the largest total weight.  An item in one of
    ``factor`` records or more has none.
    """
    # one number for each day of the calendar in use
    calendar = records_by_day.orderBy("day").collect()
    if not calendar:
        return uses.sparkSession.createDataFrame([], "item string, first_day date, last_day date, n long, weight double")
    dates = np.array([row["day"] for row in calendar], "datetime64[D]")
    before = np.concatenate([[0], np.cumsum([row["records"] for row in calendar])])

    def runs(history: pa.Array) -> pa.Array:
        found = []
        for item in history:
            days = np.searchsorted(dates, item.values.field("day").to_numpy(zero_copy_only=False).astype("datetime64[D]"))
            used = item.values.field("n").to_numpy()
            found.append([{"first_day": dates[a].item(), "last_day": dates[b].item(), "n": n, "weight": weight}
                          for a, b, n, weight in best_runs(days, used, before, used.sum() / before[-1], factor)])
        return pa.array(found, pa.list_(pa.struct([("first_day", pa.date32()), ("last_day", pa.date32()), ("n", pa.int64()),
                                                   ("weight", pa.float64())])))

    total = F.sum("n")
    histories = (uses.groupBy("item").agg(F.sort_array(F.collect_list(F.struct("day", "n"))).alias("history"), total.alias("total"))
                 # fewer uses than this never outweigh the cost of a run
                 .where((F.col("total") * math.log(factor) > math.log(len(calendar))) & (F.col("total") * factor < int(before[-1]))))
    measured = F.arrow_udf(runs, "array<struct<first_day date, last_day date, n long, weight double>>")
    return histories.select("item", F.explode(measured("history")).alias("run")).select("item", "run.*")
