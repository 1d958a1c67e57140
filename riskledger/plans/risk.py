"""How large a year's losses can get, from the settlements of past years.

A year has a Poisson number of losses, each as likely one past settlement as
another.  The distribution of their sum follows from its characteristic
function: settlements are counted in cells of a grid, and one fast Fourier
transform per line of business gives the chance of every cell.  The grid has
``CELLS`` cells over 32 standard deviations, however many claims there are,
so only a bounded histogram per line leaves the aggregation.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 1 << 17
#: The grid begins this many standard deviations below the mean and spans ``WIDTH`` of them.
BELOW, WIDTH = 8, 32
#: Settlements below this many cells act through their sum's mean and variance.
SMALL = 4
ALL_LINES = "All lines"

RESULT = "line_of_business string, claims_per_year double, mean_loss double, loss_1_in_10 double, loss_1_in_200 double"


def exceeded_losses(cells: pd.DataFrame, step: float, mean: float, spread: float, chances: list[float]) -> list[float]:
    """The smallest yearly losses exceeded with at most the given chances.

    ``cells`` holds per grid cell the yearly rate of losses in it and the
    yearly sums of their sizes and squared sizes, in cells.
    """
    small = cells["cell"] < SMALL
    jumps = np.zeros(CELLS)
    large = cells[~small]
    at, rate = large["cell"].to_numpy(np.int64), large["rate"].to_numpy()
    # A loss between two cells goes to both, so that its mean stays.
    upper = large["size"].to_numpy() - rate * at
    np.add.at(jumps, at, rate - upper)
    np.add.at(jumps, at + 1, upper)
    turn = 2 * np.pi * np.arange(CELLS // 2 + 1) / CELLS
    drift, variance = cells.loc[small, "size"].sum(), cells.loc[small, "square"].sum()
    start = max(0, math.floor((mean - BELOW * spread) / step))
    logs = np.fft.rfft(jumps) - jumps.sum() + variance * (np.cos(turn) - 1) + 1j * turn * (start - round(drift))
    reached = np.cumsum(np.fft.irfft(np.exp(logs), CELLS))
    return [float(start + np.argmax(reached >= 1 - chance - 1e-12)) * step for chance in chances]


def yearly_loss_risk(claims: DataFrame, policies: DataFrame, first_year: int = 2019, last_year: int = 2024) -> DataFrame:
    """Expected yearly loss per line of business, and the losses exceeded once in 10 and once in 200 years.

    One more row counts all claims, also those without a policy or line.
    """
    years = last_year - first_year + 1
    paid = claims.where((F.col("settlement_amount") > 0) & F.year("loss_date").between(first_year, last_year))
    # Equal amounts on one policy are counted before the join, so a large policy brings few rows.
    amounts = paid.groupBy("policy_id", "settlement_amount").agg(F.count(F.lit(1)).alias("n"))
    lines = amounts.join(policies.select("policy_id", "line_of_business"), "policy_id", "left")
    names = F.array_compact(F.array(F.lit(ALL_LINES), "line_of_business"))
    sizes = lines.groupBy("line_of_business", "settlement_amount").agg(F.sum("n").alias("n"))
    sizes = sizes.select(F.explode(names).alias("line_of_business"), F.col("settlement_amount").alias("amount"), "n")
    x = F.col("amount").cast("double")
    totals = sizes.groupBy("line_of_business").agg(
        (F.sum("n") / years).alias("claims_per_year"),
        (F.sum(F.col("amount") * F.col("n")).cast("double") / years).alias("mean_loss"),
        F.sqrt(F.sum(x * x * F.col("n")) / years).alias("spread"),
    )
    part = x / (F.col("spread") * WIDTH / CELLS)
    cells = sizes.join(totals, "line_of_business").groupBy(*totals.columns, F.floor(part).alias("cell")).agg(
        (F.sum("n") / years).alias("rate"), (F.sum(part * F.col("n")) / years).alias("size"), (F.sum(part * part * F.col("n")) / years).alias("square")
    )

    def line(rows: pd.DataFrame) -> pd.DataFrame:
        name, rate, mean, spread = rows.iloc[0][["line_of_business", "claims_per_year", "mean_loss", "spread"]]
        losses = exceeded_losses(rows, spread * WIDTH / CELLS, mean, spread, [0.1, 0.005])
        return pd.DataFrame([[name, rate, mean, *losses]], columns=["line_of_business", "claims_per_year", "mean_loss", "loss_1_in_10", "loss_1_in_200"])

    return cells.groupBy("line_of_business").applyInPandas(line, RESULT)
