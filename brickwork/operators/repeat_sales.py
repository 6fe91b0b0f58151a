"""Repeat-sales price index: price change of the same address between its sales.

Each sale is paired with the previous sale of the same address (postcode, primary and
secondary address). A pair says that ``log(p2 / p1)`` is the index change between the
quarters of the two sales, so the quarterly log index per region is the least-squares
solution of ``b[t2] - b[t1] = log(p2 / p1)`` over all pairs, with the region's first
quarter fixed at 100. Because the same homes are compared, the index is free of shifts in
the mix of homes sold.

Plan: the previous sale is found without sending an address to one task: a window per
(address, month) pairs sales within the month, and the first sale of each month takes the
last sale of the latest earlier month of that address from a per-(address, month) aggregate
(partially aggregated before its shuffle), itself ordered by a window over at most one row
per month of the address. Pairs are then summed per (region, first quarter, second
quarter) with map-side combining; that table is bounded by regions x quarters x quarters,
whatever the number of sales, and each region's normal equations are solved from it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickwork.session import ensure_workers_import

BASE_INDEX = 100.0

PAIR_COLUMNS = ("region_name", "transaction_id", "prev_transaction_id", "prev_date", "date_of_transfer", "log_change", "t1", "t2")
INDEX_SCHEMA = "region_name string, year int, quarter int, quarter_date date, index_value double, log_index double, n_pairs bigint"


def _address_key() -> F.Column:
    return F.concat_ws("|", F.col("postcode_nospace"), F.upper(F.trim(F.col("paon"))), F.coalesce(F.upper(F.trim(F.col("saon"))), F.lit("")))


def quarter_number(year: F.Column, quarter: F.Column) -> F.Column:
    return (year * 4 + quarter - 1).cast("int")


def sale_pairs(sales: DataFrame) -> DataFrame:
    """Every sale with a previous sale of the same address, and the log price change.

    Order within an address is by transfer date, then transaction id. Sales without a
    postcode, primary address or region do not take part.
    """
    s = (
        sales.where(F.col("postcode_nospace").isNotNull() & F.col("paon").isNotNull() & F.col("region_name").isNotNull())
        .select(
            "region_name",
            "transaction_id",
            "date_of_transfer",
            F.log(F.col("price").cast("double")).alias("lp"),
            quarter_number(F.col("year"), F.col("quarter")).alias("t"),
            _address_key().alias("_addr"),
            (F.col("year") * 12 + F.col("month")).alias("_m"),
        )
        .where(F.col("lp").isNotNull())
    )
    sale = F.struct(F.col("date_of_transfer").alias("d"), F.col("transaction_id").alias("id"), F.col("lp"), F.col("t"))
    in_month = Window.partitionBy("_addr", "_m").orderBy("date_of_transfer", "transaction_id")
    last_of_month = s.groupBy("_addr", "_m").agg(F.max(sale).alias("_last"))
    by_month = Window.partitionBy("_addr").orderBy("_m")
    carried = last_of_month.select("_addr", "_m", F.lag("_last").over(by_month).alias("_before"))
    prev = F.coalesce(F.lag(sale).over(in_month), F.col("_before"))
    pairs = s.join(carried, ["_addr", "_m"]).withColumn("_prev", prev).where(F.col("_prev").isNotNull())
    return pairs.select(
        "region_name",
        "transaction_id",
        F.col("_prev.id").alias("prev_transaction_id"),
        F.col("_prev.d").alias("prev_date"),
        "date_of_transfer",
        (F.col("lp") - F.col("_prev.lp")).alias("log_change"),
        F.col("_prev.t").alias("t1"),
        F.col("t").alias("t2"),
    )


def pair_totals(pairs: DataFrame) -> DataFrame:
    """Count and summed log change per (region, first quarter, second quarter), t1 != t2."""
    return (
        pairs.where(F.col("t1") != F.col("t2"))
        .groupBy("region_name", "t1", "t2")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("log_change").alias("y"))
    )


def solve_index(totals: pd.DataFrame) -> pd.DataFrame:
    """Least-squares quarterly log index of one region from its pair totals.

    The earliest quarter that appears in a pair is the base (0). Quarters are kept only
    when pairs connect them to the base; others cannot be placed on the same scale.
    """
    region = totals["region_name"].iloc[0]
    t1 = totals["t1"].to_numpy(dtype=np.int64)
    t2 = totals["t2"].to_numpy(dtype=np.int64)
    n = totals["n"].to_numpy(dtype=float)
    y = totals["y"].to_numpy(dtype=float)
    quarters = np.unique(np.concatenate([t1, t2]))
    pos = {q: i for i, q in enumerate(quarters)}
    # Quarters reachable from the base through pairs.
    adjacency: dict[int, set[int]] = {i: set() for i in range(len(quarters))}
    for a, b in zip(t1, t2):
        adjacency[pos[a]].add(pos[b])
        adjacency[pos[b]].add(pos[a])
    seen, todo = {0}, [0]
    while todo:
        for nxt in adjacency[todo.pop()]:
            if nxt not in seen:
                seen.add(nxt)
                todo.append(nxt)
    keep = np.array(sorted(seen))
    col = {q: k for k, q in enumerate(keep[1:])}
    m = len(keep) - 1
    xtx = np.zeros((m, m))
    xty = np.zeros(m)
    ends = np.zeros(len(quarters))
    for a, b, cnt, total in zip(t1, t2, n, y):
        i, j = pos[a], pos[b]
        ends[j] += cnt
        if i not in seen:
            continue
        ci, cj = col.get(i), col.get(j)
        # One pair adds +1 at its second quarter and -1 at its first, unless it is the base.
        if cj is not None:
            xtx[cj, cj] += cnt
            xty[cj] += total
        if ci is not None:
            xtx[ci, ci] += cnt
            xty[ci] -= total
        if ci is not None and cj is not None:
            xtx[ci, cj] -= cnt
            xtx[cj, ci] -= cnt
    beta = np.linalg.solve(xtx, xty) if m else np.zeros(0)
    log_index = np.concatenate([[0.0], beta])
    q = quarters[keep]
    year = q // 4
    quarter = q % 4 + 1
    return pd.DataFrame(
        {
            "region_name": region,
            "year": year.astype("int32"),
            "quarter": quarter.astype("int32"),
            "quarter_date": [pd.Timestamp(int(yy), int(qq) * 3, 1).date() for yy, qq in zip(year, quarter)],
            "index_value": BASE_INDEX * np.exp(log_index),
            "log_index": log_index,
            "n_pairs": ends[keep].astype("int64"),
        }
    )


def repeat_sales_index(sales: DataFrame) -> DataFrame:
    """Quarterly repeat-sales price index per region (first quarter = 100).

    ``n_pairs`` counts pairs whose later sale falls in the quarter. Quarters with no
    pair linking them to the base quarter are absent.
    """
    ensure_workers_import(sales.sparkSession)
    totals = pair_totals(sale_pairs(sales))
    return totals.groupBy("region_name").applyInPandas(solve_index, INDEX_SCHEMA)
