"""Price level of the sales around each sale in the year before it.

Sales are first summed by postcode and day. A grid of cells twice the radius wide, cut into
stretches of days, brings each such sum to the few cells its circle touches. There, running sums
over the days near a postcode give the count and total of any window, so no pair of sales is
ever formed. Crowded cells are dealt over several tasks, whose partial sums Spark adds up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6_371.0
RADIUS_KM = 5.0
WINDOW_DAYS = 365
# Windows in a stretch of days.
STRETCH = 3
# Summed rows of a cell and stretch that one task compares with as many others.
SLICE = 100_000
# Numbers held at once while comparing.
_HELD = 1 << 21


def has_position(lat: Column, long: Column) -> Column:
    """On the globe: both finite numbers, latitude within 90 degrees."""
    return F.coalesce((F.abs(lat) <= 90) & (F.abs(long) < float("inf")) & ~F.isnan(long), F.lit(False))


class Grid:
    """Cells of equal height and about equal width, as column expressions."""

    def __init__(self, radius_km: float):
        self.reach = math.degrees(radius_km / EARTH_KM) * (1 + 1e-9) + 1e-9
        self.height = 2 * self.reach
        self.bands = math.ceil(180 / self.height)

    def band(self, lat: Column) -> Column:
        return F.least(F.greatest(F.floor((lat + 90) / self.height), F.lit(0)), F.lit(self.bands - 1)).cast("long")

    def width(self, band: Column) -> Column:
        """Number of cells around the globe in a band."""
        middle = F.radians((band + 0.5) * self.height - 90)
        return F.greatest(F.floor(F.cos(middle) * 360 / self.height), F.lit(1)).cast("long")

    @staticmethod
    def turn(long: Column) -> Column:
        """Share of the way around the globe, from 0 to below 1."""
        return F.pmod(long + 180, F.lit(360.0)) / 360

    def own(self, lat: Column, long: Column) -> Column:
        band = self.band(lat)
        return _cell(band, F.pmod(F.floor(self.turn(long) * self.width(band)), self.width(band)))

    def touched(self, lat: Column, long: Column) -> Column:
        """All cells within the radius of a position, those across the date line and poles included."""
        # Meridians touched by the circle; all of them if a pole is in it.
        sine = F.sin(F.lit(math.radians(self.reach))) / F.greatest(F.cos(F.radians(lat)), F.lit(1e-12))
        spread = F.when(F.abs(lat) + self.reach >= 90, 0.5).otherwise(F.degrees(F.asin(F.least(sine, F.lit(1.0)))) / 360 + 1e-12)

        def columns(band: Column) -> Column:
            width = self.width(band)
            first = F.floor((self.turn(long) - spread) * width).cast("long")
            last = F.least(F.floor((self.turn(long) + spread) * width).cast("long"), first + width - 1)
            return F.transform(F.sequence(first, last), lambda c: _cell(band, F.pmod(c, width)))

        return F.flatten(F.transform(F.sequence(self.band(lat - self.reach), self.band(lat + self.reach)), columns))


def _cell(band: Column, column: Column) -> Column:
    return band * (1 << 31) + column


def _dealt(asked: DataFrame, told: DataFrame, size: int) -> DataFrame:
    """Both sides together, so that each asking row meets every telling row of its cell once.

    Rows of a cell with more than ``size`` on a side are dealt into slices, and every two
    slices meet in a task of their own.
    """
    both = asked.withColumn("asks", F.lit(True)).unionByName(told.withColumn("asks", F.lit(False)))
    counts = both.groupBy("cell", "stretch").agg(F.count_if("asks").alias("asking"), F.count_if(~F.col("asks")).alias("telling"))
    # At most one row for every ``size`` rows of the input.
    crowded = counts.where((F.col("asking") > size) | (F.col("telling") > size)).collect()
    if not crowded:
        return both.withColumns({"asker": F.lit(0), "teller": F.lit(0)})
    slices = [(r.cell, r.stretch, -(-r.asking // size), -(-r.telling // size)) for r in crowded]
    table = asked.sparkSession.createDataFrame(slices, "cell long, stretch long, askers int, tellers int")
    sized = both.join(F.broadcast(table), ["cell", "stretch"], "left").fillna(1, ["askers", "tellers"])

    def pick(count: str) -> Column:
        return F.pmod(F.xxhash64("place", "day"), F.greatest(F.col(count), F.lit(1))).cast("int")

    every = {name: F.sequence(F.lit(0), F.greatest(F.col(f"{name}s"), F.lit(1)) - 1) for name in ("asker", "teller")}
    asker = F.when(F.col("asks"), F.array(pick("askers"))).otherwise(every["asker"])
    teller = F.when(F.col("asks"), every["teller"]).otherwise(F.array(pick("tellers")))
    return sized.withColumn("asker", F.explode(asker)).withColumn("teller", F.explode(teller)).drop("askers", "tellers")


def _points(lat: np.ndarray, long: np.ndarray) -> np.ndarray:
    lat, long = np.radians(lat), np.radians(long)
    return np.column_stack([np.cos(lat) * np.cos(long), np.cos(lat) * np.sin(long), np.sin(lat)])


def window_sums(asking: dict[str, np.ndarray], telling: dict[str, np.ndarray], radius_km: float, days: int) -> tuple[np.ndarray, np.ndarray]:
    """For each asking place and day: number and total of what lies near in the ``days`` before.

    ``telling`` is sorted by day and has ``n`` and ``total`` for each place and day.
    """
    places, own = np.unique(asking["lat"] + 1j * asking["long"], return_inverse=True)
    points, others = _points(places.real, places.imag), _points(telling["lat"], telling["long"]).T
    first, last = (np.searchsorted(telling["day"], asking["day"] - back) for back in (days, 0))
    found = np.zeros((2, len(own)))
    step = max(1, _HELD // (len(telling["day"]) + 1))
    order = np.argsort(own, kind="stable")
    bounds = np.searchsorted(own[order], np.arange(0, len(places) + step, step))
    for k, at in enumerate(range(0, len(places), step)):
        rows = order[bounds[k] : bounds[k + 1]]
        near = points[at : at + step] @ others >= math.cos(radius_km / EARTH_KM)
        for out, value in zip(found, (telling["n"], telling["total"]), strict=True):
            running = np.zeros((len(near), near.shape[1] + 1))
            np.cumsum(near * value, axis=1, out=running[:, 1:])
            out[rows] = running[own[rows] - at, last[rows]] - running[own[rows] - at, first[rows]]
    return found[0], found[1]


def local_price_level(sales: DataFrame, radius_km: float = RADIUS_KM, days: int = WINDOW_DAYS, slice_rows: int = SLICE) -> DataFrame:
    """Number and mean log price of the sales near each sale in the ``days`` before it.

    ``sales`` has ``transaction_id``, ``date_of_transfer``, ``price``, ``postcode_nospace``, ``lat``
    and ``long`` (degrees, the same for all sales of a postcode). Sales of the same postcode
    count, those of the same day don't. Repeated rows count, and are returned, as often as they
    occur. Returns ``transaction_id``, ``date_of_transfer``, ``n_nearby`` and
    ``mean_log_price_nearby`` (null without neighbours); a row without a valid position has no
    neighbours and is nobody's.
    """
    grid = Grid(radius_km)
    located = sales.where(has_position(F.col("lat"), F.col("long")))
    day = F.unix_date("date_of_transfer").cast("long")
    daily = located.groupBy(F.col("postcode_nospace").alias("place"), "lat", "long", day.alias("day")).agg(
        F.count("*").cast("double").alias("n"), F.sum(F.log("price")).alias("total")
    )
    span = STRETCH * days
    asked = daily.withColumns({"cell": grid.own(F.col("lat"), F.col("long")), "stretch": F.floor(F.col("day") / span)})
    # A day is in the windows of the next ``days`` days.
    stretches = F.sequence(F.floor((F.col("day") + 1) / span), F.floor((F.col("day") + days) / span))
    told = daily.withColumn("cell", F.explode(grid.touched(F.col("lat"), F.col("long")))).withColumn("stretch", F.explode(stretches))
    keys = ["cell", "stretch", "asker", "teller"]
    ordered = _dealt(asked, told, slice_rows).repartition(*keys).sortWithinPartitions(*keys, "day")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def levels(group: pa.Table) -> pa.RecordBatch | None:
            asks = group["asks"].to_numpy()
            if asks.all() or not asks.any():
                return None
            numbers = {c: group[c].to_numpy() for c in ("lat", "long", "day", "n", "total")}
            n, total = window_sums({c: v[asks] for c, v in numbers.items()}, {c: v[~asks] for c, v in numbers.items()}, radius_km, days)
            some = n > 0
            place = group["place"].combine_chunks().take(pa.array(np.flatnonzero(asks)[some]))
            return pa.RecordBatch.from_pydict({"place": place, "day": numbers["day"][asks][some], "n": n[some], "total": total[some]})

        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            names = np.column_stack([batch.column(k).to_numpy() for k in keys])
            starts = np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1
            edges = [0, *starts.tolist(), batch.num_rows]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                own = tuple(names[a])
                if held and own != last:
                    made = levels(pa.Table.from_batches(held))
                    if made:
                        yield made
                    held = []
                held.append(batch.slice(a, b - a))
                last = own
        if held:
            made = levels(pa.Table.from_batches(held))
            if made:
                yield made

    found = ordered.mapInArrow(add, "place string, day long, n double, total double")
    found = found.groupBy("place", "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    keyed = sales.select("transaction_id", "date_of_transfer", F.when(has_position(F.col("lat"), F.col("long")), F.col("postcode_nospace")).alias("place"), day.alias("day"))
    return keyed.join(found, ["place", "day"], "left").select(
        "transaction_id", "date_of_transfer",
        F.coalesce(F.round("n").cast("long"), F.lit(0)).alias("n_nearby"),
        (F.col("total") / F.col("n")).alias("mean_log_price_nearby"),
    )
