"""Geohash of a point, computed with Spark's higher-order functions.

Spark has no geohash function.  The cell is found by the usual bisection:
bits alternate longitude ([-180, 180]) and latitude ([-90, 90]), starting
with longitude; a value equal to a midpoint goes to the upper half, so
latitude 90 and longitude 180 fall in the last cell.  The midpoints are
exact binary fractions, so the comparisons are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The geohash base-32 alphabet.
BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"


def geohash(lat: Column, lon: Column, precision: int) -> Column:
    """Geohash text of ``precision`` characters (5 bits each); null if a coordinate is null."""
    if not 1 <= precision <= 12:
        raise ValueError("geohash precision must be between 1 and 12")
    n_bits = 5 * precision
    init = F.struct(
        F.lit(-180.0).alias("lon_lo"), F.lit(180.0).alias("lon_hi"),
        F.lit(-90.0).alias("lat_lo"), F.lit(90.0).alias("lat_hi"),
        F.lit(0).cast("long").alias("code"),
    )

    def step(acc: Column, i: Column) -> Column:
        is_lon = (i % 2) == 0
        lon_mid = (acc["lon_lo"] + acc["lon_hi"]) / 2
        lat_mid = (acc["lat_lo"] + acc["lat_hi"]) / 2
        lon_up = lon >= lon_mid
        lat_up = lat >= lat_mid
        bit = F.when(is_lon, lon_up).otherwise(lat_up).cast("long")
        return F.struct(
            F.when(is_lon & lon_up, lon_mid).otherwise(acc["lon_lo"]).alias("lon_lo"),
            F.when(is_lon & ~lon_up, lon_mid).otherwise(acc["lon_hi"]).alias("lon_hi"),
            F.when(~is_lon & lat_up, lat_mid).otherwise(acc["lat_lo"]).alias("lat_lo"),
            F.when(~is_lon & ~lat_up, lat_mid).otherwise(acc["lat_hi"]).alias("lat_hi"),
            (acc["code"] * 2 + bit).alias("code"),
        )

    code = F.aggregate(F.sequence(F.lit(0), F.lit(n_bits - 1)), init, step)["code"]
    chars = [
        F.lit(BASE32).substr(
            (F.shiftright(code, 5 * (precision - 1 - j)).bitwiseAND(F.lit(31)) + 1).cast("int"),
            F.lit(1))
        for j in range(precision)
    ]
    return F.when(lat.isNotNull() & lon.isNotNull(), F.concat(*chars))
