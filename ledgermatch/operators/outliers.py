"""Expected carrier freight prices per lane and period, and the bills far from them.

A lane is (forwarder, destination warehouse) and a period a ship month. For
each lane and period the model learns a robust centre and spread of the
billed freight unit prices – the median and the median absolute deviation
(MAD, scaled by 1.4826 to match a standard deviation for normal data) – from
the carrier's freight rows, and the median own-ledger price of the same lane
and month as a second yardstick. A billed price is flagged when its robust
score |price − median| / spread exceeds a threshold (3.5 by default); the
spread has a floor (a share of the median) so that a lane with identical
prices does not flag every cent.

Medians come from ``percentile_approx`` (a mergeable sketch), so a lane that
holds a large share of all rows is summarised map-side before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANE = ["forwarder", "warehouse_code", "month"]
FORWARDER_MONTH = ["forwarder", "month"]
MAD_TO_SIGMA = 1.4826


def _monthly(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc("ship_date", "month"))


def _join(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Left join in which a missing key part is a value like any other, so no row is lost."""
    named = groups.select(*[F.col(k).alias(f"_k_{k}") if k in keys else F.col(k) for k in groups.columns])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    return rows.join(named, same, "left").drop(*[f"_k_{k}" for k in keys])


def price_model(freight_bills: DataFrame, keys: list[str] = LANE, accuracy: int = 10_000) -> DataFrame:
    """Per group of ``keys``: rows, median price and robust spread of billed freight prices."""
    rows = _monthly(freight_bills.where(F.col("unit_price").isNotNull()))
    centre = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.percentile_approx("unit_price", 0.5, accuracy).alias("expected_price"))
    dev = (_join(rows, centre, keys)
               .withColumn("_dev", F.abs(F.col("unit_price") - F.col("expected_price")))
               .groupBy(*keys).agg(F.percentile_approx("_dev", 0.5, accuracy).alias("_mad")))
    return (_join(centre, dev, keys)
                  .withColumn("spread", F.col("_mad") * MAD_TO_SIGMA)
                  .drop("_mad"))


def own_lane_prices(patched_shipments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median own-ledger unit price per lane and month (shipments linked to a forwarder)."""
    rows = _monthly(patched_shipments.where(F.col("unit_price").isNotNull()))
    return rows.groupBy(*LANE).agg(F.percentile_approx("unit_price", 0.5, accuracy).alias("own_expected_price"))


def price_outliers(freight_bills: DataFrame, patched_shipments: DataFrame, threshold: float = 3.5,
                   floor_share: float = 0.05, prior_rows: int = 5) -> DataFrame:
    """Every priced carrier freight row with its lane's expectation, score and flag.

    The model of a lane and month is blended with that of its forwarder and
    month, which weighs as much as ``prior_rows`` rows of the lane: a lane with
    many rows speaks for itself, one with few leans on its forwarder.
    """
    lane = price_model(freight_bills, LANE)
    wide = price_model(freight_bills, FORWARDER_MONTH).select(
        *FORWARDER_MONTH, *[F.col(c).alias(f"_f_{c}") for c in ("expected_price", "spread")])
    own = own_lane_prices(patched_shipments)
    rows = _monthly(freight_bills.where(F.col("unit_price").isNotNull()))
    share = F.col("n_rows") / (F.col("n_rows") + F.lit(prior_rows))
    blended = {c: F.col(c) * share + F.col(f"_f_{c}") * (1 - share) for c in ("expected_price", "spread")}
    chosen = _join(_join(rows, lane, LANE), wide, FORWARDER_MONTH).withColumns(blended)
    floor = F.greatest(F.abs(F.col("expected_price")) * floor_share, F.lit(1e-9))
    scale = F.greatest(F.col("spread"), floor)
    scored = (_join(chosen, own, LANE)
                    .withColumn("score", F.abs(F.col("unit_price") - F.col("expected_price")) / scale))
    return scored.select("source_id", "waybill_no", "forwarder", "warehouse_code", "month", "unit_price",
                         "expected_price", "spread", "own_expected_price", "n_rows", "score",
                         (F.col("score") > threshold).alias("is_outlier"))
