"""Reports over the comparison results: spend, rates, differences, sketches.

All read the annotated freight comparison (one row per waybill key with both
sides' columns) or the roll-ups, so none repeats the comparison join.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.operators.reconcile import CARRIER, OWN

COMPARED_FREIGHT_COLUMNS = ("n_pieces", "unit_price", "chargeable_weight")


def estimate(price: str, weight: str):
    return F.col(price) * F.col(weight)


def diff_column_counts(freight_annotated: DataFrame) -> DataFrame:
    """Per carrier forwarder and compared column: waybills on both sides and those differing."""
    both = freight_annotated.where(F.col("side") == "both")
    aggs = [F.count(F.lit(1)).alias("n_waybills")]
    aggs += [F.count(F.col(f"{c}_diff")).alias(f"_n_{c}") for c in COMPARED_FREIGHT_COLUMNS]
    per = both.groupBy(F.col("_l_forwarder").alias("forwarder")).agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_n_{c}").alias("n_diff"))
                                  for c in COMPARED_FREIGHT_COLUMNS]))
    return (per.select("forwarder", "n_waybills", stacked.alias("_c"))
               .select("forwarder", F.col("_c.column").alias("column"), "n_waybills",
                       F.col("_c.n_diff").alias("n_diff")))


def forwarder_recon_summary(freight_annotated: DataFrame) -> DataFrame:
    """Per forwarder: waybills equal, different or on one side only, with both estimates."""
    keyed = freight_annotated.where(F.col("_key").isNotNull())
    forwarder = F.coalesce(F.col("_l_forwarder"), F.col("_r_forwarder"))
    both = F.col("side") == "both"
    return (keyed.groupBy(forwarder.alias("forwarder"))
                 .agg(F.count(F.lit(1)).alias("n_waybills"),
                      F.count_if(both & F.col("summary").isNull()).alias("n_equal"),
                      F.count_if(both & F.col("summary").isNotNull()).alias("n_different"),
                      F.count_if(F.col("side") == CARRIER).alias("n_carrier_only"),
                      F.count_if(F.col("side") == OWN).alias("n_own_only"),
                      F.coalesce(F.sum(estimate("_l_unit_price", "_l_chargeable_weight")), F.lit(0.0))
                       .alias("carrier_estimated"),
                      F.coalesce(F.sum(estimate("_r_unit_price", "_r_chargeable_weight")), F.lit(0.0))
                       .alias("own_estimated")))


def monthly_freight_spend(freight_carrier: DataFrame, freight_own: DataFrame) -> DataFrame:
    """Estimated freight per side, forwarder and ship month."""
    def per_side(df: DataFrame, side: str) -> DataFrame:
        return (df.groupBy(F.col("forwarder"), F.trunc("ship_date", "month").alias("month"))
                  .agg(F.count(F.lit(1)).alias("n_waybills"),
                       F.coalesce(F.sum(estimate("unit_price", "chargeable_weight")), F.lit(0.0))
                        .alias("estimated_freight"))
                  .select(F.lit(side).alias("side"), "forwarder", "month", "n_waybills", "estimated_freight"))

    return per_side(freight_carrier, CARRIER).unionByName(per_side(freight_own, OWN))


def warehouse_rate_card(freight_carrier: DataFrame) -> DataFrame:
    """Weight-weighted carrier freight rate per forwarder and destination warehouse."""
    priced = freight_carrier.where(F.col("unit_price").isNotNull() & F.col("chargeable_weight").isNotNull())
    card = (priced.groupBy("forwarder", "warehouse_code")
                  .agg(F.count(F.lit(1)).alias("n_waybills"),
                       F.sum("chargeable_weight").alias("total_weight"),
                       F.sum(estimate("unit_price", "chargeable_weight")).alias("_amount"),
                       F.min("unit_price").alias("min_rate"),
                       F.max("unit_price").alias("max_rate")))
    mean = F.when(F.col("total_weight") != 0, F.col("_amount") / F.col("total_weight"))
    return card.select("forwarder", "warehouse_code", "n_waybills", "total_weight", mean.alias("mean_rate"),
                       "min_rate", "max_rate")


def top_freight_overcharges(freight_annotated: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` waybills where the carrier estimate exceeds the own estimate the most.

    Spark keeps the best ``top`` rows per partition before merging them, so only
    ``top`` rows per task reach the final ordering.
    """
    both = freight_annotated.where((F.col("side") == "both") & F.col("_key").isNotNull())
    scored = both.select(F.col("_key").alias("waybill_no"), F.col("_l_forwarder").alias("forwarder"),
                         estimate("_l_unit_price", "_l_chargeable_weight").alias("carrier_estimated"),
                         estimate("_r_unit_price", "_r_chargeable_weight").alias("own_estimated"))
    scored = scored.withColumn("overcharge", F.col("carrier_estimated") - F.col("own_estimated"))
    best = (scored.where(F.col("carrier_estimated").isNotNull() & F.col("own_estimated").isNotNull()
                         & (F.col("overcharge") > 0))
                  .orderBy(F.col("overcharge").desc(), F.col("waybill_no").asc())
                  .limit(top))
    rank = F.row_number().over(Window.orderBy(F.col("overcharge").desc(), F.col("waybill_no").asc()))
    return best.select(rank.cast("int").alias("rank"), "waybill_no", "forwarder", "carrier_estimated",
                       "own_estimated", "overcharge")


def approx_distinct_shipments(bill_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct shipments per forwarder (HyperLogLog++, relative error ~rsd)."""
    elements = (bill_rows.select("forwarder", F.explode(F.split("shipment_nos", ",")).alias("e"))
                         .where(F.col("e") != ""))
    return (elements.groupBy("forwarder")
                    .agg(F.approx_count_distinct("e", rsd).cast("double").alias("approx_shipments")))


def heavy_customs_weeks(ledger_rows: DataFrame, min_share: float = 0.045) -> DataFrame:
    """Customs weeks holding at least ``min_share`` of all ledger rows (null week included).

    Counts per week combine map-side, so a hot week costs one row per task in
    the shuffle; the counts (one row per week) are kept and summed for the
    total, so the shares are exact and the ledger is read once.
    """
    per_week = (ledger_rows.groupBy("customs_week").agg(F.count(F.lit(1)).alias("n"))
                           .persist(StorageLevel.MEMORY_AND_DISK))
    total = per_week.agg(F.sum("n")).first()[0] or 0
    return (per_week.select("customs_week", (F.col("n") / F.lit(max(total, 1))).alias("approx_share"))
                    .where(F.col("approx_share") >= min_share))


def approx_weight_quantiles(master: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of shipment weight per warehouse."""
    weighted = master.where(F.col("chargeable_weight").isNotNull())
    q = F.percentile_approx("chargeable_weight", [0.5, 0.9, 0.99], accuracy)
    return (weighted.groupBy("warehouse_code")
                    .agg(F.count(F.lit(1)).alias("n_weights"), q.alias("_q"))
                    .select("warehouse_code", "n_weights", F.col("_q")[0].alias("q50"),
                            F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99")))


# SQL statements of the same rules (DuckDB dialect), used to test the jobs.
# They read the SQL stages of ``plans.pipeline``.
DIFF_COLUMN_COUNTS_SQL = "\nunion all\n".join(f"""
select c.forwarder, '{name}' as "column", count(*) as n_waybills, count(w.{name}_diff) as n_diff
from freight_carrier_wide w join freight_carrier c on c.waybill_no = w.waybill_no
where w.side = 'both'
group by c.forwarder""" for name in COMPARED_FREIGHT_COLUMNS)

FORWARDER_RECON_SUMMARY_SQL = """
select coalesce(c.forwarder, o.forwarder) as forwarder, count(*) as n_waybills,
       count(*) filter (where w.side = 'both' and w.summary is null) as n_equal,
       count(*) filter (where w.side = 'both' and w.summary is not null) as n_different,
       count(*) filter (where w.side = 'carrier') as n_carrier_only,
       count(*) filter (where w.side = 'own') as n_own_only,
       coalesce(sum(c.unit_price * c.chargeable_weight), 0.0) as carrier_estimated,
       coalesce(sum(o.unit_price * o.chargeable_weight), 0.0) as own_estimated
from freight_carrier_wide w
left join freight_carrier c on c.waybill_no = w.waybill_no
left join freight_own o on o.waybill_no = w.waybill_no
where w.waybill_no is not null
group by coalesce(c.forwarder, o.forwarder)
"""

MONTHLY_FREIGHT_SPEND_SQL = """
select 'carrier' as side, forwarder, date_trunc('month', ship_date)::date as month, count(*) as n_waybills,
       coalesce(sum(unit_price * chargeable_weight), 0.0) as estimated_freight
from freight_carrier group by forwarder, date_trunc('month', ship_date)
union all
select 'own' as side, forwarder, date_trunc('month', ship_date)::date as month, count(*) as n_waybills,
       coalesce(sum(unit_price * chargeable_weight), 0.0) as estimated_freight
from freight_own group by forwarder, date_trunc('month', ship_date)
"""

WAREHOUSE_RATE_CARD_SQL = """
select forwarder, warehouse_code, count(*) as n_waybills, sum(chargeable_weight) as total_weight,
       case when sum(chargeable_weight) <> 0 then sum(unit_price * chargeable_weight) / sum(chargeable_weight) end
         as mean_rate,
       min(unit_price) as min_rate, max(unit_price) as max_rate
from freight_carrier where unit_price is not null and chargeable_weight is not null
group by forwarder, warehouse_code
"""

TOP_FREIGHT_OVERCHARGES_SQL = """
select (row_number() over (order by overcharge desc, waybill_no))::int as rank, waybill_no, forwarder,
       carrier_estimated, own_estimated, overcharge
from (select w.waybill_no, c.forwarder, c.unit_price * c.chargeable_weight as carrier_estimated,
             o.unit_price * o.chargeable_weight as own_estimated,
             c.unit_price * c.chargeable_weight - o.unit_price * o.chargeable_weight as overcharge
      from freight_carrier_wide w join freight_carrier c on c.waybill_no = w.waybill_no
      join freight_own o on o.waybill_no = w.waybill_no
      where w.side = 'both') t
where carrier_estimated is not null and own_estimated is not null and overcharge > 0
order by overcharge desc, waybill_no
limit 100
"""
