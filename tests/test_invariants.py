"""Properties that hold whatever the data: partitioning does not change results, long = both sides."""

from __future__ import annotations

from compare import spark_rows
from conftest import data_folder
from ledgermatch.operators.linking import first_waybill_per_shipment
from ledgermatch.operators.rollup import customs_own_waybills, freight_bill_side, freight_own_side
from ledgermatch.operators.validate import validate_shipments
from ledgermatch.plans import jobs
from ledgermatch.plans.pipeline import ReconciliationPlan
from ledgermatch.sources.tables import TableSet


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_folder("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            jobs.forget(spark, folder)
            results.append([sorted(spark_rows(jobs.freight_reconcile_long(spark, folder)), key=str),
                            sorted(spark_rows(jobs.customs_reconcile_wide(spark, folder)), key=str),
                            sorted(spark_rows(jobs.freight_own_side(spark, folder)), key=str)])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        jobs.forget(spark, folder)
    assert results[0] == results[1]


def test_long_rows_are_both_sides(spark):
    folder = data_folder("odd")
    plan = jobs.plan_of(spark, folder)
    assert plan.freight_long().count() == plan.freight_carrier.count() + plan.freight_own.count()
    assert plan.customs_long().count() == plan.customs_carrier.count() + plan.customs_own.count()
    wide = plan.freight_wide
    assert wide.where("side = 'both' and summary is null").count() + \
        wide.where("summary is not null").count() == wide.count()


def test_validation_shuffles_each_row_once_before_any_aggregate(spark):
    rows = spark.createDataFrame([(1, "S1", "W1", None, None, 1.0, 2.0, 3.0, None, 5), (1, "S1", None, None, "A", 1.0, 2.0, 4.0, 9.0, 2)],
                                 "source_id long, shipment_no string, customs_week string, ship_date date, warehouse_code string, "
                                 "n_pieces double, chargeable_weight double, unit_price double, customs_fee double, seq_no int")
    valid = validate_shipments(rows)
    steps = valid._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffles = [k for k, step in enumerate(steps) if "Exchange" in step]
    assert len(shuffles) == 1 and not any("Aggregate" in step for step in steps[shuffles[0]:])
    assert [tuple(r) for r in valid.collect()] == [(1, "S1", "W1", None, "A", 2.0, 4.0, 4.0, 9.0, 2)]


def test_stages_of_a_plan_released_with_another_are_freed_with_it(spark):
    tables = TableSet(spark, data_folder("sf0.001"))
    main = ReconciliationPlan(tables)
    other = ReconciliationPlan(tables, released_with=main)
    rows = other.shipments_validated
    assert rows.is_cached
    main.release()
    assert not rows.is_cached


def test_roll_ups_find_their_rows_in_place(spark):
    plan = ReconciliationPlan(TableSet(spark, data_folder("sf0.001")))
    try:
        for rolled in (freight_bill_side(plan.bills_validated), freight_own_side(plan.patched_shipments),
                       customs_own_waybills(plan.patched_shipments)):
            rolled.collect()  # the plan takes its last form
            steps, kept, _ = rolled._jdf.queryExecution().executedPlan().toString().partition("InMemoryRelation")
            assert kept and "Exchange" not in steps
    finally:
        plan.release()


def test_shipment_lists_are_split_once_for_all_charges_of_a_waybill(spark):
    bills = spark.createDataFrame([(2, 1, "A", "x", "S1,S2"), (1, None, "A", "x", "S1,S2"), (1, 7, "B", None, "S2"),
                                   (1, 7, None, "y", "S2"), (1, 9, "B", "z", "S2,")],
                                  "source_id long, first_seq_no int, waybill_no string, forwarder string, shipment_nos string")
    found = first_waybill_per_shipment(bills)
    assert sorted(map(tuple, found.collect())) == [("", "B", "z"), ("S1", "A", "x"), ("S2", "B", "y")]
    steps = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in steps[steps.index("Generate"):]
