"""Loading amounts deliveries: hand-made rows, repeated loads, what a load writes."""

from __future__ import annotations

import datetime as dt
import decimal
import os

from pyspark.sql import functions as F

from claimforge.contracts import AMOUNTS
from claimforge.plans.delivery_load import DeliveryLoad, load_delivery, stored_rows

NOW = dt.datetime(2026, 1, 2, 3, 4, 5)


def _load(spark, path, load_id, rows, **options):
    """Rows: delivered id, line, plan iteration, active, payment; the lines 1 to 9 exist."""
    rows = [(*row[:4], None if row[4] is None else decimal.Decimal(row[4])) for row in rows]
    delivery = spark.createDataFrame(rows, "adjudication_result_amount_id long, claim_procedure_id long, "
                                           "plan_iteration_index int, active boolean, net_payment decimal(25,4)")
    lines = spark.range(1, 10).withColumnRenamed("id", "claim_procedure_id")
    return load_delivery(delivery, AMOUNTS, lines, "claim_procedure_id", path, load_id, "loader", NOW, **options)


def _rows(spark, path, *columns, status="loaded"):
    return sorted(tuple(r) for r in stored_rows(spark, AMOUNTS, path, status).select(*columns).collect())


def test_rows_load_or_are_set_aside_with_all_reasons(spark, tmp_out):
    ids = ("delivered_id", "adjudication_result_amount_id")
    first = [(30, 1, 1, True, 5), (10, 2, 1, True, None), (20, 3, None, None, 1), (40, 99, 1, True, 1),
             (20, 4, 1, False, 2), (20, 4, 1, False, 2), (50, 5, 1, True, 10**16)]
    assert _load(spark, tmp_out, "a", first) == DeliveryLoad(4, 3)
    assert [number for _, number in _rows(spark, tmp_out, *ids)] == [1, 2, 3, 4]
    assert [i for i, _ in _rows(spark, tmp_out, *ids)] == [10, 20, 20, 30]
    assert _rows(spark, tmp_out, "delivered_id", "reasons", status="rejected") == [
        (20, ["plan_iteration_index not_null", "active not_null"]), (40, ["claim_procedure_id orphan"]),
        (50, ["net_payment decimal_range"])]
    stored = stored_rows(spark, AMOUNTS, tmp_out)
    assert stored.columns[:94] == [c.name for c in AMOUNTS.columns]
    assert {tuple(r) for r in stored.select("created_user_name", "modified_date").collect()} == {("loader", NOW)}


def test_a_load_adds_to_the_table_and_a_repeated_one_replaces_itself(spark, tmp_out):
    _load(spark, tmp_out, "a", [(1, 1, 1, True, 1), (2, 1, 1, True, 1)])
    before = {name: os.path.getmtime(os.path.join(folder, name)) for folder, _, names in os.walk(tmp_out)
              for name in names}
    for _ in range(2):
        _load(spark, tmp_out, "b", [(1, 2, 1, True, 1), (7, 3, 1, True, 1)])
        assert _rows(spark, tmp_out, "run_id", "adjudication_result_amount_id") == [
            ("a", 1), ("a", 2), ("b", 3), ("b", 4)]
    after = {name: os.path.getmtime(os.path.join(folder, name)) for folder, _, names in os.walk(tmp_out)
             for name in names}
    assert before.items() <= after.items()
    assert _load(spark, tmp_out, "c", []) == DeliveryLoad(0, 0)
    assert _load(spark, tmp_out, "d", [(5, 1, 1, True, 1)], start_after=100) == DeliveryLoad(1, 0)
    assert stored_rows(spark, AMOUNTS, tmp_out).agg(F.max("adjudication_result_amount_id")).first()[0] == 101
