"""Amounts contract checks against reference SQL; identity numbering properties."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter, functions as F
from claimforge.queries import quality as q
from tests.conftest import assert_same_rows, data_dir, rows_of, sql_rows

CASES = [
    (q.amount_column_violations, q.AMOUNT_COLUMN_VIOLATIONS_SQL),
    (q.duplicate_amount_keys, q.DUPLICATE_AMOUNT_KEYS_SQL),
    (q.duplicate_amount_lines, q.DUPLICATE_AMOUNT_LINES_SQL),
    (q.orphan_amount_rows, q.ORPHAN_AMOUNT_ROWS_SQL),
    (q.assign_amount_identity, q.ASSIGN_AMOUNT_IDENTITY_SQL),
    (q.amounts_contract_check, q.AMOUNTS_CONTRACT_CHECK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    source = data_dir(folder)
    assert_same_rows(rows_of(job(spark, source)), sql_rows(source, sql))


def test_contract_check_fills_omitted_columns(spark, sf001, tmp_out):
    folder = f"{tmp_out}/delivery"
    delivered = spark.read.parquet(f"{sf001}/result_amounts.parquet")
    for name, rows in {"claim_lines": spark.read.parquet(f"{sf001}/claim_lines.parquet"),
                       "result_amounts": delivered.drop("created_date", "created_user_name",
                                                        "net_payment")}.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    full = dict(rows_of(q.amounts_contract_check(spark, sf001, f"{tmp_out}/full")))
    part = dict(rows_of(q.amounts_contract_check(spark, folder, f"{tmp_out}/part")))
    assert part["accepted"] >= full["accepted"] > 0
    kept = spark.read.parquet(f"{tmp_out}/part/checked/status=accepted")
    assert kept.filter("created_date IS NULL OR created_user_name IS NULL").isEmpty()
    assert kept.filter("net_payment IS NOT NULL").isEmpty()
    broken = q.amount_column_violations(spark, folder)
    assert broken.filter(F.col("column_name").startswith("created_")).isEmpty()


def test_contract_check_writes_both_outcomes_without_a_sort(spark, sf001, tmp_out, monkeypatch):
    name, open_files = "spark.sql.maxConcurrentOutputFileWriters", []
    before, write = spark.conf.get(name), DataFrameWriter.parquet

    def recorded(self, path, *args, **options):
        open_files.append(int(spark.conf.get(name)))
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    q.amounts_contract_check(spark, sf001, f"{tmp_out}/checked")
    assert open_files == [2] and spark.conf.get(name) == before
