"""File sources round-trip through a fresh temporary folder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from claimforge.sources import files as src
from claimforge.sources.tables import read_table, stream_path

CONTACTS = StructType([StructField(n, StringType()) for n in
                       ["Name", "Email", "Phone", "Address"]])


def _write(folder, name, text, newline=""):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline=newline) as fh:
        fh.write(text)
    return path


def test_positional_load_keeps_empty_as_null(spark, tmp_out):
    # Made-up contact rows for the test.
    _write(tmp_out, "c.csv", 'Name,Email,Phone,Address\r\nAnn,,555-0100,"1 Elm St, Rye"\r\n')
    rows = src.load_delimited(spark, tmp_out, CONTACTS).collect()
    assert [tuple(r) for r in rows] == [("Ann", None, "555-0100", "1 Elm St, Rye")]


def test_rejects_within_and_above_budget(spark, tmp_out):
    # Made-up rows: ten good ones, then 10 and 11 rows with a missing field.
    good = "".join(f"n{i},e{i},p{i},a{i}\n" for i in range(10))
    bad10 = "".join(f"x{i},y{i}\n" for i in range(10))
    _write(tmp_out, "ok.csv", "Name,Email,Phone,Address\n" + good + bad10)
    loaded, rejects = src.load_with_rejects(spark, f"{tmp_out}/ok.csv", CONTACTS)
    assert loaded.count() == 10 and rejects.count() == 10
    _write(tmp_out, "bad.csv", "Name,Email,Phone,Address\n" + good + bad10 + "z,z\n")
    with pytest.raises(src.TooManyRejects):
        src.load_with_rejects(spark, f"{tmp_out}/bad.csv", CONTACTS)


def test_typed_fields_that_do_not_parse_are_rejects(spark, tmp_out):
    schema = StructType([StructField("id", IntegerType()), StructField("name", StringType())])
    _write(tmp_out, "t.csv", "id,name\n1,a\nx,b\n")
    loaded, rejects = src.load_with_rejects(spark, f"{tmp_out}/t.csv", schema)
    assert [tuple(r) for r in loaded.collect()] == [(1, "a")]
    assert [r.record for r in rejects.collect()] == ["x,b"]


def test_raw_files_and_id_lists(spark, tmp_out):
    text = "\ufeffClaim_ud\r\n 20250101P000001 \r\n\r\nCLAIM_UD\r\n20250101P000002"
    _write(tmp_out, "claim_ids_1.csv", text)
    raw = src.read_raw_files(spark, tmp_out).collect()[0]
    assert raw.content == text and raw.chars == len(text)
    ids = [r.claim_ud for r in src.load_id_list_files(spark, tmp_out).collect()]
    assert ids == ["20250101P000001", "20250101P000002"]


def test_lines_of_large_files_are_read_in_blocks(spark, tmp_out):
    # Made-up lines; other break characters inside them, and breaks on the border of two blocks.
    lines = {"crlf.txt": ("\r\n", ["\ufeffhead", " a\nb ", "", "c\rd"] + [f"é{i}" for i in range(500)]),
             "lf.txt": ("\n", ["head", "x\ry", "  ", "z"] + ["ab"] * 400), "cr.txt": ("\r", ["head", "1", "2"]),
             "one [x].txt": ("\n", ["head only"]), "none.txt": ("\n", [""])}
    for name, (sep, texts) in lines.items():
        _write(tmp_out, name, sep.join(texts) + (sep if name == "lf.txt" else ""))
    want = sorted((name, i, text.strip(" ")) for name, (_, texts) in lines.items()
                  for i, text in enumerate(texts, 1) if i > 1 and text.strip(" "))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        for block in (7, 1 << 26):
            got = src.split_lines_of_files(spark, tmp_out, block_bytes=block)
            assert sorted(tuple(r) for r in got.collect()) == want
        assert src.load_id_list_files(spark, f"{tmp_out}/lf.txt").count() == 403
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_read_table_pushes_columns_and_filter(spark, tmp_out):
    from pyspark.sql import functions as F
    spark.range(10).selectExpr("id", "id * 2 AS two", "'x' AS pad").write.parquet(
        f"{tmp_out}/t")
    df = read_table(spark, f"{tmp_out}/t", ["id", "two"], F.col("id") >= 7)
    assert sorted(tuple(r) for r in df.collect()) == [(7, 14), (8, 16), (9, 18)]


def test_stream_path_for_single_file_table(spark, tmp_out):
    spark.range(3).write.parquet(f"{tmp_out}/folder")
    assert stream_path(spark, f"{tmp_out}/folder") == f"{tmp_out}/folder"
    single = [f for f in os.listdir(f"{tmp_out}/folder") if f.endswith(".parquet")][0]
    p = f"{tmp_out}/folder/{single}"
    assert stream_path(spark, p).endswith("parque[t]")


def test_broadcast_check_sees_a_grown_dimension(spark, tmp_out):
    from claimforge.sources.tables import bounded_broadcast
    path = f"{tmp_out}/dim"

    def hinted():
        df = bounded_broadcast(spark.read.parquet(path), max_rows=10)
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    spark.range(3).write.parquet(path)
    assert hinted()
    spark.range(30).write.mode("append").parquet(path)
    assert not hinted()


def test_broadcast_check_sees_a_file_replaced_in_place(spark, tmp_out):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from claimforge.sources.tables import bounded_broadcast
    path = f"{tmp_out}/networks.parquet"

    def hinted():
        df = bounded_broadcast(spark.read.parquet(path), max_rows=10)
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    pq.write_table(pa.table({"id": list(range(3))}), path)
    assert hinted()
    pq.write_table(pa.table({"id": list(range(30))}), path)
    assert not hinted()
