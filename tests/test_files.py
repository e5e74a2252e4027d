"""Uploaded-file jobs: reference SQL where DuckDB can state them, else a brute-force parser."""

from __future__ import annotations

import collections
import re

import pyarrow.parquet as pq
import pytest

from claimforge.operators import files as fl


def parse_csv_line(line: str) -> list:
    """Character-by-character CSV split: quotes open only at a field start."""
    fields, i = [], 0
    while True:
        if i < len(line) and line[i] == '"':
            j, buf = i + 1, []
            while j < len(line):
                if line[j] == '"' and j + 1 < len(line) and line[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif line[j] == '"':
                    break
                else:
                    buf.append(line[j])
                    j += 1
            if j < len(line) and (j + 1 == len(line) or line[j + 1] == ","):
                fields.append("".join(buf))
                i = j + 1
            else:
                k = line.find(",", i)
                k = len(line) if k < 0 else k
                fields.append(line[i:k])
                i = k
        else:
            k = line.find(",", i)
            k = len(line) if k < 0 else k
            fields.append(line[i:k])
            i = k
        if i >= len(line):
            break
        i += 1
        if i == len(line):
            fields.append("")
            break
    return [f if f != "" else None for f in fields]


def expected_records(folder):
    rows = pq.read_table(f"{folder}/upload_files.parquet").to_pylist()
    out = []
    for r in rows:
        if not r["file_name"].startswith("contacts_"):
            continue
        text = r["content"][1:] if r["content"].startswith("\ufeff") else r["content"]
        for n, line in enumerate(re.split(r"\r\n|\n|\r", text), start=1):
            if n == 1 or line == "":
                continue
            f = parse_csv_line(line)
            good = len(f) == 4 and all(x is None or len(x) <= 255 for x in f)
            out.append((r["file_name"], r["received_at"], n, good, tuple(f)))
    return out


def test_files_of_one_name_and_time_are_reported_each(spark):
    # Made-up contact lists: equal counts in different files, and one file received twice.
    texts = ["h\na,b,c,d\nx", "h\ne,f,g,h\ny", "h\ne,f,g,h\ny", "h", "", "h\n" + "bad\n" * 11]
    files = spark.createDataFrame([("contacts_1.csv", text) for text in texts], "file_name string, content string") \
        .selectExpr("file_name", "timestamp_ntz'2026-01-01 00:00:00' AS received_at", "content")
    parsed = fl.parsed_contacts(files)
    got = [(r.loaded, r.rejected, r.status) for r in fl.contact_file_status(parsed).collect()]
    assert sorted(got) == [(0, 0, "loaded"), (0, 0, "loaded"), (0, 11, "failed"), (1, 1, "loaded"), (1, 1, "loaded")]
    assert fl.load_contacts(fl.loadable_files(parsed)).count() == 3
    assert sorted(r.line for r in fl.contact_rejects(parsed).collect()) == ["bad"] * 11 + ["x", "y", "y"]


def test_id_list_edge_cases(spark):
    # Lines 'h', ' a ', blank, 'h', 'a': id load keeps a, a; line split keeps a, h, a.
    df = spark.createDataFrame([("claim_ids_x.csv", "h\r\n a \r\n\r\nh\r\na")],
                               "file_name string, content string").selectExpr(
        "file_name", "timestamp_ntz'2026-01-01 00:00:00' AS received_at", "content")
    assert [r.claim_ud for r in fl.load_id_list(df).collect()] == ["a", "a"]
    assert [r.line for r in fl.split_lines(df).orderBy("line_number").collect()] == [
        "a", "h", "a"]


def test_line_ending_example(spark):
    df = spark.createDataFrame([("f", "a\r\nb\nc")], "file_name string, content string") \
        .selectExpr("file_name", "timestamp_ntz'2026-01-01 00:00:00' AS received_at", "content")
    r = fl.line_ending_profile(df).collect()[0]
    assert (r.length, r.crlf, r.lf, r.cr, r.style) == (6, 1, 2, 1, "CRLF")


def test_csv_fields_quoting(spark):
    line = 'Ann,"a,b","say ""hi""",'
    df = spark.createDataFrame([(line,)], "line string")
    from claimforge.functions.text import csv_fields
    from pyspark.sql import functions as F
    got = df.select(csv_fields(F.col("line")).alias("f")).collect()[0]["f"]
    assert got == ["Ann", "a,b", 'say "hi"', None] == parse_csv_line(line)
