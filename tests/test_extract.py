"""Claim extracts: rows against SQL; formatting, CSV lines and files against Python."""

from __future__ import annotations

import decimal
import os

import pytest

from claimforge.operators import extract as ex
from claimforge.queries import extract as q
from tests.conftest import assert_same_rows, data_dir, rows_of, sql_rows


def money(v):
    if v is None:
        return ""
    return format(decimal.Decimal(v).quantize(decimal.Decimal("0.01"),
                                               rounding=decimal.ROUND_HALF_UP), ",.2f")


def text(v):
    if v is None:
        return ""
    if isinstance(v, bool):
        return "1" if v else "0"
    if isinstance(v, decimal.Decimal):
        return money(v)
    return str(v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_match_sql(spark, folder):
    source = data_dir(folder)
    assert_same_rows(rows_of(q.claim_extract_rows(spark, source)),
                     sql_rows(source, q.CLAIM_EXTRACT_ROWS_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lines_match_python(spark, folder):
    source = data_dir(folder)
    rows = sql_rows(source, q.CLAIM_EXTRACT_ROWS_SQL)
    header = ",".join(f'"{c}"' for c in ex.EOB_COLUMNS)
    by_claim = {}
    for r in rows:
        by_claim.setdefault(r[0], []).append(r)
    expected = []
    for ud, rs in by_claim.items():
        expected.append((ud, 1, header))
        rs.sort(key=lambda r: (r[1], r[2], (r[4] is not None, r[4]), r[5]))
        for n, r in enumerate(rs, start=2):
            expected.append((ud, n, ",".join('"' + text(v).replace('"', '""') + '"' for v in r)))
    assert_same_rows(rows_of(q.extract_csv_lines(spark, source)), expected)
    formatted = rows_of(q.format_extract_values(spark, source))
    assert_same_rows(formatted, [tuple(text(v) for v in r) for r in rows])


def test_format_example(spark):
    df = spark.createDataFrame(
        [(decimal.Decimal("1234.125"), True, None, 'a"b', decimal.Decimal("-1234567.005"))],
        "m decimal(19,4), f boolean, n string, s string, neg decimal(19,4)")
    line = ex.extract_lines(df.selectExpr("'X' AS claim_ud", "*"), order=["m"]) \
        .filter("line_number = 2").collect()[0].line
    assert line == '"X","1,234.13","1","","a""b","-1,234,567.01"'


def test_files_per_claim(spark, sf001, tmp_out):
    written = {r.claim_ud: r for r in
               q.write_claim_extract_files(spark, sf001, output_dir=tmp_out).collect()}
    lines = {}
    for r in q.extract_csv_lines(spark, sf001).collect():
        lines.setdefault(r.claim_ud, []).append((r.line_number, r.line))
    assert set(written) == set(lines)
    assert sorted(f for f in os.listdir(tmp_out) if f.endswith(".csv")) == sorted(
        f"{ud}.csv" for ud in lines)
    for ud, ls in lines.items():
        with open(os.path.join(tmp_out, f"{ud}.csv"), encoding="utf-8", newline="") as fh:
            body = fh.read()
        assert body == "".join(t + "\r\n" for _, t in sorted(ls))
        assert written[ud].lines == len(ls)


def test_existing_files_are_never_replaced(spark, sf001, tmp_out):
    uds = sorted({r.claim_ud for r in q.extract_csv_lines(spark, sf001).collect()})
    with open(os.path.join(tmp_out, "notes.txt"), "w") as fh:
        fh.write("kept")
    first = q.write_claim_extract_files(spark, sf001, output_dir=tmp_out).count()
    assert first == len(uds)
    with open(os.path.join(tmp_out, "notes.txt")) as fh:
        assert fh.read() == "kept"
    with open(os.path.join(tmp_out, f"{uds[0]}.csv"), "w") as fh:
        fh.write("older extract")
    with pytest.raises(Exception, match="FileExistsError"):
        q.write_claim_extract_files(spark, sf001, output_dir=tmp_out).count()
    with open(os.path.join(tmp_out, f"{uds[0]}.csv")) as fh:
        assert fh.read() == "older extract"
    assert not [f for f in os.listdir(tmp_out) if f.startswith("_run-") or f.endswith(".tmp")]


def test_partition_retry_replaces_only_its_own_files(tmp_out):
    import pandas as pd
    from claimforge.sinks.files import partition_writer

    def batches(text):
        return iter([pd.DataFrame({"_key": ["A", "A", "B"], "line": [text, "2", "3"]})])

    write = partition_writer(f"file:{tmp_out}", "run1", "claim_ud", ".csv", "\r\n")
    first = next(write(batches("first"), partition_id=0))
    assert sorted(first.file_name) == ["A.csv", "B.csv"]
    # A retry of partition 0 after its files were published replaces them.
    next(write(batches("retry"), partition_id=0))
    with open(os.path.join(tmp_out, "A.csv"), encoding="utf-8", newline="") as fh:
        assert fh.read() == "retry\r\n2\r\n"
    # Another partition whose target already existed before it checked fails unpublished.
    with pytest.raises(FileExistsError):
        next(write(iter([pd.DataFrame({"_key": ["B", "C"], "line": ["x", "y"]})]),
                   partition_id=1))
    assert not os.path.exists(os.path.join(tmp_out, "C.csv"))
    with open(os.path.join(tmp_out, "B.csv"), encoding="utf-8", newline="") as fh:
        assert fh.read() == "3\r\n"
    assert not [f for f in os.listdir(tmp_out) if f.endswith(".tmp")]


def test_rename_refuses_existing_target(spark, tmp_out):
    from claimforge.sinks import fs
    for name in ("a", "b"):
        with open(os.path.join(tmp_out, name), "w") as fh:
            fh.write(name)
    with pytest.raises(FileExistsError):
        fs.rename(spark, os.path.join(tmp_out, "a"), os.path.join(tmp_out, "b"))
    with open(os.path.join(tmp_out, "b")) as fh:
        assert fh.read() == "b"


def test_end_to_end_reports_missing_numbers(spark, sf001, tmp_out):
    result = {r.claim_ud: r for r in q.claim_eob_extract(spark, sf001, output_dir=tmp_out)
              .collect()}
    files = set(os.listdir(os.path.join(tmp_out, "files")))
    for ud, r in result.items():
        assert r.found == (f"{ud}.CSV" in {f.upper() for f in files})
        assert (r.lines > 0) == r.found


SQL_CASES = [
    (q.format_extract_values, q.FORMAT_EXTRACT_VALUES_SQL),
    (q.extract_csv_lines, q.EXTRACT_CSV_LINES_SQL),
    (q.write_claim_extract_files, q.WRITE_CLAIM_EXTRACT_FILES_SQL),
    (q.claim_eob_extract, q.CLAIM_EOB_EXTRACT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, folder, job, sql):
    source = data_dir(folder)
    assert_same_rows(rows_of(job(spark, source)), sql_rows(source, sql))
