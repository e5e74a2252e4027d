"""Hand-built claims, one per reconciliation rule, with the claims each step must return.

All names, codes and ids are made up for the test. Every claim is eligible and has
one line and one result key. Code 'A' maps to network 9, 'C' to 13, 'X' is
unmapped; result code 100 is ordinary and 1470 excluded.
"""

from __future__ import annotations

import datetime as dt

import pytest

from claimforge.operators import reconcile as rc

NOW = dt.datetime(2026, 6, 30, 12, 0, 0)
SINCE = dt.datetime(2026, 1, 1)
CHANGED = dt.datetime(2026, 6, 30, 8, 0, 0)

# claim: (repriced code, base network, override network or 'none'/'null', codes)
CASES = {
    1: ("A", 9, "none", [100]),
    2: ("A", 8, "none", [100]),
    3: ("A", 8, 9, [100]),
    4: ("A", 9, 8, [100]),
    5: ("A", 8, "none", [1470, 100]),
    6: ("A", 9, 8, [1470, 100]),
    7: ("A", 9, 8, []),
    8: ("A", None, "none", [100]),
    9: ("X", 8, "none", [100]),
    10: ("A", 8, "null", [100]),
    11: ("C", 8, "none", [100]),
    12: ("C", 8, 8, [100]),
    13: ("A", 8, "none", [1470]),
}
EXPECTED = {
    "line": {2, 4, 7, 10, 11, 12},
    "insert": {2, 8, 11},
    "update": {4, 6, 12},
    "legacy_claims": {2, 4, 5, 6, 8, 9, 10, 11, 12},
    "legacy_insert": {2, 5, 8, 11, 13},
    "legacy_update": {4, 6, 7, 10, 12},
}


@pytest.fixture(scope="module")
def tables(spark):
    claims, lines, keys, overrides, codes = [], [], [], [], []
    for cid, (code, base, over, cl) in CASES.items():
        claims.append((cid, f"U{cid}", code, 1, CHANGED, "editor"))
        lines.append((cid * 10, cid, 1, False))
        keys.append((cid * 100, cid * 10, base))
        if over != "none":
            overrides.append((cid * 100, None if over == "null" else over, 7, 1, 1, "old",
                              dt.datetime(2025, 1, 1), "old", dt.datetime(2025, 1, 1), True))
        codes += [(cid, c) for c in cl]
    s = spark.createDataFrame
    return rc.ReconTables(
        claims=s(claims, "claim_id long, claim_ud string, repriced_network string, "
                         "adjudication_status_id int, modified_date timestamp_ntz, "
                         "modified_user_name string"),
        claim_lines=s(lines, "claim_procedure_id long, claim_id long, claim_line_sequence int, "
                             "is_negated boolean"),
        result_keys=s(keys, "adjudication_result_key_id long, claim_procedure_id long, "
                            "provider_network_id int"),
        overrides=s(overrides, ", ".join(
            ["adjudication_result_key_id long", "provider_network_id int",
             "network_level_id int", "network_reason_id int", "level_reason_id int",
             "created_user_name string", "created_date timestamp_ntz",
             "modified_user_name string", "modified_date timestamp_ntz", "active boolean"])),
        networks=s([(8, "Net Eight"), (9, "Net Nine"), (13, "Net Thirteen")],
                   "provider_network_id int, provider_network_nm string"),
        network_map=s([("A", 9, "NET NINE "), ("c", 13, "Net Thirteen")],
                      "repriced_network string, provider_network_id int, "
                      "provider_network_nm string"),
        claim_codes=s(codes, "claim_id long, result_code_id int"),
        result_codes=s([(100,), (1470,)], "result_code_id int"),
    )


def claims_of(df, tables, key="adjudication_result_key_id"):
    if "claim_id" in df.columns:
        return {r.claim_id for r in df.collect()}
    return {r[key] // 100 for r in df.select(key).collect()}


def test_current_detection(tables):
    assert claims_of(rc.line_mismatches(tables, since=SINCE), tables) == EXPECTED["line"]


def test_current_insert(tables):
    rows = rc.missing_overrides(tables, since=SINCE, user="u", now=NOW).collect()
    assert {r.adjudication_result_key_id // 100 for r in rows} == EXPECTED["insert"]
    level = {r.adjudication_result_key_id // 100: r.network_level_id for r in rows}
    assert level[2] == 2 and level[11] is None


def test_current_update(tables):
    rows = rc.correct_overrides(tables, since=SINCE).collect()
    assert {r.adjudication_result_key_id // 100 for r in rows} == EXPECTED["update"]
    fixed = {r.adjudication_result_key_id // 100: r for r in rows}
    assert fixed[12].provider_network_id == 13 and fixed[12].network_level_id == 7
    assert fixed[4].provider_network_id == 9 and fixed[4].network_level_id == 2
    assert fixed[4].created_user_name == "old" and fixed[4].network_reason_id == 3


def test_legacy_detection(tables):
    got = rc.claim_mismatches(tables, now=NOW)
    assert claims_of(got, tables) == EXPECTED["legacy_claims"]
    unmapped = [r for r in got.collect() if r.claim_id == 9][0]
    assert unmapped.expected_network is None and unmapped.modified_user_name == "editor"


def test_legacy_insert(tables):
    rows = rc.missing_overrides_legacy(tables, now=NOW, user="u").collect()
    assert {r.adjudication_result_key_id // 100 for r in rows} == EXPECTED["legacy_insert"]


def test_legacy_update(tables):
    rows = rc.correct_overrides_legacy(tables, now=NOW).collect()
    assert {r.adjudication_result_key_id // 100 for r in rows} == EXPECTED["legacy_update"]


def test_ineligible_copies_are_skipped(tables, spark):
    from pyspark.sql import functions as F
    old = tables.claims.withColumn("modified_date", F.lit("2020-01-01").cast("timestamp_ntz"))
    assert rc.line_mismatches(tables.with_claims(old), since=SINCE).count() == 0
    closed = tables.claims.withColumn("adjudication_status_id", F.lit(4))
    assert rc.line_mismatches(tables.with_claims(closed), since=SINCE).count() == 0
    unknown = tables.claims.withColumn("adjudication_status_id", F.lit(None).cast("int"))
    assert rc.line_mismatches(tables.with_claims(unknown), since=SINCE).count() == 0
    at_cutoff = tables.claims.withColumn("modified_date", F.lit(SINCE))
    assert claims_of(rc.line_mismatches(tables.with_claims(at_cutoff), since=SINCE),
                     tables) == EXPECTED["line"]


def test_update_can_use_the_detection_exclusion(tables):
    from claimforge.rules import Rules
    rows = rc.correct_overrides(tables, Rules(update_uses_exclusion=True), since=SINCE).collect()
    assert {r.adjudication_result_key_id // 100 for r in rows} == {4, 7, 12}
