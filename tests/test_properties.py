"""Property tests: CSV quoting and XML escaping round-trip; claim history against brute force."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from claimforge.functions.formatting import csv_line
from claimforge.functions.text import csv_fields
from claimforge.operators import queues as qu

# Text without line breaks or characters XML 1.0 cannot carry.
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), min_size=1,
               max_size=30)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(TEXT, min_size=1, max_size=5))
def test_csv_line_round_trips(spark, values):
    df = spark.createDataFrame([tuple(values)], [f"c{i}" for i in range(len(values))])
    line = df.select(csv_line([F.col(c) for c in df.columns]).alias("l"))
    back = line.select(csv_fields(F.col("l")).alias("f")).collect()[0]["f"]
    assert back == values


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(TEXT)
def test_command_user_round_trips(spark, user):
    claims = spark.createDataFrame([(42,)], "claim_id long")
    body = qu.clear_commands(claims, user, user + "!").collect()[0]["body"]
    root = ET.fromstring(body.encode("utf-8"))
    assert root.find("Username").text == user
    assert root.find("SecurityUserCredential").text == user + "!"


def _history_by_hand(queue, lines, keys, overrides):
    """Brute-force claim network history over plain tuples."""
    claim_of_line = {}
    for line_id, claim in lines:
        claim_of_line.setdefault(line_id, []).append(claim)
    last_change = {}
    for key_id, line_id in keys:
        for o_key, modified in overrides:
            if o_key != key_id or modified is None or key_id is None:
                continue
            for claim in claim_of_line.get(line_id, []) if line_id is not None else []:
                if claim is not None and any(q[0] == claim for q in queue):
                    last_change[claim] = max(last_change.get(claim, modified), modified)
    groups = {}
    for claim, ark, arko, expected, pending, at in queue:
        g = groups.setdefault((claim, at, expected, arko if arko is not None else ark), [0, 0])
        g[0] += 1
        g[1] += pending is True
    out = set()
    for (claim, at, expected, logged), (n, pend) in groups.items():
        times = [q[5] for q in queue if q[0] == claim and q[5] is not None]
        last = max(times) if times else None
        change = last_change.get(claim)
        repaired = change is not None and at is not None and change >= at
        again = None if at is None or last is None else at < last
        out.add((claim, at, expected, logged, n, pend, change, repaired, again))
    return out


CLAIM = st.one_of(st.none(), st.integers(1, 3))
DAY = st.one_of(st.none(), st.integers(1, 4).map(lambda d: dt.datetime(2026, 1, d)))
NAME = st.one_of(st.none(), st.sampled_from(["A", "B"]))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(CLAIM, NAME, NAME, NAME, st.one_of(st.none(), st.booleans()), DAY),
                min_size=1, max_size=8),
       st.lists(st.tuples(st.integers(1, 4), CLAIM), max_size=5),
       st.lists(st.tuples(st.integers(1, 5), st.integers(1, 4)), max_size=5),
       st.lists(st.tuples(st.integers(1, 5), DAY), max_size=6))
def test_claim_history_equals_brute_force(spark, queue, lines, keys, overrides):
    got = qu.claim_network_history(
        spark.createDataFrame(queue, "claim_id long, ark_network string, arko_network string, "
                                     "expected_network string, to_process boolean, "
                                     "created_date timestamp_ntz"),
        spark.createDataFrame(lines, "claim_procedure_id long, claim_id long"),
        spark.createDataFrame(keys, "adjudication_result_key_id long, claim_procedure_id long"),
        spark.createDataFrame(overrides,
                              "adjudication_result_key_id long, modified_date timestamp_ntz"))
    assert {tuple(r) for r in got.collect()} == _history_by_hand(queue, lines, keys, overrides)
