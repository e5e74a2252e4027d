"""Persons found in contact records, against a comparison of all pairs."""

from __future__ import annotations

import re

import pytest

from claimforge.operators.people import match_people, name_form


def _near(a: str, b: str) -> bool:
    """Equal, or one character inserted, removed or replaced."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def _persons(records: list[tuple]) -> set[frozenset]:
    ways = [({(email or "").lower()} - {""}, {re.sub("[^0-9]", "", phone or "")} - {""}) for _, email, phone, _ in records]
    forms = [name_form(record[0]) for record in records]
    root = list(range(len(records)))

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(records)):
        for j in range(i):
            if any(x & y for x, y in zip(ways[i], ways[j])) and forms[i] and forms[j] and _near(forms[i], forms[j]):
                root[top(i)] = top(j)
    groups: dict[int, set] = {}
    for i, record in enumerate(records):
        groups.setdefault(top(i), set()).add(record)
    return set(map(frozenset, groups.values()))


def _check(found) -> None:
    groups: dict[int, set] = {}
    rows = [tuple(r) for r in found.collect()]
    for *record, person, _ in rows:
        groups.setdefault(person, set()).add(tuple(record))
    assert set(map(frozenset, groups.values())) == _persons([row[:4] for row in rows])
    assert all(row[5] == len(groups[row[4]]) for row in rows)


def test_name_forms():
    assert name_form("Thorne, Hiroko") == name_form("Hiroko  THORNE") == "hiroko thorne"
    assert name_form("José Ñuñez-Ünal") == "jose nunez unal" and name_form("--") is None and name_form("") is None


def test_persons_of_made_up_records(spark):
    records = [("Ann Lee", "a@x", None, "1"), ("Lee Ann", "A@X", None, "2"), ("Lee Anne", "b@x", "55-5", None), ("Ane Lee", "a@x", "555", None),
               ("Bob", "a@x", None, None), ("Rob", "a@x", None, None), ("Rb", "a@x", None, None), ("Xb", "a@x", None, None),
               ("acb", "q@x", None, None), ("bca", "q@x", None, None), ("Ann Lee", None, "-", None), ("Ann Lee", "", "", None),
               (None, "a@x", "555", None), ("--", "a@x", None, None), ("!!", "a@x", None, None), ("é", "z@x", None, None), ("f", "z@x", None, None),
               ("n" * 300, "n@x", None, None), ("n" * 299, "n@x", None, None)]
    table = spark.createDataFrame(records + records[:2], "name string, email string, phone string, address string")
    _check(match_people(table))
    assert match_people(table.limit(0)).count() == 0
