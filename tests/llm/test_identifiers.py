"""Personal identifiers: strict forms against plain patterns, and forms that contexts vouch for. All are made up."""

from __future__ import annotations

import re

import pytest
from corpus import SCHEMA, documents
from hypothesis import given
from hypothesis import strategies as st

from feedloom.llm import identifiers

FORMS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def holds(kind: int, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == 1:
        return all(int(part) <= 255 for part in found.split("."))
    if kind == 2:
        return 14 <= len(digits) <= 19 and sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == 0 or 10 <= len(digits) <= 15


@given(st.lists(st.sampled_from(["a", "b@c", "@", ".", "x@y.z", "1.2.3.4", "256.", "007", "4111 1111 1111 1111", "+49 (30) 123-4567", "-", " ", "+", "_", "é", "0"]), max_size=25))
def test_strict_forms(parts):
    text = "".join(parts)
    want = sorted((m.start(), kind, m.end()) for kind, form in enumerate(FORMS) for m in re.finditer(form, text) if holds(kind, m[0]))
    assert identifiers.strict_identifiers(text) == want


@pytest.mark.parametrize("piece", ["a", "1", "1.", "1 ", "+1", "a.", "a@", "(at)", ":", "a@b."])
def test_long_runs_take_linear_time(piece):
    text = piece * 300_000
    strict = identifiers.strict_identifiers(text)
    assert sum(1 for _ in identifiers._loose_identifiers(text, strict)) <= len(text)


def test_contexts_vouch_for_looser_forms(spark):
    names = ["Ann", "Bo", "Cy", "Di", "Ed", "Flo"]
    texts = [f"{name} says: please reach me at {name}{i}@mail.example or tomorrow" for i, name in enumerate(names)]
    texts += [f"é {name}, my phone is +1 555 010 00{i:02} these days" for i, name in enumerate(names)]
    texts += ["You may reach me at gus (at) mail (dot) example today", "my phone is 555-0142, call", "Is 555-0142 yours?",
              "the year 1999-2000 at a glance", "we met at noon, at 10:30, and at home"]
    odd = [None, "", " ", "\n5"]
    docs = spark.createDataFrame(list(enumerate(texts + odd)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"]:s["end"]], s["learned"]) for s in r["spans"]]
             for r in identifiers.find_identifiers(docs).collect()}
    n = 2 * len(names)
    assert all(len(found[i]) == 1 and not found[i][0][2] for i in range(n))
    assert found[n] == [("email", "gus (at) mail (dot) example", True)]
    assert found[n + 1] == found[n + 2] == [("phone", "555-0142", True)]
    assert [found[i] for i in range(n + 3, len(texts) + len(odd))] == [[]] * (2 + len(odd))


def test_odd_rows_and_no_identifiers(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    rows = identifiers.find_identifiers(docs.withColumn("spans", docs["text"])).collect()
    assert len(rows) == len(documents()) and not any(r["spans"] for r in rows)
    assert identifiers.find_identifiers(docs.limit(0)).count() == 0
