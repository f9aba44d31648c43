"""Property tests: no text breaks cleaning, parsing agrees with a plain-Python reading,
and the clean table does not depend on row order, partitioning or later copies."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from deskpulse.config import RAW_TEXT_COLUMNS
from deskpulse.functions import lenient_double, lenient_long
from deskpulse.operators import cleaning
from tests.compare import same_rows
from tests.rows import export_rows

# Texts drawn from the shapes exports contain, plus arbitrary junk.
SHAPES = st.sampled_from([
    "2024-01-02 03:04:05", "02/01/2024 03:04", "2024/01/02", "02-01-2024 03:04", "2024-13-45 00:00:00",
    "N/A", "NULL", "na", "", "  ", "\t", "P1", "critical", " HIGH ", "resolved", "Closed ", "12.5h", "1e400",
    "-1", "2.7", "one", "YES", "no", "ß", "İ", "\n", "'\"", "9" * 25,
])
TEXT = st.one_of(st.none(), SHAPES, st.text(max_size=12))
ROW = st.fixed_dictionaries({c: TEXT for c in RAW_TEXT_COLUMNS})

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=25))
def test_no_text_breaks_cleaning(spark, rows):
    rows = [dict(r, load_seq=i) for i, r in enumerate(rows)]
    clean = cleaning.clean_incidents(export_rows(spark, rows)).collect()
    keys = [r.sys_id for r in clean]
    assert len(keys) == len(set(keys))
    expected = {r["sys_id"] for r in rows if r["sys_id"] is not None and r["sys_id"].strip(" ") != ""}
    assert set(keys) == expected
    for r in clean:
        assert r.priority and r.state and r.category and r.assignment_group
        assert r.sla_breached_recalc in (None, "Yes", "No")


def _py_double(s):
    if s is None or s.strip(" ") == "":
        return None
    m = re.match(r"[ \t\n\x0b\f\r]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)", s, re.ASCII)
    return float(m.group(1)) if m else 0.0


def _py_long(s):
    if s is None or s.strip(" ") == "":
        return 0
    m = re.match(r"[ \t\n\x0b\f\r]*([+-]?\d+)", s, re.ASCII)
    if not m:
        return 0
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else 0


@SETTINGS
@given(st.lists(st.one_of(TEXT, st.from_regex(r"\s*[+-]?\d{0,4}\.?\d{0,3}([eE][+-]?\d{1,3})?\w{0,3}",
                                                fullmatch=True)), min_size=1, max_size=40))
def test_lenient_numbers_match_plain_reading(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(lenient_double("s").alias("d"), lenient_long("s").alias("n")).collect()
    for t, r in zip(texts, got):
        assert r.d == _py_double(t) or (r.d is not None and _py_double(t) is not None
                                        and abs(r.d - _py_double(t)) <= 1e-12 * abs(r.d)), t
        assert r.n == _py_long(t), t


def test_order_partitioning_and_later_copies_do_not_matter(spark):
    rows = []
    for i in range(60):
        rows.append(dict(sys_id=f"k{i % 17}", number=f"INC{i}", opened_at="2024-01-02 03:04:05",
                         resolved_at=f"2024-01-0{2 + i % 5} 03:04:05", priority=["P1", "low", None][i % 3],
                         state="Closed", load_seq=i))
    base = cleaning.clean_incidents(export_rows(spark, rows)).collect()
    shuffled = export_rows(spark, list(reversed(rows))).repartition(7)
    again = cleaning.clean_incidents(shuffled).collect()
    assert same_rows(base, again)[0]
    later = rows + [dict(r, load_seq=r["load_seq"] + 1000, number="LATE") for r in rows]
    with_copies = cleaning.clean_incidents(export_rows(spark, later)).collect()
    assert same_rows(base, with_copies)[0]
