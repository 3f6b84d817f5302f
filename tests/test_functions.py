"""Column helpers on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from careflow.functions import contacts, dates, lists, ordering, text


def _one(spark, expr, value, dtype=T.StringType()):
    df = spark.createDataFrame([(value,)], T.StructType([T.StructField("x", dtype)]))
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


def test_strict_dates_and_times(spark):
    assert _one(spark, dates.parse_date, "01/02/2025") == dt.datetime(2025, 2, 1)
    assert _one(spark, dates.parse_date, " 01/02/2025 ") == dt.datetime(2025, 2, 1)
    for bad in ("31/02/2025", "1/2/2025", "2025-02-01", "", None, "01/02/25"):
        assert _one(spark, dates.parse_date, bad) is None, bad
    assert _one(spark, dates.time_seconds, "08:30:15") == 8 * 3600 + 30 * 60 + 15
    for bad in ("8h30", "25:61:00", "24:00:00", "08:60:00", "", None):
        assert _one(spark, dates.time_seconds, bad) is None, bad
    assert _one(spark, dates.parse_datetime, "27/04/2025 18:09:00") == dt.datetime(2025, 4, 27, 18, 9)
    assert _one(spark, dates.parse_datetime, "27/4/2025 18:09:00") is None


def test_phones_emails_and_tax_ids(spark):
    # Phone numbers and tax ids below are made up for the test.
    assert _one(spark, contacts.clean_phone, "+55 (11) 91234-5678") == "11912345678"
    assert _one(spark, contacts.clean_phone, "(11) 3456-7890 ramal 12") == "11345678901" + "2"
    valid = lambda c: contacts.phone_is_valid(contacts.clean_phone(c))
    assert _one(spark, valid, "11 91234-5678") is True
    assert _one(spark, valid, "11 3456-7890") is True
    assert _one(spark, valid, "11 81234-5678") is False
    assert _one(spark, valid, None) is False
    email = contacts.has_usable_email
    assert _one(spark, email, "sem email; ; FULANO@EXEMPLO.COM ") is True
    assert _one(spark, email, "a@b") is False
    assert _one(spark, email, "a@@b.com") is False
    assert _one(spark, email, None) is False
    rows = [("529.982.247-25",), ("111.111.111-11",), ("529.982.247-24",), ("123",), (None,), ("",)]
    df = spark.createDataFrame(rows, "cpf string").select(contacts.cpf_digits("cpf").alias("d"))
    got = [r["ok"] for r in contacts.with_cpf_check(df, "d", "ok").collect()]
    assert got == [True, False, False, False, False, False]


def test_text_helpers(spark):
    assert _one(spark, text.html_escape, 'A & <b> "c"') == "A &amp; &lt;b&gt; &quot;c&quot;"
    assert _one(spark, text.empty_as_null, "") is None
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert df.select(text.concat_skip_null("x", "y", "z").alias("v")).first()["v"] == "ac"
    # Decomposed accent (e + combining acute), composed accent and odd spacing, made up for the test.
    names = spark.createDataFrame([("José  da   Silva",), ("JOSÉ DA SILVA ",), (None,)], "n string")
    keys = [r["k"] for r in names.select(text.name_key("n").alias("k")).collect()]
    assert keys == ["JOSE DA SILVA", "JOSE DA SILVA", None]


def test_ordered_items_keep_order_and_empty_items(spark):
    df = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (1, 3, None), (2, 1, "z")], "g int, o int, v string")
    out = dict(df.groupBy("g").agg(lists.ordered_items([F.col("o")], F.col("v"), ", ").alias("s")).collect())
    assert out == {1: "a, b, , ", 2: "z, "}
    desc = dict(df.groupBy("g").agg(lists.ordered_join([F.col("o")], F.col("v"), "; ", descending=True).alias("s"))
                .collect())
    assert desc[1] == "b; a"


def test_ordered_lookups_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(12)}"  # one key holds 40% of rows
        day = rnd.randrange(30)
        value = None if rnd.random() < 0.3 else rnd.randrange(1000)
        rows.append((key, day, i, value))
    df = spark.createDataFrame(rows, "k string, d int, i int, v int")
    order = [F.col("d"), F.col("i")]
    got_prev = {r["i"]: r["p"] for r in ordering.latest_before(df, ["k"], F.col("d"), order, F.col("v"), "p").collect()}
    got_incl = {r["i"]: r["p"] for r in ordering.latest_before(df, ["k"], F.col("d"), order, F.col("v"), "p",
                                                               inclusive=True).collect()}
    got_next = {r["i"]: r["n"] for r in ordering.earliest_after(df, ["k"], F.col("d"), order, F.col("v"), "n").collect()}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for members in by_key.values():
        members.sort(key=lambda r: (r[1], r[2]))
        for pos, r in enumerate(members):
            before = [m[3] for m in members[:pos] if m[3] is not None]
            after = [m[3] for m in members[pos + 1:] if m[3] is not None]
            assert got_prev[r[2]] == (before[-1] if before else None)
            assert got_incl[r[2]] == (r[3] if r[3] is not None else (before[-1] if before else None))
            assert got_next[r[2]] == (after[0] if after else None)
