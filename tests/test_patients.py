"""Patient timelines, merged registers and replies applied to the schedule, on tables made up for the test and on the test tables."""

from __future__ import annotations

import os
import random
import tempfile
import unicodedata
from collections import defaultdict
from datetime import datetime, timedelta
from careflow.operators import patients
from careflow.operators.staging_quality import staging_key_guard
from careflow.plans import jobs, runs
from careflow.sources.tables import read_table


def name_key(name):
    plain = "".join(c for c in unicodedata.normalize("NFKD", name or "") if not unicodedata.combining(c))
    return " ".join(plain.upper().split())


def test_merge_matches_a_plain_version(spark, sf0001):
    t = {n: read_table(spark, sf0001, n) for n in ("pessoa", "atendimento", "agenda_cliente")}
    people = defaultdict(list)
    for r in t["pessoa"].collect():
        key = name_key(r.nm_pessoa)
        people[(key, r.dt_nascimento) if key and r.dt_nascimento else r.cd_pessoa].append(r)
    count = lambda n: {r.cd_pessoa: r["count"] for r in t[n].groupBy("cd_pessoa").count().collect()}
    stays, booked = count("atendimento"), count("agenda_cliente")
    want = set()
    for rows in people.values():
        newest = sorted(rows, key=lambda r: (r.dt_atualizacao or datetime.min, -r.cd_pessoa), reverse=True)
        field = lambda c: next((r[c] for r in newest if r[c] is not None and r[c] != 0 and str(r[c]).strip()), None)
        want.add((min(r.cd_pessoa for r in rows), len(rows), *map(field, patients.MERGED_FIELDS), *(sum(n.get(r.cd_pessoa, 0) for r in rows) for n in (stays, booked))))
    got = [tuple(r) for r in jobs.duplicate_patient_merge(spark, sf0001).collect()]
    assert set(got) == want and len(got) == len(want) < t["pessoa"].count()


def test_merge_run_repoints_and_finds_no_more(spark, sf0001, tmp_path):
    out = str(tmp_path)
    for _ in range(2):  # a run again changes nothing
        merged = runs.run_patient_merge(spark, sf0001, out, run_id=1)
    register = read_table(spark, sf0001, "pessoa")
    assert merged.columns == register.columns and merged.count() == jobs.duplicate_patient_merge(spark, sf0001).count()
    assert patients.merge_duplicates(merged).people.where("qt_registros > 1").isEmpty()
    assert spark.read.parquet(f"{out}/de_para_pessoa").count() == register.count()
    for name in ("atendimento", "agenda_cliente"):
        moved, rows = spark.read.parquet(f"{out}/{name}/v=1"), read_table(spark, sf0001, name)
        assert moved.count() == rows.count() and moved.join(merged, "cd_pessoa", "left_anti").where("cd_pessoa is not null").count() == \
            rows.join(register, "cd_pessoa", "left_anti").where("cd_pessoa is not null").count()


def test_journey_of_one_patient_with_most_events(spark):
    rng = random.Random(4)
    start = datetime(2025, 3, 1)
    moment = lambda: start + timedelta(hours=rng.randrange(24 * 60))
    stays = [(i, 7 if i % 3 else i, t, None if i == 5 else t + timedelta(hours=rng.choice((-5, 0, 1, 30, 300)))) for i, t in ((i, moment()) for i in range(60))]
    agenda = [(i, 7 if i % 3 else i, moment(), rng.choice(("N", "c ", "E"))) for i in range(400)]
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    tables = (frame([(7, moment()), (8, None)], "cd_pessoa long, dt_obito timestamp_ntz"),
              frame(stays, "nr_atendimento long, cd_pessoa long, dt_entrada timestamp_ntz, dt_alta timestamp_ntz"),
              frame(agenda, "nr_sequencia long, cd_pessoa long, dt_agenda timestamp_ntz, ie_status_agenda string"),
              frame([(1, 3, moment()), (2, 999, moment())], "nr_seq_lembrete long, nr_seq_agenda long, dt_envio timestamp_ntz"))
    rows = patients.patient_journey(*tables).collect()
    by_patient = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.cd_pessoa, r.nr_ordem)):
        by_patient[r.cd_pessoa].append(r)
    for who, own in by_patient.items():
        assert [r.nr_ordem for r in own] == list(range(1, len(own) + 1))
        assert [(r.dt_evento, r.ds_evento, r.nr_referencia) for r in own] == sorted((r.dt_evento, r.ds_evento, r.nr_referencia) for r in own)
        assert [r.qt_min_anterior for r in own] == [None, *((b.dt_evento - a.dt_evento) // timedelta(minutes=1) for a, b in zip(own, own[1:]))]
        for r in own:
            inside = any(p == who and a <= r.dt_evento and (b is None or r.dt_evento < b) for _, p, a, b in stays)
            assert r.ie_internado == ("S" if inside else "N")


def test_rows_a_microsecond_apart_are_two_versions(spark):
    moment = datetime(2025, 1, 1, microsecond=5)
    rows = spark.createDataFrame([(1, moment), (1, moment + timedelta(microseconds=1)), (2, moment), (2, moment)], "k long, dt_atualizacao timestamp_ntz")
    got = staging_key_guard({"x": rows}, "2025-10-01 00:00:00").collect()
    assert {(int(r.nr_chave), r.qt_versoes, r.ie_situacao) for r in got} == {(1, 2, "quarentena"), (2, 1, "aceita")}
