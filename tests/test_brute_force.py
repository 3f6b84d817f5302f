"""Jobs without expected-result SQL, checked against plain-Python brute force on the test tables."""

from __future__ import annotations

import os
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq

from careflow.plans import jobs


def _rows(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def _cpf_ok(d):
    if d is None or len(d) != 11 or len(set(d)) == 1:
        return False
    x = [int(c) for c in d]
    for n in (9, 10):
        r = sum(x[i] * (n + 1 - i) for i in range(n)) % 11
        if (0 if r < 2 else 11 - r) != x[n]:
            return False
    return True


def test_identity_clusters_match_union_find(spark, sf001):
    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    by_attr = defaultdict(set)
    for r in _rows(sf001, "tbl_agendamento_consulta"):
        c = r["cd_cliente"]
        if c is None:
            continue
        parent.setdefault(c, c)
        digits = "".join(ch for ch in (r["cpf"] or "") if ch in "0123456789")
        if _cpf_ok(digits):
            by_attr["cpf:" + digits].add(c)
        if r["nr_cns"] is not None:
            by_attr["cns:" + str(r["nr_cns"])].add(c)
    for members in by_attr.values():
        first, *rest = sorted(members)
        for m in rest:
            ra, rb = find(first), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for n in parent:
        comps[find(n)].append(n)
    expected = {n: (min(ms), len(ms)) for ms in comps.values() for n in ms}
    got = {r["cd_cliente"]: (r["nr_cluster"], r["qt_membros"])
           for r in jobs.patient_identity_clusters(spark, sf001).collect()}
    assert got == expected


def _name_key(s):
    if s is None:
        return None
    s = "".join(ch for ch in unicodedata.normalize("NFKD", s) if not unicodedata.combining(ch))
    return " ".join(s.upper().split())


def test_duplicate_candidates_match_all_pairs(spark, sf001):
    people = [p for p in _rows(sf001, "pessoa") if p["dt_nascimento"] is not None and _name_key(p["nm_pessoa"])]
    expected = set()
    for a in people:
        for b in people:
            if a["cd_pessoa"] < b["cd_pessoa"] and a["dt_nascimento"] == b["dt_nascimento"] \
                    and _name_key(a["nm_pessoa"]) == _name_key(b["nm_pessoa"]):
                expected.add((a["cd_pessoa"], b["cd_pessoa"], _name_key(a["nm_pessoa"])))
    got = {tuple(r) for r in jobs.duplicate_patient_candidates(spark, sf001).collect()}
    assert got == expected and expected


def test_stay_length_quantiles_within_rank_error(spark, sf001):
    lengths = defaultdict(list)
    for s in _rows(sf001, "atendimento"):
        if s["dt_alta"] is not None:
            lengths[s["ds_clinica"]].append((s["dt_alta"] - s["dt_entrada"]).total_seconds() / 86400)
    for r in jobs.stay_length_quantiles(spark, sf001).collect():
        xs = sorted(lengths[r["ds_clinica"]])
        assert r["qt_altas"] == len(xs)
        for q, value in ((0.5, r["p50_dias"]), (0.9, r["p90_dias"])):
            rank = sum(1 for x in xs if x <= value + 1e-9)
            assert abs(rank - q * len(xs)) <= max(1, 0.01 * len(xs)) + 1


def test_distinct_patients_within_five_percent(spark, sf001):
    exact = defaultdict(set)
    events = defaultdict(int)
    for r in _rows(sf001, "tbl_agendamento_consulta"):
        if r["cd_cliente"] is not None:
            key = (r["cd_unidade_executante"], r["dt_atualizacao"].date().replace(day=1))
            exact[key].add(r["cd_cliente"])
            events[key] += 1
    got = jobs.distinct_patients_per_unit(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        key = (r["cd_unidade_executante"], r["dt_mes"])
        assert r["qt_eventos"] == events[key]
        assert abs(r["qt_clientes"] - len(exact[key])) <= 0.05 * len(exact[key]) + 0.5


def _fold_changes(persons, changes, fields=("nm_pessoa", "ie_sexo", "nr_celular", "ds_email", "dt_obito")):
    state = {p["cd_pessoa"]: dict(p) for p in persons}
    events = {c["nr_seq_alteracao"]: c for c in changes}
    for c in sorted(events.values(), key=lambda c: c["nr_seq_alteracao"]):
        k, op = c["cd_pessoa"], c["ie_operacao"]
        if op == "D":
            state.pop(k, None)
        elif op in ("I", "U"):
            if k not in state:
                if op != "I":
                    continue
                state[k] = {col: None for col in persons[0]} | {"cd_pessoa": k}
            for f in fields:
                if c[f] is not None:
                    state[k][f] = c[f]
    return state


def test_change_merge_matches_sequential_fold(spark, sf001):
    expected = _fold_changes(_rows(sf001, "pessoa"), _rows(sf001, "pessoa_alteracao"))
    got = {r["cd_pessoa"]: r.asDict() for r in jobs.patient_change_merge(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, row in got.items():
        for col, value in row.items():
            assert value == expected[k][col], (k, col)


def test_register_history_versions(spark, sf001):
    got = {r["nr_seq_alteracao"]: r for r in jobs.patient_register_history(spark, sf001).collect()}
    events = {c["nr_seq_alteracao"]: c for c in _rows(sf001, "pessoa_alteracao")}
    assert set(got) == set(events)
    by_person = defaultdict(list)
    for c in events.values():
        by_person[c["cd_pessoa"]].append(c)
    for evs in by_person.values():
        evs.sort(key=lambda c: c["nr_seq_alteracao"])
        carried = {}
        for i, c in enumerate(evs):
            row = got[c["nr_seq_alteracao"]]
            assert row["dt_fim"] == (evs[i + 1]["dt_alteracao"] if i + 1 < len(evs) else None)
            if c["ie_operacao"] == "D":
                carried = {}
                assert row["ie_excluido"] == "S" and row["nm_pessoa"] is None
                continue
            for f in ("nm_pessoa", "ie_sexo", "nr_celular", "ds_email", "dt_obito"):
                if c[f] is not None:
                    carried[f] = c[f]
                assert row[f] == carried.get(f)


def test_backfill_report_has_every_line(spark, sf001):
    lines = jobs.backfill_report_lines(spark, sf001).collect()
    html = "".join(r["ds_html"] for r in jobs.backfill_report(spark, sf001).collect())
    assert lines
    for line in lines:
        assert line["ds_linha"] in html



def test_append_only_guard_strict_mode_fails_the_batch(spark, sf0001):
    import pytest
    from pyspark.errors import PySparkException

    assert jobs.append_only_guard(spark, sf0001).where("ie_aceito = 'N'").count() > 0
    with pytest.raises(PySparkException):
        jobs.append_only_guard(spark, sf0001, strict=True).collect()


def test_brand_history_merge_in_two_steps_equals_whole(spark, sf001):
    from careflow.operators import orders
    from tests.compare import diff, rows_of_spark

    events = spark.read.parquet(os.path.join(sf001, "mat_marca_aval.parquet"))
    cut = "TIMESTAMP_NTZ'2025-10-01 00:00:00'"  # events up to the cut, then everything after it
    first = events.where(f"dt_evento < {cut}")
    second = events.where(f"dt_evento >= {cut}")
    merged = orders.merge_status_history(orders.brand_status_history(first), second)
    problem = diff(*rows_of_spark(merged), *rows_of_spark(orders.brand_status_history(events)))
    assert problem is None, problem


def test_backfill_report_for_a_run_without_lines(spark, sf001):
    from careflow.operators import registry

    empty = jobs.backfill_report_lines(spark, sf001).where("false")
    pages = registry.backfill_report(empty, run_id=9).collect()
    assert [(p["nr_processamento"], p["nr_pagina"]) for p in pages] == [(9, 0)]


def test_backfill_report_pages_depend_on_keys_alone(spark, sf001):
    from careflow.operators import registry

    lines = jobs.backfill_report_lines(spark, sf001)
    whole = {p["nr_pagina"]: p["ds_html"] for p in registry.backfill_report(lines, 9, keys_per_page=100).collect()}
    some = registry.backfill_report(lines.where("cd_pessoa < 1000"), 9, keys_per_page=100).collect()
    assert len(whole) > len(some) > 1
    assert all(whole[p["nr_pagina"]] == p["ds_html"] for p in some)
