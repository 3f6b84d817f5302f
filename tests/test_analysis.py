"""Ward routes and feed profiles against plain Python; extracts keep their promise on the odd tables too."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

from careflow.operators import analysis
from careflow.plans import jobs, runs
from careflow.sources.tables import read_table


def test_ward_routes_match_counted_subsequences(spark, sf001):
    counts, n = Counter(), 0
    for r in read_table(spark, sf001, "atendimento").collect():
        moves = sorted((t, i, w) for i, (t, w) in enumerate(zip(r.dt_mov_setores, r.ds_setores)) if t and w)
        route = [w for i, (_, _, w) in enumerate(moves) if not i or w != moves[i - 1][2]]
        n += bool(route)
        counts.update({c for size in range(2, len(route) + 1) for c in combinations(route, size)})
    want = {(" > ".join(c), len(c), times) for c, times in counts.items() if times >= 10 and 1000 * times >= n}
    got = [tuple(r) for r in jobs.frequent_ward_routes(spark, sf001).collect()]
    assert want and set(got) == want and len(got) == len(want)


def test_no_routes(spark, sf0001):
    stays = read_table(spark, sf0001, "atendimento")
    assert analysis.frequent_ward_routes(stays.limit(0)).count() == 0 == analysis.frequent_ward_routes(stays.limit(3)).count()


def test_feed_profile_matches_exact_figures(spark, sf0001, tmp_path):
    rows = read_table(spark, sf0001, "tbl_agendamento_consulta").collect()
    names = [c for c in rows[0].asDict() if c not in ("nr_sequencia", "dt_atualizacao")]
    by_day = defaultdict(list)
    for r in rows:
        by_day[r.dt_atualizacao.date()].append(r)
    got = {(r.dt_dia, r.ds_coluna): r for r in jobs.staging_feed_profile(spark, sf0001).collect()}
    assert set(got) == {(d, c) for d in by_day for c in names}
    near = 0
    for day, own in by_day.items():
        month = [r for back in range(28) for r in by_day.get(day - timedelta(days=back), ())]
        before = [r for back in range(1, 29) for r in by_day.get(day - timedelta(days=back), ())]
        for c in names:
            r = got[day, c]
            nulls = lambda some: sum(x[c] is None for x in some)
            assert (r.qt_linhas, r.qt_nulos) == (len(own), nulls(own))
            assert r.ie_alarme == ("S" if before and 10 * abs(nulls(own) * len(before) - nulls(before) * len(own)) > len(before) * len(own) else "N")
            exact = len({x[c] for x in month} - {None})
            near += abs(r.qt_distintos_28 - exact) <= 0.05 * exact
    assert near >= 0.95 * len(got)


def test_feed_profile_day_by_day_reads_only_new_days(spark, sf0001, tmp_path):
    days = [r[0] for r in read_table(spark, sf0001, "tbl_agendamento_consulta").selectExpr("to_date(dt_atualizacao) d").distinct().orderBy("d").limit(3).collect()]
    for day in (*days, days[1]):
        profile = runs.run_staging_feed_profile(spark, sf0001, str(tmp_path), day=str(day))
    whole = jobs.staging_feed_profile(spark, sf0001).where(f"dt_dia <= '{days[-1]}'")
    assert sorted(map(tuple, profile.collect())) == sorted(map(tuple, whole.collect()))


def test_survival_curve_is_written(spark, sf0001, tmp_path):
    forecast = runs.run_discharge_forecast(spark, sf0001, str(tmp_path), run_id=1)
    curve = spark.read.parquet(f"{tmp_path}/curva_permanencia")
    assert forecast.count() > 0 and curve.where("prob < 0 or prob > 1").isEmpty() and not curve.isEmpty()


def test_extract_never_shows_few_patients(spark, sf001):
    extract = jobs.research_extract(spark, sf001)
    assert extract.groupBy("nr_nivel", "qt_idade", "ie_sexo", "ds_clinica", "dt_periodo").count().where("count < 5").isEmpty()
    assert extract.select("nr_nivel").distinct().count() > 1
