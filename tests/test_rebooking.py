"""New appointment times on a crowded schedule made up for the test: the plan must hold together and leave out nobody who fits."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

import pytest

from careflow.operators.rebooking import rebooking_plan

AS_OF = datetime(2025, 10, 1)
MIN = timedelta(minutes=1)


def tables(spark, agenda, asked):
    schema = "nr_sequencia long, cd_pessoa long, nr_seq_local long, dt_agenda timestamp_ntz, nr_minuto_duracao long, ie_status_agenda string"
    said = lambda i: json.dumps({"entry": [{"changes": [{"value": {"messages": [
        {"context": {"id": f"m{i}"}, "button": {"payload": "remarcar"}, "timestamp": "1758000000"}]}}]}]})
    return (spark.createDataFrame(agenda, schema), spark.createDataFrame([(i, i, f"m{i}") for i in asked], "nr_seq_lembrete long, nr_seq_agenda long, id_mensagem string"),
            spark.createDataFrame([(i, AS_OF, said(i)) for i in asked], "nr_seq_retorno long, dt_registro timestamp_ntz, ds_json string"))


def check(agenda, asked, plan, days):
    """No overlaps, and no permitted time left for those without one."""
    new = {r.nr_sequencia: r.dt_agenda_nova for r in plan}
    assert set(new) == set(asked) and len(plan) == len(asked)
    final = [(i, p, s, new.get(i) or t, (new.get(i) or t) + n * MIN) for i, p, s, t, n, status in agenda if n and status.strip().upper() != "C"]
    old = {i: (t, t + n * MIN) for i, _, _, t, n, _ in agenda if n}
    clash = lambda i, p, s, a, b: any(j != i and a < y and x < b and (s == r or p is not None and p == q) for j, q, r, x, y in final)
    for i, p, s, a, b in final:
        if i not in new:
            continue
        if new[i]:
            assert not clash(i, p, s, a, b) and not (a < old[i][1] and old[i][0] < b)
            assert a.hour >= 7 and b <= a.replace(hour=19, minute=0) and 1 <= (a.date() - AS_OF.date()).days <= days
        else:
            starts = {AS_OF + timedelta(days=d, hours=7) for d in range(1, days + 1)} | {y for *_, y in final}
            for start in starts:
                end, day = start + (b - a), (start.date() - AS_OF.date()).days
                if 1 <= day <= days and start.hour >= 7 and end <= start.replace(hour=19, minute=0, second=0):
                    assert clash(i, p, s, start, end) or start < old[i][1] and old[i][0] < end, (i, start)


@pytest.mark.parametrize("crowded", [False, True])
def test_plan_is_valid_and_complete(spark, crowded):
    rng = random.Random(3)
    agenda = []
    for i in range(220):
        start = AS_OF + timedelta(days=rng.randrange(1, 4), hours=rng.randrange(6, 20), minutes=rng.choice((0, 10, 30)))
        agenda.append((i, rng.choice((None, 1, 1, *range(2, 60))), rng.randrange(3 if crowded else 12), start, rng.choice((15, 45, 90, 200, 0)), rng.choice(("N", "N", "n ", "C"))))
    agenda.append((900, 5, 1, AS_OF + timedelta(days=1), 4000, "N"))  # over several days
    asked = [i for i, *_, n, status in agenda if n and status.strip().upper() == "N" and (i % 2 or crowded)]
    plan = rebooking_plan(*tables(spark, agenda, asked), days=3).collect()
    assert any(r.dt_agenda_nova for r in plan)
    if crowded:
        assert any(r.dt_agenda_nova is None for r in plan)
    check(agenda, asked, plan, 3)


def test_nobody_asked(spark):
    agenda, reminders, returns = tables(spark, [(1, 1, 1, AS_OF, 30, "N")], [1])
    assert rebooking_plan(agenda, reminders, returns.limit(0)).count() == 0
