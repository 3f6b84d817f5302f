"""Applying the booking feed to the schedule leaves nothing to apply, and touches no other appointment."""

from __future__ import annotations

from pyspark.sql import functions as F

from careflow.plans import runs
from careflow.sources.tables import read_table


def test_second_run_finds_nothing_to_do(spark, sf001, tmp_path):
    out = str(tmp_path)
    todo = F.col("ie_acao").isin("incluir", "alterar", "cancelar")
    first = runs.run_schedule_sync(spark, sf001, out, run_id=1)
    count = {r.ie_acao: r["count"] for r in first.groupBy("ie_acao").count().collect()}
    assert min(count.get(a, 0) for a in ("incluir", "alterar", "cancelar")) > 0
    before, after = read_table(spark, sf001, "agenda_cliente"), spark.read.parquet(f"{out}/agenda_cliente/v=1")
    assert after.columns == before.columns and after.count() == before.count() + count["incluir"] == after.select("nr_sequencia").distinct().count()
    assert before.exceptAll(after).count() == count["alterar"] + count["cancelar"]
    again = runs.run_schedule_sync(spark, sf001, out, run_id=1)  # a run again starts from the same schedule
    assert again.where(todo).count() == count["incluir"] + count["alterar"] + count["cancelar"]
    assert runs.run_schedule_sync(spark, sf001, out, run_id=2).where(todo).isEmpty()
    staged = spark.read.parquet(f"{out}/tbl_agendamento_consulta/v=2")
    assert staged.count() == read_table(spark, sf001, "tbl_agendamento_consulta").count()
