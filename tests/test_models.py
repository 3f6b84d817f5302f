"""Model jobs: every target row scored once, and held-out quality reported."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from careflow.operators import models
from careflow.sources.tables import Tables


def test_no_show_scores_every_upcoming_appointment(spark, sf001):
    t = Tables(spark, sf001)
    result = models.no_show_risk_model(t.agenda_cliente, t.pessoa)
    upcoming = t.agenda_cliente.where((F.upper(F.trim("ie_status_agenda")) == "N")
                                      & (F.col("dt_agenda") >= F.lit("2025-10-01 00:00:00").cast("timestamp_ntz")))
    scored = result.scores.collect()
    assert sorted(r["nr_sequencia"] for r in scored) == sorted(r["nr_sequencia"] for r in upcoming.collect())
    assert all(0.0 <= r["vl_prob_falta"] <= 1.0 for r in scored)
    assert 0.0 <= result.quality <= 1.0


def test_reply_intent_holds_out_button_replies(spark, sf001):
    result = models.reply_intent_classifier(Tables(spark, sf001).tbl_whatsapp_log)
    assert result.quality >= 0.9  # captions and payload words of held-out button replies
    intents = {r["ds_intencao"] for r in result.scores.collect()}
    assert intents <= set(models.INTENT_OF_PAYLOAD.values())
    assert result.scores.where(F.col("ds_texto").isNull()).count() == 0


def test_intents_agree_with_clerks_on_new_texts(spark, sf001):
    t = Tables(spark, sf001)
    answers = models.understood_answers(t.tbl_whatsapp_retorno, t.rotulo_resposta)
    assert answers.count() == answers.select("texto").distinct().count() > 50
    assert models.reply_intent_classifier(t.tbl_whatsapp_log, answers).quality >= 0.7


def test_history_is_what_was_known_before(spark):
    day = lambda i: datetime(2025, 1, i)
    agenda = spark.createDataFrame([(i, 1, day(i), s) for i, s in ((1, "F"), (2, "E"), (3, "F"), (4, "F"))], "nr_sequencia long, cd_pessoa long, dt_agenda timestamp_ntz, ie_status_agenda string")
    agenda = agenda.selectExpr("*", "cast(array() as array<timestamp_ntz>) dt_chegadas", "1 cd_tipo_agenda", "1 nr_seq_local", "30 nr_minuto_duracao")
    people = spark.createDataFrame([(1, day(1), "F")], "cd_pessoa long, dt_nascimento timestamp_ntz, ie_sexo string")
    rows = models.no_show_features(agenda, people, "2025-01-04 00:00:00").orderBy("nr_sequencia").collect()
    assert [(r.hist_n, round(r.hist_taxa, 2)) for r in rows] == [(0, -1), (1, 1), (2, 0.5), (3, 0.67)]
