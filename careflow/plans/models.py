"""Model jobs: train on the tables, return scores (the fitted model is in the operator's result)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careflow.operators import models
from careflow.sources.tables import Tables

AS_OF = "2025-10-01 00:00:00"


def no_show_risk_model(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """No-show probability of every upcoming scheduled appointment, with the held-out AUC."""
    t = Tables(spark, tables_dir)
    return models.no_show_risk_model(t.agenda_cliente, t.pessoa, as_of).scores


def reply_intent_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intent of every free-text reply, with the accuracy on texts that clerks have read and the model has not."""
    t = Tables(spark, tables_dir)
    return models.reply_intent_classifier(t.tbl_whatsapp_log, models.understood_answers(t.tbl_whatsapp_retorno, t.rotulo_resposta)).scores
