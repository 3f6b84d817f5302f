"""Learned scores with Spark ML: no-show risk of upcoming appointments and the
intent of free-text WhatsApp replies.

Features are built with DataFrame expressions and aggregations (no per-row
Python), models are Spark ML pipelines trained on the cluster, and each job
reports its held-out quality next to its scores.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import (HashingTF, IndexToString, OneHotEncoder, RegexTokenizer, SQLTransformer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.functions.dates import ts
from careflow.functions.dates import epoch_seconds_to_ts
from careflow.functions.json import scalar_text, string_at, whole_number
from careflow.functions.text import name_key, norm_status
from careflow.operators.messaging import with_document
from careflow.session import shared_dir
from careflow.operators.scheduling import derived_status

AS_OF = "2025-10-01 00:00:00"
HOLDOUT_BUCKETS = 5  # one bucket in five (by appointment key hash) is held out for validation


class ScoredModel(NamedTuple):
    scores: DataFrame
    model: PipelineModel
    quality: float  # held-out area under ROC (no-show) or accuracy (intent)


def _holdout(key: str):
    return F.pmod(F.xxhash64(key), F.lit(HOLDOUT_BUCKETS)) == 0


def no_show_features(agenda: DataFrame, persons: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per appointment: type, room, hour, weekday, duration, age, sex and the patient's
    no-show history on earlier days, which is what is known when the appointment comes up."""
    st = derived_status(as_of)
    past = (F.col("dt_agenda") < ts(as_of)) & (st != "Cancelado")
    labelled = agenda.withColumn("_past", past).withColumn("label", F.when(st == "Falta", 1.0).otherwise(0.0))
    labelled = labelled.withColumn("_dia", F.to_date("dt_agenda"))
    earlier = Window.partitionBy("cd_pessoa").orderBy("_dia").rowsBetween(Window.unboundedPreceding, -1)
    history = (labelled.groupBy("cd_pessoa", "_dia").agg(F.count_if("_past").alias("_n"), F.sum(F.when(F.col("_past"), F.col("label"))).alias("_f"))
               .select("cd_pessoa", "_dia", F.sum("_n").over(earlier).alias("_n"), F.sum("_f").over(earlier).alias("_f")))
    n_earlier, f_earlier = F.coalesce("_n", F.lit(0)), F.coalesce("_f", F.lit(0.0))
    people = persons.select("cd_pessoa", "dt_nascimento", F.upper(F.trim("ie_sexo")).alias("_sexo"))
    return (labelled.join(history, ["cd_pessoa", "_dia"], "left").join(people, "cd_pessoa", "left")
            .select("nr_sequencia", "cd_pessoa", "dt_agenda", "_past", "label",
                    F.coalesce("cd_tipo_agenda", F.lit(0)).cast("double").alias("tipo"),
                    F.coalesce("nr_seq_local", F.lit(0)).cast("double").alias("sala"),
                    F.hour("dt_agenda").cast("double").alias("hora"),
                    F.dayofweek("dt_agenda").cast("double").alias("dia_semana"),
                    F.coalesce("nr_minuto_duracao", F.lit(0)).cast("double").alias("duracao"),
                    F.coalesce(F.datediff(F.to_date("dt_agenda"), F.to_date("dt_nascimento")) / 365.25, F.lit(-1.0))
                    .alias("idade"),
                    F.when(F.col("_sexo") == "F", 1.0).otherwise(0.0).alias("feminino"),
                    n_earlier.cast("double").alias("hist_n"),
                    F.when(n_earlier > 0, f_earlier / n_earlier).otherwise(F.lit(-1.0)).alias("hist_taxa")))


def no_show_risk_model(agenda: DataFrame, persons: DataFrame, as_of: str = AS_OF) -> ScoredModel:
    """Train on past, uncancelled appointments (label: no-show), score upcoming scheduled ones."""
    feats = no_show_features(agenda, persons, as_of).cache()
    train_all = feats.where("_past")
    onehot = OneHotEncoder(inputCols=["tipo", "sala", "hora", "dia_semana"],
                           outputCols=["tipo_v", "sala_v", "hora_v", "dia_v"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["tipo_v", "sala_v", "hora_v", "dia_v", "duracao", "idade", "feminino",
                                          "hist_n", "hist_taxa"], outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0)
    pipeline = Pipeline(stages=[onehot, assemble, lr])
    held = _holdout("nr_sequencia")
    fit_rows, check_rows = train_all.where(~held), train_all.where(held)
    quality = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(
        pipeline.fit(fit_rows).transform(check_rows))
    model = pipeline.fit(train_all)
    upcoming = feats.join(agenda.where((norm_status() == "N") & (F.col("dt_agenda") >= ts(as_of)))
                          .select("nr_sequencia"), "nr_sequencia", "left_semi")
    scored = (model.transform(upcoming)
              .select("nr_sequencia", "cd_pessoa", "dt_agenda", _class_one(F.col("probability")).alias("vl_prob_falta"))
              .withColumn("ie_risco_alto", F.when(F.col("vl_prob_falta") >= 0.5, "S").otherwise("N"))
              .withColumn("vl_auc_validacao", F.lit(float(quality))))
    return ScoredModel(_release(scored, feats), model, float(quality))


def _release(result: DataFrame, *cached: DataFrame) -> DataFrame:
    """Write ``result`` to the session's checkpoint folder, then free the cached inputs."""
    shared_dir(result.sparkSession, "models")  # makes sure a checkpoint folder is set
    out = result.checkpoint()
    for df in cached:
        df.unpersist()
    return out


def _class_one(prob_vector):
    """Probability of class 1 from an ML probability vector, kept JVM-side."""
    return vector_to_array(prob_vector)[1]


# Button payloads and the intent each one stands for.
INTENT_OF_PAYLOAD = {"CONFIRMAR": "confirmar", "CANCELAR": "cancelar", "REMARCAR": "remarcar"}


def _reply_texts(log: DataFrame) -> DataFrame:
    m, wm = F.col("_m"), F.col("_wm")
    return (with_document(log.where(F.col("ie_envio_retorno") == "R"))
            .withColumn("payload", F.upper(F.trim(F.coalesce(string_at(wm, "$.button.payload"),
                                                              string_at(m, "$.button.payload")))))
            .withColumn("button_text", F.coalesce(scalar_text(wm, "$.button.text"), scalar_text(m, "$.button.text")))
            .withColumn("free_text", F.coalesce(scalar_text(m, "$.text.body"), scalar_text(wm, "$.text.body"))))


def understood_answers(returns: DataFrame, labels: DataFrame) -> DataFrame:
    """``(texto, ds_intencao)``: patients' free texts with what clerks understood, one row per text (the most frequent reading)."""
    text = F.lower(name_key(F.coalesce(scalar_text(F.col("_m"), "$.text.body"), scalar_text(F.col("_wm"), "$.text.body"))))
    return (with_document(returns.join(labels.select("nr_seq_retorno", "ds_intencao"), "nr_seq_retorno")).select(text.alias("texto"), "ds_intencao")
            .where("texto is not null and ds_intencao is not null").groupBy("texto").agg(F.mode("ds_intencao", True).alias("ds_intencao")))


def reply_intent_classifier(log: DataFrame, answers: DataFrame | None = None) -> ScoredModel:
    """Learn intent (confirm, cancel, reschedule) from button replies, where the payload is
    the label and the button caption the text, then classify free-text replies.

    With ``answers`` (see ``understood_answers``), the model learns from them too, and its quality is measured on
    texts among them that it did not learn from; else on held-out button replies.
    """
    rows = _reply_texts(log).cache()
    mapping = F.create_map(*[F.lit(x) for kv in INTENT_OF_PAYLOAD.items() for x in kv])
    # Each button reply teaches twice: its caption and its payload word, both labelled by the payload.
    labelled = (rows.where(F.col("payload").isNotNull())
                .select(F.xxhash64("ds_json", "dt_registro").cast("string").alias("_key"),
                        F.explode(F.array(F.lower(name_key("button_text")), F.lower(name_key("payload"))))
                        .alias("texto"),
                        F.element_at(mapping, F.col("payload")).alias("ds_intencao"))
                .where(F.col("ds_intencao").isNotNull() & F.col("texto").isNotNull()))
    held = _holdout("_key")
    if answers is not None:
        labelled = labelled.withColumn("_key", F.lit(None).cast("string")).unionByName(answers.select(
            F.col("texto").alias("_key"), "texto", F.element_at(mapping, F.upper(F.trim("ds_intencao"))).alias("ds_intencao")).where("ds_intencao is not null"))
        held = F.col("_key").isNotNull() & held
    indexer = StringIndexer(inputCol="ds_intencao", outputCol="label", stringOrderType="alphabetAsc").fit(labelled)
    labelled = indexer.transform(labelled)
    tokens = RegexTokenizer(inputCol="texto", outputCol="palavras", pattern="[^a-z0-9]+", minTokenLength=2)
    grams = SQLTransformer(statement="SELECT *, transform(sequence(1, greatest(length(texto) - 3, 1)), "
                                     "i -> substring(texto, i, 4)) AS trechos FROM __THIS__")
    tf_w = HashingTF(inputCol="palavras", outputCol="tf_w", numFeatures=1 << 12)
    tf_c = HashingTF(inputCol="trechos", outputCol="tf_c", numFeatures=1 << 14)
    assemble = VectorAssembler(inputCols=["tf_w", "tf_c"], outputCol="features")
    nb = NaiveBayes(smoothing=1.0, modelType="multinomial")
    pipeline = Pipeline(stages=[tokens, grams, tf_w, tf_c, assemble, nb])
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    quality = evaluator.evaluate(pipeline.fit(labelled.where(~held)).transform(labelled.where(held)))
    model = pipeline.fit(labelled)
    labels = indexer.labels
    free = (rows.where(F.col("free_text").isNotNull() & F.col("nr_seq_whatsapp").isNull())
            .select(F.coalesce(scalar_text(F.col("_v"), "$.contacts[0].wa_id"),
                               scalar_text(F.col("_wv"), "$.contacts[0].wa_id")).alias("nr_telefone"),
                    F.coalesce(epoch_seconds_to_ts(whole_number(scalar_text(F.col("_m"), "$.timestamp"))),
                               F.col("dt_registro")).alias("dt_msg"),
                    F.col("free_text").alias("ds_texto"))
            .withColumn("texto", F.lower(name_key("ds_texto"))))
    to_label = IndexToString(inputCol="prediction", outputCol="ds_intencao", labels=labels)
    scored = to_label.transform(model.transform(free)).select(
        "nr_telefone", "dt_msg", "ds_texto", "ds_intencao",
        F.array_max(vector_to_array(F.col("probability"))).alias("vl_confianca"),
        F.lit(float(quality)).alias("vl_acuracia_validacao"))
    return ScoredModel(_release(scored, rows), model, float(quality))



