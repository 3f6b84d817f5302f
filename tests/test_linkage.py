"""Patients found by personal data alone, measured where the client number tells the right answer."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from careflow.operators import linkage
from careflow.operators.linkage import learn_odds, patient_record_linkage
from careflow.sources.tables import read_table


def test_most_bookings_find_their_patient(spark, sf001):
    staging, persons = read_table(spark, sf001, "tbl_agendamento_consulta"), read_table(spark, sf001, "pessoa")
    found = patient_record_linkage(staging.drop("cd_cliente", "nr_prontuario", "cd_pessoa_sis"), persons)
    assert found.count() == staging.count()
    known = persons.groupBy("nr_cliente").agg(F.count("*").alias("n"), F.max("cd_pessoa").alias("certo")).where("n = 1")
    right, linked, rows = (staging.join(known, F.col("cd_cliente") == F.col("nr_cliente")).select("nr_sequencia", "certo").join(found, "nr_sequencia")
                           .select(F.count_if(F.col("cd_pessoa") == F.col("certo")), F.count("cd_pessoa"), F.count("*")).first())
    assert right >= 0.95 * linked and right >= 0.93 * rows


def test_spelling_does_not_matter(spark, sf0001):
    staging, persons = read_table(spark, sf0001, "tbl_agendamento_consulta"), read_table(spark, sf0001, "pessoa")
    respelt = F.pandas_udf(lambda names: names.map(lambda n: "  " + unicodedata.normalize("NFD", n.lower()).replace(" ", "   ") + " ", na_action="ignore"), "string")
    other = staging.withColumn("nm_cliente", respelt("nm_cliente")).withColumn("cpf", F.regexp_replace("cpf", "[.-]", " "))
    rows = lambda t: sorted(tuple(r) for r in patient_record_linkage(t, persons).collect())
    assert rows(staging) == rows(other)


def test_no_patients(spark, sf0001):
    staging, persons = read_table(spark, sf0001, "tbl_agendamento_consulta"), read_table(spark, sf0001, "pessoa")
    assert patient_record_linkage(staging, persons.limit(0)).where("cd_pessoa is not null").isEmpty()
    assert patient_record_linkage(staging.limit(0), persons).isEmpty()


def test_pairs_are_counted_once_and_not_passed_on(spark, monkeypatch):
    # Made-up patients: 150 of one name in the register, 20 of that name in the bookings, with other birth dates.
    persons = spark.range(150).selectExpr("id AS cd_pessoa", "'ANA LIMA' AS nm_pessoa", "timestamp_ntz '1950-01-01' + make_interval(0, 0, 0, int(id)) AS dt_nascimento",
                                          "string(null) AS nr_cpf")
    staging = spark.range(20).selectExpr("id AS nr_sequencia", "'Ana Lima' AS nm_cliente", "date_format(date_add(date '1950-01-11', int(id)), 'dd/MM/yyyy') AS dt_nasc",
                                         "string(null) AS cpf")
    kept = {}

    def keep(df, purpose, save=linkage.saved):
        kept[purpose] = save(df, purpose)
        return kept[purpose]

    monkeypatch.setattr(linkage, "saved", keep)
    found = {r["nr_sequencia"]: r["cd_pessoa"] for r in patient_record_linkage(staging, persons).collect()}
    assert len(found) == 20 and all(p in (None, b + 10) for b, p in found.items())
    rows, pairs = kept["candidates"].selectExpr("count(*)", "sum(n)").first()
    assert pairs == 20 * 150 and rows <= 20 * 3  # equal, similar and different birth dates


def test_agreement_that_chance_explains_says_little():
    same, chance = {(2, 2, 2): 900, (2, 2, 0): 50, (0, 2, 0): 40}, {(0, 2, 0): 500, (0, 0, 0): 500}
    _, (name, born, _) = learn_odds(same, chance, 1_000_000)
    assert name[2] > 100 > 10 > born[2] > 1 > name[0]
