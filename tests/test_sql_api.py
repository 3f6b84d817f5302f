"""SQL users get the same answers as the DataFrame jobs."""

from __future__ import annotations

from careflow.plans import jobs, sql_api


def test_sql_functions_match_jobs(spark, sf0001):
    sql_api.register(spark, sf0001)
    flags = {tuple(r) for r in spark.sql(
        "SELECT nr_sequencia, blood_component(ds_proc_exame) FROM metodo_interno").collect()}
    assert flags == {(r["nr_sequencia"], r["ie_hemocomponente"]) for r in jobs.blood_component_flag(spark, sf0001).collect()}
    census = spark.sql("SELECT * FROM inpatient_census(TIMESTAMP_NTZ'2025-10-01 00:00:00')")
    expected = jobs.inpatient_census(spark, sf0001)
    assert census.columns == expected.columns
    assert sorted(map(str, census.collect())) == sorted(map(str, expected.collect()))
    phones = spark.sql("SELECT clean_phone('+55 (11) 91234-5678') AS f").first()["f"]
    assert phones == "11912345678"
