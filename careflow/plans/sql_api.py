"""SQL access: source tables as temporary views and the row rules as SQL functions.

After ``register(spark, tables_dir)`` a SQL user can write, for example::

    SELECT nr_sequencia, blood_component(ds_proc_exame) FROM metodo_interno;
    SELECT * FROM inpatient_census(TIMESTAMP_NTZ'2025-10-01 00:00:00');

The functions are SQL-bodied (``CREATE TEMPORARY FUNCTION ... RETURN``), so
Catalyst inlines them like any other expression or subquery.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from careflow.sources.tables import read_table

TABLES = ["metodo_interno", "pessoa", "pessoa_alteracao", "identificacao_registro", "atendimento", "agenda_cliente",
          "agenda_cliente_proc", "tbl_whatsapp_log", "tbl_agendamento_consulta", "tbl_cancel_consulta", "oc_item",
          "mat_marca_aval", "tbl_hemocomponente", "tbl_lembrete_whatsapp", "tbl_whatsapp_retorno"]

FUNCTIONS = [
    # 'S' when the upper-cased procedure text names platelets or red cells.
    """CREATE OR REPLACE TEMPORARY FUNCTION blood_component(texto STRING) RETURNS STRING
       RETURN CASE WHEN contains(upper(texto), 'PLAQUETA') OR contains(upper(texto), 'HEMACIA') THEN 'S' ELSE 'N' END""",
    # The first three characters of a procedure text with the modality spelled out.
    """CREATE OR REPLACE TEMPORARY FUNCTION modality_label(texto STRING) RETURNS STRING
       RETURN CASE substring(coalesce(texto, ''), 1, 3)
         WHEN 'TC ' THEN 'TOMOGRAFIA COMPUTADORIZADA ' WHEN 'RM ' THEN 'RESSONÂNCIA MAGNÉTICA '
         WHEN 'RX ' THEN 'RAIO-X ' WHEN 'USG' THEN 'ULTRASSONOGRAFIA' WHEN 'MMG' THEN 'MAMOGRAFIA'
         ELSE substring(coalesce(texto, ''), 1, 3) END""",
    # Phone digits without a leading 55 country code on 12- or 13-digit numbers.
    """CREATE OR REPLACE TEMPORARY FUNCTION clean_phone(fone STRING) RETURNS STRING
       RETURN CASE WHEN length(regexp_replace(fone, '[^0-9]', '')) IN (12, 13)
                    AND startswith(regexp_replace(fone, '[^0-9]', ''), '55')
                   THEN substring(regexp_replace(fone, '[^0-9]', ''), 3)
                   ELSE regexp_replace(fone, '[^0-9]', '') END""",
    # Open stays at a moment, with patient, first and current ward, days so far and whether discharge is blocked.
    """CREATE OR REPLACE TEMPORARY FUNCTION inpatient_census(as_of TIMESTAMP_NTZ)
       RETURNS TABLE (nr_ficha BIGINT, cd_pessoa BIGINT, nm_cliente STRING, dt_nasc TIMESTAMP_NTZ, ds_cid STRING,
                      ds_prim_setor STRING, ds_setor_atual STRING, ds_clinica STRING, ds_espec_med STRING,
                      qt_dias_inter BIGINT, qt_dias_prev_alta BIGINT, ie_pedido_alta_med STRING, ie_entrave_alta STRING)
       RETURN WITH stays AS (
                SELECT *, filter(arrays_zip(dt_mov_setores, ds_setores), m -> m.dt_mov_setores <= as_of) AS moves
                FROM atendimento WHERE dt_entrada <= as_of AND (dt_alta IS NULL OR dt_alta > as_of)),
              ends AS (SELECT *, array_min(moves.dt_mov_setores) AS first_move, array_max(moves.dt_mov_setores) AS last_move FROM stays)
              SELECT e.nr_atendimento, e.cd_pessoa, p.nm_pessoa, p.dt_nascimento, e.ds_cid,
                     array_max(filter(moves, m -> m.dt_mov_setores = first_move).ds_setores),
                     array_max(filter(moves, m -> m.dt_mov_setores = last_move).ds_setores),
                     e.ds_clinica, e.ds_espec_med, datediff(to_date(as_of), to_date(e.dt_entrada)),
                     e.qt_dias_prev_alta, e.ie_pedido_alta_med,
                     CASE WHEN coalesce(qt_exames_pendentes, 0) > 0 OR coalesce(qt_pareceres_pendentes, 0) > 0
                          THEN 'S' ELSE 'N' END
              FROM ends e LEFT JOIN pessoa p ON p.cd_pessoa = e.cd_pessoa""",
]


def register(spark: SparkSession, tables_dir: str) -> None:
    """Register every source table as a temporary view and the SQL functions above."""
    for name in TABLES:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    for statement in FUNCTIONS:
        spark.sql(statement)
