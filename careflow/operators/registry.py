"""Patient-register jobs: identifier backfill with its log and report, lookup
requests for the identity service, duplicate detection and contact quality.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.functions.contacts import clean_phone, cpf_digits, has_usable_email, phone_is_valid
from careflow.functions.dates import ts
from careflow.functions.lists import ordered_items
from careflow.functions.text import concat_skip_null, html_escape, name_key

AS_OF = "2025-10-01 00:00:00"

NOTE_NO_CODE = "Paciente sem COD_IDENT no sistema"
NOTE_AMBIGUOUS = "codigo ambiguo"
NOTE_TOO_WIDE = "identificador excede 10 digitos"
NOTE_NOT_FOUND = "IDENTIFICACAO nao encontrada na base."
REPORT_ERROR_REASON = "Erro Oracle - TI observar logs."
SECTION_UPDATED = "Pacientes atualizados"
SECTION_NOT_UPDATED = "Pacientes não atualizados"
MAX_IDENTIFIER = 10 ** 10  # identifiers are number(10) in the register


def backfill_candidates(persons: DataFrame, agenda: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Living patients with a chart number, no warehouse identifier and a future
    scheduled appointment, with their lookup code (client number and check digit)."""
    upcoming = (agenda.where((F.col("ie_status_agenda") == "N") & (F.col("dt_agenda") >= ts(as_of)))
                .select("cd_pessoa").distinct())  # map-side distinct: a busy patient collapses before the shuffle
    code = concat_skip_null("nr_cliente", "nr_cliente_dv")
    return (persons.where(F.col("nr_prontuario").isNotNull() & F.col("dt_obito").isNull()
                          & (F.coalesce("identificador_dw", F.lit(0)) == 0))
            .join(upcoming, "cd_pessoa", "left_semi")
            .select("cd_pessoa", F.when(code == "", "0").otherwise(code).alias("cd_cliente")))


def backfill_outcomes(candidates: DataFrame, registry: DataFrame, run_id: int) -> DataFrame:
    """One log row per candidate: what the registry lookup gave and what is written."""
    found = (registry.groupBy("cd_cliente")
             .agg(F.count_distinct("id_ident").alias("n_ids"), F.max("id_ident").alias("any_id")))
    j = candidates.join(found, "cd_cliente", "left")
    n, ident = F.coalesce("n_ids", F.lit(0)), F.col("any_id")
    outcome = (F.when(F.col("cd_cliente") == "0", F.array(F.lit("N"), F.lit("N"), F.lit(NOTE_NO_CODE)))
               .when(n >= 2, F.array(F.lit("N"), F.lit("E"), F.lit(NOTE_AMBIGUOUS)))
               .when((n == 1) & (F.abs(ident) >= MAX_IDENTIFIER), F.array(F.lit("N"), F.lit("E"), F.lit(NOTE_TOO_WIDE)))
               .when((n == 0) | (ident == 0), F.array(F.lit("N"), F.lit("N"), F.lit(NOTE_NOT_FOUND)))
               .otherwise(F.array(F.lit("S"), F.lit("S"), F.lit(None).cast("string"))))
    return (j.withColumn("o", outcome)
            .select(F.lit(run_id).cast("bigint").alias("nr_processamento"), "cd_pessoa",
                    F.when(F.col("o")[0] == "S", ident).alias("id_ident"),
                    F.col("o")[0].alias("id_ident_atual"), F.col("o")[1].alias("ie_atualizacao_sistema"),
                    F.col("o")[2].alias("ds_observacao")))


class BackfillResult(NamedTuple):
    snapshot: DataFrame  # the register with identifiers written
    log: DataFrame       # one outcome row per candidate


def identifier_backfill(persons: DataFrame, agenda: DataFrame, registry: DataFrame, run_id: int,
                        as_of: str = AS_OF) -> BackfillResult:
    """Look up every candidate, set ``identificador_dw`` where found, log each outcome."""
    log = backfill_outcomes(backfill_candidates(persons, agenda, as_of), registry, run_id)
    updates = log.where(F.col("id_ident_atual") == "S").select("cd_pessoa", F.col("id_ident").alias("_new_id"))
    snapshot = (persons.join(updates, "cd_pessoa", "left")
                .withColumn("identificador_dw", F.coalesce("_new_id", "identificador_dw"))
                .select(*persons.columns))
    return BackfillResult(snapshot, log)


def backfill_report_lines(log: DataFrame, persons: DataFrame) -> DataFrame:
    """HTML lines of a run's report, one per logged patient, with its section."""
    updated = F.col("id_ident_atual") == "S"
    reason = F.when(F.col("ie_atualizacao_sistema") == "E", F.lit(REPORT_ERROR_REASON)).otherwise(F.col("ds_observacao"))
    base = concat_skip_null(html_escape(F.col("nm_pessoa")), F.lit(" - Dta. nasc.: "),
                            F.date_format("dt_nascimento", "dd/MM/yyyy"), F.lit(" - COD CLIENTE: "),
                            F.col("nr_prontuario"), F.col("nr_pront_dv"), F.lit("<br>"))
    line = F.when(updated, base).otherwise(
        concat_skip_null(base, F.lit("Motivo: <i>"), html_escape(reason), F.lit("</i><br>")))
    return (log.join(persons.select("cd_pessoa", "nm_pessoa", "dt_nascimento", "nr_prontuario", "nr_pront_dv"),
                     "cd_pessoa")
            .select("nr_processamento", "cd_pessoa",
                    F.when(updated, SECTION_UPDATED).otherwise(SECTION_NOT_UPDATED).alias("ds_secao"),
                    line.alias("ds_linha")))


def backfill_report(lines: DataFrame, run_id: int, keys_per_page: int = 5000) -> DataFrame:
    """One HTML document per page of a run, updated patients first; page 0 is the cover.

    A page holds the patients of one range of ``keys_per_page`` keys, so its size is bounded and a patient's page
    is the same in every run. A run without patients has its cover alone.
    """
    updated = F.col("ds_secao") == SECTION_UPDATED
    newest_first = [F.lit(0) - F.col("cd_pessoa")]
    pages = lines.groupBy((F.floor(F.col("cd_pessoa") / keys_per_page) + 1).alias("nr_pagina")).agg(
        ordered_items(newest_first, F.when(updated, F.col("ds_linha")), "").alias("upd"), F.count(F.when(updated, 1)).alias("n_upd"),
        ordered_items(newest_first, F.when(~updated, F.col("ds_linha")), "").alias("nupd"), F.count(F.when(~updated, 1)).alias("n_nupd"))
    section = lambda title, body, n: F.when(F.col(n) > 0, F.concat(F.lit(f"<h3>{title}</h3><div>"), F.col(body), F.lit("</div>")))
    body = concat_skip_null(section(SECTION_UPDATED, "upd", "n_upd"), section(SECTION_NOT_UPDATED, "nupd", "n_nupd"))
    cover = lines.sparkSession.range(1).select("id", F.lit(f"<p>{keys_per_page} códigos de paciente por página</p>").alias("ds_corpo"))
    title = f"<html><body><h2>Atualização de cadastro - processamento {run_id}</h2>"
    return pages.select("nr_pagina", body.alias("ds_corpo")).union(cover).select(
        F.lit(run_id).cast("bigint").alias("nr_processamento"), "nr_pagina",
        F.concat(F.lit(title), "ds_corpo", F.lit("</body></html>")).alias("ds_html"))


def backfill_run_summary(log: DataFrame) -> DataFrame:
    """Outcome counts of a run."""
    return (log.groupBy("nr_processamento", "id_ident_atual", "ie_atualizacao_sistema")
            .agg(F.count(F.lit(1)).alias("qt_pacientes")))


def lookup_requests(staging: DataFrame) -> DataFrame:
    """One JSON request ``{"nm_login":…,"cpf":…}`` per operator login and 11-digit tax id."""
    login, cpf = F.trim("nm_usuario_solicitante"), cpf_digits("cpf")
    pairs = (staging.select(login.alias("nm_login"), cpf.alias("cpf"))
             .where((F.col("nm_login") != "") & (F.length("cpf") == 11)).distinct())
    request = F.to_json(F.struct("nm_login", "cpf"))
    return (pairs.withColumn("ds_request", request)
            .withColumn("nr_bytes", F.octet_length("ds_request").cast("int")))


def replace_login_requests(existing: DataFrame, new: DataFrame) -> DataFrame:
    """New request table: logins present in ``new`` get exactly their new requests."""
    kept = existing.join(new.select("nm_login").distinct(), "nm_login", "left_anti")
    return kept.unionByName(new)


def duplicate_patient_candidates(persons: DataFrame) -> DataFrame:
    """Pairs of patients with the same birth date and the same accent-free, spacing-free name.

    The pairs come from an equi-join on the (name key, birth date) block, so
    only true look-alikes meet; there is no comparison across blocks.
    """
    keyed = (persons.where(F.col("dt_nascimento").isNotNull())
             .select("cd_pessoa", "dt_nascimento", name_key("nm_pessoa").alias("ds_nome_chave"))
             .where(F.col("ds_nome_chave") != ""))
    a, b = keyed.alias("a"), keyed.alias("b")
    return (a.join(b, (F.col("a.ds_nome_chave") == F.col("b.ds_nome_chave"))
                   & (F.col("a.dt_nascimento") == F.col("b.dt_nascimento"))
                   & (F.col("a.cd_pessoa") < F.col("b.cd_pessoa")))
            .select(F.col("a.cd_pessoa").alias("cd_pessoa_a"), F.col("b.cd_pessoa").alias("cd_pessoa_b"),
                    F.col("a.ds_nome_chave").alias("ds_nome_chave")))


def contact_quality_report(persons: DataFrame) -> DataFrame:
    """Register-wide counts of patients with a usable phone, e-mail, or neither."""
    phone = phone_is_valid(clean_phone("nr_celular"))
    email = has_usable_email("ds_email")
    return persons.agg(F.count(F.lit(1)).alias("qt_pessoas"),
                       F.count(F.when(phone, 1)).alias("qt_com_celular"),
                       F.count(F.when(email, 1)).alias("qt_com_email"),
                       F.count(F.when(~phone & ~email, 1)).alias("qt_sem_contato"))


# Expected-result SQL (DuckDB, tables as views under their names) stating what the jobs return.

BACKFILL_CANDIDATES_SQL = """SELECT p.cd_pessoa,
    CASE WHEN p.nr_cliente IS NULL AND p.nr_cliente_dv IS NULL THEN '0'
      ELSE coalesce(CAST(p.nr_cliente AS VARCHAR), '') || coalesce(CAST(p.nr_cliente_dv AS VARCHAR), '') END AS cd_cliente
  FROM pessoa p
  WHERE p.nr_prontuario IS NOT NULL AND p.dt_obito IS NULL AND coalesce(p.identificador_dw, 0) = 0
    AND EXISTS (SELECT 1 FROM agenda_cliente a WHERE a.cd_pessoa = p.cd_pessoa AND a.ie_status_agenda = 'N'
                AND a.dt_agenda >= TIMESTAMP '2025-10-01 00:00:00')"""

IDENTIFIER_BACKFILL_SQL = f"""WITH c AS ({BACKFILL_CANDIDATES_SQL}),
  r AS (SELECT cd_cliente, count(DISTINCT id_ident) AS n, max(id_ident) AS id FROM identificacao_registro
        GROUP BY cd_cliente),
  o AS (SELECT c.cd_pessoa, r.id,
          CASE WHEN c.cd_cliente = '0' THEN 0 WHEN coalesce(r.n, 0) >= 2 THEN 1
               WHEN r.n = 1 AND abs(r.id) >= 10000000000 THEN 2 WHEN coalesce(r.n, 0) = 0 OR r.id = 0 THEN 3
               ELSE 4 END AS k
        FROM c LEFT JOIN r ON r.cd_cliente = c.cd_cliente)
  SELECT CAST(1 AS BIGINT) AS nr_processamento, cd_pessoa, CASE WHEN k = 4 THEN id END AS id_ident,
    CASE WHEN k = 4 THEN 'S' ELSE 'N' END AS id_ident_atual,
    CASE WHEN k = 4 THEN 'S' WHEN k IN (1, 2) THEN 'E' ELSE 'N' END AS ie_atualizacao_sistema,
    CASE k WHEN 0 THEN 'Paciente sem COD_IDENT no sistema' WHEN 1 THEN 'codigo ambiguo'
      WHEN 2 THEN 'identificador excede 10 digitos' WHEN 3 THEN 'IDENTIFICACAO nao encontrada na base.' END
      AS ds_observacao
  FROM o"""

BACKFILL_RUN_SUMMARY_SQL = f"""SELECT nr_processamento, id_ident_atual, ie_atualizacao_sistema, count(*) AS qt_pacientes
  FROM ({IDENTIFIER_BACKFILL_SQL}) GROUP BY 1, 2, 3"""

_ESCAPE_SQL = "replace(replace(replace(replace({c}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '\"', '&quot;')"

BACKFILL_REPORT_LINES_SQL = f"""SELECT l.nr_processamento, l.cd_pessoa,
    CASE WHEN l.id_ident_atual = 'S' THEN 'Pacientes atualizados' ELSE 'Pacientes não atualizados' END AS ds_secao,
    coalesce({_ESCAPE_SQL.format(c='p.nm_pessoa')}, '') || ' - Dta. nasc.: '
      || coalesce(strftime(p.dt_nascimento, '%d/%m/%Y'), '') || ' - COD CLIENTE: '
      || coalesce(CAST(p.nr_prontuario AS VARCHAR), '') || coalesce(CAST(p.nr_pront_dv AS VARCHAR), '') || '<br>'
      || CASE WHEN l.id_ident_atual = 'S' THEN '' ELSE 'Motivo: <i>' || coalesce({_ESCAPE_SQL.format(
          c="CASE WHEN l.ie_atualizacao_sistema = 'E' THEN 'Erro Oracle - TI observar logs.' ELSE l.ds_observacao END")},
          '') || '</i><br>' END AS ds_linha
  FROM ({IDENTIFIER_BACKFILL_SQL}) l JOIN pessoa p ON p.cd_pessoa = l.cd_pessoa"""

LOOKUP_REQUESTS_SQL = """SELECT DISTINCT trim(nm_usuario_solicitante) AS nm_login,
    regexp_replace(cpf, '[^0-9]', '', 'g') AS cpf,
    to_json({nm_login: trim(nm_usuario_solicitante), cpf: regexp_replace(cpf, '[^0-9]', '', 'g')})::VARCHAR AS ds_request,
    CAST(octet_length(encode(to_json({nm_login: trim(nm_usuario_solicitante),
      cpf: regexp_replace(cpf, '[^0-9]', '', 'g')})::VARCHAR)) AS INTEGER) AS nr_bytes
  FROM tbl_agendamento_consulta
  WHERE trim(nm_usuario_solicitante) <> '' AND length(regexp_replace(cpf, '[^0-9]', '', 'g')) = 11"""

CONTACT_QUALITY_REPORT_SQL = """WITH p AS (
    SELECT regexp_replace(nr_celular, '[^0-9]', '', 'g') AS d, ds_email FROM pessoa),
  q AS (SELECT CASE WHEN length(d) IN (12, 13) AND starts_with(d, '55') THEN substring(d, 3) ELSE d END AS f,
          ds_email FROM p),
  r AS (SELECT coalesce(length(f) = 10 OR (length(f) = 11 AND substring(f, 3, 1) = '9'), false) AS phone,
          coalesce(len(list_filter(string_split(ds_email, ';'),
            lambda x: regexp_full_match(trim(x), '[^@]+@[^@]*\\.[^@]*'))) > 0, false) AS email FROM q)
  SELECT count(*) AS qt_pessoas, count(*) FILTER (WHERE phone) AS qt_com_celular,
    count(*) FILTER (WHERE email) AS qt_com_email, count(*) FILTER (WHERE NOT phone AND NOT email) AS qt_sem_contato
  FROM r"""
