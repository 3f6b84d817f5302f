"""Quality checks on the staged booking feeds: declared widths and formats,
tax-id check digits and identity clusters, re-sent and late events, and
disagreements with the patient register or the scheduling system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.functions.contacts import cpf_digits, with_cpf_check
from careflow.functions.dates import parse_date, parse_date_time, parse_datetime, seconds_between, time_seconds, ts
from careflow.functions.text import digits_only, name_key
from careflow.operators.components import connected_components
from careflow.sources.schemas import BOOKING_STAGING, BOOKING_STAGING_WIDTHS

SLOT = "id_age_consulta_hor"
MAX_CNS_DIGITS = 16


def staging_schema_validation(staging: DataFrame, widths: dict[str, int] = BOOKING_STAGING_WIDTHS) -> DataFrame:
    """One row per (staged row, broken rule); NULL passes every rule."""
    rules = [F.when(F.length(c) > w, F.lit(f"largura:{c}")) for c, w in widths.items()]
    rules.append(F.when(F.length(F.abs("nr_cns").cast("string")) > MAX_CNS_DIGITS, F.lit("precisao:nr_cns")))
    for c in ("dt_agenda", "dt_nasc"):
        rules.append(F.when(F.col(c).isNotNull() & parse_date(c, trim=False).isNull(), F.lit(f"formato:{c}")))
    rules.append(F.when(F.col("hr_ini").isNotNull() & time_seconds("hr_ini", trim=False).isNull(),
                        F.lit("formato:hr_ini")))
    broken = F.filter(F.array(*rules), lambda r: r.isNotNull())
    return staging.select("nr_sequencia", F.explode(broken).alias("ds_regra"))


def quarantine(staging: DataFrame, violations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into (clean, quarantined) by the violations found."""
    bad = violations.select("nr_sequencia").distinct()
    return staging.join(bad, "nr_sequencia", "left_anti"), staging.join(bad, "nr_sequencia", "left_semi")


def patient_identity_check(staging: DataFrame) -> DataFrame:
    """Per staged row: tax-id digits, check-digit validity, and conflicting identities."""
    rows = with_cpf_check(staging.select("nr_sequencia", "cd_cliente", cpf_digits("cpf").alias("cpf_digitos")),
                          "cpf_digitos", "_valid")
    conflicts = (rows.where(F.col("_valid") & F.col("cd_cliente").isNotNull())
                 .groupBy("cpf_digitos").agg(F.count_distinct("cd_cliente").alias("_n"))
                 .where(F.col("_n") >= 2).select("cpf_digitos", F.lit(True).alias("_conflict")))
    return (rows.join(conflicts, "cpf_digitos", "left")
            .select("nr_sequencia", "cpf_digitos", F.when(F.col("_valid"), "S").otherwise("N").alias("ie_cpf_valido"),
                    F.when(F.col("_valid") & F.coalesce("_conflict", F.lit(False)), "S").otherwise("N")
                    .alias("ie_conflito")))


def identity_links(staging: DataFrame) -> DataFrame:
    """Bipartite edges (client, identity attribute): a valid tax id or a health card."""
    digits = staging.where(F.col("cd_cliente").isNotNull()).select("cd_cliente", cpf_digits("cpf").alias("_d"))
    cpf = (with_cpf_check(digits, "_d", "_ok")
           .select("cd_cliente", F.when(F.col("_ok"), F.concat(F.lit("cpf:"), F.col("_d"))).alias("attr")))
    cns = (staging.where(F.col("cd_cliente").isNotNull() & F.col("nr_cns").isNotNull())
           .select("cd_cliente", F.concat(F.lit("cns:"), F.col("nr_cns").cast("string")).alias("attr")))
    return cpf.where(F.col("attr").isNotNull()).unionByName(cns).distinct()


def patient_identity_clusters(staging: DataFrame) -> DataFrame:
    """Clusters of staged client records linked by a shared valid tax id or health card.

    Every client is linked with the smallest client of each of its attributes, so no pairs are formed.
    """
    clients = staging.where(F.col("cd_cliente").isNotNull()).select("cd_cliente").distinct()
    links = identity_links(staging)
    first = links.groupBy("attr").agg(F.min("cd_cliente").alias("primeiro"))
    found = connected_components(links.join(first, "attr"), "cd_cliente", "primeiro")
    comp = (clients.join(found, clients["cd_cliente"] == found["node"], "left")
            .select("cd_cliente", F.coalesce("component", "cd_cliente").alias("label")))
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("qt_membros"))
    return comp.join(sizes, "label").select("cd_cliente", F.col("label").alias("nr_cluster"), "qt_membros")


def _versions(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_v``, a digest that is equal for rows equal in every column, nulls included."""
    exact = (F.col(c).cast("string").alias(c) if kind.startswith("timestamp") else F.col(c) for c, kind in rows.dtypes)  # JSON has milliseconds only
    return rows.withColumn("_v", F.sha2(F.to_json(F.struct(*exact)), 256))


def staging_key_guard(feeds: dict[str, DataFrame], as_of: str) -> DataFrame:
    """Per feed and key (its first column): rows, different versions, and whether the key may load.

    Copies of one row are accepted, with ``as_of`` for a missing load time; keys with conflicting
    rows are quarantined.
    """
    def per_feed(name: str, rows: DataFrame) -> DataFrame:
        versions = (_versions(rows).groupBy(F.col(rows.columns[0]).cast("decimal(30,0)").alias("nr_chave"), "_v")
                    .agg(F.count(F.lit(1)).alias("_n"), F.max("dt_atualizacao").alias("_t")))
        return (versions.groupBy("nr_chave").agg(F.sum("_n").alias("qt_linhas"), F.count(F.lit(1)).alias("qt_versoes"), F.max("_t").alias("_t"))
                .select(F.lit(name).alias("ds_origem"), "nr_chave", "qt_linhas", "qt_versoes", "_t"))

    parts = [per_feed(*feed) for feed in feeds.items()]
    keys = parts[0]
    for part in parts[1:]:
        keys = keys.unionByName(part)
    accepted = F.col("qt_versoes") == 1
    return keys.select("ds_origem", "nr_chave", "qt_linhas", "qt_versoes", F.when(accepted, "aceita").otherwise("quarentena").alias("ie_situacao"),
                       F.when(accepted, F.coalesce("_t", ts(as_of))).alias("dt_atualizacao"))


def split_by_key(rows: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """The rows of a feed to load, each once and with a load time, and all rows of conflicting keys."""
    key = rows.columns[0]
    conflicts = _versions(rows).groupBy(key).agg(F.min("_v").alias("_a"), F.max("_v").alias("_b")).where("_a <> _b").select(key)
    clean = _versions(rows.join(conflicts, key, "left_anti")).dropDuplicates([key]).drop("_v")
    return clean.withColumn("dt_atualizacao", F.coalesce("dt_atualizacao", ts(as_of))), rows.join(conflicts, key, "left_semi")


def staging_duplicate_events(staging: DataFrame) -> DataFrame:
    """Groups of staged events identical except for sequence number and staging time."""
    same = [c for c in staging.columns if c not in ("nr_sequencia", "dt_atualizacao")]
    return (staging.groupBy(*same)
            .agg(F.min("nr_sequencia").alias("nr_seq_primeiro"), F.count(F.lit(1)).alias("qt_copias"))
            .where(F.col("qt_copias") >= 2)
            .select("nr_seq_primeiro", SLOT, "qt_copias"))


def late_staging_events(staging: DataFrame, cancels: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per feed and staging day: events, events without a source time, late events, worst delay."""
    def per_feed(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("ds_origem"), "dt_atualizacao",
                         parse_datetime("dt_ultima_atualiz").alias("_src"))
    rows = per_feed(staging, "agendamento").unionByName(per_feed(cancels, "cancelamento"))
    delay = seconds_between("_src", "dt_atualizacao")
    return (rows.groupBy("ds_origem", F.to_date("dt_atualizacao").alias("dt_dia"))
            .agg(F.count(F.lit(1)).alias("qt_eventos"), F.count(F.when(F.col("_src").isNull(), 1)).alias("qt_sem_hora"),
                 F.count(F.when(delay > late_hours * 3600, 1)).alias("qt_atrasados"),
                 F.max(F.floor(delay / 60)).cast("bigint").alias("max_atraso_min")))


def weekday_mismatch(staging: DataFrame) -> DataFrame:
    """Staged rows whose weekday code (Sunday 1 .. Saturday 7) disagrees with their date."""
    expected = F.dayofweek(parse_date("dt_agenda"))
    return (staging.where(expected.isNotNull() & F.col("cd_dia").isNotNull())
            .select("nr_sequencia", "cd_dia", expected.alias("cd_dia_esperado"))
            .where(F.col("cd_dia") != F.col("cd_dia_esperado")))


def unit_name_variants(staging: DataFrame, cancels: DataFrame) -> DataFrame:
    """Requesting units spelled several ways, with the most used spelling (ties: smallest)."""
    cols = ["cd_unidade_solicitante", F.upper(F.trim("nm_unidade_solicitante")).alias("nome")]
    names = (staging.select(*cols).unionByName(cancels.select(*cols))
             .where(F.col("cd_unidade_solicitante").isNotNull() & (F.col("nome") != "")))
    counts = names.groupBy("cd_unidade_solicitante", "nome").agg(F.count(F.lit(1)).alias("n"))
    return (counts.groupBy("cd_unidade_solicitante")
            .agg(F.count(F.lit(1)).alias("qt_variantes"), F.min(F.struct((-F.col("n")).alias("n"), "nome")).alias("_top"))
            .where(F.col("qt_variantes") >= 2)
            .select("cd_unidade_solicitante", "qt_variantes", F.col("_top.nome").alias("ds_nome_principal")))


def staged_system_reconciliation(staging: DataFrame, agenda: DataFrame) -> DataFrame:
    """Staged bookings naming a system appointment, compared with that appointment."""
    staged = (staging.where((F.col("tp_evento") == "A") & F.col("nr_seq_agend_sis").isNotNull())
              .select("nr_sequencia", "nr_seq_agend_sis", "cd_pessoa_sis",
                      parse_date_time("dt_agenda", "hr_ini").alias("_t")))
    system = agenda.select(F.col("nr_sequencia").alias("nr_seq_agend_sis"), F.col("dt_agenda").alias("_dt"),
                           F.col("cd_pessoa").alias("_p"), F.lit(True).alias("_found"))
    pessoa_diff = F.col("cd_pessoa_sis").isNotNull() & ~F.trim("cd_pessoa_sis").eqNullSafe(F.col("_p").cast("string"))
    state = (F.when(F.col("_found").isNull(), "ausente").when(F.col("_t").isNull(), "data invalida")
             .when(F.col("_t") != F.col("_dt"), "data divergente").when(pessoa_diff, "pessoa divergente")
             .otherwise("ok"))
    return staged.join(system, "nr_seq_agend_sis", "left").select("nr_sequencia", "nr_seq_agend_sis",
                                                                  state.alias("ie_situacao"))


def register_staging_discrepancy(staging: DataFrame, persons: DataFrame) -> DataFrame:
    """Staged patient data (name, birth date, tax id) that disagrees with the register."""
    reg = persons.where(F.col("nr_cliente").isNotNull()).select(
        F.col("nr_cliente").alias("cd_cliente"), "cd_pessoa", name_key("nm_pessoa").alias("_rk"),
        F.to_date("dt_nascimento").alias("_rb"), digits_only("nr_cpf").alias("_rc"))
    st = staging.select("nr_sequencia", "cd_cliente", name_key("nm_cliente").alias("_sk"),
                        F.to_date(parse_date("dt_nasc")).alias("_sb"), digits_only("cpf").alias("_sc"))
    j = st.join(reg, "cd_cliente")
    flag = lambda c: F.when(F.coalesce(c, F.lit(False)), "S").otherwise("N")
    name_diff = (F.col("_sk") != "") & (F.col("_rk") != "") & (F.col("_sk") != F.col("_rk"))
    birth_diff = F.col("_sb").isNotNull() & (F.col("_rb").isNull() | (F.col("_sb") != F.col("_rb")))
    cpf_diff = (F.length("_sc") == 11) & (F.length("_rc") == 11) & (F.col("_sc") != F.col("_rc"))
    out = j.select("nr_sequencia", "cd_pessoa", flag(name_diff).alias("ie_nome_diverge"),
                   flag(birth_diff).alias("ie_nasc_diverge"), flag(cpf_diff).alias("ie_cpf_diverge"))
    return out.where((F.col("ie_nome_diverge") == "S") | (F.col("ie_nasc_diverge") == "S")
                     | (F.col("ie_cpf_diverge") == "S"))




# Expected-result SQL (DuckDB, tables as views under their names) stating what the jobs return.

_DATE_OK_SQL = """(regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND try_strptime({c}, '%d/%m/%Y') IS NOT NULL)"""

WEEKDAY_MISMATCH_SQL = f"""SELECT nr_sequencia, cd_dia, dayofweek(strptime(trim(dt_agenda), '%d/%m/%Y')) + 1 AS cd_dia_esperado
  FROM tbl_agendamento_consulta
  WHERE {_DATE_OK_SQL.format(c='trim(dt_agenda)')} AND cd_dia IS NOT NULL
    AND cd_dia <> dayofweek(strptime(trim(dt_agenda), '%d/%m/%Y')) + 1"""

STAGING_DUPLICATE_EVENTS_SQL = """SELECT min(nr_sequencia) AS nr_seq_primeiro, any_value(id_age_consulta_hor) AS id_age_consulta_hor,
    count(*) AS qt_copias
  FROM tbl_agendamento_consulta GROUP BY {cols} HAVING count(*) >= 2""".format(
    cols=", ".join(n.name for n in BOOKING_STAGING.fields if n.name not in ("nr_sequencia", "dt_atualizacao")))

UNIT_NAME_VARIANTS_SQL = """WITH n AS (
    SELECT cd_unidade_solicitante AS u, upper(trim(nm_unidade_solicitante)) AS nome FROM tbl_agendamento_consulta
    UNION ALL SELECT cd_unidade_solicitante, upper(trim(nm_unidade_solicitante)) FROM tbl_cancel_consulta),
  c AS (SELECT u, nome, count(*) AS k FROM n WHERE u IS NOT NULL AND nome <> '' GROUP BY 1, 2)
  SELECT u AS cd_unidade_solicitante, count(*) AS qt_variantes, arg_min(nome, (-k, nome)) AS ds_nome_principal
  FROM c GROUP BY u HAVING count(*) >= 2"""

PATIENT_IDENTITY_CHECK_SQL = """WITH d AS (
    SELECT nr_sequencia, cd_cliente, nullif(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS cpf_digitos
    FROM tbl_agendamento_consulta),
  w AS (SELECT *, list_transform(range(1, 12), lambda i: CAST(substring(cpf_digitos, i, 1) AS INT)) AS x FROM d
        WHERE length(cpf_digitos) = 11),
  s AS (SELECT nr_sequencia, (list_sum(list_transform(range(1, 10), lambda i: x[i] * (11 - i))) % 11) AS r1,
          (list_sum(list_transform(range(1, 11), lambda i: x[i] * (12 - i))) % 11) AS r2, x FROM w),
  v AS (SELECT nr_sequencia, len(list_distinct(x)) > 1 AND (CASE WHEN r1 < 2 THEN 0 ELSE 11 - r1 END) = x[10]
          AND (CASE WHEN r2 < 2 THEN 0 ELSE 11 - r2 END) = x[11] AS ok FROM s),
  dd AS (SELECT d.*, coalesce(v.ok, false) AS ok FROM d LEFT JOIN v USING (nr_sequencia)),
  cf AS (SELECT cpf_digitos FROM dd WHERE ok AND cd_cliente IS NOT NULL GROUP BY 1 HAVING count(DISTINCT cd_cliente) >= 2)
  SELECT nr_sequencia, cpf_digitos, CASE WHEN ok THEN 'S' ELSE 'N' END AS ie_cpf_valido,
    CASE WHEN ok AND cpf_digitos IN (SELECT cpf_digitos FROM cf) THEN 'S' ELSE 'N' END AS ie_conflito
  FROM dd"""

STAGED_SYSTEM_RECONCILIATION_SQL = """WITH s AS (
    SELECT nr_sequencia, nr_seq_agend_sis, cd_pessoa_sis,
      CASE WHEN regexp_full_match(trim(dt_agenda), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
        AND regexp_full_match(trim(hr_ini), '[0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND CAST(substring(trim(hr_ini), 1, 2) AS INT) < 24 AND CAST(substring(trim(hr_ini), 4, 2) AS INT) < 60
        AND CAST(substring(trim(hr_ini), 7, 2) AS INT) < 60
      THEN try_strptime(trim(dt_agenda) || ' ' || trim(hr_ini), '%d/%m/%Y %H:%M:%S') END AS t
    FROM tbl_agendamento_consulta WHERE tp_evento = 'A' AND nr_seq_agend_sis IS NOT NULL)
  SELECT s.nr_sequencia, s.nr_seq_agend_sis,
    CASE WHEN a.nr_sequencia IS NULL THEN 'ausente' WHEN s.t IS NULL THEN 'data invalida'
      WHEN s.t <> a.dt_agenda THEN 'data divergente'
      WHEN s.cd_pessoa_sis IS NOT NULL AND trim(s.cd_pessoa_sis) IS DISTINCT FROM CAST(a.cd_pessoa AS VARCHAR)
        THEN 'pessoa divergente' ELSE 'ok' END AS ie_situacao
  FROM s LEFT JOIN agenda_cliente a ON a.nr_sequencia = s.nr_seq_agend_sis"""

LATE_STAGING_EVENTS_SQL = """WITH r AS (
    SELECT 'agendamento' AS ds_origem, dt_atualizacao, dt_ultima_atualiz AS x FROM tbl_agendamento_consulta
    UNION ALL SELECT 'cancelamento', dt_atualizacao, dt_ultima_atualiz FROM tbl_cancel_consulta),
  s AS (SELECT ds_origem, dt_atualizacao,
          CASE WHEN regexp_full_match(trim(x), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND CAST(substring(trim(x), 12, 2) AS INT) < 24 AND CAST(substring(trim(x), 15, 2) AS INT) < 60
            AND CAST(substring(trim(x), 18, 2) AS INT) < 60
          THEN try_strptime(trim(x), '%d/%m/%Y %H:%M:%S') END AS src FROM r)
  SELECT ds_origem, CAST(dt_atualizacao AS DATE) AS dt_dia, count(*) AS qt_eventos,
    count(*) FILTER (WHERE src IS NULL) AS qt_sem_hora,
    count(*) FILTER (WHERE dt_atualizacao - src > INTERVAL 24 HOUR) AS qt_atrasados,
    CAST(max(floor(epoch_us(dt_atualizacao - src) / 60e6)) AS BIGINT) AS max_atraso_min
  FROM s GROUP BY 1, 2"""

_WIDTH_RULES_SQL = "\n    UNION ALL ".join(
    f"SELECT nr_sequencia, 'largura:{c}' AS ds_regra FROM tbl_agendamento_consulta WHERE length({c}) > {w}"
    for c, w in BOOKING_STAGING_WIDTHS.items())

STAGING_SCHEMA_VALIDATION_SQL = f"""{_WIDTH_RULES_SQL}
    UNION ALL SELECT nr_sequencia, 'precisao:nr_cns' FROM tbl_agendamento_consulta
      WHERE length(CAST(abs(nr_cns) AS VARCHAR)) > 16
    UNION ALL SELECT nr_sequencia, 'formato:dt_agenda' FROM tbl_agendamento_consulta
      WHERE dt_agenda IS NOT NULL AND NOT {_DATE_OK_SQL.format(c='dt_agenda')}
    UNION ALL SELECT nr_sequencia, 'formato:dt_nasc' FROM tbl_agendamento_consulta
      WHERE dt_nasc IS NOT NULL AND NOT {_DATE_OK_SQL.format(c='dt_nasc')}
    UNION ALL SELECT nr_sequencia, 'formato:hr_ini' FROM tbl_agendamento_consulta
      WHERE hr_ini IS NOT NULL AND NOT (regexp_full_match(hr_ini, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
        AND TRY_CAST(substring(hr_ini, 1, 2) AS INT) < 24 AND TRY_CAST(substring(hr_ini, 4, 2) AS INT) < 60
        AND TRY_CAST(substring(hr_ini, 7, 2) AS INT) < 60)"""


def _name_key_sql(c: str) -> str:
    return (f"trim(regexp_replace(upper(regexp_replace(nfc_normalize(strip_accents({c})), '\\p{{M}}', '', 'g')), "
            f"'\\s+', ' ', 'g'))")


REGISTER_STAGING_DISCREPANCY_SQL = f"""WITH j AS (
    SELECT s.nr_sequencia, p.cd_pessoa,
      coalesce({_name_key_sql('s.nm_cliente')}, '') AS sk, coalesce({_name_key_sql('p.nm_pessoa')}, '') AS rk,
      CASE WHEN {_DATE_OK_SQL.format(c='trim(s.dt_nasc)')} THEN CAST(strptime(trim(s.dt_nasc), '%d/%m/%Y') AS DATE) END
        AS sb,
      CAST(p.dt_nascimento AS DATE) AS rb,
      regexp_replace(s.cpf, '[^0-9]', '', 'g') AS sc, regexp_replace(p.nr_cpf, '[^0-9]', '', 'g') AS rc
    FROM tbl_agendamento_consulta s JOIN pessoa p ON p.nr_cliente = s.cd_cliente),
  f AS (SELECT nr_sequencia, cd_pessoa,
          CASE WHEN sk <> '' AND rk <> '' AND sk <> rk THEN 'S' ELSE 'N' END AS ie_nome_diverge,
          CASE WHEN sb IS NOT NULL AND (rb IS NULL OR sb <> rb) THEN 'S' ELSE 'N' END AS ie_nasc_diverge,
          CASE WHEN length(sc) = 11 AND length(rc) = 11 AND sc <> rc THEN 'S' ELSE 'N' END AS ie_cpf_diverge FROM j)
  SELECT * FROM f WHERE 'S' IN (ie_nome_diverge, ie_nasc_diverge, ie_cpf_diverge)"""


STAGING_KEY_GUARD_SQL = """SELECT ds_origem, nr_chave, qt_linhas, qt_versoes, CASE WHEN qt_versoes = 1 THEN 'aceita' ELSE 'quarentena' END AS ie_situacao,
    CASE WHEN qt_versoes = 1 THEN coalesce(carga, TIMESTAMP '2025-10-01 00:00:00') END AS dt_atualizacao
  FROM (SELECT 'agendamento' AS ds_origem, CAST(nr_sequencia AS DECIMAL(30,0)) AS nr_chave, count(*) AS qt_linhas,
      count(DISTINCT t) AS qt_versoes, max(dt_atualizacao) AS carga FROM tbl_agendamento_consulta t GROUP BY ALL
    UNION ALL SELECT 'cancelamento' AS ds_origem, CAST(nr_sequencia AS DECIMAL(30,0)) AS nr_chave, count(*) AS qt_linhas,
      count(DISTINCT t) AS qt_versoes, max(dt_atualizacao) AS carga FROM tbl_cancel_consulta t GROUP BY ALL
    UNION ALL SELECT 'hemocomponente' AS ds_origem, CAST(nr_seq_registro AS DECIMAL(30,0)) AS nr_chave, count(*) AS qt_linhas,
      count(DISTINCT t) AS qt_versoes, max(dt_atualizacao) AS carga FROM tbl_hemocomponente t GROUP BY ALL)"""
