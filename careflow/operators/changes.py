"""Register change-feed jobs: validation guards in front of the register,
merging the feed into a new snapshot, and the versioned field history.

The feed (``pessoa_alteracao``) carries one row per change event with the new
values of the changed fields; repeated deliveries share ``nr_seq_alteracao``
and collapse to one event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.functions.contacts import clean_phone, phone_is_valid
from careflow.functions.ordering import earliest_after, latest_before

FIELDS = ["nm_pessoa", "ie_sexo", "nr_celular", "ds_email", "dt_obito"]
BUCKET_EVENTS = 100_000  # events per bucket of the ordered lookups (by event number)
ALLOWED_SEX = ("F", "I", "M")
DEATH_PROFILES = (1, 4)
REASON_OPEN_STAY = "atendimento aberto"
REASON_NO_PERMISSION = "usuario sem permissao"
REASON_BAD_SEX = "sexo invalido"


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per event. Repeated deliveries are identical rows, so callers filter
    before this step and the filter reaches the Parquet scan."""
    return changes.dropDuplicates(["nr_seq_alteracao"])


def append_only_guard(changes: DataFrame, strict: bool = False) -> DataFrame:
    """Inserts pass; updates, deletes and unknown operations are rejected.

    With ``strict`` the job fails as soon as a rejected row is computed, the way
    a guard aborts the whole statement.
    """
    op = F.col("ie_operacao")
    reason = (F.when(op == "I", None).when(op == "U", "alteracao nao permitida")
              .when(op == "D", "exclusao nao permitida").otherwise("operacao desconhecida"))
    out = distinct_changes(changes).select("nr_seq_alteracao", "ie_operacao",
                                           F.when(op == "I", "S").otherwise("N").alias("ie_aceito"),
                                           reason.alias("ds_motivo"))
    if strict:
        # As a filter, since an unused column would be pruned together with its error.
        out = out.where(F.when(F.col("ie_aceito") == "S", F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("alteração recusada: "), F.col("ds_motivo"))).cast("boolean")))
    return out


def domain_message(column: str, allowed: tuple[str, ...]) -> Column:
    values = ", ".join(sorted(allowed))
    return F.concat(F.lit(f"Valor invalido para {column}: "), F.coalesce(F.col(column), F.lit("NULL")),
                    F.lit(f". Permitidos: {values}"))


def domain_validation(changes: DataFrame, column: str = "ie_sexo", allowed: tuple[str, ...] = ALLOWED_SEX) -> DataFrame:
    """Inserts and updates whose ``column`` is outside ``allowed`` (exact match; NULL rejected)."""
    ok = F.coalesce(F.col(column).isin(*allowed), F.lit(False))
    return (distinct_changes(changes.where(F.col("ie_operacao").isin("I", "U")))
            .select("nr_seq_alteracao", column, F.when(ok, "S").otherwise("N").alias("ie_valido"),
                    F.when(~ok, domain_message(column, allowed)).alias("ds_motivo")))


def _death_registrations(changes: DataFrame) -> DataFrame:
    return changes.where((F.col("ie_operacao") == "U") & F.col("dt_obito_ant").isNull() & F.col("dt_obito").isNotNull())


def _open_stay_flags(events: DataFrame, stays: DataFrame) -> DataFrame:
    """``nr_seq_alteracao`` of events whose patient had a stay open at the change time."""
    return (events.select("nr_seq_alteracao", "cd_pessoa", "dt_alteracao")
            .join(stays.select("cd_pessoa", "dt_entrada", "dt_alta"), "cd_pessoa")
            .where((F.col("dt_entrada") <= F.col("dt_alteracao"))
                   & (F.col("dt_alta").isNull() | (F.col("dt_alta") > F.col("dt_alteracao"))))
            .select("nr_seq_alteracao").distinct().withColumn("_open", F.lit(True)))


def _reasons(*pairs: tuple[Column, str]) -> Column:
    parts = [F.when(cond, F.lit(text)) for cond, text in pairs]
    joined = F.concat_ws("; ", *parts)
    return F.when(joined != "", joined)


def death_registration_guard(changes: DataFrame, stays: DataFrame,
                             permitted_profiles: tuple[int, ...] = DEATH_PROFILES) -> DataFrame:
    """Newly registered deaths, accepted only without an open stay and with a permitted profile."""
    deaths = distinct_changes(_death_registrations(changes))
    j = deaths.join(_open_stay_flags(deaths, stays), "nr_seq_alteracao", "left")
    reason = _reasons((F.coalesce("_open", F.lit(False)), REASON_OPEN_STAY),
                      (~F.coalesce(F.col("cd_perfil").isin(*permitted_profiles), F.lit(False)), REASON_NO_PERMISSION))
    return j.select("nr_seq_alteracao", "cd_pessoa", "dt_obito",
                    F.when(reason.isNull(), "S").otherwise("N").alias("ie_aceito"), reason.alias("ds_motivo"))


def death_followups(decisions: DataFrame) -> DataFrame:
    """One follow-up row per accepted death registration (e.g. to cancel appointments)."""
    return (decisions.where(F.col("ie_aceito") == "S")
            .select("nr_seq_alteracao", "cd_pessoa", "dt_obito", F.lit("obito_registrado").alias("ds_acao")))


def change_guard(changes: DataFrame, stays: DataFrame, permitted_profiles: tuple[int, ...] = DEATH_PROFILES,
                 allowed_sex: tuple[str, ...] = ALLOWED_SEX) -> DataFrame:
    """All register guards on inserts and updates: sex domain, then death-registration rules."""
    ev = distinct_changes(changes.where(F.col("ie_operacao").isin("I", "U")))
    is_death = (F.col("ie_operacao") == "U") & F.col("dt_obito_ant").isNull() & F.col("dt_obito").isNotNull()
    j = ev.join(_open_stay_flags(_death_registrations(ev), stays), "nr_seq_alteracao", "left")
    reason = _reasons(
        (~F.coalesce(F.col("ie_sexo").isin(*allowed_sex), F.lit(False)), REASON_BAD_SEX),
        (is_death & F.coalesce("_open", F.lit(False)), REASON_OPEN_STAY),
        (is_death & ~F.coalesce(F.col("cd_perfil").isin(*permitted_profiles), F.lit(False)), REASON_NO_PERMISSION))
    return j.select("nr_seq_alteracao", "cd_pessoa", F.when(reason.isNull(), "S").otherwise("N").alias("ie_aceito"),
                    reason.alias("ds_motivo"))


def cleanse_and_route(changes: DataFrame, persons: DataFrame) -> DataFrame:
    """Changed rows with a cleaned phone, the current register name, and load/error routing."""
    ev = distinct_changes(changes.where(F.col("ie_operacao").isin("I", "U")))
    j = ev.select("nr_seq_alteracao", "cd_pessoa", clean_phone("nr_celular").alias("nr_celular_limpo")).join(
        persons.select("cd_pessoa", F.col("nm_pessoa").alias("nm_pessoa_atual"), F.lit(True).alias("_exists")),
        "cd_pessoa", "left")
    phone_ok = phone_is_valid("nr_celular_limpo")
    reason = F.when(~phone_ok, "telefone invalido").when(F.col("_exists").isNull(), "pessoa inexistente")
    return j.select("nr_seq_alteracao", "cd_pessoa", "nr_celular_limpo", "nm_pessoa_atual",
                    F.when(reason.isNull(), "carga").otherwise("erro").alias("ie_destino"), reason.alias("ds_motivo"))


def merge_changes(persons: DataFrame, changes: DataFrame) -> DataFrame:
    """The register after applying the change feed, in event-number order per patient.

    Only aggregations per patient (latest delete, first insert after it, latest
    non-NULL value of each field), so a patient with very many events is
    combined map-side rather than replayed in one task.
    """
    ev = distinct_changes(changes)
    last_delete = ev.groupBy("cd_pessoa").agg(F.max(F.when(F.col("ie_operacao") == "D", F.col("nr_seq_alteracao")))
                                              .alias("_last_d"))
    live = (ev.join(last_delete, "cd_pessoa")
            .where(F.col("_last_d").isNull() | (F.col("nr_seq_alteracao") > F.col("_last_d"))))
    latest = lambda f: F.max(F.when(F.col(f).isNotNull(), F.struct(F.col("nr_seq_alteracao").alias("s"),
                                                                    F.col(f).alias("v")))).alias(f"_{f}")
    per_person = (live.groupBy("cd_pessoa").agg(
        F.first("_last_d").alias("_last_d"),
        F.min(F.when(F.col("ie_operacao") == "I", F.col("nr_seq_alteracao"))).alias("_first_i"),
        *[latest(f) for f in FIELDS]))
    # Persons deleted with nothing after the delete still need to disappear.
    deleted_only = last_delete.where(F.col("_last_d").isNotNull()).join(per_person.select("cd_pessoa"), "cd_pessoa",
                                                                        "left_anti")
    base = persons.withColumn("_in_base", F.lit(True))
    j = (base.join(per_person.unionByName(deleted_only, allowMissingColumns=True), "cd_pessoa", "full"))
    restarted = F.col("_last_d").isNotNull() | F.col("_in_base").isNull()  # row (re)created by an insert
    exists = F.when(restarted, F.col("_first_i").isNotNull()).otherwise(F.lit(True))
    out_cols = []
    for c in persons.columns:
        if c == "cd_pessoa":
            out_cols.append(F.col(c))
        elif c in FIELDS:
            s, v = F.col(f"_{c}.s"), F.col(f"_{c}.v")
            out_cols.append(F.when(restarted, F.when(s >= F.col("_first_i"), v))
                            .otherwise(F.coalesce(v, F.col(c))).alias(c))
        else:
            out_cols.append(F.when(restarted, F.lit(None)).otherwise(F.col(c)).cast(persons.schema[c].dataType).alias(c))
    return j.where(exists).select(*out_cols)


def register_history(changes: DataFrame) -> DataFrame:
    """One version per event: fields carried forward since the last delete, valid until the next event.

    Carried values are latest-earlier lookups split by day of the change, so a
    patient with a very long history is not replayed in one task.
    """
    ev = distinct_changes(changes)
    seq = F.col("nr_seq_alteracao")
    bucket = F.floor(seq / F.lit(BUCKET_EVENTS))
    order = [seq]
    deleted = F.col("ie_operacao") == "D"
    carried = {f"_c_{f}": F.when(~deleted & F.col(f).isNotNull(), F.struct(seq.alias("s"), F.col(f).alias("v")))
               for f in FIELDS}
    carried["_last_d"] = F.when(deleted, seq)
    ev = latest_before(ev, ["cd_pessoa"], bucket, order, carried, inclusive=True)
    ev = earliest_after(ev, ["cd_pessoa"], bucket, order, F.col("dt_alteracao"), "dt_fim")
    since_delete = lambda f: F.when(F.col("_last_d").isNull() | (F.col(f"_c_{f}.s") > F.col("_last_d")),
                                    F.col(f"_c_{f}.v"))
    fields = [F.when(deleted, None).otherwise(since_delete(f)).alias(f) for f in FIELDS]
    return ev.select("cd_pessoa", "nr_seq_alteracao", F.col("dt_alteracao").alias("dt_inicio"), "dt_fim", *fields,
                     F.when(deleted, "S").otherwise("N").alias("ie_excluido"))


# Expected-result SQL (DuckDB, tables as views under their names) stating what the jobs return.

APPEND_ONLY_GUARD_SQL = """SELECT DISTINCT nr_seq_alteracao, ie_operacao,
    CASE WHEN ie_operacao = 'I' THEN 'S' ELSE 'N' END AS ie_aceito,
    CASE WHEN ie_operacao = 'I' THEN NULL WHEN ie_operacao = 'U' THEN 'alteracao nao permitida'
      WHEN ie_operacao = 'D' THEN 'exclusao nao permitida' ELSE 'operacao desconhecida' END AS ds_motivo
  FROM pessoa_alteracao"""

DOMAIN_VALIDATION_SQL = """SELECT DISTINCT nr_seq_alteracao, ie_sexo,
    CASE WHEN ie_sexo IN ('F', 'I', 'M') THEN 'S' ELSE 'N' END AS ie_valido,
    CASE WHEN ie_sexo IN ('F', 'I', 'M') THEN NULL
      ELSE 'Valor invalido para ie_sexo: ' || coalesce(ie_sexo, 'NULL') || '. Permitidos: F, I, M' END AS ds_motivo
  FROM pessoa_alteracao WHERE ie_operacao IN ('I', 'U')"""

DEATH_REGISTRATION_GUARD_SQL = """WITH e AS (SELECT DISTINCT * FROM pessoa_alteracao
               WHERE ie_operacao = 'U' AND dt_obito_ant IS NULL AND dt_obito IS NOT NULL),
  r AS (SELECT e.*, EXISTS (SELECT 1 FROM atendimento a WHERE a.cd_pessoa = e.cd_pessoa
          AND a.dt_entrada <= e.dt_alteracao AND (a.dt_alta IS NULL OR a.dt_alta > e.dt_alteracao)) AS aberto,
          coalesce(cd_perfil IN (1, 4), false) AS permitido FROM e)
  SELECT nr_seq_alteracao, cd_pessoa, dt_obito, CASE WHEN NOT aberto AND permitido THEN 'S' ELSE 'N' END AS ie_aceito,
    nullif(concat_ws('; ', CASE WHEN aberto THEN 'atendimento aberto' END,
      CASE WHEN NOT permitido THEN 'usuario sem permissao' END), '') AS ds_motivo
  FROM r"""

_CLEAN_PHONE_SQL = """CASE WHEN length(regexp_replace({c}, '[^0-9]', '', 'g')) IN (12, 13)
      AND starts_with(regexp_replace({c}, '[^0-9]', '', 'g'), '55')
    THEN substring(regexp_replace({c}, '[^0-9]', '', 'g'), 3) ELSE regexp_replace({c}, '[^0-9]', '', 'g') END"""

CLEANSE_AND_ROUTE_SQL = f"""WITH e AS (SELECT DISTINCT nr_seq_alteracao, cd_pessoa, {_CLEAN_PHONE_SQL.format(c='nr_celular')} AS f
               FROM pessoa_alteracao WHERE ie_operacao IN ('I', 'U')),
  r AS (SELECT e.*, p.nm_pessoa AS nm_pessoa_atual, p.cd_pessoa IS NOT NULL AS existe,
          coalesce(length(f) = 10 OR (length(f) = 11 AND substring(f, 3, 1) = '9'), false) AS ok
        FROM e LEFT JOIN pessoa p ON p.cd_pessoa = e.cd_pessoa)
  SELECT nr_seq_alteracao, cd_pessoa, f AS nr_celular_limpo, nm_pessoa_atual,
    CASE WHEN ok AND existe THEN 'carga' ELSE 'erro' END AS ie_destino,
    CASE WHEN NOT ok THEN 'telefone invalido' WHEN NOT existe THEN 'pessoa inexistente' END AS ds_motivo
  FROM r"""


def register_changes_by_user(changes: DataFrame) -> DataFrame:
    """Register change events per login, operation and day, with patients touched: an
    audit of who changes the register (one integration login carries most events,
    which the map-side combine absorbs)."""
    return (distinct_changes(changes)
            .groupBy("nm_usuario", "ie_operacao", F.to_date("dt_alteracao").alias("dt_dia"))
            .agg(F.count(F.lit(1)).alias("qt_eventos"), F.count_distinct("cd_pessoa").alias("qt_pacientes")))


REGISTER_CHANGES_BY_USER_SQL = """SELECT nm_usuario, ie_operacao, CAST(dt_alteracao AS DATE) AS dt_dia, count(*) AS qt_eventos,
    count(DISTINCT cd_pessoa) AS qt_pacientes
  FROM (SELECT DISTINCT * FROM pessoa_alteracao) GROUP BY 1, 2, 3"""
