"""Appointment (``agenda_cliente``) jobs: procedure lists per visit, booked and
vacant minutes per room, punctuality, occupancy, arrival rules and reminders.

Status codes arrive as ``N``/``n``/``E ``; every rule reads them through
``norm_status`` (upper case, trimmed) unless a rule asks for the exact code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow.functions.contacts import clean_phone, phone_is_valid
from careflow.functions.dates import month_start, ts
from careflow.functions.lists import ordered_items
from careflow.functions.text import norm_status

AS_OF = "2025-10-01 00:00:00"

# Modality abbreviations at the start of a procedure text and their spelled-out form.
MODALITY_PREFIXES = [
    ("TC ", "TOMOGRAFIA COMPUTADORIZADA "),
    ("RM ", "RESSONÂNCIA MAGNÉTICA "),
    ("RX ", "RAIO-X "),
    ("USG", "ULTRASSONOGRAFIA"),
    ("MMG", "MAMOGRAFIA"),
]


def modality_label(text: Column) -> Column:
    """The first three characters of ``text`` with a known abbreviation spelled out."""
    head = F.substring(F.coalesce(text, F.lit("")), 1, 3)
    out = head
    for abbrev, label in reversed(MODALITY_PREFIXES):
        out = F.when(head == abbrev, F.lit(label)).otherwise(out)
    return out


def procedure_item(prefix_text: Column, body_text: Column) -> Column:
    """List item: spelled-out prefix then characters 4..303 of the procedure text."""
    return F.concat(modality_label(prefix_text), F.substring(F.coalesce(body_text, F.lit("")), 4, 300))


def _primary_items(agenda: DataFrame, methods: DataFrame) -> DataFrame:
    return (agenda.where(F.col("nr_ficha").isNotNull())
            .select("nr_ficha", "nr_sequencia", "nr_seq_proc_interno")
            .join(methods.select(F.col("nr_sequencia").alias("nr_seq_proc_interno"), "ds_metodo", "ds_proc_exame"),
                  "nr_seq_proc_interno")
            .select("nr_ficha", F.lit(0).alias("kind"), "nr_sequencia", "nr_seq_proc_interno",
                    procedure_item(F.col("ds_metodo"), F.col("ds_proc_exame")).alias("item")))


def _additional_items(agenda: DataFrame, bridge: DataFrame, methods: DataFrame) -> DataFrame:
    return (agenda.where(F.col("nr_ficha").isNotNull()).select("nr_ficha", "nr_sequencia")
            .join(bridge.select("nr_sequencia", "nr_seq_proc_interno"), "nr_sequencia")
            .join(methods.select(F.col("nr_sequencia").alias("nr_seq_proc_interno"), "ds_proc_exame"),
                  "nr_seq_proc_interno")
            .select("nr_ficha", F.lit(1).alias("kind"), "nr_sequencia", "nr_seq_proc_interno",
                    procedure_item(F.col("ds_proc_exame"), F.col("ds_proc_exame")).alias("item")))


def _method_list(items: DataFrame) -> DataFrame:
    return items.groupBy("nr_ficha").agg(
        ordered_items([F.col("kind"), F.col("nr_sequencia"), F.col("nr_seq_proc_interno")],
                      F.col("item"), ", ").alias("ds_metodos"))


def method_list_primary(agenda: DataFrame, methods: DataFrame) -> DataFrame:
    """Per visit, its appointments' main procedures as one ``item, item, `` text."""
    return _method_list(_primary_items(agenda, methods))


def method_list_additional(agenda: DataFrame, bridge: DataFrame, methods: DataFrame) -> DataFrame:
    """Per visit, the extra procedures booked through the appointment-procedure bridge."""
    return _method_list(_additional_items(agenda, bridge, methods))


def method_list_all(agenda: DataFrame, bridge: DataFrame, methods: DataFrame) -> DataFrame:
    """Per visit, main procedures followed by additional ones, in one aggregate."""
    return _method_list(_primary_items(agenda, methods).unionByName(_additional_items(agenda, bridge, methods)))


def derived_status(as_of: str = AS_OF) -> Column:
    """Cancelled, attended (status E or any arrival scan), no-show (F or past), else scheduled."""
    s = norm_status()
    arrived = F.exists("dt_chegadas", lambda x: x.isNotNull())
    return (F.when(s == "C", "Cancelado")
            .when((s == "E") | arrived, "Atendido")
            .when((s == "F") | (F.col("dt_agenda") < ts(as_of)), "Falta")
            .otherwise("Agendado"))


def schedule_by_status(agenda: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Booked minutes and appointment counts per room, day and derived status."""
    return (agenda.select("nr_seq_local", "ds_local", "nr_minuto_duracao",
                          F.to_date("dt_agenda").alias("dt_agenda"),
                          derived_status(as_of).alias("ds_status_agendamento"))
            .groupBy("nr_seq_local", "dt_agenda", "ds_status_agendamento")
            .agg(F.max("ds_local").alias("ds_local"),
                 F.coalesce(F.sum("nr_minuto_duracao"), F.lit(0)).alias("nr_minuto_duracao"),
                 F.count(F.lit(1)).alias("qt_agendamentos"))
            .select("nr_seq_local", "ds_local", "dt_agenda", "ds_status_agendamento",
                    "nr_minuto_duracao", "qt_agendamentos"))


def _shifts(agenda: DataFrame, as_of: str) -> DataFrame:
    """One row per room and day with any appointment, with its non-cancelled booked minutes."""
    used = F.when(derived_status(as_of) != "Cancelado", F.coalesce("nr_minuto_duracao", F.lit(0))).otherwise(0)
    return (agenda.select("nr_seq_local", F.to_date("dt_agenda").alias("dt_agenda"), used.alias("used"))
            .groupBy("nr_seq_local", "dt_agenda").agg(F.sum("used").alias("occupied")))


def vacant_time(agenda: DataFrame, shift_minutes: int = 720, as_of: str = AS_OF) -> DataFrame:
    """Unused minutes of each room's daily shift as a ``Horário vago`` status row."""
    return (_shifts(agenda, as_of).where(F.col("occupied") < shift_minutes)
            .select("nr_seq_local", "dt_agenda", F.lit("Horário vago").alias("ds_status_agendamento"),
                    (F.lit(shift_minutes) - F.col("occupied")).cast("bigint").alias("nr_minuto_duracao")))


def room_occupancy_rate(agenda: DataFrame, shift_minutes: int = 720, as_of: str = AS_OF) -> DataFrame:
    """Share of each room's shift minutes booked, per month (may exceed 1)."""
    return (_shifts(agenda, as_of).groupBy("nr_seq_local", month_start("dt_agenda").alias("dt_mes"))
            .agg(F.count(F.lit(1)).alias("qt_turnos"), F.sum("occupied").cast("bigint").alias("minutos_ocupados"))
            .withColumn("taxa_ocupacao",
                        F.col("minutos_ocupados") / (F.lit(float(shift_minutes)) * F.col("qt_turnos"))))


def no_show_rate_by_room(agenda: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Share of past, uncancelled appointments that were no-shows, per room and month."""
    st = derived_status(as_of)
    return (agenda.where((F.col("dt_agenda") < ts(as_of)) & (st != "Cancelado"))
            .groupBy("nr_seq_local", month_start("dt_agenda").alias("dt_mes"))
            .agg(F.count(F.lit(1)).alias("qt_total"), F.count(F.when(st == "Falta", 1)).alias("qt_falta"))
            .withColumn("taxa_falta", F.col("qt_falta") / F.col("qt_total").cast("double")))


def punctuality_flag(agenda: DataFrame, as_of: str = AS_OF, tolerance_min: int = 0, *carried: str) -> DataFrame:
    """Per past, uncancelled appointment: first arrival scan and whether it was on time; ``carried`` columns are kept."""
    first_arrival = F.array_min("dt_chegadas")
    on_time = first_arrival <= F.timestamp_add("MINUTE", F.lit(tolerance_min), F.col("dt_agenda"))
    return (agenda.where((F.col("dt_agenda") < ts(as_of)) & (norm_status() != "C"))
            .select("nr_sequencia", "dt_agenda", first_arrival.alias("dt_chegada"),
                    F.when(F.coalesce(on_time, F.lit(False)), "S").otherwise("N").alias("ie_pontual"), *carried))


def patient_appointment_summary(agenda: DataFrame) -> DataFrame:
    """Per patient: appointment counts by status, first and last appointment."""
    s = norm_status()
    return (agenda.where(F.col("cd_pessoa").isNotNull())
            .groupBy("cd_pessoa")
            .agg(F.count(F.lit(1)).alias("qt_total"),
                 F.count(F.when(s == "E", 1)).alias("qt_atendidos"),
                 F.count(F.when(s == "C", 1)).alias("qt_cancelados"),
                 F.count(F.when(s == "F", 1)).alias("qt_faltas"),
                 F.min("dt_agenda").alias("dt_primeiro"), F.max("dt_agenda").alias("dt_ultimo")))


def appointments_of_deceased(agenda: DataFrame, persons: DataFrame) -> DataFrame:
    """Scheduled appointments at or after the patient's registered death, to cancel."""
    dead = persons.where(F.col("dt_obito").isNotNull()).select("cd_pessoa", "dt_obito")
    return (agenda.where(norm_status() == "N").select("nr_sequencia", "cd_pessoa", "dt_agenda")
            .join(dead, "cd_pessoa")
            .where(F.col("dt_obito") <= F.col("dt_agenda"))
            .select("nr_sequencia", "cd_pessoa", "dt_agenda", "dt_obito"))


def top_procedures_by_room(agenda: DataFrame, methods: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most booked main procedures of each room (count desc, procedure asc)."""
    counts = (agenda.where(F.col("nr_seq_proc_interno").isNotNull())
              .groupBy("nr_seq_local", "nr_seq_proc_interno").agg(F.count(F.lit(1)).alias("qt_agendamentos")))
    w = Window.partitionBy("nr_seq_local").orderBy(F.desc("qt_agendamentos"), F.asc("nr_seq_proc_interno"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    names = methods.select(F.col("nr_sequencia").alias("nr_seq_proc_interno"), "ds_proc_exame")
    return (ranked.join(names, "nr_seq_proc_interno", "left")
            .select("nr_seq_local", F.col("rank").cast("int"), "nr_seq_proc_interno", "ds_proc_exame",
                    "qt_agendamentos"))


def modality_volume_by_month(agenda: DataFrame, methods: DataFrame) -> DataFrame:
    """Appointments and attended appointments per imaging modality and month."""
    modality = F.when(F.col("ds_metodo").isNotNull(), F.trim(modality_label(F.col("ds_metodo"))))
    return (agenda.select("nr_seq_proc_interno", "dt_agenda", "ie_status_agenda")
            .join(methods.select(F.col("nr_sequencia").alias("nr_seq_proc_interno"), "ds_metodo"),
                  "nr_seq_proc_interno")
            .groupBy(modality.alias("ds_modalidade"), month_start("dt_agenda").alias("dt_mes"))
            .agg(F.count(F.lit(1)).alias("qt_agendamentos"),
                 F.count(F.when(norm_status() == "E", 1)).alias("qt_atendidos")))


# Default arrival rules: minutes early by appointment type, then by room group.
LEAD_BY_TYPE = {1: 15, 2: 30, 3: 60, 4: 0, 5: 20}
LEAD_BY_ROOM_GROUP = [(30, 40, 45)]  # rooms 30..40, the imaging rooms ('SALA EXAME')
LEAD_DEFAULT = 10

# Default addresses: by room range, and the treatment-centre address for type 5.
ADDRESS_BY_ROOM = [(1, 29, "Bloco A - Ambulatório, térreo"), (30, 40, "Bloco B - Diagnóstico por imagem")]
TREATMENT_TYPE = 5
TREATMENT_ADDRESS = "Bloco C - Centro de tratamento"


def lead_minutes(by_type: dict[int, int] = LEAD_BY_TYPE,
                 by_room_group: list[tuple[int, int, int]] = LEAD_BY_ROOM_GROUP,
                 default: int = LEAD_DEFAULT) -> Column:
    """Minutes to arrive early: by type, else by room group, else the default."""
    out: Column = F.lit(default)
    for lo, hi, minutes in reversed(by_room_group):
        out = F.when(F.col("nr_seq_local").between(lo, hi), F.lit(minutes)).otherwise(out)
    by_type_col = F.create_map(*[F.lit(x) for kv in sorted(by_type.items()) for x in kv])
    return F.coalesce(F.element_at(by_type_col, F.col("cd_tipo_agenda")), out).cast("bigint")


def unit_address_col(by_room: list[tuple[int, int, str]] = ADDRESS_BY_ROOM,
                     treatment_type: int = TREATMENT_TYPE, treatment_address: str = TREATMENT_ADDRESS) -> Column:
    out: Column = F.lit(None).cast("string")
    for lo, hi, address in reversed(by_room):
        out = F.when(F.col("nr_seq_local").between(lo, hi), F.lit(address)).otherwise(out)
    return F.when(F.col("cd_tipo_agenda") == treatment_type, F.lit(treatment_address)).otherwise(out)


def arrival_lead_time(agenda: DataFrame, by_type: dict[int, int] = LEAD_BY_TYPE,
                      by_room_group: list[tuple[int, int, int]] = LEAD_BY_ROOM_GROUP,
                      default: int = LEAD_DEFAULT) -> DataFrame:
    """Per appointment: minutes to arrive early and the expected arrival time."""
    lead = lead_minutes(by_type, by_room_group, default)
    return agenda.select("nr_sequencia", lead.alias("qt_min_antecedencia"),
                         F.timestamp_add("MINUTE", -lead, F.col("dt_agenda")).alias("dt_chegada_prevista"))


def unit_address(agenda: DataFrame, by_room: list[tuple[int, int, str]] = ADDRESS_BY_ROOM,
                 treatment_type: int = TREATMENT_TYPE, treatment_address: str = TREATMENT_ADDRESS) -> DataFrame:
    """Per appointment: where the patient must go (treatments go to their own centre)."""
    return agenda.select("nr_sequencia", unit_address_col(by_room, treatment_type, treatment_address)
                         .alias("ds_endereco"))


REMOTE_TYPES = (6,)
IN_PERSON_TYPES = (1, 2, 3, 4, 5)


def attendance_message(agenda: DataFrame, persons: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per upcoming scheduled appointment, the remote or in-person instructions to send."""
    first_name = F.regexp_extract(F.trim(F.col("nm_pessoa")), r"^(\S+)", 1)
    name = F.when(first_name != "", first_name).otherwise(F.lit("paciente"))
    day, hour = F.date_format("dt_agenda", "dd/MM/yyyy"), F.date_format("dt_agenda", "HH:mm")
    address = F.coalesce(unit_address_col(), F.lit("recepção"))
    remote = F.format_string("Olá, %s! Sua teleconsulta será em %s às %s. O link será enviado no dia.",
                             name, day, hour)
    in_person = F.format_string("Olá, %s! Seu atendimento será em %s às %s, em %s. Chegue %d minutos antes.",
                                name, day, hour, address, lead_minutes())
    t = F.col("cd_tipo_agenda")
    mode = F.when(t.isin(*REMOTE_TYPES), "R").when(t.isin(*IN_PERSON_TYPES), "P")
    text = F.when(t.isin(*REMOTE_TYPES), remote).when(t.isin(*IN_PERSON_TYPES), in_person)
    return (agenda.where((norm_status() == "N") & (F.col("dt_agenda") >= ts(as_of)))
            .join(persons.select("cd_pessoa", "nm_pessoa"), "cd_pessoa", "left")
            .select("nr_sequencia", "cd_pessoa", mode.alias("ie_modo"), text.alias("ds_mensagem")))


def reminder_outbox(agenda: DataFrame, persons: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """WhatsApp reminders for upcoming appointments of patients with a usable phone."""
    phones = (persons.select("cd_pessoa", clean_phone("nr_celular").alias("fone"))
              .where(phone_is_valid("fone")))
    return (attendance_message(agenda, persons, as_of).where(F.col("ds_mensagem").isNotNull())
            .join(phones, "cd_pessoa")
            .select("nr_sequencia", F.concat(F.lit("55"), F.col("fone")).alias("nr_telefone"), "ds_mensagem",
                    F.lit(1).cast("bigint").alias("nr_seq_processo")))


# Expected-result SQL (DuckDB, tables as views under their names) stating what the jobs return.

_MODALITY_SQL = """CASE substring(coalesce({c}, ''), 1, 3)
      WHEN 'TC ' THEN 'TOMOGRAFIA COMPUTADORIZADA ' WHEN 'RM ' THEN 'RESSONÂNCIA MAGNÉTICA '
      WHEN 'RX ' THEN 'RAIO-X ' WHEN 'USG' THEN 'ULTRASSONOGRAFIA' WHEN 'MMG' THEN 'MAMOGRAFIA'
      ELSE substring(coalesce({c}, ''), 1, 3) END"""

_PRIMARY_ITEMS_SQL = f"""SELECT a.nr_ficha, 0 AS kind, a.nr_sequencia, a.nr_seq_proc_interno,
      {_MODALITY_SQL.format(c='m.ds_metodo')} || substring(coalesce(m.ds_proc_exame, ''), 4, 300) AS item
    FROM agenda_cliente a JOIN metodo_interno m ON a.nr_seq_proc_interno = m.nr_sequencia
    WHERE a.nr_ficha IS NOT NULL"""

_ADDITIONAL_ITEMS_SQL = f"""SELECT a.nr_ficha, 1 AS kind, a.nr_sequencia, p.nr_seq_proc_interno,
      {_MODALITY_SQL.format(c='m.ds_proc_exame')} || substring(coalesce(m.ds_proc_exame, ''), 4, 300) AS item
    FROM agenda_cliente a JOIN agenda_cliente_proc p ON p.nr_sequencia = a.nr_sequencia
    JOIN metodo_interno m ON p.nr_seq_proc_interno = m.nr_sequencia
    WHERE a.nr_ficha IS NOT NULL"""

_LIST_SQL = """SELECT nr_ficha, string_agg(item || ', ', '' ORDER BY kind, nr_sequencia, nr_seq_proc_interno, item)
  AS ds_metodos FROM ({items}) GROUP BY nr_ficha"""

METHOD_LIST_PRIMARY_SQL = _LIST_SQL.format(items=_PRIMARY_ITEMS_SQL)
METHOD_LIST_ADDITIONAL_SQL = _LIST_SQL.format(items=_ADDITIONAL_ITEMS_SQL)
METHOD_LIST_ALL_SQL = _LIST_SQL.format(items=_PRIMARY_ITEMS_SQL + " UNION ALL " + _ADDITIONAL_ITEMS_SQL)

STATUS_CASE = """CASE WHEN upper(trim(ie_status_agenda)) = 'C' THEN 'Cancelado'
      WHEN upper(trim(ie_status_agenda)) = 'E' OR len(list_filter(dt_chegadas, lambda x: x IS NOT NULL)) > 0
        THEN 'Atendido'
      WHEN upper(trim(ie_status_agenda)) = 'F' OR dt_agenda < TIMESTAMP '2025-10-01 00:00:00' THEN 'Falta'
      ELSE 'Agendado' END"""

SCHEDULE_BY_STATUS_SQL = f"""SELECT nr_seq_local, max(ds_local) AS ds_local, CAST(dt_agenda AS DATE) AS dt_agenda,
    {STATUS_CASE} AS ds_status_agendamento, coalesce(sum(nr_minuto_duracao), 0) AS nr_minuto_duracao,
    count(*) AS qt_agendamentos
  FROM agenda_cliente GROUP BY nr_seq_local, CAST(dt_agenda AS DATE), {STATUS_CASE}"""

_SHIFTS_SQL = f"""SELECT nr_seq_local, CAST(dt_agenda AS DATE) AS dia,
    sum(CASE WHEN {STATUS_CASE} <> 'Cancelado' THEN coalesce(nr_minuto_duracao, 0) ELSE 0 END) AS occupied
  FROM agenda_cliente GROUP BY nr_seq_local, CAST(dt_agenda AS DATE)"""

VACANT_TIME_SQL = f"""SELECT nr_seq_local, dia AS dt_agenda, 'Horário vago' AS ds_status_agendamento,
    CAST(720 - occupied AS BIGINT) AS nr_minuto_duracao
  FROM ({_SHIFTS_SQL}) WHERE occupied < 720"""

ROOM_OCCUPANCY_RATE_SQL = f"""SELECT nr_seq_local, CAST(date_trunc('month', dia) AS DATE) AS dt_mes, count(*) AS qt_turnos,
    CAST(sum(occupied) AS BIGINT) AS minutos_ocupados, sum(occupied) / (720.0 * count(*)) AS taxa_ocupacao
  FROM ({_SHIFTS_SQL}) GROUP BY 1, 2"""

NO_SHOW_RATE_BY_ROOM_SQL = f"""SELECT nr_seq_local, CAST(date_trunc('month', dt_agenda) AS DATE) AS dt_mes,
    count(*) AS qt_total, count(*) FILTER (WHERE {STATUS_CASE} = 'Falta') AS qt_falta,
    (count(*) FILTER (WHERE {STATUS_CASE} = 'Falta'))::DOUBLE / count(*) AS taxa_falta
  FROM agenda_cliente
  WHERE dt_agenda < TIMESTAMP '2025-10-01 00:00:00' AND {STATUS_CASE} <> 'Cancelado'
  GROUP BY 1, 2"""

PUNCTUALITY_FLAG_SQL = """SELECT nr_sequencia, dt_agenda, list_min(dt_chegadas) AS dt_chegada,
    CASE WHEN list_min(dt_chegadas) <= dt_agenda THEN 'S' ELSE 'N' END AS ie_pontual
  FROM agenda_cliente
  WHERE dt_agenda < TIMESTAMP '2025-10-01 00:00:00' AND upper(trim(ie_status_agenda)) <> 'C'"""

PATIENT_APPOINTMENT_SUMMARY_SQL = """SELECT cd_pessoa, count(*) AS qt_total,
    count(*) FILTER (WHERE upper(trim(ie_status_agenda)) = 'E') AS qt_atendidos,
    count(*) FILTER (WHERE upper(trim(ie_status_agenda)) = 'C') AS qt_cancelados,
    count(*) FILTER (WHERE upper(trim(ie_status_agenda)) = 'F') AS qt_faltas,
    min(dt_agenda) AS dt_primeiro, max(dt_agenda) AS dt_ultimo
  FROM agenda_cliente WHERE cd_pessoa IS NOT NULL GROUP BY cd_pessoa"""

APPOINTMENTS_OF_DECEASED_SQL = """SELECT a.nr_sequencia, a.cd_pessoa, a.dt_agenda, p.dt_obito
  FROM agenda_cliente a JOIN pessoa p ON p.cd_pessoa = a.cd_pessoa
  WHERE upper(trim(a.ie_status_agenda)) = 'N' AND p.dt_obito IS NOT NULL AND p.dt_obito <= a.dt_agenda"""

TOP_PROCEDURES_BY_ROOM_SQL = """SELECT r.nr_seq_local, CAST(r.rank AS INTEGER) AS rank, r.nr_seq_proc_interno,
    m.ds_proc_exame, r.qt_agendamentos
  FROM (SELECT nr_seq_local, nr_seq_proc_interno, count(*) AS qt_agendamentos,
          row_number() OVER (PARTITION BY nr_seq_local ORDER BY count(*) DESC, nr_seq_proc_interno) AS rank
        FROM agenda_cliente WHERE nr_seq_proc_interno IS NOT NULL GROUP BY 1, 2) r
  LEFT JOIN metodo_interno m ON m.nr_sequencia = r.nr_seq_proc_interno
  WHERE r.rank <= 5"""

MODALITY_VOLUME_BY_MONTH_SQL = f"""SELECT CASE WHEN m.ds_metodo IS NULL THEN NULL
      ELSE trim({_MODALITY_SQL.format(c='m.ds_metodo')}) END AS ds_modalidade,
    CAST(date_trunc('month', a.dt_agenda) AS DATE) AS dt_mes, count(*) AS qt_agendamentos,
    count(*) FILTER (WHERE upper(trim(a.ie_status_agenda)) = 'E') AS qt_atendidos
  FROM agenda_cliente a JOIN metodo_interno m ON a.nr_seq_proc_interno = m.nr_sequencia
  GROUP BY 1, 2"""

_LEAD_SQL = """coalesce(CASE cd_tipo_agenda WHEN 1 THEN 15 WHEN 2 THEN 30 WHEN 3 THEN 60 WHEN 4 THEN 0 WHEN 5 THEN 20 END,
      CASE WHEN nr_seq_local BETWEEN 30 AND 40 THEN 45 ELSE 10 END)"""

ARRIVAL_LEAD_TIME_SQL = f"""SELECT nr_sequencia, CAST({_LEAD_SQL} AS BIGINT) AS qt_min_antecedencia,
    dt_agenda - to_minutes(CAST({_LEAD_SQL} AS BIGINT)) AS dt_chegada_prevista FROM agenda_cliente"""

_ADDRESS_SQL = """CASE WHEN cd_tipo_agenda = 5 THEN 'Bloco C - Centro de tratamento'
      WHEN nr_seq_local BETWEEN 1 AND 29 THEN 'Bloco A - Ambulatório, térreo'
      WHEN nr_seq_local BETWEEN 30 AND 40 THEN 'Bloco B - Diagnóstico por imagem' END"""

UNIT_ADDRESS_SQL = f"SELECT nr_sequencia, {_ADDRESS_SQL} AS ds_endereco FROM agenda_cliente"

ATTENDANCE_MESSAGE_SQL = f"""WITH a AS (
    SELECT a.*, coalesce(nullif(regexp_extract(trim(p.nm_pessoa), '^(\\S+)', 1), ''), 'paciente') AS nome,
      strftime(a.dt_agenda, '%d/%m/%Y') AS dia, strftime(a.dt_agenda, '%H:%M') AS hora
    FROM agenda_cliente a LEFT JOIN pessoa p ON p.cd_pessoa = a.cd_pessoa
    WHERE upper(trim(a.ie_status_agenda)) = 'N' AND a.dt_agenda >= TIMESTAMP '2025-10-01 00:00:00')
  SELECT nr_sequencia, cd_pessoa,
    CASE WHEN cd_tipo_agenda = 6 THEN 'R' WHEN cd_tipo_agenda BETWEEN 1 AND 5 THEN 'P' END AS ie_modo,
    CASE WHEN cd_tipo_agenda = 6 THEN
        'Olá, ' || nome || '! Sua teleconsulta será em ' || dia || ' às ' || hora || '. O link será enviado no dia.'
      WHEN cd_tipo_agenda BETWEEN 1 AND 5 THEN
        'Olá, ' || nome || '! Seu atendimento será em ' || dia || ' às ' || hora || ', em '
        || coalesce({_ADDRESS_SQL}, 'recepção') || '. Chegue ' || CAST({_LEAD_SQL} AS VARCHAR) || ' minutos antes.'
    END AS ds_mensagem
  FROM a"""

REMINDER_OUTBOX_SQL = f"""WITH m AS ({ATTENDANCE_MESSAGE_SQL}),
  p AS (SELECT cd_pessoa, regexp_replace(nr_celular, '[^0-9]', '', 'g') AS d FROM pessoa),
  f AS (SELECT cd_pessoa, CASE WHEN length(d) IN (12, 13) AND starts_with(d, '55') THEN substring(d, 3) ELSE d END AS f
        FROM p)
  SELECT m.nr_sequencia, '55' || f.f AS nr_telefone, m.ds_mensagem, CAST(1 AS BIGINT) AS nr_seq_processo
  FROM m JOIN f ON f.cd_pessoa = m.cd_pessoa
  WHERE m.ds_mensagem IS NOT NULL AND (length(f.f) = 10 OR (length(f.f) = 11 AND substring(f.f, 3, 1) = '9'))"""


def schedule_conflicts(agenda: DataFrame) -> DataFrame:
    """Appointments that overlap others in the same room (``qt_sala``) or of the same patient (``qt_pessoa``).

    Others that overlap an appointment are those that start before its end, less those that end by its start. Both
    are running counts, kept per day and carried over from the days before, so no pairs are formed and a busy room is many tasks.
    """
    end = F.timestamp_add("MINUTE", F.col("nr_minuto_duracao"), F.col("dt_agenda"))
    active = agenda.where((F.col("nr_minuto_duracao") > 0) & ~F.equal_null(norm_status(), F.lit("C")))
    point = lambda kind, key, at, ends: F.struct(F.lit(kind).alias("kind"), F.col(key).alias("key"), at.alias("at"), F.lit(ends).alias("ends"))
    points = active.select("nr_sequencia", "nr_seq_local", "cd_pessoa", "dt_agenda", F.inline(F.array(*[
        point(kind, key, at, ends) for kind, key in (("sala", "nr_seq_local"), ("pessoa", "cd_pessoa"))
        for at, ends in ((F.col("dt_agenda"), 0), (end, 1))]))).where(F.col("key").isNotNull()).withColumn("day", F.to_date("at"))
    group = ["kind", "key"]
    earlier_days = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = points.groupBy(*group, "day").agg(F.sum("ends").alias("e"), F.count("*").alias("n")).select(
        *group, "day", F.coalesce(F.sum("e").over(earlier_days), F.lit(0)).alias("e"),
        F.coalesce(F.sum(F.col("n") - F.col("e")).over(earlier_days), F.lit(0)).alias("s"))
    so_far = Window.partitionBy(*group, "day").orderBy("at", F.desc("ends"))  # at one moment, ends come before starts
    counted = points.withColumn("ended", F.sum("ends").over(so_far)).withColumn("started", F.sum(1 - F.col("ends")).over(so_far)).join(days, [*group, "day"])
    signed = F.when(F.col("ends") == 1, F.col("s") + F.col("started") - 1).otherwise(-F.col("e") - F.col("ended"))
    total = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, signed)), F.lit(0)).alias(f"qt_{kind}")
    return (counted.groupBy("nr_sequencia", "nr_seq_local", "cd_pessoa", "dt_agenda").agg(total("sala"), total("pessoa"))
            .where((F.col("qt_sala") > 0) | (F.col("qt_pessoa") > 0)))


SCHEDULE_CONFLICTS_SQL = """WITH a AS (SELECT *, dt_agenda + to_minutes(CAST(nr_minuto_duracao AS INTEGER)) AS fim FROM agenda_cliente
    WHERE coalesce(upper(trim(ie_status_agenda)), '') <> 'C' AND nr_minuto_duracao > 0)
  SELECT a.nr_sequencia, a.nr_seq_local, a.cd_pessoa, a.dt_agenda,
    count(*) FILTER (a.nr_seq_local = b.nr_seq_local) AS qt_sala, count(*) FILTER (a.cd_pessoa = b.cd_pessoa) AS qt_pessoa
  FROM a JOIN a b ON a.nr_sequencia <> b.nr_sequencia AND a.dt_agenda < b.fim AND b.dt_agenda < a.fim
    AND (a.nr_seq_local = b.nr_seq_local OR a.cd_pessoa = b.cd_pessoa) GROUP BY ALL"""


def punctuality_rate_by_room(agenda: DataFrame, as_of: str = AS_OF, tolerance_min: int = 0) -> DataFrame:
    """Share of past, uncancelled appointments whose patient arrived on time, per room and month."""
    return (punctuality_flag(agenda, as_of, tolerance_min, "nr_seq_local")
            .groupBy("nr_seq_local", month_start("dt_agenda").alias("dt_mes"))
            .agg(F.count(F.lit(1)).alias("qt_total"), F.count(F.when(F.col("ie_pontual") == "S", 1)).alias("qt_pontuais"))
            .withColumn("taxa_pontualidade", F.col("qt_pontuais") / F.col("qt_total").cast("double")))


PUNCTUALITY_RATE_BY_ROOM_SQL = f"""SELECT a.nr_seq_local, CAST(date_trunc('month', p.dt_agenda) AS DATE) AS dt_mes, count(*) AS qt_total,
    count(*) FILTER (WHERE p.ie_pontual = 'S') AS qt_pontuais,
    (count(*) FILTER (WHERE p.ie_pontual = 'S'))::DOUBLE / count(*) AS taxa_pontualidade
  FROM ({PUNCTUALITY_FLAG_SQL}) p JOIN agenda_cliente a USING (nr_sequencia) GROUP BY 1, 2"""
