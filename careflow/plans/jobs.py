"""One function per job, ``job(spark, tables_dir, **params) -> DataFrame``.

Each reads the tables it needs from ``tables_dir`` (``<name>.parquet`` each)
and returns the lazy result; nothing is collected. Parameters default to the
values the operators document (``as_of`` 2025-10-01 00:00:00, run 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careflow.operators import (analysis, blood, changes, exposure, feed_profile, integration, linkage, messaging, orders, patients, rebooking, registry,
                                schedule_sync as sync, scheduling, stays)
from careflow.operators import staging_quality as sq
from careflow.sources.tables import Tables, resolve_table, staging_feeds

AS_OF = "2025-10-01 00:00:00"
RUN_ID = 1
TITLE = "Comunicado"
SENDER = "Central de Atendimento"


# --- procedure lists per visit ------------------------------------------------------------------

def method_list_primary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scheduling.method_list_primary(t.agenda_cliente, t.metodo_interno)


def method_list_additional(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scheduling.method_list_additional(t.agenda_cliente, t.agenda_cliente_proc, t.metodo_interno)


def method_list_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scheduling.method_list_all(t.agenda_cliente, t.agenda_cliente_proc, t.metodo_interno)


# --- identifier backfill ------------------------------------------------------------------------

def backfill_candidates(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return registry.backfill_candidates(t.pessoa, t.agenda_cliente, as_of)


def _backfill(spark, tables_dir, run_id, as_of):
    t = Tables(spark, tables_dir)
    return t, registry.identifier_backfill(t.pessoa, t.agenda_cliente, t.identificacao_registro, run_id, as_of)


def identifier_backfill(spark: SparkSession, tables_dir: str, run_id: int = RUN_ID, as_of: str = AS_OF) -> DataFrame:
    return _backfill(spark, tables_dir, run_id, as_of)[1].log


def backfill_report_lines(spark: SparkSession, tables_dir: str, run_id: int = RUN_ID, as_of: str = AS_OF) -> DataFrame:
    t, result = _backfill(spark, tables_dir, run_id, as_of)
    return registry.backfill_report_lines(result.log, t.pessoa)


def backfill_report(spark: SparkSession, tables_dir: str, run_id: int = RUN_ID, as_of: str = AS_OF) -> DataFrame:
    return registry.backfill_report(backfill_report_lines(spark, tables_dir, run_id, as_of), run_id)


def backfill_run_summary(spark: SparkSession, tables_dir: str, run_id: int = RUN_ID, as_of: str = AS_OF) -> DataFrame:
    return registry.backfill_run_summary(_backfill(spark, tables_dir, run_id, as_of)[1].log)


def lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.lookup_requests(Tables(spark, tables_dir).tbl_agendamento_consulta)


def duplicate_patient_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.duplicate_patient_candidates(Tables(spark, tables_dir).pessoa)


def contact_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.contact_quality_report(Tables(spark, tables_dir).pessoa)


# --- messaging ----------------------------------------------------------------------------------

def chat_history(spark: SparkSession, tables_dir: str, phone: str | None = None) -> DataFrame:
    return messaging.chat_history(Tables(spark, tables_dir).tbl_whatsapp_log, phone)


def chat_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messaging.chat_sessions(Tables(spark, tables_dir).tbl_whatsapp_log)


def chat_reply_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messaging.chat_reply_time(Tables(spark, tables_dir).tbl_whatsapp_log)


def chat_log_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messaging.chat_log_profile(Tables(spark, tables_dir).tbl_whatsapp_log)


def button_reply_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messaging.button_reply_counts(Tables(spark, tables_dir).tbl_whatsapp_log)


def top_chat_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messaging.top_chat_phones(Tables(spark, tables_dir).tbl_whatsapp_log)


def recipient_load(spark: SparkSession, tables_dir: str, table: str | None = "pessoa", title: str = TITLE,
                   sender: str = SENDER) -> DataFrame:
    return messaging.recipient_load(resolve_table(spark, tables_dir, table), title, sender)


def channel_fanout(spark: SparkSession, tables_dir: str, table: str | None = "pessoa", title: str = TITLE,
                   sender: str = SENDER) -> DataFrame:
    return messaging.channel_fanout(recipient_load(spark, tables_dir, table, title, sender))


def attendance_message(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scheduling.attendance_message(t.agenda_cliente, t.pessoa, as_of)


def reminder_outbox(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scheduling.reminder_outbox(t.agenda_cliente, t.pessoa, as_of)


def reminder_reply_match(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return messaging.reminder_reply_match(t.tbl_lembrete_whatsapp, t.tbl_whatsapp_retorno, t.agenda_cliente, as_of)


# --- schedule -----------------------------------------------------------------------------------

def schedule_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scheduling.schedule_conflicts(Tables(spark, tables_dir).agenda_cliente)


def schedule_by_status(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return scheduling.schedule_by_status(Tables(spark, tables_dir).agenda_cliente, as_of)


def vacant_time(spark: SparkSession, tables_dir: str, shift_minutes: int = 720, as_of: str = AS_OF) -> DataFrame:
    return scheduling.vacant_time(Tables(spark, tables_dir).agenda_cliente, shift_minutes, as_of)


def room_occupancy_rate(spark: SparkSession, tables_dir: str, shift_minutes: int = 720, as_of: str = AS_OF) -> DataFrame:
    return scheduling.room_occupancy_rate(Tables(spark, tables_dir).agenda_cliente, shift_minutes, as_of)


def no_show_rate_by_room(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return scheduling.no_show_rate_by_room(Tables(spark, tables_dir).agenda_cliente, as_of)


def punctuality_flag(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, tolerance_min: int = 0) -> DataFrame:
    return scheduling.punctuality_flag(Tables(spark, tables_dir).agenda_cliente, as_of, tolerance_min)


def arrival_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scheduling.arrival_lead_time(Tables(spark, tables_dir).agenda_cliente)


def unit_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scheduling.unit_address(Tables(spark, tables_dir).agenda_cliente)


def patient_appointment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scheduling.patient_appointment_summary(Tables(spark, tables_dir).agenda_cliente)


def appointments_of_deceased(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scheduling.appointments_of_deceased(t.agenda_cliente, t.pessoa)


def top_procedures_by_room(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scheduling.top_procedures_by_room(t.agenda_cliente, t.metodo_interno)


def modality_volume_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scheduling.modality_volume_by_month(t.agenda_cliente, t.metodo_interno)


# --- stays --------------------------------------------------------------------------------------

def inpatient_census(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stays.inpatient_census(t.atendimento, t.pessoa, as_of)


def discharge_blockers_by_specialty(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return stays.discharge_blockers_by_specialty(inpatient_census(spark, tables_dir, as_of))


def length_of_stay_by_clinic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stays.length_of_stay_by_clinic(Tables(spark, tables_dir).atendimento)


def stay_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stays.stay_length_quantiles(Tables(spark, tables_dir).atendimento)


def ward_occupancy_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stays.ward_occupancy_by_day(Tables(spark, tables_dir).atendimento)


def ward_transfer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stays.ward_transfer_counts(Tables(spark, tables_dir).atendimento)


def readmission_30_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stays.readmission_30_days(Tables(spark, tables_dir).atendimento)


def daily_admissions_discharges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stays.daily_admissions_discharges(Tables(spark, tables_dir).atendimento)


# --- purchase orders and brand evaluations ------------------------------------------------------

def rejected_brand_alert(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return orders.rejected_brand_alert(t.mat_marca_aval, t.oc_item, as_of)


def brand_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.brand_status_history(Tables(spark, tables_dir).mat_marca_aval)


def rejected_brand_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return orders.rejected_brand_exposure(t.mat_marca_aval, t.oc_item)


def orders_of_rejected_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return orders.orders_of_rejected_brands(orders.placed_orders(t.oc_item), t.mat_marca_aval)


def pending_orders_by_brand(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return orders.pending_orders_by_brand(Tables(spark, tables_dir).oc_item, as_of)


def supplier_delivery_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.supplier_delivery_delay(Tables(spark, tables_dir).oc_item)


# --- booking feed -------------------------------------------------------------------------------

def _feed(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return t, integration.apply_feed(t.tbl_agendamento_consulta, t.tbl_cancel_consulta, t.pessoa)


def booking_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return integration.booking_ingest(t.tbl_agendamento_consulta, t.pessoa).drop("dt_atualizacao")


def cancel_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed(spark, tables_dir)[1].cancels.drop("dt_atualizacao")


def transfer_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed(spark, tables_dir)[1].transfers.drop("dt_atualizacao")


def slot_state_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integration.slot_state(_feed(spark, tables_dir)[1])


def slot_event_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integration.slot_event_timeline(_feed(spark, tables_dir)[1])


def staging_error_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, feed = _feed(spark, tables_dir)
    return integration.staging_error_log(t.tbl_agendamento_consulta, t.tbl_cancel_consulta, feed)


def cancellation_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, feed = _feed(spark, tables_dir)
    return integration.cancellation_reasons(t.tbl_cancel_consulta, feed.cancels)


def _valid(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return integration.valid_bookings(t.tbl_agendamento_consulta, t.pessoa)


def referral_outcomes(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    feed = integration.apply_feed(t.tbl_agendamento_consulta, t.tbl_cancel_consulta, t.pessoa,
                                  "cd_unidade_executante", "id_especialidade", "nr_seq_agend_sis")
    return integration.referral_outcomes(feed, t.agenda_cliente, as_of)


def schedule_sync(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    feed = integration.apply_feed(t.tbl_agendamento_consulta, t.tbl_cancel_consulta, t.pessoa, "nr_seq_agend_sis")
    return sync.schedule_sync(feed, t.agenda_cliente, as_of)


def specialty_demand_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integration.specialty_demand_by_unit(_valid(spark, tables_dir))


def professional_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integration.professional_workload(_valid(spark, tables_dir))


def booking_lead_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integration.booking_lead_days(_valid(spark, tables_dir))


def slot_patient_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return integration.slot_patient_conflicts(integration.booking_ingest(t.tbl_agendamento_consulta, t.pessoa))


def referral_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integration.referral_flows(Tables(spark, tables_dir).tbl_agendamento_consulta)


def distinct_patients_per_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integration.distinct_patients_per_unit(Tables(spark, tables_dir).tbl_agendamento_consulta)


# --- staging quality ----------------------------------------------------------------------------

def staging_schema_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.staging_schema_validation(Tables(spark, tables_dir).tbl_agendamento_consulta)


def patient_identity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.patient_identity_check(Tables(spark, tables_dir).tbl_agendamento_consulta)


def patient_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.patient_identity_clusters(Tables(spark, tables_dir).tbl_agendamento_consulta)


def staging_key_guard(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Which staged keys may load: unique ones do, keys with conflicting rows don't."""
    return sq.staging_key_guard(staging_feeds(spark, tables_dir), as_of)


def staging_duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.staging_duplicate_events(Tables(spark, tables_dir).tbl_agendamento_consulta)


def late_staging_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sq.late_staging_events(t.tbl_agendamento_consulta, t.tbl_cancel_consulta)


def weekday_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.weekday_mismatch(Tables(spark, tables_dir).tbl_agendamento_consulta)


def unit_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sq.unit_name_variants(t.tbl_agendamento_consulta, t.tbl_cancel_consulta)


def staged_system_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sq.staged_system_reconciliation(t.tbl_agendamento_consulta, t.agenda_cliente)


def register_staging_discrepancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sq.register_staging_discrepancy(t.tbl_agendamento_consulta, t.pessoa)


# --- blood components ---------------------------------------------------------------------------

def blood_component_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blood.blood_component_flag(Tables(spark, tables_dir).metodo_interno)


def transform_load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blood.transform_load_log(Tables(spark, tables_dir).tbl_hemocomponente).log


# --- register change feed -----------------------------------------------------------------------

def death_registration_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return changes.death_registration_guard(t.pessoa_alteracao, t.atendimento)


def append_only_guard(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    return changes.append_only_guard(Tables(spark, tables_dir).pessoa_alteracao, strict)


def domain_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.domain_validation(Tables(spark, tables_dir).pessoa_alteracao)


def cleanse_and_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return changes.cleanse_and_route(t.pessoa_alteracao, t.pessoa)


MERGE_COLUMNS = ["cd_pessoa", "nm_pessoa", "ie_sexo", "nr_celular", "ds_email", "dt_obito", "nr_cliente",
                 "identificador_dw"]


def patient_change_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return changes.merge_changes(t.pessoa, t.pessoa_alteracao).select(*MERGE_COLUMNS)


def patient_register_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.register_history(Tables(spark, tables_dir).pessoa_alteracao)


# --- further reports ----------------------------------------------------------------------------

def punctuality_rate_by_room(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return scheduling.punctuality_rate_by_room(Tables(spark, tables_dir).agenda_cliente, as_of)


def delivery_status_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messaging.delivery_status_by_day(Tables(spark, tables_dir).tbl_whatsapp_log)


def register_changes_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.register_changes_by_user(Tables(spark, tables_dir).pessoa_alteracao)


# --- whole patients -----------------------------------------------------------------------------

def patient_journey(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return patients.patient_journey(t.pessoa, t.atendimento, t.agenda_cliente, t.tbl_lembrete_whatsapp)


def duplicate_patient_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return patients.duplicate_patient_merge(t.pessoa, t.atendimento, t.agenda_cliente)


def rebooking_plan(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rebooking.rebooking_plan(t.agenda_cliente, t.tbl_lembrete_whatsapp, t.tbl_whatsapp_retorno, as_of)


def patient_record_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return linkage.patient_record_linkage(t.tbl_agendamento_consulta, t.pessoa)


def infection_exposure(spark: SparkSession, tables_dir: str, cid: str = exposure.PNEUMONIA) -> DataFrame:
    return exposure.infection_exposure(Tables(spark, tables_dir).atendimento, cid)


# --- planning and research ----------------------------------------------------------------------

def discharge_forecast(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return analysis.discharge_forecast(Tables(spark, tables_dir).atendimento, as_of)


def frequent_ward_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.frequent_ward_routes(Tables(spark, tables_dir).atendimento)


def research_extract(spark: SparkSession, tables_dir: str, k: int = analysis.PATIENTS) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analysis.research_extract(t.atendimento, t.pessoa, k)


def staging_feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_profile.feed_profile(feed_profile.daily_figures(Tables(spark, tables_dir).tbl_agendamento_consulta))
