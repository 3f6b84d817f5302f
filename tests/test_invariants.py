"""Invariants that hold whatever the data: schedule minutes add up, and results do
not depend on how many shuffle partitions Spark uses."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from careflow.plans import jobs
from tests.compare import _norm


def test_booked_plus_vacant_is_the_shift(spark, sf001):
    booked = defaultdict(int)
    for r in jobs.schedule_by_status(spark, sf001).collect():
        booked[(r["nr_seq_local"], r["dt_agenda"])] += 0 if r["ds_status_agendamento"] == "Cancelado" \
            else r["nr_minuto_duracao"]
    vacant = {(r["nr_seq_local"], r["dt_agenda"]): r["nr_minuto_duracao"]
              for r in jobs.vacant_time(spark, sf001).collect()}
    for shift, minutes in booked.items():
        if minutes < 720:
            assert minutes + vacant[shift] == 720
        else:
            assert shift not in vacant


@pytest.mark.parametrize("name", ["method_list_all", "slot_state_rebuild", "chat_sessions", "readmission_30_days",
                                  "patient_register_history", "patient_identity_clusters", "ward_occupancy_by_day"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    def run(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            return Counter(tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, sf001).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")

    assert run(1) == run(7)


@pytest.mark.parametrize("name", ["chat_sessions", "chat_history", "chat_reply_time", "professional_workload",
                                  "schedule_by_status", "daily_admissions_discharges", "ward_occupancy_by_day",
                                  "readmission_30_days", "booking_ingest", "late_staging_events",
                                  "button_reply_counts", "inpatient_census"])
def test_results_do_not_depend_on_session_time_zone(spark, sf001, name):
    def run(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            return Counter(tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, sf001).collect())
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    assert run("America/New_York") == run("UTC")
