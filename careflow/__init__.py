"""careflow: set-based Spark jobs for hospital back-office data.

The package turns appointment, patient-register, stay, purchase-order and
messaging tables into operational outputs: identifier backfills with an audit
log, booking feeds applied to slots, alert and reminder outboxes, validation
splits and occupancy or punctuality reports. Every job is a DataFrame
function built from Spark SQL built-ins, so Catalyst plans it and it runs the
same on a laptop and on a cluster.

Layout:
  functions/  column expressions (text, dates, JSON, phones, tax ids, ordered lists)
  sources/    table readers with declared schemas, snapshot/log/outbox writers
  operators/  table-in, table-out business rules
  plans/      one entry point per job: (spark, tables_dir) -> DataFrame
  streaming/  the change-driven jobs run as Structured Streaming queries
"""

__version__ = "0.1.0"
