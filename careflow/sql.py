"""Expected-result SQL of the jobs, gathered from the operator modules.

Each operator module states, next to its code, DuckDB SQL for the jobs whose
result SQL can express (constants named ``<JOB>_SQL``). Tests run it over the
same tables, registered as views under their names, and compare results.
"""

from __future__ import annotations

from careflow.operators import analysis, blood, changes, integration, messaging, orders, patients, registry, schedule_sync, scheduling, stays
from careflow.operators import staging_quality

MODULES = (analysis, blood, changes, integration, messaging, orders, patients, registry, schedule_sync, scheduling, stays, staging_quality)


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL for every job that has expected-result SQL."""
    out: dict[str, str] = {}
    for module in MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out
