"""DuckDB SQL stating what each batch query returns, written independently
of the Spark plans and used to test them. The raw tables are expected as
views named ``app_logs``, ``db_changes``, ``search_requests``,
``provinces`` and ``payments``, with the session zone set to UTC."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Every query that has SQL here."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
