"""Named jobs. Each takes ``(spark, folder)``, reads its input tables from the
folder (``<folder>/<table>.parquet``) and returns its result as a DataFrame.

The ``sql`` folder holds DuckDB SQL that states the same results, used by the
tests as an independent check.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL that states the result of job ``name``."""
    return resources.files("teleflow.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("teleflow.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
