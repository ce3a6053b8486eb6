"""Ready-made jobs over a folder of marketplace tables.

Each job is a function ``(spark, root, **parameters) -> DataFrame`` that reads
the tables it needs from ``root`` (one ``<table>.parquet`` per table), runs the
operators and returns the result.  Jobs whose purpose is to change data also
write a new snapshot below the shared work folder and return rows read back
from it.  Parameter defaults are the values the accompanying tests use.

Where a job's result can be stated in plain SQL, the statement sits beside it
as ``<job>.sql`` (DuckDB dialect, tables as views under their own names);
``reference_sql`` returns it and the tests compare both.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement that states the result of job ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
