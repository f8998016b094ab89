"""Named jobs over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

Some jobs have a reference query in DuckDB SQL, kept as ``<job>.sql`` beside
this module over views named after the tables; the tests compare the Spark
job with it.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
