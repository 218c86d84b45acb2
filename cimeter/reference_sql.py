"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``.sql`` file sits beside the code of the query it describes.  A file
whose first line is ``-- needs: jobs`` reads the jobs table, whose own SQL is
prepended as a common table expression.  Tests run these statements with
DuckDB over the same Parquet tables and compare them with the Spark results.
"""

from importlib import resources

_PACKAGES = ["cimeter.operators", "cimeter.plans", "cimeter.sources", "cimeter.streaming"]


def _read(name: str) -> str:
    for pkg in _PACKAGES:
        path = resources.files(pkg).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise KeyError(name)


def reference_sql(name: str) -> str:
    """A complete DuckDB statement for query ``name``."""
    body = _read(name)
    if body.startswith("-- needs: jobs"):
        return f"WITH jobs AS (\n{_read('jobs_table')}\n)\nSELECT * FROM (\n{body}\n) AS q"
    return body


def available() -> list:
    names = []
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[:-4])
    return sorted(names)
