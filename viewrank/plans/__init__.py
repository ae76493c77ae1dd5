"""Whole jobs: each reads the tables under a folder and returns or writes its result.

Every job function takes ``(spark, base)`` where ``base`` is the folder holding
the input tables. Next to a job, ``sql/<name>.sql`` states the same result in
plain SQL over those tables (registered as views under their names), as an
independent check of the Spark plan.
"""

from importlib import resources

SHARED_SQL = ("line_checks", "view_log_parts")


def _sql_file(name: str) -> str:
    return resources.files("viewrank.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The SQL statement of the result of job `name`.

    A statement may start with ``WITH {name}``; the shared definitions of that name
    come from their own file.
    """
    text = _sql_file(name)
    for shared in SHARED_SQL:
        if f"{{{shared}}}" in text:
            lines = "\n".join(line for line in _sql_file(shared).splitlines() if not line.startswith("--"))
            text = text.replace(f"{{{shared}}}", lines)
    return text
