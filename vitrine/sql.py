"""Reference SQL (DuckDB dialect) for the jobs whose results plain SQL can state.

Each statement reads the input tables registered as views under their names.
"""

from vitrine.plans import catalog, replay, reports, urls


def queries() -> dict[str, str]:
    return {**urls.REFERENCE_SQL, **catalog.REFERENCE_SQL, **reports.REFERENCE_SQL, **replay.REFERENCE_SQL}
