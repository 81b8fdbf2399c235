"""Expected SQL (DuckDB dialect) stating what each query returns.

Each file is the body of one query over the landed tables registered as
views under their own names. ``expected_sql(name)`` prefixes the shared
definitions of ``common.sql`` (current documents, facts, dimension, the
engagement query and page chains), so every body may use them. Columns that
hold a run's own timestamp are left out: a run time cannot be stated ahead.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Queries whose expected SQL leaves out the columns holding the run's time.
WITHOUT_RUN_TIME = frozenset({
    "bronze_media_stats", "bronze_media_metadata", "bronze_engagement_curve", "bronze_daily_stats",
    "bronze_aggregated_stats", "silver_media_stats", "silver_media_metadata",
    "silver_engagement_curve", "silver_daily_stats", "silver_aggregated_stats",
    "silver_media_inventory", "fact_media_engagement", "dim_media", "fact_engagement_curve",
    "fact_media_daily_stats", "dim_media_inventory", "media_engagement", "selected_engagement",
    "media_engagement_latest", "report_csv_export", "streaming_refresh",
})


def names() -> list[str]:
    """Queries that have expected SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "common")


def expected_sql(name: str) -> str:
    """The full DuckDB query for ``name``."""
    common = (_HERE / "common.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text().strip()
    return f"WITH {common.strip()}\n{body}\n"
