"""DuckDB SQL stating what each query returns, used to test the Spark jobs.

One file per query, named after it. The SQL runs over views named after the
tables (fares, routes, fetch_log, search_responses, fx_quotes, watchlist,
load_factors) and follows the same rules as the DataFrame code: exact
decimal means, half-to-even rounding, and the naive price parsing.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text for query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
