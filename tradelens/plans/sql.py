"""Composition of reference SQL (DuckDB) over the raw tables.

The reference queries of the reports share the same derived tables as the
Spark jobs. ``over_base(body)`` prefixes a query body with CTEs named
``clean_trades``, ``clean_prices``, ``integrated``, ``records``,
``final_trades`` and ``wide``, each written in plain SQL next to the Spark
code it checks.
"""

from __future__ import annotations

from tradelens.operators.integrate import CLEAN_TRADES_SQL, INTEGRATED_TRADES_SQL, INTEGRATED_WIDE_SQL
from tradelens.operators.prices import CLEAN_PRICES_SQL
from tradelens.schemas import INTEGRATED_COLUMNS
from tradelens.streaming.messages import TRADE_RECORDS_SQL

_COLS = ", ".join(INTEGRATED_COLUMNS)

FINAL_TRADES_SQL = f"SELECT {_COLS} FROM integrated UNION ALL SELECT {_COLS} FROM records"

BASE_CTES = [
    ("clean_trades", CLEAN_TRADES_SQL),
    ("clean_prices", CLEAN_PRICES_SQL),
    ("integrated", INTEGRATED_TRADES_SQL),
    ("records", TRADE_RECORDS_SQL),
    ("final_trades", FINAL_TRADES_SQL),
    ("wide", INTEGRATED_WIDE_SQL),
]


def over_base(body: str, extra: list[tuple[str, str]] | None = None) -> str:
    """``body`` with the base CTEs (and ``extra`` ones after them) in front."""
    ctes = BASE_CTES + (extra or [])
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in ctes) + "\n" + body
