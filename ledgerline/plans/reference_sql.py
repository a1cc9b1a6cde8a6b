"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement reads the raw extracts as tables named after them
(vendor_snapshots, purchase_orders, invoices, payments, gl_accounts,
fx_rates, dept_budgets) and recomputes the silver and gold layers in plain
SQL; the job's own query is appended to those layers.  They serve as an
independent check of the Spark jobs on small tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
LAYERS = "warehouse_layers"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != LAYERS)


def reference_sql(name: str) -> str:
    """The full statement for job ``name``: the layers, then its query."""
    layers = (SQL_DIR / f"{LAYERS}.sql").read_text()
    query = (SQL_DIR / f"{name}.sql").read_text()
    head = query.lstrip()
    if head.upper().startswith("WITH RECURSIVE "):
        # A recursive expression needs the keyword on the one WITH clause.
        layers = layers.replace("\nWITH\n", "\nWITH RECURSIVE\n", 1)
        query = "," + head[len("WITH RECURSIVE "):]
    elif head.upper().startswith("WITH "):
        # Fold the query's own common table expressions into the layers'.
        query = "," + head[5:]
    return f"{layers}\n{query}"
