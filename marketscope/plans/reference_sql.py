"""DuckDB reference SQL: an independent recomputation of the layers and reports.

Each layer is a ``.sql`` file beside this module holding one SELECT over the input tables (as
views named after them) or over earlier layers. A query's reference SQL is the chain of layers it
needs as common table expressions, followed by its own SELECT. The reference computes the same
exact roundings with integer arithmetic, so results match value for value.
"""

from __future__ import annotations

import os

from marketscope.sources.dimensions import SECTORS, STATES, UNPREPARED_TERRITORIES

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Layer name -> the layers it reads (in dependency order).
LAYER_DEPENDENCIES = {
    "dim_states": (),
    "dim_sectors": (),
    "dim_state_aliases": (),
    "dim_prepared_state_aliases": (),
    "raw_panel": (),
    "staged_panel": ("dim_states", "dim_sectors", "raw_panel"),
    "growth_features": ("staged_panel",),
    "growth_scores_wide": ("growth_features",),
    "growth_scores": ("growth_scores_wide",),
    "county_lookup": (),
    "raw_loans": ("dim_prepared_state_aliases", "county_lookup"),
    "staged_loans": ("dim_states", "dim_sectors", "dim_state_aliases", "raw_loans"),
    "lending_markets": ("staged_loans", "dim_states", "dim_sectors"),
    "exploratory": ("staged_panel", "dim_sectors"),
    "prototypes": ("exploratory",),
}


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _dimension_sql(name: str) -> str:
    if name == "dim_states":
        rows = ", ".join(f"({_quote(f)}, {_quote(a)}, {_quote(n)})" for f, a, n in STATES)
        return f"SELECT * FROM (VALUES {rows}) AS t(state_fips, state_abbr, state_name)"
    if name == "dim_sectors":
        rows = ", ".join(
            f"({_quote(c)}, {_quote(n)}, {_quote(q)}, {'TRUE' if t else 'FALSE'})" for c, n, q, t in SECTORS
        )
        return f"SELECT * FROM (VALUES {rows}) AS t(sector_code, sector_name, qcew_industry_code, is_core_target)"
    include_all = name == "dim_state_aliases"
    rows = []
    for fips, abbr, state in STATES:
        if include_all or abbr not in UNPREPARED_TERRITORIES:
            rows += [f"({_quote(abbr)}, {_quote(fips)})", f"({_quote(state.upper())}, {_quote(fips)})"]
    return f"SELECT * FROM (VALUES {', '.join(rows)}) AS t(alias, state_fips)"


def layer_sql(name: str) -> str:
    if name.startswith("dim_"):
        return _dimension_sql(name)
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def _closure(names) -> list[str]:
    ordered: list[str] = []

    def visit(n):
        for dep in LAYER_DEPENDENCIES.get(n, ()):
            visit(dep)
        if n not in ordered:
            ordered.append(n)

    for n in names:
        visit(n)
    return ordered


def with_layers(layers, select: str) -> str:
    """``select`` preceded by the CTE chain of the named layers."""
    if not layers:
        return select
    ctes = ",\n".join(f"{n} AS (\n{layer_sql(n)}\n)" for n in _closure(layers))
    return f"WITH {ctes}\n{select}"


def report_sql(name: str) -> str:
    """A report file's text: its first line names the layers it reads (``-- reads: a, b``)."""
    with open(os.path.join(_SQL_DIR, "reports", f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read().strip().rstrip(";")
    first = text.splitlines()[0]
    layers = [x.strip() for x in first.split(":", 1)[1].split(",")] if first.startswith("-- reads:") else []
    return with_layers(layers, text)


LAYER_QUERIES = {
    "build_county_lookup": "county_lookup",
    "prepare_loan_extract": "raw_loans",
    "stage_panel": "staged_panel",
    "stage_loans": "staged_loans",
    "panel_growth_features": "growth_features",
    "panel_growth_scores": "growth_scores",
    "lending_markets": "lending_markets",
}


def reference_queries() -> dict[str, str]:
    out = {}
    for query, layer in LAYER_QUERIES.items():
        if os.path.exists(os.path.join(_SQL_DIR, f"{layer}.sql")):
            out[query] = with_layers([layer], f"SELECT * FROM {layer}")
    report_dir = os.path.join(_SQL_DIR, "reports")
    if os.path.isdir(report_dir):
        for fname in sorted(os.listdir(report_dir)):
            if fname.endswith(".sql"):
                out[fname[:-4]] = report_sql(fname[:-4])
    return out
