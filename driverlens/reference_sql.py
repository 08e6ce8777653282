"""Reference SQL for the jobs, used to test them against an independent engine.

Each ``.sql`` file beside a module states one job's result as a single query
over the raw tables (registered as views under their names) and over the
results of the jobs it builds on, referenced by name.  ``reference_sql``
returns a self-contained statement with those dependencies prepended as
common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = [_HERE / "sources", _HERE / "plans"]

# What each job's SQL reads besides the raw tables.
DEPENDS: dict[str, list[str]] = {
    "parse_gas_lines": [],
    "quarantine_gas_lines": [],
    "parse_grid_lines": [],
    "quarantine_grid_lines": [],
    "world_indicators": [],
    "quarantine_indicator_rows": [],
    "solar_by_month": [],
    "event_flags": [],
    "current_gas_series": ["parse_gas_lines"],
    "align_gas_series": ["current_gas_series"],
    "regional_target": ["parse_grid_lines"],
    "gas_series_history": ["parse_gas_lines"],
    "hemisphere_means": ["regional_target"],
    "landing_inventory": ["parse_gas_lines", "quarantine_gas_lines", "current_gas_series"],
    "site_forward_fill": ["current_gas_series"],
    "site_fill_gaps": ["current_gas_series"],
    "site_gas_features": ["current_gas_series"],
    "site_coverage": ["current_gas_series"],
    "regional_smoothing": ["regional_target"],
    "collect_panel": ["current_gas_series", "regional_target", "solar_by_month", "world_indicators"],
    "panel_null_profile": ["collect_panel"],
    "panel_summary": ["collect_panel"],
    "prepare_panel": ["collect_panel"],
    "engineer_features": ["prepare_panel"],
    "feature_long": ["engineer_features"],
    "feature_summary": ["feature_long"],
    "standardize_features": ["feature_long"],
    "assign_split": ["engineer_features"],
    "chronological_split": ["engineer_features"],
    "split_start": ["assign_split"],
    "target_correlations": ["feature_long"],
    "regional_driver_correlations": ["feature_long"],
    "top_correlations": ["target_correlations"],
    "driver_scores": ["target_correlations"],
    "top_features": ["driver_scores"],
    "top_drivers": ["driver_scores"],
    "global_series": ["engineer_features"],
    "regional_trend_lines": ["engineer_features"],
    "quantile_breaks": ["feature_long", "top_drivers"],
}


def _body(name: str) -> str:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text().strip().rstrip(";")
    raise KeyError(name)


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS.get(name, []):
        _order(dep, seen)
        if dep not in seen:
            seen.append(dep)
    return seen


def reference_sql(name: str) -> str:
    """A self-contained statement for job ``name``."""
    deps = _order(name, [])
    if not deps:
        return _body(name)
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_body(name)}\n)"


def available() -> list[str]:
    return sorted(DEPENDS)
