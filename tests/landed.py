"""Made-up landed tables for tests: gas and grid lines as a landing would bring them."""

import datetime as dt
from zlib import crc32

GAS_LINES = "line_id long, file string, site string, gas string, line_no int, line string, landed_at timestamp"
GRID_LINES = "line_id long, file string, region string, source string, line_no int, line string, landed_at timestamp"
INDICATORS = "country string, year int, co2_emissions_total double, land_use_change_co2 double"
SOLAR = "year int, month int, solar_W_m2 double"


def gas_landing(day, gas, start, values, site="gmean"):
    """One file of monthly values that landed on a day of 2020."""
    rows = []
    for i, value in enumerate(values):
        year, month = start + i // 12, i % 12 + 1
        rows.append((crc32(repr((day, gas, site, i)).encode()), f"{gas}{day}", site, gas, i + 1, f"{year} {month} {year}.5 {value} 0.1", dt.datetime(2020, 1, day)))
    return rows


def grid_landing(day, region, start, years, source="primary", cell=10):
    """One file of yearly lines whose cells count up from ``cell``."""
    rows = []
    for i in range(years):
        cells = " ".join(str(cell + i + m) for m in range(12))
        rows.append((crc32(repr((day, region, source, i)).encode()), f"{region}{day}", region, source, i + 1, f"{start + i} {cells} 1 2 3 4 5 6 {start + i}", dt.datetime(2020, 1, day)))
    return rows
