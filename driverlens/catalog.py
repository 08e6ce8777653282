"""The model's feature catalogue: the 21 features, their categories and the target."""

from __future__ import annotations

TARGET = "temp_anomaly_C"

# The 21 model features, in design-matrix order.
FEATURES = [
    "co2_ppm", "ch4_ppb", "n2o_ppb",
    "solar_W_m2", "aerosol_AOD",
    "co2_emissions_Gt", "land_use_Gt", "volcanic_flag",
    "months_since_1960",
    "co2_growth", "ch4_growth", "n2o_growth",
    "co2_ppm_ma12", "ch4_ppb_ma12", "solar_W_m2_ma12", "aerosol_AOD_ma12",
    "cum_aerosol", "enso_proxy", "co2_x_solar",
    "month_sin", "month_cos",
]

# Category of each feature, matched to FEATURES by position.
FEATURE_CATEGORIES = [
    "GHG", "GHG", "GHG",
    "Solar", "Natural",
    "GHG", "GHG", "Natural",
    "Temporal",
    "GHG", "GHG", "GHG",
    "GHG", "GHG", "Solar", "Natural",
    "Natural", "Natural", "GHG",
    "Seasonal", "Seasonal",
]

CATEGORY = dict(zip(FEATURES, FEATURE_CATEGORIES))

# Time and season features left out when picking physical drivers.
NON_PHYSICAL = ["months_since_1960", "month_sin", "month_cos"]

# Fitted models: display name and prediction column, in display order.
MODELS = {
    "Linear Regression": "pred_linear_regression",
    "Ridge Regression": "pred_ridge_regression",
    "Random Forest": "pred_random_forest",
    "Gradient Boosting": "pred_gradient_boosting",
}
