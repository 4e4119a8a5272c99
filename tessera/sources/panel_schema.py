"""Column layout of the monthly customer panel and its raw extract files.

The names and their order are those of the public panel extract: snapshot date,
customer id, 22 attributes, then 24 product flags.
"""

from __future__ import annotations

# The 48 panel columns in file order.
PANEL_COLUMNS = [
    "fecha_dato", "ncodpers", "ind_empleado", "pais_residencia", "sexo", "age", "fecha_alta",
    "ind_nuevo", "antiguedad", "indrel", "ult_fec_cli_1t", "indrel_1mes", "tiprel_1mes",
    "indresi", "indext", "conyuemp", "canal_entrada", "indfall", "tipodom", "cod_prov",
    "nomprov", "ind_actividad_cliente", "renta", "segmento",
    "ind_ahor_fin_ult1", "ind_aval_fin_ult1", "ind_cco_fin_ult1", "ind_cder_fin_ult1",
    "ind_cno_fin_ult1", "ind_ctju_fin_ult1", "ind_ctma_fin_ult1", "ind_ctop_fin_ult1",
    "ind_ctpp_fin_ult1", "ind_deco_fin_ult1", "ind_deme_fin_ult1", "ind_dela_fin_ult1",
    "ind_ecue_fin_ult1", "ind_fond_fin_ult1", "ind_hip_fin_ult1", "ind_plan_fin_ult1",
    "ind_pres_fin_ult1", "ind_reca_fin_ult1", "ind_tjcr_fin_ult1", "ind_valo_fin_ult1",
    "ind_viv_fin_ult1", "ind_nomina_ult1", "ind_nom_pens_ult1", "ind_recibo_ult1",
]

KEY_COLUMNS = PANEL_COLUMNS[:2]
ATTRIBUTE_COLUMNS = PANEL_COLUMNS[2:24]
PRODUCT_COLUMNS = PANEL_COLUMNS[24:]

INT_COLUMNS = ("age", "antiguedad")
DOUBLE_COLUMNS = ("renta",)

# Categorical attributes coded as model features, in feature order.
CATEGORICAL_COLUMNS = [
    "ind_empleado", "sexo", "ind_nuevo", "indrel", "ult_fec_cli_1t", "indrel_1mes",
    "tiprel_1mes", "indresi", "indext", "conyuemp", "canal_entrada", "indfall", "tipodom",
    "cod_prov", "nomprov", "ind_actividad_cliente", "segmento",
]
NUMERIC_FEATURES = ["age", "antiguedad", "renta"]


def short_name(product: str) -> str:
    """'ind_cco_fin_ult1' -> 'cco'; 'ind_nom_pens_ult1' -> 'nom_pens'."""
    core = product[len("ind_"):]
    for suffix in ("_fin_ult1", "_ult1"):
        if core.endswith(suffix):
            return core[: -len(suffix)]
    return core


PRODUCT_SHORT = [short_name(p) for p in PRODUCT_COLUMNS]
HIST_COLUMNS = [f"hist_{s}" for s in PRODUCT_SHORT]
TARGET_COLUMNS = [f"target_{s}" for s in PRODUCT_SHORT]
CODE_COLUMNS = [f"{c}_code" for c in CATEGORICAL_COLUMNS]
FEATURE_COLUMNS = CODE_COLUMNS + NUMERIC_FEATURES + HIST_COLUMNS

# Snapshot dates used by the standard training, backtest and scoring runs.
TARGET_MONTH = "2016-05-28"
PREVIOUS_MONTH = "2016-04-28"
SCORING_MONTH = "2016-06-28"
