"""Declared schemas of the bronze and silver tables.

Every column is nullable: keys are checked afterwards by the quality rules,
never enforced on load.  Text columns are limited to ``TEXT_WIDTH`` characters
by the warehouse schema; ``operators.quality.text_width_violations`` finds
values that break it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT_WIDTH = 50

AUDIT_COLUMN = "dwh_create_date"


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, I, L, D, TS = StringType(), IntegerType(), LongType(), DateType(), TimestampNTZType()

BRONZE = {
    "crm_cust_info": _schema(
        ("cst_id", S), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D),
    ),
    "crm_prd_info": _schema(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", I),
        ("prd_line", S), ("prd_start_dt", TS), ("prd_end_dt", TS),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L),
        ("sls_order_dt", I), ("sls_ship_dt", I), ("sls_due_dt", I),
        ("sls_sales", I), ("sls_quantity", I), ("sls_price", I),
    ),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

# Load order of the extracts: CRM first, then ERP.
EXTRACTS = list(BRONZE)

SILVER = {
    "crm_cust_info": _schema(*[(f.name, f.dataType) for f in BRONZE["crm_cust_info"]], (AUDIT_COLUMN, TS)),
    "crm_prd_info": _schema(
        ("prd_id", L), ("cat_id", S), ("prd_key", S), ("prd_nm", S), ("prd_cost", I),
        ("prd_line", S), ("prd_start_dt", D), ("prd_end_dt", D), (AUDIT_COLUMN, TS),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L),
        ("sls_order_dt", D), ("sls_ship_dt", D), ("sls_due_dt", D),
        ("sls_sales", I), ("sls_quantity", I), ("sls_price", I), (AUDIT_COLUMN, TS),
    ),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S), (AUDIT_COLUMN, TS)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S), (AUDIT_COLUMN, TS)),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S), (AUDIT_COLUMN, TS)),
}

# Source file names of the CSV extracts, as the upstream systems deliver them.
SOURCE_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/CUST_AZ12.CSV",
    "erp_loc_a101": "source_erp/LOC_A101.csv",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2.csv",
}


def text_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema if isinstance(f.dataType, StringType)]
