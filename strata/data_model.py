"""What the warehouse tables and their columns hold, in plain words."""

from __future__ import annotations

from pyspark.sql.types import DataType, DateType, IntegralType, StringType, TimestampNTZType

# Meaning of each column; a column means the same wherever its name occurs.
DESCRIPTIONS = {
    "cst_id": "Customer number in the CRM.",
    "cst_key": "Business key of the customer, shared with the ERP.",
    "cst_firstname": "First name of the customer.",
    "cst_lastname": "Last name of the customer.",
    "cst_marital_status": "Marital status: a code as sent in bronze, spelled out in silver.",
    "cst_gndr": "Gender in the CRM: a code as sent in bronze, spelled out in silver.",
    "cst_create_date": "Day this customer profile was recorded.",
    "prd_id": "Number of one version of a product.",
    "prd_key": "Product code; in bronze it starts with the category.",
    "cat_id": "Category of the product, taken from the raw product key.",
    "prd_nm": "Name of the product.",
    "prd_cost": "Cost of one unit; unknown costs are 0 in silver.",
    "prd_line": "Product line: a code as sent in bronze, spelled out in silver.",
    "prd_start_dt": "First day this version of the product is valid.",
    "prd_end_dt": "Last day of this version: as sent in bronze, rebuilt in silver, empty for the current one.",
    "sls_ord_num": "Order number.",
    "sls_prd_key": "Code of the product sold.",
    "sls_cust_id": "Number of the customer who bought; -1 if unknown.",
    "sls_order_dt": "Day of the order; a yyyyMMdd number in bronze.",
    "sls_ship_dt": "Day the goods were shipped; a yyyyMMdd number in bronze.",
    "sls_due_dt": "Day the order was due; a yyyyMMdd number in bronze.",
    "sls_sales": "Amount of the order line; repaired from quantity and price in silver.",
    "sls_quantity": "Units sold.",
    "sls_price": "Price of one unit; repaired from amount and quantity in silver.",
    "cid": "Business key of the customer in the ERP; made to match the CRM in silver.",
    "bdate": "Birth date of the customer; dates in the future are cleared in silver.",
    "gen": "Gender in the ERP.",
    "cntry": "Country of the customer; codes are spelled out in silver.",
    "id": "Category id.",
    "cat": "Name of the category.",
    "subcat": "Name of the subcategory.",
    "maintenance": "Whether products of the category need maintenance (Yes or No).",
    "dwh_create_date": "Time of the load that wrote the row.",
    "customer_id": "Customer number; links sales to customers.",
    "customer_key": "Business key of the customer.",
    "first_name": "First name of the customer.",
    "last_name": "Last name of the customer.",
    "marital_status": "Marital status of the customer.",
    "gender": "Gender of the customer: from the CRM, or from the ERP if the CRM has none.",
    "birthdate": "Birth date of the customer.",
    "country": "Country of the customer.",
    "create_date": "Day the customer profile was recorded.",
    "product_id": "Number of the current version of the product.",
    "product_key": "Product code; links sales to products.",
    "product_name": "Name of the product.",
    "category_id": "Category id of the product.",
    "category": "Category of the product.",
    "subcategory": "Subcategory of the product.",
    "cost": "Current cost of one unit.",
    "product_line": "Product line.",
    "start_date": "First day of the current version of the product.",
    "order_number": "Order number; an order can have several lines.",
    "order_date": "Day of the order.",
    "ship_date": "Day the goods were shipped.",
    "due_date": "Day the order was due.",
    "sales_amount": "Amount of the order line.",
    "quantity": "Units sold.",
    "price": "Price of one unit.",
}

# The dimension that each linking column of the sales fact refers to.
FACT_LINKS = {
    "customer_id": "dim_customers",
    "customer_key": "dim_customers",
    "product_id": "dim_products",
    "product_key": "dim_products",
}


def plain_type(dtype: DataType) -> str:
    """The type's name for readers who do not write code."""
    names = {StringType: "text", IntegralType: "integer", DateType: "date", TimestampNTZType: "timestamp"}
    return next(name for kind, name in names.items() if isinstance(dtype, kind))
