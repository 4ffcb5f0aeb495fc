"""Declared schemas of the raw exports, so scans never infer types."""

ORDER_LINES = (
    "order_no bigint, invoice_no bigint, ledger_date string, sku string, customername string, "
    "quantity bigint, unit_cost double, selling_cost double, unit_price double, "
    "selling_price double, exported_at timestamp_ntz"
)

PRODUCT_MASTER_COLUMNS = [
    "sku", "inventory_id", "manufacturer", "brand", "model_family", "ext_model_family", "line",
    "technology", "platforms", "functional_status", "condition", "ext_grade", "color", "ext_color",
    "memory_size", "ext_memory_size", "business_unit", "source_channel", "gp",
]
PRODUCT_MASTER = ", ".join(f"{c} string" for c in PRODUCT_MASTER_COLUMNS)

MEDIA_PANEL = (
    "ppg_item string, week_start date, region string, category string, units_sold double, "
    "sales_dollars double, avg_price double, competitor_price double, acv_distribution double, "
    "promo_depth double, holiday_flag double, tv double, radio double, social double, "
    "display double, search double"
)
