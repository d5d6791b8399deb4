"""Declared schemas of the source tables (used when reading text formats)."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


S, I, L, D, TS, B = StringType(), IntegerType(), LongType(), DateType(), TimestampNTZType(), BooleanType()

BRANCHES = _schema(("branch_id", I), ("branch_name", S), ("address", S), ("city", S), ("phone", S),
                   ("opened_date", D))
PRODUCTS = _schema(("product_id", I), ("product_name", S), ("category", S), ("price", DecimalType(10, 2)),
                   ("cost", DecimalType(10, 2)), ("is_active", B))
INGREDIENTS = _schema(("ingredient_id", I), ("ingredient_name", S), ("unit", S), ("supplier_id", I),
                      ("unit_cost", DecimalType(10, 2)))
POS_ORDERS = _schema(("order_id", L), ("branch_id", I), ("order_date", TS), ("customer_count", I),
                     ("payment_type", S), ("total_amount", DecimalType(12, 2)))
ORDER_ITEMS = _schema(("item_id", L), ("order_id", L), ("product_id", I), ("quantity", I),
                      ("unit_price", DecimalType(10, 2)), ("subtotal", DecimalType(10, 2)))
INVENTORY = _schema(("inventory_id", I), ("branch_id", I), ("ingredient_id", I),
                    ("quantity", DecimalType(10, 2)), ("unit", S), ("last_updated", TS))
DISTRIBUTORS = _schema(("distributor_id", S), ("distributor_name", S), ("region", S), ("province", S),
                       ("city", S), ("credit_limit", DecimalType(15, 2)), ("contract_start", D),
                       ("contract_end", D), ("is_active", B))
MATERIALS = _schema(("material_id", S), ("material_name", S), ("brand", S), ("category", S),
                    ("subcategory", S), ("unit_price", DecimalType(12, 2)), ("cost_price", DecimalType(12, 2)),
                    ("uom", S), ("weight_gram", DecimalType(8, 2)), ("is_active", B), ("launch_date", D))
SALES_ORDERS = _schema(("order_id", S), ("customer_id", S), ("distributor_id", S), ("order_date", D),
                       ("sales_org", S), ("distribution_channel", S), ("net_value", DecimalType(15, 2)),
                       ("currency", S), ("status", S), ("plant", S), ("loaded_at", TS))
SALES_ITEMS = _schema(("item_id", S), ("order_id", S), ("material_id", S), ("quantity", I),
                      ("unit_price", DecimalType(12, 2)), ("net_value", DecimalType(15, 2)),
                      ("discount_pct", DecimalType(5, 2)), ("plant", S), ("loaded_at", TS))
INVENTORY_MOVEMENTS = _schema(("movement_id", S), ("material_id", S), ("plant", S), ("movement_type", S),
                              ("quantity", DecimalType(12, 2)), ("posting_date", D), ("batch", S),
                              ("storage_location", S))
ECOMMERCE_ORDERS = _schema(("ecom_order_id", S), ("platform", S), ("order_date", D), ("product_sku", S),
                           ("quantity", I), ("revenue", DecimalType(12, 2)), ("platform_fee", DecimalType(12, 2)),
                           ("shipping_cost", DecimalType(12, 2)), ("shipping_city", S),
                           ("shipping_province", S), ("status", S), ("loaded_at", TS))

SCHEMAS = {
    "branches": BRANCHES, "products": PRODUCTS, "ingredients": INGREDIENTS, "pos_orders": POS_ORDERS,
    "order_items": ORDER_ITEMS, "inventory": INVENTORY, "distributors": DISTRIBUTORS,
    "materials": MATERIALS, "sales_orders": SALES_ORDERS, "sales_items": SALES_ITEMS,
    "inventory_movements": INVENTORY_MOVEMENTS, "ecommerce_orders": ECOMMERCE_ORDERS,
}

# Key and version column of each source: how a table is reduced to current rows.
CURRENT_ROWS = {
    "branches": (["branch_id"], None), "products": (["product_id"], None),
    "ingredients": (["ingredient_id"], None), "pos_orders": (["order_id"], None),
    "order_items": (["item_id"], None), "inventory": (["inventory_id"], "last_updated"),
    "distributors": (["distributor_id"], None), "materials": (["material_id"], None),
    "sales_orders": (["order_id"], "loaded_at"), "sales_items": (["item_id"], "loaded_at"),
    "inventory_movements": (["movement_id"], None), "ecommerce_orders": (["ecom_order_id"], "loaded_at"),
    "customers": (["customer_id"], None), "gl_postings": (["posting_id"], "loaded_at"),
}
