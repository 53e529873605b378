"""Billing rules: which suppliers and products are never billed, and which
products report under another country.

The rules table has one row per rule; ``rule`` says which of the other columns
it uses.  A rule repeated under another id changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXCLUDE_SUPPLIER = "exclude_supplier"
EXCLUDE_PRODUCT = "exclude_product"
OVERRIDE_COUNTRY = "override_country"


def excluded_suppliers(rules: DataFrame) -> DataFrame:
    """Distinct non-NULL supplier ids named by an exclusion rule."""
    return (rules.filter((F.col("rule") == EXCLUDE_SUPPLIER) & F.col("supplier_id").isNotNull())
            .select("supplier_id").distinct())


def excluded_products(rules: DataFrame) -> DataFrame:
    """Distinct non-NULL product ids named by an exclusion rule."""
    return (rules.filter((F.col("rule") == EXCLUDE_PRODUCT) & F.col("product_id").isNotNull())
            .select("product_id").distinct())


def country_overrides(rules: DataFrame) -> DataFrame:
    """One override per product: the rule with the smallest rule_id wins.

    Columns: product_id, country_code, country_name, local_name.
    """
    best = (rules.filter((F.col("rule") == OVERRIDE_COUNTRY) & F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.min(F.struct("rule_id", "country_code", "country_name", "local_name")).alias("r")))
    return best.select("product_id", "r.country_code", "r.country_name", "r.local_name")


def billable_products(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Products that no exclusion rule names; a NULL supplier is kept."""
    return (products
            .join(excluded_products(rules), "product_id", "left_anti")
            .join(excluded_suppliers(rules), "supplier_id", "left_anti"))
