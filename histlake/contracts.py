"""Entity contracts: what a feed row must hold and how it is typed and checked.

A contract is data. Its typed columns and rules are Column expressions over
the trimmed raw fields, so adding an entity or a rule needs no UDF and no new
branch in the operators.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from histlake.functions import parsing as P

# A raw column after trimming; a typed column by name.
Raw = Callable[[str], Column]


@dataclass(frozen=True)
class Contract:
    entity: str
    key: str
    fields: tuple[str, ...]
    attributes: tuple[str, ...]
    typed: Callable[[Raw], dict[str, Column]]
    rules: Callable[[], dict[str, Column]]
    derived: Callable[[], dict[str, Column]] = lambda: {}
    version: str = "updated_at"

    @property
    def raw_schema(self) -> StructType:
        return StructType([StructField(f, StringType(), True) for f in self.fields])

    @property
    def columns(self) -> tuple[str, ...]:
        """Typed output columns, in contract order, with derived columns last."""
        return self.fields + tuple(self.derived().keys())

    @property
    def rule_names(self) -> tuple[str, ...]:
        return tuple(sorted(self.rules().keys()))


def _customers_typed(raw: Raw) -> dict[str, Column]:
    return {
        "customer_id": raw("customer_id"),
        "name": raw("name"),
        "email": F.lower(raw("email")),
        "city": P.title_case(raw("city")),
        "tier": F.upper(raw("tier")),
        "is_deleted": P.parse_flag(raw("is_deleted")),
        "updated_at": P.strict_timestamp(raw("updated_at")),
    }


# Valid customer tiers.
TIERS = ("BASIC", "GOLD", "PLATINUM")


def _customers_rules() -> dict[str, Column]:
    c = F.col
    return {
        "key_empty": P.is_blank(c("customer_id")),
        "updated_at_invalid": c("updated_at").isNull(),
        "email_invalid": ~F.coalesce(c("email").rlike(P.EMAIL_SHAPE), F.lit(False)),
        "tier_invalid": ~F.coalesce(c("tier").isin(*TIERS), F.lit(False)),
        "is_deleted_invalid": c("is_deleted").isNull(),
    }


CUSTOMERS = Contract(
    entity="customers",
    key="customer_id",
    fields=("customer_id", "name", "email", "city", "tier", "is_deleted", "updated_at"),
    attributes=("name", "email", "city", "tier", "is_deleted"),
    typed=_customers_typed,
    rules=_customers_rules,
)


def _orders_typed(raw: Raw) -> dict[str, Column]:
    return {
        "order_id": raw("order_id"),
        "customer_id": raw("customer_id"),
        "product_id": raw("product_id"),
        "quantity": P.parse_quantity(raw("quantity")),
        "unit_price": P.parse_price(raw("unit_price")),
        "ordered_at": P.strict_timestamp(raw("ordered_at")),
        "updated_at": P.strict_timestamp(raw("updated_at")),
    }


def _orders_derived() -> dict[str, Column]:
    return {"order_amount": P.order_amount(F.col("quantity"), F.col("unit_price"))}


def _orders_rules() -> dict[str, Column]:
    c = F.col
    factors = c("quantity").isNotNull() & c("unit_price").isNotNull() & (c("unit_price") >= 0)
    return {
        "key_empty": P.is_blank(c("order_id")),
        "updated_at_invalid": c("updated_at").isNull(),
        "ordered_at_invalid": c("ordered_at").isNull(),
        "customer_id_empty": P.is_blank(c("customer_id")),
        "product_id_empty": P.is_blank(c("product_id")),
        "quantity_invalid": c("quantity").isNull(),
        "unit_price_invalid": c("unit_price").isNull() | (c("unit_price") < 0),
        "amount_overflow": factors & c("order_amount").isNull(),
    }


ORDERS = Contract(
    entity="orders",
    key="order_id",
    fields=("order_id", "customer_id", "product_id", "quantity", "unit_price", "ordered_at", "updated_at"),
    attributes=("customer_id", "product_id", "quantity", "unit_price", "ordered_at"),
    typed=_orders_typed,
    rules=_orders_rules,
    derived=_orders_derived,
)


def _products_typed(raw: Raw) -> dict[str, Column]:
    return {
        "product_id": raw("product_id"),
        "product_name": raw("product_name"),
        "category": raw("category"),
        "updated_at": P.strict_timestamp(raw("updated_at")),
    }


def _products_rules() -> dict[str, Column]:
    c = F.col
    return {
        "key_empty": P.is_blank(c("product_id")),
        "updated_at_invalid": c("updated_at").isNull(),
        "product_name_empty": P.is_blank(c("product_name")),
        "category_empty": P.is_blank(c("category")),
    }


PRODUCTS = Contract(
    entity="products",
    key="product_id",
    fields=("product_id", "product_name", "category", "updated_at"),
    attributes=("product_name", "category"),
    typed=_products_typed,
    rules=_products_rules,
)

CONTRACTS: dict[str, Contract] = {c.entity: c for c in (CUSTOMERS, ORDERS, PRODUCTS)}
ENTITIES: tuple[str, ...] = tuple(CONTRACTS)

# The landed feed table of each entity.
FEED_TABLES = {"customers": "customer_feed", "orders": "order_feed", "products": "product_feed"}
