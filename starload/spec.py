"""Declarative description of the star: tables, key rules, dates and constraints.

A ``StarSpec`` names one fact table and its dimensions, says how each raw key
text becomes an integer, which columns hold dates and in what order, and which
primary and foreign keys must hold. Every operator in the library takes its
table and column names from here instead of hard-coding them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column

from starload.functions.keys import (
    clean_positional_key,
    clean_token_key,
    positional_key_text,
    token_key_text,
)


@dataclass(frozen=True)
class KeyRule:
    """How a raw key column becomes an INT: remove a token, or drop a fixed prefix."""

    column: str
    token: str | None = None
    drop: int | None = None

    def __post_init__(self) -> None:
        if (self.token is None) == (self.drop is None):
            raise ValueError("a key rule needs exactly one of token or drop")

    def clean(self, c: Column) -> Column:
        if self.token is not None:
            return clean_token_key(c, self.token)
        return clean_positional_key(c, self.drop)

    def text(self, c: Column) -> Column:
        """The text that must pass the digit test."""
        if self.token is not None:
            return token_key_text(c, self.token)
        return positional_key_text(c, self.drop)


@dataclass(frozen=True)
class DateRule:
    column: str
    order: str = "dmy"


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension table with a single-column primary key."""

    name: str
    key: KeyRule
    pk_name: str
    columns: tuple[str, ...]
    dates: tuple[DateRule, ...] = ()

    @property
    def key_column(self) -> str:
        return self.key.column


@dataclass(frozen=True)
class ForeignKeySpec:
    name: str
    column: str
    dimension: str


@dataclass(frozen=True)
class StarSpec:
    fact: str
    fact_columns: tuple[str, ...]
    fact_keys: tuple[KeyRule, ...]
    dimensions: tuple[DimensionSpec, ...]
    foreign_keys: tuple[ForeignKeySpec, ...]
    cluster_key: str
    schema_name: str = "dbo"
    measures: tuple[str, ...] = field(default=())

    def dimension(self, name: str) -> DimensionSpec:
        for d in self.dimensions:
            if d.name == name:
                return d
        raise KeyError(name)

    def fact_key(self, column: str) -> KeyRule:
        for k in self.fact_keys:
            if k.column == column:
                return k
        raise KeyError(column)

    @property
    def table_names(self) -> tuple[str, ...]:
        return tuple(d.name for d in self.dimensions) + (self.fact,)


# The e-commerce star: four dimensions keyed by prefixed ids and one fact
# table of order lines that points at all four. Fact keys are listed in the
# order their violations are checked.
CUST_KEY = KeyRule("Cust_id", token="Cust_")
ORD_KEY = KeyRule("Ord_id", drop=4)
PROD_KEY = KeyRule("Prod_id", token="Prod_")
SHIP_KEY = KeyRule("Ship_id", token="SHP_")

ECOMMERCE_STAR = StarSpec(
    fact="market_fact",
    fact_columns=(
        "Ord_id",
        "Prod_id",
        "Ship_id",
        "Cust_id",
        "Sales",
        "Discount",
        "Order_Quantity",
        "Profit",
        "Shipping_Cost",
        "Product_Base_Margin",
        "Loaded_At",
    ),
    fact_keys=(CUST_KEY, ORD_KEY, PROD_KEY, SHIP_KEY),
    dimensions=(
        DimensionSpec(
            "cust_dimen",
            CUST_KEY,
            "pk_1",
            ("Cust_id", "Customer_Name", "Province", "Region", "Customer_Segment"),
        ),
        DimensionSpec(
            "orders_dimen",
            ORD_KEY,
            "pk_2",
            ("Ord_id", "Order_ID", "Order_Date", "Order_Priority"),
            (DateRule("Order_Date"),),
        ),
        DimensionSpec(
            "prod_dimen",
            PROD_KEY,
            "pk_3",
            ("Prod_id", "Product_Category", "Product_Sub_Category", "Product_Name"),
        ),
        DimensionSpec(
            "shipping_dimen",
            SHIP_KEY,
            "pk_4",
            ("Ship_id", "Order_ID", "Ship_Mode", "Ship_Date"),
            (DateRule("Ship_Date"),),
        ),
    ),
    foreign_keys=(
        ForeignKeySpec("fk_1", "Cust_id", "cust_dimen"),
        ForeignKeySpec("fk_2", "Ord_id", "orders_dimen"),
        ForeignKeySpec("fk_3", "Prod_id", "prod_dimen"),
        ForeignKeySpec("fk_4", "Ship_id", "shipping_dimen"),
    ),
    cluster_key="Cust_id",
    measures=("Sales",),
)
