"""starload: load raw e-commerce exports into a clean, typed and checked star schema on Spark."""

from starload.spec import ECOMMERCE_STAR, DimensionSpec, ForeignKeySpec, KeyRule, StarSpec

__all__ = ["ECOMMERCE_STAR", "DimensionSpec", "ForeignKeySpec", "KeyRule", "StarSpec"]
