"""A sample of fact rows that estimates sales totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.operators.sampling import priority_sample
from starload.plans.acceptance import accepted_dimensions, accepted_rows, raw_tables
from starload.plans.cleaning import fact_rows
from starload.session import written
from starload.spec import ECOMMERCE_STAR


def weighted_sales_sample(spark: SparkSession, source_dir: str, size: int = 1000, seed: int = 1) -> DataFrame:
    """1,000 accepted fact rows and the sales each stands for (``sales_estimate``)."""
    raw = raw_tables(spark, source_dir)
    fact = accepted_rows(fact_rows(raw[ECOMMERCE_STAR.fact]).select(*ECOMMERCE_STAR.fact_columns), accepted_dimensions(raw))
    fact = written(fact.select(*ECOMMERCE_STAR.fact_columns), "accepted-fact")
    return priority_sample(fact, ECOMMERCE_STAR.measures[0], size, seed, "sales_estimate")
