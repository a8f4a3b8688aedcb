"""The whole model graph, from raw feeds to the fact, as lazy DataFrames.

``Star`` wires the silver and gold models in dependency order.  Nothing is
computed until a job asks for a result, so a report that reads only the fact
and the product dimension plans exactly those scans and joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from loomline.plans import gold, silver
from loomline.sources.raw import read_feed


@dataclass
class Bronze:
    """The six raw feeds, as DataFrames with the canonical column names."""

    stores: DataFrame
    employees: DataFrame
    products: DataFrame
    customers: DataFrame
    transactions: DataFrame
    discounts: DataFrame | None = None

    @classmethod
    def from_parquet(cls, spark: SparkSession, tables_dir: str, with_discounts: bool = False) -> "Bronze":
        discounts = read_feed(spark, tables_dir, "discounts") if with_discounts else None
        return cls(
            stores=read_feed(spark, tables_dir, "stores"),
            employees=read_feed(spark, tables_dir, "employees"),
            products=read_feed(spark, tables_dir, "products"),
            customers=read_feed(spark, tables_dir, "customers"),
            transactions=read_feed(spark, tables_dir, "transactions"),
            discounts=discounts,
        )

    def raw_tables(self) -> dict[str, DataFrame]:
        """The feeds by raw table name (``raw_stores`` ...), discounts when loaded."""
        tables = {
            "raw_stores": self.stores,
            "raw_employees": self.employees,
            "raw_products": self.products,
            "raw_customers": self.customers,
            "raw_transactions": self.transactions,
        }
        if self.discounts is not None:
            tables["raw_discounts"] = self.discounts
        return tables


class Star:
    """Silver tables, dimensions and the fact derived from one set of raw feeds."""

    def __init__(self, bronze: Bronze, load_time: Column | None = None):
        self.bronze = bronze
        self.load_time = load_time

    @classmethod
    def from_parquet(cls, spark: SparkSession, tables_dir: str, with_discounts: bool = False) -> "Star":
        return cls(Bronze.from_parquet(spark, tables_dir, with_discounts))

    # Silver
    @cached_property
    def silver_stores(self) -> DataFrame:
        return silver.clean_stores(self.bronze.stores)

    @cached_property
    def silver_employees(self) -> DataFrame:
        return silver.clean_employees(self.bronze.employees)

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.clean_products(self.bronze.products)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.clean_customers(self.bronze.customers)

    @cached_property
    def silver_transactions(self) -> DataFrame:
        return silver.enrich_transactions(self.bronze.transactions, self.bronze.products, self.load_time)

    # Gold
    @property
    def dim_stores(self) -> DataFrame:
        return self.silver_stores

    @property
    def dim_products(self) -> DataFrame:
        return self.silver_products

    @property
    def dim_customers(self) -> DataFrame:
        return self.silver_customers

    @cached_property
    def dim_employees(self) -> DataFrame:
        return gold.dim_employees(self.silver_employees, self.silver_stores)

    @cached_property
    def referenced_lines(self) -> DataFrame:
        """Silver lines whose product, employee, store and customer all exist (the fact's rows).

        Deduplication keeps every key, so the keys of the product, store and
        customer dimensions are exactly the raw feeds' non-NULL keys: the
        existence checks read those key columns and skip the dedup sorts.
        Silver lines have already been joined to the product feed, so their
        products exist.  The employee dimension also depends on each
        employee's surviving store, so it is checked as built.  Unknown keys,
        when a dimension is too large to broadcast, are looked for in the raw
        lines' key columns rather than by recomputing the silver join.
        """
        return gold.referenced_lines(
            self.silver_transactions,
            None,
            self.dim_employees,
            self.bronze.stores.select("store_id"),
            self.bronze.customers.select("customer_id"),
            key_source=self.bronze.transactions,
        )

    @cached_property
    def fact(self) -> DataFrame:
        return gold.as_fact(self.referenced_lines)

    @cached_property
    def dim_discounts(self) -> DataFrame:
        from loomline.plans.promotions import dim_discounts

        if self.bronze.discounts is None:
            raise ValueError("the discounts feed was not loaded")
        return dim_discounts(self.bronze.discounts)

    def gold_tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customers": self.dim_customers,
            "dim_employees": self.dim_employees,
            "dim_products": self.dim_products,
            "dim_stores": self.dim_stores,
            "fact_transactions": self.fact,
        }
