"""Declared schemas of the raw loyalty and delivery tables, and their reader.

Tables are read with an explicit schema (no inference), so a file whose
columns drift fails at the scan instead of producing wrong types later.
Parquet scans keep column pruning and filter pushdown: every query below
selects only the columns it needs and Catalyst pushes that into the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Raw inputs as their feeds deliver them, as Spark DDL column lists. No
# column is declared NOT NULL: the feeds are dirty, and the cleaning jobs
# decide what a missing value means.
SCHEMAS: dict[str, str] = {
    # Loyalty programme.
    "purchases": "customer_id string, order_date date, product_id int",
    "menu": "product_id int, product_name string, price int",
    "menu_prices": "entry_id bigint, product_id int, valid_from date, price int",
    "members": "customer_id string, join_date date",
    # Delivery service.
    "customer_orders": "order_id bigint, customer_id bigint, pizza_id int, exclusions string, "
                       "extras string, order_time timestamp_ntz",
    "runner_orders": "order_id bigint, runner_id bigint, pickup_time string, distance string, "
                     "duration string, cancellation string",
    "runners": "runner_id bigint, registration_date date",
    "courier_shifts": "runner_id bigint, shift_start timestamp_ntz, shift_end timestamp_ntz",
    "runner_ratings": "order_id bigint, runner_id bigint, rating int",
    "pizza_names": "pizza_id int, pizza_name string",
    "pizza_recipes": "pizza_id int, toppings string",
    "pizza_toppings": "topping_id int, topping_name string",
    "pizza_prices": "entry_id bigint, pizza_id int, valid_from date, price int",
}

# Typed outputs written by the cleaning and loading jobs.
CLEAN_DELIVERY_SCHEMA = ("order_id bigint, runner_id bigint, pickup_time timestamp_ntz, "
                         "distance decimal(12,3), duration decimal(12,3), cancellation string")
RATING_SCHEMA = SCHEMAS["runner_ratings"]


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder holding one Parquet per table."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Tables:
    """Lazy handles on every raw table in one folder.

    Each attribute access builds a fresh scan; nothing is read until an
    action runs, and unused columns are pruned by the optimizer.
    """

    spark: SparkSession
    tables_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)


def open_tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)
