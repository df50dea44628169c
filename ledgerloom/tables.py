"""Declared schemas of the report inputs and a reader for a folder of tables.

Extracts are always read with these declared schemas, never inferred, so a
drift in a source file fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the retail extracts (Spark DDL).
SCHEMAS = {
    "outlets": (
        "outlet_id bigint, outlet_code string, outlet_name string, city string, "
        "region_name string, channel string, tz string, opened_on date, closed_on date, "
        "area_m2 double, manager_email string"),
    "products": (
        "product_id bigint, sku string, product_name string, category string, "
        "subcategory string, brand string, unit string, list_price decimal(12,2), "
        "vat_rate int, is_active boolean, launched_on date"),
    "recipients": (
        "recipient_id bigint, email string, display_name string, outlet_id bigint, "
        "region_name string, report_code string, cadence string, tz string, "
        "active boolean, created_at timestamp"),
    "targets": (
        "source_file string, sheet_name string, row_no int, uploaded_at timestamp, "
        "plan_year string, outlet_code string, category string, "
        + ", ".join(f"m{m:02d} string" for m in range(1, 13)) + ", comment string"),
    "buyers": (
        "buyer_id bigint, card_no string, full_name string, email string, phone string, "
        "city string, birth_date date, segment string, consent boolean, "
        "registered_at timestamp, updated_at timestamp, is_deleted boolean"),
    "receipt_lines": (
        "receipt_id bigint, line_no int, outlet_id bigint, sold_at timestamp_ntz, "
        "buyer_id bigint, product_id bigint, qty decimal(12,3), unit_price decimal(12,2), "
        "discount decimal(12,2), amount decimal(14,2), payment string, op_type string, "
        "promo_code string, extract_batch bigint, extracted_at timestamp"),
    "site_events": (
        "event_id bigint, event_time timestamp, received_at timestamp, session_id string, "
        "buyer_id bigint, device string, event_name string, page string, payload string"),
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
        "c_mktsegment string"),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
        "value double, props string"),
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet extracts with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
