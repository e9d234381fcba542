"""Layer loads and full refreshes that write the warehouse.

Each load replaces every table of its layer and returns the written row counts.
A refresh runs the loads in order and reads each layer back from storage before
building the next, so each layer is a lineage cut: a failure after a layer is
written recomputes from that layer, and a rerun from the sources rewrites the
same tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation

from starhouse.operators.quality import observe_null_counts
from starhouse.operators.staging import stage_all
from starhouse.plans.layers import (
    ALL_SALES,
    MART_TABLES,
    STAR_TABLES,
    Profile,
    build_marts,
    build_star,
    cleanse_star,
)
from starhouse.sources.warehouse import Warehouse, counts_frame

BRONZE_TABLES = (
    "customer",
    "current_department",
    "person",
    "address",
    "entity_address",
    "state",
    "employee",
    "product",
    "current_cost",
    "english_description",
    "order_header",
    "order_detail",
    "datetable",
)

# Tables of one layer are written by concurrent Spark jobs: small tables then
# do not wait behind large ones, and the scheduler fills free task slots.
WRITE_THREADS = 8


def _write_all(
    warehouse: Warehouse,
    layer: str,
    frames: Mapping[str, DataFrame],
    order: tuple[str, ...],
    nulls: Mapping[str, Observation] | None = None,
) -> list[tuple[str, str, int]]:
    """Write ``frames`` (in ``order``) to ``layer`` and return their counts.
    ``nulls`` has an observation for each table whose nulls are counted.

    Tables are written as they come, without another shuffle: the fact's join
    leaves the lines of an order together, and copies keep their order."""
    warehouse.create_layer(layer)

    def write(name: str) -> tuple[str, str, int]:
        measure = (lambda df: observe_null_counts(df, nulls[name])) if nulls else None
        return layer, name, warehouse.write(frames[name], layer, name, measure=measure)

    with ThreadPoolExecutor(max_workers=min(WRITE_THREADS, len(order))) as pool:
        return list(pool.map(write, order))


def _read_layer(warehouse: Warehouse, layer: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    return {name: warehouse.read(layer, name) for name in names}


def bronze_stage_load(warehouse: Warehouse, sources: Mapping[str, DataFrame]) -> list[tuple[str, str, int]]:
    """Stage the sources into bronze, replacing every bronze table."""
    return _write_all(warehouse, "bronze", stage_all(sources), BRONZE_TABLES)


def silver_star_load(warehouse: Warehouse, profile_table: str = "silver_null_counts") -> list[tuple[str, str, int]]:
    """Build the star from the bronze tables and write it to silver.

    The null profile of each table is taken while it is written and stored in
    the ``quality`` namespace as ``profile_table``; the star layers themselves
    hold only star tables.
    """
    bronze = _read_layer(warehouse, "bronze", BRONZE_TABLES)
    nulls = {name: Observation() for name in STAR_TABLES}
    written = _write_all(warehouse, "silver", build_star(bronze), STAR_TABLES, nulls)
    profile = [(name, column, count) for name in STAR_TABLES for column, count in nulls[name].get.items()]
    warehouse.write(
        warehouse.spark.createDataFrame(profile, "table_name string, column_name string, null_count long").coalesce(1),
        "quality", profile_table,
    )
    return written


def gold_star_cleanse_load(warehouse: Warehouse, profile: Profile = ALL_SALES) -> list[tuple[str, str, int]]:
    """Cleanse the silver star by ``profile`` and write it to gold."""
    silver = _read_layer(warehouse, "silver", STAR_TABLES)
    return _write_all(warehouse, "gold", cleanse_star(silver, profile), STAR_TABLES)


def gold_marts_load(warehouse: Warehouse) -> list[tuple[str, str, int]]:
    """Compute the marts from the gold star and write them to gold."""
    gold = _read_layer(warehouse, "gold", STAR_TABLES)
    return _write_all(warehouse, "gold", build_marts(gold), MART_TABLES)


def refresh(
    warehouse: Warehouse, sources: Mapping[str, DataFrame], profile: Profile = ALL_SALES
) -> DataFrame:
    """Full refresh of one profile: sources, bronze, silver, gold star, marts.

    Returns one row per written table: layer, table_name, row_count.
    """
    rows = bronze_stage_load(warehouse, sources)
    rows += silver_star_load(warehouse)
    rows += gold_star_cleanse_load(warehouse, profile)
    rows += gold_marts_load(warehouse)
    return counts_frame(warehouse.spark, rows)
