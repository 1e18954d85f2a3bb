"""SQL access to a warehouse: each layer is registered as a catalog schema, and each table as a view in it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import StructType

from yardstar.sources.changes import apply_changes_sql
from yardstar.sources.warehouse import TableVersion, Warehouse

_CATALOG_LAYERS_KEY = "catalog"
# Expose the reports in the same catalog schema as the star schema tables they summarise.
_CATALOG_SCHEMA_OVERRIDES = {"reports": "dw"}


def register_views(warehouse: Warehouse) -> None:
    """Show every table as it is now, even amid a load, under its own name such as `dw.fato_locacao`."""
    _create_views(
        warehouse, {name: name for name in warehouse.table_names()}, "OR REPLACE VIEW"
    )


def register_in_catalog(warehouse: Warehouse, layers: Iterable[str]) -> None:
    """Register the tables in `layers` as catalog views that are refreshed after every completed load.

    Repeated calls leave existing views unchanged, so they cannot expose an in-progress load.
    """
    registered_layers = set(warehouse.notes.get(_CATALOG_LAYERS_KEY, ()))
    layers = set(layers)
    _create_views(
        warehouse,
        _get_catalog_names(warehouse, layers - registered_layers),
        "OR REPLACE VIEW",
    )
    _create_views(
        warehouse,
        _get_catalog_names(warehouse, layers & registered_layers),
        "VIEW IF NOT EXISTS",
    )
    warehouse.publish(notes={_CATALOG_LAYERS_KEY: sorted(registered_layers | layers)})


def refresh_catalog(
    warehouse: Warehouse, versions: Iterable[TableVersion] | None = None
) -> None:
    """Point the registered views at the latest published data, optionally only for the tables in `versions`."""
    current = warehouse.reopened()
    views = _get_catalog_names(current, set(current.notes.get(_CATALOG_LAYERS_KEY, ())))
    tables_to_refresh = (
        views if versions is None else {version.table for version in versions}
    )
    _create_views(
        current,
        {name: view for name, view in views.items() if name in tables_to_refresh},
        "OR REPLACE VIEW",
    )


def _get_catalog_names(warehouse: Warehouse, layers: set[str]) -> dict[str, str]:
    name_parts = (
        name.split(".")
        for name in warehouse.table_names()
        if name.partition(".")[0] in layers
    )
    return {
        f"{layer}.{name}": f"{_CATALOG_SCHEMA_OVERRIDES.get(layer, layer)}.{name}"
        for layer, name in name_parts
    }


def _create_views(
    warehouse: Warehouse, views: dict[str, str], create_clause: str
) -> None:
    spark = warehouse.spark
    for schema in {view.partition(".")[0] for view in views.values()}:
        # Give the schema its own location so that dropping it cannot delete the table data.
        location = f"{warehouse.root}/_schemas/{schema}".replace("'", r"\'")
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'")
    for name, view in views.items():
        spark.sql(
            f"CREATE {create_clause} {view} AS {_build_select_sql(warehouse.root, warehouse.whole(name))}"
        )


def _build_select_sql(root: str, version: TableVersion) -> str:
    def build_relation(paths: Iterable[str]) -> str:
        return f"parquet.`{root}/{{{','.join(paths)}}}`"

    schema = StructType.fromJson(version.schema)
    if version.paths:
        base_query = (
            f"SELECT {', '.join(schema.names)} FROM {build_relation(version.paths)}"
        )
    else:
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        base_query = f"SELECT {null_columns} LIMIT 0"
    return (
        apply_changes_sql(
            base_query, build_relation(version.changes), schema.names, version.key
        )
        if version.changes
        else base_query
    )
