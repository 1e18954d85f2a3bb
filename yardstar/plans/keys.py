"""Key maps: stable mappings from natural keys to surrogate keys, for tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yardstar.model.operational import RENTALS
from yardstar.model.star import INSERTED_BY
from yardstar.model.table import ID, INTEGER, TEXT, Table, required
from yardstar.operators.frames import cached
from yardstar.operators.merge import with_new_keys
from yardstar.plans.backfill import get_two_load_settings
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.extracts import Source, resolve_extracts
from yardstar.sources.warehouse import Warehouse

RENTAL_KEYS = Table(
    layer="keys",
    name="locacoes",
    key=("empresa_id", "locacao_id"),
    fields=(
        required("sk", ID),
        required("empresa_id", TEXT),
        required("locacao_id", ID),
        required(INSERTED_BY, INTEGER),
    ),
)


def extend_key_map(
    warehouse: Warehouse, key_map: Table, df: DataFrame, load_number: int
) -> DataFrame:
    """Assign a surrogate key to each new natural key in `df` and return the full stored key map."""
    warehouse.create([key_map])
    stored_version = warehouse.version(key_map)
    unmapped_df = (
        df.select(*key_map.key)
        .dropna()
        .distinct()
        .join(warehouse.read(key_map), list(key_map.key), "left_anti")
    )
    with cached(
        unmapped_df.selectExpr(
            f"bigint(NULL) AS {key_map.id}",
            *key_map.key,
            f"{load_number} AS {INSERTED_BY}",
        )
    ) as inserts_df:
        keyed_df, row_count = with_new_keys(
            inserts_df, key_map, stored_version.last_key
        )
        if row_count:
            warehouse.publish(
                stored_version.plus(
                    warehouse.write(key_map, keyed_df, surrogate=key_map.id)
                )
            )
    return warehouse.read(key_map)


def assign_surrogate_keys(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run two loads and return the surrogate key stored after each one, per company and rental."""
    warehouse = Warehouse(spark)
    extracts = resolve_extracts(spark, source, settings)
    first_load_df, second_load_df = (
        extend_key_map(
            warehouse,
            RENTAL_KEYS,
            extracts.before(load_settings.extracted_before).all(RENTALS),
            load_number,
        )
        for load_number, load_settings in enumerate(
            get_two_load_settings(settings), start=1
        )
    )
    first_keys_df = first_load_df.select(
        *RENTAL_KEYS.key, col("sk").alias("sk_carga_1")
    )
    return second_load_df.join(first_keys_df, list(RENTAL_KEYS.key), "left").select(
        *RENTAL_KEYS.key, INSERTED_BY, "sk", "sk_carga_1"
    )
