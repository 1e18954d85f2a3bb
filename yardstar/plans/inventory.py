"""Daily inventory snapshot fact: point-in-time vehicle counts for each yard at the end of each day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lead, least, lit
from pyspark.sql.types import LongType

from yardstar.functions.time import truncate_to_day
from yardstar.model.operational import GROUPS, SPACES, VEHICLES, YARDS
from yardstar.model.table import DATE, ID, TEXT, Table, required
from yardstar.operators.lookup import Lookup, join_lookups
from yardstar.operators.versions import latest
from yardstar.plans.dimensions import classify_fleet_origin
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.catalog import refresh_catalog
from yardstar.sources.extracts import Extracts, Source, resolve_extracts
from yardstar.sources.warehouse import Warehouse

_GRAIN_COLUMNS = ("patio_id", "grupo_veiculo", "origem")

FACT_INVENTORY = Table(
    layer="dw",
    name="fato_estoque_patio",
    key=("dia", *_GRAIN_COLUMNS),
    fields=(
        required("dia", DATE),
        required("patio_id", ID),
        required("grupo_veiculo", TEXT),
        required("origem", TEXT),
        required("veiculos", LongType()),
        required("disponiveis", LongType()),
    ),
)
_RESUME_DATE_KEY = "inventory resumes on"


def fact_yard_inventory(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load and return daily counts of parked and available vehicles by yard, group and fleet origin.

    Covers dates through the day before `as_of`. Each snapshot uses only the rows extracted by the end
    of its day, so later extracts never change it. Only days not yet loaded are computed and appended.
    """
    warehouse = Warehouse(spark, root)
    warehouse.create([FACT_INVENTORY])
    start = date.fromisoformat(
        warehouse.notes.get(_RESUME_DATE_KEY, str(settings.first_day))
    )
    stop = settings.as_of.date()
    if start < stop:
        appended = warehouse.write(
            FACT_INVENTORY,
            build_daily_inventory(
                resolve_extracts(spark, source, settings), start, stop
            ),
        )
        warehouse.publish(
            warehouse.version(FACT_INVENTORY).plus(appended),
            notes={_RESUME_DATE_KEY: str(stop)},
        )
        refresh_catalog(warehouse, [appended])
    return warehouse.read(FACT_INVENTORY)


def build_daily_inventory(extracts: Extracts, start: date, stop: date) -> DataFrame:
    """Build inventory fact rows from `start` (inclusive) to `stop` (exclusive).

    To avoid one row per vehicle per day, vehicle validity periods are intersected with those of their
    group, space and yard, converted to +1/-1 deltas and summed. Only the totals are exploded into days.
    """

    def get_periods(
        table: Table, key: Sequence[str], *required_columns: str
    ) -> DataFrame:
        return _build_validity_periods(
            extracts.all(table), key, lit(start), lit(stop)
        ).dropna(subset=list(required_columns))

    group_key = [*GROUPS.key, "empresa_id"]
    parked_periods = get_periods(
        VEHICLES, VEHICLES.key, *VEHICLES.required
    ).withColumnRenamed("vaga_atual_id", "vaga_id")
    parked_periods = parked_periods.where("vaga_id IS NOT NULL")
    parked_periods = _intersect_periods(
        parked_periods,
        get_periods(GROUPS, group_key, *GROUPS.required),
        group_key,
        "nome_grupo AS grupo_veiculo",
    )
    parked_periods = _intersect_periods(
        parked_periods,
        get_periods(SPACES, SPACES.key, "patio_id"),
        SPACES.key,
        "patio_id",
    )
    parked_periods = _intersect_periods(
        parked_periods,
        get_periods(YARDS, YARDS.key, *YARDS.required),
        YARDS.key,
        "empresa_id AS dona",
    )

    deltas = parked_periods.withColumn(
        "origem", classify_fleet_origin(col("empresa_id"), col("dona"))
    ).selectExpr(
        *_GRAIN_COLUMNS,
        "situacao = 'Disponível' AS available",
        "stack(2, since, 1, until, -1) AS (day, change)",
    )
    daily_deltas = deltas.groupBy(*_GRAIN_COLUMNS, "day").agg(
        F.sum("change").alias("veiculos"),
        expr("sum(IF(available, change, 0)) AS disponiveis"),
    )
    # Each window partition has at most one row per day.
    window = Window.partitionBy(*_GRAIN_COLUMNS).orderBy("day")
    running_totals = daily_deltas.withColumns(
        {name: F.sum(name).over(window) for name in ("veiculos", "disponiveis")}
    )
    occupied_periods = running_totals.withColumn(
        "until", lead("day").over(window)
    ).where("veiculos > 0")
    return occupied_periods.selectExpr(
        "explode(sequence(day, until - 1)) AS dia", *FACT_INVENTORY.columns[1:]
    )


def _build_validity_periods(
    df: DataFrame, key: Sequence[str], start: Column, stop: Column
) -> DataFrame:
    """Return the latest row per key and day, valid from `since` (inclusive) to `until` (exclusive)."""
    with_start_date = df.withColumn(
        "since", greatest(truncate_to_day("extraido_em"), start)
    ).where(col("since") < stop)
    next_start_date = lead("since").over(Window.partitionBy(*key).orderBy("since"))
    return latest(with_start_date, *key, "since").withColumn(
        "until", coalesce(next_start_date, stop)
    )


def _intersect_periods(
    parked_periods: DataFrame,
    lookup_periods: DataFrame,
    key: Sequence[str],
    value_expr: str,
) -> DataFrame:
    """Intersect `parked_periods` with `lookup_periods` on `key`, adding `value_expr` from the lookup.

    Each key has at most one period per day, which bounds the size of the collected list.
    """
    history = lookup_periods.groupBy(*key).agg(
        expr(
            f"collect_list(struct(since AS opens, until AS closes, {value_expr})) past"
        )
    )
    joined = join_lookups(
        parked_periods, Lookup(history, key), spread_by=[VEHICLES.id, "since"]
    ).selectExpr("*", "inline(past)")
    clipped = joined.withColumns(
        {"since": greatest("since", "opens"), "until": least("until", "closes")}
    )
    return clipped.where("since < until").drop("past", "opens", "closes")
