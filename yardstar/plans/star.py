"""Read the star schema from a stored warehouse, or derive it directly from the extracts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from yardstar.model import operational, star
from yardstar.model.star import content, get_role_name
from yardstar.model.table import Table
from yardstar.operators.frames import cached, is_large
from yardstar.operators.lookup import role_lookup, join_lookups
from yardstar.operators.versions import latest
from yardstar.plans import dimensions, facts
from yardstar.plans.context import REJECT_REASON, TransformContext, StarSchema
from yardstar.settings import DEFAULTS, Settings
from yardstar.sources.extracts import Extracts, Source, resolve_extracts
from yardstar.sources.warehouse import Warehouse

# Free-text columns that no star schema table uses. Values can be thousands of characters long.
UNUSED_TEXT_COLUMNS = ("protecoes_extras",)


class TableMapping(NamedTuple):
    """Source-to-target mapping for a star schema table.

    Attributes:
        key: the source columns that form the table's natural key.
        derive: adds the table's columns, its required dimension roles and the reject reason.
        add_optional_roles: adds the dimension roles that do not affect whether a row is rejected.
    """

    source: Table
    key: tuple[str, ...]
    derive: Callable[[DataFrame, TransformContext], DataFrame]
    add_optional_roles: Callable[[DataFrame, StarSchema], DataFrame] = lambda df, _: df

    def current_rows(self, extracts: Extracts) -> DataFrame:
        return latest(extracts.all(self.source), *self.key)


TABLE_MAPPINGS = {
    star.DIM_CUSTOMER: TableMapping(
        operational.CUSTOMERS, ("cliente_id", "tipo_pessoa"), dimensions.customers
    ),
    star.DIM_DRIVER: TableMapping(
        operational.DRIVERS, ("motorista_id",), dimensions.drivers
    ),
    star.DIM_YARD: TableMapping(operational.YARDS, ("patio_id",), dimensions.yards),
    star.DIM_VEHICLE: TableMapping(
        operational.VEHICLES, ("veiculo_id",), dimensions.vehicles
    ),
    star.FACT_RENTAL: TableMapping(
        operational.RENTALS, ("locacao_id",), facts.rentals, facts.rental_returns
    ),
    star.FACT_RESERVATION: TableMapping(
        operational.RESERVATIONS, ("reserva_id",), facts.reservations
    ),
    star.FACT_MOVEMENT: TableMapping(
        operational.RENTALS, ("locacao_id",), facts.movements
    ),
}


@contextmanager
def cached_current_rows(
    extracts: Extracts, tables: Iterable[Table]
) -> Iterator[dict[Table, DataFrame]]:
    """Yield the cached latest rows of each large source of `tables`, deduplicated once and left partitioned by key."""
    mappings_by_source = {
        TABLE_MAPPINGS[table].source: TABLE_MAPPINGS[table] for table in tables
    }
    with ExitStack() as cache_stack:
        yield {
            source: cache_stack.enter_context(
                cached(mapping.current_rows(extracts).drop(*UNUSED_TEXT_COLUMNS))
            )
            for source, mapping in mappings_by_source.items()
            if is_large(extracts.all(source))
        }


def stored_column_exprs(table: Table) -> list[str]:
    """Return expressions that select the content columns from derived rows, mapping each role to its surrogate key."""
    fk_exprs = {
        fk.name: f"{get_role_name(fk)}.{fk.refers_to.id} AS {fk.name}"
        for fk in table.foreign_keys
    }
    return [fk_exprs.get(name, name) for name in content(table)]


class StoredStar:
    """The star schema stored in a warehouse. Dimension roles are resolved by joining on surrogate keys.

    With `settings`, the calendar is filtered to the configured date range, even if the stored one is longer.
    Use `keys_only` when reading many columns, so that they are shuffled only once, by the natural key.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        settings: Settings | None = None,
        keys_only: bool = False,
    ) -> None:
        self._warehouse = warehouse
        self._settings = settings
        self._keys_only = keys_only

    @classmethod
    def as_last_loaded(cls, warehouse: Warehouse) -> StoredStar:
        """Return the latest snapshot of the star schema, with the calendar range used by its last load."""
        snapshot = warehouse.reopened()
        last_load = snapshot.notes.get("load")
        return cls(snapshot, last_load and Settings.from_record(last_load["settings"]))

    def table(self, table: Table, *roles: str) -> DataFrame:
        if table is star.DIM_TIME and self._settings:
            in_date_range = col("data_completa").between(
                self._settings.first_day, self._settings.last_day
            )
            return self._warehouse.read(table).where(in_date_range)
        fks_by_role = {get_role_name(fk): fk for fk in table.foreign_keys}
        lookups = []
        for role in roles:
            fk = fks_by_role[role]
            lookups.append(
                role_lookup(
                    role,
                    self._warehouse.read(fk.refers_to),
                    **{fk.name: fk.refers_to.id},
                )
            )
        return join_lookups(
            self._warehouse.read(table),
            *lookups,
            spread_by=table.key,
            keys_only=self._keys_only,
        )


class DerivedStar:
    """Computes the rows that an initial load would store, without assigning surrogate keys or writing anything.

    The join that resolves a dimension also adds its attributes, so reports do not need a second join.
    `cached_sources` holds the latest rows of some source tables, as yielded by `cached_current_rows`.
    """

    def __init__(
        self,
        spark: SparkSession,
        extracts: Extracts,
        settings: Settings,
        cached_sources: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        self._spark = spark
        self._current = cached_sources or {}
        self._context = TransformContext(extracts, self, settings)
        self._derived: dict[Table, DataFrame] = {}

    def derived(self, table: Table) -> DataFrame:
        """Return the table's source rows with derived columns and dimension roles, including rejected rows."""
        if table not in self._derived:
            self._derived[table] = self._derive(table)
        return self._derived[table]

    def _derive(self, table: Table) -> DataFrame:
        extracts = self._context.extracts
        settings = self._context.settings
        if table is star.DIM_TIME:
            return dimensions.build_calendar(
                self._spark, settings.first_day, settings.last_day
            )
        mapping = TABLE_MAPPINGS[table]
        if mapping.source in self._current:
            context = self._context._replace(rows_are_cached=True, rows_stay_put=True)
            return mapping.derive(self._current[mapping.source], context)
        return mapping.derive(mapping.current_rows(extracts), self._context)

    def accepted(self, table: Table) -> DataFrame:
        """Return the table's accepted rows, with both source and derived columns."""
        return self.derived(table).where(isnull(REJECT_REASON))

    def table(self, table: Table, *roles: str) -> DataFrame:
        if table is star.DIM_TIME:
            return self.derived(table)
        accepted_df = self.accepted(table)
        fk_cols = [fk.name for fk in table.foreign_keys]
        if any(
            get_role_name(fk) in roles for fk in table.foreign_keys if not fk.required
        ):
            accepted_df = TABLE_MAPPINGS[table].add_optional_roles(accepted_df, self)
        return accepted_df.selectExpr(
            *(name for name in content(table) if name not in fk_cols), *roles
        )


def resolve_star(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> StarSchema:
    """Return the stored star schema if `source` is a warehouse; otherwise derive what an initial load would store."""
    if isinstance(source, Warehouse):
        return StoredStar(source)
    return DerivedStar(spark, resolve_extracts(spark, source, settings), settings)
