"""Run one numbered warehouse load: upsert the dimensions, then append to the fact tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct

from yardstar.functions.time import day_key
from yardstar.model.operational import with_extract_metadata
from yardstar.model.star import DIM_TIME, FACTS, STAR_TABLES
from yardstar.model.table import TEXT, Table, required
from yardstar.operators.frames import (
    cached,
    tune_shuffle_partitions,
    is_large,
    is_small,
    with_accurate_size_stats,
)
from yardstar.operators.id_sets import build_id_set, split_by_id_filter, subtract_ids
from yardstar.operators.lookup import Lookup, join_lookups
from yardstar.operators.merge import (
    prepare_inserts,
    apply_upserts,
    compute_upserts,
    with_new_keys,
)
from yardstar.operators.versions import latest
from yardstar.plans.context import REJECT_REASON, TransformContext
from yardstar.plans.dimensions import build_calendar
from yardstar.plans.star import (
    TABLE_MAPPINGS,
    UNUSED_TEXT_COLUMNS,
    StoredStar,
    cached_current_rows,
    stored_column_exprs,
)
from yardstar.quality.audit import audit
from yardstar.session import map_concurrently, run_concurrently
from yardstar.settings import Settings
from yardstar.sources.extracts import Extracts
from yardstar.sources.warehouse import TableVersion, Warehouse


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table for the source rows rejected by the table's last load, with the reject reason."""
    return replace(
        with_extract_metadata(TABLE_MAPPINGS[table].source).extended(
            "quarantine", required(REJECT_REASON, TEXT)
        ),
        name=table.name,
    )


def resolve_load_order(tables: Iterable[Table]) -> list[Table]:
    """Return the tables and all dimensions they reference, directly or transitively, in load order."""
    required_tables = set(tables)
    for table in reversed(STAR_TABLES):
        if table in required_tables:
            required_tables.update(fk.refers_to for fk in table.foreign_keys)
    return [table for table in STAR_TABLES if table in required_tables]


def begin_load(warehouse: Warehouse, settings: Settings, **details: object) -> int:
    """Persist the start of the next load and return its load number."""
    load_number = warehouse.notes.get("load", {}).get("number", 0) + 1
    warehouse.publish(
        notes={
            "load": {"number": load_number, "settings": settings.to_record(), **details}
        }
    )
    return load_number


@dataclass(frozen=True)
class StarLoader:
    """Incrementally loads star schema tables from the extracts.

    Each table is published together with its quarantine table and a completion marker for this
    load, so a failed load can be rerun with the same number and resumes where it stopped.

    Attributes:
        audited: validate the keys, required columns and foreign keys of all rows before publishing.
        merge_facts: update stored facts with later returns and charges. Otherwise facts are append-only.
    """

    warehouse: Warehouse
    extracts: Extracts
    settings: Settings
    number: int
    audited: bool = True
    merge_facts: bool = False

    def run(self, tables: Iterable[Table]) -> None:
        """Load the tables in dependency order, running independent ones concurrently."""
        pending = [table for table in tables if not self.has_done(table.full_name)]
        self.warehouse.create(pending)
        while pending:
            ready = [
                table
                for table in pending
                if not any(fk.refers_to in pending for fk in table.foreign_keys)
            ]
            batch = [table for table in ready if table not in FACTS] or ready
            self._load_together(batch)
            pending = [table for table in pending if table not in batch]

    def has_done(self, step: str) -> bool:
        return self.warehouse.notes.get(f"done {step}") == self.number

    def complete(self, step: str, *versions: TableVersion) -> None:
        self.warehouse.publish(*versions, notes={f"done {step}": self.number})

    @property
    def _visible(self) -> Extracts:
        return self.extracts.before(self.settings.extracted_before)

    def _load_together(self, tables: Sequence[Table]) -> None:
        spark = self.warehouse.spark
        source_dfs = [
            self.extracts.all(TABLE_MAPPINGS[table].source)
            for table in tables
            if table in TABLE_MAPPINGS
        ]
        cache_candidates = [
            table
            for table in tables
            if table.foreign_keys and not self._skips_stored_ids(table)
        ]
        with tune_shuffle_partitions(spark, source_dfs), cached_current_rows(
            self._visible, cache_candidates
        ) as cached_sources:
            map_concurrently(spark, partial(self._load, cached_sources), tables)

    def _load(self, cached_sources: Mapping[Table, DataFrame], table: Table) -> None:
        if table is DIM_TIME:
            self.complete(table.full_name, self._with_missing_days())
            return
        # Shuffle the full rows of a large source only once, by key. Later shuffles carry only key columns.
        shuffle_keys_only = is_large(self.extracts.all(TABLE_MAPPINGS[table].source))
        with ExitStack() as cache_stack:
            validated_df = cache_stack.enter_context(
                cached(
                    self._judged(table, cached_sources, shuffle_keys_only, cache_stack)
                )
            )
            stored_version = self.warehouse.version(table)
            accepted_df = validated_df.where(isnull(REJECT_REASON))
            if self._appends(table):
                changes_df = prepare_inserts(accepted_df, table, self.number)
            else:
                changes_df = compute_upserts(
                    self.warehouse.scan(stored_version), accepted_df, table, self.number
                )
                changes_df = cache_stack.enter_context(cached(changes_df))
            if shuffle_keys_only and self._appends(table):
                keys_df, row_count = with_new_keys(
                    changes_df.select(table.id, *table.key),
                    table,
                    stored_version.last_key,
                )
                keyed_df = (
                    changes_df.drop(table.id)
                    .join(keys_df.hint("merge"), list(table.key))
                    .select(*changes_df.columns)
                )
            else:
                keyed_df, row_count = with_new_keys(
                    changes_df, table, stored_version.last_key
                )
            versions = run_concurrently(
                self.warehouse.spark,
                lambda: self._write(table, keyed_df) if row_count else stored_version,
                lambda: self._write_rejects(table, validated_df),
            )
        self.complete(table.full_name, *versions)

    def _appends(self, table: Table) -> bool:
        return (table in FACTS and not self.merge_facts) or not self.warehouse.version(
            table
        ).rows

    def _skips_stored_ids(self, table: Table) -> bool:
        return self._appends(table) and self.warehouse.version(table).rows > 0

    def _with_missing_days(self) -> TableVersion:
        calendar_df = build_calendar(
            self.warehouse.spark, self.settings.first_day, self.settings.last_day
        )
        missing_days_df = calendar_df.join(
            self.warehouse.read(DIM_TIME), "data_completa", "left_anti"
        )
        stored_version = self.warehouse.version(DIM_TIME)
        if stored_version.rows and missing_days_df.isEmpty():
            return stored_version
        keyed_df = prepare_inserts(missing_days_df, DIM_TIME, self.number).withColumn(
            DIM_TIME.id, day_key(col("data_completa"))
        )
        return stored_version.plus(
            self._audited(DIM_TIME, self.warehouse.write(DIM_TIME, keyed_df))
        )

    def _judged(
        self,
        table: Table,
        cached_sources: Mapping[Table, DataFrame],
        shuffle_keys_only: bool,
        cache_stack: ExitStack,
    ) -> DataFrame:
        """Transform and validate pending source rows, returning the content columns, source key and reject reason."""
        mapping = TABLE_MAPPINGS[table]
        extracts = self._visible
        context = TransformContext(
            extracts, StoredStar(self.warehouse, self.settings), self.settings
        )
        cached_context = context._replace(
            rows_are_cached=True, rows_stay_put=shuffle_keys_only
        )
        if self._skips_stored_ids(table):
            source_df = self._unseen_rows(table).drop(*UNUSED_TEXT_COLUMNS)
            if not is_small(source_df):
                source_df = cache_stack.enter_context(cached(source_df))
                context = cached_context
        elif mapping.source in cached_sources:
            source_df = cached_sources[mapping.source]
            context = cached_context
        else:
            source_df = mapping.current_rows(extracts).drop(*UNUSED_TEXT_COLUMNS)
        derived_df = mapping.add_optional_roles(
            mapping.derive(source_df, context), context.star
        )
        return derived_df.selectExpr(
            *dict.fromkeys([*stored_column_exprs(table), *mapping.key, REJECT_REASON])
        )

    def _unseen_rows(self, table: Table) -> DataFrame:
        """Return the latest rows for ids not yet in the fact table. Compare ids first to avoid shuffling stored history."""
        mapping = TABLE_MAPPINGS[table]
        [key_col], source_df = mapping.key, self._visible.all(mapping.source)
        stored_ids_df = (
            self.warehouse.scan(self.warehouse.version(table))
            .select(*table.key)
            .toDF(key_col)
        )
        if is_large(source_df):
            new_ids = with_accurate_size_stats(
                subtract_ids(
                    build_id_set(source_df, key_col),
                    build_id_set(stored_ids_df, key_col),
                )
            )
            source_df, stored_ids_df = (
                split_by_id_filter(df, key_col, new_ids)[0]
                for df in (source_df, stored_ids_df)
            )
        return latest(source_df, key_col).join(stored_ids_df, key_col, "left_anti")

    def _write(self, table: Table, changes_df: DataFrame) -> TableVersion:
        stored_version = self.warehouse.version(table)
        if self._appends(table):
            return stored_version.plus(
                self._audited(
                    table, self.warehouse.write(table, changes_df, surrogate=table.id)
                )
            )
        merged_df = apply_upserts(
            self.warehouse.scan(stored_version), changes_df, table
        )
        return self._audited(
            table, self.warehouse.write(table, merged_df, surrogate=table.id)
        )

    def _audited(self, table: Table, version: TableVersion) -> TableVersion:
        if self.audited:
            audit(self.warehouse, table, self.warehouse.scan(version))
        return version

    def _write_rejects(self, table: Table, validated_df: DataFrame) -> TableVersion:
        """Quarantine the full source rows of the rejected keys. The join key is a struct, so null keys match too."""
        mapping = TABLE_MAPPINGS[table]
        quarantine_table = get_quarantine_table(table)
        join_key = struct(*mapping.key).alias("_key")
        reason_lookup = Lookup(
            with_accurate_size_stats(
                validated_df.where(isnotnull(REJECT_REASON)).select(
                    join_key, REJECT_REASON
                )
            ),
            ["_key"],
        )
        rejected_ids = build_id_set(reason_lookup.table, f"_key.{mapping.source.id}")
        candidates_df, _ = split_by_id_filter(
            self._visible.all(mapping.source), mapping.source.id, rejected_ids
        )
        source_df = candidates_df.select("*", join_key)
        rejected_df = join_lookups(
            source_df, reason_lookup, spread_by=quarantine_table.columns[:-1]
        ).where(isnotnull(REJECT_REASON))
        return self.warehouse.write(
            quarantine_table,
            latest(rejected_df, *mapping.key).select(*quarantine_table.columns),
        )
