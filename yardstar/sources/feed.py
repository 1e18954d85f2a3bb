"""Parse partner feed JSON records, validate them against their target table and cast their fields."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    size,
    when,
    xxhash64,
)

from yardstar.functions.rules import first_true_condition
from yardstar.functions.time import timestamp_ntz_literal
from yardstar.model.operational import FEED, FEED_TARGETS, with_extract_metadata, staged
from yardstar.model.table import (
    ID,
    TIMESTAMP,
    MONEY,
    NOW,
    TEXT,
    Field,
    Table,
    optional,
    required,
)

ACCEPTED = "ok"
FEED_QUARANTINE = with_extract_metadata(FEED).extended(
    "quarantine", required("resultado", TEXT), optional("campo", TEXT)
)

# Required string format for each type. Spark's casts alone are too permissive.
TYPE_PATTERNS = {
    ID: "[0-9]{1,18}",
    TIMESTAMP: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    MONEY: "-?[0-9]+([.][0-9]+)?",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def validate_records(
    feed_df: DataFrame, targets: Sequence[Table] = FEED_TARGETS
) -> DataFrame:
    """Add each record's typed fields, validation status (`resultado`) and invalid field name (`campo`).

    The status is the first failed check: 'tabela' (table not in `targets`), 'json' (not exactly one
    complete object), 'tipo' (type mismatch) or 'largura' (string too long). Otherwise it is 'ok'.
    Omitted, null and unknown fields pass validation, and duplicate fields use the last value.
    Monetary values are rounded to cents.
    """
    fields = list(
        {field.name: field for table in targets for field in table.fields}.values()
    )
    typed_sql = f"struct({', '.join(map(_cast_field_sql, fields))})"
    errors_sql = f"{_first_invalid_field_sql(targets, _type_mismatch_sql)} AS mistyped, {_first_invalid_field_sql(targets, _exceeds_width_sql)} AS too_long"
    # Bind the raw and typed values to lambda variables so each is evaluated once. This also keeps them
    # out of whole-stage codegen, where the generated method would be too large for the JIT compiler.
    validation_sql = f"transform(array({typed_sql}), typed -> struct(typed AS typed, text IS NULL AS broken, {errors_sql}))[0]"
    parsed_df = _parse_records(feed_df, fields)
    validated_df = parsed_df.selectExpr(
        *feed_df.columns,
        f"inline_outer(transform(array(record), text -> {validation_sql}))",
    )
    status = first_true_condition(
        {
            "tabela": ~col("tabela")
            .isin([table.name for table in targets])
            .eqNullSafe(True),
            "json": col("broken"),
            "tipo": isnotnull("mistyped"),
            "largura": isnotnull("too_long"),
            ACCEPTED: lit(True),
        }
    )
    invalid_field = coalesce("mistyped", "too_long")
    return validated_df.select(
        *feed_df.columns,
        "typed.*",
        status.alias("resultado"),
        invalid_field.alias("campo"),
    )


def _parse_records(feed_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a `record` struct of string fields, which is null unless the input is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the record is
    wrapped in a two-element array and is valid only if the parser reaches the second element: a
    sentinel derived from the record's own hash, which the record cannot contain.
    """
    sentinel = xxhash64("registro").cast("string")
    items = col("items")
    envelope = concat(
        lit('{"items":['), "registro", lit(',{"_seal":"'), sentinel, lit('"}]}')
    )
    fields_ddl = "".join(f"{field.name}: string, " for field in fields)
    parsed = from_json(
        envelope,
        f"items array<struct<{fields_ddl}_seal: string>>, broken string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid_json = (
        isnull("broken") & (size(items) == 2) & (get(items, 1)["_seal"] == sentinel)
    )
    # The generator blocks predicate pushdown, so each record is parsed once rather than once per reference.
    return feed_df.select("*", inline_outer(array(parsed))).withColumn(
        "record", when(is_valid_json, items[0])
    )


def _cast_field_sql(field: Field) -> str:
    """Build SQL that casts a raw field to its column type, or null if it is malformed or out of range."""
    raw_value = f"text.{field.name}"
    if field.type == TEXT:
        return f"{raw_value} AS {field.name}"
    matches_pattern = rf"{raw_value} RLIKE r'\A{TYPE_PATTERNS[field.type]}\z'"
    return f"IF({matches_pattern}, try_cast({raw_value} AS {field.type.simpleString()}), NULL) AS {field.name}"


def _type_mismatch_sql(field: Field) -> str:
    return f"text.{field.name} IS NOT NULL AND typed.{field.name} IS NULL"


def _exceeds_width_sql(field: Field) -> str:
    return (
        f"length(rtrim(text.{field.name})) > {field.width}" if field.width else "false"
    )


def _first_invalid_field_sql(
    targets: Sequence[Table], error_condition: Callable[[Field], str]
) -> str:
    """Build SQL that names the first field matching `error_condition`, in the target table's column order."""
    table_cases = []
    for table in targets:
        field_cases = " ".join(
            f"WHEN {error_condition(field)} THEN '{field.name}'"
            for field in table.fields
        )
        table_cases.append(f"WHEN '{table.name}' THEN CASE {field_cases} END")
    return f"CASE tabela {' '.join(table_cases)} END"


def accepted_filter_sql(table: Table) -> str:
    return f"tabela = '{table.name}' AND resultado = '{ACCEPTED}'"


def _get_accepted_records(feed_df: DataFrame, table: Table) -> DataFrame:
    """Return a table's accepted records, filtering first to avoid parsing records for other tables."""
    return validate_records(feed_df.where(col("tabela") == table.name), [table]).where(
        accepted_filter_sql(table)
    )


def accepted(feed_df: DataFrame, table: Table) -> DataFrame:
    """Return a table's accepted records in its staging schema. Omitted fields are null."""
    return _get_accepted_records(feed_df, table).select(*staged(table).columns)


def get_accepted_with_defaults(
    feed_df: DataFrame, table: Table, as_of: datetime
) -> DataFrame:
    """Return a table's accepted records with the operational database's column defaults applied.

    An omitted field takes its column's default, while an explicit null stays null. `padroes` counts
    the defaults applied.
    """
    columns, default_count = [], lit(0)
    for field in table.fields:
        value = col(field.name)
        if field.default is not None:
            is_omitted = ~array_contains("_present", field.name)
            value = when(
                is_omitted,
                timestamp_ntz_literal(as_of) if field.default is NOW else field.default,
            ).otherwise(value)
            default_count += is_omitted.cast("int")
        columns.append(value.alias(field.name))
    accepted_df = _get_accepted_records(feed_df, table)
    with_json_keys_df = accepted_df.withColumn("_present", json_object_keys("registro"))
    return with_json_keys_df.select(
        "remessa_id", *columns, default_count.alias("padroes")
    )
