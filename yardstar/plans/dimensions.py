"""Transform source rows into dimension rows.

Each transform takes the current rows of a source table and adds the dimension's columns and a
reject reason, which is null for valid rows. No rows are dropped, so invalid ones can be quarantined.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, when

from yardstar.functions.rules import first_null_column
from yardstar.functions.text import extract_city, extract_state
from yardstar.functions.time import day_name, day_of_week, is_weekend, month_name
from yardstar.model.operational import DRIVERS, GROUPS, VEHICLES, YARDS
from yardstar.model.star import DIM_CUSTOMER
from yardstar.operators.lookup import Lookup, role_lookup, join_lookups
from yardstar.operators.versions import first_per_key
from yardstar.plans.context import REJECT_REASON, TransformContext, StarSchema


def build_calendar(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Build the date dimension for an inclusive date range. The grain is daily, so the time is always midnight."""
    offsets = spark.range(0, (last_day - first_day).days + 1, numPartitions=1)
    days = offsets.select(
        date_add(lit(first_day), col("id").cast("int")).alias("data_completa")
    )
    day = col("data_completa")
    date_parts = days.selectExpr(
        "data_completa",
        "smallint(year(data_completa)) AS ano",
        "smallint(quarter(data_completa)) AS trimestre",
        "smallint(month(data_completa)) AS mes",
        "smallint(dayofmonth(data_completa)) AS dia_do_mes",
        "smallint(weekofyear(data_completa)) AS semana_do_ano",
        "false AS feriado_br",
        "'00:00:00' AS hora_completa",
        "smallint(0) AS hora",
        "smallint(0) AS minuto",
    )
    return date_parts.withColumns(
        {
            "nome_mes": month_name(day),
            "dia_da_semana": day_of_week(day).cast("short"),
            "nome_dia_da_semana": day_name(day),
            "eh_fim_de_semana": is_weekend(day),
        }
    )


def customers(rows: DataFrame, context: TransformContext | None = None) -> DataFrame:
    """Build customer dimension rows. Only the id, name and type are required.

    Text is passed through unchanged, even if it violates the source's constraints.
    """
    return rows.withColumns(
        {
            "cliente_id_oltp": col("cliente_id"),
            "cidade_cliente": col("endereco_cidade"),
            "estado_cliente": col("endereco_estado"),
            REJECT_REASON: first_null_column(
                "cliente_id", "nome_completo", "tipo_pessoa"
            ),
        }
    )


def customer_role_lookup(role: str, star: StarSchema, **on: str) -> Lookup:
    """Build a customer lookup for `role`, deduplicated on the join key.

    An id that appears as both an individual and a business has two rows. The lowest `tipo_pessoa` is kept.
    """
    return role_lookup(
        role,
        first_per_key(star.table(DIM_CUSTOMER), list(on.values()), ["tipo_pessoa"]),
        **on,
    )


def drivers(rows: DataFrame, context: TransformContext) -> DataFrame:
    """Build driver dimension rows. Each driver must reference a responsible customer in the same company."""
    customer_lookup = customer_role_lookup(
        "cliente_responsavel",
        context.star,
        cliente_id="cliente_id_oltp",
        empresa_id="empresa_id",
    )
    joined = join_lookups(
        rows,
        customer_lookup,
        spread_by=DRIVERS.key,
        probe=context.probe(DRIVERS),
        keys_only=context.rows_stay_put,
    )
    return joined.withColumns(
        {
            "motorista_id_oltp": col("motorista_id"),
            "nome_completo_motorista": col("nome_completo"),
            REJECT_REASON: first_null_column(
                *DRIVERS.required, cliente_id="cliente_responsavel.cliente_id_oltp"
            ),
        }
    )


def yards(rows: DataFrame, context: TransformContext | None = None) -> DataFrame:
    """Build yard dimension rows. Name and address are required.

    City and state are null if they cannot be parsed from the address.
    """
    address = col("endereco")
    return rows.withColumns(
        {
            "patio_id_oltp": col("patio_id"),
            "nome_patio": col("nome"),
            "endereco_patio": address,
            "cidade_patio": extract_city(address),
            "estado_patio": extract_state(address),
            REJECT_REASON: first_null_column(*YARDS.required),
        }
    )


def classify_fleet_origin(company: Column, owner: Column | str) -> Column:
    """Return 'Propria' for the owner's vehicles and 'Externa' for a partner's."""
    return when(company == owner, "Propria").otherwise("Externa")


def vehicles(rows: DataFrame, context: TransformContext) -> DataFrame:
    """Build vehicle dimension rows, enriched with the name, description and rate of their group in the same company."""
    group_lookup = role_lookup(
        "grupo",
        context.extracts.latest(GROUPS),
        grupo_id="grupo_id",
        empresa_id="empresa_id",
    )
    return join_lookups(rows, group_lookup, spread_by=VEHICLES.key).withColumns(
        {
            "veiculo_id_oltp": col("veiculo_id"),
            "situacao_atual_oltp": col("situacao"),
            "nome_grupo_veiculo": col("grupo.nome_grupo"),
            "descricao_grupo_veiculo": col("grupo.descricao_grupo"),
            "tarifa_diaria_base_grupo": col("grupo.tarifa_diaria_base"),
            "origem_frota": classify_fleet_origin(
                col("empresa_id"), context.settings.home_company
            ),
            REJECT_REASON: first_null_column(
                *VEHICLES.required,
                grupo_id="grupo.grupo_id",
                nome_grupo="grupo.nome_grupo",
                tarifa_diaria_base="grupo.tarifa_diaria_base",
            ),
        }
    )
