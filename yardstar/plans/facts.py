"""Transform rentals and reservations into fact rows.

Each transform adds one struct per dimension role, the fact's measures and a reject reason, which
is null for valid rows. Dimensions are joined on id alone, because a rental may reference another
company's customer, driver, vehicle or yard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from yardstar.functions.rules import first_null_column
from yardstar.functions.time import (
    truncate_to_day,
    duration_days,
    timestamp_ntz_literal,
)
from yardstar.model.operational import GROUPS, RENTALS, RESERVATIONS
from yardstar.model.star import DIM_DRIVER, DIM_TIME, DIM_VEHICLE, DIM_YARD
from yardstar.operators.frames import with_accurate_size_stats
from yardstar.operators.lookup import Lookup, role_lookup, join_lookups
from yardstar.operators.versions import first_per_key
from yardstar.plans.context import REJECT_REASON, TransformContext, StarSchema
from yardstar.plans.dimensions import customer_role_lookup


def _join_date_roles(
    rows: DataFrame, key: Sequence[str], star: StarSchema, **timestamps: str
) -> DataFrame:
    """Join the date dimension once per role. `timestamps` maps each role to its timestamp column."""
    date_dim = star.table(DIM_TIME)
    with_date_keys = rows.withColumns(
        {
            f"_{role}": truncate_to_day(timestamp)
            for role, timestamp in timestamps.items()
        }
    )
    return join_lookups(
        with_date_keys,
        *(
            role_lookup(role, date_dim, **{f"_{role}": "data_completa"})
            for role in timestamps
        ),
        spread_by=key,
    )


def rentals(rows: DataFrame, context: TransformContext) -> DataFrame:
    """Build rental fact rows with their six required dimension roles.

    The vehicle is joined first because reports filter on it.
    """
    star = context.star
    as_of = timestamp_ntz_literal(context.settings.as_of)
    joined = join_lookups(
        rows,
        role_lookup("veiculo", star.table(DIM_VEHICLE), veiculo_id="veiculo_id_oltp"),
        customer_role_lookup("cliente", star, cliente_id="cliente_id_oltp"),
        role_lookup(
            "motorista", star.table(DIM_DRIVER), motorista_id="motorista_id_oltp"
        ),
        role_lookup(
            "patio_retirada", star.table(DIM_YARD), patio_retirada_id="patio_id_oltp"
        ),
        spread_by=RENTALS.key,
        probe=context.probe(RENTALS),
        keys_only=context.rows_stay_put,
    )
    with_dates = _join_date_roles(
        joined,
        RENTALS.key,
        star,
        tempo_retirada="retirada_real",
        tempo_devolucao_prevista="devolucao_prevista",
    )
    return with_dates.withColumns(
        {
            "locacao_id_oltp": col("locacao_id"),
            "reserva_id_oltp": col("reserva_id"),
            "duracao_em_dias_prevista": duration_days(
                "retirada_real", "devolucao_prevista"
            ),
            "duracao_em_dias_real": duration_days("retirada_real", "devolucao_real"),
            "dias_restantes_para_devolucao": when(
                isnull("devolucao_real"), duration_days(as_of, "devolucao_prevista")
            ),
            REJECT_REASON: first_null_column(
                "locacao_id",
                retirada_real="tempo_retirada.data_completa",
                devolucao_prevista="tempo_devolucao_prevista.data_completa",
                cliente_id="cliente.cliente_id_oltp",
                motorista_id="motorista.motorista_id_oltp",
                veiculo_id="veiculo.veiculo_id_oltp",
                patio_retirada_id="patio_retirada.patio_id_oltp",
                valor_previsto="valor_previsto",
            ),
        }
    )


def rental_returns(rows: DataFrame, star: StarSchema) -> DataFrame:
    """Join the return date and yard. Both roles are optional, so callers that do not need them can skip this step."""
    yard_lookup = role_lookup(
        "patio_devolucao", star.table(DIM_YARD), patio_devolucao_id="patio_id_oltp"
    )
    joined = join_lookups(rows, yard_lookup, spread_by=RENTALS.key)
    return _join_date_roles(
        joined, RENTALS.key, star, tempo_devolucao_real="devolucao_real"
    )


def _representative_vehicle_lookup(context: TransformContext) -> Lookup:
    """Build a lookup from each group to its representative: the lowest-id vehicle with that group name.

    Reservations reference a group, which exists in the star schema only as a vehicle attribute.
    Deduplicating before the join prevents each reservation from fanning out across the fleet.
    """
    representatives = first_per_key(
        context.star.table(DIM_VEHICLE), ["nome_grupo_veiculo"], ["veiculo_id_oltp"]
    )
    vehicle_by_group = role_lookup(
        "veiculo_grupo",
        with_accurate_size_stats(representatives),
        nome_grupo="nome_grupo_veiculo",
    ).table
    groups = context.extracts.latest(GROUPS).join(vehicle_by_group, "nome_grupo")
    return Lookup(
        groups.select("grupo_id", "empresa_id", "veiculo_grupo"),
        ["grupo_id", "empresa_id"],
    )


def reservations(rows: DataFrame, context: TransformContext) -> DataFrame:
    """Build reservation fact rows, regardless of reservation status."""
    star = context.star
    as_of = timestamp_ntz_literal(context.settings.as_of)
    joined = join_lookups(
        rows,
        customer_role_lookup("cliente", star, cliente_id="cliente_id_oltp"),
        _representative_vehicle_lookup(context),
        role_lookup(
            "patio_retirada", star.table(DIM_YARD), patio_retirada_id="patio_id_oltp"
        ),
        spread_by=RESERVATIONS.key,
        probe=context.probe(RESERVATIONS),
        keys_only=context.rows_stay_put,
    )
    with_dates = _join_date_roles(
        joined,
        RESERVATIONS.key,
        star,
        tempo_criacao_reserva="criado_em",
        tempo_retirada_prevista="retirada_prevista",
        tempo_devolucao_prevista="devolucao_prevista",
    )
    return with_dates.withColumns(
        {
            "reserva_id_oltp": col("reserva_id"),
            "situacao_reserva_oltp": col("situacao_reserva"),
            "quantidade_reservas": lit(1),
            "duracao_em_dias_prevista": duration_days(
                "retirada_prevista", "devolucao_prevista"
            ),
            "dias_ate_retirada_prevista": duration_days(as_of, "retirada_prevista"),
            REJECT_REASON: first_null_column(
                "reserva_id",
                criado_em="tempo_criacao_reserva.data_completa",
                retirada_prevista="tempo_retirada_prevista.data_completa",
                devolucao_prevista="tempo_devolucao_prevista.data_completa",
                cliente_id="cliente.cliente_id_oltp",
                grupo_id="veiculo_grupo.veiculo_id_oltp",
                patio_retirada_id="patio_retirada.patio_id_oltp",
                situacao_reserva="situacao_reserva",
            ),
        }
    )


def movements(rows: DataFrame, context: TransformContext) -> DataFrame:
    """Build one movement per returned rental, including returns to the same yard.

    Open rentals are filtered out rather than rejected. A movement requires no customer or driver,
    so it can exist for a rental that was rejected from the rental fact.
    """
    returned_rentals = rows.where(isnotnull("devolucao_real"))
    return derive_movements(
        returned_rentals, context.star, context.probe(RENTALS), context.rows_stay_put
    )


def derive_movements(
    rows: DataFrame,
    star: StarSchema,
    probe: DataFrame | None = None,
    keys_only: bool = False,
) -> DataFrame:
    """Build and validate movements from any rental rows. Open rentals get the reject reason `devolucao_real`."""
    yards = star.table(DIM_YARD)
    joined = join_lookups(
        rows,
        role_lookup("veiculo", star.table(DIM_VEHICLE), veiculo_id="veiculo_id_oltp"),
        role_lookup("patio_origem", yards, patio_retirada_id="patio_id_oltp"),
        role_lookup("patio_destino", yards, patio_devolucao_id="patio_id_oltp"),
        spread_by=RENTALS.key,
        probe=probe,
        keys_only=keys_only,
    )
    return _join_date_roles(
        joined, RENTALS.key, star, tempo_devolucao="devolucao_real"
    ).withColumns(
        {
            "locacao_id_oltp": col("locacao_id"),
            "quantidade_movimentos": lit(1),
            REJECT_REASON: first_null_column(
                "locacao_id",
                devolucao_real="tempo_devolucao.data_completa",
                veiculo_id="veiculo.veiculo_id_oltp",
                patio_retirada_id="patio_origem.patio_id_oltp",
                patio_devolucao_id="patio_destino.patio_id_oltp",
            ),
        }
    )
