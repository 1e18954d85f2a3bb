"""Denormalized views of stored tables, with each foreign key resolved to its date or source id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from yardstar.model import star
from yardstar.model.star import content
from yardstar.model.table import Table
from yardstar.plans.context import StarSchema
from yardstar.plans.star import StoredStar
from yardstar.sources.warehouse import Warehouse

_COLUMNS = {
    star.DIM_DRIVER.name: (
        "motorista_id_oltp",
        "cliente_responsavel.cliente_id_oltp",
        "cliente_responsavel.tipo_pessoa",
        "nome_completo_motorista",
        "cnh",
        "cnh_categoria",
        "cnh_validade",
    ),
    star.FACT_RENTAL.name: (
        "locacao_id_oltp",
        "reserva_id_oltp",
        "tempo_retirada.data_completa AS data_retirada",
        "tempo_devolucao_prevista.data_completa AS data_devolucao_prevista",
        "tempo_devolucao_real.data_completa AS data_devolucao_real",
        "cliente.cliente_id_oltp AS cliente_id",
        "motorista.motorista_id_oltp AS motorista_id",
        "veiculo.veiculo_id_oltp AS veiculo_id",
        "patio_retirada.patio_id_oltp AS patio_retirada_id",
        "patio_devolucao.patio_id_oltp AS patio_devolucao_id",
        "valor_previsto",
        "valor_final",
        "duracao_em_dias_prevista",
        "duracao_em_dias_real",
        "dias_restantes_para_devolucao",
    ),
    star.FACT_RESERVATION.name: (
        "reserva_id_oltp",
        "tempo_criacao_reserva.data_completa AS data_criacao",
        "tempo_retirada_prevista.data_completa AS data_retirada_prevista",
        "tempo_devolucao_prevista.data_completa AS data_devolucao_prevista",
        "cliente.cliente_id_oltp AS cliente_id",
        "veiculo_grupo.veiculo_id_oltp AS veiculo_grupo_id",
        "veiculo_grupo.nome_grupo_veiculo AS grupo_veiculo",
        "patio_retirada.patio_id_oltp AS patio_retirada_id",
        "situacao_reserva_oltp",
        "quantidade_reservas",
        "duracao_em_dias_prevista",
        "dias_ate_retirada_prevista",
    ),
    star.FACT_MOVEMENT.name: (
        "locacao_id_oltp",
        "tempo_devolucao.data_completa AS data_devolucao",
        "veiculo.veiculo_id_oltp AS veiculo_id",
        "patio_origem.patio_id_oltp AS patio_origem_id",
        "patio_destino.patio_id_oltp AS patio_destino_id",
        "quantidade_movimentos",
    ),
}


def read_denormalized(
    warehouse: Warehouse, table: Table, *lineage_cols: str
) -> DataFrame:
    """Read a stored table's surrogate key, denormalized content columns and the requested lineage columns."""
    return resolve_natural_keys(StoredStar(warehouse), table, [table.id], lineage_cols)


def resolve_natural_keys(
    star_schema: StarSchema,
    table: Table,
    leading_cols: Sequence[str] = (),
    trailing_cols: Sequence[str] = (),
) -> DataFrame:
    """Select `leading_cols`, the content columns with foreign keys resolved to dates and source ids, then `trailing_cols`."""
    column_exprs = _COLUMNS.get(table.name) or content(table)
    roles = dict.fromkeys(
        expr.partition(".")[0] for expr in column_exprs if "." in expr
    )
    return star_schema.table(table, *roles).selectExpr(
        *leading_cols, *column_exprs, *trailing_cols
    )
