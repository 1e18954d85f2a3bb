"""The star schema: five conformed dimensions and three fact tables.

Every table starts with its surrogate key and ends with two lineage columns: `carga`, the number of
the load that inserted the row, and `carga_alteracao`, the number of the last load that updated it.
"""

from __future__ import annotations

from yardstar.model.table import (
    DATE,
    DAY_COUNT,
    BOOLEAN,
    ID,
    INTEGER,
    TIMESTAMP,
    MONEY,
    SHORT,
    TEXT,
    Field,
    Table,
    optional,
    required,
)

INSERTED_BY = "carga"
CHANGED_BY = "carga_alteracao"
LINEAGE = (INSERTED_BY, CHANGED_BY)


def _table(
    name: str, *fields: Field, key: tuple[str, ...], write_once: tuple[str, ...] = ()
) -> Table:
    lineage_fields = (required(INSERTED_BY, INTEGER), optional(CHANGED_BY, INTEGER))
    return Table("dw", name, key, fields + lineage_fields, write_once=write_once)


DIM_TIME = _table(
    "dim_tempo",
    required("sk_tempo", INTEGER),
    required("data_completa", DATE),
    required("ano", SHORT),
    required("trimestre", SHORT),
    required("mes", SHORT),
    required("nome_mes", TEXT),
    required("dia_do_mes", SHORT),
    required("dia_da_semana", SHORT),
    required("nome_dia_da_semana", TEXT),
    required("semana_do_ano", SHORT),
    optional("feriado_br", BOOLEAN),
    required("eh_fim_de_semana", BOOLEAN),
    optional("hora_completa", TEXT),
    optional("hora", SHORT),
    optional("minuto", SHORT),
    key=("data_completa",),
)

DIM_CUSTOMER = _table(
    "dim_cliente",
    required("sk_cliente", ID),
    required("cliente_id_oltp", ID),
    required("tipo_pessoa", TEXT),
    required("nome_completo", TEXT),
    optional("cpf_cnpj", TEXT),
    optional("email", TEXT),
    optional("telefone", TEXT),
    optional("cidade_cliente", TEXT),
    optional("estado_cliente", TEXT),
    optional("data_cadastro", TIMESTAMP),
    required("empresa_id", TEXT),
    key=("cliente_id_oltp", "tipo_pessoa"),
    write_once=("cpf_cnpj",),
)

DIM_DRIVER = _table(
    "dim_motorista",
    required("sk_motorista", ID),
    required("motorista_id_oltp", ID),
    required("sk_cliente_responsavel", ID, refers_to=DIM_CUSTOMER),
    required("nome_completo_motorista", TEXT),
    required("cnh", TEXT),
    required("cnh_categoria", TEXT),
    required("cnh_validade", DATE),
    key=("motorista_id_oltp",),
)

DIM_YARD = _table(
    "dim_patio",
    required("sk_patio", ID),
    required("patio_id_oltp", ID),
    required("nome_patio", TEXT),
    required("endereco_patio", TEXT),
    optional("cidade_patio", TEXT),
    optional("estado_patio", TEXT),
    key=("patio_id_oltp",),
)

DIM_VEHICLE = _table(
    "dim_veiculo",
    required("sk_veiculo", ID),
    required("veiculo_id_oltp", ID),
    required("placa", TEXT),
    required("chassi", TEXT),
    required("marca", TEXT),
    required("modelo", TEXT),
    required("cor", TEXT),
    required("ano_fabricacao", INTEGER),
    required("cambio", TEXT),
    required("possui_ar_cond", BOOLEAN),
    required("situacao_atual_oltp", TEXT),
    required("nome_grupo_veiculo", TEXT),
    optional("descricao_grupo_veiculo", TEXT),
    required("tarifa_diaria_base_grupo", MONEY),
    required("origem_frota", TEXT),
    key=("veiculo_id_oltp",),
)

FACT_RENTAL = _table(
    "fato_locacao",
    required("sk_locacao", ID),
    required("sk_tempo_retirada", INTEGER, refers_to=DIM_TIME),
    required("sk_tempo_devolucao_prevista", INTEGER, refers_to=DIM_TIME),
    optional("sk_tempo_devolucao_real", INTEGER, refers_to=DIM_TIME),
    required("sk_cliente", ID, refers_to=DIM_CUSTOMER),
    required("sk_motorista", ID, refers_to=DIM_DRIVER),
    required("sk_veiculo", ID, refers_to=DIM_VEHICLE),
    required("sk_patio_retirada", ID, refers_to=DIM_YARD),
    optional("sk_patio_devolucao", ID, refers_to=DIM_YARD),
    required("locacao_id_oltp", ID),
    optional("reserva_id_oltp", ID),
    required("valor_previsto", MONEY),
    optional("valor_final", MONEY),
    required("duracao_em_dias_prevista", DAY_COUNT),
    optional("duracao_em_dias_real", DAY_COUNT),
    optional("dias_restantes_para_devolucao", DAY_COUNT),
    key=("locacao_id_oltp",),
)

FACT_RESERVATION = _table(
    "fato_reserva",
    required("sk_reserva", ID),
    required("sk_tempo_criacao_reserva", INTEGER, refers_to=DIM_TIME),
    required("sk_tempo_retirada_prevista", INTEGER, refers_to=DIM_TIME),
    required("sk_tempo_devolucao_prevista", INTEGER, refers_to=DIM_TIME),
    required("sk_cliente", ID, refers_to=DIM_CUSTOMER),
    required("sk_veiculo_grupo", ID, refers_to=DIM_VEHICLE),
    required("sk_patio_retirada", ID, refers_to=DIM_YARD),
    required("reserva_id_oltp", ID),
    required("situacao_reserva_oltp", TEXT),
    required("quantidade_reservas", INTEGER),
    required("duracao_em_dias_prevista", DAY_COUNT),
    required("dias_ate_retirada_prevista", DAY_COUNT),
    key=("reserva_id_oltp",),
)

FACT_MOVEMENT = _table(
    "fato_movimentacao_patio",
    required("sk_movimentacao_patio", ID),
    required("sk_tempo_devolucao", INTEGER, refers_to=DIM_TIME),
    required("sk_veiculo", ID, refers_to=DIM_VEHICLE),
    required("sk_patio_origem", ID, refers_to=DIM_YARD),
    required("sk_patio_destino", ID, refers_to=DIM_YARD),
    required("locacao_id_oltp", ID),
    required("quantidade_movimentos", INTEGER),
    key=("locacao_id_oltp",),
)

DIMENSIONS = (DIM_TIME, DIM_CUSTOMER, DIM_DRIVER, DIM_YARD, DIM_VEHICLE)
FACTS = (FACT_RENTAL, FACT_RESERVATION, FACT_MOVEMENT)
STAR_TABLES = (*DIMENSIONS, *FACTS)


def get_role_name(foreign_key: Field) -> str:
    """Return the dimension role of a foreign key, e.g. `patio_origem` for `sk_patio_origem`."""
    return foreign_key.name.removeprefix("sk_")


def content(table: Table) -> list[str]:
    """Return the columns derived from source data: all except the surrogate key and lineage columns."""
    return [name for name in table.columns if name not in (table.id, *LINEAGE)]
