"""The thirteen tables of a rental company's operational system, and their extract and staging schemas.

Table names, column names and enum values are in Portuguese, as in the source systems.
"""

from __future__ import annotations

from yardstar.model.table import (
    DATE,
    BOOLEAN,
    ID,
    INTEGER,
    TIMESTAMP,
    MONEY,
    NOW,
    TEXT,
    Field,
    Table,
    optional,
    required,
)


def _table(
    name: str,
    *fields: Field,
    key: tuple[str, ...] = (),
    unique: tuple[tuple[str, ...], ...] = (),
) -> Table:
    return Table("source", name, key or (fields[0].name,), fields, unique)


CUSTOMERS = _table(
    "clientes",
    required("cliente_id", ID),
    required("nome_completo", TEXT, width=255),
    required("cpf_cnpj", TEXT, width=18),
    required("tipo_pessoa", TEXT, width=1, allowed=("F", "J")),
    required("email", TEXT, width=100),
    required("telefone", TEXT, width=20),
    optional("endereco_cidade", TEXT, width=100),
    optional("endereco_estado", TEXT, width=50),
    optional("data_cadastro", TIMESTAMP, default=NOW),
    unique=(("cpf_cnpj",), ("email",)),
)

DRIVERS = _table(
    "motoristas",
    required("motorista_id", ID),
    required("cliente_id", ID, refers_to=CUSTOMERS),
    required("nome_completo", TEXT, width=255),
    required("cnh", TEXT, width=11),
    required("cnh_categoria", TEXT, width=5),
    required("cnh_validade", DATE),
    unique=(("cnh",),),
)

YARDS = _table(
    "patios",
    required("patio_id", ID),
    required("nome", TEXT, width=100),
    required("endereco", TEXT, width=255),
    optional("criado_em", TIMESTAMP, default=NOW),
    unique=(("nome",),),
)

SPACES = _table(
    "vagas",
    required("vaga_id", ID),
    required("patio_id", ID, refers_to=YARDS),
    required("codigo", TEXT, width=20),
    optional("ocupada", BOOLEAN, default=False),
    unique=(("patio_id", "codigo"),),
)

GROUPS = _table(
    "grupos_veiculos",
    required("grupo_id", ID),
    required("nome_grupo", TEXT, width=50),
    optional("descricao_grupo", TEXT),
    required("tarifa_diaria_base", MONEY, positive=True),
    unique=(("nome_grupo",),),
)

VEHICLES = _table(
    "veiculos",
    required("veiculo_id", ID),
    required("placa", TEXT, width=10),
    required("chassi", TEXT, width=17),
    required("grupo_id", ID, refers_to=GROUPS),
    optional("vaga_atual_id", ID, refers_to=SPACES),
    required("marca", TEXT, width=50),
    required("modelo", TEXT, width=50),
    required("cor", TEXT, width=30),
    required("ano_fabricacao", INTEGER),
    required("cambio", TEXT, width=20, allowed=("Manual", "Automática")),
    required("possui_ar_cond", BOOLEAN),
    required(
        "situacao",
        TEXT,
        width=20,
        allowed=("Disponível", "Alugado", "Manutenção"),
        default="Disponível",
    ),
    unique=(("placa",), ("chassi",), ("vaga_atual_id",)),
)

RESERVATIONS = _table(
    "reservas",
    required("reserva_id", ID),
    required("cliente_id", ID, refers_to=CUSTOMERS),
    required("grupo_id", ID, refers_to=GROUPS),
    required("patio_retirada_id", ID, refers_to=YARDS),
    optional("criado_em", TIMESTAMP, default=NOW),
    required("retirada_prevista", TIMESTAMP),
    required("devolucao_prevista", TIMESTAMP, after="retirada_prevista"),
    optional(
        "situacao_reserva",
        TEXT,
        width=20,
        allowed=("Ativa", "Cancelada", "Concluída"),
        default="Ativa",
    ),
)

RENTALS = _table(
    "locacoes",
    required("locacao_id", ID),
    optional("reserva_id", ID, refers_to=RESERVATIONS),
    required("cliente_id", ID, refers_to=CUSTOMERS),
    required("motorista_id", ID, refers_to=DRIVERS),
    required("veiculo_id", ID, refers_to=VEHICLES),
    required("patio_retirada_id", ID, refers_to=YARDS),
    optional("patio_devolucao_id", ID, refers_to=YARDS),
    required("retirada_real", TIMESTAMP),
    required("devolucao_prevista", TIMESTAMP, after="retirada_real"),
    optional("devolucao_real", TIMESTAMP, after="retirada_real"),
    required("valor_previsto", MONEY),
    optional("valor_final", MONEY),
    optional("protecoes_extras", TEXT),
    unique=(("reserva_id",),),
)

CHARGES = _table(
    "cobrancas",
    required("cobranca_id", ID),
    required("locacao_id", ID, refers_to=RENTALS),
    required("valor", MONEY),
    optional("emitida_em", TIMESTAMP, default=NOW),
    required("vencimento", DATE),
    optional("pago_em", DATE),
    required(
        "status_pago",
        TEXT,
        width=20,
        allowed=("Pendente", "Pago", "Atrasado"),
        default="Pendente",
    ),
)

ACCESSORIES = _table(
    "acessorios",
    required("acessorio_id", ID),
    required("nome_acessorio", TEXT, width=100),
    optional("descricao_acessorio", TEXT),
    unique=(("nome_acessorio",),),
)

VEHICLE_ACCESSORIES = _table(
    "veiculos_acessorios",
    required("veiculo_id", ID, refers_to=VEHICLES),
    required("acessorio_id", ID, refers_to=ACCESSORIES),
    key=("veiculo_id", "acessorio_id"),
)

SERVICE_RECORDS = _table(
    "prontuarios_veiculos",
    required("prontuario_id", ID),
    required("veiculo_id", ID, refers_to=VEHICLES),
    required("data_evento", DATE),
    required(
        "tipo_evento",
        TEXT,
        width=50,
        allowed=("Manutenção Preventiva", "Manutenção Corretiva", "Revisão", "Avaria"),
    ),
    required("detalhes", TEXT),
    optional("custo_evento", MONEY),
)

PHOTOS = _table(
    "fotos_veiculos",
    required("foto_id", ID),
    required("veiculo_id", ID, refers_to=VEHICLES),
    required("caminho_imagem", TEXT, width=255),
    optional(
        "finalidade", TEXT, width=50, allowed=("Propaganda", "Entrega", "Devolução")
    ),
    optional("enviado_em", TIMESTAMP, default=NOW),
)

# Partner feed of raw JSON records, each tagged with its target table.
FEED = _table(
    "remessas",
    required("remessa_id", ID),
    optional("tabela", TEXT),
    optional("registro", TEXT),
)

STAR_SOURCES = (CUSTOMERS, DRIVERS, YARDS, GROUPS, VEHICLES, RESERVATIONS, RENTALS)
EXTRACTED_TABLES = (*STAR_SOURCES, SPACES, CHARGES, SERVICE_RECORDS, PHOTOS)
FEED_TARGETS = (CUSTOMERS, RESERVATIONS, RENTALS, ACCESSORIES, VEHICLE_ACCESSORIES)
OPERATIONAL_TABLES = (*EXTRACTED_TABLES, ACCESSORIES, VEHICLE_ACCESSORIES)


def with_extract_metadata(table: Table) -> Table:
    """Return the table's extract definition, which adds the company id and extraction timestamp."""
    return table.extended(
        "extracts",
        required("empresa_id", TEXT, width=50),
        required("extraido_em", TIMESTAMP),
    )


def staged(table: Table) -> Table:
    """Return the table's staging definition, which adds the feed record id for rows parsed from the feed."""
    return with_extract_metadata(table).extended("staging", optional("remessa_id", ID))
