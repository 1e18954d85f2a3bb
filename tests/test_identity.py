"""Tests for matching when many customers share a name or identifier. All names and contact details are synthetic."""

from tests.support import collect_sorted_tuples
from yardstar.analytics.identity import (
    customer_identity_clusters,
    similar_customer_names,
)


def test_matches_all_and_only_names_within_edit_distance_one(spark, extracts):
    name = "abcdefghi"
    single_edits = [
        name[:pos] + inserted + name[pos + num_deleted :]
        for pos in range(9)
        for inserted, num_deleted in (("z", 1), ("z", 0), ("", 1))
    ]
    variants = [
        *single_edits,
        name + "z",
        "ÁB CD-EFGHI",
        "bacdefghi",
        "zbcdefghz",
        "abcdefg",
        None,
    ]
    customers = [
        {"cliente_id": n, "nome_completo": variant, "empresa_id": "Outra"}
        for n, variant in enumerate(variants, 1)
    ]
    source = extracts(clientes=[{"cliente_id": 0, "nome_completo": name}, *customers])
    assert collect_sorted_tuples(similar_customer_names(spark, source)) == [
        *((0, n, 1) for n in range(1, 29)),
        (0, 29, 0),
    ]


def test_common_name_yields_each_cross_company_pair_once(spark, extracts):
    companies = ["A"] * 1200 + ["B"] * 3
    customers = [
        {"cliente_id": n, "nome_completo": "Maria Comum", "empresa_id": c}
        for n, c in enumerate(companies)
    ]
    pairs = collect_sorted_tuples(
        similar_customer_names(spark, extracts(clientes=customers))
    )
    assert pairs == [(a, b, 0) for a in range(1200) for b in range(1200, 1203)]


def test_identifiers_match_only_within_same_type(spark, extracts):
    customers = [
        {"cliente_id": 1, "cpf_cnpj": "000.000.000-01"},
        {"cliente_id": 2, "telefone": "00000000001"},
        {"cliente_id": 3, "cpf_cnpj": "00000000001", "email": " Um@Mail.example"},
        {"cliente_id": 4, "email": "um@mail.example"},
    ]
    clusters = collect_sorted_tuples(
        customer_identity_clusters(spark, extracts(clientes=customers))
    )
    assert clusters == [(1, 1, 3), (2, 2, 1), (3, 1, 3), (4, 1, 3)]
