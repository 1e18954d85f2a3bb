"""Entity resolution: identify customer IDs that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    expr,
    length,
    levenshtein,
    pmod,
    posexplode,
    trim,
    when,
    xxhash64,
)

from yardstar.functions.text import ascii_lower, extract_digits, normalize_name
from yardstar.model.operational import CUSTOMERS
from yardstar.operators.components import connected_components
from yardstar.operators.frames import spill
from yardstar.operators.lookup import Lookup, join_lookups
from yardstar.session import get_shuffle_partitions
from yardstar.sources.extracts import Source, resolve_extracts

# Valid digit counts for a CPF or CNPJ, and for a landline or mobile number including the area code.
TAX_ID_DIGITS = (11, 14)
PHONE_DIGITS = (10, 11)

MIN_NAME_LENGTH = 8
IDS_PER_BLOCK = 500


def customer_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Map each customer ID to the smallest ID connected to it by shared tax IDs, emails or phone numbers.

    Matching is transitive and includes historical versions. Each customer gets an edge only to the
    smallest ID with the same identifier, so the edge count grows linearly rather than quadratically.
    """
    customers_df = resolve_extracts(spark, source).all(CUSTOMERS)
    tax_id = extract_digits("cpf_cnpj")
    phone = extract_digits("telefone")
    email = ascii_lower(trim("email"))
    valid_identifiers = array(
        when(length(tax_id).isin(*TAX_ID_DIGITS), tax_id),
        when(email.contains("@"), email),
        when(length(phone).isin(*PHONE_DIGITS), phone),
    )
    identifiers_df = (
        customers_df.select(
            "cliente_id", posexplode(valid_identifiers).alias("kind", "mark")
        )
        .dropna()
        .distinct()
    )
    identifier_stats_df = identifiers_df.groupBy("kind", "mark").agg(
        F.min("cliente_id").alias("first_holder"), count("*").alias("ids")
    )
    shared_lookup = Lookup(identifier_stats_df.where("ids > 1"), ["kind", "mark"])
    edges_df = join_lookups(
        identifiers_df, shared_lookup, spread_by=CUSTOMERS.key
    ).selectExpr("cliente_id AS a", "first_holder AS b")

    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "cliente_id"
    )
    clusters_df = components_df.groupBy("leader").agg(
        F.min("cliente_id").alias("smallest"), count("*").alias("ids")
    )
    clustered_df = join_lookups(
        components_df, Lookup(clusters_df, ["leader"]), spread_by=CUSTOMERS.key
    )
    all_customers_df = (
        customers_df.select("cliente_id")
        .distinct()
        .join(clustered_df, "cliente_id", "left")
    )
    return all_customers_df.selectExpr(
        "cliente_id",
        "coalesce(smallest, cliente_id) AS identidade",
        "coalesce(ids, 1) AS tamanho",
    )


def similar_customer_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find all pairs of individuals at different companies whose names are within Levenshtein distance 1.

    Matching ignores case, accents and spacing. Distinct names are compared first, then matches are
    expanded to customer IDs in blocks to spread common names across tasks and avoid skew.
    """
    individuals_df = (
        resolve_extracts(spark, source)
        .latest(CUSTOMERS)
        .where(col("tipo_pessoa") == "F")
    )
    normalized_df = individuals_df.select(
        "cliente_id", "empresa_id", normalize_name("nome_completo").alias("name")
    )
    eligible_df = spill(normalized_df).where(length("name") >= MIN_NAME_LENGTH)
    block_counts_df = eligible_df.groupBy("name", "empresa_id").agg(
        ceil(count("*") / IDS_PER_BLOCK).alias("blocks")
    )
    blocks_df = (
        join_lookups(
            eligible_df,
            Lookup(block_counts_df, ["name", "empresa_id"]),
            spread_by=CUSTOMERS.key,
        )
        .groupBy(
            "name", "empresa_id", pmod(xxhash64("cliente_id"), "blocks").alias("block")
        )
        .agg(collect_list("cliente_id").alias("ids"))
    )

    def suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
        return df.toDF(*(f"{column}_{suffix}" for column in df.columns))

    hashed_df = block_counts_df.withColumn("hash", xxhash64("name"))
    matches_df = (
        _generate_candidate_pairs(eligible_df.select("name").distinct())
        .join(suffix_columns(hashed_df, "a"), "hash_a")
        .join(suffix_columns(hashed_df, "b"), "hash_b")
        .where(
            "empresa_id_a < empresa_id_b OR (empresa_id_a > empresa_id_b AND hash_a != hash_b)"
        )
        .withColumn("distancia", levenshtein("name_a", "name_b", threshold=1))
        .where("distancia >= 0")
    )
    for side in ("a", "b"):
        exploded_df = matches_df.withColumn(
            f"block_{side}", expr(f"explode(sequence(0, blocks_{side} - 1))")
        )
        matches_df = exploded_df.join(
            suffix_columns(blocks_df, side),
            [f"name_{side}", f"empresa_id_{side}", f"block_{side}"],
        )
    return (
        matches_df.repartition(
            get_shuffle_partitions(spark), "hash_a", "hash_b", "block_a", "block_b"
        )
        .selectExpr("explode(ids_a) AS a", "ids_b", "distancia")
        .selectExpr("a", "explode(ids_b) AS b", "distancia")
        .selectExpr(
            "least(a, b) AS cliente_a", "greatest(a, b) AS cliente_b", "distancia"
        )
    )


def _generate_candidate_pairs(names_df: DataFrame) -> DataFrame:
    """Return hash pairs for names that may be within edit distance 1, including self-pairs.

    Uses symmetric deletion: two such names become equal after deleting at most one letter from each.
    A variant of n letters comes from at most 26 * (n + 1) + 1 names, which bounds the rows per join key.
    """
    variants_df = (
        names_df.selectExpr(
            "name",
            "xxhash64(name) AS hash",
            "explode(sequence(1, length(name) + 1)) AS at",
        )
        # The position past the end keeps the name intact. In a run of equal letters, only the last needs deleting.
        .where(
            "at > length(name) OR substr(name, at, 1) != substr(name, at + 1, 1)"
        ).selectExpr("hash", "xxhash64(overlay(name, '', at, 1)) AS variant")
        # Force a sort-merge join: Spark's size estimate ignores the explode and could trigger a broadcast.
        .hint("merge")
    )
    pairs_df = variants_df.toDF("hash_a", "variant").join(
        variants_df.toDF("hash_b", "variant"), "variant"
    )
    non_self_pairs_df = pairs_df.where("hash_a < hash_b").select("hash_a", "hash_b")
    return non_self_pairs_df.union(
        names_df.selectExpr("xxhash64(name)", "xxhash64(name)")
    ).distinct()
