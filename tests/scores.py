"""Holdout evaluation metrics for the models, computed from job results with DuckDB and NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tests.support import connect_duckdb
from yardstar.crosscheck import load_sql


def _query_one_row(source: str, result_df: DataFrame, query: str) -> tuple:
    connection = connect_duckdb(source)
    connection.register("result", result_df.toArrow())
    for name in ("rentals", "reservations", "groups"):
        connection.execute(
            f"CREATE VIEW current_{name} AS {load_sql(f'current_{name}')}"
        )
    return connection.execute(query).fetchall()[0]


def compute_auc_and_bias(result_df: DataFrame, label_col: str) -> tuple[float, float]:
    """Return the ROC AUC and the bias (mean predicted probability minus the observed positive rate)."""
    labels, probabilities = np.array(
        result_df.select(label_col, "probabilidade").collect(), dtype=float
    ).T
    negatives = np.sort(probabilities[labels == 0])
    negatives_below = (
        sum(
            np.searchsorted(negatives, probabilities[labels == 1], side)
            for side in ("left", "right")
        )
        / 2
    )
    return negatives_below.mean() / len(negatives), probabilities.mean() - labels.mean()


def compute_return_yard_hit_rates(
    source: str, result_df: DataFrame
) -> tuple[float, float]:
    """Return the hit rates of the predicted return yards and of a baseline that predicts the pickup yard."""
    return _query_one_row(
        source,
        result_df,
        """SELECT avg(list_contains(guesses, patio_devolucao_id)::INT),
                  avg((patio_retirada_id = patio_devolucao_id)::INT)
           FROM (SELECT locacao_id, list(patio_id) AS guesses FROM result GROUP BY ALL)
           JOIN current_rentals USING (locacao_id)""",
    )


def compute_forecast_errors(source: str, result_df: DataFrame) -> tuple[float, float]:
    """Return the squared error relative to a weekly seasonal naive baseline, and the forecast/actual total ratio."""
    return _query_one_row(
        source,
        result_df,
        """WITH last_week AS (
               SELECT patio_retirada_id, dayofweek(retirada_real) AS weekday, count(*) AS pickups FROM current_rentals
               WHERE (SELECT min(dia) FROM result) - retirada_real::DATE BETWEEN 1 AND 7 GROUP BY ALL
           )
           SELECT sum((previsto - realizado) ^ 2) / sum((coalesce(pickups, 0) - realizado) ^ 2),
                  sum(previsto) / sum(realizado)
           FROM (SELECT *, dayofweek(dia) AS weekday FROM result)
           LEFT JOIN last_week USING (patio_retirada_id, weekday)""",
    )


def compute_recommendation_recall(
    source: str, result_df: DataFrame
) -> tuple[float, float]:
    """Return the holdout recall of the recommendations and of a baseline of the three most reserved groups."""
    return _query_one_row(
        source,
        result_df,
        """WITH choices AS (
               SELECT cliente_id, nome_grupo, criado_em >= '2025-07-01' AS later
               FROM current_reservations JOIN current_groups USING (grupo_id, empresa_id)
               WHERE nome_grupo IS NOT NULL AND cliente_id IS NOT NULL
           ), popular AS (SELECT nome_grupo FROM choices WHERE NOT later GROUP BY 1 ORDER BY count(*) DESC LIMIT 3)
           SELECT avg(list_contains(suggested, nome_grupo)::INT), avg((nome_grupo IN (FROM popular))::INT)
           FROM (SELECT DISTINCT cliente_id, nome_grupo FROM choices WHERE later)
           JOIN (SELECT cliente_id, list(grupo_veiculo) AS suggested FROM result GROUP BY ALL) USING (cliente_id)""",
    )


def compute_unexplained_variance(result_df: DataFrame) -> float:
    """Return the within-cluster sum of squares as a fraction of the total sum of squares."""
    data = np.array(
        result_df.select("recencia_dias", "locacoes", "gasto", "segmento").collect(),
        dtype=float,
    )
    log_features = np.log1p(data[:, :3])
    segments = data[:, 3]
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    clusters = (points[segments == segment] for segment in set(segments))
    return (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        / (points**2).sum()
    )
