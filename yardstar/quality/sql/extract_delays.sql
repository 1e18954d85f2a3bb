WITH reports AS (
    SELECT empresa_id, locacao_id, 'retirada' AS evento, retirada_real AS momento, extraido_em FROM locacoes
    UNION ALL SELECT empresa_id, locacao_id, 'devolucao', devolucao_real, extraido_em FROM locacoes
    UNION ALL SELECT empresa_id, reserva_id, 'reserva', criado_em, extraido_em FROM reservas
), first_reports AS (
    SELECT *, extraido_em::DATE - momento::DATE AS delay FROM reports WHERE momento IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY empresa_id, evento, locacao_id ORDER BY extraido_em) = 1
)
SELECT empresa_id, evento, date_trunc('month', extraido_em)::DATE AS mes, count(*) AS eventos,
       count(*) FILTER (delay < 0) AS no_futuro, count(*) FILTER (delay IN (0, 1)) AS em_dia,
       count(*) FILTER (delay BETWEEN 2 AND 7) AS ate_7_dias, count(*) FILTER (delay > 7) AS acima_7_dias,
       max(delay)::INT AS maior_atraso_dias
FROM first_reports
GROUP BY ALL
