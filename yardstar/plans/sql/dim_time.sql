WITH due AS (SELECT devolucao_prevista FROM reservas UNION ALL SELECT devolucao_prevista FROM locacoes),
last_day AS (SELECT make_date(greatest(2025, year(max(devolucao_prevista))), 12, 31) AS dia FROM due),
days AS (SELECT unnest(generate_series(DATE '2020-01-01', dia, INTERVAL 1 DAY))::DATE AS dia FROM last_day)
SELECT strftime(dia, '%Y%m%d')::INT AS sk_tempo, dia AS data_completa, year(dia)::SMALLINT AS ano,
       quarter(dia)::SMALLINT AS trimestre, month(dia)::SMALLINT AS mes, rpad(monthname(dia), 9, ' ') AS nome_mes,
       day(dia)::SMALLINT AS dia_do_mes, dayofweek(dia)::SMALLINT AS dia_da_semana,
       rpad(dayname(dia), 9, ' ') AS nome_dia_da_semana, weekofyear(dia)::SMALLINT AS semana_do_ano,
       false AS feriado_br, isodow(dia) >= 6 AS eh_fim_de_semana, '00:00:00' AS hora_completa,
       0::SMALLINT AS hora, 0::SMALLINT AS minuto
FROM days
