SELECT extraido_em::DATE AS dia, empresa_id, resultado, count(*) AS registros
FROM remessas JOIN ({validate_partner_feed}) USING (remessa_id)
GROUP BY ALL
