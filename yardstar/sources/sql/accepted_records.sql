-- The feed records that pass validation, with their fields as a map.
SELECT remessa_id, tabela, empresa_id, extraido_em, coalesce(campos, MAP()) AS campos
FROM remessas
LEFT JOIN (
    SELECT remessa_id, map_from_entries(list((campo, texto))) AS campos FROM ({feed_fields}) GROUP BY remessa_id
) USING (remessa_id)
WHERE remessa_id IN (SELECT remessa_id FROM ({validate_partner_feed}) WHERE resultado = 'ok')
