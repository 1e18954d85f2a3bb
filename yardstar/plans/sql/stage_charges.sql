SELECT *, NULL::BIGINT AS remessa_id FROM cobrancas
