WITH lives AS (
    SELECT cliente_id, list(struct_pack(extraido_em, endereco_cidade) ORDER BY extraido_em, empresa_id) AS life
    FROM clientes GROUP BY ALL
), placed AS (
    SELECT *, life[greatest(1, len([v FOR v IN life IF v.extraido_em <= retirada_real]))].endereco_cidade AS cidade
    FROM ({current_rentals}) JOIN lives USING (cliente_id)
    WHERE retirada_real IS NOT NULL
)
SELECT date_trunc('month', retirada_real)::DATE AS mes, cidade, count(*) AS locacoes,
       coalesce(sum(valor_final), 0)::DECIMAL(20, 2) AS receita,
       count(*) FILTER (cidade IS DISTINCT FROM life[-1].endereco_cidade) AS mudaram
FROM placed
GROUP BY ALL
