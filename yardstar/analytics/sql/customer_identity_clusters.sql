WITH RECURSIVE cleaned AS (
    SELECT cliente_id, regexp_replace(cpf_cnpj, '[^0-9]', '', 'g') AS tax_id,
           regexp_replace(telefone, '[^0-9]', '', 'g') AS phone,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM clientes
), marks AS (
    SELECT cliente_id, 'tax ' || tax_id AS mark FROM cleaned WHERE length(tax_id) IN (11, 14)
    UNION SELECT cliente_id, 'phone ' || phone FROM cleaned WHERE length(phone) IN (10, 11)
    UNION SELECT cliente_id, 'email ' || address FROM cleaned WHERE contains(address, '@')
), linked AS (
    SELECT cliente_id, cliente_id AS other FROM clientes
    UNION
    SELECT linked.cliente_id, b.cliente_id FROM linked JOIN marks a ON a.cliente_id = other JOIN marks b USING (mark)
)
SELECT cliente_id, min(other) AS identidade, count(*) AS tamanho FROM linked GROUP BY ALL
