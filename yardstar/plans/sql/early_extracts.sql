-- Common table expressions that hide the rows which the first of two loads cannot see.
clientes AS (FROM main.clientes WHERE extraido_em < TIMESTAMP '2025-07-01'),
motoristas AS (FROM main.motoristas WHERE extraido_em < TIMESTAMP '2025-07-01'),
patios AS (FROM main.patios WHERE extraido_em < TIMESTAMP '2025-07-01'),
grupos_veiculos AS (FROM main.grupos_veiculos WHERE extraido_em < TIMESTAMP '2025-07-01'),
veiculos AS (FROM main.veiculos WHERE extraido_em < TIMESTAMP '2025-07-01'),
reservas AS (FROM main.reservas WHERE extraido_em < TIMESTAMP '2025-07-01'),
locacoes AS (FROM main.locacoes WHERE extraido_em < TIMESTAMP '2025-07-01')
