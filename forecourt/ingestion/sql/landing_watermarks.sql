SELECT * FROM ${watermark_summary estados}
UNION ALL SELECT * FROM ${watermark_summary cidades}
UNION ALL SELECT * FROM ${watermark_summary concessionarias}
UNION ALL SELECT * FROM ${watermark_summary veiculos}
UNION ALL SELECT * FROM ${watermark_summary vendedores}
UNION ALL SELECT * FROM ${watermark_summary clientes}
UNION ALL SELECT * FROM ${watermark_summary vendas}
