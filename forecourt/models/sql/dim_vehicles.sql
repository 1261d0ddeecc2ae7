SELECT * RENAME (id_veiculos AS veiculo_id, nome AS nome_veiculo, valor AS valor_sugerido)
FROM ${stage_vehicles}
