SELECT DISTINCT id_concessionarias, id_estados AS estado_id
FROM concessionarias JOIN cidades USING (id_cidades) JOIN estados USING (id_estados)
