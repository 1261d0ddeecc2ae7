"""Names of the warehouse's tables and keys.

Table and column names are in Portuguese to match the operational source database.
"""

CREATED_AT = "data_inclusao"
UPDATED_AT = "data_atualizacao"

# Columns the models require from each landing table, excluding the two audit timestamps. Tables
# are in dependency order: each follows the tables it references.
_BUSINESS_COLUMNS = {
    "estados": ("id_estados", "estado", "sigla"),
    "cidades": ("id_cidades", "cidade", "id_estados"),
    "concessionarias": ("id_concessionarias", "concessionaria", "id_cidades"),
    "vendedores": ("id_vendedores", "nome", "id_concessionarias"),
    "clientes": ("id_clientes", "cliente", "endereco", "id_concessionarias"),
    "veiculos": ("id_veiculos", "nome", "tipo", "valor"),
    "vendas": (
        "id_vendas",
        "id_veiculos",
        "id_concessionarias",
        "id_vendedores",
        "id_clientes",
        "valor_pago",
        "data_venda",
    ),
}
LANDING_COLUMNS = {
    table: (*columns, CREATED_AT, UPDATED_AT)
    for table, columns in _BUSINESS_COLUMNS.items()
}
LANDING_TABLES = tuple(LANDING_COLUMNS)
MASTER_TABLES = tuple(table for table in LANDING_TABLES if table != "vendas")

# Tables the source exports because they change daily.
EXPORTED_TABLES = ("vendas", "clientes", "vendedores")

# Master tables referenced by a sale, keyed by dimension role.
SALE_DIMENSIONS = {
    "vehicle": "veiculos",
    "dealership": "concessionarias",
    "seller": "vendedores",
    "customer": "clientes",
}

# Maps each landing ID column to its name in the star schema.
STAR_KEYS = {
    "id_estados": "estado_id",
    "id_cidades": "cidade_id",
    "id_concessionarias": "concessionaria_id",
    "id_vendedores": "vendedor_id",
    "id_clientes": "cliente_id",
    "id_veiculos": "veiculo_id",
    "id_vendas": "venda_id",
}

FACT = "fct_vendas"


def get_landing_key(table: str) -> str:
    """Return the key column name of a source or landing table."""
    return f"id_{table}"


def get_star_key(table: str) -> str:
    """Return the key column name of the dimension or fact table built from a landing table."""
    return STAR_KEYS[get_landing_key(table)]
