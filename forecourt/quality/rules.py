"""The 56 key checks on the staging views, the dimensions and the fact table."""

from collections.abc import Iterator

from forecourt.catalog import FACT, LANDING_COLUMNS, STAR_KEYS
from forecourt.operators.checks import NOT_NULL, RELATIONSHIP, UNIQUE, Check

# Non-key columns that must not be null.
_REQUIRED_COLUMNS = {
    "stg_estados": "sigla",
    "dim_estados": "sigla",
    "stg_veiculos": "valor",
    "dim_veiculos": "valor_sugerido",
}


def _generate_model_checks(
    model: str, primary_key: str, *foreign_keys: str
) -> Iterator[Check]:
    yield Check(model, primary_key, UNIQUE)
    yield from (
        Check(model, column, NOT_NULL) for column in (primary_key, *foreign_keys)
    )
    if model in _REQUIRED_COLUMNS:
        yield Check(model, _REQUIRED_COLUMNS[model], NOT_NULL)


def _generate_all_checks() -> Iterator[Check]:
    """Yield uniqueness and not-null checks, plus relationship checks for the star schema."""
    for table, columns in LANDING_COLUMNS.items():
        key_cols = [column for column in columns if column in STAR_KEYS]
        model = FACT if table == "vendas" else f"dim_{table}"
        yield from _generate_model_checks(f"stg_{table}", *key_cols)
        yield from _generate_model_checks(
            model, *(STAR_KEYS[column] for column in key_cols)
        )
        for foreign_key in key_cols[1:]:
            yield Check(
                model,
                STAR_KEYS[foreign_key],
                RELATIONSHIP,
                f"dim_{foreign_key.removeprefix('id_')}",
            )


CHECKS = tuple(_generate_all_checks())
MODEL_KEYS = {check.model: check.column for check in CHECKS if check.kind == UNIQUE}
