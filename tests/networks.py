"""Small dealer network datasets for tests. All names, addresses and amounts are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.catalog import EXPORTED_TABLES, LANDING_COLUMNS
from forecourt.sources.files import export_name

Network = dict[str, list[tuple]]

FEEDS = ("feed_vendas", "feed_clientes")
ALL_TABLES = (*LANDING_COLUMNS, *(f"source_{name}" for name in EXPORTED_TABLES), *FEEDS)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def get_table_columns(name: str) -> tuple[str, ...]:
    metadata_columns = ("change_id", "file_date") if name in FEEDS else ()
    return (
        *metadata_columns,
        *LANDING_COLUMNS[name.removeprefix("source_").removeprefix("feed_")],
    )


def _infer_arrow_type(column: str) -> pa.DataType:
    types_by_prefix = {
        "id": pa.int64(),
        "change": pa.int64(),
        "file": pa.date32(),
        "valor": pa.decimal128(12, 3),
        "data": pa.timestamp("us"),
    }
    return types_by_prefix.get(column.partition("_")[0], pa.string())


def write_rows(path: Path, name: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = pa.schema(
        (column, _infer_arrow_type(column)) for column in get_table_columns(name)
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_network(data_dir: Path, network: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table as `<name>.parquet` and return the directory path."""
    for name, rows in network.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def make_sale(
    sale_id,
    amount="100",
    *,
    vehicle=1,
    dealership=1,
    seller=1,
    customer=1,
    sold="2024-01-31 23:59:59",
    created="2024-02-01",
    updated=None,
) -> tuple:
    timestamps = (text and parse_timestamp(text) for text in (sold, created, updated))
    return (
        sale_id,
        vehicle,
        dealership,
        seller,
        customer,
        amount and Decimal(amount),
        *timestamps,
    )


def _make_master_tables(**tables: list[tuple]) -> Network:
    return {
        name: [(*row, parse_timestamp("2024-01-01"), None) for row in rows]
        for name, rows in tables.items()
    }


def as_exports(network: Network) -> Network:
    """Return the network's tables keyed by their operational export names."""
    return {export_name(name): rows for name, rows in network.items()}


def empty_network() -> Network:
    return {name: [] for name in ALL_TABLES}


def clean_network() -> Network:
    """Return landing tables that pass all data quality checks."""
    master_tables = _make_master_tables(
        estados=[(1, "são paulo", "sp")],
        cidades=[(1, "embu-guaçu", 1)],
        concessionarias=[(1, "loja centro", 1)],
        vendedores=[(1, "ana silva", 1)],
        clientes=[(1, "carla souza", "Rua A, 1", 1)],
        veiculos=[(1, "sedan lx", "Sedan", Decimal(100))],
    )
    return {
        **master_tables,
        "vendas": [
            make_sale(1),
            make_sale(2, "50", sold="2024-02-10", created="2024-02-10"),
        ],
    }


def example_network() -> Network:
    """Return landing tables with one data quality issue of each type, small enough to verify by hand."""
    master_tables = _make_master_tables(
        estados=[(1, "são paulo", "sp"), (2, "Paraná", "pr")],
        cidades=[
            (1, "SÃO PAULO", 1),
            (2, "embu-guaçu", 1),
            (3, "curitiba", 2),
            (4, "órfã", 99),
        ],
        concessionarias=[
            (1, "loja centro", 1),
            (2, "LOJA SUL", 2),
            (3, "vazia", 3),
            (4, "órfã", 4),
        ],
        vendedores=[
            (1, "ana-maria silva", 1),
            (2, "JOÃO D'ÁVILA", 2),
            (3, "sem vendas", 3),
        ],
        clientes=[
            (1, " carla souza", "  Rua A, 1  ", 1),
            (2, "DAVI LIMA", "\tRua B ", 2),
        ],
        veiculos=[
            (1, "sedan lx", "Sedan", Decimal("100.005")),
            (2, "suv GT", "SUV", Decimal(200)),
            (3, "hatch", "Hatch", None),
        ],
    )
    sales = [
        make_sale(1, "100.005"),
        make_sale(2, "200", vehicle=2, seller=2, customer=2, sold="2024-02-01"),
        make_sale(
            3,
            None,
            vehicle=2,
            dealership=2,
            seller=2,
            sold="2024-02-10",
            created="2024-02-10",
        ),
        make_sale(4, "50", vehicle=99, sold="2024-02-29", created="2024-02-29"),
        make_sale(
            6, "80", dealership=4, customer=None, sold=None, created="2024-03-01"
        ),
    ]
    return {**master_tables, "vendas": sales}


def example_source_sales() -> list[tuple]:
    """Return source sales a few days after `example_network`, whose watermarks are ID 6 and March 1."""
    _, _, _, unchanged_sale, sale_at_watermark = example_network()["vendas"]
    return [
        make_sale(1, "110", updated="2024-03-05"),
        make_sale(2, "999", updated="2024-02-15"),
        unchanged_sale,
        make_sale(5, created="2024-02-20"),
        sale_at_watermark,
        make_sale(7, created="2024-03-02"),
        make_sale(8, created="2024-01-15"),
        make_sale(9, created=None),
    ]


_TEXTS = [
    "ana-maria d'ávila",
    "ANA-MARIA D'ÁVILA",
    " ana-maria  d'ávila\t",
    "loja (sul) s/a",
    "rua b, 2º\nandar ",
    "érico x=y 3d 🚗",
    "",
    "  ",
]
_AMOUNTS = [
    "100.005",
    "100.005",
    "100",
    "-100.005",
    "0",
    "0.004",
    "49.995",
    "200.01",
    "9000.5",
]
_SALE_TIMES = [
    "1970-01-01",
    "1969-12-31 23:55",
    "2023-03-10 12:00",
    "2024-02-29 23:59:59.999999",
    "2024-03-01",
    "2024-03-01 00:10",
    "2024-03-10 02:30",
    "2024-03-10 03:30",
    "2024-07-01",
    "2024-11-03 01:30",
]


def random_dirty_network(seed: int) -> Network:
    """Generate all twelve tables from low-cardinality values, with many nulls, ties and duplicates."""
    rng = random.Random(seed)
    last_load_time = parse_timestamp("2024-03-10 02:30")

    def random_value(column: str, max_offset: int):
        if rng.random() < (0.5 if column == "data_atualizacao" else 0.1):
            return None
        if column == "id_vendas":
            return rng.randint(-2, 50)
        if column.startswith("id_"):
            return rng.randint(-1, 8 if column == "id_clientes" else 3)
        if column.startswith("valor"):
            return Decimal(rng.choice(_AMOUNTS))
        if column == "data_venda":
            return parse_timestamp(rng.choice(_SALE_TIMES))
        if column.startswith("data_"):
            step = rng.choice([timedelta(days=1), timedelta(microseconds=1)])
            return last_load_time + rng.randint(-3, max_offset) * step
        return rng.choice(_TEXTS)

    def random_row(name: str, max_offset: int = 0) -> tuple:
        return tuple(
            random_value(column, max_offset) for column in LANDING_COLUMNS[name]
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 6)

    row_counts = {"vendas": 90, "clientes": 12}
    network = {
        name: with_duplicates(
            [random_row(name) for _ in range(row_counts.get(name, 6))]
        )
        for name in LANDING_COLUMNS
    }
    key_ranges = {
        "vendas": range(-2, 60),
        "clientes": range(-1, 12),
        "vendedores": range(-1, 6),
    }
    for name in EXPORTED_TABLES:
        sampled_keys = [key for key in key_ranges[name] if rng.random() < 0.85]
        network[f"source_{name}"] = [
            (key, *random_row(name, 2)[1:]) for key in sampled_keys
        ]
    for name, row_count in (("vendas", 120), ("clientes", 30)):
        network[f"feed_{name}"] = with_duplicates(
            [
                (
                    change_id,
                    date(2024, 3, rng.randint(9, 13)),
                    rng.choice(key_ranges[name]),
                )
                + random_row(name, 2)[1:]
                for change_id in range(row_count)
            ]
        )
    return network
