"""Column expressions shared by the models. All of them run as generated JVM code."""

from forecourt.functions.dates import (
    change_time,
    changed_since,
    epoch_micros,
    latest_wall_clock,
    month_number,
    month_start,
    wall_clock,
)
from forecourt.functions.money import (
    from_money_parts,
    money_parts,
    money_sum,
    ratio,
    to_money,
    to_total,
)
from forecourt.functions.text import comparable_text, title_case

__all__ = [
    "change_time",
    "changed_since",
    "comparable_text",
    "epoch_micros",
    "from_money_parts",
    "latest_wall_clock",
    "money_parts",
    "money_sum",
    "month_number",
    "month_start",
    "ratio",
    "title_case",
    "to_money",
    "to_total",
    "wall_clock",
]
