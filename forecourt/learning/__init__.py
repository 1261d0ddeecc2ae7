"""Models trained on sales before a cutoff and applied to the period after it."""

from datetime import datetime

DEFAULT_CUTOFF = datetime(2024, 7, 1)
