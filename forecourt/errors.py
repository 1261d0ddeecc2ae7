"""Input and configuration errors that can be reported without a stack trace."""


class WarehouseError(Exception):
    """Base class for job failures that leave the stored tables readable."""


class SettingError(WarehouseError):
    """A setting is missing or invalid."""


class MissingTableError(WarehouseError):
    """A required table or feed does not exist."""


class MissingColumnError(WarehouseError):
    """A table is missing required columns."""


class NullKeyError(WarehouseError):
    """A batch contains rows with null keys, which an upsert cannot match."""
