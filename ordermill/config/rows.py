"""Row limit check applied to every configuration table before it is collected or broadcast."""

from pyspark.sql import DataFrame, Row

MAX_CONFIG_ROWS = 20_000


class ConfigError(ValueError):
    """Invalid job configuration. Raised before any data is written."""


def collect_config_rows(df: DataFrame, name: str) -> list[Row]:
    """Collect a configuration table to the driver. Raise `ConfigError` rather than truncate if it is too large."""
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ConfigError(
            f"{name} has more than {MAX_CONFIG_ROWS} rows, too many for configuration"
        )
    return rows
