"""Connectors for writing a DataFrame to a search service, and their write settings."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, fields

from pyspark.sql import DataFrame

from docferry.layout import ACCOUNT


@dataclass(frozen=True)
class WriteSettings:
    """Target, operation, request size limits and retry policy for a connector write."""

    target: str | None = None
    operation: str = "upsert"
    id_field: str = ACCOUNT
    version_field: str | None = None
    max_entries: int = 1000
    max_bytes: int = 5 * 1024 * 1024
    retries: int = 5
    retry_wait: str = "10s"

    def __post_init__(self) -> None:
        if min(self.max_entries, self.max_bytes) < 1:
            raise ValueError(f"a request limit must be at least 1: {self}")


SETTING_NAMES = tuple(setting.name for setting in fields(WriteSettings))


@dataclass(frozen=True)
class Connector:
    """An append function and a mapping from supported write settings to its option names."""

    append: Callable[[DataFrame, Mapping[str, str]], None]
    option_names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := set(self.option_names) - set(SETTING_NAMES):
            raise ValueError(
                f"there is no setting {min(unknown)!r}, only {SETTING_NAMES}"
            )

    @classmethod
    def data_source(
        cls, name: str, option_names: Mapping[str, str] | None = None
    ) -> Connector:
        """Create a connector that appends to the named Spark data source."""

        def append(df: DataFrame, options: Mapping[str, str]) -> None:
            df.write.format(name).options(**options).mode("append").save()

        return cls(append, option_names or {})

    def write(self, df: DataFrame, settings: WriteSettings, options: Mapping) -> None:
        """Append `df` using `settings`. Explicit `options` take precedence."""
        values = asdict(settings)
        writer_options = {
            option: values[setting] for setting, option in self.option_names.items()
        }
        writer_options.update(options)
        self.append(
            df,
            {
                name: str(value)
                for name, value in writer_options.items()
                if value is not None
            },
        )
