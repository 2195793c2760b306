"""Lookup data: code tables, replacement pools for masking, and the carrier registry."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from ordermill.config.rows import ConfigError, collect_config_rows

# The IBAN field. Its code table entry holds the pool of replacement IBANs.
IBAN_FIELD = "15.iban"

# The carrier number (PANR) used in place of numbers that are not in the registry.
FALLBACK_PANR = "970"


@dataclass(frozen=True)
class CodeTables:
    """Allowed values keyed by target `tag.field` (the first value is the default), plus the pool of test IBANs."""

    codes: Mapping[str, tuple[str, ...]]
    iban_pool: tuple[str, ...] = ()

    @classmethod
    def from_table(cls, df: DataFrame) -> "CodeTables":
        code_lists = {
            f"{row.tag}.{row.field}": _drop_nulls(row.codes)
            for row in collect_config_rows(df, "the code tables")
        }
        iban_pool = code_lists.pop(IBAN_FIELD, ())
        return cls(
            {address: codes for address, codes in code_lists.items() if codes},
            iban_pool,
        )


@dataclass(frozen=True)
class Address:
    idx: int
    postcode: str
    town: str
    street: str


@dataclass(frozen=True)
class AddressPool:
    """Replacement addresses used to mask real ones in test deliveries."""

    addresses: tuple[Address, ...]

    @classmethod
    def from_table(cls, df: DataFrame) -> "AddressPool":
        rows = sorted(
            collect_config_rows(df, "the address pool"), key=lambda row: row.idx
        )
        return cls(
            tuple(Address(row.idx, row.postcode, row.town, row.street) for row in rows)
        )


@dataclass(frozen=True)
class Carrier:
    """A paying institution and the carrier numbers (PANRs) it uses."""

    carrier_no: int
    panrs: tuple[str, ...]
    company_no: str | None = None
    short_name: str | None = None
    sector: str | None = None
    locked_panrs: tuple[str, ...] = ()

    @property
    def panr_list(self) -> str:
        return ",".join(self.panrs)


@dataclass(frozen=True)
class CarrierRegistry:
    """Registry of all carriers. A PANR listed by several resolves to the one with the highest `carrier_no`."""

    carriers: tuple[Carrier, ...]
    fallback_panr: str = FALLBACK_PANR

    def __post_init__(self) -> None:
        if self.fallback_panr not in self.by_panr:
            raise ConfigError(
                f"no carrier lists the fallback number {self.fallback_panr}"
            )

    @classmethod
    def from_table(cls, df: DataFrame) -> "CarrierRegistry":
        carriers = (
            Carrier(
                r.carrier_no,
                _drop_nulls(r.panrs),
                r.company_no,
                r.short_name,
                r.sector,
                _drop_nulls(r.locked_panrs),
            )
            for r in collect_config_rows(df, "the carrier registry")
        )
        return cls(tuple(carriers))

    @cached_property
    def by_panr(self) -> dict[str, Carrier]:
        sorted_carriers = sorted(self.carriers, key=lambda carrier: carrier.carrier_no)
        return {panr: carrier for carrier in sorted_carriers for panr in carrier.panrs}

    @property
    def fallback(self) -> Carrier:
        return self.by_panr[self.fallback_panr]

    @property
    def locked_panrs(self) -> list[str]:
        """PANRs locked by their owning carrier, whose pensions must not be reassigned to another PANR."""
        return sorted(
            panr
            for panr, carrier in self.by_panr.items()
            if panr in carrier.locked_panrs
        )

    def listed_or_fallback(self, panr: str | None) -> str:
        return panr if panr in self.by_panr else self.fallback_panr


def _drop_nulls(values: list[str | None] | None) -> tuple[str, ...]:
    return tuple(value for value in values or () if value is not None)
