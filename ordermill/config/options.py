"""Conversion settings: rules, record selection and delivery options."""

from dataclasses import dataclass
from datetime import date
from enum import Flag, auto
from functools import cached_property

from pyspark.sql import DataFrame

from ordermill.config.layout import Layout
from ordermill.config.lookups import AddressPool, CarrierRegistry, CodeTables
from ordermill.config.mapping import FieldMapping, FieldRule

DEFAULT_SEED = 42


class Step(Flag):
    """The optional steps of a conversion, in execution order."""

    NONE = 0
    ENFORCE_CODES = auto()
    MASK_IBANS = auto()
    RECOMPUTE_START = auto()
    REPAIR_CARRIERS = auto()
    REKEY = auto()
    MASK_ADDRESSES = auto()
    ALL = (
        ENFORCE_CODES
        | MASK_IBANS
        | RECOMPUTE_START
        | REPAIR_CARRIERS
        | REKEY
        | MASK_ADDRESSES
    )


@dataclass(frozen=True)
class DeliveryOptions:
    """Dates, identifiers and flags for one delivery. Replacement values are deterministic for a given seed."""

    file_date: date = date(2024, 1, 4)
    base_month: date = date(2021, 11, 1)
    shipment_no: int = 1
    delivery_no: int = 1
    # Number and name of the receiving payment service, as written in the header.
    recipient_no: str = "99999999"
    recipient_name: str = "DBP Rente"
    steps: Step = Step.ALL
    rekey_by_birth: bool = False
    all_cases: bool = False
    # Sum the amounts from the source records instead of those in the padded order lines.
    total_source_amounts: bool = False
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class ConversionRules:
    """The configuration of a conversion. A lookup can be omitted if no enabled step uses it."""

    layout: Layout
    mapping: FieldMapping
    carriers: CarrierRegistry | None = None
    codes: CodeTables | None = None
    addresses: AddressPool | None = None

    @cached_property
    def triggers(self) -> dict[str, list[str]]:
        """The target tags that can be emitted, in target order, mapped to the source tags that trigger them."""
        return self.mapping.triggers(self.layout)

    @cached_property
    def targets(self) -> dict[str, FieldRule]:
        """The rules for the target fields that can be emitted, keyed by `tag.field`, in output order."""
        return {
            r.address: r
            for tag in self.triggers
            for r in self.mapping.rules
            if r.tag == tag
        }


@dataclass(frozen=True)
class Selection:
    """Criteria for selecting the stored records to convert into orders.

    `where` is a SQL predicate on the columns of a business view: `run_id`, `ds_id`, `sa_<tag>_<field>`,
    `sa_<tag>_seg_no`, and the FT fields under their unprefixed names. With `multiply`, each combination of a record's
    repeated segments becomes a separate order; otherwise the last segment of each tag is used. `limit` keeps only the
    first N orders, for a trial delivery. `tags` converts only FT and the given segments, as a view over them would.
    `keys` restricts the selection to the `run_id` and `ds_id` pairs in a DataFrame of any size, ignoring duplicates.
    """

    where: str = "true"
    multiply: bool = True
    limit: int | None = None
    tags: tuple[str, ...] | None = None
    keys: DataFrame | None = None

    def __str__(self) -> str:
        limit = "" if self.limit is None else f" LIMIT {self.limit}"
        tags = "" if self.tags is None else f" -- segments {', '.join(self.tags)}"
        keys = "" if self.keys is None else " -- among a table of keys"
        return self.where + limit + tags + keys


@dataclass(frozen=True)
class ViewQuery:
    """A SELECT on the store's saved views. Each result row becomes an order, preserving values and row order."""

    text: str

    def __str__(self) -> str:
        return self.text


# The default selection: transaction type 21 with no one-off payment, back payment or withholding segment.
REGULAR_TYPE = "21"
ONE_OFF_TAGS = ("71", "72", "74")
REGULAR_PAYMENTS = Selection(
    " AND ".join(
        [
            f"voat = '{REGULAR_TYPE}'",
            *(f"sa_{tag}_seg_no IS NULL" for tag in ONE_OFF_TAGS),
        ]
    )
)
