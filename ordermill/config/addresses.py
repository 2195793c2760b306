"""Positions of address fields in source records and order lines."""

from typing import NamedTuple

from ordermill.config.layout import Span


class Party(NamedTuple):
    """A party to an order, with the target and source tags of its town and street segments."""

    name: str
    town_tag: str
    street_tag: str
    town_sources: tuple[str, ...]
    street_sources: tuple[str, ...]


PARTIES = (
    Party("payee", "13", "14", ("13", "38B", "38E"), ("14",)),
    Party("beneficiary", "B3", "B4", ("B7",), ("B8",)),
    Party("notice", "M3", "M4", ("M7",), ("M8",)),
)

# Offsets and widths of the address components in the town and street segments.
TOWN_SPANS = {"postcode": Span(6, 10), "town": Span(16, 34)}
STREET_SPANS = {"street": Span(2, 33), "house_no": Span(35, 9)}

ADDRESS_SPANS = {
    **{party.town_tag: TOWN_SPANS for party in PARTIES},
    **{party.street_tag: STREET_SPANS for party in PARTIES},
}

HOUSE_NUMBERS = ("1", "2", "3", "4")
