"""Mask IBANs, addresses and pension numbers so that a test delivery cannot pay or contact a real person.

This is masking, not anonymisation: names and birth data are retained. Sampling is deterministic and depends only on
the seed and the record's key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermill.config.addresses import (
    ADDRESS_SPANS,
    HOUSE_NUMBERS,
    PARTIES,
    STREET_SPANS,
    TOWN_SPANS,
)
from ordermill.config.layout import OPENING_TAG, Field, Layout
from ordermill.config.lookups import IBAN_FIELD, AddressPool, CodeTables
from ordermill.config.mapping import FieldMapping
from ordermill.config.options import ConversionRules, Step
from ordermill.config.rows import ConfigError
from ordermill.functions.draws import draw_distinct, draw_from
from ordermill.functions.fields import has_any
from ordermill.functions.keys import generate_pension_number
from ordermill.functions.sql import array_of, comma_join, literal, alias_columns, is_in
from ordermill.functions.text import blank_filled, is_blank, right_align
from ordermill.operators.decoding import RECORD_KEY
from ordermill.operators.mapping import overwrite_fields, target_value
from ordermill.operators.ordering import running_sums
from ordermill.operators.records import (
    REFERENCED_PENSION_FIELDS,
    PENSION_FIELDS,
    record_shapes,
    extract_record_fields,
)
from ordermill.operators.skew import salted_join

TARGET_IBAN_WIDTH = 34
SURNAME_FIELDS = ("11.zuname", "36B.zuname", "36E.zuname")
PSEUDONYM_PREFIX, PSEUDONYM_DIGITS = "T", 13


def mask_ibans(orders: DataFrame, rules: ConversionRules, seed: int) -> DataFrame:
    """Replace each mapped order's IBAN with one from the pool. Blank IBANs stay blank."""
    iban = target_value(rules, IBAN_FIELD)
    return overwrite_fields(
        orders, rules, {IBAN_FIELD: _mask_iban(iban, rules.codes, seed)}
    )


def mask_addresses(orders: DataFrame, rules: ConversionRules, seed: int) -> DataFrame:
    """Assign each party of a mapped order a distinct address from the pool."""
    address_by_party = dict(zip(PARTIES, _sample_addresses(rules.addresses, seed)))
    address_by_tag = {
        tag: address
        for party, address in address_by_party.items()
        for tag in (party.town_tag, party.street_tag)
    }
    values = {
        field.address: address_by_tag[field.tag][part]
        for field, part in address_fields(rules.mapping)
    }
    return overwrite_fields(orders, rules, values)


def rekey(
    orders: DataFrame, rules: ConversionRules, by_birth: bool = False
) -> DataFrame:
    """Assign new pension numbers to numbered, mapped orders. `by_birth` uses the real birth date and salutation."""
    person_fields = (
        ("12.geburtsdatumBerechtigterGBDTBC", "11.anredeschluesselANREDSC")
        if by_birth
        else ()
    )
    surname = target_value(rules, "11.zunameZUNAME")
    pension_number = generate_pension_number(
        surname, "seq", *(target_value(rules, address) for address in person_fields)
    )
    return overwrite_fields(orders, rules, {"FT.prnr": pension_number})


def address_fields(mapping: FieldMapping) -> list[tuple[Field, str]]:
    """Return the target fields that hold addresses, each paired with the name of its address part.

    Raises `ConfigError` if an address segment has unexpected field boundaries, as part of a real address would leak.
    """
    field_parts = []
    for segment in mapping.layout.segments:
        fields_by_span = {(field.start, field.width): field for field in segment.fields}
        for part, span in ADDRESS_SPANS.get(segment.tag, {}).items():
            if span not in fields_by_span:
                raise ConfigError(
                    f"segment {segment.tag} needs the {part} at {span.start}, {span.width} wide"
                )
            field_parts.append((fields_by_span[span], part))
    return field_parts


def get_randomized_fields(mapping: FieldMapping, steps: Step = Step.ALL) -> list[Field]:
    """Return the target fields that the given steps fill with random values."""
    fields = (
        [field for field, _ in address_fields(mapping)]
        if Step.MASK_ADDRESSES in steps
        else []
    )
    if Step.MASK_IBANS in steps and (iban := mapping.layout.find(IBAN_FIELD)):
        fields.append(iban)
    return fields


def build_iban_masks(
    segments: DataFrame, layout: Layout, codes: CodeTables, seed: int
) -> DataFrame:
    """Return the original IBAN and its `mask_ibans` replacement for each stored record that has an account."""
    masked_iban = blank_filled(_mask_iban("iban_old", codes, seed), TARGET_IBAN_WIDTH)
    accounts_df = extract_record_fields(segments, layout, iban_old=IBAN_FIELD).filter(
        "iban_old IS NOT NULL"
    )
    return accounts_df.selectExpr(
        "*", f"NOT {is_blank('iban_old')} AS masked", f"{masked_iban} AS iban_new"
    )


def build_address_masks(segments: DataFrame, pool: AddressPool, seed: int) -> DataFrame:
    """Return the address that `mask_addresses` assigns to each party of each stored record."""
    party_exprs = [
        alias_columns(
            {
                "party": literal(party.name),
                "has_town": has_any(party.town_sources),
                "has_street": has_any(party.street_sources),
                **address,
            }
        )
        for party, address in zip(PARTIES, _sample_addresses(pool, seed))
    ]
    part_exprs = {
        part: f"if({flag_col}, {blank_filled(part, span.width)}, NULL)"
        for flag_col, spans in (("has_town", TOWN_SPANS), ("has_street", STREET_SPANS))
        for part, span in spans.items()
    }
    tags = [
        OPENING_TAG,
        *(
            tag
            for party in PARTIES
            for tag in party.town_sources + party.street_sources
        ),
    ]
    return (
        record_shapes(segments.filter(is_in("tag", tags)))
        .selectExpr(
            *RECORD_KEY,
            f"inline(array({comma_join(f'struct({comma_join(exprs)})' for exprs in party_exprs)}))",
        )
        .filter("has_town OR has_street")
        .selectExpr(
            *RECORD_KEY,
            "party",
            "has_town",
            "has_street",
            "bigint(idx) AS pool_idx",
            *alias_columns(part_exprs),
        )
    )


def generate_pension_numbers(segments: DataFrame, layout: Layout) -> DataFrame:
    """Return both variants of the pension number that `rekey` assigns if all stored records form one delivery."""
    surname_cols = {f"surname_{i}": address for i, address in enumerate(SURNAME_FIELDS)}
    people_df = extract_record_fields(
        segments,
        layout,
        prnr_old="FT.prnr",
        born="12.gebdat",
        salutation="11.anrede",
        **surname_cols,
    )
    people_df = people_df.selectExpr(
        *RECORD_KEY,
        "prnr_old",
        "salutation",
        f"substr(coalesce({comma_join(surname_cols)}), 1, 1) AS initial",
        "lpad(replace(born, ' ', '0'), 8, '0') AS born",
    )
    return running_sums(people_df, [], RECORD_KEY, seq="1").selectExpr(
        *RECORD_KEY,
        "seq",
        "prnr_old",
        f"{generate_pension_number('initial', 'seq')} AS prnr_new",
        f"{generate_pension_number('initial', 'seq', 'born', 'salutation')} AS prnr_by_birth",
    )


def extract_pension_references(segments: DataFrame, layout: Layout) -> DataFrame:
    """Return a row for each stored record's own pension (`is_own`) and for the one its cessation note references."""
    records = extract_record_fields(
        segments, layout, **PENSION_FIELDS, **REFERENCED_PENSION_FIELDS, iban=IBAN_FIELD
    )
    return records.selectExpr(
        *RECORD_KEY,
        f"NOT {is_blank('iban')} AS has_account",
        "stack(2, true, panr, prnr, false, named_panr, named_prnr) AS (is_own, panr, prnr)",
    ).filter("panr IS NOT NULL")


def assign_pension_pseudonyms(references_df: DataFrame) -> DataFrame:
    """Assign a `pseudonym` to each distinct pension. Keys are numbered sequentially, so pseudonyms cannot collide."""
    numbered_df = running_sums(
        references_df.select(*PENSION_FIELDS).distinct(),
        [],
        list(PENSION_FIELDS),
        number="1",
    )
    pseudonym = (
        f"concat('{PSEUDONYM_PREFIX}', {right_align('number', PSEUDONYM_DIGITS, '0')})"
    )
    return numbered_df.selectExpr(*PENSION_FIELDS, f"{pseudonym} AS pseudonym")


def build_consistent_masks(
    references_df: DataFrame,
    pseudonyms_df: DataFrame,
    codes: CodeTables,
    pool: AddressPool,
    seed: int,
) -> DataFrame:
    """Return, per record, the masked number, IBAN and address of its pension, and that of the replaced pension's number."""
    pension_key = list(PENSION_FIELDS)
    iban = f"if(has_account, {_sample_iban(codes, seed, pension_key)}, NULL)"
    pool_idx = draw_from(
        [address.idx for address in pool.addresses], seed, "address", pension_key
    )
    return (
        salted_join(references_df, pseudonyms_df, pension_key, RECORD_KEY)
        .groupBy(*RECORD_KEY)
        .agg(
            expr("max(pseudonym) FILTER (WHERE is_own) AS prnr_new"),
            expr("max(pseudonym) FILTER (WHERE NOT is_own) AS replaced_prnr_new"),
            expr(f"max({iban}) FILTER (WHERE is_own) AS iban_new"),
            expr(f"max(bigint({pool_idx})) FILTER (WHERE is_own) AS pool_idx"),
        )
    )


def _mask_iban(iban: str, codes: CodeTables, seed: int) -> str:
    return f"if({is_blank(iban)}, '', {_sample_iban(codes, seed, RECORD_KEY)})"


def _sample_iban(codes: CodeTables, seed: int, key_cols: Sequence[str]) -> str:
    if not codes.iban_pool:
        raise ConfigError("the code tables hold no pool of replacement IBANs")
    return draw_from(codes.iban_pool, seed, "iban", key_cols)


def _sample_addresses(pool: AddressPool, seed: int) -> list[dict[str, str]]:
    """Return SQL for the parts of one pool address per party, sampled without replacement within a record."""
    if len(pool.addresses) < len(PARTIES):
        raise ConfigError(f"the address pool needs at least {len(PARTIES)} addresses")
    part_arrays = {
        part: array_of(getattr(address, part) for address in pool.addresses)
        for part in ("idx", "postcode", "town", "street")
    }
    indices = draw_distinct(
        len(PARTIES), len(pool.addresses), seed, "address", RECORD_KEY
    )
    return [
        {
            **{part: f"{values}[{index}]" for part, values in part_arrays.items()},
            "house_no": draw_from(
                HOUSE_NUMBERS, seed, f"house:{party.name}", RECORD_KEY
            ),
        }
        for party, index in zip(PARTIES, indices)
    ]
