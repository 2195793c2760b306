"""SQL expressions for IBANs and pension keys."""

from ordermill.functions.text import ascii_upper, matches, right_align

PENSION_KEY_WIDTH = 17

# Components of a generated pension number: the placeholder birth date and initial, the initials that are replaced
# by the placeholder, and the sex codes.
PLACEHOLDER_BIRTH_DATE = "19690000"
PLACEHOLDER_INITIAL = "A"
REPLACED_INITIALS = "+="
MALE_CODE = "05"
DEFAULT_SEX_CODE = "55"
NAMELESS_CODE = "00"
MALE_SALUTATION = "1"


def normalize_iban(iban: str) -> str:
    """Normalize an IBAN for comparison by trimming trailing spaces and uppercasing ASCII letters."""
    return ascii_upper(f"rtrim({iban})")


def is_valid_iban(iban: str) -> str:
    """Check that the value has the IBAN format and passes the ISO 13616 mod-97 checksum."""
    rotated_chars = (
        f"regexp_extract_all(concat(substr({iban}, 5), substr({iban}, 1, 4)), '.', 0)"
    )
    mod97_step = "if(symbol < 'A', rest * 10 + ascii(symbol) - 48, rest * 100 + ascii(symbol) - 55) % 97"
    remainder = f"aggregate({rotated_chars}, 0, (rest, symbol) -> {mod97_step})"
    return f"({matches(iban, '[A-Z]{2}[0-9]{2}[A-Z0-9]+')} AND {remainder} = 1)"


def parse_pension_key(text: str) -> str:
    """Extract the uppercased pension key from the end of manually entered text, or null if the text is too short."""
    without_spaces = f"replace({text}, ' ', '')"
    key = ascii_upper(f"substr({without_spaces}, -{PENSION_KEY_WIDTH})")
    return f"if(length({without_spaces}) >= {PENSION_KEY_WIDTH}, {key}, NULL)"


def normalize_pension_key(panr: str, prnr: str) -> str:
    """Build a pension key in the format of `parse_pension_key`.

    A key that is truncated or contains a space never matches a parsed key.
    """
    return ascii_upper(f"concat({panr}, {prnr})")


def generate_pension_number(
    surname: str, seq: str, birth_date: str = "NULL", salutation: str = "NULL"
) -> str:
    """Generate a test pension number from the birth date, initial, sex code and last three digits of `seq`.

    If `birth_date` and `salutation` are omitted, placeholders are used so that neither is exposed. Numbers may repeat
    every 1,000 orders.
    """
    replacement_chars = PLACEHOLDER_INITIAL * len(REPLACED_INITIALS)
    initial = f"translate(rpad({surname}, 1, ' '), '{REPLACED_INITIALS}', '{replacement_chars}')"
    sex_code = (
        f"if({salutation} = '{MALE_SALUTATION}', '{MALE_CODE}', '{DEFAULT_SEX_CODE}')"
    )
    person_code = f"coalesce(concat({initial}, {sex_code}), '{PLACEHOLDER_INITIAL}{NAMELESS_CODE}')"
    return f"concat(coalesce({birth_date}, '{PLACEHOLDER_BIRTH_DATE}'), {person_code}, {right_align(seq, 3, '0')})"
