"""Column expressions that validate the checksums of card, account and insurance numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from marketweave.llm.columns import let, total

# Lookup table: the digit sum of 2 * d for each digit d.
_LUHN_DOUBLED_DIGITS = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]


def extract_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether a non-empty digit string passes the Luhn checksum."""
    values = split(reverse(digits), "").cast("array<int>")
    weighted = transform(
        values,
        lambda digit, i: when(i % 2 == 0, digit).otherwise(
            lit(_LUHN_DOUBLED_DIGITS)[digit]
        ),
    )
    return total(weighted) % 10 == 0


def mod_97(code: Column) -> Column:
    """Return an alphanumeric code of any length modulo 97, reading A to Z as 10 to 35."""
    values = transform(split(code, ""), lambda char: conv(char, 36, 10).cast("int"))
    return aggregate(
        values,
        lit(0),
        lambda acc, value: (acc * when(value < 10, 10).otherwise(100) + value) % 97,
    )


def is_iban(text: Column) -> Column:
    """Validate the IBAN checksum: 1 modulo 97 after moving the first four characters to the end."""
    return mod_97(regexp_replace(translate(text, " ", ""), "^(....)(.*)", "$2$1")) == 1


def is_french_insurance_number(text: Column) -> Column:
    """Validate the French NIR checksum: the first 13 digits modulo 97 plus the last 2 equal 97."""
    return let(
        extract_digits(text),
        lambda digits: mod_97(digits.substr(1, 13)) + digits.substr(14, 2).cast("int")
        == 97,
    )
