"""Format-preserving pseudonymisation of personal data (PII), using only Spark built-in functions.

Each value is matched by a regex, validated, and permuted among the valid values of its format using
a secret key. Equal values get the same pseudonym across documents and runs, distinct values never
collide, and no lookup table is stored or shuffled. The mapping is reversible with the key.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiledger.llm.expressions import let, total
from epiledger.llm.feistel import Feistel

# Dates from 1900 to 2099 are permuted: 73,049 days = 17 * 4,297.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)

# Dates are parsed with the first matching layout, so dd/MM/yyyy only applies from the 13th onwards.
_DAY_FIRST_SLASH_LAYOUT = "dd/MM/yyyy"
DATE_LAYOUTS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd.MM.yyyy",
    "MM/dd/yyyy",
    _DAY_FIRST_SLASH_LAYOUT,
    "d MMMM yyyy",
    "MMMM d, yyyy",
)
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_DATE_FIELDS = {
    "yyyy": r"(?:19|20)\d\d",
    "MMMM": _MONTHS,
    "MM": "0[1-9]|1[0-2]",
    "dd": r"\d\d",
    "d": r"\d\d?",
}
# Each step has a 3 in 5 chance of reaching a day after the 12th; the odds that all fail are about
# 1 in 10^25.
_MAX_CYCLE_WALK_STEPS = 64

# Exclude caseless scripts such as Chinese, which do not put spaces around values.
_WORD_CHARACTER = r"[\p{LC}\p{N}]"
_LETTERS_AND_DIGITS = (
    digits,
    ascii_lowercase,
    ascii_uppercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
    "АБВГДЕЁЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
)
_HEX_PRESERVING_ALPHABETS = (
    digits,
    "abcdef",
    "ABCDEF",
    ascii_lowercase[6:],
    ascii_uppercase[6:],
)
_SECRET_LABEL = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
_SPACED_ACCOUNT = r" [0-9A-Z]{4}(?: \d{4}){1,6}(?: \d{1,3})?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}+"


@dataclass(frozen=True)
class Format:
    """A PII type with its Java regex and pseudonym function, which returns null if invalid."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Feistel], Column]


def pseudonymise(docs: DataFrame, key: str, restore: bool = False) -> DataFrame:
    """Replace PII with pseudonyms, returning `doc_id`, `text`, `n_replaced` and `kinds` per row.

    See `FORMATS` for the supported types. Everything else is unchanged, including numbers that
    fail validation. Only dates with a month name can change length, as their day has no leading
    zero. The mapping is consistent across formatting: cards with or without spaces, and dates in
    any of the `DATE_LAYOUTS` except day/month/year, which is only consistent within that layout.
    Set `restore` to recover the original values. Subkeys appear in the query plan, so protect
    plans and event logs as you would the key.

    Each row is processed independently and in full, so null or duplicate ids and other columns
    have no effect. Null or empty text is returned unchanged. Empty input returns no rows.
    """
    if not key:
        raise ValueError("the key must not be empty")
    text = F.col("text")
    any_format = "|".join(f"(?:{format_.pattern})" for format_ in FORMATS)
    end_boundary = rf"(?!{_WORD_CHARACTER})|(?=T\d\d:)"
    pii_pattern = f"(?<!{_WORD_CHARACTER})(?:{any_format})(?:{end_boundary})"

    def build_replacement(value: Column) -> Column:
        def try_format(format_: Format) -> Column:
            pseudonym = format_.pseudonym(value, Feistel(key, format_.name, restore))
            candidate = F.struct(
                F.lit(format_.name).alias("kind"), pseudonym.alias("pseudonym")
            )
            return F.when(value.rlike(f"^(?:{format_.pattern})$"), candidate)

        return F.struct(
            value.alias("value"), F.coalesce(*map(try_format, FORMATS)).alias("new")
        )

    def apply_replacements(matches: Column) -> Column:
        replacements = F.transform(
            matches, lambda x: F.coalesce(x["new"]["pseudonym"], x["value"])
        )
        new_text = _interleave(F.split(text, pii_pattern), replacements)
        kinds = F.filter(matches["new"], lambda x: x["pseudonym"].isNotNull())["kind"]
        return F.struct(
            F.when(F.size(kinds) > 0, new_text).otherwise(text).alias("text"),
            F.size(kinds).cast("bigint").alias("n_replaced"),
            F.sort_array(F.array_distinct(kinds)).alias("kinds"),
        )

    values = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pii_pattern), 0)
    result = let(F.transform(values, build_replacement), apply_replacements)
    return docs.select("doc_id", "text").select("doc_id", F.inline(F.array(result)))


def _pseudonymise_card(value: Column, permute: Feistel) -> Column:
    """Permute a card number, keeping the first (network) digit and recomputing the check digit."""

    def with_check_digit(body: Column) -> Column:
        return F.concat(
            body, F.pmod(-_luhn_sum(F.concat(body, F.lit("0"))), 10).cast("string")
        )

    body = _permute_part(
        F.left(value, F.length(value) - 1), r"^(\d)(.*)()$", [digits], permute
    )
    return F.when(_luhn_sum(value) % 10 == 0, let(body, with_check_digit))


def _pseudonymise_iban(value: Column, permute: Feistel) -> Column:
    """Permute an IBAN, keeping the country code and recomputing the two check digits."""
    country = F.left(value, F.lit(2))

    def with_check_digits(account: Column) -> Column:
        symbols = F.regexp_extract_all(
            F.concat(account, country, F.lit("00")), F.lit(r"\w"), 0
        )
        numbers = F.transform(
            symbols, lambda symbol: F.conv(symbol, 36, 10).cast("int")
        )
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        return F.concat(country, F.format_string("%02d", 98 - remainder), account)

    account = value.substr(F.lit(5), F.length(value))
    new_account = _permute_characters(account, [digits, ascii_uppercase], permute)
    return F.when(
        with_check_digits(account) == value, let(new_account, with_check_digits)
    )


def _pseudonymise_phone(value: Column, permute: Feistel) -> Column:
    """Permute at most the last ten digits, so numbers match with or without a country code."""
    return _permute_part(
        value, r"^((?:\+\d)?.*?)((?:\d\D*){1,10})()$", [digits], permute
    )


def _pseudonymise_ssn(value: Column, permute: Feistel) -> Column:
    """Permute a valid SSN: every part must be nonzero, and the area below 900 and not 666."""
    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    symbols = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return F.when(is_valid, let(permute(symbols, F.lit([898, 99, 9999])), format_ssn))


def _pseudonymise_ipv4(value: Column, permute: Feistel) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = F.split(value, r"\.")
    lower_bounds, radices = (
        F.transform(octets, lambda octet: F.lit(by_length)[F.length(octet) - 1])
        for by_length in ([0, 10, 100], [10, 90, 156])
    )
    symbols = F.zip_with(
        octets, lower_bounds, lambda octet, low: octet.cast("int") - low
    )
    new_octets = F.zip_with(
        permute(symbols, radices), lower_bounds, lambda symbol, low: symbol + low
    )
    return F.array_join(new_octets.cast("array<string>"), ".")


def _pseudonymise_ipv6(value: Column, permute: Feistel) -> Column:
    return _permute_characters(value, _HEX_PRESERVING_ALPHABETS, permute)


def _pseudonymise_date(value: Column, permute: Feistel) -> Column:
    """Map a valid date to another date in the same layout.

    A dd/MM/yyyy date is permuted repeatedly until its day cannot be mistaken for a month. This
    cycle walking restricts the permutation to unambiguous dates (Black and Rogaway, "Ciphers with
    Arbitrary Finite Domains", 2002).
    """

    def permute_and_format(parsed: Column) -> Column:
        def cycle_walk(day: Column, step: Column) -> Column:
            is_ambiguous = (parsed["layout"] == _DAY_FIRST_SLASH_LAYOUT) & (
                F.day(day) <= 12
            )
            return F.when(
                (step == 1) | is_ambiguous, _permute_day(day, permute)
            ).otherwise(day)

        day = F.aggregate(
            F.sequence(F.lit(1), F.lit(_MAX_CYCLE_WALK_STEPS)),
            parsed["day"],
            cycle_walk,
        )
        return F.when(
            parsed["day"].isNotNull(),
            F.call_function("date_format", day, parsed["layout"]),
        )

    return let(
        F.coalesce(*(_parse_date(value, layout) for layout in DATE_LAYOUTS)),
        permute_and_format,
    )


def _date_pattern(layout: str) -> str:
    """Build the regex for a date layout, with one capture group per field."""
    return re.sub(
        "[yMd]+", lambda field: f"({_DATE_FIELDS[field[0]]})", re.escape(layout)
    )


def _parse_date(value: Column, layout: str) -> Column:
    """Parse a value into a struct of `layout` and `day`, or null if it does not match the layout.

    `day` is null if the value matches but is not a valid calendar date.
    """
    pattern = f"^{_date_pattern(layout)}$"
    fields = {
        field[0]: F.regexp_extract(value, pattern, group)
        for group, field in enumerate(re.findall("[yMd]+", layout), 1)
    }
    if "MMMM" in layout:
        fields["M"] = F.array_position(F.lit(_MONTHS.split("|")), fields["M"]).cast(
            "string"
        )
    day = F.concat_ws("-", fields["y"], fields["M"], fields["d"]).try_cast("date")
    return F.when(
        value.rlike(pattern), F.struct(F.lit(layout).alias("layout"), day.alias("day"))
    )


def _permute_day(day: Column, permute: Feistel) -> Column:
    first_day = F.lit(_FIRST_DAY).cast("date")
    radix = _DAY_RADICES[1]
    offset = F.datediff(day, first_day)
    symbols = permute(
        F.array(F.floor(offset / radix), offset % radix), F.lit(list(_DAY_RADICES))
    )
    return let(
        symbols,
        lambda permuted: F.date_add(first_day, permuted[0] * radix + permuted[1]),
    )


def _pseudonymise_email(value: Column, permute: Feistel) -> Column:
    """Permute digits and Latin, Greek and Cyrillic letters, preserving the top-level domain."""
    return _permute_part(value, r"^()(.*)(\.[^.]*)$", _LETTERS_AND_DIGITS, permute)


def _pseudonymise_secret(value: Column, permute: Feistel) -> Column:
    """Permute a secret, preserving its label or prefix. Hexadecimal secrets remain hexadecimal."""
    return _permute_part(
        value, f"^(AKIA|{_SECRET_LABEL})(.*)()$", _HEX_PRESERVING_ALPHABETS, permute
    )


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    return total(
        F.transform(
            F.reverse(F.regexp_extract_all(number, F.lit(r"\d"), 0)), weight_digit
        )
    )


def _permute_part(
    value: Column, pattern: str, alphabets: Sequence[str], permute: Feistel
) -> Column:
    """Permute the second of the pattern's three capture groups."""
    prefix, middle, suffix = (
        F.regexp_extract(value, pattern, group) for group in (1, 2, 3)
    )
    return F.concat(prefix, _permute_characters(middle, alphabets, permute), suffix)


def _permute_characters(
    value: Column, alphabets: Sequence[str], permute: Feistel
) -> Column:
    """Jointly permute characters, each within its own alphabet, leaving all others unchanged."""
    char_class = f"[{''.join(alphabets)}]"

    def encode(character: Column) -> Column:
        alphabet = F.filter(
            F.lit(list(alphabets)), lambda letters: letters.contains(character)
        )[0]
        return F.struct(
            alphabet.alias("alphabet"),
            F.length(alphabet).alias("radix"),
            (F.instr(alphabet, character) - 1).alias("symbol"),
        )

    def permute_and_decode(encoded: Column) -> Column:
        characters = F.zip_with(
            encoded["alphabet"],
            permute(encoded["symbol"], encoded["radix"]),
            lambda alphabet, symbol: alphabet.substr(symbol + 1, F.lit(1)),
        )
        return _interleave(F.split(value, char_class), characters)

    return let(
        F.transform(F.regexp_extract_all(value, F.lit(char_class), 0), encode),
        permute_and_decode,
    )


def _interleave(gaps: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, values, lambda gap, x: F.concat_ws("", gap, x)), ""
    )


# If several patterns match at the same position, the first one listed takes precedence.
FORMATS = (
    Format(
        "email",
        r"[\p{LC}\d._%+-]{1,64}+@(?:[\p{LC}\d-]{1,63}\.){1,8}\p{LC}{2,24}",
        _pseudonymise_email,
    ),
    Format(
        "secret",
        rf"AKIA[0-9A-Z]{{16}}|{_SECRET_LABEL}(?=[A-Za-z_-]*+\d)[\w-]{{8,}}+",
        _pseudonymise_secret,
    ),
    Format(
        "iban",
        rf"[A-Z]{{2}}\d\d(?:[0-9A-Z]{{11,30}}|{_SPACED_ACCOUNT})",
        _pseudonymise_iban,
    ),
    Format(
        "ip_address",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        _pseudonymise_ipv4,
    ),
    Format(
        "ipv6_address",
        f"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
        _pseudonymise_ipv6,
    ),
    Format(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymise_card,
    ),
    Format("date", "|".join(map(_date_pattern, DATE_LAYOUTS)), _pseudonymise_date),
    Format("social_security_number", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    Format(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{8,15}|\+\d{1,3}[ -]\d(?:[ -]?\d){6,11}(?![./-]\d)",
        _pseudonymise_phone,
    ),
)
