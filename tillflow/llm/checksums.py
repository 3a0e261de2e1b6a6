"""Validators that confirm regex matches for card numbers, IBANs, IP addresses and other PII."""

import ipaddress
import re

_NOT_DIGITS = re.compile(r"[^0-9]")


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return _NOT_DIGITS.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum used by payment cards (ISO/IEC 7812)."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_card(text: str, min_digits: int = 14) -> bool:
    """Check whether the text has ``min_digits`` to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    return min_digits <= len(digits) <= 19 and passes_luhn(digits)


def is_iban(text: str) -> bool:
    """Check whether an IBAN has a valid length and passes the mod-97 check (ISO 13616)."""
    compact = text.replace(" ", "")
    digits = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(digits) % 97 == 1


def is_ipv4(text: str) -> bool:
    """Check whether every octet is at most 255, ignoring leading zeros."""
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    """Check for an IPv6 address with at least three groups; shorter matches are usually source code."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def is_phone(text: str) -> bool:
    """Check whether the text has 10 to 15 digits."""
    return 10 <= len(extract_digits(text)) <= 15


def is_ssn(text: str) -> bool:
    """Check whether a US Social Security number is within the issued ranges."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def looks_random(text: str) -> bool:
    """Check for a likely generated key: digits and non-digits, with at least 10 distinct characters."""
    return 0 < len(extract_digits(text)) < len(text) and len(set(text)) >= 10
