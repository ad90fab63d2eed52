"""Pseudonyms for personal numbers, dates and addresses that keep their format.

A value is checked (card and account numbers by their check digits, dates by the
calendar, addresses by their ranges) and then replaced by another of the same form,
chosen by a keyed permutation: a Feistel network over the values of that form. Equal
values get equal pseudonyms in every document, different ones stay different, and
whoever holds the key can undo the change.
"""

from __future__ import annotations

import bisect
import datetime
import functools
import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from starkeep.llm.common import map_rows

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

PATTERN = re.compile(
    r"(?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b)"
    r"|(?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))"
    r"|(?P<date>(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}([./])\d{2}\5\d{4})(?![./-]?\d))"
    r"|(?P<phone>\+\d{1,3}[\x20.-]?\(?\d{2,4}\)?(?:[\x20.-]?\d{2,4}){2,4}(?!\d)"
    r"|(?<![\w+-])(?:\(\d{3}\)\x20?|\d{3}[.-])\d{3}[.-]\d{4}(?![\d-]))"
    r"|(?P<ssn>(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-]))"
    r"|(?P<card>(?<![\d.-])\d(?:[\x20-]?\d){12,18}(?![\d-]))"
)
#: Cards are printed in groups of three digits and more.
PRINTED_CARD = re.compile(r"\d{3,}(?:[\x20-]\d{3,})*")
#: Characters of an account number, by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
#: Country codes of telephone numbers with one and two digits; all others have three.
SHORT_CODES = set(
    "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66"
    " 81 82 84 86 90 91 92 93 94 95 98".split()
)
#: A number without a country code is read as one of North America, whose form it has.
HOME_CODE = "1"
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABET = {c: letters for letters in (DIGITS, LOWER, UPPER) for c in letters}

SCHEMA = "doc_id long, text string, replaced array<struct<kind:string,start:long,end:long>>"


def permute(value: int, size: int, key: bytes, form: str) -> int:
    """A keyed permutation of 0 to ``size`` - 1; another one for each ``form``.

    The Feistel network permutes the next even number of bits; a result out of range
    goes through it again until it is in range.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            said = f"{form}:{size}:{turn}:{right}".encode()
            mixed = int.from_bytes(hashlib.blake2b(said, key=key).digest(), "big")
            left, right = right, left ^ (mixed & mask)
        value = left << half | right
        if value < size:
            return value


def permute_characters(text: str, key: bytes, form: str) -> str:
    """Digits stay digits and letters stay letters of their case; all else stays as it is."""
    value, size = 0, 1
    for c in text:
        if letters := ALPHABET.get(c):
            value, size = value * len(letters) + letters.index(c), size * len(letters)
    value, out = permute(value, size, key, form), []
    for c in reversed(text):
        if letters := ALPHABET.get(c):
            value, at = divmod(value, len(letters))
            c = letters[at]
        out.append(c)
    return "".join(reversed(out))


def luhn_sum(digits: str) -> int:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))


def card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_sum(digits) % 10 or len(set(digits)) == 1:
        return None
    body = permute_characters(digits[:-1], key, "card")
    new = iter(body + str(-luhn_sum(body + "0") % 10))
    return re.sub(r"\d", lambda _: next(new), text)


def iban_remainder(number: str) -> int:
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97


def iban(text: str, key: bytes) -> str | None:
    number = text.replace(" ", "")
    if iban_remainder(number) != 1:
        return None
    body = permute_characters(number[4:], key, f"iban {number[:2]}")
    new = iter(f"{number[:2]}{98 - iban_remainder(f'{number[:2]}00{body}'):02}{body}")
    return re.sub(r"\S", lambda _: next(new), text)


@functools.cache
def calendar() -> tuple[list[int], list[int]]:
    """All days up to the 12th of a month, and all later ones, as ordinals."""
    days: tuple[list[int], list[int]] = [], []
    for ordinal in range(FIRST_DAY, LAST_DAY + 1):
        days[datetime.date.fromordinal(ordinal).day > 12].append(ordinal)
    return days


def date(text: str, key: bytes) -> str | None:
    """A day has the same pseudonym however it is written.

    With slashes, the month stands first if the date is valid only so. Days after the 12th become such days, so
    that the new date is read in the same way.
    """
    month_first = text[2] == "/" and int(text[3:5]) > 12
    form = "%Y-%m-%d" if text[4] == "-" else "%m/%d/%Y" if month_first else f"%d{text[2]}%m{text[2]}%Y"
    try:
        day = datetime.datetime.strptime(text, form).date()
    except ValueError:
        return None
    if not FIRST_DAY <= day.toordinal() <= LAST_DAY:
        return None
    days = calendar()[day.day > 12]
    new = permute(bisect.bisect_left(days, day.toordinal()), len(days), key, f"date {day.day > 12}")
    return datetime.date.fromordinal(days[new]).strftime(form)


def ip(text: str, key: bytes) -> str | None:
    parts = [int(part) for part in text.split(".")]
    if max(parts) > 255:
        return None
    new = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip")
    return ".".join(str(part) for part in new.to_bytes(4, "big"))


def phone(text: str, key: bytes) -> str | None:
    """The country code stays; the digits after it change alike, whatever stands between them."""
    digits = re.sub(r"\D", "", text)
    code = HOME_CODE
    if text[0] == "+":
        code = next((digits[:n] for n in (1, 2) if digits[:n] in SHORT_CODES), digits[:3])
        digits = digits[len(code) :]
    new = permute_characters(digits, key, f"phone {code}")
    new = iter(code + new if text[0] == "+" else new)
    return re.sub(r"\d", lambda _: next(new), text)


def email(text: str, key: bytes) -> str | None:
    name, _, host = text.partition("@")
    return f"{permute_characters(name, key, 'email')}@{host}"


def ssn(text: str, key: bytes) -> str | None:
    """Areas run from 001 to 899 without 666, groups from 01 and serial numbers from 0001."""
    area, group, serial = map(int, text.split("-"))
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(permute(value, 898 * 99 * 9999, key, "ssn"), 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


CHANGES = {"email": email, "iban": iban, "ip": ip, "date": date, "phone": phone, "ssn": ssn, "card": card}


def candidates(kind: str, found: str, inside: bool) -> Iterator[str]:
    """What may be the value at the start of ``found``, as a pattern can take in the words or numbers after it.

    ``inside`` tells that it begins within a longer match that was refused.
    """
    if kind == "iban" and (length := IBAN_LENGTHS.get(found[:2])):
        ends = [m.end() for m in re.finditer(r"\S", found)]
        if length < len(ends):
            yield found[: ends[length - 1]]
    if kind != "card" or not inside:
        yield found
    if kind == "card" and (printed := PRINTED_CARD.match(found)):
        for group in reversed(list(re.finditer(r"\d+", printed[0]))):
            if sum(map(str.isdigit, found[: group.end()])) >= 13:
                yield found[: group.end()]


def replace_values(text: str | None, key: bytes) -> tuple[str | None, list[dict]]:
    """The text with pseudonyms, and where the values stood in the given text."""
    if text is None:
        return None, []
    parts, done, at, refused, replaced = [], 0, 0, 0, []
    while m := PATTERN.search(text, at):
        kind, start = next(name for name in CHANGES if m[name] is not None), m.start()
        for value in candidates(kind, m[0], start < refused):
            if (new := CHANGES[kind](value, key)) is not None:
                parts += [text[done:start], new]
                at = done = start + len(value)
                replaced.append({"kind": kind, "start": start, "end": done})
                break
        else:
            # Another value may begin at the next word or number of the match.
            at, refused = start + re.match(r"\w+", m[0]).end(), max(refused, m.end())
    return "".join([*parts, text[done:]]), replaced


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """(doc_id, text, replaced) for each row of ``docs``; a null text stays null.

    ``replaced`` lists kind, start and end (exclusive, in code points) in the given text.
    """
    secret = hashlib.blake2b(key.encode()).digest()

    def work(ids, texts):
        return [ids, *zip(*(replace_values(text, secret) for text in texts), strict=True)]

    return map_rows(docs.select("doc_id", "text"), SCHEMA, work)
