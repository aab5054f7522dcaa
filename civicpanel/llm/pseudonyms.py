"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass their own check (card checksum, account checksum,
address range, calendar) are replaced by other valid ones of the same form. The
replacement is a keyed permutation, so a value gets the same pseudonym in every
document and two values never share one, and without the key there is no way
back. Separators, country codes and lengths stay.
"""

from __future__ import annotations

import datetime
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpanel.llm.feistel import permute, permute_digits

EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]++@(?:[\w-]+\.)+[A-Za-z]{2,}")
ACCOUNT = re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
NUMBER = re.compile(r"(?<![\w@])(?<!\d[.-])(?:\+|\()?\d[\d ().:/-]*\d(?:(?![\w@])|(?=T\d\d:\d\d))")
ADDRESS = re.compile(r"(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})")
DATES = (("%Y-%m-%d", re.compile(r"\d{4}-\d{2}-\d{2}")), ("%d.%m.%Y", re.compile(r"\d{2}\.\d{2}\.\d{4}")),
         ("%m/%d/%Y", re.compile(r"\d{2}/\d{2}/\d{4}")), ("%Y/%m/%d", re.compile(r"\d{4}/\d{2}/\d{2}")))
PHONE = re.compile(r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|\(\d{3}\) ?\d{3}[ .-]\d{4}"
                   r"|\d{3}[.-]\d{3}[.-]\d{4}")
SOCIAL = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}")
#: country calling codes: 1 and 7 have one digit, these two, all others three
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
#: what may stand in a row of numbers, each with its own end; a phone number stops before another kind
_DATE = "|".join(pattern.pattern for _, pattern in DATES)
_CARD = r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5}|\d{13,19}"
_OTHER = rf"(?! (?:{_DATE}|\d{{1,3}}(?:\.\d{{1,3}}){{3}}|\d{{4}}(?: \d{{4}}){{3}}|\d{{13,19}})(?!\d))"
IN_ROW = (*(re.compile(rf"(?:{form})(?!\d|\.\d)") for form in (_CARD, _DATE, ADDRESS.pattern)),
          re.compile(rf"(?:{SOCIAL.pattern})(?!\d|[.-]\d)"),
          re.compile(r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d|[.-]\d)"),
          re.compile(rf"(?:{PHONE.pattern.replace('(?:[ .-]?', f'(?:{_OTHER}[ .-]?')})(?!\d|[.-]\d)"))
ROW_START = re.compile(r"(?<!\d)(?:\+|\()?\d")
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()
KINDS = ("email", "account", "card", "phone", "social", "address", "date")


def checksum_digit(digits: str) -> str:
    """The digit that makes ``digits`` followed by it a valid card number."""
    total = sum(d if at % 2 else (2 * d - 9 if d > 4 else 2 * d)
                for at, d in enumerate(map(int, reversed(digits))))
    return str(-total % 10)


def _fill(form: str, digits: str) -> str:
    """``form`` with its digits replaced in order."""
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), form)


def _account_remainder(account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _account(found: str, key: str) -> str | None:
    plain = found.replace(" ", "")
    if not 15 <= len(plain) <= 34 or _account_remainder(plain) != 1:
        return None
    body = re.sub(r"\d+", lambda m: permute_digits(m[0], f"{key}|{plain[:2]}|{m.start()}"), plain[4:])
    check = 98 - _account_remainder(f"{plain[:2]}00{body}")
    left = iter(f"{plain[:2]}{check:02d}{body}")
    return "".join(c if c == " " else next(left) for c in found)


def _number(found: str, key: str) -> tuple[str, str] | None:
    """Kind and pseudonym of a number that passes the check of its kind."""
    digits = re.sub(r"\D", "", found)
    if (m := ADDRESS.fullmatch(found)) and all(int(x) < 256 for x in m.groups()):
        value = int.from_bytes(bytes(map(int, m.groups())))
        return "address", ".".join(map(str, int(permute(value, 1 << 32, f"{key}|address")[0]).to_bytes(4)))
    for form, pattern in DATES:
        if pattern.fullmatch(found):
            try:
                day = datetime.datetime.strptime(found, form).date().toordinal()
            except ValueError:
                return None
            if not FIRST_DAY <= day <= LAST_DAY:
                return None
            moved = int(permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, f"{key}|date")[0])
            return "date", datetime.date.fromordinal(FIRST_DAY + moved).strftime(form)
    if SOCIAL.fullmatch(found):
        area, group, serial = int(found[:3]), int(found[4:6]), int(found[7:])
        area -= 1 + (area > 666)  # 898 valid areas: 001-899 without 666
        value = int(permute((area * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, f"{key}|social")[0])
        area, rest = divmod(value, 99 * 9999)
        area += 1
        return "social", f"{area + (area >= 666):03d}-{rest // 9999 + 1:02d}-{rest % 9999 + 1:04d}"
    if (13 <= len(digits) <= 19 and re.fullmatch(r"\d+(?:[ -]\d+)*", found)
            and checksum_digit(digits[:-1]) == digits[-1]):
        body = digits[0] + permute_digits(digits[1:-1], f"{key}|card|{digits[0]}")
        return "card", _fill(found, body + checksum_digit(body))
    if PHONE.fullmatch(found) and 10 <= len(digits) <= 15:
        country = len(m[0]) - 1 if (m := COUNTRY.match(found)) else 0
        return "phone", _fill(found, digits[:country] + permute_digits(digits[country:], f"{key}|phone"))
    return None


def _email(found: str, key: str) -> str:
    """Letters and digits before the @ are permuted by their places in the alphabet; the rest stays."""
    name, _, host = found.partition("@")
    for kind, alphabet in (("digits", "0123456789"), ("letters", "abcdefghijklmnopqrstuvwxyz")):
        places = [i for i, c in enumerate(name) if c.lower() in alphabet]
        for at in range(0, len(places), 12):
            part, base = places[at:at + 12], len(alphabet)
            value = 0
            for i in part:
                value = value * base + alphabet.index(name[i].lower())
            value = int(permute(value, base ** len(part), f"{key}|{kind}|{len(part)}|{host.lower()}|{at}")[0])
            chars = list(name)
            for i in reversed(part):
                value, c = divmod(value, base)
                chars[i] = alphabet[c].upper() if name[i].isupper() else alphabet[c]
            name = "".join(chars)
    return f"{name}@{host}"


def pseudonymize(text: str, key: str) -> tuple[str, dict[str, int]]:
    """``text`` with its personal data replaced, and how many values of each kind were."""
    counts = dict.fromkeys(KINDS, 0)

    def email(m: re.Match) -> str:
        counts["email"] += 1
        return _email(m[0], key)

    def account(m: re.Match) -> str:
        new = _account(m[0], key)
        counts["account"] += new is not None
        return m[0] if new is None else new

    def number(m: re.Match) -> str:
        if len(m[0]) < 7:
            return m[0]
        new = _number(m[0], key)
        if new is None:
            return m[0] if m[0].isdigit() else row(m[0])
        counts[new[0]] += 1
        return new[1]

    def row(numbers: str) -> str:
        """Numbers side by side, each replaced on its own."""
        parts, at = [], 0
        for start in (m.start() for m in ROW_START.finditer(numbers)):
            if start < at or (start > at + 1 or not at) and re.search(r"\d[.-]$", numbers[max(0, start - 2):start]):
                continue
            for form in IN_ROW:
                if (m := form.match(numbers, start)) and (new := _number(m[0], key)):
                    counts[new[0]] += 1
                    parts += [numbers[at:start], new[1]]
                    at = m.end()
                    break
        return "".join([*parts, numbers[at:]])

    if "@" in text:
        text = EMAIL.sub(email, text)
    return NUMBER.sub(number, ACCOUNT.sub(account, text)), counts


def with_pseudonyms(text: Column | str, key: str) -> Column:
    """``struct(text, email, ..., date)``: the rewritten text and the number of values of each kind.

    Null stays null with no counts; an empty text stays empty.
    """

    @F.pandas_udf(f"struct<text: string, {', '.join(f'{k}: int' for k in KINDS)}>")
    def rewrite(texts: pd.Series) -> pd.DataFrame:
        found = [(None, dict.fromkeys(KINDS, 0)) if t is None else pseudonymize(t, key) for t in texts]
        return pd.DataFrame([{"text": t, **n} for t, n in found], columns=["text", *KINDS])
    return rewrite(text)
