"""Finds personal data: patterns propose spans, checksums confirm them, and nearby words adjust the score.

Runs on built-in functions only.
"""

from __future__ import annotations

from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import free_names
from tidemark.llm.spans import located, matches

# Countries by the length that they prescribe for account numbers, also those that use the format without registration.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}


def _iban_form(length: int, countries: str) -> str:
    """Account numbers of one length, whole or in groups of four characters."""
    groups, rest = divmod(length - 4, 4)
    return rf"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (rf" ?[A-Z0-9]{{{rest}}}" if rest else "")


# Possessive quantifiers keep matching linear and without recursion; they change no match, because what follows each
# can't start with what it repeats. A lookbehind skips starts inside a run of characters that was tried from its start.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # Each country's own length ends the match, so that words in capitals after the number stay out.
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(starmap(_iban_form, IBAN_COUNTRIES.items()))})(?![A-Za-z0-9])",
}
# A character that every match of the kind contains, as a cheap first look at the text.
NEEDED = {"email": "@", "ip": ".", "card": None, "phone": "+", "iban": None}
# Words next to a span that speak for its kind (English, German, French, Spanish).
CONTEXT_WORDS = {
    "email": "mail|contact|kontakt|correo|courriel",
    "ip": "ip|address|server|host|client|login",
    "card": "card|visa|credit|karte|carte|tarjeta|payment",
    "phone": "phone|call|tel|mobile|fax|anruf|appel|llam",
    "iban": "iban|bank|account|konto|compte|cuenta",
}
# Score of a span as it stands: how much its own form and checksum prove. Supporting words add the last figure.
SCORES, SUPPORT = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.9}, 0.1
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def iban_is_valid(value: Column) -> Column:
    """Whether an international account number has the remainder 1 modulo 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    digit = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda acc, c: F.when(c == "", acc).otherwise(
        (acc * F.when(c.between("0", "9"), 10).otherwise(100) + digit(c)) % 97))
    return F.char_length(plain).between(15, 34) & (rest == 1)


def _confirmed(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": F.char_length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": F.char_length(digits).between(9, 15),
        "iban": iban_is_valid(value),
    }[kind]


def _scored(kind: str, span: Column) -> Column:
    near = F.lower(F.concat_ws(" ", span["before"], span["after"])).rlike(rf"\b(?:{CONTEXT_WORDS[kind]})")
    return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                    span["value"].alias("value"),
                    F.round(F.lit(SCORES[kind]) + F.when(near, SUPPORT).otherwise(0.0), 2).alias("score"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``findings``: kind, start, end, value and score of each span, by kind and then place.

    Kinds come in the order of :data:`PATTERNS`; those of one kind don't
    overlap, those of two kinds may. Positions count code points, end
    exclusive. A NULL or empty text has an empty list. All columns are kept,
    but for a former ``findings``.
    """
    names = [c for c in docs.columns if c.lower() != "findings"]
    own = dict(zip(PATTERNS, free_names(docs, *(f"_{k}" for k in PATTERNS)), strict=True))
    text = F.coalesce("text", F.lit(""))

    def proposed(kind: str) -> Column:
        found = matches(text, PATTERNS[kind])
        return F.when(F.contains(text, F.lit(NEEDED[kind])), found).otherwise(
            F.array().cast("array<string>")) if NEEDED[kind] else found

    staged = docs.select(*names, *[proposed(k).alias(c) for k, c in own.items()])
    def confirmed(kind: str, found: Column) -> Column:
        # Most numbers are no card: places are looked up only where a match is confirmed.
        return F.when(F.exists(found, lambda v: _confirmed(kind, v)), F.transform(
            F.filter(located(text, found, PATTERNS[kind], kind), lambda s: _confirmed(kind, s["value"])),
            lambda s: _scored(kind, s)))

    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,value:string,score:double>>")
    return staged.select(*names, F.concat(*[F.coalesce(confirmed(k, F.col(c)), empty) for k, c in own.items()]).alias("findings"))
