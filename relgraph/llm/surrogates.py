"""Replace personal data by surrogates of the same type and form.

Each kind of entity is a number within a finite range: all card numbers of 16 digits, all
words with the same pattern of vowels and consonants, all women's names of a list.  A keyed
permutation of that range gives the surrogate.  A permutation never sends two values to one,
so distinct people stay distinct, and the same value has the same surrogate in every document,
with no table of replacements to share between tasks.  A result that is not allowed (the value
itself, a reserved address, a listed name) is checked for and permuted again, which keeps this true.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgraph.llm.words import row_blocks

#: A few given names by gender and script, for use without a table of names; a surrogate comes from the same list.
GIVEN_NAMES = {
    "female latin": "Alice Anna Barbara Carmen Charlotte Claire Elena Emily Emma Eva Hannah Ingrid Isabel Julia Laura Lucia Maria Marie Martha Nina Olivia Paula Rosa Sarah Sofia Sophie Susan Teresa Ursula Victoria".split(),
    "male latin": "Adam Albert Antonio Arthur Carlos Charles Daniel David Edward Felix Frank George Hans Henry Hugo Jakob James Javier John Karl Louis Lukas Martin Michael Oscar Paul Peter Pierre Robert Thomas".split(),
    "female cyrillic": "Анна Вера Галина Дарья Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    "male cyrillic": "Андрей Борис Виктор Дмитрий Иван Михаил Николай Олег Павел Пётр Сергей Юрий".split(),
}
#: Titles before a surname.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Господин Госпожа".split()
#: Characters that may stand for one another.
_CLASSES = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "äöü", "áéíóú", "àèìòù", "âêîôû", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
            "αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρστφχψ", "אבגדהוזחטיכלמנסעפצקרשת", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي"]
_CLASS_OF = {c: x for x in _CLASSES for c in x}

_EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]+@(?:[\w-]+\.)+[A-Za-z]{2,}(?![\w-])")
# What must not stand before and after a number.
_BEFORE, _AFTER = r"(?<![\w.+-])", r"(?![\w-]|\.\d)"
_IPV4 = r"(?<!\d)(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\d)"
_SSN = r"\d{3}-\d{2}-\d{4}"
#: An account number with its country, as printed or in one piece; words in capitals may follow.
_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Ranges of addresses that are no public hosts: first address and number of free bits.
_RESERVED = [(0, 24), (10 << 24, 24), (100 << 24 | 64 << 16, 22), (127 << 24, 24), (169 << 24 | 254 << 16, 16), (172 << 24 | 16 << 16, 20),
             (192 << 24 | 168 << 16, 16), (224 << 24, 29)]
#: Addresses that mean the same on every machine: any, this one, all.
_UNIVERSAL = {0, 127 << 24 | 1, (1 << 32) - 1}
_NATIONAL = r"(?:\(\d{3}\) ?\d{3}[ -]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})"
_GAP = r"(?:[ .-]?\(|\)[ .-]?|[ .-])?"
#: Where another number begins after a phone number.
_NEXT = rf"{_IPV4}|{_SSN}(?!\d)|{_NATIONAL}(?!\d)|\d{{4}}[ -]\d{{4}}[ -]\d{{4}}|\d{{4}}[ -]\d{{6}}[ -]\d{{4}}"
#: Every number searched for has this in it; few texts do.
_ANY_NUMBER = re.compile(r"\d[\d ().-]{5,}\d")
_ADDRESSES = re.compile(rf"{_BEFORE}{_IPV4}(?:-{_IPV4})*{_AFTER}")
_ADDRESS = re.compile(_IPV4)
#: A country code and at most 15 digits in all; a lone digit after a space is no part of it.
_ABROAD = re.compile(rf"(?<![\w+])\+(?:1[ .-]?(?:\(\d{{3}}\)|\d{{3}})[ .-]?\d{{3}}[ .-]?\d{{4}}|"
                     rf"\d(?:{_GAP}\d){{6}}(?:\d|[.-](?!{_NEXT})\d|[ ](?!{_NEXT})\d(?=\d)){{0,8}})(?!\w)")
_PHONE = re.compile(rf"{_BEFORE}(?:1[ .-])?{_NATIONAL}{_AFTER}")
_SOCIAL = re.compile(rf"{_BEFORE}{_SSN}{_AFTER}")
_DIGITS = re.compile(rf"{_BEFORE}\d(?:[ -]*\d){{12,}}{_AFTER}")
#: Card numbers as they are printed, wherever they begin in a row of digits.
_CARDS = [re.compile(rf"(?<![\d-])(?=({x})(?![\d-]))") for x in (
    r"(?:[3-6]\d|2[2-7])\d\d([ -])\d{4}\2\d{4}\2\d{4}", r"3\d{3}([ -])\d{6}\2\d{4,5}", r"(?:[3-6]\d|2[2-7])\d{11,17}",
    r"[3-6]\d{3}([ -])\d{4}\2\d{4}\2\d{4}\2\d{1,3}", r"4\d{3}([ -])\d{3}\2\d{3}\2\d{3}")]
_COUNTRY_CODE = re.compile("1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|...")
_WORD = r"[^\W\d_]+(?:-[^\W\d_]+)?"
#: A word that doesn't begin with a small letter, and the word after it.
_PAIR = re.compile(rf"(?<!\w)(?![a-zß-öø-ÿа-яёα-ω])({_WORD})(?=(\.?)[ ]+({_WORD}))")

ENTITIES = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("surrogate", T.StringType()), T.StructField("subject", T.StringType()),
]))


class Surrogates:
    """Surrogates under one key; ``names`` are the given names known, in lists of one gender and script."""

    def __init__(self, key: bytes, names: dict[str, list[str]] = GIVEN_NAMES) -> None:
        self._key = key
        self._names = {kind: sorted(some, key=lambda name: self._keyed(kind, name)) for kind, some in names.items()}
        self._place = {name: (kind, i) for kind, some in self._names.items() for i, name in enumerate(some)}

    def _keyed(self, *parts: object) -> int:
        return int.from_bytes(hashlib.blake2b("\x1f".join(map(str, parts)).encode(), key=self._key, digest_size=16).digest(), "big")

    def permuted(self, value: int, size: int, use: str, allowed: Callable[[int], bool] = lambda _: True) -> int:
        """Where the key's permutation of ``range(size)`` sends ``value``, or the first allowed place after it.

        Distinct values stay distinct as long as each is allowed itself.
        """
        half = max(1, (size - 1).bit_length() + 1 >> 1)
        mask, start = (1 << half) - 1, value
        for _ in range(10_000):
            left, right = value >> half, value & mask
            for turn in range(6):  # a Feistel network permutes twice ``half`` bits
                left, right = right, left ^ self._keyed(use, size, turn, right) & mask
            value = left << half | right
            if value < size and value != start and allowed(value):
                return value
            if value == start:  # the whole cycle has no other allowed place
                break
        return start

    def subject(self, kind: str, canonical: str) -> str:
        """Names a replaced value without giving it away."""
        return f"{self._keyed('subject', kind, canonical):032x}"[:16]

    def characters(self, text: str, use: str, allowed: Callable[[str], bool] = lambda _: True) -> str:
        """Each character gives way to one of its class; case, marks and length stay."""
        low = text.lower()
        if len(low) != len(text):
            return text
        classes = [_CLASS_OF.get(c, c) for c in low]
        number, size = 0, 1
        for c, of in zip(low, classes, strict=True):
            number, size = number * len(of) + of.index(c), size * len(of)

        def spelled(value: int) -> str:
            out = []
            for c, of in zip(reversed(text), reversed(classes), strict=True):
                value, at = divmod(value, len(of))
                out.append(of[at].upper() if c.isupper() else of[at])
            return "".join(reversed(out))

        pattern = "".join(str(_CLASSES.index(x)) if x in _CLASSES else x for x in classes)
        return spelled(self.permuted(number, size, f"{use} {pattern}", lambda v: allowed(spelled(v))))

    def digits(self, text: str, use: str, first: int = 0, last: int | None = None) -> str:
        """Permute the digits of ``text`` from number ``first`` to ``last``; other characters stay."""
        found = [c for c in text if c.isdigit()]
        some = "".join(found[first:last])
        new = f"{self.permuted(int(some), 10 ** len(some), f'{use} {len(some)}'):0{len(some)}d}"
        left = iter([*found[:first], *new, *(found[last:] if last is not None else [])])
        return "".join(next(left) if c.isdigit() else c for c in text)

    def card(self, text: str) -> str:
        """Another card of the same issuer whose check digit is right too."""
        new = self.digits(text, "card", 1, -1)
        found = [int(c) for c in new if c.isdigit()]
        check = _luhn([*found[:-1], 0])
        at = max(i for i, c in enumerate(new) if c.isdigit())
        return f"{new[:at]}{-check % 10}{new[at + 1:]}"

    def address(self, text: str) -> str:
        """Another address of the same range, public or private; those that mean the same everywhere stay."""
        value = int.from_bytes(bytes(map(int, text.split("."))), "big")
        if value in _UNIVERSAL:
            return text
        first, bits = _reserved(value) or (0, 32)
        new = first + self.permuted(value - first, 1 << bits, f"ipv4 {first} {bits}",
                                    lambda v: first + v not in _UNIVERSAL and (bits < 32 or not _reserved(v)))
        return ".".join(map(str, new.to_bytes(4, "big")))

    def account(self, text: str) -> str:
        """Another account number of the same country whose check digits are right too."""
        new = text[:4] + self.digits(text[4:], f"account {text[:2]}")
        return f"{new[:2]}{98 - _account_rest(f'{new[:2]}00{new[4:]}'):02d}{new[4:]}"

    def given_name(self, name: str) -> str:
        """The next name in the key's order of the list, so that none stays."""
        kind, at = self._place[name]
        return self._names[kind][(at + 1) % len(self._names[kind])]

    def surname(self, name: str) -> str:
        return self.characters(name, "surname", lambda x: x not in self._place)

    def phone(self, text: str) -> tuple[str, str]:
        """Another number of the same country, and the number that tells lines apart.

        The same line with and without +1 stays the same line.
        """
        plain = re.sub(r"\D", "", text)
        code = _COUNTRY_CODE.match(plain).end() if text[0] == "+" else len(plain) - 10
        return self.digits(text, "phone", code), plain[code:] if plain[:code] in ("", "1") else plain

    def numbers(self, text: str) -> list[tuple[int, int, str, str, str]]:
        """Account numbers, addresses, phone, social security and card numbers: begin, end, kind, surrogate and canonical value.

        Each kind is searched by itself in what the kinds before it left, so neighbours don't hide one another.
        """
        found = []

        def take(begin: int, value: str, kind: str, surrogate: str, canonical: str) -> str:
            found.append((begin, begin + len(value), kind, surrogate, canonical))
            return "\0" * len(value)

        def accounts(m: re.Match[str]) -> str:
            value = m[0]
            while _account_rest(value) != 1:
                value, space, _ = value.rpartition(" ")
                if not space:
                    return m[0]
            return take(m.start(), value, "account", self.account(value), value.replace(" ", "")) + m[0][len(value):]

        def addresses(m: re.Match[str]) -> str:
            for one in _ADDRESS.finditer(m[0]):
                if (new := self.address(one[0])) != one[0]:
                    take(m.start() + one.start(), one[0], "ip address", new, one[0])
            return "\0" * len(m[0])

        def cards(m: re.Match[str]) -> str:
            for begin, end in _card_places(m[0]):
                value = m[0][begin:end]
                take(m.start() + begin, value, "card", self.card(value), re.sub(r"\D", "", value))
            return m[0]

        left = _ACCOUNT.sub(accounts, text)
        left = _ABROAD.sub(lambda m: take(m.start(), m[0], "phone", *self.phone(m[0])), left) if "+" in text else left
        left = _ADDRESSES.sub(addresses, left)
        left = _SOCIAL.sub(lambda m: take(m.start(), m[0], "social security number", self.digits(m[0], "ssn"), m[0].replace("-", "")), left)
        left = _PHONE.sub(lambda m: take(m.start(), m[0], "phone", *self.phone(m[0])), left)
        _DIGITS.sub(cards, left)
        return found

    def replace(self, text: str) -> tuple[str, list[tuple[str, str, str]]]:
        """The text with surrogates, and kind, surrogate and subject of each entity in order."""
        found: list[tuple[int, int, str, str, str]] = []  # begin, end, kind, surrogate, canonical value
        if "@" in text:
            for m in _EMAIL.finditer(text):
                user, host = m[0].rsplit("@", 1)
                name, top = host.rsplit(".", 1)
                found.append((*m.span(), "email", f"{self.characters(f'{user}@{name}', 'email')}.{top}", m[0].lower()))
        if _ANY_NUMBER.search(text):
            found += self.numbers(text)
        surnames, given = {}, []
        for m in _PAIR.finditer(text):
            word, dot, after = m.groups()
            known = word in self._place and not dot
            if not known and word not in TITLES:
                given = []
                continue
            given = [*given, m] if known else []
            if after not in self._place:
                if not after[0].islower():
                    surnames[after] = self.surname(after)
                    found += [(*g.span(1), "given name", self.given_name(g[1]), g[1]) for g in given]
                given = []
        if surnames:  # later mentions by surname alone are the same person
            for m in re.finditer(rf"(?<!\w)(?:{'|'.join(map(re.escape, surnames))})(?!\w)", text):
                found.append((*m.span(), "surname", surnames[m[0]], m[0]))
        out, at, entities = [], 0, []
        for begin, end, kind, surrogate, canonical in sorted(found):
            if begin >= at:
                out += [text[at:begin], surrogate]
                entities.append((kind, surrogate, self.subject(kind, canonical)))
                at = end
        return "".join([*out, text[at:]]), entities


def _reserved(address: int) -> tuple[int, int] | None:
    """The reserved range that holds an address, if any."""
    return next(((first, bits) for first, bits in _RESERVED if address >> bits == first >> bits), None)


def _account_rest(text: str) -> int:
    """1 if the check digits of an account number are right."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4]) or 0) % 97


def _card_places(digits: str) -> list[tuple[int, int]]:
    """Where card numbers stand in a row of digits; in a form that isn't usual, only the whole row can be one."""
    places = []
    for form in _CARDS:
        end = 0
        for m in form.finditer(digits):
            if m.start() >= end and _is_card(m[1]):
                end = m.end(1)
                places.append(m.span(1))
        for begin, end in places:
            digits = f"{digits[:begin]}{'x' * (end - begin)}{digits[end:]}"
    return places or [(0, len(digits))] * _is_card(digits)


def _is_card(text: str) -> bool:
    found = [int(c) for c in text if c.isdigit()]
    return 13 <= len(found) <= 19 and _luhn(found) == 0


def _luhn(found: list[int]) -> int:
    """The checksum of card numbers; 0 if the number is well-formed."""
    doubled = [sum(divmod(2 * d, 10)) for d in found[-2::-2]]
    return (sum(found[::-2]) + sum(doubled)) % 10


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", entities_col: str = "entities",
                          given_names: DataFrame | None = None) -> DataFrame:
    """Replace personal data in whole texts; all other columns stay as they are.

    E-mail and IP addresses, phone, card and social security numbers and personal names get
    surrogates.  ``entities_col`` is added, or replaced, with the kind, the surrogate and a keyed
    digest of the original of each.  A text without personal data is left exactly as it was, a
    null text stays null.  Keep ``key`` secret: whoever has it can undo the replacement.

    ``given_names`` has the columns name, gender and script; without it, only the few names of
    ``GIVEN_NAMES`` are known.  A person is found by a title or a known given name before the
    surname.  Still not found: other given names, a given name or surname that only ever stands
    alone, surnames before given names, and names in scripts without spaces.  Surnames in scripts
    other than Latin, Cyrillic, Greek, Hebrew and Arabic stay as they are.
    """
    names = GIVEN_NAMES
    if given_names is not None:
        kinds = {r[0]: f"{r[1]} {r[2]}" for r in sorted(map(tuple, given_names.where("name is not null").select(
            "name", F.coalesce("gender", F.lit("")), F.coalesce("script", F.lit(""))).distinct().collect()), reverse=True)}
        names = {}
        for name in sorted(kinds):
            names.setdefault(kinds[name], []).append(name)
    surrogates = Surrogates(hashlib.blake2b(key.encode()).digest()[:32], names)

    def replaced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at_text, at_entities = batch.schema.get_field_index(text_col), batch.schema.get_field_index(entities_col)
            for at, to in row_blocks(batch.column(at_text)):
                part = batch.slice(at, to - at)
                results = [(None, []) if t is None else surrogates.replace(t) for t in part.column(at_text).to_pylist()]
                columns = part.columns
                columns[at_text] = pa.array([t for t, _ in results], batch.schema.field(at_text).type)
                columns[at_entities] = pa.array([[dict(zip(("kind", "surrogate", "subject"), e, strict=True)) for e in es] for _, es in results],
                                                batch.schema.field(at_entities).type)
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    ready = docs.withColumn(text_col, F.col(f"`{text_col}`").cast("string")).withColumn(entities_col, F.array().cast(ENTITIES))
    return ready.mapInArrow(replaced, ready.schema)


def colliding_surrogates(replaced: DataFrame, entities_col: str = "entities") -> DataFrame:
    """Surrogates that stand for more than one original anywhere in the corpus; none should."""
    each = replaced.select(F.explode(entities_col).alias("e")).select("e.*")
    return each.groupBy("kind", F.lower("surrogate").alias("surrogate")).agg(
        F.min("subject").alias("one"), F.max("subject").alias("other")).where("one != other")
