"""Replace personal data and secrets by keyed surrogates of the same type and form.

Every entity type has a fixed form, and its variable characters are one number
in a mixed radix: a digit stays a digit, a vowel a vowel of the same script, a
given name a given name of the same gender.  A keyed permutation of these
numbers makes the surrogate.  Permutations never merge two values, so different
people stay different and every mention of a value gets the same surrogate, in
any document, task or run with the same key, and no table of entities is needed.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.llm.memory import release_memory

# Given names by script and gender; a name is replaced by another of its own list.
GIVEN_NAMES = {
    "latin female": "Alice Anna Carla Clara Elena Emma Eva Julia Laura Lena Maria Marie Martha Nina Paula Sara Sofia Susan",
    "latin male": "Adam Alan Carlos Daniel David Felix Hugo Jack James John Luis Martin Paul Peter Robert Simon Thomas",
    "cyrillic female": "Анна Вера Елена Ирина Мария Наталья Ольга Татьяна",
    "cyrillic male": "Алексей Борис Виктор Иван Михаил Николай Пётр Сергей",
}
# Titles that announce a person's name.
TITLES = (
    "Mr Mrs Ms Miss Mx Dr Prof Sir Madam Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra Don Doña "
    "господин госпожа Господин Госпожа"
)
# Letters that replace each other, by script, case and sound.
LETTER_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "áàâäãåéèêëíìîïóòôöõúùûü",
    "çñß",
    "аеиоуыэюяё",
    "бвгджзйклмнпрстфхцчшщ",
)

_NAMES = {name: names.split() for names in GIVEN_NAMES.values() for name in names.split()}
_LETTERS = {letter: group for group in LETTER_CLASSES for letter in group}
_LETTERS |= {a.upper(): g.upper() for a, g in _LETTERS.items() if len(a.upper()) == 1 and len(g.upper()) == len(g)}
_NONZERO, _DIGITS = "123456789", "0123456789"

_TITLE = "|".join(sorted(TITLES.split(), key=len, reverse=True))
_GIVEN = "|".join(_NAMES)
_CAPITAL = "[A-ZÀ-ÖØ-ÞА-ЯЁ]"
_ENTITY = re.compile(
    r"""(?P<email>(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)"""
    r"""|(?P<secret>(?i:\b(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)["']?\s{0,3}[:=]\s{0,3}["']?)(?P<value>[^\s"',;]{6,}))"""
    r"""|(?P<key>\b(?:AKIA|ASIA|ghp_|sk_live_|xox[bp]-)(?P<rest>[A-Za-z0-9]{16,}))"""
    r"""|(?P<iban>\b[A-Z]{2}\d{2}(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?\b)"""
    r"""|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))"""
    r"""|(?P<card>(?<![\w-])\d{4}(?P<gap>[\ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}(?![\w-]))"""
    r"""|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"""
    r"""|(?P<phone>(?<![\w+])(?!\d{4}-\d\d-\d\d(?!\d))(?:\+\d{1,3}[\ .-]?)?(?:\(\d{2,4}\)|\d{2,4})(?:[\ .-]\d{2,4}){2,4}(?![\w-])"""
    r"""|(?<![\w+])\+\d{1,3}(?=(?:[\ ./()-]{0,2}\d){7,14}(?!\d))(?:[\ ./-]?(?:\(\d{1,5}\)|\d{1,14}))+(?!\w)"""
    r"""|(?<![\w+-])(?<!\d[.,])(?:(?:0\d{1,4}|\(\d{2,5}\))[\ /-]{1,2}\d{5,10}|\d{3}[\ /-]\d{7}|0?\d{10})(?![\w-]|[.,]\d))"""
    rf"""|(?P<person>\b(?:(?:{_TITLE})\b\.?\ |(?=(?:{_GIVEN})[\ -]{_CAPITAL}[^\W\d_]))"""
    rf"""(?P<name>{_CAPITAL}[^\W\d_]*(?:[\ -]{_CAPITAL}[^\W\d_]+){{0,3}}))""",
    re.X,
)
# Every entity holds one of these; texts without any need no closer search.
_HINT = re.compile(rf"\d\.?\d|@|[:=]|AKIA|ASIA|ghp_|sk_live_|xox[bp]-|\b(?:{_TITLE}|{_GIVEN})\b")
_NAME = re.compile(rf"\b{_CAPITAL}[^\W\d_]+\b")


_PIECE = 64
_KEY_SETTING = "spark.barhouse.surrogateKey"


def session_key(spark: SparkSession) -> str:
    """The secret of the setting ``spark.barhouse.surrogateKey``; without one, a random secret for this session.

    Whoever knows the secret can restore the originals, so there is no fixed default.
    """
    if spark.conf.get(_KEY_SETTING, None) is None:
        spark.conf.set(_KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(_KEY_SETTING)


class Keyed(NamedTuple):
    """A permutation of texts that keeps each character's class, fixed by a secret key."""

    key: bytes

    def number(self, value: int, left: int, right: int, tweak: str) -> int:
        """Permute the numbers below ``left * right`` in one keyed cycle, so that none but a single number stays.

        Rounds of keyed additions to both parts give a number's place in the
        cycle; the same rounds backwards give the number at the next place.
        """
        high, low = divmod(value, right)
        for turn in range(4):
            low = (low + self._draw(tweak, turn, "l", high)) % right
            high = (high + self._draw(tweak, turn, "h", low)) % left
        high, low = divmod((high * right + low + 1) % (left * right), right)
        for turn in reversed(range(4)):
            high = (high - self._draw(tweak, turn, "h", low)) % left
            low = (low - self._draw(tweak, turn, "l", high)) % right
        return high * right + low

    def next_name(self, name: str, names: list[str]) -> str:
        """The name after this one in a keyed order of the list."""
        order = sorted(names, key=lambda other: self._draw("given", 0, "l", other))
        return order[(order.index(name) + 1) % len(order)]

    def _draw(self, tweak: str, turn: int, side: str, value: int | str) -> int:
        text = f"{tweak}\0{turn}{side}{value}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=32).digest(), "big")

    def text(self, text: str, classes: list[str], tweak: str) -> str:
        """Permute a text whose characters stand in the given classes.

        Long texts are permuted in pieces, each by a key that depends on the text before it.
        """
        if len(text) > _PIECE:
            made, before = [], ""
            for at in range(0, len(text), _PIECE):
                piece = text[at : at + _PIECE]
                made.append(self.text(piece, classes[at : at + _PIECE], f"{tweak}\0{before}"))
                before = hashlib.blake2b(f"{before}{piece}".encode(), key=self.key, digest_size=16).hexdigest()
            return "".join(made)
        middle, sizes = len(text) // 2, [1, 1]
        value = 0
        for i, (char, group) in enumerate(zip(text, classes)):
            value = value * len(group) + group.index(char)
            sizes[i >= middle] *= len(group)
        value = self.number(value, *sizes, f"{tweak}{''.join(g[0] for g in classes)}")
        out = []
        for group in reversed(classes):
            value, at = divmod(value, len(group))
            out.append(group[at])
        return "".join(reversed(out))


def _classes(text: str) -> list[str]:
    """The class of each character; unknown characters are classes of their own."""
    return [_DIGITS if char.isdigit() and char in _DIGITS else _LETTERS.get(char, char) for char in text]


def _refill(form: str, digits: str) -> str:
    """Put digits into the digit places of a formatted number."""
    given = iter(digits)
    return "".join(next(given) if char.isdigit() else char for char in form)


def _email(keyed: Keyed, text: str) -> str:
    domain = text.rpartition(".")
    small = domain[0].lower()
    changed = keyed.text(small, _classes(small), "email" + domain[2].lower())
    return "".join(new.upper() if old.isupper() else new for old, new in zip(domain[0], changed)) + "." + domain[2]


def _token(keyed: Keyed, text: str) -> str:
    """Secrets written in hexadecimal stay so; others keep letters, digits and case."""

    def form(token: str) -> str:
        return next((a for a in ("0123456789abcdef", "0123456789ABCDEF") if all(char in a for char in token)), "")

    own = form(text)
    made = keyed.text(text, classes := [own] * len(text) if own else _classes(text), "secret")
    while form(made) != own:  # the surrogates of another form stay free for it
        made = keyed.text(made, classes, "secret")
    return made


def _ip(keyed: Keyed, text: str) -> str:
    a, b, c, d = map(int, text.split("."))
    value = keyed.number(((a * 256 + b) * 256 + c) * 256 + d, 1 << 16, 1 << 16, "ip")
    return ".".join(str(value >> shift & 255) for shift in (24, 16, 8, 0))


def _luhn(digits: str) -> int:
    """Luhn sum modulo 10 of a number with its check digit."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _card(keyed: Keyed, text: str) -> str:
    """Keeps the first digit, which names the network, and whether the check digit is right."""
    digits = re.sub(r"\D", "", text)
    body = digits[0] + keyed.text(digits[1:-1], [_DIGITS] * (len(digits) - 2), "card" + digits[0])
    check = (_luhn(digits) - _luhn(body + "0")) % 10
    return _refill(text, body + str(check))


def _iban(keyed: Keyed, text: str) -> str:
    """Keeps the country and, for a valid number, valid check digits."""
    plain = text.replace(" ", "")

    def remainder(account: str, check: str) -> int:
        return int("".join(str(int(c, 36)) for c in account + plain[:2] + check)) % 97

    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    account = keyed.text(plain[4:], [_DIGITS if c.isdigit() else capitals for c in plain[4:]], "iban" + plain[:2])
    check = plain[2:4]
    if remainder(plain[4:], check) == 1:
        check = f"{98 - remainder(account, '00'):02d}"
    given = iter(plain[:2] + check + account)
    return "".join(char if char == " " else next(given) for char in text)


def _phone(keyed: Keyed, text: str) -> str:
    """Permutes the last ten digits, so a number keeps one surrogate however it is written."""
    digits = re.sub(r"\D", "", text)
    prefix, own = digits[:-10], digits[-10:]
    classes = [_DIGITS if i % 3 or i >= 6 else "0" if d == "0" else _NONZERO for i, d in enumerate(own)]
    return _refill(text, prefix + keyed.text(own, classes, "phone"))


def _number(keyed: Keyed, text: str) -> str:
    return _refill(text, keyed.text(digits := re.sub(r"\D", "", text), [_DIGITS] * len(digits), "number"))


def _person(keyed: Keyed, text: str) -> str:
    """Given names are drawn from the list of their script and gender, other names letter by letter."""

    def changed(name: str) -> str:
        if names := _NAMES.get(name):
            return keyed.next_name(name, names)
        made = keyed.text(name, _classes(name), "name")
        while made in _NAMES:  # listed names are the surrogates of listed names only
            made = keyed.text(made, _classes(made), "name")
        return made

    return re.sub(r"[^\W\d_]+", lambda word: changed(word[0]), text)


_MAKERS: dict[str, tuple[str, Callable[[Keyed, str], str]]] = {
    "email": ("email", _email),
    "secret": ("value", _token),
    "key": ("rest", _token),
    "iban": ("iban", _iban),
    "ip": ("ip", _ip),
    "card": ("card", _card),
    "ssn": ("ssn", _number),
    "phone": ("phone", _phone),
    "person": ("name", _person),
}


@lru_cache(maxsize=100_000)
def surrogate(keyed: Keyed, kind: str, text: str) -> str:
    """The surrogate of one entity."""
    return _MAKERS[kind][1](keyed, text)


def replace_entities(text: str, keyed: Keyed) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with surrogates, and each entity as (kind, start, end) in the new text."""
    if not _HINT.search(text):
        return text, []
    entities = []
    for match in _ENTITY.finditer(text):
        kind = match.lastgroup if match.lastgroup in _MAKERS else next(k for k in _MAKERS if match[k] is not None)
        entities.append((*match.span(_MAKERS[kind][0]), kind))
    people = {name for start, end, kind in entities if kind == "person" for name in _NAME.findall(text, start, end)}
    if people:
        entities = _with_mentions(text, entities, people)
    pieces, found, at, length = [], [], 0, 0
    for start, end, kind in entities:
        made = surrogate(keyed, kind, text[start:end])
        pieces += [text[at:start], made]
        length += start - at
        found.append((kind, length, length + len(made)))
        length += len(made)
        at = end
    return "".join([*pieces, text[at:]]), found


def _with_mentions(text: str, entities: list[tuple[int, int, str]], people: set[str]) -> list[tuple[int, int, str]]:
    """The entities (start, end, kind) and, between them, every other mention of the people's names."""
    every, at = [], 0
    for start, end, kind in [*entities, (len(text), len(text), "")]:
        every += [(*name.span(), "person") for name in _NAME.finditer(text, at, start) if name[0] in people]
        every.append((start, end, kind))
        at = end
    return every[:-1]


def pseudonymise(documents: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace the personal data in whole texts: (``row``, ``text``, ``entities``) per input row.

    ``row`` is the input row with all its columns, ``text`` the text with
    surrogates and ``entities`` lists <kind, start, end> in it, never the
    original values.  Kinds: e-mail and IP addresses, phone, card, bank account
    and social security numbers, access keys and passwords, and names after a
    title or that begin with a listed given name, with all their mentions in the
    text.  Null stays null and empty stays empty, without entities; rows and
    ids may repeat.
    """
    keyed = Keyed(hashlib.sha256(key.encode()).digest())
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            texts, entities = [], []
            for value in batch.column("text"):
                text, found = replace_entities(value.as_py(), keyed) if value.is_valid else (None, [])
                texts.append(text)
                entities.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()), pa.array(entities, kind)], ["row", "text", "entities"]
            )

    others = [F.col(f"`{name}`") for name in documents.columns if name != text_col]
    rows = documents.select(F.struct(*others).alias("row"), F.col(text_col).alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, entities array<struct<kind:string,start:int,end:int>>"
    return rows.mapInArrow(replaced, schema)
