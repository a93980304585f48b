"""Replaces personal data and secrets in texts by surrogates of the same kind and format.

A surrogate keeps separators, letter case, script, the pattern of vowels and consonants, country codes, valid
check digits and, for known first names, gender. It is found by a keyed permutation of all values of the
same shape that consists of a single cycle: equal entities get equal surrogates in every document,
different ones never share one, and none is its own. No table of entities is kept or shuffled.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from bisect import bisect_right
from functools import lru_cache
from ipaddress import ip_address
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from storeline.llm.frames import add_text_columns

# Letters and digits that may stand for one another: digits, then vowels and consonants of each script.
CLASSES = [
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "çñß",
    "аеиоуыэюя", "бвгдзклмнпрстфхцчш",
    "αειου", "βγδζθκλμνξπρστφχψ",
]
CLASS_OF = {letter: (letters, i) for letters in CLASSES for i, letter in enumerate(letters)}
HEX = "0123456789abcdef"

# Common first names by script and gender. Names that are common words too (May, Will, Rose) are only found after a title.
FIRST_NAMES = [
    """James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew Anthony Steven Paul Andrew Joshua
    Kenneth Kevin Brian George Edward Ronald Timothy Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin
    Scott Brandon Benjamin Samuel Gregory Alexander Patrick Peter Henry Oliver Pierre Jean François Hans Klaus Jürgen Carlos Juan
    José Miguel Pedro Luis""".split(),
    """Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Lisa Nancy Betty Sandra Margaret Ashley Kimberly
    Emily Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Laura Sharon Cynthia Kathleen Amy Angela Shirley Anna
    Emma Nicole Helen Samantha Katherine Christine Maria Claire Sophie Hélène Ursula Monika Petra Carmen Elena Lucía Isabel
    Olivia Julia Alice""".split(),
    ["Иван", "Дмитрий", "Сергей", "Алексей", "Николай", "Михаил"],
    ["Анна", "Мария", "Елена", "Ольга", "Наталья", "Татьяна"],
]
NAME_LIST = {name: names for names in FIRST_NAMES for name in names}
# Months and days that are names too. On their own they are only taken for a name right where a title introduces it.
CALENDAR = set("""January February March April May June July August September October November December Monday Tuesday Wednesday
Thursday Friday Saturday Sunday Januar März Mai Juni Juli Mars Avril Juin Août Abril Mayo Junio Julio Agosto""".split())

# Forms of address that a name follows.
TITLES = [
    "Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora",
    "господин", "госпожа", "г-н", "г-жа",
]

CAPITAL = r"[A-ZÀ-ÖØ-ÞΑ-ΩА-Я][^\W\d_]+(?:[-'’][^\W\d_]+)*"


def any_of(words: list[str]) -> str:
    """A pattern for any of ``words`` that looks at each letter once."""
    rest: dict[str, list[str]] = {}
    for word in words:
        rest.setdefault(word[:1], []).append(word[1:])
    parts = [re.escape(letter) + any_of(ends) if letter else "" for letter, ends in sorted(rest.items(), reverse=True)]
    return parts[0] if len(parts) == 1 else f"(?:{'|'.join(parts)})"


KNOWN_FIRST = any_of([*NAME_LIST, *map(str.upper, NAME_LIST)])
TOLD = "(?i:tel|phone|call|mobile|cell|fax|telefon|handy|tél|móvil|teléfono)"
# One pattern for each kind of entity, of which the first that fits counts. These two may begin within a word.
ANYWHERE = [
    rf"""(?:(?i:passw(?:or)?d|pwd|token|secret|api[_-]?key)\s*[=:]\s*["']?)(?P<secret>(?=[^\s"',;]*[0-9])[^\s"',;]{{6,}})""",
    rf"""-----BEGIN[ A-Z]* PRIVATE KEY-----(?P<private>[^-]+)-----END""",
]
# These can't.
KINDS = [
    rf"""(?<![.+%-])(?P<email>[\w.+%-]+@[\w-]+(?:\.[\w-]+)+)""",
    rf"""(?:AKIA|ASIA|ghp_|sk-)(?P<key>[0-9A-Za-z]{{16,}})(?!\w)""",
    rf"""(?i:bearer)\s+(?P<bearer>[\w.~+/-]{{16,}})""",
    rf"""(?<!\.)(?P<address>(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){{3}}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]))(?!\.?[0-9])""",
    rf"""(?<![:.])(?P<address6>(?=(?:[0-9A-Fa-f]{{1,4}}:){{7}}|[0-9A-Fa-f:]*::)[0-9A-Fa-f]{{0,4}}(?::[0-9A-Fa-f]{{0,4}}){{2,7}})(?![\w:])""",
    rf"""{TOLD}[a-z]{{0,4}}\.?:?\s(?:me\s|at\s|is\s){{0,2}}(?P<told>[0-9]{{8,12}})(?!\w)""",
    rf"""(?<!\+)(?:\+[0-9]{{1,3}}[ .-]?)?(?P<phone>\(?[0-9]{{3}}\)?[ .-]?[0-9]{{3}}[ .-][0-9]{{4}})(?!\w)""",
    rf"""\+[0-9]{{1,2}}(?P<abroad>(?:[ .-]?\(?[0-9]{{2,4}}\)?){{3,5}})(?!\w)""",
    rf"""(?P<person>[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})(?!\w)""",
    rf"""(?P<account>[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?[A-Z0-9]{{1,3}})?)(?!\w)""",
    rf"""(?P<card>[0-9](?:[ -]?[0-9]){{12,18}})(?!\w)""",
    rf"""(?:{"|".join(TITLES)})\.?\s(?P<name>{CAPITAL}(?:\s{CAPITAL}){{0,2}})""",
    rf"""(?P<full>(?:{KNOWN_FIRST})\s{CAPITAL})""",
]
# What a text must hold, some of it, for the costlier patterns to be tried.
HINTS = {"email": "@", "private": "-", "address6": ":", "secret": "=:"}


@lru_cache(maxsize=None)
def entity_pattern(missing: frozenset[str]) -> re.Pattern:
    """All kinds of entities but the ``missing`` ones."""
    left = lambda kinds: "|".join(k for k in kinds if not any(f"(?P<{m}>" in k for m in missing))
    return re.compile("|".join(p for p in (left(ANYWHERE), rf"(?<!\w)(?:{left(KINDS)})") if p))


# Kinds that are written in several ways.
KIND = {"told": "phone", "bearer": "secret"}


def in_use(kind: str, text: str) -> bool:
    """Whether a number or an address is well formed: others only look like personal data."""
    if kind == "card":
        digits = re.sub("[ -]", "", text)
        return luhn(digits[:-1]) == int(digits[-1])
    if kind == "account":
        return iban_check(text.replace(" ", "")) == text[2:4]
    if kind == "address6":
        try:
            return ip_address(text).version == 6 and len(re.findall("[^:]+", text)) > 2  # C::D is well formed too
        except ValueError:
            return False
    return True


def iban_check(text: str) -> str:
    """The check digits that make an account number (country, two digits, account) valid."""
    number = "".join(str(int(c, 36)) for c in text[4:] + text[:2])
    return f"{98 - int(number + '00') % 97:02d}"


def luhn(digits: str) -> int:
    """The check digit that makes ``digits`` a valid card number."""
    doubled = [int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


class Surrogates:
    """Keyed replacements for entities and texts."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode()).digest()
        self.entity = lru_cache(maxsize=50_000)(self._entity)

    def _number(self, shape: str, turn: int, value: int, below: int) -> int:
        size = below.bit_length() // 8 + 9
        return int.from_bytes(hashlib.shake_256(self.key + f"{shape}|{turn}|{value}".encode()).digest(size)) % below

    def following(self, values: list[int], sizes: list[int], shape: str) -> list[int]:
        """The digits ``values`` (each below its entry in ``sizes``) that come next in the secret order of all
        such digits: a keyed permutation, one step on, and the permutation undone."""
        half = len(sizes) // 2
        limit = prod(sizes[:half]), prod(sizes[half:])
        side = [0, 0]
        for i, (value, size) in enumerate(zip(values, sizes)):
            side[i >= half] = side[i >= half] * size + value
        turns = [(turn, turn % 2) for turn in range(8)]
        for turn, s in turns:
            side[s] = (side[s] + self._number(shape, turn, side[1 - s], limit[s])) % limit[s]
        step = (side[0] * limit[1] + side[1] + 1) % (limit[0] * limit[1])
        side = [step // limit[1], step % limit[1]]
        for turn, s in reversed(turns):
            side[s] = (side[s] - self._number(shape, turn, side[1 - s], limit[s])) % limit[s]
        result = []
        for i in range(len(sizes) - 1, -1, -1):
            side[i >= half], value = divmod(side[i >= half], sizes[i])
            result.append(value)
        return result[::-1]

    def letters(self, text: str, kind: str, alphabet: str | None = None) -> str:
        """``text`` with each letter and digit replaced by one of its class (or of ``alphabet``)."""
        low = text.lower() if len(text.lower()) == len(text) else text
        table = {c: (alphabet, i) for i, c in enumerate(alphabet)} if alphabet else CLASS_OF
        places = [i for i, c in enumerate(low) if c in table]
        if not places:
            return "*" * len(text)
        rest = "".join(str(CLASSES.index(table[c][0]) if not alphabet else 0) if c in table else c for c in low)
        new = self.following([table[low[i]][1] for i in places], [len(table[low[i]][0]) for i in places], kind + rest)
        out = list(text)
        for i, value in zip(places, new):
            letter = table[low[i]][0][value]
            out[i] = letter.upper() if text[i] != low[i] and len(letter.upper()) == 1 else letter
        return "".join(out)

    def first_name(self, name: str) -> str:
        """The next name of the same script and gender, in a keyed order."""
        order = sorted(NAME_LIST[name], key=lambda n: hashlib.blake2b(n.encode(), key=self.key).digest())
        return order[(order.index(name) + 1) % len(order)]

    def _entity(self, kind: str, text: str) -> str:
        if kind == "name":
            if len(text) > 1 and text.isupper() and len(text.title()) == len(text):
                return self._entity(kind, text.title()).upper()
            return self.first_name(text) if text in NAME_LIST else self._surname(text)
        if kind == "address":
            return ".".join(map(str, self.following([int(x) for x in text.split(".")], [256] * 4, kind)))
        if kind == "email":
            # The parts of an address are replaced one by one, those that may be names as the names of persons are.
            user, _, domain = text.rpartition("@")
            name, dot, country = domain.rpartition(".")
            parts = [self._mailbox(p) for p in re.split(r"([^\W\d_]+)", user)]
            return "".join(parts) + "@" + self.letters(name, kind + country.lower()) + dot + country
        if kind == "card":
            places = [i for i, c in enumerate(text) if c.isdigit()]
            new = self.letters("".join(text[i] for i in places[:-1]), kind)
            out = list(text)
            for i, digit in zip(places, new + str(luhn(new))):
                out[i] = digit
            return "".join(out)
        if kind == "account":  # country, check digits, and the account itself
            new = text[:4] + self.letters(text[4:], kind + text[:2])
            return new[:2] + iban_check(new.replace(" ", "")) + new[4:]
        if kind == "address6":
            return self.letters(text, kind, HEX)
        if kind in ("secret", "key") and set(text) <= set(HEX):
            return self.letters(text, kind, HEX)
        new = self.letters(text, kind)
        while kind in ("secret", "key") and set(new) <= set(HEX):  # hexadecimal ones have their own surrogates
            new = self.letters(new, kind)
        return new

    def _mailbox(self, part: str) -> str:
        """A part of the name before the @: a word as if it were a name, anything else letter by letter."""
        if part.isalpha() and part.islower() and part.capitalize().lower() == part:
            new = self.entity("name", part.capitalize()).lower()
            if len(new) == len(new.encode()) or not part.isascii():
                return new
        return self.letters(part, "mailbox") if any(c.isalnum() for c in part) else part

    def _surname(self, name: str) -> str:
        new = self.letters(name, "name")
        while new in NAME_LIST:  # first names only stand for first names
            new = self.letters(new, "name")
        return new

    def text(self, text: str) -> tuple[str, list[tuple[str, str]]]:
        """``text`` with surrogates, and the kind and text of each."""
        found, names = [], set()  # start, end and kind of each entity
        for match in entity_pattern(frozenset(k for k, signs in HINTS.items() if not any(map(text.__contains__, signs)))).finditer(text):
            kind = match.lastgroup
            start, end = match.span(kind)
            if kind in ("name", "full"):
                parts = [(start + m.start(), start + m.end(), m[0]) for m in re.finditer(r"\S+", match[kind])]
                found += [(a, b, "name") for a, b, _ in parts]
                names.update(part for _, _, part in parts)
            elif in_use(kind, match[kind]):
                found.append((start, end, KIND.get(kind, kind)))
        names = {n for n in names if n.title() not in CALENDAR}
        if names:  # a person keeps their new name wherever the text mentions them again
            forms = names | {n.upper() for n in names} | {n.title() for n in names if n.isupper()}
            taken = {a for a, _, _ in found}
            again = re.compile(rf"(?<![\w@.+-])(?:{'|'.join(sorted(map(re.escape, forms), key=len, reverse=True))})(?![\w@])")
            inside = [(a, b) for a, b, _ in sorted(found)]
            starts = [a for a, _ in inside]
            for m in again.finditer(text):
                before = bisect_right(starts, m.start()) - 1
                if m.start() not in taken and (before < 0 or inside[before][1] <= m.start()):
                    found.append((m.start(), m.end(), "name"))
        out, result, last = [], [], 0
        for start, end, kind in sorted(found):
            new = self.entity(kind, text[start:end])
            out += [text[last:start], new]
            result.append((kind, new))
            last = end
        return "".join([*out, text[last:]]), result


KEY_SETTING = "storeline.surrogate.key"


def surrogate_key(spark: SparkSession) -> str:
    """The session's secret key for surrogates. Without one each call makes a new key, so that nobody can undo the surrogates,
    and those of different runs don't match."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``entities``: kind and surrogate of each replacement.

    Replaced are email and network addresses, phone, card, account and social security numbers, passwords,
    tokens, access keys and private keys, and names of persons after a form of address (``TITLES``) or a common first
    name (``FIRST_NAMES``). Card and account numbers count only with valid check digits, which they keep, and accounts
    keep their country. All other characters stay as they are; null texts stay null. Equal entities have equal surrogates for the same
    ``key``; who has the key can find an entity from its surrogate, so keep it as secret as the texts.
    """
    entity = pa.list_(pa.struct([("kind", pa.string()), ("surrogate", pa.string())]))

    def prepare():
        surrogates = Surrogates(key)

        def compute(column: pa.Array) -> list[pa.Array]:
            done = [surrogates.text(t) if t else (t, []) for t in column.to_pylist()]
            rows = [[{"kind": k, "surrogate": s} for k, s in found] for _, found in done]
            return [pa.array([t for t, _ in done], pa.string()), pa.array(rows, entity)]

        return compute

    order = [c for c in docs.columns if c.lower() != "entities"]
    added = "text string, entities array<struct<kind:string,surrogate:string>>"
    return add_text_columns(docs.select(order), added, prepare).select(*order, "entities")
