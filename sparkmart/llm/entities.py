"""Detect PII and credentials in text using Spark's built-in regular expression functions."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    concat_ws,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma Gabriela Hannah Ingrid
        Isabel Jennifer Jessica Julia Katharina Laura Linda Lucia Margaret Maria Mary Monika Olivia Patricia Sarah
        Sophie Susan Ursula""",
    (
        "Latin",
        "male",
    ): """Alejandro Andrew Carlos Charles Christopher Daniel David Diego François George Jacques James
        Javier John Joseph Jürgen Klaus Luis Matthew Michael Miguel Paul Peter Philippe Pierre Richard Robert Thomas
        William Wolfgang""",
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Игорь Максим Михаил Николай Павел Сергей",
    (
        "Greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Κωνσταντίνα Μαρία",
    (
        "Greek",
        "male",
    ): "Αθανάσιος Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}

# Honorifics, surname particles, and gendered suffixes of Russian and Greek surnames.
# None of these are redacted.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra"
PARTICLES = "da de del della den der di du la van von"
SURNAME_ENDINGS = "ова ева ёва ина ская ов ев ёв ин ский ος ου ης ας η α"

# Street types, which are not redacted either.
ENGLISH_STREETS = "Avenue Ave Boulevard Blvd Lane Road Rd Street St"
FRENCH_STREETS = "allée avenue boulevard chemin impasse quai rue"
GERMAN_STREETS = "allee gasse straße strasse"
SPANISH_STREETS = "Avenida Calle Paseo"


class EntityPattern(NamedTuple):
    """Regexes for an entity type: a non-sensitive prefix (``lead``) followed by the sensitive ``value``."""

    lead: str
    value: str


def _regex_alternation(*word_lists: str) -> str:
    return f"(?:{'|'.join(' '.join(word_lists).split())})"


_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_SECRET_PREFIX = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?(?:=|:(?= ?\S{0,200}\d)) ?["']?"""
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

_GIVEN_NAME = _regex_alternation(*GIVEN_NAMES.values())
_TITLE = rf"{_regex_alternation(TITLES)}\.?"
_PARTICLE_OR_INITIAL = rf"(?:{_regex_alternation(PARTICLES)} |\p{{Lu}}\. )"
_CAPITAL = r"[\p{Lu}&&[\p{IsLatin}\p{IsCyrillic}\p{IsGreek}]]"
_NAME = (
    rf"(?:[OD]['’]|Ma?c)?{_CAPITAL}\p{{Ll}}{{1,40}}+(?:-{_CAPITAL}\p{{Ll}}{{1,40}}+)?"
)

# A name must not consume the start of the next mention, or the rest of that mention would be missed.
_SURNAME = (
    rf"{_PARTICLE_OR_INITIAL}{{0,2}}(?!{_SECRET_PREFIX}){_NAME}(?![\w.%+-]{{0,127}}@)"
)
_SURNAMES = rf"{_SURNAME}(?: (?!(?:{_TITLE}|{_GIVEN_NAME}){_WORD_END}){_SURNAME})?"

_HOUSE_NUMBER = r"[1-9]\d{0,4}+[a-z]?"
_ADDRESSES = (
    rf"{_HOUSE_NUMBER} (?:{_NAME} ){{1,3}}{_regex_alternation(ENGLISH_STREETS)}",
    rf"{_HOUSE_NUMBER},? {_regex_alternation(FRENCH_STREETS)} {_SURNAMES}",
    rf"{_CAPITAL}\p{{Ll}}{{2,40}}{_regex_alternation(GERMAN_STREETS)} {_HOUSE_NUMBER}",
    rf"{_regex_alternation(SPANISH_STREETS)} {_SURNAMES},? {_HOUSE_NUMBER}",
)
STREET_WORD = (
    f"(?:{_WORD_START}{_regex_alternation(ENGLISH_STREETS, FRENCH_STREETS, SPANISH_STREETS, PARTICLES)}"
    f"|{_regex_alternation(GERMAN_STREETS)}){_WORD_END}"
)

# Listed in priority order: if several entity types match, the first takes precedence.
ENTITY_PATTERNS = {
    "secret": EntityPattern(
        _SECRET_PREFIX, r"""(?=[^\s"']{0,200}[A-Za-z0-9])[^\s"']{6,}+"""
    ),
    "email": EntityPattern(
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    "access_key": EntityPattern(r"(?:AKIA|ASIA|gh[pousr]_)", r"[A-Za-z0-9]{16,}+"),
    "card": EntityPattern(
        "", r"(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})(?!\d)"
    ),
    "iban": EntityPattern(
        "", rf"[A-Z]{{2}}\d\d(?: ?[A-Z\d]{{4}}){{3,7}}(?: ?\d{{1,3}})?{_WORD_END}"
    ),
    "ipv4": EntityPattern("", rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"),
    "ipv6": EntityPattern(
        "", rf"\p{{XDigit}}{{1,4}}+(?::\p{{XDigit}}{{1,4}}){{7}}{_WORD_END}"
    ),
    "mac": EntityPattern(
        "", rf"\p{{XDigit}}{{2}}(?::\p{{XDigit}}{{2}}){{5}}{_WORD_END}"
    ),
    "social_security": EntityPattern("", r"\d{3}-\d\d-\d{4}(?!\d)"),
    "phone": EntityPattern(
        r"(?:\+\d{1,3}(?:[ .-]|(?=\())|\+)?",
        r"(?:(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)"
        r"|(?=[\d(])(?<=\+|\+\d{1,3}[ .-])(?:\(\d{1,4}\) ?)?\d(?:[ -]?\d){6,13}(?!\.?\d))",
    ),
    "address": EntityPattern(
        "",
        rf"(?=[\d\p{{Lu}}])(?:{'|'.join(_ADDRESSES)}){_WORD_END}(?!(?<=\d)(?:[.-]\d| \d{{4}} \d))",
    ),
    "person": EntityPattern(
        "",
        rf"(?=\p{{Lu}}\p{{Ll}})(?:(?:(?:{_TITLE}|{_GIVEN_NAME}) ){{1,4}}{_SURNAMES}|{_GIVEN_NAME}){_WORD_END}",
    ),
}

_MENTION = f"{_WORD_START}(?:{'|'.join(lead + value for lead, value in ENTITY_PATTERNS.values())})"


def mentions(text: Column, surnames: Column | None = None) -> Column:
    """Extract entity mentions in order, including standalone occurrences of ``surnames``."""
    return regexp_extract_all(
        text, lit(_MENTION) if surnames is None else _build_mention_pattern(surnames), 0
    )


def build_surname_patterns(entity_mentions: Column) -> Column:
    """Build a regex for each surname in an array of mentions, matching both its masculine and feminine forms."""
    names = F.filter(
        array_distinct(entity_mentions),
        lambda mention: mention.rlike(rf"\A{ENTITY_PATTERNS['person'].value}\z"),
    )
    stems = F.filter(
        flatten(transform(names, _parse_name)), lambda part: part.kind == "surname"
    )["written"]
    return transform(
        array_distinct(stems),
        lambda stem: concat(stem, lit(f"{_regex_alternation(SURNAME_ENDINGS)}?")),
    )


def single_word_or_null(mention: Column) -> Column:
    """Return the mention if it is a single word, otherwise null."""
    return when(mention.rlike(r"\A[\p{L}'’]++\z"), mention)


def split_on_mentions(text: Column, single_word_mentions: Column) -> Column:
    """Split the text on its mentions. ``single_word_mentions`` holds their ``single_word_or_null`` values."""
    return split(text, _build_mention_pattern(single_word_mentions))


def parse_mention(mention: Column) -> Column:
    """Split a mention into consecutive parts, each with its text (``written``) and ``kind`` (null if not sensitive).

    Names are split into given names and a surname stem, so that "Mrs Ito" and "Emma Ito" share an entity.
    """
    parts = _parse_name(mention)
    for entity_type, (lead, value) in reversed(ENTITY_PATTERNS.items()):
        if entity_type != "person":
            anchored_pattern = rf"\A({lead})({value})\z"
            prefix, sensitive_value = (
                regexp_extract(mention, anchored_pattern, group) for group in (1, 2)
            )
            parts = when(
                mention.rlike(anchored_pattern),
                array(
                    _part_struct(None, prefix),
                    _part_struct(entity_type, sensitive_value),
                ),
            ).otherwise(parts)
    return F.filter(parts, lambda part: part.written != "")


def _build_mention_pattern(words: Column) -> Column:
    # The final alternative never matches, so an empty word list adds no matches.
    alternation = concat_ws("|", words, lit("(?!)"))
    return concat(
        lit(rf"{_MENTION}|(?=\p{{Lu}}){_WORD_START}(?:"),
        alternation,
        lit(f"){_WORD_END}"),
    )


def _parse_name(name: Column) -> Column:
    words = regexp_extract_all(
        name, lit(f"{_TITLE} |{_PARTICLE_OR_INITIAL}|[ -]|[^ -]+"), 0
    )
    return flatten(transform(words, _parse_name_word))


def _parse_name_word(word: Column) -> Column:
    inflection_pattern = rf"\A(.{{2,}}?)({_regex_alternation(SURNAME_ENDINGS)}?)\z"
    stem, suffix = (regexp_extract(word, inflection_pattern, group) for group in (1, 2))
    return (
        when(word.rlike(r"[ -]\z"), array(_part_struct(None, word)))
        .when(
            word.rlike(rf"\A{_GIVEN_NAME}\z"), array(_part_struct("given_name", word))
        )
        .otherwise(array(_part_struct("surname", stem), _part_struct(None, suffix)))
    )


def _part_struct(entity_type: str | None, text: Column) -> Column:
    return struct(lit(entity_type).cast("string").alias("kind"), text.alias("written"))
