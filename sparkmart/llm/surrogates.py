"""Pseudonymize personal data (PII) with format-preserving surrogates, so that the text still reads naturally.

A surrogate is derived from a secret key and the entity's canonical form, so each entity has one surrogate across the
corpus regardless of formatting. Digits map to digits, and letters keep their script, case and vowel/consonant class.
Card and account numbers get valid check digits, and given names are permuted within their script and gender. No Python
runs on the executors.
"""

import hashlib
import hmac

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    left,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    row_number,
    sha2,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from sparkmart.llm.entities import (
    GIVEN_NAMES,
    STREET_WORD,
    split_on_mentions,
    single_word_or_null,
    mentions,
    parse_mention,
    build_surname_patterns,
)
from sparkmart.llm.rows import (
    ROW_KEY,
    restored,
    row_key,
    alias_passthrough_columns,
    text_column,
)
from sparkmart.operators.joins import skew_aware_join, union_all
from sparkmart.scratch import materialize_to_parquet

# After this many collisions a format is considered exhausted, and each further attempt may add a character.
FORMAT_PRESERVING_ATTEMPTS = 6
MAX_ATTEMPTS = 40

_ENTITY_KEY = ["kind", "value"]
_SEPARATOR_INSENSITIVE_KINDS = ("card", "iban", "phone", "social_security")
_CASE_INSENSITIVE_KINDS = ("email", "ipv6", "mac", "surname")

# Replaces words like "Street" or "St" in an address's canonical form.
_STREET_PLACEHOLDER = "~"

# Maps lowercase character classes to their replacement alphabets. The first match wins.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    "[αάεέηήιίοόυύωώ]": "αεηιου",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجدرزسعفقكلمنه",
    r"\p{IsHebrew}": "בגדהזחטלסעקרשת",
    r"[\p{IsDevanagari}&&\p{L}]": "कगचजतदनपबमरलवस",
    r"\p{IsHan}": "安白方高何江金李林明山田文夏",
    r"\p{IsHiragana}": "あいうかきさしたなはまやらわ",
    r"\p{IsKatakana}": "アイウカキサシタナハマヤラワ",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{L}": "bcdfghjklmnprstvwz",
}


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace every mention that ``entities`` detects in ``text`` with a surrogate, and add ``n_replaced``.

    A surname that appears with a title or given name is also replaced wherever it appears alone in the same text.

    Distinct entities get distinct surrogates, and no surrogate collides with a real value in the corpus, except that
    given names are permuted among themselves. Texts without mentions, including null and empty ones, are unchanged,
    and duplicate rows remain identical. Texts are never truncated, and ids may be null or duplicated. Other columns
    pass through unless an output column has the same name. Empty input returns no rows.

    Anyone with ``key``, or its digest from the query plan, can test guesses of the original values. The mapping from
    real values to surrogates remains in the shared folder until the application ends.
    """
    if not key:
        raise ValueError("missing required setting: key")
    working_df = alias_passthrough_columns(docs, **row_key(), text=text_column())
    mentions_df = materialize_to_parquet(_extract_mentions(working_df), "mentions")
    mention = col("mention")
    exploded_parts = posexplode_outer(parse_mention(mention)).alias("place", "part")
    parts = mentions_df.select(
        *ROW_KEY, "number", single_word_or_null(mention).alias("word"), exploded_parts
    )
    parts = materialize_to_parquet(
        parts.select("*", "part.*")
        .drop("part")
        .withColumn("value", _canonical_value()),
        "mention-parts",
    )

    surrogates = assign_surrogates(
        parts.filter("kind is not null").select(*_ENTITY_KEY), key
    )
    replacements = (
        skew_aware_join(parts, surrogates, _ENTITY_KEY, "left")
        .select(
            *ROW_KEY, "number", "word", "place", _restore_formatting().alias("text")
        )
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY, "number", "word")
        .agg(array_join(_collect_sorted_texts("place"), "").alias("text"))
        .groupBy(*ROW_KEY)
        .agg(
            _collect_sorted_texts("number").alias("replacements"),
            collect_set("word").alias("lone_words"),
        )
    )
    working_df = skew_aware_join(
        working_df,
        materialize_to_parquet(replacements, "replacements"),
        ROW_KEY,
        "left",
    )
    replacement_texts = col("replacements")
    segments = split_on_mentions(col("text"), col("lone_words"))
    text = when(replacement_texts.isNull(), col("text")).otherwise(
        _interleave(segments, replacement_texts)
    )
    return restored(
        working_df,
        docs,
        text=text,
        n_replaced=coalesce(array_size(replacement_texts), lit(0)).cast("bigint"),
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct pair of ``kind`` and canonical ``value``.

    A candidate is rejected if it is a real value, is already assigned, or goes to a smaller value in the same attempt.
    Only entities whose candidates were rejected are retried.
    """
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    entities = materialize_to_parquet(entities.distinct(), "entities")
    assigned = [
        entities.filter("kind = 'given_name'").withColumn(
            "surrogate", _surrogate_given_name(key_digest)
        )
    ]
    pending = entities.filter("kind != 'given_name'")
    reserved = pending.select("kind", col("value").alias("surrogate"))
    is_first_candidate = (
        row_number().over(Window.partitionBy("kind", "surrogate").orderBy("value")) == 1
    )
    for attempt in range(MAX_ATTEMPTS):
        candidates = _generate_candidates(pending, key_digest, attempt)
        checked = candidates.join(
            reserved.withColumn("taken", lit(True)), ["kind", "surrogate"], "left"
        )
        checked = materialize_to_parquet(
            checked.withColumn("free", col("taken").isNull() & is_first_candidate),
            "proposals",
        )
        assigned.append(checked.filter("free").select(*_ENTITY_KEY, "surrogate"))
        pending = checked.filter("not free").select(*_ENTITY_KEY)
        if pending.isEmpty():
            return union_all(assigned)
        reserved = reserved.unionByName(assigned[-1].drop("value"))
    raise RuntimeError(
        f"some entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract each distinct text's mentions. Only texts that name a person get a second pass for surnames."""
    first_pass = col("first")
    surnames = col("surnames")
    annotated_docs = docs.withColumn("first", mentions(col("text"))).withColumn(
        "surnames", build_surname_patterns(first_pass)
    )
    all_mentions = when(
        array_size(surnames) > 0, mentions(col("text"), surnames)
    ).otherwise(first_pass)
    exploded = annotated_docs.select(
        *ROW_KEY, posexplode_outer(all_mentions).alias("number", "mention")
    )
    return exploded.filter("number is not null").distinct()


def _canonical_value() -> Column:
    kind, raw_value = col("kind"), col("written")
    return (
        when(
            kind.isin(*_SEPARATOR_INSENSITIVE_KINDS),
            regexp_replace(raw_value, r"\W", ""),
        )
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), F.lower(raw_value))
        .when(
            kind == "address",
            regexp_replace(raw_value, STREET_WORD, _STREET_PLACEHOLDER),
        )
        .otherwise(raw_value)
    )


def _restore_formatting() -> Column:
    """Format the surrogate with the separators, casing or street words that ``_canonical_value`` removed."""
    kind = col("kind")
    raw_value = col("written")
    surrogate_chars = split("surrogate", "")
    cased_chars = zip_with(split(raw_value, ""), surrogate_chars, _match_case)
    street_words = regexp_extract_all(raw_value, lit(STREET_WORD), 0)
    return (
        when(kind.isNull(), raw_value)
        .when(
            kind.isin(*_SEPARATOR_INSENSITIVE_KINDS),
            _interleave(split(raw_value, r"\w"), surrogate_chars),
        )
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), array_join(cased_chars, ""))
        .when(
            kind == "address",
            _interleave(split("surrogate", _STREET_PLACEHOLDER), street_words),
        )
        .otherwise(col("surrogate"))
    )


def _surrogate_given_name(key_digest: str) -> Column:
    """Map each name to the next in HMAC order within its script and gender, so the mapping is one-to-one."""
    successors = {}
    for names in GIVEN_NAMES.values():
        ordered = sorted(
            names.split(),
            key=lambda name: hmac.digest(key_digest.encode(), name.encode(), "sha256"),
        )
        successors |= zip(ordered, ordered[1:] + ordered[:1], strict=True)
    return str_to_map(lit(",".join(map(":".join, successors.items()))))[col("value")]


def _generate_candidates(
    entities: DataFrame, key_digest: str, attempt: int
) -> DataFrame:
    kind = col("kind")
    value = col("value")
    seed = col("seed")
    scrambled = col("scrambled")
    pad_length = max(attempt + 1 - FORMAT_PRESERVING_ATTEMPTS, 0)

    def hash_with_key(*values: Column) -> Column:
        return sha2(concat_ws(":", lit(key_digest), *values), 256)

    base_value = when(kind == "email", substring_index(value, "@", 1)).otherwise(value)
    padding = when(kind == "surname", ("an" * pad_length)[:pad_length]).otherwise(
        "0" * pad_length
    )
    scramble_inputs = {
        "model": concat(base_value, padding),
        "seed": hash_with_key(kind, lit(attempt), value),
        "is_hex": kind.isin("ipv6", "mac", "secret")
        & value.rlike(r"\A[\p{XDigit}:-]+\z"),
    }
    seeded = entities.withColumns(scramble_inputs).withColumn(
        "scrambled", _scramble_characters(*map(col, scramble_inputs))
    )

    # Seed on the domain alone, so emails that share a domain also share its surrogate. The top-level domain is kept.
    domain, tld = (
        regexp_extract(value, r"(@.*)(\.[^.]*)\z", group) for group in (1, 2)
    )
    surrogate = (
        when(
            kind == "email",
            concat(
                scrambled,
                _scramble_characters(domain, hash_with_key(domain), lit(False)),
                tld,
            ),
        )
        .when(
            kind == "card",
            _append_luhn_digit(concat(left(value, lit(1)), substr(scrambled, lit(3)))),
        )
        .when(
            kind == "iban", _build_iban(left(value, lit(2)), substr(scrambled, lit(5)))
        )
        .when(kind == "ipv4", _surrogate_ipv4(value, seed, any_width=pad_length > 0))
        .when(kind == "address", regexp_replace(scrambled, r"(?<!\d)0", "1"))
        .otherwise(scrambled)
    )
    return seeded.select(*_ENTITY_KEY, surrogate.alias("surrogate"))


def _seeded_index(seed: Column, position: Column, n_choices: Column) -> Column:
    return pmod(xxhash64(seed, position), n_choices).cast("int")


def _scramble_characters(model: Column, seed: Column, is_hex: Column) -> Column:
    """Replace each letter and digit of the ``model`` string with a pseudorandom character of the same class."""

    def replace_character(character: Column, position: Column) -> Column:
        lower = F.lower(character)
        alphabet = when(lower.between("a", "f") & is_hex, "abcdef")
        for pattern, letters in _ALPHABETS.items():
            alphabet = alphabet.when(lower.rlike(pattern), letters)
        replacement = substr(
            alphabet, _seeded_index(seed, position, length(alphabet)) + 1, lit(1)
        )
        return coalesce(_match_case(character, replacement), character)

    return array_join(transform(split(model, ""), replace_character), "")


def _match_case(model: Column, character: Column) -> Column:
    return when(model != F.lower(model), upper(character)).otherwise(character)


def _surrogate_ipv4(address: Column, seed: Column, any_width: bool) -> Column:
    def replace_octet(octet: Column, position: Column) -> Column:
        width = lit(0) if any_width else length(octet)
        min_value = get(lit([0, 1, 10, 100]), width)
        n_choices = get(lit([256, 9, 90, 155]), width)
        return (min_value + _seeded_index(seed, position, n_choices)).cast("string")

    return array_join(transform(split(address, r"\."), replace_octet), ".")


def _append_luhn_digit(digits: Column) -> Column:
    """Append the Luhn check digit: from the right, every other digit is doubled and its digits are summed."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(digits), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with ISO 13616 check digits, chosen so that the rearranged number mod 97 equals 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return concat(remainder, conv(character, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return format_string("%s%02d%s", country, 98 - remainder, account)


def _collect_sorted_texts(order_column: str) -> Column:
    return sort_array(collect_list(struct(order_column, "text")))["text"]


def _interleave(segments: Column, insertions: Column) -> Column:
    return array_join(
        zip_with(
            segments,
            insertions,
            lambda segment, insertion: concat_ws("", segment, insertion),
        ),
        "",
    )
