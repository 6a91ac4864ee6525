"""Pseudonymise PII with keyed, format-preserving surrogates, using only Spark expressions.

Mentions are deduplicated into entities, and each entity gets a candidate surrogate of the same
kind, script and format. A candidate that collides with a real entity in the corpus or with another
entity's surrogate is regenerated. The mapping is therefore one-to-one and consistent across
documents, regardless of how a mention is formatted. Only documents that contain PII are joined to
their replacements, so the rest are never shuffled.
"""

import hashlib
import hmac

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from straphanger.functions.arrays import let
from straphanger.llm import entities
from straphanger.llm.entities import CARD, EMAIL, IP, NAME
from straphanger.llm.frames import (
    find_match_spans,
    with_lookup_value,
    row_key,
    salted_join,
    text_hash,
    to_valid_utf8,
)
from straphanger.scratch import ScratchTables, materialise, scratch_space
from straphanger.sources.tables import create_dataframe

# Replacement characters for each regex character class. The first matching class is used.
_REPLACEMENT_ALPHABETS = {
    r"\d": "0123456789",
    "[aeiouyà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстх",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرزسعفقكلمن",
    r"\p{IsHebrew}": "בגדהזחטלסעקרשת",
    r"[\p{IsDevanagari}&&\p{L}]": "कगचजतदनपबमरलवस",
    r"\p{IsHan}": "山川田林木本中村石井",
    r"\p{IsHiragana}": "かきさしたちなにまみ",
    r"\p{IsKatakana}": "カキサシタチナニマミ",
    r"\p{IsHangul}": "가나다라마바사자하",
    r"\p{L}": "bcdfghklmnprstvz",
}

# Suffixes that mark the gender of a Slavic, Greek or Nordic family name, or of a given name.
_GENDERED_SUFFIX = (
    "(?<=..)([ое]ва?|ина?|ский|ская|[oe]va?|sk[iay]|ος|ου|[ηα]ς|son|dóttir|[aoая])$"
)

# After this many collisions, the surrogate grows by one character to enlarge the candidate space.
_ATTEMPTS_PER_LENGTH = 4
_MAX_ATTEMPTS = 64


def _hmac_sha256(key: str, message: Column) -> Column:
    """Compute the HMAC-SHA256 of ``message``."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner, outer = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))
    return F.sha2(F.concat(outer, inner_hash), 256)


def _draw(seed: Column, index: Column, num_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, index), F.lit(num_choices)).cast("int")


def _scramble(text: Column, seed: Column) -> Column:
    """Replace each letter and digit with a pseudorandom one from the same character class."""

    def replace_char(char: Column, index: Column) -> Column:
        case_expr = F
        for pattern, alphabet in _REPLACEMENT_ALPHABETS.items():
            replacement = F.substr(
                F.lit(alphabet), _draw(seed, index, len(alphabet)) + 1, F.lit(1)
            )
            case_expr = case_expr.when(char.rlike(pattern), replacement)
        return case_expr.otherwise(char)

    return F.array_join(F.transform(F.split(text, ""), replace_char), "")


def _luhn_sum(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, digit).otherwise(doubled).cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)


def _generate_ip_surrogate(value: Column, seed: Column, keep_widths: Column) -> Column:
    def replace_octet(octet: Column, index: Column) -> Column:
        return (
            F.when(~keep_widths, _draw(seed, index, 256))
            .when(F.length(octet) == 1, 1 + _draw(seed, index, 9))
            .when(F.length(octet) == 2, 10 + _draw(seed, index, 90))
            .otherwise(100 + _draw(seed, index, 155))
        )

    return F.concat_ws(
        ".", F.transform(F.split(value, r"\."), replace_octet).cast("array<string>")
    )


def _generate_candidate(key: str) -> Column:
    """Generate a candidate surrogate from the ``kind``, ``value`` and ``attempt`` columns."""
    kind = F.col("kind")
    value = F.col("value")
    attempt = F.col("attempt")
    pad_len = F.floor(attempt / _ATTEMPTS_PER_LENGTH).cast("int")

    # Preserve a number's first digit, a name's gendered suffix and an email's top-level domain.
    prefix = F.when(kind.isin(EMAIL, NAME), "").otherwise(F.substring(value, 1, 1))
    body = (
        F.when(kind == EMAIL, F.substring_index(value, "@", 1))
        .when(kind == NAME, F.regexp_replace(value, _GENDERED_SUFFIX, ""))
        .when(kind == CARD, F.regexp_replace(value, "^.|.$", ""))
        .otherwise(F.substr(value, F.lit(2)))
    )
    domain = F.regexp_extract(value, r"@.*\.", 0)
    new_domain = let(_hmac_sha256(key, domain), lambda seed: _scramble(domain, seed))
    suffix = (
        F.when(kind == EMAIL, F.concat(new_domain, F.substring_index(value, ".", -1)))
        .when(kind == NAME, F.regexp_extract(value, _GENDERED_SUFFIX, 0))
        .otherwise("")
    )

    def append_check_digit(base: Column) -> Column:
        check_digit = F.pmod(
            _luhn_sum(value) - _luhn_sum(F.concat(base, F.lit("0"))), F.lit(10)
        )
        return F.when(
            kind == CARD, F.concat(base, check_digit.cast("string"))
        ).otherwise(base)

    def generate(seed: Column) -> Column:
        base = F.concat(
            prefix,
            _scramble(F.rpad(body, F.length(body) + pad_len, body), seed),
            suffix,
        )
        ip_address = _generate_ip_surrogate(value, seed, pad_len == 0)
        return F.when(kind == IP, ip_address).otherwise(let(base, append_check_digit))

    return let(
        _hmac_sha256(key, F.concat_ws(":", kind, attempt.cast("string"), value)),
        generate,
    )


def _build_given_name_mapping(key: str) -> list[tuple[str, str, str]]:
    """Map each known given name to the next of the same script and gender, in cyclic HMAC order."""
    mapping = []
    for names in entities.GIVEN_NAMES.values():
        cycle = [name.lower() for name in names]
        cycle.sort(key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"))
        mapping += [
            (NAME, name, successor)
            for name, successor in zip(cycle, cycle[1:] + cycle[:1])
        ]
    return mapping


def assign_surrogates(
    mentions: DataFrame, key: str, scratch: ScratchTables
) -> DataFrame:
    """Assign a unique ``surrogate`` to each (``kind``, ``value``) pair and each known given name.

    If several entities generate the same unused candidate, the smallest ``value`` gets it.
    """
    schema = {"kind": "string", "value": "string", "surrogate": "string"}
    assigned = create_dataframe(
        mentions.sparkSession, schema, _build_given_name_mapping(key)
    )
    originals = mentions.select("kind", "value").distinct()
    originals = pending = scratch.save(
        originals.join(F.broadcast(assigned), ["kind", "value"], "left_anti")
    )

    candidate = _generate_candidate(key).alias("surrogate")
    # Reserved surrogates have a null ``value``, so they rank ahead of any colliding candidate.
    window = Window.partitionBy("surrogate", "kind").orderBy(F.asc_nulls_first("value"))
    for attempt in range(_MAX_ATTEMPTS):
        reserved = assigned.select("kind", "surrogate").union(originals)
        candidates = scratch.save(
            pending.withColumn("attempt", F.lit(attempt))
            .select("kind", "value", candidate)
            .unionByName(reserved, allowMissingColumns=True)
            .withColumn("granted", F.row_number().over(window) == 1)
            .filter(F.col("value").isNotNull())
        )
        assigned = assigned.union(candidates.filter("granted").drop("granted"))
        pending = candidates.filter(~F.col("granted")).select("kind", "value")
        if pending.isEmpty():
            return assigned
    raise RuntimeError(
        "the corpus leaves too few unused values to draw surrogates from"
    )


def _apply_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Apply a mention's letter case, or its country code and separators, to a surrogate."""

    def match_case(old: Column, new: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    characters = F.split(surrogate, "")
    case_matched = F.array_join(
        F.zip_with(F.split(mention, ""), characters, match_case), ""
    )
    separators = F.split(
        F.regexp_replace(mention, entities.COUNTRY_CODE, ""), r"\d", -1
    )
    country_code = F.regexp_extract(mention, entities.COUNTRY_CODE, 0)
    return (
        F.when(
            ~kind.isin(EMAIL, IP, NAME),
            F.concat(country_code, _interleave(separators, characters)),
        )
        .when(mention == F.upper(mention), F.upper(surrogate))
        .otherwise(case_matched)
    )


def _interleave(left: Column, right: Column) -> Column:
    return F.array_join(F.zip_with(left, right, lambda x, y: F.concat_ws("", x, y)), "")


def pseudonymise_pii(
    docs: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Replace PII throughout each text and add a ``replaced`` array listing the replacements.

    Covers email and IPv4 addresses, card, phone and national ID numbers, and names. Each entry
    has the ``start`` and ``end`` in the original text, the ``kind`` and the ``surrogate``.
    A known given name maps to another of the same script and gender. A surrogate card number
    passes the Luhn check if and only if the original did. Null, empty and PII-free texts are
    unchanged, and duplicate rows get the same result.

    For a given key, an entity gets the same surrogate in any corpus, barring collisions. Keep both
    the key and the query plans secret, as the plans contain values derived from the key. The
    entity-to-surrogate mapping tables are deleted before this function returns.
    """
    if not key:
        raise ValueError("surrogates need a key")
    text = to_valid_utf8(text_column)
    doc_key = row_key(F.col(id_column), text_hash(text_column))
    pattern = entities.build_pii_pattern(text)
    mention = F.col("text")
    kind = F.col("kind")
    has_pii = entities.contains_pii(text)
    pii_docs = docs.filter(has_pii)
    clean_docs = docs.filter(~has_pii)

    with scratch_space(docs.sparkSession) as scratch:
        keyed_docs = pii_docs.select(doc_key.alias("document"), text.alias("whole"))
        matches = find_match_spans(
            F.col("whole"), entities.build_pii_pattern(F.col("whole"))
        )
        mentions = scratch.save(
            keyed_docs.select("document", F.inline(matches))
            .withColumn("kind", entities.classify_mention(mention))
            .withColumn("value", entities.normalise_mention(mention, kind))
        )
        surrogates = assign_surrogates(mentions, key, scratch)
        surrogate = _apply_mention_format(mention, kind, F.col("surrogate")).alias(
            "surrogate"
        )
        replacements = materialise(
            salted_join(mentions, surrogates, ["value", "kind"], "document")
            .groupBy("document")
            .agg(
                F.collect_set(F.struct("start", "end", "kind", surrogate)).alias(
                    "replaced"
                )
            )
            .withColumn("replaced", F.sort_array("replaced"))
        )

    new_text = _interleave(F.split(text, pattern, -1), F.col("replaced.surrogate"))
    joined = with_lookup_value(pii_docs, doc_key, replacements, "replaced")
    pseudonymised_docs = joined.withColumn(text_column, new_text)
    return pseudonymised_docs.union(
        clean_docs.drop("replaced").withColumn("replaced", F.array())
    )
