"""Java regular expressions and word lists for detecting PII."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names that are not also everyday words, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena Elizabeth
        Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura
        Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nathalie Olivia Patricia Priya
        Sabine Sarah Sofia Sophie Susan Ursula
        """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Alejandro Andreas Andrew Antonio Bob Carlos Charles Christopher Daniel David Diego
        Edward François George Hans Henry Jacques James Javier John José Joseph Juan Jürgen Klaus
        Luis Manuel Matthew Michael Miguel Mohammed Nicolas Paul Pedro Peter Philippe Pierre Rahul
        Richard Robert Stefan Thomas William Wolfgang
        """.split(),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics that mark the following capitalised words as a person's name.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

EMAIL = "email"
IP = "ip"
CARD = "card"
NATIONAL_ID = "national_id"
PHONE = "phone"
NAME = "name"

_LETTER = r"\p{L}\p{M}"
_EMAIL_LOCAL_CHAR = rf"[{_LETTER}0-9._%+-]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

_EMAIL = rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++@(?:[{_LETTER}0-9-]++\.){{1,16}}\p{{L}}{{2,}}+"
_NUMBER_PATTERNS = {
    IP: rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    CARD: r"(?<!\d\.)(?:\d{16}|[2-6]\d{12,18}|\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5})",
    NATIONAL_ID: r"\d{3}-\d\d-\d{4}",
    PHONE: (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}"
        r"|\+[1-9](?:[ .()-]{0,2}\d){7,14}"
    ),
}

# Phone country code, ignored during normalisation because it does not identify a subscriber.
COUNTRY_CODE = r"^\+(?:[17]|\d{3}(?=\D)|\d\d)"

_ANY_NUMBER = rf"(?=[\d+(])(?<!\w)(?:{'|'.join(_NUMBER_PATTERNS.values())})(?!\w)"
_NAME_WORD = rf"\p{{Lu}}[{_LETTER}]{{1,39}}+(?![{_LETTER}])"
_ANY_GIVEN_NAME = "|".join(
    f"{name}|{name.upper()}" for names in GIVEN_NAMES.values() for name in names
)
_FULL_NAME = (
    rf"(?=\p{{Lu}})(?<![{_LETTER}])(?=[{_LETTER}]++\.? \p{{Lu}})"
    rf"(?:(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}|(?=(?:{_ANY_GIVEN_NAME}) ))"
    rf"((?:[ -]?(?:\p{{Lu}}(?:['’]|\. ))?{_NAME_WORD}){{1,3}})"
)


def contains_pii(text: Column) -> Column:
    """Return whether the text contains PII. Much cheaper than extracting every mention."""
    has_email = text.contains("@") & text.rlike(_EMAIL)
    return (has_email | text.rlike(_ANY_NUMBER) | text.rlike(_FULL_NAME)).eqNullSafe(
        True
    )


def build_pii_pattern(text: Column) -> Column:
    """Build a per-row regex that matches every PII mention in the text.

    Names are detected by a leading title or known given name. Each word of a detected name then
    matches anywhere in that text, so "Anna Smith" also makes a standalone "Smith" match.
    """
    names = F.array_join(F.regexp_extract_all(text, F.lit(_FULL_NAME), 1), " ")
    words = F.array_distinct(F.regexp_extract_all(names, F.lit(_NAME_WORD), 0))
    case_variants = F.flatten(
        F.transform(words, lambda w: F.array(w, F.upper(w), F.initcap(w)))
    )
    alternation = F.array_join(F.array_distinct(case_variants), "|")
    whole_word = rf"|(?=\p{{Lu}})(?<![{_LETTER}])(?:$0)(?![{_LETTER}])".replace(
        "\\", "\\\\"
    )
    return F.concat(
        F.lit(f"{_EMAIL}|{_ANY_NUMBER}"),
        F.regexp_replace(alternation, ".+", whole_word),
    )


def classify_mention(mention: Column) -> Column:
    """Return the PII entity type of a mention."""
    kind = F.when(mention.contains("@"), EMAIL)
    for name, pattern in _NUMBER_PATTERNS.items():
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), name)
    return kind.otherwise(NAME)


def normalise_mention(mention: Column, kind: Column) -> Column:
    """Return the canonical form: digits for card, ID and phone numbers, otherwise lowercase."""
    digits = F.regexp_replace(mention, rf"{COUNTRY_CODE}|\D", "")
    return F.when(kind.isin(CARD, NATIONAL_ID, PHONE), digits).otherwise(
        F.lower(mention)
    )
