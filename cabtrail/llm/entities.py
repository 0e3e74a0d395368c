"""PII detection patterns and normalisation rules for each entity type.

A *mention* is a matched text span. Its *prefix*, such as ``token = "`` or a country code, gives
context but is not identifying. The remainder is its *body*, and its *value* is the normalised body,
so all mentions of the same entity have the same value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice",
        "Anna",
        "Camille",
        "Carmen",
        "Claire",
        "Elena",
        "Elizabeth",
        "Emily",
        "Emma",
        "Fatima",
        "Hannah",
        "Isabel",
        "Jane",
        "Jennifer",
        "Julia",
        "Laura",
        "Linda",
        "Lucía",
        "Maria",
        "Marie",
        "Mary",
        "Olivia",
        "Patricia",
        "Priya",
        "Sarah",
        "Sophie",
        "Susan",
    ),
    ("Latin", "male"): (
        "Ahmed",
        "Andreas",
        "Antonio",
        "Bob",
        "Carlos",
        "Charles",
        "Daniel",
        "David",
        "François",
        "George",
        "Hans",
        "James",
        "Javier",
        "John",
        "José",
        "Joseph",
        "Juan",
        "Klaus",
        "Luis",
        "Michael",
        "Paul",
        "Peter",
        "Pierre",
        "Richard",
        "Robert",
        "Thomas",
        "William",
    ),
    ("Cyrillic", "female"): (
        "Анна",
        "Екатерина",
        "Елена",
        "Ирина",
        "Мария",
        "Наталья",
        "Ольга",
    ),
    ("Cyrillic", "male"): (
        "Александр",
        "Алексей",
        "Андрей",
        "Дмитрий",
        "Иван",
        "Михаил",
        "Сергей",
    ),
    ("Greek", "female"): ("Βασιλική", "Ελένη", "Κατερίνα", "Μαρία", "Σοφία"),
    ("Greek", "male"): ("Γιάννης", "Γιώργος", "Δημήτρης", "Κώστας", "Νίκος"),
}
# Honorifics that precede a name.
_TITLES = ("Dr", "Frau", "Herr", "Mme", "Mr", "Mrs", "Ms", "Prof", "Sr", "Sra")

_ALL_GIVEN = [name for names in GIVEN_NAMES.values() for name in names]
_GIVEN = f"(?:{'|'.join(_ALL_GIVEN)})"
_NAME = r"(?:O['’]|Ma?c)?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
_BEFORE = r"(?<![\p{L}\p{N}])"
_AFTER = r"(?![\p{L}\p{N}])"
_FULL_NAME = (
    rf"(?=\p{{Lu}}\p{{Ll}}{{1,30}}+\.? \p{{Lu}}){_BEFORE}"
    rf"(?:(?:{'|'.join(_TITLES)})\.? |(?={_GIVEN} {_NAME}))"
    rf"((?:{_GIVEN} (?={_GIVEN} ))?{_NAME}(?: {_NAME})?){_AFTER}"
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_PREFIX = (
    r"""(?i:(?:api|access|secret)[_-]?key|secret|token|passw(?:or)?d)["']? {0,3}[=:] {0,3}"""
    r"""(?:["']|(?=[A-Za-z_+/-]{0,64}\d))"""
    r"|Bearer (?=[\w+/.-]{20})|AKIA(?=[A-Z0-9]{16})|(?:gh[pousr]_|sk-|xox[abprs]-)(?=[\w-]{20})"
)
# Patterns are tried in this order for both detection and classification.
_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "secret": rf"(?:{_SECRET_PREFIX})[\w+/.-]{{7,}}[A-Za-z0-9]",
    "card": r"\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:(?:[ .-]| ?\(|\) ?)?\d){7,14}"
    ),
}
_COUNTRY_CODE = r"\+(?:[17]|\d\d)"
NUMBER_KINDS = ("card", "ssn", "phone")


def mention_pattern(text: Column) -> Column:
    """Build a per-row regular expression that matches all PII mentions in ``text``.

    A name is recognised after a title, or from a known given name followed by a capitalised word.
    Each word of that name is then matched anywhere in the text, even on its own.
    """
    full_names = F.regexp_extract_all(text, F.lit(_FULL_NAME), 1)
    words = F.array_distinct(
        F.flatten(F.transform(full_names, lambda name: F.split(name, " ")))
    )
    sorted_words = F.sort_array(words, asc=False)
    alternation = F.concat_ws("|", F.lit("|".join(_PATTERNS.values())), sorted_words)
    return F.concat(F.lit(f"{_BEFORE}(?:"), alternation, F.lit(f"){_AFTER}"))


def classify_mention(mention: Column) -> Column:
    """Classify a mention as email, secret, card, ssn, ipv4, phone, given or family."""
    kind = F.when(mention.isin(_ALL_GIVEN), "given")
    for name, pattern in _PATTERNS.items():
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), name)
    return kind.otherwise("family")


def extract_mention_prefix(mention: Column, kind: Column) -> Column:
    """Extract the non-identifying prefix of a mention, which is left unchanged."""
    return (
        F.when(
            kind == "secret",
            F.regexp_extract(mention, f"^(?:{_SECRET_PREFIX}){{1,2}}", 0),
        )
        .when(kind == "phone", F.regexp_extract(mention, f"^{_COUNTRY_CODE}", 0))
        .otherwise("")
    )


def normalize_mention_value(body: Column, kind: Column) -> Column:
    """Strip number separators, lowercase emails and convert family names to masculine form."""
    masculine = F.regexp_replace(body, "(?<=ов|ев|ин)а$", "")
    masculine = F.regexp_replace(masculine, "(ο)υ$|([αη])$", "$1$2ς")
    return (
        F.when(kind.isin(*NUMBER_KINDS), F.regexp_replace(body, r"\D", ""))
        .when(kind == "email", F.lower(body))
        .when(kind == "family", masculine)
        .otherwise(body)
    )
