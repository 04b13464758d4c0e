"""Detect PII in text using regular expressions that run natively in Spark.

No pattern applies an unbounded quantifier to a group, so texts of any length are scanned in constant stack space.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names that are not also ordinary words, keyed by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Aisha Alice Amanda Anna Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma Fatima "
    "Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie Mary "
    "Monika Nancy Nathalie Olivia Patricia Priya Sabine Sarah Sophie Susan",
    (
        "Latin",
        "male",
    ): "Ahmed Andreas Andrew Anthony Antonio Carlos Charles Christopher Daniel David Edward François "
    "George Hans Henry Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Matthew Michael Miguel "
    "Mohammed Paul Peter Pierre Rahul Richard Robert Stefan Steven Thomas William",
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Максим Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
# Honorifics. Capitalised words that follow one are treated as a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Madame Monsieur Mme Señor Señora Sr Sra"
# Street suffixes, matched after a house number and street name.
STREET_TYPES = "Street St Avenue Ave Road Rd Boulevard Blvd Lane Terrace Crescent"


class EntityPattern(NamedTuple):
    """Regex for one entity format: a non-identifying prefix (`lead`) that is preserved, followed by the `body`."""

    kind: str
    lead: str
    body: str


_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_NUMBER_START = r"(?=\d)(?<!\d\.)"
_NUMBER_END = r"(?!\.\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9a-fA-F]"
_HEXTET = f"(?::{_HEX}{{1,4}})"
_NAME_WORD = r"\p{Lu}(?:\p{Ll}|'\p{Lu})\p{L}{0,40}(?:-\p{Lu}\p{L}{1,40})?"
_STREET_TYPE = "|".join(STREET_TYPES.split())

# If several patterns match, the first takes precedence.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@[\p{L}\p{N}.-]{1,253}\.\p{L}{2,24}",
    ),
    EntityPattern(
        "secret",
        r"""(?i:pass(?:word|wd)|pwd|secret|token|(?:api|access|secret)[_-]?key)["']?[ \t]{0,3}[=:][ \t]{0,3}["']?""",
        r"""(?:(?<=["'=])|(?=[^\s"']{0,64}\d))[\w+/!@#$%^&*.~-]{5,}[A-Za-z0-9]""",
    ),
    EntityPattern(
        "secret",
        "A[KS]IA|gh[pousr]_|sk-|xox[abps]-",
        r"[A-Za-z0-9][\w-]{14,}[A-Za-z0-9]",
    ),
    EntityPattern("secret", "eyJ", r"[\w-]{8,512}+\.[\w-]{8,}+\.[\w-]{7,}[A-Za-z0-9]"),
    EntityPattern(
        "secret", "Bearer (?!eyJ)", r"(?=[\w+/.~-]{0,64}\d)[\w+/.~-]{15,}[A-Za-z0-9]"
    ),
    EntityPattern(
        "iban", "", r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d[A-Z0-9]{3}){2,6}(?: ?\d{1,3})?"
    ),
    EntityPattern(
        "card",
        "",
        _NUMBER_START
        + r"(?:(?:\d{4}[ -]?){3}\d{4}|3\d{3}[ -]?\d{6}[ -]?\d{4,5})"
        + _NUMBER_END,
    ),
    EntityPattern("national_id", "", r"\d{3}-\d\d-\d{4}"),
    EntityPattern(
        "ipv4", "", _NUMBER_START + rf"(?:{_OCTET}\.){{3}}{_OCTET}" + _NUMBER_END
    ),
    EntityPattern(
        "ipv6",
        "",
        rf"[23fF]{_HEX}{{3}}(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}})",
    ),
    EntityPattern(
        "phone",
        r"(?:\+1[ .-]?)?",
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}" + _NUMBER_END,
    ),
    EntityPattern(
        "phone",
        r"\+(?:\d{1,3}[ .-]|[17]|\d\d)",
        r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}" + _NUMBER_END,
    ),
    EntityPattern(
        "street_address",
        "",
        rf"[1-9]\d{{0,4}}[A-Za-z]? (?:{_NAME_WORD} ){{1,3}}(?:{_STREET_TYPE})",
    ),
)

ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]
_GIVEN = "|".join(ALL_GIVEN_NAMES)
_TITLE = "|".join(TITLES.split())
_FULL_NAME = (
    rf"(?=\p{{Lu}}){_START}(?:(?:{_TITLE})\.? (?!(?:{_TITLE})\b)|(?=(?:{_GIVEN}) ))"
    rf"({_NAME_WORD}(?: (?:{_GIVEN}){_END}){{0,2}}(?: (?:\p{{Lu}}\. )?{_NAME_WORD})?){_END}"
)


def mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches all entity mentions in `text`.

    A word that follows a given name or title is treated as a family name everywhere it appears in the same text.
    """
    full_names = F.array_join(F.regexp_extract_all(text, F.lit(_FULL_NAME), 1), " ")
    name_words = F.sort_array(
        F.array_distinct(F.regexp_extract_all(full_names, F.lit(_NAME_WORD), 0)),
        asc=False,
    )
    entity_regex = "|".join(
        f"(?:{pattern.lead}){pattern.body}" if pattern.lead else pattern.body
        for pattern in ENTITY_PATTERNS
    )
    name_regex = F.concat_ws("|", name_words, F.lit(_GIVEN))
    return F.concat(
        F.lit(rf"{_START}(?:{entity_regex}|(?=\p{{Lu}})(?:"),
        name_regex,
        F.lit(f")){_END}"),
    )


def classify_mention(mention: Column) -> Column:
    """Return a struct with the mention's entity type (`kind`) and prefix (`lead`)."""
    case_expr = F.when(
        mention.isin(ALL_GIVEN_NAMES), _mention_struct("given_name", F.lit(""))
    )
    for pattern in ENTITY_PATTERNS:
        regex = rf"\A({pattern.lead}){pattern.body}\z"
        case_expr = case_expr.when(
            mention.rlike(regex),
            _mention_struct(pattern.kind, F.regexp_extract(mention, regex, 1)),
        )
    return case_expr.otherwise(_mention_struct("family_name", F.lit("")))


def _mention_struct(entity_type: str, prefix: Column) -> Column:
    return F.struct(F.lit(entity_type).alias("kind"), prefix.alias("lead"))
