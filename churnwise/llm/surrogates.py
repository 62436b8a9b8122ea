"""Private data replaced by surrogates of the same kind, in DataFrame functions alone.

A surrogate depends on a secret key and the entity alone, so an entity has the same
one wherever it occurs. Numbers and addresses are permuted within their own format,
which can't make two of them equal and leaves none as it was. Names, mail addresses and access keys are written
anew from a hash; before any text is changed the surrogates of all entities are
checked, and a clash leads to another version with longer words. Mail addresses and
names that differ only in case are one entity, as are spellings of one IP address.

A name is found behind a title; all its other mentions in the same text are then
replaced alike. Names that never follow a title in their text stay, as do phone
numbers that show neither a country code, a leading zero nor the 3-3-4 grouping.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import reduce
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.workspace import documents, stored

MALE = "Mr|Herr|Monsieur|Señor|Sr|Signor|Господин"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|Госпожа"
# Groups that repeat without a limit give nothing back (``*+``), so that long texts can't exhaust the stack.
PART = r"\p{Lu}(?:['’]\p{Lu})?[\p{Ll}\p{M}]++(?:\p{Lu}[\p{Ll}\p{M}]++)*+(?:-\p{Lu}[\p{Ll}\p{M}]++)*+"
# Initials and particles between the parts of a name; they stay.
BETWEEN = r"(?:(?:\p{Lu}\.|von|van|vom|zu|de|del|der|den|des|da|di|du|la|le|el|al|bin|ibn) )*+"
MAIL = r"[\p{L}\p{N}._%+-]"
HEX = "[0-9A-Fa-f]{1,4}"
# Digits of a phone number, each behind at most one separator.
DIGIT = r"(?:[ ./-]?\(?\d\)?)"
COUNTRY_CODE = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
PHONES = [
    r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    rf"(?<![\w.])\+[1-9]{DIGIT}{{6,15}}",
    rf"(?<![\w.+/-])00[1-9]{DIGIT}{{8,14}}",
    r"(?<![\w.+/-])0\d(?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8,9})",
    r"(?<![\w.+/-])(?:\(0\d{1,4}\) ?|0\d{1,4}[ /-])(?:\d{6,8}|\d{3,4}[ -]\d{3,4}|\d{3}(?:[ -]\d\d){2})",
]
# Countries by the length of their account numbers.
IBANS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(
    rf"(?:{countries})\d\d(?:[ -]?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (f"[ -]?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
    for n, countries in IBANS.items()
)
PATTERNS = {
    # Starts where a run of letters does or the last match ended, so that no word is tried at each letter.
    "email": rf"(?:(?<!{MAIL})|\G){MAIL}++@[\p{{L}}\p{{N}}-]+(?:\.[\p{{L}}\p{{N}}-]++)++",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "ipv6": rf"(?<![\p{{L}}\p{{N}}:.])(?=[A-Fa-f:]*\d|::[Ff])(?:(?:{HEX}:){{7}}{HEX}"
    rf"|(?:[0-9A-Fa-f]{{4}}(?::{HEX}){{0,6}}::|::[Ff]{{4}}:|64:[Ff]{{2}}9[Bb]::)(?:{HEX}(?::{HEX}){{0,6}})?)(?![\p{{L}}\p{{N}}:]|\.\d)",
    "iban": rf"(?<![\p{{L}}\p{{N}}])(?=[A-Z]{{2}}\d\d)(?:{IBAN})(?![\p{{L}}\p{{N}}])",
    "phone": rf"(?=[+(\d])(?:{'|'.join(PHONES)})(?!\w)",
    "number": r"(?<![\w.])\d{4}(?:[ -]?\d{4}){3}(?!\w)|(?<![\w.])\d{3}-\d{2}-\d{4}(?!\w)",
    "secret": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{40}|[0-9a-f]{64}|AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36})(?![\p{L}\p{N}])",
    "name": rf"(?<!\p{{L}})(?:{MALE}|{FEMALE})\.? {BETWEEN}{PART}(?: {BETWEEN}{PART}){{0,3}}",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

# Letters for the digits of a hexadecimal hash: pairs of them read as syllables.
CONSONANTS, VOWELS = "bdfgklmnprstvzhj", "aeiouaeiouaeioua"
# Syllables of a made-up word: 44 bits, enough for a million different names.
SYLLABLES = 7
LATIN, CYRILLIC = "bdfgklmnprstvzhjaeiouBDFGKLMNPRSTVZHJ", "бдфгклмнпрствзхжаеиоуБДФГКЛМНПРСТВЗХЖ"


def _hash(key: str, *values: Column) -> Column:
    """Keyed 64-bit hash; the key enters through SHA-256."""
    return F.conv(F.substring(F.sha2(F.concat_ws("\x1f", F.lit(key), *values), 256), 1, 15), 16, 10).cast("long")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` written and worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _permuted(key: str, left: Column, right: Column, left_size: Column, right_size: Column, kind: Column) -> Column:
    """Another pair than (left, right), and a different one for each.

    Two keyed steps that can be undone, a shift by one, and the steps undone. Like the
    shift itself, this leaves no pair where it was.
    """
    given = F.struct(left.alias("left"), right.alias("right"), left_size.alias("lefts"), right_size.alias("rights"), kind.alias("kind"))

    def shifted(p: Column) -> Column:
        first = lambda x: F.pmod(_hash(f"{key}1", x.cast("string"), p["kind"]), p["lefts"])
        second = lambda x: F.pmod(_hash(f"{key}2", x.cast("string"), p["kind"]), p["rights"])
        back = lambda one, new: F.struct(F.pmod(one + 1 - first(new), p["lefts"]).alias("left"), new.alias("right"))
        moved = lambda one: F.pmod(p["right"] + second(one) - second(F.pmod(one + 1, p["lefts"])), p["rights"])
        return _with(F.pmod(p["left"] + first(p["right"]), p["lefts"]), lambda one: _with(moved(one), lambda new: back(one, new)))

    return _with(given, shifted)


def _digits(key: str, entity: Column, fixed: str = "^$") -> Column:
    """Other digits in the same format; a beginning that matches ``fixed`` stays."""
    prefix = F.regexp_extract(entity, fixed, 0)
    body = F.substring(entity, F.length(prefix) + 1, F.length(entity))
    shape = F.concat(prefix, F.regexp_replace(F.regexp_replace(body, r"\d", "9"), "[A-Z]", "A"))
    digits = F.regexp_replace(body, r"\D", "")
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    number = lambda start, n: F.substring(digits, start, n).cast("long")
    new = _permuted(key, number(F.lit(1), half), number(half + 1, rest), size(half), size(rest), shape)
    text = F.concat(F.lpad(new["left"].cast("string"), half, "0"), F.lpad(new["right"].cast("string"), rest, "0"))
    # Put the digits back between the other characters.
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    filled = F.aggregate(
        F.split(body, ""),
        start,
        lambda s, c: F.when(
            c.rlike(r"^\d$"), F.struct(F.concat(s["out"], F.substring(text, s["at"], F.lit(1))).alias("out"), (s["at"] + 1).alias("at"))
        ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at"))),
    )
    return F.concat(prefix, filled["out"])


def _phone(key: str, entity: Column) -> Column:
    """A country code or leading zero stays, but for the 3-3-4 grouping, where any digit can come first."""
    return _digits(key, entity, rf"^(?:{COUNTRY_CODE}|(?!\(?\d{{2,4}}\)?[ .-]?\d{{3}}[ .-]\d{{4}}$)\(?0)")


def _iban(key: str, entity: Column) -> Column:
    """The country stays. Letters are shifted by a hash of the new digits, which can be undone."""
    made = _digits(key, entity, "^[A-Z]{2}")
    shift = F.pmod(_hash(f"{key}l", F.regexp_replace(made, r"\D", "")), F.lit(25)).cast("int")
    shifted = F.substring(F.lit(ascii_uppercase * 2), shift + 2, F.lit(26))
    return F.concat(F.substring(made, 1, 2), F.call_function("translate", F.substring(made, 3, 40), F.lit(ascii_uppercase), shifted))


def _eight_groups(entity: Column) -> Column:
    """An IPv6 address in its one full spelling."""
    groups = lambda text: F.transform(F.array_remove(F.split(text, ":"), ""), lambda g: F.lpad(g, 4, "0"))
    left = groups(F.substring_index(F.lower(entity), "::", 1))
    right = F.when(entity.contains("::"), groups(F.substring_index(F.lower(entity), "::", -1))).otherwise(F.array().cast("array<string>"))
    return F.array_join(F.concat(left, F.array_repeat(F.lit("0000"), 8 - F.size(left) - F.size(right)), right), ":")


def _address_v6(key: str, entity: Column) -> Column:
    """An address in the range kept for examples."""
    hashed = F.sha2(F.concat(F.lit(key), _eight_groups(entity)), 256)
    return F.concat_ws(":", F.lit("2001:db8"), *(F.substring(hashed, 4 * i + 1, 4) for i in range(6)))


def _address(key: str, entity: Column) -> Column:
    """Another IPv4 address."""
    parts = F.transform(F.split(entity, r"\."), lambda p: p.cast("long"))
    part = lambda i: F.get(parts, F.lit(i))
    new = _permuted(key, part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536), F.lit("ip"))
    split = lambda x: [F.floor(x / 256).cast("string"), (x % 256).cast("string")]
    return F.concat_ws(".", *split(new["left"]), *split(new["right"]))


def _word(key: str, word: Column, ending: Column, syllables: int) -> Column:
    """A made-up capitalised word from a hash of ``word``, in its script."""
    hashed = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lower(word)), 256)
    letters = [
        F.translate(F.substring(hashed, i, 1), "0123456789abcdef", VOWELS if i % 2 == 0 else CONSONANTS)
        for i in range(1, 2 * syllables + 1)
    ]
    plain = F.initcap(F.concat(*letters, ending))
    return F.when(word.rlike(r"\p{IsCyrillic}"), F.translate(plain, LATIN, CYRILLIC)).otherwise(plain)


def _name(key: str, entity: Column, syllables: int) -> Column:
    """The title stays and tells the gender; each part of the name is replaced by itself."""
    title = F.regexp_extract(entity, r"^\S+ ", 0)
    parts = F.split(F.substring(entity, F.length(title) + 1, F.length(entity)), " ")
    given = F.when(title.rlike(f"^(?:{FEMALE})"), "na").otherwise("n")

    def named(part: Column, ending: Column) -> Column:
        return F.array_join(F.transform(F.split(part, "-"), lambda word: _word(key, word, ending, syllables)), "-")

    def replaced(part: Column, i: Column) -> Column:
        ending = F.when(i == F.size(parts) - 1, "s").otherwise(given)
        return F.when(part.rlike(f"^{PART}$"), named(part, ending)).otherwise(part)

    return F.concat(title, F.array_join(F.transform(parts, replaced), " "))


def _email(key: str, entity: Column, syllables: int) -> Column:
    """Two words, since there are far more addresses than names, and as many digits as before."""
    entity = F.lower(entity)
    number = F.regexp_extract(entity, r"\d+(?=@)", 0)
    end = F.when(number != "", F.concat(F.lit("."), F.lpad(F.pmod(_hash(f"{key}n", entity), F.lit(10**9)).cast("string"), F.length(number), "0")))
    return F.concat(
        F.lower(_word(key, entity, F.lit(""), syllables)),
        F.lit("."),
        F.lower(_word(f"{key}2", entity, F.lit(""), syllables)),
        F.coalesce(end, F.lit("")),
        F.lit("@example.com"),
    )


def _secret(key: str, entity: Column) -> Column:
    """The same length and alphabet, behind the same fixed beginning."""
    fixed = F.regexp_extract(entity, r"^(?:AKIA|gh[pousr]_)", 0)
    n = F.length(entity) - F.length(fixed)
    new = F.substring(F.sha2(F.concat(F.lit(key), entity), 256), F.lit(1), n)
    return F.concat(fixed, F.when(fixed == "AKIA", F.upper(new)).otherwise(new))


def kind_of(entity: Column) -> Column:
    return reduce(
        lambda found, kind: found.when(entity.rlike(f"^(?:{PATTERNS[kind]})$"), kind),
        list(PATTERNS)[1:],
        F.when(entity.rlike(f"^(?:{PATTERNS['email']})$"), "email"),
    )


def surrogate(key: str, version: int, entity: Column, kind: Column) -> Column:
    """The surrogate of ``entity``.

    Words get longer with the version, so clashes end. Numbers and IPv4 addresses never
    clash and are the same in every version.
    """
    written = {"email": _email, "name": _name}
    hashed = {"ipv6": _address_v6, "secret": _secret}
    permuted = {"ip": _address, "iban": _iban, "phone": _phone, "number": _digits}
    return F.coalesce(
        *(F.when(kind == k, make(f"{key}|{version}|{k}", entity, SYLLABLES + version)) for k, make in written.items()),
        *(F.when(kind == k, make(f"{key}|{version}|{k}", entity)) for k, make in hashed.items()),
        *(F.when(kind == k, make(f"{key}|{k}", entity)) for k, make in permuted.items()),
    )


def first_version(docs: DataFrame, key: str) -> int:
    """The first version under which no two entities share a surrogate and none is its own."""
    entities = docs.select(F.explode(F.regexp_extract_all("text", F.lit(ANY), 0)).alias("entity")).distinct()
    entities = stored(entities.withColumn("kind", kind_of(F.col("entity"))))
    same = (
        F.when(F.col("kind").isin("email", "name"), F.lower("entity"))
        .when(F.col("kind") == "ip", F.regexp_replace("entity", r"\b0+(?=\d)", ""))
        .when(F.col("kind") == "ipv6", _eight_groups(F.col("entity")))
        .otherwise(F.col("entity"))
    )
    version = 0
    while True:
        made = entities.select(same.alias("entity"), surrogate(key, version, F.col("entity"), F.col("kind")).alias("made"))
        uses = made.groupBy("made").agg(F.min("entity").alias("least"), F.max("entity").alias("most"))
        if uses.where("least <> most or made = least").isEmpty():
            return version
        version += 1


def _named_words(found: Column, made: Column) -> Column:
    """(word, new) for each word of the names among ``found``, titles left out."""
    words = lambda name: F.slice(F.split(name, "[ -]"), 2, 99)
    names = F.filter(F.arrays_zip(found.alias("old"), made.alias("new")), lambda e: kind_of(e["old"]) == "name")
    pairs = F.flatten(F.transform(names, lambda e: F.arrays_zip(words(e["old"]).alias("word"), words(e["new"]).alias("new"))))
    return F.filter(pairs, lambda p: p["word"].rlike(f"^{PART}$"))


def _mentions(words: Column) -> Column:
    """Pattern of private data and of the given words, alone or in a row, also in capitals."""
    choice = F.array_join(F.array_distinct(F.concat(words, F.transform(words, F.upper))), "|")
    word = F.concat(F.lit("(?:"), choice, F.lit(r")(?![\p{L}\p{M}\p{N}])"))
    return F.concat(F.lit(rf"{ANY}|(?<![\p{{L}}\p{{N}}])"), word, F.lit("(?:[ -]"), word, F.lit(")*+"))


def _mentioned(entity: Column, words: Column) -> Column:
    """``entity`` with each of its words replaced as in the titled name."""
    new = lambda word: F.get(F.filter(words, lambda w: F.lower(w["word"]) == F.lower(word)), F.lit(0))["new"]
    return F.array_join(F.transform(F.split(entity, " "), lambda part: F.array_join(F.transform(F.split(part, "-"), new), "-")), " ")


def replace(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with all private data in ``text`` replaced, and ``n_replaced``.

    A null text stays null. Texts without private data stay as they are. A column
    ``n_replaced`` of ``docs`` is replaced.
    """
    version = first_version(docs, key)
    made = F.transform("_found", lambda e: surrogate(key, version, e, kind_of(e)))
    again = F.size("_words") > 0
    marked = (
        docs.withColumn("_found", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
        .withColumn("_words", F.when(F.size("_found") > 0, _named_words(F.col("_found"), made)))
        .withColumn("_pattern", F.when(again, _mentions(F.col("_words.word"))).otherwise(ANY))
        .withColumn("_found", F.when(again, F.regexp_extract_all("text", F.col("_pattern"), F.lit(0))).otherwise(F.col("_found")))
    )
    new = F.transform("_found", lambda e: F.coalesce(surrogate(key, version, e, kind_of(e)), _mentioned(e, F.col("_words"))))
    pieces = F.arrays_zip(F.split("text", F.col("_pattern")).alias("gap"), new.alias("new"))
    woven = F.array_join(F.flatten(F.transform(pieces, lambda p: F.array(p["gap"], F.coalesce(p["new"], F.lit(""))))), "")
    return marked.withColumns(
        {"text": F.when(F.size("_found") > 0, woven).otherwise(F.col("text")), "n_replaced": F.greatest(F.size("_found"), F.lit(0))}
    ).drop("_found", "_words", "_pattern")


def secret_key(spark: SparkSession) -> str:
    """The key in ``spark.churnwise.surrogate.key``.

    Without one, a random key is drawn for the session. Set your own to get the same
    surrogates in other sessions.
    """
    name = "spark.churnwise.surrogate.key"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, secrets.token_hex(32))
    return spark.conf.get(name)


def run_replace_private_data(spark: SparkSession, source: str) -> DataFrame:
    """Every document with surrogates in place of private data."""
    return replace(documents(spark, source), secret_key(spark)).select("doc_id", "n_replaced", "text")
