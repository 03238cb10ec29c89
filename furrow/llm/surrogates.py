"""Replacing personal data by surrogates of the same kind and format.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.storage import stored

#: Common first names by gender, language and script. A surrogate comes from the row of the name it
#: replaces, so no name stands in two rows. Words that mean something else as well are left out.
FIRST_NAMES = (
    "Alice Amanda Amy Anna Ashley Barbara Clara Deborah Elizabeth Emily Emma Jennifer Jessica Julia Karen Laura Linda Lisa Maria "
    "Mary Michelle Nancy Olivia Patricia Rachel Rebecca Sandra Sarah Sofia Sophia Susan",
    "Andrew Anthony Benjamin Brian Charles Christopher Daniel David Edward George Henry James John Joseph Joshua Kevin Martin "
    "Matthew Michael Oliver Paul Peter Richard Robert Ronald Steven Thomas Timothy William",
    "Anja Birgit Claudia Franziska Heike Ingrid Katharina Katrin Petra Sabine Stefanie Ursula",
    "Andreas Dieter Florian Jürgen Klaus Matthias Stefan Tobias Uwe Wolfgang",
    "Amélie Camille Céline Chloé Élodie Isabelle Margaux Nathalie Sylvie Véronique",
    "Antoine François Guillaume Jacques Jean Julien Laurent Nicolas Philippe Pierre",
    "Ana Beatriz Carmen Gabriela Isabel Josefina Lucía Marta Pilar Ximena",
    "Alejandro Carlos Diego Fernando Javier José Juan Luis Manuel Miguel Pablo",
    "Александра Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
)
TITLES = (
    "Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Professor", "Herr", "Frau", "Señor", "Señora", "Sr", "Sra",
    "Monsieur", "Madame", "Mme", "Mlle", "господин", "госпожа",
)
#: Character classes that a surrogate keeps, so that it looks like what it replaces.
CLASSES = ("01", "23456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгдзклмнпрстфхцчшщ")
#: Country codes at the start of a number, with the 0 that is dialled only inside some countries.
COUNTRY_CODE = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})0?"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_GROUP = "[0-9A-Fa-f]{1,4}"
_SOME_GROUPS = f"(?:{_GROUP}(?::{_GROUP}){{0,5}})?"
_NAME_WORD = r"\p{Lu}[\p{L}'-]{1,30}"
#: Written phone numbers: with a country code; with a leading 0, unless it is a date; in groups; as ten digits.
_PHONES = (
    r"\+1(?:[ ./()-]{0,2}\d){10}",
    r"\+[2-9](?:[ ./()-]{0,2}\d){7,13}",
    r"(?!\d\d[./-]\d\d[./-](?:19|20)\d\d)0[1-9](?:[ ./-]?\d){7,9}",
    r"(?:1[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}",
    r"[2-9]\d\d[2-9]\d{6}",
)
#: What is looked for besides names, in the order in which the patterns are tried at each place.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "key": r"\b(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9]{20,})\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    # The address of the machine itself (::1) tells nothing, and words such as a::b hold no digit.
    "ipv6": rf"(?<![\w:.])(?=[A-Fa-f:]*\d)(?!::1(?![\w:]))(?:(?:{_GROUP}:){{7}}{_GROUP}|{_SOME_GROUPS}::{_SOME_GROUPS})(?!\w|[:.]\w)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d+-])\d(?:[ -]?\d){12,18}(?![\d-])",
    "phone": rf"(?<![\w+-])(?:{'|'.join(_PHONES)})(?![\w-])",
}
#: Surrogates that are tried before longer ones, for kinds whose length may change.
SAME_LENGTH_TRIES = 8


def _any_of(words: Iterable[str]) -> str:
    """A pattern for any of the words that reads each letter once, however many words there are."""
    tails: dict[str, list[str]] = {}
    for word in sorted(set(words)):
        tails.setdefault(word[:1], []).append(word[1:])
    options = [initial + (_any_of(rest) if any(rest) else "") for initial, rest in tails.items() if initial]
    return f"(?:{'|'.join(options)}){'?' if '' in tails else ''}"


def _name_pattern(first_names: Sequence[str]) -> str:
    """One word of a person's name: a first name before another capitalised word, the word after a
    first name, or up to four words after a title. Titles and initials are no names."""
    first, title = _any_of(" ".join(first_names).split()), _any_of(TITLES)
    # Written out three times, since Java bounds no repeated group when it looks back.
    between = 3 * rf"(?:(?:\p{{Lu}}\.|{title}\.?|{_NAME_WORD}) )?"
    after_title = rf"(?<=(?<!\p{{L}}){title}\.? {between})"
    after_first = rf"(?<=(?<!\p{{L}}){first} (?:\p{{Lu}}\. )?)"
    before_surname = rf"{first}(?= (?:\p{{Lu}}\. )?\p{{Lu}}\p{{L}})"
    return rf"(?<!\p{{L}})(?=\p{{Lu}}\p{{L}})(?!{title}(?!\p{{L}}))(?:{before_surname}|(?:{after_title}|{after_first}){_NAME_WORD})(?!\p{{L}})"


def _kind(entity: Column, first_names: Sequence[str]) -> Column:
    """The first pattern that matches the whole entity; null for digits that fail a card's check sum."""
    first = entity.rlike(f"^{_any_of(' '.join(first_names).split())}$")
    kind = F.when(first, "first name").when(entity.rlike(f"^{_NAME_WORD}$"), "name")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(entity.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    return F.when((kind == "card") & (_check_sum(F.regexp_replace(entity, r"\D", "")) != 0), None).otherwise(kind)


def _check_sum(digits: Column) -> Column:
    """The Luhn sum modulo 10, with every second digit from the right doubled."""
    each = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, at: F.when(at % 2 == 0, digit.try_cast("int")).otherwise(
            (digit.try_cast("int") * 2) % 10 + F.floor(digit.try_cast("int") / 5).cast("int")
        ),
    )
    return F.aggregate(each, F.lit(0), lambda total, digit: total + digit) % 10


def _canonical(kind: Column, entity: Column) -> Column:
    """What all spellings of one entity have in common, such as a phone number without its country code."""
    digits = F.regexp_replace(entity, r"\D", "")
    at_home = F.regexp_replace(digits, r"^(?:0|1(?=\d{10}$))", "")
    halves = F.transform(F.split(F.lower(entity), "::"), lambda half: F.filter(F.split(half, ":"), lambda group: group != ""))
    left, right = halves[0], F.coalesce(F.get(halves, F.lit(1)), F.array().cast("array<string>"))
    groups = F.concat(left, F.array_repeat(F.lit("0"), (8 - F.size(left) - F.size(right)).cast("int")), right)
    return (
        F.when(kind.isin("email", "name"), F.lower(entity))
        .when(kind == "phone", F.when(entity.startswith("+"), F.regexp_replace(digits, COUNTRY_CODE, "")).otherwise(at_home))
        .when(kind.isin("card", "ssn"), digits)
        .when(kind == "iban", F.replace(entity, F.lit(" "), F.lit("")))
        .when(kind == "ipv6", F.array_join(F.transform(groups, lambda group: F.regexp_replace(group, "^0+(?=.)", "")), ":"))
        .otherwise(entity)
    )


def _with_surrogate(entities: DataFrame, key: str) -> DataFrame:
    """Add `surrogate`, a keyed replacement of `canonical` for its `kind` and `attempt`."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), "kind", "canonical", "attempt"), 256)

    def number(at: Column) -> Column:
        return F.conv(F.substring(digest, at * 5 % 61 + 1, F.lit(4)), 16, 10).cast("int")

    fixed = F.when(F.col("kind") == "key", 4).when(F.col("kind") == "iban", 2).otherwise(0)

    def changed(character: Column, at: Column) -> Column:
        result = character
        for members in CLASSES:
            for cased in dict.fromkeys((members, members.upper())):
                other = F.substring(F.lit(cased), number(at) % len(cased) + 1, F.lit(1))
                result = F.when(F.instr(F.lit(cased), character) > 0, other).otherwise(result)
        return F.when(at < fixed, character).otherwise(result)

    longer = F.when(F.col("kind").isin("email", "name"), F.floor(F.col("attempt") / SAME_LENGTH_TRIES)).otherwise(0)
    letters = F.split(F.concat(F.repeat(F.lit("a"), longer.cast("int")), "canonical"), "")
    octets = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda at: (number(at) % 254 + 1).cast("string"))
    # Groups of zeros stay, so that an address can be shortened where the old one was.
    groups = F.transform(F.split("canonical", ":"), lambda group, at: F.when(group == "0", group).otherwise(F.lower(F.hex(number(at) % 0xF000 + 0x1000))))
    spelled = (
        F.when(F.col("kind") == "ip", F.array_join(octets, "."))
        .when(F.col("kind") == "ipv6", F.array_join(groups, ":"))
        .otherwise(F.array_join(F.transform(letters, changed), ""))
    )
    body = F.expr("left(surrogate, length(surrogate) - 1)")
    with_check = F.concat(body, ((10 - _check_sum(F.concat(body, F.lit("0")))) % 10).cast("string"))
    return entities.withColumn("surrogate", spelled).withColumn(
        "surrogate", F.when(F.col("kind") == "card", with_check).otherwise(F.col("surrogate"))
    )


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """`kind, canonical, surrogate`, one row per entity, no surrogate twice and none a real entity.

    Of entities that meet in one surrogate the smallest keeps it; the others, and those whose
    surrogate is itself in the data, try again.
    """
    table = stored(_with_surrogate(entities.withColumn("attempt", F.lit(0)), key), "surrogates")
    real = entities.select("kind", F.col("canonical").alias("surrogate"), F.lit(True).alias("real"))
    while True:
        owners = table.groupBy("kind", "surrogate").agg(F.min("canonical").alias("owner"))
        checked = table.join(owners, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        clash = (F.col("canonical") != F.col("owner")) | F.col("real").isNotNull()
        checked = checked.withColumn("attempt", F.col("attempt") + clash.cast("int"))
        if checked.where(clash).isEmpty():
            return table.drop("attempt")
        table = stored(_with_surrogate(checked.select("kind", "canonical", "attempt"), key), "surrogates")


def _other_first_names(first_names: Sequence[str], key: str) -> dict[str, str]:
    """For each first name another one of its row: the next in an order that depends on the key."""
    others = {}
    for row in first_names:
        names = sorted(row.split(), key=lambda name: hashlib.sha256(f"{key}|{name}".encode()).digest())
        others |= dict(zip(names, names[1:] + names[:1]))
    return others


def _in_format(key: str, first_names: Sequence[str]) -> Column:
    """`surrogate` written the way `entity` is: its separators, prefix and letter case."""
    surrogate, entity = F.col("surrogate"), F.col("entity")

    def filled(character: Column, at: Column) -> Column:
        rest = F.length(F.regexp_replace(F.substring(entity, at + 1, F.length(entity)), "[^A-Za-z0-9]", ""))
        inside = character.rlike("[A-Za-z0-9]") & (rest <= F.length(surrogate))
        return F.when(inside, F.substring(surrogate, F.length(surrogate) - rest + 1, F.lit(1))).otherwise(character)

    groups = F.split(entity, ":")
    gap = F.array_position(groups, "")

    def group_of(group: Column, at: Column) -> Column:
        place = F.when((gap == 0) | (at + 1 < gap), at + 1).otherwise(at - F.size(groups))
        return F.when(group == "", group).otherwise(F.element_at(F.split(surrogate, ":"), place.cast("int")))

    others = F.from_json(F.lit(json.dumps(_other_first_names(first_names, key))), "map<string,string>")
    return (
        F.when(F.col("kind") == "first name", F.try_element_at(others, entity))
        .when(F.col("kind").isin("phone", "card", "ssn", "iban"), F.array_join(F.transform(F.split(entity, ""), filled), ""))
        .when(F.col("kind") == "ipv6", F.array_join(F.transform(groups, group_of), ":"))
        .when(F.col("kind").isin("email", "name") & (entity == F.upper(entity)), F.upper(surrogate))
        .when(F.col("kind") == "name", F.initcap(surrogate))
        .otherwise(surrogate)
    )


def replace_personal_data(docs: DataFrame, key: str, first_names: Sequence[str] = FIRST_NAMES) -> DataFrame:
    """Replace e-mail and IP addresses, phone, card, account and social security numbers, access
    keys and person names.

    Returns all columns of `docs` with the new `text`, and `n_replaced`, in which each word of a
    name counts; of clashing columns the new ones stay. A person is known by a title or by one of
    `first_names`, whose rows hold names of one gender and language, divided by spaces. `key` is secret: with the same key an entity gets the same surrogate in every
    text and spelling, and different entities get different ones. Texts without entities, null
    and empty texts stay as they are, and so do digits that fail a card number's check sum.
    Repeated rows are treated alike.
    """
    pattern = "|".join(f"(?:{p})" for p in (*PATTERNS.values(), _name_pattern(first_names)))
    rows = docs.select(F.struct("*").alias("document"), "text", F.xxhash64("text").alias("row"))
    found = F.posexplode(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("at", "entity")
    entities = stored(
        docs.select(F.xxhash64("text").alias("row"), found)
        .withColumn("kind", _kind(F.col("entity"), first_names))
        .withColumn("canonical", _canonical(F.col("kind"), F.col("entity"))),
        "entities",
    )
    known = distinct_surrogates(entities.where("kind <> 'first name'").select("kind", "canonical").distinct(), key)
    written = entities.join(known, ["kind", "canonical"], "left").select(
        "row", F.struct("at", F.coalesce(_in_format(key, first_names), "entity").alias("by"), F.col("kind").isNotNull().alias("new")).alias("part")
    )
    parts = written.groupBy("row").agg(F.array_sort(F.collect_set("part")).alias("parts"))
    between = F.zip_with(F.split("text", pattern, -1), "parts", lambda text, part: F.concat(text, F.coalesce(part["by"], F.lit(""))))
    new_text = F.when(F.col("parts").isNull(), F.col("text")).otherwise(F.array_join(between, ""))
    replaced = F.coalesce(F.size(F.filter("parts", lambda part: part["new"])), F.lit(0)).cast("long")
    kept = [new_text.alias("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns if c != "n_replaced"]
    return rows.join(parts, "row", "left").select(*kept, F.when(F.col("parts").isNull(), F.lit(0).cast("long")).otherwise(replaced).alias("n_replaced"))
