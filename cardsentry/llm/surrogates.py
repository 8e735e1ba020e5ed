"""Replace personal data in texts by surrogates of the same kind, with SQL functions only.

Found are e-mail addresses, IPv4 addresses, card, telephone and social-security numbers, bank
account numbers (IBAN), and names that follow a title, with all other mentions of those names in the
same text.  A surrogate depends on a secret key and on the entity's normal form alone, so one
person's data stays one person's throughout the corpus.

Digits pass through a keyed Feistel network over numbers of the same length, and addresses through
one over 32 bits.  Both are one-to-one, so different originals never collide.  Check digits of cards and
accounts stay as right or wrong as they were.  Mailboxes come from 80 bits of a keyed digest, names
from as many syllables as the corpus needs: before any text is changed, all distinct entities are
checked for surrogates that meet; if any do, the next key is tried, with names a syllable longer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import read_table, staged

FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа")
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин")
#: Ends of first names by script and gender.
FIRST_ENDS = {
    ("latin", "f"): ("na", "ra", "la", "lia", "nia", "ria", "tta", "ssa"),
    ("latin", "m"): ("n", "r", "l", "s", "rt", "x", "m", "k"),
    ("cyrillic", "f"): ("на", "ра", "ла", "лия", "ния", "рия", "та", "са"),
    ("cyrillic", "m"): ("н", "р", "л", "с", "рт", "к", "м", "д"),
}
SYLLABLES_AT_LEAST = 2
#: Each syllable has one of 16 beginnings and one of 16 ends, so it stands for 8 bits.
SYLLABLES = {
    "latin": ("b d f g h k l m n p r s t v w z".split(), "a e i o u ai au ei eu ia ie io oa oi ua ui".split()),
    "cyrillic": ("б д ф г х к л м н п р с т в ж з".split(), "а е и о у ю я ай ей ой уй ау ео ия ио уа".split()),
}

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
EMAIL = r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
IP = rf"(?<![0-9.]){OCTET}(?:\.{OCTET}){{3}}(?![0-9]|\.[0-9])"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
CARD = (
    r"(?<![A-Za-z0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![A-Za-z0-9])"
)
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
PHONE = (
    r"(?<![A-Za-z0-9+])(?:\+1[ .-]?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{1,4}\)?){2,5}|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}"
    r"|[0-9]{3}-[0-9]{4})(?![A-Za-z0-9])"
)
PART = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
NAME = rf"(?<!\p{{L}})(?:{'|'.join(FEMALE_TITLES + MALE_TITLES)})\.? {PART}(?: {PART})?(?!\p{{L}})"
TITLED = r"^\p{Lu}\p{L}+\.? \p{Lu}"
ENTITY = "|".join((EMAIL, IP, IBAN, CARD, SOCIAL, PHONE, NAME))
#: Cheap test that a text may hold an entity at all.
HINT = rf"@|[0-9][0-9 ().-]{{5,}}[0-9]|[A-Z]{{2}}[0-9]{{2}}|{'|'.join(FEMALE_TITLES + MALE_TITLES)}"


def keyed(key: str, *parts: Column) -> Column:
    """80 bits of a keyed digest, as 20 hex digits."""
    return F.substring(F.sha2(F.concat_ws("\u001f", F.lit(key), *parts, F.lit(key)), 256), 1, 20)


def keyed_number(key: str, *parts: Column) -> Column:
    return F.conv(F.substring(keyed(key, *parts), 1, 15), 16, 10).cast("long")


def feistel(key: str, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """Four rounds over a pair below (left_size, right_size); one-to-one for each pair of sizes."""

    def turn(state: Column, step: Column) -> Column:
        size = F.when(step % 2 == 0, left_size).otherwise(right_size)
        mixed = keyed_number(key, step.cast("string"), left_size.cast("string"), right_size.cast("string"), state["b"].cast("string"))
        return F.struct(state["b"].alias("a"), F.pmod(state["a"] + F.pmod(mixed, size), size).alias("b"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.array(*map(F.lit, range(4))), start, turn)


def changed_digits(key: str, digits: Column) -> Column:
    """Another number with as many digits and the same first one."""
    rest = F.substring(digits, 2, 40)
    half = F.floor(F.length(rest) / 2).cast("int")
    other = F.length(rest) - half
    power = lambda n: F.pow(F.lit(10.0), n).cast("long")
    mixed = feistel(
        key, F.substr(rest, F.lit(1), half), F.substr(rest, half + 1, other), power(half), power(other)
    )
    return F.concat(
        F.substring(digits, 1, 1),
        F.lpad(mixed["a"].cast("string"), half, "0"),
        F.lpad(mixed["b"].cast("string"), other, "0"),
    )


def refilled(entity: Column, digits: Column) -> Column:
    """The entity with its digits replaced in turn, everything between them kept."""
    letters = F.split(entity, "")
    return F.aggregate(
        letters,
        F.struct(F.lit("").alias("text"), F.lit(1).alias("at")),
        lambda s, c: F.when(
            c.between("0", "9"),
            F.struct(F.concat(s["text"], F.substr(digits, s["at"], F.lit(1))).alias("text"), (s["at"] + 1).alias("at")),
        ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["at"].alias("at"))),
        lambda s: s["text"],
    )


def changed_address(key: str, entity: Column) -> Column:
    octet = lambda i: F.split(entity, r"\.").getItem(i).cast("long")
    half = F.lit(65536)
    mixed = feistel(key, octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), half, half)
    parts = [F.floor(mixed["a"] / 256), mixed["a"] % 256, F.floor(mixed["b"] / 256), mixed["b"] % 256]
    return F.concat_ws(".", *(p.cast("string") for p in parts))


def check_digit(digits: Column) -> Column:
    """The digit that makes a card number of ``digits`` and itself valid."""
    doubled = lambda digit, at: F.when(at % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, at: doubled(c.cast("int"), at))
    return F.pmod(-F.aggregate(values, F.lit(0), lambda total, value: total + value), F.lit(10))


def changed_card(key: str, digits: Column) -> Column:
    """Another card number; its last digit differs from the valid one as the original's does."""
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    other = changed_digits(key, body)
    last = F.pmod(F.right(digits, F.lit(1)).cast("int") - check_digit(body) + check_digit(other), F.lit(10))
    return F.concat(other, last.cast("string"))


def remainder_97(account: Column) -> Column:
    """The account number, letters as 10 to 35, divided by 97."""
    step = lambda rest, c: F.when(c.between("0", "9"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(F.split(account, ""), F.lit(0), step)


def changed_account(key: str, entity: Column) -> Column:
    """Another account number of the same country and layout, valid if the original is."""
    number = F.translate(entity, " ", "")
    country, checked, body = F.substring(number, 1, 2), F.substring(number, 3, 2), F.substring(number, 5, 40)
    digits = F.regexp_replace(body, "[^0-9]", "")
    other = F.when(F.length(digits) > 1, changed_digits(key, digits)).otherwise(digits)
    valid = F.lpad((98 - remainder_97(F.concat(refilled(body, other), country, F.lit("00")))).cast("string"), 2, "0")
    right = remainder_97(F.concat(body, country, checked)) == 1
    return refilled(entity, F.concat(F.when(right, valid).otherwise(checked), other))


def names_only(entity: Column) -> Column:
    """A titled name without its title."""
    return F.regexp_replace(entity, r"^\S+ ", "")


def changed_name(key: str, entity: Column) -> Column:
    """The title stays; first names match its gender and the name's script, surnames the script."""
    title, names = F.regexp_extract(entity, r"^\S+", 0), names_only(entity)
    female = F.regexp_replace(title, r"\.", "").isin(*FEMALE_TITLES)
    surname = F.regexp_extract(names, r"\S+$", 0)
    length = SYLLABLES_AT_LEAST + int(key.partition("\u001f")[2] or 0)
    pick = lambda words, digits: F.element_at(F.array(*map(F.lit, words)), F.pmod(digits, F.lit(len(words))).cast("int") + 1)

    def spelt(script: str, digest: Column, syllables: int) -> Column:
        value = lambda at: F.conv(F.substr(digest, at, F.lit(1)), 16, 10).cast("int")
        starts, ends = SYLLABLES[script]
        places = F.sequence(F.lit(1), F.lit(2 * min(10, syllables) - 1), F.lit(2))
        return F.array_join(F.transform(places, lambda i: F.concat(pick(starts, value(i)), pick(ends, value(i + 1)))), "")

    def of(script: str) -> Column:
        end = lambda gender: pick(FIRST_ENDS[script, gender], keyed_number(key, names))
        first = F.concat(spelt(script, keyed(key, names), length), F.when(female, end("f")).otherwise(end("m")))
        last = spelt(script, keyed(key, surname), length + 1)
        return F.concat_ws(" ", title, F.when(names.contains(" "), F.initcap(first)), F.initcap(last))

    return F.when(names.rlike(r"\p{IsCyrillic}"), of("cyrillic")).otherwise(of("latin"))


def surrogate(key: str, entity: Column) -> Column:
    """The replacement of one entity as ENTITY finds it."""
    digits = F.regexp_replace(entity, "[^0-9]", "")
    mailbox = F.translate(keyed(key, F.lower(entity)), "0123456789abcdef", "bcdfghjklmnprstv")
    return (
        F.when(entity.contains("@"), F.concat(F.substring(mailbox, 1, 16), F.lit("@"), F.substring(mailbox, 17, 4), F.lit(".example.org")))
        .when(entity.rlike(rf"^{OCTET}(\.{OCTET}){{3}}$"), changed_address(key, entity))
        .when(entity.rlike(TITLED), changed_name(key, entity))
        .when(entity.rlike(f"^{IBAN}$"), changed_account(key, entity))
        .when(entity.rlike(f"^{CARD}$"), refilled(entity, changed_card(key, digits)))
        .otherwise(refilled(entity, changed_digits(key, digits)))
    )


def replace_entities(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with every entity in ``column`` replaced; other columns and texts stay as they are.

    Null texts stay null.  Rows may repeat.  Reads ``docs`` once more, to find a key without collisions.
    """
    key = distinct_key(docs, key, column)
    text = F.col(column)
    found = F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))
    both = F.transform(found, lambda entity: F.struct(entity.alias("old"), surrogate(key, entity).alias("new")))
    parts = F.struct(F.split(text, ENTITY, -1).alias("between"), both.alias("found"))

    def joined(part: Column) -> Column:
        people = F.transform(
            F.filter(part["found"], lambda e: e["old"].rlike(TITLED)),
            lambda e: F.struct(names_only(e["old"]).alias("old"), names_only(e["new"]).alias("new")),
        )
        surnames = F.transform(
            people, lambda e: F.struct(F.regexp_extract(e["old"], r"\S+$", 0).alias("old"), F.regexp_extract(e["new"], r"\S+$", 0).alias("new"))
        )
        return F.struct(part["between"], part["found"], F.array_distinct(F.concat(people, surnames)).alias("names"))

    def again(piece: Column, names: Column) -> Column:
        word = lambda name: F.concat(F.lit(r"(?<!\p{L})"), name, F.lit(r"(?!\p{L})"))
        return F.aggregate(names, piece, lambda text, name: F.regexp_replace(text, word(name["old"]), name["new"]))

    def replaced(part: Column) -> Column:
        pieces = F.zip_with(part["between"], part["found"], lambda a, b: F.concat(again(a, part["names"]), F.coalesce(b["new"], F.lit(""))))
        return F.array_join(pieces, "")

    # Arrays of one element, so that each step's result is computed once.
    whole = F.transform(F.transform(F.array(parts), joined), replaced)[0]
    return docs.withColumn(column, F.when(text.rlike(HINT) & text.rlike(ENTITY), whole).otherwise(text))


def entities(docs: DataFrame, column: str = "text") -> DataFrame:
    """The distinct entities of all texts."""
    texts = docs.filter(F.col(column).rlike(HINT))
    return texts.select(F.explode(F.regexp_extract_all(F.col(column), F.lit(ENTITY), F.lit(0))).alias("entity")).distinct()


def surrogate_collisions(found: DataFrame, key: str) -> DataFrame:
    """Surrogates that stand for more than one of the entities, with their number; empty if all is well."""
    return (
        found.select(F.lower("entity").alias("original"), F.lower(surrogate(key, F.col("entity"))).alias("surrogate"))
        .distinct()
        .groupBy("surrogate")
        .agg(F.count("*").alias("originals"))
        .filter("originals > 1")
    )


def distinct_key(docs: DataFrame, key: str, column: str = "text", tries: int = 9) -> str:
    """``key``, or the first key derived from it under which no two originals share a surrogate."""
    found = staged(entities(docs, column), "entities")
    for n in range(tries):
        derived = f"{key}\u001f{n}" if n else key
        if surrogate_collisions(found, derived).isEmpty():
            return derived
    raise RuntimeError(f"surrogates still collide under {tries} keys")


def private_documents(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """All documents, with the personal data in their texts replaced."""
    return replace_entities(read_table(spark, folder, "documents"), key)
