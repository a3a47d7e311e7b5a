"""Personal data: detected entities are replaced by made-up ones of the same kind and form."""

from __future__ import annotations

from functools import reduce
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm.corpus import NO_ID, let, read_documents, stored

#: Forms of address in English, German, French, Spanish and Russian.
MALE_TITLES = ["Mr", "Herr", "Monsieur", "Señor", "Господин"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа"]

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IP = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])"
CARD = r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
PHONE = r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"
#: A country code and 6 digits or more, grouped in any way.
INTERNATIONAL = r"(?<![0-9])\+[1-9](?:\)?[ \x{A0}\x{202F}./-]?\(?[0-9]){8,14}(?![0-9])"
NAME = rf"\b(?:{'|'.join(MALE_TITLES + FEMALE_TITLES)})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?"
ENTITY = "|".join([EMAIL, IP, CARD, PHONE, INTERNATIONAL, NAME])

#: What isn't part of a national number: the country code, a zero that is only dialled at home, and separators.
NOT_NATIONAL = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})|\(0\)|[^0-9]"

#: Made-up names by script and gender, and what last names begin with and go on with by script.
FIRST_NAMES = {
    ("latin", "m"): ["Adrian", "Bruno", "Conrad", "Dario", "Emil", "Felix", "Gustav", "Hugo", "Ivo", "Jonas"],
    ("latin", "f"): ["Alma", "Bianca", "Clara", "Dora", "Elsa", "Flora", "Greta", "Helena", "Ida", "Judith"],
    ("cyrillic", "m"): ["Антон", "Борис", "Вадим", "Глеб", "Денис", "Егор"],
    ("cyrillic", "f"): ["Алла", "Белла", "Вера", "Галина", "Дарья", "Елена"],
}
LAST_NAMES = {"latin": ["Am", "Ber", "Cas", "Du", "Eg", "Fer", "Gar", "Hol", "Ib", "Jar"], "cyrillic": ["Бе", "Гай", "Ко", "Лы", "Мар", "Ор"]}
SYLLABLES = {
    "latin": ["sel", "ger", "tel", "val", "mer", "rin", "nier", "lis", "sen", "man"],
    "cyrillic": ["лен", "дук", "валь", "сен", "ке", "лик", "рем", "ни", "тол", "ба"],
}

#: How many names can be drawn for each name to replace, at least.
CHOICE = 1000

#: Rounds of the permutation of numbers.
ROUNDS = 6

#: The setting with the key of the surrogates.
KEY_SETTING = "spark.ordertrail.surrogateKey"


def _kind(found: Column) -> Column:
    return (
        F.when(found.contains("@"), "email")
        .when(found.rlike(r"^\p{L}"), "name")
        .when(found.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"), "ip")
        .when(found.rlike(r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$"), "card")
        .otherwise("phone")
    )


def _entity(found: Column, kind: Column) -> Column:
    """What mentions of one entity have in common.

    That is letters in lower case, digits without a country code, and for a
    person the gender and the name, whatever the form of address.
    """
    title = F.translate(F.substring_index(found, " ", 1), ".", "")
    gender = F.when(F.lower(title).isin([t.lower() for t in FEMALE_TITLES]), "f").otherwise("m")
    return (
        F.when(kind == "name", F.concat_ws(" ", gender, F.lower(F.regexp_replace(found, r"^\S+ ", ""))))
        .when(kind.isin("email", "ip"), F.lower(found))
        .when(kind == "phone", F.regexp_replace(found, NOT_NATIONAL, ""))
        .otherwise(F.regexp_replace(found, "[^0-9]", ""))
    )


def _mentions(found: Column) -> Column:
    """The found strings with ``kind`` and ``entity``; a last name alone means the one person in the text who has it."""

    def described(f: Column) -> Column:
        return let(_kind(f), lambda kind: F.struct(f.alias("found"), kind.alias("kind"), _entity(f, kind).alias("entity")))

    def linked(all_: Column) -> Column:
        people = F.array_distinct(F.filter(all_["entity"], lambda e: e.rlike(r"^[mf] \S+ \S+$")))

        def link(m: Column) -> Column:
            last, gender = F.substring_index(m["entity"], " ", -1), F.left(m["entity"], F.lit(2))
            same = F.filter(people, lambda p: p.startswith(gender) & p.endswith(F.concat(F.lit(" "), last)))
            alone = (m["kind"] == "name") & m["entity"].rlike(r"^[mf] \S+$") & (F.size(same) == 1)
            return F.struct(m["found"].alias("found"), m["kind"].alias("kind"), F.when(alone, F.get(same, F.lit(0))).otherwise(m["entity"]).alias("entity"))

        return F.transform(all_, link)

    return let(F.transform(found, described), linked)


def _number(digest: Column, first: int, size: int = 12) -> Column:
    """A number from a part of a hexadecimal digest."""
    return F.conv(F.substring(digest, first, size), 16, 10).cast("bigint")


def _pick(names: list[str], number: Column) -> Column:
    return F.get(F.array(*map(F.lit, names)), (number % len(names)).cast("int"))


def other_number(number: Column, low: Column, high: Column, key: str) -> Column:
    """Another number below ``low * high``; different numbers get different ones.

    A keyed permutation (a Feistel network of two parts, the last below
    ``low``) is applied, then 1 is added, and the permutation is undone. So no
    number stays as it is, even where nearly all of them are in use.
    """

    def turn(value: Column, places: list[int], sign: int) -> Column:
        def step(parts: Column, place: Column) -> Column:
            def mixed(from_: str) -> Column:
                return _number(F.sha2(F.concat_ws("|", F.lit(key), place.cast("string"), parts[from_].cast("string")), 256), 1)

            a = F.when(place % 2 == 0, F.pmod(parts["a"] + sign * (mixed("b") % high), high)).otherwise(parts["a"])
            b = F.when(place % 2 == 1, F.pmod(parts["b"] + sign * (mixed("a") % low), low)).otherwise(parts["b"])
            return F.struct(a.alias("a"), b.alias("b"))

        start = F.struct(F.call_function("div", value, low).alias("a"), (value % low).alias("b"))
        return F.aggregate(F.array(*map(F.lit, places)), start, step, lambda parts: parts["a"] * low + parts["b"])

    places = list(range(ROUNDS))
    return let(turn(number, places, 1), lambda there: turn((there + 1) % (low * high), places[::-1], -1))


def _check_digit(digits: Column) -> Column:
    """The last digit that makes a card number of the first 15 digits valid."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int") * (1 + place % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.pmod(-F.aggregate(F.sequence(F.lit(1), F.lit(15)), F.lit(0), add), F.lit(10))


def _other_digits(digits: Column, key: str) -> Column:
    """As many other digits."""
    low, high = (F.pow(F.lit(10), part).cast("bigint") for part in (F.floor(F.length(digits) / 2), F.ceil(F.length(digits) / 2)))
    return F.lpad(other_number(digits.cast("bigint"), low, high, key).cast("string"), F.length(digits), F.lit("0"))


def _numeric_surrogate(kind: Column, entity: Column, key: str) -> Column:
    """Another card, phone or IP number; a card number stays valid, or as far from that as it was."""

    def card(first: Column) -> Column:
        off = F.right(entity, F.lit(1)).cast("int") - _check_digit(F.left(entity, F.lit(15)))
        return F.concat(first, F.pmod(_check_digit(first) + off, F.lit(10)).cast("string"))

    whole = F.aggregate(F.split(entity, r"\."), F.lit(0).cast("bigint"), lambda n, octet: n * 256 + octet.cast("bigint") % 256)
    half = F.lit(2**16).cast("bigint")
    other = other_number(whole, half, half, key)
    ip = let(other, lambda n: F.concat_ws(".", *[F.shiftright(n, 8 * i).bitwiseAND(F.lit(255)).cast("string") for i in (3, 2, 1, 0)]))
    return F.when(kind == "ip", ip).when(kind == "card", let(_other_digits(F.left(entity, F.lit(15)), key), card)).otherwise(_other_digits(entity, key))


def _drawn_surrogate(kind: Column, entity: Column, attempt: Column, syllables: int, key: str) -> Column:
    """The name or address that the key gives an entity at an attempt."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, entity, attempt.cast("string"), F.lit(key)), 256)

    def made(d: Column) -> Column:
        def named(script: str) -> Column:
            first = F.when(entity.startswith("f "), _pick(FIRST_NAMES[script, "f"], _number(d, 1))).otherwise(
                _pick(FIRST_NAMES[script, "m"], _number(d, 1))
            )
            more = F.transform(F.sequence(F.lit(1), F.lit(syllables)), lambda i: _pick(SYLLABLES[script], F.abs(F.xxhash64(d, i) % 10**9)))
            return F.concat(first, F.lit(" "), _pick(LAST_NAMES[script], _number(d, 13)), F.array_join(more, ""))

        address = F.concat(
            F.lower(_pick(FIRST_NAMES["latin", "f"] + FIRST_NAMES["latin", "m"], _number(d, 40))),
            F.lit("."),
            F.conv(F.substring(d, 1, 15), 16, 36),
            F.lit("@example.org"),
        )
        person = F.when(entity.rlike(r"\p{IsCyrillic}"), named("cyrillic")).otherwise(named("latin"))
        return F.when(kind == "email", F.lower(address)).otherwise(person)

    return let(digest, made)


def _mark() -> Column:
    return F.lower(F.substring_index("surrogate", " ", -1))


def choose_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct ``kind`` and ``entity``; no two entities share one.

    Numbers are permuted. Names and addresses are drawn from far more than
    there are entities; the few that clash with each other, or with a real
    one, draw again, and the others keep theirs. So the result depends on the
    key and the entities only.
    """
    drawn_kinds = F.col("kind").isin("name", "email")
    numbers = entities.where(~drawn_kinds).withColumn("surrogate", _numeric_surrogate(F.col("kind"), F.col("entity"), key))
    waiting = entities.where(drawn_kinds).withColumn("attempt", F.lit(0))
    names, syllables = waiting.count(), 1
    while 10**syllables < CHOICE * names:
        syllables += 1
    # A last name can stand alone, so it is what tells people apart.
    real = entities.select("kind", F.substring_index("entity", " ", -1).alias("mark"))
    chosen = []
    while not waiting.isEmpty():
        made = _drawn_surrogate(F.col("kind"), F.col("entity"), F.col("attempt"), syllables, key)
        drawn = stored(waiting.withColumn("surrogate", made).withColumn("mark", _mark()), "surrogates")
        taken = real
        for earlier in chosen:
            taken = taken.union(earlier.select("kind", _mark()))
        free = drawn.join(taken, ["kind", "mark"], "left_anti")
        first = free.groupBy("kind", "mark").agg(F.min(F.struct("entity", "surrogate")).alias("first"))
        chosen.append(stored(first.select("kind", "first.*"), "chosen-surrogates"))
        waiting = drawn.join(chosen[-1], ["kind", "entity"], "left_anti").select("kind", "entity", (F.col("attempt") + 1).alias("attempt"))
    return reduce(DataFrame.union, chosen, numbers.select("kind", "entity", "surrogate"))


def _in_form(found: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the form of the mention that it replaces.

    A number keeps the separators and the country code, a name the form of
    address, the capitals, and whether it is a last name alone.
    """
    characters = F.split(found, "")

    def digit(c: Column, i: Column) -> Column:
        after = F.length(F.regexp_replace(F.substring(found, i + 1, F.length(found)), "[^0-9]", ""))
        place = F.length(surrogate) - after + 1
        return F.when(c.rlike("[0-9]") & (place > 0), F.substring(surrogate, place, F.lit(1))).otherwise(c)

    words = F.split(found, " ")
    person = F.when(F.size(words) > 2, surrogate).otherwise(F.substring_index(surrogate, " ", -1))
    named = F.concat_ws(" ", F.get(words, F.lit(0)), person)
    text = F.when(kind == "name", named).otherwise(surrogate)
    capitals = F.when(found == F.upper(found), F.upper(text)).otherwise(text)
    return F.when(kind.isin("card", "phone"), F.array_join(F.transform(characters, digit), "")).otherwise(capitals)


def replace_private_data(docs: DataFrame, key: str, count: str | None = "n_entities") -> DataFrame:
    """The documents with surrogates in place of personal data.

    Finds e-mail and IP addresses, card and phone numbers, and names after a
    form of address. All mentions of an entity get the same surrogate, in any
    document and any form; different entities get different ones. Who has no
    ``key`` can't tell which entity a surrogate stands for.

    Returns the input's columns and rows, with the changed text, plus the
    number of mentions in a column named ``count``, if that is given. Texts
    without entities, missing and empty ones too, stay as they are; they take
    no part in any join.
    """
    rows = docs.select(
        F.struct(*[F.col(c) for c in docs.columns]).alias("document"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id"),
        F.xxhash64("text").alias("print"),
        F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(ENTITY), F.lit(0)).alias("found"),
    )
    rows = stored(rows, "scanned-documents")
    some = rows.where(F.size("found") > 0)
    hits = some.select("id", "print", F.posexplode(_mentions(F.col("found"))).alias("at", "mention"))
    hits = stored(hits.select("id", "print", "at", "mention.*").distinct(), "entities")
    surrogates = choose_surrogates(stored(hits.select("kind", "entity").distinct(), "distinct-entities"), key)
    formed = hits.join(stored(surrogates, "all-surrogates"), ["kind", "entity"]).select(
        "id", "print", F.struct("at", _in_form(F.col("found"), F.col("kind"), F.col("surrogate")).alias("new")).alias("hit")
    )
    changes = formed.groupBy("id", "print").agg(F.sort_array(F.collect_list("hit"))["new"].alias("new"))
    changed = some.join(stored(changes, "changes"), ["id", "print"])
    text = F.col("document.text")
    between = F.transform(
        F.split(text, ENTITY, -1), lambda part, i: F.concat(part, F.coalesce(F.get("new", i), F.lit("")))
    )

    def shown(new_text: Column, n: Column) -> list[Column]:
        columns = [new_text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns]
        return [*columns, n.cast("bigint").alias(count)] if count else columns

    same = rows.where(F.size("found") == 0).select(*shown(text, F.lit(0)))
    return same.union(changed.select(*shown(F.array_join(between, ""), F.size("new"))))


def surrogate_key(spark: SparkSession) -> str:
    """The key in the setting ``KEY_SETTING``; without one, a new random key, so that surrogates differ from run to run."""
    return spark.conf.get(KEY_SETTING, None) or token_hex(32)


def masked_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Each document's text with surrogates in place of personal data."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return replace_private_data(docs, key or surrogate_key(spark)).select("doc_id", "n_entities", "text")
