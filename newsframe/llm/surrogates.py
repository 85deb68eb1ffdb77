"""Replace personal data by surrogates of the same kind.

Mail addresses, phone and card numbers, network addresses, account and insurance
numbers, access tokens, and names that follow a title are found by patterns; a full
name found that way is also found without its title in the same document. Each
different one gets one surrogate for the whole corpus, derived from a secret key:
the same person stays the same person in every document, and two people stay two.
A surrogate looks like what it replaces. Numbers keep their length and separators,
card numbers also whether their check digit is right, access tokens their case and
what names their issuer, and names their title, gender, script, capitals, initials
and particles such as "van". A title such as Dr. tells no gender, so a given name
behind it gets its surrogate apart from the same one behind Mr or Mrs.

The key reaches the tasks as the value of a subquery and is hashed with SHA-256
there, so query plans and event logs don't show it.

A derived surrogate may happen to equal another one, or something that really
occurs. Such cases are found by grouping and derived anew until none is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.corpus import read_corpus, store_step

# The session setting that holds the secret key (Spark hides the values of settings
# with "secret" in their names from its logs), and the key for trials without one.
KEY_SETTING = "spark.newsframe.surrogateSecret"
TRIAL_KEY = "trial"

_TITLES = {
    "m": ["Mr", "Mister", "Sir", "Herr", "Monsieur", "Señor", "Господин", "Κύριος"],
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа", "Κυρία"],
    "any": ["Dr", "Prof", "Professor", "Доктор", "Профессор"],
}
_PARTICLES = [
    "al", "bin", "da", "de", "del", "della", "den", "der", "di", "dos", "du", "el", "ibn", "la", "le", "ten", "ter", "van", "von", "zu", "zur",
]
# Latin stands for every script that isn't listed.
_GIVEN = {
    "latin": {
        "m": ["Adam", "Bruno", "Daniel", "Felix", "Leon", "Martin", "Oscar", "Simon"],
        "f": ["Alma", "Clara", "Elena", "Julia", "Laura", "Nora", "Sofia", "Vera"],
    },
    "cyrillic": {
        "m": ["Антон", "Борис", "Виктор", "Иван", "Лев", "Олег", "Роман", "Юрий"],
        "f": ["Алла", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Яна"],
    },
    "greek": {
        "m": ["Αντώνης", "Γιώργος", "Δημήτρης", "Κώστας", "Νίκος", "Πέτρος", "Στέφανος", "Φίλιππος"],
        "f": ["Άννα", "Ελένη", "Ειρήνη", "Κατερίνα", "Μαρία", "Νίκη", "Σοφία", "Χριστίνα"],
    },
    "armenian": {
        "m": ["Արամ", "Արմեն", "Գոռ", "Դավիթ", "Հայկ", "Տիգրան"],
        "f": ["Անի", "Գայանե", "Լիլիթ", "Մարիամ", "Նարե", "Սոնա"],
    },
}
_SURNAME_PARTS = {
    "latin": ["bar", "den", "fal", "gor", "hol", "kem", "lin", "mar", "nor", "pel", "ros", "sten", "tav", "vel", "win", "zan"],
    "cyrillic": ["бар", "вел", "гор", "дан", "зем", "кор", "лин", "мар", "нов", "пет", "род", "сав", "тал", "фед", "хар", "чер"],
    "greek": ["βαλ", "γαρ", "δεν", "ζαν", "καλ", "λιν", "μαρ", "νικ", "παλ", "ρεν", "ταν", "φιλ"],
    "armenian": ["բար", "գոր", "դան", "կար", "մար", "նար", "պետ", "սար", "տեր", "վան"],
}

_WORD = r"[\p{L}\p{N}]"
# Ends before a possessive 's and before punctuation. A repeated group gives nothing
# back (++), as Java would otherwise recurse for each letter of a long word.
_NAME = r"\p{Lu}(?:(?!['’][sS](?!\p{L}))['’-]*\p{L})++"
_ANY_TITLE = "|".join(form for titles in _TITLES.values() for title in titles for form in (title, title.upper()))
_TITLE = rf"(?:{_ANY_TITLE})\.?(?!{_WORD})"
_PARTICLE = rf"(?:{'|'.join(_PARTICLES)})"
_FAMILY = rf"(?:(?i:{_PARTICLE}) ){{0,3}}{_NAME}"
_GAP = "[ ./-]"
# Not within a word, a date, a decimal or another number.
_ALONE = rf"(?<!{_WORD})(?<!\d[.,:/+-])"
_PHONES = [
    # International: +44 (0)20 7946 0958, +33 1 23 45 67 89, 0049 30 1234567
    rf"(?:\+|{_ALONE}00(?=[1-9]))(?=(?:[ ()./-]{{0,3}}\d){{7}})\d{{1,3}}{_GAP}?(?:\(0\){_GAP}?)?\(?\d{{1,4}}\)?(?:{_GAP}?\d{{2,4}}){{2,5}}(?!\d)",
    # With the area in brackets: (017) 555-7713
    rf"(?<!{_WORD})\((?:0\d{{1,4}}|\d{{3}})\){_GAP}?\d(?:{_GAP}?\d){{5,8}}(?!\d)",
    # With a leading zero, but no date or book number: 030 1234567, 01 23 45 67 89
    rf"{_ALONE}(?<!ISBN[ :]{{1,2}})(?!\d\d{_GAP}\d\d{_GAP}\d{{4}}(?!\d))0[1-9](?:{_GAP}?\d){{7,9}}(?!\d)",
    # North American: 212-555-0143, 1-212-555-0143
    rf"{_ALONE}(?:1[ .-])?[2-9]\d\d(?<gap>[ .-])\d{{3}}\k<gap>\d{{4}}(?!\d)",
]
_CARDS = [
    r"\d{4}(?:[ -]?\d{4}){3}", r"3\d{3}[ -]?\d{6}[ -]?\d{4,5}", r"4\d{3}(?:[ -]\d{3}){3}", r"[4-6]\d{12,18}",
    r"[4-6]\d{3}(?:[ -]\d{4}){3}[ -]\d{3}",
]
_ISSUER = "(?:[A-Za-z]{2,8}[_-]){1,3}"
_HEX = "[0-9a-fA-F]{1,4}"
PATTERNS = {
    "mail": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-][\p{L}\p{N}.-]*\.\p{L}{2,}",
    "token": rf"(?<!{_WORD})[0-9a-fA-F]{{32,64}}(?!{_WORD})",
    # Issued keys of other letters too: capitals, small letters and digits together.
    "key": rf"(?<![\w/-])(?:A[KS]IA[A-Z0-9]{{16}}|(?:{_ISSUER})?(?=\w{{20}})(?=[A-Za-z_]*\d)(?=[a-z0-9_]*[A-Z])(?=[A-Z0-9_]*[a-z])[A-Za-z0-9_]{{20,255}})(?![\w-])",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    # All eight groups, or fewer around a double colon; two groups and a digit at least.
    "address6": rf"(?<![\w:.])(?=[0-9a-fA-F]{{1,4}}:)(?=[a-fA-F:]{{0,39}}\d)(?:{_HEX}(?::{_HEX}){{7}}|{_HEX}(?::{_HEX}){{0,5}}::{_HEX}(?::{_HEX}){{0,5}})(?![\w:])",
    "card": rf"(?=\d)(?<!\d)(?<!\d\.)(?:{'|'.join(reversed(_CARDS))})(?!\d)",
    "insurance": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": rf"(?=[+(\d])(?:{'|'.join(_PHONES)})",
    "account": rf"(?<!{_WORD})[A-Z]{{2}}\d{{2}}(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?[A-Z0-9]{{1,3}})?(?!{_WORD})",
    "name": rf"(?<!{_WORD})(?:{_TITLE} ){{1,3}}(?:\p{{Lu}}\. ){{0,3}}{_FAMILY}(?:(?: \p{{Lu}}\.){{0,2}} {_FAMILY}){{0,3}}",
}
ANY = "|".join(PATTERNS.values())
# What a phone surrogate keeps: the country code and zeros in front of the area.
_ISSUED_BY = f"^(?:A[KS]IA|{_ISSUER})"
_DIALLED_FIRST = rf"^\+\d{{1,3}}{_GAP}?\(0\)|^\+\d{{1,3}}(?=\D)|^\+\d|^\(?0+"


def _seeds(spark: SparkSession, key: str) -> Column:
    """A keyed SHA-256 hash of the kind, the value and the attempt.

    The key is hashed before and after them, so hashes of longer values can't be
    derived from one. As a subquery's value it stays out of the plan's text.
    """
    secret = spark.createDataFrame([(key,)], "secret string").select("secret").scalar()
    inner = F.sha2(F.to_json(F.struct(secret.alias("secret"), "kind", "value", "attempt")).cast("binary"), 256)
    return F.sha2(F.concat(inner, secret).cast("binary"), 256)


def _draw(options: int, *more: Column | int) -> Column:
    """A number below ``options`` that follows from the row's ``seed``."""
    return F.pmod(F.xxhash64("seed", *[F.lit(m) if isinstance(m, int) else m for m in more]), F.lit(options)).cast("int")


def _same_shape(value: Column) -> Column:
    """``value`` with other digits and letters; case and everything else stays."""

    def other(character: Column, at: Column) -> Column:
        letter = F.char(F.lit(97) + _draw(26, at))
        return (
            F.when(character.rlike("^[0-9]$"), _draw(10, at).cast("string"))
            .when(character.rlike(r"^\p{Lu}$"), F.upper(letter))
            .when(character.rlike(r"^\p{L}$"), letter).otherwise(character)
        )

    return F.array_join(F.transform(F.split(value, ""), other), "")


def check_sum(number: Column) -> Column:
    """Sum of a card number's digits, every second one from the right doubled."""
    digits = F.reverse(F.regexp_replace(number, "[^0-9]", ""))
    values = F.transform(F.filter(F.split(digits, ""), lambda d: d != ""), lambda d, at: d.cast("int") * (1 + at % 2))
    return F.aggregate(values, F.lit(0), lambda total, value: total + F.when(value > 9, value - 9).otherwise(value))


def _surrogate() -> Column:
    value = F.col("value")
    shaped = _same_shape(value)
    last = F.pmod(F.right(shaped, F.lit(1)).cast("int") + check_sum(value) - check_sum(shaped), F.lit(10))
    hexadecimal = F.array_join(
        F.transform(F.split(value, ""), lambda c, at: F.when(c == "", c).otherwise(F.lower(F.hex(_draw(16, at))))), "",
    )
    result = (
        F.when(F.col("kind") == "mail", F.concat(_same_shape(F.substring_index(value, "@", 1)), F.lit("@mail"), _draw(1000, -1), F.lit(".example.com")))
        .when(F.col("kind") == "token", F.when(value == F.upper(value), F.upper(hexadecimal)).otherwise(hexadecimal))
        .when(F.col("kind") == "key", F.concat(F.regexp_extract(value, _ISSUED_BY, 0), _same_shape(F.regexp_replace(value, _ISSUED_BY, ""))))
        .when(F.col("kind") == "address6", F.array_join(F.transform(
            F.split(value, ""), lambda c, at: F.when(c.isin("", ":"), c).otherwise(F.lower(F.hex(1 + _draw(15, at))))), ""))
        .when(F.col("kind") == "phone", F.concat(F.regexp_extract(value, _DIALLED_FIRST, 0), _same_shape(F.regexp_replace(value, _DIALLED_FIRST, ""))))
        .when(F.col("kind") == "address", F.array_join(F.transform(F.split(value, r"\."), lambda part, at: (1 + _draw(254, at)).cast("string")), "."))
        .when(F.col("kind") == "card", F.concat(F.substring(shaped, F.lit(1), F.length(shaped) - 1), last))
        .when(F.col("kind") == "account", F.concat(F.left(value, F.lit(2)), _same_shape(F.substring(value, F.lit(3), F.length(value)))))
        .when(F.col("kind") == "insurance", shaped)
    )
    for script, parts in _SURNAME_PARTS.items():
        # Later attempts add parts, so there are always enough different names.
        several = F.array_join(F.transform(
            F.sequence(F.lit(0), F.col("attempt") + 2), lambda at: F.element_at(F.array(*map(F.lit, parts)), _draw(len(parts), at) + 1)), "")
        result = result.when(F.col("kind") == f"surname {script}", F.initcap(several))
        by_gender = _GIVEN[script]
        for gender, names in (by_gender | {"any": by_gender["m"] + by_gender["f"]}).items():
            compound = F.array_join(F.transform(
                F.sequence(F.lit(0), F.col("attempt")), lambda at: F.element_at(F.array(*map(F.lit, names)), _draw(len(names), at) + 1)), "-")
            result = result.when(F.col("kind") == f"given {gender} {script}", compound)
    return result


def _capitalised(name: Column) -> Column:
    """``name`` with capitals only where its parts begin, so SMITH is Smith."""
    return F.array_join(F.transform(F.split(name, "-"), lambda part: F.initcap(F.lower(part))), "-")


def _in_capitals(word: Column) -> Column:
    return (F.length(word) > 1) & (word == F.upper(word))


def _parts(entity: Column) -> Column:
    """What of an entity gets a surrogate of its own: ``kind``, ``value`` and ``capitals``, in order.

    A name's titles, initials and particles stay (kind ``kept``), and its other words
    are replaced one by one, so a surname alone and with a given name stays the same.
    """
    def part(kind: Column, value: Column, capitals: Column) -> Column:
        return F.struct(kind.alias("kind"), value.alias("value"), capitals.alias("capitals"))

    words = F.split(entity, " ")
    title = F.upper(F.regexp_replace(F.get(words, F.lit(0)), r"\.$", ""))
    gender = F.lit("any")
    for own in ("m", "f"):
        gender = F.when(title.isin([name.upper() for name in _TITLES[own]]), own).otherwise(gender)

    def named(word: Column, at: Column) -> Column:
        script = F.lit("latin")
        for own in ("cyrillic", "greek", "armenian"):
            script = F.when(word.rlike(rf"^\p{{Is{own.capitalize()}}}"), own).otherwise(script)
        kept = (at == 0) | word.rlike(rf"^(?:{_TITLE}|\p{{Lu}}\.|(?i:{_PARTICLE}))$")
        kind = F.when(at == F.size(words) - 1, F.concat(F.lit("surname "), script)).when(kept, "kept").otherwise(F.concat(F.lit("given "), gender, F.lit(" "), script))
        return part(kind, F.when(kind == "kept", word).otherwise(_capitalised(word)), (kind != "kept") & _in_capitals(word))

    kinds = [(kind, pattern) for kind, pattern in PATTERNS.items() if kind != "name"]
    kind = reduce(lambda found, own: found.when(entity.rlike(f"^(?:{own[1]})$"), own[0]), kinds[1:], F.when(entity.rlike(f"^(?:{kinds[0][1]})$"), kinds[0][0]))
    return F.when(kind.isNull(), F.transform(words, named)).otherwise(F.array(part(kind, entity, F.lit(False))))


def _untitled(name: Column) -> Column:
    return F.regexp_replace(name, f"^(?:{_TITLE} )+", "")


def _any_or(names: Column) -> Column:
    """``ANY``, or one of the full names of a document without its title."""
    known = F.concat(F.lit(rf"{ANY}|(?<!{_WORD})(?:"), F.array_join(F.transform(names, lambda name: F.replace(_untitled(name), F.lit("."), F.lit("[.]"))), "|"), F.lit(rf")(?!{_WORD}|-\p{{Lu}})"))
    return F.when(F.size(names) > 0, known).otherwise(F.lit(ANY))


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each ``kind`` and ``value``: different for different values of a
    kind, and never a value that occurs."""
    def derived(attempts: DataFrame) -> DataFrame:
        seeded = attempts.withColumn("seed", _seeds(values.sparkSession, key))
        return store_step(seeded.withColumn("surrogate", _surrogate()).drop("seed"), "surrogates")

    table = derived(values.distinct().withColumn("attempt", F.lit(0)))
    while True:
        owners = table.groupBy("kind", "surrogate").agg(F.min("value").alias("owner"))
        real = values.select("kind", F.col("value").alias("surrogate")).distinct().withColumn("real", F.lit(True))
        judged = (
            table.join(owners, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
            .withColumn("again", (F.col("value") != F.col("owner")) | F.col("real").isNotNull())
        )
        if judged.where("again").isEmpty():
            return table.select("kind", "value", "surrogate")
        table = derived(judged.select("kind", "value", (F.col("attempt") + F.col("again").cast("int")).alias("attempt")))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced``, how many it holds.

    All other columns and all rows stay, repeated ones too; an ``n_replaced`` that
    ``docs`` brings along is replaced. Null texts stay null, with none replaced. An
    empty table gives no rows.
    """
    columns = [name for name in docs.columns if name != "n_replaced"]
    entities = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    touched = store_step(
        docs.select(F.struct(*columns).alias("row"), "text").withColumn("entities", entities).where(F.size("entities") > 0)
        .select("row", "entities", F.monotonically_increasing_id().alias("at")), "surrogates",
    )
    # A full name without its title stands for the first one with a title.
    full = F.filter("entities", lambda entity: entity.rlike(f"^{PATTERNS['name']}$") & F.contains(_untitled(entity), F.lit(" ")))
    touched = touched.withColumn("names", full)
    mentions = F.when(F.size("names") > 0, F.regexp_extract_all("row.text", _any_or(F.col("names")), F.lit(0))).otherwise(F.col("entities"))

    def titled(mention: Column) -> Column:
        owner = F.get(F.filter("names", lambda name: _untitled(name) == mention), F.lit(0))
        return F.struct(F.coalesce(owner, mention).alias("entity"), owner.isNotNull().alias("bare"))

    placed = touched.select("at", F.posexplode(F.transform(mentions, titled)).alias("place", "mention")).select("at", "place", "mention.*")
    whole = touched.select(F.explode("entities").alias("entity")).distinct()
    parts = store_step(whole.select("entity", F.posexplode(_parts(F.col("entity"))).alias("place", "part")).select("entity", "place", "part.*"), "surrogates")
    known = distinct_surrogates(parts.where("kind != 'kept'").select("kind", "value"), key)
    spelled = F.when(F.col("capitals"), F.upper("surrogate")).otherwise(F.col("surrogate"))
    replaced = (
        parts.join(known, ["kind", "value"], "left")
        .groupBy("entity").agg(F.sort_array(F.collect_list(F.struct("place", F.coalesce(spelled, "value").alias("word")))).alias("words"))
        .select("entity", F.array_join("words.word", " ").alias("surrogate"))
    )
    placed = (
        placed.join(replaced, "entity")
        .withColumn("surrogate", F.when(F.col("bare"), _untitled(F.col("surrogate"))).otherwise(F.col("surrogate")))
        .groupBy("at").agg(F.sort_array(F.collect_list(F.struct("place", "surrogate"))).alias("found"))
    )
    between = F.split("row.text", _any_or(F.col("names")))
    text = F.array_join(F.zip_with(between, F.col("found.surrogate"), lambda kept, new: F.concat(kept, F.coalesce(new, F.lit("")))), "")
    changed = touched.join(placed, "at").select(
        *[text.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in columns], F.size("found").alias("n_replaced"),
    )
    untouched = docs.select(*columns).where(F.col("text").isNull() | ~F.col("text").rlike(ANY)).withColumn("n_replaced", F.lit(0))
    return untouched.unionByName(changed)


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their personal data replaced."""
    return replace_personal_data(read_corpus(spark, data_dir), spark.conf.get(KEY_SETTING, TRIAL_KEY))
