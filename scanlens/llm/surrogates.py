"""Replace personal data and credentials in texts by keyed surrogates, with SQL functions only.

A surrogate keeps the type and the format of what it replaces: digits stay
digits, letters keep their case, punctuation, country codes, mail top-level
domains and credential names remain, card numbers pass the Luhn check, and names
keep gender and script.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.llm.groups import documents
from scanlens.session import materialize

MALE = "Mr|Herr|Monsieur|Señor|[Гг]осподин"
FEMALE = "Mrs|Ms|Frau|Madame|Señora|[Гг]оспожа"
COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
SPACE = r"[ \u00a0\u202f]"
#: What may stand between two digits of a phone number.
GAP = rf"{SPACE}?[)/.-]?{SPACE}?\(?"
DATE = r"\d\d?[./-]\d\d?[./-](?:\d\d?[./-]\d\d?[./-])?\d{4}(?!\d)"
#: Plans with a fixed count of digits come first, so that another number behind the phone number stays.
PHONES = [
    # International: 10 digits after +1, 9 after +33 and +34, otherwise 8 to 15 in all.
    rf"(?<![\w+])(?:\+|00)(?:1(?:{GAP}\d){{10}}|3[34](?:{GAP}0)?{GAP}[1-9](?:{GAP}\d){{8}}|(?!1|3[34])[2-9](?:{GAP}\d){{7,14}})(?!\w)",
    # French: 10 digits in pairs.
    rf"(?<![\w.+/-])(?!{DATE})0[1-9](?:(?:{SPACE}|[.-])?\d\d){{4}}(?!\w)",
    # Spanish: 9 digits in groups of two and three, but no amounts.
    rf"(?<![\w.+-])(?<!\d(?:{SPACE}|,))(?:[6-9]\d\d(?:(?:{SPACE}|[.-])\d{{3}}){{2}}(?<!000)|[6-9]\d\d(?:(?:{SPACE}|[.-])\d\d){{3}}"
    rf"|[89]\d(?:{SPACE}|[.-])\d{{3}}(?:(?:{SPACE}|[.-])\d\d){{2}})(?![.,]?\w|{SPACE}?[€$£%])",
    # German, British and others with a leading zero: 9 to 12 digits.
    rf"(?<![\w.+/-])(?!{DATE})\(?0[1-9](?:{GAP}\d){{7,10}}(?!\w)",
    # American and others.
    r"(?<![\w.+-])(?:\+\d{1,3}[ .-]?|1[ .-])?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{4}(?!\w)",
]
#: Common given names: they tell a person's name without a title, and surrogates are drawn from them.
GIVEN = {
    ("male", "latin"): [
        "Adam", "Alejandro", "Andrew", "Anthony", "Antoine", "Antonio", "Brian", "Bruno", "Carlos", "Charles", "Christopher", "Daniel",
        "David", "Diego", "Edward", "Felix", "Fernando", "Hans", "Hugo", "James", "Javier", "John", "Jonas", "Joseph", "Juan", "Jürgen",
        "Kevin", "Klaus", "Louis", "Luis", "Martin", "Matthew", "Michael", "Miguel", "Nicolas", "Oscar", "Pablo", "Paul", "Peter", "Pierre",
        "Richard", "Robert", "Simon", "Stefan", "Steven", "Thomas", "Victor", "William", "Wolfgang"],
    ("female", "latin"): [
        "Amélie", "Anna", "Barbara", "Camille", "Carmen", "Clara", "Claudia", "Diana", "Elena", "Elizabeth", "Emily", "Emma", "Françoise",
        "Hannah", "Helga", "Ines", "Ingrid", "Irene", "Isabel", "Jennifer", "Jessica", "Julia", "Karen", "Laura", "Linda", "Lisa", "Lucía",
        "Margaret", "Maria", "María", "Marie", "Marta", "Mary", "Monika", "Nora", "Olivia", "Patricia", "Rachel", "Sabine", "Sandra", "Sara",
        "Sarah", "Sophie", "Susan", "Ursula"],
    ("male", "cyrillic"): ["Антон", "Борис", "Виктор", "Денис", "Иван", "Максим", "Павел", "Роман"],
    ("female", "cyrillic"): ["Алина", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"],
}
#: One part of a name, such as Smith, McDonald, O'Brien or Smith-Jones.
NAME = r"(?:[DO]['’])?\p{Lu}\p{Ll}+(?:-?\p{Lu}\p{Ll}+){0,3}"


def _person(gender: str, titles: str) -> str:
    """A title with one or two names, or a common given name with a family name."""
    given = "|".join(name for (of, _), names in GIVEN.items() if of == gender for name in names)
    return rf"(?<!\w)(?=\p{{L}})(?:(?:{titles})\.?\s{NAME}(?:\s{NAME})?|(?=\p{{Lu}})(?:{given})\s{NAME})(?!\w)"


PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]++\.){1,126}[A-Za-z]{2,24}",
    "credential": r"(?<!\w)(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}"
                  r"|(?i:password|passwd|secret|token|api[_-]?key)\s?[=:]\s?[\"']?(?=[^\s\"']{0,200}\d)[^\s\"',;]{8,})(?!\w)",
    "card": r"(?<![\w.])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?!\w)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w)",
    "ipv6": r"(?<![\w:.])(?=[0-9A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
            r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": rf"(?=[+(\d])(?:{'|'.join(PHONES)})",
    "male": _person("male", MALE),
    "female": _person("female", FEMALE),
}
ANY = "|".join(PATTERNS.values())
#: What stays in front of the replaced part.
HEADS = {
    "credential": r"^(?:AKIA|ASIA|gh[pousr]_|[^=:]+[=:]\s?[\"']?)", "card": r"^\d", "iban": r"^[A-Z]{2}",
    "phone": rf"^(?:(?:\+|00){COUNTRY}(?:{SPACE}|[).-])*|1[ .-](?=\D*\d{{3}}\D*\d{{3}}\D*\d{{4}}$))?(?:\(?0(?:{SPACE}|[)/.-])*)*",
    "male": rf"^(?:{MALE})\.?\s", "female": rf"^(?:{FEMALE})\.?\s",
}
SYLLABLES = {
    "latin": ["bal", "der", "fen", "gar", "hol", "kem", "lin", "mor", "nas", "pel", "ros", "sul", "tam", "ver", "wil", "zan"],
    "cyrillic": ["бал", "вер", "гор", "дем", "зор", "кал", "лом", "мар", "нов", "пет", "рос", "сав", "тур", "фед", "хар", "чер"],
}
EASY_TRIES = 8


def replace_private(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in its text, and a column ``surrogates``: array of (kind, surrogate) in text order.

    The same entity gets the same surrogate in every document, whatever its
    spacing, case or credential name. Two entities never share a surrogate, and no
    surrogate equals an entity of the corpus: what collides is drawn again. Without
    ``key`` surrogates cannot be linked to the originals. Texts without entities,
    empty texts and nulls stay as they are, with an empty array. Ids are unique.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    found = _with_plain(rows.select("_id", F.posexplode(F.regexp_extract_all("_text", F.lit(ANY), F.lit(0))).alias("at", "entity"))
                        .withColumn("kind", _kind(F.col("entity"))))
    found = materialize(found)
    redrawn = _redrawn(found.select("kind", "plain").distinct(), key)
    drawn = _with_surrogate(found.join(redrawn, ["kind", "plain"], "left").fillna(0, "attempt"), key)
    each = drawn.groupBy("_id").agg(F.array_sort(F.collect_list(F.struct("at", "kind", "surrogate"))).alias("_new"))
    out = docs.join(each.withColumnRenamed("_id", id_col), id_col, "left")
    parts = F.transform(F.split(F.col(text_col), ANY),
                        lambda part, i: F.concat(part, F.coalesce(F.get("_new", i)["surrogate"], F.lit(""))))
    return (out.withColumn("surrogates", F.coalesce(F.transform("_new", lambda e: F.struct(e["kind"], e["surrogate"])),
                                                    F.array().cast("array<struct<kind:string,surrogate:string>>")))
            .withColumn(text_col, F.when(F.col("_new").isNull(), F.col(text_col)).otherwise(F.array_join(parts, "")))
            .select(*[c for c in docs.columns if c != "surrogates"], "surrogates"))


def _kind(entity: Column) -> Column:
    kinds = [F.when(entity.rlike(f"^(?:{pattern})$"), kind) for kind, pattern in PATTERNS.items()]
    return F.coalesce(*kinds, F.lit("credential"))


def _with_head(rows: DataFrame) -> DataFrame:
    """Add what stays in front of an entity."""
    heads = [F.when(F.col("kind") == kind, F.regexp_extract("entity", pattern, 0)) for kind, pattern in HEADS.items()]
    return rows.withColumn("head", F.coalesce(*heads, F.lit("")))


def _with_plain(rows: DataFrame) -> DataFrame:
    """Add the entity without its head, format and, but for credentials, case: equal for all mentions."""
    body = F.substring("entity", F.char_length("head") + 1, F.char_length("entity"))
    kind = F.col("kind")
    plain = (F.when(kind.isin("card", "iban"), F.regexp_replace("entity", "[ -]", ""))
             .when(kind.isin("phone", "ssn"), F.regexp_replace(body, r"\D", ""))
             .when(kind == "credential", body).otherwise(F.lower(body)))
    return _with_head(rows).withColumn("plain", plain).drop("head")


def _byte(i: Column) -> Column:
    return F.conv(F.substring("seed", 2 * F.pmod(i, F.lit(64)) + 1, F.lit(2)), 16, 10).cast("int")


def _pick(values: list[str], i: int) -> Column:
    return F.get(F.array(*map(F.lit, values)), F.pmod(_byte(F.lit(i)), F.lit(len(values))))


def _with_surrogate(rows: DataFrame, key: str) -> DataFrame:
    """Add the surrogate of each (kind, plain, entity, attempt), drawn from a keyed hash of all but the entity's format."""
    secret = F.sha2(F.concat_ws("|", F.lit(key), "kind", "plain", F.col("attempt").cast("string")), 256)
    tail = F.when(F.col("kind") == "email", F.regexp_extract("entity", r"\.[A-Za-z]+$", 0)).otherwise("")
    body = F.substring("entity", F.char_length("head") + 1, F.char_length("entity") - F.char_length("head") - F.char_length("tail"))
    steps = (_with_head(rows).withColumn("seed", F.sha2(F.concat_ws("|", F.lit(key), secret), 512)).withColumn("tail", tail)
             .withColumn("body", body).withColumn("letters", F.when(F.col("body").rlike("^[0-9a-fA-F:]+$"), 6).otherwise(26)))

    def other(c: Column, i: Column) -> Column:
        place = F.char_length(F.regexp_replace(F.substring("body", F.lit(1), i), r"[^\p{L}\p{N}]", ""))
        value, least = _byte(place), F.when((F.col("kind") == "phone") & (place == 0), 1).otherwise(0)
        return (F.when(c.rlike(r"\d"), F.greatest(F.pmod(value, F.lit(10)), least).cast("string"))
                .when(c.rlike(r"[a-z]"), F.char(97 + F.pmod(value, "letters")))
                .when(c.rlike(r"[A-Z]"), F.char(65 + F.pmod(value, "letters"))).otherwise(c))

    same_format = F.array_join(F.transform(F.split("body", ""), other), "")
    octets = F.array_join(F.transform(F.split("entity", r"\."), lambda _, i: (1 + F.pmod(_byte(i), F.lit(254))).cast("string")), ".")
    kind = F.col("kind")
    steps = steps.withColumn("formatted", F.when(~kind.isin("ip", "male", "female"), F.concat("head", same_format, "tail")))
    drawn = (F.when(kind == "ip", octets).when(kind == "card", _with_check_digit(F.col("formatted")))
             .when(kind == "iban", _with_check_digits(F.col("formatted")))
             .when(kind.isin("male", "female"), F.concat("head", _name(kind, F.col("body")))).otherwise(F.col("formatted")))
    return (steps.withColumn("surrogate", F.when(F.col("attempt") < EASY_TRIES, drawn).otherwise(F.concat(drawn, F.substring("seed", 1, 16))))
            .drop("head", "seed", "tail", "body", "letters", "formatted"))


def _with_check_digit(card: Column) -> Column:
    """Replace the last digit so that the number passes the Luhn check."""
    digits = F.reverse(F.regexp_replace(card, r"\D", ""))

    def weight(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i + 1, F.lit(1)).cast("int") * (1 + i % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.char_length(digits) - 1), F.lit(0), weight)
    return F.concat(F.substring(card, F.lit(1), F.char_length(card) - 1), F.pmod(-total, F.lit(10)).cast("string"))


def _with_check_digits(iban: Column) -> Column:
    """Replace the third and fourth character so that the account number passes the modulo 97 check."""
    code = F.regexp_replace(iban, " ", "")
    moved = F.concat(F.substring(code, F.lit(5), F.char_length(code)), F.substring(code, 1, 2), F.lit("00"))

    def remainder(total: Column, c: Column) -> Column:
        value = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
        return (total * F.when(value > 9, 100).otherwise(10) + value) % 97

    check = 98 - F.aggregate(F.split(moved, ""), F.lit(0), remainder)
    return F.concat(F.substring(iban, 1, 2), F.lpad(check.cast("string"), 2, "0"), F.substring(iban, F.lit(5), F.char_length(iban)))


def _name(kind: Column, body: Column) -> Column:
    """A name of as many words, of the same gender and script."""
    choices = []
    for (gender, script), given in GIVEN.items():
        ending = {"latin": "", "cyrillic": "ов" if gender == "male" else "ова"}[script]
        family = F.concat(F.initcap(F.concat(*[_pick(SYLLABLES[script], i) for i in (1, 2, 3)])), F.lit(ending))
        full = F.when(body.rlike(r"\s"), F.concat(_pick(given, 0), F.lit(" "), family)).otherwise(family)
        fits = body.rlike(r"\p{IsCyrillic}") if script == "cyrillic" else ~body.rlike(r"\p{IsCyrillic}")
        choices.append(F.when((kind == gender) & fits, full))
    return F.coalesce(*choices)


def _redrawn(entities: DataFrame, key: str) -> DataFrame:
    """Entities (kind, plain, attempt) whose first surrogate was taken, with the attempt that was free.

    A draw is taken if it equals an entity or the settled draw of another one; of
    equal draws the smallest entity keeps it. Late attempts add part of the seed,
    so that the draws end even where a short format is nearly exhausted.
    """
    title = F.when(F.col("kind") == "male", "Mr ").otherwise("Mrs ")
    entity = (F.when(F.col("kind").isin("male", "female"), F.concat(title, F.initcap("plain")))
              .when(F.col("kind") == "credential", F.concat(F.lit("token="), "plain")).otherwise(F.col("plain")))
    waiting = materialize(entities)
    taken, settled, attempt = waiting.select("kind", F.col("plain").alias("draw")), [], 0
    while attempt == 0 or not waiting.isEmpty():
        drawn = _with_surrogate(waiting.withColumn("entity", entity).withColumn("attempt", F.lit(attempt)), key)
        drawn = _with_plain(drawn.select("kind", F.col("plain").alias("of"), F.col("surrogate").alias("entity")))
        free = materialize(drawn.select("kind", "of", F.col("plain").alias("draw")).join(taken, ["kind", "draw"], "left_anti")
                           .groupBy("kind", "draw").agg(F.min("of").alias("plain")))
        settled.append(free.select("kind", "plain", F.lit(attempt).alias("attempt")))
        waiting = materialize(waiting.join(free, ["kind", "plain"], "left_anti"))
        taken = taken.unionByName(free.select("kind", "draw"))
        attempt += 1
    return reduce(DataFrame.unionByName, settled[1:], settled[0].where("false"))


def private_surrogates(spark: SparkSession, data_dir: str, key: str = "change this key") -> DataFrame:
    """Every document with its personal data and credentials replaced, and what was put in."""
    return replace_private(documents(spark, data_dir, "doc_id", "text"), key)
