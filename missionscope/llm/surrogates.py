"""Personal data replaced by keyed surrogates of the same kind and form.

Entities are found with patterns. Each distinct entity of the corpus gets one
surrogate drawn from a hash of a secret key and the entity, so the same person,
number or address reads the same everywhere (coreference), while nobody without
the key can draw it again. A number is the same however its digits are grouped,
a mail address in any letter case; the surrogate takes each mention's form. A surrogate keeps what its kind fixes: punctuation,
letter case, hexadecimal digits, country and card prefixes, the outcome of a
card's check digit, and for names the script and gender. Surrogates that meet
another one, or equal an entity that really occurs, are drawn anew until all
are distinct.

Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from missionscope.llm.tables import read_columns
from missionscope.session import shared_dir

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
ADDRESS = (
    r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
    r"|(?<![0-9A-Za-z:])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![0-9A-Za-z:])"
)
SECRET = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:AKIA|ghp_|sk-|xox[bp]-)[0-9A-Za-z_-]{16,})(?![0-9A-Za-z])"
ACCOUNT = r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = (
    r"(?<![\d+])\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|(?<!\d)\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)"
)
ENTITY = "|".join([EMAIL, ADDRESS, SECRET, ACCOUNT, CARD, SOCIAL, PHONE])

# Numbers differ from their other spellings in these characters only.
SEPARATORS = r"[ .()-]"
GROUPED = ("phone", "card", "account", "social")
# International calling codes of one, two or else three digits.
CALLING_CODE = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
CYRILLIC = "абвгдежзиклмнопрстуфхцчшщэюя"
UPPER, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Forms of address that announce a name, by gender.
MALE_TITLES = "Mr|Herrn?|Monsieur|Señor|Господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Госпожа"
OTHER_TITLES = "Dr|Prof|Доктор|Профессор"
# Given names that announce a surname without a form of address; names that are also common words are left out.
MALE_NAMES = (
    "Ahmed|Alexander|Andreas|Andrew|Antonio|Carlos|Charles|Daniel|David|Edward|François|George|Giovanni|Hans|Henry|Ivan|Jacques|"
    "James|Jean|John|José|Joseph|Juan|Karl|Luis|Marco|Michael|Mohammed|Paul|Pedro|Peter|Pierre|Richard|Robert|Stefan|Thomas|William|"
    "Александр|Алексей|Андрей|Борис|Владимир|Дмитрий|Иван|Михаил|Николай|Сергей"
)
FEMALE_NAMES = (
    "Alice|Ana|Anna|Anne|Barbara|Carmen|Catherine|Elena|Elizabeth|Emma|Fatima|Francesca|Giulia|Isabel|Jane|Julia|Karin|Laura|Linda|"
    "Lucia|Margaret|Maria|María|Marie|Mary|Monika|Olga|Patricia|Sarah|Sophie|Susan|Ursula|"
    "Анна|Екатерина|Елена|Ирина|Мария|Наталья|Ольга|Светлана|Татьяна"
)
_NAME = r"\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)?"
_TITLE = rf"(?:{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES})\.?"
NAMED = rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{_TITLE} {_NAME}(?: {_NAME})?|(?:{MALE_NAMES}|{FEMALE_NAMES}) {_NAME})(?!\p{{L}})"

GIVEN_NAMES = {
    ("latin", "male"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leo Martin Noel Oscar Paul Robin Simon Tom Viktor",
    ("latin", "female"): "Ada Clara Diana Emma Flora Greta Helena Iris Julia Laura Maria Nina Olga Paula Rosa Sara Teresa Vera",
    ("cyrillic", "male"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Максим Никита Олег Павел Роман Степан Тимур",
    ("cyrillic", "female"): "Алла Вера Галина Дарья Елена Жанна Зоя Ирина Лариса Марина Нина Ольга Полина Раиса Софья",
}
SYLLABLES = {
    "latin": "bar bel cor dan del fen gar hol kan lam lor mar mel nor pel ran rol sel tal tor van ver wal win",
    "cyrillic": "бар вел гор дан зар кал лам мар мел нор пел ран рол сел тал тор",
}
MOST_DRAWS = 40


def _draw(seed: Column, place: Column, choices: int) -> Column:
    digest = F.sha2(F.concat_ws("|", seed, place.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long") % choices


def _chosen(words: str, seed: Column, place: int) -> Column:
    options = words.split(" ")
    return F.element_at(F.array(*map(F.lit, options)), (_draw(seed, F.lit(place), len(options)) + 1).cast("int"))


def _reshaped(value: Column, seed: Column, kind: Column) -> Column:
    """Every digit and letter drawn anew within its class; other characters stay."""
    letters = F.when((kind == "secret") & value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 6).otherwise(26)

    def one(char: Column, place: Column) -> Column:
        letter = (_draw(seed, place, 1 << 30) % letters).cast("int")
        return (
            F.when(char.rlike("[0-9]"), _draw(seed, place, 10).cast("string"))
            .when(char.rlike("[а-яё]"), F.substr(F.lit(CYRILLIC), letter + 1, F.lit(1)))
            .when(char.rlike("[А-ЯЁ]"), F.substr(F.lit(CYRILLIC.upper()), letter + 1, F.lit(1)))
            .when(char.rlike(r"\p{Lu}"), F.char(letter + 65))
            .when(char.rlike(r"\p{L}"), F.char(letter + 97))
            .otherwise(char)
        )

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _luhn(value: Column) -> Column:
    """The check sum of a number's digits modulo 10; 0 for a valid card."""
    digits = F.split(F.reverse(F.regexp_replace(value, "[^0-9]", "")), "")
    doubled = F.transform(
        F.filter(digits, lambda d: d != ""),
        lambda d, i: F.when(i % 2 == 1, (2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5)).otherwise(d.cast("int")),
    )
    return F.aggregate(doubled, F.lit(0).cast("long"), lambda total, d: total + d) % 10


def _surname(script: str, seed: Column) -> Column:
    return F.initcap(F.concat(*[_chosen(SYLLABLES[script], seed, place) for place in range(1, 5)]))


def identity(kind: Column, value: Column) -> Column:
    """What all spellings of one entity share."""
    bare = F.when(kind.isin(*GROUPED), F.regexp_replace(value, SEPARATORS, ""))
    return bare.when(kind.isin("email", "address"), F.translate(value, UPPER, SMALL)).otherwise(value)


def in_form_of(kind: Column, value: Column, drawn: Column) -> Column:
    """The surrogate of an identity with the separators and capitals of one mention."""

    def one(char: Column, place: Column) -> Column:
        own = F.substr(drawn, F.length(identity(kind, F.substr(value, F.lit(1), place + 1))), F.lit(1))
        separator = kind.isin(*GROUPED) & char.rlike(SEPARATORS)
        return F.when(separator, char).when(char.rlike("[A-Z]"), F.upper(own)).otherwise(own)

    spelled = F.array_join(F.transform(F.split(value, ""), one), "")
    return F.when(kind.isin("email", *GROUPED), spelled).otherwise(drawn)


def surrogate(kind: Column, value: Column, attempt: Column, secret: str) -> Column:
    """The surrogate of one entity, given by its identity, on its nth attempt."""
    seed = F.concat_ws("|", F.lit(secret), kind, value, attempt.cast("string"))
    kept = (  # what the form fixes at the beginning and, for mail, at the end
        F.when(kind == "phone", F.regexp_extract(value, CALLING_CODE, 0))
        .when(kind == "card", F.substring(value, 1, 1))
        .when(kind == "account", F.substring(value, 1, 2))
        .when(kind == "secret", F.regexp_extract(value, r"^(AKIA|ghp_|sk-|xox[bp]-)", 0))
        .otherwise("")
    )
    end = F.when(kind == "email", F.regexp_extract(value, r"\.[\p{L}\p{N}-]+$", 0)).otherwise("")
    middle = F.substr(value, F.length(kept) + 1, F.length(value) - F.length(kept) - F.length(end))
    shaped = F.concat(kept, _reshaped(middle, seed, kind), end)
    open_card = F.concat(F.substr(shaped, F.lit(1), F.length(shaped) - 1), F.lit("0"))
    card = F.concat(F.substr(shaped, F.lit(1), F.length(shaped) - 1), ((_luhn(value) - _luhn(open_card) + 10) % 10).cast("string"))
    address = F.concat_ws(".", *[(_draw(seed, F.lit(i), 254) + 1).cast("string") for i in range(4)])
    long_address = F.regexp_replace(F.substring(F.sha2(seed, 256), 1, 32), "(.{4})(?!$)", "$1:")
    result = F.when(kind == "card", card).when(kind == "address", F.when(value.contains(":"), long_address).otherwise(address))
    cyrillic = value.rlike(r"\p{IsCyrillic}")
    for (script, gender), names in GIVEN_NAMES.items():
        own = cyrillic if script == "cyrillic" else ~cyrillic
        # Once the common names are taken, later attempts add a syllable.
        longer = F.when(attempt > 2, F.concat(_chosen(names, seed, 0), F.lit("-"), F.initcap(_surname(script, seed))))
        result = result.when(own & (kind == f"given {gender}"), longer.otherwise(_chosen(names, seed, 0)))
    ending = F.when(value.rlike("(ова|ева|ина|ая)$"), "ова").otherwise("ов")
    result = result.when(cyrillic & (kind == "surname"), F.concat(_surname("cyrillic", seed), ending))
    return result.when(kind == "surname", _surname("latin", seed)).otherwise(shaped)


def kind_of(value: Column) -> Column:
    """The kind of an entity that :data:`ENTITY` matched; null for an undivided number that is no card by its check digit."""
    return (
        F.when(value.contains("@"), "email")
        .when(value.rlike(rf"^(?:{ADDRESS})$"), "address")
        .when(value.rlike(rf"^(?:{SECRET})$"), "secret")
        .when(value.rlike(rf"^(?:{ACCOUNT})$"), "account")
        .when(value.rlike(r"^\d{13,19}$") & (_luhn(value) != 0), F.lit(None))
        .when(value.rlike(rf"^(?:{CARD})$"), "card")
        .when(value.rlike(rf"^(?:{SOCIAL})$"), "social")
        .otherwise("phone")
    )


def names_of(text: Column) -> Column:
    """``array<struct<kind, value>>`` of the parts of names that a form of address or a common given name announces."""

    def parts(found: Column) -> Column:
        female = rf"^(?:{FEMALE_TITLES}|(?:(?:{OTHER_TITLES})\.? )?(?:{FEMALE_NAMES}))(?!\p{{L}})"
        gender = F.when(found.rlike(female), "given female").otherwise("given male")
        titled = found.rlike(rf"^{_TITLE} ")
        words = F.when(titled, F.split(found, " ")).otherwise(F.split(F.concat(F.lit(" "), found), " "))
        last = F.struct(F.lit("surname").alias("kind"), F.element_at(words, -1).alias("value"))
        first = F.struct(gender.alias("kind"), F.element_at(words, 2).alias("value"))
        return F.when(F.size(words) > 2, F.array(first, last)).otherwise(F.array(last))

    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(NAMED), F.lit(0)), parts))


def distinct_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """``(value, surrogate)`` for distinct ``(kind, value)`` rows: no two alike, none a real entity."""
    shared_dir(entities.sparkSession)
    # A word met both as given name and surname keeps one kind, so that it has one surrogate.
    entities = entities.groupBy("value").agg(F.min("kind").alias("kind")).checkpoint()
    taken = entities.select(F.col("value").alias("surrogate"), F.lit(None).cast("string").alias("value"))
    settled, open_ = None, entities
    for attempt in range(MOST_DRAWS):
        drawn = open_.select("kind", "value", surrogate(F.col("kind"), F.col("value"), F.lit(attempt), secret).alias("surrogate"))
        drawn = drawn.checkpoint()
        # Null sorts first: an earlier claim or a real entity wins over every new draw.
        first = F.sort_array(F.array(F.min(F.struct(F.col("value").isNotNull().alias("new"), "value")))).getItem(0)
        claims = taken.union(drawn.select("surrogate", "value")).groupBy("surrogate").agg(first.alias("winner"))
        won = claims.where("winner.new").select("surrogate", F.col("winner.value").alias("value"))
        won = won.join(drawn.select("value", "surrogate"), ["value", "surrogate"], "left_semi").checkpoint()
        settled = won.select("value", "surrogate") if settled is None else settled.union(won.select("value", "surrogate"))
        open_ = drawn.join(won, "value", "left_anti").select("kind", "value").checkpoint()
        if open_.isEmpty():
            return settled
        taken = taken.union(won.select("surrogate", F.lit(None).cast("string").alias("value")))
    raise RuntimeError("too few surrogates for the entities of one form")


def replace_personal_data(docs: DataFrame, key: str, secret: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, the patterns' matches.

    All columns keep their names and order; one named ``n_replaced`` is
    replaced. ``key`` may repeat or be null: entities are gathered for each key
    and text together. Null texts stay null and count 0.
    Names are recognised after a form of address or by a common given name before
    a surname, and then replaced throughout the row's text.
    """
    kept = [c for c in docs.columns if c.lower() != "n_replaced"]
    source = docs.select(*kept)
    source = source.alias("docs")
    body = F.col(f"docs.`{text}`")
    found = F.transform(
        F.regexp_extract_all(body, F.lit(ENTITY), F.lit(0)), lambda v: F.struct(kind_of(v).alias("kind"), v.alias("value"))
    )
    found = F.filter(found, lambda e: e["kind"].isNotNull())
    # Should two rows ever share a hash, each merely knows the other's entities too.
    row = F.xxhash64(F.col(f"docs.`{key}`"), body)
    mentions = source.select(row.alias("row"), F.explode(F.array_distinct(F.concat(found, names_of(body)))).alias("e"))
    mentions = mentions.select("row", "e.kind", "e.value", identity(F.col("e.kind"), F.col("e.value")).alias("identity"))
    mentions = mentions.distinct().checkpoint()
    chosen = distinct_surrogates(mentions.select("kind", F.col("identity").alias("value")).distinct(), secret)
    chosen = chosen.select(F.col("value").alias("identity"), F.col("surrogate").alias("drawn"))
    named = F.col("kind").isin("surname", "given male", "given female")
    pair = F.struct("value", in_form_of(F.col("kind"), F.col("value"), F.col("drawn")).alias("surrogate"))
    by_row = mentions.join(chosen, "identity").groupBy("row").agg(
        F.collect_set(F.when(~named, pair)).alias("entities"), F.collect_set(F.when(named, pair)).alias("names")
    )
    # Qualified names keep the columns of ``docs`` apart from those found here.
    joined = source.join(by_row.alias("found"), row == F.col("found.row"), "left")
    entities = F.col("found.entities")
    values = F.regexp_extract_all(body, F.lit(ENTITY), F.lit(0))
    lookup = F.map_from_entries(entities)
    replaced = F.zip_with(
        F.split(body, ENTITY, -1), values, lambda between, value: F.concat(between, F.coalesce(F.element_at(lookup, value), value, F.lit("")))
    )
    def whole_word(name: Column) -> Column:
        return F.concat(F.lit(r"(?<!\p{L})"), name, F.lit(r"(?!\p{L})"))

    renamed = F.aggregate(
        F.col("found.names"), F.array_join(replaced, ""), lambda t, n: F.regexp_replace(t, whole_word(n["value"]), n["surrogate"])
    )
    known = F.filter(values, lambda value: F.element_at(lookup, value).isNotNull())
    new = F.when(entities.isNull(), body).otherwise(renamed)
    count = F.when(entities.isNull() | body.isNull(), 0).otherwise(F.size(known) + F.size(names_of(body)))
    columns = [new.alias(text) if c == text else F.col(f"docs.`{c}`") for c in kept]
    return joined.select(*columns, count.cast("long").alias("n_replaced"))


def secret_of(spark: SparkSession) -> str:
    """The secret that the setting ``spark.missionscope.secret`` names, else one drawn for this call alone."""
    return spark.conf.get("spark.missionscope.secret", None) or secrets.token_hex(32)


def document_surrogates(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Every document's text with its personal data replaced."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    return replace_personal_data(docs, "doc_id", secret or secret_of(spark))
