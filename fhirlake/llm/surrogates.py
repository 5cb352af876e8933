"""Personal data replaced by keyed surrogates of the same type, with DataFrame functions only.

Found are e-mail addresses, phone numbers, IPv4 addresses, US social security numbers,
payment cards and IBANs that pass their check digits, long hexadecimal secrets, and names.
Phone numbers have a country code or are grouped; a bare run of digits can be any number.
A name is known by a form of address; once a text has one, each of its words is replaced
wherever that text has it, as in "Dr Jane Miller called. Miller paid".  Capitalised words right
behind a name count as part of it.  A person who is never addressed so stays, as do birth dates
and street addresses.

Each distinct entity of the whole table gets one surrogate, so that mentions of one
person or account still match, whatever their case or punctuation.  A surrogate keeps the
type, the punctuation, check digits, a secret's case, an IBAN's country, and a name's gender
and script.  Surrogates that look like another one, or like a real entity, are drawn again
until all are distinct, names from a pool that grows with every draw; initials alone may meet.
Nobody can compute them without the key, which the session holds in
``spark.fhirlake.surrogates.secret``; without that setting each run draws a key of its own.

Texts without a mention are not shuffled.  Defined results: null texts stay null,
``n_replaced`` is 0 for them and for texts without a mention, and counts a name's words
one by one; repeated rows get equal texts.  All other columns pass through.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirlake.session import checkpointed

KEY_SETTING = "spark.fhirlake.surrogates.secret"

# Forms of address by gender ("n": either), and surnames to draw from first.  Only surnames in
# Cyrillic script have a gender.  Later draws, and all given names, join syllables.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Lady", "Frau", "Mme", "Madame", "Sra", "Señora", "Dra", "Госпожа"],
    "m": ["Mr", "Sir", "Herr", "Monsieur", "Sr", "Señor", "Господин"],
    "n": ["Dr", "Doctor", "Prof", "Professor", "Mx", "Доктор", "Профессор"],
}
SURNAMES = {
    ("latin", "n"): ["Alder", "Birch", "Cedar", "Hazel", "Laurel", "Linden", "Maple", "Olive", "Rowan", "Willow"],
    ("cyrillic", "f"): ["Берёзова", "Дубова", "Кленова", "Липова", "Орехова", "Рябинова", "Соснова", "Тополева"],
    ("cyrillic", "m"): ["Берёзов", "Дубов", "Кленов", "Липов", "Орехов", "Рябинов", "Соснов", "Тополев"],
}
SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "ha", "ke", "li", "mo", "na", "pe", "ri", "so", "ta", "ve", "wi", "zu"],
    "cyrillic": ["ба", "де", "фи", "го", "ха", "ке", "ли", "мо", "на", "пе", "ри", "со", "та", "ве", "ви", "зу"],
}
ENDINGS = {("latin", "n"): "", ("cyrillic", "f"): "нова", ("cyrillic", "m"): "нов"}
GIVEN_ENDINGS = {("latin", "f"): "na", ("latin", "m"): "n", ("latin", "n"): "", ("cyrillic", "f"): "на", ("cyrillic", "m"): "н", ("cyrillic", "n"): ""}

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){1,8}"
IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
# Country codes of more than a digit, a digit of a number with what may stand before it, and the
# three ways to write a number: with a country code, with a leading zero (but no date), in known groups.
COUNTRY = r"(?>2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
DIGIT = r"(?:[ ./-]?\(?\d\)?)"
ABROAD = rf"(?:\+|00(?=[ .-]?\d{{1,3}}[ ./(-]))[ .-]?(?:[17]{DIGIT}{{10}}|{COUNTRY}(?: ?\(0\))?{DIGIT}{{7,11}})(?!\d)"
TRUNK = rf"(?<![\d.,-])(?!\d\d(?<sign>[./-])\d\d\k<sign>\d{{2,4}}(?![./-]?\d))(?=\(?\d{{2,5}}[) ./-])\(?0[1-9]\)?{DIGIT}{{7,9}}(?!\d)"
GROUPED = (
    r"(?:(?:\(\d{3}\) ?|\d{3}[ .-])(?:\d{3}[ .-]\d{4}|\d{3}[ -]\d\d[ -]\d\d)"
    r"|(?<![.,-])[6-9]\d(?: \d{3}|\d(?: \d\d))(?: \d\d){2})(?!\d)"
)
PHONE = rf"(?<![\d+])(?:{ABROAD}|{TRUNK}|{GROUPED})"
# Unbroken, in fours with up to three digits more, or in the groups of shorter and longer cards.
CARD = (
    r"(?<![\d.-])(?:(?:[2-6]\d{11,18}|1\d{14}|[7-9]\d{15,18})(?!\d)|(?:2[2-7]|[3-9]\d)\d\d(?:[ -]?\d{4}){3}(?:[ -]\d{1,3})?(?!\d)"
    r"|[1-6]\d{3}[ -]\d{6}[ -]\d{4,5}(?!\d)|4\d{3}(?:[ -]\d{3}){3}(?!\d)|[56]\d{3}[ -]\d{4}[ -]\d{4,7}(?!\d)|[56]\d{5}[ -]\d{13}(?!\d))"
)
SECRET = r"(?<![0-9A-Za-z])[0-9a-fA-F]{32,}+(?![0-9A-Za-z])"
SSN = r"(?<![\d.-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![.-]?\d)"
IBAN = r"(?<![0-9A-Za-z])[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])"
TITLE = r"\b(?:" + "|".join(t for some in TITLES.values() for t in some) + r")\.?"
WORD = rf"(?!{TITLE} )\p{{Lu}}[\p{{L}}\p{{M}}]{{1,40}}+(?:['’-]\p{{Lu}}[\p{{L}}\p{{M}}]{{1,40}}+){{0,3}}+|\p{{Lu}}['’]\p{{Lu}}[\p{{L}}\p{{M}}]{{1,40}}+(?:-\p{{L}}{{1,40}}+)?+"
BETWEEN = r"\p{Lu}\.|(?:von|van|vom|zu|zur|de|del|della|der|den|di|da|do|dos|du|la|le|los|las|y|bin|al|el|ten|ter)(?= )"
NAME = rf"(?:{TITLE} )+(?:(?:{WORD}|{BETWEEN}) ?(?<=[ .])){{0,8}}(?:{WORD})"
NAME_WORD = rf"(?<![\p{{L}}\p{{M}}\p{{N}}])(?:{WORD}|\p{{Lu}}\.(?= ))"
PLAIN = "|".join([EMAIL, IP, SSN, PHONE, CARD, SECRET, IBAN])
WITH_NAMES = f"{PLAIN}|{NAME_WORD}"
NAMED = TITLE + r" \p{L}"
HINT = r"@|\d\.\d|\d{3}|\d\d[ ./()-]{1,2}\d|[0-9a-fA-F]{32}|" + NAMED


def surrogate_key(spark: SparkSession) -> str:
    """The session's key, or a new random one."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def letters_of(text: Column) -> Column:
    return F.split(text, "")


def luhn_sum(digits: Column, n: Column) -> Column:
    """The Luhn sum of the first digits of a number that has ``n``."""
    values = F.transform(letters_of(digits), lambda c, i: _luhn(c.cast("int"), (n - i) % 2 == 0))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x)


def _luhn(digit: Column, doubled: Column) -> Column:
    return F.when(doubled, F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)).otherwise(digit)


def card_in(mention: Column) -> Column:
    """The digits of a card: all, or the first 16 where a date or code follows; null if neither passes the check digit."""
    digits = F.regexp_replace(mention, r"\D", "")
    first = F.substring(digits, 1, 16)
    return F.when(luhn_sum(digits, F.length(digits)) % 10 == 0, digits).when(mention.rlike(r"[ -]\d{1,3}$") & (luhn_sum(first, F.length(first)) % 10 == 0), first)


def phone_in(mention: Column) -> Column:
    """The digits of a phone number without country code and leading zero."""
    own = F.regexp_replace(mention, rf"^(?:\+|00)[ .-]?(?:[17]|{COUNTRY})", "")
    return F.regexp_replace(F.regexp_replace(own, r"\D", ""), "^0", "")


def iban_remainder(iban: Column) -> Column:
    """An IBAN's remainder by 97, which is 1 where the check digits are right."""
    moved = F.concat(iban.substr(F.lit(5), F.length(iban)), F.substring(iban, 1, 4))
    values = F.transform(letters_of(moved), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda a, x: (a * F.when(x > 9, 100).otherwise(10) + x) % 97)


def kind_of(mention: Column) -> Column:
    """The type of a mention other than a name; null where it only looks like a card or an IBAN."""
    return (
        F.when(mention.contains("@"), "email")
        .when(mention.rlike(f"^(?:{SECRET})$"), "secret")
        .when(mention.rlike(f"^(?:{IP})$"), "ip")
        .when(mention.rlike(f"^(?:{SSN})$"), "ssn")
        .when(mention.rlike(f"^(?:{PHONE})$"), "phone")
        .when(mention.rlike(f"^(?:{CARD})$") & card_in(mention).isNotNull(), "card")
        .when(mention.rlike(f"^(?:{IBAN})$") & (iban_remainder(F.replace(mention, F.lit(" "), F.lit(""))) == 1), "iban")
    )


def entity_of(mention: Column, kind: Column) -> Column:
    """What mentions of one entity other than a person have in common."""
    return (
        F.when(kind.isin("email", "secret"), F.lower(mention))
        .when(kind == "ssn", F.replace(mention, F.lit("-"), F.lit("")))
        .when(kind == "iban", F.replace(mention, F.lit(" "), F.lit("")))
        .when(kind == "phone", phone_in(mention))
        .when(kind == "card", card_in(mention))
        .otherwise(mention)
    )


def gender_of(name: Column) -> Column:
    """What the forms of address before a name say of its gender; "n" if nothing."""
    says = lambda gender: name.rlike(rf"^(?:{TITLE} )*(?:" + "|".join(TITLES[gender]) + r")\b")
    return F.when(says("f"), "f").when(says("m"), "m").otherwise("n")


def name_words(texts: DataFrame) -> DataFrame:
    """``_row``, ``mention``, ``kind`` and ``entity`` of each word by which a text of ``_row`` and ``text`` names people.

    A surname (kind "name") has its gender from its text or, in Cyrillic script, from its ending.
    """
    names = texts.select("_row", F.explode(F.regexp_extract_all("text", F.lit(NAME), F.lit(0))).alias("name")).distinct()
    words = names.select("_row", gender_of(F.col("name")).alias("gender"), F.regexp_extract_all("name", F.lit(NAME_WORD), F.lit(0)).alias("words"))
    each = words.select("_row", "gender", F.size("words").alias("n"), F.posexplode("words").alias("at", "mention"))
    kind = F.when(F.col("mention").endswith("."), "initial").when(F.col("at") == F.col("n") - 1, "name").otherwise("given")
    # "f" and "m" sort before "n", and a surname's kind after the others.
    of_text = each.groupBy("_row", F.initcap("mention").alias("word")).agg(
        F.max(kind).alias("kind"), F.min("gender").alias("gender"), F.collect_set("mention").alias("forms")
    )
    by_ending = F.when(F.col("word").rlike("[ая]$"), "f").otherwise("m")
    surname = F.when(~F.col("word").rlike(r"\p{IsCyrillic}"), "n").when(F.col("gender") == "n", by_ending).otherwise(F.col("gender"))
    gender = F.when(F.col("kind") == "name", surname).otherwise(F.col("gender"))
    forms = F.array_union("forms", F.transform("forms", F.upper))
    return of_text.select("_row", F.explode(forms).alias("mention"), "kind", F.concat_ws(" ", gender, "word").alias("entity"))


def in_syllables(drawn: Column, n: Column, script: str) -> Column:
    """A syllable for each of the first ``n`` hexadecimal digits."""
    known = F.array(*map(F.lit, SYLLABLES[script]))
    return F.array_join(F.transform(letters_of(drawn.substr(F.lit(1), n)), lambda c: F.element_at(known, F.conv(c, 16, 10).cast("int") + 1)), "")


def surrogate_of(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    """A keyed surrogate in the entity's plain form."""
    drawn = F.sha2(F.concat_ws("|", F.lit(key), kind, entity, attempt.cast("string"), F.lit(key)), 512)
    digits = F.translate(drawn, "abcdef", "024689")
    letters = F.translate(drawn, "0123456789abcdef", "bdfghklmnprstvae")
    octet = lambda i: F.conv(F.substring(drawn, 2 * i + 1, 2), 16, 10)
    email = F.concat(F.substring(letters, 1, 12), F.lit("."), F.substring(digits, 60, 2), F.lit("@mail"), F.substring(digits, 70, 1), F.lit(".example.org"))
    card = F.concat(F.substring(entity, 1, 1), digits.substr(F.lit(1), F.length(entity) - 2))
    total = luhn_sum(card, F.length(entity))
    ssn = F.regexp_replace(F.translate(F.substring(drawn, 1, 9), "0123456789abcdef", "1234567812345678"), "^666", "665")
    same_type = lambda c, i: F.upper(F.when(c.rlike(r"\d"), digits.substr(i + 1, F.lit(1))).otherwise(letters.substr(i + 1, F.lit(1))))
    account = F.array_join(F.transform(letters_of(F.substring(entity, 5, 30)), same_type), "")
    check = F.lpad((98 - iban_remainder(F.concat(F.substring(entity, 1, 2), F.lit("00"), account))).cast("string"), 2, "0")
    secret = F.array_join(F.transform(F.sequence(F.lit(0), (F.length(entity) / 128).cast("int")), lambda i: F.sha2(F.concat(drawn, i.cast("string")), 512)), "")
    cyrillic = entity.rlike(r"\p{IsCyrillic}")
    initial = F.upper(F.substring(F.when(cyrillic, in_syllables(F.substring(drawn, 9, 1), F.lit(1), "cyrillic")).otherwise(letters), 1, 1))
    given = name = F.lit(None).cast("string")
    for (script, gender), ending in GIVEN_ENDINGS.items():
        built = F.concat(F.lit(gender + " "), F.initcap(F.concat(in_syllables(F.substring(drawn, 9, 120), F.least(attempt + 2, F.lit(120)), script), F.lit(ending))))
        given = F.when(entity.startswith(gender + " ") & (cyrillic == (script == "cyrillic")), built).otherwise(given)
    for (script, gender), surnames in SURNAMES.items():
        fits = entity.startswith(gender + " ") & (cyrillic == (script == "cyrillic"))
        listed = F.element_at(F.array(*map(F.lit, surnames)), (F.conv(F.substring(drawn, 1, 6), 16, 10).cast("int") % len(surnames)) + 1)
        built = F.concat(F.initcap(in_syllables(F.substring(drawn, 9, 120), F.least(2 * attempt + 2, F.lit(120)), script)), F.lit(ENDINGS[script, gender]))
        name = F.when(fits, F.concat(F.lit(gender + " "), F.when(attempt == 0, listed).otherwise(built))).otherwise(name)
    return (
        F.when(kind == "email", email)
        .when(kind == "ip", F.concat_ws(".", *[octet(i) for i in range(4)]))
        .when(kind == "phone", digits.substr(F.lit(1), F.length(entity)))
        .when(kind == "card", F.concat(card, ((10 - total % 10) % 10).cast("string")))
        .when(kind == "secret", secret.substr(F.lit(1), F.length(entity)))
        .when(kind == "ssn", ssn)
        .when(kind == "iban", F.concat(F.substring(entity, 1, 2), check, account))
        .when(kind == "given", given)
        .when(kind == "initial", F.concat(F.lit("n "), initial, F.lit(".")))
        .otherwise(name)
    )


def seen(entity: Column) -> Column:
    """What a reader sees of an entity or surrogate: a name without its gender."""
    return F.regexp_replace(entity, "^[fmn] ", "")


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``entity`` and a ``surrogate`` that looks like no other entity's and like no entity itself.

    There are too few initials for that, so they may share one.
    """
    now = checkpointed(entities.select("kind", "entity").distinct().withColumn("attempt", F.lit(0)))
    while True:
        drawn = now.withColumn("surrogate", surrogate_of(F.col("kind"), F.col("entity"), F.col("attempt"), key))
        unique = drawn.where("kind != 'initial'").withColumn("seen", seen(F.col("surrogate")))
        claim = F.struct("attempt", "kind", "entity")
        real = now.select(seen(F.col("entity")).alias("seen"), F.struct(F.lit(-1).alias("attempt"), F.lit("").alias("kind"), F.lit("").alias("entity")).alias("claim"))
        first = unique.select("seen", claim.alias("claim")).union(real).groupBy("seen").agg(F.min("claim").alias("first"), F.count("*").alias("n")).where("n > 1")
        lost = checkpointed(unique.join(first, "seen").where(claim != F.col("first")).select("kind", "entity", F.lit(1).alias("lost")))
        if lost.isEmpty():
            return drawn.select("kind", "entity", "surrogate")
        now = checkpointed(now.join(lost, ["kind", "entity"], "left").select("kind", "entity", (F.col("attempt") + F.coalesce("lost", F.lit(0))).alias("attempt")))


def written_like(mention: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the format of one mention."""
    digits = F.regexp_replace(mention, r"[^\dA-Z]", "")
    ahead = F.when(kind == "phone", F.length(digits) - F.length(surrogate)).otherwise(0)
    whole = F.concat(digits.substr(F.lit(1), ahead), surrogate, digits.substr(ahead + F.length(surrogate) + 1, F.length(digits)))
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    filled = F.aggregate(
        letters_of(mention),
        start,
        lambda a, c: F.when(
            c.rlike(r"^[\dA-Z]$"), F.struct(F.concat(a["text"], whole.substr(a["at"], F.lit(1))).alias("text"), (a["at"] + 1).alias("at"))
        ).otherwise(F.struct(F.concat(a["text"], c).alias("text"), a["at"].alias("at"))),
    )["text"]
    shouted = (F.upper(mention) == mention) & (F.lower(mention) != mention)
    plain = F.when(kind.isin("name", "given", "initial"), seen(surrogate)).otherwise(surrogate)
    return F.when(kind.isin("phone", "card", "ssn", "iban"), filled).otherwise(F.when(shouted, F.upper(plain)).otherwise(plain))


def replace_personal_data(documents: DataFrame, key: str | None = None) -> DataFrame:
    """``documents`` with surrogates in ``text``, and a column ``n_replaced``; ``key`` is the session's unless given."""
    key = key or surrogate_key(documents.sparkSession)
    columns = [c for c in documents.columns if c not in ("text", "n_replaced")]
    row = F.xxhash64("doc_id", "text").alias("_row")
    found = F.explode(F.regexp_extract_all("text", F.lit(PLAIN), F.lit(0))).alias("mention")
    plain = documents.where(F.col("text").rlike(HINT)).select(row, found).distinct().withColumn("kind", kind_of(F.col("mention"))).where("kind is not null")
    plain = plain.withColumn("entity", entity_of(F.col("mention"), F.col("kind")))
    mentions = checkpointed(plain.unionByName(name_words(documents.where(F.col("text").rlike(NAMED)).select(row, "text"))))
    new = mentions.join(distinct_surrogates(mentions, key), ["kind", "entity"])
    new = new.select("_row", "mention", written_like(F.col("mention"), F.col("kind"), F.col("surrogate")).alias("new")).repartition("_row")
    # Two names may look alike in capitals (Weiß and Weiss), so one is chosen before the map.
    by_text = new.groupBy("_row", "mention").agg(F.min("new").alias("new")).groupBy("_row").agg(F.map_from_entries(F.collect_list(F.struct("mention", "new"))).alias("_new"))

    marked = F.col("text").rlike(HINT) & F.col("text").rlike(f"{PLAIN}|{NAME}")
    pattern = F.when(F.col("text").rlike(NAMED), WITH_NAMES).otherwise(PLAIN)
    joined = documents.where(marked).withColumn("_row", row).join(by_text, "_row", "left").withColumn("_by", pattern)
    joined = joined.withColumn("_parts", F.split("text", F.col("_by"), -1)).withColumn("_seen", F.regexp_extract_all("text", F.col("_by"), F.lit(0)))
    swapped = F.transform("_seen", lambda m: F.coalesce(F.col("_new")[m], m))
    text = F.concat(F.col("_parts")[0], F.array_join(F.zip_with(swapped, F.slice("_parts", F.lit(2), F.size("_seen")), lambda m, rest: F.concat(m, rest)), ""))
    n = F.coalesce(F.size(F.filter("_seen", lambda m: F.col("_new")[m].isNotNull())), F.lit(0)).cast("long")
    untouched = documents.where(~F.coalesce(marked, F.lit(False))).select(*columns, "text", F.lit(0).cast("long").alias("n_replaced"))
    return joined.select(*columns, text.alias("text"), n.alias("n_replaced")).unionByName(untouched)


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, text with surrogates, and n_replaced for every row of ``documents``."""
    return replace_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
