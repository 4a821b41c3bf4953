"""Personal data and secrets in texts, replaced by keyed surrogates of the same kind.

Detected are e-mail addresses, telephone numbers, card and social security numbers, bank
accounts, IPv4 addresses, cloud access keys, passwords and tokens behind their label, and
names behind a form of address.  A surrogate keeps the format, script and gender of what it
replaces.  The same value gets the same surrogate in every document, and different values
get different ones: clashes among all values of the corpus are found and drawn again.
Surrogates depend on a secret key, without which they can't be traced back by trying values.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.storage import cut_lineage

FEMALE_TITLES = "Mrs|Ms|Miss|Madam|Frau|Madame|Mme|Señora|Sra|Госпожа"
MALE_TITLES = "Mr|Sir|Herr|Monsieur|Señor|Sr|Господин"
TITLE = rf"\b(?=[MFSHГ])(?:{FEMALE_TITLES}|{MALE_TITLES})\b\.?\s"
PARTICLE = r"(?:van|von|der|den|de|la|los|del|di|da|du|le|zu|bin|al|el|y|\p{Lu}\.)"
# Words that often begin a sentence behind a form of address.
NO_NAME = "The|This|That|Then|There|Thanks?|He|She|It|We|You|They|In|On|At|As|If|And|But|When|I[mn]|Er|Sie|Es|Wir|Ich|Der|Die|Das|Und|Il|Elle|Nous|Vous|Les?|La|Et|Ella|Los|Las|Он|Она|Мы|Вы|Это"
LABEL = r"\b(?i:password|passwd|pwd|token|secret|api_key|apikey)\s{0,2}[=:]\s{0,2}[\"']?"
NAME = rf"(?<![\p{{L}}\p{{M}}])(?!(?:{NO_NAME})(?!['’\p{{L}}\p{{M}}-]))\p{{Lu}}(?:[\p{{L}}\p{{M}}]++|['’]\p{{Lu}}[\p{{L}}\p{{M}}]++)(?:['’-]\p{{Lu}}[\p{{L}}\p{{M}}]*+)*+"

# What a find looks like; a label or title at its start is kept.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]\d)(?!\d)",
    "card": r"(?<![\d-])(?:\d{4}[ -]?){3}\d{1,7}(?!-?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?!-?\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?![\d-])|(?<![\w+])\+\d{8,15}(?!\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "access_key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "secret": rf"{LABEL}(?:(?<=\")[^\"\r\n]{{6,}}+(?=\")|(?<=')[^'\r\n]{{6,}}+(?=')|[^\s\"']{{6,}}+)",
    "name": rf"{TITLE}(?:{PARTICLE}\s)*+{NAME}(?:\s(?:{PARTICLE}\s)*+{NAME})*+",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
HINT = rf"[0-9@=:]|{TITLE}"

GIVEN = {
    ("given_female", False): ["Alma", "Bella", "Clara", "Daria", "Edith", "Flora", "Greta", "Helen", "Irene", "Julia", "Karin", "Laura", "Maria", "Nora", "Paula", "Rosa"],
    ("given_male", False): ["Adam", "Boris", "Carl", "David", "Emil", "Felix", "Georg", "Hugo", "Ivan", "Jakob", "Karl", "Leon", "Max", "Noah", "Oscar", "Paul"],
    ("given_female", True): ["Алла", "Вера", "Галина", "Дарья", "Елена", "Зоя", "Инна", "Клара", "Лидия", "Мария", "Нина", "Ольга", "Полина", "Раиса", "Софья", "Юлия"],
    ("given_male", True): ["Антон", "Борис", "Вадим", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Макар", "Никита", "Олег", "Павел", "Роман", "Семён", "Юрий"],
}
SYLLABLES = {
    False: ["ba", "den", "fer", "gol", "han", "ker", "lin", "mar", "nov", "pel", "ros", "sten", "tor", "val", "wen", "zan"],
    True: ["ба", "ден", "вер", "гол", "жан", "кар", "лин", "мар", "нов", "пел", "рос", "сте", "тор", "вал", "чен", "зан"],
}
MOST_DRAWS = 60
SAME_FORM = 3  # draws after which a surrogate may be longer than what it replaces


def _byte(digest: Column, place: Column | int) -> Column:
    """One of the 64 bytes of a SHA-512 digest in hexadecimal form, as a number."""
    place = F.lit(place) if isinstance(place, int) else place
    return F.conv(F.substring(digest, F.pmod(place, F.lit(64)) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _pick(choices: list[str], number: Column) -> Column:
    return F.get(F.array(*map(F.lit, choices)), F.pmod(number, F.lit(len(choices))))


def _same_shape(value: Column, digest: Column) -> Column:
    """Letters and digits drawn anew, of the same case and alphabet; everything else stays."""
    hexadecimal = value.rlike("^[0-9a-f]+$")

    def one(char: Column, place: Column) -> Column:
        drawn = _byte(digest, place)
        return (
            F.when(char.rlike("[0-9]"), (drawn % 10).cast("string"))
            .when(char.rlike("[a-z]"), F.when(hexadecimal, F.substring(F.lit("abcdef"), drawn % 6 + 1, F.lit(1))).otherwise(F.char(drawn % 26 + 97)))
            .when(char.rlike("[A-Z]"), F.char(drawn % 26 + 65))
            .when(char.rlike(r"\p{IsCyrillic}"), _pick(list("абвгдежзиклмнопрстуфхцчшэюя"), drawn))
            .when(char.rlike(r"\p{L}"), F.char(drawn % 26 + 97))
            .otherwise(char)
        )

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _surname(parts: list[str], digest: Column) -> Column:
    """Four syllables, and one more for each further draw, so that surnames never run out."""
    syllables = F.transform(F.sequence(F.lit(2), F.col("draw") + 5), lambda i: _pick(parts, _byte(digest, i)))
    return F.initcap(F.array_join(syllables, ""))


def _address(value: Column, digest: Column) -> Column:
    """An IPv4 address whose numbers have as many digits as those of ``value``.

    Where these run out, any IPv4 address is drawn, and at last one of IPv6's documentation range.
    """

    def one(part: Column, place: Column) -> Column:
        drawn = _byte(digest, place * 2) * 256 + _byte(digest, place * 2 + 1)
        return F.when(F.col("draw") > SAME_FORM, drawn % 256).when(F.length(part) == 1, drawn % 10).when(F.length(part) == 2, drawn % 90 + 10).otherwise(drawn % 156 + 100).cast("string")

    wide = F.concat(F.lit("2001:db8"), *(F.concat(F.lit(":"), F.substring(digest, k, 4)) for k in range(1, 25, 4)))
    return F.when(F.col("draw") > 4 * SAME_FORM, wide).otherwise(F.array_join(F.transform(F.split(value, r"\."), one), "."))


def _card(value: Column, digest: Column) -> Column:
    """A number with the issuer's first digit and, if ``value`` has a valid check digit, a valid one too."""
    drawn = F.concat(F.substring(value, 1, 1), F.expr("substring(shaped, 2)"))
    body = F.expr("substring(value, 1, 1) || substring(shaped, 2, length(shaped) - 2)")
    plain = F.regexp_replace(body, "[ -]", "")
    digits = F.array(*(F.lit(str(d)) for d in range(10)))
    valid = F.filter(digits, lambda d: F.call_function("luhn_check", F.concat(plain, d)))
    return F.when(F.call_function("luhn_check", F.regexp_replace(value, "[ -]", "")), F.concat(body, F.get(valid, 0))).otherwise(drawn)


def with_surrogates(values: DataFrame, key: str) -> DataFrame:
    """Add ``surrogate`` to rows of ``kind``, ``value`` and ``draw``, a number that gives another one each time."""
    folded = F.when(F.col("kind") == "email", F.lower("value")).otherwise(F.col("value"))
    digest = F.sha2(F.concat_ws("\x00", F.lit(key), "kind", folded, F.col("draw").cast("string")), 512)
    values = values.withColumn("digest", digest).withColumn("shaped", _same_shape(F.col("value"), F.col("digest")))
    value, digest, shaped, kind = F.col("value"), F.col("digest"), F.col("shaped"), F.col("kind")
    number = _byte(digest, 0) * 256 + _byte(digest, 1)
    surname, given = F.lit(None).cast("string"), F.lit(None).cast("string")
    for cyrillic, parts in SYLLABLES.items():
        here = value.rlike(r"\p{IsCyrillic}") == cyrillic
        surname = F.when(here, _surname(parts, digest)).otherwise(surname)
        for gender in ("given_female", "given_male"):
            first = _pick(GIVEN[gender, cyrillic], number)
            tail = F.when(F.col("draw") == 0, "").otherwise(F.concat(F.lit("-"), _pick(GIVEN[gender, cyrillic], _byte(digest, 7))))
            tail = F.when(F.col("draw") > 8, F.concat(tail, F.lit("-"), surname)).otherwise(tail)
            given = F.when(here & (kind == gender), F.concat(first, tail)).otherwise(given)
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[^\d])", 0)
    more = F.substring(F.translate(digest, "abcdef", "012345"), F.lit(65), F.greatest(F.col("draw") - SAME_FORM, F.lit(0)))
    chosen = (
        F.when(kind == "email", F.concat(F.substring_index(shaped, "@", 1), more, F.lit("@"), F.regexp_extract(shaped, r"@([^@]*)\.", 1), F.lit(".example")))
        .when(kind == "ip", _address(value, digest))
        .when(kind == "card", _card(value, digest))
        .when(kind == "phone", F.concat(country, F.substring(shaped, F.length(country) + 1, F.length(shaped))))
        .when(kind == "iban", F.concat(F.substring(value, 1, 2), F.expr("substring(shaped, 3)")))
        .when(kind == "access_key", F.concat(F.substring(value, 1, 4), F.expr("substring(shaped, 5)")))
        .when(kind == "surname", surname)
        .when(kind.startswith("given"), given)
        .otherwise(shaped)
    )
    chosen = F.when(kind.isin("email", "ip", "surname") | kind.startswith("given"), chosen).otherwise(F.concat(chosen, more))
    return values.withColumn("surrogate", chosen).drop("digest", "shaped")


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct (kind, value), equal to no other surrogate and to no value of the corpus."""
    drawn = cut_lineage(with_surrogates(values.distinct().withColumn("draw", F.lit(0)), key))
    real = values.select(F.col("value").alias("surrogate")).distinct().withColumn("real", F.lit(True))
    for _ in range(MOST_DRAWS):
        first = F.row_number().over(Window.partitionBy("surrogate").orderBy("draw", "kind", "value")) == 1
        clashes = drawn.withColumn("first", first).join(real, "surrogate", "left").withColumn("again", ~F.col("first") | F.col("real").isNotNull())
        clashes = cut_lineage(clashes.select("kind", "value", "draw", "surrogate", "again"))
        if clashes.filter("again").isEmpty():
            return drawn
        again = clashes.filter("again").select("kind", "value", (F.col("draw") + 1).alias("draw"))
        drawn = cut_lineage(clashes.filter("not again").drop("again").unionByName(with_surrogates(again, key)))
    raise ValueError(f"no distinct surrogates after {MOST_DRAWS} draws")


def values_of_finds(found: DataFrame) -> DataFrame:
    """Split finds into values to replace, with their ``kind``, their ``part`` and what is kept before each, ``start``.

    Each word of a name is a value of its own, the last one its surname; everything else has one value.
    """
    find = F.col("find")
    kind = F.lit("secret")
    for name in reversed([k for k in PATTERNS if k != "secret"]):
        kind = F.when(find.rlike(rf"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    start = F.when(kind == "name", F.regexp_extract(find, f"^{TITLE}", 0)).when(kind == "secret", F.regexp_extract(find, f"^{LABEL}", 0)).otherwise("")
    split = found.withColumn("kind", kind).withColumn("start", start)
    rest = F.substring("find", F.length("start") + 1, F.length("find"))
    is_name = F.col("kind") == "name"
    split = split.withColumn("values", F.when(is_name, F.regexp_extract_all(rest, F.lit(NAME), F.lit(0))).otherwise(F.array(rest)))
    split = split.withColumn("gaps", F.when(is_name, F.split(rest, NAME, -1)).otherwise(F.array(F.lit(""))))
    gender = F.when(F.col("start").rlike(rf"^(?:{FEMALE_TITLES})\b"), "given_female").otherwise("given_male")
    role = F.when(F.col("part") < F.size("values") - 1, gender).otherwise("surname")
    before = F.concat(F.when(F.col("part") == 0, F.col("start")).otherwise(""), F.get("gaps", F.col("part")))
    return split.select("*", F.posexplode("values").alias("part", "value")).select(
        "doc", "place", before.alias("start"), "part", F.when(is_name, role).otherwise(F.col("kind")).alias("kind"), "value"
    )


def _bare_names(text: Column, names: Column) -> Column:
    """``text`` in pieces that each end with a name, and whether that is replaced by its surrogate in the map ``names``."""
    return F.zip_with(
        F.split(text, NAME, -1),
        F.regexp_extract_all(text, F.lit(NAME), F.lit(0)),
        lambda gap, name: F.struct(F.concat(gap, F.coalesce(names[name], name, F.lit(""))).alias("text"), names[name].isNotNull().alias("new")),
    )


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts with surrogates for personal data and secrets: ``id_col``, ``text`` and ``n_replaced``.

    ``key`` is the secret that the surrogates depend on.  Null texts stay null, and texts without
    finds stay as they are.  A name found behind a form of address is replaced wherever it stands in
    the same text.  One row per input row; other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("doc"))
    found = source.filter(F.col("text").rlike(HINT)).select("doc", F.posexplode(F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("place", "find"))
    mentions = cut_lineage(values_of_finds(found.distinct()))
    surrogates = distinct_surrogates(mentions.select("kind", "value"), key).select("kind", "value", "surrogate")
    told = mentions.join(surrogates, ["kind", "value"])
    in_order = F.array_sort(F.collect_list(F.struct("part", F.concat("start", "surrogate").alias("surrogate"))))
    replaced = told.groupBy("doc", "place").agg(in_order.alias("parts"))
    surrogate = F.array_join("parts.surrogate", "").alias("surrogate")
    ordered = replaced.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("place", surrogate))).alias("found"))
    names = told.filter((F.col("kind") == "surname") | F.col("kind").startswith("given")).groupBy("doc", "value").agg(F.max_by("surrogate", "kind").alias("surrogate"))
    names = names.groupBy("doc").agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("names"))
    between = F.split("text", ANY, -1)
    bare = F.when(F.col("names").isNotNull(), F.transform(between, lambda piece: _bare_names(piece, F.col("names"))))
    gaps = F.when(F.col("names").isNull(), between).otherwise(F.transform("bare", lambda piece: F.array_join(piece["text"], "")))
    pieces = F.zip_with(gaps, "found.surrogate", lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    n_bare = F.size(F.filter(F.flatten("bare"), lambda piece: piece["new"]))
    return source.join(ordered.join(names, "doc", "left"), "doc", "left").withColumn("bare", bare).select(
        F.col("id").alias(id_col),
        F.when(F.col("found").isNull(), F.col("text")).otherwise(F.array_join(pieces, "")).alias("text"),
        (F.coalesce(F.array_size("found"), F.lit(0)) + F.when(F.col("names").isNull(), 0).otherwise(n_bare)).alias("n_replaced"),
    )
