"""Personal data replaced by keyed surrogates of the same kind and format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeplane.llm.tables import read_corpus, stored

KEY_SETTING = "spark.surgeplane.surrogateKey"

#: Titles that announce a name, by the gender that they state.
MALE_TITLES = ("Mr", "Mister", "Sir", "Herr", "Señor", "Sr", "Monsieur", "господин", "г-н")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Madam", "Frau", "Señora", "Sra", "Señorita", "Madame", "Mme", "госпожа", "г-жа")
OTHER_TITLES = ("Dr", "Prof", "Doctor", "Professor", "доктор")

_TITLE = "|".join(sorted(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES, key=len, reverse=True))
_PERSON = rf"(?<![\p{{L}}\p{{N}}])((?:{_TITLE})\.? )(\p{{Lu}}\p{{L}}++)(?:( )(\p{{Lu}}\p{{L}}++))?"
_EMAIL = r"(?<![\p{L}\p{N}._%+-])([\p{L}\p{N}._%+-]++)@([\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)*\.(\p{L}{2,}+))"
_HEX = r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![\p{L}\p{N}])"
#: The sign before the value is looked for first, since few places have one.
_SIGN = r"[=:] {0,2}[\"']?"
_SECRET = rf"(?<={_SIGN})(?<=(?:key|token|secret|password|passwd) {{0,2}}{_SIGN})[A-Za-z0-9_+/-]{{8,}}+"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_ADDRESS = rf"(?<![\p{{N}}.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\p{{N}})"
#: Longer numbers end before an address that follows them.
_NO_ADDRESS = rf"(?![ -]{_ADDRESS})"
#: After an area code, four pairs with dots are a phone number, not an address.
_PAIRS = r"[ -][0-9]{2}(?:\.[0-9]{2}){3}"
_PHONE = rf"(\+[0-9]{{1,3}}[ .-]?)(\(?[0-9]{{1,4}}\)?(?:{_PAIRS}|(?:{_NO_ADDRESS}[ .-]?[0-9]{{2,4}}){{2,4}}))(?![0-9])"
_LOCAL_PHONE = r"(?<![\p{N}+(-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])"
_SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
_ACCOUNT = (
    r"(?<![\p{L}\p{N}])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}"
    rf"(?:{_NO_ADDRESS} ?[A-Z0-9]{{1,3}})?(?![\p{{L}}\p{{N}}])"
)
_CARD = rf"(?<![\p{{L}}\p{{N}}-])[0-9](?:{_NO_ADDRESS}[ -]?[0-9]){{12,18}}(?![0-9])"

#: What counts as personal data, by where it starts: with a word, at a digit, plus sign or
#: bracket, or with a word that has no small Latin letter first.
WORD_PATTERNS = (_EMAIL, _SECRET, _HEX)
NUMBER_PATTERNS = (_ADDRESS, _PHONE, _LOCAL_PHONE, _SOCIAL, _CARD)
CAPITAL_PATTERNS = (_ACCOUNT, _PERSON)


def _any_of(patterns: tuple[str, ...]) -> str:
    return "|".join(f"(?:{p})" for p in patterns)


#: Starts are told by one or two characters, which spares most places the search.
ANY_PATTERN = (
    rf"(?<![a-z])(?! )(?:{_any_of(WORD_PATTERNS)}|(?![a-z])(?:{_any_of(CAPITAL_PATTERNS)}))"
    rf"|(?=[0-9+(])(?:{_any_of(NUMBER_PATTERNS)})"
)

#: Syllables of invented names, by script; endings state the gender.
LATIN = ("ba", "de", "fi", "go", "ka", "le", "mi", "no", "pe", "ra", "si", "to", "ve", "zo", "lu", "ma")
CYRILLIC = ("ба", "де", "фи", "го", "ка", "ле", "ми", "но", "пе", "ра", "си", "то", "ве", "зо", "лу", "ма")


def _whole(pattern: str) -> str:
    """The pattern for a string that it has matched, without what stood around it."""
    return rf"^(?:{pattern})$"


def _parts(entity: Column) -> Column:
    """An entity as kinds and values that are replaced one by one, so that a
    family name, a mail domain or a country code means the same everywhere."""
    def part(kind, value: Column) -> Column:
        return F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), value.alias("value"))

    def group(pattern: str, number: int) -> Column:
        return F.regexp_extract(entity, _whole(pattern), number)

    title, first, last = group(_PERSON, 1), group(_PERSON, 2), group(_PERSON, 4)
    gender = (
        F.when(title.rlike(rf"^(?:{'|'.join(FEMALE_TITLES)})\.? $"), "given name, female")
        .when(title.rlike(rf"^(?:{'|'.join(MALE_TITLES)})\.? $"), "given name, male").otherwise("given name")
    )

    def one(kind: str) -> Column:
        return F.array(part(kind, entity))

    return (
        F.when(entity.rlike(_whole(_EMAIL)), F.array(
            part("mailbox", group(_EMAIL, 1)), part("kept", F.lit("@")), part("domain", group(_EMAIL, 2))))
        .when(entity.rlike(_whole(_HEX)), one("hexadecimal"))
        .when(entity.rlike(_whole(_ADDRESS)), one("address"))
        .when(entity.rlike(_whole(_PHONE)), F.array(part("kept", group(_PHONE, 1)), part("number", group(_PHONE, 2))))
        .when(entity.rlike(_whole(_CARD)), one("card"))
        .when(entity.rlike(_whole(_PERSON)) & (last == ""), F.array(part("kept", title), part("family name", first)))
        .when(entity.rlike(_whole(_PERSON)), F.array(
            part("kept", title), part(gender, first), part("kept", F.lit(" ")), part("family name", last)))
        .otherwise(one("number"))
    )


def _names(entities: Column) -> Column:
    """The single names, as ``value`` and ``kind``, of all persons among entities."""
    persons = F.filter(entities, lambda e: e.rlike(_whole(_PERSON)))
    return F.array_distinct(F.filter(
        F.flatten(F.transform(persons, _parts)), lambda part: part["kind"].contains("name") & (part["value"] != "")
    ))


def _mention(names: Column) -> Column:
    """Adds the names, each on its own, to what is looked for."""
    return F.concat(F.lit(rf"{ANY_PATTERN}|(?<![\p{{L}}\p{{N}}])(?:"), names, F.lit(r")(?![\p{L}\p{N}])"))


def _digest(key: str) -> Column:
    """Hexadecimal digits, two per character of the value and more, that depend
    on the key, the kind, the value and the attempt only."""
    return F.array_join(F.transform(
        F.sequence(F.lit(0), F.floor(F.length("value") / 32).cast("int") + 1),
        lambda i: F.sha2(F.concat_ws("\u0001", F.lit(key), "kind", "value", F.col("attempt").cast("string"), i.cast("string")), 256),
    ), "")


def _surrogate() -> Column:
    """The replacement that the digest stands for, by kind."""
    kind, value, attempt, digest = F.col("kind"), F.col("value"), F.col("attempt"), F.col("digest")

    def draw(at: Column, below: int) -> Column:
        return F.pmod(F.conv(F.substr(digest, at * 2 + 1, F.lit(2)), 16, 10).cast("int") * 7 + at, F.lit(below))

    def letters(first: str, at: Column, below: int = 26) -> Column:
        return F.char(draw(at, below) + ord(first))

    same_format = F.array_join(F.transform(F.split(value, ""), lambda c, i: (
        F.when(c.rlike("[0-9]"), draw(i, 10).cast("string")).when(c.rlike("[A-Z]"), letters("A", i))
        .when(c.rlike(r"\p{L}"), letters("a", i)).otherwise(c)
    )), "")
    # A short value may find every value of its length taken; digits then make it longer.
    digits = F.substr(F.conv(F.substr(digest, F.lit(1), F.lit(12)), 16, 10), F.lit(1), attempt)
    longer = F.when(attempt > 5, digits).otherwise("")
    lower_hex = F.substr(digest, F.lit(1), F.length(value))

    def is_valid(number: Column) -> Column:
        return F.call_function("luhn_check", number)

    body = F.substr(same_format, F.lit(1), F.length(value) - 1)
    plain = F.regexp_replace(value, "[^0-9]", "")
    valid = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: is_valid(F.regexp_replace(F.concat(body, d.cast("string")), "[^0-9]", "")))
    card = F.when(is_valid(plain), F.concat(body, valid[0].cast("string"))).otherwise(same_format)

    def invented(syllables: tuple[str, ...], end: str) -> Column:
        one_of = F.array(*map(F.lit, syllables))
        places = F.sequence(F.lit(1), 3 + attempt)
        return F.initcap(F.concat(
            F.array_join(F.transform(places, lambda i: F.element_at(one_of, draw(i, len(syllables)) + 1)), ""), F.lit(end)
        ))

    def name(latin_end: str, cyrillic_end: str) -> Column:
        return F.when(value.rlike(r"\p{IsCyrillic}"), invented(CYRILLIC, cyrillic_end)).otherwise(invented(LATIN, latin_end))

    return (
        F.when(kind == "kept", value)
        .when(kind == "mailbox", F.concat(same_format, longer))
        .when(kind == "domain", F.concat(
            F.array_join(F.transform(F.sequence(F.lit(1), F.lit(10)), lambda i: letters("a", i)), ""), F.lit(".example."),
            F.regexp_extract(value, r"\.(\p{L}+)$", 1)))
        .when(kind == "hexadecimal", F.when(value.rlike("[A-F]"), F.upper(lower_hex)).otherwise(lower_hex))
        .when(kind == "address", F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (draw(i, 254) + 1).cast("string")), "."))
        .when(kind == "card", card)
        .when(kind == "given name, female", name("na", "на"))
        .when(kind == "given name, male", name("n", "н"))
        .when(kind == "given name", name("l", "ль"))
        .when(kind == "family name", name("s", "к"))
        .otherwise(F.concat(same_format, longer))
    )


def surrogate_map(values: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value``, ``surrogate`` for distinct kinds and values.

    No two values of a kind share a surrogate and no surrogate is itself a value
    of its kind in the corpus: those that clash are drawn again until none do.
    Of values that clash with each other the first keeps its surrogate.
    """
    first = values.withColumn("attempt", F.lit(0)).withColumn("digest", _digest(key))
    current = stored(first.withColumn("surrogate", _surrogate()).drop("digest"), "surrogates")
    real = values.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("is_real"))
    while True:
        order = Window.partitionBy("kind", "surrogate").orderBy("attempt", "value")
        checked = current.withColumn("again", F.row_number().over(order) > 1).join(real, ["kind", "surrogate"], "left")
        checked = stored(checked.withColumn("again", (F.col("again") | F.col("is_real").isNotNull()) & (F.col("kind") != "kept"))
                         .drop("is_real"), "surrogates")
        if checked.filter("again").isEmpty():
            return checked.select("kind", "value", "surrogate")
        retried = checked.withColumn("attempt", F.col("attempt") + F.col("again").cast("int")).withColumn("digest", _digest(key))
        current = retried.withColumn(
            "surrogate", F.when(F.col("again"), _surrogate()).otherwise(F.col("surrogate"))
        ).drop("again", "digest")


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Replaces personal data in ``text`` and adds ``n_entities``, the number of
    places replaced.

    Found are mail addresses, phone numbers, IPv4 addresses, card, account and
    social security numbers, long hexadecimal strings, values given as a key,
    token, secret or password, and names after a title; such a name is also replaced
    wherever else it stands in the document, each of its words being a place.  A value has the same
    surrogate wherever it occurs and distinct values have distinct ones; without
    ``key`` they cannot be traced back.  Digits stay digits and letters letters;
    valid card numbers stay valid; names keep their script and the gender that
    the title states.  Text around the entities is unchanged.

    A null text stays null and has no entities.  Repeated rows are treated alike;
    an existing column ``n_entities`` is replaced.
    """
    docs = docs.drop("n_entities")
    # The search is kept, so that texts without personal data need no join to be told apart.
    searched = stored(docs.withColumn("__entities", F.regexp_extract_all("text", F.lit(ANY_PATTERN), F.lit(0))), "surrogate-search")
    is_private = F.coalesce(F.size("__entities") > 0, F.lit(False))
    keyed = searched.filter(is_private).withColumn("__text_key", F.md5("text"))
    has_person = F.exists("__entities", lambda e: e.rlike(_whole(_PERSON)))
    found = stored(keyed.select(
        "__text_key", F.col("__entities").alias("entities"), F.when(has_person, F.col("text")).alias("text")
    ).distinct(), "surrogate-entities")
    # Texts with a person are searched again, for the names alone.
    named = found.filter("text is not null").withColumn("names", _names(F.col("entities")))
    named = named.withColumn("mentions", F.array_join(F.transform("names", lambda name: name["value"]), "|"))
    again = named.select(
        "__text_key", F.regexp_extract_all("text", _mention(F.col("mentions")), F.lit(0)).alias("entities"), "names", "mentions"
    )
    everything = found.filter("text is null").select("__text_key", "entities").unionByName(again, allowMissingColumns=True)
    known = F.filter("names", lambda name: name["value"] == F.col("entity"))
    parts = stored(
        everything.select("__text_key", "mentions", "names", F.posexplode("entities").alias("place", "entity"))
        .select("__text_key", "mentions", "place", F.posexplode(
            F.when(F.size(known) > 0, F.slice(known, 1, 1)).otherwise(_parts(F.col("entity")))).alias("part", "of"))
        .select("__text_key", "mentions", "place", "part", "of.kind", "of.value"),
        "surrogate-parts",
    )
    mapped = parts.join(surrogate_map(parts.select("kind", "value").distinct(), key), ["kind", "value"])
    places = mapped.groupBy("__text_key", "mentions", "place").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("part", "surrogate")))["surrogate"], "").alias("surrogate")
    )
    replaced = places.groupBy("__text_key", F.col("mentions").alias("__mentions")).agg(
        F.sort_array(F.collect_list(F.struct("place", "surrogate")))["surrogate"].alias("__surrogates")
    )
    between = F.when(F.col("__mentions").isNull(), F.split("text", ANY_PATTERN, -1)).otherwise(
        F.split("text", _mention(F.col("__mentions")), -1)
    )
    rebuilt = F.array_join(F.flatten(F.zip_with(between, "__surrogates", lambda t, s: F.array(t, F.coalesce(s, F.lit(""))))), "")
    out = keyed.join(replaced, "__text_key", "left")
    out = out.withColumn("text", F.when(F.col("__surrogates").isNull(), F.col("text")).otherwise(rebuilt))
    out = out.select(*docs.columns, F.coalesce(F.size("__surrogates"), F.lit(0)).alias("n_entities"))
    return out.unionByName(searched.filter(~is_private).select(*docs.columns, F.lit(0).alias("n_entities")))


def private_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced.  The secret ``key`` comes from
    the caller or else from the setting ``spark.surgeplane.surrogateKey``: whoever
    knows it can look for the surrogate of a guessed value."""
    key = key or spark.conf.get(KEY_SETTING, None)
    if not key:
        raise ValueError(f"surrogates need a secret key: pass one or set {KEY_SETTING}")
    return with_surrogates(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"), key)
