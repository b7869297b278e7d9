"""Replacement of personal data by consistent, realistic surrogates.

Every entity found in a text has a kind and an identity: what stays the same
when it is written differently.  A keyed hash of both gives the surrogate, so
one person or number gets the same surrogate everywhere, and without the key
nobody can link the two.  Surrogates keep what readers and models rely on:
separators and length of numbers, country codes, titles and so the gender of
names, their script and capitals, and what kind of key a secret is.  Surrogates that two identities share, or
that are a real value of the corpus, are drawn again until none are left.

A name is found after a title or by a common given name before it.  Each of its
words has an identity and a surrogate of its own, and is then replaced wherever
the same text has it, also alone.  Not found: names without a title whose given
name isn't listed, names in scripts without capitals, postal addresses, dates of
birth, and phone numbers without separators that begin with neither + nor 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import free_name
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

_TITLES = ("Mrs?|Ms|Miss|Mister|Sir|Lady|Dr|Doctor|Prof|Professor|Herrn?|Frau|Monsieur|Madame|Mme|Mlle|Señora?|Sra?|Dra|Doctora"
           "|господин|госпожа|г-н|г-жа")
# Common given names, without those that are also everyday words.
_GIVEN_NAMES = {
    "f": """Alice Amanda Amy Ana Andrea Angela Anna Anne Barbara Brigitte Camille Carmen Carol Caroline Catherine Charlotte Christine
        Clara Claudia Cristina Deborah Diana Donna Dorothy Elena Elizabeth Emily Emma Eva Fatima Françoise Gabriele Hannah Heather
        Helen Ingrid Isabel Isabelle Jane Janet Jennifer Jessica Joan Julia Julie Karen Katharina Katherine Kathleen Kimberly Laura
        Linda Lisa Lucia Lucía Margaret Maria María Marie Martha Mary Melissa Michelle Monica Monika Nancy Nathalie Nicole Nina Nora
        Olivia Pamela Patricia Petra Priya Rachel Rebecca Renate Ruth Sabine Samantha Sandra Sarah Sharon Silvia Sofia Sophie Stephanie
        Susan Susanne Teresa Ursula Victoria Virginia Анна Вера Дарья Екатерина Елена Ирина Мария Наталья Нина Ольга Светлана
        Татьяна Юлия""",
    "m": """Adam Ahmed Alan Alejandro Alexander Ali Andreas Andrew Anthony Antonio Arthur Benjamin Bernd Brian Carlos Charles
        Christian Christopher Daniel David Dennis Diego Donald Douglas Edward Eric Felix Fernando Francisco François Frank Gary George
        Gregory Hans Henry Jacob James Jason Jean Jeffrey Jerry Joe John Jonathan Jorge José Joseph Joshua Juan Jürgen Justin Karl
        Kenneth Kevin Klaus Larry Lars Leo Louis Luis Manuel Martin Matthew Michael Michel Miguel Mohammed Muhammad Nicholas Nicolas
        Oliver Oscar Pablo Patrick Paul Pedro Peter Philippe Pierre Ralph Raymond Richard Robert Roger Ronald Ryan Samuel Scott Sergio
        Stefan Stephen Steven Thomas Timothy Tom Tyler Walter Wei William Wolfgang Александр Алексей Андрей Антон Борис Виктор
        Владимир Дмитрий Иван Максим Михаил Олег Павел Сергей Юрий""",
}
# Capitalized words that may follow a name but are no part of it.
_NO_NAMES = """A An And As At But By For From Had Has He Her His How I If In Is It My No Not Of On Or Our She So That The Their They This
    To Was We What When Where Who Why Will With You Aber Das Der Die Ein Eine Er Es Ich Im Ist Mit Sie Und Wir Elle En Est Et Il Ils
    Le La Les Mais Un Une El Ella Los Las Pero Una Y В И Он Она Но На Это""".split()
# Repeated groups are possessive throughout: others recurse in Java, and a long run of them would end the whole job.
_LETTER = r"[\p{L}\p{M}]"
_NAME = rf"\p{{Lu}}(?:['’](?=\p{{Lu}}))?{_LETTER}+(?:(?:-|['’](?=\p{{Lu}})){_LETTER}+)*+"
# Initials and particles between the words of a name; they stay.
_BETWEEN = r"(?:(?:\p{Lu}\.|van|von|der|den|de|del|della|di|da|dos|du|la|le|zu|ter|ten|bin|al) )"
_PART = rf"{_BETWEEN}*+(?!(?:{_TITLES}|{'|'.join(_NO_NAMES)})(?!{_LETTER})){_NAME}"


def _one_of(names: list[str]) -> str:
    """A pattern of all names, by first letter so that most places need few comparisons."""
    return "|".join(f"{first}(?:{'|'.join(n[1:] for n in names if n[0] == first)})" for first in sorted({n[0] for n in names}))


_LISTED = _one_of(" ".join(_GIVEN_NAMES.values()).split())
_FULL_NAME = (rf"(?=[\p{{Lu}}г])(?<![\p{{L}}\p{{M}}-])(?:(?:(?:{_TITLES})\.? )++{_PART}|(?:{_LISTED})(?:-{_NAME})? {_PART})(?: {_PART})*+")
# How common access keys begin: cloud, payment, source code, chat and mail services.
_KEY_STARTS = "AKIA|ASIA|AIza|[prs]k_(?:live|test)_|sk-|gh[opusr]_|github_pat_|glpat-|xox[abeoprs]-|SG\\."
# Country codes of telephone numbers with one and two digits; all others have three.
_SHORT_CODES = "1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
# Patterns by kind, the first that fits a place wins. Each looks at one character first, which settles most places.
PATTERNS = {
    "email": (r"(?=[\p{L}\p{N}_])(?<![\p{L}\p{M}\p{N}_.+-])[\p{L}\p{M}\p{N}_.+-]{1,64}+@"
              r"[\p{L}\p{M}\p{N}_-]{1,63}(?:\.[\p{L}\p{M}\p{N}_-]{1,63})++"),
    "secret": r"(?=[0-9a-f])(?<![0-9A-Za-z])[0-9a-f]{32,}+(?![0-9A-Za-z])",
    "key": rf"(?=[AgprsxS])(?<![0-9A-Za-z_-])(?:{_KEY_STARTS})[0-9A-Za-z_-]{{16,}}+",
    "iban": r"(?=[A-Z])(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}+(?: ?[0-9A-Z]{1,3})?+(?![0-9A-Za-z])",
    "ip": r"(?=\d)(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)",
    # International, with an area code in brackets, three groups as in North America, or with a leading 0 but no date.
    "phone": (r"(?=[+(\d])(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?\(\d{2,5}\)[ .-]?\d{3,4}[ .-]?\d{3,4}"
              r"|\+\d{1,3}[ .-]?\d{1,4}(?:[ .-]?\d{2,4}){2,4}"
              r"|(?<![.-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?!-\d)"
              r"|(?<![.-])(?!\d\d[ /-]\d\d[ /-](?:19|20)\d\d)(?=0(?:[ /-]?\d){8,13}(?![\d-]))0\d{1,5}(?:[ /-]?\d{2,8}){1,5})(?!\w)"),
    "number": r"(?=\d)(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?=\d)(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

# Surrogates of given names by script and gender, and syllables that family names are built of.
_GIVEN = {
    ("latin", "f"): "Anna Clara Elena Emma Julia Laura Maria Nora".split(),
    ("latin", "m"): "Adam Daniel David Felix Leo Martin Oscar Thomas".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Иван Максим Олег Павел Юрий".split(),
}
_SYLLABLES = {
    "latin": "ba be da do fe ga ka la li ma na ra ro sa ta vo".split(),
    "cyrillic": "ба бе да до фе га ка ла ли ма на ра ро са та во".split(),
}


def _kind(value: Column) -> Column:
    kind = F.lit("name")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _identity(kind: Column, value: Column) -> Column:
    """What stays the same when an entity is written differently."""
    digits = F.regexp_replace(value, r"\D", "")
    abroad = value.startswith("+") | digits.rlike(r"^1\d{10}$")
    return (F.when(kind == "phone", F.concat(F.when(abroad, "+").otherwise(""), digits)).when(kind.isin("number", "card"), digits)
            .when(kind == "iban", F.replace(value, F.lit(" "))).when(kind == "key", value).otherwise(F.lower(value)))


def _name_words(text: Column) -> Column:
    """The words of all names in a text as alternatives of a pattern, also in capitals; null without names."""
    words = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_FULL_NAME), 0), lambda name: F.split(name, " ")))
    words = F.filter(words, lambda w: w.rlike(f"^{_NAME}$") & ~w.rlike(f"^(?:{_TITLES})$"))
    return F.when(F.size(words) > 0, F.array_join(F.array_distinct(F.concat(words, F.transform(words, F.upper))), "|"))


def _entities_and(names: Column) -> Column:
    """The pattern of all entities of a text whose names have these words."""
    return F.when(names.isNull(), F.lit(_ANY)).otherwise(F.concat(
        F.lit(rf"{_ANY}|(?<![\p{{L}}\p{{M}}-])(?:"), names, F.lit(r")(?![\p{L}\p{M}])")))


def _digit(keyed: Column, at: int) -> Column:
    return F.conv(F.substring(keyed, at, 1), 16, 10).cast("int")


def _pick(options: list[str], keyed: Column, at: int) -> Column:
    return F.element_at(F.array(*map(F.lit, options)), _digit(keyed, at) % len(options) + 1)


def _surrogate_name(identity: Column, keyed: Column, draw: Column) -> Column:
    """A given name for a listed given name, else a family name; every further draw has more names to choose from."""
    name = F.lit(None).cast("string")
    for script, options in _SYLLABLES.items():
        syllables = F.array(*(_pick(options, keyed, i) for i in range(1, 31)))
        fits = identity.rlike(r"\p{IsCyrillic}") == (script == "cyrillic")
        name = F.when(fits, F.array_join(F.slice(syllables, F.lit(1), 5 + draw), "")).otherwise(name)
        for gender, listed in _GIVEN_NAMES.items():
            more = F.array_join(F.slice(syllables, F.lit(1), F.when(draw > 0, draw + 1).otherwise(0)), "")
            given = F.concat(F.lower(_pick(_GIVEN[script, gender], keyed, 40)), more)
            name = F.when(fits & identity.isin(listed.lower().split()), given).otherwise(name)
    return name


def _surrogate_identity(kind: Column, identity: Column, keyed: Column, draw: Column) -> Column:
    """The identity that replaces another; ``keyed`` is the keyed hash of this draw in hex digits."""
    # A number keeps its country code, or its leading digits beyond ten, as the issuer of a card, and a leading 0.
    code = F.length(F.regexp_extract(identity, rf"^\+(?:{_SHORT_CODES}|\d{{3}})", 0))
    fixed = F.when(code > 0, code).otherwise(F.greatest(F.length(identity) - 10, identity.startswith("0").cast("int")))
    digits = F.translate(keyed, "abcdef", "274951")
    number = F.concat(identity.substr(F.lit(1), fixed), digits.substr(F.lit(1), F.length(identity) - fixed))
    # A key keeps its beginning; long ones repeat the hash.
    start = F.regexp_extract(identity, f"^(?:{_KEY_STARTS})", 0)
    long = F.repeat(keyed, F.ceil(F.length(identity) / 128).cast("int"))
    key = F.concat(start, F.when(start.rlike("^A[KS]IA"), F.upper(long)).otherwise(long).substr(F.lit(1), F.length(identity) - F.length(start)))
    octets = [F.conv(F.substring(keyed, i, 2), 16, 10).cast("int") for i in (1, 3, 5, 7)]
    return (F.when(kind == "email", F.concat(F.lit("user."), F.substring(keyed, 1, 12), F.lit("@mail.example.net")))
            .when(kind == "secret", long.substr(F.lit(1), F.length(identity)))
            .when(kind == "key", key)
            .when(kind == "iban", digits.substr(F.lit(1), F.length(F.regexp_replace(identity, r"\D", ""))))
            .when(kind == "ip", F.concat_ws(".", octets[0] % 223 + 1, *octets[1:]))
            .when(kind == "name", _surrogate_name(identity, keyed, draw))
            .otherwise(number))


def _written(kind: Column, value: Column, replacement: Column) -> Column:
    """The replacement in the way the original was written."""
    new = F.split(F.regexp_replace(replacement, r"^\+", ""), "")
    digits = F.array_join(F.zip_with(F.split(value, r"\d", -1), F.concat(new, F.array(F.lit(""))),
                                     lambda between, digit: F.concat(between, F.coalesce(digit, F.lit("")))), "")
    name = F.when(value == F.upper(value), F.upper(replacement)).otherwise(F.initcap(replacement))
    return F.when(kind.isin("phone", "number", "card", "iban"), digits).when(kind == "name", name).otherwise(replacement)


def assign_surrogates(identities: DataFrame, key: str) -> DataFrame:
    """``(kind, identity, replacement)``: a replacement of its own for every distinct identity, none a real identity."""
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "identity", "draw"), 512)
    table = identities.distinct().withColumn("draw", F.lit(0))
    while True:
        table = cut_lineage(table.withColumn("replacement", _surrogate_identity(F.col("kind"), F.col("identity"), seed, F.col("draw"))))
        owners = table.groupBy("kind", "replacement").agg(F.min("identity").alias("owner"))
        real = table.select("kind", F.col("identity").alias("replacement"), F.lit(True).alias("real"))
        checked = table.join(owners, ["kind", "replacement"]).join(real, ["kind", "replacement"], "left")
        clash = (F.col("identity") != F.col("owner")) | F.col("real").isNotNull()
        checked = checked.select("kind", "identity", "draw", clash.alias("clash"))
        if checked.where("clash").isEmpty():
            return table.select("kind", "identity", "replacement")
        table = checked.select("kind", "identity", (F.col("draw") + F.col("clash").cast("int")).alias("draw"))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text",
                          count_col: str | None = None) -> DataFrame:
    """Every row of ``docs`` with the personal data in its text replaced; other columns stay.

    Texts without entities, null and empty ones included, stay as they are.
    ``key`` is secret: the same key gives the same surrogates for the same
    corpus.  ``count_col`` names a column to add with the number of entities
    replaced; a name of several words is one.  Repeated rows are treated alike.
    """
    doc, version, new, names = (free_name(docs, n) for n in ("entity_doc", "entity_version", "surrogates", "entity_names"))
    rows = docs.withColumns({doc: F.coalesce(F.col(id_col).cast("string"), F.lit("")), version: F.xxhash64(text_col)})
    found = (rows.where(F.col(text_col).rlike(f"{_ANY}|{_FULL_NAME}"))
             .select(F.col(doc).alias("doc"), F.col(version).alias("version"), F.col(text_col).alias("text"),
                     _name_words(F.col(text_col)).alias("names")))
    entities = (found.select("doc", "version", "names", F.posexplode(
                    F.regexp_extract_all("text", _entities_and(F.col("names")), F.lit(0))).alias("at", "value"))
                .withColumn("names", F.when(F.col("at") == 0, F.col("names")))  # once a text is enough
                .withColumn("kind", _kind(F.col("value"))))
    entities = cut_lineage(entities.withColumn("identity", _identity(F.col("kind"), F.col("value"))))
    chosen = assign_surrogates(entities.select("kind", "identity"), key)
    written = _written(F.col("kind"), F.col("value"), F.col("replacement"))
    by_text = (entities.join(chosen, ["kind", "identity"]).groupBy("doc", "version")
               .agg(F.array_sort(F.collect_set(F.struct("at", written.alias("new"), (F.col("kind") == "name").alias("name")))),
                    F.max("names")).toDF(doc, version, new, names))
    between = F.split(F.col(text_col), _entities_and(F.col(names)), -1)
    text = F.array_join(F.zip_with(between, F.col(new), lambda a, b: F.concat(a, F.coalesce(b["new"], F.lit("")))), "")
    out = {text_col: F.when(F.col(new).isNull(), F.col(text_col)).otherwise(text)}
    if count_col:
        is_name = F.col(new)["name"]
        after_name = F.zip_with(is_name, F.concat(F.array(F.lit(False)), is_name), lambda own, last: own & last)
        goes_on = F.zip_with(after_name, between, lambda after, text: F.coalesce(after, F.lit(False)) & text.rlike(f"^ {_BETWEEN}*$"))
        out[count_col] = F.when(F.col(new).isNull(), 0).otherwise(F.size(new) - F.size(F.filter(goes_on, lambda g: g)))
    return rows.join(by_text, [doc, version], "left").withColumns(out).drop(doc, version, new, names)


def run_surrogates(spark: SparkSession, root: str, key: str = "rotate-this-key") -> DataFrame:
    """All documents with surrogates for personal data, and how many entities each had."""
    return replace_personal_data(read_table(spark, root, "documents"), key, count_col="replaced")
