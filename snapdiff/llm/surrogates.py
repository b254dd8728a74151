"""Replace personal data in texts by surrogates of the same kind.

Mentions are found by patterns and reduced to entities: spelling variants of one address
or number are one entity, which has one surrogate in the whole corpus. A surrogate is drawn
from a keyed digest of the entity, so it cannot be traced back without the key, and keeps
what a reader or parser relies on: the kind, the length and punctuation, check digits,
country codes, and for names the gender and script. Draws that meet another surrogate or a
value of the corpus are repeated until all are distinct.

Names are found by the title before them, and every word of a name is an entity: later or
earlier mentions of it in the same document get the same surrogate without a title. A
capitalised word right after a name counts as part of it.

Only DataFrame functions are used. Texts are joined with their replacements by digest, so
copies of a text are worked out once.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.storage import stored
from snapdiff.session import read_table

#: A word of a name: O'Neil, McDonald, Müller-Lüdenscheidt.
NAME = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]+(?:-\p{Lu}[\p{L}\p{M}]+)*+"
#: What follows a title: up to four such words, with initials and particles before each.
NAMES = rf"(?: (?:(?:\p{{Lu}}\.?|von|van|vom|zu|zur|der|den|ter|de|del|du|des|la|las|los|le|di|da|dos|y|e|bin|al) ){{0,3}}{NAME}){{1,4}}"
#: Phone numbers: North American, French and Spanish with their country codes, other
#: international ones, then national ones of France, Germany or Britain, and Spain.
PHONES = (r"(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}",
          r"(?:\+|00)3[34](?:[ .-]?\(0\))?(?:[ .-]?\d){9}",
          r"(?:\+|00)[1-9](?:[ ./()-]{0,2}\d){7,13}",
          r"0[1-9](?:[ .-]?\d\d){4}",
          r"(?:\(0[1-9]\d{1,3}\)|0[1-9]\d{1,3})[ /-]{0,3}\d(?:[ -]?\d){4,8}",
          r"[679]\d\d(?:[ -]\d{3}){2}(?<! 000)|[679]\d\d(?:[ -]\d\d){3}|9\d[ -]\d{3}(?:[ -]\d\d){2}")
#: Patterns of each kind in order of precedence. A prefix (see below) shows what follows.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "address": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)",
    "card": r"(?<!\w)\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\w)",
    "phone": rf"(?<![\w+])(?<!\d[.,/-])(?:{'|'.join(PHONES)})(?!\w|[.,/-]\d)",
    "secret": r"(?<!\w)(?:AKIA[0-9A-Z]{16}(?!\w)|(?:password|passwd|secret|token)=[^\s\"',;]+)",
    "digest": r"(?<!\w)[0-9a-f]{32,64}(?!\w)",
    "woman": rf"(?<!\w)(?:Mrs|Ms|Frau|Mme|Madame|Sra|Señora|г-жа|госпожа)\.?{NAMES}",
    "man": rf"(?<!\w)(?:Mr|Herrn?|Monsieur|Sr|Señor|г-н|господин)\.?{NAMES}",
}
#: What a mention keeps: the mark of a key, the name of a field, the title before a name.
PREFIX = r"^(?:AKIA|(?:password|passwd|secret|token)=|[\p{L}-]+\.? (?=\p{L}))"
#: What a phone number keeps: its country code, or the first digits of a national number.
PHONE_START = r"^(?:(?:\+|00)(?:[17]|2[07]|3[0-69]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})0?|0\d)"
#: What stands for the characters of a secret that are neither ASCII letters nor digits.
MARKS = "!#$%&*+-./:=?@^_~"
#: Syllables of invented names by script, and their endings by gender.
SYLLABLES = {"latin": "bel cor dan fer gal hol jun kar lin mar nor pel ros sel tam vin",
             "cyrillic": "бел вол гор дан зим кар лен мир нов пол рос сав тар фед чер юр"}
ENDINGS = {("latin", "woman"): "ina ella issa ara", ("latin", "man"): "ard us old en",
           ("cyrillic", "woman"): "ова ина ева ская", ("cyrillic", "man"): "ов ин ев ский"}


def _pattern() -> str:
    """All kinds in one pattern; the separator of card numbers is its only group."""
    return "|".join(f"(?:{p})" for p in PATTERNS.values())


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9]", "")


def _joined(characters: Column) -> Column:
    return F.array_join(characters, "")


def _name_words(titled: Column) -> Column:
    """The words of names in an array of mentions with titles, also in capitals."""
    words = F.flatten(F.transform(titled, lambda t: F.regexp_extract_all(F.regexp_replace(t, PREFIX, ""), F.lit(NAME), F.lit(0))))
    return F.array_distinct(F.concat(words, F.transform(words, F.upper)))


def _mentions(text: Column) -> tuple[Column, Column, Column]:
    """The mentions in a text, those of them with a title before a name, and the pattern that
    finds the words of these names too (null without such names)."""
    found = F.regexp_extract_all(text, F.lit(_pattern()), F.lit(0))
    titled = F.filter(found, lambda m: m.rlike(f"^(?:{PATTERNS['woman']}|{PATTERNS['man']})$"))
    words = F.array_join(F.reverse(F.array_sort(_name_words(titled))), "|")  # longer words before their beginnings
    wider = F.when(F.size(titled) > 0, F.concat(F.lit(_pattern() + r"|(?<![\w\p{L}])(?:"), words, F.lit(r")(?![\w\p{L}])")))
    return found, titled, wider


def entities(mentions: DataFrame) -> DataFrame:
    """``mentions`` (mention, and for a name without a title ``owner``, the mention with one)
    with ``kind``, ``prefix`` and ``parts``: one for each word of a name, else a single one.
    A part has its ``text`` and its ``entity``, the same for all spellings and null for
    particles of names."""
    whole = F.coalesce("owner", "mention")
    kinds = reduce(lambda c, k: c.when(whole.rlike(f"^(?:{PATTERNS[k]})$"), k), list(PATTERNS)[1:],
                   F.when(whole.rlike("^[^=]+@"), "email"))  # a secret may hold an @ behind its name
    mentions = mentions.withColumn("kind", kinds).withColumn(
        "prefix", F.when(F.col("owner").isNull(), F.regexp_extract("mention", PREFIX, 0)).otherwise(""))
    rest = F.substr("mention", F.length("prefix") + 1)
    entity = F.when(F.col("kind") == "card", _digits(F.col("mention"))).when(
        F.col("kind") == "phone", F.regexp_replace("mention", "[^0-9+]", "")).when(
        F.col("kind") == "email", F.lower("mention")).otherwise(rest)
    names = F.transform(F.split(rest, " "), lambda w: F.struct(
        w.alias("text"), F.when(w.rlike(r"^\p{Lu}"), F.initcap(F.regexp_replace(w, r"\.", ""))).alias("entity")))
    return mentions.withColumn("parts", F.when(F.col("kind").isin("woman", "man"), names).otherwise(
        F.array(F.struct(F.col("mention").alias("text"), entity.alias("entity")))))


def draw(kind: Column, entity: Column, attempt: Column, digest: Column) -> Column:
    """A surrogate for an entity from a digest of 128 hexadecimal digits. Names, phone
    numbers and secrets grow longer with the attempts, so that there are always enough."""
    def byte(at: Column | int) -> Column:
        place = F.pmod(F.lit(at) if isinstance(at, int) else at, F.lit(64)) * 2 + 1
        return F.conv(F.substr(digest, place, F.lit(2)), 16, 10).cast("int")

    def one_of(choices: str, at: Column | int) -> Column:
        return F.substr(F.lit(choices), F.pmod(byte(at), F.lit(len(choices))) + 1, F.lit(1))

    def alike(c: Column, i: Column) -> Column:
        return (F.when(c.rlike("^[0-9]$"), one_of("0123456789", i)).when(c.rlike("^[a-z]$"), one_of("abcdefghijklmnopqrstuvwxyz", i))
                .when(c.rlike("^[A-Z]$"), one_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ", i)).otherwise(c))

    letters = F.split(entity, "")
    more = F.substring(digest, F.lit(1), F.floor(attempt / 4).cast("int"))
    secret = F.concat(_joined(F.transform(letters, lambda c, i: F.when(c.rlike("^[0-9A-Za-z]$"), alike(c, i)).otherwise(
        one_of(MARKS, i)))), more)
    email = F.concat(_joined(F.transform(F.split(F.substring_index(entity, "@", 1), ""), alike)), F.lit("@"),
                     _joined(F.transform(F.sequence(F.lit(40), F.lit(45)), lambda i: one_of("abcdefghijklmnopqrstuvwxyz", i))),
                     F.lit(".example"))
    address = F.concat_ws(".", F.lit("10"), byte(0).cast("string"), byte(1).cast("string"), (byte(2) % 254 + 1).cast("string"))
    body = F.concat(F.substring(entity, 1, 1), _joined(F.transform(F.sequence(F.lit(1), F.lit(14)), lambda i: one_of("0123456789", i))))
    doubled = F.transform(F.split(body, ""), lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2).otherwise(c.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    card = F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))
    start = F.length(F.regexp_extract(entity, PHONE_START, 0))
    phone = F.concat(_joined(F.transform(letters, lambda c, i: F.when((i < start) | (i < F.length(entity) - 10) & (start == 0), c)
                                         .otherwise(one_of("23456789", i)))),
                     F.translate(more, "abcdef", "234567"))
    digest_like = _joined(F.transform(letters, lambda c, i: one_of("0123456789abcdef", i)))
    names = []
    for script, syllables in SYLLABLES.items():
        parts = F.array(*map(F.lit, syllables.split()))
        stem = _joined(F.transform(F.sequence(F.lit(0), 1 + F.floor(attempt / 4).cast("int")), _picked(parts, byte)))
        for gender in ("woman", "man"):
            endings = F.array(*map(F.lit, ENDINGS[script, gender].split()))
            fits = (kind == gender) & (entity.rlike(r"\p{IsCyrillic}") if script == "cyrillic" else ~entity.rlike(r"\p{IsCyrillic}"))
            names.append((fits, F.initcap(F.concat(stem, F.element_at(endings, F.pmod(byte(63), F.lit(4)) + 1)))))
    chosen = [(kind == "email", email), (kind == "address", address), (kind == "card", card), (kind == "phone", phone),
              (kind == "digest", digest_like), *names]
    return reduce(lambda c, x: c.when(*x), chosen[1:], F.when(*chosen[0])).otherwise(secret)


def _picked(choices: Column, byte: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda i: F.element_at(choices, F.pmod(byte(i), F.size(choices)) + 1)


def distinct_surrogates(known: DataFrame, key: str) -> DataFrame:
    """``known`` (kind, entity; no repeats) with ``surrogate``, another for every entity of
    a kind and none that is itself an entity. Of entities that draw the same, the first
    keeps it and the others draw again."""
    known = stored(known)
    waiting, done = known.withColumn("attempt", F.lit(0)), None
    while True:
        digest = F.sha2(F.concat_ws("|", F.lit(key), "kind", F.col("attempt").cast("string"), "entity", F.lit(key)), 512)
        drawn = stored(waiting.withColumn("digest", digest).withColumn(
            "surrogate", draw(*map(F.col, ("kind", "entity", "attempt", "digest")))).drop("digest"))
        taken = known.select("kind", F.col("entity").alias("surrogate"))
        taken = taken if done is None else taken.unionByName(done.select("kind", "surrogate"))
        first = drawn.join(taken, ["kind", "surrogate"], "left_anti").groupBy("kind", "surrogate").agg(
            F.min("entity").alias("entity"))
        first = stored(first)
        done = first if done is None else done.unionByName(first)
        waiting = drawn.join(first, ["kind", "entity"], "left_anti").select("kind", "entity", (F.col("attempt") + 1).alias("attempt"))
        if waiting.isEmpty():
            return done


def _written_like(part: Column, kind: Column, surrogate: Column) -> Column:
    """A surrogate in the spelling of a part of a mention: its punctuation and capitals. A
    part without a surrogate stays."""
    drawn = _digits(surrogate)
    digits = F.concat(_joined(F.transform(F.split(part, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substr(drawn, F.length(_digits(F.substr(part, F.lit(1), i + 1))), F.lit(1))).otherwise(c))),
        F.substr(drawn, F.length(_digits(part)) + 1))
    initial = F.concat(F.substring(surrogate, 1, 1), F.substr(part, F.lit(2)))
    name = kind.isin("woman", "man")
    return F.when(surrogate.isNull(), part).when(kind.isin("card", "phone"), digits).when(
        name & part.rlike(r"^\p{Lu}\.?$"), initial).when(
        (name | (kind == "email")) & (F.upper(part) == part), F.upper(surrogate)).otherwise(surrogate)


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with every mention of personal data in ``text_col`` replaced, and with
    ``n_replaced``, the number of mentions.

    A null text stays null, with 0 mentions. The same key gives the same surrogates for the
    same set of entities. Rows are matched by their text alone, so ids may be null or
    repeated; other columns are kept as they are, but for one named ``n_replaced``."""
    text = F.col(text_col)
    digest = F.sha2(text.cast("binary"), 256)
    first, titled, wider = _mentions(text)
    rows = docs.select(digest.alias("_text"), text.alias("text"), first.alias("found"), titled.alias("titled"), wider.alias("_wider"))
    again = F.when(F.col("_wider").isNull(), F.col("found")).otherwise(F.regexp_extract_all("text", F.col("_wider"), F.lit(0)))
    rows = rows.where(F.size("found") > 0).select("_text", "titled", "_wider", F.posexplode(again).alias("place", "mention"))
    owner = F.when(F.col("mention").rlike(f"^{NAME}$"), F.get(F.filter("titled", lambda t: F.contains(
        F.concat(F.upper(t), F.lit(" ")), F.concat(F.lit(" "), F.upper("mention"), F.lit(" ")))), F.lit(0)))
    found = stored(rows.select("_text", "_wider", "place", "mention", owner.alias("owner")).distinct())
    mentions = stored(entities(found.select("mention", "owner").distinct()))
    parts = mentions.select("mention", "owner", "kind", "prefix", F.posexplode("parts").alias("at", "part")).select(
        "*", "part.text", "part.entity")
    drawn = distinct_surrogates(parts.where("entity is not null").select("kind", "entity").distinct(), key)
    new = F.struct("at", _written_like(F.col("text"), F.col("kind"), F.col("surrogate")).alias("new"))
    written = parts.join(drawn, ["kind", "entity"], "left").groupBy("mention", "owner").agg(
        F.first("prefix").alias("prefix"), F.array_sort(F.collect_list(new)).alias("new")).select(
        F.col("mention").alias("_mention"), F.col("owner").alias("_owner"),
        F.concat("prefix", F.array_join("new.new", " ")).alias("written"))
    same = (F.col("mention") == F.col("_mention")) & F.col("owner").eqNullSafe(F.col("_owner"))
    by_text = found.join(written, same).groupBy("_text").agg(F.first("_wider").alias("_wider"), F.transform(
        F.array_sort(F.collect_list(F.struct("place", "written"))), lambda x: x["written"]).alias("_written"))
    between = F.split(text, F.coalesce("_wider", F.lit(_pattern())), -1)
    renewed = F.concat(F.element_at(between, 1), _joined(F.zip_with(
        F.col("_written"), F.slice(between, 2, F.size("_written")), lambda new, rest: F.concat(new, rest))))
    replaced = docs.drop("n_replaced").withColumn("_text", digest).join(by_text, "_text", "left")
    return replaced.withColumn(text_col, F.when(F.col("_written").isNull(), text).otherwise(renewed)).withColumn(
        "n_replaced", F.coalesce(F.size("_written"), F.lit(0))).drop("_text", "_wider", "_written")


def documents_without_personal_data(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents with surrogates for the personal data in their texts, under a new random
    key unless one is given."""
    return replace_personal_data(read_table(spark, folder, "documents"), key or secrets.token_hex(32))
