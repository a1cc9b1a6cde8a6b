"""Replace personal data by keyed, type-consistent surrogates.

An entity's surrogate depends only on the key and the entity, so one person
or number keeps one surrogate everywhere.  Each character is replaced by one
of its own class (digit, case, script), separators stay, addresses and numbers
keep their form, and names after a title are pronounceable and end by its
gender.  Names found after a title are replaced wherever else their document has
them, by the same surrogate.  Where two entities of the corpus would share a surrogate, or a
surrogate is itself an entity of the corpus, all but one are drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

FEMALE_TITLES = "Mrs|Ms|Miss|Mme|Madame|Frau|Señora|Sra|Г-жа|Госпожа"
MALE_TITLES = "Mr|Monsieur|Herr|Señor|Sr|Г-н|Господин"
_TITLE = rf"(?:{FEMALE_TITLES}|{MALE_TITLES}|Dr|Prof)\.?"

PATTERNS = {
    "person": rf"\b{_TITLE} \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "access key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "secret": r"(?<=\b(?:password|passwd|pwd|secret|token|api_key|apikey)[ ]{0,2}[=:][ ]{0,2}[\"']?)"
              r"[^\s\"',;]{4,}",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    # International numbers have a plus sign and 7 to 15 digits in any grouping.
    "phone": r"(?<![\d+])\+[1-9](?:[ \u00A0().\/-]{0,3}\d){6,14}(?!\d)|"
             r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{3,4}(?!\d)",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
}
# Country codes of one and two digits; all others have three.
_COUNTRY = r"^(\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3}))"
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def _letter(of: Column, draw: Column) -> Column:
    """A character of the same class as ``of``, chosen by ``draw``."""
    def pick(letters: str) -> Column:
        return F.substring(F.lit(letters), F.pmod(draw, F.lit(len(letters))) + 1, F.lit(1))

    latin, cyrillic = "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя"
    return (F.when(of.rlike(r"^\d$"), pick("0123456789"))
             .when(of.rlike(r"^[а-яё]$"), pick(cyrillic)).when(of.rlike(r"^[А-ЯЁ]$"), pick(cyrillic.upper()))
             .when(of.rlike(r"^\p{Lu}$"), pick(latin.upper())).when(of.rlike(r"^\p{L}$"), pick(latin))
             .otherwise(of))


def _name_letter(at: Column, of: Column, draw: Column) -> Column:
    """Letters of names alternate between consonants and vowels."""
    def pick(letters: str) -> Column:
        return F.substring(F.lit(letters), F.pmod(draw, F.lit(len(letters))) + 1, F.lit(1))

    cyrillic = of.rlike("[а-яёА-ЯЁ]")
    drawn = F.when(at % 2 == 0, F.when(cyrillic, pick("бвгдзклмнпрстф")).otherwise(pick("bdfgklmnprstvz"))
                   ).otherwise(F.when(cyrillic, pick("аеиоу")).otherwise(pick("aeiou")))
    return F.when(at == 0, F.upper(drawn)).otherwise(drawn)


def surrogate(entity: Column, attempt: Column, key: str) -> Column:
    """The surrogate of an entity; another one per ``attempt``.  Names, addresses
    and secrets get longer after a few attempts, as short ones run out."""
    longer = F.greatest(attempt - 3, F.lit(0))
    fixed = "|".join(f"(?:{PATTERNS[k]})" for k in ("access key", "ip", "phone", "card"))
    whole = entity
    entity = F.when(longer == 0, whole).when(whole.rlike(f"^(?:{PATTERNS['email']})$"), F.concat(
        F.repeat(F.lit("a"), longer), whole)).when(whole.rlike(f"^(?:{fixed}|{PATTERNS['person']})$"), whole).otherwise(
        F.concat(whole, F.repeat(F.when(whole.rlike(r"\d$"), "0").otherwise("a"), longer)))
    # Two hex digits per character, from as many keyed digests as it needs.
    stream = F.array_join(F.transform(
        F.sequence(F.lit(0), F.length(entity).cast("int")), lambda block: F.when(
            block % 32 == 0, F.sha2(F.concat_ws("|", F.lit(key), attempt, block, entity), 256))), "")

    def each(text: Column, draws: Column, make) -> Column:
        return F.array_join(F.transform(F.split(text, ""), lambda c, i: make(
            i, c, F.conv(F.substring(draws, i * 2 + 1, F.lit(2)), 16, 10).cast("int"))), "")

    plain = each(entity, stream, lambda i, c, d: _letter(c, d))
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (F.conv(
        F.substring(stream, i * 2 + 1, F.lit(2)), 16, 10).cast("int") % 254 + 1).cast("string")), ".")
    # The top-level domain is kept, the rest of the address is drawn.
    tail = F.regexp_extract(entity, r"(\.[\p{L}\p{N}-]+)$", 1)
    email = F.concat(F.expr("''"), F.substring(plain, F.lit(1), F.length(entity) - F.length(tail)), tail)

    title = F.regexp_extract(entity, rf"^({_TITLE})", 1)
    words = F.split(F.regexp_replace(entity, rf"^{_TITLE} ", ""), " ")
    # Each word has its own draw: a surname alone agrees with the full name.
    names = F.transform(words, lambda w, at: F.concat(
        each(F.concat(w, F.repeat(F.when(w.rlike("[а-яё]"), "а").otherwise("a"), longer)),
             F.sha2(F.concat_ws("|", F.lit(key), attempt, w), 256), _name_letter),
        F.when((at == 0) & (F.size(words) > 1), F.when(w.rlike("[а-яё]"), F.when(
            title.rlike(f"^(?:{FEMALE_TITLES})"), "на").otherwise("н")).otherwise(F.when(
                title.rlike(f"^(?:{FEMALE_TITLES})"), "na").otherwise("n"))).otherwise("")))
    person = F.concat(title, F.lit(" "), F.array_join(names, " "))
    return (F.when(entity.rlike(f"^(?:{PATTERNS['person']})$"), person)
             .when(entity.rlike(f"^(?:{PATTERNS['email']})$"), email)
             .when(entity.rlike(f"^(?:{PATTERNS['ip']})$"), octets)
             .when(entity.rlike("^(?:AKIA|ASIA)"), F.concat(F.substring(entity, 1, 4),
                                                            F.substring(plain, 5, 1000)))
             .when(entity.rlike(r"^\+\d"), F.concat(
                 F.regexp_extract(entity, _COUNTRY, 1),
                 F.substring(plain, F.length(F.regexp_extract(entity, _COUNTRY, 1)) + 1, F.length(entity))))
             .otherwise(plain))


def redrawn_entities(docs: DataFrame, key: str) -> DataFrame:
    """Entities whose first surrogate is taken: ``entity`` and the ``attempt``
    that gives each its own.  Usually few or none."""
    checkpoint_root(docs.sparkSession)
    found = (docs.select(F.explode_outer(F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("entity"))
                 .where("entity is not null").distinct())
    state = found.withColumn("attempt", F.lit(0)).withColumn("clash", F.lit(True)).checkpoint()
    entities = state.select(F.col("entity").alias("drawn"), F.lit(True).alias("real"))
    while True:
        drawn = state.withColumn("drawn", surrogate(F.col("entity"), F.col("attempt"), key))
        owner = drawn.groupBy("drawn").agg(F.min(F.struct("attempt", "entity")).alias("owner"))
        state = (drawn.join(owner, "drawn").join(entities, "drawn", "left")
                      .withColumn("clash", F.coalesce("real", F.lit(False))
                                  | (F.col("owner.entity") != F.col("entity")))
                      .select("entity", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"),
                              "clash").checkpoint())
        if state.where("clash").isEmpty():
            return state.where("attempt > 0").select("entity", "attempt")


def _names(people: Column) -> Column:
    """The single words of names, without titles."""
    return F.flatten(F.transform(people, lambda p: F.split(F.regexp_replace(p, rf"^{_TITLE} ", ""), " ")))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every personal entity in ``text`` replaced and
    ``n_entities`` added (replacing a column of that name).

    All rows and other columns stay; null texts stay null with 0 entities.
    Texts are not shuffled unless some surrogates had to be drawn again."""
    again = redrawn_entities(docs, key)
    docs = docs.drop("n_entities")
    kept = docs.columns
    hits = F.coalesce(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)), F.array().cast("array<string>"))
    if again.isEmpty():
        rows = docs.withColumn("_attempts", F.create_map().cast("map<string,int>"))
    else:
        maps = (docs.select(F.xxhash64("text").alias("_hash"), F.explode_outer(hits).alias("entity"))
                    .distinct().join(again, "entity").groupBy("_hash")
                    .agg(F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias("_attempts")))
        rows = docs.withColumn("_hash", F.xxhash64("text")).join(maps, "_hash", "left")
    rows = rows.withColumn("_hits", hits).withColumn("_new", F.transform("_hits", lambda h: surrogate(
        h, F.coalesce(F.try_element_at("_attempts", h), F.lit(0)), key)))
    # Both lists have the same places, as a surrogate keeps title and word count.
    is_person = F.lit(f"^(?:{PATTERNS['person']})$")
    rows = rows.withColumn("_people", F.filter(F.arrays_zip("_hits", "_new"), lambda p: F.rlike(p["_hits"], is_person)))
    rows = rows.withColumn("_names", _names(F.col("_people._hits"))).withColumn(
        "_new_names", _names(F.col("_people._new")))
    parts = F.split("text", ANY, -1)
    named = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("_names", "|"), F.lit(r")(?![\p{L}\p{N}])"))

    def mentions(part: Column) -> Column:
        return F.regexp_extract_all(part, named, F.lit(0))

    def renamed(part: Column) -> Column:
        between = F.split(part, named, -1)
        return F.concat(between[0], F.array_join(F.transform(mentions(part), lambda m, i: F.concat(
            F.get("_new_names", (F.array_position("_names", m) - 1).cast("int")), F.get(between, i + 1))), ""))

    has_names = F.size("_names") > 0
    rows = rows.withColumn("_parts", F.when(F.size("_hits") > 0, parts))
    rows = rows.withColumn("_mentions", F.when(has_names, F.aggregate(
        "_parts", F.lit(0), lambda n, p: n + F.size(mentions(p)))).otherwise(0))
    rows = rows.withColumn("_parts", F.when(has_names, F.transform("_parts", renamed)).otherwise(F.col("_parts")))
    replaced = F.concat(F.col("_parts")[0], F.array_join(F.transform(
        "_new", lambda new, i: F.concat(new, F.get("_parts", i + 1))), ""))
    return rows.select(*[F.when(F.size("_hits") > 0, replaced).otherwise(F.col("text")).alias("text")
                         if c == "text" else F.col(f"`{c}`") for c in kept],
                       (F.size("_hits") + F.col("_mentions")).alias("n_entities"))
