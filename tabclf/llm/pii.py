"""Personal data in texts replaced by consistent surrogates.

An entity is an e-mail address, network address, bank account, card, phone or social security number,
access token or a name after a title. Its surrogate is drawn from a keyed hash: the same entity gets the
same surrogate everywhere, and nobody without the key can tell which belongs to which. Digits stay
digits, letters stay letters of the same case, and names keep their script and the gender of their title.

Every word of a name has a surrogate of its own. So "Mrs. Ann Lee", a later "Ann Lee" and "Lee" still
name one person, and "Mr. Lee" her husband. Later mentions without a title are found by the words of the
names that the same text gives after titles.

Two entities could draw the same surrogate, or one that is itself an entity of the corpus. All
distinct entities are therefore checked, and those that lose draw again until every surrogate is
unique. Only these few exceptions have to be looked up when texts are rewritten; all others are
computed in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|Κυρία"
MALE = "Mr|Mister|Herr|Monsieur|Señor|Sr|Господин|Κύριος"
ANY_GENDER = "Dr|Doctor|Prof|Professor|Доктор|Профессор|Δρ"
TITLE = rf"(?:(?:{FEMALE}|{MALE}|{ANY_GENDER})\.? )++"
#: A word of a name, such as Anne-Marie or O'Brien, with any initials before it; a possessive ending stays out of it.
NAME = r"(?:\p{Lu}\. ?)*+\p{Lu}(?:\p{L}|['’-](?=\p{Lu}))++"
#: The kinds of entities that are names.
NAMES = ("female", "male", "person")
#: Stands around matches while a text is cut; texts that hold it themselves are cut in a slower way.
MARK = "\uFFFF"
#: The country part of a phone number, which stays: calling codes of one and two digits, or else three.
CALLING_CODE = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
#: What may stand between the digits of an international number: brackets only among the first eight,
#: so that a remark after the number stays out of it.
SPACE = r"[ \u00A0\u202F]"
EARLY_GAP = rf"(?:\.|\)?{SPACE}?(?:[-–/(]{SPACE}?)?)"
GAP = rf"(?:{SPACE}|[.–/-])?"
ENTITY = "|".join(
    (
        r"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9._%+-]{0,255}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,5}\.[A-Za-z]{2,24}",
        r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
        r"(?<![A-Za-z0-9])(?=[A-Za-z]{0,40}\d)[A-Fa-f0-9]{32,}+(?![A-Za-z0-9])",
        r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        r"(?<![\w:.])(?:[A-Fa-f0-9]{1,4}:){7}[A-Fa-f0-9]{1,4}(?![\w:])",
        r"(?<![\w:.])(?=[A-Fa-f:]{0,30}\d)(?:[A-Fa-f0-9]{1,4}:){1,6}(?::[A-Fa-f0-9]{1,4}){1,6}(?![\w:])",
        r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
        r"(?<!\d)(?:\d{4}[ -]){3}\d{4}(?!\d)",
        r"(?<!\d)\d{13,19}(?!\d)",
        r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{4}(?!\d)",
        rf"(?<![\d+])\+\(?\d(?:{EARLY_GAP}\d){{7}}(?:{GAP}\d){{0,7}}(?!\d)",
        rf"(?<!\p{{L}}){TITLE}{NAME}(?: {NAME})*+",
    )
)

#: Syllables of made-up names by script: beginnings, vowels, and male, female and other endings.
SYLLABLES = {
    "latin": ("b d f g k l m n p r s t v", "a e i o u", "an er is ol un", "a ia ina ella", "e i o u"),
    "cyrillic": ("б в г д к л м н п р с т", "а е и о у", "ан ер ив ол ун", "а ия ина ова", "е и о у"),
    "greek": ("β γ δ κ λ μ ν π ρ σ τ φ", "α ε ι ο", "ος ης ων ας", "α ια η ινα", "ε ι ο υ"),
}


def _draw(digest: Column, at: Column | int, below: Column | int) -> Column:
    """A number below ``below`` from the digest's hexadecimal digits at ``at``."""
    return F.conv(F.substring(digest, at, 4), 16, 10).cast("int") % below


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _cut(text: Column, pattern: Column) -> Column:
    """The text in pieces: what is between matches at even places, the matches at odd ones."""
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), lambda a, b: F.array(a, b))
    slow = F.flatten(pairs)
    marked = F.regexp_replace(text, pattern, F.lit(f"{MARK}$0{MARK}"))
    return F.when(text.contains(MARK), F.slice(slow, 1, F.size(slow) - 1)).otherwise(F.split(marked, MARK, -1))


def _parts(entity: Column) -> Column:
    """What an entity is, what stays before it, what is replaced, and what stays after it."""
    title = F.regexp_extract(entity, rf"^{TITLE}", 0)
    before = F.when(title != "", title).otherwise(F.regexp_extract(entity, rf"^{CALLING_CODE}", 0))
    after = F.regexp_extract(entity, r"(?<=@.{1,400})\.[A-Za-z]+$", 0)
    core = F.substring(entity, F.length(before) + 1, F.length(entity) - F.length(before) - F.length(after))
    kind = (
        F.when(entity.contains("@"), "email")
        .when(entity.rlike(r"^\d+(\.\d+){3}$"), "address")
        .when(title == "", "code")
        .when(title.rlike(rf"(?<!\p{{L}})(?:{FEMALE})(?!\p{{L}})"), "female")
        .when(title.rlike(rf"(?<!\p{{L}})(?:{MALE})(?!\p{{L}})"), "male")
        .otherwise("person")
    )
    return F.struct(kind.alias("kind"), before.alias("before"), core.alias("core"), after.alias("after"))


def _words(name: Column) -> Column:
    """The words of a name and, between them, what separates them."""
    return F.split(name, r"(?<=[ .-])|(?=[ .-])")


def _cores(e: Column) -> Column:
    """What has a surrogate of its own: each word of a name but initials, or the whole of other entities."""
    return F.when(e["kind"].isin(*NAMES), F.filter(_words(e["core"]), lambda w: F.length(w) > 1)).otherwise(F.array(e["core"]))


def _name(core: Column, digest: Column, kind: Column) -> Column:
    """A made-up word in the script of a name's word, with an ending of its gender."""

    def word(script: str) -> Column:
        starts, vowels, male, female, other = (F.array(*map(F.lit, s.split())) for s in SYLLABLES[script])
        pick = lambda table, at: F.get(table, _draw(digest, at, F.size(table)))
        made = F.concat(pick(starts, 1), pick(vowels, 5), pick(starts, 9), pick(vowels, 13), pick(starts, 17))
        ending = F.when(kind == "female", pick(female, 21)).when(kind == "male", pick(male, 21)).otherwise(pick(other, 21))
        return F.initcap(F.concat(made, ending))

    return F.when(core.rlike(r"\p{IsCyrillic}"), word("cyrillic")).when(core.rlike(r"\p{IsGreek}"), word("greek")).otherwise(word("latin"))


def surrogate(kind: Column, core: Column, attempt: Column, key: str) -> Column:
    """The ``attempt``-th surrogate of an entity. Every 16 attempts it grows by a digit, so that a
    format with few possible values cannot run out."""
    longer = F.concat(core, F.repeat(F.lit("0"), F.floor(attempt / 16).cast("int")))

    def made(digest: Column) -> Column:
        def drawn(letter: Column, place: Column) -> Column:
            n = lambda below: _draw(digest, place % 120 + 1, below)
            hexadecimal = core.rlike("^[A-Fa-f0-9:]+$")
            small = F.char(F.lit(97) + n(F.when(hexadecimal, 6).otherwise(26)))
            return F.when(letter.rlike("[0-9]"), n(10).cast("string")).when(letter.rlike("[a-z]"), small).when(letter.rlike("[A-Z]"), F.upper(small)).otherwise(letter)

        address = F.concat_ws(".", *(_draw(digest, 4 * k + 1, 256).cast("string") for k in range(4)))
        return (
            F.when(kind == "address", F.concat(address, F.repeat(F.lit("0"), F.floor(attempt / 16).cast("int"))))
            .when(kind.isin(*NAMES), F.concat(_name(core, digest, kind), F.repeat(F.lit("a"), F.floor(attempt / 16).cast("int"))))
            .otherwise(F.array_join(F.transform(F.split(longer, ""), drawn), ""))
        )

    return _with(F.sha2(F.concat_ws("|", F.lit(key), kind, F.lower(core), attempt.cast("string")), 512), made)


def entities(docs: DataFrame) -> DataFrame:
    """``(doc_id, kind, core)`` for every distinct entity of every document, in small letters; names by word."""
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))).alias("entity"))
    parts = found.select("doc_id", _parts(F.col("entity")).alias("e"))
    return parts.select("doc_id", "e.kind", F.explode(_cores(F.col("e"))).alias("core")).select("doc_id", "kind", F.lower("core").alias("core")).distinct()


def repeated_draws(found: DataFrame, key: str) -> DataFrame:
    """``(kind, core, attempt)`` of the entities whose first surrogate is not theirs to keep.

    A surrogate belongs to the real entity of that spelling, then to the earliest attempt, then to
    the first entity by spelling; the others try again. The loop ends when nobody loses.
    """
    real = found.select("kind", "core").distinct().checkpoint()
    blocked = real.select("kind", "core", F.lit(-1).alias("attempt"), F.col("core").alias("made"))
    drawn = real.withColumn("attempt", F.lit(0))
    while True:
        drawn = drawn.select("kind", "core", "attempt", F.lower(surrogate(F.col("kind"), F.col("core"), F.col("attempt"), key)).alias("made")).checkpoint()
        order = F.struct("attempt", "core", "kind")
        # Names of all genders share one set of surrogates.
        sort = F.when(F.col("kind").isin(*NAMES), "name").otherwise(F.col("kind")).alias("sort")
        owners = blocked.unionByName(drawn).groupBy(sort, "made").agg(F.min(order).alias("owner"), F.count(F.lit(1)).alias("n"))
        lost = drawn.select("*", sort).join(owners.where("n > 1"), ["sort", "made"]).where(order != F.col("owner")).select("kind", "core", F.lit(1).alias("again")).checkpoint()
        if lost.isEmpty():
            return drawn.where("attempt > 0").select("kind", "core", "attempt")
        drawn = drawn.drop("made").join(lost, ["kind", "core"], "left").select(
            "kind", "core", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")
        )


def replace_entities(docs: DataFrame, key: str, broadcast_rows: int = 100_000) -> DataFrame:
    """``(doc_id, text, n_replaced)``: every whole text with its entities replaced.

    One row per input row. Null texts stay null and texts without entities stay as they are, both
    with 0 replacements. People are found by a title before their name. From then on each word of that
    name counts as a mention anywhere in the same text, when it is a whole word with a capital; a name
    that is also a common word ("Mr. White") therefore replaces that word too. A mention without a title
    takes the gender of the first title that has one. Other columns are ignored.
    """
    found = entities(docs).checkpoint()
    again = repeated_draws(found, key)
    tries = (
        found.join(again, ["kind", "core"])
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_set(F.struct(F.concat_ws("|", "kind", "core"), "attempt"))).alias("attempts"))
        .withColumnRenamed("doc_id", "of")
        .checkpoint()
    )
    rows = docs.select("doc_id", "text")
    n = tries.count()
    if n:
        side = F.broadcast(tries) if n <= broadcast_rows else tries
        rows = rows.join(side, F.col("doc_id").eqNullSafe(F.col("of")), "left").drop("of")
    else:
        rows = rows.withColumn("attempts", F.lit(None).cast("map<string,int>"))

    def made(kind: Column, core: Column) -> Column:
        attempt = F.coalesce(F.element_at("attempts", F.concat_ws("|", kind, F.lower(core))), F.lit(0))
        return surrogate(kind, core, attempt, key)

    def named(word: Column, kind: Column) -> Column:
        known = F.filter("known", lambda k: (k["word"] == F.lower(word)) & (k["kind"] != "person"))
        gender = F.when(kind != "person", kind).otherwise(F.coalesce(F.get(known, F.lit(0))["kind"], kind))
        written = lambda new: F.when(F.length(word) == 1, F.substring(new, 1, 1)).when(word == F.upper(word), F.upper(new)).otherwise(new)
        return F.when(word.rlike("^[ .-]?$"), word).otherwise(_with(_with(gender, lambda g: made(g, word)), written))

    def replaced(e: Column) -> Column:
        name = F.array_join(F.transform(_words(e["core"]), lambda w: named(w, e["kind"])), "")
        return F.concat(e["before"], F.when(e["kind"].isin(*NAMES), name).otherwise(made(e["kind"], e["core"])), e["after"])

    odd = lambda _, k: k % 2 == 1
    cut = rows.withColumn("pieces", _cut(F.col("text"), F.lit(ENTITY)))
    cut = cut.withColumn("found", F.transform(F.filter("pieces", odd), _parts))
    people = F.filter("found", lambda e: e["kind"].isin(*NAMES))
    spelled = F.array_distinct(F.flatten(F.transform(people, _cores)))
    known = F.flatten(F.transform(people, lambda e: F.transform(_cores(e), lambda w: F.struct(F.lower(w).alias("word"), e["kind"].alias("kind")))))
    ways = F.array_distinct(F.flatten(F.transform(spelled, lambda w: F.array(w, F.upper(w), F.initcap(w)))))
    cut = cut.withColumn("known", F.array_distinct(known)).withColumn(
        "mention", F.when(F.size(spelled) > 0, F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(ways, "|"), F.lit(r")(?!\p{L})")))
    )
    # Between the entities, texts that name people are cut once more, at the later mentions.
    between = F.transform(F.filter("pieces", lambda _, k: k % 2 == 0), lambda t: F.when(F.col("mention").isNull(), F.array(t)).otherwise(_cut(t, F.col("mention"))))
    cut = cut.withColumn("between", between)
    plain = F.transform(
        "between", lambda t: F.array_join(F.transform(t, lambda w, k: F.when(k % 2 == 1, named(w, F.lit("person"))).otherwise(w)), "")
    )
    joined = F.array_join(F.flatten(F.zip_with(plain, F.transform("found", replaced), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    mentions = F.aggregate("between", F.lit(0), lambda n, t: n + F.floor(F.size(t) / 2).cast("int"))
    return cut.select(
        "doc_id",
        F.when(F.size("found") > 0, joined).otherwise(F.col("text")).alias("text"),
        F.when(F.size("found") > 0, F.size("found") + mentions).otherwise(0).alias("n_replaced"),
    )
