"""Replace personal data and secrets by keyed surrogates.

E-mail addresses, phone, card, account and social security numbers, IP
addresses, access tokens and titled names are replaced by invented ones of the
same kind.  A surrogate keeps the format: digits stay digits, letters keep their
case and script, punctuation stays; a name keeps the gender of its title, and
grows by a letter each time it is drawn again, so short names don't run out.  It
depends on a secret key and on the entity without case, spaces and dashes, so
all mentions of one entity get the same surrogate in every document.

Each word of a name has a surrogate of its own.  "Mr. John Smith" and a later
"Mr. Smith" therefore still share their surname, and so does a plain "Smith": words
that a title introduces as a name are replaced in all of that text.

Surrogates of all entities are checked against each other and against the
entities of the corpus; one that is taken is drawn again until none is left, so
different entities stay different.  All steps are built-in Spark expressions.

Defined results: null and empty texts, and texts without personal data, stay as
they are; equal texts get equal results; other columns are kept, but ``n_chars``,
where there is one, follows the new text.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from otifkit.llm.tables import corpus_table
from otifkit.session import shared_dir

KEY = "change-me"
LATIN, CYRILLIC, GREEK = "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя", "αβγδεζηθικλμνξοπρστυφχψω"
MALE = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Κύριος"]
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Κυρία"]
#: Patterns by kind; the first that matches at a place wins.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+\-])[\p{L}\p{N}._%+\-]++@(?:[\p{L}\p{N}\-]++\.)+\p{L}{2,}",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "phone": r"(?<![\d\p{L}])(?:\+\d{1,3}[ .\-]?)?(?:\(\d{2,4}\)|\d{3})[ .\-]?\d{3}[ .\-]\d{4}(?!\d)",
    "international": r"(?<![\p{L}\d])\+\d(?:[ .\-/()]{0,2}\d){7,14}(?!\d)",
    "social": r"(?<![\d\-])\d{3}-\d{2}-\d{4}(?![\d\-])",
    "account": r"(?<![\p{L}\d])[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\d])",
    "card": r"(?<![\d\p{L}])(?:\d[ \-]?){12,18}\d(?![\d\p{L}])",
    # A trunk or exit prefix; not a date, nor digits behind a decimal point or a date's dash.
    "national": r"(?<![\p{L}\d])(?<!\d[.,:/\-])(?!\d\d([./\-])\d\d\1(?:19|20)\d\d(?!\d))00?[1-9](?:[ .\-/()]{0,2}\d){7,13}(?!\d)",
    "secret": r"(?<![\p{L}\p{N}_\-])(?=[A-Za-z_\-]*+\d)(?=[\d_\-]*+[A-Za-z])[A-Za-z\d_\-]{24,}+(?![\p{L}\p{N}])",
    "person": rf"(?<!\p{{L}})(?:{'|'.join(MALE + FEMALE)})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?",
}
ANY = "|".join(PATTERNS.values())
TITLE = rf"^(?:{'|'.join(MALE + FEMALE)})\.? "
#: Titles that stand for a name's gender while its surrogate is drawn.
HE, SHE = "Mr. ", "Mrs. "


def same_entity(entity: Column) -> Column:
    """The entity without case, spaces, dashes and brackets."""
    return F.lower(F.regexp_replace(entity, r"[\s()\-]", ""))


def surrogate(entity: Column, attempt: Column, key: str = KEY) -> Column:
    """An invented entity of the same kind and format."""
    stream = F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), same_entity(entity)), 512)
    title = F.regexp_extract(entity, TITLE, 0)
    hexadecimal = entity.rlike(r"^(?:[0-9a-f]{24,}|[0-9A-F]{24,})$")
    is_ip = entity.rlike(r"^(?:\d{1,3}\.){3}\d{1,3}$")

    def draw(i: Column, n) -> Column:
        pair = F.substring(stream, (i % 31) * 4 + 1, F.lit(4))
        return (F.conv(pair, 16, 10).cast("int") + i.cast("int")) % n

    def pick(i: Column, letters: str, size: Column | None = None) -> Column:
        return F.substring(F.lit(letters), draw(i, F.lit(len(letters)) if size is None else size) + 1, F.lit(1))

    def replace(c: Column, i: Column) -> Column:
        low = F.lower(c)
        new = F.when(c.between("0", "9"), pick(i, "0123456789"))
        new = new.when(low.between("a", "z"), pick(i, LATIN, F.when(hexadecimal, F.lit(6)).otherwise(F.lit(26))))
        new = new.when(low.between("а", "я"), pick(i, CYRILLIC)).when(low.between("α", "ω"), pick(i, GREEK))
        new = new.when(low.rlike(r"\p{L}"), pick(i, LATIN)).otherwise(c)
        return F.when(c != low, F.upper(new)).otherwise(new)

    def letters(text: Column, shift: int = 0) -> Column:
        return F.concat_ws("", F.transform(F.split(text, ""), lambda c, i: replace(c, i + shift)))

    octets = F.concat_ws(".", F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (draw(i, F.lit(223)) + 1).cast("string")))
    domain_end = F.regexp_extract(entity, r"\.\p{L}{2,}$", 0)
    country = F.regexp_extract(entity, r"^(?:\+\d{1,3}(?=[ .\-(])|[A-Z]{2}(?=\d{2}))", 0)
    after = lambda head: F.substring(entity, F.length(head) + 1, F.length(entity))
    before = lambda tail: F.substring(entity, F.lit(1), F.length(entity) - F.length(tail))
    ending = F.when(title.rlike(r"^(?:" + "|".join(FEMALE) + r")\b"), F.lit("a")).otherwise(F.lit("o"))
    ending = F.when(entity.rlike(r"\p{IsCyrillic}"), F.translate(ending, "ao", "ао")).when(entity.rlike(r"\p{IsGreek}"), F.translate(ending, "ao", "αο")).otherwise(ending)
    own_letter = lambda i: F.when(entity.rlike(r"\p{IsCyrillic}"), pick(i, CYRILLIC)).when(entity.rlike(r"\p{IsGreek}"), pick(i, GREEK)).otherwise(pick(i, LATIN))
    added = F.when(attempt > 0, F.concat_ws("", F.transform(F.sequence(F.lit(1), attempt), lambda i: own_letter(i + 15)))).otherwise(F.lit(""))
    name = F.concat(title, letters(F.regexp_replace(after(title), r"\p{Ll}(?= |$)", ""), 3), added, ending)
    return (
        F.when(title != "", name).when(is_ip, octets)
        .when(entity.contains("@"), F.concat(letters(before(domain_end)), domain_end))
        .otherwise(F.concat(country, letters(after(country))))
    )


def may_be_private(text: Column) -> Column:
    """Whether a text has a digit, an @ or a title: every pattern needs one of them, and most texts lack all."""
    return reduce(or_, [text.contains(title) for title in MALE + FEMALE], text.rlike(r"[\d@]"))


def entities(text: Column) -> Column:
    """All personal data of a text, in order."""
    return F.when(may_be_private(text), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))


def introduced_names(text: Column, titles: list[str]) -> Column:
    """The words that follow these titles as names."""
    named = F.regexp_extract_all(text, F.lit(PATTERNS["person"].replace("|".join(MALE + FEMALE), "|".join(titles))), F.lit(0))
    return F.array_distinct(F.flatten(F.transform(named, lambda name: F.split(F.regexp_replace(name, TITLE, ""), " "))))


def with_names(names: Column) -> Column:
    """The pattern of all personal data and of these names as plain words."""
    return F.concat(F.lit(ANY + r"|(?<!\p{L})(?:"), F.concat_ws("|", names), F.lit(r")(?!\p{L})"))


def drawn_entities(mention: Column, men: Column, women: Column) -> Column:
    """What surrogates are drawn for: each word of a name, behind a title of its gender, or else the whole mention."""
    title = F.regexp_extract(mention, TITLE, 0)
    woman = F.when(title != "", title.rlike(r"^(?:" + "|".join(FEMALE) + r")\b")).otherwise(F.array_contains(women, mention) & ~F.array_contains(men, mention))
    is_name = (title != "") | F.array_contains(men, mention) | F.array_contains(women, mention)
    words = F.transform(F.split(F.regexp_replace(mention, TITLE, ""), " "), lambda word: F.concat(F.when(woman, F.lit(SHE)).otherwise(F.lit(HE)), word))
    return F.struct(title.alias("title"), is_name.alias("is_name"), F.when(is_name, words).otherwise(F.array(mention)).alias("entities"))


def distinct_surrogates(found: DataFrame, key: str = KEY, max_rounds: int = 50) -> DataFrame:
    """(same, attempt): for every entity the first draw that no other entity has or gets.

    ``found`` has a column ``entity``.  One spelling stands for an entity here.
    A round is a join and an aggregation over entities; it ends when no draw is taken.
    """
    shared_dir(found.sparkSession)
    known = found.groupBy(same_entity(F.col("entity")).alias("same")).agg(F.min("entity").alias("entity")).withColumn("attempt", F.lit(0))
    for _ in range(max_rounds):
        known = known.checkpoint()
        drawn = known.withColumn("new", same_entity(surrogate(F.col("entity"), F.col("attempt"), key)))
        owners = drawn.groupBy("new").agg(F.min("same").alias("owner"), F.count(F.lit(1)).alias("n"))
        real = known.select(F.col("same").alias("new"), F.lit(True).alias("real"))
        taken = owners.join(real, "new", "left").where((F.col("n") > 1) | F.col("real")).select("new", F.when(F.col("real").isNull(), F.col("owner")).alias("keeps"))
        if taken.isEmpty():
            return known.select("same", "attempt")
        clash = F.col("clash") & ~F.coalesce(F.col("same") == F.col("keeps"), F.lit(False))
        known = drawn.join(taken.withColumn("clash", F.lit(True)), "new", "left").select(
            "same", "entity", (F.col("attempt") + F.coalesce(clash, F.lit(False)).cast("int")).alias("attempt")
        )
    raise RuntimeError(f"surrogates still clash after {max_rounds} rounds")


def replace_personal_data(docs: DataFrame, key: str = KEY) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced``, in place of an input column of that name.

    Only texts with personal data are shuffled, next to their list of surrogates.
    """
    docs = docs.drop("n_replaced")
    found = docs.withColumn("_found", entities(F.col("text")))
    clean = F.coalesce(F.size("_found") <= 0, F.lit(True))
    named = F.exists("_found", lambda mention: mention.rlike(TITLE))
    names = lambda titles: F.when(named, introduced_names(F.col("text"), titles)).otherwise(F.array().cast("array<string>"))
    hits = found.where(~clean).withColumn("_text", F.sha2("text", 256)).withColumn("_men", names(MALE)).withColumn("_women", names(FEMALE))
    # Few texts name anyone, so only they pay for a pattern of their own.
    own_pattern, has_names = with_names(F.array_union("_men", "_women")), F.size("_men") + F.size("_women") > 0
    hits = hits.withColumn("_found", F.when(has_names, F.regexp_extract_all("text", own_pattern, F.lit(0))).otherwise(F.col("_found")))
    drawn = F.transform("_found", lambda mention: drawn_entities(mention, F.col("_men"), F.col("_women")))
    mentions = hits.select("_text", drawn.alias("_drawn")).groupBy("_text").agg(F.first("_drawn").alias("_drawn"))
    mentions = mentions.select("_text", F.posexplode("_drawn").alias("at", "mention"))
    mentions = mentions.select("_text", "at", "mention.title", "mention.is_name", F.posexplode("mention.entities").alias("word", "entity"))
    mentions = mentions.checkpoint() if shared_dir(docs.sparkSession) else mentions
    chosen = distinct_surrogates(mentions.select("entity"), key)
    chosen = mentions.withColumn("same", same_entity(F.col("entity"))).join(chosen, "same")
    new = surrogate(F.col("entity"), F.col("attempt"), key)
    new = F.when(F.col("is_name"), F.regexp_replace(new, TITLE, "")).otherwise(new)
    words = chosen.groupBy("_text", "at", "title").agg(F.array_sort(F.collect_list(F.struct("word", new.alias("new")))).alias("words"))
    whole = F.concat("title", F.concat_ws(" ", F.transform("words", lambda w: w["new"])))
    lists = words.select("_text", F.struct("at", whole.alias("new")).alias("_new")).groupBy("_text").agg(F.transform(F.array_sort(F.collect_list("_new")), lambda x: x["new"]).alias("_new"))
    between = F.when(has_names, F.split("text", own_pattern, -1)).otherwise(F.split("text", ANY, -1))
    text = F.concat_ws("", F.zip_with(between, "_new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))))
    changed = hits.join(lists, "_text").withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    kept = found.where(clean).select(*docs.columns, F.lit(0).alias("n_replaced"))
    return kept.unionByName(changed.select(*docs.columns, F.size("_new").alias("n_replaced")))


def private_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return replace_personal_data(corpus_table(spark, sf_dir, "documents"))
