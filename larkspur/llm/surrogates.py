"""Personal data replaced by surrogates of the same kind, shape and script.

The same value under the same key always gets the same surrogate, so mentions of one person or
account still agree across the corpus, and different values never share one. Letters turn into
letters of the same alphabet and case, digits into digits. Each part of a name has its own surrogate
and is replaced wherever the document mentions it, with or without a title. Its last letter, which
shows the gender in many languages, and titles stay. Where a shape has too few values, surrogates
are longer than what they replace.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from larkspur.session import cut_lineage

#: Kinds of personal data and their patterns, the more specific first. A secret goes before what it may
#: contain and reaches to its end; masks without letters and digits are none.
PATTERNS = {
    "secret": r"(?<=password=)(?=[^\s]*[\p{L}\p{N}])[^\s]{4,}|(?<=token = \")(?=[^\"\s]*[\p{L}\p{N}])[^\"\s]{8,}"
              r"|(?<=[=:\"' ])(?=[^\s\"',;]{0,99}\d)(?<=(?i:(?:api|secret|access|auth|private)[_-]?(?:key|token)|passwd|pwd)[\"']? ?[=:] ?[\"']?)"
              r"[^\s\"',;]{8,}"
              r"|(?=[egsx])(?<![\p{L}\p{N}])(?:gh[opsu]_\w{36,}|sk-[\w-]{20,}|xox[abprs]-[\w-]{10,}|eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]+)",
    "email": r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9.-]{1,190}\.[A-Za-z]{2,24}",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    "address": r"(?=\d)(?<![\d.vV])(?<!(?i:version|release) )(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<!\d)[3-6]\d{3}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,4}(?!\d)",
    "identity": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "key": r"(?<![A-Z0-9])AKIA[A-Z0-9]{16}(?![A-Z0-9])",
    "name": r"(?<=\b(?:Mr|Mrs|Ms|Herr|Frau|Mme|Sra|Sr)\.? )\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
}
UNTITLED = "|".join(pattern for name, pattern in PATTERNS.items() if name != "name")
#: Letters that stand in for each other; an upper and a lower set of one alphabet keep the same order.
ALPHABETS = ["0123456789", "aeiou", "AEIOU", "bcdfghjklmnpqrstvwxyz", "BCDFGHJKLMNPQRSTVWXYZ", "äëïöü", "ÄËÏÖÜ",
             "áéíóú", "ÁÉÍÓÚ", "аеиоуя", "АЕИОУЯ", "бвгджзклмнпрстфхцчш", "БВГДЖЗКЛМНПРСТФХЦЧШ",
             "αεηιου", "ΑΕΗΙΟΥ", "βγδζθκλμνξπρστφχψ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ"]
LETTERS = "".join(ALPHABETS)
#: What stands before a secret, what numbers of any kind hold, and titles: without them the patterns can't match. They begin
#: with characters that most texts have few of, so they are found much faster.
BEFORE_SECRET = r"[=:_J-](?<=(?i:key|token|passwd|pwd|password)[\"']? ?[=:]|gh[opsu]_|sk-|xox[abprs]-|eyJ)"
NUMBER = r"\d(?:\d{3}[ -]?\d{4}|\d\d-\d\d-\d|\d?\d?\.\d{1,3}\.\d)"
TITLE = r"[MHFS](?:rs?|s|me|err|rau|ra)\.? \p{Lu}\p{Ll}"
#: Draws of a value's own shape before longer ones.
SHORT_DRAWS = 5


def holds_any(text: Column) -> Column:
    """Whether a text holds personal data of any kind; each pattern is tried only where a part that it can't do without occurs."""
    found = lambda *names: text.rlike("|".join(PATTERNS[name] for name in names))
    return ((text.contains("@") & found("email")) | (text.contains("+") & found("phone")) | (text.contains("AKIA") & found("key"))
            | (text.rlike(NUMBER) & found("address", "card", "identity")) | (text.rlike(TITLE) & found("name"))
            | (text.rlike(BEFORE_SECRET) & found("secret")))


def personal(text: Column) -> Column:
    """The pattern of all personal data in a text, with the parts of the names that follow a title in it."""
    names = F.regexp_extract_all(text, F.lit(f"({PATTERNS['name']})"), F.lit(1))
    parts = F.array_distinct(F.split(F.array_join(names, " "), " "))
    return F.when(F.size(names) > 0, F.concat(
        F.lit(UNTITLED + r"|(?<!\p{L})(?:"), F.array_join(parts, "|"), F.lit(r")(?!\p{Ll})"))).otherwise(F.lit(UNTITLED))


def kind(value: Column) -> Column:
    """Which pattern a found value belongs to."""
    tests = [F.when(value.contains("@") & value.rlike(f"^(?:{PATTERNS['email']})$"), F.lit("email"))]
    for name in ("phone", "address", "card", "identity", "key"):
        tests.append(F.when(value.rlike(f"^(?:{PATTERNS[name]})$"), F.lit(name)))
    return F.coalesce(*tests, F.when(value.rlike(r"^\p{Lu}\p{Ll}+$"), F.lit("name")), F.lit("secret"))


def checked(value: Column) -> Column:
    """Whether a found value is what its pattern stands for: the digits of a card end in a check digit."""
    digits = F.reverse(F.split(F.regexp_replace(value, "[ -]", ""), ""))
    parts = F.transform(digits, lambda digit, place: F.when(place % 2 == 0, digit.cast("int")).otherwise(
        digit.cast("int") * 2 - F.when(digit > "4", 9).otherwise(0)))
    total = F.aggregate(parts, F.lit(0), lambda total, part: total + part)
    return F.when(value.rlike(f"^(?:{PATTERNS['card']})$"), total % 10 == 0).otherwise(True)


def _turned(letter: Column, place: Column, seed: Column) -> Column:
    """Another letter of the same alphabet, chosen by the seed and the place."""
    draw = F.xxhash64(seed, place)
    return reduce(lambda other, alphabet: F.when(
        F.lit(alphabet).contains(letter),
        F.substring(F.lit(alphabet), F.pmod(draw, F.lit(len(alphabet))).cast("int") + 1, F.lit(1))).otherwise(other),
        reversed(ALPHABETS), letter)


def _longer(kind: Column, value: Column, more: Column) -> Column:
    """The value with ``more`` further syllables, and with Latin letters for those that have no stand-in."""
    for letters, other in ((r"\p{Lu}", "B"), (r"\p{L}", "b"), (r"\p{N}", "0")):
        value = F.regexp_replace(value, f"[{letters}&&[^{LETTERS}]]", other)
    return (F.when(kind == "name", F.concat(value, F.repeat(F.lower(value), more)))
            .when(kind == "email", F.concat(F.repeat(F.lit("ab"), more), value))
            .when(kind == "secret", F.concat(value, F.repeat(F.lit("ab"), more))).otherwise(value))


def surrogate(kind: Column, value: Column, key: str, attempt: Column) -> Column:
    """A value of the same shape from a keyed hash; ``attempt`` gives further ones, after a few also longer ones.

    The top-level domain of an address, a country code, the first four characters of a key and the last
    letter of a name stay. Parts of network addresses stay below 224.
    """
    seed = F.sha2(F.concat_ws("\n", F.lit(key), kind, F.lower(value), attempt.cast("string")), 256)
    value = F.when(attempt < SHORT_DRAWS, value).otherwise(_longer(kind, value, attempt - SHORT_DRAWS + 1))
    length = F.length(value)
    first = F.when(kind == "key", 4).when(kind == "phone", F.length(F.regexp_extract(value, r"^\+\d{1,3}", 0))).otherwise(0)
    last = F.when(kind == "email", length - F.length(F.regexp_extract(value, r"\.[A-Za-z]+$", 0))).when(
        kind == "name", length - 1).otherwise(length)
    letters = F.transform(F.split(value, ""), lambda letter, place: F.when(
        (place >= first) & (place < last), _turned(letter, place, seed)).otherwise(letter))
    parts = F.transform(F.sequence(F.lit(1), F.lit(4)), lambda place: (F.pmod(F.xxhash64(seed, place), F.lit(223)) + 1).cast("string"))
    return F.when(kind == "address", F.array_join(parts, ".")).otherwise(F.array_join(letters, ""))


def surrogate_table(values: DataFrame, key: str, max_attempts: int = 20) -> DataFrame:
    """``value``, ``kind`` and ``surrogate`` of each distinct value.

    A surrogate that two values share, or that is itself a value of the corpus, is drawn anew for all
    but the first of them, from a larger space each time once its own shape seems used up.
    """
    values = cut_lineage(values.select("value").distinct().withColumn("kind", kind(F.col("value"))).withColumn("attempt", F.lit(0)))
    for _ in range(max_attempts):
        drawn = values.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), key, F.col("attempt")))
        owners = drawn.groupBy("surrogate").agg(F.min(F.struct("attempt", "value")).alias("owner"), F.count("*").alias("sharing"))
        real = values.select(F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        clashes = owners.join(real, "surrogate", "left").where("sharing > 1 or real")
        taken = cut_lineage(drawn.join(clashes, "surrogate").where("real or value <> owner.value").select("value", F.lit(1).alias("again")))
        if taken.isEmpty():
            return drawn.drop("attempt")
        values = cut_lineage(values.join(taken, "value", "left").select(
            "value", "kind", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")))
    raise ValueError("some values have no free surrogate")


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """The documents with surrogates in ``text``; other columns and clean texts stay as they are.

    Equal texts are worked on once, and texts without personal data pass by the join. Null texts stay null; an empty table gives
    an empty result.
    """
    concerned = F.coalesce(holds_any(F.col("text")), F.lit(False))
    found = cut_lineage(documents.select("text").where(concerned).select(
        F.sha2("text", 256).alias("digest"),
        F.regexp_extract_all("text", F.concat(F.lit("("), personal(F.col("text")), F.lit(")")), F.lit(1)).alias("values"))
        .dropDuplicates(["digest"]))
    mentions = found.select("digest", F.posexplode("values").alias("place", "value"))
    table = surrogate_table(mentions.where(checked(F.col("value"))), key)
    replaced = (mentions.join(table, "value", "left").groupBy("digest")
                .agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("surrogate", "value").alias("surrogate")))).alias("found")))
    between = F.split("row.text", personal(F.col("row.text")), -1)
    text = F.array_join(F.transform(between, lambda part, place: F.concat(
        part, F.coalesce(F.get(F.col("found.surrogate"), place), F.lit("")))), "")
    joined = documents.where(concerned).select(F.struct("*").alias("row"), F.sha2("text", 256).alias("digest")).join(replaced, "digest", "left")
    changed = joined.select(*[F.when(F.col("found").isNull(), F.col("row.text")).otherwise(text).alias(name) if name == "text"
                              else F.col("row").getField(name).alias(name) for name in documents.columns])
    return changed.union(documents.where(~concerned))
