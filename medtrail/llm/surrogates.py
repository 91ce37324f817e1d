"""Replace personal data by made-up values of the same kind.

Mail addresses, phone and card numbers, IP addresses, secrets and names after a title are
found by pattern, and such names again where the same text has them without a title. Each
value gets a surrogate from a keyed hash, so the same value has the same surrogate in every
document, and nobody without the key can tell which. Surrogates keep the form: digits stay
digits, letters keep their case, and names keep their script, title and gender.

Names are replaced part by part, so that ``Dr Jean-Paul Sartre``, ``SARTRE`` and ``Jean Sartre``
still belong together. Surnames have one surrogate everywhere, given names one for each
surname and gender. Particles such as "van" stay. Values whose surrogates collide, or equal a
real value, draw again until all are distinct. Everything is a built-in DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medtrail.llm.storage import stored



def _titles(*words: str) -> str:
    return "|".join(dict.fromkeys(form for word in words for form in (word, word.capitalize(), word.upper())))


MEN = _titles("Mr", "Sir", "Herr", "Monsieur", "Señor", "господин")
WOMEN = _titles("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "госпожа")
EITHER = _titles("Dr", "Doctor", "Doktor", "Prof", "Professor", "доктор", "профессор")
TITLE = rf"(?:(?:{MEN}|{WOMEN}|{EITHER})\.? )+"
WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{L}+(?:['’-]\p{Lu}\p{L}+)*"
PARTICLES = "van|von|der|den|de|del|da|di|du|la|le|bin"
KINDS = (
    ("mail", r"[\p{L}0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    ("phone", r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}|\b\d{3}[.-]\d{3}[.-]\d{4}\b"),
    ("ip", r"\b\d{1,3}(?:\.\d{1,3}){3}\b"),
    ("card", r"\b\d{4}(?:[ -]?\d{4}){3}\b"),
    ("secret", r"\b(?=[a-fA-F]*[0-9])[0-9a-fA-F]{16,}\b"),
    ("name", rf"(?<!\p{{L}}){TITLE}(?:(?:{WORD}|\p{{Lu}}\.) ){{0,2}}(?:(?:{PARTICLES}) ){{0,2}}{WORD}"),
)
FOUND = "|".join(f"(?:{pattern})" for _, pattern in KINDS)
HEX = "0123456789abcdef"

GIVEN = {("man", "latin"): ("adam", "daniel", "felix", "martin", "oscar", "paul", "simon", "victor"),
         ("woman", "latin"): ("anna", "clara", "emma", "julia", "laura", "maria", "nora", "sofia"),
         ("man", "cyrillic"): ("антон", "виктор", "иван", "павел"), ("woman", "cyrillic"): ("анна", "вера", "мария", "нина")}
SYLLABLES = {"latin": "ba be bo da de do la le lo ma me mo ra re ro ta".split(),
             "cyrillic": "ба бе бо да де до ла ле ло ма ме мо ра ре ро та".split()}


def _bare(name: Column) -> Column:
    return F.regexp_replace(name, f"^{TITLE}", "")


def _surname(name: Column) -> Column:
    return F.element_at(F.split(name, " "), -1)


def _later_names(titled: Column) -> Column:
    """A pattern for ``titled`` names without their title: in full, as first and last word, or the surname, also in capitals."""
    bare = F.transform(titled, _bare)
    short = F.transform(bare, lambda name: F.concat_ws(" ", F.split(name, " ")[0], _surname(name)))
    forms = F.concat(bare, F.filter(short, lambda name: ~name.startswith(_surname(name))), F.transform(bare, _surname))
    forms = F.array_distinct(F.concat(forms, F.transform(forms, F.upper)))
    longest_first = F.array_sort(forms, lambda a, b: F.length(b) - F.length(a))
    return F.concat(F.lit(r"(?<!\p{L})(?:"), F.replace(F.array_join(longest_first, "|"), F.lit("."), F.lit(r"\.")), F.lit(r")(?!\p{L})"))


def _kind(value: Column) -> Column:
    out = F.lit("name")  # without a title
    for name, pattern in reversed(KINDS):
        out = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(out)
    return out


def _gender(value: Column, titled: Column) -> Column:
    """By the title of the name, or of the same name elsewhere in the text; else by the ending of the given name."""
    low = F.lower(_bare(value))
    same = F.filter(titled, lambda name: F.lower(name).endswith(F.concat(F.lit(" "), _surname(low)))
                    & F.contains(F.lower(name), F.concat(F.lit(" "), F.split(low, " ")[0])))
    title = F.concat_ws(" ", value, F.get(same, F.lit(0)))
    by_title = lambda titles: title.rlike(rf"(?<!\p{{L}})(?:{titles})\.? ")
    return F.when(by_title(WOMEN), "woman").when(by_title(MEN), "man").when(
        F.split(low, " ")[0].rlike("[aа]$"), "woman").otherwise("man")


def _parts(found: DataFrame) -> DataFrame:
    """Each found value in the parts that get a surrogate of their own.

    ``kind`` is null for a part that stays. ``tail`` is what follows the part within the value.
    """
    is_name, bare = F.col("kind") == "name", _bare(F.col("value"))
    words = F.when(is_name, F.regexp_extract_all(bare, F.lit("[^ -]+[ -]?"), F.lit(0))).otherwise(F.array("value"))
    found = found.select("_id", "_key", "at", "kind", F.lower(_surname(bare)).alias("surname"), _gender(F.col("value"), F.col("titled")).alias("gender"),
                         F.when(is_name, F.regexp_extract("value", f"^{TITLE}", 0)).otherwise("").alias("head"),
                         F.size(words).alias("n"), F.posexplode(words).alias("part", "word"))
    tail = F.when(is_name, F.regexp_extract("word", "[ .-]*$", 0)).otherwise("")
    given = F.col("part") < F.col("n") - F.size(F.split("surname", "-"))
    kind = F.when(~is_name | ~given, F.col("kind")).when(
        ~F.col("word").rlike(r"^\p{Ll}"), F.concat_ws(" ", F.lit("given"), "gender", "surname"))
    found = found.select("_id", "_key", "at", "head", "part", kind.alias("kind"), "word", tail.alias("tail"))
    found = found.withColumn("word", F.expr("left(word, length(word) - length(tail))"))
    return found.withColumn("core", F.lower("word"))


def _script(value: Column) -> Column:
    return F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")


def _surrogate(kind: Column, core: Column, attempt: Column, key: str) -> Column:
    """The surrogate of a core value, from a keyed hash of 64 hex digits."""
    code = F.sha2(F.concat_ws("\u0001", F.lit(key), kind, core, attempt.cast("string")), 256)
    code = F.repeat(code, F.ceil(F.length(core) / 64).cast("int") + 1)
    digits, letters = F.translate(code, "abcdef", "012345"), F.translate(code, HEX, "bcdfghjklmnprstv")
    pick = lambda stream, i: F.substring(stream, i, F.lit(1))
    char = lambda i: F.substring(core, i, F.lit(1))
    keep_form = F.array_join(F.transform(F.sequence(F.lit(1), F.length(core)), lambda i: F.when(
        (kind == "card") & (i == 1), char(i)).when(char(i).rlike("[0-9]"), pick(digits, i)).when(
        char(i).rlike(r"\p{L}"), F.when(kind == "secret", pick(code, i)).otherwise(pick(letters, i))).otherwise(char(i))), "")
    octets = F.concat_ws(".", *[(F.conv(F.substring(code, 1 + 2 * i, 2), 16, 10).cast("int") % 254 + 1) for i in range(4)])
    # Each further attempt adds a syllable, so there are always enough names.
    surname = lambda words: F.array_join(F.transform(F.sequence(F.lit(1), attempt + 5), lambda i: F.element_at(
        F.array(*map(F.lit, words)), F.conv(pick(code, i), 16, 10).cast("int") + 1)), "")
    surname = F.when(_script(core) == "cyrillic", surname(SYLLABLES["cyrillic"])).otherwise(surname(SYLLABLES["latin"]))
    given = F.lit(None).cast("string")
    for (gender, script), names in GIVEN.items():
        choice = F.element_at(F.array(*map(F.lit, names)), F.conv(F.substring(code, 7, 4), 16, 10).cast("int") % len(names) + 1)
        given = F.when(kind.startswith(f"given {gender} ") & (_script(core) == script), F.concat(
            choice, F.substring(surname, F.lit(1), 2 * attempt))).otherwise(given)
    mail = F.concat(F.translate(F.substring(code, 1, 14), HEX, "bcdfghjklmnprstv"), F.lit("@example.org"))
    return F.when(kind == "mail", mail).when(kind == "ip", octets).when(kind == "name", surname).when(
        kind.startswith("given "), given).otherwise(keep_form)


def _written(kind: Column, word: Column, tail: Column, surrogate: Column) -> Column:
    """The surrogate as it stands in the text: secrets and names in their case, initials as initials."""
    name = F.when((word == F.upper(word)) & (F.length(word) > 1), F.upper(surrogate)).otherwise(F.initcap(surrogate))
    name = F.when(tail.startswith("."), F.substring(name, 1, 1)).otherwise(name)
    cased = F.array_join(F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.when(
        F.substring(word, i, F.lit(1)).rlike("[A-F]"), F.upper(F.substring(surrogate, i, F.lit(1)))).otherwise(
        F.substring(surrogate, i, F.lit(1)))), "")
    return F.when((kind == "name") | kind.startswith("given "), name).when(kind == "secret", cased).otherwise(surrogate)


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``values(kind, core)`` with a ``surrogate`` each; within a kind no two are equal, and none is a real value."""
    real = values.select("kind", F.col("core").alias("surrogate"), F.lit(True).alias("real"))
    drawn = values.withColumn("attempt", F.lit(0))
    while True:
        drawn = drawn.withColumn("surrogate", _surrogate(F.col("kind"), F.col("core"), F.col("attempt"), key))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("core").alias("owner"))
        drawn = stored(drawn.join(first, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left").select(
            "kind", "core", "attempt", "surrogate", ((F.col("core") != F.col("owner")) | F.col("real").isNotNull()).alias("clash")), "surrogates")
        if drawn.where("clash").isEmpty():
            return drawn.select("kind", "core", "surrogate")
        drawn = drawn.select("kind", "core", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and the count ``n_replaced``.

    ``key`` is the secret behind the surrogates; the same key gives the same ones again.
    Null and empty texts stay as they are.
    """
    text = F.col(text_col)
    titled = F.regexp_extract_all(text, F.lit(KINDS[-1][1]), F.lit(0))
    pattern = F.when(F.size(titled) > 0, F.concat(F.lit(FOUND + "|"), _later_names(titled))).otherwise(FOUND)
    found = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text).alias("_key"), titled.alias("titled"),
                        F.posexplode(F.regexp_extract_all(text, pattern, F.lit(0))).alias("at", "value"))
    found = stored(_parts(found.withColumn("kind", _kind(F.col("value")))), "found")
    surrogates = distinct_surrogates(stored(found.where("kind IS NOT NULL").select("kind", "core").distinct(), "values"), key)
    new = F.coalesce(_written(F.col("kind"), F.col("word"), F.col("tail"), F.col("surrogate")), F.col("word"))
    parts = found.join(surrogates, ["kind", "core"], "left").select("_id", "_key", "at", "head", F.struct(
        "part", F.concat(new, "tail").alias("new")).alias("one"))
    written = parts.groupBy("_id", "_key", "at", "head").agg(F.sort_array(F.collect_set("one")).alias("parts")).select(
        "_id", "_key", F.struct("at", F.concat("head", F.array_join("parts.new", "")).alias("new")).alias("one"))
    written = stored(written.groupBy("_id", "_key").agg(F.sort_array(F.collect_set("one")).alias("new")), "written")
    written = written.select(F.col("_id").alias("_of"), F.col("_key"), F.col("new.new").alias("_new"))
    # Always a shuffled join, so that the plan and its needs are the same at every size.
    rows = docs.join(written.hint("merge"), F.col(id_col).eqNullSafe(F.col("_of")) & (F.xxhash64(text) == F.col("_key")), "left")
    woven = F.array_join(F.transform(F.arrays_zip(F.split(text, pattern).alias("a"), F.col("_new").alias("b")),
                                     lambda x: F.concat(x["a"], F.coalesce(x["b"], F.lit("")))), "")
    return rows.withColumn(text_col, F.when(F.col("_new").isNull(), text).otherwise(woven)).withColumn(
        "n_replaced", F.coalesce(F.size("_new"), F.lit(0))).drop("_of", "_key", "_new")
