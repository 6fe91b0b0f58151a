"""Replacement of personal data by keyed surrogates of the same type, in DataFrame expressions.

Each detected value is replaced, wherever it occurs, by one that depends on the value and a
secret key: the same value always gets the same surrogate, and digits, letter case, script,
punctuation, valid address ranges and, in names, gender stay as they were. Surrogates that
two values share, or that occur as real values, are drawn again until all are distinct.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickwork.llm.common import sized, stored

MALE = ["Mr", "Herr", "Señor", "Sr", "Monsieur", "Signor", "г-н", "κ", "Κος"]
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "Signora", "г-жа", "κα", "Κα"]
# Phrases that a name without a title follows, and words after them that are none.
PHRASES = ["[Mm]y name is", "[Ii]ch heiße", "[Jj]e m'appelle", "[Mm]e llamo", "Dear", "Liebe", "Lieber", "Cher", "Chère", "Querido", "Querida"]
NO_NAMES = ["Sir", "Sirs", "Madam", "All", "Team", "Customer", "Friends", "Reader", "Mr", "Mrs", "Ms", "Miss"]
_LEAD = rf"(?:(?:{'|'.join(FEMALE + MALE)})\.?|(?:{'|'.join(PHRASES)})(?! (?:{'|'.join(NO_NAMES)})\b)) "

# What is looked for, in this order where two begin at the same place. Phone numbers are those
# with a country code, national ones of nine to eleven digits, and three groups as in (017) 555-7713.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[\w-]+(?:\.[\w-]+)+",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?=(?:[ A-Z]*\d){6})(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "phone": r"(?<![\w+(])(?:\+\d(?:[ ().-]{0,2}\d){7,14}|(?=\(?(?:\d[ ().-]{0,2}){9,11}(?!\d))\(?0\d{1,4}\)?[ .-](?:[ .-]?\d)+|(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{4})(?!\w)",
    "number": r"(?<![\w.-])(?:\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|\d{3}-\d{2}-\d{4})(?![\w-])",
    "secret": r"(?<!\w)(?=[a-zA-Z]*\d)[0-9a-fA-F]{32,}(?!\w)",
    "name": rf"(?<!\w){_LEAD}\p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?",
}
ANY = "(?U)" + "|".join(f"(?:{p})" for p in PATTERNS.values())

# Syllables of made-up names by script; the ending tells a given name's gender.
_SYLLABLES = {
    "Latin": ["ba", "de", "fi", "go", "ha", "je", "ki", "lo", "ma", "ne", "pi", "ro", "sa", "te", "vi", "zo"],
    "Cyrillic": ["ба", "ве", "ги", "до", "жа", "зе", "ки", "ло", "ма", "не", "пи", "ро", "са", "те", "фи", "хо"],
    "Greek": ["βα", "γε", "δι", "ζο", "θα", "κε", "λι", "μο", "να", "ξε", "πι", "ρο", "σα", "τε", "φι", "χο"],
    "Armenian": ["բա", "գե", "դի", "զո", "թա", "լե", "կի", "հո", "մա", "նե", "պի", "ռո", "սա", "տե", "րի", "քո"],
}
_ENDINGS = {
    "Latin": {"m": "rn", "f": "na", "": "sk"}, "Cyrillic": {"m": "р", "f": "на", "": "ко"},
    "Greek": {"m": "ρος", "f": "να", "": "κης"}, "Armenian": {"m": "ր", "f": "նա", "": "յան"},
}
# Draws after which a surrogate gets longer by a place, for formats with too few of them.
PATIENCE = 4


def kind_of(found: Column) -> Column:
    """Which kind of value a match is."""
    whole = [(k, found.rlike(f"(?U)^(?:{p})$")) for k, p in PATTERNS.items()]
    return reduce(lambda rest, x: F.when(x[1], x[0]).otherwise(rest), reversed(whole), F.lit("name"))


def identity(found: Column) -> Column:
    """What makes two matches the same value: case never does, nor do a number's separators."""
    bare = F.regexp_replace(found, r"[ ().-]", "")
    return F.lower(F.when(found.rlike(r"^[+(]?\d[\d ().-]*$") & ~found.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), bare).otherwise(found))


def _stream(key: str, value: Column, attempt: Column) -> Column:
    """64 keyed hexadecimal digits."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), value, attempt.cast("string")), 256)


def _digit(stream: Column, at: Column) -> Column:
    """A number from 0 to 255 for a place in a value; later places reuse the stream shifted."""
    return F.conv(F.substr(stream, F.pmod(at * 2 + F.floor(at / 31), F.lit(62)).cast("int") + 1, F.lit(2)), 16, 10).cast("int")


def _same_format(value: Column, key: str, seed: Column, attempt: Column, hexadecimal: bool = False) -> Column:
    """Digits become digits and letters letters of the same case; all else stays.

    Only letters and digits count for the place, so one number in two formats stays one.
    """
    lower = "abcdef" if hexadecimal else "abcdefghijklmnopqrstuvwxyz"

    def scrambled(stream: Column) -> Column:
        chars = F.split(value, "")

        def one(c: Column, i: Column) -> Column:
            n = _digit(stream, i)
            letter = F.substr(F.lit(lower), F.pmod(n, F.lit(len(lower))) + 1, F.lit(1))
            return F.when(c.rlike("[0-9]"), F.pmod(n, F.lit(10)).cast("string")).when(c.rlike(r"\p{Lu}"), F.upper(letter)).when(c.rlike(r"\p{L}"), letter).otherwise(c)

        return F.concat_ws("", F.transform(chars, one))

    return F.element_at(F.transform(F.array(_stream(key, seed, attempt)), scrambled), 1)


def _number(value: Column, key: str, attempt: Column) -> Column:
    """A number's new digits laid into its old separators; a country code stays."""
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substr(value, F.length(code) + 1)
    digits = F.regexp_replace(rest, r"\D", "")
    fresh = _same_format(digits, key, identity(value), attempt)

    def lay(fresh: Column) -> Column:
        def one(done: Column, c: Column) -> Column:
            is_digit = c.rlike("[0-9]")
            return F.struct(
                F.concat(done["text"], F.when(is_digit, F.substr(fresh, done["at"], F.lit(1))).otherwise(c)).alias("text"),
                (done["at"] + is_digit.cast("int")).alias("at"),
            )

        return F.aggregate(F.split(rest, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")), one, lambda done: done["text"])

    return F.concat(code, F.element_at(F.transform(F.array(fresh), lay), 1))


def _address(value: Column, key: str, attempt: Column) -> Column:
    stream = _stream(key, value, attempt)
    return F.concat_ws(".", *[(F.pmod(_digit(stream, F.lit(i)), F.lit(254)) + 1).cast("string") for i in range(4)])


def _longer(attempt: Column) -> Column:
    return F.floor(attempt / PATIENCE).cast("int")


def _email(value: Column, key: str, attempt: Column) -> Column:
    top = F.regexp_extract(value, r"\.[^.@]+$", 0)
    more = F.substr(_stream(key, F.lower(value), attempt), F.lit(1), _longer(attempt))
    return F.concat(more, _same_format(F.substr(value, F.lit(1), F.length(value) - F.length(top)), key, F.lower(value), attempt), top)


def _name(name: Column, kind: Column, key: str, attempt: Column) -> Column:
    """A made-up name of the same script and case; a given name's ending tells its gender."""

    def spelt(script: str) -> Column:
        table = F.array(*[F.lit(s) for s in _SYLLABLES[script]])

        def build(stream: Column) -> Column:
            parts = F.transform(F.sequence(F.lit(0), _longer(attempt) + 3), lambda k: F.get(table, F.pmod(_digit(stream, k), F.lit(16))))
            ends = _ENDINGS[script]
            return F.initcap(F.concat(F.array_join(parts, ""), F.when(kind == "given f", ends["f"]).when(kind == "given m", ends["m"]).otherwise(ends[""])))

        return F.element_at(F.transform(F.array(_stream(key, F.concat(kind, F.lower(name)), attempt)), build), 1)

    made = spelt("Latin")
    for script in _SYLLABLES:
        made = F.when(name.rlike(rf"^\p{{Is{script}}}"), spelt(script)).otherwise(made) if script != "Latin" else made
    return F.when((F.upper(name) == name) & (F.length(name) > 1), F.upper(made)).otherwise(made)


def lead(found: Column) -> Column:
    """The title or phrase before a name."""
    return F.regexp_extract(found, f"(?U)^{_LEAD}", 0)


def parts_of(found: Column) -> Column:
    """What gets surrogates of its own: each single name, or the whole match of another kind.

    An array of ``text``, ``kind`` and ``value``, which is equal for equal values.
    """
    kind = kind_of(found)
    title = F.regexp_replace(F.trim(lead(found)), r"\.$", "")
    gender = F.when(title.isin(FEMALE), "given f").when(title.isin(MALE), "given m").otherwise("given")
    names = F.split(F.substr(found, F.length(lead(found)) + 1), " ")

    def single(name: Column, i: Column) -> Column:
        # A name alone after a title is a family name, after a phrase a given one.
        given = (i == 0) & ((F.size(names) > 1) | (gender == "given"))
        role = F.when(given, gender).otherwise("family")
        return F.struct(name.alias("text"), role.alias("kind"), F.concat_ws("\x1f", role, F.lower(name)).alias("value"))

    whole = F.array(F.struct(found.alias("text"), kind.alias("kind"), identity(found).alias("value")))
    return F.when(kind == "name", F.transform(names, single)).otherwise(whole)


def surrogate(text: Column, kind: Column, attempt: Column, key: str) -> Column:
    """The replacement of a part; ``attempt`` draws another one."""
    more = F.substr(F.regexp_replace(_stream(key, identity(text), attempt), "[a-f]", ""), F.lit(1), _longer(attempt))
    return (
        F.when(kind == "email", _email(text, key, attempt))
        .when(kind == "ip", _address(text, key, attempt))
        .when(kind.isin("phone", "number"), F.concat(_number(text, key, attempt), more))
        .when(kind == "account", F.concat(F.substr(text, F.lit(1), F.lit(2)), _same_format(F.substr(text, F.lit(3)), key, F.lower(text), attempt), more))
        .when(kind == "secret", _same_format(text, key, F.lower(text), attempt, hexadecimal=True))
        .otherwise(_name(text, kind, key, attempt))
    )


def redrawn(values: DataFrame, key: str) -> DataFrame:
    """``value`` and ``attempt`` of the distinct values whose first surrogate was taken.

    ``values`` has ``value``, ``kind`` and ``example``. In each round, a surrogate belongs to the
    value that had it before or else comes first; it may not be a real value. Surrogates grow
    with the attempts, so the rounds end however many values share a short format.
    """
    now = values.withColumn("attempt", F.lit(0))
    real = stored(values.select(identity(F.col("example")).alias("made"), F.lit(True).alias("real")).distinct())
    while True:
        made = stored(now.withColumn("made", identity(surrogate(F.col("example"), F.col("kind"), F.col("attempt"), key))))
        owner = made.groupBy("made").agg(F.min(F.struct("attempt", "value")).alias("owner"), F.count("*").alias("n"))
        taken = owner.join(real, "made", "left").where("n > 1 OR real")
        lost = stored(made.join(taken, "made").where("real OR owner.value <> value").select("value"))
        if lost.isEmpty():
            return made.where("attempt > 0").select("value", "attempt")
        again = F.col("attempt") + F.col("again").isNotNull().cast("int")
        now = made.drop("made").join(lost.select("value", F.lit(1).alias("again")), "value", "left").withColumn("attempt", again).drop("again")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced``, the number of replacements.

    Names are found after a title or a phrase like "my name is". Texts without personal data,
    null texts and all other columns stay as they are, but for an old ``n_replaced``. Repeated
    rows are treated alike; an empty table stays empty.
    """
    matches = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    parts = docs.select(F.xxhash64("text").alias("text_hash"), F.explode(matches).alias("found")).select("text_hash", F.explode(parts_of(F.col("found"))).alias("part"))
    found = parts.select("text_hash", "part.value", "part.kind", F.col("part.text").alias("example"))
    values = stored(found.groupBy("value").agg(F.min("example").alias("example"), F.min("kind").alias("kind")))
    again = stored(redrawn(values, key))
    # Only texts with such a value need to know the attempts.
    special = found.join(sized(again), "value").groupBy("text_hash").agg(F.map_from_entries(F.collect_set(F.struct("value", "attempt"))).alias("attempts"))
    rest = docs.drop("n_replaced")
    if again.isEmpty():
        joined, attempts = rest, F.lit(None).cast("map<string,int>")
    else:
        special = stored(special)
        joined, attempts = rest.join(sized(special, limit=200_000), F.xxhash64(rest["text"]) == special["text_hash"], "left"), special["attempts"]

    def replaced(m: Column) -> Column:
        made = F.transform(parts_of(m), lambda p: surrogate(p["text"], p["kind"], F.coalesce(F.try_element_at(attempts, p["value"]), F.lit(0)), key))
        return F.concat(F.when(kind_of(m) == "name", lead(m)).otherwise(""), F.array_join(made, " "))

    gaps = F.split(rest["text"], ANY, -1)
    found_here = F.regexp_extract_all(rest["text"], F.lit(ANY), F.lit(0))
    pieces = F.zip_with(gaps, F.transform(found_here, replaced), lambda g, s: F.concat(g, F.coalesce(s, F.lit(""))))
    text = F.when(F.size(found_here) > 0, F.concat_ws("", pieces)).otherwise(rest["text"])
    return joined.select(*[text.alias(c) if c == "text" else rest[c] for c in rest.columns], F.greatest(F.size(found_here), F.lit(0)).alias("n_replaced"))
