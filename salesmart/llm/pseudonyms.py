"""Replace personal numbers, dates and addresses in texts by keyed pseudonyms.

A pseudonym has the format of the value it replaces: digits stay digits, letters
stay letters, separators stay in place, card numbers keep their check digit right
and dates stay dates. It comes from a Feistel network, which permutes all values of
a format under a key. Equal values therefore get equal pseudonyms in every document and
notation, and different values different ones. Everything is built from SQL functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 6
KEY_SETTING = "spark.salesmart.pseudonymKey"

# Amounts grouped in thousands that a phone pattern would take: round ones, and signed ones
# with too few digits for a phone number.
_AMOUNT = r"\+?\d{1,3}(?:[ .]\d{3})*[ .]000(?![ .-]?\d)|\+\d{1,3}(?:[ .]\d{3}){1,2}(?![ .-]?\d)"
_YEAR, _MONTH, _DAY = r"(?:19|20)\d\d", r"(?:0?[1-9]|1[0-2])", r"(?:0?[1-9]|[12]\d|3[01])"
# Phone numbers without a country code: with an area code, in pairs after a zero, with a
# leading zero in one block or in groups, and nine digits in groups.
_LOCAL_PHONES = (
    r"(?:1[ .-])?(?:\(\d{3}\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}(?![.-]?\d)",
    r"0[1-9](?:[ .-]\d\d){4}(?![.-]?\d)",
    r"0[1-9]\d{8,10}(?!\d)",
    r"(?!\d{4}(?:[ -]\d{4}){3})(?:\(0[1-9]\d{1,4}\) ?|0[1-9]\d{1,4}(?: ?[/-] ?| ))(?:\d{5,8}|\d{2,4}(?:[ -]\d{2,4}){1,3})(?![.-]?\d)",
    r"(?<!\d )(?:[6-9]\d\d(?: \d\d){3}|9\d \d{3} \d\d \d\d|[67]\d\d[ -]\d{3}[ -]\d{3})(?![ .,-]?\d)",
)
# What is replaced, in the order in which kinds are tried at each place.
PATTERNS = {
    "email": r"(?<![\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]++@(?:[\p{L}\p{M}\p{N}-]+\.){1,126}\p{L}{2,}",
    "token": r"(?<![\p{L}\p{N}])(?=[a-fA-F]*[0-9])(?=[0-9]*[a-fA-F])[0-9a-fA-F]{32,}(?![\p{L}\p{N}])",
    "iso_date": rf"(?<![\d-]){_YEAR}-{_MONTH}-{_DAY}(?![\d-])",
    "dot_date": rf"(?<![\d.]){_DAY}\.{_MONTH}\.{_YEAR}(?!\d)",
    "slash_date": rf"(?<![\d/]){_DAY}/{_MONTH}/{_YEAR}(?![\d/])",
    "month_first": rf"(?<![\d/]){_MONTH}/(?:1[3-9]|2\d|3[01])/{_YEAR}(?![\d/])",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\d|\.\d)",
    "phone": rf"(?<!\d)(?!{_AMOUNT})" r"(?:\+\d{1,3}|00[1-9]\d{0,2}(?=[ .(-]))(?:[ .-]?\(\d{1,5}\))?(?:[ .-]?\d{2,5}){2,4}(?!\.?\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "local_phone": rf"(?<!\d)(?<!\d[./-])(?!{_AMOUNT})(?:{'|'.join(_LOCAL_PHONES)})",
}
# Account numbers (IBAN) by their length in each country.
_ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
ACCOUNTS = r"(?<![\p{L}\p{N}])(?=((?:" + "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in _ACCOUNT_LENGTHS.items()
) + r")(?![\p{L}\p{N}])))"
# Card numbers as they are written, each looked for from every place, because a year or an
# amount in front must not hide one: four groups of four, other card layouts, one block of
# digits, and any grouping that has no further digits around it. ISBNs are left out.
CARDS = tuple(rf"(?<!\d)(?!97[89](?:[ -]?\d){{10}}(?![ -]?\d))(?=({layout})(?!\d))" for layout in (
    r"\d{4}([ -])\d{4}\2\d{4}\2\d{4}", r"\d{4}([ -])(?:\d{4}\2\d{4}\2\d{4}\2\d{1,3}|\d{6}\2\d{4,5})", r"\d{13,19}",
    r"(?<!\d[ -])\d(?:[ -]?\d){12,18}(?![ -]?\d)"))
PHONE_DIGITS = 7   # the last digits of a phone number, which are the same in every notation
DATE_FORMATS = {"iso_date": "yyyy-M-d", "dot_date": "d.M.yyyy", "slash_date": "d/M/yyyy", "month_first": "M/d/yyyy"}
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)   # 17 * 4297 days last until the end of 2099
# Character ranges that are permuted within themselves: first code point and size.
CLASSES = ((48, 10), (65, 26), (97, 26), (192, 32), (224, 32),
           (0x100, 128), (0x391, 17), (0x3B1, 25), (0x410, 32), (0x430, 32), (0x450, 16), (0x5D0, 27), (0x620, 32),
           (0x904, 54), (0xE01, 48), (0x1EA0, 90), (0x3041, 86), (0x30A1, 90), (0x4E00, 20902), (0xAC00, 11172))
_WORDS = ("email", "token")
# All kinds but these start with a digit or a sign, which is looked at first to pass over words quickly.
_ANY = "|".join([*(f"(?:{PATTERNS[kind]})" for kind in _WORDS), r"(?=[\d+(])(?:" + "|".join(
    f"(?:{pattern})" for kind, pattern in PATTERNS.items() if kind not in _WORDS) + ")"])
_LONG_NUMBER = r"\d(?:[ -]?\d){12}"


def _kind(value: Column) -> Column:
    """Which pattern a match came from; the format alone tells."""
    kinds = [F.when(value.rlike(f"^(?:{pattern})$"), F.lit(kind)) for kind, pattern in PATTERNS.items()]
    return F.coalesce(*kinds, F.when(value.rlike("^[A-Z]"), F.lit("account")), F.lit("number"))


def _bare(value: Column) -> Column:
    """The letters and digits of a number, without the signs that group them."""
    return F.regexp_replace(value, "[^A-Za-z0-9]", "")


def _grouped_like(bare: Column, source: Column) -> Column:
    """Letters and digits with the signs between them that ``source`` has."""
    return F.array_join(F.transform(F.split(source, ""), lambda char, i: F.when(
        char.rlike("[A-Za-z0-9]"), F.substr(bare, F.char_length(_bare(F.left(source, i + 1))), F.lit(1))).otherwise(char)), "")


def _halves(value: Column) -> Column:
    """(kind, head, left, right, tail): the halves are permuted, head and tail stay."""
    def text(kind: str, head: Column, body: Column, tail: Column) -> Column:
        half = F.floor(F.char_length(body) / 2).cast("int")
        return F.struct(F.lit(kind).alias("kind"), head.alias("head"), F.left(body, half).alias("left"),
                        F.substr(body, half + 1).alias("right"), tail.alias("tail"))

    def number(kind: str, whole: Column, size: int) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit("").alias("head"),
                        F.floor(whole / size).cast("string").alias("left"),
                        (whole % size).cast("string").alias("right"), F.lit("").alias("tail"))

    none = F.lit("")
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    address = F.aggregate(octets, F.lit(0).cast("long"), lambda total, o: total * 256 + o)
    bare = _bare(value)
    area = F.greatest(F.char_length(bare) - PHONE_DIGITS, F.lit(0))
    kind = _kind(value)
    chosen = F.when(kind == "email", text("email", none, F.substring_index(value, "@", 1),
                                          F.concat(F.lit("@"), F.substring_index(value, "@", -1))))
    chosen = chosen.when(kind == "account", text("account", F.left(bare, F.lit(2)), F.substr(bare, F.lit(5)), none))
    chosen = chosen.when(kind.isin("phone", "local_phone"), text("phone", F.left(bare, area), F.substr(bare, area + 1), none))
    chosen = chosen.when(kind == "address", number("address", address, 65536))
    chosen = chosen.when(kind == "number", text("number", none, F.left(bare, F.char_length(bare) - 1),
                                                F.right(bare, F.lit(1))))
    for name, layout in DATE_FORMATS.items():
        day = F.datediff(F.try_to_timestamp(value, F.lit(layout)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        chosen = chosen.when((kind == name) & day.isNotNull(), number(name, day.cast("long"), DAYS[1]))
        # A date that the calendar lacks, like a 30th of February, is no date and stays.
        chosen = chosen.when(kind == name, text("kept", value, none, none))
    return chosen.otherwise(text("digits", none, value, none))


def _character(code: Column) -> Column:
    return F.decode(F.unhex(F.lpad(F.hex(code), 4, "0")), "UTF-16BE")


def _moved(half: Column, other: Column, kind: Column, key: str, turn: int, sizes: tuple[int, int], sign: int) -> Column:
    """``half`` shifted within its format by a keyed digest of ``other``, or back for a ``sign`` of -1."""
    family = F.when(kind.isin(*DATE_FORMATS), F.lit("date")).otherwise(kind)
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(turn), family, other), 256)

    def shifted(char: Column, position: Column) -> Column:
        code = F.ascii(char)
        by = F.conv(F.substr(digest, position % 16 * 4 + 1, F.lit(4)), 16, 10).cast("int")
        moved = F
        for first, size in CLASSES:
            moved = moved.when(code.between(first, first + size - 1), _character(F.pmod(code - first + sign * by, F.lit(size)) + first))
        # Letters of other scripts have no range to stay in and become plain ones.
        return moved.when(char.rlike(r"[\p{L}\p{M}\p{N}]"), _character(by % 26 + 97)).otherwise(char)

    letters = F.array_join(F.transform(F.split(half, ""), shifted), "")
    step = F.conv(F.left(digest, F.lit(12)), 16, 10).cast("long")
    day_size, address_size = sizes
    size = F.when(kind == "address", address_size).otherwise(day_size)
    return F.when(kind.isin("address", *DATE_FORMATS), F.pmod(half.try_cast("long") + sign * step, size).cast("string")
                  ).when(half == "", half).otherwise(letters)


def _luhn(digits: Column) -> Column:
    """The check digit that makes a card number of these leading digits valid."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, F.element_at(F.array(*[F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int") + 1)
    ).otherwise(d.cast("int")))
    return (10 - F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10) % 10


def _remainder(account: Column) -> Column:
    """An account number, its first four characters moved to the end, modulo 97."""
    values = F.transform(F.split(F.regexp_replace(account, " ", ""), ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97)


def _account_numbers(text: Column) -> Column:
    """The account numbers in ``text`` whose check digits are right."""
    return F.when(text.rlike(r"[A-Z]{2}\d\d ?[A-Z0-9]"), F.filter(
        F.array_distinct(F.regexp_extract_all(text, F.lit(ACCOUNTS), 1)),
        lambda a: _remainder(F.concat(F.substr(a, F.lit(5)), F.left(a, F.lit(4)))) == 1))


def _card_numbers(text: Column) -> Column:
    """The card numbers in ``text`` whose check digit is right."""
    def valid(number: Column) -> Column:
        digits = F.regexp_replace(number, r"\D", "")
        return F.right(digits, F.lit(1)).cast("int") == _luhn(F.left(digits, F.char_length(digits) - 1))

    found = F.flatten(F.array(*[F.regexp_extract_all(text, F.lit(layout), 1) for layout in CARDS]))
    return F.when(text.rlike(_LONG_NUMBER), F.filter(F.array_distinct(found), valid))


def _personal(text: Column) -> Column:
    """A pattern for the personal values of this ``text``: the general ones and its valid numbers."""
    numbers = F.concat_ws("|", _account_numbers(text), _card_numbers(text))
    return F.when(numbers != "", F.concat(F.lit(f"{_ANY}|(?<!\\d)(?:"), numbers, F.lit(r")(?!\d)"))).otherwise(F.lit(_ANY))


def _written(part: Column, source: Column) -> Column:
    """The pseudonym as text, in the format of ``source``."""
    left, right = part["left"], part["right"]
    body = F.concat(left, right)
    digits = lambda text: F.regexp_replace(text, r"\D", "")
    # The distance from the right check digit stays, so valid numbers remain valid.
    check = (part["tail"].try_cast("int") - _luhn(digits(F.left(source, F.char_length(source) - 1)))
             + _luhn(digits(body)) + 10) % 10
    whole = left.try_cast("long") * 65536 + right.try_cast("long")
    octet = lambda shift: F.shiftright(whole, shift).bitwiseAND(F.lit(255)).cast("string")
    day = F.date_add(F.lit(FIRST_DAY).cast("date"),
                     (left.try_cast("long") * DAYS[1] + right.try_cast("long")).cast("int"))
    written = F.when(part["kind"] == "number", _grouped_like(F.concat(body, check.cast("string")), source))
    written = written.when(part["kind"] == "phone", _grouped_like(F.concat(part["head"], body), source))
    written = written.when(part["kind"] == "address", F.concat_ws(".", octet(24), octet(16), octet(8), octet(0)))
    account = F.lpad((98 - _remainder(F.concat(body, part["head"], F.lit("00")))).cast("string"), 2, "0")
    written = written.when(part["kind"] == "account", _grouped_like(F.concat(part["head"], account, body), source))
    for name, layout in DATE_FORMATS.items():
        padded = layout.replace("d", "dd").replace("M", "MM")
        written = written.when(part["kind"] == name, F.when(
            source.rlike(r"(?<!\d)\d(?!\d)"), F.date_format(day, layout)).otherwise(F.date_format(day, padded)))
    return written.otherwise(F.concat(part["head"], body, part["tail"]))


def _turned(key: str, turn: int, sign: int):
    """One turn of the network. The function takes the part alone: a second argument would be its place."""
    def turned(part: Column) -> Column:
        left, right, kind = part["left"], part["right"], part["kind"]
        if turn % 2:
            left = _moved(left, right, kind, key, turn, (DAYS[0], 65536), sign)
        else:
            right = _moved(right, left, kind, key, turn, (DAYS[1], 65536), sign)
        return F.struct(kind.alias("kind"), part["head"].alias("head"), left.alias("left"), right.alias("right"),
                        part["tail"].alias("tail"))
    return turned


def pseudonyms(values: Column, key: str, undo: bool = False) -> Column:
    """An array of matched values, each replaced by its pseudonym or, with ``undo``, by what it stands for."""
    parts = F.transform(values, _halves)
    for turn in reversed(range(ROUNDS)) if undo else range(ROUNDS):
        parts = F.transform(parts, _turned(key, turn, -1 if undo else 1))
    return F.zip_with(parts, values, _written)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every personal value in ``text`` replaced, and ``n_chars`` brought in line.

    Replaced are e-mail names, card numbers of 13 to 19 digits and account numbers (IBAN)
    with right check digits, phone numbers, social security numbers, internet addresses,
    dates of the calendar from 1900 to 2099 and long hexadecimal tokens. Nine digits in one
    block stay, as nothing tells a phone number from an amount there, and so do round amounts
    in groups of three. Of a phone number the last seven digits change. A date that can only
    be read month first may share its pseudonym with one written day first. All other text
    and all other columns stay as they are; a null text stays null. Whoever has the key can
    link the pseudonyms, and undo all but those of letters in rare scripts.
    """
    pattern = "_personal"
    while pattern in docs.columns:
        pattern += "_"
    values = F.regexp_extract_all("text", F.col(pattern), 0)
    between = F.split("text", F.col(pattern), -1)
    replaced = F.array_join(F.zip_with(between, pseudonyms(values, key),
                                       lambda text, value: F.concat(text, F.coalesce(value, F.lit("")))), "")
    replaced = docs.withColumn(pattern, _personal(F.col("text"))).withColumn(
        "text", F.when(F.col("text").rlike("[0-9@]"), replaced).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return replaced.select(docs.columns)


def pseudonym_key(spark: SparkSession) -> str:
    """The key in the setting ``spark.salesmart.pseudonymKey``, else a new random one.

    Only texts that were replaced under the same key can be linked.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table without personal values."""
    return pseudonymise(spark.read.parquet(f"{source_dir}/documents.parquet"), pseudonym_key(spark))
