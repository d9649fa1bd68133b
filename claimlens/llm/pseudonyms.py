"""Pseudonyms for personal values inside texts, in the values' own format.

Each value is permuted within the set of all values of its format by a Feistel network: the value
is cut in two parts, and in each round one part is shifted by amounts that a keyed hash of the
other part gives. That is reversible with the key, so different values get different
pseudonyms, and equal values get equal ones in every document. Replaced are

* payment card numbers of 13 to 19 digits with a valid check digit; the pseudonym has a valid one too,
* bank accounts (IBAN) of the right length with valid check digits; country and validity stay,
* IPv4 addresses whose four numbers are at most 255,
* IPv6 addresses of networks in use (2000::/3 and the local ones from fc00 on); the first group stays,
* telephone numbers: '+' or '00', a country code and the number, or a North American number with its area code,
* social security numbers in valid ranges; the pseudonym is in them too,
* dates from 1900 to 2100 that exist, in digits or with an English month; one date has one pseudonym in all formats,
* e-mail addresses (the part before the @),
* secret keys: hexadecimal strings of 32 or more digits in either case, and upper-case access keys.

Dates with slashes are read with the month first, or with the day first where no such month exists.

Numbers that fail their validation stay as they are. Everything is a Spark SQL expression.

Cases: NULL text stays NULL with no values. Very long texts are searched whole. Repeated rows get equal results. An
empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.tables import documents

#: Setting that holds the secret key. Without it a fixed, public key is used, which is fit for trials only.
KEY_SETTING = "spark.claimlens.pseudonymKey"
TRIAL_KEY = "claimlens-trial"
ROUNDS = 8

EMAIL = r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+"
ADDRESS = r"(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)"
PHONE_START, PHONE_END = r"(?:\+\d{1,3}[ .-]?|00[1-9]\d{0,2}[ .-])(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?", r"\d{2,4}){2,3}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
PHONE = PHONE_START + PHONE_END
SOCIAL = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
MONTH = "(?i:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?|Sep(?:tember)?|Oct(?:ober)?|Nov(?:ember)?|Dec(?:ember)?)"
DATE = (
    r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d{1,2}\.\d{1,2}\.\d{4}|\d{1,2}/\d{1,2}/\d{4}"
    rf"|\d{{1,2}} {MONTH} \d{{4}}|{MONTH} \d{{1,2}}, \d{{4}}"
)
#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = r"(?=[A-Z]{2}\d\d)(?:" + "|".join(
    rf"(?:{codes.replace(' ', '|')})\d\d(?: ?[0-9A-Z]){{{n - 4}}}" for n, codes in IBAN_LENGTHS.items()
) + ")"
GROUP = "[0-9a-fA-F]{1,4}"
IPV6 = rf"(?:[23][0-9a-fA-F]|[fF][c-eC-E])[0-9a-fA-F]{{2}}(?:(?::{GROUP}){{7}}|(?::{GROUP}){{0,6}}::(?:{GROUP}(?::{GROUP}){{0,5}})?)"
CARD = r"\d(?:[ -]?\d){12,18}"
HEX = r"(?=[a-fA-F]*\d)[0-9a-fA-F]{32,}"
#: Keys with an unknown beginning need a digit, which tells them from words.
ACCESS = r"(?:AKIA|ASIA|A[A-Z]{3}(?=[A-Z]*\d))[0-9A-Z]{16}"
OTHERS = rf"{EMAIL}|(?<![\w.])(?:{HEX}|{ACCESS}|{IBAN}|{IPV6}|{DATE}|{ADDRESS}|{SOCIAL}|"
#: How cards are usually printed: in one piece, or in groups of 4-4-4-4, 4-6-5 or 4-6-4 digits.
PRINTED = r"[2-6](?:\d{12,18}|\d{3}([ -])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{4,5}))"

#: A date's format is the first of these that writes it as it stands in the text.
DATE_FORMATS = (
    "yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "d.M.yyyy", "MM/dd/yyyy", "M/d/yyyy", "dd/MM/yyyy", "d/M/yyyy",
    "d MMMM yyyy", "dd MMMM yyyy", "d MMM yyyy", "dd MMM yyyy", "MMMM d, yyyy", "MMMM dd, yyyy", "MMM d, yyyy", "MMM dd, yyyy",
)
_DIGITS, _HEX, _ALL = "0123456789", "0123456789abcdef", ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _byte(digest: Column, i: Column | int) -> Column:
    """The ``i``-th byte of a hexadecimal digest, starting again after 32."""
    at = F.pmod(i if isinstance(i, Column) else F.lit(i), F.lit(32)) * 2 + 1
    return F.conv(F.substring(digest, at, F.lit(2)), 16, 10).cast("int")


def _with(value: Column, make) -> Column:
    """``make(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), make)[0]


def _characters(value: Column, key: str, alphabets: tuple[str, ...]) -> Column:
    """Permute the characters of each alphabet among themselves; all others stay in place."""

    def shifted(part: Column, other: Column, turn: Column) -> Column:
        def one(digest: Column) -> Column:
            def character(c: Column, i: Column) -> Column:
                out = c
                for alphabet in alphabets:
                    place = F.instr(F.lit(alphabet), c)
                    new = F.substring(F.lit(alphabet), F.pmod(place - 1 + _byte(digest, i), F.lit(len(alphabet))) + 1, F.lit(1))
                    out = F.when((place > 0) & (c != ""), new).otherwise(out)
                return out

            return F.array_join(F.transform(F.split(part, ""), character), "")

        return _with(F.sha2(F.concat(F.lit(key), F.lit("|"), turn.cast("string"), F.lit("|"), other), 256), one)

    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("l"), F.substring(value, half + 1, F.length(value)).alias("r"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start,
        lambda s, turn: F.struct(s["r"].alias("l"), shifted(s["l"], s["r"], turn).alias("r")),
        lambda s: F.concat(s["l"], s["r"]),
    )


def _number(left: Column, right: Column, key: str, sizes: tuple[int, int], finish) -> Column:
    """Permute the pairs (left, right) below ``sizes``; ``finish`` makes the result of the new pair."""

    def amount(turn: Column, other: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), other.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint")

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))

    def step(s: Column, turn: Column) -> Column:
        return F.when(
            turn % 2 == 1, F.struct(F.pmod(s["l"] + amount(turn, s["r"]), F.lit(sizes[0])).alias("l"), s["r"].alias("r"))
        ).otherwise(F.struct(s["l"].alias("l"), F.pmod(s["r"] + amount(turn, s["l"]), F.lit(sizes[1])).alias("r")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, finish)


def _check_sum(digits: Column, doubled: int) -> Column:
    """The card numbers' digit sum; ``doubled`` is 1 if the last digit counts twice."""
    return F.aggregate(
        F.transform(
            F.split(F.reverse(digits), ""),
            lambda c, i: F.when(c == "", 0).when(i % 2 == 1 - doubled, F.element_at(F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9])), F.coalesce(c.try_cast("int"), F.lit(0)) + 1))
            .otherwise(F.coalesce(c.try_cast("int"), F.lit(0))),
        ),
        F.lit(0), lambda total, x: total + x,
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column, key: str) -> Column:
    """The digits before the check digit are permuted where they stand, and the check digit follows from them."""
    head = _characters(F.substring(value, F.lit(1), F.length(value) - 1), f"{key}|card", (_DIGITS,))
    return _with(head, lambda h: F.concat(h, F.pmod(10 - _check_sum(_digits(h), 1) % 10, F.lit(10)).cast("string")))


def _address(value: Column, key: str) -> Column:
    part = lambda i: F.split(value, r"\.")[i].cast("int")
    return _number(
        part(0) * 256 + part(1), part(2) * 256 + part(3), f"{key}|address", (65536, 65536),
        lambda s: F.concat_ws(".", *(F.floor(s[x] / 256).cast("string") if high else (s[x] % 256).cast("string") for x in "lr" for high in (True, False))),
    )


def _date(value: Column, key: str) -> Column:
    """Days from 1900 on, in 270 groups of 271."""
    start = F.lit("1900-01-01").cast("date")
    read = lambda form: F.call_function("try_to_date", value, form)
    write = lambda day, form: F.call_function("date_format", day, form)

    def moved(form: Column) -> Column:
        days = F.datediff(read(form), start)
        new = lambda s: write(F.date_add(start, (s["l"] * 271 + s["r"]).cast("int")), form)
        return F.when(days.between(0, 270 * 271 - 1), _number(F.floor(days / 271), days % 271, f"{key}|date", (270, 271), new)).otherwise(value)

    forms = F.filter(F.array(*map(F.lit, DATE_FORMATS)), lambda form: F.lower(write(read(form), form)) == F.lower(value))
    return F.coalesce(_with(F.get(forms, F.lit(0)), moved), value)


def _social(value: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups from 01 and serial numbers from 0001."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))

    def new(s: Column) -> Column:
        area = s["l"] + F.when(s["l"] >= 665, 2).otherwise(1)
        parts = ((area, 3), (F.floor(s["r"] / 9999) + 1, 2), (s["r"] % 9999 + 1, 4))
        return F.concat_ws("-", *(F.lpad(number.cast("string"), width, "0") for number, width in parts))

    return _number(area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, f"{key}|social", (898, 99 * 9999), new)


def _remainder(account: Column) -> Column:
    """An account's number modulo 97, where letters count from 10 on."""

    def step(total: Column, c: Column) -> Column:
        number = F.instr(F.lit(_DIGITS + _ALL[2]), c) - 1
        return F.when(c == "", total).otherwise((total * F.when(number < 10, 10).otherwise(100) + number) % 97)

    return F.aggregate(F.split(F.replace(account, F.lit(" ")), ""), F.lit(0), step)


def _account(value: Column, key: str) -> Column:
    """The characters behind the check digits are permuted, and the check digits follow from them."""
    country, number = F.substring(value, 1, 2), F.substring(value, F.lit(5), F.length(value))
    new = lambda n: F.concat(country, F.lpad((98 - _remainder(F.concat(n, country, F.lit("00")))).cast("string"), 2, "0"), n)
    valid = _remainder(F.concat(number, F.substring(value, 1, 4))) == 1
    return F.when(valid, _with(_characters(number, f"{key}|account", (_DIGITS, _ALL[2])), new)).otherwise(value)


def _hexadecimal(value: Column, key: str) -> Column:
    """Values of one case stay in its alphabet; in mixed ones every letter keeps its case."""
    return (
        F.when(F.lower(value) == value, _characters(value, key, (_HEX,)))
        .when(F.upper(value) == value, _characters(value, key, (_HEX.upper(),)))
        .otherwise(_characters(value, key, (_DIGITS, "abcdef", "ABCDEF")))
    )


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``_pattern`` found; a value that is not valid stays as it is."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    name = F.substring_index(value, "@", 1)
    out = F.when(value.contains("@"), F.concat(_characters(name, f"{key}|name", _ALL), F.substring(value, F.length(name) + 1, F.length(value))))
    out = out.when(whole(DATE), _date(value, key)).when(whole(IBAN), _account(value, key))
    out = out.when(whole(IPV6), F.concat(F.substring(value, 1, 4), _hexadecimal(F.substring(value, F.lit(5), F.length(value)), f"{key}|address")))
    numbers = [F.split(value, r"\.")[i].try_cast("int") <= 255 for i in range(4)]
    out = out.when(whole(ADDRESS), F.when(numbers[0] & numbers[1] & numbers[2] & numbers[3], _address(value, key)).otherwise(value))
    out = out.when(whole(SOCIAL), _social(value, key))
    country = F.regexp_extract(value, r"^((?:\+\d{1,3}|00[1-9]\d{0,2})[ .-]|)", 1)
    out = out.when(whole(PHONE), F.concat(country, _characters(F.substring(value, F.length(country) + 1, F.length(value)), f"{key}|phone", (_DIGITS,))))
    out = out.when(whole(CARD), F.when(_check_sum(_digits(value), 0) % 10 == 0, _card(value, key)).otherwise(value))
    out = out.when(whole(HEX), _hexadecimal(value, f"{key}|hex"))
    return out.otherwise(_characters(value, f"{key}|access", _ALL))


def _pattern(text: Column) -> Column:
    """The pattern of all values in ``text``, with its valid card numbers spelled out.

    Numbers beside a card can be read as part of it, so every run of whole digit groups is tried. No other value
    reaches into a card in its usual print, and of the runs that start at one place the longest valid one counts.
    """
    valid = lambda cards: F.array_distinct(F.filter(cards, lambda v: _check_sum(_digits(v), 0) % 10 == 0))
    starts = lambda card: F.regexp_extract_all(text, F.concat(F.lit(r"(?<![\w.])(?=("), card, F.lit(r")(?!\w))\d")), F.lit(1))

    def spelled(printed: Column) -> Column:
        apart = F.when(F.size(printed) > 0, F.concat(F.lit("(?!(?:"), F.array_join(printed, "|"), F.lit(r")(?!\w))"))).otherwise("")
        runs = [starts(F.concat(F.lit(r"\d(?:(?:[ -]"), apart, F.lit(rf")?\d){{{n - 1}}}"))) for n in range(19, 12, -1)]
        phone = F.concat(F.lit(PHONE_START), apart, F.lit(PHONE_END))
        return F.concat(F.lit(OTHERS), phone, F.lit("|"), F.array_join(F.concat(printed, valid(F.flatten(F.array(*runs))), F.array(F.lit("(?!)"))), "|"), F.lit(r")(?!\w)"))

    return F.when(text.rlike(CARD), _with(valid(starts(F.lit(PRINTED))), spelled)).otherwise(rf"{OTHERS}{PHONE})(?!\w)")


def pseudonymized(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, the text with pseudonyms, and how many values were replaced."""
    sought = docs.select("doc_id", "text", _pattern(F.col("text")).alias("pattern"))
    found = sought.select("doc_id", "text", "pattern", F.regexp_extract_all("text", F.col("pattern"), F.lit(0)).alias("values"))
    new = found.select("doc_id", "text", "pattern", "values", F.transform("values", lambda v: pseudonym(v, key)).alias("new"))
    between = F.split("text", F.col("pattern"), -1)
    joined = F.concat(F.array_join(F.zip_with(F.slice(between, 1, F.size("new")), "new", lambda a, b: F.concat(a, b)), ""), F.element_at(between, -1))
    return new.select(
        "doc_id",
        F.when(F.size("new") > 0, joined).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.size(F.filter(F.arrays_zip("values", "new"), lambda v: v["values"] != v["new"])), F.lit(0)).alias("n_replaced"),
    )


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms that stay the same across documents."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        warnings.warn(f"{KEY_SETTING} is not set: the pseudonyms use a public key and can be reversed by anyone", stacklevel=2)
    return pseudonymized(documents(spark, data_dir), key or TRIAL_KEY)
