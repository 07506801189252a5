"""Format-preserving pseudonyms for personal data.

Card numbers, IBANs, US social security numbers, phone numbers (North American
ones, and international ones with a leading +), IPv4 addresses, e-mail addresses
and dates in digits with a four-digit year are replaced by others of the same format. A keyed Feistel network
permutes the values of each format, so equal values get equal pseudonyms in all
documents, different values never share one, and the holder of the key can
reverse it.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.sources.tables import read_table

ROUNDS = 8
#: Days from 1800-01-01 to 2199-12-31: 400 years always have 146,097 days, which is 189 times 773.
FIRST_DAY, DAY_FACTORS = "1800-01-01", (189, 773)

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: A host has 127 labels at most.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,125}\.[A-Za-z]{2,}"
ADDRESS = rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9A-Za-z-])(?:1[89]|2[01])[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9A-Za-z-])"
PHONE = r"(?<![0-9A-Za-z+])(?:\+[0-9]{1,3}[ -]?)?(?:\([0-9]{2,4}\)[ -]?|[0-9]{3}[ -])[0-9]{3,4}[ -][0-9]{3,4}(?![0-9A-Za-z])"
NUMBER = r"(?<![0-9A-Za-z+/_-])[0-9]{4}(?:(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}|[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9A-Za-z+/=_-])"
#: Day and month first, in either order.
_DAY, _MONTH, _YEAR = "(?:0?[1-9]|[12][0-9]|3[01])", "(?:0?[1-9]|1[0-2])", "(?:1[89]|2[01])[0-9]{2}"
DAY_DATE = rf"(?<![0-9A-Za-z])(?<![0-9][./]){_DAY}(?:\.{_MONTH}\.|/{_DAY}/){_YEAR}(?![0-9A-Za-z]|[./][0-9])"
DOTTED_PHONE = r"(?<![0-9A-Za-z+])(?<![0-9]\.)(?:\+?1\.)?[0-9]{3}\.[0-9]{3}\.[0-9]{4}(?![0-9A-Za-z]|\.[0-9])"
#: Country codes that start no longer one, and all others.
_COUNTRY = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
WORLD_PHONE = (
    rf"(?<![0-9A-Za-z+]){_COUNTRY}[ .-]?(?:\(0\) ?)?"
    r"(?:(?:\(?[0-9]{1,5}\)?[ ./-]?)?[0-9]{5,10}|\(?[0-9]{1,4}\)?(?:[ .-][0-9]{2,4}){2,4})(?![0-9A-Za-z])"
)
SOCIAL = r"(?<![0-9A-Za-z+/_-])(?!000|666)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9A-Za-z+/=_-])"
#: Length of an IBAN by country.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBANS = "|".join(
    rf"(?:{'|'.join(c.split())})[0-9]{{2}}(?:[ -]?[0-9A-Z]{{4}}){{{n // 4 - 1}}}" + (rf"[ -]?[0-9A-Z]{{{n % 4}}}" if n % 4 else "")
    for n, c in IBAN_COUNTRIES.items()
)
IBAN = rf"(?<![0-9A-Za-z])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBANS})(?![0-9A-Za-z])"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use).getItem(0)


def feistel(left: Column, right: Column, sizes: tuple[Column, Column], key: str) -> Column:
    """Permute pairs (left, right) with 0 <= left < sizes[0] and 0 <= right < sizes[1]; both stay in range."""
    first, second = (s.cast("long") for s in sizes)

    def keyed(i: Column, value: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("/", F.lit(key), first, second, i, value), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(left.cast("long").alias("l"), right.cast("long").alias("r")),
        lambda s, i: F.struct(
            F.when(i % 2 == 0, s["l"]).otherwise(F.pmod(s["l"] + keyed(i, s["r"], first), first)).alias("l"),
            F.when(i % 2 == 1, s["r"]).otherwise(F.pmod(s["r"] + keyed(i, s["l"], second), second)).alias("r"),
        ),
    )


def permute_string(value: Column, key: str, radix: int = 10) -> Column:
    """Permute the strings of one length over the first ``radix`` of 0-9a-z; at most 22 characters."""
    number = lambda part: F.coalesce(F.conv(part, radix, 10).cast("long"), F.lit(0))
    size = lambda count: F.pow(F.lit(float(radix)), count).cast("long")
    text = lambda part, count: F.substring(F.lpad(F.lower(F.conv(part.cast("string"), 10, radix)), count, F.lit("0")), F.lit(1), count)

    def permuted(s: Column) -> Column:
        value, half, rest = s["value"], s["half"], s["rest"]
        left, right = F.substring(value, F.lit(1), half), F.substring(value, half + 1, rest)
        moved = feistel(number(left), number(right), (size(half), size(rest)), key)
        return bind(moved, lambda m: F.concat(text(m["l"], half), text(m["r"], rest)))

    half = F.floor(F.length(value) / 2).cast("int")
    return bind(F.struct(value.alias("value"), half.alias("half"), (F.length(value) - half).alias("rest")), permuted)


def permute_blocks(value: Column, key: str, radix: int = 10) -> Column:
    """Permute strings of any length in blocks of 20 characters."""
    blocks = F.sequence(F.lit(0), F.floor((F.length(value) - 1) / 20).cast("int"))
    return F.array_join(F.transform(blocks, lambda i: permute_string(F.substring(value, i * 20 + 1, F.lit(20)), key, radix)), "")


def refill(template: Column, filling: Column, kind: str) -> Column:
    """Put the characters of ``filling`` where the template has characters of a class."""
    places = F.filter(F.split(template, ""), lambda c: c != "")
    return F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit("").alias("out")),
        lambda s, c: F.struct(
            (s["n"] + c.rlike(kind).cast("int")).alias("n"),
            F.concat(s["out"], F.when(c.rlike(kind), F.substring(filling, s["n"] + 1, F.lit(1))).otherwise(c)).alias("out"),
        ),
        lambda s: s["out"],
    )


def _luhn(digits: Column) -> Column:
    """Check-digit sum of a payload: every second digit from the right is doubled."""
    doubled = lambda d, i: F.when(i % 2 == 0, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)
    values = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), lambda c: c.cast("int"))
    return F.aggregate(F.transform(values, doubled), F.lit(0), lambda a, b: a + b)


def number_pseudonym(value: Column, key: str) -> Column:
    """A number with a valid check digit gets another valid one; an invalid one stays invalid. Separators stay."""

    def permuted(digits: Column) -> Column:
        payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
        check = lambda moved: F.pmod(F.substring(digits, -1, 1).cast("int") + _luhn(payload) - _luhn(moved), F.lit(10))
        return bind(permute_string(payload, f"{key}/number"), lambda moved: F.concat(moved, check(moved).cast("string")))

    return bind(bind(F.regexp_replace(value, "[^0-9]", ""), permuted), lambda moved: refill(value, moved, "[0-9]"))


def phone_pseudonym(value: Column, key: str) -> Column:
    """All digits but the country code's are permuted."""
    country = F.regexp_extract(value, rf"^(?:\+[0-9]{{1,3}}(?![0-9])|{_COUNTRY}|1(?=\.))", 0)
    local = F.substring(value, F.length(country) + 1, F.length(value))
    moved = permute_string(F.regexp_replace(local, "[^0-9]", ""), f"{key}/phone")
    return F.concat(country, bind(moved, lambda m: refill(local, m, "[0-9]")))


def address_pseudonym(value: Column, key: str) -> Column:
    """A network address becomes another valid one."""
    part = [F.split(value, r"\.").getItem(i).cast("long") for i in range(4)]
    size = F.lit(1 << 16)
    moved = feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], (size, size), f"{key}/address")
    return bind(moved, lambda m: F.concat_ws(".", *[x for half in ("l", "r") for x in (F.floor(m[half] / 256), m[half] % 256)]))


def move_date(date: Column, key: str) -> Column:
    """Permute the dates of the years 1800 to 2199."""
    a, b = DAY_FACTORS
    days = F.datediff(date, F.lit(FIRST_DAY).cast("date"))
    moved = feistel(F.floor(days / b), days % b, (F.lit(a), F.lit(b)), f"{key}/date")
    return bind(moved, lambda m: F.date_add(F.lit(FIRST_DAY).cast("date"), (m["l"] * b + m["r"]).cast("int")))


def date_pseudonym(value: Column, key: str) -> Column:
    """A date of the years 1800 to 2199 becomes another; what isn't a date stays."""
    return F.coalesce(F.date_format(move_date(F.try_to_date(value, "yyyy-MM-dd"), key), "yyyy-MM-dd"), value)


def day_date_pseudonym(value: Column, key: str) -> Column:
    """The same for 31.12.1999, 12/31/1999 and 31/12/1999: a date gets the same pseudonym in all formats but the last.

    With slashes, the month comes first unless only the other order is a date.
    Such a date moves on until its day can't be a month either, so that
    the two orders never share a pseudonym.
    """
    short = value.rlike("^[0-9][./]|[./][0-9][./]")
    written = lambda date, long, brief: F.when(short, F.date_format(date, brief)).otherwise(F.date_format(date, long))
    moved = lambda pattern: move_date(F.try_to_date(value, pattern), key)
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(64)), moved("d/M/yyyy"), lambda d, _: F.when(F.dayofmonth(d) <= 12, move_date(d, key)).otherwise(d)
    )
    dotted, month_first = written(moved("d.M.yyyy"), "dd.MM.yyyy", "d.M.yyyy"), written(moved("M/d/yyyy"), "MM/dd/yyyy", "M/d/yyyy")
    return F.coalesce(F.when(value.contains("."), dotted).otherwise(F.coalesce(month_first, written(walked, "dd/MM/yyyy", "d/M/yyyy"))), value)


def social_pseudonym(value: Column, key: str) -> Column:
    """A social security number becomes another that can be issued; one for taxpayers without (from 900 on) stays one."""
    area, group, serial = (F.split(value, "-").getItem(i).cast("long") for i in range(3))
    tax = area >= 900
    left = F.when(tax, area - 900).otherwise(area - 1 - (area > 666).cast("long"))
    moved = feistel(left, (group - 1) * 9999 + serial - 1, (F.when(tax, 100).otherwise(898), F.lit(99 * 9999)), f"{key}/social")
    first = lambda m: F.when(tax, m["l"] + 900).otherwise(m["l"] + 1 + (m["l"] >= 665).cast("long"))
    return bind(moved, lambda m: F.format_string("%03d-%02d-%04d", first(m), F.floor(m["r"] / 9999) + 1, m["r"] % 9999 + 1))


def iban_pseudonym(value: Column, key: str) -> Column:
    """The country stays, digits become digits and letters letters; check digits stay valid or invalid."""
    upper, low = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdefghijklmnop"
    country = F.substring(value, 1, 2)

    def check(account: Column) -> Column:
        """The valid check digits, from 2 to 98."""
        signs = F.filter(F.split(F.concat(account, country, F.lit("00")), ""), lambda c: c != "")
        number = lambda c: F.conv(c, 36, 10).cast("int")
        return 98 - F.aggregate(signs, F.lit(0), lambda s, c: (s * F.when(c.rlike("[0-9]"), 10).otherwise(100) + number(c)) % 97)

    def permuted(account: Column) -> Column:
        digits = permute_blocks(F.regexp_replace(account, "[^0-9]", ""), f"{key}/iban")
        letters = F.translate(permute_blocks(F.translate(F.regexp_replace(account, "[^A-Z]", ""), upper, low), f"{key}/iban", 26), low, upper)
        return refill(refill(account, letters, "[A-Z]"), digits, "[0-9]")

    def written(s: Column) -> Column:
        old = F.substring(value, 3, 2).cast("int")
        new = F.pmod(old - check(s["old"]) + check(s["new"]) - 2, F.lit(97)) + 2
        digits = F.format_string("%02d", F.when(old.between(2, 98), new).otherwise(old))  # others are never valid
        return refill(value, F.concat(country, digits, s["new"]), "[0-9A-Z]")

    account = F.substring(F.regexp_replace(value, "[ -]", ""), 5, 40)
    return bind(bind(account, lambda a: F.struct(a.alias("old"), permuted(a).alias("new"))), written)


def email_pseudonym(value: Column, key: str) -> Column:
    """Letters and digits of each part are permuted in blocks of 20; signs and the top-level domain stay."""
    stem = F.lower(F.regexp_extract(value, r"^(.*)\.[A-Za-z]+$", 1))
    letters = F.regexp_replace(stem, "[^0-9a-z]", "")
    moved = permute_blocks(letters, f"{key}/email", 36)
    return F.concat(bind(moved, lambda m: refill(stem, m, "[0-9a-z]")), F.regexp_extract(value, r"\.[A-Za-z]+$", 0))


#: Kind, pattern and pseudonym of each format, in this order: an address or a date must not be taken for a number.
KINDS: list[tuple[str, str, Callable[[Column, str], Column]]] = [
    ("email", EMAIL, email_pseudonym),
    ("address", ADDRESS, address_pseudonym),
    ("date", DATE, date_pseudonym),
    ("date", DAY_DATE, day_date_pseudonym),
    ("number", IBAN, iban_pseudonym),
    ("number", SOCIAL, social_pseudonym),
    ("phone", PHONE, phone_pseudonym),
    ("phone", DOTTED_PHONE, phone_pseudonym),
    ("phone", WORLD_PHONE, phone_pseudonym),
    ("number", NUMBER, number_pseudonym),
]


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The documents with personal data replaced in the text, and one ``n_<kind>`` column per kind.

    All other columns are kept; a column that has the name of a count is
    replaced. An empty table stays empty. A null text stays null, with counts of zero. Texts are read
    whole. One pattern with all kinds cuts a text into matches and what lies
    between them, so nothing is replaced twice. Every kind has a digit or an @,
    which most texts lack.
    """
    pattern = "|".join(f"(?:{p})" for _, p, _ in KINDS)
    text = F.col(text_col)
    none = F.expr("cast(array() as array<struct<format:int,old:string>>)")
    format_of = lambda m: F.coalesce(*[F.when(m.rlike(f"^(?:{p})$"), F.lit(i)) for i, (_, p, _) in enumerate(KINDS)])
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.struct(format_of(m).alias("format"), m.alias("old")))

    def replaced(m: Column) -> Column:
        out = m["old"]
        for i, (_, _, pseudonym) in enumerate(KINDS):
            out = F.when(m["format"] == i, pseudonym(m["old"], key)).otherwise(out)
        return out

    held = "_found"
    while held in map(str.lower, docs.columns):
        held += "_"
    cut = docs.withColumn(held, F.when(text.rlike("[0-9@]") & text.rlike(pattern), found).otherwise(none))
    parts = F.zip_with(F.split(text, pattern, -1), F.transform(held, replaced), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    count = lambda kind: F.size(F.filter(held, lambda m: m["format"].isin([i for i, (k, _, _) in enumerate(KINDS) if k == kind]))).cast("long")
    counts = {f"n_{k}": count(k) for k, _, _ in KINDS}
    return cut.withColumns(counts | {text_col: F.when(F.size(held) > 0, F.array_join(parts, "")).otherwise(text)}).drop(held)


def document_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace personal data in all documents.

    The key is the session's setting ``spark.lakekit.pseudonymKey``. Without it,
    a random one is drawn: values then stay linked within this result, but not
    with others, and nobody can reverse them.
    """
    key = spark.conf.get("spark.lakekit.pseudonymKey", None) or secrets.token_hex(16)
    return pseudonymize(read_table(spark, sf_dir, "documents").select("doc_id", "text"), key)
