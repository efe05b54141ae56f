"""Personal numbers and dates replaced by pseudonyms of the same format.

Each value is checked and then permuted among all values of its format by a keyed
Feistel network. Equal values get equal pseudonyms in all texts, different ones differ,
and a later run with the same key continues the mapping. Only DataFrame functions are
used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
# The Gregorian calendar repeats after so many months (400 years).
CALENDAR_MONTHS = 4_800
# So many of the days, 9 times 9,833, are later than the 12th of their month.
LATE_DAY_FACTORS = (9, 9_833)

DATES = {r"\d{4}-\d{2}-\d{2}": "yyyy-MM-dd", r"\d{2}\.\d{2}\.\d{4}": "dd.MM.yyyy", r"\d{2}/\d{2}/\d{4}": "MM/dd/yyyy"}
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
# How card numbers are grouped, in the order in which they are tried. Years and numbers
# with leading zeros often stand in rows of four digits; no such card begins like them.
CARD_GROUPS = [r"\d{13,19}", *(r"(?!0|1[89]|20)" + "[ -]".join(rf"\d{{{n}}}" for n in groups)
                               for groups in ("4444", "465", "464", "44443", "88", "4333"))]
MARKS = "abcdefg"
# Country codes by the number of digits after them, where that is definite.
PHONE_DIGITS = {
    (10,): "1|7|30|44|52|57|90|91|98", (9,): "27|31|33|34|40|41|48|56|61|212|254|351|380|420|421|966",
    (8,): "45|47|65|216|370|371|852", (10, 11): "49|54|55|86", (9, 10): "39|81|82", (8, 9): "32|36|46|51|886|971|972",
}
COUNTRY = rf"\+(?:{'|'.join(PHONE_DIGITS.values())}|\d{{1,3}})"
ANY_PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)"
# The definite length comes first, so that a number after the phone is not taken in.
PHONE = f"(?:{ANY_PHONE}(?:" + "|".join(
    rf"(?<=\+(?:{codes})" + r"\)?[ .-]?\(?\d" * n + ")" for digits, codes in PHONE_DIGITS.items() for n in digits) + f")|{ANY_PHONE})"
# North American numbers, and numbers with a leading zero, which count only after a word such as "phone".
NATIONAL = (r"(?:1[.-])?(?:[2-9]\d\d-[2-9]\d\d-\d{4}|[2-9]\d\d\.[2-9]\d\d\.\d{4})|\([2-9]\d\d\) ?[2-9]\d\d[ .-]\d{4}")
LOCAL = r"0\d(?:[ /-]?\d){6,10}"
# Length of the account numbers (IBAN) of each country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(
    rf"(?:{codes})\d\d(?:[0-9A-Z]{{{size - 4}}}|(?: [0-9A-Z]{{4}}){{{size // 4 - 1}}}" + (rf" [0-9A-Z]{{{size % 4}}})" if size % 4 else ")")
    for size, codes in IBAN_LENGTHS.items())
# Public, local and link-local IPv6 addresses; other words with colons are none.
GROUP = "[0-9A-Fa-f]{1,4}"
ADDRESS_6 = (r"(?:[23][0-9A-Fa-f]{3}|[fF][c-eC-E][0-9A-Fa-f]{2})"
             rf"(?:(?::{GROUP}){{7}}|(?::{GROUP}){{0,6}}::(?:{GROUP}(?::{GROUP}){{0,5}})?)")
MAIL = r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
SECRET = r"[0-9A-Fa-f]{16,}+"
# Other keys have both letters and digits.
MIXED_SECRET = r"(?=[A-Za-z_-]*+\d)(?=[0-9_-]*+[A-Za-z])[0-9A-Za-z_-]{16,}+"
OTHERS = "|".join([
    *(rf"(?<![\d./-]){date}(?![/-]?\d)" for date in DATES),
    rf"(?<![\d.]){ADDRESS}(?!\.?\d)",
    rf"(?<![\d-]){SOCIAL}(?![\d-])",
    rf"(?<![\d.-])(?:{NATIONAL})(?![\d-]|\.\d)",
    rf"(?<=(?i:tel|phone|mobile|fax)[.:]{{0,2}} {{0,2}}){LOCAL}(?![ /-]?\d)",
])
# Neighbouring numbers, any of which may belong to a card number. Values of other kinds end
# the run, and a single number that is too long for a card is none.
RUN = (r"(?!\d{20}\d*+(?![ -]\d))"
       rf"\d(?:-?\d| (?!{OTHERS}|[A-Za-z0-9._%+-]{{1,64}}+@)\d){{12,}}+")
# Each branch begins with a test that fails at once in running text, but for that of
# mail addresses, which is left out where a text has no @.
NUMBERS = "|".join([
    rf"(?<![0-9A-Za-z])(?=[0-9A-Za-z_-]{{16}})(?<=(?i:token|secret|key|password)[\"' ]{{0,3}}[=:][\"' ]{{0,3}})"
    rf"(?:{SECRET}(?![0-9A-Za-z_-])|{MIXED_SECRET})",
    rf"(?<![0-9A-Za-z])(?=[A-Z]{{2}}\d)(?:{IBAN})(?![0-9A-Za-z])",
    rf"(?<![0-9A-Za-z:.])(?=[23fF][0-9A-Fa-f]{{3}}:){ADDRESS_6}(?![0-9A-Za-z:])",
    rf"(?=[0-9+(])(?:{PHONE}|{OTHERS}|(?<!\d){RUN})",
])
PATTERN = rf"(?<![A-Za-z0-9._%+-]){MAIL}|{NUMBERS}"


def _feistel(a: Column, b: Column, a_size: Column, b_size: Column, key: str, kind: str | Column) -> Column:
    """Permute the pairs (a, b) with 0 <= a < a_size and 0 <= b < b_size."""

    def mixed(turn: Column, value: Column) -> Column:
        text = F.concat_ws(":", F.lit(key), kind if isinstance(kind, Column) else F.lit(kind), turn.cast("string"), a_size.cast("string"), b_size.cast("string"),
                           value.cast("string"))
        return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")

    def one_round(now: Column, turn: Column) -> Column:
        left = F.when(turn % 2 == 1, F.pmod(now["a"] + F.pmod(mixed(turn, now["b"]), a_size), a_size)).otherwise(now["a"])
        right = F.when(turn % 2 == 0, F.pmod(now["b"] + F.pmod(mixed(turn, now["a"]), b_size), b_size)).otherwise(now["b"])
        return F.struct(left.alias("a"), right.alias("b"))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _permuted(text: Column, base: int, key: str, kind: str | Column) -> Column:
    """Another string of the same length over the digits of ``base``; 22 digits at most."""
    half = F.floor(F.length(text) / 2).cast("int")
    rest = F.length(text) - half
    powers = F.array(*[F.lit(base ** i) for i in range(12)]).cast("array<long>")

    def number(part: Column) -> Column:
        return F.coalesce(F.conv(part, base, 10), F.lit("0")).cast("long")

    def digits(value: Column, count: Column) -> Column:
        return F.when(count == 0, F.lit("")).otherwise(F.lpad(F.conv(value.cast("string"), 10, base), count, F.lit("0")))

    mixed = _feistel(number(F.substr(text, F.lit(1), half)), number(F.substr(text, half + 1)),
                     F.element_at(powers, half + 1), F.element_at(powers, rest + 1), key, kind)
    return _bound(mixed, lambda m: F.lower(F.concat(digits(m["a"], half), digits(m["b"], rest))))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _laid_out(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in turn by ``digits``."""

    def character(new: Column, i: Column) -> Column:
        old = F.substr(text, i, F.lit(1))
        place = F.length(_digits(F.substr(text, F.lit(1), i)))
        return F.when(old.between("0", "9"), F.substr(new, place, F.lit(1))).otherwise(old)

    return _bound(digits, lambda new: F.concat_ws("", F.transform(
        F.sequence(F.lit(1), F.length(text)), lambda i: character(new, i))))


def _luhn(digits: Column) -> Column:
    """Luhn sum of a string of digits, modulo 10."""

    def value(i: Column) -> Column:
        digit = F.substr(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise((digit * 2) % 10 + F.floor(digit / 5).cast("int"))

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), value), F.lit(0), lambda a, b: a + b) % 10


def _card(text: Column, key: str) -> Column:
    digits = _digits(text)
    payload = _permuted(F.substr(digits, F.lit(1), F.length(digits) - 1), 10, key, "card")
    checked = _bound(payload, lambda p: F.concat(p, ((10 - _luhn(F.concat(p, F.lit("0")))) % 10).cast("string")))
    return F.when(_luhn(digits) == 0, _laid_out(text, checked)).otherwise(text)


def _cards(run: Column, key: str) -> Column:
    """Neighbouring numbers with the card numbers among them replaced, and how many changed.

    A number that begins a valid card in one of the usual groupings is marked, and the
    marked cards are taken from the left. Without any, the longest numbers are tried.
    """
    def mark(near: Column) -> Column:
        cards = F.array(*[F.concat(F.lit(m), F.regexp_extract(near, rf"^(?:{groups})(?!\d)", 0))
                          for m, groups in zip(MARKS, CARD_GROUPS)])
        valid = F.filter(cards, lambda card: (F.length(card) > 1) & (_luhn(_digits(card)) == 0))
        return F.coalesce(F.substr(F.get(valid, F.lit(0)), F.lit(1), F.lit(1)), F.lit(""))

    def plain(text: Column) -> Column:
        return F.translate(text, MARKS, "")

    marked = _bound(F.regexp_extract_all(run, F.lit(r"\d+[ -]?"), F.lit(0)), lambda numbers: F.concat_ws("", F.transform(
        numbers, lambda number, i: F.concat(mark(F.concat_ws("", F.slice(numbers, i + 1, F.lit(5)))), number))))
    cards = "|".join(m + groups.replace("[ -]", f"[ -][{MARKS}]?") + r"(?!\d)" for m, groups in zip(MARKS, CARD_GROUPS))

    def replaced(line: Column) -> Column:
        pattern = F.when(line.rlike(f"[{MARKS}]"), F.lit(cards)).otherwise(F.lit(CARD))
        pairs = F.transform(F.regexp_extract_all(line, pattern, F.lit(0)),
                            lambda card: F.struct(plain(card).alias("old"), _card(plain(card), key).alias("new")))
        return _bound(pairs, lambda p: F.struct(
            plain(F.concat_ws("", F.zip_with(F.split(line, pattern, -1), p, lambda between, pair: F.concat(
                between, F.coalesce(pair["new"], F.lit("")))))).alias("new"),
            F.size(F.filter(p, lambda pair: pair["old"] != pair["new"])).alias("changed")))

    return _bound(marked, replaced)


def _phone(text: Column, key: str) -> Column:
    country = F.regexp_extract(text, rf"^(?:{COUNTRY}|1[.-])", 0)
    rest = F.substr(text, F.length(country) + 1)
    return F.concat(country, _laid_out(rest, _permuted(_digits(rest), 10, key, "phone")))


def _address(text: Column, key: str) -> Column:
    part = F.transform(F.split(text, r"\."), lambda p: p.cast("int"))
    mixed = _feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(65_536), F.lit(65_536), key, "address")
    new = _bound(mixed, lambda m: F.concat_ws(".", *[F.floor(m[side] / by).cast("int") % 256 for side in "ab" for by in (256, 1)]))
    return F.when(F.array_max(part) <= 255, new).otherwise(text)


def _date(text: Column, layout: str, key: str) -> Column:
    """Permute the dates after the 12th of a month, and all others, each among themselves.

    So 25/12/1990 gets the date that 1990-12-25 gets, and none that MM/dd/yyyy could mean.
    """
    start = F.lit("1800-01-01").cast("date")
    rows, columns = LATE_DAY_FACTORS

    def before(month: Column) -> Column:
        """Days over 12 in the months before this one, counted from the first."""
        return F.datediff(F.add_months(start, month), start) - 12 * month

    def late(number: Column) -> Column:
        near = F.floor(number * CALENDAR_MONTHS / (rows * columns)).cast("int")
        month = F.array_max(F.filter(F.sequence(near - 1, near + 1), lambda m: before(m) <= number))
        return _bound(month, lambda m: F.date_add(F.add_months(start, m), (number - before(m)).cast("int") + 12))

    def read(form: str) -> Column:
        return F.to_date(F.try_to_timestamp(text, F.lit(form)))

    def replaced(date: Column) -> Column:
        month, day = (F.year(date) - 1800) * 12 + F.month(date) - 1, F.dayofmonth(date)
        number, over = before(month) + day - 13, day > 12
        mixed = _feistel(F.when(over, F.floor(number / columns)).otherwise(month), F.when(over, number % columns).otherwise(day - 1),
                         F.when(over, rows).otherwise(CALENDAR_MONTHS), F.when(over, columns).otherwise(12), key, "date")
        new = _bound(mixed, lambda m: F.when(over, _bound(m["a"] * columns + m["b"], late)).otherwise(
            F.date_add(F.add_months(start, m["a"].cast("int")), m["b"].cast("int"))))
        return F.when(month.between(0, CALENDAR_MONTHS - 1), new)

    if layout != "MM/dd/yyyy":
        return F.coalesce(F.date_format(_bound(read(layout), replaced), layout), text)
    new = _bound(F.coalesce(read(layout), read("dd/MM/yyyy")), replaced)
    return F.coalesce(F.when(read(layout).isNull(), F.date_format(new, "dd/MM/yyyy")).otherwise(F.date_format(new, layout)), text)


def _remainder_97(text: Column) -> Column:
    """Remainder by 97 of a number in which letters stand for 10 to 35."""
    def add(total: Column, character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code < 65, total * 10 + code - 48).otherwise(total * 100 + code - 55) % 97

    return F.aggregate(F.split(text, ""), F.lit(0), add)


def _valid_iban(text: Column) -> Column:
    plain = F.replace(text, F.lit(" "))
    return (_remainder_97(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))) == 1) & F.substring(plain, 3, 2).between("02", "98")


def _iban(text: Column, key: str) -> Column:
    """New digits after the country, and the check digits that belong to them; letters stay."""
    country, rest = F.substring(text, 1, 2), F.substr(text, F.lit(5))
    new = _laid_out(rest, _in_pieces(_digits(rest), 10, key, "account"))
    return _bound(new, lambda n: F.concat(country, F.lpad(
        (98 - _remainder_97(F.concat(F.replace(n, F.lit(" ")), country, F.lit("00")))).cast("string"), 2, "0"), n))


def _address_6(text: Column, key: str) -> Column:
    """All but the first group permuted, with eight groups written out."""
    def groups(part: Column) -> Column:
        return F.filter(F.split(F.coalesce(part, F.lit("")), ":"), lambda g: g != "")

    sides = F.split(F.lower(text), "::")
    left, right = groups(sides[0]), groups(F.get(sides, F.lit(1)))
    between = F.array_repeat(F.lit("0"), F.lit(8) - F.size(left) - F.size(right))
    every = F.transform(F.concat(left, between, right), lambda g: F.lpad(g, 4, "0"))

    def written(full: Column) -> Column:
        new = F.concat(F.substring(full, 1, 4), _permuted(F.substring(full, 5, 14), 16, key, "site"),
                       _permuted(F.substring(full, 19, 14), 16, key, "host"))
        return F.concat_ws(":", F.regexp_extract_all(new, F.lit(".{4}"), F.lit(0)))

    return F.when(F.size(every) == 8, _bound(F.concat_ws("", every), written)).otherwise(text)


def _in_pieces(text: Column, base: int, key: str, kind: str) -> Column:
    """Permute runs of letters and digits, at most 22 characters at a time; lower case."""
    runs = F.regexp_extract_all(F.lower(text), F.lit("[0-9a-z]{1,22}|[^0-9a-z]+"), F.lit(0))
    return F.concat_ws("", F.transform(runs, lambda r: F.when(r.rlike("^[0-9a-z]"), _permuted(r, base, key, kind)).otherwise(r)))


def _secret(text: Column, key: str) -> Column:
    new = _in_pieces(text, 16, key, "secret")
    return F.when(text == F.upper(text), F.upper(new)).otherwise(new)


def _mixed_secret(text: Column, key: str) -> Column:
    """Permute letters and digits; what stands for a capital letter is one, if it is a letter."""
    def piece(old: Column) -> Column:
        # Secrets that differ in capitals only are permuted in different ways.
        capitals = F.regexp_replace(old, "[^A-Z]", ".")
        return _bound(_permuted(F.lower(old), 36, key, capitals), lambda new: F.concat_ws("", F.zip_with(
            F.split(old, ""), F.split(new, ""), lambda a, b: F.when(a.between("A", "Z"), F.upper(b)).otherwise(b))))

    runs = F.regexp_extract_all(text, F.lit("[0-9A-Za-z]{1,22}|[^0-9A-Za-z]+"), F.lit(0))
    return F.concat_ws("", F.transform(runs, lambda r: F.when(r.rlike("^[0-9A-Za-z]"), piece(r)).otherwise(r)))


def _mail(text: Column, key: str) -> Column:
    return F.concat(_in_pieces(F.substring_index(text, "@", 1), 36, key, "mail"), F.lit("@"), F.substring_index(text, "@", -1))


def _pseudonym(found: Column, key: str) -> Column:
    """Struct of what stands in place of ``found``, and how many values in it changed."""
    def whole(pattern: str) -> Column:
        return found.rlike(f"^(?:{pattern})$")

    new = F.when(F.contains(found, F.lit("@")), _mail(found, key)).when(whole(f"{PHONE}|{NATIONAL}"), _phone(found, key))
    for pattern, layout in DATES.items():
        new = new.when(whole(pattern), _date(found, layout, key))
    account = whole(IBAN)
    new = (new.when(whole(ADDRESS), _address(found, key))
           .when(whole(SOCIAL), _laid_out(found, _permuted(_digits(found), 10, key, "social")))
           .when(whole(LOCAL), _laid_out(found, _permuted(_digits(found), 10, key, "phone")))
           .when(whole(ADDRESS_6), _address_6(found, key))
           .when(account, F.when(_valid_iban(found), _iban(found, key)).otherwise(found))
           .when(whole(SECRET), _secret(found, key))
           .otherwise(_mixed_secret(found, key)))
    single = _bound(new, lambda n: F.struct(n.alias("new"), (n != found).cast("int").alias("changed")))
    # What only looks like an account number may hold a card number.
    head = F.when(account & ~_valid_iban(found), F.regexp_extract(found, r"^.{4} ?", 0)).otherwise("")
    numbers = F.substr(found, F.length(head) + 1)
    cards = _bound(_cards(numbers, key), lambda c: F.struct(F.concat(head, c["new"]).alias("new"), c["changed"].alias("changed")))
    return F.when(numbers.rlike(f"^(?:{RUN})$"), cards).otherwise(single)


def pseudonymise(text: Column, key: str) -> Column:
    """Struct of the new ``text`` and ``n_replaced``, the number of values that changed.

    Found are

    * mail addresses: the part before the @ changes;
    * phone numbers with a country code, which stays, North American ones also without it,
      and numbers with a leading zero after a word such as ``phone``;
    * IPv4 addresses, and IPv6 addresses, which are then written in full;
    * dates from 1800 to 2199, where all notations of a date lead to the same new one;
    * social security numbers, card numbers, and account numbers (IBAN);
    * secrets of 16 characters or more after a word such as ``token`` and ``=`` or ``:``, if
      they are hexadecimal or have both letters and digits.

    Numbers that fail their check (Luhn, IBAN, range, calendar) stay as they are, and new
    ones pass it too. Numbers beside a card stay, and so do those after a phone number if its
    country has numbers of a definite length. Null stays null, and a text without such values
    stays the same.
    """
    found = (F.when(F.contains(text, F.lit("@")), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)))
             .otherwise(F.regexp_extract_all(text, F.lit(NUMBERS), F.lit(0))))
    pairs = F.transform(found, lambda f: _pseudonym(f, key))
    return _bound(pairs, lambda p: F.struct(
        F.when(text.isNull() | (F.size(p) == 0), text).otherwise(F.concat_ws("", F.zip_with(
            F.split(text, PATTERN, -1), p, lambda between, pair: F.concat(between, F.coalesce(pair["new"], F.lit("")))))).alias("text"),
        F.aggregate(p, F.lit(0), lambda n, pair: n + pair["changed"]).alias("n_replaced")))
