"""Column expressions over depth frames and order books.

A frame payload is JSON text in one of two shapes: a partial book
``{"lastUpdateId", "bids", "asks"}`` or a diff ``{"e", "E", "s", "U", "u", "b", "a"}``.
Both decode as whole books.  Everything here is a JVM-side expression
(``from_json``, higher-order array functions), so decoding and metrics run
without a Python worker and without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookpulse.schemas import RAW_LEVELS

INF = float("inf")


def finite(x: Column) -> Column:
    """True when x is a number other than NaN and +/- infinity."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(INF))


def finite_positive(x: Column) -> Column:
    return finite(x) & (x > 0)


# Strict JSON: no single quotes, no bare NaN or Infinity (leading zeros and
# unquoted control characters are already refused by default).
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _one_value(payload: Column) -> Column:
    """The payload wrapped as ``[payload]``: a parser reading it must consume the
    whole text, so trailing characters after the first value make it invalid."""
    return F.concat(F.lit("["), payload, F.lit("]"))


def _closes_once(payload: Column) -> Column:
    """False for text that closes its ``[ ]`` wrapper early (``{"a":1}]junk``).

    The text is read again as a member of an object: nothing can close both
    wrappers early.  Only well-formedness is asked for, so no member is decoded.
    """
    wrapped = F.concat(F.lit('{"v":'), payload, F.lit("}"))
    options = STRICT_JSON | {"columnNameOfCorruptRecord": "bad"}
    return F.from_json(wrapped, "struct<bad:string>", options)["bad"].isNull()


def is_json(payload: Column) -> Column:
    """True for exactly one well-formed JSON value (object, array, string, number or null)."""
    values = F.from_json(_one_value(payload), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(values) == 1) & _closes_once(payload), F.lit(False))


# A number outside of quotes, after any quoted texts and signs since the last one.
_BARE_NUMBER = (
    r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-]++)*+)(-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)'
)
# Marks a number that was put in quotes; a character for private use, which no payload has.
_MARK = "\uE000"


def quoted_numbers(json: Column, mark: str = "") -> Column:
    """JSON text with its numbers as strings, since decoding would read them as
    doubles and write them anew (``1.5`` for ``1.50``, ``1.77E9``)."""
    return F.regexp_replace(json, F.lit(_BARE_NUMBER), F.lit(f'$1"{mark}$2"'))


def payload_map(payload: Column) -> Column:
    """Top-level members of a JSON object as text; null when the payload is not an object.

    A string is without its quotes, a number as it was written, also inside of a
    member that is an object or a list.  A repeated member is looked up at its
    first occurrence.
    """
    objects = F.from_json(_one_value(quoted_numbers(payload, _MARK)), "array<map<string,string>>", STRICT_JSON)
    found = F.when((F.size(objects) == 1) & _closes_once(payload), objects[0])
    inner = F.lit(f'"{_MARK}([^"]*)"')
    return F.transform_values(
        found,
        lambda _, text: F.when(text.startswith(_MARK), F.substr(text, F.lit(2))).otherwise(F.regexp_replace(text, inner, F.lit("$1"))),
    )


def member(m: Column, key: str) -> Column:
    return F.try_element_at(m, F.lit(key))


def raw_levels(side: Column) -> Column:
    """The levels of a side's JSON text, every item as text; null when it is not a list of lists."""
    bare = side.rlike(r"[\[,]\s*-?[0-9]")
    return F.from_json(F.when(bare, quoted_numbers(side)).otherwise(side), RAW_LEVELS)


def level_item(level: Column, i: int) -> Column:
    """A level's price or volume; null unless it is a plain decimal number.

    A cast alone would also take Java's suffixed and hexadecimal forms (``1d``, ``0x1p3``).
    """
    text = F.trim(F.get(level, i))
    return F.when(~text.rlike("[dDfFxX]"), text.try_cast("double"))


def level_ok(level: Column) -> Column:
    """A level survives when its first two items parse as finite numbers > 0."""
    return (
        level.isNotNull()
        & (F.size(level) >= 2)
        & finite_positive(level_item(level, 0))
        & finite_positive(level_item(level, 1))
    )


def parse_levels(side: Column) -> Column:
    """Each level parsed once: struct(price, volume, n = item count, level = 1-based number)."""
    return F.transform(
        side,
        lambda lv, i: F.struct(
            level_item(lv, 0).alias("price"),
            level_item(lv, 1).alias("volume"),
            F.coalesce(F.size(lv), F.lit(-1)).alias("n"),
            (i + 1).alias("level"),
        ),
    )


def parsed_ok(x: Column) -> Column:
    """A parsed level survives when it has two items that are finite numbers > 0."""
    return (x["n"] >= 2) & finite_positive(x["price"]) & finite_positive(x["volume"])


def strip_levels(parsed: Column) -> Column:
    return F.transform(parsed, lambda x: F.struct(x["price"].alias("price"), x["volume"].alias("volume")))


def kept_levels(parsed: Column) -> Column:
    """Surviving levels in sent order as ``struct(price, volume)``."""
    return strip_levels(F.filter(parsed, parsed_ok))


def sort_side(levels: Column, descending: bool) -> Column:
    """Stable sort by price; equal prices keep sent order and are never merged."""
    sign = -1.0 if descending else 1.0
    keyed = F.transform(
        levels,
        lambda lv, i: F.struct(
            (lv["price"] * F.lit(sign)).alias("k"),
            i.alias("i"),
            lv["price"].alias("price"),
            lv["volume"].alias("volume"),
        ),
    )
    return F.transform(
        F.array_sort(keyed),
        lambda x: F.struct(x["price"].alias("price"), x["volume"].alias("volume")),
    )


def side_sum(levels: Column) -> Column:
    return F.aggregate(levels, F.lit(0.0), lambda acc, lv: acc + lv["volume"])


def side_sum_by_level(levels: Column) -> Column:
    """Sum of volume * (1 / level number), level numbers 1-based."""
    weighted = F.transform(levels, lambda lv, i: lv["volume"] * (F.lit(1.0) / (i + 1)))
    return F.aggregate(weighted, F.lit(0.0), lambda acc, x: acc + x)


def event_time(payload: Column, m: Column, received_at: Column) -> Column:
    """Exchange event time ``E`` (epoch ms) when it is a JSON number, else arrival time.

    The decoded member text cannot tell ``"E": 1`` from ``"E": "1"``, so the raw
    payload is checked for an unquoted number after the key.
    """
    is_number = F.regexp_like(payload, F.lit(r'"E"\s*:\s*-?[0-9]'))
    millis = member(m, "E").try_cast("decimal(38,3)")
    micros = (millis * F.lit(1000)).try_cast("bigint")
    return F.when(is_number & micros.isNotNull(), F.timestamp_micros(micros)).otherwise(received_at)


def update_id(m: Column) -> Column:
    """First of lastUpdatedId, lastUpdateId, u, U that is an integer other than 0."""
    ids = [
        member(m, key).try_cast("bigint")
        for key in ("lastUpdatedId", "lastUpdateId", "u", "U")
    ]
    return F.coalesce(*[F.when(x != 0, x) for x in ids])


def norm_symbol(symbol: Column) -> Column:
    return F.upper(F.trim(symbol))
