"""Column expressions used by staging and reporting.

Every function here maps Columns to a Column built only from
``pyspark.sql.functions``, so the work stays inside whole-stage codegen and
never crosses into Python. Nothing depends on the session time zone: texts
without an offset are read as UTC, and local wall times are computed from
epoch microseconds.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour offset of every *_local column and of loaddate (UTC+3, no daylight saving).
DEFAULT_OFFSET_HOURS = 3

# ISO-8601 date-time accepted in raw timestamp texts: date, 'T' or space, time,
# optional fraction, optional 'Z' or +hh:mm / -hh:mm offset (matched after trim
# and upper-casing, so 't' and 'z' are accepted too).
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
ISO_OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"

# Decimal number accepted in raw money texts after trimming: optional sign,
# digits with optional fraction, optional exponent.
AMOUNT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def ntz_epoch() -> Column:
    """1970-01-01 00:00:00 as timestamp_ntz."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- text / keys

def null_safe_concat(cols: list[Column | str], sep: str) -> Column:
    """Cast each column to text, read NULL as '' and join with ``sep``.

    Bare ``concat_ws`` skips a NULL together with its separator, which would
    make ('a', NULL, 'b') and ('a', 'b') collide.
    """
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def run_time_text(run_ts: datetime) -> str:
    """Text of a run instant as the surrogate keys embed it: 'YYYY-MM-DD HH:MM:SS[.ffffff]+00'."""
    utc = run_ts.astimezone(timezone.utc)
    text = utc.strftime("%Y-%m-%d %H:%M:%S")
    if utc.microsecond:
        text += f".{utc.microsecond:06d}".rstrip("0")
    return text + "+00"


def surrogate_key(cols: list[Column | str], run_ts: datetime, sep: str = "-") -> Column:
    """32-hex MD5 of the columns and the run time text, NULL read as ''.

    Rows equal in ``cols`` share a key within a run; a different run time
    changes every key.
    """
    return F.md5(null_safe_concat([*cols, F.lit(run_time_text(run_ts))], sep))


def salted_key(cols: list[Column | str], run_ts: datetime, salt: Column | str, sep: str = "-") -> Column:
    """Surrogate key with a leading per-row salt, so identical rows get distinct keys.

    ``salt`` must be unique per row and repeatable for the same input, such as
    the row locator that :func:`tidemark.sources.tables.scan_source` attaches.
    """
    return F.md5(null_safe_concat([_col(salt), *cols, F.lit(run_time_text(run_ts))], sep))


def row_hash(cols: list[Column | str], sep: str = "::") -> Column:
    """Change fingerprint: MD5 of the columns' text joined by ``sep``, NULL read as ''."""
    return F.md5(null_safe_concat(cols, sep))


# ----------------------------------------------------------------- JSON

# Closes a text put into an array, to see whether the text was one whole JSON value.
_JSON_END = "~end~"
# A JSON string without its first quote (group 1), or a number outside of strings (group 2).
_JSON_SCALARS = r'"((?:[^"\\]++|\\.)*+")|(-?[0-9][0-9.eE+-]*+)'
# Characters whose order by code point differs from that by UTF-16 unit, on either side of the surrogates.
_HIGH, _HIGHEST = "([\ud7fc-\ud7ff\ue000-\uffff])", r"([\x{10000}-\x{10ffff}])"


def trimmed(col: Column | str) -> Column:
    """Text without surrounding white space of any kind."""
    return F.trim(_col(col), F.lit(" \t\n\x0b\f\r"))


def is_json(col: Column | str) -> Column:
    """True when the text is one valid JSON value and nothing else; NULL stays NULL."""
    c = _col(col)
    listed = F.try_parse_json(F.concat(F.lit("["), c, F.lit(f',"{_JSON_END}"]')))
    whole = F.try_variant_get(listed, "$[1]", "string").eqNullSafe(F.lit(_JSON_END)) & F.try_variant_get(
        listed, "$[2]", "string").isNull()
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(whole)


def is_json_object(col: Column | str) -> Column:
    """True when the text parses as JSON and is an object; NULL stays NULL."""
    c = _col(col)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(trimmed(c).startswith("{") & is_json(c))


def _typed_texts(c: Column) -> Column:
    """JSON text whose strings begin with 's', and whose numbers are strings that begin with 'n', so parsing keeps their digits.

    The marks in between are control characters, which no JSON text holds as such.
    """
    out = F.regexp_replace(c, _JSON_SCALARS, "\x03$1\x01$2\x02")
    for mark, text in (("\x03\x01", '"n'), ("\x01\x02", ""), ("\x03", '"s'), ("\x02", '"')):
        out = F.replace(out, F.lit(mark), F.lit(text))
    return out


def _untyped_texts(c: Column) -> Column:
    """Undo :func:`_typed_texts` in compact JSON; quotes within strings follow a backslash, so they don't count."""
    return F.regexp_replace(F.regexp_replace(c, r'(?<=^|[\[:,])"n([^"]*+)"', "$1"), r'(?<=^|[\[{:,])"s', '"')


def _sorted_keys(c: Column) -> Column:
    """Compact JSON with keys ordered by code point.

    The parser orders them by UTF-16 unit. A character where that differs gets
    one in front that puts it in its place, and loses it afterwards.
    """
    compact = F.to_json(F.try_parse_json(c))
    placed = F.regexp_replace(F.regexp_replace(compact, _HIGH, "\ud7fc$1"), _HIGHEST, "\ud7fd$1")
    again = F.regexp_replace(F.to_json(F.try_parse_json(placed)), "(?s)[\ud7fc\ud7fd](.)", "$1")
    return F.when(compact.rlike(f"{_HIGH}|{_HIGHEST}"), again).otherwise(compact)


def json_canonical(col: Column | str) -> Column:
    """Compact JSON text with keys sorted by code point at every level, non-ASCII unescaped, numbers as written.

    Text that is not JSON passes through unchanged, so it still hashes as
    written; so does an object that repeats a key. Equal JSON values give
    equal text whatever their spacing or key order.
    """
    c = _col(col)
    return F.coalesce(F.when(is_json(c), _untyped_texts(_sorted_keys(_typed_texts(c)))), c)


def json_text_field(col: Column | str, key: str) -> Column:
    """One top-level field of a JSON object as text (a number as written).

    NULL when the text is NULL, not a JSON object, lacks the key (exact case)
    or holds JSON null there.
    """
    c = _col(col)
    value = F.get_json_object(_typed_texts(c), f"$.s{key}")
    plain = F.when(value.rlike("^[sn]"), F.substring(value, 2, 2 ** 31 - 1)).otherwise(_untyped_texts(value))
    return F.when(is_json_object(c), plain)


# ------------------------------------------------------------------ time

def _instant_text(col: Column | str) -> Column:
    t = F.upper(trimmed(_col(col)))
    return F.when(t.rlike(ISO_OFFSET_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))


def is_iso_instant(col: Column | str) -> Column:
    """True when the text is an ISO-8601 date-time naming a real instant; NULL stays NULL."""
    c = _col(col)
    t = F.upper(trimmed(c))
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(
        t.rlike(ISO_INSTANT_PATTERN) & _instant_text(c).try_cast("timestamp").isNotNull()
    )


def try_parse_instant(col: Column | str) -> Column:
    """Instant named by an ISO-8601 text (no offset means UTC); NULL when it names none."""
    c = _col(col)
    t = F.upper(trimmed(c))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), _instant_text(c).try_cast("timestamp"))


def parse_instant(col: Column | str) -> Column:
    """Like :func:`try_parse_instant`, but malformed text fails the query."""
    c = _col(col)
    parsed = try_parse_instant(c)
    return F.when(c.isNull(), F.lit(None).cast("timestamp")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("malformed timestamp text: "), c))
    )


def to_local(instant: Column | str, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """Wall time of an instant at a fixed UTC offset, as timestamp_ntz.

    Computed from epoch microseconds, so it is independent of the session
    time zone and of daylight saving.
    """
    micros = F.unix_micros(_col(instant)) + F.lit(offset_hours * 3_600_000_000)
    return F.timestamp_add("MICROSECOND", micros, ntz_epoch())


def local_wall_time(run_ts: datetime, offset_hours: int = DEFAULT_OFFSET_HOURS) -> datetime:
    """Naive wall time of an instant at a fixed UTC offset (Python side)."""
    return run_ts.astimezone(timezone.utc).replace(tzinfo=None) + timedelta(hours=offset_hours)


def ntz_literal(wall: datetime) -> Column:
    """A timestamp_ntz literal from a naive wall time."""
    return F.lit(wall.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def load_timestamp(run_ts: datetime, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """loaddate of a run: the run instant as local wall time."""
    return ntz_literal(local_wall_time(run_ts, offset_hours))


def expiry_timestamp(run_ts: datetime, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """expdate of a run: the run's UTC wall clock read as UTC plus the offset, as an instant.

    This lies ``offset_hours`` after the run instant, matching how expired
    versions have always been stamped.
    """
    return F.lit(run_ts.astimezone(timezone.utc) + timedelta(hours=offset_hours)).cast("timestamp")


def mark_to_instant(mark: datetime, offset_hours: int = DEFAULT_OFFSET_HOURS) -> datetime:
    """UTC instant a raw emission stamp must exceed for a local-time high-water mark."""
    return (mark - timedelta(hours=offset_hours)).replace(tzinfo=timezone.utc)


# ---------------------------------------------------------------- money

def is_amount(col: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number; NULL stays NULL."""
    c = _col(col)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(trimmed(c).rlike(AMOUNT_PATTERN))


def try_amount(col: Column | str) -> Column:
    """Double named by a money text (outer spaces ignored); NULL when it is not a number."""
    c = _col(col)
    return F.when(trimmed(c).rlike(AMOUNT_PATTERN), trimmed(c).try_cast("double"))


def to_amount(col: Column | str) -> Column:
    """Like :func:`try_amount`, but malformed text fails the query."""
    c = _col(col)
    return F.when(c.isNull(), F.lit(None).cast("double")).when(
        trimmed(c).rlike(AMOUNT_PATTERN), trimmed(c).cast("double")
    ).otherwise(F.raise_error(F.concat(F.lit("malformed amount text: "), c)))


# ------------------------------------------------------------ flags

# Transaction type that ends in 'FEES' but is not a fee.
FEE_SUFFIX = "FEES"
FEE_SUFFIX_EXCEPTIONS = ("TransactionTypes_CREATE-VCN_FEES",)


def suffix_flag(col: Column | str, suffix: str = FEE_SUFFIX,
                exceptions: tuple[str, ...] = FEE_SUFFIX_EXCEPTIONS) -> Column:
    """False when the text does not end in ``suffix`` (case counts) or is an exception, else true.

    A NULL input gives true, as the staging rule has always treated it.
    """
    c = _col(col)
    return (F.when(~c.endswith(suffix), F.lit(False))
            .when(c.isin(*exceptions), F.lit(False))
            .otherwise(F.lit(True)))


def update_counter(previous: Column | str | None = None) -> Column:
    """0 on insert; the stored counter plus 1 on update (a stored NULL stays NULL)."""
    if previous is None:
        return F.lit(0).cast("int")
    return (_col(previous) + F.lit(1)).cast("int")


def normalized_label(col: Column | str) -> Column:
    """Status-like text trimmed and upper-cased; NULL stays NULL."""
    return F.upper(trimmed(_col(col)))
