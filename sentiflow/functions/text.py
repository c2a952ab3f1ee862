"""Column expressions that clean and tokenize tweet text.

Every function takes and returns a :class:`pyspark.sql.Column`, so the work
runs inside the JVM as ordinary Catalyst expressions.  Regular expressions are
literals and are compiled once per task.  A null input always gives a null
output.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

from sentiflow.functions.entities import (
    CP1252_UPPER_CONTROLS,
    HTML4_ENTITIES,
)

# Unicode whitespace as Python's str.split() understands it: tab, LF, VT, FF,
# CR, U+001C..U+001F, space, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.  Java's own \s misses most of these.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"

RETWEET_MARKER = "RT "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Every character Python's str.split() treats as whitespace (the 29 listed
# above), derived from str.isspace rather than typed out.
WHITESPACE_CHARS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def spaces_only(text: Column | str) -> Column:
    """``text`` with every whitespace character turned into a plain space.

    A table lookup per character; afterwards the cheap class ``[^ ]`` finds
    words, where a large Unicode class would be tested range by range.
    """
    return F.translate(_col(text), WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))


# Patterns over space-only text.  A word is a maximal run of non-spaces; the
# look-behind stops a match from starting inside a word that was rejected.
WORD_PATTERN = "[^ ]+"
# Words that start with neither '@' nor '#'.
NOT_MENTION_PATTERN = "(?<![^ ])(?![@#])[^ ]+"
# Words that hold no 'http://' or 'https://' in any ASCII case.  Only ASCII
# letters lower-case to 'h', 't', 'p' and 's', so this equals a lower-cased
# substring test.
NO_URL_PATTERN = "(?<![^ ])(?![^ ]*?(?i:https?://))[^ ]+"
# Words kept by cleaning: neither of the above.
CLEAN_WORD_PATTERN = "(?<![^ ])(?![@#])(?![^ ]*?(?i:https?://))[^ ]+"


def _words_matching(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(spaces_only(text), F.lit(pattern), 0)


def split_words(text: Column | str) -> Column:
    """Array of the pieces of ``text`` between runs of Unicode whitespace."""
    return _words_matching(text, WORD_PATTERN)


def strip_retweet(text: Column | str) -> Column:
    """Delete every ``'RT '`` in one case-sensitive left-to-right pass."""
    return F.replace(_col(text), F.lit(RETWEET_MARKER), F.lit(""))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse runs of Unicode whitespace to one space and trim both ends."""
    return F.array_join(split_words(text), " ")


def drop_mentions_hashtags(text: Column | str) -> Column:
    """Words of ``text`` that do not start with ``@`` or ``#``, space-joined."""
    return F.array_join(_words_matching(text, NOT_MENTION_PATTERN), " ")


def drop_urls(text: Column | str) -> Column:
    """Words of ``text`` without an http(s) scheme anywhere, space-joined."""
    return F.array_join(_words_matching(text, NO_URL_PATTERN), " ")


def clean_words(text: Column | str) -> Column:
    """The words a cleaned tweet consists of.

    Deletes every ``'RT '``, splits at Unicode whitespace and drops mention,
    hashtag and URL words, in one regular-expression pass per row.  Joining
    the result with single spaces gives :func:`clean_text`; splitting that on
    single spaces gives this array back.
    """
    return _words_matching(strip_retweet(text), CLEAN_WORD_PATTERN)


def clean_text(text: Column | str) -> Column:
    """Cleaned tweet text: see :func:`clean_words`.  Not idempotent."""
    return F.array_join(clean_words(text), " ")


# --- HTML character references -------------------------------------------

# Tiles a string into: numeric references, named-looking references, a lone
# ampersand, or a run without ampersands.  Matching left to right and decoding
# each piece once gives a single-pass decode: '&amp;lt;' yields '&lt;'.
_ENTITY_PIECE = r"&#x[0-9a-fA-F]+;|&#[0-9]+;|&[A-Za-z][A-Za-z0-9]*;|&|[^&]+"


def _named_entity_map() -> Column:
    pairs = []
    for name, codepoint in sorted(HTML4_ENTITIES.items()):
        pairs += [F.lit(name), F.lit(chr(codepoint))]
    return F.create_map(*pairs)


def _cp1252_map() -> Column:
    pairs = []
    for byte, char in CP1252_UPPER_CONTROLS.items():
        pairs += [F.lit(byte), F.lit(char)]
    return F.create_map(*pairs)


def char_from_codepoint(codepoint: Column) -> Column:
    """The one-character string for a Unicode code point, else null.

    Values 128 to 159 are read as Windows-1252 bytes, as browsers do; the five
    bytes the code page leaves undefined, surrogates and values beyond U+10FFFF
    give null.
    """
    utf32 = F.decode(F.unhex(F.lpad(F.hex(codepoint), 8, "0")), "UTF-32")
    return (
        F.when((codepoint >= 128) & (codepoint <= 159), F.try_element_at(_cp1252_map(), codepoint))
        .when((codepoint >= 0xD800) & (codepoint <= 0xDFFF), F.lit(None))
        .when((codepoint >= 0) & (codepoint <= 0x10FFFF), utf32)
    )


def _decode_piece(piece: Column) -> Column:
    hex_digits = F.regexp_extract(piece, r"^&#x0*([0-9a-fA-F]*);$", 1)
    dec_digits = F.regexp_extract(piece, r"^&#0*([0-9]*);$", 1)
    hex_value = F.when(F.length(hex_digits) <= 6, F.conv(hex_digits, 16, 10).try_cast("int"))
    dec_value = F.when(F.length(dec_digits) <= 7, dec_digits.try_cast("int"))
    # Nothing but zeros is code point 0; a number too long to be one is invalid.
    numeric = F.when(piece.startswith("&#x"), F.when(hex_digits == "", 0).otherwise(hex_value)).otherwise(
        F.when(dec_digits == "", 0).otherwise(dec_value)
    )
    named = F.try_element_at(_named_entity_map(), F.substring(piece, 2, 1 << 20).substr(F.lit(1), F.length(piece) - 2))
    decoded = F.when(piece.startswith("&#"), char_from_codepoint(numeric)).otherwise(named)
    return F.when(piece.startswith("&") & piece.endswith(";") & (F.length(piece) >= 3), F.coalesce(decoded, piece)).otherwise(
        piece
    )


def decode_entities(text: Column | str) -> Column:
    """Replace HTML 4 named and numeric character references in one pass.

    A reference with an unknown name, without its semicolon or with an invalid
    code point stays as written.
    """
    # The input is referenced once, so an expensive input expression (such as
    # cleaning) is evaluated once per row.  Text without '&' is a single piece.
    pieces = F.regexp_extract_all(_col(text), F.lit(_ENTITY_PIECE), 0)
    return F.array_join(F.transform(pieces, _decode_piece), "")


# --- Handles and lengthening -----------------------------------------------

# A handle is '@' and the next 1 to 15 name characters.  It does not count right
# after a name character or one of ! @ # $ % & *, and a name of fewer than 15
# characters does not count if '@' comes next, as in an address.
_IN_NAME = "A-Za-z0-9_"
HANDLE_PATTERN = f"(?<![{_IN_NAME}!@#$%&*])@(?:[{_IN_NAME}]{{15}}|[{_IN_NAME}]{{1,14}}+(?!@))"


def strip_handles(text: Column | str) -> Column:
    """Replace each user handle with one space; e-mail addresses stay."""
    return F.regexp_replace(_col(text), HANDLE_PATTERN, " ")


# (?d): '.' matches every code point except line feed.
LENGTHENING_PATTERN = r"(?d)(.)\1{2,}"


def reduce_lengthening(text: Column | str) -> Column:
    """Cut every run of four or more equal code points to three."""
    return F.regexp_replace(_col(text), LENGTHENING_PATTERN, "$1$1$1")


# --- Tweet-aware tokenizer ---------------------------------------------------

# Repeated groups are possessive: Java then loops over them instead of recursing,
# so a word may be of any length.
_W = r"\p{L}\p{Nd}_"
_NAME_PART = r"[A-Za-z0-9]++"
_NAME_END = rf"(?![{_W}@])(?:/\S*+)?"
_WEB_ADDRESS = (
    rf"{_NAME_PART}(?:[.\-]{_NAME_PART})++(?<=[.][A-Za-z]{{2,13}}){_NAME_END}"
    # The name may also end before a last part that is no domain, as in "site.com-2".
    rf"|{_NAME_PART}(?:[.\-]{_NAME_PART}){{0,99}}[.][A-Za-z]{{2,13}}{_NAME_END}"
)
_EYES, _NOSE, _MOUTH, _BROW = "[:;=8]", "[\\-o*']", r"[)(\]\[}{dDpP/\\|:@]", "[<>]"
# Longer faces first; each also the other way round.
_FACE = "|".join(
    "".join(parts)
    for face in ([_BROW, _EYES, _NOSE, _MOUTH], [_BROW, _EYES, _MOUTH], [_EYES, _NOSE, _MOUTH], [_EYES, _MOUTH])
    for parts in (face, face[::-1])
) + "|<3"

# The kinds of token; the first that fits at a position is taken.
TOKEN_KINDS = {
    "web address": _WEB_ADDRESS,
    "face": _FACE,
    "tag": r"<[^>\s]*+>",
    "arrow": r"-++>|<-++",
    "handle or hashtag": rf"[@#][{_W}]++",
    "e-mail address": rf"[{_W}.+\-]++@[{_W}\-]++(?:[.][{_W}\-]++)++",
    "word with marks inside": r"\p{L}[\p{L}'_\-]+\p{L}",
    "number with a separator": r"[+\-]?\p{Nd}++[,/.:\-]\p{Nd}++[+\-]?",
    "word": rf"[{_W}]++",
    "dots": r"[.](?:\s*+[.])++",
    "character": r"\S",
}
TOKEN_PATTERN = "(?U)" + "|".join(f"(?:{kind})" for kind in TOKEN_KINDS.values())


def normalize_for_tokens(text: Column | str) -> Column:
    """Decode entities, strip handles and cut lengthening, in that order."""
    return reduce_lengthening(strip_handles(decode_entities(text)))


def tokenize(text: Column | str) -> Column:
    """Tweet-aware tokens of ``text``, case kept, by the kinds of ``TOKEN_KINDS``."""
    return F.regexp_extract_all(normalize_for_tokens(text), F.lit(TOKEN_PATTERN), 0)


# The same cleaning written for DuckDB, used by the SQL statements that state
# what the text queries return.  RE2 reads the whitespace class unchanged.
def sql_words(text_sql: str) -> str:
    """DuckDB expression: the pieces of ``text_sql`` between whitespace runs."""
    return f"list_filter(string_split_regex({text_sql}, '{WHITESPACE_RUN}'), lambda w: w <> '')"


def sql_clean_words(text_sql: str) -> str:
    """DuckDB expression: the cleaned words of ``text_sql``."""
    return (
        f"list_filter({sql_words(f'replace({text_sql}, {chr(39)}RT {chr(39)}, {chr(39)}{chr(39)})')}, "
        "lambda w: NOT (starts_with(w, '@') OR starts_with(w, '#') "
        "OR strpos(lower(w), 'http://') > 0 OR strpos(lower(w), 'https://') > 0))"
    )
