"""Format and parse word counts saved as `('word', 3)` lines.

The format is the repr of a Python tuple. Lines are parsed with regular expressions and never
evaluated, so a saved file cannot execute code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName, as_column

# Maps the letter after a backslash to the character that the escape sequence represents.
_NAMED_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}

_HEX = "[0-9a-fA-F]"
_BMP_HEX_PATTERN = f"(?![dD][89a-fA-F]){_HEX}{{4}}"
_CODE_POINT_HEX_PATTERN = (
    f"(?:0000{_BMP_HEX_PATTERN}|(?:000[1-9a-fA-F]|0010){_HEX}{{4}})"
)
_ESCAPE_PATTERN = (
    rf"""\\(?:[\\'"nrt]|x{_HEX}{{2}}|u{_BMP_HEX_PATTERN}|U{_CODE_POINT_HEX_PATTERN})"""
)
# Possessive quantifiers keep a very long word from overflowing the regex engine's stack.
_QUOTED_STRING_PATTERN = "|".join(
    rf"{quote}(?:[^{quote}\\]++|{_ESCAPE_PATTERN})*+{quote}" for quote in "'\""
)
_LINE_PATTERN = rf"\A\(({_QUOTED_STRING_PATTERN}), ('?)(-?[0-9]++)\2\)\z"
_UNPRINTABLE_PATTERN = r"(?![ -~])[\p{C}\p{Z}]"


def format_count_line(word: ColumnOrName, count: ColumnOrName) -> Column:
    """Format a word and its count as a Python tuple literal."""
    word = as_column(word)
    body = _escape_unprintable(F.replace(word, F.lit("\\"), F.lit("\\\\")))
    quoted = F.when(
        word.contains("'") & ~word.contains('"'), F.concat(F.lit('"'), body, F.lit('"'))
    ).otherwise(
        F.concat(F.lit("'"), F.replace(body, F.lit("'"), F.lit("\\'")), F.lit("'"))
    )
    return F.concat(
        F.lit("("), quoted, F.lit(", "), as_column(count).cast("string"), F.lit(")")
    )


def saved_count(line: ColumnOrName) -> Column:
    """Parse a saved line's count, or return null if the line is malformed or overflows a long."""
    return F.regexp_extract(line, _LINE_PATTERN, 3).try_cast("long")


def parse_saved_word(line: ColumnOrName) -> Column:
    """Extract and unescape the word from a line for which `saved_count` is not null."""
    quoted = F.regexp_extract(line, _LINE_PATTERN, 1)
    body = F.regexp_extract(quoted, r"(?s)\A.(.*).\z", 1)
    segments = F.regexp_extract_all(body, F.lit(rf"{_ESCAPE_PATTERN}|[^\\]+"), 0)
    decoded = F.array_join(F.transform(segments, _decode_segment), "")
    return F.when(as_column(line).contains("\\"), decoded).otherwise(body)


def _escape_unprintable(text: Column) -> Column:
    characters = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    escaped = F.array_join(F.transform(characters, _escape_character), "")
    return F.when(text.rlike(_UNPRINTABLE_PATTERN), escaped).otherwise(text)


def _escape_character(character: Column) -> Column:
    code_point = F.ascii(character)
    escaped = F.when(~character.rlike(_UNPRINTABLE_PATTERN), character)
    for letter, control_char in _NAMED_ESCAPES.items():
        escaped = escaped.when(character == control_char, "\\" + letter)
    return (
        escaped.when(code_point <= 0xFF, F.format_string(r"\x%02x", code_point))
        .when(code_point <= 0xFFFF, F.format_string(r"\u%04x", code_point))
        .otherwise(F.format_string(r"\U%08x", code_point))
    )


def _decode_segment(piece: Column) -> Column:
    letter = F.substring(piece, 2, 1)
    digits = F.substring(piece, 3, 8)
    decoded = F.when(~piece.startswith("\\"), piece)
    for name, control_char in _NAMED_ESCAPES.items():
        decoded = decoded.when(letter == name, control_char)
    # The decoder strips one leading byte order mark, so prepend one to preserve a real U+FEFF.
    code_point = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(digits, 8, "0")))
    return decoded.when(digits == "", letter).otherwise(F.decode(code_point, "UTF-32"))
