"""DuckDB SQL fragments shared by the reference queries."""

from starsift.schema import RECORD_FIELDS

# Unicode whitespace and the separators U+001C to U+001F.
_WHITE_SPACE = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

DAY = "CAST(epoch_ms(timestamp) AS DATE)"
MONTH = f"CAST(date_trunc('month', {DAY}) AS DATE)"
YEAR = f"CAST(year({DAY}) AS INTEGER)"
LABEL = "CAST(rating >= 4 AS INTEGER)"
HAS_RATED_TEXT = "rating IS NOT NULL AND text IS NOT NULL"
IS_COMPLETE = f"{HAS_RATED_TEXT} AND verified_purchase IS NOT NULL"
IS_TRAINING = (
    "(CAST('0x' || substr(md5('42:' || review_id), 1, 8) AS BIGINT) % 100 < 80)"
)
CLEAN_TEXT = r"regexp_replace(text, '[^A-Za-z0-9_ \x09-\x0D]', '', 'g')"
RECORD_COLUMNS = ", ".join(RECORD_FIELDS)
FLAT_RECORD_COLUMNS = RECORD_COLUMNS.replace(
    "images", "CAST(len(images) AS INTEGER) AS image_count"
)
COVERAGE_AGGREGATES = """
       CAST(count(*) FILTER (known) AS INTEGER) AS known_tokens,
       CAST(count(*) FILTER (NOT known) AS INTEGER) AS unknown_tokens,
       CAST(count(DISTINCT term) FILTER (known) AS INTEGER) AS known_terms"""


def lower(text: str) -> str:
    """Build SQL to lowercase text, adding two Unicode rules DuckDB lacks: dotted I, final sigma."""
    dotted = f"replace({text}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted}, '(\pL)Σ([.:''’]*(?:[^\pL.:''’]|$))', '\1ς\2', 'g'))"


def split_words(text: str) -> str:
    """Build SQL to split text on whitespace into a list of words."""
    return f"regexp_extract_all({text}, '[^{_WHITE_SPACE}]+')"


def tokens(text: str) -> str:
    """Build SQL to tokenize text as the models do, keeping empty tokens except trailing ones."""
    trimmed = rf"regexp_replace({lower(text)}, '[ \x09-\x0D]+$', '')"
    return rf"""CASE WHEN {text} = '' THEN [''] WHEN {trimmed} = '' THEN []
                ELSE regexp_split_to_array({trimmed}, '[ \x09-\x0D]') END"""


def trimmed(word: str) -> str:
    """Build SQL to trim leading and trailing quotes, commas and spaces from a word."""
    return f"""trim({word}, '''", ')"""


def word_counts(column: str, source: str) -> str:
    """Build a subquery that returns each lowercased `word` in a column and its `count`."""
    return f"""(SELECT word, count(*) AS count
                FROM (SELECT unnest({split_words(lower(column))}) AS word FROM {source})
                GROUP BY word)"""


def top_product_rows(source: str) -> str:
    """Build a subquery that filters rows to the ten most-reviewed products."""
    return f"""(SELECT * FROM {source} WHERE parent_asin IN (
                    SELECT parent_asin FROM {source} GROUP BY parent_asin
                    ORDER BY count(*) DESC, parent_asin NULLS FIRST LIMIT 10))"""


def yearly_summary(source: str) -> str:
    """Build the yearly summary query for a reviews table."""
    return f"""
SELECT {YEAR} AS year, nullif(count(*) FILTER (verified_purchase), 0) AS verified_count,
       avg(rating) AS avg_rating, count(rating) AS rating_count,
       (SELECT CAST(sum({WORD_COUNT}) AS BIGINT) FROM {source}) AS total_word_count
FROM {source} GROUP BY year
"""


def product_years(source: str) -> str:
    """Build a query for the review count and mean rating per product and year."""
    return f"""
SELECT parent_asin, {YEAR} AS year, count(*) AS yearly_count, avg(rating) AS avg_rating
FROM {source} GROUP BY parent_asin, year
"""


def place(partition_by: str, order_by: str) -> str:
    """Build SQL for the 1-based row number within a partition, aliased as `place`."""
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INTEGER) AS place"


def percentile(column: str, percent: int) -> str:
    """Build a SQL aggregate for the exact nearest-rank percentile of a column."""
    return f"list({column} ORDER BY {column})[({percent} * count(*) + 99) // 100]"


def position(list_expr: str) -> str:
    """Build SQL for the 0-based index of each unnested list element, aliased as `position`."""
    return f"CAST(generate_subscripts({list_expr}, 1) - 1 AS INTEGER) AS position"


def vocabulary(occurrences: str) -> str:
    """Build a query for the 5000 most frequent terms that appear in at least five reviews.

    `occurrences` must have one row per term occurrence.
    """
    return f"""
SELECT term, CAST(row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS INTEGER) AS term_index,
       count(*) AS total_count, count(DISTINCT review_id) AS review_count
FROM {occurrences} GROUP BY term HAVING review_count >= 5 QUALIFY term_index < 5000
"""


WORD_COUNT = f"CAST(coalesce(len({split_words('text')}), 0) AS INTEGER)"

# One row per term occurrence in each review.
TERMS = f"""(
    SELECT * FROM (
        SELECT review_id, parent_asin, rating, timestamp,
               unnest({split_words(f"lower({CLEAN_TEXT})")}) AS term
        FROM reviews)
    WHERE term NOT IN (SELECT word FROM stop_words))"""

# One row per token occurrence in each review with a rating and text, excluding stop words.
CONTENT_TOKENS = f"""(
    SELECT * FROM (
        SELECT review_id, {LABEL} AS label, unnest({tokens("text")}) AS term
        FROM reviews WHERE {HAS_RATED_TEXT})
    WHERE term NOT IN (SELECT word FROM stop_words))"""

LEGACY_REVIEWS = """(
    SELECT * RENAME (legacy_id AS review_id, overall AS rating, reviewtext AS text)
    FROM legacy_reviews)"""

DELIVERIES = "(SELECT DISTINCT * FROM review_feed)"

LATEST_VERSIONS = """(
    SELECT * FROM review_feed
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY published_at DESC, delivery_id DESC) = 1)"""

CURRENT_REVIEWS = f"""(
    SELECT * FROM {LATEST_VERSIONS}
    UNION ALL BY NAME
    SELECT * FROM reviews ANTI JOIN review_feed USING (review_id))"""

# Accepted JSON types and target SQL type for each validated field.
_CHECKED_FIELDS = {
    "helpful_vote": ("'BIGINT', 'UBIGINT'", "BIGINT"),
    "images": ("'ARRAY'", "JSON[]"),
    "rating": ("'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE"),
    "timestamp": ("'BIGINT', 'UBIGINT'", "BIGINT"),
    "verified_purchase": ("'BOOLEAN'", "BOOLEAN"),
}
_DECODED_FIELDS = ", ".join(
    f"CASE WHEN json_type(object, '{name}') IN ({json_types}) "
    f"THEN TRY_CAST(json_extract(object, '{name}') AS {sql_type}) END AS {name}"
    for name, (json_types, sql_type) in _CHECKED_FIELDS.items()
)
_HAS_TYPE_MISMATCH = " OR ".join(
    f"({name} IS NULL AND json_type(object, '{name}') <> 'NULL')"
    for name in _CHECKED_FIELDS
)

# One row per non-blank line of the raw dump.
PARSED_LINES = rf"""(
    SELECT *, CASE WHEN object IS NULL THEN 'malformed'
                   WHEN {_HAS_TYPE_MISMATCH} THEN 'mistyped' ELSE 'ok' END AS status
    FROM (
        SELECT line_id, object, {_DECODED_FIELDS}, object ->> 'asin' AS asin,
               object ->> 'parent_asin' AS parent_asin, object ->> 'text' AS text,
               object ->> 'title' AS title, object ->> 'user_id' AS user_id
        FROM (
            SELECT line_id,
                   CASE WHEN json_valid(value) AND regexp_matches(value, '^[ \t]*\{{')
                        THEN value END AS object
            FROM review_lines WHERE regexp_matches(value, '[^ \t]'))))"""

_ESCAPE_PATTERN = (
    r"""\\(?:[\\''"nrt]|x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8})"""
)
_COUNT_LINE_PATTERN = rf"""^\((''(?:[^''\\]|{_ESCAPE_PATTERN})*''|"(?:[^"\\]|{_ESCAPE_PATTERN})*"), (-?[0-9]+|''-?[0-9]+'')\)$"""

# One row per line of the saved word counts.
SAVED_COUNTS = rf"""(
    SELECT line_id, count IS NOT NULL AS valid,
           CASE WHEN count IS NOT NULL THEN coalesce(array_to_string([
               CASE WHEN piece[1] <> '\' THEN piece
                    WHEN len(piece) > 2 THEN chr(CAST('0x' || piece[3:] AS INTEGER))
                    ELSE translate(piece[2], 'nrt', chr(10) || chr(13) || chr(9)) END
               FOR piece IN regexp_extract_all(quoted[2:-2], '{_ESCAPE_PATTERN}|[^\\]+')], ''), '')
           END AS word,
           count
    FROM (
        SELECT line_id, regexp_extract(value, '{_COUNT_LINE_PATTERN}', 1) AS quoted,
               TRY_CAST(trim(regexp_extract(value, '{_COUNT_LINE_PATTERN}', 2), '''') AS BIGINT) AS count
        FROM saved_counts))"""
