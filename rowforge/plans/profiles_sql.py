"""Reference SQL (DuckDB) for the profile jobs, over views named profiles and loans."""


def hex_decode(col: str) -> str:
    """DuckDB text of the colour decoder: signed hex (1-16 digits) to decimal text, else '-1'."""
    t = f"trim({col})"
    digits = f"regexp_replace({t}, '^[+-]', '')"
    magnitude = f"TRY_CAST('0x' || {digits} AS HUGEINT)"
    neg = f"starts_with({t}, '-')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9A-Fa-f]{{1,16}}') AND "
        f"{magnitude} <= CASE WHEN {neg} THEN 9223372036854775808 ELSE 9223372036854775807 END "
        f"THEN CAST(CASE WHEN {neg} THEN -{magnitude} ELSE {magnitude} END AS VARCHAR) ELSE '-1' END"
    )


_MALFORMED = (
    "(gender_confidence IS NOT NULL AND NOT regexp_full_match(trim(gender_confidence), "
    "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))"
)

PROFILES_INGEST_SQL = (
    "SELECT unit_id, golden, unit_state, trusted_judgments, gender, "
    "CAST(trim(gender_confidence) AS FLOAT) AS gender_confidence, profile_yn, profile_yn_confidence, "
    "created, description, fav_number, gender_gold, link_color, name, retweet_count, sidebar_color, "
    "text, tweet_count, tweet_created, tweet_location, user_timezone FROM profiles WHERE NOT "
    + _MALFORMED
)

PROFILE_COLOR_DECODE_SQL = (
    f"SELECT unit_id, link_color, sidebar_color, {hex_decode('link_color')} AS link_color_long, "
    f"{hex_decode('sidebar_color')} AS sidebar_color_long FROM profiles"
)

PROFILE_TRAINING_ROWS_SQL = (
    f"WITH d AS (SELECT *, {hex_decode('link_color')} AS link_color_long, "
    f"{hex_decode('sidebar_color')} AS sidebar_color_long FROM profiles WHERE NOT {_MALFORMED} "
    "AND gender IN ('male', 'female') AND description IS NOT NULL AND link_color IS NOT NULL "
    "AND name IS NOT NULL AND sidebar_color IS NOT NULL AND text IS NOT NULL) "
    "SELECT unit_id, gender, description, name, text, link_color_long, sidebar_color_long FROM d "
    "WHERE link_color_long NOT IN ('0', '-1') AND sidebar_color_long NOT IN ('0', '-1')"
)

SQL_NAMED_FUNCTIONS_SQL = (
    "WITH inputs AS (SELECT link_color AS input FROM profiles UNION SELECT sidebar_color FROM profiles "
    "UNION SELECT int_rate FROM loans) "
    f"SELECT input, {hex_decode('input')} AS hex_value, split_part(input, '%', 1) AS percent_text "
    "FROM inputs WHERE input IS NOT NULL"
)
