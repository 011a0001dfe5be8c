"""Reference SQL (DuckDB) for the incident-report jobs, over a view named incident_reports."""

INGESTED_CTE = r"""
distinct_reports AS (SELECT DISTINCT * FROM incident_reports),
ingested AS (SELECT * FROM distinct_reports WHERE category IS NOT NULL AND descript IS NOT NULL)
"""

INCIDENT_REPORTS_INGEST_SQL = "WITH " + INGESTED_CTE + " SELECT * FROM ingested"

# Tokens: lower case, split at each ASCII whitespace character, trailing empty tokens
# dropped (text made only of whitespace gives no tokens; empty text gives one '').
TOKENIZE_DESCRIPTIONS_SQL = r"""
WITH d AS (SELECT DISTINCT report_id, lower(coalesce(descript, '')) AS t FROM incident_reports)
SELECT report_id,
       CASE WHEN t = '' THEN ['']
            WHEN regexp_full_match(t, '[ \t\n\x0b\f\r]+') THEN CAST([] AS VARCHAR[])
            ELSE regexp_split_to_array(regexp_replace(t, '[ \t\n\x0b\f\r]+$', ''), '[ \t\n\x0b\f\r]')
       END AS tokens
FROM d
"""

CATEGORY_LABEL_INDEX_SQL = "WITH " + INGESTED_CTE + r"""
SELECT category, CAST(count(*) AS BIGINT) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS DOUBLE) AS index
FROM ingested WHERE split = 'train' GROUP BY category
"""

CATEGORY_INDEX_KEEP_UNSEEN_SQL = "WITH " + INGESTED_CTE + r""",
dict AS (
  SELECT category,
         CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS DOUBLE) AS index
  FROM ingested WHERE split = 'train' GROUP BY category
),
r AS (SELECT DISTINCT report_id, category FROM incident_reports)
SELECT r.report_id, r.category, coalesce(dict.index, (SELECT count(*) FROM dict)) AS label_index,
       CASE WHEN dict.index IS NOT NULL THEN r.category ELSE '__unknown__' END AS decoded
FROM r LEFT JOIN dict ON r.category = dict.category
"""

# Spark's default English stop words (StopWordsRemover.loadDefaultStopWords("english")),
# in their own order: the words the stop-word step removes, matched ignoring case.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its",
    "itself", "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom",
    "this", "that", "these", "those", "am", "is", "are", "was", "were", "be", "been", "being",
    "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but",
    "if", "or", "because", "as", "until", "while", "of", "at", "by", "for", "with", "about",
    "against", "between", "into", "through", "during", "before", "after", "above", "below", "to",
    "from", "up", "down", "in", "out", "on", "off", "over", "under", "again", "further", "then",
    "once", "here", "there", "when", "where", "why", "how", "all", "any", "both", "each", "few",
    "more", "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so",
    "than", "too", "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd", "we'd",
    "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're", "i've", "we've",
    "you've", "they've", "isn't", "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't",
    "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't",
    "couldn't", "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's",
    "what's", "when's", "where's", "who's", "why's", "would",
]

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

REMOVE_STOP_WORDS_SQL = (
    "WITH t AS (" + TOKENIZE_DESCRIPTIONS_SQL + ") "
    "SELECT report_id, list_filter(tokens, lambda x: NOT list_contains(" + _STOP_LIST + ", lower(x))) AS filtered "
    "FROM t"
)
