"""DuckDB reference queries that compute the corpus job results from the input tables.

The stemmer is reimplemented in SQL so that the tests compare two independent implementations.
"""

from postlake.functions.english import STOP_WORDS
from postlake.jobs.ingest_sql import EARLIER_SILVER_POSTS, SILVER_POSTS

POST_TEXT = "coalesce(title_clean, '') || ' ' || coalesce(text_clean, '')"

_SHORT_SYLLABLE_ENDING = "'([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$'"

_WORD_STEMS = rf"""
WITH marked AS (
    SELECT token, regexp_replace(token, '(^|[aeiouy])y', '\1Y', 'g') AS w,
           regexp_extract(w, '^(?:gener|commun|arsen|.*?[aeiouy][^aeiouy])(.*)', 1) AS region,
           length(w) - length(region) AS r1,
           length(w) - length(regexp_extract(region, '[aeiouy][^aeiouy](.*)', 1)) AS r2
    FROM words),
step_1a AS (
    SELECT token, r1, r2, CASE
        WHEN regexp_matches(w, 'sses$|..ie[ds]$') THEN w[:-3]
        WHEN regexp_matches(w, 'ie[ds]$|[aeiouy].*[^us]s$') THEN w[:-2] ELSE w END AS singular,
        regexp_extract(singular, '(eedly|ingly|edly|eed|ing|ed)$') AS suffix,
        left(singular, length(singular) - length(suffix)) AS base
    FROM marked),
step_1b AS (
    SELECT token, r1, r2, singular, regexp_replace(CASE
        WHEN suffix LIKE 'eed%' THEN IF(length(base) >= r1, base || 'ee', singular)
        WHEN suffix = '' OR NOT regexp_matches(base, '[aeiouy]') THEN singular
        WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
        WHEN regexp_matches(base, '(bb|dd|ff|gg|mm|nn|pp|rr|tt)$') THEN base[:-2]
        WHEN length(base) <= r1 AND regexp_matches(base, {_SHORT_SYLLABLE_ENDING}) THEN base || 'e'
        ELSE base END, '(.[^aeiouy])[yY]$', '\1i') AS w
    FROM step_1a),
step_2 AS (
    SELECT token, r1, r2, singular,
        regexp_extract(w, '(a?tional|[ea]nci|a?bli|entli|izer|ization|ation|ator|alism|aliti|alli|'
            || 'fulness|ousli|ousness|iveness|iviti|biliti|ogi|fulli|lessli|li)$') AS suffix,
        left(w, length(w) - length(suffix)) AS base, CASE
        WHEN suffix = '' OR length(base) < r1 THEN w
        WHEN suffix IN ('enci', 'anci', 'abli', 'bli') THEN w[:-2] || 'e'
        WHEN suffix IN ('izer', 'ization') THEN base || 'ize'
        WHEN suffix IN ('ational', 'ation', 'ator') THEN base || 'ate'
        WHEN suffix IN ('alism', 'aliti') THEN base || 'al'
        WHEN suffix LIKE '%ness' THEN w[:-5]
        WHEN suffix = 'iviti' THEN base || 'ive'
        WHEN suffix = 'biliti' THEN base || 'ble'
        WHEN suffix = 'ogi' THEN IF(base LIKE '%l', base || 'og', w)
        WHEN suffix = 'li' THEN IF(regexp_matches(base, '[cdeghkmnrt]$'), base, w)
        ELSE w[:-3] END AS shorter
    FROM step_1b),
step_3 AS (
    SELECT token, r1, r2, singular,
        regexp_extract(shorter, '(a?tional|alize|icate|iciti|ical|ful|ness|ative)$') AS ending,
        length(shorter) - length(ending) AS n, CASE
        WHEN n < IF(ending = 'ative', r2, r1) THEN shorter
        WHEN ending = 'ational' THEN left(shorter, n) || 'ate'
        WHEN ending = 'tional' THEN shorter[:-3]
        WHEN ending = 'alize' OR ending LIKE 'ic%' THEN left(shorter, n + 2)
        ELSE left(shorter, n) END AS w
    FROM step_2),
step_4 AS (
    SELECT token, r1, r2, singular,
        regexp_replace(w, '(al|[ae]nce|er|ic|[ai]ble|ant|e?ment|ent|ism|ate|iti|ous|ive|ize|ion)$',
                       '') AS base,
        IF(length(base) >= r2 AND NOT regexp_matches(w, '[^st]ion$'), base, w) AS shorter
    FROM step_3)
SELECT token, CASE
    WHEN length(token) < 3 OR NOT regexp_full_match(token, '\p{{L}}+')
         OR token IN ('sky', 'news', 'howe', 'atlas', 'cosmos', 'bias', 'andes') THEN token
    WHEN token = 'skis' THEN 'ski'
    WHEN token = 'skies' THEN 'sky'
    WHEN token IN ('dying', 'lying', 'tying') THEN token[1] || 'ie'
    WHEN token IN ('idly', 'gently', 'singly') THEN token[:-2]
    WHEN token IN ('ugly', 'early', 'only') THEN token[:-2] || 'i'
    WHEN singular IN ('inning', 'outing', 'canning', 'herring', 'earring', 'proceed', 'exceed',
                      'succeed') THEN singular
    WHEN regexp_matches(shorter, '(e|ll)$') AND length(shorter) > r2
         OR shorter LIKE '%e' AND length(shorter) > r1
            AND NOT regexp_matches(shorter[:-2], {_SHORT_SYLLABLE_ENDING}) THEN replace(shorter[:-2], 'Y', 'y')
    ELSE replace(shorter, 'Y', 'y') END AS lexeme
FROM step_4"""


def tokens_sql(text: str) -> str:
    """Build a SQL expression that splits text into a list of tokens."""
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{N}}]+')"


def postings_sql(source_sql: str, key: str = "post_id", text: str = POST_TEXT) -> str:
    """Build a query for the ``(lexeme, <key>, positions)`` postings of the source query's rows."""
    stop_words = ", ".join(f"'{word}'" for word in sorted(STOP_WORDS))
    return f"""
        WITH numbered AS MATERIALIZED (
            SELECT {key}, unnest(tokens) AS token, generate_subscripts(tokens, 1)::INT AS place
            FROM (SELECT {key}, {tokens_sql(text)} AS tokens FROM ({source_sql}))),
        words AS (SELECT DISTINCT token FROM numbered WHERE token NOT IN ({stop_words}))
        SELECT lexeme, {key}, list_sort(list(place)) AS positions
        FROM numbered JOIN ({_WORD_STEMS}) USING (token) GROUP BY lexeme, {key}"""


POSTINGS = postings_sql(SILVER_POSTS)

LEXICAL_VECTORS = f"""
SELECT post_id, len({tokens_sql(POST_TEXT)})::INT AS n_tokens, coalesce(lexical, []) AS lexical
FROM ({SILVER_POSTS}) LEFT JOIN (
    SELECT post_id, list(struct_pack(lexeme, positions) ORDER BY lexeme) AS lexical
    FROM ({POSTINGS}) GROUP BY post_id) USING (post_id)"""

SEARCHABLE_POSTS = f"""
SELECT posts.*, coalesce(n_lexemes, 0)::INT AS n_lexemes,
       coalesce(n_positions, 0)::INT AS n_positions
FROM ({SILVER_POSTS}) posts LEFT JOIN (
    SELECT post_id, count(*) AS n_lexemes, sum(len(positions)) AS n_positions
    FROM ({POSTINGS}) GROUP BY post_id) USING (post_id)"""

POSTS_AFTER_RESTART = f"""
SELECT rebuilt.* EXCLUDE (n_positions), earlier.source_file AS source_while_stopped
FROM ({SEARCHABLE_POSTS}) rebuilt LEFT JOIN ({EARLIER_SILVER_POSTS}) earlier USING (post_id)"""

POSTING_CHANGES = f"""
SELECT lexeme, post_id,
       CASE WHEN older.positions IS NULL THEN 'added' WHEN newer.positions IS NULL THEN 'removed'
            ELSE 'moved' END AS change,
       older.positions AS old_positions, newer.positions AS new_positions
FROM ({postings_sql(EARLIER_SILVER_POSTS)}) older
FULL JOIN ({POSTINGS}) newer USING (lexeme, post_id)
WHERE older.positions IS DISTINCT FROM newer.positions"""

LEXEME_STATISTICS = f"""
WITH posts AS MATERIALIZED ({SILVER_POSTS})
SELECT lexeme, count(*) AS n_posts, sum(len(positions))::BIGINT AS n_occurrences,
       max(len(positions))::INT AS max_in_post, count(DISTINCT subreddit) AS n_subreddits,
       count(*) / (SELECT count(*) FROM posts) AS post_share
FROM ({POSTINGS}) JOIN posts USING (post_id) GROUP BY lexeme"""
