"""DuckDB reference SQL for the named queries, kept simple and intended for small tables."""

from pulsemart.llm.vocabulary import STOP_WORDS

_STOP_WORDS = ", ".join(
    f"'{word}', '{word.capitalize()}'" for word in sorted(STOP_WORDS)
)

QUALITY_REPORT = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS MATERIALIZED (
    SELECT n, i, word, lag(word) OVER in_order AS previous,
        list(word) OVER (in_order ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts)
    WINDOW in_order AS (PARTITION BY n ORDER BY i)
), tallies AS (
    SELECT n, count_if(word IN ({_STOP_WORDS})) AS n_stop_words,
        count_if(word = previous) AS n_echo_words
    FROM words GROUP BY n
), repeats AS (
    SELECT n, count(DISTINCT i + step) AS n_repeat_words
    FROM (FROM words QUALIFY count(*) OVER (PARTITION BY n, run) > 1), range(5) steps(step)
    GROUP BY n
), counts AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(regexp_extract_all(whole, '[^\x20\x09-\x0D\pL\pM]')) AS n_non_letters,
        len(regexp_extract_all(whole, '\p{{Lu}}')) AS n_capitals,
        n_stop_words, n_echo_words, len(lines) AS n_lines,
        len([l FOR l IN lines IF regexp_matches(l, '^[\x20\x09-\x0D]*[-*•‣◦]')]) AS n_bullets,
        len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…) *$')]) AS n_teasers
    FROM texts LEFT JOIN tallies USING (n) LEFT JOIN repeats USING (n)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 10 THEN 'too_short' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 12 * n_words THEN 'odd_word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN 10 * n_non_letters > 6 * word_chars THEN 'few_letters' END,
        CASE WHEN 10 * n_capitals > 4 * word_chars THEN 'shouting' END,
        CASE WHEN n_words >= 50 AND 20 * n_stop_words < n_words THEN 'few_stop_words' END,
        CASE WHEN 2 * n_echo_words > n_words THEN 'stuttering' END,
        CASE WHEN 5 * n_repeat_words > n_words THEN 'repeated_passages' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'repeated_lines' END,
        CASE WHEN n_words >= 50 AND 10 * n_bullets > 9 * n_lines THEN 'bullet_list' END,
        CASE WHEN n_words >= 50 AND 2 * n_teasers > n_lines THEN 'teasers' END
    ) AS broken_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    broken_rules = '' AS kept, broken_rules
FROM judged
"""

# DuckDB has no CRC-32 function, so reduce over the bytes, XORing in a remainder for each set bit.
_CRC_REMAINDERS = (
    *(0x77073096, 0xEE0E612C, 0x076DC419, 0x0EDB8832),
    *(0x1DB71064, 0x3B6E20C8, 0x76DC4190, 0xEDB88320),
)
_CRC_STEP = (
    "xor(" * 8
    + "c >> 8"
    + "".join(
        f", (xor(c, byte) >> {bit} & 1) * {remainder})"
        for bit, remainder in enumerate(_CRC_REMAINDERS)
    )
)

DOCUMENT_SHARDS = f"""
WITH sized AS (
    SELECT row_number() OVER () AS n, doc_id, coalesce(strlen(text), 0) + 16 AS size,
        xor(list_reduce(
            [('0x' || byte)::BIGINT FOR byte IN regexp_extract_all(hex(coalesce(text, '')), '..')],
            lambda c, byte: {_CRC_STEP}, 4294967295
        ), 4294967295) AS text_crc32
    FROM documents
), lined_up AS (
    SELECT *, (sum(size) OVER (ORDER BY doc_id NULLS FIRST, text_crc32, size, n) - size) AS start,
        sum(size) OVER () AS total
    FROM sized
), cut AS (
    SELECT *, ((2 * start + size) * 40 // (2 * total))::INT AS shard FROM lined_up
)
SELECT doc_id, size, text_crc32, 'bytes' AS law, shard,
    row_number() OVER (PARTITION BY shard ORDER BY start) - 1 AS slot,
    NULL::INT AS grown_shard, start::BIGINT AS start
FROM cut
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT row_number() OVER () AS n, doc_id, text, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT n, doc_id, text, list_distinct([concat_ws(' ', run[1], run[2], run[3])
        FOR run IN list_zip(words, words[2:], words[3:])[:greatest(len(words) - 2, 1)]
    ]) AS shingles, len(shingles) AS n_shingles
    FROM texts
), members AS MATERIALIZED (
    SELECT n, n_shingles, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.n, b.n AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.n, b.n, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
    UNION
    SELECT a.n, b.n FROM sets a JOIN sets b
        ON a.doc_id IS NOT DISTINCT FROM b.doc_id AND a.text IS NOT DISTINCT FROM b.text
), reach AS (
    SELECT n, other FROM links
    UNION
    SELECT reach.n, links.other FROM reach JOIN links ON reach.other = links.n
)
SELECT a.doc_id, a.n_shingles, min(b.doc_id) AS component_id,
    a.doc_id IS NOT DISTINCT FROM min(b.doc_id) AS kept, count(*) AS group_size
FROM reach JOIN sets a USING (n) JOIN sets b ON b.n = reach.other
GROUP BY a.n, a.doc_id, a.n_shingles
"""
