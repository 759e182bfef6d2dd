"""DuckDB reference queries used to test the exact corpus jobs, without pruning, prefix filtering or hash shortcuts."""

EXACT_DUPLICATES = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM placed
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlaps_of_pairs AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b
    FROM overlaps_of_pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.n + y.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

PERSONAL_DATA_COUNTS = r"""
WITH matches AS (
    SELECT doc_id,
           regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+') AS emails,
           regexp_extract_all(text, '[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)') AS ips,
           [regexp_extract_all(reverse(found), '[0-9]')::INT[]
            FOR found IN regexp_extract_all(text, '[0-9]([\x20-]?[0-9])+')] AS cards,
           regexp_extract_all(text, '\+[0-9][\x20().0-9-]+[0-9]') AS phones
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
)
SELECT doc_id,
       len(emails) AS n_email,
       len([ip FOR ip IN ips IF list_max(string_split(ip, '.')::DOUBLE[]) <= 255]) AS n_ip,
       len([digits FOR digits IN cards IF len(digits) BETWEEN 13 AND 19 AND list_sum(list_transform(
           digits, lambda digit, place: if(place % 2 = 1, digit, digit * 2 - if(digit > 4, 9, 0))
       )) % 10 = 0]) AS n_card,
       len([phone FOR phone IN phones IF len(regexp_extract_all(phone, '[0-9]')) BETWEEN 9 AND 15]) AS n_phone
FROM matches
"""
