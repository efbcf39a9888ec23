"""DuckDB reference queries for the corpus jobs, intended for small tables with unique ids.

The queries compare words, lines and vectors directly, without the jobs' hashes or indexes.
"""

# Label each row of ``nodes`` with the smallest id reachable via ``links``, which must list each edge in both directions.
_CONNECTED_COMPONENTS = """
reached AS (
    SELECT id, id AS other FROM nodes
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

VECTOR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id AS id, b.vec_id AS other
    FROM vectors a JOIN vectors b ON a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
),
nodes AS (SELECT vec_id AS id, count(other) AS n_links FROM embeddings LEFT JOIN links ON vec_id = id GROUP BY vec_id),
{_CONNECTED_COMPONENTS}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM nodes JOIN components USING (id)
"""

DOCUMENT_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
worded AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
placed AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS shingle
    FROM placed
    QUALIFY place >= least(n_words, 5)
),
nodes AS (
    SELECT doc_id AS id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
pairs AS (
    SELECT a.doc_id AS id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT pairs.id, other
    FROM pairs JOIN nodes a ON a.id = pairs.id JOIN nodes b ON b.id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
),
{_CONNECTED_COMPONENTS}
SELECT id AS doc_id, n_shingles, component_id, id = component_id AS kept FROM nodes JOIN components USING (id)
"""

TEXTS_WITHOUT_REPEATED_RUNS = r"""
WITH lines AS (
    SELECT doc_id, (generate_subscripts(parts, 1) - 1)::INT AS number, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
trimmed AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines),
-- A blank line shares the place of the line before it.
placed AS (SELECT *, count(nullif(content, '')) OVER (PARTITION BY doc_id ORDER BY number) AS place FROM trimmed),
ahead AS (
    SELECT doc_id, place,
        list(content) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS contents
    FROM placed
    WHERE content != ''
),
runs AS (SELECT doc_id, place, unnest([contents[:n] FOR n IN generate_series(1, len(contents))]) AS run FROM ahead),
repeats AS (
    SELECT *
    FROM runs
    WHERE len(run) = 3 OR len(regexp_extract_all(array_to_string(run, ' '), '[^\x20\x09-\x0D]+')) >= 50
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + len(run))) AS place, true AS gone FROM repeats),
edited AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text,
        list(number ORDER BY number) FILTER (gone) AS removed_lines
    FROM placed LEFT JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, edited.text, coalesce(removed_lines, []) AS removed_lines FROM documents LEFT JOIN edited USING (doc_id)
"""

FLUENCY_SCORES = r"""
WITH placed AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM documents)
),
ngrams AS (
    SELECT *, lag(word) OVER in_text AS one_back, lag(word, 2) OVER in_text AS two_back
    FROM placed
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
-- Every count leaves the document's own occurrences out.
counted AS (
    SELECT doc_id, place,
        greatest(count(*) OVER () - n_words, 1) AS corpus_words,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS unigrams,
        count(*) OVER (PARTITION BY word, one_back) - count(*) OVER (PARTITION BY word, one_back, doc_id) AS bigrams,
        count(*) OVER (PARTITION BY word, one_back, two_back)
            - count(*) OVER (PARTITION BY word, one_back, two_back, doc_id) AS trigrams
    FROM ngrams
),
scored AS (
    SELECT doc_id, unigrams,
        CASE
            WHEN place > 2 AND trigrams > 0 THEN trigrams / lag(bigrams) OVER in_text
            WHEN place > 1 AND bigrams > 0 THEN pow(0.4, least(place, 3) - 2) * bigrams / lag(unigrams) OVER in_text
            WHEN unigrams > 0 THEN pow(0.4, least(place, 3) - 1) * unigrams / corpus_words
            ELSE pow(0.4, least(place, 3)) / corpus_words
        END AS score
    FROM counted
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
    count(score) AS n_words,
    count(*) FILTER (unigrams = 0) AS n_unknown,
    coalesce(sum(log10(score)), 0) AS log10_score,
    pow(10, -avg(log10(score))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""
