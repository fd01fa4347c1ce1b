"""DuckDB reference implementations of the queries that can be expressed in SQL. Suitable for small tables only."""

REPEATED_PASSAGES = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
removed AS (SELECT doc_id, unnest(range(place, place + 35)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(split.words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

EMBEDDING_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_cosine_similarity(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
