"""Naive DuckDB SQL reference implementations of the retrieval queries, over views named after the input tables."""

_VALID_VECTORS = """(
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64)"""

_DISTANCES = f"""(
    SELECT q.vec_id AS query_id, m.vec_id, pow(list_distance(q.v, m.v), 2) AS distance
    FROM {_VALID_VECTORS} q JOIN {_VALID_VECTORS} m ON q.vec_id != m.vec_id)"""

CONVERT_DOCUMENTS = """
    SELECT page_id, url,
           CASE WHEN regexp_matches(html, '(?s)<title>.*</title>') IS NOT TRUE THEN 'the document has no title'
                WHEN md5(html) LIKE '0%' THEN 'the document cannot be parsed' END AS error,
           if(error IS NULL, 'ok', 'failed') AS status,
           if(error IS NULL, '# ' || regexp_extract(html, '(?s)<title>(.*?)</title>', 1), NULL) AS markdown
    FROM pages"""

DEDUP_CHUNKS = r"""
    SELECT min(doc_id) AS doc_id, stripped AS text, count(*) AS copies
    FROM (SELECT doc_id, regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped FROM documents)
    WHERE stripped != '' GROUP BY stripped"""

EMBED_TEXTS = """
    WITH counted AS (
        SELECT doc_id, text, list_transform(range(26), lambda i:
                   strlen(text) - strlen(replace(replace(text, chr(65 + i::INT), ''), chr(97 + i::INT), ''))) AS counts
        FROM documents)
    SELECT doc_id, if(text IS NULL, NULL,
                      list_transform(counts, lambda n: (1000 * n // greatest(list_sum(counts), 1))::FLOAT)) AS embedding
    FROM counted"""

RETRIEVE_NEAREST = f"""
    SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INT AS rank
    FROM {_DISTANCES} QUALIFY rank <= 5"""

NEAREST_DOCUMENTS = f"""
    WITH embedded AS (SELECT doc_id, embedding::DOUBLE[] AS v FROM ({EMBED_TEXTS}) WHERE embedding IS NOT NULL)
    SELECT q.doc_id AS query_id, d.doc_id, round(list_distance(q.v, d.v) ** 2) AS distance,
           (row_number() OVER (PARTITION BY q.doc_id ORDER BY distance, d.doc_id))::INT AS rank
    FROM embedded q JOIN embedded d ON q.doc_id != d.doc_id QUALIFY rank <= 5"""

RERANK_CONTEXT = f"""
    WITH best AS (
        SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id) AS rank
        FROM {_DISTANCES} WHERE vec_id IN (SELECT doc_id FROM documents WHERE text IS NOT NULL) QUALIFY rank <= 3),
    joined AS (
        SELECT query_id, list(vec_id ORDER BY rank) AS ids, max(1 - distance / sqrt(2)) AS best_relevance,
               string_agg(text, repeat(chr(10), 2) ORDER BY rank) AS texts
        FROM best JOIN documents ON doc_id = vec_id GROUP BY query_id)
    SELECT vec_id AS query_id, coalesce(ids, []) AS hit_ids, best_relevance, coalesce(texts, '') AS context
    FROM {_VALID_VECTORS} LEFT JOIN joined ON query_id = vec_id"""

CHAT_HISTORY = r"""
    WITH turns AS (
        SELECT DISTINCT * FROM conversations WHERE turn IS NOT NULL AND role IS NOT NULL AND text IS NOT NULL)
    SELECT q.conv_id, q.turn, q.text AS question,
           coalesce(string_agg(E'\nRole: ' || e.role || E'\n Content: ' || e.text, E'\n'
                               ORDER BY e.turn, e.role, e.text), '') AS history
    FROM turns q LEFT JOIN turns e ON e.conv_id = q.conv_id AND e.turn < q.turn
    WHERE q.role = 'user' GROUP BY q.conv_id, q.turn, q.text"""

REWRITE_QUERIES = rf"""
    SELECT conv_id, turn, question,
           E'Rewrite for search.\nHistory: ' || history || E'\nQuestion: ' || question AS prompt,
           if(md5(prompt) LIKE '0%', 'failed', 'ok') AS status,
           if(status = 'ok', 'q:' || md5(prompt), NULL) AS rewritten_query
    FROM ({CHAT_HISTORY})"""
