"""DuckDB SQL equivalents of the review tokenization and TF-IDF jobs."""

from tillsight.functions.text import STOP_WORDS
from tillsight.plans.master_sql import ORDER_MASTER

REVIEW_TOKENS = f"""
SELECT order_id,
       [lower(word) FOR word IN regexp_extract_all(review_comment_message, '[a-zA-ZÀ-ÿ]+')
        IF NOT list_contains({list(STOP_WORDS)}, lower(word))] AS tokens
FROM ({ORDER_MASTER})
"""

REVIEW_VOCABULARY = f"""
WITH comments AS ({REVIEW_TOKENS})
SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INTEGER AS term_index,
       count(*) AS occurrences, count(DISTINCT order_id) AS document_count,
       ln(((SELECT count(*) FROM comments) + 1) / (count(DISTINCT order_id) + 1)) AS idf
FROM (SELECT order_id, unnest(tokens) AS term FROM comments)
GROUP BY term
HAVING document_count >= 5
QUALIFY term_index < 5000
"""

REVIEW_TFIDF = f"""
SELECT order_id, term, count(*)::INTEGER AS term_count, count(*) * idf AS tfidf
FROM (SELECT order_id, unnest(tokens) AS term FROM ({REVIEW_TOKENS})) AS words
JOIN ({REVIEW_VOCABULARY}) AS vocabulary USING (term)
GROUP BY order_id, term, idf
"""

TOP_TERMS_BY_LABEL = f"""
SELECT label, row_number() OVER (PARTITION BY label ORDER BY round(sum(tfidf), 6) DESC, term)::INTEGER AS rank,
       term, count(*) AS order_count, sum(tfidf) AS total_tfidf
FROM ({REVIEW_TFIDF}) AS weights
JOIN ({ORDER_MASTER}) AS master USING (order_id)
GROUP BY label, term
QUALIFY rank <= 10
"""
