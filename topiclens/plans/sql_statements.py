"""DuckDB SQL stating what the corpus and feature jobs return (used by the tests).

Each constant is a complete query over views named like the tables
(``reviews``, ``review_exports``, ...).  The tests run them with DuckDB and
compare with the Spark jobs.  ``ln`` is the natural log in DuckDB.
"""

# Distinct reviews, their CR/LF-normalized text and tokens (Java split rule).
_TOKENS = """
docs AS (SELECT review_id, min(business_id) AS business_id, min(posted_at) AS posted_at,
                min(text) AS text FROM reviews GROUP BY review_id),
norm AS (SELECT review_id, business_id, posted_at,
                replace(replace(text, chr(13), ' '), chr(10), ' ') AS t FROM docs),
tok AS (SELECT review_id, business_id, posted_at, t,
               CASE WHEN t IS NULL THEN []::VARCHAR[]
                    WHEN t = '' THEN ['']
                    WHEN rtrim(t, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(t, ' '), ' ') END AS tokens FROM norm),
occ AS (SELECT review_id, business_id, posted_at, len(tokens) AS doc_len, unnest(tokens) AS term FROM tok),
tc AS (SELECT review_id, term, count(*)::BIGINT AS n, max(doc_len) AS doc_len FROM occ GROUP BY review_id, term),
dfreq AS (SELECT term, count(*)::BIGINT AS df FROM tc GROUP BY term),
ndocs AS (SELECT count(*)::BIGINT AS n_docs FROM tok)
"""

TOKENIZE_REVIEWS_SQL = f"WITH {_TOKENS} SELECT review_id, tokens FROM tok"

WORD_COUNTS_SQL = f"WITH {_TOKENS} SELECT term, count(*)::BIGINT AS n FROM occ GROUP BY term"

TERM_COUNTS_SQL = f"WITH {_TOKENS} SELECT review_id, term, n FROM tc"

DOCUMENT_FREQUENCY_SQL = f"WITH {_TOKENS} SELECT term, df FROM dfreq"

CORPUS_SIZE_SQL = "SELECT count(DISTINCT review_id)::BIGINT AS n_docs FROM reviews"

VOCABULARY_SQL = f"""WITH {_TOKENS}
SELECT term, (row_number() OVER (ORDER BY term COLLATE "C") - 1)::INTEGER AS term_id
FROM (SELECT DISTINCT term FROM occ)"""

TERM_FREQUENCY_SQL = f"WITH {_TOKENS} SELECT review_id, term, n / doc_len AS tf FROM tc"

TF_IDF_SQL = f"""WITH {_TOKENS}
SELECT review_id, term, (n / doc_len) * ln(n_docs / df) AS weight
FROM tc JOIN dfreq USING (term), ndocs"""

CORPUS_PROFILE_SQL = f"""WITH {_TOKENS}
SELECT (SELECT count(*) FROM tok)::BIGINT AS n_docs,
       (SELECT coalesce(sum(len(tokens)), 0) FROM tok)::BIGINT AS n_tokens,
       (SELECT count(DISTINCT term) FROM occ)::BIGINT AS n_terms,
       (SELECT count(*) FROM tc)::BIGINT AS n_pairs,
       (SELECT count(*) FROM tok WHERE len(tokens) = 0)::BIGINT AS n_empty,
       (SELECT coalesce(max(len(tokens)), 0) FROM tok)::BIGINT AS max_tokens,
       (SELECT count(DISTINCT t) FROM norm WHERE t IS NOT NULL)::BIGINT AS n_distinct_texts"""

DISTINCT_DOCUMENTS_SQL = f"""WITH {_TOKENS}
SELECT min(review_id) AS review_id, count(*)::BIGINT AS copies FROM tok GROUP BY tokens"""

DUPLICATE_TEXT_REPORT_SQL = f"""WITH {_TOKENS}
SELECT min(review_id) AS first_review_id, count(*)::BIGINT AS copies,
       count(DISTINCT business_id)::BIGINT AS businesses, d.text
FROM docs d WHERE d.text IS NOT NULL GROUP BY d.text HAVING count(*) >= 2"""

BUSINESS_TOP_TERMS_SQL = f"""WITH {_TOKENS},
bc AS (SELECT business_id, term, count(*)::BIGINT AS n FROM occ GROUP BY business_id, term),
r AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY n DESC, term COLLATE "C" DESC) AS rank FROM bc)
SELECT business_id, rank::INTEGER AS rank, term, n FROM r WHERE rank <= 10"""

BUSINESS_DISTINCTIVE_TERMS_SQL = f"""WITH {_TOKENS},
bc AS (SELECT business_id, term, count(*)::BIGINT AS n FROM occ GROUP BY business_id, term),
bag AS (SELECT business_id, sum(n) AS bag FROM bc GROUP BY business_id),
bdf AS (SELECT term, count(*) AS bdf FROM bc GROUP BY term),
nb AS (SELECT count(*) AS b FROM bag),
w AS (SELECT business_id, term, (n / bag) * ln(b / bdf) AS weight FROM bc JOIN bag USING (business_id)
      JOIN bdf USING (term), nb),
r AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY weight DESC, term COLLATE "C" DESC) AS rank
      FROM w WHERE weight > 0)
SELECT business_id, rank::INTEGER AS rank, term, weight FROM r WHERE rank <= 10"""

MONTHLY_TERM_COUNTS_SQL = f"""WITH {_TOKENS},
m AS (SELECT review_id, date_trunc('month', timezone('UTC', posted_at))::DATE AS month, term FROM occ)
SELECT month, term, count(*)::BIGINT AS n, count(DISTINCT review_id)::BIGINT AS docs FROM m GROUP BY month, term"""

READ_EXPORT_LINES_SQL = """
WITH parts AS (
  SELECT export_id, business_id,
         regexp_split_to_array(body, '\\r\\n|\\r|\\n') AS p FROM review_exports),
fixed AS (SELECT export_id, business_id,
                 CASE WHEN p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END AS lines FROM parts)
SELECT export_id, business_id, line_no::INTEGER AS line_no, lines[line_no] AS text
FROM fixed, range(1, len(lines) + 1) AS r(line_no)"""

VALIDATE_RUN_REQUESTS_SQL = """
SELECT request_id, mode,
  coalesce(mode IN ('W', 'T', 'K', 'B') AND k IS NOT NULL AND k >= 1 AND max_iter IS NOT NULL
           AND max_iter >= 1 AND (num_features IS NULL OR num_features >= 1), false) AS valid,
  CASE WHEN mode IN ('W', 'T', 'K', 'B') THEN coalesce(seed, CASE WHEN mode IN ('W', 'T') THEN 20181031 ELSE 42 END) END::BIGINT AS effective_seed,
  CASE WHEN (mode IN ('K', 'B') AND k >= 1 AND max_iter >= 1 AND (num_features IS NULL OR num_features >= 1))
       THEN coalesce(num_features, 1048576) END::INTEGER AS effective_num_features
FROM run_requests"""

LOAD_REVIEWS_CORPUS_SQL = f"""WITH {_TOKENS},
d AS (SELECT review_id, min(business_id) AS business_id, min(user_id) AS user_id, min(stars) AS stars,
             min(posted_at) AS posted_at, min(loaded_at) AS first_loaded_at, min(text) AS text,
             count(*)::BIGINT AS copies FROM reviews GROUP BY review_id)
SELECT d.*, len(tok.tokens)::INTEGER AS n_tokens FROM d JOIN tok USING (review_id)"""

APPLY_REVIEW_EDITS_SQL = """
WITH docs AS (SELECT review_id, min(business_id) AS business_id, min(posted_at) AS posted_at, min(text) AS text
              FROM reviews GROUP BY review_id),
e AS (SELECT DISTINCT edit_id, review_id, action, text, edited_at FROM review_edits),
v AS (SELECT e.* FROM e JOIN docs USING (review_id)
      WHERE e.action = 'delete' OR (e.action = 'update' AND e.text IS NOT NULL)),
w AS (SELECT review_id, arg_max(action, (edited_at, edit_id)) AS action,
             arg_max(text, (edited_at, edit_id)) AS new_text,
             arg_max(edit_id, (edited_at, edit_id)) AS edit_id, count(*)::BIGINT AS n_edits
      FROM v GROUP BY review_id)
SELECT d.review_id, d.business_id, d.posted_at,
       CASE WHEN w.action = 'update' THEN w.new_text ELSE d.text END AS text,
       w.edit_id AS last_edit_id, coalesce(w.n_edits, 0)::BIGINT AS n_edits
FROM docs d LEFT JOIN w USING (review_id)
WHERE w.action IS NULL OR w.action <> 'delete'"""

SEED_CENTROIDS_SQL = """
WITH docs AS (SELECT review_id, min(text) AS text FROM reviews GROUP BY review_id),
c AS (SELECT replace(replace(text, chr(13), ' '), chr(10), ' ') AS t, min(review_id) AS review_id
      FROM docs WHERE text IS NOT NULL GROUP BY 1),
r AS (SELECT review_id, row_number() OVER (ORDER BY md5('20181031:' || t)) AS cluster_id FROM c)
SELECT cluster_id::INTEGER AS cluster_id, review_id FROM r WHERE cluster_id <= 5"""

TF_IDF_AFTER_EDITS_SQL = f"""WITH cur AS ({APPLY_REVIEW_EDITS_SQL}),
norm AS (SELECT review_id, replace(replace(text, chr(13), ' '), chr(10), ' ') AS t FROM cur),
tok AS (SELECT review_id,
               CASE WHEN t IS NULL THEN []::VARCHAR[]
                    WHEN t = '' THEN ['']
                    WHEN rtrim(t, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(t, ' '), ' ') END AS tokens FROM norm),
occ AS (SELECT review_id, len(tokens) AS doc_len, unnest(tokens) AS term FROM tok),
tc AS (SELECT review_id, term, count(*) AS n, max(doc_len) AS doc_len FROM occ GROUP BY review_id, term),
dfreq AS (SELECT term, count(*) AS df FROM tc GROUP BY term),
ndocs AS (SELECT count(*) AS n_docs FROM tok)
SELECT review_id, term, (n / doc_len) * ln(n_docs / df) AS weight FROM tc JOIN dfreq USING (term), ndocs"""
