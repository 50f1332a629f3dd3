"""DuckDB SQL for hashed and vocabulary features."""

from stargrove.plans.shared_sql import (
    TERM_HASH_CTES,
    RATED_REVIEWS,
    REVIEWS_WITH_TEXT,
    idf_sql,
    slot_count_ctes,
    term_ctes,
)


def _vocabulary_ctes(fit_predicate: str) -> str:
    return f"""{term_ctes(RATED_REVIEWS)},
    learned AS (SELECT record_no FROM used WHERE {fit_predicate}),
    vocabulary AS (
        SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_index,
               count(*) AS occurrences, count(DISTINCT record_no) AS doc_freq,
               ln(((SELECT count(*) FROM learned) + 1) / (doc_freq + 1)) AS idf
        FROM occurrences JOIN learned USING (record_no) GROUP BY term QUALIFY term_index < 65536
    )"""


HASHED_TERM_COUNTS = f"""
WITH {slot_count_ctes(REVIEWS_WITH_TEXT)},
vectors AS (
    SELECT record_no, list(slot ORDER BY slot) AS slots, list(n ORDER BY slot) AS counts
    FROM slot_counts GROUP BY record_no
)
SELECT record_no, coalesce(slots, []) AS slots, coalesce(counts, []) AS counts
FROM used LEFT JOIN vectors USING (record_no)
"""

SLOT_IDF = idf_sql(f"{RATED_REVIEWS} WHERE side = 'train'")

TFIDF_FEATURES = f"""
WITH {slot_count_ctes(RATED_REVIEWS)}
SELECT record_no, slot, side,
       n * ln(((SELECT count(*) FROM used WHERE side = 'train') + 1)
              / (count(*) FILTER (side = 'train') OVER (PARTITION BY slot) + 1)) AS weight
FROM slot_counts JOIN used USING (record_no)
"""

FIT_VOCABULARY = f"WITH {_vocabulary_ctes('true')} SELECT * FROM vocabulary"

VOCABULARY_TFIDF_FEATURES = f"""
WITH {_vocabulary_ctes("side = 'train'")}
SELECT record_no, term_index, term, side, count(*) * any_value(idf) AS weight
FROM occurrences JOIN vocabulary USING (term) JOIN used USING (record_no) GROUP BY ALL
"""

VOCABULARY_COVERAGE = f"""
WITH {_vocabulary_ctes("side = 'train'")},
test_terms AS (
    SELECT record_no, term_index
    FROM occurrences JOIN used USING (record_no) LEFT JOIN vocabulary USING (term)
    WHERE side = 'test'
),
counted AS (
    SELECT size AS vocabulary_size,
           (SELECT count(*) FROM vocabulary WHERE term_index < size) AS n_terms,
           (SELECT count(*) FROM test_terms) AS test_occurrences,
           (SELECT count(*) FROM test_terms WHERE term_index < size) AS known_occurrences,
           (SELECT count(*) FROM used WHERE side = 'test')
           - (SELECT count(DISTINCT record_no) FROM test_terms WHERE term_index < size) AS blind
    FROM (VALUES (2048), (8192), (65536)) sizes(size)
)
SELECT * EXCLUDE (blind), known_occurrences / nullif(test_occurrences, 0) AS coverage,
       blind AS blind_rows
FROM counted
"""

HASH_COLLISION_REPORT = f"""
WITH {term_ctes(RATED_REVIEWS)}, {TERM_HASH_CTES},
counts AS (SELECT term, count(*) AS n FROM occurrences GROUP BY term)
SELECT width, (hash % width)::INT AS slot, count(*) AS n_terms, sum(n)::BIGINT AS occurrences,
       first(term ORDER BY n DESC, term) AS top_term, max(n) / sum(n) AS top_share
FROM (SELECT *, unnest([2048, 8192]) AS width FROM counts JOIN hashes USING (term)) GROUP BY 1, 2
"""

BEST_SPLIT_PER_SLOT = f"""
WITH {slot_count_ctes(RATED_REVIEWS)},
limits AS (SELECT slot, 0 AS max_count FROM slot_counts UNION SELECT slot, n FROM slot_counts),
sides AS (
    SELECT slot, max_count, count(*) AS right_rows, sum(stars) AS right_sum,
           (SELECT count(*) FROM used) - count(*) AS left_rows,
           (SELECT sum(stars) FROM used) - sum(stars) AS left_sum
    FROM limits JOIN slot_counts USING (slot) JOIN used USING (record_no)
    WHERE n > max_count GROUP BY slot, max_count
)
SELECT slot, max_count, left_rows, right_rows,
       left_sum / left_rows AS left_mean, right_sum / right_rows AS right_mean, remaining_variance
FROM (SELECT *, ((SELECT sum(stars * stars) FROM used) - left_sum * left_sum / left_rows
                 - right_sum * right_sum / right_rows) / (left_rows + right_rows)
                AS remaining_variance
      FROM sides WHERE left_rows > 0)
QUALIFY row_number() OVER (PARTITION BY slot ORDER BY round(remaining_variance, 12), max_count) = 1
"""
