"""DuckDB SQL for tokenization, term extraction and term statistics by rating."""

from stargrove.plans.shared_sql import (
    IS_NEGATION,
    RATED_REVIEWS,
    WHOLE_STAR_REVIEWS,
    REVIEWS_WITH_TEXT,
    term_ctes,
)

TOKENIZE_REVIEWS = f"""
WITH {term_ctes(REVIEWS_WITH_TEXT)}
SELECT record_no, words, len(words)::INT AS n_words FROM tokens
"""

REMOVE_STOP_WORDS = f"""
WITH {term_ctes(REVIEWS_WITH_TEXT)}
SELECT record_no, unigrams, (len(words) - len(unigrams))::INT AS removed FROM tokens
"""

REVIEW_TERMS = f"""
WITH {term_ctes(REVIEWS_WITH_TEXT)}
SELECT record_no, unigrams || bigrams AS terms,
       len(unigrams)::INT AS n_unigrams, len(bigrams)::INT AS n_bigrams
FROM tokens
"""

NEGATION_BIGRAMS = f"""
WITH {term_ctes(RATED_REVIEWS, spared=IS_NEGATION)},
per_row AS (
    SELECT record_no, term, split_part(term, ' ', 1) AS word, count(*) AS n
    FROM occurrences WHERE split_part(term, ' ', 2) <> '' GROUP BY ALL
)
SELECT term AS bigram, sum(n)::BIGINT AS occurrences, count(*) AS n_rows, avg(stars) AS mean_stars
FROM per_row JOIN used USING (record_no) WHERE {IS_NEGATION} GROUP BY term
"""

TOP_TERMS_PER_STAR = f"""
WITH {term_ctes(WHOLE_STAR_REVIEWS)},
counts AS (
    SELECT stars, term, count(*) AS star_rows,
           (sum(count(*)) OVER (PARTITION BY term))::BIGINT AS doc_freq
    FROM (SELECT DISTINCT * FROM occurrences) JOIN used USING (record_no) GROUP BY stars, term
)
SELECT stars::INT AS stars,
       row_number() OVER (PARTITION BY stars
                          ORDER BY star_rows / doc_freq DESC, doc_freq DESC, term)::INT AS place,
       term, doc_freq, star_rows, star_rows / doc_freq AS share
FROM counts WHERE doc_freq >= 20 QUALIFY place <= 50
"""
