"""DuckDB SQL fragments shared by several queries.

The queries favor readability over speed. They share no code with the Spark queries, not even the
hash function, so they serve as an independent check on the Spark results.
"""

REVIEWS_WITH_TEXT = "(SELECT * FROM reviews WHERE text IS NOT NULL)"
WHOLE_STAR_REVIEWS = (
    f"(SELECT * FROM {REVIEWS_WITH_TEXT} WHERE stars IN (1, 2, 3, 4, 5))"
)
SPLIT_BY_ID = """
    if(('0x' || md5('42:' || coalesce(review_id, ''))[1:8])::BIGINT % 1000 < 800, 'train', 'test')
"""
RATED_REVIEWS = (
    f"(SELECT *, {SPLIT_BY_ID} AS side FROM {REVIEWS_WITH_TEXT} WHERE isfinite(stars))"
)
VALID_PREDICTIONS = (
    "(SELECT * FROM predictions WHERE isfinite(actual) AND isfinite(prediction))"
)
IS_NEGATION = "(word IN ('no', 'nor', 'not', 'cannot') OR word LIKE '%n''t')"
WORD_COUNT = r"len(regexp_extract_all(text, '[^\x09-\x0D ]+'))"


def round_stars_sql(prediction: str) -> str:
    """Return SQL that rounds a prediction half up and clamps it to 1-5 stars."""
    return f"greatest(1, least(5, round({prediction})))::DOUBLE"


def sentiment_bucket_sql(stars: str) -> str:
    """Return SQL that maps a rating to its sentiment bucket index."""
    return f"(({stars} > 2)::INT + ({stars} > 3)::INT)"


def metric_aggregates_sql(
    actual: str = "actual", prediction: str = "prediction"
) -> str:
    """Return the SELECT list for the five evaluation metrics."""
    return f"""
        sqrt(avg(pow({actual} - {prediction}, 2))) AS rmse,
        avg(abs({actual} - {prediction})) AS mae,
        avg(({round_stars_sql(prediction)} = {actual})::INT) AS rounded_accuracy,
        avg((abs({round_stars_sql(prediction)} - {actual}) <= 1)::INT) AS within1_accuracy,
        avg(({sentiment_bucket_sql(round_stars_sql(prediction))} = {sentiment_bucket_sql(actual)})::INT) AS bucket3_accuracy"""


def parse_decimal_sql(text: str) -> str:
    """Return SQL that parses a string as a finite decimal number, or yields null if invalid."""
    return rf"""CASE
        WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast({text} AS DOUBLE))
        THEN try_cast({text} AS DOUBLE) END"""


def term_ctes(reviews: str, spared: str = "false") -> str:
    """Return the CTEs ``used``, ``tokens`` (lists per record) and ``occurrences`` (a row per term).

    Stop words that match the SQL predicate ``spared`` are not removed.
    """
    return rf"""
    used AS (SELECT * FROM {reviews}),
    pieces AS (
        SELECT *, regexp_split_to_array(lower(text), '[\x09-\x0D ]') AS pieces,
               (SELECT coalesce(list(word), []) FROM stop_words WHERE NOT {spared}) AS unwanted
        FROM used
    ),
    word_lists AS (
        SELECT *, if(text = '', [''],
                     pieces[1:list_max(list_transform(pieces, lambda p, i: if(p = '', 0, i)))]
                  ) AS words
        FROM pieces
    ),
    unigram_lists AS (
        SELECT * EXCLUDE (unwanted),
               list_filter(words, lambda w: NOT list_contains(unwanted, w)) AS unigrams
        FROM word_lists
    ),
    tokens AS (
        SELECT *, list_transform(list_zip(unigrams, unigrams[2:], true),
                                 lambda pair: pair[1] || ' ' || pair[2]) AS bigrams
        FROM unigram_lists
    ),
    occurrences AS (SELECT record_no, unnest(unigrams || bigrams) AS term FROM tokens)"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::UBIGINT * {factor}::UBIGINT % 4294967296)::BIGINT"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"((({value}) << {bits}) % 4294967296 + (({value}) >> {32 - bits}))"


def _murmur3_mix_block(block: str) -> str:
    return _multiply_uint32(
        _rotate_left_uint32(_multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593
    )


# The ``hashes`` CTE holds the unsigned MurmurHash3 (x86, 32-bit, seed 42) of each distinct term.
# When the feature count is a power of two, signed and unsigned hashes map to the same slot.
TERM_HASH_CTES = f"""
    term_bytes AS (
        SELECT term, strlen(term) AS size,
               list_transform(regexp_extract_all(hex(encode(term)) || '00000000', '.{{8}}'),
                              lambda b: ('0x' || b[7:8] || b[5:6] || b[3:4] || b[1:2])::BIGINT
               ) AS blocks
        FROM (SELECT DISTINCT term FROM occurrences)
    ),
    hashed_body AS (
        SELECT term, size, blocks[-1] AS tail,
               list_reduce(blocks[1:size // 4],
                           lambda h, k: ({_rotate_left_uint32(f"xor(h, {_murmur3_mix_block('k')})", 13)} * 5
                                         + {0xE6546B64}) % 4294967296,
                           42::BIGINT) AS h
        FROM term_bytes
    ),
    hashed_tail AS (SELECT term, xor(xor(h, {_murmur3_mix_block("tail")}), size) AS h FROM hashed_body),
    mixed_once AS (SELECT term, {_multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM hashed_tail),
    mixed_twice AS (SELECT term, {_multiply_uint32("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM mixed_once),
    hashes AS (SELECT term, xor(h, h >> 16) AS hash FROM mixed_twice)"""


def slot_count_ctes(reviews: str) -> str:
    """Return the CTEs from :func:`term_ctes`, plus ``hashes`` and ``slot_counts`` (2048 slots)."""
    return f"""{term_ctes(reviews)}, {TERM_HASH_CTES},
    slot_counts AS (
        SELECT record_no, (hash % 2048)::INT AS slot, count(*)::INT AS n
        FROM occurrences JOIN hashes USING (term) GROUP BY ALL
    )"""


def tree_traversal_ctes(reviews: str) -> str:
    """Return ``WITH RECURSIVE`` CTEs where ``walks`` has one row per record and visited node."""
    return f"""{slot_count_ctes(reviews)},
    features AS MATERIALIZED (
        SELECT record_no, slot, n * weight AS feature FROM slot_counts JOIN model_slots USING (slot)
    ),
    walks AS (
        SELECT record_no, 0 AS depth,
               unnest((SELECT list(root) FROM model_nodes root WHERE node_no = 1), max_depth := 2)
        FROM used
        UNION ALL
        SELECT walks.record_no, depth + 1, child.*
        FROM walks
        LEFT JOIN features USING (record_no, slot)
        JOIN model_nodes child
          ON child.model = walks.model AND child.tree_no = walks.tree_no
         AND child.node_no = 2 * walks.node_no + if(coalesce(feature, 0) <= walks.threshold, 0, 1)
        WHERE walks.slot IS NOT NULL
    )"""


def idf_sql(reviews: str) -> str:
    """Return a query for the document frequency and IDF of all 2048 slots."""
    return f"""
    WITH {slot_count_ctes(reviews)}
    SELECT slot::INT AS slot, count(record_no) AS doc_freq,
           ln(((SELECT count(*) FROM used) + 1) / (count(record_no) + 1)) AS idf
    FROM range(2048) slots(slot) LEFT JOIN slot_counts USING (slot) GROUP BY slots.slot"""
