"""Shared common table expressions (CTEs) for building the DuckDB reference queries.

They are written to be easy to verify on small datasets and are never run on Spark.
"""

from matinee.functions.genres import GENRE_FLAG_COLUMNS, GENRES

_LABELS = ["'" + label.replace("'", "''") + "'" for label in GENRES]
_LABEL_LIST = f"[{', '.join(_LABELS)}]"
_FLAG_LIST = f"[{', '.join(GENRE_FLAG_COLUMNS)}]"
_UINT32_MODULUS = 1 << 32

# Check NaN explicitly: Parquet statistics ignore it, and DuckDB skips a range filter when the
# statistics already satisfy it.
IS_VALID = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL "
    "AND rating BETWEEN 1 AND 5 AND NOT isnan(rating)"
)


def build_statement(*parts: str) -> str:
    """Combine CTEs and a final SELECT, passed last, into one WITH statement."""
    *ctes, select = parts
    return "WITH " + ",\n".join(cte.strip() for cte in ctes) + "\n" + select.strip()


def _labels_where(predicate: str) -> str:
    return f"list_filter({_LABEL_LIST}, lambda label, flag: {predicate})"


def _parse_strict_long(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def _rotate_left(value: str, bits: int) -> str:
    return f"((({value}) << {bits}) % {_UINT32_MODULUS} + (({value}) >> {32 - bits}))"


def token_ctes(movies: str) -> str:
    """Build the CTEs that tokenize movies and count their hashed terms.

    ``<movies>_tokens`` is keyed by movie, and ``<movies>_counts`` by movie and MurmurHash3 bucket.
    """
    return f"""
{movies}_tokens AS (
    SELECT movie_id,
           concat_ws(' ', genre_string, regexp_replace(lower(title), '[^a-z0-9 ]', '', 'g'))
               AS feature_text,
           CASE WHEN regexp_full_match(feature_text, ' +') THEN []::VARCHAR[]
                ELSE string_split(rtrim(lower(feature_text), ' '), ' ') END AS tokens
    FROM {movies}),
{movies}_buckets AS (
    SELECT token, (xor(h3, h3 >> 16) % 512)::INTEGER AS bucket
    FROM (SELECT token, xor(h2, h2 >> 13) * 3266489909 % {_UINT32_MODULUS} AS h3
    FROM (SELECT token, xor(h1, h1 >> 16) * 2246822507 % {_UINT32_MODULUS} AS h2
    FROM (SELECT token, xor(xor(list_reduce(
              list_prepend(42::HUGEINT, mixed[1:length(token) // 4]),
              lambda h, k: ({_rotate_left("xor(h, k)", 13)} * 5 + 3864292196) % {_UINT32_MODULUS}),
              coalesce(mixed[length(token) // 4 + 1], 0)), length(token)) AS h1
    FROM (SELECT token, list_transform(words,
              lambda w: {_rotate_left(f"w * 3432918353 % {_UINT32_MODULUS}", 15)} * 461845907 % {_UINT32_MODULUS}) AS mixed
    FROM (SELECT token, list_transform(range(0, length(token), 4),
              lambda i: ascii(token[i + 1])::HUGEINT + 256 * ascii(token[i + 2])
                  + 65536 * ascii(token[i + 3]) + 16777216 * ascii(token[i + 4])) AS words
    FROM (SELECT DISTINCT unnest(tokens) AS token FROM {movies}_tokens))))))),
{movies}_counts AS (
    SELECT movie_id, bucket, count(*) AS n_tokens
    FROM (SELECT movie_id, unnest(tokens) AS token FROM {movies}_tokens)
    JOIN {movies}_buckets USING (token) GROUP BY ALL)"""


def vector_ctes(movies: str) -> str:
    """Build the ``<movies>_vectors`` CTE of normalized TF-IDF weights, using the catalog's IDF."""
    return f"""
{movies}_vectors AS (
    SELECT movie_id, bucket, {l2_normalize_sql("n_tokens * idf", "movie_id")} AS weight
    FROM {movies}_counts JOIN idf USING (bucket))"""


def l2_normalize_sql(value: str, partition_by: str) -> str:
    norm = f"sqrt(sum(pow({value}, 2)) OVER (PARTITION BY {partition_by}))"
    return f"coalesce(({value}) / nullif({norm}, 0), 0)"


def ranked(scores_sql: str, partition_by: str, score_col: str, n: int | str) -> str:
    """Build a SELECT of the top ``n`` rows per partition of ``scores_sql``, adding ``rec_rank``."""
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY {partition_by} ORDER BY {score_col} DESC, movie_id))::INTEGER
        AS rec_rank
    FROM ({scores_sql}) QUALIFY rec_rank <= {n}"""


def similar_movies_cte(seeds: str, seed_vectors: str, n: int) -> str:
    scores_sql = f"""
        SELECT s.movie_id AS seed_movie_id, c.movie_id, c.title,
               round(coalesce(d.score, 0), 6) AS content_score
        FROM {seeds} s JOIN catalog c ON s.movie_id <> c.movie_id
        LEFT JOIN (SELECT a.movie_id AS seed, b.movie_id, sum(a.weight * b.weight) AS score
                   FROM {seed_vectors} a JOIN catalog_vectors b USING (bucket) GROUP BY ALL) d
            ON d.seed = s.movie_id AND d.movie_id = c.movie_id"""
    return (
        f"similar_lists AS ({ranked(scores_sql, 'seed_movie_id', 'content_score', n)})"
    )


def content_recs_cte(n: int, seen: str = "history") -> str:
    scores_sql = f"""
        SELECT user_id, movie_id, title, round(coalesce(score, 0), 6) AS content_score
        FROM (FROM (SELECT DISTINCT user_id FROM liked), catalog)
        LEFT JOIN (SELECT user_id, movie_id, sum(p.weight * v.weight) AS score
                   FROM profiles p JOIN catalog_vectors v USING (bucket) GROUP BY ALL)
            USING (user_id, movie_id)
        ANTI JOIN {seen} USING (user_id, movie_id)"""
    return f"content_lists AS ({ranked(scores_sql, 'user_id', 'content_score', n)})"


def als_recs_cte(n: int, unseen_only: bool = False) -> str:
    scores_sql = """
        FROM (SELECT user_id, movie_id, round(list_dot_product(taste, appeal), 6) + 0 AS als_score
              FROM user_vectors, movie_vectors)"""
    if unseen_only:
        scores_sql += " SEMI JOIN catalog USING (movie_id) ANTI JOIN valid USING (user_id, movie_id)"
    return f"als_lists AS ({ranked(scores_sql, 'user_id', 'als_score', n)})"


def hybrid_recs_ctes(als_weights: str = "[0.6]") -> str:
    """Build the hybrid recommendation CTEs for the ``(user_id, n)`` requests in ``wishes``.

    ``pool`` holds candidates with min-max scaled scores; ``blended`` ranks them per ALS weight.
    """
    scaled_scores_sql = ", ".join(
        f"""coalesce((coalesce({model}_raw, 0) - min(coalesce({model}_raw, 0)) OVER list) / nullif(
            max(coalesce({model}_raw, 0)) OVER list - min(coalesce({model}_raw, 0)) OVER list, 0),
            0.5) AS {model}_scaled"""
        for model in ("als", "content")
    )
    scores_sql = f"""
        SELECT user_id, n, als_weight, movie_id,
               CASE WHEN catalog.movie_id IS NULL THEN 'Unknown' ELSE title END AS title,
               round(als_weight * als_scaled + (1 - als_weight) * content_scaled, 6) hybrid_score,
               round(als_scaled, 6) AS als_score, round(content_scaled, 6) AS content_score
        FROM (SELECT *, unnest({als_weights}::DOUBLE[]) AS als_weight FROM pool)
        LEFT JOIN catalog USING (movie_id)"""
    return f"""
pool AS (
    SELECT *, {scaled_scores_sql}
    FROM (SELECT user_id, n, movie_id, als_score AS als_raw
          FROM als_lists JOIN wishes USING (user_id) WHERE rec_rank <= 3 * n)
    FULL JOIN (SELECT user_id, n, movie_id, content_score AS content_raw
               FROM content_lists JOIN wishes USING (user_id) WHERE rec_rank <= 3 * n)
        USING (user_id, n, movie_id)
    WINDOW list AS (PARTITION BY user_id, n)),
blended AS ({ranked(scores_sql, "user_id, n, als_weight", "hybrid_score", "n")})"""


def ranking_metrics_sql(recs_table: str, users_table: str) -> str:
    """Build a one-row SELECT of precision, recall and F1 at 10.

    Evaluates ``recs_table`` against ``relevant`` for the users in ``users_table``.
    """
    return f"""
    SELECT count(DISTINCT user_id) AS n_users, count(*) AS n_relevant, count(rec_rank) AS hits,
           hits / nullif(10 * n_users, 0) AS precision_at_10,
           hits / nullif(n_relevant, 0) AS recall_at_10,
           2 * hits / nullif(10 * n_users + n_relevant, 0) AS f1
    FROM relevant SEMI JOIN {users_table} USING (user_id)
    LEFT JOIN (FROM {recs_table}) USING (user_id, movie_id)"""


VALID_RATINGS = f"valid AS (FROM ratings WHERE {IS_VALID})"

EVENTS = f"events AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_VALID})"

SPLIT = """
split AS (
    SELECT *, CASE WHEN 5 * row_number() OVER (PARTITION BY user_id
                            ORDER BY rated_at DESC, movie_id DESC, rating DESC)
                        <= 4 * count(*) OVER (PARTITION BY user_id)
                   THEN 'train' ELSE 'test' END AS split_name
    FROM valid),
train AS (FROM split WHERE split_name = 'train'),
test AS (FROM split WHERE split_name = 'test'),
relevant AS (SELECT DISTINCT user_id, movie_id FROM test WHERE rating >= 3.5)"""

CATALOG = f"""
catalog AS (
    SELECT *, coalesce(array_to_string(genres, '|'), '') AS genre_string
    FROM (SELECT movie_id, title, release_date,
                 {_labels_where(f"{_FLAG_LIST}[flag] = 1")} AS genres FROM movies))"""

GENRE_TABLES = f"""
named_genres AS (
    SELECT unnest({_LABEL_LIST}[2:]) AS genre, unnest(range(1, {len(GENRES)})) AS flag),
movie_genres AS (
    FROM (SELECT movie_id, title, unnest(genres) AS genre FROM catalog) WHERE genre <> 'unknown')"""

FILE_RATINGS = f"""
parsed_ratings AS (
    SELECT file_name, {_parse_strict_long("f[1]")} AS user_id, {_parse_strict_long("f[2]")} AS movie_id,
           try_cast(f[3] AS FLOAT) AS rating, {_parse_strict_long("f[4]")} AS rated_at,
           coalesce(len(f) = 4 AND regexp_full_match(f[3], '[0-9]+([.][0-9]+)?')
               AND try_cast(f[3] AS DECIMAL(38, 36)) BETWEEN 1 AND 5 AND {IS_VALID}, false)
               AS accepted
    FROM (SELECT file_name, string_split(raw_line, chr(9)) AS f FROM rating_lines)),
file_ratings AS (SELECT user_id, movie_id, rating, rated_at FROM parsed_ratings WHERE accepted)"""

FILE_CATALOG = f"""
catalog_fields AS (
    SELECT line_id, string_split(array_to_string(list_transform(
        regexp_extract_all(hex(raw_line), '..'), lambda byte: chr(('0x' || byte)::INTEGER)), ''),
        '|') AS f
    FROM movie_lines),
file_catalog AS (
    SELECT * EXCLUDE line_id, coalesce(array_to_string(genres, '|'), '') AS genre_string
    FROM (SELECT line_id, {_parse_strict_long("f[1]")} AS movie_id, nullif(f[2], '') AS title,
                 nullif(f[3], '') AS release_date, {_labels_where("f[flag + 5] = '1'")} AS genres
          FROM catalog_fields WHERE len(f) = 24)
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1)"""

FROM_FILES = f"{FILE_RATINGS}, {FILE_CATALOG}, valid AS (FROM file_ratings), catalog AS (FROM file_catalog)"

CONTENT_INDEX = f"""{token_ctes("catalog")},
idf AS (
    SELECT bucket, count(movie_id) AS doc_freq,
           ln(((SELECT count(*) FROM catalog) + 1) / (count(movie_id) + 1)) AS idf
    FROM (SELECT range::INTEGER AS bucket FROM range(512))
    LEFT JOIN catalog_counts USING (bucket) GROUP BY bucket),
{vector_ctes("catalog")}"""

WHOLE_HISTORY = "history AS (FROM valid)"

PROFILES = f"""
liked AS (FROM history SEMI JOIN catalog USING (movie_id) WHERE rating >= 3.5),
profiles AS (
    SELECT user_id, bucket, {l2_normalize_sql("total", "user_id")} AS weight
    FROM (SELECT user_id, bucket, sum(rating::DOUBLE * weight) AS total
          FROM liked JOIN catalog_vectors USING (movie_id) GROUP BY ALL))"""

IS_VALID_VECTOR = (
    "len(features) = 10 AND len(list_filter(features, lambda x: isfinite(x))) = 10"
)

SAVED_VECTORS = f"""
user_vectors AS MATERIALIZED (
    SELECT user_id, features::DOUBLE[] AS taste FROM saved_user_factors WHERE {IS_VALID_VECTOR}),
movie_vectors AS MATERIALIZED (
    SELECT movie_id, features::DOUBLE[] AS appeal FROM saved_movie_factors WHERE {IS_VALID_VECTOR})"""

ALL_USER_REQUESTS = """
wishes AS (SELECT user_id, 10 AS n FROM als_lists UNION SELECT user_id, 10 FROM content_lists)"""

MODELS = f"{CATALOG}, {CONTENT_INDEX}, {PROFILES}, {SAVED_VECTORS}"

HYBRID_RECS_CTES = f"{MODELS}, {als_recs_cte(30)}, {content_recs_cte(30)}, {ALL_USER_REQUESTS}, {hybrid_recs_ctes()}"
