"""DuckDB SQL fragments shared by the jobs' reference queries.

The queries are independent, deliberately naive implementations of each job. They import nothing from the
Spark code, so they do not inherit its bugs.
"""


def whole(expr: str) -> str:
    """Build SQL that parses a plain numeric string as an integer, or yields null if it is not one."""
    return f"""CASE WHEN regexp_full_match({expr}, '-?[0-9]+([.]0+)?')
        THEN try_cast(split_part({expr}, '.', 1) AS BIGINT) END"""


def number(document: str, path: str) -> str:
    """Build SQL that extracts an integer field from a JSON document."""
    return whole(f"({document}->>'$.{path}')")


def json_boolean(document: str, path: str) -> str:
    """Build SQL that extracts a boolean field from a JSON document."""
    return f"CASE WHEN json_type({document}, '$.{path}') = 'BOOLEAN' THEN ({document}->>'$.{path}') = 'true' END"


def json_array(document: str, path: str = "$") -> str:
    """Build SQL that extracts the elements of a JSON array, or yields null if there is no array at ``path``."""
    return f"CASE WHEN json_type({document}, '{path}') = 'ARRAY' THEN json_extract({document}, '{path}[*]') END"


def json_strings(document: str, path: str, element_path: str = "$") -> str:
    """Build SQL that extracts the string at ``element_path`` from each element of a JSON array."""
    return f"list_transform({json_array(document, '$.' + path)}, lambda item: item->>'{element_path}')"


def any_matches(array_expr: str, pattern: str) -> str:
    """Build SQL that checks whether any lower-cased array element matches a regex."""
    matches = f"list_transform({array_expr}, lambda item: regexp_matches(lower(item), '{pattern}'))"
    return f"coalesce(list_bool_or({matches}), false)"


def release_date(expr: str) -> str:
    """Build SQL that parses free text as a date if the entire trimmed string matches a supported format."""
    date_pattern = (
        "[0-9]{1,2} [A-Za-z]{3}, [0-9]{4}|[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}"
        "|[0-9]{4}-[0-9]{2}-[0-9]{1,2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
    )
    return f"""CASE WHEN regexp_full_match(trim({expr}, ' '), '{date_pattern}') AND NOT contains({expr}, '0000')
        THEN try_strptime(trim({expr}, ' '), ['%d %b, %Y', '%b %d, %Y', '%Y-%m-%d', '%m/%d/%Y'])::DATE END"""


def count_where(condition: str) -> str:
    """Build SQL that counts the rows matching a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def percent_where(condition: str) -> str:
    """Build SQL for the percentage of rows matching a condition."""
    return f"(100 * {count_where(condition)} / nullif(count(*), 0))"


def correlation(left: str, right: str) -> str:
    """Build SQL for Pearson's r; null if there are fewer than ten non-null pairs or either column is constant."""
    pair_filter = f"FILTER (WHERE {left} IS NOT NULL AND {right} IS NOT NULL)"
    return f"""CASE WHEN count(*) {pair_filter} >= 10 AND count(DISTINCT {left}) {pair_filter} > 1
        AND count(DISTINCT {right}) {pair_filter} > 1 THEN corr({left}, {right}) END"""


EXACT_INDIE = "coalesce(list_contains(genres, 'Indie'), false)"
SUBSTRING_INDIE = "coalesce(list_bool_or(list_transform(genres, lambda genre: contains(genre, 'Indie'))), false)"
SAME_COMPANIES = """coalesce(list_sort(list_distinct(developers)) = list_sort(list_distinct(publishers))
    AND (list_count(developers) < len(developers)) = (list_count(publishers) < len(publishers)), false)"""
SELF_PUBLISHED = f"({SAME_COMPANIES} AND len(developers) <= 2)"
ANALYSIS_INDIE = f"({SUBSTRING_INDIE} OR (genres IS NOT NULL AND {SELF_PUBLISHED}))"
MIGRATION_INDIE = f"({EXACT_INDIE} OR ({SELF_PUBLISHED} AND len(developers) > 0))"

KNOWN_PLATFORMS = "(platforms_windows::INT + platforms_mac::INT + platforms_linux::INT)"
YEN_LABELS = "['無料', '低価格帯 (¥0-750)', '中価格帯 (¥750-2,250)', '高価格帯 (¥2,250-4,500)', 'プレミアム (¥4,500+)']"
PAID_PRICE_TIER = """CASE WHEN price_final <= 500 THEN 2 WHEN price_final <= 1500 THEN 3
    WHEN price_final <= 3000 THEN 4 ELSE 5 END"""
PRICE_RANGE_LABELS = "['Free', '$0-$5', '$5-$10', '$10-$20', '$20-$30', '$30+']"

# CTEs for apps of type game, with the derived columns used by the market and success analyses.
ANALYSIS_ROWS = f"""
priced AS (
    SELECT *, CASE WHEN is_free THEN 0 ELSE price_final END AS cents,
        coalesce(platforms_windows, false) AS windows, coalesce(platforms_mac, false) AS mac,
        coalesce(platforms_linux, false) AS linux, positive_reviews::BIGINT + negative_reviews AS review_sum
    FROM games WHERE type = 'game'),
analysed AS (
    SELECT *, cents / 100 AS price, windows::INT + mac::INT + linux::INT AS platforms,
        {ANALYSIS_INDIE} AS is_indie, {SUBSTRING_INDIE} AS has_indie_genre,
        coalesce(genres[1], 'Other') AS primary_genre, coalesce(developers[1], 'Unknown') AS primary_developer,
        positive_reviews / nullif(review_sum, 0) AS sum_rating,
        CASE WHEN cents = 0 THEN 'Free' WHEN cents < 500 THEN 'Budget ($0-5)' WHEN cents < 1500 THEN 'Mid-range ($5-15)'
            WHEN cents < 3000 THEN 'Premium ($15-30)' ELSE 'AAA ($30+)' END AS price_band,
        CASE WHEN price_final = 0 THEN 0 WHEN price_final <= 500 THEN 1 WHEN price_final <= 1000 THEN 2
            WHEN price_final <= 2000 THEN 3 WHEN price_final <= 3000 THEN 4 ELSE 5 END AS range_order
    FROM priced)"""

DOCUMENT = "CASE WHEN json_valid(body) THEN body::JSON END"

# CTEs for all app list entries and the candidates that pass the id and name filters.
LISTED_APPS = f"""
pages AS (
    SELECT list_id, {json_array("page", "$.applist.apps")} AS apps FROM (SELECT *, {DOCUMENT} AS page FROM app_lists)),
listed AS (
    SELECT list_id, position, {number("app", "appid")} AS app_id, coalesce(app->>'$.name', '') AS name
    FROM (SELECT list_id, unnest(apps) AS app, generate_subscripts(apps, 1) AS position FROM pages)),
passing AS (
    SELECT * FROM listed
    WHERE app_id > 0 AND NOT regexp_matches(lower(name), 'dlc|soundtrack|demo|trailer|wallpaper|tool')),
candidates AS (SELECT DISTINCT app_id FROM passing)"""

# Major publisher patterns; the store client and the collector use different lists.
CLIENT_MAJOR_PUBLISHERS = "valve|activision|electronic arts|ubisoft|bethesda|square enix|capcom|bandai namco|sega|take-two"
COLLECTOR_MAJOR_PUBLISHERS = (
    "valve|electronic arts|ea|activision|ubisoft|bethesda|square enix|capcom|bandai namco|sega|take-two"
    "|nintendo|sony|microsoft|rockstar"
)

# CTEs for valid detail responses, flattened and classified by the collector's rules, and the latest per app.
DETAILS = f"""
detail_entries AS (
    SELECT fetch_id, app_id, fetched_at, json_extract(document, '$.*')[1] AS entry
    FROM (SELECT DISTINCT *, {DOCUMENT} AS document FROM detail_payloads WHERE http_status = 200)
    WHERE len(json_keys(document)) = 1),
flat_details AS (
    SELECT fetch_id, app_id, fetched_at, data, {number("data", "store_appid")} AS store_appid,
        data->>'$.name' AS name, data->>'$.type' AS type, coalesce({json_boolean("data", "is_free")}, false) AS is_free,
        data->>'$.detailed_description' AS detailed_description, data->>'$.short_description' AS short_description,
        coalesce({json_strings("data", "developers")}, []) AS developers,
        coalesce({json_strings("data", "publishers")}, []) AS publishers,
        data->>'$.price_overview.currency' AS price_currency,
        {number("data", "price_overview.initial")} AS price_initial,
        {number("data", "price_overview.final")} AS price_final,
        {number("data", "price_overview.discount_percent")} AS price_discount_percent,
        data->>'$.release_date.date' AS release_date_text,
        coalesce({json_boolean("data", "release_date.coming_soon")}, false) AS release_date_coming_soon,
        coalesce({json_boolean("data", "platforms.windows")}, false) AS platforms_windows,
        coalesce({json_boolean("data", "platforms.mac")}, false) AS platforms_mac,
        coalesce({json_boolean("data", "platforms.linux")}, false) AS platforms_linux,
        coalesce({json_strings("data", "genres", "$.description")}, []) AS genres,
        coalesce({json_strings("data", "categories", "$.description")}, []) AS categories
    FROM (SELECT *, entry->'$.data' AS data FROM detail_entries WHERE {json_boolean("entry", "success")})
    WHERE len(json_keys(data)) > 0),
ruled_details AS (
    SELECT *, CASE
        WHEN name IS NULL OR name = '' OR store_appid IS NULL OR store_appid = 0 THEN 'incomplete'
        WHEN len(genres) = 0 THEN 'no_genres'
        WHEN len(developers) = 0 AND len(genres) < 3 THEN 'no_developers'
        WHEN regexp_matches(lower(name), 'demo|dlc|soundtrack|trailer') THEN 'excluded_name'
        WHEN type IS DISTINCT FROM 'game' THEN 'not_game'
        WHEN {any_matches("publishers", COLLECTOR_MAJOR_PUBLISHERS)} THEN 'major_publisher'
        WHEN {any_matches("genres", "indie|independent")} THEN 'indie_genre'
        WHEN {any_matches("categories", "indie")} THEN 'indie_category'
        WHEN len(developers) > 0 AND {SAME_COMPANIES} THEN 'self_published'
        WHEN len(developers) <= 2 THEN 'small_team'
        ELSE 'large_team' END AS rule
    FROM flat_details),
details AS (
    SELECT *, rule IN ('indie_genre', 'indie_category', 'self_published', 'small_team') AS is_indie FROM ruled_details),
latest_details AS (
    SELECT * FROM details
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, fetch_id DESC) = 1)"""

# CTEs for valid review responses and the latest per app.
REVIEWS = f"""
reviews AS (
    SELECT fetch_id, app_id, fetched_at,
        coalesce({number("document", "query_summary.total_positive")}, 0) AS total_positive,
        coalesce({number("document", "query_summary.total_negative")}, 0) AS total_negative,
        coalesce({number("document", "query_summary.total_reviews")}, 0) AS total_reviews,
        coalesce(try_cast({number("document", "query_summary.review_score")} AS INT), 0) AS review_score,
        document->>'$.query_summary.review_score_desc' AS review_score_desc,
        coalesce({json_array("document", "$.reviews")}, []) AS listed_reviews
    FROM (SELECT DISTINCT *, {DOCUMENT} AS document FROM review_payloads WHERE http_status = 200)
    WHERE {number("document", "success")} = 1 AND len(json_keys(document, '$.query_summary')) > 0),
latest_reviews AS (
    SELECT * FROM reviews
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, fetch_id DESC) = 1)"""

# CTEs for all export entries and the first per app that has the id and name the catalogue requires.
EXPORT_ENTRIES = f"""
export_lists AS (
    SELECT file_id, coalesce({json_array("document")}, {json_array("document", "$.games")}) AS entries
    FROM (SELECT *, {DOCUMENT} AS document FROM export_files)),
exported AS (
    SELECT *, {number("entry", "app_id")} AS app_id, entry->>'$.name' AS name, entry->>'$.type' AS type,
        {json_boolean("entry", "is_free")} AS is_free, {number("entry", "price_final")} AS price_final,
        {json_strings("entry", "genres")} AS genres, {number("entry", "positive_reviews")} AS positive_reviews,
        {number("entry", "negative_reviews")} AS negative_reviews, {number("entry", "total_reviews")} AS total_reviews,
        {number("entry", "estimated_owners")} AS estimated_owners, {number("entry", "peak_ccu")} AS peak_ccu
    FROM (SELECT file_id, generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) AS entry
        FROM export_lists)),
first_exported AS (
    SELECT * FROM exported WHERE app_id IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY file_id, entry_no) = 1)"""

ARRAY_COLUMNS = ("genres", "developers", "publishers", "categories")


def links(table: str, condition: str = "name <> ''") -> str:
    """Build the CTEs ``links`` (distinct dimension values per app) and ``names`` (their surrogate keys)."""
    unnest_query = " UNION ALL ".join(
        f"SELECT '{column}' AS dimension, app_id, unnest({column}) AS name, {column}[1] AS head FROM {table}"
        for column in ARRAY_COLUMNS
    )
    return f"""
links AS (SELECT DISTINCT * FROM ({unnest_query}) WHERE {condition}),
names AS (
    SELECT dimension, name, count(*) AS games, row_number() OVER (PARTITION BY dimension ORDER BY name) AS id
    FROM links GROUP BY dimension, name)"""


# Row counts of the four dimension tables and the four bridge tables.
LINK_COUNTS = " UNION ALL ".join(
    f"SELECT '{prefix}{dimension}', count(*) FROM {table} WHERE dimension = '{dimension}'"
    for prefix, table in (("", "names"), ("game_", "links"))
    for dimension in ARRAY_COLUMNS
)
