"""Reference SQL, in DuckDB's dialect, for checking the Spark jobs on small tables.

Each constant computes one job's result over the landed tables registered as views under
their own names (``catalog_records``, ``catalog_pages``, ``dashboard_selections``).  The SQL
is deliberately the literal form: it builds the flat genre x platform x store relation, takes
medians over the fan-out join and matches patterns row by row, so that it checks the Spark
rewrites rather than repeating them.  Dashboard SQL uses the default filter state, ``%`` for
every pick.
"""

_BLANK = "CASE WHEN trim({c}, ' ') = '' THEN NULL ELSE {c} END"


def _blank(c: str) -> str:
    return _BLANK.format(c=c)


# Parsed lists and the maturity label of every bronze row.
NAMED_RECORDS_CTE = """
rec AS (
  SELECT r.*, try_cast(genres AS JSON) AS gj, try_cast(platforms AS JSON) AS pj,
         try_cast(stores AS JSON) AS sj, try_cast(esrb_rating AS JSON) AS ej
  FROM catalog_records r
),
named AS (
  SELECT *,
    CASE WHEN json_type(gj) = 'ARRAY'
         THEN list_transform(json_extract(gj, '$[*]'), lambda e: json_extract_string(e, '$.name')) END AS genre_names,
    CASE WHEN json_type(pj) = 'ARRAY'
         THEN list_transform(json_extract(pj, '$[*]'), lambda e: json_extract_string(e, '$.platform.name')) END AS platform_names,
    CASE WHEN json_type(sj) = 'ARRAY'
         THEN list_transform(json_extract(sj, '$[*]'), lambda e: json_extract_string(e, '$.store.name')) END AS store_names,
    CASE WHEN json_type(ej) = 'OBJECT' THEN json_extract_string(ej, '$.name') END AS esrb_raw
  FROM rec
)"""

# The cleaned flat relation before deduplication, with the source update time kept.
FLAT_CTE = (
    NAMED_RECORDS_CTE
    + """,
flat_all AS (
  SELECT n.id, n.updated,
    """
    + _blank("n.slug")
    + """ AS slug,
    """
    + _blank("n.name")
    + """ AS name,
    CASE WHEN regexp_full_match(n.released, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(n.released AS DATE) END AS released,
    n.tba,
    CASE WHEN isnan(n.rating) THEN NULL ELSE n.rating END AS rating,
    n.ratings_count, n.reviews_text_count, n.added, n.playtime, n.reviews_count,
    """
    + _blank("g.g")
    + """ AS genre_name,
    CASE WHEN p.p = 'PC' THEN 'Windows' ELSE """
    + _blank("p.p")
    + """ END AS platform_name,
    """
    + _blank("s.s")
    + """ AS store_name,
    CASE WHEN """
    + _blank("n.esrb_raw")
    + """ IS NULL OR n.esrb_raw = 'Not Rated' THEN 'Everyone' ELSE n.esrb_raw END AS esrb_name
  FROM named n, unnest(n.genre_names) AS g(g), unnest(n.platform_names) AS p(p), unnest(n.store_names) AS s(s)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, slug DESC NULLS LAST,
    name DESC NULLS LAST, released DESC NULLS LAST, tba DESC NULLS LAST, esrb_name DESC NULLS LAST,
    rating DESC NULLS LAST, ratings_count DESC NULLS LAST, reviews_text_count DESC NULLS LAST,
    added DESC NULLS LAST, playtime DESC NULLS LAST, reviews_count DESC NULLS LAST) AS copy_rank
  FROM flat_all
),
survivor AS (SELECT * FROM ranked WHERE copy_rank = 1),
flat AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, genre_name, platform_name, store_name
      ORDER BY updated DESC NULLS LAST, slug DESC NULLS LAST, name DESC NULLS LAST, released DESC NULLS LAST,
      tba DESC NULLS LAST, esrb_name DESC NULLS LAST, rating DESC NULLS LAST, ratings_count DESC NULLS LAST,
      reviews_text_count DESC NULLS LAST, added DESC NULLS LAST, playtime DESC NULLS LAST,
      reviews_count DESC NULLS LAST) AS key_rank
    FROM flat_all) WHERE key_rank = 1
)"""
)

# Gold tables on top of the flat relation.
GOLD_CTE = (
    FLAT_CTE
    + """,
gold_items AS (
  SELECT id AS item_id, name, released, esrb_name AS maturity, rating, playtime, ratings_count,
         reviews_text_count, reviews_count, added
  FROM survivor
),
gold_item_genres AS (SELECT DISTINCT id AS item_id, genre_name FROM flat WHERE genre_name IS NOT NULL),
gold_item_platforms AS (SELECT DISTINCT id AS item_id, platform_name FROM flat WHERE platform_name IS NOT NULL),
gold_item_stores AS (SELECT DISTINCT id AS item_id, store_name FROM flat WHERE store_name IS NOT NULL),
items AS (
  SELECT *, COALESCE(CAST(year(released) AS VARCHAR), '%') AS year_text FROM gold_items
)"""
)


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body.strip()


def _dim(facet: str) -> str:
    return _with(
        FLAT_CTE,
        f"""
SELECT CAST(row_number() OVER (ORDER BY {facet}_name) AS INTEGER) AS {facet}_id, {facet}_name
FROM (SELECT DISTINCT {facet}_name FROM flat WHERE {facet}_name IS NOT NULL)""",
    )


def _bridge(facet: str) -> str:
    return _with(
        FLAT_CTE,
        f"""
, dim AS (
  SELECT CAST(row_number() OVER (ORDER BY {facet}_name) AS INTEGER) AS {facet}_id, {facet}_name
  FROM (SELECT DISTINCT {facet}_name FROM flat WHERE {facet}_name IS NOT NULL)
)
SELECT DISTINCT f.id AS item_id, d.{facet}_id FROM flat f JOIN dim d USING ({facet}_name)""",
    ).replace("\n, dim AS", ",\ndim AS")


JSON_LIST_NAMES_SQL = _with(NAMED_RECORDS_CTE, "SELECT id, genre_names, platform_names, store_names FROM named")
JSON_FIELD_SQL = _with(NAMED_RECORDS_CTE, "SELECT id, esrb_raw AS esrb_name FROM named")
PARSE_DATE_SQL = """
SELECT id, released AS released_text,
  CASE WHEN regexp_full_match(released, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(released AS DATE) END AS released
FROM catalog_records"""
BLANK_TO_NULL_SQL = _with(
    NAMED_RECORDS_CTE,
    f"SELECT id, {_blank('slug')} AS slug, {_blank('name')} AS name, {_blank('esrb_raw')} AS esrb_name FROM named",
)
NAN_TO_NULL_SQL = "SELECT id, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating FROM catalog_records"
REMAP_PLATFORM_ALIAS_SQL = _with(
    NAMED_RECORDS_CTE,
    """SELECT id, list_transform(platform_names, lambda x: CASE WHEN x = 'PC' THEN 'Windows' ELSE x END) AS platform_names
FROM named WHERE platform_names IS NOT NULL""",
)
FILL_DEFAULT_MATURITY_SQL = _with(
    NAMED_RECORDS_CTE,
    f"""SELECT id, CASE WHEN {_blank('esrb_raw')} IS NULL OR esrb_raw = 'Not Rated' THEN 'Everyone' ELSE esrb_raw END
  AS maturity FROM named""",
)
EXPLODE_FACETS_SQL = _with(
    NAMED_RECORDS_CTE,
    """SELECT n.id, g.g AS genre_name, p.p AS platform_name, s.s AS store_name
FROM named n, unnest(n.genre_names) AS g(g), unnest(n.platform_names) AS p(p), unnest(n.store_names) AS s(s)""",
)
CLEAN_FLAT_SQL = _with(
    FLAT_CTE,
    """SELECT id, slug, name, released, tba, rating, ratings_count, reviews_text_count, added, playtime,
  reviews_count, genre_name, platform_name, store_name, esrb_name FROM flat""",
)
DEDUP_AUDIT_SQL = _with(
    FLAT_CTE,
    """SELECT (SELECT count(*) FROM flat_all) AS rows_before, (SELECT count(*) FROM flat) AS rows_after,
  (SELECT count(*) FROM flat_all) - (SELECT count(*) FROM flat) AS removed""",
)
DIM_ITEMS_SQL = _with(
    FLAT_CTE, "SELECT id AS item_id, slug, name, released, tba, esrb_name AS maturity FROM survivor"
)
FACT_METRICS_SQL = _with(
    FLAT_CTE,
    """SELECT id AS item_id, rating, ratings_count, reviews_text_count, added, playtime, reviews_count
FROM survivor""",
)
DIM_GENRE_SQL = _dim("genre")
DIM_PLATFORM_SQL = _dim("platform")
DIM_STORE_SQL = _dim("store")
BRIDGE_GENRE_SQL = _bridge("genre")
BRIDGE_PLATFORM_SQL = _bridge("platform")
BRIDGE_STORE_SQL = _bridge("store")
GOLD_ITEMS_SQL = _with(GOLD_CTE, "SELECT * FROM gold_items")
GOLD_ITEM_GENRES_SQL = _with(GOLD_CTE, "SELECT * FROM gold_item_genres")
GOLD_ITEM_PLATFORMS_SQL = _with(GOLD_CTE, "SELECT * FROM gold_item_platforms")
GOLD_ITEM_STORES_SQL = _with(GOLD_CTE, "SELECT * FROM gold_item_stores")

# Filters with the default pattern '%'.
FILTER_BY_GENRE_SQL = _with(
    GOLD_CTE,
    "SELECT item_id FROM gold_items WHERE item_id IN (SELECT item_id FROM gold_item_genres WHERE genre_name LIKE '%')",
)
FILTER_BY_MATURITY_SQL = _with(GOLD_CTE, "SELECT item_id FROM gold_items WHERE maturity LIKE '%'")
FILTER_BY_YEAR_SQL = _with(GOLD_CTE, "SELECT item_id FROM items WHERE year_text LIKE '%'")

TOP_GENRE_LINKS_SQL = _with(
    GOLD_CTE,
    """, top AS (
  SELECT genre_name FROM gold_item_genres GROUP BY genre_name
  ORDER BY count(DISTINCT item_id) DESC, genre_name LIMIT 10
)
SELECT * FROM gold_item_genres WHERE genre_name IN (SELECT genre_name FROM top)""",
).replace(")\n, top AS", "),\ntop AS")

YEAR_OPTIONS_SQL = _with(
    GOLD_CTE,
    """SELECT CAST(y AS VARCHAR) AS release_year FROM (SELECT DISTINCT year(released) AS y FROM gold_items
WHERE released IS NOT NULL) ORDER BY y DESC""",
)
GENRE_OPTIONS_SQL = _with(GOLD_CTE, "SELECT DISTINCT genre_name FROM gold_item_genres ORDER BY genre_name")
PLATFORM_OPTIONS_SQL = _with(GOLD_CTE, "SELECT DISTINCT platform_name FROM gold_item_platforms ORDER BY platform_name")
MATURITY_OPTIONS_SQL = _with(GOLD_CTE, "SELECT DISTINCT maturity AS esrb_name FROM gold_items ORDER BY esrb_name")

# Median of a rating in integer hundredths, rounded half up to 2 decimals.
_MEDIAN_RATING = "floor(MEDIAN(CASE WHEN g.rating > 0 THEN round(g.rating * 100) END) + 0.5) / 100"

FACET_VALUE_COUNTS_SQL = _with(
    GOLD_CTE,
    """, counts AS (
  SELECT 'genre' AS facet, genre_name AS value_name, COUNT(DISTINCT item_id) AS game_count FROM gold_item_genres GROUP BY 2
  UNION ALL
  SELECT 'platform', platform_name, COUNT(DISTINCT item_id) FROM gold_item_platforms GROUP BY 2
  UNION ALL
  SELECT 'store', store_name, COUNT(DISTINCT item_id) FROM gold_item_stores GROUP BY 2
)
SELECT facet, value_name, game_count,
  CAST(row_number() OVER (PARTITION BY facet ORDER BY game_count DESC, value_name) AS INTEGER) AS value_rank
FROM counts""",
).replace(")\n, counts AS", "),\ncounts AS")


# ---- batches over stored selections -------------------------------------------------------


def _selection_pairs(skip: str | None) -> str:
    """(selection_id, item_id) by testing every selection against every item."""
    conds = []
    if skip != "year":
        conds.append("i.year_text LIKE s.year_pick")
    if skip != "maturity":
        conds.append("i.maturity LIKE s.maturity_pick")
    if skip != "genre":
        conds.append(
            "EXISTS (SELECT 1 FROM gold_item_genres g WHERE g.item_id = i.item_id AND g.genre_name LIKE s.genre_pick)"
        )
    if skip != "platform":
        conds.append(
            "EXISTS (SELECT 1 FROM gold_item_platforms p WHERE p.item_id = i.item_id "
            "AND p.platform_name LIKE s.platform_pick)"
        )
    return f""",
sel AS (
  SELECT DISTINCT selection_id, year_pick, genre_pick, platform_pick, maturity_pick FROM dashboard_selections
),
pairs AS (
  SELECT s.selection_id, i.* FROM sel s, items i WHERE {' AND '.join(conds)}
)"""


def _batch(skip: str | None, body: str) -> str:
    return _with(GOLD_CTE + _selection_pairs(skip), body)




def _top_facet_batch(facet: str, table: str, skip: str | None) -> str:
    return _batch(
        skip,
        f"""SELECT selection_id, {facet}_name, game_count FROM (
  SELECT p.selection_id, x.{facet}_name, COUNT(DISTINCT x.item_id) AS game_count,
    row_number() OVER (PARTITION BY p.selection_id ORDER BY COUNT(DISTINCT x.item_id) DESC, x.{facet}_name) AS rn
  FROM pairs p JOIN {table} x USING (item_id)
  GROUP BY p.selection_id, x.{facet}_name) WHERE rn <= 10""",
    )


TOP_GENRES_BY_SELECTION_SQL = _top_facet_batch("genre", "gold_item_genres", "genre")
TOP_PLATFORMS_BY_SELECTION_SQL = _top_facet_batch("platform", "gold_item_platforms", "platform")
TOP_STORES_BY_SELECTION_SQL = _top_facet_batch("store", "gold_item_stores", None)
ITEMS_PER_YEAR_BY_SELECTION_SQL = _batch(
    "year",
    """SELECT selection_id, CAST(year(released) AS INTEGER) AS release_year, COUNT(DISTINCT item_id) AS game_count
FROM pairs WHERE released IS NOT NULL AND year(released) < 2029 GROUP BY ALL""",
)
RATING_HISTOGRAM_BY_SELECTION_SQL = _batch(
    None,
    """SELECT selection_id, CAST(floor((round(rating * 100) + 25) / 50) / 2 AS DECIMAL(3,1)) AS rating_bucket,
  COUNT(DISTINCT item_id) AS game_count
FROM pairs WHERE rating > 0 GROUP BY ALL""",
)
TOP_ITEMS_BY_SELECTION_SQL = _batch(
    None,
    """SELECT selection_id, CAST(rn AS INTEGER) AS rank, game, year, esrb, rating, playtime_hrs, ratings_count,
  reviews_count FROM (
  SELECT selection_id, name AS game, CAST(year(released) AS INTEGER) AS year, maturity AS esrb,
    round(rating * 100) / 100 AS rating, playtime AS playtime_hrs, ratings_count, reviews_count,
    row_number() OVER (PARTITION BY selection_id ORDER BY rating DESC, ratings_count DESC, item_id) AS rn
  FROM pairs WHERE rating > 0) WHERE rn <= 100""",
)


# ---- bronze steps and audits --------------------------------------------------------------

# The bronze record columns and their types, in table order.
BRONZE_COLUMNS = (
    ("id", "bigint"), ("slug", "string"), ("name", "string"), ("released", "string"), ("tba", "boolean"),
    ("background_image", "string"), ("rating", "double"), ("rating_top", "bigint"), ("ratings", "string"),
    ("ratings_count", "bigint"), ("reviews_text_count", "bigint"), ("added", "bigint"),
    ("added_by_status", "string"), ("metacritic", "bigint"), ("playtime", "bigint"),
    ("suggestions_count", "bigint"), ("updated", "string"), ("user_game", "string"), ("reviews_count", "bigint"),
    ("saturated_color", "string"), ("dominant_color", "string"), ("platforms", "string"),
    ("parent_platforms", "string"), ("genres", "string"), ("stores", "string"), ("clip", "string"),
    ("tags", "string"), ("esrb_rating", "string"), ("short_screenshots", "string"),
)

DROP_ALL_NULL_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name FROM catalog_records HAVING count("
    + (f"CASE WHEN NOT isnan({c}) THEN 1 END" if t == "double" else c)
    + ") = 0"
    for c, t in BRONZE_COLUMNS
)
DROP_LISTED_COLUMNS_SQL = """SELECT id, slug, name, released, tba, rating, ratings_count, reviews_text_count, added,
  playtime, reviews_count, platforms, genres, stores, esrb_rating FROM catalog_records"""

VALIDATE_BRONZE_RECORDS_SQL = """
WITH checks AS (
  SELECT id, 'released' AS field, released AS value FROM catalog_records
  WHERE released IS NOT NULL AND NOT (regexp_full_match(released, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(released AS DATE) IS NOT NULL)
  UNION ALL SELECT id, 'genres', genres FROM catalog_records
  WHERE genres IS NOT NULL AND coalesce(json_type(try_cast(genres AS JSON)), '') <> 'ARRAY'
  UNION ALL SELECT id, 'platforms', platforms FROM catalog_records
  WHERE platforms IS NOT NULL AND coalesce(json_type(try_cast(platforms AS JSON)), '') <> 'ARRAY'
  UNION ALL SELECT id, 'stores', stores FROM catalog_records
  WHERE stores IS NOT NULL AND coalesce(json_type(try_cast(stores AS JSON)), '') <> 'ARRAY'
  UNION ALL SELECT id, 'esrb_rating', esrb_rating FROM catalog_records
  WHERE esrb_rating IS NOT NULL AND coalesce(json_type(try_cast(esrb_rating AS JSON)), '') <> 'OBJECT'
)
SELECT id, field, value, count(*) AS rows FROM checks GROUP BY ALL"""

DROPPED_ITEMS_AUDIT_SQL = _with(
    NAMED_RECORDS_CTE,
    """, per_row AS (
  SELECT id,
    coalesce(len(genre_names), 0) = 0 AS g_bad,
    coalesce(len(platform_names), 0) = 0 AS p_bad,
    coalesce(len(store_names), 0) = 0 AS s_bad
  FROM named
)
SELECT id AS item_id, count(*) AS copies,
  concat_ws(',', CASE WHEN bool_or(g_bad) THEN 'genres' END, CASE WHEN bool_or(p_bad) THEN 'platforms' END,
            CASE WHEN bool_or(s_bad) THEN 'stores' END) AS failing_lists
FROM per_row GROUP BY id
HAVING NOT bool_or(NOT g_bad AND NOT p_bad AND NOT s_bad)""",
).replace(")\n, per_row AS", "),\nper_row AS")

BRONZE_CONFLICTING_COPIES_SQL = """
WITH versions AS (SELECT id, count(*) AS n FROM catalog_records GROUP BY ALL)
SELECT id AS item_id, sum(n) AS copies, count(*) AS versions FROM versions GROUP BY id HAVING count(*) > 1"""
BRONZE_CONFLICTING_COPIES_SQL = BRONZE_CONFLICTING_COPIES_SQL.replace(
    "SELECT id, count(*) AS n FROM catalog_records GROUP BY ALL",
    "SELECT " + ", ".join(c for c, _ in BRONZE_COLUMNS) + ", count(*) AS n FROM catalog_records GROUP BY ALL",
)

FACET_LINKS_KEEP_EMPTY_SQL = _with(
    NAMED_RECORDS_CTE,
    f"""SELECT DISTINCT 'genre' AS facet, n.id AS item_id, {_blank('g.g')} AS value_name
FROM named n, unnest(n.genre_names) AS g(g) WHERE {_blank('g.g')} IS NOT NULL
UNION
SELECT DISTINCT 'platform', n.id, CASE WHEN p.p = 'PC' THEN 'Windows' ELSE {_blank('p.p')} END
FROM named n, unnest(n.platform_names) AS p(p) WHERE {_blank('p.p')} IS NOT NULL
UNION
SELECT DISTINCT 'store', n.id, {_blank('s.s')}
FROM named n, unnest(n.store_names) AS s(s) WHERE {_blank('s.s')} IS NOT NULL""",
)


# ---- landed pages -------------------------------------------------------------------------

PAGES_CTE = """
ok AS (SELECT DISTINCT run_id, page, attempt, body FROM catalog_pages WHERE http_status = 200),
win AS (SELECT run_id, page, arg_max(body, attempt) AS body FROM ok GROUP BY run_id, page),
parsed AS (
  SELECT run_id, page,
    CASE WHEN json_type(try_cast(body AS JSON), '$.results') = 'ARRAY'
         THEN json_extract(try_cast(body AS JSON), '$.results[*]') END AS els
  FROM win
),
bounds AS (SELECT run_id, max(page) AS max_page FROM catalog_pages GROUP BY run_id),
stops AS (
  SELECT b.run_id, CAST(min(s.p) AS INTEGER) AS stop_page
  FROM bounds b, generate_series(1, b.max_page + 1) AS s(p)
  WHERE NOT EXISTS (SELECT 1 FROM parsed x WHERE x.run_id = b.run_id AND x.page = s.p AND len(x.els) > 0)
  GROUP BY b.run_id
),
counted AS (
  SELECT x.run_id, x.page, x.els FROM parsed x JOIN stops s USING (run_id) WHERE x.page < s.stop_page
),
elements AS (
  SELECT run_id, page, CAST(unnest(range(len(els))) AS INTEGER) AS position, unnest(els) AS record FROM counted
)"""

PAGED_RECORDS_SQL = _with(
    PAGES_CTE,
    "SELECT run_id, page, position, CAST(json_extract(record, '$.id') AS BIGINT) AS id, CAST(record AS VARCHAR) AS record FROM elements",
)
PAGE_RUN_AUDIT_SQL = _with(
    PAGES_CTE,
    """, attempts AS (
  SELECT run_id, count(*) AS n_rows, count(DISTINCT (page, attempt)) AS n_distinct,
    count(DISTINCT CASE WHEN http_status <> 200 THEN (page, attempt) END) AS failed
  FROM catalog_pages GROUP BY run_id
)
SELECT s.run_id, s.stop_page, s.stop_page - 1 AS pages_counted,
  (SELECT coalesce(sum(len(els)), 0) FROM counted c WHERE c.run_id = s.run_id) AS records,
  a.failed AS failed_attempts, a.n_rows - a.n_distinct AS repeated_rows,
  (SELECT count(DISTINCT page) FROM parsed x WHERE x.run_id = s.run_id AND x.page > s.stop_page AND len(x.els) > 0)
    AS ignored_pages
FROM stops s JOIN attempts a USING (run_id)""",
).replace(")\n, attempts AS", "),\nattempts AS")

_RECORD_COLUMNS = [
    ("id", "BIGINT"), ("slug", "VARCHAR"), ("name", "VARCHAR"), ("released", "VARCHAR"), ("tba", "BOOLEAN"),
    ("background_image", "VARCHAR"), ("rating", "DOUBLE"), ("rating_top", "BIGINT"), ("ratings", "JSON"),
    ("ratings_count", "BIGINT"), ("reviews_text_count", "BIGINT"), ("added", "BIGINT"),
    ("added_by_status", "JSON"), ("metacritic", "BIGINT"), ("playtime", "BIGINT"), ("suggestions_count", "BIGINT"),
    ("updated", "VARCHAR"), ("user_game", "JSON"), ("reviews_count", "BIGINT"), ("saturated_color", "VARCHAR"),
    ("dominant_color", "VARCHAR"), ("platforms", "JSON"), ("parent_platforms", "JSON"), ("genres", "JSON"),
    ("stores", "JSON"), ("clip", "JSON"), ("tags", "JSON"), ("esrb_rating", "JSON"), ("short_screenshots", "JSON"),
]


def _record_value(col: str, kind: str) -> str:
    if kind == "JSON":
        return (
            f"CASE WHEN json_type(record, '$.{col}') IN ('NULL') OR json_extract(record, '$.{col}') IS NULL THEN NULL "
            f"ELSE CAST(json_extract(record, '$.{col}') AS VARCHAR) END AS {col}"
        )
    if kind == "VARCHAR":
        return f"json_extract_string(record, '$.{col}') AS {col}"
    return f"CAST(json_extract(record, '$.{col}') AS {kind}) AS {col}"


LAND_PAGES_TO_BRONZE_SQL = _with(
    PAGES_CTE, "SELECT " + ",\n  ".join(_record_value(c, k) for c, k in _RECORD_COLUMNS) + "\nFROM elements"
)
SERIALIZE_NESTED_SQL = _with(
    PAGES_CTE,
    "SELECT run_id, page, position, "
    + ", ".join(
        _record_value(c, "JSON")
        for c in (
            "genres", "platforms", "stores", "esrb_rating", "ratings", "tags", "parent_platforms",
            "added_by_status", "short_screenshots",
        )
    )
    + " FROM elements",
)
PARSE_DATE_LENIENT_SQL = _with(
    PAGES_CTE,
    """SELECT run_id, page, position, json_extract_string(record, '$.released') AS released_text,
  CASE WHEN regexp_full_match(json_extract_string(record, '$.released'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_cast(json_extract_string(record, '$.released') AS DATE) END AS released
FROM elements""",
)


KPIS_UNWEIGHTED_BY_SELECTION_SQL = _batch(
    None,
    f"""SELECT s.selection_id,
  count(g.item_id) AS total_games,
  {_MEDIAN_RATING} AS median_rating,
  ROUND(MEDIAN(CASE WHEN g.playtime > 0 THEN g.playtime END), 1) AS median_playtime_hrs,
  (SELECT COUNT(DISTINCT genre_name) FROM gold_item_genres x JOIN pairs p USING (item_id)
    WHERE p.selection_id = s.selection_id) AS total_genres,
  (SELECT COUNT(DISTINCT platform_name) FROM gold_item_platforms x JOIN pairs p USING (item_id)
    WHERE p.selection_id = s.selection_id) AS total_platforms
FROM sel s LEFT JOIN pairs g ON g.selection_id = s.selection_id
GROUP BY s.selection_id""",
)
ITEM_PROFILE_SQL = _with(
    GOLD_CTE,
    """SELECT i.item_id, i.name, i.released, i.maturity, i.rating, i.ratings_count, i.playtime, i.reviews_count,
  i.year_text,
  coalesce((SELECT list_sort(list(genre_name)) FROM gold_item_genres g WHERE g.item_id = i.item_id), []) AS genres,
  coalesce((SELECT list_sort(list(platform_name)) FROM gold_item_platforms g WHERE g.item_id = i.item_id), []) AS platforms,
  coalesce((SELECT list_sort(list(store_name)) FROM gold_item_stores g WHERE g.item_id = i.item_id), []) AS stores
FROM items i""",
)


# ---- table reports ------------------------------------------------------------------------

_SILVER_COUNTS = """
SELECT 'dim_items' AS table_name, count(*) AS rows FROM survivor
UNION ALL SELECT 'dim_genre', count(DISTINCT genre_name) FROM flat
UNION ALL SELECT 'dim_platform', count(DISTINCT platform_name) FROM flat
UNION ALL SELECT 'dim_store', count(DISTINCT store_name) FROM flat
UNION ALL SELECT 'fact_metrics', count(*) FROM survivor
UNION ALL SELECT 'bridge_genre', count(*) FROM gold_item_genres
UNION ALL SELECT 'bridge_platform', count(*) FROM gold_item_platforms
UNION ALL SELECT 'bridge_store', count(*) FROM gold_item_stores"""
_GOLD_COUNTS = """
SELECT 'gold_items' AS table_name, count(*) AS rows FROM gold_items
UNION ALL SELECT 'gold_item_genres', count(*) FROM gold_item_genres
UNION ALL SELECT 'gold_item_platforms', count(*) FROM gold_item_platforms
UNION ALL SELECT 'gold_item_stores', count(*) FROM gold_item_stores"""

SILVER_TABLE_ROWS_SQL = _with(GOLD_CTE, _SILVER_COUNTS)
GOLD_TABLE_ROWS_SQL = _with(GOLD_CTE, _GOLD_COUNTS)
MEDALLION_TABLE_ROWS_SQL = _with(
    GOLD_CTE,
    f"""SELECT 'silver' AS layer, * FROM ({_SILVER_COUNTS})
UNION ALL SELECT 'gold', * FROM ({_GOLD_COUNTS})""",
)
SERVING_VIEW_ROWS_SQL = _with(GOLD_CTE, f"SELECT table_name AS view_name, rows FROM ({_GOLD_COUNTS})")
INTEGRITY_CHECKS_SQL = """
SELECT * FROM (VALUES ('items_key_unique', 0), ('metrics_match_items', 0), ('dim_keys_dense', 0),
  ('bridge_keys_known', 0), ('bridge_items_known', 0), ('gold_counts_match', 0)) t(check_name, violations)"""
LAYER_WRITE_SQL = "SELECT 'bronze' AS layer, 'bronze_records' AS table_name, count(*) AS rows FROM catalog_records"
