"""Explicit schemas for the input tables, feed payloads and output tables."""

MEMBERSHIP_LOG_SCHEMA = (
    "seq BIGINT, symbol STRING, symbol_name STRING, event_date DATE, similarity DOUBLE, "
    "concept STRING, status STRING, updated_at TIMESTAMP_NTZ"
)
RETURNS_SCHEMA = (
    "trade_date DATE, symbol STRING, pct_chg DOUBLE, loaded_at TIMESTAMP_NTZ"
)

INPUT_TABLE_SCHEMAS = {
    "membership_log": MEMBERSHIP_LOG_SCHEMA,
    "stock_returns": RETURNS_SCHEMA,
    "session_returns": RETURNS_SCHEMA,
    "raw_heat": "seq BIGINT, concept_id STRING, obs_date STRING, val1 STRING, val2 STRING",
    "raw_constituents": (
        "seq BIGINT, concept_id STRING, code STRING, stock_name STRING, concept_similarity STRING, "
        "isvalid STRING, add_date STRING, del_date STRING"
    ),
    "feed_responses": (
        "response_id BIGINT, endpoint STRING, concept_id STRING, batch_id BIGINT, date_range STRING, "
        "fetched_at TIMESTAMP_NTZ, http_status INT, body STRING"
    ),
    "concept_catalog": "seq BIGINT, concept_id STRING, concept STRING",
    "catalog_lines": "line_id BIGINT, line_text STRING",
    "heat_requests": "request_id BIGINT, concept STRING, date_range STRING, as_of DATE",
    "date_ranges": "range_id BIGINT, concept STRING, start_date DATE, end_date DATE",
}

# VARCHAR lengths of the membership log's string columns in a relational database, in code points.
LOG_COLUMN_WIDTHS = {"symbol": 9, "symbol_name": 30, "concept": 30, "status": 50}

ENVELOPE_SCHEMA = "flag STRING, status_code STRING"
# Array elements are read as strings and parsed individually, so a malformed one does not invalidate the rest.
LIST_BODY_SCHEMA = "data ARRAY<STRING>"
CONSTITUENTS_BODY_SCHEMA = "data STRUCT<symbols: ARRAY<STRING>>"
CATALOG_ENTRY_SCHEMA = "id STRING, name STRING"
CONSTITUENT_RECORD_SCHEMA = "code STRING, name STRING, conceptSimilarity STRING, isvalid STRING, addDate STRING, delDate STRING"
HEAT_OBSERVATION_SCHEMA = "date STRING, val1 STRING, val2 STRING"
NEWS_STORY_SCHEMA = "date STRING, title STRING"

MEMBERSHIP_MAP_SCHEMAS = {
    "concept_stocks": (
        "concept STRING, stocks STRING, n_stocks BIGINT, updated_at TIMESTAMP_NTZ, record_date DATE"
    ),
    "stock_concepts": (
        "symbol STRING, concepts STRING, n_concepts BIGINT, updated_at TIMESTAMP_NTZ, record_date DATE"
    ),
}
RETURN_INDEX_SCHEMA = (
    "concept STRING, trade_date DATE, weighted_return DOUBLE, n_members BIGINT"
)
REVISED_INDEX_SCHEMA = "concept STRING, trade_date DATE, weighted_return DOUBLE, previous_return DOUBLE, change_kind STRING"
HEAT_INDEX_SCHEMA = "concept STRING, seq BIGINT, trade_date DATE, concept_index DOUBLE, hot_index DOUBLE, signal INT"
FEED_HEAT_SCHEMA = (
    "concept STRING, response_id BIGINT, item_no INT, trade_date DATE, concept_index DOUBLE, "
    "hot_index DOUBLE, signal INT"
)
CHART_DOCUMENT_SCHEMA = (
    "concept STRING, part INT, points ARRAY<STRUCT<point_no: INT, trade_date: DATE, "
    "concept_index: DOUBLE, hot_index: DOUBLE, marker: DOUBLE>>"
)
