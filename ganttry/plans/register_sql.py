"""DuckDB SQL reference implementations of the risk register queries, used by the tests."""

_STAGES = """
by_region AS (
    SELECT * FROM risks QUALIFY regions IS NULL OR count(*) OVER (PARTITION BY regions) >= 5),
by_category AS (
    SELECT * FROM by_region
    QUALIFY risk_category IS NULL OR count(*) OVER (PARTITION BY risk_category) >= 5),
by_stakeholder AS (
    SELECT * FROM by_category
    QUALIFY stakeholder IS NULL OR count(*) OVER (PARTITION BY stakeholder) >= 5),
by_type AS (
    SELECT * FROM by_stakeholder
    QUALIFY risk_type IS NULL OR count(*) OVER (PARTITION BY risk_type) >= 5),
used AS (
    SELECT risk_id, regions, risk_category, stakeholder, risk_type,
        risk_description, risk_driver, risk_impact, cost_share, risk_rating
    FROM by_type WHERE NOT isnan(cost_share) AND NOT isnan(risk_rating)),
complete AS (SELECT * FROM used WHERE COLUMNS(*) IS NOT NULL)"""

RISK_NULL_PROFILE = """
WITH cleaned AS (
    SELECT * REPLACE (
        if(isnan(cost_share), NULL, cost_share) AS cost_share,
        if(isnan(risk_rating), NULL, risk_rating) AS risk_rating)
    FROM risks),
counts AS (SELECT count(COLUMNS(*)) FROM cleaned)
SELECT column_name, (SELECT count(*) FROM risks) - filled AS num_null,
    (SELECT count(*) FROM risks) AS row_count
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE filled)"""

RISK_CATEGORY_COUNTS = """
SELECT column_name, category, count(*) AS row_count, count(*) < 5 AS is_rare
FROM (
    UNPIVOT risks ON regions, risk_category, stakeholder, risk_type
    INTO NAME column_name VALUE category)
GROUP BY column_name, category"""

RISK_TRAINING_ROWS = f"WITH {_STAGES} SELECT * FROM complete"

RISK_CATEGORY_SLOTS = f"""
WITH {_STAGES},
by_board AS (
    SELECT risk_id, board_id FROM by_type QUALIFY count(*) OVER (PARTITION BY board_id) >= 5),
known AS (
    SELECT DISTINCT column_name, category,
        list_position(
            ['regions', 'risk_category', 'stakeholder', 'risk_type', 'board_id'], column_name
        ) AS block
    FROM (
        UNPIVOT (FROM complete JOIN by_board USING (risk_id) WHERE board_id IS NOT NULL)
        ON regions, risk_category, stakeholder, risk_type, board_id
        INTO NAME column_name VALUE category))
SELECT column_name, category,
    (row_number() OVER (PARTITION BY block ORDER BY category) - 1)::INTEGER AS slot,
    (row_number() OVER (ORDER BY block, category) - 1)::INTEGER AS position
FROM known"""

RISK_STAGE_COUNTS = f"""
WITH {_STAGES}
SELECT 0 AS stage_no, 'loaded' AS stage, count(*) AS row_count FROM risks
UNION ALL SELECT 1, 'regions', count(*) FROM by_region
UNION ALL SELECT 2, 'risk_category', count(*) FROM by_category
UNION ALL SELECT 3, 'stakeholder', count(*) FROM by_stakeholder
UNION ALL SELECT 4, 'risk_type', count(*) FROM by_type
UNION ALL SELECT 5, 'complete', count(*) FROM complete
UNION ALL SELECT 6, 'train', count(*) - (count(*) + 4) // 5 FROM complete
UNION ALL SELECT 7, 'test', (count(*) + 4) // 5 FROM complete"""
