"""DuckDB SQL reference implementations of the board queries, used by the tests."""

from ganttry.plans.inputs import MAIN_BOARD_ID

_CARDS = r"""
latest AS (
    SELECT card_id, save_id, card_json,
        json_extract(card_json, '$.boardId') AS board,
        json_extract(card_json, '$.field1')::VARCHAR AS flag,
        json_extract(card_json, '$.field2')::VARCHAR AS amount,
        trim(json_extract_string(card_json, '$.field2'), ' ') AS amount_text
    FROM board_cards QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY save_id DESC) = 1),
cards AS (
    SELECT card_id, save_id, card_json,
        CASE WHEN json_type(board) = 'VARCHAR' THEN json_extract_string(board, '$') END AS board_id,
        CASE WHEN card_json IS NOT NULL
            THEN coalesce(flag = 'true' OR try_cast(flag AS DOUBLE) = 1, false) END AS field1,
        CASE WHEN card_json IS NULL THEN NULL
             WHEN amount = 'true' THEN 1
             WHEN regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN amount_text::DOUBLE
             ELSE 0 END AS field2
    FROM latest)"""

BOARD_BACKUP = f"""
WITH {_CARDS} SELECT card_id, save_id, field1, field2 FROM cards WHERE board_id = '{MAIN_BOARD_ID}'"""

BOARD_BACKUP_MERGE = f"""
WITH {_CARDS},
stored AS (
    SELECT card_id, max(save_id) AS stored_save FROM board_cards
    WHERE saved_at < TIMESTAMP '2024-07-01'
    GROUP BY card_id HAVING arg_max(card_json IS NOT NULL, save_id))
SELECT card_id,
    CASE WHEN stored_save IS NULL THEN 'insert' WHEN card_json IS NULL THEN 'delete'
         WHEN stored_save = save_id THEN 'keep' ELSE 'update' END AS merge_action,
    save_id, board_id, field1, field2
FROM cards LEFT JOIN stored USING (card_id)
WHERE card_json IS NOT NULL OR stored_save IS NOT NULL"""

BOARD_TOTALS_STREAM = f"""
WITH {_CARDS}
SELECT board_id, count(*) AS card_count, count(*) FILTER (WHERE field1) AS flagged_count,
    sum(field2) AS amount
FROM cards WHERE board_id IS NOT NULL GROUP BY board_id"""

BOARD_FIELD_PROFILE = f"""
WITH {_CARDS},
present AS (
    SELECT entry.key AS field_name,
        CASE WHEN entry.type = 'VARCHAR' THEN 'string'
             WHEN entry.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(entry.type)
             ELSE 'number' END AS json_type,
        count(*) AS card_count
    FROM cards, LATERAL json_each(card_json) entry GROUP BY ALL),
absent AS (
    SELECT field_name, 'absent' AS json_type,
        ((SELECT count(card_json) FROM cards) - sum(card_count))::BIGINT AS card_count
    FROM present GROUP BY field_name)
SELECT * FROM present UNION ALL SELECT * FROM absent WHERE card_count > 0"""
