-- Every value of every usable document; ids rise in the order of the text.
-- uses: fetches
SELECT
    fetch_id, trial_code, fetched_at, node.id, node.parent, node.key, node.fullkey,
    CASE
        WHEN node.type = 'VARCHAR' THEN 'string'
        WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(node.type)
    END AS value_type,
    CASE WHEN node.type = 'VARCHAR' THEN node.value ->> '$' END AS text_value
FROM fetches, json_tree(CASE WHEN usable THEN doc END) AS node
