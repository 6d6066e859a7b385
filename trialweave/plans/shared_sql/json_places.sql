-- Every value with its depth, its RFC 6901 pointer and its path without array positions.
-- uses: json_values
WITH RECURSIVE placed AS (
    SELECT *, 1 AS depth, '' AS pointer, '$' AS shape FROM json_values WHERE parent IS NULL
    UNION ALL
    SELECT
        child.*,
        depth + 1,
        pointer || '/' || replace(replace(child.key, '~', '~0'), '/', '~1'),
        shape || CASE placed.value_type WHEN 'array' THEN '[]' ELSE '.' || child.key END
    FROM placed JOIN json_values AS child ON child.fetch_id = placed.fetch_id AND child.parent = placed.id
)
SELECT * FROM placed
