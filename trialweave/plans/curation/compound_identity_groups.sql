-- uses: aliases
WITH RECURSIVE
links AS (
    SELECT a.row_ord AS here, b.row_ord AS there FROM aliases AS a JOIN aliases AS b USING (alias) WHERE alias <> '-'
    UNION
    SELECT a.row_ord, b.row_ord FROM entries AS a JOIN entries AS b USING (number)
),
reach AS (
    SELECT row_ord, compound_name, row_ord AS member FROM compounds
    UNION
    SELECT row_ord, compound_name, there FROM reach JOIN links ON member = here
)
SELECT row_ord, compound_name, min(member) AS group_ord, count(*) AS group_size FROM reach GROUP BY ALL
