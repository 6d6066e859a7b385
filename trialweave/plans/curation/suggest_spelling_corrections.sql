-- DuckDB's edit distance counts bytes, so each character is first given a one-byte code.
-- That holds for names drawn from up to 127 different characters.
-- uses: handled_mentions
WITH
missing AS (SELECT DISTINCT drug FROM handled_mentions WHERE handling = 'missing' AND length(lower(drug)) >= 6),
owners AS (SELECT alias, min(compound_name) AS compound_name FROM aliases WHERE length(alias) >= 6 GROUP BY alias),
alphabet AS (
    SELECT string_agg(letter, '' ORDER BY code) AS letters, string_agg(chr(code::INT), '' ORDER BY code) AS codes
    FROM (
        SELECT letter, row_number() OVER (ORDER BY letter) AS code
        FROM (SELECT unnest(string_split(lower(drug), '')) AS letter FROM missing
              UNION SELECT unnest(string_split(alias, '')) FROM owners)
    )
)
SELECT drug, alias, compound_name, levenshtein(name.coded, known.coded) AS distance
FROM (SELECT drug, translate(lower(drug), letters, codes) AS coded FROM missing, alphabet) AS name
JOIN (SELECT owners.*, translate(alias, letters, codes) AS coded FROM owners, alphabet) AS known
    ON length(known.coded) BETWEEN length(name.coded) - 2 AND length(name.coded) + 2
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY drug ORDER BY distance, alias) = 1
