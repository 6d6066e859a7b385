-- Every token of every drug list, uncorrected.
-- uses: listings
SELECT * EXCLUDE (names), generate_subscripts(names, 1) - 1 AS pos, unnest(names) AS raw_drug
FROM (SELECT *, regexp_split_to_array(drugs, ',[\pZ\t-\r\x1c-\x1f\x85]*') AS names FROM listings)
