-- Each affinity value with its type, its display form and, if it is a plain decimal, its number.
-- uses: entries
SELECT
    row_ord, compound_name, targets, place - 1 AS pos, affinity,
    coalesce(measures[place], measures[1]) AS measure,
    coalesce(measure, '')
        .replace('50', '<sub>50</sub>').replace('Ki', 'K<sub>i</sub>').replace('KD', 'K<sub>D</sub>')
        || ' = ' || affinity AS entry_html,
    CASE
        WHEN measure <> '' AND regexp_full_match(replace(affinity, ',', ''), '[0-9]+([.][0-9]+)?')
        THEN replace(affinity, ',', '')::DOUBLE
    END AS value_nm
FROM (SELECT *, generate_subscripts(affinities, 1) AS place, unnest(affinities) AS affinity FROM entries)
