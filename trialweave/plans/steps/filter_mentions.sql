-- uses: tokens
SELECT row_ord, pos, raw_drug AS drug FROM tokens WHERE NOT starts_with(raw_drug, 'ND:')
