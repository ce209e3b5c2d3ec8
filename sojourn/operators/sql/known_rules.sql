-- The rules of known categories in the two maintained rule sets, numbered in flag.
WITH entries AS (
    SELECT rule_set, unnest(map_entries(json_transform(
               CASE WHEN rule_set IN ('initial', 'operating') THEN json_text END,
               '"MAP(VARCHAR, JSON)"')), recursive := true)
    FROM rule_files
)
SELECT row_number() OVER (ORDER BY rule_set, key) AS flag, rule_set, key AS rule_id,
       split_part(key, '-', 1) AS category,
       unnest(json_transform(value, '{
           "pv": "VARCHAR", "lv1": "VARCHAR", "lv2": "VARCHAR", "ampsum": "DOUBLE", "amp": "DOUBLE",
           "amp1": "DOUBLE", "amp2": "DOUBLE", "tz1": "DOUBLE", "tz2": "DOUBLE", "cw": "DOUBLE",
           "dpl1": "DOUBLE", "dpl2": "DOUBLE"}'))
FROM entries
WHERE split_part(key, '-', 1) IN ('B_TD', 'B_TI', 'B_CWO', 'B_LLU', 'B_PLH', 'D_TD', 'D_TI',
                                  'E_TD', 'E_TI', 'E_LLU', 'E_PLH')
