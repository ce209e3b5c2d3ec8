WITH listed AS (
    SELECT tag_id, list(replace(tag_desc, ' ', '')) FILTER (code LIKE '1%') AS names
    FROM tag_catalog GROUP BY tag_id
), judged AS (
    SELECT tag_id,
           CASE WHEN names IS NULL THEN 'foreign'
                WHEN len(names) > 1 THEN 'ambiguous'
                WHEN coalesce(names[1], '') = '' THEN 'unnamed'
                WHEN names[1] LIKE '양극%' THEN 'excluded'
                ELSE 'kept' END AS status,
           replace(CASE names[1] WHEN 'col1' THEN 'AmpSumm' WHEN 'col2' THEN 'CW_CV'
                                 WHEN 'col3' THEN 'ProcValve' ELSE names[1] END, 'Cell', '') AS name
    FROM listed
)
SELECT tag_id, status,
       CASE WHEN status = 'kept' THEN
           CASE name WHEN '전류' THEN 'current_amp' WHEN 'AmpSumm' THEN 'amp_sum'
                     WHEN 'ProcValve' THEN 'valve' WHEN '액온도1' THEN 'temp1'
                     WHEN '액온도2' THEN 'temp2' WHEN 'CW_CV' THEN 'cw_cv'
                     WHEN '높이L' THEN 'level_l' WHEN '높이LL' THEN 'level_ll'
                     WHEN '차압식' THEN 'dp_level' ELSE name END
       END AS signal_name
FROM judged
