WITH found AS (
    (WITH options AS (SELECT true AS zero_fill, false AS until_latest)
     SELECT 'default' AS way, * FROM ${aligned_intervals})
    UNION ALL
    (WITH options AS (SELECT false AS zero_fill, false AS until_latest)
     SELECT 'no_fill', * FROM ${aligned_intervals})
    UNION ALL
    (WITH options AS (SELECT true AS zero_fill, true AS until_latest)
     SELECT 'latest_end', * FROM ${aligned_intervals})
)
SELECT run_id, rule_id,
       sum(if(way = 'default', duration_s, 0))::BIGINT AS default_s,
       sum(if(way = 'no_fill', duration_s, 0))::BIGINT AS no_fill_s,
       sum(if(way = 'latest_end', duration_s, 0))::BIGINT AS latest_end_s
FROM found GROUP BY ALL
