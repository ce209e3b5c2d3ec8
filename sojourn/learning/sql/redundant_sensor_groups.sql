WITH RECURSIVE medians AS (
    SELECT code, tag_id, time_bucket(INTERVAL 5 MINUTES, ts) AS slot, median(num_value) AS middle
    FROM ${clean_readings} WHERE num_value IS NOT NULL GROUP BY ALL
), links AS (
    SELECT code, a.tag_id, b.tag_id AS other
    FROM medians a JOIN medians b USING (code, slot)
    GROUP BY code, a.tag_id, b.tag_id
    HAVING count(*) >= 10 AND min(a.middle) < max(a.middle) AND min(b.middle) < max(b.middle)
       AND corr(a.middle, b.middle) >= 0.95
), reached AS (
    SELECT DISTINCT code, tag_id, tag_id AS other FROM medians
    UNION
    SELECT r.code, r.tag_id, l.other FROM reached r JOIN links l ON l.code = r.code AND l.tag_id = r.other
)
SELECT code, tag_id, min(other) AS group_tag, count(*) AS group_size FROM reached GROUP BY code, tag_id
