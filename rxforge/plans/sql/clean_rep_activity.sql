WITH distinct_contacts AS (
    SELECT min(activity_id) AS activity_id, rep_id, rep_name, territory_id, hcp_id, activity_type,
           activity_date, duration_minutes, samples_left, outcome
    FROM rep_activity GROUP BY ALL
), typed AS (
    SELECT * REPLACE (
        try_cast(if(activity_date >= '0001',
                   regexp_extract(activity_date, '^\d{4}-\d\d-\d\d$'), NULL) AS DATE)
            AS activity_date,
        CASE WHEN duration_minutes < 0 THEN 0 WHEN duration_minutes > 480 THEN 480
             ELSE duration_minutes END AS duration_minutes,
        if(samples_left < 0, 0, samples_left) AS samples_left)
    FROM distinct_contacts
)
SELECT * FROM typed WHERE activity_date IS NOT NULL AND rep_id IS NOT NULL
