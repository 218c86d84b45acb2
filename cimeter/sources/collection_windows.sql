WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(date, 1, 4) <> '0000' THEN try_cast(date AS DATE) END AS d, CASE WHEN regexp_full_match(date_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(date_from, 1, 4) <> '0000' THEN try_cast(date_from AS DATE) END AS f, CASE WHEN regexp_full_match(date_to, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(date_to, 1, 4) <> '0000' THEN try_cast(date_to AS DATE) END AS t FROM (
    SELECT * REPLACE (nullif(date, '') AS date, nullif(date_from, '') AS date_from, nullif(date_to, '') AS date_to) FROM fetch_requests)
), e AS (
  SELECT *,
    CASE WHEN date IS NOT NULL AND (date_from IS NOT NULL OR date_to IS NOT NULL) THEN 'both_forms'
         WHEN (date_from IS NULL) <> (date_to IS NULL) THEN 'one_sided'
         WHEN (date IS NOT NULL AND d IS NULL) OR (date_from IS NOT NULL AND f IS NULL) OR (date_to IS NOT NULL AND t IS NULL) THEN 'bad_date'
         WHEN f > t THEN 'reversed' END AS error,
    coalesce(f, d) AS first_day, coalesce(t, d) AS last_day
  FROM r
)
SELECT request_id, repo, status, error IS NULL AS valid, error,
       CASE WHEN error IS NULL THEN CAST(first_day AS TIMESTAMP) END AS since,
       CASE WHEN error IS NULL THEN CAST(last_day + 1 AS TIMESTAMP) END AS until,
       CASE WHEN error IS NULL THEN CASE WHEN first_day = last_day THEN strftime(first_day, '%Y-%m-%d')
            ELSE strftime(first_day, '%Y-%m-%d') || '_' || strftime(last_day, '%Y-%m-%d') END END AS snapshot
FROM e
