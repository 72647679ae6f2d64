WITH enriched AS (
  SELECT article_id, session_id, age_seconds, referrer, clicked_at,
         CAST(year(click_date) AS INTEGER) AS year,
         CAST(month(click_date) AS INTEGER) AS month,
         CAST(day(click_date) AS INTEGER) AS day,
         CASE WHEN click_hour IS NULL THEN NULL
              WHEN click_hour = 0 THEN 'Night'
              WHEN click_hour < 12 THEN 'Morning'
              WHEN click_hour < 16 THEN 'AfterNoon'
              WHEN click_hour < 20 THEN 'Evening'
              ELSE 'Night' END AS daypart,
         CAST(channel = 'direct' AS INTEGER) AS is_direct,
         CAST(channel = 'internal' AS INTEGER) AS is_internal,
         CAST(channel = 'facebook' AS INTEGER) AS is_facebook,
         CAST(channel = 'external' AS INTEGER) AS is_external,
         channel
  FROM (
    SELECT c.article_id, c.session_id, c.age_seconds, c.referrer,
           a.published_at + c.age_seconds AS clicked_at,
           DATE '1970-01-01' + CAST(floor((a.published_at + c.age_seconds) / 86400.0) AS INTEGER) AS click_date,
           CAST(floor(((a.published_at + c.age_seconds)
                       - floor((a.published_at + c.age_seconds) / 86400.0) * 86400) / 3600.0) AS INTEGER) AS click_hour,
           CASE WHEN contains(c.referrer, 'www.nordavis.example') THEN 'internal'
              WHEN c.referrer = '.' THEN 'direct'
              WHEN contains(c.referrer, 'facebook') THEN 'facebook'
              ELSE 'external' END AS channel
    FROM click_log c JOIN article_reads a ON a.article_id = c.article_id
  ) t
), profiles AS (
  SELECT session_id, count(*) AS total_views,
         CAST(sum(is_facebook) AS BIGINT) AS facebook, CAST(sum(is_direct) AS BIGINT) AS direct,
         CAST(sum(is_internal) AS BIGINT) AS internal, CAST(sum(is_external) AS BIGINT) AS external
  FROM enriched GROUP BY session_id
)
SELECT 'total_views' AS feature_a, 'total_views' AS feature_b,
       CASE WHEN stddev_samp(total_views) > 0 AND stddev_samp(total_views) > 0 THEN 1.0 END AS correlation
FROM profiles
UNION ALL
SELECT 'total_views' AS feature_a, 'facebook' AS feature_b,
       CASE WHEN stddev_samp(total_views) > 0 AND stddev_samp(facebook) > 0 THEN corr(CAST(total_views AS DOUBLE), CAST(facebook AS DOUBLE)) END AS correlation
FROM profiles
UNION ALL
SELECT 'total_views' AS feature_a, 'direct' AS feature_b,
       CASE WHEN stddev_samp(total_views) > 0 AND stddev_samp(direct) > 0 THEN corr(CAST(total_views AS DOUBLE), CAST(direct AS DOUBLE)) END AS correlation
FROM profiles
UNION ALL
SELECT 'total_views' AS feature_a, 'internal' AS feature_b,
       CASE WHEN stddev_samp(total_views) > 0 AND stddev_samp(internal) > 0 THEN corr(CAST(total_views AS DOUBLE), CAST(internal AS DOUBLE)) END AS correlation
FROM profiles
UNION ALL
SELECT 'total_views' AS feature_a, 'external' AS feature_b,
       CASE WHEN stddev_samp(total_views) > 0 AND stddev_samp(external) > 0 THEN corr(CAST(total_views AS DOUBLE), CAST(external AS DOUBLE)) END AS correlation
FROM profiles
UNION ALL
SELECT 'facebook' AS feature_a, 'total_views' AS feature_b,
       CASE WHEN stddev_samp(facebook) > 0 AND stddev_samp(total_views) > 0 THEN corr(CAST(facebook AS DOUBLE), CAST(total_views AS DOUBLE)) END AS correlation
FROM profiles
UNION ALL
SELECT 'facebook' AS feature_a, 'facebook' AS feature_b,
       CASE WHEN stddev_samp(facebook) > 0 AND stddev_samp(facebook) > 0 THEN 1.0 END AS correlation
FROM profiles
UNION ALL
SELECT 'facebook' AS feature_a, 'direct' AS feature_b,
       CASE WHEN stddev_samp(facebook) > 0 AND stddev_samp(direct) > 0 THEN corr(CAST(facebook AS DOUBLE), CAST(direct AS DOUBLE)) END AS correlation
FROM profiles
UNION ALL
SELECT 'facebook' AS feature_a, 'internal' AS feature_b,
       CASE WHEN stddev_samp(facebook) > 0 AND stddev_samp(internal) > 0 THEN corr(CAST(facebook AS DOUBLE), CAST(internal AS DOUBLE)) END AS correlation
FROM profiles
UNION ALL
SELECT 'facebook' AS feature_a, 'external' AS feature_b,
       CASE WHEN stddev_samp(facebook) > 0 AND stddev_samp(external) > 0 THEN corr(CAST(facebook AS DOUBLE), CAST(external AS DOUBLE)) END AS correlation
FROM profiles
UNION ALL
SELECT 'direct' AS feature_a, 'total_views' AS feature_b,
       CASE WHEN stddev_samp(direct) > 0 AND stddev_samp(total_views) > 0 THEN corr(CAST(direct AS DOUBLE), CAST(total_views AS DOUBLE)) END AS correlation
FROM profiles
UNION ALL
SELECT 'direct' AS feature_a, 'facebook' AS feature_b,
       CASE WHEN stddev_samp(direct) > 0 AND stddev_samp(facebook) > 0 THEN corr(CAST(direct AS DOUBLE), CAST(facebook AS DOUBLE)) END AS correlation
FROM profiles
UNION ALL
SELECT 'direct' AS feature_a, 'direct' AS feature_b,
       CASE WHEN stddev_samp(direct) > 0 AND stddev_samp(direct) > 0 THEN 1.0 END AS correlation
FROM profiles
UNION ALL
SELECT 'direct' AS feature_a, 'internal' AS feature_b,
       CASE WHEN stddev_samp(direct) > 0 AND stddev_samp(internal) > 0 THEN corr(CAST(direct AS DOUBLE), CAST(internal AS DOUBLE)) END AS correlation
FROM profiles
UNION ALL
SELECT 'direct' AS feature_a, 'external' AS feature_b,
       CASE WHEN stddev_samp(direct) > 0 AND stddev_samp(external) > 0 THEN corr(CAST(direct AS DOUBLE), CAST(external AS DOUBLE)) END AS correlation
FROM profiles
UNION ALL
SELECT 'internal' AS feature_a, 'total_views' AS feature_b,
       CASE WHEN stddev_samp(internal) > 0 AND stddev_samp(total_views) > 0 THEN corr(CAST(internal AS DOUBLE), CAST(total_views AS DOUBLE)) END AS correlation
FROM profiles
UNION ALL
SELECT 'internal' AS feature_a, 'facebook' AS feature_b,
       CASE WHEN stddev_samp(internal) > 0 AND stddev_samp(facebook) > 0 THEN corr(CAST(internal AS DOUBLE), CAST(facebook AS DOUBLE)) END AS correlation
FROM profiles
UNION ALL
SELECT 'internal' AS feature_a, 'direct' AS feature_b,
       CASE WHEN stddev_samp(internal) > 0 AND stddev_samp(direct) > 0 THEN corr(CAST(internal AS DOUBLE), CAST(direct AS DOUBLE)) END AS correlation
FROM profiles
UNION ALL
SELECT 'internal' AS feature_a, 'internal' AS feature_b,
       CASE WHEN stddev_samp(internal) > 0 AND stddev_samp(internal) > 0 THEN 1.0 END AS correlation
FROM profiles
UNION ALL
SELECT 'internal' AS feature_a, 'external' AS feature_b,
       CASE WHEN stddev_samp(internal) > 0 AND stddev_samp(external) > 0 THEN corr(CAST(internal AS DOUBLE), CAST(external AS DOUBLE)) END AS correlation
FROM profiles
UNION ALL
SELECT 'external' AS feature_a, 'total_views' AS feature_b,
       CASE WHEN stddev_samp(external) > 0 AND stddev_samp(total_views) > 0 THEN corr(CAST(external AS DOUBLE), CAST(total_views AS DOUBLE)) END AS correlation
FROM profiles
UNION ALL
SELECT 'external' AS feature_a, 'facebook' AS feature_b,
       CASE WHEN stddev_samp(external) > 0 AND stddev_samp(facebook) > 0 THEN corr(CAST(external AS DOUBLE), CAST(facebook AS DOUBLE)) END AS correlation
FROM profiles
UNION ALL
SELECT 'external' AS feature_a, 'direct' AS feature_b,
       CASE WHEN stddev_samp(external) > 0 AND stddev_samp(direct) > 0 THEN corr(CAST(external AS DOUBLE), CAST(direct AS DOUBLE)) END AS correlation
FROM profiles
UNION ALL
SELECT 'external' AS feature_a, 'internal' AS feature_b,
       CASE WHEN stddev_samp(external) > 0 AND stddev_samp(internal) > 0 THEN corr(CAST(external AS DOUBLE), CAST(internal AS DOUBLE)) END AS correlation
FROM profiles
UNION ALL
SELECT 'external' AS feature_a, 'external' AS feature_b,
       CASE WHEN stddev_samp(external) > 0 AND stddev_samp(external) > 0 THEN 1.0 END AS correlation
FROM profiles
